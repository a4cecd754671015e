-- Every line record once.
SELECT DISTINCT * FROM sdet
