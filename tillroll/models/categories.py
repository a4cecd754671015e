"""Predict reporting categories from item names, for items with no match in the lookup."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import first_per_key
from tillroll.schemas import EXPORT
from tillroll.storage import checkpoint

# Number of hashed word features. Bounds the model size regardless of the number of names.
FEATURES = 1 << 16

# A name is held out for testing if its length is a multiple of this.
HOLD_OUT = 5

_WORD = r"[\p{L}\p{M}\p{N}]++"
_HEAD_WORD = rf"({_WORD})[^\p{{L}}\p{{N}},(]*+(?:[,(]|\z)"


def labelled_names(menu: DataFrame, pages: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return each item name with its most frequent category as ``label``, and its ``split``."""
    join_keys = [*EXPORT, "page_num"]
    categories = pages.join(lookup.dropna(subset=["simple_group"]), "page_name")
    label_counts = categories.groupBy(
        *join_keys, F.col("simple_group").alias("label")
    ).count()
    votes = (
        menu.filter("descript <> ''")
        .join(label_counts, join_keys, "left")
        .groupBy("descript", "label")
        .agg(F.expr("coalesce(sum(count), 0) AS votes"))
    )
    split_sql = f"""CASE WHEN label IS NULL THEN 'unlabelled'
        WHEN length(descript) % {HOLD_OUT} = 0 THEN 'test' ELSE 'train' END"""
    names = first_per_key(votes, ["descript"], ["label"], order="struct(-votes, label)")
    return names.withColumn("split", F.expr(split_sql))


def suggest_categories(names: DataFrame) -> DataFrame:
    """Add each name's ``predicted`` category, using naive Bayes fitted on the train split."""
    tokenized = checkpoint(names.withColumn("words", _words("descript")))
    training = tokenized.filter("split = 'train'")
    if training.isEmpty():
        return names.withColumn("predicted", F.lit(None).cast("string"))
    indexer = StringIndexer(
        inputCol="label", outputCol="target", stringOrderType="alphabetAsc"
    )
    indexer = indexer.fit(training)
    stages = [
        HashingTF(
            inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True
        ),
        NaiveBayes(labelCol="target", smoothing=0.001),
    ]
    model = Pipeline(stages=stages).fit(indexer.transform(training))
    predicted = F.get(F.lit(indexer.labels), F.col("prediction").cast("int"))
    return model.transform(tokenized).select(
        *names.columns, predicted.alias("predicted")
    )


def _words(name_col: str) -> Column:
    """Tokenize a name and add a token for its head word: the last before any ``,`` or ``(``."""
    lowercased = F.lower(name_col)
    head_token = F.concat(F.regexp_extract(lowercased, _HEAD_WORD, 1), F.lit("$"))
    return F.array_append(F.regexp_extract_all(lowercased, F.lit(_WORD), 0), head_token)
