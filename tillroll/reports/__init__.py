"""Sales report definitions, file layouts and storage."""
