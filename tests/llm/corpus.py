"""Helpers for building small test corpora. All texts, including malformed ones, are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYLLABLES = "ka lo mi tré un so bei ra ñu el ost ve".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "word",
    "word",
    "!!!",
    "nul\0inside",
    "They'll say it's 'sad', we'RE sure: you've 'r 'l ''s",
    "日本語のテキスト、句読点。 🙂👩‍👩‍👧 é İß ΣΑΣ",
    "non\xa0breaking em\x1fseparator\x85next  two   three \n\n end  ",
    "1234567890 ½ ٣ Ⅷ 3.14",
]

# Column names that the operators use internally for intermediate results.
CONFLICTING_COLUMNS = """id a b at seed words score size row part group label digest kept shard count class_id
    listed_id tainted_id assistant speaker turns vector token_ids symbols statistics""".split()


def generate_words(seed, length: int = 80) -> list[str]:
    """Generate random words. Different seeds are very unlikely to produce a common 5-gram."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(length)]


def generate_sentence(seed, length: int = 80) -> str:
    return " ".join(generate_words(seed, length))


def documents(spark, texts, ids=None) -> DataFrame:
    """Build a multi-partition documents DataFrame with conflicting columns. Default ids start at 0."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return add_conflicting_columns(spark.createDataFrame(table).repartition(3))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def collect_column_values(docs: DataFrame, column) -> list:
    """Evaluate ``column`` on ``docs`` and return its values ordered by ``doc_id``."""
    rows = docs.select("doc_id", column.alias("value")).collect()
    return [row.value for row in sorted(rows, key=lambda row: row.doc_id)]


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
