"""Helpers for reading corpus tables and selecting training data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.texts import sanitize_text
from tillroll.sources.inputs import table_path


def read_corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read all columns of the Parquet table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` belongs to ``fold``, based on the CRC-32 of its decimal string."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, sample_size: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``sample_size`` labelled ids.

    The sample takes the ids with the smallest hashes, so it does not depend on partitioning, and is
    broadcast-joined to the texts. Labels other than 0 and 1 are ignored. If an id has several
    labels, the maximum is used.
    """
    sampled_labels = (
        labels.filter(F.col(label_col).cast("double").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(F.col(label_col).cast("int")).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
    )
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    return texts.join(F.broadcast(sampled_labels), "doc_id")
