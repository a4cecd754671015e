"""Filter, deduplicate, decontaminate and tokenize a corpus of raw documents.

    spark-submit corpus_pipeline.py INPUT_ROOT OUTPUT_PATH

The input root contains ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``. Each
model-based filter is trained on the labeled documents in its own input. Each stage's output is
checkpointed as Parquet in the shared checkpoint directory, so losing an executor only requires
recomputing tasks from one stage.

The four filters return retained rows unchanged, including any extra columns. Null text is treated
as empty, long texts are not truncated, and empty tables produce an empty result. Without labels,
the two model-based filters drop nothing. Deduplication of repeated rows and duplicate texts keeps
the row with the lowest id.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe
from tillroll.llm.decontamination import drop_contaminated, find_overlaps
from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.quality import drop_low_quality, train_quality_model
from tillroll.llm.queries import BPE_RANKS_FILE
from tillroll.llm.tables import read_corpus_table
from tillroll.llm.texts import sanitize_text
from tillroll.llm.toxicity import drop_toxic, train_toxicity
from tillroll.llm.vocabularies import read_ranks, tokenizer_file
from tillroll.session import create_session
from tillroll.storage import materialize, tidying_up


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity model and drop the documents it flags as toxic."""
    return drop_toxic(
        docs, train_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality model and drop the documents it flags as low quality."""
    return drop_low_quality(
        docs, train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, find_overlaps(docs, benchmark_df))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids`` and flag whether they decode to its text (``round_trip``)."""
    ranks = read_ranks(tokenizer_file(BPE_RANKS_FILE))
    metadata_columns = [
        column for column in ("doc_id", "lang", "source") if column in docs.columns
    ]
    text_hash = F.sha2(sanitize_text("text"), 256).alias("text_sha256")
    round_trip_matches = F.sha2(byte_bpe.decode("token_ids", ranks), 256) == F.col(
        "text_sha256"
    )
    encoded_df = byte_bpe.encode(docs, ranks, keep=[*metadata_columns, text_hash])
    n_tokens = F.size("token_ids").cast("long")
    return encoded_df.withColumns(
        {"n_tokens": n_tokens, "round_trip": round_trip_matches}
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the ``STAGES`` to the documents under ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line, and remove its intermediate tables afterwards."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input_root")
    parser.add_argument(
        "output_path", help="where to write the result; it must not exist yet"
    )
    args = parser.parse_args()
    spark = create_session("corpus-pipeline")
    with tidying_up(spark):
        run(spark, args.input_root).write.parquet(args.output_path)


if __name__ == "__main__":
    main()
