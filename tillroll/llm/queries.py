"""Queries that apply the training-data operators to the corpus tables under an input root."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, quality, toxicity
from tillroll.llm.chat import render_per_speaker
from tillroll.llm.decontamination import build_contamination_report, find_overlaps
from tillroll.llm.language_model import score_documents, train_language_model
from tillroll.llm.licenses import find_license_matches
from tillroll.llm.near_duplicates import cluster_near_duplicates
from tillroll.llm.neighbours import find_nearest_neighbours
from tillroll.llm.tables import in_fold, read_corpus_table
from tillroll.llm.token_counts import token_count
from tillroll.llm.vocabularies import read_merge_list, read_ranks, tokenizer_file

TOKEN_COUNT_TOKENIZER_FILE = "byte_bpe_50k.json"
BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 1024


def chat_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Render each conversation once per participant as the assistant, with loss masks."""
    return render_per_speaker(read_corpus_table(spark, root, "conversations"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Find the licenses each document names or quotes, with each match's coverage and span."""
    docs = read_corpus_table(spark, root, "documents")
    return docs.select("doc_id", find_license_matches().alias("matches")).select(
        "doc_id",
        F.sort_array(F.array_distinct("matches.license")).alias("licenses"),
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("best_coverage"),
        "matches",
    )


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Report whether each document overlaps the benchmark, with the matching items and spans."""
    docs = read_corpus_table(spark, root, "documents")
    benchmark = read_corpus_table(spark, root, "benchmark")
    return build_contamination_report(docs, find_overlaps(docs, benchmark))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training."""
    docs = read_corpus_table(spark, root, "documents")
    held_out = in_fold(1, 3)
    model = toxicity.train_toxicity(
        docs, read_corpus_table(spark, root, "labels").filter(~held_out)
    )
    return _predict_with_threshold(
        docs, held_out, toxicity.toxicity_score(model), toxicity.THRESHOLD
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for quality, holding out a fifth of the labels from training."""
    docs = read_corpus_table(spark, root, "documents")
    held_out = in_fold(0, 5)
    model = quality.train_quality_model(
        docs, read_corpus_table(spark, root, "labels").filter(~held_out)
    )
    return _predict_with_threshold(
        docs, held_out, quality.quality_score(model), quality.THRESHOLD
    )


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Label each document with the smallest id in its cluster of exact and near duplicates."""
    clusters = cluster_near_duplicates(read_corpus_table(spark, root, "documents"))
    return clusters.selectExpr(
        "doc_id", "class_id", "doc_id <> class_id AS is_duplicate"
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_corpus_table(spark, root, "embeddings")
    return find_nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, 20)


def token_counts(
    spark: SparkSession, root: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    merges = read_merge_list(tokenizer_file(TOKEN_COUNT_TOKENIZER_FILE, tokenizer_dir))
    counts = read_corpus_table(spark, root, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(merges).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Compute every document's log10 probability, holding out a seventh of them from training."""
    docs = read_corpus_table(spark, root, "documents")
    held_out = in_fold(2, 7)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.expr("pow(10, -score / n_tokens) AS perplexity"),
    )


def bpe_round_trip(
    spark: SparkSession, root: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and of the bytes they decode to."""
    ranks = read_ranks(tokenizer_file(BPE_RANKS_FILE, tokenizer_dir))
    token_ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return byte_bpe.encode(read_corpus_table(spark, root, "documents"), ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids_csv, 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode("token_ids", ranks), 256).alias("decoded_sha256"),
    )


def _predict_with_threshold(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
