"""Tests for each stage of the corpus pipeline. The injected texts are synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS

TABLES = ("documents", "labels", "benchmark")
TOXIC, JUNK, COPY, NEAR_COPY, LEAK = range(10_000, 10_005)


@pytest.fixture(scope="module")
def sample(sample_root):
    return {name: pq.read_table(f"{sample_root}/{name}.parquet") for name in TABLES}


def run_stages(spark, monkeypatch, root, tables):
    """Write ``tables`` under ``root``, run the pipeline and return each stage's output."""
    for name, table in tables.items():
        pq.write_table(table, root / f"{name}.parquet")
    stage_outputs = []
    original_materialize = corpus_pipeline.materialize

    def materialize_spy(df):
        stage_outputs.append(original_materialize(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    assert corpus_pipeline.run(spark, str(root)) is stage_outputs[-1]
    return stage_outputs


def test_each_stage_drops_expected_documents(spark, monkeypatch, tmp_path, sample):
    docs, benchmark_items = (
        sample["documents"].to_pylist(),
        sample["benchmark"]["text"].to_pylist(),
    )
    high_quality_ids = {
        row["doc_id"]
        for row in sample["labels"].to_pylist()
        if row["quality"] > row["toxic"]
    }
    text_counts = Counter(doc["text"] for doc in docs)
    clean_texts = {
        doc["doc_id"]: text
        for doc in docs
        if doc["doc_id"] in high_quality_ids
        and text_counts[text := doc["text"]] == 1
        and 1500 < len(text) < 4000
        if not any(item in text for item in benchmark_items)
    }
    first, second, third = list(clean_texts.values())[:3]
    injected_texts = {
        TOXIC: "You stupid worthless idiot, you pathetic clown, " + first[:400],
        JUNK: "!! ".join(second.upper().split()),
        COPY: first,
        NEAR_COPY: f"{second} One more line.",
        LEAK: f"{third[:700]}\n{benchmark_items[0]}",
        **dict(enumerate(EDGE_CASE_TEXTS, 20_000)),
    }
    docs += [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()
    ] + docs[:50]
    table = pa.Table.from_pylist(docs, sample["documents"].schema)
    table = table.append_column("score", table["n_chars"]).append_column(
        "token_ids", table["lang"]
    )
    *filtered_dfs, encoded_df = run_stages(
        spark, monkeypatch, tmp_path, {**sample, "documents": table}
    )

    remaining_ids = {TOXIC, JUNK, COPY, NEAR_COPY, LEAK}
    for stage_df, dropped_ids in zip(
        filtered_dfs, [{TOXIC}, {JUNK}, {COPY, NEAR_COPY}, {LEAK}], strict=True
    ):
        output_ids = [row.doc_id for row in stage_df.select("doc_id").collect()]
        assert stage_df.columns == table.column_names
        assert remaining_ids - set(output_ids) == dropped_ids
        remaining_ids -= dropped_ids
    assert len(clean_texts.keys() & output_ids) > 0.97 * len(clean_texts)
    assert len(set(output_ids)) == len(output_ids)
    rows = encoded_df.select("doc_id", "round_trip").collect()
    assert sorted(rows) == [(doc_id, True) for doc_id in sorted(output_ids)]


def test_empty_tables_produce_empty_corpus(spark, monkeypatch, tmp_path, sample):
    empty_tables = {name: table.schema.empty_table() for name, table in sample.items()}
    assert run_stages(spark, monkeypatch, tmp_path, empty_tables)[-1].isEmpty()
