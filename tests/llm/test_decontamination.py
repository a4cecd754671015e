"""Tests for spaced-seed decontamination against a brute-force sliding-window comparison."""

import random
import re
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_sentence,
)
from tests.support.compare import assert_same_rows
from tillroll.llm import decontamination
from tillroll.llm.decontamination import (
    SeedFamily,
    build_contamination_report,
    drop_contaminated,
    find_overlaps,
)


def benchmark(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def substitute_words(words, positions):
    return " ".join("other" if i in positions else word for i, word in enumerate(words))


def find_overlaps_brute_force(texts, items):
    matches = {}
    for doc_id, doc_words in enumerate(map(str.split, texts)):
        for item_id, item_words in enumerate(map(str.split, items)):
            width = min(13, len(item_words))
            for start in range(len(doc_words) - width + 1 if width >= 6 else 0):
                for item_start in range(len(item_words) - width + 1):
                    pairs = zip(
                        doc_words[start : start + width], item_words[item_start:]
                    )
                    mismatches = sum(a != b for a, b in pairs)
                    if mismatches <= (2 if width == 13 else 0):
                        key = doc_id, item_id, start - item_start
                        matches.setdefault(key, []).append(
                            (start, start + width, item_start, mismatches)
                        )
    return [
        (
            doc_id,
            item_id,
            windows[0][0],
            windows[-1][1],
            windows[0][2],
            min(window[3] for window in windows),
        )
        for (doc_id, item_id, _), windows in matches.items()
    ]


def test_matches_at_most_two_substitutions_at_any_position(spark):
    item = generate_words(1, 13)
    position_sets = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    docs = documents(
        spark, [substitute_words(item, positions) for positions in position_sets]
    )
    overlaps_df = find_overlaps(docs, benchmark(spark, [" ".join(item)]))
    expected = [
        (i, 0, 0, 13, 0, len(positions))
        for i, positions in enumerate(position_sets)
        if len(positions) <= 2
    ]
    assert_same_rows(overlaps_df, expected)


@pytest.mark.parametrize("broadcast_seeds", [0, 10_000])
def test_overlaps_match_brute_force(spark, settings, broadcast_seeds):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(2)
    items = [
        generate_words(seed, length)
        for seed, length in enumerate([3, 5, 6, 9, 12, 13, 14, 30, 45])
    ]
    items += [["ha"] * 20, items[-1][10:] + generate_words(50, 5)]

    def generate_text_with_excerpts(seed):
        parts = []
        for item in rng.sample(items, 2):
            excerpt = item[rng.choice([0, 0, 3]) : rng.choice([None, None, -4])]
            positions = rng.sample(range(45), rng.choice([0, 2, 5, 9]))
            parts += [
                generate_sentence(seed, rng.choice([0, 9])),
                substitute_words(excerpt, positions),
            ]
        return " ".join(parts)

    texts, items = [generate_text_with_excerpts(-i) for i in range(1, 120)], [
        " ".join(item) for item in items
    ]
    input_dfs = documents(spark, texts), benchmark(spark, items)
    overlaps_df = find_overlaps(*input_dfs, broadcast_seeds=broadcast_seeds)
    assert_same_rows(overlaps_df, find_overlaps_brute_force(texts, items))


def test_reports_edge_case_rows_and_drops_only_contaminated(spark):
    item = generate_sentence(1, 20)
    reformatted_item = item.upper().replace(" ", ",\n")
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_sentence(2, 200_000)} {reformatted_item}",
        item,
        item,
        item,
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 100, 101, 101, None]
    docs = documents(spark, texts, ids)
    benchmark_df = benchmark(spark, [None, "", "word", item, item], [1, 2, 3, 4, 4])
    overlaps_df = find_overlaps(docs, benchmark_df)

    spans = [(0, 20, 4, 0)]
    contaminated_rows = [
        (100, True, [(200_000, 200_020, 4, 0)]),
        *((doc_id, True, spans) for doc_id in ids[-3:]),
    ]
    clean_rows = [(doc_id, False, []) for doc_id in range(len(EDGE_CASE_TEXTS))]
    assert_same_rows(
        build_contamination_report(docs, overlaps_df), clean_rows + contaminated_rows
    )
    assert_same_rows(drop_contaminated(docs, overlaps_df), docs.where("doc_id < 100"))


def test_empty_tables(spark):
    docs = documents(spark, [generate_sentence(1)])
    empty_df = documents(spark, [])
    assert (
        drop_contaminated(docs, find_overlaps(docs, benchmark(spark, []))).count() == 1
    )
    assert find_overlaps(empty_df, benchmark(spark, [generate_sentence(1)])).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    SeedFamily(masks=("####",))
    with pytest.raises(ValueError, match="would miss"):
        SeedFamily(masks=("#####",))


def test_plans_have_no_python_udfs(spark, monkeypatch, capsys):
    original_materialize = decontamination.materialize
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: df.explain() or original_materialize(df),
    )
    find_overlaps(documents(spark, ["text"]), benchmark(spark, ["item"])).explain()
    assert not re.search("Python|Pandas|MapInArrow", capsys.readouterr().out)
