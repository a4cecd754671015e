"""Test the generic operators against brute-force results, using small blocks to hit boundaries."""

import random
from collections import Counter
from datetime import date
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from tillroll.operators.components import connected_components
from tillroll.operators.itemsets import frequent_itemsets, weighted_baskets
from tillroll.operators.joins import match
from tillroll.operators.ordering import number_joined_rows, number_rows, running_totals
from tillroll.operators.sequences import asof_join, find_gaps


@pytest.fixture
def chance():
    return random.Random(7)


def get_max_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("copies_of_one_row", [0, 3000])
def test_row_numbering_is_consecutive_ordered_and_balanced(
    spark, chance, copies_of_one_row
):
    rows = [("hot", chance.randrange(-500, 4000)) for _ in range(3000)]
    rows += [("cold", 3), ("cold", 3), ("cold", 2**62)] + [
        ("hot", 77)
    ] * copies_of_one_row
    df = spark.createDataFrame(rows, "key string, rec_no long")
    result = number_rows(df, ["key"], ["rec_no"], block_span=50)

    groups = ([row for row in sorted(rows) if row[0] == key] for key in ("cold", "hot"))
    expected = [(*row, n) for group in groups for n, row in enumerate(group)]
    assert [
        tuple(r) for r in result.sortWithinPartitions("key", "row_no").collect()
    ] == expected
    assert get_max_partition_share(result) < 0.25


@pytest.mark.parametrize("entries_of_one_key", [2, 300])
def test_row_numbering_accounts_for_join_fanout(spark, chance, entries_of_one_key):
    rows = [("hot", n, chance.choice([1, 1, 2, 3, None])) for n in range(200)]
    entries = [
        ("hot", item, n) for n, item in enumerate([1, None, *[2] * entries_of_one_key])
    ]
    lookup_df = spark.createDataFrame(entries, "key string, item long, entry long")
    result = number_joined_rows(
        spark.createDataFrame(rows, "key string, rec_no long, item long"),
        ["key", "item"],
        lambda df: match(df, lookup_df, "item", scope=["key"]),
        by=["key"],
        order=["rec_no", "entry"],
        block_span=20,
    )
    joined = [
        (*r, e) for r in rows for e in [e[2] for e in entries if e[1] == r[2]] or [None]
    ]
    assert_same_rows(result, [(*row, n) for n, row in enumerate(joined)])


@pytest.mark.parametrize("by", [["key"], []])
def test_running_totals(spark, chance, by):
    rows = [
        (chance.choice("aaab"), chance.choice([5, 5, 5, n]), n) for n in range(2000)
    ]
    df = spark.createDataFrame(rows, "key string, size long, id long")
    totals = running_totals(df, by, [F.desc("size"), "id"], place="1", ahead="size")

    expected = []
    for keys in ["a", "b"] if by else ["ab"]:
        group = sorted(
            (row for row in rows if row[0] in keys), key=lambda row: (-row[1], row[2])
        )
        prefix_sums = accumulate((row[1] for row in group), initial=0)
        expected += [
            (*row, n, total) for n, (row, total) in enumerate(zip(group, prefix_sums))
        ]
    assert_same_rows(totals, expected)


def test_find_gaps_across_blocks(spark, chance):
    numbers = [chance.randrange(-100, 300) for _ in range(300)] + [10**15]
    df = spark.createDataFrame(
        [("a", n) for n in [*numbers, None]], "key string, n long"
    )
    adjacent_pairs = pairwise(sorted(set(numbers)))
    expected = [
        ("a", low + 1, high - 1) for low, high in adjacent_pairs if high > low + 1
    ]
    assert_same_rows(find_gaps(df, ["key"], "n", block_span=7), expected)


def test_asof_join_across_blocks_and_months(spark, chance):
    def generate_rows(count):
        keys = [1, 1, 1, 2, 3, None]
        months = [date(2024, month, 1) for month in (1, 2, 4)]
        return [
            tuple(map(chance.choice, (keys, months, range(60)))) for _ in range(count)
        ]

    probes = generate_rows(150)
    events = generate_rows(90)
    schema = "key long, period date, rec_no long"
    dfs = (spark.createDataFrame(rows, schema) for rows in (probes, events * 2))
    result = asof_join(*dfs, ["key"], "event", block_span=5)

    def find_previous_event(probe):
        positions = (event[1:] for event in events if probe[0] and event[0] == probe[0])
        return max(
            (position for position in positions if position < probe[1:]), default=None
        )

    assert_same_rows(result, [(*probe, find_previous_event(probe)) for probe in probes])


def test_connected_components_of_chain_star_and_ring(spark, chance):
    nodes = chance.sample(range(10_000), 700)
    chain = nodes[:400]
    star = nodes[400:690]
    ring = nodes[690:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(ring + ring),
    ]
    expected = [
        (n, min(group))
        for group in (chain, star, ring)
        for n in group
        if n != min(group)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )


def make_baskets_df(spark, baskets):
    rows = [(scope, n, items) for n, (scope, items) in enumerate(baskets)]
    df = spark.createDataFrame(rows, "scope string, basket long, items array<long>")
    basket_items = df.select("scope", "basket", F.explode("items").alias("item"))
    return weighted_baskets(basket_items, ["scope"], ["basket"], "item")


def find_itemsets_brute_force(baskets, min_baskets, size):
    counts = Counter(
        (scope, subset)
        for scope, items in baskets
        for subset in combinations(sorted(items), size)
    )
    return [
        (scope, list(items), n)
        for (scope, items), n in counts.items()
        if n >= min_baskets
    ]


@pytest.mark.parametrize("min_baskets", [1, 5, 70])
def test_frequent_itemsets(spark, chance, min_baskets):
    baskets = [
        (chance.choice("aaab"), chance.sample(range(11), chance.randint(2, 11)))
        for _ in range(420)
    ]
    levels = frequent_itemsets(
        make_baskets_df(spark, baskets), ["scope"], min_baskets, max_size=4
    )
    for size, level in enumerate(levels, 1):
        expected = find_itemsets_brute_force(baskets, min_baskets, size)
        assert expected
        assert_same_rows(level, expected)


def test_large_baskets_are_counted_without_pair_expansion(spark):
    """Expanding the four large baskets would yield five billion pairs."""
    items = list(range(50_000))
    baskets = [("a", items)] * 4 + [
        ("a", items[n : n + 2]) for n in range(0, len(items), 2)
    ]
    pairs = frequent_itemsets(
        make_baskets_df(spark, baskets), ["scope"], 5, max_size=2
    )[1]
    assert_same_rows(pairs, [(*basket, 5) for basket in baskets[4:]])
