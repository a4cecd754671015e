"""Tests for fuzzy name matching and menu item entity resolution."""

from collections import defaultdict
from functools import cache

from tests.support import build, by_hand
from tests.support.build import APRIL
from tests.support.compare import assert_same_rows
from tillroll.analytics.queries import item_identity
from tillroll.audits.categories import suggest_group_names
from tillroll.audits.queries import lookup_name_suggestions


@cache
def within(a: str, b: str, edits: int) -> bool:
    if edits < 0 or not a or not b:
        return len(a + b) <= edits
    if a[0] == b[0]:
        return within(a[1:], b[1:], edits)
    return any(
        within(x, y, edits - 1) for x, y in [(a[1:], b), (a, b[1:]), (a[1:], b[1:])]
    )


def test_suggests_nearest_lookup_name(spark, root):
    lookup = by_hand.rows_of(root, "group_lookup")
    branches_by_name = defaultdict(set)
    for branch, _, _, _, name, _ in by_hand.rows_of(root, "pos_pages"):
        branches_by_name[name].add(branch)
    expected = []
    for name in branches_by_name.keys() - {None, *(entry[1] for entry in lookup)}:
        candidates = (
            (entry, category, distance)
            for distance in range(3)
            for _, entry, category in sorted(lookup)
            if None not in (entry, category)
            and within(name.strip(" ").lower(), entry.strip(" ").lower(), distance)
        )
        expected.append(
            (name, len(branches_by_name[name]), *next(candidates, [None] * 3))
        )
    assert_same_rows(lookup_name_suggestions(spark, root), expected)


def test_edit_distance_counts_code_points(spark):
    pages = [("A", APRIL, 0, 1, name) for name in ["🍰🍰É", "点心", "é́́"]]
    lookup_df = build.make_table_df(spark, "group_lookup", [(0, "é", "x")])
    suggestions_df = suggest_group_names(
        build.make_table_df(spark, "pos_pages", pages), lookup_df
    )
    distances_df = suggestions_df.select("page_name", "distance")
    assert_same_rows(distances_df, zip((page[-1] for page in pages), [2, 2, None]))


def test_item_identity_links_shared_names_and_renames(spark, root):
    names_by_item = defaultdict(set)
    items_by_name = defaultdict(set)
    for branch, _, _, ref_no, descript, _ in by_hand.rows_of(root, "menu"):
        name = " ".join(filter(None, (descript or "").split(" "))).lower()
        if ref_no is not None:
            names_by_item[branch, ref_no] |= {name} - {""}
            items_by_name[name].add((branch, ref_no))
    expected = []
    for item in names_by_item:
        component, frontier = set(), {item}
        while frontier:
            component |= frontier
            frontier = {
                other
                for node in frontier
                for name in names_by_item[node]
                for other in items_by_name[name]
            } - component
        canonical_name = min(
            (name for node in component for name in names_by_item[node]), default=None
        )
        expected.append(
            (
                *item,
                canonical_name,
                len(component),
                len({branch for branch, _ in component}),
            )
        )
    assert_same_rows(item_identity(spark, root), expected)
