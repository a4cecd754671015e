"""Test report business rules on datasets small enough to verify by hand."""

from decimal import Decimal

import pytest

from tests.support import build, expected
from tests.support.build import APRIL
from tests.support.compare import assert_matches_sql, assert_same_rows
from tillroll.reports import layouts, queries, sales
from tillroll.reports.lookups import Lookups, center_lookup, group_lookup
from tillroll.schemas import MENU, PAGES, REVCENT, SDET, SLS

# Branch, item, amount and tax.
LINES = [
    ("A", 10, 112, 12),
    ("A", 11, 56, 6),
    ("A", 10, 112, None),
    ("A", 99, 40, 4),
    ("A", 12, None, None),
    ("A", None, 10, 1),
    ("A", 11, -28, -3),
    ("B", 10, 224, 24),
]
# Branch, revenue center, payment and taxes.
BILLS = [
    ("A", 1, 168, 18),
    ("A", 1, None, 4),
    ("A", 2, 10, 1),
    ("A", 7, -28, -3),
    ("B", 1, 224, 24),
]
ITEMS = [
    ("A", 10, "Pancakes", 1),
    ("A", 11, "Café latte", 2),
    ("A", 12, "Rosé", 3),
    ("A", None, "Open item", 2),
    ("B", 10, "Croissant", 1),
]
GROUPS = [
    ("A", 1, "Breakfast"),
    ("A", 2, "Coffee"),
    ("A", 3, "Wine"),
    ("B", 1, "Pastries"),
]
CENTERS = [("A", 1, "Dine In"), ("A", 2, "Take Out"), ("B", 1, "Delivery")]
GROUP_LOOKUP = [
    (0, "Breakfast", "Food"),
    (1, "Coffee", "Drinks"),
    (2, "Pastries", "Food"),
    (3, "Pastries", "Bakery"),
    (4, None, "Unassigned"),
]
CENTER_LOOKUP = [(0, "Dine In", "On premise"), (1, "Delivery", "Off premise")]


@pytest.fixture(scope="module")
def reports(spark):
    def make_table(kind, rows, columns):
        names = ["branch", *columns.split()]
        records = (
            dict(zip(names, row), period=APRIL, rec_no=n) for n, row in enumerate(rows)
        )
        return kind, build.make_table_df(spark, kind.table, records)

    tables = [
        make_table(SDET, LINES, "ref_no raw_price vat_adj"),
        make_table(SLS, BILLS, "rev_center received taxes"),
        make_table(MENU, ITEMS, "ref_no descript page_num"),
        make_table(PAGES, GROUPS, "page_num page_name"),
        make_table(REVCENT, CENTERS, "rev_center rc_name"),
    ]
    lookups = Lookups(
        group_lookup(build.make_table_df(spark, "group_lookup", GROUP_LOOKUP)),
        center_lookup(build.make_table_df(spark, "rc_lookup", CENTER_LOOKUP)),
    )
    results = sales.all_reports(dict(tables), lookups)
    return {
        report.name: (result.rows() if report.is_detail else result).drop(
            "period", "own_lookup"
        )
        for report, result in results.items()
    }


def test_detail_reports_keep_unmatched_rows_and_use_null_safe_joins(reports):
    lines = reports["GROUP_SALES"].orderBy("rec_no").collect()
    assert [line.sales_vat for line in lines] == [100, 50, None, 36, None, 9, -25, 200]
    assert [lines[n].descript for n in (3, 5, 7)] == [None, "Open item", "Croissant"]
    bills = reports["RC_SALES"].orderBy("rec_no").collect()
    assert [bill.rc_name for bill in bills] == [
        "Dine In",
        "Dine In",
        "Take Out",
        None,
        "Delivery",
    ]


def test_group_total_skips_null_tax_lines_and_defaults_to_zero(reports):
    assert_same_rows(
        reports["ITEM_SALES_GROUP"],
        [
            ("A", 1, "Breakfast", 224, 12, 100),
            ("A", 2, "Coffee", 38, 4, 34),
            ("A", 3, "Wine", 0, 0, 0),
            ("B", 1, "Pastries", 224, 24, 200),
        ],
    )


def test_average_includes_bills_with_null_payment(reports):
    assert_same_rows(
        reports["ITEM_SALES_RC"],
        [
            ("A", 1, "Dine In", 2, 2, 168, 22, 190, 84.0, 84.0),
            ("A", 2, "Take Out", 1, 1, 10, 1, 11, 10.0, 10.0),
            ("B", 1, "Delivery", 1, 1, 224, 24, 248, 224.0, 224.0),
        ],
    )


def test_duplicate_lookup_names_count_twice_and_unmatched_names_are_dropped(reports):
    assert_same_rows(
        reports["SUMIF_RC"], [("A", "On premise", 190), ("B", "Off premise", 248)]
    )
    assert_same_rows(
        reports["SUMIF_GRP"],
        [
            ("A", "Drinks", 34),
            ("A", "Food", 100),
            ("A", "Unassigned", 36),
            ("B", "Bakery", 200),
            ("B", "Food", 200),
        ],
    )


def test_max_amounts_sum_without_precision_loss(spark):
    amount = Decimal("9999999999999999.99")
    bill = {
        "branch": "A",
        "period": APRIL,
        "rev_center": 1,
        "received": amount,
        "taxes": amount,
    }
    centers = build.make_table_df(spark, "revcent", [("A", APRIL, 0, 1, "Hall")])
    summary = sales.item_sales_rc(
        build.make_table_df(spark, "sls", [bill] * 300), centers
    )
    assert summary.first().total == 600 * amount


def test_staged_group_sales_with_vat_added(spark, root, tmp_path):
    expected.load_staged(root, layouts.GROUP_SALES.needs, tmp_path)
    statement = """
        SELECT l.branch, l.period, l.rec_no AS row_no, ord_date, l.ref_no, descript, m.page_num,
            page_name, raw_price + vat_adj AS sales_vat
        FROM sdet l
        LEFT JOIN menu m ON m.branch = l.branch AND m.period = l.period
            AND m.ref_no IS NOT DISTINCT FROM l.ref_no
        LEFT JOIN pos_pages p ON p.branch = l.branch AND p.period = l.period
            AND p.page_num IS NOT DISTINCT FROM m.page_num"""
    lines = queries.staged_group_sales_vat_added(spark, root)
    assert assert_matches_sql(lines, statement, tmp_path) > 0
