"""Tests for audit and analytics queries on small datasets with hand-computed results."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import build
from tests.support.build import APRIL
from tests.support.compare import assert_same_rows
from tests.support.small_chain import upload_export
from tillroll.cli import run_query
from tillroll.schemas import KINDS, PAGES, SDET, SLS

JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)
LOADED_TABLES = {kind.table for kind in KINDS.values()}


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on tables given as column names and rows, defaulting to branch Quay in April."""

    def run_with_tables(query, **tables):
        for name, (columns, *rows) in tables.items():
            order_col = "rec_no" if name in LOADED_TABLES else "row_no"
            defaults = (
                {"branch": "Quay", "period": APRIL, order_col: n}
                for n in range(len(rows))
            )
            records = [
                base | dict(zip(columns.split(), row))
                for base, row in zip(defaults, rows)
            ]
            build.write_table(tmp_path, name, records)
        return run_query(spark, str(tmp_path), query)

    return run_with_tables


def test_payment_tax_audit(run):
    bills = [
        ("Quay", 1, 112, 12),
        ("Quay", 2, 56, 6),
        ("Quay", 3, 50, 6),
        ("Quay", 4, 9, 0),
    ]
    bills += [("Mill", 1, 100, 12), ("Pier", 1, 5, 1), ("Pier", 1, 5, 1)]
    lines = [
        ("Quay", 1, 100),
        ("Quay", 1, 12),
        ("Quay", 2, 56),
        ("Quay", 3, 56),
        ("Quay", 4, 9),
    ]
    audit = run(
        "payment_tax_audit",
        sls=["branch bill_no received taxes", *bills],
        sdet=["branch bill_no price_paid", *lines, ("Mill", 1, 112), ("Pier", 1, 5)],
    )
    assert_same_rows(
        audit.drop("period"),
        [
            ("Quay", 2, 1, 24, "included", 24),
            ("Mill", 0, 1, 12, "excluded", 0),
            ("Pier", 0, 0, 2, "unknown", 0),
        ],
    )


def test_report_reconciliation(run):
    """Item 2 is duplicated in the menu, item 3 is missing, and Soups maps to two categories."""
    totals = run(
        "report_reconciliation",
        sdet=[
            "ref_no raw_price vat_adj",
            (1, 110, 10),
            (2, 22, 2),
            (3, 3, 0),
            (1, 50, None),
        ],
        menu=["ref_no page_num", (1, 1), (2, 2), (2, 2)],
        pos_pages=["page_num page_name", (1, "Soups"), (2, "Tea")],
        group_lookup=[
            "page_name simple_group",
            ("Soups", "Food"),
            ("Soups", "Hot"),
            ("Tea", None),
        ],
    )
    assert_same_rows(totals, [("Quay", APRIL, 123, 20, 143, 3, 140, 43, 200)])


def test_category_by_channel(run):
    """Bill 1 takes the center of its latest record (Bar), and a null center key never matches."""
    lines = [(1, 1, 11, 1), (1, 9, 5, 0), (2, 1, 7, 0), (None, 1, 2, 0)]
    sales = run(
        "category_by_channel",
        sdet=["bill_no ref_no raw_price vat_adj", *lines],
        sls=["bill_no rev_center", (1, 1), (1, 2), (2, None), (None, 1)],
        menu=["ref_no page_num", (1, 1)],
        pos_pages=["page_num page_name", (1, "Soups")],
        revcent=["rev_center rc_name", (1, "Hall"), (2, "Bar"), (None, "Hall")],
        group_lookup=["page_name simple_group", ("Soups", "Food"), (None, "Other")],
        rc_lookup=["rc_name simple_revcent", ("Hall", "Table"), ("Bar", "Counter")],
    )
    expected = [
        ("Food", "Counter", 1, 10),
        ("Other", "Counter", 1, 5),
        ("Food", None, 2, 9),
    ]
    assert_same_rows(sales.drop("period"), expected)


def test_sales_anomalies(run):
    """With median 100 and median absolute deviation 2, 90 is just within the outlier threshold."""
    mondays = [JANUARY + timedelta(weeks=n) for n in range(8)]
    daily_sales = list(zip(mondays, [111, 90, 98, 98, 99, 101, 102, 102]))
    bills = [
        (branch, day.replace(day=1), day, received)
        for branch, branch_sales in [("Quay", daily_sales), ("Mill", daily_sales[:7])]
        for day, received in branch_sales
    ]
    anomalies = run("sales_anomalies", sls=["branch period bill_date received", *bills])
    assert_same_rows(anomalies, [("Quay", JANUARY, 111, 100.0, 2.0, 5.5)])


def test_price_elasticity(run):
    """Soup's quantity share is 0.64 / price^2. Tea is excluded because it has only one price."""
    lines, menu = [], []
    for n, price in enumerate([1, 2, 4, 8] * 3):
        qty = 64 // price**2
        lines += [(str(n), 1, qty, qty * price), (str(n), 2, 100 - qty, 100 - qty)]
        menu += [(str(n), 1, "Soup"), (str(n), 2, "Tea")]
    elasticities = run(
        "price_elasticity",
        sdet=["branch ref_no quanty raw_price", *lines],
        menu=["branch ref_no descript", *menu],
    )
    assert_same_rows(elasticities, [("Soup", 12, -2.0, math.log(0.64))])


def test_unit_prices_round_half_up_without_overflow(run):
    cent = Decimal("0.01")
    max_amount = Decimal("9999999999999999.99")
    lines = [(JANUARY, 1, 2, 5 * cent), (MARCH, 1, 3, 1), (APRIL, 1, cent, max_amount)]
    changes = run("price_changes", sdet=["period ref_no quanty raw_price", *lines])
    expected = [(3 * cent, 33 * cent), (33 * cent, max_amount * 100)]
    assert_same_rows(changes.select("previous_price", "price"), expected)


def test_sales_by_payment_and_by_group_type(run):
    payments = run(
        "sales_by_payment",
        sls=["pay_type received taxes", (1, 10, 1), (1, None, 2), (7, 5, None)],
        tipopag=["tpago_no tpago_name", (1, "Cash")],
    )
    expected = [(1, "Cash", 2, 10, 3, 13), (7, None, 1, 5, 0, 5)]
    assert_same_rows(payments.drop("branch", "period"), expected)

    group_types = run(
        "sales_by_group_type",
        sdet=[
            "ref_no quanty raw_price vat_adj",
            (1, 2, 22, 2),
            (1, 1, 11, None),
            (9, 1, 5, 1),
        ],
        menu=["ref_no page_num", (1, 1)],
        pos_pages=["page_num page_type", (1, 3)],
        pagetype=["page_type page_desc", (3, "Kitchen")],
    )
    expected = [(3, "Kitchen", 2, 3, 33, 2, 20), (None, None, 1, 1, 5, 1, 4)]
    assert_same_rows(group_types.drop("branch", "period"), expected)


def test_sales_bridge(run):
    """Five units of item 1 cost 16.67 at the March price. Item 2 is lost and item 3 is new."""
    lines = [(JANUARY, 1, 1, 9), (MARCH, 1, 3, 10), (MARCH, 2, 1, 7), (APRIL, 1, 2, 8)]
    lines += [
        (APRIL, 1, 3, 12),
        (APRIL, 3, 1, 4),
        (APRIL, 2, -1, -7),
        (APRIL, None, 1, 1),
    ]
    bridge = run("sales_bridge", sdet=["period ref_no quanty raw_price", *lines])
    assert_same_rows(
        bridge, [("Quay", APRIL, 17, Decimal("3.33"), Decimal("6.67"), 4, 7, 24)]
    )


def test_restated_months(run, tmp_path):
    upload_export(tmp_path, "Quay", "2024-04-07", [5, 3])
    upload_export(tmp_path, "Mill", "2024-04-07", [], only=[PAGES, SLS])
    upload_export(tmp_path, "Pier", "2024-04-07", [2, 3], only=[SDET])
    upload_export(tmp_path, "Unloaded", "2024-04-07", [1])
    groups = {"Quay": "Soups", "Mill": "Broths", "Pier": "Soups", "Silent": "Soups"}
    changes = run(
        "restated_months",
        sdet=[
            "branch ref_no raw_price vat_adj",
            *((branch, 1, 5, 0) for branch in groups),
        ],
        sls=[
            "branch rev_center received taxes",
            *((branch, 1, 5, 1) for branch in groups),
        ],
        menu=["branch ref_no page_num", *((branch, 1, 1) for branch in groups)],
        pos_pages=[
            "branch page_name page_num",
            *((*entry, 1) for entry in groups.items()),
        ],
        revcent=[
            "branch rev_center rc_name",
            *((branch, 1, "Hall") for branch in groups),
        ],
    )
    assert_same_rows(
        changes.drop("period", "number"),
        [
            ("Quay", "ITEM_SALES_GROUP", "Soups", "altered", 5, 8, 3, 0, 3),
            ("Quay", "ITEM_SALES_RC", "Hall", "altered", 6, 8, 3, -1, 2),
            ("Mill", "ITEM_SALES_GROUP", "Broths", "removed", 5, None, -5, 0, -5),
            ("Mill", "ITEM_SALES_GROUP", "Soups", "added", None, 5, 5, 0, 5),
            ("Mill", "ITEM_SALES_RC", "Hall", "removed", 6, None, -5, -1, -6),
        ],
    )
