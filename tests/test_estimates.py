"""Check that approximate aggregates stay within their error bounds."""

from bisect import bisect_left, bisect_right

from tests.support.compare import create_database
from tillroll.analytics import queries


def test_distinct_bills_within_five_percent(spark, root):
    counts = create_database(root).sql("""
        SELECT l.period, page_name, grouping(page_name), count(DISTINCT (l.branch, bill_no))
        FROM sdet l
        LEFT JOIN menu m ON m.branch = l.branch AND m.period = l.period
            AND m.ref_no IS NOT DISTINCT FROM l.ref_no
        LEFT JOIN pos_pages p ON p.branch = l.branch AND p.period = l.period
            AND p.page_num IS NOT DISTINCT FROM m.page_num
        WHERE bill_no IS NOT NULL
        GROUP BY l.period, ROLLUP (page_name)""")
    exact_counts = {row[:3]: row[3] for row in counts.fetchall()}
    rows = queries.approx_bills_per_group(spark, root).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        key[:2] for key in exact_counts if key[1] is not None
    )
    for period, name, bills, all_bills, share in rows:
        pairs = (bills, exact_counts[period, name, 0]), (
            all_bills,
            exact_counts[period, None, 1],
        )
        for estimate, exact in pairs:
            assert estimate >= 1 and abs(estimate - exact) <= max(2, 0.05 * exact)
        assert share == bills / all_bills


def test_quantile_rank_error_within_half_percent(spark, root):
    groups = create_database(root).sql("""
        SELECT period, rc_name, list(received ORDER BY received)
        FROM sls JOIN revcent USING (branch, period, rev_center)
        WHERE rc_name IS NOT NULL AND received IS NOT NULL
        GROUP BY ALL""")
    payments = {row[:2]: row[2] for row in groups.fetchall()}
    rows = queries.approx_bill_quantiles(spark, root).collect()
    assert sorted(row[:2] for row in rows) == sorted(payments)
    for period, name, transaction_count, *estimates in rows:
        values = payments[period, name]
        assert transaction_count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            assert estimate in values
            assert (
                bisect_left(values, estimate) <= (quantile + 0.005) * transaction_count
            )
            assert (
                bisect_right(values, estimate) >= (quantile - 0.005) * transaction_count
            )
