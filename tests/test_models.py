"""Tests for model invariants, holdout accuracy and reproducibility."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import build
from tests.support.compare import assert_same_rows, create_database
from tillroll.analytics.trends import aggregate_daily_sales
from tillroll.functions.text import normalize_name
from tillroll.models import categories, forecast, queries, segments, suggestions
from tillroll.models.expected_sales import expected_sales
from tillroll.sources.inputs import read_table, read_tables


def make_daily_bills(spark, daily_sales):
    """Build a DataFrame with one bill per (branch, day offset, amount) tuple."""
    dated_sales = [
        (branch, date(2024, 1, 1) + timedelta(n), amount)
        for branch, n, amount in daily_sales
    ]
    rows = [
        {
            "branch": branch,
            "period": day.replace(day=1),
            "bill_date": day,
            "received": amount,
        }
        for branch, day, amount in dated_sales
    ]
    return build.make_table_df(spark, "sls", rows)


def test_expected_sales_preserve_branch_and_date_totals(spark, root):
    fitted_pdf = (
        queries.expected_daily_sales(spark, root).toPandas().astype({"sales": float})
    )
    assert (
        len(fitted_pdf)
        == aggregate_daily_sales(read_table(spark, root, "sls"))
        .where("sales > 0")
        .count()
    )
    for group_col in ("branch", "bill_date"):
        totals_pdf = fitted_pdf.groupby(group_col)[["sales", "expected"]].sum()
        np.testing.assert_allclose(totals_pdf.expected, totals_pdf.sales, rtol=1e-9)
    np.testing.assert_allclose(
        fitted_pdf.performance, fitted_pdf.sales / fitted_pdf.expected
    )


def test_expected_sales_recover_true_factors_with_minimal_date_overlap(spark):
    rng = random.Random(3)
    day_factors = [rng.randint(1, 30) for _ in range(60)]
    daily_sales = [
        (f"branch {n}", day, (n + 1) ** 2 * day_factors[day])
        for n in [*range(12), 20]
        for day in range(2 * n, 2 * n + 3)
    ]
    fitted_rows = expected_sales(make_daily_bills(spark, daily_sales)).collect()
    assert [day.performance for day in fitted_rows] == pytest.approx(
        [1] * len(daily_sales), rel=1e-7
    )


def test_forecast_error_is_comparable_to_weekday_mean_baseline(spark, sample_root):
    daily_sales = aggregate_daily_sales(read_table(spark, sample_root, "sls")).collect()
    test_start = max(day.bill_date for day in daily_sales) - timedelta(13)
    train_sales = defaultdict(list)
    for branch, day, sales in daily_sales:
        if day < test_start:
            train_sales[branch, day.weekday()].append(sales)
    rows = queries.forecast_daily_sales(spark, sample_root).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [day for day in daily_sales if day.bill_date >= test_start],
    )
    forecast_error = sum(abs(float(row.sales) - row.forecast) for row in rows)
    baseline_error = sum(
        abs(float(sales) - fmean(train_sales[b, day.weekday()]))
        for b, day, sales, _ in rows
    )
    assert forecast_error <= 1.05 * baseline_error


def test_forecast_does_not_leak_test_data(spark):
    def run_forecast(test_amount):
        daily_sales = [("old", n, 100 + n + n % 7 * 10) for n in range(70)] + [
            ("young", 69, 40)
        ]
        daily_sales += [
            (b, n, test_amount) for b in ("old", "young", "new") for n in range(70, 84)
        ]
        backtest_df = forecast.forecast_latest_days(
            make_daily_bills(spark, daily_sales)
        )
        return sorted(backtest_df.drop("sales").collect())

    rows = run_forecast(1)
    assert rows == run_forecast(9999)
    assert Counter(row.branch for row in rows) == {"old": 14, "young": 14}
    assert {row.forecast for row in rows if row.branch == "young"} == {40}


def test_forecast_continues_weekly_seasonality(spark):
    bills_df = make_daily_bills(spark, [("Quay", n, 100 + n % 7) for n in range(70)])
    expected = [
        ("Quay", date(2024, 1, 1) + timedelta(n), 100.0 + n % 7) for n in range(70, 84)
    ]
    assert_same_rows(forecast.forecast_coming_days(bills_df), expected)


def test_forecast_weights_days_by_trading_probability(spark):
    daily_sales = [("shut on Mondays", n, 100) for n in range(91) if n % 7]
    daily_sales += [("every other Monday", n, 100) for n in range(91) if n % 14]
    daily_sales += [("gone", n, 100) for n in range(14)] + [("new", 90, 100)]
    forecasts_by_branch = defaultdict(set)
    for branch, day, sales in forecast.forecast_coming_days(
        make_daily_bills(spark, daily_sales)
    ).collect():
        forecasts_by_branch[branch].add((day.weekday() == 0, sales))
    assert forecasts_by_branch == {
        "shut on Mondays": {(True, 0), (False, 100)},
        "every other Monday": {(True, 50), (False, 100)},
        "gone": {(True, 0), (False, 0)},
        "new": {(True, 100), (False, 100)},
    }


def test_category_labels_and_splits(spark, root):
    labels = create_database(root).sql(
        """
        SELECT descript, simple_group
        FROM menu
        LEFT JOIN pos_pages USING (branch, period, page_num)
        LEFT JOIN group_lookup USING (page_name)
        WHERE descript <> ''
        GROUP BY descript, simple_group
        QUALIFY row_number() OVER (
            PARTITION BY descript ORDER BY count(simple_group) DESC, simple_group) = 1"""
    )
    expected = [
        (
            name,
            label,
            "unlabelled" if label is None else "train" if len(name) % 5 else "test",
        )
        for name, label in labels.fetchall()
    ]
    tables = read_tables(spark, root, "menu", "pos_pages", "group_lookup")
    assert_same_rows(categories.labelled_names(*tables), expected)


def test_category_accuracy_on_held_out_names(spark, sample_root):
    rows = queries.suggest_item_category(spark, sample_root).collect()
    assert {row.predicted for row in rows} <= {
        row.label for row in rows if row.split == "train"
    }
    assert (
        fmean(row.predicted == row.label for row in rows if row.split == "test") > 0.8
    )


def test_categories_come_from_training_labels_only(spark):
    rows = [
        ("Leek Soup", "Food", "train"),
        ("Tea", "Drink", "test"),
        ("?", None, "unlabelled"),
    ]
    names_df = spark.createDataFrame(
        rows, "descript string, label string, split string"
    )
    assert {
        row.predicted for row in categories.suggest_categories(names_df).collect()
    } == {"Food"}


def test_segments_converge_with_low_inertia(spark, sample_root):
    tables = read_tables(
        spark, sample_root, "sdet", "menu", "pos_pages", "group_lookup"
    )
    branches = sorted(segments.category_profiles(*tables).collect())
    profiles = np.array([branch.profile for branch in branches])
    rows = sorted(queries.branch_segments(spark, sample_root).collect())
    assignments = np.array([row.segment for row in rows])
    assert set(assignments) == set(range(5))

    centroids = np.array(
        [profiles[assignments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    np.testing.assert_allclose(profiles.sum(axis=1), 1)
    np.testing.assert_allclose(
        [row.distance for row in rows], distances.min(axis=1), atol=1e-9
    )
    total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert sum(row.distance**2 for row in rows) < total_sum_of_squares / 2


@pytest.mark.parametrize("distinct", [1, 3, 5, 40])
def test_segments_are_nonempty_and_independent_of_partitioning(spark, distinct):
    shares = [n / 40 for n in range(distinct)] + [0.0] * 200
    rows = [(f"branch {n}", 1, [share, 1 - share]) for n, share in enumerate(shares)]
    profiles_df = spark.createDataFrame(
        rows, "branch string, lines long, profile array<double>"
    )
    assignments = segments.segment_branches(profiles_df).collect()
    assert len({row.segment for row in assignments}) == min(distinct, 5)
    assert_same_rows(segments.segment_branches(profiles_df.repartition(3)), assignments)


def test_suggestions_beat_popularity_baseline_on_held_out_dishes(spark, large_root):
    lines_df, menu_df = read_tables(spark, large_root, "sdet", "menu")
    holdout_condition = F.pmod(F.xxhash64("branch", "dish"), 5) == 0
    shares_df = suggestions.dish_shares(lines_df, menu_df).withColumn(
        "hidden", holdout_condition
    )
    train_menu_df = menu_df.withColumn("dish", normalize_name("descript")).where(
        ~holdout_condition
    )
    rows = suggestions.suggest_dishes(
        shares_df.where(~holdout_condition), train_menu_df
    ).collect()

    offered = {
        tuple(row)
        for row in train_menu_df.select("branch", "dish").distinct().collect()
    }
    branches = {branch for branch, _ in offered}
    assert sorted(row[:2] for row in rows) == sorted(
        (b, n) for b in branches for n in range(1, 6)
    )
    suggested = {(row.branch, row.dish) for row in rows}
    assert not suggested & offered

    held_out, popularity = set(), Counter()
    for branch, dish, share, is_held_out in shares_df.collect():
        if is_held_out:
            held_out.add((branch, dish))
        else:
            popularity[dish] += share
    ranking = [dish for dish, _ in popularity.most_common()]
    baseline = {
        p
        for b in branches
        for p in [(b, d) for d in ranking if (b, d) not in offered][:5]
    }
    assert len(suggested & held_out) > 1.3 * len(baseline & held_out)


@pytest.mark.parametrize("others", [100, 5000])
def test_niche_dish_is_suggested_regardless_of_chain_size(spark, others):
    rng = random.Random(1)
    menus = (rng.sample(range(50), 5) for _ in range(others))
    rows = [
        (f"other {n}", f"dish {dish}", 0.2)
        for n, menu in enumerate(menus)
        for dish in menu
    ]
    rows += [
        (f"japanese {n}", dish, 0.5) for n in range(10) for dish in ("sushi", "ramen")
    ]
    rows.append(("sushi bar", "sushi", 1.0))
    shares_df = spark.createDataFrame(rows, ["branch", "dish", "share"])
    suggestions_df = suggestions.suggest_dishes(
        shares_df, shares_df.withColumnRenamed("dish", "descript")
    )
    assert (
        suggestions_df.where("branch = 'sushi bar' AND place = 1").first().dish
        == "ramen"
    )
