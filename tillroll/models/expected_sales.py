"""Estimate a branch's expected daily sales from its size and the chain's performance that day.

Expected sales are a branch factor times a date factor, fitted to match the actual sales totals of
every branch and every date (iterative proportional fitting). Given the date factors, each branch
factor depends only on that branch's rows. The driver therefore collects only the date factors, one
per calendar day, and each iteration is one pass over the branches' trading-day patterns.
"""

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.analytics.trends import aggregate_daily_sales
from tillroll.storage import checkpoint

TOLERANCE = 1e-11
MAX_STEPS = 2000

# Anderson acceleration: number of past iterations used, and maximum extrapolation in log space.
_HISTORY_SIZE = 50
_MAX_EXTRAPOLATION = 2.0


def expected_sales(bills: DataFrame) -> DataFrame:
    """Return ``expected`` sales and ``performance`` for each branch-day with positive sales."""
    daily_sales = checkpoint(aggregate_daily_sales(bills).filter("sales > 0"))
    date_totals = sorted(
        daily_sales.groupBy("bill_date").agg(F.sum("sales").cast("double")).collect()
    )
    dates = _array_literal([str(day) for day, _ in date_totals], "array<date>")
    date_index = daily_sales.sparkSession.range(1).select(
        F.posexplode(dates).alias("day", "bill_date")
    )
    daily_sales = daily_sales.join(date_index, "bill_date")
    patterns = checkpoint(
        daily_sales.groupBy("branch")
        .agg(
            F.sort_array(F.collect_list("day")).alias("open"),
            F.sum("sales").alias("sales"),
        )
        .groupBy("open")
        .agg(F.sum("sales").cast("double").alias("sales"))
    )
    log_totals = np.log([total for _, total in date_totals])

    def update_log_factors(log_factors: np.ndarray) -> np.ndarray:
        branch_factor = "sales / aggregate(open, 0D, (sum, day) -> sum + factors[day])"
        factor_sums = (
            patterns.withColumn(
                "factors", _array_literal(np.exp(log_factors).tolist(), "array<double>")
            )
            .selectExpr("open", f"{branch_factor} AS branch_factor")
            .selectExpr("explode(open) AS day", "branch_factor")
            .groupBy("day")
            .agg(F.sum("branch_factor"))
        )
        return log_totals - np.log(
            [total for _, total in sorted(factor_sums.collect())]
        )

    factors = np.exp(find_fixed_point(update_log_factors, np.zeros(len(date_totals))))
    branch_window = Window.partitionBy("branch")
    share = F.col("factor") / F.sum("factor").over(branch_window)
    return (
        daily_sales.withColumn(
            "factor", F.get(_array_literal(factors.tolist(), "array<double>"), "day")
        )
        .withColumn(
            "expected", F.sum("sales").over(branch_window).cast("double") * share
        )
        .selectExpr(
            "branch",
            "bill_date",
            "sales",
            "expected",
            "sales / expected AS performance",
        )
    )


def find_fixed_point(
    update_fn: Callable[[np.ndarray], np.ndarray], point: np.ndarray
) -> np.ndarray:
    """Iterate ``update_fn`` to convergence, extrapolating from previous iterations.

    Plain iteration is slow when branches share few trading days. The extrapolation is Anderson
    acceleration; see Walker and Ni, "Anderson Acceleration for Fixed-Point Iterations" (2011).
    """
    results, residuals = [], []
    for _ in range(MAX_STEPS):
        result = update_fn(point)
        residual = result - point
        if np.abs(residual).max(initial=0) < TOLERANCE:
            return result
        if residuals and np.linalg.norm(residual) > 2 * np.linalg.norm(residuals[-1]):
            results, residuals = [], []
        results = [*results[-_HISTORY_SIZE:], result]
        residuals = [*residuals[-_HISTORY_SIZE:], residual]
        coefficients = np.linalg.lstsq(
            np.diff(residuals, axis=0).T, residual, rcond=1e-10
        )[0]
        extrapolation = -np.diff(results, axis=0).T @ coefficients
        point = result + extrapolation / max(
            1, np.abs(extrapolation).max() / _MAX_EXTRAPOLATION
        )
    raise ArithmeticError(f"the date factors did not settle within {MAX_STEPS} steps")


def _array_literal(values: list, array_type: str) -> Column:
    """Build an array literal from one JSON string rather than element by element."""
    return F.from_json(F.lit(json.dumps(values)), array_type)
