"""Mergeable aggregate measures, including the common ones shared by most reports.

Each measure defines both an initial aggregate and a merge expression, so a job can pre-aggregate
transactions before joining names onto them, or combine the results of separate batches.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line's reported amount. It is null if either operand is null, so compute it before summing.
LINE_AMOUNT = "raw_price - vat_adj"
LINE_AMOUNT_VAT_ADDED = "raw_price + vat_adj"


@dataclass(frozen=True)
class Measure:
    """A named aggregate: ``start`` aggregates source rows, ``merge`` combines partial results."""

    name: str
    start: str
    merge: str


def money_sum(expression: str) -> str:
    """Return SQL for an exact decimal sum that ignores nulls and defaults to 0."""
    return f"CAST(coalesce(sum({expression}), 0) AS decimal(38,2))"


def amount(name: str, expression: str, where: str | None = None) -> Measure:
    """Build a measure for the exact sum of ``expression``, optionally filtered by ``where``."""
    term = f"IF({where}, {expression}, NULL)" if where else expression
    return Measure(name, money_sum(term), money_sum(name))


def count_measure(name: str, where: str | None = None) -> Measure:
    """Build a measure for the row count, optionally filtered by ``where``."""
    count_expr = f"count_if({where})" if where else "count(*)"
    return Measure(name, count_expr, f"coalesce(sum({name}), 0)")


def max_measure(name: str, expression: str) -> Measure:
    """Build a measure for the maximum of ``expression``."""
    return Measure(name, f"max({expression})", f"max({name})")


def ratio(numerator: str, denominator: str) -> Column:
    """Return the unrounded quotient, or null if the denominator is 0."""
    return F.expr(f"try_divide(double({numerator}), double({denominator}))")


def unit_price(total: str, quantity: str) -> Column:
    """Divide a positive total by a positive quantity, rounding half up to the nearest cent.

    Decimal division already rounds, so the remainder is subtracted first to avoid double rounding.
    """
    step = f"{quantity} * 0.01"
    remainder = f"({total}) % ({step})"
    rounded = f"({total} - {remainder}) / {quantity} + IF(2 * ({remainder}) >= {step}, 0.01, 0)"
    return F.expr(f"CAST({rounded} AS decimal(38,2))")


LINE_COUNT = count_measure("lines")
QUANTITY = amount("quantity", "quanty")
SALES_VAT = amount("sales_vat", LINE_AMOUNT)
LINE_TOTALS = (
    amount("sales", "raw_price"),
    amount("taxes", "vat_adj"),
    amount("total", LINE_AMOUNT),
)

TRANSACTION_COUNT = count_measure("trans")
BILL_SALES = amount("sales", "received")
BILL_TOTALS = (TRANSACTION_COUNT, BILL_SALES, amount("taxes", "taxes"))
