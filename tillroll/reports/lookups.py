"""Lookup tables that map POS menu group and revenue center names to reporting categories."""

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import match
from tillroll.sinks.outputs import Outputs
from tillroll.sources.inputs import read_sheets, read_table
from tillroll.sources.workbooks import (
    GROUP_LOOKUP,
    RC_LOOKUP,
    parse_workbooks,
    unusable_workbooks,
    filter_valid_workbooks,
    extract_workbook_entries,
)
from tillroll.storage import materialize


@dataclass(frozen=True)
class Lookup:
    """Maps the column ``name`` to the column ``category``.

    A branch with a valid workbook in ``workbooks`` uses only that workbook, even if it is empty.
    All other branches fall back to the ``shared`` table.
    """

    title: str
    name: str
    category: str
    shared: DataFrame
    workbooks: DataFrame | None = None

    def categorize(self, df: DataFrame) -> DataFrame:
        """Add the category and ``own_lookup`` columns to ``df``, dropping rows with no category.

        The join on name is exact and null-safe. Duplicate lookup entries produce one row each.
        """
        name_col, category_col = self.name, self.category
        shared_entries = self.shared.select(
            name_col, category_col, F.lit(False).alias("own_lookup")
        )
        if self.workbooks is None:
            return match(df, shared_entries, name_col, scope=()).dropna(
                subset=[category_col]
            )

        workbooks = self.workbooks.filter(F.col("lookup") == self.title)
        override_branches = filter_valid_workbooks(workbooks).select(
            "branch", F.lit(True).alias("own_lookup")
        )
        branch_entries = extract_workbook_entries(workbooks).selectExpr(
            "branch", f"name AS {name_col}", "category AS own"
        )
        df = df.join(override_branches, "branch", "left").fillna({"own_lookup": False})
        df = match(
            match(df, branch_entries, name_col, scope=["branch"]),
            shared_entries,
            name_col,
            scope=["own_lookup"],
        )
        df = df.withColumn(category_col, F.coalesce("own", category_col)).drop("own")
        return df.dropna(subset=[category_col])


def group_lookup(shared_df: DataFrame) -> Lookup:
    """Create the lookup from menu group names to simplified groups."""
    return Lookup(GROUP_LOOKUP, "page_name", "simple_group", shared_df)


def center_lookup(shared_df: DataFrame) -> Lookup:
    """Create the lookup from revenue center names to simplified centers."""
    return Lookup(RC_LOOKUP, "rc_name", "simple_revcent", shared_df)


class Lookups(NamedTuple):
    """The menu group and revenue center lookups."""

    groups: Lookup
    centers: Lookup


def shared_lookups(spark: SparkSession, input_root: str) -> Lookups:
    """Load the lookup tables shared by all branches."""
    return Lookups(
        group_lookup(read_table(spark, input_root, "group_lookup")),
        center_lookup(read_table(spark, input_root, "rc_lookup")),
    )


def branch_lookups(spark: SparkSession, input_root: str, outputs: Outputs) -> Lookups:
    """Load branch workbooks with the shared tables as a fallback. Logs ``unusable_workbooks``."""
    workbooks = materialize(parse_workbooks(read_sheets(spark, input_root)))
    outputs.log("unusable_workbooks", unusable_workbooks(workbooks))
    default_lookups = shared_lookups(spark, input_root)
    return Lookups(
        *(replace(lookup, workbooks=workbooks) for lookup in default_lookups)
    )
