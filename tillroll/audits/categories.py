"""Data quality checks on the category lookups: unmapped names and their impact on reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import (
    LINE_AMOUNT,
    SALES_VAT,
    amount,
    money_sum,
    count_measure,
)
from tillroll.operators.aggregates import merge_partials, summarize
from tillroll.operators.joins import first_per_key, match, union_by_name
from tillroll.reports.lookups import Lookup, Lookups
from tillroll.reports.naming import (
    item_totals_by_group,
    totals_by_center,
    totals_by_group,
)
from tillroll.schemas import EXPORT


def unmapped_names(
    lines: DataFrame,
    bills: DataFrame,
    menu: DataFrame,
    pages: DataFrame,
    centers: DataFrame,
    lookups: Lookups,
) -> DataFrame:
    """Return uncategorized group and center names, with the amount the category reports omit."""

    def find_unmapped(totals: DataFrame, lookup: Lookup) -> DataFrame:
        mapped = lookup.shared.dropna(subset=[lookup.category])
        return (
            totals.dropna(subset=[lookup.name])
            .join(mapped, lookup.name, "anti")
            .groupBy(
                F.lit(lookup.title.lower()).alias("lookup"),
                F.col(lookup.name).alias("name"),
            )
            .agg(
                F.count_distinct("branch").alias("branches"),
                F.sum("row_count").alias("row_count"),
                F.min("period").alias("first_period"),
                F.expr(money_sum("amount")).alias("amount"),
            )
        )

    line_measures = [count_measure("row_count"), amount("amount", LINE_AMOUNT)]
    bill_measures = [
        count_measure("row_count"),
        amount("amount", "coalesce(received, 0) + coalesce(taxes, 0)"),
    ]
    groups = find_unmapped(
        totals_by_group(lines, menu, pages, line_measures), lookups.groups
    )
    return groups.unionByName(
        find_unmapped(totals_by_center(bills, centers, bill_measures), lookups.centers)
    )


def suggest_group_names(
    pages: DataFrame, lookup: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match group names missing from the lookup to the closest entry within ``max_edits``.

    Uses Levenshtein distance, ignoring case and surrounding spaces. Ties go to the earlier entry.
    A match can differ in length by at most ``max_edits``, so only those candidates are compared.
    """
    unmatched = (
        pages.filter("page_name IS NOT NULL")
        .join(lookup, "page_name", "anti")
        .groupBy("page_name")
        .agg(F.count_distinct("branch").alias("branches"))
        .withColumn("spelling", F.lower(F.trim("page_name")))
    )
    lengths_sql = f"sequence(length(entry) - {max_edits}, length(entry) + {max_edits})"
    candidates = (
        lookup.dropna(subset=["page_name", "simple_group"])
        .withColumn("entry", F.lower(F.trim("page_name")))
        .withColumnRenamed("page_name", "suggested_name")
        .withColumn("fits_length", F.explode(F.expr(lengths_sql)))
    )
    distance = F.levenshtein("spelling", "entry")
    join_condition = (F.length("spelling") == F.col("fits_length")) & (
        distance <= max_edits
    )
    return first_per_key(
        unmatched.join(candidates, join_condition, "left").withColumn(
            "distance", distance
        ),
        ["page_name", "branches"],
        ["suggested_name", "simple_group", "distance"],
        order="struct(distance, row_no)",
    )


def find_lookup_conflicts(entries: DataFrame, lookups: Lookups) -> DataFrame:
    """Return names that a branch's workbook categorizes differently from the shared lookup.

    Conflicts make a branch's category totals incomparable with other branches'. Each side is a
    sorted list of categories, so duplicate entries, which are double-counted, are also detected.
    """

    def select_shared_entries(lookup: Lookup) -> DataFrame:
        columns = f"{lookup.name} AS name", f"{lookup.category} AS category"
        return lookup.shared.selectExpr(f"'{lookup.title}' AS lookup", *columns)

    categories = F.array_join(F.sort_array(F.collect_list("category")), " + ")
    per_branch = entries.groupBy("branch", "lookup", "name").agg(
        categories.alias("own_categories")
    )
    shared = union_by_name(map(select_shared_entries, lookups)).groupBy(
        "lookup", "name"
    )
    shared = shared.agg(categories.alias("shared_categories"))
    joined = match(per_branch, shared, "name", "inner", scope=["lookup"])
    return joined.filter("own_categories <> shared_categories")


def report_reconciliation(
    lines: DataFrame, menu: DataFrame, pages: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Reconcile each export's source line total with the detail, group and category reports."""
    per_item = summarize(lines, [*EXPORT, "ref_no"], [SALES_VAT])
    source_totals = merge_partials(per_item, EXPORT, [SALES_VAT]).withColumnRenamed(
        "sales_vat", "source_total"
    )
    entry_counts = lookup.dropna(subset=["simple_group"]).groupBy("page_name").count()
    detail = item_totals_by_group(per_item, menu, pages, [SALES_VAT])
    report_totals = summarize(
        match(detail, entry_counts, "page_name", scope=()),
        EXPORT,
        [
            amount("detail_total", "sales_vat"),
            amount(
                "group_total",
                "sales_vat",
                "page_num IS NOT NULL AND page_name IS NOT NULL",
            ),
            amount("uncategorized", "sales_vat", "count IS NULL"),
            amount("category_total", "sales_vat * count"),
        ],
    )
    return source_totals.join(report_totals, list(EXPORT)).selectExpr(
        *EXPORT,
        "source_total",
        "detail_total - source_total AS multiplied",
        "detail_total",
        "detail_total - group_total AS ungrouped",
        "group_total",
        "uncategorized",
        "category_total",
    )
