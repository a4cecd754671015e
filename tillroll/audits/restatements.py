"""Detect how new uploads would restate the summary reports of an already loaded month."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import amount, max_measure
from tillroll.operators.aggregates import summarize
from tillroll.operators.joins import broadcast_if_small, union_by_name
from tillroll.operators.periods import distinct_periods
from tillroll.reports import sales
from tillroll.reports.layouts import (
    ITEM_SALES_GROUP,
    ITEM_SALES_RC,
    REPORTED_KINDS,
    Report,
)
from tillroll.schemas import EXPORT, SDET, SLS, Kind
from tillroll.sources.completeness import loaded_kinds
from tillroll.sources.dbf_headers import catalog_uploads, current_files, open_files
from tillroll.sources.dbf_records import read_records
from tillroll.storage import materialize

_METRIC_COLUMNS = ("sales", "taxes", "total")
_SUMMARY_BUILDERS = {
    ITEM_SALES_GROUP: lambda *tables: sales.item_sales_group(
        sales.group_totals(*tables)
    ),
    ITEM_SALES_RC: sales.item_sales_rc,
}


def find_restatements(
    uploads: DataFrame, loaded: Mapping[Kind, DataFrame]
) -> DataFrame:
    """Return the group and center summary rows that the current uploads add, remove or alter.

    A current file replaces its export's table of that kind, even if the file is empty; other
    tables are unchanged. Only exports with loaded transactions are compared, and only their files
    are decoded.
    """
    current = materialize(current_files(catalog_uploads(uploads)))
    in_uploaded_period = F.col("period").isin(distinct_periods(current))
    loaded = {kind: loaded[kind].filter(in_uploaded_period) for kind in REPORTED_KINDS}
    loaded_exports = loaded_kinds({kind: loaded[kind] for kind in (SDET, SLS)})
    affected_exports = materialize(loaded_exports.join(current, list(EXPORT), "semi"))
    current = current.select(*EXPORT, "kind", "path")
    current = materialize(current.join(affected_exports, list(EXPORT), "semi"))
    records = materialize(read_records(open_files(uploads, current), REPORTED_KINDS))
    current, affected_exports = broadcast_if_small(current), broadcast_if_small(
        affected_exports
    )

    def filter_by_kind(df: DataFrame, kind: Kind) -> DataFrame:
        return df.filter(F.col("kind") == kind.name)

    def build_summary(report: Report, restated: bool) -> DataFrame:
        def build_input_table(kind: Kind) -> DataFrame:
            df = loaded[kind]
            if restated:
                unchanged = df.join(filter_by_kind(current, kind), list(EXPORT), "anti")
                df = unchanged.unionByName(
                    filter_by_kind(records, kind).select(unchanged.columns)
                )
            return df.join(
                filter_by_kind(affected_exports, report.needs[0]), list(EXPORT), "semi"
            )

        number_column, name_column = report.order
        return _SUMMARY_BUILDERS[report](
            *map(build_input_table, report.needs)
        ).selectExpr(
            *EXPORT,
            f"'{report.name}' AS report",
            f"{number_column} AS number",
            f"{name_column} AS name",
            *_METRIC_COLUMNS,
            f"{restated} AS restated",
        )

    versions = (
        build_summary(report, restated)
        for report in _SUMMARY_BUILDERS
        for restated in (False, True)
    )
    return _diff_versions(union_by_name(versions))


def _diff_versions(versions: DataFrame) -> DataFrame:
    keys = [*EXPORT, "report", "number", "name"]
    measures = [
        max_measure("old_total", "IF(restated, NULL, total)"),
        max_measure("new_total", "IF(restated, total, NULL)"),
        *(
            amount(f"{name}_change", f"IF(restated, {name}, -{name})")
            for name in _METRIC_COLUMNS
        ),
    ]
    change_sql = f"""CASE WHEN old_total IS NULL THEN 'added' WHEN new_total IS NULL THEN 'removed'
        WHEN {" OR ".join(f"{name}_change <> 0" for name in _METRIC_COLUMNS)} THEN 'altered' END"""
    return (
        summarize(versions, keys, measures)
        .selectExpr(
            *keys, f"{change_sql} AS change", *(measure.name for measure in measures)
        )
        .filter("change IS NOT NULL")
    )
