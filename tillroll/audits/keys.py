"""Referential integrity and key uniqueness checks on the POS tables."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import match, union_by_name
from tillroll.schemas import (
    EXPORT,
    MENU,
    PAGES,
    PAGETYPE,
    REVCENT,
    SDET,
    SLS,
    TIPOPAG,
    Kind,
)


class ForeignKey(NamedTuple):
    """A reference from ``column`` of the ``source`` table to the first column of ``target``."""

    source: Kind
    column: str
    target: Kind


REPORT_FOREIGN_KEYS = (
    ForeignKey(SDET, "ref_no", MENU),
    ForeignKey(MENU, "page_num", PAGES),
    ForeignKey(SLS, "rev_center", REVCENT),
)
FOREIGN_KEYS = (
    *REPORT_FOREIGN_KEYS,
    ForeignKey(SDET, "bill_no", SLS),
    ForeignKey(PAGES, "page_type", PAGETYPE),
    ForeignKey(SLS, "pay_type", TIPOPAG),
)


def find_orphan_keys(tables: Mapping[Kind, DataFrame]) -> DataFrame:
    """Count rows whose key is null or missing from the target table, per foreign key and export."""

    def union_key_values(fk: ForeignKey) -> DataFrame:
        label_sql = f"'{fk.source.table}.{fk.column}' AS link"
        source_keys = tables[fk.source].selectExpr(
            label_sql, *EXPORT, f"{fk.column} AS number", "1 AS use"
        )
        target_keys = tables[fk.target].selectExpr(
            label_sql, *EXPORT, f"{fk.target.columns[0]} AS number"
        )
        return union_by_name([source_keys, target_keys])

    key_counts = (
        union_by_name(map(union_key_values, FOREIGN_KEYS))
        .groupBy("link", *EXPORT, "number")
        .agg(
            F.count("use").alias("uses"),
            F.expr("number IS NOT NULL AND count(use) = count(*) AS orphan"),
        )
    )
    return (
        key_counts.filter("uses > 0")
        .groupBy("link", *EXPORT)
        .agg(
            F.sum("uses").alias("row_count"),
            F.expr("sum(IF(number IS NULL, uses, 0)) AS null_rows"),
            F.expr("sum(IF(orphan, uses, 0)) AS orphan_rows"),
            F.count_if("orphan").alias("orphan_numbers"),
        )
    )


def find_duplicate_keys(tables: Mapping[Kind, DataFrame]) -> DataFrame:
    """Return duplicate dimension keys, including null, and the extra rows from join fan-out."""

    def find_target_duplicates(fk: ForeignKey) -> DataFrame:
        key_column, *attributes = fk.target.columns
        grouped = tables[fk.target].groupBy(
            *EXPORT, F.col(key_column).alias("number"), *attributes
        )
        duplicates = (
            grouped.count()
            .groupBy(*EXPORT, "number")
            .agg(F.sum("count").alias("copies"), F.expr("count(*) > 1 AS conflicting"))
            .filter("copies > 1")
        )
        ref_counts = (
            tables[fk.source].groupBy(*EXPORT, F.col(fk.column).alias("number")).count()
        )
        return match(duplicates, ref_counts, "number").selectExpr(
            f"'{fk.target.table}' AS list_name",
            *duplicates.columns,
            "coalesce(count, 0) AS referring_rows",
            "coalesce(count, 0) * (copies - 1) AS extra_rows",
        )

    return union_by_name(map(find_target_duplicates, REPORT_FOREIGN_KEYS))
