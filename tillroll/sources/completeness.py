"""Check which exports contain every file kind that a job requires."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import union_by_name
from tillroll.schemas import EXPORT, Kind


def loaded_kinds(tables: Mapping[Kind, DataFrame]) -> DataFrame:
    """Return one row per export and ``kind`` present in ``tables``, representing its source file."""
    return union_by_name(
        table.select(*EXPORT, F.lit(kind.name).alias("kind"))
        for kind, table in tables.items()
    ).distinct()


def missing_kinds(required_kinds: Iterable[Kind], usable: str = "true") -> Column:
    """Build an aggregate of the required kinds with no ``usable`` file, sorted and comma-joined."""
    required_names = F.lit(sorted(kind.name for kind in required_kinds))
    present_names = F.expr(f"collect_set(IF({usable}, kind, NULL))")
    return F.array_join(F.array_except(required_names, present_names), ",").alias(
        "missing_kinds"
    )


def find_missing_kinds(
    files: DataFrame, required_kinds: Iterable[Kind], usable: str = "true"
) -> DataFrame:
    """Compute ``missing_kinds`` for each export with a file. Unrecognized files have no export."""
    return (
        files.filter("kind IS NOT NULL")
        .groupBy(*EXPORT)
        .agg(missing_kinds(required_kinds, usable))
    )


def complete_exports(completeness_df: DataFrame) -> DataFrame:
    """Return the exports that have every required kind."""
    return completeness_df.filter("missing_kinds = ''").select(*EXPORT)


def incomplete_exports(completeness_df: DataFrame) -> DataFrame:
    """Return the exports that lack a required kind, with their ``missing_kinds``."""
    return completeness_df.filter("missing_kinds <> ''")
