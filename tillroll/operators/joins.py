"""Joins scoped to an export, following the join semantics of the reports."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import EXPORT, NUMBER
from tillroll.session import source_bytes, task_count
from tillroll.storage import materialize

# Broadcast limit for narrow rows (a few numbers or a path): 50 to 150 MB as a hash table.
MAX_BROADCAST_ROWS = 1_000_000

# Lookup tables repeat from month to month, so their hash tables are about 50 times their file size.
SMALL_FILE_BYTES = 512 << 10

# Target on-disk bytes of a large lookup table per task when joining totals to it.
LIST_SHARE_BYTES = 256 << 10

# Column holding the ID of the partition, and so the task, that a row is assigned to.
TASK_COLUMN = "_task"

# Target rows per task. Exports with more rows are never assigned to a single task.
TASK_ROWS = 1_000_000


def match(
    rows: DataFrame,
    entries: DataFrame,
    key: str,
    how: str = "left",
    *,
    scope: Sequence[str] = EXPORT,
    nulls_match: bool = True,
) -> DataFrame:
    """Join ``rows`` to ``entries`` on ``key`` and the ``scope`` columns.

    The defaults follow the reports: a null-safe left join in which duplicate keys in ``entries``
    fan out. The result has one copy of the join keys.

    Branch lookup tables grow with the chain, so Spark may broadcast them only while they are small.
    Beyond that it shuffles and splits skewed partitions. Splitting requires that the join share no
    shuffle with an aggregate, which always holds for a null-safe join. If the scope includes
    ``TASK_COLUMN``, the sides are already co-partitioned and are joined without another shuffle.
    """
    if TASK_COLUMN in scope:
        entries = entries.hint("shuffle_hash")
    elif "branch" in scope:
        entries = shuffle_if_large(entries)
    if not nulls_match:
        entries = entries.filter(f"{key} IS NOT NULL")
    aliases = {name: f"_entry_{name}" for name in (*scope, key)}
    conditions = [f"{name} = {aliases[name]}" for name in scope] + [
        f"{key} <=> {aliases[key]}"
    ]
    joined = rows.join(
        entries.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*aliases.values())


def join_totals(totals: DataFrame, entries: DataFrame, key: str) -> DataFrame:
    """Apply ``match`` to totals aggregated per export and numeric ``key``, which have no hot keys.

    With the session's fixed shuffle partition count, partitions would grow with the lookup table.
    Here the partition count scales instead, so each task sorts a roughly constant amount of data.
    """
    size_bytes = source_bytes(entries)
    if size_bytes <= SMALL_FILE_BYTES:
        return match(totals, entries, key)
    num_partitions = max(task_count(totals), size_bytes // LIST_SHARE_BYTES)
    partition_id = F.pmod(
        F.hash(*EXPORT, F.col(key).cast(NUMBER)), F.lit(num_partitions)
    )
    totals, entries = (
        df.withColumn(TASK_COLUMN, partition_id).repartitionById(
            num_partitions, TASK_COLUMN
        )
        for df in (totals, entries)
    )
    # Unlike a hash join, a sort-merge join can spill if a lookup key is heavily duplicated.
    return match(totals.hint("merge"), entries, key, scope=(*EXPORT, TASK_COLUMN)).drop(
        TASK_COLUMN
    )


def join_within_exports(
    join_fn: Callable[..., DataFrame], *tables: DataFrame
) -> DataFrame:
    """Run ``join_fn(*tables, scope=...)``, whose join and grouping keys must all include ``scope``.

    Unless all but the first table are small enough to broadcast, the tables are co-partitioned by
    export once, so ``join_fn`` needs no further shuffle. Exports too large for one partition are
    joined separately and shuffled on the join keys.
    """
    if max(map(source_bytes, tables[1:])) <= SMALL_FILE_BYTES:
        return join_fn(*tables, scope=EXPORT)
    export_sizes = materialize(
        union_by_name(df.select(*EXPORT) for df in tables).groupBy(*EXPORT).count()
    )
    total_rows, max_export_rows = export_sizes.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    num_partitions = max(task_count(tables[0]), total_rows // TASK_ROWS)

    def copartition_and_join(dfs: Iterable[DataFrame]) -> DataFrame:
        partition_id = F.pmod(F.hash(*EXPORT), F.lit(num_partitions))
        partitioned = (
            df.withColumn(TASK_COLUMN, partition_id).repartitionById(
                num_partitions, TASK_COLUMN
            )
            for df in dfs
        )
        return join_fn(*partitioned, scope=(*EXPORT, TASK_COLUMN)).drop(TASK_COLUMN)

    if max_export_rows <= TASK_ROWS:
        return copartition_and_join(tables)
    large_exports = F.broadcast(export_sizes.filter(F.col("count") > TASK_ROWS))
    small_joined = copartition_and_join(
        df.join(large_exports, list(EXPORT), "anti") for df in tables
    )
    large_joined = join_fn(
        *(df.join(large_exports, list(EXPORT), "semi") for df in tables), scope=EXPORT
    )
    return small_joined.unionByName(large_joined)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a narrow, materialized table for broadcast up to ``max_rows``; larger ones shuffle."""
    return F.broadcast(df) if df.count() <= max_rows else df


def shuffle_if_large(df: DataFrame) -> DataFrame:
    """Keep Spark from broadcasting a table that only looks small because it compresses well."""
    return df.hint("merge") if source_bytes(df) > SMALL_FILE_BYTES else df


def first_per_key(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], order: str = "rec_no"
) -> DataFrame:
    """Return ``columns`` of the row with the lowest ``order`` per key. Ties must be duplicates."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"min_by({c}, {order}) AS {c}") for c in columns)
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], order: str = "rec_no"
) -> DataFrame:
    """Return ``columns`` of the row with the highest ``order`` per key. Ties must be duplicates."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"max_by({c}, {order}) AS {c}") for c in columns)
    )


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
