"""Row numbers and running totals over groups too large for one task.

A window over a whole group sorts that group in a single task. These operators split the ordered
rows into blocks, run the window within each block, and add the preceding blocks' total as an offset.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.operators.joins import TASK_COLUMN, broadcast_if_small, match
from tillroll.session import task_count
from tillroll.storage import checkpoint, materialize

BLOCK_SPAN = 250_000

# Approximate maximum number of rows sorted per task, to avoid spilling.
_TASK_ROWS = 2_000_000

# A block is skewed by duplicates if it averages more than this many rows per number in its span.
_SKEW_FACTOR = 4

Repartitioner = Callable[[DataFrame], DataFrame]


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so each task shuffles few rows per key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= limit)


def running_totals(
    df: DataFrame, by: Sequence[str], order: Sequence[str | Column], **totals: str
) -> DataFrame:
    """For each ``name=expression``, add its sum over the preceding rows of the ``by`` group.

    ``order`` must be unique within a group. The blocks are Spark range partitions, so they are
    evenly sized regardless of the value distribution. Their boundaries are sampled, and the
    checkpoint ensures that both downstream reads see the same ones.
    """
    partitioned = df.repartitionByRange(task_count(df), *by, *order)
    group_key = F.struct(*by) if by else F.lit(0)
    blocks = checkpoint(
        partitioned.withColumns({"_group": group_key, "_range": F.spark_partition_id()})
    )

    preceding_blocks = _preceding_rows_window(["_group"], ["_range"])
    offsets = (
        blocks.groupBy("_group", "_range")
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in totals.items()))
        .select(
            "_group",
            "_range",
            *(
                _sum_over(name, preceding_blocks).alias(f"_before_{name}")
                for name in totals
            ),
        )
    )
    preceding_rows = _preceding_rows_window(["_group", "_range"], order)
    running_sums = (
        (F.col(f"_before_{name}") + _sum_over(expr, preceding_rows)).alias(name)
        for name, expr in totals.items()
    )
    return blocks.join(offsets, ["_group", "_range"]).select(*df.columns, *running_sums)


def number_rows(
    df: DataFrame, by: Sequence[str], order: Sequence[str], block_span: int = BLOCK_SPAN
) -> DataFrame:
    """Add a consecutive, 0-based ``row_no`` within each ``by`` group, sorted by ``order``.

    ``order`` must start with a record number, and ties must be duplicates. A group ends up in one
    partition or in consecutive ones, so it can be written in order without another shuffle.
    """
    blocks = _assign_blocks(df, order, block_span)
    block_sizes = checkpoint(
        blocks.groupBy(*by, "_block").agg(F.count("*").alias("_size"))
    )
    return _number_blocks(blocks, block_sizes, by, order, block_span)


def number_joined_rows(
    df: DataFrame,
    join_keys: Sequence[str],
    join_fn: Callable[[DataFrame], DataFrame],
    by: Sequence[str],
    order: Sequence[str],
    sort_groups: bool = False,
    block_span: int = BLOCK_SPAN,
) -> DataFrame:
    """Compute ``number_rows`` of ``join_fn(df)``, for joins that depend only on ``join_keys``.

    The joins run on per-block key counts. That gives the output block sizes without joining ``df``
    twice, and leaves ``df`` a single join with the key salted by block. If ``df`` already has all
    the ``by`` columns, that join shares its shuffle with the row numbering.
    Only the last of ``join_keys`` may be null. With ``sort_groups``, the groups are also assigned
    to partitions in sorted order.
    """
    *scope, key = join_keys
    blocks = _assign_blocks(df, order, block_span)
    key_counts = materialize(
        join_fn(blocks.groupBy(*join_keys, "_block").agg(F.count("*").alias("_size")))
    )
    block_sizes = key_counts.groupBy(*by, "_block").agg(F.sum("_size").alias("_size"))
    lookup, scope = key_counts.drop("_size"), [*scope, "_block"]

    def copartition_and_join(repartition: Repartitioner) -> DataFrame:
        return match(
            repartition(blocks),
            repartition(lookup),
            key,
            "inner",
            scope=[*scope, TASK_COLUMN, "_start"],
        )

    joined = match(blocks, lookup, key, "inner", scope=scope)
    build_partitioned = copartition_and_join if {*by} <= {*scope} else None
    return _number_blocks(
        joined, block_sizes, by, order, block_span, sort_groups, build_partitioned
    )


def _assign_blocks(df: DataFrame, order: Sequence[str], block_span: int) -> DataFrame:
    return df.withColumn("_block", F.expr(f"{order[0]} div {block_span}"))


def _number_blocks(
    blocks: DataFrame,
    block_sizes: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    block_span: int,
    sort_groups: bool = False,
    build_partitioned: Callable[[Repartitioner], DataFrame] | None = None,
) -> DataFrame:
    """Number the rows in one shuffle, using the precomputed ``block_sizes``.

    Single-block groups are hash-partitioned. Only multi-block groups, or all groups with
    ``sort_groups``, use a partition assignment table. Only skewed groups are pre-aggregated.
    ``build_partitioned`` may produce the partitioned ``blocks`` more cheaply than repartitioning
    them directly.
    """
    group_window = Window.partitionBy(*by)
    block_sizes = block_sizes.withColumns(
        {
            "_start": _sum_over("_size", _preceding_rows_window(by, ["_block"])),
            "_long": F.count("*").over(group_window) > 1,
            "_crowded": F.max("_size").over(group_window) > _SKEW_FACTOR * block_span,
        }
    ).withColumn("_placed", F.lit(sort_groups) | F.col("_long") | F.col("_crowded"))
    agg_exprs = "sum(_size)", "sum(IF(_placed, _size, 0))", "bool_or(_crowded)"
    total_rows, assigned_rows, has_skew = block_sizes.selectExpr(*agg_exprs).first()
    num_partitions = max(task_count(blocks), (total_rows or 0) // _TASK_ROWS)

    partition_id, offset = F.pmod(F.hash(*by), F.lit(num_partitions)), F.lit(0).cast(
        "bigint"
    )
    if assigned_rows:
        totals = running_totals(
            block_sizes.filter("_placed"), [], [*by, "_block"], _before="_size"
        )
        assignments = totals.selectExpr(
            *by,
            "_block",
            "_start",
            "_crowded",
            f"int(_before * {num_partitions} div {assigned_rows}) AS _at",
        )
        assignments = broadcast_if_small(materialize(assignments))
        partition_id, offset = F.coalesce("_at", partition_id), F.coalesce(
            "_start", offset
        )

    def join_assignments(df: DataFrame) -> DataFrame:
        return df.join(assignments, [*by, "_block"], "left") if assigned_rows else df

    def repartition(df: DataFrame) -> DataFrame:
        unskewed = join_assignments(df).filter(
            "_crowded IS NOT TRUE" if has_skew else "true"
        )
        with_partition_id = unskewed.select(
            *df.columns, partition_id.alias(TASK_COLUMN), offset.alias("_start")
        )
        return with_partition_id.repartitionById(num_partitions, TASK_COLUMN)

    columns = blocks.drop("_block").columns
    block_window = Window.partitionBy(TASK_COLUMN, *by, "_block").orderBy(*order)
    row_no = (F.col("_start") + F.row_number().over(block_window) - 1).alias("row_no")
    numbered = (
        build_partitioned(repartition) if build_partitioned else repartition(blocks)
    ).select(*columns, row_no)
    if not has_skew:
        return numbered
    skewed = _number_duplicate_rows(
        join_assignments(blocks).filter("_crowded").select(columns),
        by,
        order,
        block_span,
    )
    combined = numbered.union(skewed)
    return (
        combined.repartitionByRange(num_partitions, *by, "row_no")
        if sort_groups
        else combined
    )


def _number_duplicate_rows(
    df: DataFrame, by: Sequence[str], order: Sequence[str], block_span: int
) -> DataFrame:
    """Number heavily duplicated rows by counting duplicates, then exploding them in chunks."""
    num_partitions = task_count(df)
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    chunks = (
        running_totals(row_counts, by, order, _first="_copies")
        .withColumn("_last", F.expr("_first + _copies - 1"))
        .withColumn("_run", F.explode(F.expr(f"sequence(_first, _last, {block_span})")))
        .repartition(num_partitions, *by, "_run")
    )
    row_numbers = F.expr(f"sequence(_run, least(_run + {block_span} - 1, _last))")
    numbered = chunks.select(*df.columns, F.explode(row_numbers).alias("row_no"))
    return numbered.repartitionByRange(num_partitions, *by, "row_no")


def _preceding_rows_window(
    keys: Sequence[str], order: Sequence[str | Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _sum_over(expr: str, window: WindowSpec) -> Column:
    return F.coalesce(F.expr(f"sum({expr})").over(window), F.lit(0))
