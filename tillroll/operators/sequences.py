"""Sequence gap detection and as-of joins, both computed block by block."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import last_per_key, match, union_by_name
from tillroll.storage import materialize


def find_gaps(
    df: DataFrame, by: Sequence[str], sequence_col: str, block_span: int = 1_000_000
) -> DataFrame:
    """Return ``first_missing`` and ``last_missing`` for each gap in a group's ``sequence_col``.

    A gap lies either between two numbers in the same block, or between the maximum of one block
    and the minimum of the next non-empty block.
    """
    numbers = df.filter(f"{sequence_col} IS NOT NULL").selectExpr(
        *by, f"{sequence_col} div {block_span} AS block", f"{sequence_col} AS low"
    )
    point_ranges = numbers.distinct().withColumn("high", F.col("low"))
    block_ranges = numbers.groupBy(*by, "block").agg(
        F.min("low").alias("low"), F.max("low").alias("high")
    )

    def find_range_gaps(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
        prev_high = F.lag("high").over(Window.partitionBy(*keys).orderBy("low"))
        return (
            ranges.withColumn("first_missing", prev_high + 1)
            .filter("first_missing < low")
            .selectExpr(*by, "first_missing", "low - 1 AS last_missing")
        )

    return find_range_gaps(point_ranges, [*by, "block"]).unionByName(
        find_range_gaps(block_ranges, by)
    )


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    output_col: str,
    block_span: int = 10_000,
) -> DataFrame:
    """Join each probe row to the latest earlier event on ``keys``, by ``period`` and ``rec_no``.

    The event's non-key columns are added as the struct ``output_col``, which is null if there is no
    match. Null keys never match. Probes and events are never joined pairwise. Only events in the
    same block as a probe are sorted; every other block is represented by its last event.
    """
    block_id = F.expr(f"rec_no div {block_span}")
    block_keys = [*keys, "period", "_block"]
    value_cols = [
        column for column in events.columns if column not in (*keys, "period")
    ]
    event_struct = F.struct("period", *value_cols)
    probes = materialize(
        probes.withColumns({"_block": block_id, "_probe": F.lit(True)})
    )
    events = events.dropna(subset=list(keys)).withColumn("_block", block_id)

    def get_previous_event(
        partition_cols: Sequence[str], *order: str | Column
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            *order, F.desc_nulls_last("_probe")
        )
        return F.last(output_col, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    probe_blocks = probes.select(*block_keys, "_probe").distinct()
    last_events = last_per_key(events, block_keys, value_cols).withColumn(
        output_col, event_struct
    )
    forward_filled = (
        union_by_name([last_events, probe_blocks])
        .withColumn(output_col, get_previous_event(keys, "period", "_block"))
        .filter(f"_probe AND {output_col} IS NOT NULL")
        .select(*block_keys, output_col)
    )
    in_block_events = match(
        events, probe_blocks, "_block", "semi", scope=[*keys, "period"]
    )
    in_block_events = in_block_events.distinct().withColumn(output_col, event_struct)
    # A forward-filled event has a null rec_no and sorts first; on ties, probes sort before events.
    return (
        union_by_name(
            [
                probes,
                forward_filled,
                in_block_events.select(*block_keys, "rec_no", output_col),
            ]
        )
        .withColumn(
            output_col, get_previous_event(block_keys, F.asc_nulls_first("rec_no"))
        )
        .filter("_probe")
        .drop("_block", "_probe")
    )
