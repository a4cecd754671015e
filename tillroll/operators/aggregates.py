"""Two-stage aggregation: aggregate source rows, then merge the partial aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import Measure

Keys = Sequence[str | Column]


def summarize(df: DataFrame, keys: Keys, measures: Sequence[Measure]) -> DataFrame:
    """Aggregate source rows into one row of measures per key."""
    return df.groupBy(*keys).agg(*(F.expr(f"{m.start} AS {m.name}") for m in measures))


def merge_partials(
    partials: DataFrame, keys: Keys, measures: Sequence[Measure]
) -> DataFrame:
    """Merge partial aggregates into one row of measures per key."""
    return partials.groupBy(*keys).agg(*_merge_expressions(measures))


def subtotals(
    partials: DataFrame, levels: dict[str, Sequence[str]], measures: Sequence[Measure]
) -> DataFrame:
    """Merge partial aggregates at several named grouping levels in one pass.

    Keys outside a level are null, so only the ``level`` column distinguishes totals from null keys.
    """
    keys = list(dict.fromkeys(key for level in levels.values() for key in level))

    def build_level_label(name: str, level_keys: Sequence[str]) -> Column:
        conditions = (f"grouping({key}) = {int(key not in level_keys)}" for key in keys)
        return F.when(F.expr(" AND ".join(conditions)), name)

    level_name = F.coalesce(*(build_level_label(*level) for level in levels.items()))
    totals = partials.groupingSets(
        [list(level) for level in levels.values()], *keys
    ).agg(level_name.alias("level"), *_merge_expressions(measures))
    return totals.select("level", *keys, *(measure.name for measure in measures))


def _merge_expressions(measures: Sequence[Measure]) -> list[Column]:
    return [F.expr(f"{measure.merge} AS {measure.name}") for measure in measures]
