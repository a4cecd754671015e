"""Segment branches by the category mix of their orders, for like-for-like comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import LINE_COUNT
from tillroll.models.clustering import cluster_branches
from tillroll.operators.aggregates import merge_partials
from tillroll.reports.lookups import group_lookup
from tillroll.reports.naming import totals_by_group


def category_profiles(
    lines: DataFrame, menu: DataFrame, pages: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Return each branch's count of categorized ``lines`` and its ``profile`` of category shares."""
    categorized = group_lookup(lookup).categorize(
        totals_by_group(lines, menu, pages, [LINE_COUNT])
    )
    categories = lookup.agg(F.array_sort(F.collect_set("simple_group"))).scalar()
    return (
        merge_partials(categorized, ["branch", "simple_group"], [LINE_COUNT])
        .groupBy("branch")
        .agg(
            F.sum("lines").alias("lines"),
            F.expr(
                "map_from_entries(collect_list(struct(simple_group, lines))) AS counts"
            ),
        )
        .withColumn("categories", categories)
        .selectExpr(
            "branch",
            "lines",
            "transform(categories, name -> coalesce(counts[name], 0) / lines) AS profile",
        )
    )


def segment_branches(profiles: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each branch's ``segment`` and its profile's ``distance`` to the segment centre."""
    clustered = cluster_branches(profiles, num_segments)
    centres = (
        clustered.selectExpr("cluster", "posexplode(profile) AS (place, share)")
        .groupBy("cluster", "place")
        .agg(F.avg("share").alias("share"))
        .groupBy("cluster")
        .agg(F.expr("array_sort(collect_list(struct(place, share))).share AS mean"))
    )
    squared_diffs = "zip_with(profile, mean, (own, usual) -> pow(own - usual, 2))"
    return clustered.join(centres, "cluster").selectExpr(
        "branch",
        "lines",
        "cluster AS segment",
        f"sqrt(aggregate({squared_diffs}, 0D, (sum, square) -> sum + square)) AS distance",
    )
