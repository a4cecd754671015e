"""Recommend dishes that a branch doesn't offer yet but that sell well at similar branches.

A branch has three peer groups: its cluster by sales mix, the branches that sell its speciality,
and the whole chain. Each group's dishes are ranked once. There are no pairwise branch comparisons
and no dish is excluded up front, so the work scales linearly with the chain, and a niche of a few
branches gets relevant recommendations regardless of the chain's size.
"""

import math

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import QUANTITY
from tillroll.functions.text import normalize_name
from tillroll.models.clustering import cluster_branches
from tillroll.operators.aggregates import merge_partials
from tillroll.operators.joins import match, shuffle_if_large, union_by_name
from tillroll.operators.ordering import top_per_key
from tillroll.reports.naming import totals_by_dish
from tillroll.storage import materialize

# Dishes are hashed into this many dimensions for clustering, which bounds the size of a centre.
PROFILE_DIMENSIONS = 4_096

# Weight of the whole chain relative to the cluster. Matters when the cluster lacks good candidates.
CHAIN_AFFINITY = 0.1


def dish_shares(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Return each dish's ``share`` of a branch's quantity sold, merging spelling variants."""
    item_totals = totals_by_dish(lines.filter("quanty > 0"), menu, [QUANTITY])
    dish = normalize_name("descript").alias("dish")
    dish_totals = merge_partials(item_totals, ["branch", dish], [QUANTITY]).filter(
        "dish <> ''"
    )
    branch_totals = dish_totals.groupBy("branch").agg(F.sum("quantity").alias("whole"))
    share = "CAST(double(quantity) / whole AS decimal(13,12)) AS share"
    return dish_totals.join(branch_totals, "branch").selectExpr("branch", "dish", share)


def suggest_dishes(
    shares: DataFrame, menu: DataFrame, top_n: int = 5, num_clusters: int | None = None
) -> DataFrame:
    """Return each branch's ``top_n`` dishes never on its menu, with a 1-based rank in ``place``.

    ``expected_share`` is the dish's mean share over the ``peers`` in the recommending group, of
    which ``peers_selling`` sell it. Dishes are ranked by that share times the branch's affinity to
    the group. ``num_clusters`` defaults to the square root of the number of branches.
    """
    shares = shuffle_if_large(materialize(shares))
    num_branches = shares.select("branch").distinct().count()
    peers = materialize(
        _peer_groups(shares, num_branches, num_clusters or math.isqrt(num_branches))
    )
    menu_dishes = menu.select("branch", normalize_name("descript").alias("dish"))
    existing_dishes = materialize(
        menu_dishes.union(shares.select("branch", "dish")).distinct()
    )

    # Only existing dishes are filtered out, so no rank beyond their count plus top_n can qualify.
    depths = existing_dishes.groupBy("branch").agg(
        (F.count("*") + top_n).cast("int").alias("depth")
    )
    rankings = _rank_dishes(
        shares, peers, depths.agg(F.max("depth")).first()[0] or top_n
    )
    candidates = (
        peers.filter("affinity > 0")
        .join(depths, "branch")
        .withColumn("place", F.explode(F.expr("sequence(1, depth)")))
        .join(shuffle_if_large(rankings), ["group", "place"])
        .join(shuffle_if_large(existing_dishes), ["branch", "dish"], "anti")
    )
    score_struct = "struct(affinity * expected_share AS merit, expected_share, peers, peers_selling)"
    best_scores = candidates.groupBy("branch", "dish").agg(
        F.expr(f"max({score_struct}) AS best")
    )
    return (
        top_per_key(best_scores, ["branch"], [F.desc("best.merit"), "dish"], top_n)
        .select("branch", "place", "dish", "best.*")
        .drop("merit")
    )


def _peer_groups(shares: DataFrame, num_branches: int, num_clusters: int) -> DataFrame:
    """Return the branches in each ``group``, with the weight they give it as ``affinity``.

    A branch's speciality is its highest TF-IDF dish among those other branches also sell. That
    group contains every seller of the dish, and the branch's affinity is its own share of the dish.
    """
    clustered = cluster_branches(_profiles(shares), num_clusters)
    seller_counts = (
        shares.groupBy("dish").agg(F.count("*").alias("sellers")).filter("sellers > 1")
    )
    tfidf_order = [F.expr(f"share * ln({num_branches} / sellers)").desc(), "dish"]
    shared_dishes = match(shares, seller_counts, "dish", "inner", scope=())
    specialities = materialize(top_per_key(shared_dishes, ["branch"], tfidf_order, 1))
    speciality_sellers = shares.join(
        specialities.select("dish").distinct(), "dish"
    ).join(
        specialities.selectExpr("branch", "dish", "double(share) AS affinity"),
        ["branch", "dish"],
        "left",
    )
    return union_by_name(
        [
            clustered.selectExpr(
                "branch", "'cluster ' || cluster AS group", "1D AS affinity"
            ),
            clustered.selectExpr(
                "branch", "'chain' AS group", f"{CHAIN_AFFINITY}D AS affinity"
            ),
            speciality_sellers.selectExpr(
                "branch", "'sells ' || dish AS group", "affinity"
            ),
        ]
    )


def _profiles(shares: DataFrame) -> DataFrame:
    """Build sparse vectors from the square roots of shares, so best sellers don't dominate."""
    terms = "flatten(collect_list(array_repeat(dish, int(ceil(100 * sqrt(share)))))) AS terms"
    hashing_tf = HashingTF(
        numFeatures=PROFILE_DIMENSIONS, inputCol="terms", outputCol="profile"
    )
    return hashing_tf.transform(shares.groupBy("branch").agg(F.expr(terms))).drop(
        "terms"
    )


def _rank_dishes(shares: DataFrame, peers: DataFrame, depth: int) -> DataFrame:
    """Return each group's top ``depth`` dishes, with mean shares excluding one non-selling member."""
    dish_totals = (
        peers.join(shares, "branch")
        .groupBy("group", "dish")
        .agg(F.sum("share").alias("shares"), F.count("*").alias("peers_selling"))
    )
    peer_counts = peers.groupBy("group").agg(F.expr("count(*) - 1 AS peers"))
    return materialize(
        top_per_key(dish_totals, ["group"], [F.desc("shares"), "dish"], depth)
        .join(peer_counts, "group")
        .withColumn("expected_share", F.expr("try_divide(double(shares), peers)"))
    )
