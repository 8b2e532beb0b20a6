"""Compare regions with the nation, their parent regions, their peers and their neighbours.

``weekly`` is the output of ``cases.cases_by_week``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    min_by,
    percentile_approx,
    row_number,
    stack,
    when,
)

from epitally.analytics.cases import incidence
from epitally.folders import materialize
from epitally.functions.measures import positive_or_null
from epitally.operators.graph import find_reachable_nodes
from epitally.operators.spatial import nearest_within, proximity_clusters
from epitally.session import run_concurrently

NATION_CODE = "nat"
LOCAL_KINDS = ("county", "town")


def national_share(weekly: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute each subnational region's weekly share of national cases and its rate relative to the national rate."""
    enriched = weekly.join(
        regions.select("region_key", "region_code", "population"), "region_key", "left"
    )
    enriched = materialize(enriched, "weeks")
    is_nation = col("region_code").eqNullSafe(NATION_CODE)
    # Grouping by week bounds the row count by the length of the study, so this side is safe to broadcast.
    national = (
        enriched.filter(is_nation)
        .groupBy("week_start")
        .agg(
            min_by("weekly_cases", "region_key").alias("national_cases"),
            min_by("population", "region_key").alias("national_population"),
        )
    )
    share = col("weekly_cases") / positive_or_null("national_cases")
    return (
        enriched.filter(~is_nation)
        .join(broadcast(national), "week_start", "left")
        .select(
            "region_key",
            "week_start",
            "weekly_cases",
            "national_cases",
            share.alias("national_share"),
            (
                share
                * positive_or_null("national_population")
                / positive_or_null("population")
            ).alias("relative_rate"),
        )
    )


def top_incidence_regions(
    weekly: DataFrame, regions: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` regions by incidence per week and region kind, breaking ties by lowest region key."""
    # Spark applies the top-N limit within each task before the shuffle, so no task processes a whole week.
    rank_window = Window.partitionBy("week_start", "region_kind").orderBy(
        desc("per_100k"), "region_key"
    )
    rank = row_number().over(rank_window).alias("place")
    return (
        incidence(weekly, regions)
        .filter(col("weekly_cases") > 0)
        .select(
            "week_start", "region_kind", rank, "region_key", "weekly_cases", "per_100k"
        )
        .filter(col("place") <= top_n)
    )


def incidence_quantiles(
    weekly: DataFrame, regions: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the weekly 10th, 50th and 90th percentiles of regional incidence using mergeable sketches."""
    percentiles = (10, 50, 90)
    estimates = percentile_approx(
        "per_100k",
        [percentile / 100 for percentile in percentiles],
        int(1 / rank_error),
    )
    return (
        incidence(weekly, regions)
        .groupBy("week_start")
        .agg(
            count("*").alias("n_regions"),
            *[
                estimates[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )


def parent_child_reconciliation(weekly: DataFrame, regions: DataFrame) -> DataFrame:
    """Reconcile each region's reported weekly cases with the sum over its direct children."""
    # Emitting each row for both the region and its parent takes one scan, whereas a self-join would take two.
    target_keys = stack(
        lit(2), "region_key", lit(True), "parent_key", lit(False)
    ).alias("booked_to", "is_own")
    is_own = col("is_own")
    cases = col("weekly_cases")
    return (
        weekly.join(regions.select("region_key", "parent_key"), "region_key", "left")
        .select("week_start", "weekly_cases", target_keys)
        .groupBy(col("booked_to").alias("region_key"), "week_start")
        .agg(
            F.sum(when(is_own, cases)).alias("own_cases"),
            F.sum(when(~is_own, cases)).alias("children_cases"),
            count_if(~is_own).alias("n_children"),
        )
        .withColumn("unassigned_cases", col("own_cases") - col("children_cases"))
        .filter(col("unassigned_cases").isNotNull())
    )


def hierarchy_rollup(weekly: DataFrame, regions: DataFrame) -> DataFrame:
    """Roll up weekly cases from leaf regions to all of their ancestors.

    Leaves are pre-aggregated by parent, so only the partial sums are propagated up the hierarchy.
    """
    edges = regions.filter(col("parent_key").isNotNull()).select(
        "region_key", "parent_key"
    )
    parents = edges.select(col("parent_key").alias("region_key")).distinct()
    leaves = edges.join(parents, "region_key", "left_anti")
    internal_edges = edges.join(parents, "region_key", "left_semi").toDF(
        "node", "successor"
    )
    agg_exprs = [
        F.sum("leaf_cases").alias("leaf_cases"),
        F.sum("n_leaves").alias("n_leaves"),
    ]
    leaf_weeks = weekly.join(leaves, "region_key").select(
        col("parent_key").alias("node"),
        "week_start",
        col("weekly_cases").alias("leaf_cases"),
        lit(1).alias("n_leaves"),
    )
    parent_totals, ancestors = run_concurrently(
        weekly.sparkSession,
        lambda: materialize(
            leaf_weeks.groupBy("node", "week_start").agg(*agg_exprs), "by-parent"
        ),
        lambda: find_reachable_nodes(
            leaves.select(col("parent_key").alias("node")).distinct(), internal_edges
        ),
    )
    return (
        parent_totals.join(ancestors, "node")
        .groupBy(col("reached").alias("region_key"), "week_start")
        .agg(*agg_exprs)
        .join(regions, "region_key", "left_semi")
    )


def nearest_weather_locations(
    regions: DataFrame, locations: DataFrame, k: int = 4, radius_km: float = 35
) -> DataFrame:
    """Find the ``k`` nearest weather locations within ``radius_km`` of each region's centre, ignoring borders."""
    return nearest_within(regions, "region_key", locations, "location_id", k, radius_km)


def hotspot_clusters(
    weekly: DataFrame,
    regions: DataFrame,
    threshold_per_100k: float = 400,
    max_distance_km: float = 20,
) -> DataFrame:
    """Find each week's connected components of nearby counties and towns with incidence at or above the threshold."""
    local_regions = regions.filter(col("region_kind").isin(*LOCAL_KINDS))
    hotspots = incidence(weekly, local_regions).filter(
        col("per_100k") >= threshold_per_100k
    )
    return proximity_clusters(hotspots, "region_key", "week_start", max_distance_km)
