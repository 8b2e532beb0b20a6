"""Exact nearest-neighbour search and proximity clustering on geographic coordinates.

Coordinates are converted to 3D Cartesian points and bucketed into a cubic grid, so the poles and the
antimeridian need no special handling. Each point is compared only with points in cells within its search
radius. Dense cells are subdivided iteratively, and subcells that cannot contain a nearest neighbour are
pruned, which avoids an all-pairs join in dense areas such as cities.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    radians,
    row_number,
    sequence,
    sin,
    sqrt,
    struct,
    when,
)

from epitally.folders import materialize
from epitally.operators.graph import connected_components
from epitally.operators.keyed import union_by_name
from epitally.operators.skew import join_skewed

EARTH_RADIUS_KM = 6371.0
CELL_CAPACITY = 128

_AXES = ("x", "y", "z")
_CELL_COLUMNS = [f"cell_{axis}" for axis in _AXES]
_ORIGIN_COLUMNS = {axis: f"from_{axis}" for axis in _AXES}
_SPLIT_FACTOR = 4
# Pad the search radius by one millimetre, well above the floating-point error.
_TOLERANCE_KM = 1e-6
# Distances in km that are equal when rounded to this many decimals count as ties.
_TIE_DECIMALS = 9
# Bits per axis when packing a cell's three indexes into one integer id.
_CELL_BITS = 21


def nearest_within(
    origins: DataFrame,
    origin_id: str,
    targets: DataFrame,
    target_id: str,
    k: int,
    radius_km: float,
    cell_capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Return the ``k`` nearest targets within the radius of each origin, breaking ties by lowest id.

    Both inputs need ``latitude`` and ``longitude``; rows without valid coordinates are dropped. The result
    contains both ids, the 1-based rank ``place``, and the great-circle ``distance_km``.
    """
    search_radius = _chord_km(radius_km) + _TOLERANCE_KM
    cell_size = 2 * search_radius
    probes = _to_cartesian(origins, origin_id).withColumnsRenamed(_ORIGIN_COLUMNS)
    for cell_col, axis in zip(_CELL_COLUMNS, _ORIGIN_COLUMNS.values()):
        cell_range = sequence(
            floor((col(axis) - search_radius) / cell_size),
            floor((col(axis) + search_radius) / cell_size),
        )
        probes = probes.withColumn(cell_col, explode(cell_range))
    colocated_rank = row_number().over(Window.partitionBy(*_AXES).orderBy(target_id))
    candidates = (
        _to_cartesian(targets, target_id)
        .withColumn("rank", colocated_rank)
        .filter(col("rank") <= k)
    )

    pairs = _candidate_pairs(
        probes,
        [origin_id],
        candidates.drop("rank"),
        [],
        k,
        radius_km,
        cell_size,
        cell_capacity,
    )
    distance_window = Window.partitionBy(origin_id).orderBy(
        F.round("distance_km", _TIE_DECIMALS), target_id
    )
    distance_rank = row_number().over(distance_window).alias("place")
    return pairs.select(origin_id, distance_rank, target_id, "distance_km").filter(
        col("place") <= k
    )


def proximity_clusters(
    df: DataFrame,
    key: str,
    group_col: str,
    link_km: float,
    cell_capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Run single-linkage clustering within each ``group_col`` value, linking rows at most ``link_km`` apart.

    The result contains ``key``, ``group_col``, ``cluster_key`` (the cluster's minimum key) and ``cluster_size``.
    Rows without valid coordinates become singleton clusters. Cells are small enough that all points in a cell
    are linked, which reduces the problem to connected components on a bounded-degree graph of cells.
    """
    cell_size = _chord_km(link_km) / math.sqrt(3)
    if cell_size * 2 ** (_CELL_BITS - 1) <= EARTH_RADIUS_KM:
        raise ValueError(
            f"Links of {link_km} km are too short for a grid that spans the globe"
        )
    members = materialize(df.select(key, group_col, "latitude", "longitude"), "members")
    points = (
        _to_cartesian(members, key, group_col)
        .withColumns(_cell_coordinates(cell_size))
        .withColumn("node", _cell_id())
    )

    unique_points = points.drop(key).distinct()
    origins = unique_points.select(group_col, "node", *_AXES).withColumnsRenamed(
        _ORIGIN_COLUMNS
    )
    probes = join_skewed(
        origins, _neighbouring_cells(points), ["node"], origins.columns, "inner"
    )
    origin_keys = [group_col, "dst", *_ORIGIN_COLUMNS.values()]
    pairs = _candidate_pairs(
        probes,
        origin_keys,
        unique_points.select(group_col, *_AXES),
        [group_col],
        1,
        link_km,
        cell_size,
        cell_capacity,
    )
    components = connected_components(
        pairs.select(group_col, col("node").alias("src"), "dst").distinct(), group_col
    )

    cells = (
        points.groupBy(group_col, "node")
        .agg(F.min(key).alias("lowest_key"), count("*").alias("n_rows"))
        .join(components, [group_col, "node"], "left")
        .withColumn("component", coalesce("component", "node"))
    )
    clusters = cells.groupBy(group_col, "component").agg(
        F.min("lowest_key").alias("cluster_key"), F.sum("n_rows").alias("cluster_size")
    )
    cell_clusters = cells.join(clusters, [group_col, "component"]).select(
        group_col, "node", "cluster_key", "cluster_size"
    )
    clustered = join_skewed(points, cell_clusters, [group_col, "node"], [key]).select(
        key, group_col, "cluster_key", "cluster_size"
    )
    singletons = members.filter(~_has_valid_coordinates()).select(
        key, group_col, col(key).alias("cluster_key"), lit(1).alias("cluster_size")
    )
    return clustered.unionByName(singletons)


def _chord_km(arc_km: float) -> float:
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def _euclidean_norm(components: Sequence[Column]) -> Column:
    return sqrt(sum(component * component for component in components))


def _has_valid_coordinates() -> Column:
    is_valid = col("latitude").between(-90, 90) & col("longitude").between(-180, 180)
    return coalesce(is_valid, lit(False))


def _to_cartesian(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    latitude = radians("latitude")
    longitude = radians("longitude")
    return df.filter(_has_valid_coordinates()).select(
        *passthrough_cols,
        (EARTH_RADIUS_KM * cos(latitude) * cos(longitude)).alias("x"),
        (EARTH_RADIUS_KM * cos(latitude) * sin(longitude)).alias("y"),
        (EARTH_RADIUS_KM * sin(latitude)).alias("z"),
    )


def _cell_coordinates(cell_size: float) -> dict[str, Column]:
    return {
        cell_col: floor(col(axis) / cell_size)
        for cell_col, axis in zip(_CELL_COLUMNS, _AXES)
    }


def _cell_id() -> Column:
    x, y, z = map(col, _CELL_COLUMNS)
    return (x * 2**_CELL_BITS + y) * 2**_CELL_BITS + z


def _neighbouring_cells(points: DataFrame) -> DataFrame:
    """Return each pair of occupied cells (``node``, ``dst``) at most two cells apart on every axis, once."""
    occupied = points.select("node", *_CELL_COLUMNS).distinct()
    neighbours = occupied
    for cell_col in _CELL_COLUMNS:
        neighbours = neighbours.withColumn(
            cell_col, explode(sequence(col(cell_col) - 2, col(cell_col) + 2))
        )
    forward_neighbours = neighbours.filter(_cell_id() > col("node"))
    return materialize(
        forward_neighbours.join(
            occupied.withColumnRenamed("node", "dst"), _CELL_COLUMNS
        ),
        "cells",
    )


def _candidate_pairs(
    probes: DataFrame,
    origin_keys: Sequence[str],
    targets: DataFrame,
    group_cols: Sequence[str],
    k: int,
    radius_km: float,
    cell_size: float,
    cell_capacity: int,
) -> DataFrame:
    """Return candidate pairs within the radius, guaranteed to include each origin's ``k`` nearest targets.

    A probe pairs an origin, identified by ``origin_keys``, with a cell of side ``cell_size`` to search.
    At most ``k`` targets may share the same coordinates, since subdivision cannot separate them.
    """
    cell_keys = [*group_cols, *_CELL_COLUMNS]
    targets = targets.withColumns(_cell_coordinates(cell_size))
    pair_dfs = []
    while True:
        dense_cells = (
            targets.groupBy(*cell_keys)
            .count()
            .filter(col("count") > max(cell_capacity, k))
            .drop("count")
        )
        if cell_size < _TOLERANCE_KM or dense_cells.isEmpty():
            pair_dfs.append(
                join_skewed(probes, targets, cell_keys, origin_keys, "inner")
            )
            break
        dense_flags = dense_cells.withColumn("is_crowded", lit(True))
        flagged_targets = materialize(
            join_skewed(targets, dense_flags, cell_keys, _AXES), "targets"
        )
        sparse_targets = flagged_targets.filter(col("is_crowded").isNull()).drop(
            "is_crowded"
        )
        pair_dfs.append(
            join_skewed(probes, sparse_targets, cell_keys, origin_keys, "inner")
        )
        targets = flagged_targets.filter("is_crowded").drop("is_crowded")
        cell_size /= _SPLIT_FACTOR
        probes = materialize(
            _refine_probes(
                probes, origin_keys, targets, cell_keys, k, radius_km, cell_size
            ),
            "probes",
        )
        targets = targets.withColumns(_cell_coordinates(cell_size))

    chord = _euclidean_norm(
        [col(axis) - col(origin_col) for axis, origin_col in _ORIGIN_COLUMNS.items()]
    )
    distance = (
        2 * EARTH_RADIUS_KM * asin(least(chord / (2 * EARTH_RADIUS_KM), lit(1.0)))
    )
    return (
        union_by_name(pair_dfs)
        .withColumn("distance_km", distance)
        .filter(col("distance_km") <= radius_km)
    )


def _refine_probes(
    probes: DataFrame,
    origin_keys: Sequence[str],
    targets: DataFrame,
    cell_keys: list[str],
    k: int,
    radius_km: float,
    subcell_size: float,
) -> DataFrame:
    """Replace probes of dense cells with probes of the subcells that may contain a nearest target.

    If some subcells hold ``k`` targets that are all within a given distance, any subcell entirely
    beyond that distance can be pruned.
    """
    subcells = targets.groupBy(
        *cell_keys,
        struct(
            *[c.alias(name) for name, c in _cell_coordinates(subcell_size).items()]
        ).alias("part"),
    )
    bounding_boxes = subcells.agg(
        count("*").alias("n_targets"),
        *[F.min(axis).alias(f"low_{axis}") for axis in _AXES],
        *[F.max(axis).alias(f"high_{axis}") for axis in _AXES],
    )
    axis_offsets = [
        (col(f"low_{axis}") - col(origin_col), col(origin_col) - col(f"high_{axis}"))
        for axis, origin_col in _ORIGIN_COLUMNS.items()
    ]
    min_distance = _euclidean_norm(
        [greatest(below, above, lit(0.0)) for below, above in axis_offsets]
    )
    max_distance = _euclidean_norm(
        [least(below, above) for below, above in axis_offsets]
    )
    origin_window = Window.partitionBy(*origin_keys)
    has_k_targets = F.sum("n_targets").over(origin_window.orderBy("furthest")) >= k
    return (
        join_skewed(probes, bounding_boxes, cell_keys, origin_keys, "inner")
        .select(
            *probes.columns,
            "part",
            "n_targets",
            min_distance.alias("nearest"),
            max_distance.alias("furthest"),
        )
        .filter(col("nearest") <= _chord_km(radius_km) + _TOLERANCE_KM)
        .withColumn("suffices", when(has_k_targets, col("furthest")))
        .withColumn("bound", F.min("suffices").over(origin_window))
        .filter(
            col("bound").isNull() | (col("nearest") <= col("bound") + _TOLERANCE_KM)
        )
        .withColumns({name: col("part")[name] for name in _CELL_COLUMNS})
        .select(*probes.columns)
    )
