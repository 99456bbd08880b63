"""Exact k-nearest-neighbour search on the globe, at any distance and point density.

Space is recursively subdivided into cubes until each holds at most a few thousand points; these leaf cubes are the
tiles. Each point first searches its own (home) tile, which gives an upper bound on the distance to its true nearest
neighbours. It then searches any other tiles within that bound, and most points have none. Neighbouring tiles are
found by traversing the cube tree with equi-joins, once per tile rather than once per point.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentframe.functions.geo import EARTH_RADIUS_M, is_valid_point, to_cartesian_m
from rentframe.functions.names import column, columns
from rentframe.operators.joins import Lookup, shuffle_partitions
from rentframe.operators.ordering import group_rows_per_task
from rentframe.operators.proximity import POINT
from rentframe.sources.workspace import checkpoint, staged

_AXES = "xyz"
_LOCATION_KEYS = ["group", *POINT]
_NODE_KEYS = ["group", "cube"]
_TILE_KEYS = [*_NODE_KEYS, "part"]
_HOME_KEYS = ["group", "home"]

# A cube's edge length is 2**level metres. The root cube contains the whole Earth.
_LEVELS = list(range(24, -1, -2))
_PARENT_LEVEL = f"level + {_LEVELS[0] - _LEVELS[1]}"

_SITES_PER_TILE = 4096
_SAMPLES_PER_TILE = 64
_DISTANCES_PER_BATCH = 1 << 17

# Distances up to a metre apart can tie after rounding. The remainder allows for floating-point error.
_DISTANCE_TOLERANCE_M = 1.5


def with_nearest_peers(
    df: DataFrame, id_column: str, group_column: str, k: int, carry: Sequence[str] = ()
) -> DataFrame:
    """Add each row's `k` nearest neighbours within its group, dropping rows with invalid coordinates or a null group.

    The `peers` array holds (distance_m, id, *carry), nearest first, and excludes the row itself. It has fewer than
    `k` entries only if the group is too small. Distances are rounded to whole metres before ranking, and ties are
    broken by lowest id.
    """
    valid_df = staged(
        df.where(is_valid_point(*columns(POINT)) & column(group_column).isNotNull())
    )
    sites = valid_df.select(
        column(group_column).alias("group"),
        *POINT,
        F.struct(*columns([id_column, *carry])).alias("site"),
    )
    # Only the k + 1 lowest ids at a location can be neighbours. Spark filters out the rest before the shuffle.
    ranked = sites.withColumn(
        "rank", F.row_number().over(Window.partitionBy(_LOCATION_KEYS).orderBy("site"))
    )
    nearest = _find_nearest_sites(
        _assign_tiles(staged(ranked.where(F.col("rank") <= k + 1)), k + 1), k + 1
    )
    peers = F.slice(
        F.filter("peers", lambda peer: peer[id_column] != column(id_column)), 1, k
    )
    return (
        Lookup(nearest.withColumnRenamed("group", group_column), [group_column, *POINT])
        .join(valid_df)
        .withColumn("peers", peers)
    )


def _cube_key(level_sql: str) -> Column:
    indices = [
        F.expr(f"shiftright(int({axis} + {EARTH_RADIUS_M}), {level_sql}) AS {axis}")
        for axis in _AXES
    ]
    return F.struct(F.expr(level_sql).alias("level"), *indices)


def _assign_cubes(points: DataFrame) -> DataFrame:
    exploded = points.withColumn("level", F.explode(F.lit(_LEVELS)))
    return exploded.withColumns(
        {"cube": _cube_key("level"), "parent": _cube_key(_PARENT_LEVEL)}
    )


def _assign_tiles(sites: DataFrame, k: int) -> DataFrame:
    """Assign each site to the largest enclosing `cube` that fits within the tile capacity.

    If even the smallest cube is too dense, it is split into hash buckets (`part`). Density is estimated from a
    sample of the sites, which affects only how the work is partitioned, never the results.
    """
    capacity = max(min(_SITES_PER_TILE, group_rows_per_task(sites.sparkSession)), 4 * k)
    sample_interval = max(capacity // _SAMPLES_PER_TILE, 1)
    sample_hash = F.xxhash64(*POINT, "rank")
    site_cubes = _assign_cubes(sites.withColumns(to_cartesian_m(*columns(POINT))))
    part_counts = (
        site_cubes.where(sample_hash % sample_interval == 0)
        .groupBy(_NODE_KEYS)
        .agg(F.ceil(F.count("*") * sample_interval / capacity).alias("parts"))
    )
    dense_cubes = Lookup(part_counts.where("parts > 1"), _NODE_KEYS)
    split_parents = Lookup(
        dense_cubes.table.selectExpr("group", "cube AS parent", "true AS is_opened"),
        ["group", "parent"],
    )
    candidates = split_parents.join(site_cubes).where(
        f"is_opened OR level = {_LEVELS[0]}"
    )
    tiled = dense_cubes.join(candidates).where(
        f"parts IS NULL OR level = {_LEVELS[-1]}"
    )
    part = F.pmod(F.xxhash64(*POINT), F.expr("ifnull(parts, 1)")).alias("part")
    return staged(tiled.select(*_NODE_KEYS, part, *POINT, "site", "rank"))


def _find_nearest_sites(sites: DataFrame, k: int) -> DataFrame:
    """Return (group, *point, peers) with the `k` nearest sites to each location, including co-located sites."""
    peers = F.array(F.struct(F.expr("0L AS distance_m"), "site.*")).alias("peers")
    schema = sites.select(*_TILE_KEYS, *POINT, peers).schema.toNullable()
    num_partitions = shuffle_partitions(sites.sparkSession)
    search_tile = _make_tile_knn_search(schema, k)

    def search_home_tile(tile: pa.Table) -> pa.Table:
        queries = tile.filter(pc.equal(tile["rank"], 1))
        return search_tile(
            queries.append_column("reach", pa.repeat(np.inf, len(queries))), tile
        )

    tiles = sites.repartition(num_partitions, *_TILE_KEYS).groupBy(_TILE_KEYS)
    home_matches = staged(tiles.applyInArrow(search_home_tile, schema))
    search_radius_sql = (
        f"ifnull(double(get(peers.distance_m, {k - 1})), double('inf')) AS reach"
    )
    queries = home_matches.selectExpr(
        *_LOCATION_KEYS, "cube AS home", "part AS home_part", search_radius_sql
    )
    queries = queries.withColumns(to_cartesian_m(*columns(POINT)))
    min_distance = _great_circle_distance(
        "greatest(box.min_{0} - {0}, {0} - box.max_{0}, 0)"
    )
    is_candidate = F.expr("cube != home OR part != home_part") & (
        min_distance <= F.col("reach") + _DISTANCE_TOLERANCE_M
    )
    cross_tile_queries = (
        _find_candidate_tiles(queries, k)
        .join(queries, "inner", is_candidate)
        .select(*_TILE_KEYS, *POINT, "reach")
    )
    cross_tile_matches = (
        cross_tile_queries.repartition(num_partitions, *_TILE_KEYS)
        .groupBy(_TILE_KEYS)
        .cogroup(tiles)
        .applyInArrow(search_tile, schema)
    )
    matches = (
        home_matches.unionByName(cross_tile_matches.where("size(peers) > 0"))
        .select(*_LOCATION_KEYS, "peers")
        .repartition(*_LOCATION_KEYS)
    )
    return matches.groupBy(_LOCATION_KEYS).agg(
        F.slice(F.sort_array(F.flatten(F.collect_list("peers"))), 1, k).alias("peers")
    )


def _make_tile_knn_search(
    schema: StructType, k: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a function that finds each query point's `k` nearest sites in a tile, within its search radius (`reach`)."""
    arrow_schema = to_arrow_schema(schema)

    def get_coordinates(points: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lon, lat = (np.radians(points[name].to_numpy().astype(float)) for name in POINT)
        unit_vectors = [
            np.cos(lat) * np.cos(lon),
            np.cos(lat) * np.sin(lon),
            np.sin(lat),
        ]
        return lon, lat, EARTH_RADIUS_M * np.array(unit_vectors)

    def search_tile(queries: pa.Table, sites: pa.Table) -> pa.Table:
        if not (len(queries) and len(sites)):
            return arrow_schema.empty_table()
        attributes = sites.select(["site"]).flatten()
        sort_keys = [
            (i, "ascending")
            for i, field in enumerate(attributes.schema)
            if not pa.types.is_nested(field.type)
        ]
        id_order = pc.sort_indices(attributes, sort_keys, null_placement="at_start")
        (lon, lat, query_xyz), (site_lon, site_lat, site_xyz) = get_coordinates(
            queries
        ), get_coordinates(sites.take(id_order))
        search_radii = queries["reach"].to_numpy()
        kth = min(k, len(sites)) - 1
        batch_size = max(_DISTANCES_PER_BATCH // len(sites), 1)
        matches = []
        for start in range(0, len(queries), batch_size):
            # Chord and great-circle distances give the same ranking, so compute haversine only for the closest sites.
            squared_chords = sum(
                np.square(a[start : start + batch_size, None] - b)
                for a, b in zip(query_xyz, site_xyz, strict=True)
            )
            upper_bound = np.minimum(
                np.sqrt(np.partition(squared_chords, kth)[:, kth]),
                search_radii[start : start + batch_size],
            )
            query_idx, site_idx = np.nonzero(
                squared_chords
                <= np.square(upper_bound + _DISTANCE_TOLERANCE_M)[:, None]
            )
            query_idx = query_idx + start
            sin_half_dlat = np.sin((site_lat[site_idx] - lat[query_idx]) / 2)
            sin_half_dlon = np.sin((site_lon[site_idx] - lon[query_idx]) / 2)
            haversine = (
                sin_half_dlat * sin_half_dlat
                + np.cos(lat[query_idx])
                * np.cos(site_lat[site_idx])
                * sin_half_dlon
                * sin_half_dlon
            )
            distances_m = (
                np.arcsin(np.sqrt(haversine.clip(max=1))) * (2 * EARTH_RADIUS_M) + 0.5
            ).astype(np.int64)
            top_k = np.lexsort((distances_m, query_idx))[
                np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
            ]
            matches.append(
                np.array([query_idx[top_k], site_idx[top_k], distances_m[top_k]])
            )
        query_idx, site_idx, distances_m = np.hstack(matches)
        fields = [
            pa.array(distances_m),
            *(
                field.combine_chunks()
                for field in attributes.take(id_order).take(site_idx).columns
            ),
        ]
        peers = pa.StructArray.from_arrays(
            fields,
            [field.name for field in arrow_schema.field("peers").type.value_type],
        )
        peer_lists = pa.ListArray.from_arrays(
            np.searchsorted(query_idx, np.arange(len(queries) + 1)).astype(np.int32),
            peers,
        )
        return (
            queries.select(arrow_schema.names[:-1])
            .append_column("peers", peer_lists)
            .cast(arrow_schema)
        )

    return search_tile


def _bounding_box(corner_template: str) -> Column:
    """Aggregate points or boxes into a bounding box. The template is SQL with `{0}` for min/max and `{1}` for the axis."""
    aggregations = [(agg, axis) for axis in _AXES for agg in ("min", "max")]
    return F.struct(
        *[
            F.expr(f"{agg}({corner_template.format(agg, axis)}) AS {agg}_{axis}")
            for agg, axis in aggregations
        ]
    )


def _build_tile_tree(home_cubes: DataFrame) -> DataFrame:
    """Return (group, parent, cube, n, last_part, box) for each tree node. `last_part` is null for internal nodes."""
    all_levels = _assign_cubes(
        home_cubes.withColumns({axis: F.col(f"own.min_{axis}") for axis in _AXES})
    )
    cubes = all_levels.where("level >= home.level").groupBy("group", "parent", "cube")
    last_part = F.expr("max(IF(level = home.level, last_part, NULL)) AS last_part")
    return checkpoint(
        cubes.agg(
            F.sum("n").alias("n"), last_part, _bounding_box("own.{0}_{1}").alias("box")
        )
    )


def _find_candidate_tiles(queries: DataFrame, k: int) -> Lookup:
    """Map each `home` cube to the tiles (with bounding boxes) guaranteed to cover its points' `k` nearest sites."""
    aggregates = [
        F.expr(sql)
        for sql in (
            "count(*) AS n",
            "max(home_part) AS last_part",
            "max(reach) AS reach",
        )
    ]
    home_cubes = checkpoint(
        queries.groupBy(_HOME_KEYS).agg(*aggregates, _bounding_box("{1}").alias("own"))
    )
    tree = _build_tile_tree(home_cubes)
    is_internal = F.isnull("last_part")
    node = F.struct("cube", "n", "last_part", "box")
    internal_levels = {
        level
        for (level,) in tree.where(is_internal)
        .select("cube.level")
        .distinct()
        .collect()
    }
    children = Lookup(
        tree.select("group", "parent", node.alias("child")), ["group", "parent"]
    )
    roots = Lookup(
        tree.where(F.col("cube.level") == _LEVELS[0]).drop("parent"), ["group"]
    )
    query_columns = [*_HOME_KEYS, "own", "reach"]
    frontier = roots.join(home_cubes.select(query_columns), "inner")
    for level in sorted(internal_levels, reverse=True):
        keyed_frontier = frontier.withColumn(
            "parent", F.when(is_internal, F.col("cube"))
        )
        expanded = (
            children
            if children.is_small
            else children.where(F.col("parent.level") == level)
        ).join(keyed_frontier)
        nodes = expanded.select(
            *query_columns, F.coalesce("child", node).alias("node")
        ).select(*query_columns, "node.*")
        frontier = checkpoint(_prune_distant_cubes(nodes, k))
    return Lookup(
        frontier.selectExpr(
            *_HOME_KEYS, "cube", "box", "explode(sequence(0L, last_part)) AS part"
        ),
        _HOME_KEYS,
    )


def _prune_distant_cubes(candidates: DataFrame, k: int) -> DataFrame:
    """Drop cubes that lie entirely outside a radius known to contain `k` sites for every point in the home cube."""
    min_distance = _great_circle_distance(
        "greatest(box.min_{0} - own.max_{0}, own.min_{0} - box.max_{0}, 0)"
    )
    max_distance = _great_circle_distance(
        "greatest(own.max_{0} - box.min_{0}, box.max_{0} - own.min_{0})"
    )
    distance_window = Window.partitionBy(_HOME_KEYS).orderBy("most")
    unbounded_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        candidates.withColumn("most", max_distance)
        .withColumn("known", F.sum("n").over(distance_window))
        .withColumn(
            "bound",
            F.min(F.when(F.col("known") >= k, F.col("most"))).over(unbounded_window),
        )
        .where(min_distance <= F.least("bound", "reach") + _DISTANCE_TOLERANCE_M)
        .drop("most", "known", "bound")
    )


def _great_circle_distance(delta_template: str) -> Column:
    squared_chord_sql = " + ".join(
        f"pow({delta_template.format(axis)}, 2)" for axis in _AXES
    )
    return F.expr(
        f"asin(least(sqrt({squared_chord_sql}) / {2 * EARTH_RADIUS_M}D, 1)) * {2 * EARTH_RADIUS_M}D"
    )
