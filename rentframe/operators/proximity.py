"""Exact distance joins between points and sites, without a cross join.

Space is divided into a grid of cubes. Each site is indexed under every cube within the search radius, so an
equi-join on a point's own cube finds all sites within that radius. Candidates are filtered by chord distance,
and great-circle distance is computed only for the matches.

Both tables must have `longitude` and `latitude` columns. Results have one row per distinct valid point and are
meant to be joined back to the input table.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentframe.functions.geo import (
    EARTH_RADIUS_M,
    distance_m,
    is_valid_point,
    to_cartesian_m,
)
from rentframe.functions.names import columns
from rentframe.operators.joins import Lookup
from rentframe.sources.workspace import checkpoint

POINT = ["longitude", "latitude"]

_AXES = "xyz"
_CUBE = ["radius", *[f"cube_{axis}" for axis in _AXES]]
_CHORD_DISTANCE_SQL = f"sqrt({' + '.join(f'({axis} - site_{axis}) * ({axis} - site_{axis})' for axis in _AXES)})"

# Search radii double from about a city block to beyond the Earth's diameter.
_RADII_M = [
    2.0**power for power in range(7, math.ceil(math.log2(2 * EARTH_RADIUS_M)) + 1)
]

# Prevents floating-point error from excluding a site that lies exactly on the search radius.
_DISTANCE_TOLERANCE_M = 0.01


def nearest_site(points: DataFrame, sites: DataFrame, id_column: str) -> DataFrame:
    """Return each distinct point with its nearest site's columns and `distance_m`, with no distance limit.

    Ties are broken by lowest `id_column`. The first join picks one site from the point's enclosing cube at each
    grid size, giving an upper bound on the nearest distance. The second join searches only within that bound.
    """
    attributes = F.struct(
        *columns(
            [
                id_column,
                *(name for name in sites.columns if name not in (id_column, *POINT)),
            ]
        )
    )
    unique_sites = _prepare_sites(
        _filter_valid_points(sites).groupBy(POINT).agg(F.min(attributes).alias("site"))
    )
    queries = checkpoint(_with_distance_bound(_distinct_points(points), unique_sites))
    radii_in_use = [row.radius for row in queries.select("radius").distinct().collect()]
    return (
        Lookup(
            _explode_cubes_within_radius(_explode_radii(unique_sites, radii_in_use)),
            _CUBE,
        )
        .join(_assign_cube(queries), "inner", _is_within("bound"))
        .groupBy(POINT)
        .agg(F.min(F.struct(_distance().alias("distance_m"), "site")).alias("nearest"))
        .select(*POINT, "nearest.site.*", "nearest.distance_m")
    )


def count_sites_within(
    points: DataFrame,
    sites: DataFrame,
    radius_m: float,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """For each distinct point, count the sites within `radius_m` that satisfy each named condition."""
    if radius_m <= 0:
        raise ValueError("The radius must be above zero")
    indexed_sites = _explode_cubes_within_radius(
        _explode_radii(_prepare_sites(_filter_valid_points(sites)), [radius_m])
    )
    queries = _assign_cube(_explode_radii(_distinct_points(points), [radius_m]))
    is_matched = F.isnotnull("site_longitude")
    return (
        Lookup(indexed_sites, _CUBE)
        .join(queries, where=_is_within("radius") & (_distance() <= radius_m))
        .groupBy(POINT)
        .agg(
            *[
                F.count_if(is_matched & condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )


def _with_distance_bound(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Add `bound`, the chord distance to a nearby site, and the smallest search `radius` that covers it."""
    representative_sites = (
        _assign_cube(_explode_radii(sites, _RADII_M), prefix="site_")
        .groupBy(_CUBE)
        .agg(F.min(F.struct(*[f"site_{axis}" for axis in _AXES])).alias("some"))
        .select(*_CUBE, "some.*")
    )
    when_clauses = " ".join(
        f"WHEN bound <= {radius} THEN {radius}D" for radius in _RADII_M
    )
    return (
        Lookup(representative_sites, _CUBE)
        .join(_assign_cube(_explode_radii(points, _RADII_M)), "inner")
        .groupBy(*POINT, *_AXES)
        .agg(F.expr(f"min({_CHORD_DISTANCE_SQL}) AS bound"))
        .withColumn("radius", F.expr(f"CASE {when_clauses} END"))
    )


def _filter_valid_points(df: DataFrame) -> DataFrame:
    return df.where(is_valid_point(*columns(POINT)))


def _distinct_points(points: DataFrame) -> DataFrame:
    return (
        _filter_valid_points(points)
        .select(POINT)
        .distinct()
        .withColumns(to_cartesian_m(*columns(POINT)))
    )


def _prepare_sites(sites: DataFrame) -> DataFrame:
    cartesian_sites = sites.withColumns(to_cartesian_m(*columns(POINT)))
    return cartesian_sites.withColumnsRenamed(
        {name: f"site_{name}" for name in (*POINT, *_AXES)}
    )


def _explode_radii(df: DataFrame, radii_m: Sequence[float]) -> DataFrame:
    return df.withColumn(
        "radius", F.explode(F.lit(list(radii_m)).cast("array<double>"))
    )


def _is_within(radius_column: str) -> Column:
    return F.expr(f"{_CHORD_DISTANCE_SQL} <= {radius_column} + {_DISTANCE_TOLERANCE_M}")


def _distance() -> Column:
    return distance_m(*columns([*POINT, "site_longitude", "site_latitude"]))


def _cube_index_sql(coordinate_sql: str) -> str:
    """Return SQL for the cube index along one axis.

    Cubes are one search radius wide, and the grid starts at -EARTH_RADIUS_M so the largest contains the whole Earth.
    """
    return f"floor(({coordinate_sql} + {EARTH_RADIUS_M}) / radius)"


def _assign_cube(df: DataFrame, prefix: str = "") -> DataFrame:
    return df.withColumns(
        {f"cube_{axis}": F.expr(_cube_index_sql(prefix + axis)) for axis in _AXES}
    )


def _explode_cubes_within_radius(sites: DataFrame) -> DataFrame:
    for axis in _AXES:
        min_index, max_index = (
            _cube_index_sql(f"site_{axis} {sign} (radius + {_DISTANCE_TOLERANCE_M})")
            for sign in "-+"
        )
        sites = sites.withColumn(
            f"cube_{axis}", F.expr(f"explode(sequence({min_index}, {max_index}))")
        )
    return sites
