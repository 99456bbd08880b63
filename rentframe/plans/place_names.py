"""Resolve manually entered city and neighborhood names to canonical places.

A place is a (city, neighborhood) pair, ignoring case, padding and accents. It is canonical if it is the mode (most
frequent place) of at least one grid cell. This excludes arbitrary free text, which rarely recurs.
Ties go to the smallest spelling by code point. Ads are aggregated once, and all lookups are derived from the counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentframe.functions.text import normalize_name
from rentframe.operators.grid import CELL_ID_COLUMN
from rentframe.operators.joins import Lookup
from rentframe.plans.rental import CITY, NEIGHBORHOOD
from rentframe.sources.workspace import checkpoint

_NAME_COLUMN_BY_KEY = {"city_key": CITY, "neighborhood_key": NEIGHBORHOOD}
_PLACE_KEYS = list(_NAME_COLUMN_BY_KEY)


def resolve_places(clean_ads: DataFrame, min_ads: int = 5) -> DataFrame:
    """Add `city`, `neighborhood` and `method` to the materialized clean ads, using each name's most frequent spelling.

    An ad keeps its own place if it is canonical (method `name`), falling back to its cell's mode (`cell`) and then to
    null (`unresolved`). Only places that appear in at least `min_ads` ads are candidates for a cell's mode.
    """
    key_exprs = {
        key: F.nullif(normalize_name(F.col(name)), F.lit(""))
        for key, name in _NAME_COLUMN_BY_KEY.items()
    }
    counts = checkpoint(
        clean_ads.groupBy(CELL_ID_COLUMN, CITY, NEIGHBORHOOD)
        .agg(F.count("*").alias("n"))
        .withColumns(key_exprs)
    )
    cities = Lookup(_mode_per_key(counts, ["city_key"], CITY).drop("n"), ["city_key"])
    frequent_places = _mode_per_key(counts, _PLACE_KEYS, NEIGHBORHOOD).where(
        F.col("n") >= min_ads
    )
    place_struct = F.struct(
        F.col(CITY).alias("city"), F.col(NEIGHBORHOOD).alias("neighborhood")
    )
    places = Lookup(
        cities.join(frequent_places).select(*_PLACE_KEYS, place_struct.alias("place")),
        _PLACE_KEYS,
    )
    place_counts = checkpoint(places.join(counts, "inner"))
    cell_modes = Lookup(
        _mode_per_key(place_counts, [CELL_ID_COLUMN], "place").select(
            CELL_ID_COLUMN, F.col("place").alias("leader")
        ),
        [CELL_ID_COLUMN],
    )
    canonical_places = Lookup(
        cell_modes.table.select(F.col("leader").alias("place")).distinct(), ["place"]
    )
    name_lookup = Lookup(
        canonical_places.join(
            place_counts.select(CITY, NEIGHBORHOOD, "place").distinct(), "left_semi"
        ),
        [CITY, NEIGHBORHOOD],
    )
    place = F.coalesce("place", "leader")
    method = F.expr(
        "CASE WHEN place IS NOT NULL THEN 'name' WHEN leader IS NOT NULL THEN 'cell' ELSE 'unresolved' END"
    )
    resolved_columns = {
        "city": place.city,
        "neighborhood": place.neighborhood,
        "method": method,
    }
    return (
        cell_modes.join(name_lookup.join(clean_ads))
        .withColumns(resolved_columns)
        .drop("place", "leader")
    )


def _mode_per_key(counts: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the most frequent value of `column` and the total ad count `n` for each group with non-null keys."""
    return (
        counts.dropna(subset=keys)
        .groupBy(*keys, column)
        .agg(F.sum("n").alias("n"))
        .groupBy(*keys)
        .agg(
            F.min_by(column, F.struct(-F.col("n"), column)).alias(column),
            F.sum("n").alias("n"),
        )
    )
