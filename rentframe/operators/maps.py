"""Prepare data for point maps coloured by a measure."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentframe.functions.names import columns, require_columns
from rentframe.functions.numbers import number
from rentframe.operators.distributions import View
from rentframe.operators.ordering import with_position
from rentframe.operators.preprocessing import fit_grouped_bounds, fit_bounds
from rentframe.operators.sampling import sample_rows
from rentframe.operators.tally import Tally


def map_points(
    df: DataFrame,
    coordinates: tuple[str, str],
    measure: str,
    transform: View,
    keys: Sequence[str] = (),
    sample_size: int | None = None,
    counts: Tally | None = None,
) -> DataFrame:
    """Return (*keys, lon, lat, color_value) for rows with non-null coordinates and colour value.

    Clipping bounds are fitted on all rows, including those without coordinates. If `sample_size` is set, a
    deterministic sample of that size is drawn using `keys`, which must be unique. Without keys, duplicate points
    are numbered so that each is sampled independently. Pass precomputed value `counts` for `df` to avoid
    rescanning it for the bounds.
    """
    lon_col, lat_col = coordinates
    require_columns(df, [lon_col, lat_col, measure, *keys])
    color = number(measure)
    if transform.clip:
        names = [measure]
        bounds = (
            fit_grouped_bounds(counts.numbers(names), names, transform.clip)
            if counts
            else fit_bounds(df, names, transform.clip)
        )
        color = bounds[measure].apply(color)
    points_df = df.select(
        *columns(keys),
        number(lon_col).alias("lon"),
        number(lat_col).alias("lat"),
        (F.log1p(color) if transform.log else color).alias("color_value"),
    ).dropna(subset=["lon", "lat", "color_value"])
    if keys or not sample_size:
        return sample_rows(points_df, keys, sample_size)
    numbered_df = with_position(
        points_df.withColumn("_row", F.monotonically_increasing_id()),
        points_df.columns,
        [F.col("_row")],
    )
    return sample_rows(
        numbered_df, [*points_df.columns, "position"], sample_size
    ).select(points_df.columns)


def map_cells(points_df: DataFrame) -> DataFrame:
    """Aggregate points with identical coordinates into (lon, lat, n, mean_color_value)."""
    return points_df.groupBy("lon", "lat").agg(
        F.count("*").alias("n"), F.avg("color_value").alias("mean_color_value")
    )
