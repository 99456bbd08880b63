"""Distance joins and grid operators against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentframe.functions.geo import EARTH_RADIUS_M
from rentframe.operators.grid import connected_areas, morans_i
from rentframe.operators.ordering import GROUP_ROWS_SETTING
from rentframe.operators.peers import with_nearest_peers
from rentframe.operators.proximity import count_sites_within, nearest_site
from rentframe.sources.tables import create_small_table
from tests.support import (
    NAN,
    assert_same_rows,
    collect_sorted_rows,
    force_evaluation,
    session_settings,
    collect_task_metrics,
)

POINT_SCHEMA = "longitude double, latitude double"
CELL_SCHEMA = "id_grid bigint, grid_row int, grid_col int"


def compute_reference_distances(points, sites):
    """From unit vectors, which shares nothing with the haversine formula."""

    def vectors(places):
        longitude, latitude = np.radians(places).T
        from_axis = np.cos(latitude)
        return np.stack(
            [
                from_axis * np.cos(longitude),
                from_axis * np.sin(longitude),
                np.sin(latitude),
            ],
            axis=1,
        )

    a = vectors(points)[:, None]
    b = vectors(sites)[None]
    return EARTH_RADIUS_M * np.arctan2(
        np.linalg.norm(np.cross(a, b), axis=2), (a * b).sum(axis=2)
    )


def generate_random_points(seed, count):
    """Points all over the globe, in one dense town, around a pole and across the date line."""
    draw = np.random.default_rng(seed)
    boxes = [
        ((-180, -90), (180, 90)),
        ((-47.1, -35.3), (-47.08, -35.28)),
        ((-180, 89.99), (180, 90)),
    ]
    boxes += [((179.99, 0), (180, 0.01)), ((-180, 0), (-179.99, 0.01))]
    return np.concatenate(
        [draw.uniform(low, high, (count, 2)) for low, high in boxes]
    ).tolist()


def test_the_nearest_site_is_exact_anywhere_on_the_globe(spark):
    points = generate_random_points(1, 60)
    sites = generate_random_points(2, 12)
    table = create_small_table(
        spark,
        [(number, *site) for number, site in enumerate(sites * 2)],
        f"id bigint, {POINT_SCHEMA}",
    )
    asking = create_small_table(
        spark, [*points, *points, (NAN, 0), (None, 0), (0, 91)], POINT_SCHEMA
    )
    expected = [
        (*point, row.argmin(), row.min())
        for point, row in zip(
            points, compute_reference_distances(points, sites), strict=True
        )
    ]
    assert_same_rows(
        collect_sorted_rows(nearest_site(asking, table, "id")), expected, 1e-7
    )


def test_a_site_on_the_far_side_of_the_earth_is_found(spark):
    sites = create_small_table(spark, [(1, 180, 0)], f"id bigint, {POINT_SCHEMA}")
    found = nearest_site(
        create_small_table(spark, [(0, 0)], POINT_SCHEMA), sites, "id"
    ).first()
    assert found.distance_m == pytest.approx(np.pi * EARTH_RADIUS_M)


def test_equally_near_sites_go_by_id(spark):
    sites = create_small_table(
        spark, [(2, -1, 0), (1, 1, 0), (3, 1, 0)], f"id bigint, {POINT_SCHEMA}"
    )
    assert (
        nearest_site(create_small_table(spark, [(0, 0)], POINT_SCHEMA), sites, "id")
        .first()
        .id
        == 1
    )


def test_sites_within_a_radius_are_counted_once_each(spark):
    points = generate_random_points(3, 40)
    sites = generate_random_points(4, 30)
    asking = create_small_table(spark, points, POINT_SCHEMA)
    table = create_small_table(spark, sites, POINT_SCHEMA)
    expected = [
        (*point, (row <= 700).sum())
        for point, row in zip(
            points, compute_reference_distances(points, sites), strict=True
        )
    ]
    assert_same_rows(
        collect_sorted_rows(count_sites_within(asking, table, 700, {"n": F.lit(True)})),
        expected,
    )


def flood_fill(ids):
    areas, remaining = {}, set(ids)
    while remaining:
        area = [remaining.pop()]
        for row, col in area:
            touching = remaining & {
                (row + up, col + right) for up in (-1, 0, 1) for right in (-1, 0, 1)
            }
            remaining -= touching
            area.extend(touching)
        lowest = min(ids[position] for position in area)
        areas |= {ids[position]: (lowest, len(area)) for position in area}
    return areas


def test_areas_connect_across_blocks_of_every_size(spark):
    draw = np.random.default_rng(5)
    speckles = {
        (int(row) - 70, int(col) - 70)
        for row, col in np.argwhere(draw.random((140, 140)) < 0.4)
    }
    long_diagonal = {(step, step) for step in range(2_200)}
    positions = sorted(speckles | long_diagonal)
    ids = dict(zip(positions, draw.permutation(len(positions)).tolist(), strict=True))
    areas = connected_areas(
        create_small_table(
            spark,
            [(number, *position) for position, number in ids.items()],
            CELL_SCHEMA,
        )
    )
    assert {
        row.id_grid: (row.area_id, row.area_cells) for row in areas.collect()
    } == flood_fill(ids)


def test_morans_i_is_minus_one_for_alternating_cells_and_null_when_undefined(spark):
    cells = create_small_table(
        spark, [(number, 0, number) for number in range(4)], CELL_SCHEMA
    )
    alternating = [("alternating", number, number % 2) for number in range(4)]
    equal = [("equal", 0, 0.1)] * 3 + [("equal", 1, 0.1)]
    apart = [("apart", 0, 1), ("apart", 2, 5), ("apart", 99, 9)]
    rows = create_small_table(
        spark, alternating + equal + apart, "case string, id_grid bigint, x double"
    )
    expected = [("alternating", 4, 3, -1), ("apart", 2, 0, None), ("equal", 2, 1, None)]
    assert collect_sorted_rows(morans_i(rows, cells, F.col("x"), ["case"])) == expected


def test_peers_are_exact_in_crowds_on_one_spot_and_far_from_all(spark):
    draw = np.random.default_rng(5)
    crowds = [
        draw.normal((-58.4, -34.6), spread, (250, 2))
        for spread in (0, 1e-6, 1e-4, 0.05)
    ]
    lonely = [(0, 0), (121.6, 34.6), (179.9999, 10), (-180, 10), (12, 90)]
    points = draw.permutation(np.vstack([*crowds, lonely]))
    groups = np.array([3, 3, 4] + [number % 2 for number in range(len(points) - 3)])
    rows = [
        (number, int(groups[number]), *point.tolist())
        for number, point in enumerate(points)
    ]
    rows += [(-1, None, 0.0, 0.0), (-2, 1, 181.0, 0.0)]
    df = create_small_table(
        spark, rows, "id long, rooms int, longitude double, latitude double"
    )

    x, y = np.radians(points).T
    haversine = (
        np.sin((y[:, None] - y) / 2) ** 2
        + np.cos(y[:, None]) * np.cos(y) * np.sin((x[:, None] - x) / 2) ** 2
    )
    metres = np.round(2 * 6_371_000 * np.arcsin(np.sqrt(haversine.clip(max=1))))
    expected = {
        own: sorted(
            (metres[own, other], other)
            for other in np.flatnonzero(groups == group)
            if other != own
        )[:4]
        for own, group in enumerate(groups)
    }
    assert (
        dict(with_nearest_peers(df, "id", "rooms", k=4).select("id", "peers").collect())
        == expected
    )


def test_peers_are_exact_across_the_borders_of_many_small_tiles(spark):
    with session_settings(spark, {GROUP_ROWS_SETTING: "0"}):
        test_peers_are_exact_in_crowds_on_one_spot_and_far_from_all(spark)


def test_finding_peers_shuffles_a_few_rows_per_point(spark):
    points = spark.range(30_000).selectExpr(
        "id", "1 rooms", "rand(1) / 9 - 58 longitude", "rand(2) / 9 - 34 latitude"
    )
    tasks = collect_task_metrics(
        spark, lambda: force_evaluation(with_nearest_peers(points, "id", "rooms", k=10))
    )
    assert (
        sum(task.shuffleWriteMetrics().recordsWritten() for task in tasks) < 6 * 30_000
    )
