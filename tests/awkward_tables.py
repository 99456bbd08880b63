"""A small dataset with the data quality problems of real exports. All names and values are synthetic.

It covers nulls and NaN throughout, ties, a hot key (one ad makes up a third of the listings and of the feed), points
at the poles and on the date line, overlapping cells, and malformed CSV lines.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rentframe.plans.rental import CITY, CONDITION, NEIGHBORHOOD, PRICE, RAW_FLAGS, ZONE
from rentframe.sources.schemas import EXPORT, STREAMED_TABLES
from tests.support import NAN

GRID_SIDE = 9
CELL_DEGREES = 0.0078125

_OTHER_SCHEMAS = {
    "grid_cells": pa.schema(
        {"id_grid": pa.int64(), "grid_row": pa.int32(), "grid_col": pa.int32()}
        | dict.fromkeys(
            ["west", "east", "south", "north", "longitude", "latitude"], pa.float64()
        )
    ),
    "places": pa.schema(
        {"place_id": pa.int64(), "kind": pa.string(), "place_name": pa.string()}
        | dict.fromkeys(["longitude", "latitude"], pa.float64())
    ),
    "neighborhood_incomes": pa.schema(
        {
            "record_id": pa.int64(),
            "city_name": pa.string(),
            "neighborhood_name": pa.string(),
        }
        | {
            "survey_year": pa.int32(),
            "households": pa.int32(),
            "mean_income": pa.float64(),
        }
    ),
    "price_index": pa.schema({"index_month": pa.date32(), "index_value": pa.float64()}),
}

_CITIES = ["Peñaflor", "Río Claro"]
_EDGE_CASE_CITIES = [
    None,
    "",
    " PEÑAFLOR\xa0",
    "Penaflor",
    "Ri\N{COMBINING ACUTE ACCENT}o Claro",
]
_NEIGHBORHOODS = ["Centro", "Álamos", "Other"]
_EDGE_CASE_NEIGHBORHOODS = [
    None,
    "",
    "NA",
    " alamos\t",
    'a "b", c\\',
    "línea\r\notra\n",
    "\N{HOUSE BUILDING}",
    "10",
    "２",
]
_EDGE_CASE_FLAGS = [
    None,
    " si ",
    "SÍ\N{EM SPACE}",
    "YES",
    "1.0",
    "0.0",
    "no\n",
    "true",
    "",
    "1.00",
]
_EDGE_CASE_POINTS = [
    (None, 1.0),
    (NAN, NAN),
    (0.0, -0.0),
    (179.999, 10.0),
    (-180.0, 10.0),
    (12.0, 90.0),
    (181.0, 0.0),
]


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table to `folder` as Parquet. Tables missing from `tables` are written empty."""
    schemas = {
        name: to_arrow_schema(schema) for name, schema in STREAMED_TABLES.items()
    } | _OTHER_SCHEMAS
    for name, schema in schemas.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


class EdgeCaseTableGenerator:
    """Generates the rows of all tables from a single random seed."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def all(self, size: int = 900) -> dict[str, list[dict]]:
        """Generate every table, with about `size` distinct ads."""
        ads = [self._ad() for _ in range(size)] + [
            {},
            {"stotalm2": NAN},
            {"lobby": 0.0},
            {"lobby": -0.0},
        ]
        listings = self._shuffled(ads + ads[:20] + ads[:1] * (size // 2))
        return {
            "listings": self._numbered(listings, "row_id", start=-7),
            "holdout_listings": self._numbered(
                [self._ad() for _ in range(80)] + [{}] + ads[:2] * 2, "id"
            ),
            "export_lines": self._export_lines(
                ads[:15] + [self._ad() for _ in range(60)]
            ),
            "ad_events": self._events(),
            "grid_cells": self._cells(),
            "places": self._places(),
            "neighborhood_incomes": self._incomes(),
            "price_index": [
                {"index_month": date(2021, month, 1), "index_value": value}
                for month, value in [
                    (2, 100.0),
                    (3, None),
                    (5, 120.0),
                    (6, 0.0),
                    (7, 150.0),
                    (8, NAN),
                ]
            ],
        }

    def _mostly(self, typical_values, edge_cases, edge_case_rate: float = 0.12):
        return self._random.choice(
            edge_cases if self._random.random() < edge_case_rate else typical_values
        )

    def _shuffled(self, rows: list) -> list:
        return self._random.sample(rows, len(rows))

    def _numbered(self, rows: list[dict], id_col: str, start: int = 1) -> list[dict]:
        return self._shuffled(
            [row | {id_col: row_id} for row_id, row in enumerate(rows, start)]
        )

    def _ad(self) -> dict:
        cell_id = self._random.randrange(GRID_SIDE**2)
        centre = (
            (cell_id % GRID_SIDE - 3.5) * CELL_DEGREES,
            (cell_id // GRID_SIDE + 0.5) * CELL_DEGREES,
        )
        longitude, latitude = self._mostly([centre], _EDGE_CASE_POINTS)
        year = self._random.choice([2021, 2022])
        surface = float(self._random.randint(20, 120))
        dates = [f"{year}-{month:02}-01" for month in range(1, 13)]
        edge_case_dates = [
            None,
            "2021-02-30",
            "2021-1-1",
            " 2021-01-01",
            "2021-01-01\n",
            "0000-01-01",
            "2020-12-31",
        ]
        rent = float(
            int(surface * self._random.uniform(8, 12) * (1 + cell_id % 5 / 10)) * 100
        )
        return {
            name: self._mostly(["Sí", "No", "No"], _EDGE_CASE_FLAGS)
            for name in RAW_FLAGS
        } | {
            "id_grid": self._mostly([cell_id], [None, -1, 5_000]),
            "meslisting": self._mostly(dates, edge_case_dates),
            "tipopropiedad": "Departamento",
            "stotalm2": self._mostly(
                [surface], [None, NAN, 0.0, -0.0, -1.0, -0.5, 9e5]
            ),
            "sconstrm2": self._mostly(
                [surface - 2.5], [None, NAN, 0.0, -3.0, surface + 1]
            ),
            "dormitorios": self._mostly([0, 1, 2], [None, 9, -1]),
            "banos": self._mostly([1, 2], [None, -2, 2**31 - 1], 0.01),
            "ambientes": self._mostly([2, 3], [None, 0, -1, 10]),
            "cocheras": self._mostly([1], [None, -1]),
            "antiguedad": self._mostly(
                ["3", "12 años"], [None, "A Estrenar", " a estrenar", "-5", "５", "no"]
            ),
            "canchatennis": self._random.choice(["No", None]),
            "jacuzzi": None,
            "areacine": self._random.choice([None, "0", "0.0"]),
            CITY: self._mostly(_CITIES, _EDGE_CASE_CITIES),
            ZONE: self._mostly(["Norte", "Sur"], [None, "norte", "O'Este.`x`"]),
            NEIGHBORHOOD: self._mostly(_NEIGHBORHOODS, _EDGE_CASE_NEIGHBORHOODS),
            CONDITION: self._mostly(["U", "N"], [None]),
            "longitude": longitude,
            "latitude": latitude,
            "year": self._mostly([year], [None, 2019, 2023]),
            PRICE: self._mostly(
                [rent], [None, NAN, 0.0, -0.5, -1.0, 1e-7, 0.1 + 0.2, 3e9], 0.05
            ),
        }

    def _export_lines(self, ads: list[dict]) -> list[dict]:
        def format_field(value: object) -> str:
            text = (
                self._random.choice(["", "NA", "null"])
                if value is None
                else " ".join(str(value).splitlines())
            )
            must_quote = "," in text or text.startswith('"')
            return (
                '"' + text.replace('"', '""') + '"'
                if must_quote or self._random.random() < 0.1
                else text
            )

        def build_line(position: int, text: str) -> str:
            return ",".join(
                text if index == position else "" for index in range(len(EXPORT))
            )

        valid = [
            ",".join(format_field(ad.get(name)) for name in EXPORT.names)
            for ad in ads + ads[10:25]
        ]
        headers = [",".join(EXPORT.names), '"id_grid",x', "id_grid", "id_grid2,x"]
        malformed = [
            "",
            " ",
            valid[0] + ",",
            valid[1][:40],
            build_line(2, '"open'),
            build_line(2, '"a"b'),
        ]
        numbers = [
            "2.0",
            "2.5",
            "1e2",
            "-0",
            " 2",
            "+2",
            "2.",
            ".5",
            "1e999",
            "2147483648",
            "2d",
            "Infinity",
        ]
        edge_cases = [
            build_line(position, text) for text in numbers for position in (0, 3, 5)
        ]
        lines = self._shuffled(
            [
                *valid,
                *headers,
                *malformed,
                *edge_cases,
                build_line(2, 'a"b\\'),
                build_line(2, ' "a" '),
            ]
        )
        rows = [
            {"file_name": self._random.choice(["a.csv", "A.csv"]), "line": line}
            for line in lines
        ]
        return self._numbered(rows, "line_id")

    def _events(self) -> list[dict]:
        events = []
        for event_id in range(600):
            event_time = datetime(2021, 1, 3) + timedelta(
                hours=12 * self._random.randrange(520), minutes=30
            )
            delay = self._mostly(
                [timedelta(0)],
                [timedelta(7), timedelta(7, microseconds=1), timedelta(40)],
                0.3,
            )
            half_cell_coords = [step * CELL_DEGREES / 2 for step in range(-9, 20)]
            point = self._random.choice(half_cell_coords), self._random.choice(
                half_cell_coords
            )
            longitude, latitude = self._mostly(
                [point], [*_EDGE_CASE_POINTS, (1e300, -1e300)]
            )
            events.append(
                {
                    "event_id": event_id,
                    "ad_id": self._mostly(range(2, 90), [1], 1 / 3),
                    "event_type": self._mostly(
                        ["publish", "edit", "withdraw"], [None, "Publish", "view"]
                    ),
                    "event_ts": self._mostly(
                        [event_time], [None, datetime(2021, 9, 5, 0, 30)]
                    ),
                    "received_ts": event_time + delay,
                    ZONE: self._mostly(["Norte", "Sur"], [None]),
                    "stotalm2": self._mostly([40.0], [None, NAN]),
                    "ambientes": [2, 2, 2, 3, 2, 2, None, 2, 2, 3, 0][event_id % 11],
                    "exact_longitude": longitude,
                    "exact_latitude": latitude,
                    "precio_pesos": self._mostly(
                        [self._random.uniform(1e4, 1e5)], [None, NAN, 0.0, -5.0]
                    ),
                }
            )
        return self._shuffled(events + events[:60] + events[:1] * 200)

    def _cells(self) -> list[dict]:
        def build_cell(cell_id: int, row: int, col: int, size: float) -> dict:
            west = (col - 4) * CELL_DEGREES
            south = row * CELL_DEGREES
            bounds = {
                "west": west,
                "east": west + size,
                "south": south,
                "north": south + size,
            }
            centre = {"longitude": west + size / 2, "latitude": south + size / 2}
            return (
                {"id_grid": cell_id, "grid_row": row, "grid_col": col} | bounds | centre
            )

        regular_cells = [
            build_cell(cell_id, *divmod(cell_id, GRID_SIDE), CELL_DEGREES)
            for cell_id in range(GRID_SIDE**2)
        ]
        return self._shuffled(
            [
                *regular_cells[:30],
                *regular_cells[36:],
                build_cell(-1, -1, -1, 3 * CELL_DEGREES),
            ]
        )

    def _places(self) -> list[dict]:
        kinds = [
            "rail_station",
            "metro_station",
            "bus_stop",
            "school",
            "park",
            "hospital",
            "mall",
        ]
        points = [
            (self._random.uniform(-0.04, 0.04), self._random.uniform(0, 0.07))
            for _ in range(70)
        ]
        places = [
            {"kind": self._mostly(kinds, [None, "Park"]), "longitude": x, "latitude": y}
            for x, y in points
        ] + [
            {"kind": "rail_station", "longitude": x, "latitude": y}
            for x, y in [(-179.999, 10.0), (NAN, 0.0)]
        ]
        return self._numbered(places + places[:20], "place_id")

    def _incomes(self) -> list[dict]:
        records = [
            {
                "city_name": self._mostly(_CITIES, _EDGE_CASE_CITIES, 0.5),
                "neighborhood_name": self._mostly(
                    _NEIGHBORHOODS, _EDGE_CASE_NEIGHBORHOODS, 0.3
                ),
                "survey_year": self._mostly([2019, 2021, 2022], [None]),
                "mean_income": self._mostly(
                    [self._random.uniform(1e5, 5e5)], [None, NAN, 0.0]
                ),
            }
            for _ in range(50)
        ]
        return self._numbered(records, "record_id")
