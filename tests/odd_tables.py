"""Raw test tables with many edge cases. All data, including the malformed text, is synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from offblock import domain
from offblock.sources.schemas import AIRPORTS, RAW_TABLES

# Dates around New Year, leap days, DST transitions, holidays, pandemic phases and the calendar boundaries.
DAYS = (
    "2014-12-30 2015-01-01 2018-12-31 2019-01-01 2019-02-01 2019-03-10 2019-05-02 2019-11-03 2019-12-31 "
    "2020-01-16 2020-02-29 2020-03-14 2020-05-29 2020-08-05 2021-04-01 2021-07-05 2021-12-31"
).split()
INVALID_DAYS = [
    "",
    "2019-02-30",
    "2019-1-1",
    "2019-03-10 ",
    "2019-03-10\n",
    "20190310",
    "２０１９-03-10",
]
HHMM_TIMES = [0, 5, 45, 100, 130, 230, 300, 330, 600, 1900, 2200, 2300, 2359, 2400]
INVALID_HHMM_TIMES = [None, -5, 1275, 2401, 2**31 - 1]
MINUTES = [
    0.0,
    0.0,
    0.0,
    3.0,
    7.0,
    14.9,
    15.0,
    40.5,
    300.0,
    -2.5,
    None,
    math.nan,
    3e9,
    math.inf,
]
READINGS = [
    None,
    None,
    "",
    " 7 ",
    "+0.03",
    "-0.01s",
    "12.70",
    ".5",
    "5.",
    "-3",
    "45s",
    "T",
    "nan",
    "1e3",
]
READINGS += ["1.2.3", "-", "\t4", "99", "999", "999.9", "9999", "2147483648", "٣"]
SKY_CONDITIONS = [
    None,
    "",
    " CLR:00 ",
    "FEW:02 45 FEW:02 70 OVC:08 90s",
    "BKN:07s 25 BKN:7 12345",
    "VVV:09 2",
]
SKY_CONDITIONS += ["OVC:08", "sct:04 10", "SCT:004 10 SCT:04  10 SKC"]

# IATA code -> (airport ID, longitude, latitude, call sign).
AIRPORT_LOCATIONS = {
    "HUB": (1, "-75.5", "40", "KHUB"),
    "BRD": (2, "-85", "35.0", "KBRD"),
    "HOL": (9, "-90.", "+40", "KHOL"),
    "FAR": (10, " 80 ", "20", "KFAR"),
    "GUM": (11, "145", "13", "PGUM"),
    "SEA": (12, "0", "0", "KHUB"),
    "MRS": (13, "10", "10", "nan"),
    "NOP": (14, "nan", None, "KNOP"),
}
UNLISTED_AIRPORTS = {"SJU": 15, "HUB ": 1, "hub": 16, "nan": 17}
STATIONS = {
    "KHUB": "0001",
    "KBRD": "0002",
    "KHOL": "0003",
    "KFAR": "0004",
    "PASY": "0005",
    "TJIG": "1",
}


def build() -> dict[str, list[dict]]:
    rng = random.Random(7)
    flights = [_make_flight(rng, index) for index in range(900)]
    reports = [_make_weather_report(rng, index) for index in range(3000)]
    predictions = [
        _make_prediction(rng, flight_id, model_name)
        for flight_id in [flight["flight_id"] for flight in flights[::2]] + [10**15]
        for model_name in ("steady", "steady ", "never")
    ] + [_make_prediction(rng, flights[1]["flight_id"], "lonely")]
    tables = {"flights": flights, "weather": reports, "predictions": predictions}
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 3) + [rows[0]] * (len(rows) // 2)
        rng.shuffle(rows)
    lookup_tables = {
        "airports": _make_airports(),
        "stations": _make_stations(),
        "zones": _make_zones(),
    }
    return tables | lookup_tables | {"airport_lines": _make_airport_lines()}


def write(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write the raw tables to a directory as Parquet files. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in RAW_TABLES:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(RAW_TABLES[name])), path)


def _choose_value_or_edge_case(
    rng: random.Random, typical_values: list, edge_cases: list
):
    return rng.choice(edge_cases if rng.random() < 0.06 else typical_values)


def _make_flight(rng: random.Random, index: int) -> dict:
    airport_ids = {
        code: location[0] for code, location in AIRPORT_LOCATIONS.items()
    } | UNLISTED_AIRPORTS
    flight = {
        "flight_id": index * 7 - 50,
        "fl_date": _choose_value_or_edge_case(rng, DAYS, INVALID_DAYS),
        "crs_dep_time": _choose_value_or_edge_case(rng, HHMM_TIMES, INVALID_HHMM_TIMES),
        "quarter": 1,
        "month": rng.randint(1, 12),
        "day_of_month": rng.randint(8, 11),
        "day_of_week": rng.randint(1, 7),
        "op_unique_carrier": rng.choice(["AA", " AA", "aa", "", "ﬁ", "𝔸"]),
        "tail_num": rng.choice(["N1", "N1", "N1 ", "n1", "", "nan", "no_data", None]),
        "op_carrier_fl_num": rng.choice([1, -2, None]),
        "dep_delay_group": rng.choice([-2, 0, 12, None]),
        "dep_time_blk": rng.choice(["0600-0659", " 0600-0659 ", "\t0700", None]),
        "distance_group": rng.choice([1, 9, 10, None]),
        "cancelled": _choose_value_or_edge_case(rng, [0.0], [1.0, 1.0, 2.0, math.nan]),
    }
    for name in (
        "dep_delay",
        "dep_delay_new",
        "taxi_out",
        "taxi_in",
        "distance",
        *domain.DELAY_CAUSES,
    ):
        flight[name] = rng.choice(MINUTES)
    for side in domain.SIDES:
        code = _choose_value_or_edge_case(
            rng, ["HUB", "HUB", "BRD", "HOL", "FAR", "GUM"], list(airport_ids)
        )
        flight |= {
            side: code,
            f"{side}_airport_id": airport_ids[code],
            f"{side}_city_name": rng.choice(
                [f"{code} City", f" {code} City", "", None]
            ),
            f"{side}_state_abr": rng.choice([code[:2], code[:2] + " ", None]),
        }
    return flight


def _make_weather_report(rng: random.Random, index: int) -> dict:
    location_index = _choose_value_or_edge_case(rng, [0, 0, 1, 2, 3, 4], [5, 6, 7])
    _, longitude, latitude, _ = list(AIRPORT_LOCATIONS.values())[location_index]
    hour = rng.choice([-1, 0, 1, 2, 3, 4, 5, 18, 21, 22, 23, 24, 25])
    local_time = datetime.fromisoformat(rng.choice(DAYS)) + timedelta(
        hours=hour, minutes=rng.choice([10, 53])
    )
    invalid_dates = [
        "",
        "2019-02-30T01:00:00",
        "2019-03-10T24:00:00",
        "2019-03-10 01:00:00",
        "2019-03-10T01:00",
    ]
    report = {
        name: rng.choice([rng.choice(READINGS), str(rng.randint(0, 60))])
        for name in domain.READINGS
    }
    return report | {
        "reading_id": 5000 - index,
        "station": f"{location_index + 1:04}",
        "date": _choose_value_or_edge_case(
            rng, [local_time.isoformat()], invalid_dates
        ),
        "longitude": longitude,
        "latitude": latitude,
        "name": _choose_value_or_edge_case(
            rng,
            ["A, QB US", "B\tUS"],
            [None, "COLUMBUS", "A us", "A US ", "A US\n", "US"],
        ),
        "source": _choose_value_or_edge_case(rng, ["7"], [None, "07", "7 "]),
        "hourly_pressure_tendency": "3",
        "hourly_wind_gust_speed": None,
        "hourly_wet_bulb_temperature": report["hourly_dew_point_temperature"],
        domain.SKY_CONDITIONS_COLUMN: rng.choice(SKY_CONDITIONS),
        "received_at": local_time + timedelta(days=rng.choice([0, 0, 0, 366, 732])),
    }


def _make_prediction(rng: random.Random, flight_id: int, model_name: str) -> dict:
    return {
        "flight_id": flight_id,
        "model_name": model_name,
        "score": rng.choice([rng.random(), 0.5, 0.0, -0.0, None, math.nan, math.inf]),
        "predicted_label": (
            0 if model_name == "never" else rng.choice([0, 1, 2, 7, None])
        ),
        "predicted_minutes": rng.choice(MINUTES[:-2] + [-math.inf]),
    }


def _make_airports() -> list[dict]:
    types = ["large_airport", " heliport ", "nan", None]
    elevations = ["412.0", "-12.9", "nan", "1e3", None]
    rows = [
        {
            "id": f"1{index}",
            "iata_code": code,
            "gps_code": call_sign,
            "longitude_deg": longitude,
            "latitude_deg": latitude,
            "type": types[index % 4],
            "elevation_ft": elevations[index % 5],
            "scheduled_service": "yes",
        }
        for index, (code, (_, longitude, latitude, call_sign)) in enumerate(
            AIRPORT_LOCATIONS.items()
        )
    ]
    duplicate_code_row = rows[1] | {"id": "9", "iata_code": "HUB"}
    return [
        duplicate_code_row,
        *rows,
        rows[0] | {"id": "20", "iata_code": "nan"},
        {"id": "21"},
    ]


def _make_stations() -> list[dict]:
    return [
        {
            "neighbor_call": call_sign,
            "station_id": station,
            "distance_to_neighbor": distance,
        }
        for call_sign, nearest_station in STATIONS.items()
        for station, distance in [
            ("9", 1.5),
            (nearest_station, 1.5),
            ("0", math.nan),
            ("00", 2.0),
        ]
    ]


def _make_zones() -> list[dict]:
    def make_box(west, south, east, north):
        return [(west, south), (east, south), (east, north), (west, north)]

    rings = [
        (
            "America/New_York",
            [(-80, 25), (-60, 25), (-60, 45), (math.nan, 0), (-90, 45), (-80, 25)],
        ),
        (
            "America/Chicago",
            [(-80, 25), (-90, 45), (None, 3), (-100, 45), (-100, math.inf), (-100, 25)],
        ),
        ("America/Chicago", make_box(-91, 39, -89, 41)),
        ("America/Phoenix", make_box(-91, 39, -89, 41)),
        ("Asia/Kolkata", make_box(70, 10, 90, 30)),
        ("Asia/Tokyo", make_box(60, -200, 100, 200)),
        ("Pacific/Guam", make_box(144, 12, 146, 14)),
        ("Mars/Olympus", make_box(9, 9, 11, 11)),
        ("Etc/UTC", []),
        ("Etc/UTC", [(0, 0)]),
    ]
    return [
        {"zone": zone, "ring": [{"lon": x, "lat": y} for x, y in ring]}
        for zone, ring in rings
    ]


def _make_airport_lines() -> list[dict]:
    def make_csv_line(*fields: str) -> str:
        return ",".join([*fields, *[""] * (18 - len(fields))])

    lines = [
        ",".join(AIRPORTS.names),
        make_csv_line(
            "1",
            "NA",
            " padded ",
            '"a, ""quoted"" name"',
            "007",
            '""',
            "back\\slash",
            "Ōsaka",
            '""""',
        ),
        make_csv_line('"id"', "a quoted header"),
        make_csv_line("id ", "not a header"),
        make_csv_line(),
        make_csv_line("2", '"' + 'long "" field, ' * 20_000 + '"'),
        make_csv_line("#3", "not a comment"),
        make_csv_line("#3", "not a comment"),
        "",
        "4,cut",
        make_csv_line("5") + ",overlong",
        make_csv_line("6", 'stray " quote'),
        make_csv_line("7", '"unclosed'),
        make_csv_line("8", '"text" after'),
    ]
    return [{"line_id": index, "line": text} for index, text in enumerate(lines)]
