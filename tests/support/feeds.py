"""Synthetic raw feeds for tests, including deliberately malformed values."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from kerbside.gtfs import MODEL_COLUMNS

COLUMNS = {
    **MODEL_COLUMNS,
    "stops": (*MODEL_COLUMNS["stops"], "zone_id"),
    "agency": ("agency_id", "agency_name"),
    "calendar_dates": ("service_id", "exception_date", "exception_type"),
    "shapes": ("shape_id", "shape_pt_lat", "shape_pt_lon", "shape_pt_sequence"),
}

HUB_STOP_ID = "00000001"
BAD_TIMES = (
    "",
    "08:30",
    "08:60:00",
    "ab:00:00",
    "07:15:00 ",
    "10:20:30\n",
    "０8:00:00",
    "-1:00:00",
)
BAD_INTEGERS = ("", "x", "3.0", "2147483648", "\t1", "１")
BAD_DECIMALS = ("46,2", "1e1", "NaN", "46.", ".5", " ")
BAD_DATES = ("", "20260230", "2026-08-05", "00000101", "20260805 ")


def write_feed(folder: Path, tables: dict[str, list[tuple]], without: str = "") -> str:
    """Write the raw tables as Parquet. Tables missing from ``tables`` are written empty."""
    folder.mkdir(exist_ok=True)
    for name in COLUMNS.keys() - {without}:
        columns = COLUMNS[name]
        load_date = "2026-08-01" if name == "shapes" else "2026-08-05"
        lineage = {
            "_source_file": f"{name}.txt",
            "_extraction_date": load_date,
            "_loaded_at": load_date,
        }
        rows = [dict(zip(columns, row)) | lineage for row in tables.get(name, [])]
        schema = pa.schema(dict.fromkeys([*columns, *lineage], pa.string()))
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def format_time(seconds: int, hour_width: int = 2) -> str:
    return f"{seconds // 3600:0{hour_width}}:{seconds // 60 % 60:02}:{seconds % 60:02}"


def make_small_feed() -> dict[str, list[tuple]]:
    """Return a feed small enough to verify by hand. Agency AG1 has values that fail type conversion."""
    full_year = ("20260101", "20261231")
    return {
        "agency": [("AG0", "Metro North"), ("AG1", "Coast")],
        "routes": [
            ("R1", "AG0", "007 ", "Centre, via Park", "3", "FF0000", "FFFFFF"),
            ("R2", "AG0", "N.1", "Night line", "3", "", ""),
            ("R9", "AG1", "X", "Out of scope", "3", "", ""),
        ],
        "trips": [
            ("T1", "R1", "WK", "Centre", "0", "H1"),
            ("T2", "R1", "WK", "Centre", "0", "H1"),
            ("T3", "R1", "ALL", "Park", "1", "H1"),
            ("T4", "R2", "WE", "Night", "0", ""),
            ("T5", "R2", "NONE", "Never", "0", ""),
            ("T6", "R2", "EXC", "Holiday", "0", ""),
            ("T9", "R9", "OUT", "Coast", "", ""),
        ],
        "calendar": [
            ("WK", *"1111100", *full_year),
            ("ALL", *"1111111", "20200101", "20201231"),
            ("WE", *"0000011", *full_year),
            ("NONE", *"0000000", *full_year),
            ("OUT", *"1111100", "soon", "later"),
        ],
        "stop_times": [
            ("T1", "A", "08:00:00", "08:00:00", "1"),
            ("T1", "B", "08:20:00", "08:21:00", "2"),
            ("T2", "A", "8:30:00", "8:30:00", "1"),
            ("T2", "B", "08:59:59", "09:00:30", "2"),
            ("T3", "A", "01:30:00", "01:30:00", "1"),
            ("T3", "D", "01:45:00", "01:45:00", "2"),
            ("T4", "A", "25:30:00", "25:30:00", "1"),
            ("T4", "C", "25:50:00", "25:50:00", "2"),
            ("T5", "E", "10:00:00", "10:00:00", "1"),
            ("T6", "A", "11:00:00", "11:00:00", "1"),
            ("T9", "A", "noon", "noon", "first"),
            ("T9", "Z", "12:30:00", "12:30:00", "2"),
        ],
        "stops": [
            ("A", "Hub ", "40.1", "-3.1", "Z0"),
            ("B", "Park", "40.2", "-3.2", "Z1"),
            ("C", "NA", "40.3", "-3.3", "Z1"),
            ("D", "No position", "", "", "Z1"),
            ("E", "Dormant", "40.5", "-3.5", "Z2"),
            ("U", "Unserved", "40.6", "-3.6", "Z2"),
            ("Z", "Coast", "unknown", "unknown", ""),
        ],
    }


def make_fuzzed_feed(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate a random feed with duplicate keys, dangling foreign keys and edge-case values.

    Values that would fail a build are never assigned to agency AG0.
    """
    rng = random.Random(seed)

    def fuzz(default, *alternatives, rate=0.15):
        return rng.choice(alternatives) if rng.random() < rate else default

    def random_name():
        return rng.choice(
            [None, "", "NA", " Plaza ", "\tTab ", "007", "Ñu", "\U0001f68c", "～"]
        )

    def random_position():
        lat, lon = fuzz(
            (46.2, 0.0), (89.9995, 40.0), (-12.0, 179.999), (-12.0, -179.999), (0, 0)
        )
        lat = lat + rng.randint(-3, 3) * 0.0011
        lon = lon + rng.uniform(-0.003, 0.003)
        formatted = f"{lat:.6f}", f" {lon:+.7f} "
        return fuzz(formatted, ("46.2", "0.001"), ("0.0", "-0"), ("91", "0"))

    stop_ids = [
        HUB_STOP_ID,
        "",
        "é",
        "\U0001f68c",
        "～",
        *(f"{i:03}" for i in range(60)),
    ]
    services = ["", *(f"S{i}" for i in range(9))]
    shape_ids = ["", *(f"H{i}" for i in range(6))]
    in_scope_routes = ["", *(f"R{i}" for i in range(7))]
    other_agencies = ["AG1", "AG2", "ag0", "AG0 ", ""]
    other_routes = [f"X{i}" for i in range(8)]
    tables = {table: [] for table in COLUMNS}
    tables["agency"] = [
        (agency, random_name()) for agency in ("AG0", "AG0", "AG1", "AG7", "")
    ]

    for route in in_scope_routes + other_routes:
        agency = "AG0" if route in in_scope_routes else rng.choice(other_agencies)
        edge_case_types = (
            None,
            "03",
            " 3 ",
            "+700",
            *(() if route in in_scope_routes else BAD_INTEGERS),
        )
        for route_agency in (agency, *fuzz((), [agency], ["AG2"], rate=0.4)):
            route_type = fuzz("3", *edge_case_types, rate=0.6)
            tables["routes"].append(
                (
                    route,
                    route_agency,
                    random_name(),
                    random_name(),
                    route_type,
                    random_name(),
                    "",
                )
            )

    for service in [*services[:-1], *rng.sample(services[:-1], 4), *["BAD"] * 5]:
        day_flags = [fuzz(rng.choice("011"), None, "1 ", "true") for _ in range(7)]
        days = ["20260101", "20260228", "20260805", "20260808", "20261231", "20280229"]
        period = sorted(rng.sample(days[:3], 1) + rng.sample(days[2:], 1))
        period = fuzz(period, period[::-1], [None, period[1]])
        if service == "BAD":
            period[rng.randrange(2)] = rng.choice(BAD_DATES)
        tables["calendar"].append(
            (service, *(["0"] * 7 if service == "S3" else day_flags), *period)
        )
    for _ in range(25):
        days = ["20260805", "20260808", "20260831", "20270101"]
        day = fuzz(rng.choice(days), None, *BAD_DATES)
        exception_type = fuzz(rng.choice("1112"), None, "01", "3")
        tables["calendar_dates"].append((rng.choice(services), day, exception_type))

    for stop in stop_ids[:-4] + rng.sample(stop_ids[:-4], 15):
        lat, lon = fuzz(random_position(), ("", ""), (None, "1.0"), ("46.2", ""))
        zone = fuzz(f"Z{rng.randrange(9)}", None, "")
        tables["stops"].append((stop, random_name(), lat, lon, zone))
    tables["stops"] += [
        ("BAD", random_name(), bad_lat, "", "Z1") for bad_lat in BAD_DECIMALS
    ]

    for shape in shape_ids[:-1]:
        for _ in range(1 if shape == "H0" else 25):
            point_sequence = fuzz(
                str(rng.randrange(20) * 150_000), "-1", None, *BAD_INTEGERS
            )
            lat, lon = random_position()
            tables["shapes"].append(
                (shape, fuzz(lat, None, *BAD_DECIMALS), lon, point_sequence)
            )

    for route in [*in_scope_routes, *other_routes, "unlisted"]:
        in_scope = route in in_scope_routes
        start = rng.randrange(len(stop_ids) - 5)
        pattern = (
            fuzz([], [HUB_STOP_ID], rate=0.4)
            + stop_ids[start : start + rng.randint(2, 14)]
        )
        pattern += fuzz([], pattern[:1], [] if in_scope else ["BAD"], rate=0.5)
        for trip_index in range(rng.randint(4, 40)):
            trip = f"{route}-{trip_index}" if route or trip_index else ""
            for _ in range(fuzz(1, 2, 3)):
                trip_route = fuzz(
                    route, *(in_scope_routes if in_scope else other_routes), rate=0.03
                )
                service = fuzz(rng.choice(services), "S0" if in_scope else "BAD")
                direction = fuzz("0", "1", None, *(() if in_scope else BAD_INTEGERS))
                shape = fuzz(rng.choice(shape_ids), None)
                tables["trips"].append(
                    (trip, trip_route, service, random_name(), direction, shape)
                )
            time_s = fuzz(
                rng.randrange(27_000, 36_000, 120), 0, 86_400, 172_560, 360_000
            )
            sequence_step = fuzz(1, 10, 400_000, rate=0.3)
            hour_width = fuzz(2, 1)
            for stop_index, stop in enumerate(
                fuzz(pattern, pattern[::-1], pattern[::-1], pattern[:1], rate=0.6)
            ):
                times = []
                for delta_s in (
                    fuzz(120, 0, 67, 600, -181, rate=0.4),
                    fuzz(0, 30, -20),
                ):
                    time_s = max(time_s + delta_s, 0)
                    times.append(
                        fuzz(
                            format_time(time_s, hour_width),
                            None,
                            *(() if in_scope else BAD_TIMES),
                        )
                    )
                edge_case_sequences = (
                    None,
                    "-1",
                    "01",
                    " +2 ",
                    *(() if in_scope else BAD_INTEGERS),
                )
                sequence = fuzz(
                    str(stop_index * sequence_step), *edge_case_sequences, rate=0.08
                )
                times = fuzz(times, [None, None])
                stop_time_trip = fuzz(trip, "lost", rate=0.01)
                tables["stop_times"].append((stop_time_trip, stop, *times, sequence))

    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
    return tables
