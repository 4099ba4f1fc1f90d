"""Generate a small dataset with frequent edge cases and a third of the trips skewed to one route.

All data, including the malformed strings and lines, is synthetic.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from farelane.schema import CHARGE_COLUMNS, TRIP_FIELDS
from tests.support import HEADER, Dataset, to_csv_line, trip, write_dataset

_EDGE_CASE_AMOUNTS = [None, 0.0, -0.0, -2.5, 1.005, -1.005, 2.675, 0.004, 750.0]
_INVALID_AMOUNTS = [math.nan, math.inf, -math.inf, 1e9, 2e9]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2019-03-01",
    "2019-3-1 8:00:00",
    " 2019-03-01 08:00:00",
    "2019-03-01 08:00:00 ",
    "2019-03-01 08:00:00.5",
    "2019-03-01T08:00:00Z",
    "2019-02-30 08:00:00",
    "13/01/2019 08:00:00",
    "２０１９-03-01 08:00:00",
    "2001-01-01 00:00:00",
    "2077-06-02T07:48:22",
    "2019-03-10 02:30:00",
    "2019-11-03 01:30:00",
    "2020-06-30 23:59:59",
]
_EDGE_CASE_VALUES = {
    "vendor_id": [None, 4],
    "pickup_text": _EDGE_CASE_TIMESTAMPS,
    "dropoff_text": _EDGE_CASE_TIMESTAMPS,
    "passenger_count": [None, -1, 0, 8, 9],
    "trip_distance": [
        None,
        math.nan,
        math.inf,
        -1.0,
        0.0,
        0.001,
        1.005,
        10.0,
        500.0,
        500.01,
    ],
    "pickup_location_id": [None, 0, -7, 2**60, 2**60 + 1],
    "dropoff_location_id": [None, 0, 99],
    "rate_code_id": [None, 2, 99],
    "store_and_fwd_flag": [None, "", " N", "n", "Y"],
    "payment_type": [None, 0, 3, 4, 5, 6, 7],
    **dict.fromkeys(
        (*CHARGE_COLUMNS, "total_amount"), _EDGE_CASE_AMOUNTS * 8 + _INVALID_AMOUNTS
    ),
}
_EDGE_CASE_FILE_NAMES = [
    "",
    "2019",
    "extra.csv",
    "trips_2019-13.csv",
    "a/b=c %2B [1]_2019-04.csv",
    "é.csv",
]
_BOROUGHS = [
    "North",
    "North",
    "South",
    "south",
    "Île",
    None,
    "Unknown",
    "North",
    "South",
    "Île",
]
_SERVICE_ZONES = {2: "Airport", 3: "airport", 4: None, 6: "Airport"}
_TIMESTAMP_FORMATS = ["%Y-%m-%d %H:%M:%S"] * 8 + [
    "%Y-%m-%dT%H:%M:%S",
    "%m/%d/%Y %H:%M:%S",
]

# Start times for trips that cross midnight, a year boundary, and both DST transitions.
_EDGE_CASE_START_TIMES = [
    "2019-03-10 01:55:00",
    "2019-03-10 02:50:00",
    "2020-03-08 02:15:00",
    "2019-11-03 01:55:00",
    "2019-12-31 23:50:00",
    "2019-04-30 23:45:00",
]


def write_edge_case_dataset(output_dir: Path, seed: int = 7) -> Dataset:
    rng = random.Random(seed)
    raw_trips = _trips(rng, 4_000)
    files, lines = _generate_source_files(rng)
    return write_dataset(
        output_dir,
        raw_trips=raw_trips,
        redelivered_trips=_generate_deliveries(rng, raw_trips),
        city_zones=[
            {
                "location_id": zone_id,
                "borough": borough,
                "zone_name": rng.choice([None, "Dock, East", "dock, east ", "Été"]),
                "service_zone": _SERVICE_ZONES.get(zone_id, "Core"),
            }
            for zone_id, borough in enumerate(_BOROUGHS, start=1)
        ],
        source_files=files,
        source_lines=lines,
        load_manifest=[{"file_name": "absent.csv"}, *files[1:]],
    )


def _trips(rng: random.Random, count: int) -> list[dict]:
    trips = [trip(start, route=(1, 2)) for start in _EDGE_CASE_START_TIMES]
    while len(trips) < count:
        random_value = rng.random()
        if random_value < 0.9:
            trips.append(_generate_trip(rng))
            continue
        duplicate = dict(
            rng.choice(trips), source_file=rng.choice(trips)["source_file"]
        )
        if random_value < 0.94 and duplicate["total_amount"] is not None:
            duplicate.update(total_amount=-duplicate["total_amount"], payment_type=4)
        trips.append(duplicate)
    rng.shuffle(trips)
    return trips


def _generate_trip(rng: random.Random) -> dict:
    days = rng.randrange(440) if rng.random() < 0.95 else rng.randrange(440, 560)
    start = datetime(2019, 1, 1) + timedelta(days, minutes=10 * rng.randrange(144))
    seconds = rng.choice([0, -60, 1, 21_600, 21_601, *range(120, 3_000, 60)])
    route = (1, 2) if rng.random() < 1 / 3 else (rng.randint(1, 9), rng.randint(1, 9))
    fare = rng.randrange(10, 60) / 2
    tip = rng.randrange(400) / 100
    record = trip(
        str(start),
        seconds,
        route,
        vendor_id=rng.randint(1, 2),
        passenger_count=rng.randint(1, 4),
        trip_distance=rng.randrange(1, 120) / 10,
        payment_type=rng.randint(1, 2),
        fare_amount=fare,
        tip_amount=tip,
        total_amount=round(fare + tip + rng.choice([1.3, 1.3, 3.8, 1.0]), 2),
    )
    for field in ("pickup_text", "dropoff_text"):
        timestamp_format = rng.choice(_TIMESTAMP_FORMATS)
        record[field] = datetime.fromisoformat(record[field]).strftime(timestamp_format)
    for field, values in {
        **_EDGE_CASE_VALUES,
        "source_file": _EDGE_CASE_FILE_NAMES,
    }.items():
        if rng.random() < 0.04:
            record[field] = rng.choice(values)
    return record


def _generate_deliveries(rng: random.Random, raw_trips: list[dict]) -> list[dict]:
    def make_delivery(name: str, day: int, records: list[dict]) -> list[dict]:
        return [
            dict(row, source_file=name, delivered_at=datetime(2020, 7, day))
            for row in records
        ]

    def make_revised_trips(name: str) -> list[dict]:
        sampled_trips = [
            row
            for row in raw_trips
            if row["source_file"] == name and rng.random() < 0.8
        ]
        return sampled_trips + _trips(rng, 20)

    rows = [
        *make_delivery("trips_2019-03.csv", 9, make_revised_trips("trips_2019-03.csv")),
        *make_delivery("trips_2019-03.csv", 2, make_revised_trips("trips_2019-03.csv")),
        *make_delivery("trips_2019-05.csv", 2, [trip(passenger_count=0)]),
        *make_delivery("new.csv", 3, _trips(rng, 20)),
        *make_delivery("", 4, make_revised_trips("")),
        *make_delivery(
            _EDGE_CASE_FILE_NAMES[4], 4, make_revised_trips(_EDGE_CASE_FILE_NAMES[4])
        ),
    ]
    rng.shuffle(rows)
    return rows


def _generate_source_files(rng: random.Random) -> tuple[list[dict], list[dict]]:
    headers = {
        "unlisted (copy).csv": HEADER,
        "trips_2019-03.csv": HEADER,
        "trips [1] {a} %2B+é.csv": HEADER.upper().replace(",", " , "),
        "reordered.csv": ",".join(reversed(TRIP_FIELDS)),
        "extended.csv": f"{HEADER},tip_amount",
        "incomplete.csv": HEADER.replace("extra,", ""),
        "other_columns.csv": "vendor_id,fare_amount",
        "trips.csv.tmp": HEADER,
    }
    lines = []
    for name, header in headers.items():
        fields = [field.strip().lower() for field in header.split(",")]
        csv_lines = [to_csv_line(record, fields) for record in _trips(rng, 80)]
        csv_lines += [
            "",
            "   ",
            header,
            "-- resumed --",
            ",",
            "1,2019-03-01 08:00:00",
            "x," * 400,
        ]
        csv_lines.append(
            ",".join(f'"{field}"' for field in to_csv_line(trip(), fields).split(","))
        )
        for field, text in [
            ("passenger_count", "1.0"),
            ("passenger_count", " 1"),
            ("passenger_count", "+1"),
            ("vendor_id", "2147483648"),
            ("vendor_id", "１"),
            ("fare_amount", "$7"),
            ("fare_amount", "7d"),
            ("fare_amount", '"1,204.50"'),
            ("store_and_fwd_flag", '"N,resent"'),
            ("store_and_fwd_flag", '""'),
            ("store_and_fwd_flag", '"back\\"'),
        ]:
            csv_lines.append(to_csv_line(trip(**{field: text}), fields))
        lines += [{"file_name": name, "line_text": text} for text in csv_lines]

    lines.append({"file_name": "empty.csv", "line_text": to_csv_line(trip())})
    line_ids = rng.sample(range(-1_000, 100_000), len(lines))
    headers |= {"empty.csv": None, "header_only.csv": HEADER}
    return (
        [
            {"file_name": name, "header_line": header}
            for name, header in headers.items()
        ],
        [
            dict(line, line_id=line_id)
            for line, line_id in zip(lines, line_ids, strict=True)
        ],
    )
