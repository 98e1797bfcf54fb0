"""Small, skewed test tables in which nearly every value is an edge case and a third of the rows share one hot key.

All data here, including the corrupted text, is synthetic.
"""

import json
import random

from roadledger.datasets import CRASHES, PERSONS, VEHICLES
from roadledger.sources.geocoders import REQUEST_FIELDS
from tests.support import make_response

NO_BREAK_SPACE = "\xa0"
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
CAR_EMOJI = "\N{AUTOMOBILE}"
LIGATURE = "\N{ARABIC LIGATURE LAM WITH ALEF ISOLATED FORM}"

HOT_CRASH_ID = "4030165"
CRASH_IDS = [
    None,
    "",
    " ",
    " 7",
    "7",
    "7_1",
    "04030165",
    " +4030165",
    "NULL",
    CAR_EMOJI,
    LIGATURE,
    *map(str, range(8, 330)),
]
MISSING_VALUES = [None, "", " ", f"\t{NO_BREAK_SPACE}"]
EDGE_CASE_STRINGS = [
    'a "b", c\\',
    "two\nlines\r\n",
    "\\",
    '"',
    " 007 ",
    "NaN",
    "NULL",
    "None",
    "#é",
    'x\x00"y',
    *MISSING_VALUES,
]
NUMBERS = [
    "0",
    "1",
    "2",
    " 3 ",
    "+1",
    "-1",
    "1.0",
    "x",
    "120",
    "121",
    "0000000007",
    "2147483648",
    "9" * 19,
    *MISSING_VALUES,
]
LABELS = [
    "Glare",
    "glare",
    " Glare ",
    f"Ice{IDEOGRAPHIC_SPACE}",
    "A, B",
    "Unspecified",
    "UNSPECIFIED",
    "nan",
    "NaN",
    *MISSING_VALUES,
]
VEHICLE_TYPES = [
    "Sedan",
    "Sedan",
    "sedan ",
    "Sedn",
    "Sedans",
    "Esdan",
    "Bus",
    "Bús",
    "B",
    CAR_EMOJI,
    LIGATURE,
    "nan",
    *MISSING_VALUES,
]
STREETS = [
    "Elm Road",
    f" elm {NO_BREAK_SPACE}road",
    "ASH\tWAY",
    "Ash Way",
    "Bay",
    'x, "y"\nz',
    *MISSING_VALUES,
]
INVALID_COORDINATES = [
    "0",
    "-0.0",
    "NaN",
    "inf",
    "1e999",
    "4d",
    "41,3",
    "0x1p3",
    "41.3\n",
    "999",
    "1e-2",
    *MISSING_VALUES,
]
DATES = [
    *[
        "2021-03-14T00:00:00.000",
        "2021-03-14",
        " 2021-03-15 ",
        "2021-03-15T23:59:59",
        "2018-11-04T00:30:00.250",
    ]
    * 4,
    *[
        "2020-02-29",
        "2024-01-31",
        "2023-12-01",
        "2021-02-30",
        "2021-3-4",
        "2021-03-14T24:00:00",
        "2021-03-14\n",
    ],
    *[
        "2021-03-14 10:00:00",
        "2021-03-14T10:00",
        "2021-03-14T10:00:00Z",
        "03/14/2021",
        "0000-01-01",
        *MISSING_VALUES,
    ],
]
TIMES = [
    *[
        "0:00",
        "00:05:00",
        "23:55",
        "11:54:59 PM",
        "12:15 am",
        "12:00 Pm",
        " 7:00 ",
        "6:59",
        "14:00",
        "19:30",
    ]
    * 2,
    *[
        "24:00",
        "9:5",
        "9:60",
        "0:30 AM",
        "13:00 PM",
        "9:05pm",
        "9:05\n",
        "noon",
        *MISSING_VALUES,
    ],
]
REPLIES = [
    *[
        "(41.3, -52.2)",
        " ( 41.31 ,\n-52.2e0 )\n",
        "41.5,-52.2",
        "(None, 1)",
        "None, None",
        "(0, 0)",
        "(95, 10)",
    ]
    * 2,
    *[
        "(1, 2",
        "1, 2)",
        "((1, 2))",
        "[1, 2]",
        "(1, 2, 3)",
        "(1, 2,)",
        "(none, 2)",
        "(1e999, 2)",
        "At (1, 2)",
        "",
        None,
    ],
]
VALUES_BY_COLUMN = {
    "crash_date": DATES,
    "crash_time": TIMES,
    "borough": [
        "North",
        " north",
        f"SOUTH{NO_BREAK_SPACE}",
        "all",
        "unknown",
        *MISSING_VALUES,
    ],
    "zip_code": ["00123", " 00123", "71211", "71211-4", *MISSING_VALUES],
    "street_name": STREETS,
    "location": [
        '{"latitude": "41.3", "longitude": -52.2}',
        '{"latitude": "1"}',
        "{",
        "[1]",
        *EDGE_CASE_STRINGS[:3],
        *MISSING_VALUES,
    ],
    "number_of": ["0", "0", "1"] * 6 + NUMBERS,
    "contributing_factor": LABELS,
    "vehicle_type": VEHICLE_TYPES,
    "vehicle_year": NUMBERS,
    "vehicle_occupants": ["1", " 2", "n/a", None],
    "vehicle_model": ["1", "2.5e3", "NA", ""],
    "person_age": NUMBERS,
    "ped_role": ["Driver", " driver\t", "DRIVER", "Passenger", None],
    "person_type": ["Pedestrian", " pedestrian\t", "Occupant", *MISSING_VALUES],
}


def generate_dirty_tables(seed=0):
    """Generate the rows of every landed table, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        dataset.name: [
            {
                "row_no": n * 2**31 - 5,
                "page_no": n // 9,
                **_generate_record(rng, dataset),
            }
            for n in range(size)
        ]
        for dataset, size in ((CRASHES, 700), (VEHICLES, 900), (PERSONS, 1200))
    }
    choice = rng.choice
    # The ID "nan" is formatted like a null ID. Its crash needs a vehicle of its own, or the joins would correctly fail.
    for dataset in (CRASHES, VEHICLES, PERSONS):
        rows = tables[dataset.name]
        for unique_id in ("1", "2", "its own"):
            ids = {
                "collision_id": "nan",
                "unique_id": unique_id,
                "vehicle_id": unique_id,
            }
            rows.append({**rows[-1], **ids, "row_no": rows[-1]["row_no"] + 1})
    crashes_to_geocode = rng.sample(tables["crashes"], 400)
    tables["geocoder_calls"] = [
        {
            **{name: crash[name] for name in REQUEST_FIELDS},
            "http_status": choice([200, 200, 200, 429, 429, 429, 500, None]),
            "reply_text": choice(REPLIES),
        }
        for crash in rng.choices(crashes_to_geocode, k=1200)
    ]
    tables["movies"] = [
        {
            "title": choice([*EDGE_CASE_STRINGS, CAR_EMOJI, LIGATURE]),
            "year": choice([None, 1968, 2020]),
            "score": choice([None, 6.5, 9.0]),
        }
        for _ in range(150)
    ]
    tables["feed_pages"] = _generate_responses(rng)
    return tables


def _generate_record(rng, dataset):
    choice = rng.choice
    record = {
        name: choice(
            next(
                (
                    values
                    for substring, values in VALUES_BY_COLUMN.items()
                    if substring in name
                ),
                EDGE_CASE_STRINGS,
            )
        )
        for name in dataset.columns
    }
    crash_id = record["collision_id"] = (
        HOT_CRASH_ID if rng.random() < 1 / 3 else choice(CRASH_IDS)
    )
    if dataset is CRASHES:
        for name, centre in (("latitude", 41.3), ("longitude", -52.2)):
            jittered = f"{centre + choice([0, 0.0005, 0.01]) * rng.uniform(-1, 1):.6f}"
            record[name] = (
                choice(INVALID_COORDINATES)
                if rng.random() < 0.15
                else choice([jittered, f" {jittered}e0 "])
            )
    elif dataset is VEHICLES:
        # Each crash uses one representation of a missing ID. With two in one crash, the joins would correctly fail.
        missing_id = [*MISSING_VALUES, "NULL"][sum(map(ord, crash_id or "")) % 5]
        record["unique_id"] = choice(
            ["1", "2", " 1", "1_2", missing_id, str(rng.randrange(100))]
        )
        record["vehicle_id"] = choice(
            ["1", " abc ", None, *[f"car{rng.randrange(250)}"] * 6, " van7", "van7"]
        )
    else:
        record["unique_id"] = choice([None, "", str(rng.randrange(900))])
        record["vehicle_id"] = choice(
            ["1", "1", "1", "2", " 1", "1_2", "404", "NULL", *MISSING_VALUES]
        )
    return record


def _generate_responses(rng):
    choice = rng.choice
    failures = [
        (429, "[]"),
        (None, None),
        (200, None),
        (200, ""),
        (200, '{"error": true}'),
        (200, '[{"a": 1}'),
    ]
    failures += [
        (200, "[{}, 5]"),
        (200, "[null]"),
        (200, "[{}] x"),
        (200, "[[{}]]"),
        (200, "[{'a': 1}]"),
    ]
    overrides = [
        {"collision_id": 7, "unique_id": 2},
        {"location": {"z": [1, 2.5], "a": "é"}},
        {":@a.b": True, "x": None},
    ]
    overrides += [{"Borough": "case matters"}, {"row_index": "", "borough": False}]

    def generate_page(dataset, size):
        records = [
            _generate_record(rng, dataset) | choice([*overrides, *[{}] * 10])
            for _ in range(size)
        ]
        sparse_records = [
            {
                name: value
                for name, value in record.items()
                if value is not None or choice([0, 1])
            }
            for record in records
        ]
        return json.dumps(sparse_records, indent=choice([None, 1]))

    responses = []
    for pull in range(8):
        for dataset in (CRASHES, VEHICLES, PERSONS):
            for page_no, size in enumerate(
                [5, choice([5, 2]), choice([5, 5, 5, 0]), 0, 1]
            ):
                request = {
                    "pull": pull,
                    "dataset": dataset.name,
                    "offset": 5 * page_no,
                    "limit": 5,
                }
                for status, body in rng.choices(
                    failures, k=choice([0] * 8 + [1, 1, 2, 3])
                ):
                    responses.append(make_response(body, status=status, **request))
                responses.extend(
                    make_response(generate_page(dataset, size), **request)
                    for _ in range(choice([1] * 12 + [0, 2, 2]))
                )
    return [
        *responses,
        make_response([{}], offset=3, limit=5),
        make_response([{"collision_id": "late"}], offset=500, limit=5),
        make_response([], offset=-5, limit=5),
        make_response([], pull=20, limit=0),
        make_response([{}], pull=21, offset=2**63 - 1, limit=1),
        make_response([{"collision_id": "1"}], dataset="Crashes"),
        make_response([], dataset="Crashes", offset=2),
    ]
