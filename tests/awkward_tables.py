"""Small test tables of mostly edge-case values. All data is synthetic, including the malformed values."""

import csv
import io
import json
import random
from datetime import timedelta

from jamcast.sources.schemas import INCIDENT_COLUMNS, SEARCH_FIELDS
from tests.support import START_TIME

NAN, INFINITY = float("nan"), float("inf")

BAD_TIMES = [
    None,
    "",
    "pending",
    "2024-02-30",
    "2024-03-05 24:00:00",
    "2024-03-05 10:15",
    "2024-03-05 10:15:60",
    "2024-3-5",
    "2024-03-05 10:15:00.1234567",
    "2024-03-05 10:15:00+0530",
    "2024-03-05 10:15:00 UTC",
    "2024-03-05Z",
    "2024-03-05\n",
    "\t2024-03-05",
    "0000-01-01",
    "now",
]
STARTS = [
    "2024-03-05",
    " 2024-03-05 00:00:00 ",
    "2024-03-05T05:30:00+05:30",
    "2024-03-04 20:00:00.000000-04",
    "2024-03-04T23:59:57Z",
    "2024-03-02 07:00:00+09",
    "2024-02-29 21:59:59.9-00:30",
    "1969-12-31 23:59:59.5",
]
ENDS = [
    f"2024-03-05 0{hour}:{minute}:00"
    for hour in range(3)
    for minute in ("00", "15", "45")
]
PLACES = [
    None,
    "",
    "North",
    "north",
    " North",
    "Éast",
    "Zoo",
    "O'Hare\\",
    "ｗest",
    "😀",
    "Unknown",
]
OPTIONAL_TEXT_VALUES = [
    None,
    None,
    "",
    "x",
    'say "hi",\r\nthen go',
    "😀" * 499,
    "é" * 501,
]
COORDINATES = [None, NAN, 0.0, -0.0, 14.5, 14.50001, 68.25, -3.0, INFINITY, 1e100]

EDGE_VALUES_BY_COLUMN = {
    "event_type": [None, "planned", "Planned", "unplanned", "unknown", ""],
    "event_cause": [
        None,
        " ",
        "accident",
        " ACCIDENT\t",
        "\xa0Protest\u3000",
        "DÉBRIS",
        "test_demo",
    ],
    "priority": [None, "High", "High", "high", "Low"],
    "status": [None, "closed", "closed", "resolved", "Closed", "active"],
    "requires_road_closure": [None, False, False, False, True],
    "corridor": [*PLACES, "Non-corridor"],
    **dict.fromkeys(
        ("zone", "junction", "police_station", "veh_type", "gba_identifier"), PLACES
    ),
    **dict.fromkeys(
        ("latitude", "longitude", "endlatitude", "endlongitude"), COORDINATES
    ),
    "start_datetime": STARTS * 10 + BAD_TIMES,
    "closed_datetime": ENDS * 3 + BAD_TIMES + ["2024-03-01", "9999-12-31"],
    **dict.fromkeys(
        ("resolved_datetime", "end_datetime", "created_date"), ENDS + BAD_TIMES
    ),
    "modified_datetime": [None, "pending", *STARTS[:5]],
    "authenticated": [None, "yes", "Yes", "no"],
    "client_id": [None, NAN, 1.0, 2.0, 2.5],
}

INVALID_REQUEST_BODIES = [
    None,
    "",
    "null",
    "7",
    " { } ",
    '[{"event_cause": "accident", "start_datetime": null}]',
    '{"event_cause": "accident", "start_datetime": "2024-',
    '{"event_cause": "accident", "start_datetime": null} and more',
    '{"event_cause": "accident", "start_datetime": null}, {}',
    "{'event_cause': 'accident', 'start_datetime': null}",
    '{"Event_Cause": "accident", "start_datetime": null}',
    '{"event": {"event_cause": "accident", "start_datetime": null}}',
]
VALID_PROBABILITIES = [
    [1.0, 0.0, 0.0],
    [0.0, 0.5, 0.5],
    [0.4, 0.4, 0.2],
    [0.125, 0.25, 0.625],
    [0.0, 0.0, 0.0],
]
INVALID_PROBABILITIES = [
    None,
    [],
    [0.5, 0.5],
    [20.0, 30.0, 50.0],
    [None, 0.5, 0.5],
    [NAN, 0.5, 0.5],
]
PAGE_VALUES = [None] * 6 + [
    "1",
    "2",
    "3",
    "007",
    "999999999",
    "1000000000",
    "0",
    "-1",
    "",
    " 1",
    "1\n",
    "٣",
]
LEVELS = [0, 1, 2] * 3 + [None, -1, 3]


def build() -> dict[str, list[dict]]:
    """Build all input tables. Where duplicates are allowed, copies of one row make up a third of the table."""
    rng = random.Random(7)

    def make_incident(id):
        return {
            name: rng.choice(EDGE_VALUES_BY_COLUMN.get(name, OPTIONAL_TEXT_VALUES))
            for name in INCIDENT_COLUMNS
        } | {"id": id}

    def make_timestamp():
        return START_TIME + timedelta(
            hours=rng.choice([0, 0, 13, 14, 24, 48]), microseconds=rng.randrange(2)
        )

    def add_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)

    ids = [f"{rng.choice('Iié😀')}{i}" for i in range(240)]
    incidents = [make_incident(id) for id in ids]
    incidents[0] |= {
        "start_datetime": STARTS[0],
        "closed_datetime": ENDS[4],
        "status": "closed",
    }
    incidents += [incidents[0] | {"id": f"twin {i}"} for i in range(40)]
    id_pool = [None] * 5 + ids[:30] + [f"new {i}" for i in range(30)]
    updates = [
        make_incident(rng.choice(id_pool))
        | {"update_id": i, "received_at": make_timestamp()}
        for i in range(200)
    ]
    exports = [
        None,
        "",
        "\ufeff",
        "\r\n\n",
        "id,zone",
        "zone\nNorth\n",
        'id\n""\n \nNA\nnone',
    ]
    exports += [
        _make_csv_content(
            rng, [make_incident(rng.choice(id_pool)) for _ in range(8)] * 2
        )
        for _ in range(10)
    ]
    bodies = [
        _make_request_body(rng, make_incident(None)) for _ in range(200)
    ] + INVALID_REQUEST_BODIES
    scores = [
        {"request_id": i, "scored_at": make_timestamp()}
        | {
            f"proba_{member}": rng.choice(
                VALID_PROBABILITIES * 12 + INVALID_PROBABILITIES
            )
            for member in "abc"
        }
        for i in range(5, 230)
    ]
    feedback = [
        {
            "post_id": 1000 - i,
            "submitted_at": make_timestamp(),
            "request_id": rng.choice([None, 999, 6, 7, 7, *rng.sample(range(212), 6)]),
            "predicted_level": rng.choice(LEVELS),
            "actual_level": rng.choice(LEVELS),
            "extra": rng.choice(OPTIONAL_TEXT_VALUES),
        }
        for i in range(200)
    ]
    searches = [
        {"search_id": i, "requested_at": make_timestamp()}
        | {name: rng.choice(PAGE_VALUES) for name in ("page", "page_size")}
        | {
            name: rng.choice(EDGE_VALUES_BY_COLUMN[name])
            for name in rng.sample(SEARCH_FIELDS, i % 4)
        }
        for i in range(300)
    ]
    lookups = [
        {
            "lookup_id": i,
            "requested_at": make_timestamp(),
            "event_id": rng.choice([*id_pool, f" {ids[0]}"]),
        }
        for i in range(80)
    ]
    return {
        "incidents": add_duplicates(incidents),
        "incident_updates": add_duplicates(updates),
        "incident_exports": [
            {"export_id": i, "received_at": make_timestamp(), "content": content}
            for i, content in enumerate(exports)
        ],
        "predict_requests": add_duplicates(
            [
                {"request_id": i, "received_at": make_timestamp(), "body": body}
                for i, body in enumerate(bodies)
            ]
        ),
        "member_scores": add_duplicates(scores),
        "officer_feedback": add_duplicates(feedback),
        "event_searches": add_duplicates(searches),
        "similar_lookups": add_duplicates(lookups),
        "diversions": [
            {"corridor": "North", "routes": ["Éast", "Zoo", "Éast", None]},
            {"corridor": "Éast", "routes": ["Éast"]},
            {"corridor": "Zoo", "routes": []},
            {"corridor": "Non-corridor", "routes": ["North", "Éast"]},
        ],
    }


def _make_request_body(rng: random.Random, row: dict) -> str:
    wrong_type_values = [7, 2, "7", "true", True, [], {"zone": "North"}]
    payload = {
        name: rng.choice(wrong_type_values) if rng.random() < 0.05 else value
        for name, value in row.items()
        if rng.random() < 0.9 and value not in (NAN, INFINITY)
    }
    return json.dumps(
        payload, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )


def _make_csv_content(rng: random.Random, rows: list[dict]) -> str:
    header = rng.sample(
        [*INCIDENT_COLUMNS, "shift_code", "Zone"], rng.randrange(30, 34)
    )
    buffer = io.StringIO(newline="")
    buffer.write(rng.choice(["", "\ufeff"]))
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, quoting=quoting, lineterminator="\r\n")
    writer.writerow(header)
    for row in rows:
        fields = [row.get(name) for name in header]
        if rng.random() < 0.5:
            fields[rng.randrange(len(fields))] = rng.choice(
                ["#N/A N/A", "none", "1,5", "TRUE", "1d"]
            )
        writer.writerow(rng.choice([fields] * 6 + [[], fields[:-4], [*fields, ""]]))
    return buffer.getvalue()
