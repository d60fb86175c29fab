"""Small synthetic input tables with many edge-case values and key collisions.

Values are sampled from short lists to produce duplicate IDs, conflicting records and boundary timestamps.
The malformed JSON is intentional.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT, MOMENT = pa.string(), pa.timestamp("us")
RECORD_FIELDS = [
    *(
        (name, TEXT)
        for name in (
            "id",
            "name",
            "brewery_type",
            "street",
            "city",
            "state",
            "postal_code",
            "country",
        )
    ),
    ("longitude", pa.float64()),
    ("latitude", pa.float64()),
    ("phone", TEXT),
    ("website_url", TEXT),
    ("tags", pa.list_(TEXT)),
    ("notes", TEXT),
]
SCHEMAS = {
    "api_pages": [
        ("feed_id", pa.int64()),
        ("run_date", pa.date32()),
        ("page", pa.int32()),
        ("attempt", pa.int32()),
        ("per_page", pa.int32()),
        ("requested_at", MOMENT),
        ("elapsed_ms", pa.int32()),
        ("http_status", pa.int32()),
        ("announced_total", pa.int64()),
        ("body", TEXT),
    ],
    "bronze_lines": [("ingest_seq", pa.int64()), ("raw_line", TEXT)],
    "brewery_snapshots": [
        ("ingest_seq", pa.int64()),
        ("snapshot_date", pa.date32()),
        ("landed_at", MOMENT),
        *RECORD_FIELDS,
    ],
    "breweries": [
        ("ingest_seq", pa.int64()),
        ("written_on", pa.date32()),
        *RECORD_FIELDS,
    ],
    "brewery_changes": [
        ("message_id", pa.int64()),
        ("published_at", MOMENT),
        ("changed_at", MOMENT),
        ("change_kind", TEXT),
        *RECORD_FIELDS,
    ],
    "country_spellings": [
        ("spelling", TEXT),
        ("country", TEXT),
        ("world_region", TEXT),
    ],
    "field_rules": [
        ("field_name", TEXT),
        ("json_type", TEXT),
        ("is_required", pa.bool_()),
    ],
}

EDGE_CASE_KEYS = [
    "",
    "..",
    "014",
    "14",
    "null",
    "__HIVE_DEFAULT_PARTITION__",
    "Valdrenia",
    "VALDRENIA",
    "\tValdrenia",
    "Valdrenia\u00a0",
    "Tessim/Orvane",
    "a=b %2F *?[x]{y}",
    "Östrevik",
    "O\u0308strevik",
    "ミルザニカ" * 60,
]
SIMILAR_NAMES = [
    "a",
    "ab",
    "ba",
    "Peña Ales",
    " pena ales",
    "PENA ALE",
    "Pnea Ales",
    "Ale🍺",
    "Ale",
]
VALUES = {
    "id": [
        None,
        None,
        "",
        " ",
        "A",
        "a",
        " a",
        "17",
        *["hot"] * 6,
        *(f"id{i}" for i in range(24)),
    ],
    "name": [None, "", " ", *SIMILAR_NAMES, "x" * 90],
    "brewery_type": [
        None,
        "",
        " ",
        "micro",
        "micro",
        "Micro ",
        "closed",
        "planning",
        "unknown",
        "meadery",
    ],
    "street": [None, "1 Cask Way", "1 Cask Way"],
    "city": [None, "", " ", "Aby", " Aby", "aby", "Zed", "Éby", "Ａby", "🍺by"],
    "state": [None, "", " ", "North", "North ", "007"],
    "postal_code": [None, "", " ", "100", "100", "100", "0100"],
    "country": [None, None, "  ", " Valdrenia ", *["Valdrenia"] * 14, *EDGE_CASE_KEYS],
    "longitude": [None, 0.0, 12.5, 12.5, 180.0, -180.000001, 1e-7],
    "latitude": [None, 0.0, -0.0, 0.1 + 0.2, -90.0, 517101.0, math.nan, math.inf],
    "phone": [
        None,
        "",
        "000-0000",
        "123456",
        *(f"({i}) 555-01{i}" for i in range(10, 50)),
    ],
    "website_url": [
        None,
        "",
        " ",
        " A0.example",
        *(f"a{i}.example" for i in range(90)),
    ],
    "tags": [None, [], [None], ["ipa", "sour"], ["sour", "ipa"]],
    "notes": [None, 'say "hi", \\ then\n{"id": 1.50}]\r\u2028🍺'],
}
# Stored as JSON text to preserve the exact number formatting.
JSON_VALUES = {
    "id": ["17", "12345678901234567890123", "1.5"],
    "postal_code": ["100"],
    "longitude": [
        '"-12.50"',
        '"1e3"',
        '"41,25"',
        '" 1"',
        '""',
        '"NaN"',
        "1e-7",
        "7",
        "true",
        "[1]",
    ],
    "tags": ['"ipa"', '{"a": 1}', "[[1], {}]"],
    "hours": [
        '{"opens": "11:00", "closes": null}',
        '{"opens": 9}',
        '"always"',
        "[]",
        "null",
    ],
    "tap_count": [
        "3",
        "4.0",
        '"5"',
        "9223372036854775807",
        "9223372036854775808",
        "{}",
    ],
    "rating": ["4", "4.5", "1e2"],
    "verified": ["true", "false", '"true"', "1"],
    "registry_no": ["1", "288956451737760154118"],
    "floors": ["-9223372036854775808", "2"],
    "address_2": ["null"],
    "extras": ["{}"],
    "a.b `c`": ["true"],
    "\\ud83c\\udf7a": ['"an escaped emoji as a name"'],
    "Country": ['"a field of its own"'],
    "ingest_seq": ["-1"],
    "page": ['"x"'],
    "country_folder": ['"elsewhere"'],
    "_vacant": ["true"],
    "": ["0"],
}
NON_RECORDS = [
    "null",
    "17",
    '"text"',
    '"{\\"id\\": \\"x\\", \\"country\\": \\"X\\"}"',
    '[{"id": "x", "country": "X"}]',
]
BROKEN_LINES = [
    "",
    "  ",
    "\t",
    "<html>",
    '{"id": "cut", "country": "Val',
    '{"id": "junk", "country": "X"} junk',
    '{"id": "one", "country": "X"},{"id": "two"}',
    '{"id": "tail", "country": "X"}]}',
    "{'id': 'quotes', 'country': 'X'}",
    '{"id": "break\n", "country": "X"}',
]
FAILED_RESPONSES = [
    (None, None),
    (None, "[]"),
    (500, "[]"),
    (503, '[{"id": "x"}]'),
    (429, "{}"),
    (200, None),
    (200, ""),
]
BROKEN_BODIES = [
    '{"id": "x"}',
    '[{"id": "x"}',
    '[{"id": "x"}] junk',
    "[1],[2]",
    "['x']",
    "null",
]


def _make_record(rng: random.Random) -> dict:
    return {name: rng.choice(values) for name, values in VALUES.items()}


def _make_json_record(rng: random.Random) -> str:
    if rng.random() < 0.08:
        return rng.choice(NON_RECORDS)
    record = _make_record(rng) | {"latitude": rng.choice([None, -45.25])}
    fields = {
        name: json.dumps(value, ensure_ascii=rng.random() < 0.5)
        for name, value in record.items()
    }
    fields |= {
        name: rng.choice(values)
        for name, values in JSON_VALUES.items()
        if rng.random() < 0.15
    }
    members = [
        f'"{name}": {value}' for name, value in fields.items() if rng.random() < 0.95
    ]
    rng.shuffle(members)
    return (
        rng.choice(["", " "])
        + "{"
        + rng.choice([",", ", ", ",\r\n  "]).join(members)
        + "}"
    )


def _make_api_pages(rng: random.Random) -> list[dict]:
    rows = []
    for feed_id, day in (
        (feed_id, day)
        for feed_id in (-1, 0, 1, 2, 3, 10, 11, 2**40)
        for day in (1, 2, 4)
    ):
        end_page = rng.randint(1, 6)
        for page in range(
            rng.choice([0, 1, 1, 1]), end_page + rng.choice([0, 1, 1, 1, 3])
        ):
            for attempt in rng.choice(
                [*[(1,)] * 12, (), (2,), (1, 2), (1, 2, 3), (1, 4)]
            ):
                records = (
                    []
                    if page == end_page
                    else [_make_json_record(rng) for _ in range(rng.randint(1, 4))]
                )
                status = rng.choice([200, 200, 304])
                body = "[" + " , ".join(records) + rng.choice(["]", " ]\n"])
                if rng.random() < 0.12:
                    status, body = rng.choice(
                        FAILED_RESPONSES
                        + [(200, malformed) for malformed in BROKEN_BODIES]
                    )
                requested_at = datetime(2025, 5, 1) + timedelta(
                    minutes=rng.randint(0, 999)
                )
                request = (
                    feed_id,
                    date(2025, 5, day),
                    page,
                    attempt,
                    rng.choice([3, 4]),
                    requested_at,
                )
                rows.append(
                    (
                        *request,
                        rng.choice([5, 5, 80, 10_000]),
                        status,
                        rng.choice([None, 0, 4, 6]),
                        body,
                    )
                )
    return [dict(zip(pa.schema(SCHEMAS["api_pages"]).names, row)) for row in rows]


def _make_bronze_lines(rng: random.Random) -> list[dict]:
    lines = [_make_json_record(rng) for _ in range(150)] + BROKEN_LINES + ["{}"]
    return [
        {"ingest_seq": seq, "raw_line": line}
        for seq, line in zip(rng.sample(range(-50, 500), len(lines)), lines)
    ]


def _make_snapshots(rng: random.Random) -> list[dict]:
    rows = []
    records = [_make_record(rng) for _ in range(60)]
    for day, sample_rate in (
        (1, 0.9),
        (2, 0.9),
        (3, 0.3),
        (5, 0.9),
        (6, 0.9),
        (7, 0.1),
        (9, 0.9),
        (10, 0.9),
    ):
        for record in records:
            if rng.random() < 0.4:
                name = rng.choice(list(VALUES)[1:])
                record[name] = rng.choice(VALUES[name])
            if rng.random() < sample_rate:
                landed_at = datetime(2025, 5, day) + timedelta(
                    hours=rng.choice([1, 1, 12, 12.001, 40])
                )
                metadata = {
                    "ingest_seq": len(rows),
                    "snapshot_date": date(2025, 5, day),
                    "landed_at": landed_at,
                }
                rows.append(record | metadata | ({"country": None} if day == 7 else {}))
    return rows + rng.sample(rows, 30)


def _make_breweries(rng: random.Random) -> list[dict]:
    rows = [
        _make_record(rng) | {"ingest_seq": seq}
        for seq in rng.sample(range(-20, 400), 90)
    ]
    return [
        row
        | {
            "country": (row["country"] or "Gone").strip(" "),
            "written_on": date(2025, 4, rng.choice([12, 30])),
        }
        for row in rows
    ]


def _make_changes(rng: random.Random) -> list[dict]:
    # The timestamps span a DST gap: 02:00-03:00 on 2025-03-09 does not exist in the test session's time zone.
    rows, start = [], datetime(2025, 3, 8, 22)
    delays = [
        None,
        timedelta(0),
        timedelta(minutes=-5),
        timedelta(hours=2),
        timedelta(hours=2, microseconds=1),
    ]
    for message_id in rng.sample(range(1000), 260):
        published_at = start + timedelta(
            minutes=rng.choice([*range(0, 600, 20), 4000]),
            microseconds=rng.randint(0, 1),
        )
        delay = rng.choice([*delays, timedelta(hours=30)])
        kind = rng.choice([*["upsert"] * 6, "delete", "delete", "UPSERT", None])
        payload = (
            rng.choice(rows[-3:])
            if rows and rng.random() < 0.5
            else _make_record(rng) | {"change_kind": kind}
        )
        changed_at = None if delay is None else published_at - delay
        rows.append(
            payload
            | {
                "message_id": message_id,
                "published_at": published_at,
                "changed_at": changed_at,
            }
        )
    return rows + rng.sample(rows, 25)


def _write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    return _write(output_dir, {})


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    spellings = [
        ("valdrenia", "Valdrenia", "West"),
        ("014", "Valdrenia", "West"),
        ("östrevik", "Östrevik", None),
    ]
    rules = [
        ("id", "string", True),
        ("name", "string", False),
        ("hours", "object", False),
        ("founded", "number", True),
    ]
    tables = {
        "api_pages": _make_api_pages(rng),
        "bronze_lines": _make_bronze_lines(rng),
        "brewery_snapshots": _make_snapshots(rng),
        "breweries": _make_breweries(rng),
        "brewery_changes": _make_changes(rng),
        "country_spellings": [
            dict(zip(("spelling", "country", "world_region"), row)) for row in spellings
        ],
        "field_rules": [
            dict(zip(("field_name", "json_type", "is_required"), row)) for row in rules
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return _write(output_dir, tables)
