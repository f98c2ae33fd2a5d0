"""Generate a small edge-case dataset. All cards, members, locations and malformed values are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillwatch import schemas

YEAR_FIRST = "%Y-%m-%d %H:%M:%S"
DAY_FIRST = "%d-%m-%Y %H:%M:%S"
HOT_CARD_ID = 2**53 + 1
CARDS = [HOT_CARD_ID, 2**53 + 2, -5, *range(1, 22)]
MEMBERS = list(range(100, 116))
TERMINALS = [2**53 + 3, *range(1, 14)]

# (postcode, latitude, longitude, city, state). Covers nearby points, identical coordinates, the date line and a pole.
PLACES = [
    ("00501", 10.0, 10.0, "Listed again below", "North"),
    ("501", 40.0, -74.0, "Aston", "North"),
    ("00502", 40.05, -74.0, "Aston", "North"),
    ("00503", 40.12, -74.02, None, "North"),
    ("00504", 40.0, -74.0, "Berry, Old", "NORTH"),
    ("00505", 41.0, -74.0, "Aston", "South"),
    ("00506", 25.22, 179.99, "Édge", "Isles"),
    ("00507", 25.22, -179.97, "", None),
    ("00508", 89.97, 0.0, "Pole", "Isles"),
    ("00509", 89.97, 180.0, "Pole", "Isles"),
    ("00505", float("nan"), float("-inf"), "Nowhere", "South"),
    ("51X", 1.0, 1.0, "Lettered", "South"),
    ("1234567890", 1.0, 1.0, "Too long", "South"),
]
POSTCODES = (
    [501] * 8
    + [502] * 4
    + [503, 503, 504, 504, 505, 505, 506, 507, 508, 509, 999, None]
)
AMOUNTS = [
    0.5,
    2.0,
    9.99,
    9.99,
    20.0,
    35.5,
    35.5,
    60.0,
    100.0,
    100.0,
    100.01,
    140.0,
    900.0,
    0.0,
    -12.5,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "31-02-2024 10:00:00",
    "2024-03-05 24:00:00",
    " 2024-03-05 10:00:00",
]
TIME_STEPS_S = [
    0,
    0,
    1,
    30,
    60,
    300,
    444,
    445,
    600,
    1800,
    1801,
    3600,
    3601,
    20_000,
    86_400,
]

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "BOOLEAN": pa.bool_(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from `rows` using a DDL schema string."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[sql_type])
            for name, sql_type in schemas.parse_fields(schema).items()
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every table to `folder` as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    """Write all tables with shuffled rows. One hot card accounts for a third of the transactions and messages."""
    rng = random.Random(seed)
    ledger = _generate_ledger_rows(rng, 1200)
    cards = [
        _generate_card_row(rng, card_id)
        for card_id in [*CARDS[:-2], *rng.choices([*CARDS[:-2], None], k=8)]
    ]
    scores = [
        (member_id, _random_score(rng))
        for member_id in [*MEMBERS[:-2], *rng.choices([*MEMBERS, None], k=4)]
    ]
    tables = {
        "card_transactions": ledger,
        "pos_messages": _generate_messages(rng, 700),
        "card_lookup": _generate_lookup_rows(rng),
        "card_member": cards,
        "member_score": scores,
        "card_member_changes": _generate_change_rows(
            rng,
            40,
            lambda: _generate_card_row(rng, rng.choice([*CARDS[5:], 77, None]), 160),
        ),
        "member_score_changes": _generate_change_rows(
            rng, 200, lambda: (_skewed_choice(rng, [*MEMBERS, 500]), _random_score(rng))
        ),
        "history_lines": _generate_history_lines(rng),
        "member_export_lines": _generate_export_lines(cards, scores),
        "zip_codes": [(2 * i + 1, *place, f"P{i}") for i, place in enumerate(PLACES)],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(
        folder,
        **tables,
        message_outcomes=_generate_outcomes(rng, tables["pos_messages"]),
    )


def _skewed_choice(rng: random.Random, values: list):
    return values[0] if rng.random() < 1 / 3 else rng.choice([*values, None])


def _random_score(rng: random.Random) -> int | None:
    return rng.choice([199, 200, 200, 240, 400, 450, 600, 600, 750, 750, 9999, None])


def _random_timestamp_string(rng: random.Random, timestamp: datetime) -> str | None:
    return (
        rng.choice(INVALID_TIMESTAMPS)
        if rng.random() < 0.04
        else timestamp.strftime(rng.choice([YEAR_FIRST, DAY_FIRST]))
    )


def _generate_ledger_rows(rng: random.Random, min_rows: int) -> list[tuple]:
    time_by_card = {
        card_id: datetime(2024, rng.choice([2, 3]), 24) for card_id in [*CARDS, None]
    }
    rows = []
    while len(rows) < min_rows:
        card_id = _skewed_choice(rng, CARDS[:-1])
        time_by_card[card_id] += timedelta(seconds=rng.choice([*TIME_STEPS_S, 86_401]))
        amount = rng.choice(
            [*AMOUNTS * 3, None, float("nan"), float("inf"), 12_500_000.0]
        )
        transaction = (
            card_id,
            rng.choice([*MEMBERS, None]),
            amount,
            rng.choice(POSTCODES),
            _skewed_choice(rng, TERMINALS),
        )
        fraud_weight = 14 if transaction[3] in (505, 506, 507, 508, 509) else 1
        for _ in range(
            60 if len(rows) in range(300, 303) else rng.choice([1] * 9 + [3])
        ):
            status = rng.choice(
                ["GENUINE"] * 20
                + ["FRAUD"] * fraud_weight
                + ["genuine", "UNSCORED", None]
            )
            rows.append(
                (
                    f"{rng.getrandbits(128):032x}",
                    *transaction,
                    _random_timestamp_string(rng, time_by_card[card_id]),
                    status,
                )
            )
    return rows


def _generate_messages(rng: random.Random, num_messages: int) -> list[tuple]:
    time_by_card = dict.fromkeys([*CARDS, 88, None], datetime(2024, 5, 1))
    payloads = []
    while len(payloads) < num_messages:
        card_id = _skewed_choice(rng, [*CARDS, 88])
        time_by_card[card_id] += timedelta(seconds=rng.choice(TIME_STEPS_S[:-1]))
        event_time = time_by_card[card_id] + timedelta(
            seconds=rng.choice([0] * 25 + [-900, -3600, -40_000, -90_000, 5_000])
        )
        fields = {
            "card_id": card_id,
            "member_id": rng.choice([100, 100, 101, None, "guest"]),
            "amount": rng.choice(
                [*AMOUNTS * 3, None, "NaN", 12_500_000.0, 0.0005, 2e23]
            ),
            "pos_id": _skewed_choice(rng, TERMINALS[:4]),
            "postcode": rng.choice(POSTCODES),
            "transaction_dt": _random_timestamp_string(rng, event_time),
        }
        if rng.random() < 0.2:
            fields = {
                name: value if value is None else str(value)
                for name, value in fields.items()
            }
        text = json.dumps(fields)
        duplicate = rng.choice(payloads) if payloads else text
        payloads.append(
            rng.choice(
                [text] * 50
                + [duplicate] * 6
                + [text[:-9], f"[{text}]", text.replace('"', "'"), None]
            )
        )
    start = datetime(2024, 5, 1, tzinfo=UTC)
    # Arrival times span four weeks and are partly out of order relative to `seq`.
    delays = (
        timedelta(hours=i + rng.choice([0, 0, 0, -30]), microseconds=i % 2)
        for i in range(num_messages)
    )
    return [
        (3 * i - 10, start + delay, payload)
        for i, (delay, payload) in enumerate(zip(delays, payloads))
    ]


def _generate_outcomes(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    message_seqs = [*(seq for seq, _, _ in messages), 10**9]
    outcomes = ["GENUINE"] * 8 + ["FRAUD"] * 3 + ["fraud", "PENDING", None]
    decision_times = [datetime(2024, 6, day, tzinfo=UTC) for day in (1, 1, 2, 20)]
    return [
        (
            2 * i,
            _skewed_choice(rng, message_seqs),
            rng.choice(outcomes),
            "statement",
            rng.choice(decision_times),
        )
        for i in range(2 * len(messages))
    ]


def _generate_lookup_rows(rng: random.Random) -> list[tuple]:
    last_transaction_dt = "30-04-2024 23:00:00"
    return [
        *(
            (
                card_id,
                rng.choice([100.0, 100.0, 150.0]),
                501,
                last_transaction_dt,
                rng.choice([200, 240, 700]),
            )
            for card_id in CARDS[:15]
        ),
        (13, 100.0, 502, "2024-05-01 06:00:00", 700),
        (14, 100.0, 501, last_transaction_dt, 199),
        (15, 100.0, 501, last_transaction_dt, None),
        (16, float("nan"), 501, last_transaction_dt, 700),
        (17, 100.0, 999, last_transaction_dt, 700),
        (18, 100.0, None, "never", 700),
        (21, 100.0, 501, last_transaction_dt, 700),
        (99, None, 501, last_transaction_dt, 700),
    ]


def _generate_card_row(
    rng: random.Random, card_id: int | None, max_day_offset: int = 70
) -> tuple:
    purchased_at = datetime(2024, 1, 1) + timedelta(
        days=rng.choice([-400, -100, rng.randrange(max_day_offset)])
    )
    city = rng.choice(["Aston", " padded ", "", None, "Berry, Old", "Édge"])
    return (
        card_id,
        _skewed_choice(rng, MEMBERS),
        "0000-00-00 00:00:00",
        _random_timestamp_string(rng, purchased_at),
        "Nowhere",
        city,
    )


def _generate_change_rows(rng: random.Random, num_rows: int, make_row) -> list[tuple]:
    start = datetime(2024, 4, 30, tzinfo=UTC)
    modified_times = (
        start + timedelta(hours=4 * rng.randrange(170)) for _ in range(num_rows)
    )
    return [
        (
            2 * i,
            *make_row(),
            modified_at,
            modified_at + timedelta(hours=rng.choice([4, 4, 4, 96])),
        )
        for i, modified_at in enumerate(modified_times)
    ]


def _to_csv_line(values: tuple, null_value: str) -> str:
    return ",".join(null_value if value is None else str(value) for value in values)


def _generate_history_lines(rng: random.Random) -> list[tuple]:
    header = ",".join(schemas.parse_fields(schemas.TRANSACTION))
    malformed_lines = [
        "",
        header,
        "1;\r5\r",
        '1,100,"1,398.50",501,2,2024-01-01 00:00:00,GENUINE',
        " 1,+100,1e2,00501,2",
    ]
    lines = [
        _to_csv_line(row[1:], "") for row in _generate_ledger_rows(rng, 400)
    ] + malformed_lines * 2
    rng.shuffle(lines)
    file_names = ("history/a b+%20.csv", "history/B.csv", "history/é.csv")
    files = {name: [header, *lines[i::3]] for i, name in enumerate(file_names)}
    return [line for line in _enumerate_lines(files) if line[1] != 9]


def _generate_export_lines(cards: list[tuple], scores: list[tuple]) -> list[tuple]:
    files = {
        "card_member/part-m-00000": [_to_csv_line(row, "null") for row in cards[::2]]
        + ["", "7"],
        "card_member/part-m-00001": [_to_csv_line(row, "null") for row in cards[1::2]],
        "card_member/_import.log": ["1,100"],
        "member_score/part-m-00000": [_to_csv_line(row, "null") for row in scores]
        + ["101,99999999999", "x,1"],
        "member_score/old-part-0": ["100,1"],
    }
    return _enumerate_lines(files)


def _enumerate_lines(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]
