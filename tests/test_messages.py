"""Tests for POS terminal message parsing. The malformed payloads are synthetic."""

import json
import random
from datetime import datetime

from tests.building import create_df, make_message_rows, payload
from tests.comparing import assert_rows_equal
from tillwatch import schemas
from tillwatch.operators.messages import parse_transactions


def parse_payloads(spark, payloads):
    return parse_transactions(
        create_df(spark, schemas.MESSAGE, make_message_rows(payloads))
    ).drop("received_at")


def test_payload_must_be_a_single_strict_json_object(spark):
    valid = payload(0)
    malformed = [
        None,
        "",
        " ",
        "null",
        "12",
        '"text"',
        f"[{valid}]",
        valid[:-1],
        valid.replace('"', "'"),
        f"{valid} x",
        f"{valid}{valid}",
        f"{valid},{valid}",
        valid + ',{"card_id":"1"}]}',
        '{"card_id": 1,}',
        '{"card_id": 01}',
        "{card_id: 1}",
        '{"card_id": 1, "amount": NaN}',
        '{"card_id": 1, "note": [1,]}',
        '{"card_id": 1, "note": "raw\ttab"}',
        '{"card_id": 1, "transaction_dt": "cut\n,"amount":1}',
    ]
    assert_rows_equal(
        parse_payloads(spark, malformed),
        [(seq, False, *[None] * 7) for seq in range(1, len(malformed) + 1)],
    )


def test_fields_match_by_exact_name_and_parse_independently(spark):
    payloads = [
        '{"card_id": 9007199254740993, "amount": "1.5", "postcode": "00501"}',
        '\n{ "postcode" : 501 ,\r\n"amount":1e2, "receipt": {"card_id": 3}, "CARD_ID": 4 } ',
        '{"card_id": 1, "card_id": 2, "amount": 5, "amount": null, "postcode": 501.0}',
        '{"card_id": 99999999999999999999, "amount": {"units": 5}, "postcode": 7}',
        '{"card\\u005fid": "\\u0038", "amount": true, "postcode": " 7"}',
        "{}",
    ]
    assert_rows_equal(
        parse_payloads(spark, payloads).select(
            "seq", "well_formed", "card_id", "amount", "postcode"
        ),
        [
            (1, True, 2**53 + 1, 1.5, 501),
            (2, True, None, 100.0, 501),
            (3, True, 2, None, None),
            (4, True, None, None, 7),
            (5, True, 8, None, None),
            (6, True, None, None, None),
        ],
    )


def test_raw_timestamp_is_preserved_even_when_invalid(spark):
    payloads = [
        payload(60),
        payload(0, transaction_dt=""),
        payload(0, transaction_dt=1709640000),
    ]
    assert_rows_equal(
        parse_payloads(spark, payloads).select("transaction_dt", "txn_ts"),
        [
            ("01-05-2024 00:01:00", datetime(2024, 5, 1, 0, 1)),
            ("", None),
            ("1709640000", None),
        ],
    )


def test_fuzzed_payload_validation_matches_strict_json_parser(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def is_json_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=reject_constant), dict)
        except ValueError:
            return False

    rng = random.Random(4)
    fuzz_tokens = [
        *'{}[]",:\\ \n\t\x00\x0c-+.e0/#é\ufeff',
        "",
        "null",
        "NaN",
        "/**/",
        "\\u12",
        '"x":',
    ]
    payloads = []
    for _ in range(5000):
        text = rng.choice(
            [payload(0), payload(0, receipt=[{"note": 'a "b"}', "amount": 1e-3}]), "{}"]
        )
        for _ in range(rng.randint(1, 2)):
            offset = rng.choice(
                [0, len(text), *(rng.randrange(len(text) + 1) for _ in range(8))]
            )
            text = (
                text[:offset]
                + rng.choice(fuzz_tokens)
                + text[offset + rng.randint(0, 1) :]
            )
        payloads.append(text)
    expected = [(seq, is_json_object(text)) for seq, text in enumerate(payloads, 1)]
    assert_rows_equal(
        parse_payloads(spark, payloads).select("seq", "well_formed"), expected
    )


def test_oversized_or_deeply_nested_field_does_not_affect_other_fields(spark):
    nested_array = "[" * 20_000 + "]" * 20_000
    fields = [
        '"pos_id":' + "9" * 1100,
        '"receipt":[0.' + "1" * 1100 + "]",
        f'"receipt":{nested_array}',
        f'"pos_id":5,"pos_id" : {nested_array}',
        '"pos_id":' + '{"pos_id":' * 1100 + "5" + "}" * 1100,
        '"' + "n\\u00e9" * 30_000 + '":"a: [1, \\"x\\""',
    ]
    valid = [f'{{"card_id":1,{field},"amount":2}}' for field in fields]
    malformed = [
        text[:-1] + suffix
        for text in valid
        for suffix in ("", ',"x":01}', ',"x":[1:[]]}', "}}")
    ]
    expected = [(True, 1, None, 2.0)] * len(valid) + [(False, None, None, None)] * len(
        malformed
    )
    assert_rows_equal(
        parse_payloads(spark, valid + malformed).select(
            "well_formed", "card_id", "pos_id", "amount"
        ),
        expected,
    )


def test_numeric_literal_in_timestamp_field_is_preserved_verbatim(spark):
    numbers = ["1.50", "-0", "1E400", "2e-3"]
    payloads = [
        f'{{"note":"a:1","transaction_dt": {number},"card_id":7,"amount":1e1}}'
        for number in numbers
    ]
    assert_rows_equal(
        parse_payloads(spark, payloads).select("transaction_dt", "card_id", "amount"),
        [(n, 7, 10.0) for n in numbers],
    )
