"""Tests for the text file, database and Kafka sources. All file contents and records are synthetic."""

import gzip
import re
from datetime import datetime

import pytest

from tests.building import START, create_df
from tests.comparing import assert_rows_equal
from tillwatch import schemas
from tillwatch.plans.incremental import incremental_append
from tillwatch.sources.delimited import read_dimension_csvs, read_history_csv
from tillwatch.sources.tables import read_postcodes
from tillwatch.sources.text import read_lines
from tillwatch.sources.topic import kafka_records_to_messages, kafka_options

CARD_ROWS = [
    (2**53 + 1, 10, "0000-00-00 00:00:00", None, "", " Berry, Öld "),
    (2**53 + 1, 10, "0000-00-00 00:00:00", None, "", " Berry, Öld "),
    (None, None, None, None, None, None),
    (3, -(2**62), "x", "y", "null", "long " * 2000),
    (4, 2**62, "x", "y", "NULL", "茶"),
]


def test_line_numbers_are_preserved_across_file_splits(spark, configure, tmp_path):
    configure(
        {"spark.sql.files.maxPartitionBytes": 500, "spark.sql.files.openCostInBytes": 1}
    )
    lines = [
        "" if line_no % 7 == 0 else f"line {line_no} " + "é" * (line_no % 30)
        for line_no in range(1, 150)
    ]
    root = tmp_path / "in put+%41"
    (root / "sub").mkdir(parents=True)
    (root / "sub" / "a b+%20.csv").write_text("\n".join(lines))
    (root / "windows.csv").write_bytes(b"one\r\ntwo\r\n")
    (root / "packed.csv.gz").write_bytes(gzip.compress(b"only\n"))
    expected = [
        ("sub/a b+%20.csv", line_no, text) for line_no, text in enumerate(lines, 1)
    ]
    expected += [
        ("windows.csv", 1, "one"),
        ("windows.csv", 2, "two"),
        ("packed.csv.gz", 1, "only"),
    ]
    assert_rows_equal(read_lines(spark, str(root)), expected)
    assert_rows_equal(
        read_lines(spark, str(root / "windows.csv")),
        [("windows.csv", 1, "one"), ("windows.csv", 2, "two")],
    )


def test_line_numbers_are_consecutive_across_part_files(spark, tmp_path):
    partition_dir = tmp_path / "file_name=history%2Fbig.csv"
    partition_dir.mkdir()
    (partition_dir / "part-1").write_text("c\n")
    (partition_dir / "part-0").write_text("a\nb\n")
    expected = [
        ("history/big.csv", line_no, text) for line_no, text in enumerate("abc", 1)
    ]
    assert_rows_equal(read_lines(spark, str(tmp_path)), expected)


def test_history_lines_split_at_every_comma(spark, tmp_path):
    lines = [
        "1,1,1,1,1,the first line is skipped whatever it holds,GENUINE",
        "1,2,3.5,00501,5,2024-01-01 00:00:00,GENUINE ,extra",
        "",
        '1,2,"1,398.50",5,,',
        " 1;2",
    ]
    (tmp_path / "history.csv").write_text("\n".join(lines))
    assert_rows_equal(
        read_history_csv(spark, str(tmp_path)).select(
            "line_no", *schemas.parse_fields(schemas.TRANSACTION), "txn_ts"
        ),
        [
            (
                2,
                1,
                2,
                3.5,
                501,
                5,
                "2024-01-01 00:00:00",
                "GENUINE ",
                datetime(2024, 1, 1),
            ),
            (4, 1, 2, None, None, 5, None, None, None),
            (5, *[None] * 8),
        ],
    )


def test_dimension_reader_only_loads_part_files(spark, tmp_path):
    files = {
        "card_member/part-m-0": "1,null,,2020,UK,Berry, Old\n",
        "card_member/notes.txt": "2,2\n",
        "member_score/part-m-0": "7,700\n7,700\nnull,x\n",
        "member_score/_import.log": "8,800\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    tables = read_dimension_csvs(spark, str(tmp_path))
    assert_rows_equal(
        tables["card_member"],
        [("card_member/part-m-0", 1, 1, None, None, "2020", "UK", "Berry")],
    )
    assert_rows_equal(
        tables["member_score"].select("member_id", "score"),
        [(7, 700), (7, 700), (None, None)],
    )


def test_postcode_deduplication_keeps_last_line(spark, tmp_path):
    file = tmp_path / "postcodes.csv"
    file.write_text(
        "00501,1,2,Old,North,1\n9X,1,2,Lettered,North,2\n501,3.5,-4,,South,3\n"
    )
    assert_rows_equal(
        read_postcodes(spark, str(file)), [(501, 3.5, -4.0, None, "South", "3")]
    )


def test_postcode_deduplication_keeps_row_from_last_file(spark, tmp_path):
    (tmp_path / "2023.csv").write_text("9X,1,2,Lettered,North,1\n501,1,2,Old,North,2\n")
    (tmp_path / "2024.csv").write_text("501,3,4,New,North,3\n")
    assert_rows_equal(read_postcodes(spark, str(tmp_path)).select("city"), [("New",)])


@pytest.mark.parametrize("line", ["502,1,2,Short,North", "9X,north,2,Aston,North,2"])
def test_malformed_postcode_line_raises(spark, tmp_path, line):
    file = tmp_path / "postcodes.csv"
    file.write_text(f"501,1,2,Aston,North,1\n{line}\n")
    with pytest.raises(ValueError, match="line 2 of postcodes.csv"):
        read_postcodes(spark, str(file))


def test_kafka_records_convert_to_messages_in_partition_order(spark):
    records = [(0, 1, START, "b"), (1, 0, START, None), (0, 0, START, "é")]
    records = create_df(
        spark,
        "partition INT, offset BIGINT, timestamp TIMESTAMP, value STRING",
        records,
    )
    messages = kafka_records_to_messages(
        records.withColumn("value", records.value.cast("binary"))
    )
    assert messages.dtypes == create_df(spark, schemas.MESSAGE, []).dtypes
    assert [row.payload for row in messages.orderBy("seq").collect()] == [
        "é",
        None,
        "b",
    ]


def test_kafka_options_start_from_earliest_offset():
    assert kafka_options("broker:9092", "payments", "scorer", 500) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "payments",
        "groupIdPrefix": "scorer",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
