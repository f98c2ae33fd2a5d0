"""Scalability tests for query plans: few shuffles, minimal scans, and hot keys split across tasks."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lag, lit

from tests.comparing import get_physical_plan, collect_sorted_rows
from tillwatch.cli import QUERIES
from tillwatch.operators.profiles import last_n_genuine, compute_ucl_and_location
from tillwatch.operators.shaping import skew_join
from tillwatch.operators.slices import (
    MIN_ROWS_SETTING,
    PER_PARTITION_SETTING,
    KeySlices,
)
from tillwatch.sources.tables import TableReader


def get_shuffle_keys(plan: str) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\((\w+)", plan)


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, a third with key 0 and another third with a null key."""
    return spark.range(0, 30_000, 1, 8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )


def test_ucl_and_location_use_one_shuffle_with_pushdown_and_column_pruning(
    spark, sample_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_physical_plan(
        compute_ucl_and_location(
            last_n_genuine(TableReader(spark, sample_dir).ledger), 3
        )
    )
    assert get_shuffle_keys(plan) == ["card_id"]
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert "EqualTo(status,GENUINE)" in plan
    assert "pos_id" not in plan


def test_payloads_are_parsed_once_and_screening_stays_in_the_jvm(spark, sample_dir):
    plan = get_physical_plan(QUERIES["classify"](spark, sample_dir))
    assert sum("from_json(" in operator for operator in plan.splitlines()) == 1
    assert not re.search("Python|Arrow", plan)


def test_card_lockouts_uses_a_single_python_operator(spark, sample_dir):
    plan = get_physical_plan(QUERIES["card_lockouts"](spark, sample_dir))
    assert re.findall(r"\w*(?:Python|Arrow|Pandas)\w*", plan) == ["MapInArrow"]
    assert get_shuffle_keys(plan).count("lane") == 1


def test_lookback_queries_scan_and_shuffle_ledger_once(spark, sample_dir):
    assert get_shuffle_keys(
        get_physical_plan(QUERIES["moving_ucl"](spark, sample_dir))
    ) == ["card_id"]
    assert (
        len(
            re.findall(
                r"FileScan parquet \[row_id",
                get_physical_plan(QUERIES["threshold_sweep"](spark, sample_dir)),
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "fraud_rings",
        "fraud_hotspots",
        "shared_victim_terminals",
        "ledger_quality_report",
    ],
)
def test_no_cross_joins_and_no_unchecked_broadcasts(
    spark, awkward_dir, configure, monkeypatch, name
):
    monkeypatch.setattr("tillwatch.sources.tables.MAX_BROADCAST_POSTCODE_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert not re.search(
        "Cartesian|Broadcast", get_physical_plan(QUERIES[name](spark, awkward_dir))
    )


def test_hot_keys_are_split_into_balanced_contiguous_slices(skewed, configure):
    configure({MIN_ROWS_SETTING: 500, PER_PARTITION_SETTING: 100})
    sliced_df = KeySlices.fit(skewed, "key", ["id"]).assign(skewed)
    assert sliced_df.where("key > 0 AND slice > 0").isEmpty()
    for hot_key_filter in ("key = 0", "key IS NULL"):
        slice_stats = sorted(
            collect_sorted_rows(
                sliced_df.where(hot_key_filter)
                .groupBy("slice")
                .agg(F.min("id"), F.max("id"), count("*"))
            )
        )
        assert len(slice_stats) > 10
        assert max(size for *_, size in slice_stats) < 1200
        assert all(
            previous[2] < current[1]
            for previous, current in zip(slice_stats, slice_stats[1:])
        )


def test_split_point_count_is_bounded_by_partition_count_not_data_size(
    skewed, configure
):
    configure(
        {
            MIN_ROWS_SETTING: 1,
            PER_PARTITION_SETTING: 4,
            "spark.sql.shuffle.partitions": 10,
        }
    )
    assert 0 < KeySlices.fit(skewed, "key", ["id"]).most_cuts <= 40


def test_lookback_overlap_stays_bounded_with_thousands_of_slices(skewed, configure):
    configure({MIN_ROWS_SETTING: 2, PER_PARTITION_SETTING: 10_000})
    slices = KeySlices.fit(skewed, "key", ["id"])
    assert slices.most_cuts == 5_000
    lagged_df = slices.with_lead_in(skewed, lit(True), 3).withColumn(
        "third_last", lag("id", 3).over(slices.window())
    )
    overlap_count, mismatch_count = lagged_df.selectExpr(
        "count_if(lead_in)",
        "count_if(NOT lead_in AND NOT third_last <=> if(key > 0 OR id < 9, NULL, id - 9))",
    ).first()
    assert mismatch_count == 0
    assert overlap_count <= 3 * 10_000


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(skewed, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 10_000,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 10_000,
        }
    )
    joined_df = skew_join(skewed, skewed.groupBy("key").count(), "key", "left")
    joined_df = joined_df.groupBy("key").agg(F.max("id"), F.max("count"))
    assert len(joined_df.collect()) == 10_002
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(("max_bytes", "broadcast"), [(2**20, True), (100, False)])
def test_postcodes_are_broadcast_only_within_size_threshold(
    spark, awkward_dir, configure, monkeypatch, max_bytes, broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(
        "tillwatch.sources.tables.MAX_BROADCAST_POSTCODE_BYTES", max_bytes
    )
    assert (
        "Broadcast" in get_physical_plan(QUERIES["travel_speed"](spark, awkward_dir))
    ) == broadcast
