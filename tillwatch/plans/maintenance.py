"""Ledger maintenance jobs. They write new files and never modify existing ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    input_file_name,
    isnull,
    lit,
    struct,
    when,
)

from tillwatch import schemas
from tillwatch.functions.numbers import finite_or_null, total
from tillwatch.functions.times import epoch_seconds, utc_literal, parse_timestamp
from tillwatch.functions.verdicts import is_fraud, is_genuine
from tillwatch.operators.profiles import last_n_genuine
from tillwatch.rules import STANDARD_RULES, Rules
from tillwatch.sources.tables import TableReader, read_table
from tillwatch.storage.folders import Folder
from tillwatch.storage.ledger import Ledger
from tillwatch.storage.tables import stage_columnar
from tillwatch.storage.warehouse import Warehouse


def deduplicate_retries(ledger: DataFrame) -> DataFrame:
    """Deduplicate transactions that retried writes stored under multiple ids, adding a `copies` count.

    Rows are duplicates when their card, member, amount, postcode, terminal and valid timestamp match. Retries tend
    to be declined because no time has elapsed, so a genuine row is preferred, with ties broken by the smallest id.
    Rows without a card or a valid timestamp cannot be matched and are all retained.
    """
    dedup_keys = ("card_id", "member_id", "amount", "postcode", "pos_id", "txn_s")
    fallback_key = expr("if(card_id IS NULL OR txn_s IS NULL, row_id, NULL)")
    priority = when(is_genuine(), 0).otherwise(1)
    preferred_row = F.min(
        struct(priority, "row_id", "amount", "transaction_dt", "status")
    )
    groups = ledger.withColumn("txn_s", epoch_seconds("transaction_dt")).groupBy(
        *dedup_keys, fallback_key
    )
    deduplicated_df = (
        groups.agg(preferred_row.alias("kept"), count("*").alias("copies"))
        .drop("amount")
        .select("*", "kept.*")
    )
    return deduplicated_df.select(*schemas.parse_fields(schemas.LEDGER), "copies")


def write_deduplicated_ledger(
    spark: SparkSession, ledger_path: str, target_dir: str
) -> DataFrame:
    """Overwrite `<target_dir>/cleaned_ledger` with the output of `deduplicate_retries` and return it."""
    target_path = f"{target_dir}/cleaned_ledger"
    return stage_columnar(
        deduplicate_retries(
            _read_ledger_outside_target(spark, ledger_path, target_path)
        ),
        target_path,
        "parquet",
    )


def with_tier(
    ledger: DataFrame, cutoff: str, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Add `tier`: 'archive' for rows dated before `cutoff` (UTC) that no profile depends on, otherwise 'live'."""
    recent_df = last_n_genuine(ledger, rules.history_size)
    retained_df = recent_df.filter(col("txn_ts") < utc_literal(cutoff)).select(
        "row_id", "recency"
    )
    tier = when(
        isnull("recency") & (parse_timestamp("transaction_dt") < utc_literal(cutoff)),
        "archive",
    ).otherwise("live")
    return ledger.join(retained_df, "row_id", "left").select(
        *ledger.columns, tier.alias("tier")
    )


def archive_ledger(
    spark: SparkSession,
    ledger_path: str,
    cutoff: str,
    target_dir: str,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Partition the ledger by tier (see `with_tier`) so that profile builds scan less data, and return all rows.

    One write fills `<target_dir>/tiered_ledger/tier=archive` and `.../tier=live`, so no row is lost or duplicated.
    """
    target_path = f"{target_dir}/tiered_ledger"
    tiered_df = with_tier(
        _read_ledger_outside_target(spark, ledger_path, target_path), cutoff, rules
    )
    return stage_columnar(tiered_df, target_path, "parquet", ["tier"])


def compact_ledger(ledger: Ledger) -> DataFrame:
    """Compact the ledger's small files into a few per day, and return daily statistics for the compacted data.

    The statistics are the loaded and streamed row counts, verdict counts, the sum of finite amounts, and file
    counts before and after compaction. Rows without a valid timestamp are grouped under the day 'unknown'.
    """

    def read_with_day_and_file() -> DataFrame:
        txn_day = coalesce(col("txn_date").cast("string"), lit("unknown"))
        return ledger.as_recorded().withColumns(
            {"txn_day": txn_day, "file": input_file_name()}
        )

    stats_before = (
        read_with_day_and_file()
        .groupBy("txn_day")
        .agg(count_distinct("file").alias("files_before"))
    )
    ledger.compact()
    stats_after = (
        read_with_day_and_file()
        .groupBy("txn_day")
        .agg(
            count_if(isnull("seq")).alias("history_rows"),
            count("seq").alias("streamed_rows"),
            count_if(is_genuine()).alias("genuine_rows"),
            count_if(is_fraud()).alias("fraud_rows"),
            total(finite_or_null("amount")).alias("total_amount"),
            count_distinct("file").alias("files_after"),
        )
    )
    return stats_after.join(stats_before, "txn_day", "left").select(
        *stats_after.columns[:-1], "files_before", "files_after"
    )


def export_store(warehouse: Warehouse, data_dir: str) -> None:
    """Export the warehouse's ledger and lookup as Parquet tables in `data_dir` for reporting."""
    tables = TableReader(warehouse.spark, data_dir)
    for name, df in (
        ("card_transactions", warehouse.ledger.read()),
        ("card_lookup", warehouse.lookup.read()),
    ):
        df.select(*schemas.parse_fields(schemas.TABLES[name])).hint(
            "rebalance"
        ).write.parquet(tables.path(name))


def _read_ledger_outside_target(
    spark: SparkSession, ledger_path: str, target_path: str
) -> DataFrame:
    if f"{Folder(spark, ledger_path).absolute()}/".startswith(
        f"{Folder(spark, target_path).absolute()}/"
    ):
        raise ValueError(
            f"writing to {target_path} would overwrite the ledger being read"
        )
    return read_table(spark, "card_transactions", ledger_path)
