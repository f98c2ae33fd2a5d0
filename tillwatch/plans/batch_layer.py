"""The batch layer: build and publish the card lookup from transaction history and member data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.times import parse_timestamp
from tillwatch.operators import profiles
from tillwatch.plans.ingest import load_member_files
from tillwatch.rules import STANDARD_RULES, Rules
from tillwatch.session import run_concurrently
from tillwatch.sources.delimited import read_history_csv
from tillwatch.sources.tables import read_table
from tillwatch.storage.lookup import Lookup
from tillwatch.storage.tables import stage_columnar
from tillwatch.storage.warehouse import Warehouse


def stage_orc(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a staging table as Snappy-compressed ORC and return its stored rows.

    ORC's calendar skips ten days of October 1582, so `txn_ts` is dropped on write and reparsed from `transaction_dt`.
    """
    staged_df = stage_columnar(df.drop("txn_ts"), path)
    if "txn_ts" not in df.columns:
        return staged_df
    return staged_df.withColumn("txn_ts", parse_timestamp("transaction_dt")).select(
        df.columns
    )


def run_batch_layer(
    spark: SparkSession,
    history_dir: str,
    export_dir: str,
    warehouse_dir: str,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Load the raw files, stage the profile components as ORC, publish the profiles and return the lookup.

    Profiles are built from the full ledger, including verdicts that the scorer has added since the last run.
    Loading skips already ingested lines, staging overwrites and publishing upserts by card, so the job is safe
    to rerun after a failure at any step.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def stage(df: DataFrame, table: str) -> DataFrame:
        return stage_orc(df, warehouse.staging(table))

    def stage_scores() -> DataFrame:
        member_tables = load_member_files(
            spark, export_dir, (warehouse.folder / "members").path
        )
        scores = warehouse.current_scores(member_tables["member_score"])
        return stage(
            profiles.get_min_card_scores(member_tables["card_member"], scores),
            "card_score",
        )

    def stage_limits_and_positions() -> list[DataFrame]:
        warehouse.ledger.load(read_history_csv(spark, history_dir))
        recent_df = stage(
            profiles.last_n_genuine(warehouse.ledger.read(), rules.history_size),
            "last_n_genuine",
        )
        return run_concurrently(
            spark,
            lambda: stage(profiles.card_ucl(recent_df, rules.sigmas), "card_ucl"),
            lambda: stage(profiles.last_location(recent_df), "last_location"),
        )

    scores, (limits, positions) = run_concurrently(
        spark, stage_scores, stage_limits_and_positions
    )
    warehouse.lookup.publish(scores.join(limits, "card_id").join(positions, "card_id"))
    return warehouse.lookup.read().select(*profiles.PROFILE_COLUMNS)


def build_profiles(
    spark: SparkSession,
    ledger_path: str,
    cards_path: str,
    scores_path: str,
    target_dir: str,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Overwrite `<target_dir>/card_profile` with the profiles built from three Parquet tables, and return them."""
    card_profiles = profiles.card_profile(
        read_table(spark, "card_transactions", ledger_path),
        read_table(spark, "card_member", cards_path),
        read_table(spark, "member_score", scores_path),
        rules,
    )
    return stage_columnar(card_profiles, f"{target_dir}/card_profile", "parquet")


def profile_upsert(lookup: Lookup, rebuilt_profiles: DataFrame) -> DataFrame:
    """Upsert `rebuilt_profiles` and return the lookup with each card's `outcome`: inserted, replaced or kept."""
    existing_cards = lookup.profiles.read().selectExpr("card_id", "true AS was_listed")
    lookup.publish(rebuilt_profiles)
    published_df = lookup.profiles.read().filter(
        col("publish_no") == lookup.profiles.version()
    )
    outcomes = published_df.join(existing_cards, "card_id", "left").selectExpr(
        "card_id", "if(was_listed, 'replaced', 'inserted') AS outcome"
    )
    updated_df = lookup.read().join(outcomes, "card_id", "left")
    return updated_df.selectExpr(
        *profiles.PROFILE_COLUMNS, "coalesce(outcome, 'kept') AS outcome"
    )


def profile_rebuild(
    warehouse: Warehouse,
    cards: DataFrame,
    scores: DataFrame,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Build profiles from the full ledger and the current scores, and stage them for publishing."""
    rebuilt_profiles = profiles.card_profile(
        warehouse.ledger.read(), cards, warehouse.current_scores(scores), rules
    )
    return stage_columnar(
        rebuilt_profiles, warehouse.staging("card_profile"), "parquet"
    )
