"""Repair profiles affected by verdicts that chargebacks or other outcomes later prove incorrect."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from tillwatch.functions.verdicts import has_verdict, is_fraud, is_genuine
from tillwatch.operators.findings import get_latest_outcomes
from tillwatch.operators.profiles import last_n_genuine, compute_ucl_and_location
from tillwatch.rules import STANDARD_RULES, Rules
from tillwatch.session import checkpoint_to_parquet
from tillwatch.storage.ledger import Ledger
from tillwatch.storage.warehouse import Warehouse


def correct_verdicts(ledger: Ledger, reports: DataFrame) -> None:
    """Upsert a correction for each verdict that contradicts its latest outcome across all `reports` to date.

    A correction is reverted if its outcome has since been overturned. The original verdicts are never modified.
    """
    verdicts = (
        ledger.verdicts.read()
        .filter(has_verdict())
        .selectExpr("seq", "row_id", "card_id", "status AS verdict")
    )
    matched_df = verdicts.join(
        get_latest_outcomes(reports).selectExpr("seq", "outcome AS status"), "seq"
    )
    existing_corrections = ledger.corrections.read().selectExpr(
        "row_id", "status AS corrected"
    )
    changed_df = checkpoint_to_parquet(
        matched_df.join(existing_corrections, "row_id", "left").filter(
            "status != coalesce(corrected, verdict)"
        )
    )
    if not changed_df.isEmpty():
        ledger.corrections.upsert(changed_df)


def repair_profiles(
    warehouse: Warehouse, reports: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Run `correct_verdicts`, then publish each affected card's limit and position from the corrected ledger.

    Missed fraud inflates the limit and moves the trusted position, while a false decline leaves both stale. Scores
    and other cards are unchanged. Both writes are derived from stored state, so an interrupted run is safe to retry.

    Returns each corrected card with its `to_fraud` and `to_genuine` correction counts, its limit before (`old_ucl`)
    and after the corrections, and its position. Limits and position are null for a card with no genuine rows.
    """
    ledger = warehouse.ledger
    correct_verdicts(ledger, reports)
    overrides_verdict = col("status") != col("verdict")
    correction_counts = (
        ledger.corrections.read()
        .groupBy("card_id")
        .agg(
            count_if(overrides_verdict & is_fraud()).alias("to_fraud"),
            count_if(overrides_verdict & is_genuine()).alias("to_genuine"),
        )
    )
    old_profiles, new_profiles = (
        compute_ucl_and_location(last_n_genuine(df, rules.history_size), rules.sigmas)
        for df in (ledger.as_recorded(), ledger.read())
    )
    repaired_df = correction_counts.join(
        old_profiles.selectExpr("card_id", "ucl AS old_ucl"), "card_id", "left"
    ).join(new_profiles, "card_id", "left")
    repaired_df = checkpoint_to_parquet(repaired_df)
    warehouse.lookup.publish_keeping_scores(repaired_df)
    return repaired_df.filter("to_fraud + to_genuine > 0").drop("transaction_dt")
