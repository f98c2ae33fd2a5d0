"""Apply the three fraud rules to transactions enriched with their card's profile.

All functions are stateless and work on both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, lit, when

from tillwatch.functions.geo import great_circle_km, speed_kmps
from tillwatch.functions.numbers import MAX_DOUBLE, sql_double
from tillwatch.functions.times import parse_timestamp
from tillwatch.operators.postcodes import enrich_with_location
from tillwatch.operators.shaping import skew_join
from tillwatch.rules import FRAUD, GENUINE, STANDARD_RULES, UNSCORED, Rules

FLAG_COLUMNS = ("low_score", "over_ucl", "too_fast")
OUTCOME_COLUMNS = (*FLAG_COLUMNS, "status", "reason")


def normalize_lookup(card_lookup: DataFrame) -> DataFrame:
    """Add `txn_ts` to an exported lookup table, and a null `last_seq` since its positions have no source message."""
    return card_lookup.withColumns(
        {
            "txn_ts": parse_timestamp("transaction_dt"),
            "last_seq": lit(None).cast("bigint"),
        }
    )


def select_profile_columns(lookup: DataFrame) -> DataFrame:
    """Select the lookup's profile columns, aliased to avoid collisions with transaction columns."""
    return lookup.selectExpr(
        "card_id",
        "ucl",
        "score",
        "postcode AS last_postcode",
        "txn_ts AS last_ts",
        "last_seq",
    )


def enrich_with_profile(transactions: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add the card's `ucl`, `score`, `last_postcode`, `last_ts` and `last_seq`; all null for an unknown card."""
    return skew_join(transactions, select_profile_columns(lookup), "card_id", "left")


def geocode(transactions: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Add the coordinates of `postcode` and `last_postcode`; null for an unknown postcode."""
    return enrich_with_location(
        enrich_with_location(transactions, postcodes), postcodes, prefix="last_"
    )


def with_travel_distance(transactions: DataFrame) -> DataFrame:
    """Add `distance_km` from the last trusted position to geocoded transactions."""
    return transactions.withColumn(
        "distance_km",
        great_circle_km("latitude", "longitude", "last_latitude", "last_longitude"),
    )


def travel_speed(transactions: DataFrame) -> DataFrame:
    """Add the signed `elapsed_s` since the last trusted transaction, and `speed_kmps` derived from `distance_km`."""
    transactions = transactions.withColumn(
        "elapsed_s", expr("unix_seconds(txn_ts) - unix_seconds(last_ts)")
    )
    return transactions.withColumn("speed_kmps", speed_kmps("distance_km", "elapsed_s"))


def with_rule_inputs(
    transactions: DataFrame, lookup: DataFrame, postcodes: DataFrame
) -> DataFrame:
    """Add all the columns that the rules need, computed against a static lookup."""
    return travel_speed(
        with_travel_distance(
            geocode(enrich_with_profile(transactions, lookup), postcodes)
        )
    )


def unscored_reason() -> Column:
    """Return the reason a geocoded transaction cannot be scored, or null if it can."""
    return expr(
        f"""CASE WHEN card_id IS NULL OR amount IS NULL OR postcode IS NULL THEN 'bad_payload'
                 WHEN ucl IS NULL OR abs(ucl) > {MAX_DOUBLE} OR score IS NULL
                      OR last_postcode IS NULL OR last_ts IS NULL THEN 'no_profile'
                 WHEN latitude IS NULL OR last_latitude IS NULL THEN 'unknown_postcode'
                 WHEN txn_ts IS NULL THEN 'bad_timestamp' END"""
    )


def rule_low_score(rules: Rules = STANDARD_RULES) -> Column:
    """Flag rows where the cardholder's credit score is below the minimum."""
    return expr(f"score < {sql_double(rules.min_score)}")


def rule_over_ucl(rules: Rules = STANDARD_RULES) -> Column:
    """Flag rows where the amount exceeds the card's upper control limit; null if the limit is not finite."""
    exceeds_limit = f"amount - ucl * {sql_double(rules.ucl_factor)} > {sql_double(rules.ucl_margin)}"
    return expr(f"if(abs(ucl) <= {MAX_DOUBLE}, {exceeds_limit}, NULL)")


def rule_impossible_travel(rules: Rules = STANDARD_RULES) -> Column:
    """Flag rows where the speed from the last trusted position is too high, or the elapsed time is negative."""
    return expr(f"speed_kmps > {sql_double(rules.max_kmps)}")


def classify(transactions: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Add the three rule flags, `status` and `reason`.

    A transaction is FRAUD if any flag is set. One that cannot be scored is UNSCORED, with null flags and a
    `reason`. An existing `reason` column is preserved.
    """
    if "reason" not in transactions.columns:
        transactions = transactions.withColumn("reason", unscored_reason())
    checks = (rule_low_score, rule_over_ucl, rule_impossible_travel)
    flags = {
        flag: when(isnull("reason"), check(rules))
        for flag, check in zip(FLAG_COLUMNS, checks)
    }
    any_flag = " OR ".join(FLAG_COLUMNS)
    status = f"CASE WHEN reason IS NOT NULL THEN '{UNSCORED}' WHEN {any_flag} THEN '{FRAUD}' ELSE '{GENUINE}' END"
    return transactions.withColumns(flags).withColumn("status", expr(status))
