"""Ledger audits: data quality checks and verdict sampling for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    isnull,
    least,
    lit,
    sha2,
)

from tillwatch.functions.numbers import finite_or_null
from tillwatch.functions.times import epoch_seconds, format_month, utc_date
from tillwatch.functions.verdicts import has_verdict
from tillwatch.operators.changes import get_card_holders
from tillwatch.operators.event_time import filter_valid_event_time
from tillwatch.operators.postcodes import enrich_with_location
from tillwatch.operators.profiles import get_min_member_scores
from tillwatch.operators.ranking import top_per_group
from tillwatch.operators.shaping import skew_join


def ledger_quality_report(
    ledger: DataFrame, cards: DataFrame, scores: DataFrame, postcodes: DataFrame
) -> DataFrame:
    """Count ledger rows per month with missing or invalid values, or an unmatched card, member or postcode.

    Rows are pre-aggregated by month, card and member, so the member tables are joined only to the aggregates.
    """
    row_checks = {
        "null_ids": expr("card_id IS NULL OR member_id IS NULL OR pos_id IS NULL"),
        "bad_amount": isnull(finite_or_null("amount")),
        "unknown_postcode": isnull("latitude"),
        "odd_status": isnull("status") | ~has_verdict(),
    }
    referential_checks = {
        "unknown_card": "card_id IS NOT NULL AND known_card IS NULL",
        "wrong_member": "known_card AND member_id IS NOT NULL AND known_holder IS NULL",
        "unscored_member": "member_id IS NOT NULL AND score IS NULL",
    }
    month = coalesce(
        format_month(utc_date(epoch_seconds("transaction_dt"))), lit("unknown")
    )
    counts = (
        enrich_with_location(ledger, postcodes)
        .groupBy(month.alias("txn_month"), "card_id", "member_id")
        .agg(
            count("*").alias("total_rows"),
            *(
                count_if(condition).alias(name)
                for name, condition in row_checks.items()
            ),
        )
    )
    known_cards = cards.selectExpr("card_id", "true AS known_card").distinct()
    known_holders = get_card_holders(cards).withColumn("known_holder", lit(True))
    joined = skew_join(counts, known_cards, "card_id", "left").join(
        known_holders, ["card_id", "member_id"], "left"
    )
    joined = skew_join(joined, get_min_member_scores(scores), "member_id", "left")
    return joined.groupBy("txn_month").agg(
        *(F.sum(name).alias(name) for name in ("total_rows", *row_checks)),
        *(
            expr(f"sum(if({condition}, total_rows, 0)) AS {name}")
            for name, condition in referential_checks.items()
        ),
    )


def review_sample(
    ledger: DataFrame, per_stratum: int = 10, salt: str = "review:"
) -> DataFrame:
    """Sample up to `per_stratum` rows per day and verdict. `weight` is the number of rows each one represents.

    The rows with the smallest SHA-256 hash of `salt` and `row_id` are selected, so the sample is deterministic.
    """
    stratum_keys = ["txn_date", "status"]
    txns = filter_valid_event_time(ledger.filter(has_verdict())).withColumn(
        "txn_date", utc_date("txn_s")
    )
    sample_hash = sha2(concat(lit(salt), "row_id"), 256)
    sampled = top_per_group(
        txns.withColumn("ticket", sample_hash),
        stratum_keys,
        ["ticket", "row_id"],
        per_stratum,
    )
    stratum_sizes = txns.groupBy(*stratum_keys).agg(count("*").alias("stratum_rows"))
    weight = col("stratum_rows") / least("stratum_rows", lit(per_stratum))
    return sampled.join(stratum_sizes, stratum_keys).select(
        "row_id", *stratum_keys, "card_id", "stratum_rows", weight.alias("weight")
    )
