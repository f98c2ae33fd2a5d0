"""Member reports: exposure, credit score history, and how both relate to fraud."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    unix_micros,
    when,
)

from tillwatch.functions.numbers import finite_or_null, total
from tillwatch.functions.times import DAY, epoch_seconds
from tillwatch.functions.verdicts import has_verdict, is_genuine
from tillwatch.operators.changes import filter_valid_score_changes
from tillwatch.operators.profiles import get_min_member_scores
from tillwatch.operators.shaping import skew_join
from tillwatch.operators.slices import KeySlices
from tillwatch.reports.measures import fraud_amount, fraud_rate, fraud_rows, txn_rows

# Exclusive upper bound of each band, in credit score points and days since card purchase respectively.
SCORE_BANDS = {"under_200": 200, "200_399": 400, "400_599": 600, "600_up": float("inf")}
TENURE_BANDS = {"before_issue": 0, "new": 90, "first_year": 365, "older": float("inf")}


def member_exposure(
    ledger: DataFrame, cards: DataFrame, scores: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Aggregate cards, limits, genuine spending and fraud per member. A shared card counts fully for each holder."""
    card_spending = (
        ledger.filter(has_verdict())
        .groupBy("card_id")
        .agg(
            total(when(is_genuine(), finite_or_null("amount"))).alias("genuine_amount"),
            fraud_amount(),
            fraud_rows(),
        )
    )
    member_cards = (
        cards.filter("member_id IS NOT NULL").select("member_id", "card_id").distinct()
    )
    card_stats = lookup.select("card_id", "ucl").join(card_spending, "card_id", "full")
    member_cards = skew_join(member_cards, card_stats, "card_id", "left")
    member_stats = member_cards.groupBy("member_id").agg(
        count("card_id").alias("cards"),
        total(finite_or_null("ucl")).alias("total_ucl"),
        total("genuine_amount").alias("genuine_amount"),
        total("fraud_amount").alias("fraud_amount"),
        count_if(col("fraud_rows") > 0).alias("fraud_cards"),
    )
    with_scores = member_stats.join(get_min_member_scores(scores), "member_id", "left")
    return with_scores.select("member_id", "score", *member_stats.columns[1:])


def fraud_by_score_and_tenure(
    ledger: DataFrame, cards: DataFrame, scores: DataFrame
) -> DataFrame:
    """Compute the fraud rate by credit score band and tenure band (card age at transaction time)."""
    cards_with_scores = skew_join(
        cards, get_min_member_scores(scores), "member_id", "left"
    )
    card_attributes = cards_with_scores.groupBy("card_id").agg(
        F.min("score").alias("score"),
        F.min(epoch_seconds("card_purchase_dt")).alias("issued_s"),
    )
    txns = skew_join(ledger.filter(has_verdict()), card_attributes, "card_id", "left")
    txns = txns.withColumn(
        "age_days", (epoch_seconds("transaction_dt") - col("issued_s")) / DAY
    )
    return txns.groupBy(
        _assign_band("score", SCORE_BANDS).alias("score_band"),
        _assign_band("age_days", TENURE_BANDS).alias("tenure_band"),
    ).agg(
        txn_rows(), count_distinct("card_id").alias("cards"), fraud_rows(), fraud_rate()
    )


def score_history(scores: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each member's score. An unbounded `valid_from` or `valid_to` is null.

    Late-arriving changes are ordered by `modified_at`, and a change that repeats the score creates no new version.
    """
    initial_scores = (
        get_min_member_scores(scores).dropna().withColumn("moment", lit(-(2**63)))
    )
    valid_changes = filter_valid_score_changes(changes).withColumn(
        "moment", unix_micros("modified_at")
    )
    deduped_changes = valid_changes.groupBy("member_id", "moment", "modified_at").agg(
        max_by("score", "import_seq").alias("score")
    )
    slices = KeySlices.fit(valid_changes, "member_id", ["moment"])
    score_events = slices.with_lead_in(
        deduped_changes.unionByName(initial_scores, allowMissingColumns=True),
        lit(True),
        1,
    )
    is_unchanged = equal_null("score", lag("score").over(slices.window()))
    versions = (
        score_events.withColumn("repeats", is_unchanged)
        .filter("NOT repeats AND NOT lead_in")
        .select(
            "member_id",
            "slice",
            "score",
            col("modified_at").alias("valid_from"),
            row_number().over(slices.window()).alias("place"),
            lead("modified_at").over(slices.window()).alias("next_in_slice"),
        )
    )
    slice_stats = versions.groupBy("member_id", "slice").agg(
        count("*").alias("size"), F.min("valid_from").alias("start")
    )
    member_window = Window.partitionBy("member_id").orderBy("slice")
    slice_offsets = slice_stats.select(
        "member_id",
        "slice",
        (F.sum("size").over(member_window) - col("size")).alias("versions_before"),
        lead("start").over(member_window).alias("next_slice_start"),
    )
    return versions.join(slice_offsets, ["member_id", "slice"]).selectExpr(
        "member_id",
        "CAST(versions_before + place AS INT) AS version_no",
        "score",
        "valid_from",
        "coalesce(next_in_slice, next_slice_start) AS valid_to",
    )


def _assign_band(column: str, bands: dict[str, float]) -> Column:
    return coalesce(
        *(when(col(column) < upper, name) for name, upper in bands.items()),
        lit("unknown")
    )
