"""Operators for change records from incremental imports, which may be late or duplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, last, lit, when

from tillwatch.operators.ranking import first_per_group
from tillwatch.operators.shaping import skew_join
from tillwatch.operators.slices import KeySlices
from tillwatch.rules import Rules
from tillwatch.session import checkpoint


def get_latest_changes(
    changes: DataFrame, key_columns: list[str], order_column: str = "modified_at"
) -> DataFrame:
    """Return the full change record with the latest `order_column` per key, breaking ties by the latest import."""
    sort_columns = [
        name for name in (order_column, "import_seq") if name in changes.columns
    ]
    return first_per_group(changes, key_columns, [desc(name) for name in sort_columns])


def get_newer_changes(
    changes: DataFrame, existing: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Return the latest change per key if it is new or newer than the row in `existing`, which must be unique by key."""
    existing_versions = existing.selectExpr(
        *key_columns, "struct(modified_at, import_seq) AS _before"
    )
    latest_changes = get_latest_changes(changes, key_columns).join(
        existing_versions, key_columns, "left"
    )
    return latest_changes.filter(
        "_before IS NULL OR _before < struct(modified_at, import_seq)"
    ).drop("_before")


def filter_valid_score_changes(changes: DataFrame) -> DataFrame:
    """Drop score changes with a missing `member_id` or `score`."""
    return changes.dropna(subset=["member_id", "score"])


def classify_score_change(new_score_column: str, rules: Rules) -> Column:
    """Classify the change from `old_score` to `new_score_column`: blocked, cleared, none, or unknown if either is null."""
    was_blocked = col("old_score") < rules.min_score
    is_blocked = col(new_score_column) < rules.min_score
    return (
        when(was_blocked == is_blocked, "none")
        .when(is_blocked & ~was_blocked, "blocked")
        .when(was_blocked & ~is_blocked, "cleared")
        .otherwise("unknown")
    )


def get_card_holders(cards: DataFrame) -> DataFrame:
    """Return the distinct non-null pairs of `card_id` and `member_id`."""
    return cards.select("card_id", "member_id").dropna().distinct()


def expand_changes_to_cards(
    member_changes: DataFrame, card_holders: DataFrame
) -> DataFrame:
    """Fan out each member's changes to every card the member holds. Callers should reduce them per member first."""
    return skew_join(card_holders, member_changes, "member_id").drop("member_id")


def with_imported_score(transactions: DataFrame, card_changes: DataFrame) -> DataFrame:
    """Add `imported_score` from the card's latest change imported at or before the time each message was received.

    This as-of join unions messages and imports into one timeline per card and takes a running maximum over it,
    so the cost is linear in the number of messages and imports per card.
    """
    messages = transactions.withColumns(
        {"moment": col("received_at"), "is_message": lit(True)}
    )
    imports = card_changes.selectExpr(
        "card_id",
        "imported_at AS moment",
        "false AS is_message",
        "import_seq AS seq",
        "struct(modified_at, import_seq, score) AS change",
    )
    # Deduplicate to one row per card and import, holding the latest change so far; a card has at most six imports a day.
    imports = first_per_group(imports, ["card_id", "moment"], [desc("change")])
    imports = imports.withColumn(
        "change", F.max("change").over(Window.partitionBy("card_id").orderBy("moment"))
    )

    slices = KeySlices.fit(messages, "card_id", ["moment", "is_message", "seq"])
    if slices.cuts is not None:
        imports = checkpoint(imports)
    timeline = messages.unionByName(imports, allowMissingColumns=True)
    timeline = slices.with_lead_in(timeline, ~col("is_message"), 1)
    running_window = slices.window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    timeline = timeline.withColumn(
        "imported_score", last("change.score", ignorenulls=True).over(running_window)
    )
    return timeline.filter("is_message").select(*transactions.columns, "imported_score")
