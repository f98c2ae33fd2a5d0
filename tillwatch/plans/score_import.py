"""Incremental import of credit score changes from the database into the scorer's lookup, every four hours."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    zeroifnull,
)

from tillwatch.functions.times import period_start, utc_literal
from tillwatch.operators import changes
from tillwatch.plans.incremental import ImportWatermark
from tillwatch.rules import STANDARD_RULES, Rules
from tillwatch.storage.lookup import Lookup
from tillwatch.storage.tables import AppendTable
from tillwatch.storage.warehouse import Warehouse
from tillwatch.streaming.score_imports import IMPORT_INTERVAL_S, apply_score_changes

_SCORE_TRANSITION_SCHEMA = "run_no INT, imported_at TIMESTAMP, card_id BIGINT, member_id BIGINT, old_score INT, new_score INT"


def import_scores(
    source: DataFrame,
    check_column: str,
    last_value: str | None,
    warehouse: Warehouse,
    cards: DataFrame,
    scores: DataFrame,
    until: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Run the imports that are due and return all card score changes imported so far.

    Imports are scheduled every four hours from midnight UTC, and each change is assigned to the first import after
    its timestamp. Rows are appended to the warehouse's `score_imports`, which the score refresh jobs consume, and
    merged into its score table and lookup. Each write is labelled with the run and the watermark is saved last, so
    an interrupted run is safe to retry. `effect` is blocked, cleared, none, or unknown if the card had no score.

    Args:
        source: the changed `member_id` and `score` rows, from a database or any other table. Its `import_seq`, if
            present, breaks timestamp ties; otherwise rows are numbered in read order.
        check_column: the source column holding the modification time, as a timestamp or string.
        last_value: the initial UTC watermark for the first run; None fetches all rows.
        scores: the full snapshot used to initialize the warehouse's score table if it has none yet.
        until: skip imports scheduled after this UTC time.
    """
    imports = warehouse.score_imports
    job_dir = warehouse.job("score_import")
    staging = AppendTable(job_dir / "staged", imports.schema)
    transitions = AppendTable(job_dir / "steps", _SCORE_TRANSITION_SCHEMA)
    watermark = ImportWatermark(job_dir, source, check_column)
    if not watermark.is_time:
        raise ValueError(
            f"the check column must hold the time of a change, which {check_column} does not"
        )
    start = watermark.start(last_value)
    run_no = watermark.runs + 1
    run_label = f"{job_dir.name}-{run_no}"

    fetched = source.filter(watermark.reaches(start)).withColumn(
        "modified_at", watermark.value.cast("timestamp")
    )
    scheduled_at = timestamp_seconds(
        period_start("unix_seconds(modified_at)", IMPORT_INTERVAL_S) + IMPORT_INTERVAL_S
    )
    fetched = fetched.withColumn("imported_at", scheduled_at).filter(
        lit(True) if until is None else scheduled_at <= utc_literal(until)
    )
    fetched = _exclude_already_imported(fetched, imports, start)
    if not staging.has(run_label) and fetched.isEmpty():
        return _summarize_score_changes(transitions.read(), rules)

    # Record the transitions before a running scorer can see the rows and update the lookup itself.
    imported = staging.append(_with_import_seq(fetched, imports), run_label)
    transitions.write(
        _compute_score_transitions(imported, cards, warehouse.lookup).withColumn(
            "run_no", lit(run_no)
        ),
        run_label,
    )
    imports.write(imported, run_label)
    warehouse.member_scores().start_from(scores)
    apply_score_changes(warehouse, imported, cards, run_label)
    watermark.save(start, imported.agg(unix_micros(F.max("modified_at"))).first()[0])
    for table in (
        imports,
        transitions,
        warehouse.member_scores().changes,
        warehouse.lookup.scores,
    ):
        if table.needs_compaction():
            table.compact()
    return _summarize_score_changes(transitions.read(), rules)


def _exclude_already_imported(
    fetched: DataFrame, imports: AppendTable, start: int | None
) -> DataFrame:
    """Drop rows that are already imported. Rows at the watermark are refetched, as more may have arrived since."""
    if start is None:
        return fetched
    dedup_keys = [
        name
        for name in ("import_seq", "member_id", "score", "modified_at")
        if name in fetched.columns
    ]
    boundary_rows = imports.read().filter(
        col("modified_at") == timestamp_micros(lit(start))
    )
    seen_keys = boundary_rows.select(struct(*dedup_keys).alias("seen"))
    return fetched.join(seen_keys, struct(*dedup_keys) == col("seen"), "left_anti")


def _with_import_seq(fetched: DataFrame, imports: AppendTable) -> DataFrame:
    if "import_seq" in fetched.columns:
        return fetched
    max_seq = imports.read().agg(zeroifnull(F.max("import_seq"))).first()[0]
    return fetched.withColumn("import_seq", monotonically_increasing_id() + max_seq + 1)


def _compute_score_transitions(
    imported: DataFrame, cards: DataFrame, lookup: Lookup
) -> DataFrame:
    """Return the score before and after each import for every affected card in the lookup."""
    latest_changes = changes.get_latest_changes(
        changes.filter_valid_score_changes(imported), ["member_id", "imported_at"]
    )
    change = struct("modified_at", "import_seq", "score", "member_id")
    card_changes = changes.expand_changes_to_cards(
        latest_changes.withColumn("change", change), changes.get_card_holders(cards)
    )
    latest_per_import = card_changes.groupBy("card_id", "imported_at").agg(
        F.max("change").alias("change")
    )
    affected_cards = card_changes.select("card_id").distinct()
    current_scores = (
        lookup.read(affected_cards)
        .select("card_id", "score")
        .join(
            lookup.scores.read(affected_cards).selectExpr(
                "card_id", "(modified_at, import_seq) AS set_by"
            ),
            "card_id",
            "left",
        )
    )
    is_newer = "set_by IS NULL OR set_by < (change.modified_at, change.import_seq)"
    newer_changes = latest_per_import.join(current_scores, "card_id").filter(is_newer)
    # Each card has at most one row per import.
    card_window = Window.partitionBy("card_id").orderBy("imported_at")
    effective_changes = newer_changes.withColumn(
        "change", F.max("change").over(card_window)
    )
    old_score = coalesce(lag("change.score").over(card_window), "score").alias(
        "old_score"
    )
    return effective_changes.select(
        "imported_at",
        "card_id",
        "change.member_id",
        old_score,
        expr("change.score AS new_score"),
    )


def _summarize_score_changes(transitions: DataFrame, rules: Rules) -> DataFrame:
    """Return the transitions that changed a score, merging those of an import fetched over several runs."""
    merged = transitions.groupBy("imported_at", "card_id").agg(
        max_by("member_id", "run_no").alias("member_id"),
        min_by("old_score", "run_no").alias("old_score"),
        max_by("new_score", "run_no").alias("new_score"),
    )
    return merged.filter("NOT old_score <=> new_score").withColumn(
        "effect", changes.classify_score_change("new_score", rules)
    )
