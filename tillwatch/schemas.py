"""Explicit schemas for all data the jobs read and write. No job uses schema inference."""

# Fields are in the same order as in a transaction history file.
TRANSACTION = (
    "card_id BIGINT, member_id BIGINT, amount DOUBLE, postcode INT, pos_id BIGINT, "
    "transaction_dt STRING, status STRING"
)
LEDGER = f"row_id STRING, {TRANSACTION}"

CARD_MEMBER = (
    "card_id BIGINT, member_id BIGINT, member_joining_dt STRING, card_purchase_dt STRING, "
    "country STRING, city STRING"
)
MEMBER_SCORE = "member_id BIGINT, score INT"
CARD_MEMBER_CHANGE = (
    f"import_seq BIGINT, {CARD_MEMBER}, modified_at TIMESTAMP, imported_at TIMESTAMP"
)
MEMBER_SCORE_CHANGE = (
    f"import_seq BIGINT, {MEMBER_SCORE}, modified_at TIMESTAMP, imported_at TIMESTAMP"
)

LOOKUP = "card_id BIGINT, ucl DOUBLE, postcode INT, transaction_dt STRING, score INT"

# A raw POS terminal message from the topic; `seq` is the arrival order. PAYLOAD is the schema of its JSON payload.
MESSAGE = "seq BIGINT, received_at TIMESTAMP, payload STRING"
PAYLOAD = "card_id BIGINT, member_id BIGINT, amount DOUBLE, pos_id BIGINT, postcode INT, transaction_dt STRING"

# A scored message with the rule inputs and results behind its verdict.
VERDICT = (
    f"seq BIGINT, received_at TIMESTAMP, {PAYLOAD}, txn_ts TIMESTAMP, ucl DOUBLE, score INT, "
    "last_postcode INT, last_ts TIMESTAMP, last_seq BIGINT, distance_km DOUBLE, elapsed_s BIGINT, "
    "speed_kmps DOUBLE, low_score BOOLEAN, over_ucl BOOLEAN, too_fast BOOLEAN, status STRING, reason STRING"
)

# A later report of the actual outcome of message `seq`; `report_id` is the delivery order.
OUTCOME_REPORT = (
    "report_id BIGINT, seq BIGINT, outcome STRING, source STRING, decided_at TIMESTAMP"
)

# Fields are in the same order as in the postcode file.
POSTCODE_LINE = "zip STRING, latitude DOUBLE, longitude DOUBLE, city STRING, state_name STRING, post_id STRING"
TEXT_LINE = "file_name STRING, line_no BIGINT, line_text STRING"

# Schemas of the Parquet tables in a data directory, by table name.
TABLES = {
    "card_transactions": LEDGER,
    "pos_messages": MESSAGE,
    "message_outcomes": OUTCOME_REPORT,
    "card_lookup": LOOKUP,
    "card_member": CARD_MEMBER,
    "member_score": MEMBER_SCORE,
    "card_member_changes": CARD_MEMBER_CHANGE,
    "member_score_changes": MEMBER_SCORE_CHANGE,
    "history_lines": TEXT_LINE,
    "member_export_lines": TEXT_LINE,
    "zip_codes": f"line_no BIGINT, {POSTCODE_LINE}",
}


def parse_fields(schema: str) -> dict[str, str]:
    """Parse a DDL string formatted like those above into an ordered mapping of column name to SQL type."""
    return dict(column.split(" ", 1) for column in schema.split(", "))
