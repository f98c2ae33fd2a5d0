"""Row keys for the ledger."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, lit, replace, sha2, substring

from tillwatch.functions.times import EPOCH


def surrogate_row_id(*key_cols: Column | str) -> Column:
    """Generate a surrogate key of 32 lowercase hexadecimal characters.

    The key is a hash of `key_cols`, the columns that identify the source row, so it is stable across task
    retries and reloads. Without `key_cols`, it is a random UUID with the dashes removed.
    """
    if not key_cols:
        return replace(expr("uuid()"), lit("-"))
    return substring(sha2(concat_ws("\n", lit("ledger row"), *key_cols), 256), 1, 32)


def composite_row_key(card_id: str, txn_ts: str) -> Column:
    """Build the natural key `<card>_<yyyyMMddHHmmss>` in UTC. A card's transactions in the same second collide."""
    utc_timestamp = f"{EPOCH} + unix_seconds({txn_ts}) * INTERVAL 1 SECOND"
    return expr(
        f"concat({card_id}, '_', translate(CAST({utc_timestamp} AS STRING), '-: ', ''))"
    )
