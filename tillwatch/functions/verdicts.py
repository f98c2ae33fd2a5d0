"""Predicates on the `status` column. Matching is exact: 'genuine' and 'GENUINE ' are not valid verdicts."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillwatch.rules import FRAUD, GENUINE


def is_genuine() -> Column:
    """Return true for accepted transactions."""
    return expr(f"status = '{GENUINE}'")


def is_fraud() -> Column:
    """Return true for declined transactions."""
    return expr(f"status = '{FRAUD}'")


def has_verdict() -> Column:
    """Return true for transactions that were either accepted or declined."""
    return expr(f"status IN ('{GENUINE}', '{FRAUD}')")
