"""Aggregate expressions shared by the fraud reports."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from tillwatch.functions.numbers import finite_or_null, total
from tillwatch.functions.verdicts import is_fraud


def txn_rows() -> Column:
    """Count the rows in the group."""
    return count("*").alias("txn_rows")


def fraud_rows() -> Column:
    """Count the FRAUD rows in the group."""
    return count_if(is_fraud()).alias("fraud_rows")


def fraud_rate() -> Column:
    """Compute the fraction of rows in the group that are FRAUD."""
    return (count_if(is_fraud()) / count("*")).alias("fraud_rate")


def fraud_cards() -> Column:
    """Count the distinct cards with at least one FRAUD row."""
    return count_distinct(defrauded_card_id()).alias("fraud_cards")


def fraud_amount() -> Column:
    """Sum the finite FRAUD amounts, including refunds."""
    return total(when(is_fraud(), finite_or_null("amount"))).alias("fraud_amount")


def defrauded_card_id() -> Column:
    """Return `card_id` for FRAUD rows and null otherwise."""
    return when(is_fraud(), col("card_id"))
