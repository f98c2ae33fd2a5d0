"""Confirmed message outcomes, derived from chargebacks and other follow-up reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnotnull

from tillwatch.operators.ranking import first_per_group
from tillwatch.rules import FRAUD, GENUINE


def get_latest_outcomes(reports: DataFrame) -> DataFrame:
    """Return each message's latest report whose outcome is exactly FRAUD or GENUINE, breaking ties by last delivery."""
    conclusive_reports = reports.filter(
        col("outcome").isin(FRAUD, GENUINE) & isnotnull("seq")
    )
    latest_reports = first_per_group(
        conclusive_reports, ["seq"], [desc("decided_at"), desc("report_id")]
    )
    return latest_reports.select("seq", "decided_at", "report_id", "outcome")
