"""Build and join the postcode dimension used for distances and place names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, isnotnull

from tillwatch.functions.numbers import finite_or_null
from tillwatch.operators.ranking import first_per_group
from tillwatch.operators.shaping import skew_join

COORDINATES = ("latitude", "longitude")


def build_postcode_dimension(raw_postcodes: DataFrame) -> DataFrame:
    """Deduplicate the numbered lines of the postcode file into one row per postcode.

    Transactions store postcodes as integers, so '00501' and '501' are duplicates. The entire last line is kept,
    ordered by file name and then line number. Codes that are not one to nine digits, and lines without finite
    coordinates, are filtered out first.
    """
    valid = raw_postcodes.filter(
        col("zip").rlike(r"\A\d{1,9}\z")
        & isnotnull(finite_or_null("latitude"))
        & isnotnull(finite_or_null("longitude"))
    )
    valid = valid.withColumn("postcode", expr("try_cast(zip AS INT)"))
    order_by = [
        desc(name) for name in ("file_name", "line_no") if name in raw_postcodes.columns
    ]
    return first_per_group(valid, ["postcode"], order_by).select(
        "postcode", *COORDINATES, "city", "state_name", "post_id"
    )


def enrich_with_location(
    df: DataFrame,
    postcodes: DataFrame,
    columns: tuple[str, ...] = COORDINATES,
    prefix: str = "",
) -> DataFrame:
    """Left join the dimension on `<prefix>postcode`, adding `columns` with that prefix; null if unmatched."""
    locations = postcodes.selectExpr(
        *(f"{name} AS {prefix}{name}" for name in ("postcode", *columns))
    )
    return skew_join(df, locations, f"{prefix}postcode", "left")


def filter_known_state(df: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Add `state_name` from the postcode dimension and drop rows where it is null."""
    return enrich_with_location(df, postcodes, ("state_name",)).filter(
        "state_name IS NOT NULL"
    )
