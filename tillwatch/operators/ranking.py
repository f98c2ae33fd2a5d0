"""Select the top N rows per group.

Spark applies the per-group limit before the shuffle, so each task sends only a few rows even for a heavily
skewed group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    partition_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the first `limit` rows of each group by `order_by`, numbered from 1 in `rank_col`."""
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {limit}")


def first_per_group(
    df: DataFrame,
    partition_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Return the first row of each group by `order_by`, with all its columns."""
    return top_per_group(df, partition_by, order_by, 1, "_place").drop("_place")
