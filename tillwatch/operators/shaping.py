"""Performance helpers that change Spark's execution plan without changing results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, explode

from tillwatch.session import checkpoint


def repartition_for_parallelism(df: DataFrame, max_fan_out: int = 8) -> DataFrame:
    """Repartition `df` before expensive per-row work if it has fewer partitions than the cluster has cores.

    The fan-out is capped so that a small micro-batch does not launch a task on every core of a large cluster.
    """
    num_partitions = df.rdd.getNumPartitions()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min(num_cores, num_partitions * max_fan_out))
        if 0 < num_partitions < num_cores
        else df
    )


def with_expensive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, evaluating `expr` only once per row.

    Predicate pushdown inlines a column's expression into every filter on that column. Wrapping the expression
    in a generator prevents this.
    """
    return df.withColumn(name, explode(array(expr)))


def skew_join(
    left: DataFrame, right: DataFrame, join_key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split skewed keys in `left`.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing downstream relies on
    its partitioning. An aggregation on the same key, before or after, would therefore keep a hot key in one task.
    Wrapping the join key in an identity expression hides the partitioning from Spark, and costs nothing if it
    chooses a broadcast join.
    """
    key_col = join_key if isinstance(join_key, str) else join_key[0]
    identity_expr = F.expr(f"least({key_col}, {key_col})")
    return left.join(
        right.withColumn(key_col, identity_expr), join_key, how
    ).withColumn(key_col, identity_expr)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Checkpoint and count `df`, and add a broadcast hint if it has at most `max_rows` rows.

    Use this for tables that are usually far smaller than Spark estimates. Above the threshold, joins shuffle.
    """
    df = checkpoint(df)
    return broadcast(df) if df.count() <= max_rows else df
