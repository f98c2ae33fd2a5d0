"""Streaming source for the POS terminal message topic, with columns `seq`, `received_at` and `payload`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft

from tillwatch import schemas
from tillwatch.sources.tables import read_parquet_stream

# `seq` packs a Kafka offset and partition into one number; this leaves room for 65,536 partitions.
_PARTITION_BITS = 16


def read_transaction_stream(
    spark: SparkSession,
    broker: str,
    topic: str,
    group: str,
    batch_limit: int | None = None,
) -> DataFrame:
    """Subscribe to `topic` from the earliest offset, or resume from the query's checkpoint after a restart.

    Args:
        broker: Kafka bootstrap servers (`host:port,...`), or the path of a directory in which `<topic>/`
            receives the messages as Parquet files, in arrival order.
        group: consumer group ID prefix. Offsets are tracked in the checkpoint, not committed to Kafka.
        batch_limit: maximum number of messages (Kafka) or files (directory) per micro-batch.
    """
    if "/" in broker:
        return read_parquet_stream(
            spark, f"{broker.rstrip('/')}/{topic}", schemas.MESSAGE, batch_limit
        )
    return kafka_records_to_messages(
        spark.readStream.load(
            format="kafka", **kafka_options(broker, topic, group, batch_limit)
        )
    )


def kafka_options(
    broker: str, topic: str, group: str, batch_limit: int | None = None
) -> dict[str, str]:
    """Build the Spark Kafka source options for a subscription."""
    options = {
        "kafka.bootstrap.servers": broker,
        "subscribe": topic,
        "groupIdPrefix": group,
        "startingOffsets": "earliest",
    }
    return (
        options
        if batch_limit is None
        else options | {"maxOffsetsPerTrigger": str(batch_limit)}
    )


def kafka_records_to_messages(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. `seq` is unique and increases within a partition, so key the topic by card."""
    return records_df.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("seq"),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("payload"),
    )
