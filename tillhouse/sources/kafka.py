"""Read and write the shop's Kafka topics. Requires Spark's Kafka connector on the classpath."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import times

# The topics that the shop publishes to.
ORDER_TOPIC = "ecommerce.orders"
EVENT_TOPIC = "ecommerce.events"

MESSAGES_PER_BATCH = 10_000_000

_MAX_PARTITIONS = 1 << 16


def stream_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = ORDER_TOPIC,
    messages_per_batch: int = MESSAGES_PER_BATCH,
) -> DataFrame:
    """Stream a topic's messages from the earliest offsets, or resume from a checkpoint."""
    records = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .options(subscribe=topic, startingOffsets="earliest")
        .option("maxOffsetsPerTrigger", messages_per_batch)
        .load()
    )
    return from_kafka_records(records)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to `seq`, `arrived_at` and `message` columns.

    `seq` is unique within the topic and increases with the offset, so it orders the versions of a
    record as long as the producer sends them to the same partition.
    """
    return records.select(
        (F.col("offset") * _MAX_PARTITIONS + F.col("partition")).alias("seq"),
        times.from_instant("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("message"),
    )


def publish(records: DataFrame, bootstrap_servers: str) -> None:
    """Write records with `topic`, `key` and `value` columns to Kafka."""
    records.write.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers
    ).save()
