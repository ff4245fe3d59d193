"""Order message streams backed by a Parquet message log or Kafka."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.datasets import ORDER_DATASETS
from salesmart.sources import files
from salesmart.tables import column_names

MESSAGE_DDL = """message_id bigint, topic string, partition_no int, offset_no bigint,
    logged_at timestamp_ntz, payload string"""
MESSAGE_COLUMNS = column_names(MESSAGE_DDL)

ORDER_TOPICS = [dataset.topic for dataset in ORDER_DATASETS]

MAX_KAFKA_PARTITIONS = 1 << 16


def read_parquet_stream(
    spark: SparkSession, path: str, ddl: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file or directory, starting from the oldest file."""
    if not files.is_directory(spark, files.require_path(spark, path, "stream input")):
        # The file stream source requires a directory or glob, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(ddl).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_message_log(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a broker's message log archived as Parquet files."""
    return read_parquet_stream(spark, path, MESSAGE_DDL, files_per_batch)


def read_stored_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived message log as a batch DataFrame."""
    return spark.read.schema(MESSAGE_DDL).parquet(path)


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka records to the message schema, with a unique ID that increases with the offset."""
    topic_index = F.array_position(F.lit(ORDER_TOPICS), F.col("topic")) - 1
    position = F.col("offset") * MAX_KAFKA_PARTITIONS + F.col("partition")
    since_epoch = "INTERVAL '0.000001' SECOND * unix_micros(timestamp)"
    return kafka_df.select(
        (position * len(ORDER_TOPICS) + topic_index).alias("message_id"),
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.expr(f"TIMESTAMP_NTZ'1970-01-01' + {since_epoch}").alias("logged_at"),
        F.col("value").cast("string").alias("payload"),
    )


def read_kafka_topics(
    spark: SparkSession, bootstrap_servers: str, messages_per_batch: int | None = None
) -> DataFrame:
    """Stream the order topics from their earliest offsets. Requires Spark's Kafka connector."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(ORDER_TOPICS),
        "startingOffsets": "earliest",
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
    if messages_per_batch:
        options["maxOffsetsPerTrigger"] = messages_per_batch
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def write_kafka_topics(messages_df: DataFrame, bootstrap_servers: str) -> None:
    """Publish each payload to its topic at least once. Requires Spark's Kafka connector."""
    options = {"kafka.bootstrap.servers": bootstrap_servers, "kafka.acks": "all"}
    messages_df.selectExpr("topic", "payload AS value").write.format("kafka").options(
        **options
    ).save()
