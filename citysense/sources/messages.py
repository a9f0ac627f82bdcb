"""Feed messages: encoding feed rows as keyed JSON and moving them to and from a topic.

A topic is a Kafka topic in production.  Where no broker is available the
same `key, value` columns (plus partition and offset) live in a Parquet
folder, which Spark can read both as a table and as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from citysense.sources.tables import FEED_COLUMNS

# Columns of a topic as the Kafka source delivers them.
MESSAGE_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])


def encode_feed(feed_text: DataFrame) -> DataFrame:
    """One message per feed row: key the time text, value a JSON array of eleven strings.

    `feed_text` holds the eleven feed columns as text (a saved feed read
    back).  A NULL field becomes an empty string.  Both columns are text;
    cast them to binary to publish.
    """
    elements = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in FEED_COLUMNS]
    return feed_text.select(
        F.col("timestamp").cast("string").alias("key"),
        F.to_json(F.array(*elements)).alias("value"),
    )


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write `key, value` text messages to a Kafka topic (needs the Kafka connector)."""
    (messages.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .save())


def publish_to_folder(messages: DataFrame, path: str, topic: str) -> str:
    """Append `key, value` messages to a topic folder in the Kafka column layout.

    Partition numbers follow Spark's partitions.  Offsets count up within
    each, from beyond the largest one that the folder already holds, so that
    no two messages share a position.  One publisher at a time may append.
    """
    spark = messages.sparkSession
    last = read_topic(spark, path).agg(F.max("offset")).first()[0] if folder_exists(spark, path) else None
    # Spark's increasing ids hold the partition number above 33 bits of row number.
    row_number = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    numbered = messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (row_number + F.lit(-1 if last is None else last) + 1).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    numbered.write.mode("append").parquet(path)
    return path


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A topic folder as a table."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def in_deliveries(messages: DataFrame, count: int) -> list[DataFrame]:
    """The messages in `count` deliveries one after another, each holding an equal span of broker time."""
    first, last = messages.agg(F.min("timestamp"), F.max("timestamp")).first()
    if first is None:
        return [messages]
    kind = messages.schema["timestamp"].dataType
    cuts = [F.lit(first + (last - first) * i / count).cast(kind) for i in range(1, count)]
    number = sum((F.when(F.col("timestamp") >= cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    return [messages.where(number == i) for i in range(count)]


def read_topic_stream(spark: SparkSession, *, path: str | None = None, kafka: dict[str, str] | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic as a streaming DataFrame with the Kafka columns.

    Give `kafka` options (`kafka.bootstrap.servers`, `subscribe`, ...) to
    read a broker, or `path` to read a topic folder (or one Parquet file of
    messages).
    """
    if kafka:
        reader = spark.readStream.format("kafka")
        for k, v in kafka.items():
            reader = reader.option(k, v)
        return reader.load()
    if path is None:
        raise ValueError("give a topic folder path or Kafka options")
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        # A file stream watches a folder: watch the file's folder for that name.
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def locate(spark: SparkSession, path: str):
    """The file system that holds `path`, and the path as it names it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def folder_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether `path` names a single file (rather than a folder) on its file system."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()
