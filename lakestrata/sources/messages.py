"""Reading broker messages, in batch or as a stream.

The broker source is Kafka in production (``kafka`` format with options passed
through). Offline, a folder of Parquet files holding message envelopes stands in
for the topic; a file pattern selects the files that belong to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakestrata.schemas import MESSAGE_ENVELOPE

MAX_MESSAGES_PER_BATCH = 100_000


def read_messages(spark: SparkSession, path: str, file_pattern: str | None = None) -> DataFrame:
    reader = spark.read.schema(MESSAGE_ENVELOPE)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(path)


def stream_messages(spark: SparkSession, source: str, *, fmt: str = "parquet", file_pattern: str | None = None,
                    topic: str | None = None, bootstrap_servers: str | None = None,
                    max_messages_per_batch: int = MAX_MESSAGES_PER_BATCH, max_files_per_batch: int | None = None,
                    options: dict | None = None) -> DataFrame:
    """A streaming DataFrame of message envelopes from the earliest retained offset.

    With ``fmt="kafka"`` ``source`` is ignored and ``topic`` and ``bootstrap_servers``
    are required; each micro-batch takes at most ``max_messages_per_batch`` offsets and
    lost offsets do not fail the query. With a file format, ``source`` is the folder of
    envelope files and each micro-batch takes at most ``max_files_per_batch`` files.
    """
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", "earliest")
                  .option("failOnDataLoss", "false")
                  .option("maxOffsetsPerTrigger", max_messages_per_batch))
        if options:
            reader = reader.options(**options)
        return reader.load()
    reader = spark.readStream.schema(MESSAGE_ENVELOPE).format(fmt)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    if options:
        reader = reader.options(**options)
    return reader.load(source)
