"""Tables that a stream carries from one micro-batch to the next.

Every micro-batch writes a folder of its own, from what the batches before it left. A batch that is
repeated after a restart reads the same folders and overwrites its own, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def written_batches(spark: SparkSession, path: str, before: int | None = None) -> list[int]:
    """Micro-batches with a complete folder in the table, in ascending order."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    complete = [int(entry.getPath().getName().removeprefix("batch=")) for entry in files.listStatus(folder)
                if files.exists(folder.suffix(f"/{entry.getPath().getName()}/_SUCCESS"))]
    return sorted(n for n in complete if before is None or n < before)


def write_batch(rows: DataFrame, path: str, batch_id: int, partition_by: str | None = None) -> None:
    writer = rows.write.mode("overwrite")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(f"{path}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """All rows that micro-batches wrote, with the number of their ``batch``."""
    folders = [f"{path}/batch={n}" for n in written_batches(spark, path, before)]
    if not folders:
        return spark.createDataFrame([], f"{schema}, batch long")
    return spark.read.schema(f"{schema}, batch long").option("basePath", path).parquet(*folders)


def read_last(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """What the last micro-batch wrote: the state that it handed on."""
    last = written_batches(spark, path, before)[-1:]
    return spark.read.schema(schema).parquet(f"{path}/batch={last[0]}") if last else spark.createDataFrame([], schema)


def start(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint_path: str, available_now: bool = False) -> StreamingQuery:
    """Run ``process`` on every micro-batch."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(process)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()
