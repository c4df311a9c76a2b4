"""Streaming ingestion of files from a landing directory."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from citeloom.functions.json_text import parse_json_struct
from citeloom.operators.scaling import with_computed
from citeloom.sources import paths
from citeloom.sources.feed import has_text

# By default, Spark skips late-arriving files whose modification time is over a week old.
_MAX_FILE_AGE = "36500d"

# Spark's default format truncates to milliseconds, which would create ties between closely spaced changes.
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Landing:
    """A landing directory with the batch size and trigger interval used to ingest it.

    Without ``poll_every`` (such as ``"1 minute"``), the stream processes all available files and then stops.
    """

    folder: str
    files_per_batch: int | None = None
    poll_every: str | None = None

    def paced(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Apply the configured trigger to ``writer``."""
        return (
            writer.trigger(processingTime=self.poll_every)
            if self.poll_every
            else writer.trigger(availableNow=True)
        )


def stream_json(spark: SparkSession, landing: Landing, schema: StructType) -> DataFrame:
    """Stream the non-blank lines of all files in the landing directory and its subdirectories.

    Each row has the raw ``text``, its ``source`` (Spark's file metadata) and the parsed ``record``, which is null
    unless the line is a single JSON object matching the schema. Malformed lines never fail the stream.
    """
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    if landing.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", landing.files_per_batch)
    lines = reader.text(landing.folder).selectExpr(
        "value AS text", "_metadata AS source"
    )
    return with_computed(
        lines.filter(has_text(col("text"))),
        "record",
        parse_json_struct(col("text"), schema),
    )


def redeliver(
    archive: DataFrame, folder: str, delivery: Column, batches: int
) -> Landing:
    """Write ``archive`` as JSON partitioned by ``delivery``; return a landing zone that replays it in ``batches``."""
    writer = archive.withColumn("delivery", delivery).write.options(
        **_MICROSECOND_TIMESTAMP_OPTIONS, ignoreNullFields=False
    )
    writer.partitionBy("delivery").json(folder)
    data_file_count = paths.count_files(archive.sparkSession, folder) - 1
    return Landing(folder, files_per_batch=math.ceil(data_file_count / batches))


def start_foreach_batch(
    stream: DataFrame,
    landing: Landing,
    checkpoint_dir: str,
    handler: Callable[[DataFrame, str], None],
) -> StreamingQuery:
    """Start a query that calls ``handler(batch, label)``. Labels are unique per batch and stable across replays."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "The stream's id is not visible; PYSPARK_PIN_THREAD must not be turned off"
            )
        handler(batch, f"{query_id}-{batch_id}")

    return landing.paced(stream.writeStream.foreachBatch(process_batch)).start(
        checkpointLocation=checkpoint_dir
    )
