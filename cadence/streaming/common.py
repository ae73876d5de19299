"""Shared helpers for the Structured Streaming jobs.

Sources are the input tables read as file streams.  Every job takes its
checkpoint and output folders as arguments, so stopping a job and starting it
again with the same folders resumes from the last committed micro-batch.
Sinks written from ``foreachBatch`` are keyed by batch id, so a micro-batch
that is replayed after a failure rewrites the same output instead of adding
to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cadence.session import use_utc
from cadence.sources.tables import table_path


def stream_path(data_dir: str, name: str) -> str:
    """A file-stream path for a table: a one-character glob on the last letter, which
    matches the table whether it is stored as a folder or as a single file."""
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """A table read as a stream of files (schema taken from the table)."""
    use_utc(spark)
    schema = spark.read.parquet(table_path(data_dir, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(data_dir, name))


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Run a stream over everything available now, then stop (resumable from ``checkpoint``)."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    w.start().awaitTermination()
