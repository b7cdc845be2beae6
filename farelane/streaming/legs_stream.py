"""Keep a legs table current while raw purchases arrive as appended files.

The stream reads the export folder, checks the twelve required columns on
its schema, and turns every purchase with a valid timestamp and a paid
amount into legs (no 365-day window: its anchor is only known once all rows
have arrived; apply ``trailing_window`` when reading the table).  The file
sink's commit log makes the output exactly-once across restarts: rerunning
with the same checkpoint resumes after the last committed input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farelane.operators.prepare import purchase_legs_unwindowed
from farelane.session import scratch_path
from farelane.sources.purchases import check_required_columns, select_purchases
from farelane.sources.tables import stream_source


def purchase_stream(
    spark: SparkSession, source_dir: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame of raw purchases from Parquet files appended to ``source_dir``."""
    batch_reader = spark.read
    reader = spark.readStream
    if file_glob:
        batch_reader = batch_reader.option("pathGlobFilter", file_glob)
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    schema = batch_reader.parquet(source_dir).schema
    check_required_columns(schema)
    return reader.schema(schema).parquet(source_dir)


def legs_from_stream(purchases: DataFrame) -> DataFrame:
    """Streaming legs from streaming raw purchases (row-wise, so every trigger is independent)."""
    return purchase_legs_unwindowed(select_purchases(purchases))


def start_legs_stream(
    spark: SparkSession,
    source_dir: str,
    output_path: str,
    checkpoint_location: str,
    file_glob: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append legs to the Parquet folder ``output_path``; restartable from ``checkpoint_location``."""
    legs = legs_from_stream(purchase_stream(spark, source_dir, file_glob, max_files_per_trigger))
    writer = (
        legs.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def streaming_legs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the legs stream over ``ticket_purchases`` to completion and return the legs table."""
    root = scratch_path(spark, "legs-stream")
    source_dir, file_glob = stream_source(spark, data_dir, "ticket_purchases")
    query = start_legs_stream(spark, source_dir, f"{root}/legs", f"{root}/checkpoint", file_glob=file_glob)
    query.awaitTermination()
    return spark.read.parquet(f"{root}/legs")
