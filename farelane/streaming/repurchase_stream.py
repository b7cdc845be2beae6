"""Keep per-customer RFM and the repurchase table current while legs arrive as a stream.

Both tables are kept as an append-only log of per-customer versions, one
folder per micro-batch (``batch_id=N``), and read back as the latest version
of each customer.  A replayed micro-batch overwrites its own folder with the
same rows, so restarts neither lose nor double-count input.

* **RFM** is a stateful streaming aggregation (last time, legs, value sum) in
  ``update`` mode: each batch writes only the customers it changed.
* **Repurchase** also needs the shortest gap between time-consecutive legs,
  which a late leg can change anywhere in a history.  Each batch merges its
  legs into a per-customer daily summary and updates the shortest gap from
  the pairs the new legs create (see ``start_repurchase_stream``).

Recency depends on the latest leg of all customers, so it is derived when the
table is read, not stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farelane.columns import EXPORT_LEGS_SCHEMA
from farelane.functions import whole_days
from farelane.operators.customers import repurchase_flags
from farelane.session import checkpointed, scratch_path
from farelane.sources.tables import legs_from_export, path_exists, stream_source


def legs_stream(
    spark: SparkSession,
    source_dir: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    schema: StructType = EXPORT_LEGS_SCHEMA,
) -> DataFrame:
    """Streaming legs (library column names) from Parquet files of an exported legs table."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return legs_from_export(reader.parquet(source_dir))


def _clean_value() -> F.Column:
    v = F.col("leg_value")
    return F.when(~F.isnan(v), v)


def _write_version(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def start_customer_rfm_stream(
    spark: SparkSession, legs: DataFrame, table_path: str, checkpoint_location: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain ``customer, last_ts, frequency, monetary`` versions under ``table_path``."""
    state = legs.groupBy("customer").agg(
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(_clean_value()).alias("value_sum"),
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _write_version(batch, table_path, batch_id)

    writer = (
        state.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _latest(spark: SparkSession, table_path: str, columns: list[str]) -> DataFrame:
    versions = spark.read.parquet(table_path)
    latest = versions.groupBy("customer").agg(
        F.max_by(F.struct(*columns), F.col("batch_id")).alias("_v")
    )
    return latest.select("customer", "_v.*")


def read_customer_rfm(spark: SparkSession, table_path: str) -> DataFrame:
    """``customer, recency, frequency, monetary`` from the latest version of each customer."""
    current = _latest(spark, table_path, ["last_ts", "frequency", "value_sum"])
    anchor = current.select(F.max("last_ts")).scalar()
    return current.select(
        "customer",
        whole_days(F.col("last_ts"), anchor).alias("recency"),
        F.col("frequency").cast("long"),
        F.coalesce(F.col("value_sum"), F.lit(0.0)).alias("monetary"),
    )


def _versions_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """Every stored version written by micro-batches before ``batch_id`` (None when there is none)."""
    if not path_exists(spark, root):
        return None
    return spark.read.parquet(root).where(F.col("batch_id") < batch_id)


def start_repurchase_stream(
    spark: SparkSession, legs: DataFrame, root: str, checkpoint_location: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain per-customer repurchase statistics under ``root/customers``.

    Besides the customer versions, a per-customer daily summary (first and
    last leg time of each calendar day, leg count) is kept under ``root/days``.
    Two legs on one calendar day are less than a day apart, so their gap is 0;
    otherwise the only new consecutive pairs a batch creates are between
    neighbouring days with legs.  Since inserting a leg can only shorten the
    shortest gap, the new minimum is the old one or the smallest gap of those
    new pairs.  A batch therefore reads the summaries of the customers it
    touches (bounded by their days, not their legs) instead of their histories.
    """
    customers_log = f"{root}/customers"
    days_log = f"{root}/days"

    def process(batch: DataFrame, batch_id: int) -> None:
        new_days = batch.groupBy("customer", F.to_date("ts").alias("day")).agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count(F.lit(1)).alias("n"),
            F.sum(_clean_value()).alias("value_sum"),
        ).transform(checkpointed)
        touched = new_days.select("customer").distinct()

        previous_days = _versions_before(spark, days_log, batch_id)
        if previous_days is not None:
            previous_days = previous_days.join(touched, "customer", "left_semi")
            previous_days = previous_days.groupBy("customer", "day").agg(
                F.max_by(F.struct("first_ts", "last_ts", "n"), F.col("batch_id")).alias("_v")
            ).select("customer", "day", "_v.*").withColumn("n_new", F.lit(0).cast("long"))
        current = new_days.select("customer", "day", "first_ts", "last_ts", "n", F.col("n").alias("n_new"))
        merged = current if previous_days is None else current.unionByName(previous_days)
        merged = merged.groupBy("customer", "day").agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n").alias("n"),
            F.sum("n_new").alias("n_new"),
        )
        # Bounded per customer by its number of days with legs.
        w = Window.partitionBy("customer").orderBy("day")
        candidates = merged.select(
            "customer",
            "day",
            "first_ts",
            "last_ts",
            "n",
            "n_new",
            whole_days(F.lag("last_ts").over(w), F.col("first_ts")).alias("_gap_before"),
            whole_days(F.col("last_ts"), F.lead("first_ts").over(w)).alias("_gap_after"),
        )
        touched_days = candidates.where(F.col("n_new") > 0)
        gap_candidates = touched_days.groupBy("customer").agg(
            F.min(
                F.least(
                    F.when(F.col("n") >= 2, F.lit(0).cast("long")),
                    F.col("_gap_before"),
                    F.col("_gap_after"),
                )
            ).alias("_new_gap")
        )
        batch_totals = new_days.groupBy("customer").agg(
            F.max("last_ts").alias("_b_last"), F.sum("n").alias("_b_n"), F.sum("value_sum").alias("_b_value")
        )
        updated = batch_totals.join(gap_candidates, "customer", "left")
        previous = _versions_before(spark, customers_log, batch_id)
        if previous is not None:
            previous = previous.join(touched, "customer", "left_semi").groupBy("customer").agg(
                F.max_by(F.struct("last_ts", "frequency", "value_sum", "min_gap"), F.col("batch_id")).alias("_v")
            ).select("customer", "_v.*")
            updated = updated.join(previous, "customer", "left")
        else:
            updated = updated.select(
                "*",
                F.lit(None).cast("timestamp_ntz").alias("last_ts"),
                F.lit(None).cast("long").alias("frequency"),
                F.lit(None).cast("double").alias("value_sum"),
                F.lit(None).cast("long").alias("min_gap"),
            )
        value = F.when(
            F.col("value_sum").isNull() & F.col("_b_value").isNull(), F.lit(None).cast("double")
        ).otherwise(F.coalesce(F.col("value_sum"), F.lit(0.0)) + F.coalesce(F.col("_b_value"), F.lit(0.0)))
        version = updated.select(
            "customer",
            F.greatest(F.col("last_ts"), F.col("_b_last")).alias("last_ts"),
            (F.coalesce(F.col("frequency"), F.lit(0)) + F.col("_b_n")).cast("long").alias("frequency"),
            value.alias("value_sum"),
            F.least(F.col("min_gap"), F.col("_new_gap")).cast("long").alias("min_gap"),
        )
        _write_version(merged.where(F.col("n_new") > 0).drop("n_new"), days_log, batch_id)
        _write_version(version, customers_log, batch_id)

    writer = legs.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

def read_repurchase(spark: SparkSession, root: str) -> DataFrame:
    """``customer, recency, frequency, monetary, buy_7d, buy_30d, min_gap`` from the latest versions."""
    current = _latest(spark, f"{root}/customers", ["last_ts", "frequency", "value_sum", "min_gap"])
    anchor = current.select(F.max("last_ts")).scalar()
    rfm = current.select(
        "customer",
        whole_days(F.col("last_ts"), anchor).alias("recency"),
        F.col("frequency").cast("long"),
        F.coalesce(F.col("value_sum"), F.lit(0.0)).alias("monetary"),
        F.col("min_gap").cast("long"),
    )
    return repurchase_flags(rfm).select("customer", "recency", "frequency", "monetary", "buy_7d", "buy_30d", "min_gap")


def streaming_customer_rfm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the RFM stream over ``trip_legs`` to completion and return the current table."""
    root = scratch_path(spark, "rfm-stream")
    legs = legs_stream(spark, *stream_source(spark, data_dir, "trip_legs"))
    start_customer_rfm_stream(spark, legs, f"{root}/customers", f"{root}/checkpoint").awaitTermination()
    return read_customer_rfm(spark, f"{root}/customers")


def streaming_repurchase_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the repurchase stream over ``trip_legs`` to completion and return the current table."""
    root = scratch_path(spark, "repurchase-stream")
    legs = legs_stream(spark, *stream_source(spark, data_dir, "trip_legs"))
    start_repurchase_stream(spark, legs, root, f"{root}/checkpoint").awaitTermination()
    if not path_exists(spark, f"{root}/customers"):
        raise RuntimeError("The repurchase stream committed no batch")
    return read_repurchase(spark, root)
