"""The four analytics stages and the resumable full run.

1. **prepare** - raw purchases -> pseudonymized legs, dictionaries, customer
   features and k-means segments (with the fitted model and scaling).
2. **repurchase** - legs -> rule-based 7 / 30-day flags and shortest gap.
3. **next purchase** - legs -> history features, fitted route and days models,
   hold-out predictions, report, RMSE and scores of every customer.
4. **profile** - segmented customers -> medians and names per segment, each
   customer's segment names, and the size, box, pair-count and density tables.

Stages two to four read only stage one's written outputs.  With ``csv=True`` the
tables that other programs read (legs, customers, repurchase and route
predictions) are comma-separated text under the exporter's column names, and
later stages read those files.  Each stage writes
its tables (replacing earlier ones) and then a completion marker; ``run_all``
skips stages whose marker exists, so a rerun after a stop resumes at the first
unfinished stage and leaves finished outputs untouched.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.columns import (
    CUSTOMERS_TO_EXPORT,
    EXPORT_CUSTOMERS_SCHEMA,
    EXPORT_LEGS_SCHEMA,
    LEGS_TO_EXPORT,
    PREDICTIONS_TO_EXPORT,
    REPURCHASE_TO_EXPORT,
)
from farelane.operators import customers as cust
from farelane.operators import history as hist
from farelane.operators import metrics as met
from farelane.operators import models as mdl
from farelane.operators import prepare as prep
from farelane.operators import profiles as prof
from farelane.operators import pseudonyms as pseudo
from farelane.operators import segments as seg
from farelane.operators import training as trn
from farelane.session import scratch_path
from farelane.sources import customers_from_export, legs_from_export, read_purchases, read_stage_output, table_path, write_table
from farelane.sources.tables import output_complete

STAGES = ("prepare", "repurchase", "next_purchase", "profile")


#: Tables that other programs read, with their exporter's column names.
EXPORTED = {
    "legs": LEGS_TO_EXPORT,
    "customers": CUSTOMERS_TO_EXPORT,
    "repurchase": REPURCHASE_TO_EXPORT,
    "route_predictions": PREDICTIONS_TO_EXPORT,
}


@dataclass(frozen=True)
class RunLayout:
    """Where a run's outputs live under one output folder, and whether exported tables are CSV text there."""

    root: str
    csv: bool = False

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def marker(self, stage: str) -> str:
        return self.path(f"_stages/{stage}")

    def export(self, df: DataFrame, name: str) -> None:
        """Write an exported table."""
        if self.csv:
            write_table(df.select(*[F.col(c).alias(x) for c, x in EXPORTED[name].items()]), self.path(name), "csv")
        else:
            write_table(df, self.path(name))

    def legs(self, spark: SparkSession) -> DataFrame:
        """Stage one's legs, as they were before writing."""
        if self.csv:
            return legs_from_export(read_stage_output(spark, self.path("legs"), "legs", EXPORT_LEGS_SCHEMA))
        return read_stage_output(spark, self.path("legs"), "legs")

    def customers(self, spark: SparkSession) -> DataFrame:
        """Stage one's segmented customers."""
        if self.csv:
            return customers_from_export(read_stage_output(spark, self.path("customers"), "segmented customers", EXPORT_CUSTOMERS_SCHEMA))
        return read_stage_output(spark, self.path("customers"), "segmented customers")


#: Tables that each stage writes.
OUTPUTS = {
    "prepare": ("dictionaries/places", "dictionaries/carriers", "dictionaries/customers", "legs", "customer_features", "customers"),
    "repurchase": ("repurchase",),
    "next_purchase": (
        "history", "training_rows", "scaling", "predictions", "route_predictions", "metrics/route_report",
        "metrics/route_report_by_segment", "metrics/route_accuracy", "metrics/days_rmse", "metrics/majority_baseline", "scores",
    ),
    "profile": ("profile", "segment_labels", "charts/sizes", "charts/box_stats", "charts/pair_bins", "charts/density"),
}


def _write_marker(spark: SparkSession, layout: RunLayout, stage: str, state: str) -> None:
    row = spark.createDataFrame([(stage, state)], "stage string, state string")
    row.coalesce(1).write.mode("overwrite").json(layout.marker(stage))


def mark_started(spark: SparkSession, layout: RunLayout, stage: str) -> None:
    """Take back what earlier runs finished of this stage and, for the first one, of those that read it."""
    for name in STAGES if stage == STAGES[0] else (stage,):
        _write_marker(spark, layout, name, "started")


def mark_done(spark: SparkSession, layout: RunLayout, stage: str, source: str = "") -> None:
    """Record that the stage's outputs are whole, and the input they come from."""
    _write_marker(spark, layout, stage, f"done {source}")


def stage_done(spark: SparkSession, layout: RunLayout, stage: str, source: str | None = None) -> bool:
    """Whether the stage finished on this input (by default, any) and all its outputs are still there."""
    if not output_complete(spark, layout.marker(stage)):
        return False
    row = spark.read.schema("stage string, state string").json(layout.marker(stage)).first()
    state = row["state"] if row else ""
    finished = state.startswith("done ") if source is None else state == f"done {source}"
    return finished and all(output_complete(spark, layout.path(x)) for x in OUTPUTS[stage])


def input_version(spark: SparkSession, path: str) -> str:
    """The input's files with their sizes and times, as a digest that changes with a new export."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path", "length", "modificationTime")
    seen = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return f"{seen[0]}-{seen[1]}"


def source_version(spark: SparkSession, path: str, layout: RunLayout) -> str:
    """The input's version and the output's format: tables in the other format are of no use to a run."""
    return f"{input_version(spark, path)}{'-csv' if layout.csv else ''}"


def write_legs(spark: SparkSession, purchases_path: str, layout: RunLayout) -> pseudo.Dictionaries:
    """The first half of stage one.  Writes the legs and returns the three dictionaries, which it writes too."""
    purchases = read_purchases(spark, purchases_path)  # checks the 12 required columns first
    legs, dicts = pseudo.pseudonymize(prep.clean_legs(purchases))
    for name, dictionary in dicts._asdict().items():
        write_table(dictionary, layout.path(f"dictionaries/{name}"))
    layout.export(legs, "legs")
    return pseudo.Dictionaries(*[spark.read.parquet(layout.path(f"dictionaries/{name}")) for name in dicts._fields])


def prepare_stage(spark: SparkSession, purchases_path: str, layout: RunLayout) -> pseudo.Dictionaries:
    """Stage one.  Writes legs, dictionaries, segmented customers and the k-means fit."""
    dicts = write_legs(spark, purchases_path, layout)
    write_table(cust.customer_features(layout.legs(spark)), layout.path("customer_features"))
    features = spark.read.parquet(layout.path("customer_features"))
    segmentation = seg.kmeans_segments(features, checkpoint_input=False)
    segmentation.save(layout.path("segmentation"))
    layout.export(features.join(segmentation.segments, "customer", "inner"), "customers")
    return dicts


def repurchase_stage(spark: SparkSession, layout: RunLayout, legs: DataFrame | None = None) -> None:
    """Stage two.  Writes the repurchase table from the written legs, or from given ones."""
    layout.export(cust.repurchase_table(layout.legs(spark) if legs is None else legs), "repurchase")


def next_purchase_stage(
    spark: SparkSession,
    layout: RunLayout,
    legs: DataFrame | None = None,
    segments: DataFrame | None = None,
    segment_feature: bool = False,
    within_window: bool = True,
) -> None:
    """Stage three.  Fits both models and writes predictions, metrics and scores.

    By default the legs and the customers' segments are stage one's; ``legs`` and ``segments``
    (``customer, segment``) replace them.  With ``segment_feature`` the models know each leg's
    customer segment.  ``within_window`` keeps the legs of the last 365 days.
    """
    if legs is None:
        legs, segments = layout.legs(spark), layout.customers(spark).select("customer", "segment")
    write_table(hist.history_features(prep.trailing_window(legs) if within_window else legs), layout.path("history"))
    history = spark.read.parquet(layout.path("history"))
    rows = trn.stratified_split(seg.attach_segment(hist.keep_top_routes(history), segments))
    write_table(rows, layout.path("training_rows"))
    rows = spark.read.parquet(layout.path("training_rows"))
    extra = ["segment"] if segment_feature else []
    models, stats = mdl.fit_next_purchase_models(rows, extra_categorical=extra)
    models.save(layout.path("models"))
    write_table(stats, layout.path("scaling"))
    write_table(mdl.predict_holdout(models, rows, keep=["segment"]), layout.path("predictions"))
    predictions = spark.read.parquet(layout.path("predictions"))
    layout.export(predictions.select(*PREDICTIONS_TO_EXPORT), "route_predictions")
    routes = predictions.select("segment", F.col("actual_route").alias("actual"), F.col("predicted_route").alias("predicted"))
    write_table(met.classification_report(routes), layout.path("metrics/route_report"))
    write_table(met.classification_report(routes, group=["segment"]), layout.path("metrics/route_report_by_segment"))
    write_table(met.prediction_accuracy(routes), layout.path("metrics/route_accuracy"))
    days = predictions.select(F.col("actual_days").alias("actual"), F.col("predicted_days").alias("predicted"))
    write_table(met.rmse(days), layout.path("metrics/days_rmse"))
    write_table(met.majority_baseline(rows), layout.path("metrics/majority_baseline"))
    reloaded = mdl.NextPurchaseModels.load(layout.path("models"))
    snapshot = seg.attach_segment(hist.customer_snapshot(history), segments)
    write_table(mdl.score_customers(reloaded, snapshot), layout.path("scores"))


def profile_stage(spark: SparkSession, layout: RunLayout, customers: DataFrame | None = None) -> None:
    """Stage four.  Writes the segment profile, customer labels and the chart tables."""
    customers = layout.customers(spark) if customers is None else customers
    write_table(prof.segment_profile(customers), layout.path("profile"))
    profile = spark.read.parquet(layout.path("profile"))
    write_table(prof.label_segments(customers, profile), layout.path("segment_labels"))
    write_table(prof.segment_sizes(customers), layout.path("charts/sizes"))
    write_table(prof.segment_box_stats(customers), layout.path("charts/box_stats"))
    write_table(prof.segment_pair_bins(customers), layout.path("charts/pair_bins"))
    write_table(prof.segment_density(customers), layout.path("charts/density"))


def run_stage(spark: SparkSession, layout: RunLayout, stage: str, step: Callable[[], object], source: str = "") -> None:
    """Run one stage.  Its marker says "started" meanwhile, so that a stop leaves no stage that looks done."""
    mark_started(spark, layout, stage)
    step()
    mark_done(spark, layout, stage, source)


def run_all(spark: SparkSession, purchases_path: str, output_dir: str, parallel: bool = True, csv: bool = False) -> RunLayout:
    """Run the four stages, skipping those already completed in ``output_dir`` from the same export.

    Stages two to four read only stage one's outputs, so once it is done they
    run side by side (their Spark jobs share the cluster); each marks itself
    done when its outputs are written.
    """
    layout = RunLayout(output_dir, csv)
    source = source_version(spark, purchases_path, layout)
    if not stage_done(spark, layout, "prepare", source):
        # Fail on a bad export before touching any output.
        read_purchases(spark, purchases_path)
        run_stage(spark, layout, "prepare", lambda: prepare_stage(spark, purchases_path, layout), source)
    steps = {
        "repurchase": repurchase_stage,
        "next_purchase": next_purchase_stage,
        "profile": profile_stage,
    }
    pending = [name for name in steps if not stage_done(spark, layout, name, source)]

    def run(name: str) -> None:
        run_stage(spark, layout, name, lambda: steps[name](spark, layout), source)

    with ThreadPoolExecutor(max_workers=len(steps) if parallel else 1) as pool:
        list(pool.map(run, pending))
    return layout


def full_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run over ``ticket_purchases``; returns the written repurchase table."""
    layout = run_all(spark, table_path(data_dir, "ticket_purchases"), scratch_path(spark, "full-run"))
    return read_stage_output(spark, layout.path("repurchase"), "repurchase").select(*REPURCHASE_TO_EXPORT)


def csv_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run over ``ticket_purchases`` with CSV hand-offs; returns the legs file's rows under its own column names."""
    layout = run_all(spark, table_path(data_dir, "ticket_purchases"), scratch_path(spark, "csv-run"), csv=True)
    return read_stage_output(spark, layout.path("legs"), "legs", EXPORT_LEGS_SCHEMA)


def segmented_next_purchase_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of models that know each customer's segment, all from one run over ``ticket_purchases``."""
    layout = RunLayout(scratch_path(spark, "segmented-run"))
    prepare_stage(spark, table_path(data_dir, "ticket_purchases"), layout)
    next_purchase_stage(spark, layout, segment_feature=True)
    return spark.read.parquet(layout.path("predictions")).select(
        "purchase_id", "leg", "customer", "segment", "actual_route", "predicted_route", "actual_days", "predicted_days"
    )
