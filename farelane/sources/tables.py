"""Given tables and stage outputs: paths, typed readers and overwriting writers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelane.columns import EXPORT_TO_CUSTOMERS, EXPORT_TO_LEGS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


# Older legs exports name the customer column ``cliente`` instead of ``fk_contact``.
CUSTOMER_ID_FALLBACK = "cliente"


def legs_from_export(df: DataFrame) -> DataFrame:
    """Rename an exported legs table (exporter column names) to the library's leg columns.

    The customer id is read from ``fk_contact``, or from ``cliente`` when only
    that column exists.
    """
    mapping = dict(EXPORT_TO_LEGS)
    if "fk_contact" not in df.columns and CUSTOMER_ID_FALLBACK in df.columns:
        mapping = {(CUSTOMER_ID_FALLBACK if k == "fk_contact" else k): v for k, v in mapping.items()}
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def customers_from_export(df: DataFrame) -> DataFrame:
    """Rename an exported customer table to the library's customer columns."""
    return df.select(
        *[F.col(src).alias(dst) for src, dst in EXPORT_TO_CUSTOMERS.items() if src in df.columns]
    )


def read_trip_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The given ``trip_legs`` table with library column names."""
    return legs_from_export(read_table(spark, data_dir, "trip_legs"))


def read_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The given ``customer_profiles`` table with library column names."""
    return customers_from_export(read_table(spark, data_dir, "customer_profiles"))


def read_segment_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed segment-name lookup: ``segment``, ``segment_name``."""
    return read_table(spark, data_dir, "segment_names").select(
        F.col("cluster").alias("segment"), "segment_name"
    )


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system (any Hadoop scheme)."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """The folder from which a stream reads table ``name``, and the file name to look for where others lie there too."""
    path = table_path(data_dir, name)
    fs, hpath = _fs_and_path(spark, path)
    if fs.getFileStatus(hpath).isDirectory():
        return path, None
    return data_dir, f"{name}.parquet"


def output_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def read_stage_output(spark: SparkSession, path: str, what: str, csv_schema: T.StructType | None = None) -> DataFrame:
    """Read a stage's output, failing clearly when it is missing or incomplete.  With ``csv_schema`` it is CSV text."""
    if not output_complete(spark, path):
        raise FileNotFoundError(
            f"The {what} table is missing or incomplete at {path}; run the stage that writes it first."
        )
    return read_csv(spark, path, csv_schema) if csv_schema else spark.read.parquet(path)


#: Comma-separated text that keeps every value: quotes are doubled, a null is an empty field and an empty text is ``""``.
CSV_OPTIONS = {
    "header": True, "quote": '"', "escape": '"', "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}

#: A file with line breaks inside its fields is read by one task, so written files stay small.
CSV_ROWS_PER_FILE = 1_000_000


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed comma-separated text, fields by name: as ``schema`` declares them, else all as text.

    Line breaks, quotes, backslashes and white space inside fields are kept.  An empty field is null, ``""`` an empty text.
    """
    # Spark also makes null of texts that equal its mark for null, so the mark is one that no file can hold.
    options = {**CSV_OPTIONS, "multiLine": True, "nullValue": uuid.uuid4().hex, "emptyValue": ""}
    text = spark.read.options(**options).csv(path)
    return text if schema is None else text.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``, replacing an earlier output.  ``read_csv`` reads back what is written as ``csv``."""
    if fmt == "csv":
        # As text a time has the digits that it needs, no more and no fewer.
        times = {f.name: F.col(f.name).cast("string") for f in df.schema if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType))}
        df.withColumns(times).write.mode("overwrite").options(**CSV_OPTIONS, nullValue="", maxRecordsPerFile=CSV_ROWS_PER_FILE).csv(path)
    else:
        df.write.mode("overwrite").format(fmt).save(path)
