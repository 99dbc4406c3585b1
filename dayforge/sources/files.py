"""File sources and sinks: landed JSON, partitioned Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Many days hold the same posts, so files of tables are packed tighter than by default.
PARQUET_CODEC = "zstd"
# Landed JSON repeats its field names in every record.
JSON_CODEC = "gzip"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def has_partitions(spark: SparkSession, path: str, column: str) -> bool:
    """Whether a table exists whose outermost partition column is ``column``."""
    fs, pattern = _hadoop_path(spark, f"{path}/{column}=*")
    return bool(fs.globStatus(pattern))


def written_partitions(spark: SparkSession, path: str, columns: Sequence[str]) -> list[tuple]:
    """The partition values of a table, told by its folders: no file is read."""
    fs, pattern = _hadoop_path(spark, path.rstrip("/") + "".join(f"/{column}=*" for column in columns))
    folders = [status.getPath().toString().split("/")[-len(columns) :] for status in fs.globStatus(pattern) or []]
    return [tuple(name.split("=", 1)[1] for name in folder) for folder in folders]


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder the pipeline itself wrote (chunk files, manifests, staged posts)."""
    fs, hpath = _hadoop_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read landed JSON records with an explicit schema: one record per line, or a JSON array per file.

    A missing key reads as null, and a missing path raises. Files of lines are split over tasks. A file that
    holds an array is parsed as a stream by one task; no file is ever held as one value."""
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    # Pieces between braces are short in both forms; the first one of a file tells which it has.
    pieces = spark.read.text(path, lineSep="{").select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("row"), "value")
    opening = pieces.where("start = 0").groupBy("file").agg(F.min_by("value", "row").alias("opening"))
    forms = opening.select("file", F.ltrim("opening").startswith("[").alias("array")).collect()
    lines, arrays = ([row["file"] for row in forms if row["array"] == form] for form in (False, True))
    found = spark.createDataFrame([], schema)
    if lines:
        found = spark.read.schema(schema).json(lines)
    return found.unionByName(spark.read.schema(schema).option("multiLine", True).json(arrays)) if arrays else found


def write_json(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write JSON Lines; with partition columns, only the partitions present are replaced."""
    writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic").option("compression", JSON_CODEC)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def read_dataset(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    where: Column | None = None,
) -> DataFrame:
    """Read a partitioned Parquet table with its known schema (partition values stay text).

    Only a table that does not exist yet counts as empty; any other failure raises, so a
    later write can never erase data it failed to read.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    return df.where(where) if where is not None else df


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str], form: str = "parquet") -> None:
    """Replace exactly the partitions present in ``df``; other partitions stay."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.option("compression", JSON_CODEC if form == "json" else PARQUET_CODEC).format(form).save(path)


def append_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Add files to the partitions of ``df`` without touching existing rows."""
    df.write.mode("append").partitionBy(*partition_by).parquet(path)


def partition_path(path: str, parts: dict) -> str:
    return path.rstrip("/") + "".join(f"/{k}={v}" for k, v in parts.items())


def write_counted(df: DataFrame, write) -> int:
    """Run ``write(df)`` and return how many rows it wrote, counted during the write."""
    observation = Observation()
    write(df.observe(observation, F.count(F.lit(1)).alias("rows")))
    return int(observation.get["rows"])


def replace_partition(spark: SparkSession, df: DataFrame, path: str, parts: dict) -> int:
    """Replace one partition with ``df`` and return its row count.

    Dynamic overwrite leaves a partition in place when no rows arrive, so when nothing
    was written an old partition is emptied explicitly.
    """
    columns = df.select(*[c for c in df.columns if c not in parts])
    # Added after the count: rows whose partition is known to be constant are not sorted by it.
    keys = [F.lit(v).alias(k) for k, v in parts.items()]
    rows = write_counted(columns, lambda d: overwrite_partitions(d.select("*", *keys), path, list(parts)))
    if rows == 0:
        empty_partition(spark, columns.schema, path, parts)
    return rows


def empty_partition(spark: SparkSession, schema: T.StructType, path: str, parts: dict, form: str = "parquet") -> None:
    """Replace a partition, if it exists, by one without rows."""
    folder = partition_path(path, parts)
    if path_exists(spark, folder):
        columns = T.StructType([f for f in schema.fields if f.name not in parts])
        spark.createDataFrame([], columns).write.mode("overwrite").format(form).save(folder)


def latest_version(spark: SparkSession, path: str) -> int | None:
    """The number of the newest complete version of a table kept as ``path``/v1, v2 and so on.

    Spark writes ``_SUCCESS`` last, so a version whose write stopped half-way never counts."""
    fs, pattern = _hadoop_path(spark, f"{path}/v*/_SUCCESS")
    found = fs.globStatus(pattern) or []
    return max((int(status.getPath().getParent().getName()[1:]) for status in found), default=None)


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of a versioned table, or None if it has none."""
    version = latest_version(spark, path)
    return None if version is None else spark.read.parquet(f"{path}/v{version}")


def write_next(df: DataFrame, path: str) -> str:
    """Write ``df`` as the next version of a versioned table and return its folder.

    Readers see the version before until the write is complete, so ``df`` may be computed from it."""
    folder = f"{path}/v{(latest_version(df.sparkSession, path) or 0) + 1}"
    df.write.mode("overwrite").parquet(folder)
    return folder
