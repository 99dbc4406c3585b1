"""CSV exports whose records may run over several lines, each file read by many tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayforge.operators.common import checkpointed

BLOCK = ["file", "start"]


def _by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[bytes]]]:
    """The lines of one block after another; a task reads each of its blocks from start to end.

    The last column is the line, those before it tell the block."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    row = next(rows, None)
    while row is not None:
        key = row[:-1]

        def lines() -> Iterator[bytes]:
            nonlocal row
            while row is not None and row[:-1] == key:
                yield row[-1].removesuffix(b"\r")
                row = next(rows, None)

        yield key, lines()


def _count_starts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block: whether its number of quotes is odd, and how many records start in it if the block begins
    outside a quoted field, and if it begins inside one. Empty lines between records are none."""
    for (file, start), lines in _by_block(batches):
        odd, starts = 0, [0, 0]
        for line in lines:
            starts[odd] += bool(line)
            odd ^= line.count(b'"') & 1
        yield pa.record_batch([[file], [start], [odd], [starts[0]], [starts[1]]], names=[*BLOCK, "odd", "outside", "inside"])


def _join_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of every block, and the pieces (``cut``) of those that run over its edges.

    ``first`` is the position of the first record that starts in the block; lines before it end an earlier one."""
    names = ["block", "position", "cut", "text"]
    for (block, inside, first), lines in _by_block(batches):
        position, cut, record, found = first - 1, inside, [], []
        for line in lines:
            if not inside:
                if not line:
                    continue
                if record:
                    found.append((block, position, cut, b"\n".join(record).decode("utf-8", "replace")))
                position, cut, record = position + 1, False, []
            record.append(line)
            inside ^= bool(line.count(b'"') & 1)
            if len(found) == 10_000:
                yield pa.record_batch([pa.array(c) for c in zip(*found)], names=names)
                found = []
        if record:
            found.append((block, position, cut or inside, b"\n".join(record).decode("utf-8", "replace")))
        if found:
            yield pa.record_batch([pa.array(c) for c in zip(*found)], names=names)


def read_csv_strings(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a headed, double-quoted CSV export with every column a string.

    Embedded newlines and doubled quotes are kept; an empty or missing field reads as ''
    (never null); replacement characters left by invalid UTF-8 bytes are removed. A missing
    file raises. ``position`` is the 0-based record index, running on across files in name
    order. Fields that hold a quote have to be quoted themselves.

    Files are cut into blocks like any text. A first pass counts the quotes of each block; added up, they
    tell which blocks begin inside a quoted field, so that the second pass cuts only between records. The
    few records that run over an edge are put together from their pieces; Spark's CSV parser reads each one.
    """
    text = spark.read.text(path, lineSep="\n")
    lines = text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.col("value").cast("binary").alias("line"))
    # One row per block: its size is that of the file over spark.sql.files.maxPartitionBytes.
    counts = lines.mapInArrow(_count_starts, "file string, start long, odd long, outside long, inside long")
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("open", F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2 == 1)
    starts = F.when(F.col("open"), F.col("inside")).otherwise(F.col("outside"))
    # Every file begins with a header, which has no position.
    header = F.col("start") == F.min("start").over(Window.partitionBy("file"))
    counts = counts.select(*BLOCK, "open", header.alias("header"), (starts - header.cast("long")).alias("n"))
    in_order = Window.orderBy(*BLOCK)
    first = F.coalesce(F.sum("n").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) - F.col("header").cast("long")
    blocks = checkpointed(counts.select(*BLOCK, "open", "header", first.alias("first"), F.row_number().over(in_order).cast("long").alias("block")))

    located = lines.join(F.broadcast(blocks), BLOCK).select("block", "open", "first", "line")
    records = located.mapInArrow(_join_lines, "block long, position long, cut boolean, text string")
    headers = F.broadcast(blocks.where("header").select("block", F.col("first").alias("position")))
    records = records.join(headers, ["block", "position"], "left_anti")
    whole = records.where("not cut").select("position", "text")
    if not blocks.where("open").isEmpty():
        pieces = records.where("cut").groupBy("position").agg(F.array_sort(F.collect_list(F.struct("block", "text"))).alias("pieces"))
        whole = whole.unionByName(pieces.select("position", F.array_join("pieces.text", "\n").alias("text")))
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    options = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE", "multiLine": "true"}
    fields = F.from_csv("text", F.lit(schema.simpleString().removeprefix("struct<").removesuffix(">").replace(":", " ")), options)
    parsed = whole.select("position", fields.alias("fields"))
    return parsed.select("position", *(F.regexp_replace(F.coalesce(F.col("fields")[c], F.lit("")), "�", "").alias(c) for c in columns))
