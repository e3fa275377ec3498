"""CSV files whose fields may hold line breaks, read in parts and by header name.

Spark's own multi-line reader gives each file to one task, takes the first
file's header for all, and can't tell a quoted empty field from a missing one.
Here files are read line by line, so a large one is split over tasks like plain
text:

1. One pass counts the double quotes in each block of each file. A block begins
   inside a quoted field if the blocks before it hold an odd number of them,
   since quotes inside fields are doubled.
2. In a second pass every task joins the lines of its blocks to records. Only
   the pieces of records that cross into another block are shuffled.
3. Fields are found by each file's own header.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludorank.session import scratch_path

# Stands for a quoted empty field while a record is parsed; a Unicode noncharacter, which interchanged text does not hold.
_EMPTY = "\ufffe"

_PIECES = "file int, block int, begins boolean, ends boolean, header boolean, record string"


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records, or pieces of those that cross the end of a block, from lines in their order."""
    block, file, odd, begins, top, held = None, 0, 0, True, False, []

    def pack(records: pa.Array, whole: bool) -> pa.RecordBatch:
        first = np.arange(len(records)) == 0
        same = lambda value, kind: pa.array(np.full(len(records), value), kind)
        return pa.RecordBatch.from_arrays([same(file, pa.int32()), same(block, pa.int32()), pa.array(~first | begins), same(whole, pa.bool_()),
                                           pa.array(first & top), records.cast(pa.string())], ["file", "block", "begins", "ends", "header", "record"])

    for batch in batches:
        blocks, lines = batch.column("block").to_numpy(), batch.column("value")
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1), len(blocks)]
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            if lo == hi:
                continue
            if blocks[lo] != block:
                if held:
                    yield pack(pa.array(["\n".join(held)]), False)
                block, file, odd, top = int(blocks[lo]), batch.column("file")[lo].as_py(), batch.column("odd")[lo].as_py(), batch.column("top")[lo].as_py()
                begins, held = not odd, []
            own = lines.slice(lo, hi - lo)
            inside = (odd + np.cumsum(pc.count_substring(own, '"').to_numpy())) % 2
            odd, ends = int(inside[-1]), np.flatnonzero(inside == 0)
            if not len(ends):
                held += own.to_pylist()
                continue
            starts = np.concatenate([[0], ends[:-1] + 1])
            long = (starts != ends) | (np.arange(len(ends)) == 0) & bool(held)
            texts = own.take(pa.array(ends))
            if long.any():
                joined = ["\n".join((held if k == 0 else []) + own.slice(starts[k], ends[k] - starts[k] + 1).to_pylist()) for k in np.flatnonzero(long)]
                texts = pc.replace_with_mask(texts, pa.array(long), pa.array(joined, texts.type))
            yield pack(texts, True)
            begins, top, held = True, False, own.slice(ends[-1] + 1).to_pylist()
    if held:
        yield pack(pa.array(["\n".join(held)]), False)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the CSV files under ``path`` as text: file (a number), header and record.

    ``header`` marks the first record of each file. Quotes are double quotes,
    and doubled inside fields. Lines end with a line feed; a carriage return before
    it stays in the text. A record may be of any length.
    """
    place = [F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start")]
    lines = spark.read.text(path, lineSep="\n")
    quotes = F.char_length("value") - F.char_length(F.replace("value", F.lit('"'), F.lit("")))
    stored = scratch_path(spark, "csv-blocks")
    lines.select(*place, quotes.alias("quotes")).groupBy("path", "start").agg(F.sum("quotes").alias("quotes")).write.parquet(stored)
    # One row for each block of a file, however many lines it has: small enough to number in one task and to broadcast.
    everywhere, earlier = Window.orderBy("path", "start"), Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = spark.read.parquet(stored).select(
        "path", "start", F.row_number().over(everywhere).alias("block"), F.dense_rank().over(Window.orderBy("path")).alias("file"),
        (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2).cast("int").alias("odd"), (F.col("start") == 0).alias("top"))
    placed = lines.select(*place, "value").join(F.broadcast(blocks), ["path", "start"]).select("file", "block", "odd", "top", "value")
    stored = scratch_path(spark, "csv-records")
    placed.mapInArrow(_join_lines, _PIECES).write.parquet(stored)

    pieces = spark.read.parquet(stored)
    number = F.sum(F.col("begins").cast("int")).over(Window.partitionBy("file").orderBy("block", "begins"))
    crossing = (pieces.where("not (begins and ends)").withColumn("number", number).groupBy("file", "number")
                .agg(F.max("header").alias("header"), F.sort_array(F.collect_list(F.struct("block", "begins", "record"))).alias("parts"))
                .select("file", "header", F.array_join("parts.record", "\n").alias("record")))
    return pieces.where("begins and ends").select("file", "header", "record").unionByName(crossing)


def read_csv_by_name(spark: SparkSession, path: str, names: dict[str, str]) -> DataFrame:
    """The columns of headered CSV files, every one as text: ``names`` maps each column to its name in the header.

    Files may order their columns differently and have more. An unquoted empty
    field is null, a quoted one the empty text; fields that a short record
    lacks are null, and empty lines are no records. Raises ValueError if a
    header lacks a name or has it twice.
    """
    records = csv_records(spark, path)
    record = F.regexp_replace("record", r"\r\z", "")
    headers = records.where("header").select("file", F.ltrim(record, F.lit("\ufeff")).alias("names"))
    places: dict[str, dict[str, int]] = {}
    for row in headers.select("names").distinct().toLocalIterator():
        found = next(csv.reader([row.names]), [])
        if wrong := [n for n in names.values() if found.count(n) != 1]:
            raise ValueError(f"a CSV file in {path} should name the columns {wrong} once each; its header is {found}")
        places[row.names] = {column: found.index(n) for column, n in names.items()}
    if not places:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in names))
    width = 1 + max(max(p.values()) for p in places.values())
    options = {"escape": '"', "multiLine": "true", "emptyValue": _EMPTY, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    fields = F.from_csv(record, F.lit(", ".join(f"f{i} string" for i in range(width))), options)
    rows = records.where("not header").where(F.length(record) > 0).select("file", fields.alias("f"))
    # Each order of the columns is a case of its own, chosen by the file.
    orders: dict[tuple, list[str]] = {}
    for header, place in places.items():
        orders.setdefault(tuple(place[c] for c in names), []).append(header)
    if len(orders) > 1:
        numbers = F.coalesce(*(F.when(F.col("names").isin(same), F.lit(i)) for i, same in enumerate(orders.values())))
        rows = rows.join(headers.select("file", numbers.alias("order")), "file")
    picked = {c: F.coalesce(*(F.when(F.col("order") == i, F.col(f"f.f{order[k]}")) for i, order in enumerate(orders)))
              if len(orders) > 1 else F.col(f"f.f{next(iter(orders))[k]}") for k, c in enumerate(names)}
    return rows.select(*(F.when(v != _EMPTY, v).when(v == _EMPTY, "").alias(c) for c, v in picked.items()))
