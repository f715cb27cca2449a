"""Reading CSV files in parallel although quoted fields may hold line breaks.

Spark deals a large file out in splits of whole lines, and a split can't tell from its own text whether
it begins inside a quoted field. Quotes are therefore counted first: a split begins inside a field if
the file has an odd number of them before it. Each split is then cut into records on its own. Only a
record that runs past the end of its split is put together afterwards, from at most two pieces per split.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.session import materialize

RECORD = "split long, place long, text string, whole boolean, header boolean"


def split_table(lines: DataFrame) -> DataFrame:
    """One row per split in file order: its number, its file's number and whether it begins inside a quoted field."""
    quotes = F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit(""))))
    splits = materialize(lines.groupBy("file", "start").agg(quotes.alias("quotes")), "csv-splits")
    torn = splits.groupBy("file").agg(F.sum("quotes").alias("quotes")).where("quotes % 2 = 1").select("file").first()
    if torn:
        raise ValueError(f"a quoted field is never closed in {torn['file']}")
    # These windows see a row per split of some 100 MB.
    before = F.sum("quotes").over(Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    in_order = Window.orderBy("file", "start")
    return splits.select(
        "file",
        "start",
        F.row_number().over(in_order).cast("long").alias("split"),
        F.dense_rank().over(Window.orderBy("file")).cast("long").alias("file_no"),
        (F.coalesce(before, F.lit(0)) % 2 == 1).alias("inside"),
    )


def cut_records(lines: DataFrame) -> DataFrame:
    """Records, and pieces of records, of lines in file order (``value, split, inside, first``).

    Records are numbered from 1 within their split (``place``); what ends a record of an earlier split has place 0.
    """

    def run(batches):
        names = ["split", "place", "text", "whole", "header"]
        split, place, inside, first, held = None, 0, False, False, []

        def records(texts, places, whole):
            header = pa.array(first & (places == 1))
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(places), split)), pa.array(places), texts, pa.array(whole), header], names)

        for batch in batches:
            splits = batch.column(1).to_numpy()
            changes = np.flatnonzero(np.diff(splits)) + 1
            for start, end in zip([0, *changes], [*changes, len(splits)], strict=True):
                if start == end:
                    continue
                if splits[start] != split:
                    if held:
                        yield records(pa.array(["\n".join(held)]), np.array([place]), [False])
                    split, inside, first, held = splits[start], batch.column(2)[start].as_py(), batch.column(3)[start].as_py(), []
                    place = 0 if inside else 1
                values = batch.column(0).slice(start, end - start)
                odd = pc.count_substring(values, '"').to_numpy() % 2
                after = (np.cumsum(odd) + inside) % 2
                ends = np.flatnonzero(after == 0)
                places = np.arange(place, place + len(ends))
                if held or len(ends) < len(values):
                    texts, joined, begin = values.to_pylist(), [], 0
                    for stop in ends + 1:
                        joined.append("\n".join(held + texts[begin:stop]))
                        held, begin = [], stop
                    held += texts[begin:]
                    values = pa.array(joined, pa.string())
                if len(ends):
                    yield records(values, places, places > 0)
                place, inside = place + len(ends), bool(after[-1])
        if held:
            yield records(pa.array(["\n".join(held)]), np.array([place]), [False])

    return lines.select("value", "split", "inside", "first").mapInArrow(run, RECORD)


def join_pieces(records: DataFrame) -> DataFrame:
    """Whole records, those of several splits put together."""
    pieces = records.where(~F.col("whole"))
    so_far = Window.orderBy("split", "place").rowsBetween(Window.unboundedPreceding, 0)
    begun = F.when(F.col("place") > 0, F.struct("split", "place"))
    owners = pieces.select("split", "place", F.last(begun, ignorenulls=True).over(so_far).alias("of"))
    ordered = F.array_sort(F.collect_list(F.struct("split", "place", "text", "header")))
    joined = pieces.join(owners, ["split", "place"]).groupBy("of").agg(ordered.alias("parts"))
    text = F.array_join(F.transform("parts", lambda part: part["text"]), "\n")
    return records.where("whole").drop("whole").unionByName(joined.select("of.split", "of.place", text.alias("text"), F.col("parts")[0]["header"].alias("header")))


def read_csv(spark: SparkSession, path: str, types: Mapping[str, str], order_column: str) -> DataFrame:
    """Rows of headered CSV files, read in parallel and written once as Parquet before they are parsed.

    Fields may be quoted, with inner quotes doubled. ``types`` names the columns that aren't text; a value that
    doesn't fit its type fails the job. Text is kept as it stands, and an empty field is null. All files must have the
    same header. If it lacks ``order_column``, this column is added and counts the rows from 0 in file order.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    lines = raw.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    splits = materialize(split_table(lines), "csv-splits")
    # A row per split is small enough for every executor, and a broadcast join leaves the lines in their order.
    located = lines.join(F.broadcast(splits), ["file", "start"]).withColumn("first", F.col("start") == 0)
    records = join_pieces(materialize(cut_records(located), "csv-records"))

    headers = [row["text"] for row in records.where("header").select("text").distinct().take(2)]
    if len(headers) != 1:
        raise ValueError(f"{'several different headers' if headers else 'no header'} in {path}")
    if headers[0].endswith("\r"):
        records = records.withColumn("text", F.regexp_replace("text", "\r\\z", ""))
    names = next(csv.reader([headers[0].removeprefix("﻿").rstrip("\r")]))
    schema = ", ".join(f"`{name}` {types.get(name, 'string')}" for name in names)
    rows = records.where("NOT header AND text != ''")
    parsed = F.from_csv("text", F.lit(schema), {"mode": "FAILFAST", "escape": '"', "multiLine": "true"})
    rows = rows.select("split", "place", parsed.alias("row"))
    columns = [F.col(f"row.`{n}`") if n in types else F.nullif(F.col(f"row.`{n}`"), F.lit("")).alias(n) for n in names]
    if order_column in names:
        return rows.select(*columns)
    sizes = records.where("place > 0").groupBy("split").agg(F.max("place").alias("n"))
    earlier = F.sum("n").over(Window.orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.join(splits.select("split", "file_no"), "split").select("split", (F.coalesce(earlier, F.lit(0)) - F.col("file_no") - 1).alias("before"))
    return rows.join(sizes, "split").select(*columns, (F.col("before") + F.col("place")).alias(order_column))
