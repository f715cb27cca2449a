"""Sales lines as a stream: clean them, keep both summaries current, merge them into the
operational table, batch by batch.

Sales lines arrive as Parquet files in ascending ``file_row``; Structured Streaming's file
source feeds them to ``foreachBatch``. That source takes files by their modification time, which
says nothing about the lines of files that were written together, so an export of many files is
streamed in runs of files that follow each other in ``file_row``. Every output of a batch is written under that batch's
id, so a batch replayed after a stop overwrites its own output instead of adding to it, and
the stream's checkpoint records which batches are done. State that spans batches is kept in
small tables beside the output:

* the last sale time seen, so a line without a time takes the latest earlier time even when
  that line came in an earlier batch;
* the (day or title, customer) pairs seen, so the distinct customer counts stay exact;
* the running summary, one version per batch.

Reading a state table for batch ``k`` looks only at batches before ``k``, which makes every
batch a pure function of its input and the batches before it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import cleaning, summaries
from quire.operators.conform import to_warehouse_types
from quire.session import configure, new_run_folder
from quire.sources import exports
from quire.sources.parts import held_parts, merge_parts, read_parts, write_parts
from quire.sources.store import TableStore

BATCH = "batch_id"
# Parts of the operational sales table that the stream merges into.
MERGE_PARTS = 64
PAIR_PART, PAIR_PARTS = "key_part", 64
# An export streams in at most so many batches, none of them (but the last) with fewer lines than this. Every batch
# writes a new version of the table that it updates, so a number of batches that grew with the export would cost its square.
EXPORT_BATCHES, MIN_BATCH_LINES = 8, 1 << 20
CLEAN_SCHEMA = "transaction_id bigint, user_id bigint, book_id bigint, amount double, timestamp timestamp_ntz, file_row bigint"


class BatchTables:
    """Tables under ``root`` with one folder per stream batch (``batch_id=<k>``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, name: str, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/{BATCH}={batch_id}")

    def before(self, name: str, batch_id: int | None = None) -> DataFrame | None:
        """All batches of ``name`` before ``batch_id`` (all of them when None), or None."""
        try:
            df = self.spark.read.parquet(f"{self.root}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return df if batch_id is None else df.where(F.col(BATCH) < batch_id)

    def latest(self, name: str, batch_id: int | None = None) -> DataFrame | None:
        """The newest batch of ``name`` before ``batch_id``: a table kept as one version per batch."""
        df = self.before(name, batch_id)
        if df is None:
            return None
        newest = df.agg(F.max(BATCH)).first()[0]
        return None if newest is None else df.where(F.col(BATCH) == newest).drop(BATCH)


def _pattern(folder: str, dataset: str) -> str:
    return f"{folder.rstrip('/')}/{exports.EXPORTS[dataset]}*.parquet"


def _whole_export(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    return spark.read.option("basePath", folder).parquet(_pattern(folder, dataset))


def export_stream(spark: SparkSession, folder: str, dataset: str = "transactions", files_per_trigger: int = 1) -> DataFrame:
    """An export read as a stream of arriving files, oldest first."""
    return (
        spark.readStream.schema(_whole_export(spark, folder, dataset).schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("basePath", folder)
        .parquet(_pattern(folder, dataset))
    )


def _files_in_order(spark: SparkSession, folder: str, dataset: str) -> Iterator[list[str]]:
    """The export's files with lines, in runs that don't overlap in ``file_row``, ascending: one run per batch."""
    lines = _whole_export(spark, folder, dataset)
    # One row per file.
    files = lines.groupBy(F.col("_metadata.file_path").alias("path")).agg(
        F.min("file_row").alias("first"), F.max("file_row").alias("last"), F.count(F.lit(1)).alias("lines")
    ).collect()
    files.sort(key=lambda f: (f["first"] is not None, f["first"] or 0, f["path"]))
    enough = max(MIN_BATCH_LINES, -(-sum(f["lines"] for f in files) // EXPORT_BATCHES))
    run, held, last = [], 0, None
    # The metadata column writes paths as URIs.
    for f in files:
        apart = last is None or f["first"] is None or f["first"] > last
        if run and held >= enough and apart:
            yield run
            run, held = [], 0
        run.append(unquote(f["path"]))
        held += f["lines"]
        last = f["last"] if last is None else max(last, f["last"])
    if run:
        yield run


def ordered_streams(spark: SparkSession, folder: str, dataset: str = "transactions") -> Iterator[DataFrame]:
    """An export as streams to run one after the other on the same state: ascending ``file_row``, one batch each.

    Files whose lines interleave share a batch. Files that the state has seen are skipped, so a stopped job starts over.
    """
    schema = _whole_export(spark, folder, dataset).schema
    for paths in _files_in_order(spark, folder, dataset):
        start = os.path.commonprefix(paths).rpartition("/")[0] + "/"
        names = [re.sub(r"([\\*?\[\]{},])", r"\\\1", path[len(start) :]) for path in paths]
        # Without an age limit: a later run of files may be much older than the ones before.
        reader = spark.readStream.schema(schema).option("basePath", folder).option("maxFileAge", "36500d")
        yield reader.parquet(start + "{" + ",".join(names) + "}")


def clean_batch(state: BatchTables, lines: DataFrame, users_clean: DataFrame, batch_id: int) -> DataFrame:
    """Clean one batch of lines, filling leading missing times from earlier batches.

    Writes the batch's last sale time and line as the carry for the next batch and returns the
    batch's cleaned lines (not yet written). A batch that begins before the last line of an
    earlier one fails before anything is written.
    """
    carries = state.latest("carry", batch_id)
    # The time travels as text: a Python datetime would be shifted by the zone of the submitting machine.
    carry, last_row = carries.select(F.col("timestamp").cast("string"), "last_row").first() if carries is not None else (None, None)
    carry_in = F.lit(carry).cast("timestamp_ntz") if carry is not None else None
    first_row, newest_row = lines.agg(F.min("file_row"), F.max("file_row")).first()
    if last_row is not None and first_row is not None and first_row <= last_row:
        raise ValueError(f"sales lines arrived out of order: a batch begins at file_row {first_row}, after row {last_row}")
    filled = cleaning.filled_transactions(lines, carry_in=carry_in)
    last = filled.where(F.col("timestamp").isNotNull()).agg(F.max_by("timestamp", "file_row").alias("timestamp"))
    last = last.select(
        F.coalesce(F.col("timestamp"), F.lit(carry).cast("timestamp_ntz")).alias("timestamp"),
        F.lit(last_row if newest_row is None else newest_row).cast("bigint").alias("last_row"),
    )
    state.write("carry", batch_id, last)
    return cleaning.keep_sales(filled, users_clean)


def _run(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    query = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _run_export(spark: SparkSession, folder: str, run: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``run`` over the whole sales export in file order; returns the table as its last batch leaves it."""
    table = None
    for stream in ordered_streams(spark, folder):
        table = run(stream)
    return run(export_stream(spark, folder)) if table is None else table


def _state(spark: SparkSession, state_root: str | None, purpose: str) -> BatchTables:
    configure(spark)
    return BatchTables(spark, state_root or new_run_folder(spark, purpose))


# Cleaned lines ---------------------------------------------------------------------------


def run_clean_stream(spark: SparkSession, stream: DataFrame, users_clean: DataFrame, state_root: str) -> DataFrame:
    """Append each batch's cleaned lines to the cleaned sales table; returns that table."""
    state = BatchTables(spark, state_root)

    def handle(lines: DataFrame, batch_id: int) -> None:
        state.write("transactions_clean", batch_id, clean_batch(state, lines, users_clean, batch_id))

    _run(stream, f"{state.root}/_checkpoint", handle)
    out = state.before("transactions_clean")
    return out.drop(BATCH) if out is not None else spark.createDataFrame([], CLEAN_SCHEMA)


def streaming_clean_transactions(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    """The sales export of ``folder`` cleaned as a stream; the final cleaned sales table."""
    state = _state(spark, state_root, "stream-clean")
    users = cleaning.clean_users(exports.read_export(spark, folder, "users"))
    return _run_export(spark, folder, lambda stream: run_clean_stream(spark, stream, users, state.root))


# Summaries -------------------------------------------------------------------------------


def _summary_update(state: BatchTables, name: str, sales: DataFrame, key: F.Column, batch_id: int, kinds: tuple[str, str, str]) -> None:
    """Fold one batch of cleaned lines into a summary keyed by ``key``.

    Revenue and line counts add up; the distinct customer count grows by the (key, customer)
    pairs this batch sees for the first time, found by an anti join with the pairs of earlier
    batches.
    """
    revenue, lines, buyers = kinds
    keyed = sales.select(key.alias("_key"), "user_id", "amount")
    pairs = keyed.select("_key", "user_id").distinct().withColumn(PAIR_PART, F.pmod(F.xxhash64("_key"), F.lit(PAIR_PARTS)))
    # Pairs are stored by key hash, so the anti join reads only the parts this batch's keys fall
    # in (a list of at most PAIR_PARTS numbers), pruned by directory.
    touched = [r[0] for r in pairs.select(PAIR_PART).distinct().collect()]
    seen = state.before(f"{name}_pairs", batch_id)
    if seen is not None:
        seen = seen.where(F.col(PAIR_PART).isin(touched)).select("_key", "user_id", PAIR_PART)
    fresh = pairs if seen is None else pairs.join(seen, ["_key", "user_id", PAIR_PART], "left_anti")
    if touched:
        fresh.write.mode("overwrite").partitionBy(PAIR_PART).parquet(f"{state.root}/{name}_pairs/{BATCH}={batch_id}")
        fresh = state.spark.read.parquet(f"{state.root}/{name}_pairs/{BATCH}={batch_id}")

    part = keyed.groupBy("_key").agg(F.sum("amount").alias(revenue), F.count(F.lit(1)).alias(lines))
    part = part.join(fresh.groupBy("_key").agg(F.count(F.lit(1)).alias(buyers)), "_key", "full_outer")
    previous = state.latest(name, batch_id)
    merged = part if previous is None else previous.unionByName(part, allowMissingColumns=True)
    total = merged.groupBy("_key").agg(
        F.sum(revenue).alias(revenue),
        F.coalesce(F.sum(lines), F.lit(0)).cast("bigint").alias(lines),
        F.coalesce(F.sum(buyers), F.lit(0)).cast("bigint").alias(buyers),
    )
    state.write(name, batch_id, total)


def run_summary_stream(spark: SparkSession, stream: DataFrame, users_clean: DataFrame, state_root: str, summary: str) -> DataFrame:
    """Keep the daily (``summary='daily'``) or per-title (``'books'``) summary current."""
    state = BatchTables(spark, state_root)
    if summary == "daily":
        key, kinds = F.to_date("timestamp"), ("revenue", "num_transactions", "active_users")
    else:
        key, kinds = F.col("book_id"), ("revenue", "num_sales", "unique_buyers")

    def handle(lines: DataFrame, batch_id: int) -> None:
        sales = clean_batch(state, lines, users_clean, batch_id)
        state.write("transactions_clean", batch_id, sales)
        sales = state.spark.read.parquet(f"{state.root}/transactions_clean/{BATCH}={batch_id}")
        _summary_update(state, summary, sales, key, batch_id, kinds)

    _run(stream, f"{state.root}/_checkpoint", handle)
    current = state.latest(summary)
    if summary == "daily":
        if current is None:
            return summaries.daily_sales(spark.createDataFrame([], "timestamp timestamp_ntz, amount double, user_id bigint"))
        return current.select(
            (F.year("_key") * 10000 + F.month("_key") * 100 + F.dayofmonth("_key")).cast("int").alias("date_key"),
            "revenue", "num_transactions", "active_users", F.col("_key").alias("date"),
        )
    if current is None:
        return summaries.book_sales(spark.createDataFrame([], "book_id bigint, amount double, user_id bigint"))
    return current.select(F.col("_key").alias("book_id"), "revenue", "num_sales", "unique_buyers")


def streaming_daily_sales(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    """The daily summary kept current while the sales export of ``folder`` streams in."""
    state = _state(spark, state_root, "stream-daily")
    users = cleaning.clean_users(exports.read_export(spark, folder, "users"))
    return _run_export(spark, folder, lambda stream: run_summary_stream(spark, stream, users, state.root, "daily"))


def streaming_book_sales(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    """The per-title summary kept current while the sales export of ``folder`` streams in."""
    state = _state(spark, state_root, "stream-books")
    users = cleaning.clean_users(exports.read_export(spark, folder, "users"))
    return _run_export(spark, folder, lambda stream: run_summary_stream(spark, stream, users, state.root, "books"))


# Operational merge -----------------------------------------------------------------------


def run_upsert_stream(
    spark: SparkSession, stream: DataFrame, users_clean: DataFrame, target: DataFrame, state_root: str, parts: int = MERGE_PARTS
) -> DataFrame:
    """Merge each batch's last line per sale id into the operational table; returns it.

    Batches arrive in file order, so a later batch's line replaces an earlier one. The table is split by sale id into
    ``parts`` (the same number for all runs on one state), and a batch rewrites only those that it has lines for. The
    seed table is copied once and never changed.
    """
    state = BatchTables(spark, state_root)
    store = TableStore(spark, f"{state.root}/operational")
    name, keys = "transactions", ["transaction_id"]
    if not held_parts(store, name):
        write_parts(store, name, target, keys, parts)

    def handle(lines: DataFrame, batch_id: int) -> None:
        sales = clean_batch(state, lines, users_clean, batch_id)
        merge_parts(store, name, to_warehouse_types(sales, "transactions", keep=("file_row",)), keys, "file_row", parts)

    _run(stream, f"{state.root}/_checkpoint", handle)
    return read_parts(store, name) if held_parts(store, name) else target


def streaming_upsert_transactions(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    """The operational sales table of ``folder`` after merging its export as a stream."""
    state = _state(spark, state_root, "stream-upsert")
    users = cleaning.clean_users(exports.read_export(spark, folder, "users"))
    target = exports.read_table(spark, folder, exports.WAREHOUSE_SEED["transactions"])
    return _run_export(spark, folder, lambda stream: run_upsert_stream(spark, stream, users, target, state.root))
