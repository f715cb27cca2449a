"""The nightly job: transform, validate the schema, load the warehouse.

Every stage reads the exports or the committed tables of the previous stage and commits its
own tables in one manifest (see ``quire.sources.store``), so a stage either lands whole or not
at all, and rerunning the job on the same inputs ends in the same state. All state lives under
one root folder on shared storage; by default a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import cleaning, drift, integrity, quarantine, star, summaries
from quire.operators.conform import to_warehouse_types, with_cents
from quire.operators.merge import upsert
from quire.operators.ordered import keep_last
from quire.plans.batch import SalesBatch
from quire.session import configure, materialize, new_run_folder
from quire.sources import exports
from quire.sources.store import TableStore

PROCESSED = ("users_clean", "books_clean", "transactions_clean", "daily_sales", "top_book")
BASELINE_TABLE = "schema_baselines"
DATASETS = ("users", "books", "transactions")
OLTP = {"users": ("oltp.users", ["id"]), "books": ("oltp.books", ["book_id"]), "transactions": ("oltp.transactions", ["transaction_id"])}
OLAP = ("olap.dim_user", "olap.dim_book", "olap.dim_date", "olap.fact_transactions", "olap.fact_daily_sales", "olap.fact_book_sales")
WAREHOUSE = tuple(name for name, _ in OLTP.values()) + OLAP
LOAD_METRICS = "load_metrics"

log = logging.getLogger(__name__)


def open_store(spark: SparkSession, folder: str, state_root: str | None) -> TableStore:
    """The state store, seeded with the stored baselines and operational tables of ``folder``.

    Seed tables are referenced where they lie, never copied or changed; later versions are
    written beside the store's other tables.
    """
    configure(spark)
    store = TableStore(spark, state_root or new_run_folder(spark, "state"))
    seed = {BASELINE_TABLE: (exports.table_path(folder, exports.BASELINES), "parquet")}
    for dataset, (table, _) in OLTP.items():
        seed[table] = (exports.table_path(folder, exports.WAREHOUSE_SEED[dataset]), "parquet")
    store.adopt(seed)
    return store


def _counts(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# Transform -------------------------------------------------------------------------------


def run_transform(store: TableStore, batch: SalesBatch) -> dict[str, int]:
    """Clean the exports and write the five processed tables in one commit; row counts back.

    Customers are cleaned first, since sales lines depend on them; the cleaned lines are written
    once and both summaries aggregate that written table rather than recleaning the export.
    """
    spark = store.spark
    staged = store.stage_all(
        {
            "users_clean": batch.users_clean,
            "books_clean": batch.books_clean,
            "quarantine.users": cleaning.rejected_users(batch.users_raw),
        }
    )
    users = spark.read.parquet(staged["users_clean"][0])
    # Every line is parsed, filled, screened and written once, split by the reason for its rejection;
    # the folder of the lines without one is the table of kept lines.
    lines = cleaning.screen_transactions(batch.transactions_filled.drop("filled"), users)
    screened_path, kind = store.stage("transactions_clean", lines, partition_by="reason")
    screened = spark.read.schema(lines.schema).parquet(screened_path)
    kept = screened.where(F.col("reason").isNull()).drop("reason")
    if kept.isEmpty():
        staged["transactions_clean"] = store.stage("transactions_clean", kept)
    else:
        staged["transactions_clean"] = (f"{screened_path}/reason=__HIVE_DEFAULT_PARTITION__", kind)
    sales = spark.read.parquet(staged["transactions_clean"][0])
    # Rows that cleaning drops are kept, with their reason, as quarantine tables of the same commit.
    staged.update(
        store.stage_all(
            {
                "daily_sales": summaries.daily_sales(sales).orderBy("date"),
                "top_book": summaries.best_first(summaries.book_sales(sales)),
                "quarantine.transactions": screened.where(F.col("reason").isNotNull()),
            }
        )
    )
    counts = {name: spark.read.parquet(staged[name][0]).count() for name in PROCESSED}
    store.commit(staged)
    return counts


def transform_batch(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    """Nightly transform; one row per processed table with the rows read back from it."""
    store = open_store(spark, folder, state_root)
    counts = run_transform(store, SalesBatch(spark, folder))
    return _counts(spark, [(n, counts[n]) for n in PROCESSED], "table string, rows bigint")


def processed_tables(store: TableStore) -> dict[str, DataFrame]:
    return {"users": store.read("users_clean"), "books": store.read("books_clean"), "transactions": store.read("transactions_clean")}


# Validate --------------------------------------------------------------------------------


def run_validation(store: TableStore, cleaned: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Profile the cleaned tables, store missing baselines and one report per dataset.

    Returns the gate rows ``dataset, status, load_allowed`` and the report. Existing baselines
    never change.
    """
    spark = store.spark
    # A profile has one row per column, so it is collected and reused rather than recomputed.
    current = spark.createDataFrame(drift.profiles(dict(cleaned)).collect(), drift.PROFILE_SCHEMA)
    baselines = store.read(BASELINE_TABLE)
    planned = drift.drift_report(current, baselines)
    report = spark.createDataFrame(planned.collect(), planned.schema)
    staged = {}
    missing = current.join(baselines.select("dataset").distinct(), "dataset", "left_anti")
    if not missing.isEmpty():
        staged[BASELINE_TABLE] = store.stage(BASELINE_TABLE, drift.new_baselines(current, baselines), single_file=True)
    for dataset in cleaned:
        staged[f"reports.{dataset}"] = store.stage(
            f"reports.{dataset}", report.where(F.col("dataset") == dataset), fmt="json", single_file=True
        )
    store.commit(staged)
    return drift.drift_gate(report), report


def schema_drift_gate(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    """Validation step over the cleaned exports of ``folder``."""
    store = open_store(spark, folder, state_root)
    return run_validation(store, SalesBatch(spark, folder).cleaned_tables())[0]


# Load ------------------------------------------------------------------------------------


def _tables_before_fact(store: TableStore, cleaned: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    users, books, sales = cleaned["users"], cleaned["books"], cleaned["transactions"]
    sources = {
        "users": to_warehouse_types(keep_last(users, ["id"], "file_row"), "users"),
        "books": to_warehouse_types(keep_last(books, ["book_id"], "file_row"), "books"),
        "transactions": to_warehouse_types(keep_last(sales, ["transaction_id"], "file_row"), "transactions"),
    }
    tables = {table: upsert(store.read(table), sources[ds], keys) for ds, (table, keys) in OLTP.items()}
    tables.update(
        {
            "olap.dim_user": star.dim_user(users),
            "olap.dim_book": with_cents(star.dim_book(books)),
            "olap.dim_date": star.dim_date(sales),
            "olap.fact_daily_sales": with_cents(summaries.daily_sales(sales)),
            "olap.fact_book_sales": with_cents(summaries.book_sales(sales)),
        }
    )
    return tables


def stage_warehouse(store: TableStore, cleaned: Mapping[str, DataFrame], names: tuple[str, ...] = WAREHOUSE, *, parallel: int = 4) -> dict[str, tuple[str, str]]:
    """Stage the named warehouse tables; the fact is built from the staged dimensions.

    The tables are independent except for the fact, so they are staged side by side, the two
    dimensions first; the fact starts as soon as both are written and reads them, so its keys
    come from the very rows the dimensions hold.
    """
    plans = _tables_before_fact(store, cleaned)
    wants_fact = "olap.fact_transactions" in names
    dims = ("olap.dim_user", "olap.dim_book")
    order = [n for n in dims if wants_fact or n in names] + [n for n in names if n not in dims and n != "olap.fact_transactions"]
    spark = store.spark
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {n: pool.submit(store.stage, n, plans[n]) for n in order}
        if wants_fact:
            written = {n: spark.read.parquet(futures[n].result()[0]) for n in dims}
            fact = star.fact_transactions(cleaned["transactions"], written["olap.dim_user"], written["olap.dim_book"])
            futures["olap.fact_transactions"] = pool.submit(store.stage, "olap.fact_transactions", with_cents(fact))
        staged = {n: f.result() for n, f in futures.items()}
    return {n: staged[n] for n in names}


def run_load(
    store: TableStore, cleaned: Mapping[str, DataFrame], beside: Mapping[str, tuple[str, str]] | None = None
) -> tuple[dict[str, int], bool, DataFrame]:
    """Stage the nine tables, check every rule on the staged data, and commit only if all pass.

    Staged versions are invisible until the commit, so a failed check leaves the warehouse as
    it was. The oltp tables are merged in parent-first order and all nine commit together, with
    the staged tables ``beside`` them.
    """
    spark = store.spark
    staged = stage_warehouse(store, cleaned)
    written = {name: spark.read.parquet(path) for name, (path, _) in staged.items()}
    staged |= beside or {}
    report = integrity.integrity_report(written)
    verdict = spark.createDataFrame(report.collect(), report.schema)
    passed = bool(verdict.first()["passed"])
    counts = {name: df.count() for name, df in written.items()}
    metrics = summaries.row_counts(
        {
            "users_clean": cleaned["users"],
            "books_clean": cleaned["books"],
            "transactions_clean": cleaned["transactions"],
            "daily_sales": written["olap.fact_daily_sales"],
            "top_book": written["olap.fact_book_sales"],
        }
    )
    staged[LOAD_METRICS] = store.stage(LOAD_METRICS, metrics, single_file=True)
    for row in spark.read.parquet(staged[LOAD_METRICS][0]).collect():
        log.info("load metrics: %s rows=%s all_empty=%s", row["table"], row["rows"], row["all_empty"])
    if passed:
        store.commit(staged)
    else:
        failing = [(r["rule"], r["table"], r["column"], r["violations"]) for r in verdict.collect() if r["violations"]]
        log.warning("load stopped before any write; failing rules: %s", failing)
    return counts, passed, verdict


def warehouse_load(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    """Load step over the cleaned exports of ``folder``: one row per warehouse table."""
    store = open_store(spark, folder, state_root)
    counts, passed, _ = run_load(store, SalesBatch(spark, folder, materialize=True).cleaned_tables())
    return _counts(spark, [(n, counts[n], passed) for n in WAREHOUSE], "table string, rows bigint, written boolean")


def run_quarantined_load(
    store: TableStore, cleaned: Mapping[str, DataFrame], beside: Mapping[str, tuple[str, str]] | None = None
) -> DataFrame:
    """Load all cleaned rows but those that would break a warehouse rule; returns the rows set aside.

    The rows set aside are written whole, with the reason, as ``quarantine.load_<dataset>`` in the load's own commit, to
    which the staged tables ``beside`` belong too. Of a repeated id the last kept row counts. Fails, and changes nothing,
    if the warehouse itself breaks a rule.
    """
    screened = {
        "users": materialize(quarantine.screen_users(cleaned["users"])),
        "books": materialize(quarantine.screen_books(cleaned["books"], store.read("oltp.books"))),
    }
    kept = {name: quarantine.kept(df) for name, df in screened.items()}
    screened["transactions"] = materialize(quarantine.screen_sales(cleaned["transactions"], kept["users"], kept["books"]))
    kept["transactions"] = quarantine.kept(screened["transactions"])
    rejected = store.stage_all({f"quarantine.load_{name}": df.where("reason IS NOT NULL") for name, df in screened.items()})
    _, passed, verdict = run_load(store, kept, {**(beside or {}), **rejected})
    if not passed:
        raise RuntimeError(f"the warehouse breaks its rules: {verdict.where('violations > 0').collect()}")
    return quarantine.set_aside(screened)


def quarantined_load(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    """Load the warehouse from exports with bad rows: one row for every row set aside, with the first rule it breaks."""
    store = open_store(spark, folder, state_root)
    return run_quarantined_load(store, SalesBatch(spark, folder, materialize=True).cleaned_tables())


def resume_load(store: TableStore, cleaned: Mapping[str, DataFrame], accepted: DataFrame | None) -> DataFrame:
    """Finish a run that validation blocked; returns the rows set aside, as ``run_quarantined_load`` does.

    ``accepted`` lists the reviewed changes as ``drift.schema_diff`` names them; None accepts all. A change that is missing
    there raises ``ValueError`` before anything is written. The profiles of ``cleaned`` become the baselines of their
    datasets in the load's own commit, so that a load that fails leaves baselines and warehouse as they were.
    """
    # Profiles and changes have a row per column.
    current = store.spark.createDataFrame(drift.profiles(dict(cleaned)).collect(), drift.PROFILE_SCHEMA)
    baselines = store.read(BASELINE_TABLE)
    if accepted is not None:
        # Other datasets keep their baselines, so their changes need no review here.
        changes = drift.schema_diff(current, baselines).join(current.select("dataset").distinct(), "dataset", "left_semi")
        missing = changes.subtract(accepted.select(*changes.columns)).collect()
        if missing:
            raise ValueError(f"schema changes that aren't accepted: {[tuple(row) for row in missing]}")
    reviewed = drift.accepted_baselines(current, baselines)
    return run_quarantined_load(store, cleaned, {BASELINE_TABLE: store.stage(BASELINE_TABLE, reviewed, single_file=True)})


def resume_blocked_run(spark: SparkSession, folder: str, state_root: str | None = None, accepted: DataFrame | None = None) -> DataFrame:
    """Load exports whose schema changes were reviewed: rows of each table afterwards, and how many were set aside."""
    store = open_store(spark, folder, state_root)
    aside = resume_load(store, SalesBatch(spark, folder, materialize=True).cleaned_tables(), accepted)
    by_dataset = {row["dataset"]: row["count"] for row in aside.groupBy("dataset").count().collect()}
    set_aside = {table: by_dataset.get(dataset, 0) for dataset, (table, _) in OLTP.items()}
    rows = [(name, store.read(name).count(), set_aside.get(name)) for name in (BASELINE_TABLE, *WAREHOUSE)]
    return _counts(spark, rows, "table string, rows bigint, set_aside bigint")


def olap_rebuild(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    """Replace the six analytical tables with those of the current batch, together."""
    store = open_store(spark, folder, state_root)
    staged = stage_warehouse(store, SalesBatch(spark, folder, materialize=True).cleaned_tables(), OLAP)
    counts = {name: spark.read.parquet(path).count() for name, (path, _) in staged.items()}
    store.commit(staged)
    return _counts(spark, [(n, counts[n]) for n in OLAP], "table string, rows bigint")


# The whole run ---------------------------------------------------------------------------


def run_daily(store: TableStore, batch: SalesBatch) -> list[tuple[int, str, str]]:
    """Transform, validate, load; a failed stage marks the rest skipped."""
    stages = []
    try:
        run_transform(store, batch)
        stages.append("done")
    except Exception:
        log.exception("the transform failed; validation and load are skipped")
        stages.append("failed")
    if stages[-1] == "done":
        gate, _ = run_validation(store, processed_tables(store))
        stages.append("done" if gate.first()["load_allowed"] else "failed")
    if stages[-1] == "done":
        _, passed, _ = run_load(store, processed_tables(store))
        stages.append("done" if passed else "failed")
    stages += ["skipped"] * (3 - len(stages))
    return [(i + 1, name, status) for i, (name, status) in enumerate(zip(("transform", "validate", "load"), stages))]


def daily_etl_run(spark: SparkSession, folder: str, state_root: str | None = None, *, csv: bool = False) -> DataFrame:
    """The whole daily run as one entry point: one row per stage with its status."""
    store = open_store(spark, folder, state_root)
    return _counts(spark, run_daily(store, SalesBatch(spark, folder, csv=csv)), "position int, stage string, status string")


def list_tables(store: TableStore, namespace: str) -> list[str]:
    """Committed tables of a namespace (``oltp``, ``olap``), sorted."""
    return sorted(name for name in store.tables() if name.startswith(namespace + "."))


def register_catalog(store: TableStore, namespaces: tuple[str, ...] = ("oltp", "olap")) -> list[str]:
    """Expose the committed warehouse tables in the session catalog as ``<namespace>.<table>``.

    Each namespace becomes a database whose folder lies under the store root, and each table an
    external Parquet table over its current version, so ``spark.sql`` can join them. Run it
    again after a commit to point the tables at their new versions. Returns the table names.
    """
    spark = store.spark
    names = []
    for namespace in namespaces:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{store.root}/catalog/{namespace}'")
        for name in list_tables(store, namespace):
            path, fmt = store.tables()[name]
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{path}'")
            names.append(name)
    return names


def warehouse_tables(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    """Set up the warehouse in the session catalog; one row per table and column, as SQL users see them.

    Operational tables that the state holds already stay as they are; the six analytical ones are replaced together.
    """
    store = open_store(spark, folder, state_root)
    store.commit(stage_warehouse(store, SalesBatch(spark, folder, materialize=True).cleaned_tables(), OLAP))
    rows = []
    for name in register_catalog(store):
        table = spark.table(name)
        count = table.count()
        rows += [(name, at, f.name, f.dataType.simpleString(), count) for at, f in enumerate(table.schema.fields, 1)]
    return _counts(spark, rows, "table string, position int, column string, type string, rows bigint")


def persistent_tables(store: TableStore) -> DataFrame:
    """Rows of every persistent table: processed, baselines and warehouse (0 when absent)."""
    held = store.tables()
    rows = []
    for name in PROCESSED + (BASELINE_TABLE,) + WAREHOUSE:
        rows.append((name, store.read(name).count() if name in held else 0))
    return _counts(store.spark, rows, "table string, rows bigint")


def main(argv: list[str] | None = None) -> int:
    """Run the nightly job: ``spark-submit quire/plans/pipeline.py [--csv] EXPORTS STATE``."""
    import argparse

    parser = argparse.ArgumentParser(description="Transform, validate and load one night's exports.")
    parser.add_argument("exports", help="folder with the exports, baselines and operational seed tables")
    parser.add_argument("state", help="shared folder that holds the processed, baseline and warehouse tables")
    parser.add_argument("--csv", action="store_true", help="the three exports are CSV files or folders of them")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("quire-daily").getOrCreate()
    store = open_store(spark, args.exports, args.state)
    stages = run_daily(store, SalesBatch(spark, args.exports, csv=args.csv))
    register_catalog(store)
    for position, stage, status in stages:
        print(f"{position} {stage}: {status}")
    return 0 if all(status == "done" for _, _, status in stages) else 1


if __name__ == "__main__":
    raise SystemExit(main())
