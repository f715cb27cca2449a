"""Named tables under one root folder, replaced all-or-nothing.

Parquet has no transactions, so a table is never changed in place. Each write goes to a new
version folder that nothing refers to yet; a commit then writes one small manifest file that
names the current version of every table. A manifest is a single file written through Spark's
output committer, so it appears whole or not at all: a job stopped during a write leaves only
unreferenced folders behind, and readers keep seeing the previous commit. Readers resolve the
manifest with the highest sequence number. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("table", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("format", T.StringType()),
    ]
)


class TableStore:
    """Tables by name, each the version named by the latest committed manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._snapshot: tuple[int, dict[str, tuple[str, str]]] | None = None

    # Reading ---------------------------------------------------------------------------

    def snapshot(self) -> tuple[int, dict[str, tuple[str, str]]]:
        """The latest sequence number and ``table -> (path, format)`` of that commit.

        Read once per store object and kept current by its own commits (one writer).
        """
        if self._snapshot is None:
            self._snapshot = self._read_snapshot()
        return self._snapshot[0], dict(self._snapshot[1])

    def _read_snapshot(self) -> tuple[int, dict[str, tuple[str, str]]]:
        try:
            manifests = self.spark.read.schema(_MANIFEST_SCHEMA).json(f"{self.root}/_manifests/*")
            latest = manifests.agg({"seq": "max"}).first()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}
        if latest is None:
            return 0, {}
        # One row per table of one commit: a handful of rows.
        rows = manifests.where(manifests.seq == latest).collect()
        return int(latest), {r["table"]: (r["path"], r["format"]) for r in rows}

    def tables(self) -> dict[str, tuple[str, str]]:
        return self.snapshot()[1]

    def has(self, name: str) -> bool:
        return name in self.tables()

    def read(self, name: str) -> DataFrame:
        tables = self.tables()
        if name not in tables:
            raise KeyError(f"no committed table {name!r} under {self.root}")
        path, fmt = tables[name]
        return self.spark.read.format(fmt).load(path)

    # Writing ---------------------------------------------------------------------------

    def stage(self, name: str, df: DataFrame, *, fmt: str = "parquet", single_file: bool = False, partition_by: str | None = None) -> tuple[str, str]:
        """Write ``df`` as a new, not yet visible version of ``name``; returns its location."""
        path = f"{self.root}/tables/{name}/v-{uuid.uuid4().hex}"
        out = df.coalesce(1) if single_file else df
        out.write.mode("errorifexists").format(fmt).save(path, partitionBy=partition_by)
        return path, fmt

    def stage_all(self, plans: Mapping[str, DataFrame], *, parallel: int = 4) -> dict[str, tuple[str, str]]:
        """Stage several independent tables at once; Spark runs their jobs side by side."""
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            futures = {name: pool.submit(self.stage, name, df) for name, df in plans.items()}
            return {name: f.result() for name, f in futures.items()}

    def commit(self, staged: Mapping[str, tuple[str, str]]) -> int:
        """Make the staged versions current together; other tables keep their versions."""
        seq, current = self.snapshot()
        merged = {**current, **staged}
        while True:
            seq += 1
            rows = [(seq, name, path, fmt) for name, (path, fmt) in sorted(merged.items())]
            manifest = self.spark.createDataFrame(rows, _MANIFEST_SCHEMA).coalesce(1)
            try:
                manifest.write.mode("errorifexists").json(f"{self.root}/_manifests/{seq:012d}")
                break
            except AnalysisException as error:
                # A job that stopped while it wrote its manifest left this number's folder behind.
                if error.getCondition() != "PATH_ALREADY_EXISTS":
                    raise
        self._snapshot = (seq, merged)
        return seq

    def adopt(self, tables: Mapping[str, tuple[str, str]]) -> int:
        """Commit existing read-only tables as the first versions of names not held yet."""
        current = self.tables()
        fresh = {n: loc for n, loc in tables.items() if n not in current}
        return self.commit(fresh) if fresh else self.snapshot()[0]
