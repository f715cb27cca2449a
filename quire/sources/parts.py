"""Tables split by a hash of their key, so that a merge rewrites only the parts that it touches.

Every part is a table of its own in the store (``<name>/part-00003``). A merge writes new versions of the
parts that hold a key of its source and makes them current in one commit; all other parts keep their files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.merge import upsert
from quire.operators.ordered import keep_last
from quire.sources.store import TableStore

PART = "_part"


def part_number(keys: Sequence[str], parts: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")


def part_name(name: str, number: int) -> str:
    return f"{name}/part-{number:05d}"


def held_parts(store: TableStore, name: str) -> dict[str, str]:
    """Paths of the table's parts by their names; parts without rows may be missing."""
    return {part: path for part, (path, _) in sorted(store.tables().items()) if part.startswith(f"{name}/part-")}


def read_parts(store: TableStore, name: str) -> DataFrame:
    """The whole table."""
    paths = held_parts(store, name)
    if not paths:
        raise KeyError(f"no committed parts of {name!r} under {store.root}")
    return store.spark.read.parquet(*paths.values())


def write_parts(store: TableStore, name: str, table: DataFrame, keys: Sequence[str], parts: int) -> list[str]:
    """Write the rows as new versions of the parts that they belong to, and commit these together; returns their names."""
    numbered = table.withColumn(PART, part_number(keys, parts))
    path, kind = store.stage(name, numbered.repartition(PART), partition_by=PART)
    # Only the names of the folders are read; a table without rows has none.
    written = store.spark.read.schema(f"{PART} int").parquet(path).distinct().collect()
    staged = {part_name(name, row[PART]): (f"{path}/{PART}={row[PART]}", kind) for row in written}
    store.commit(staged)
    return sorted(staged)


def merge_parts(
    store: TableStore, name: str, source: DataFrame, keys: Sequence[str], order: str, parts: int, update_columns: Sequence[str] | None = None
) -> list[str]:
    """Merge ``source`` into the table as ``upsert`` does, its last row per key by ``order``; returns the parts rewritten.

    ``parts`` is the number with which the table was first written. Merging the same rows again changes no row, so a
    merge that was stopped can be repeated.
    """
    source = keep_last(source, keys, order).drop(order)
    # At most one number per part reaches the driver.
    touched = {part_name(name, row[0]) for row in source.select(part_number(keys, parts)).distinct().collect()}
    if not touched:
        return []
    held = held_parts(store, name)
    current = [path for part, path in held.items() if part in touched]
    if current:
        target = store.spark.read.parquet(*current)
    else:
        target = (read_parts(store, name) if held else source).limit(0)
    return write_parts(store, name, upsert(target, source, keys, update_columns), keys, parts)
