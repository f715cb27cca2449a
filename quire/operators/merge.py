"""Merging a batch into an operational table: insert new keys, update existing ones.

Parquet tables have no MERGE, so the merge is a full outer join of target and source on the
keys, producing the complete new table; the caller writes it as a new version. Keys are unique
on both sides after the source is reduced to its last row per key, so the join has no hot keys.
No target row is ever deleted, and merging the same source twice equals merging it once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.ordered import keep_last


def upsert(
    target: DataFrame,
    source: DataFrame | None,
    keys: Sequence[str],
    update_columns: Sequence[str] | None = None,
    *,
    order: str | None = None,
) -> DataFrame:
    """The target after merging ``source`` on ``keys``; the result has the target's columns.

    ``update_columns=None`` overwrites every non-key column of an existing key with the source
    value, a null included; a list updates only those columns; an empty list inserts new keys
    and leaves existing rows alone. New keys always take the whole source row, with null for
    target columns the source lacks. With ``order`` the source is first reduced to its last row
    per key in that order.
    """
    keys = list(keys)
    if source is None:
        return target
    missing = [k for k in keys if k not in source.columns or k not in target.columns]
    if missing:
        raise ValueError(f"key columns missing from the merge: {missing}")
    if order is not None:
        source = keep_last(source, keys, order)
    source = _conform(source, target)
    others = [c for c in target.columns if c not in keys]
    updated = others if update_columns is None else [c for c in update_columns if c in others]
    unknown = [] if update_columns is None else [c for c in update_columns if c not in others]
    if unknown:
        raise ValueError(f"update columns not in the target: {unknown}")

    if not updated:
        fresh = source.join(target.select(*keys), keys, "left_anti")
        return target.unionByName(fresh)

    t = target.withColumn("_in_target", F.lit(True))
    s = source.select(*[F.col(c).alias(f"_src_{c}") for c in source.columns]).withColumn("_in_source", F.lit(True))
    cond = [t[k] == s[f"_src_{k}"] for k in keys]
    joined = t.join(s, cond, "full_outer")
    in_source = F.coalesce(F.col("_in_source"), F.lit(False))
    in_target = F.coalesce(F.col("_in_target"), F.lit(False))
    out = []
    for c in target.columns:
        src, tgt = F.col(f"_src_{c}"), t[c]
        if c in keys:
            value = F.when(in_target, tgt).otherwise(src)
        elif c in updated:
            value = F.when(in_source, src).otherwise(tgt)
        else:
            value = F.when(in_target, tgt).otherwise(src)
        out.append(value.alias(c))
    return joined.select(*out)


def _conform(source: DataFrame, target: DataFrame) -> DataFrame:
    """Source columns cast to the target's types; target columns the source lacks become null."""
    have = set(source.columns)
    cols = []
    for field in target.schema.fields:
        if field.name in have:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return source.select(*cols)


def changed_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What ``upsert(target, source, keys)`` changes: the keys, ``change`` and the differing ``columns``.

    ``change`` is ``insert`` for keys that the target lacks, with no columns, else ``update``. Two nulls are equal, and a
    null differs from any value. ``source`` has one row per key.
    """
    source = _conform(source, target)
    others = sorted(c for c in target.columns if c not in keys)
    held = target.select(*[F.col(k).alias(f"_held_{k}") for k in keys], F.struct(*others).alias("_held"))
    joined = source.join(held, [F.col(k) == F.col(f"_held_{k}") for k in keys], "left")
    new = F.col("_held").isNull()
    differs = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_held.{c}")), c) for c in others]), lambda name: name.isNotNull())
    columns = F.when(new, F.array().cast("array<string>")).otherwise(differs)
    changes = joined.select(*keys, F.when(new, "insert").otherwise("update").alias("change"), columns.alias("columns"))
    return changes.where("change = 'insert' OR size(columns) > 0")
