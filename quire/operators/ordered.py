"""Operators that depend on row order, written so that no step collapses to one partition.

Spark rows have no order, so each operator takes an explicit order column (``file_row`` in the
exports, which is unique). A window ordered over a whole table would plan as a single-partition
exchange; instead the order is cut into contiguous buckets, the work is done per bucket in
parallel, and a small per-bucket table stitches the buckets together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Forward-fill buckets span a fixed width of the order column. The order column is unique, so
# no bucket holds more rows than its width, whatever the skew of other columns. The width is
# chosen from the observed range so that there are about FILL_TARGET_BUCKETS buckets (work for
# every core), but never narrower than FILL_MIN_WIDTH nor wider than FILL_MAX_WIDTH rows; the
# per-bucket carry table thus stays below range / FILL_MIN_WIDTH rows and each window task
# below FILL_MAX_WIDTH rows.
FILL_MIN_WIDTH = 1 << 12
FILL_MAX_WIDTH = 1 << 22
FILL_TARGET_BUCKETS = 1 << 12

# Target rows per range when numbering keys.
KEY_BUCKET_ROWS = 1 << 21


def forward_fill(
    df: DataFrame,
    value: str,
    order: str,
    *,
    filled_flag: str | None = None,
    width: int | None = None,
    carry_in: Column | None = None,
) -> DataFrame:
    """Replace a null ``value`` with the nearest earlier non-null one in ``order``.

    Rows before the first non-null value stay null, unless ``carry_in`` gives the value that
    precedes the whole frame (the streaming cleaner passes the last time of earlier batches).
    ``filled_flag`` names a boolean column that is true exactly when the value was taken from
    an earlier row. The result does not depend on the partitioning of ``df``.
    """
    width_col = fill_width(df, order) if width is None else F.lit(width)
    bucket = F.floor(F.col(order) / width_col).alias("_fill_bucket")
    staged = df.withColumn("_fill_bucket", bucket)

    # Within a bucket: the last non-null value up to and including this row.
    in_bucket = Window.partitionBy("_fill_bucket").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    staged = staged.withColumn("_fill_local", F.last(value, ignorenulls=True).over(in_bucket))

    # Across buckets: each bucket's last non-null value, from a partial aggregate over the order
    # and value columns only, carried forward over the small per-bucket table and joined back
    # on the bucket id.
    tails = staged.groupBy("_fill_bucket").agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order))).alias("_fill_tail")
    )
    before = Window.orderBy("_fill_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carries = tails.select(
        "_fill_bucket", F.last("_fill_tail", ignorenulls=True).over(before).alias("_fill_carry")
    )
    if carry_in is not None:
        carries = carries.withColumn("_fill_carry", F.coalesce("_fill_carry", carry_in))

    out = staged.join(carries, "_fill_bucket", "left")
    filled = F.coalesce(F.col(value), F.col("_fill_local"), F.col("_fill_carry"))
    if filled_flag:
        out = out.withColumn(filled_flag, F.col(value).isNull() & filled.isNotNull())
    out = out.withColumn(value, filled)
    return out.select(*[c for c in df.columns] + ([filled_flag] if filled_flag else []))


def fill_width(df: DataFrame, order: str) -> Column:
    """Bucket width for ``forward_fill`` from the range of the order column.

    A scalar subquery: Spark evaluates it once, within the job that runs the fill, so building
    the plan runs nothing.
    """
    span = df.agg(F.max(order) - F.min(order) + F.lit(1)).scalar()
    target = F.ceil(span / F.lit(FILL_TARGET_BUCKETS))
    return F.coalesce(F.least(F.lit(FILL_MAX_WIDTH), F.greatest(F.lit(FILL_MIN_WIDTH), target)), F.lit(FILL_MIN_WIDTH))


def keep_last(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per key: the row with the largest ``order`` value.

    Planned as an aggregate with map-side partial aggregation, so a key that holds a third of
    all rows is reduced on every executor before the shuffle instead of landing in one task.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.dropDuplicates(keys)
    if not any(isinstance(df.schema[c].dataType, (T.StringType, T.BinaryType, T.ArrayType, T.MapType, T.StructType)) for c in others):
        # Columns of fixed width are reduced in place by a hash aggregate, without a sort.
        return df.groupBy(*keys).agg(*[F.max_by(c, order).alias(c) for c in others]).select(*df.columns)
    packed = F.struct(*[F.col(c) for c in others])
    reduced = df.groupBy(*keys).agg(F.max_by(packed, F.col(order)).alias("_last"))
    return reduced.select(*keys, *[F.col("_last")[c].alias(c) for c in others]).select(*df.columns)


def dense_key(
    df: DataFrame,
    key: str,
    name: str,
    *,
    tie_breakers: Sequence[str] = (),
    rows_per_bucket: int = KEY_BUCKET_ROWS,
) -> DataFrame:
    """Number the rows 1, 2, ... without gaps in ascending ``key`` order; ``name`` comes first.

    ``key`` (with ``tie_breakers``, if given) must be unique and not null. Rows are cut into
    contiguous key ranges of about ``rows_per_bucket`` rows, whose bounds come from one quantile
    sketch, and numbered within their range in parallel. Each range adds the sizes of the ranges
    before it, from a table with one row per range. The plan is the same at every size.
    """
    ranges = df.count() // rows_per_bucket + 1
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    bounds = df.agg(F.percentile_approx(F.col(key).cast("double"), shares, max(10_000, 10 * ranges))).first()[0]
    splits = [float("-inf"), *sorted(set(bounds or [0.0])), float("inf")]
    staged = df.withColumn("_key_double", F.col(key).cast("double"))
    staged = Bucketizer(splits=splits, inputCol="_key_double", outputCol="_key_bucket").transform(staged)
    within = Window.partitionBy("_key_bucket").orderBy(key, *tie_breakers)
    staged = staged.withColumn("_key_rank", F.row_number().over(within))

    sizes = staged.groupBy("_key_bucket").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_key_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_key_bucket", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    out = staged.join(offsets, "_key_bucket")
    out = out.withColumn(name, (F.col("_offset") + F.col("_key_rank")).cast("bigint"))
    return out.select(name, *df.columns)
