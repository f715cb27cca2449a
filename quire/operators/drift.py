"""Schema drift: profile the cleaned tables and compare them with stored baselines.

A profile lists each column's name, SQL type and whether the data holds a null now, which is
measured with one aggregate pass (storage nullability says nothing about the data). Profiles
and baselines are small tables with one row per column, so diffs are ordinary joins.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHANGE_KINDS = ("added", "removed", "type", "nullability")

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("nullable", T.BooleanType()),
    ]
)


def schema_profile(df: DataFrame, dataset: str, exclude: tuple[str, ...] = ("file_row",)) -> DataFrame:
    """One row per column: ``dataset, name, type, nullable``; an empty table lists its columns."""
    fields = [f for f in df.schema.fields if f.name not in exclude]
    counts = df.agg(*[F.count_if(F.col(f.name).isNull()).alias(f"_n{i}") for i, f in enumerate(fields)])
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("name"),
                    F.lit(f.dataType.simpleString()).alias("type"),
                    (F.col(f"_n{i}") > 0).alias("nullable"),
                )
                for i, f in enumerate(fields)
            ]
        )
    )
    return counts.select(F.lit(dataset).alias("dataset"), rows.alias("r")).select("dataset", "r.name", "r.type", "r.nullable")


def profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [schema_profile(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_diff(current: DataFrame, baselines: DataFrame) -> DataFrame:
    """One row per change of a dataset that has a baseline: ``dataset, column, change, from, to``.

    Columns match by exact name and order is ignored; a null baseline nullability counts as
    false. One column can change both type and nullability.
    """
    base = baselines.select(
        "dataset", "name", F.col("type").alias("_b_type"), F.coalesce(F.col("nullable"), F.lit(False)).alias("_b_null")
    )
    cur = current.select("dataset", "name", F.col("type").alias("_c_type"), F.col("nullable").alias("_c_null"))
    both = base.join(cur, ["dataset", "name"], "full_outer")
    in_base, in_cur = F.col("_b_type").isNotNull(), F.col("_c_type").isNotNull()
    # Only datasets with a baseline are compared; a profile has one row per column, so the
    # window over a dataset spans its columns.
    has_base = F.max(in_base.cast("int")).over(Window.partitionBy("dataset"))
    both = both.withColumn("_has_base", has_base).where(F.col("_has_base") == F.lit(1))
    none = F.lit(None).cast("string")
    changes = F.array(
        F.when(~in_base, F.struct(F.lit("added").alias("change"), none.alias("from"), none.alias("to"))),
        F.when(~in_cur, F.struct(F.lit("removed").alias("change"), none.alias("from"), none.alias("to"))),
        F.when(
            in_base & in_cur & (F.col("_b_type") != F.col("_c_type")),
            F.struct(F.lit("type").alias("change"), F.col("_b_type").alias("from"), F.col("_c_type").alias("to")),
        ),
        F.when(
            in_base & in_cur & (F.col("_b_null") != F.col("_c_null")),
            F.struct(F.lit("nullability").alias("change"), _bool_text(F.col("_b_null")).alias("from"), _bool_text(F.col("_c_null")).alias("to")),
        ),
    )
    exploded = both.select("dataset", F.col("name").alias("column"), F.explode(changes).alias("c"))
    return exploded.where(F.col("c").isNotNull()).select("dataset", "column", "c.change", "c.from", "c.to")


def _bool_text(b: F.Column) -> F.Column:
    return F.when(b, F.lit("true")).otherwise(F.lit("false"))


def drift_report(current: DataFrame, baselines: DataFrame) -> DataFrame:
    """One row per profiled dataset with its status and four sorted change lists."""
    diff = schema_diff(current, baselines)
    datasets = current.select("dataset").distinct()
    has_base = baselines.select("dataset").distinct().withColumn("_has_base", F.lit(True))

    def names(kind):
        return F.sort_array(F.collect_list(F.when(F.col("change") == kind, F.col("column"))))

    def pairs(kind, cast):
        item = F.struct(F.col("column"), F.col("from").cast(cast).alias("from"), F.col("to").cast(cast).alias("to"))
        return F.sort_array(F.collect_list(F.when(F.col("change") == kind, item)))

    lists = diff.groupBy("dataset").agg(
        names("added").alias("added_columns"),
        names("removed").alias("removed_columns"),
        pairs("type", "string").alias("type_changes"),
        pairs("nullability", "boolean").alias("nullability_changes"),
        F.count(F.lit(1)).alias("_changes"),
    )
    joined = datasets.join(has_base, "dataset", "left").join(lists, "dataset", "left")
    status = (
        F.when(F.col("_has_base").isNull(), F.lit("baseline_created"))
        .when(F.coalesce(F.col("_changes"), F.lit(0)) > 0, F.lit("drift_detected"))
        .otherwise(F.lit("no_drift"))
    )
    empty_names = F.array().cast("array<string>")
    empty_types = F.array().cast("array<struct<column:string,from:string,to:string>>")
    empty_nulls = F.array().cast("array<struct<column:string,from:boolean,to:boolean>>")
    return joined.select(
        "dataset",
        status.alias("status"),
        (status == F.lit("drift_detected")).alias("drift_detected"),
        F.coalesce("added_columns", empty_names).alias("added_columns"),
        F.coalesce("removed_columns", empty_names).alias("removed_columns"),
        F.coalesce("type_changes", empty_types).alias("type_changes"),
        F.coalesce("nullability_changes", empty_nulls).alias("nullability_changes"),
    )


def drift_highlights(current: DataFrame, baselines: DataFrame) -> DataFrame:
    """Changed column names of drifted datasets, one row per dataset and change kind."""
    diff = schema_diff(current, baselines)
    return diff.groupBy("dataset", "change").agg(F.sort_array(F.collect_list("column")).alias("columns"))


def new_baselines(current: DataFrame, baselines: DataFrame) -> DataFrame:
    """The stored baselines plus the current profile of every dataset that has none."""
    fresh = current.join(baselines.select("dataset").distinct(), "dataset", "left_anti")
    return baselines.select(*PROFILE_SCHEMA.fieldNames()).unionByName(fresh.select(*PROFILE_SCHEMA.fieldNames()))


def accepted_baselines(current: DataFrame, baselines: DataFrame) -> DataFrame:
    """The current profiles, and the stored baselines of all datasets that aren't among them."""
    others = baselines.join(current.select("dataset").distinct(), "dataset", "left_anti")
    return current.unionByName(others.select(*PROFILE_SCHEMA.fieldNames()))


def drift_gate(report: DataFrame) -> DataFrame:
    """``dataset, status, load_allowed``: the load is allowed only when no dataset drifted."""
    # One row per dataset, so the window spans three rows.
    blocked = F.max(F.col("drift_detected").cast("int")).over(Window.partitionBy(F.lit(0)))
    return report.select("dataset", "status", (blocked == 0).alias("load_allowed"))
