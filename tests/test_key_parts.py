"""Merging into tables that are split by their key."""

from pyspark.sql import functions as F

from quire.operators.merge import upsert
from quire.session import configure
from quire.sources.parts import held_parts, merge_parts, read_parts, write_parts
from quire.sources.store import TableStore

SCHEMA = "id long, name string, town string"


def test_a_small_merge_leaves_the_other_parts_alone(spark, scratch_dir):
    configure(spark)
    store = TableStore(spark, scratch_dir)
    table = spark.range(5000).select("id", F.concat(F.lit("n"), "id").alias("name"), F.lit("x").alias("town"))
    assert len(write_parts(store, "t", table, ["id"], 50)) == 50
    before = held_parts(store, "t")
    # Ten rows for eight keys; of a repeated key the last row counts.
    rows = [(i * 600, f"new{i}", None, i) for i in range(8)] + [(600, "last", "y", 9), (9999, "added", None, 10)]
    source = spark.createDataFrame(rows, f"{SCHEMA}, at int")
    expected = sorted(map(tuple, upsert(table, source, ["id"], order="at").collect()))
    touched = merge_parts(store, "t", source, ["id"], "at", 50)
    after = held_parts(TableStore(spark, scratch_dir), "t")
    assert 1 <= len(touched) <= 9 and {part for part in after if after[part] != before[part]} == set(touched)
    found = read_parts(TableStore(spark, scratch_dir), "t")
    assert found.columns == table.columns and sorted(map(tuple, found.collect())) == expected
    merge_parts(store, "t", source, ["id"], "at", 50)
    assert sorted(map(tuple, read_parts(store, "t").collect())) == expected


def test_merges_into_empty_parts_and_of_no_rows(spark, scratch_dir):
    configure(spark)
    store = TableStore(spark, scratch_dir)
    nothing = spark.createDataFrame([], SCHEMA)
    assert write_parts(store, "t", nothing, ["id"], 4) == []
    source = spark.createDataFrame([(1, "a", None, 0)], f"{SCHEMA}, at int")
    assert merge_parts(store, "t", source.limit(0), ["id"], "at", 4) == []
    merge_parts(store, "t", source, ["id"], "at", 4)
    merge_parts(store, "t", source.withColumns({"id": F.lit(2).cast("long"), "town": F.lit("z")}), ["id"], "at", 4, ["town"])
    merge_parts(store, "t", source.withColumns({"name": F.lit("b"), "town": F.lit("z")}), ["id"], "at", 4, ["town"])
    assert sorted(map(tuple, read_parts(store, "t").collect())) == [(1, "a", "z"), (2, "a", "z")]
