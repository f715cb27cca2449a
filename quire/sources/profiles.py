"""Schema baselines kept as one JSON file per dataset (``<dataset>.schema.json``).

Each file holds a JSON array of ``{"name", "type", "nullable"}`` objects whose type names are
those of an in-memory frame library. They are read with Spark's multi-line JSON reader and the
type names are mapped to Spark SQL names, so that such baselines compare with Spark profiles
without every column looking changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Frame type names and the Spark SQL type names they correspond to.
FRAME_TYPES = {
    "Int8": "tinyint",
    "Int16": "smallint",
    "Int32": "int",
    "Int64": "bigint",
    "UInt8": "smallint",
    "UInt16": "int",
    "UInt32": "bigint",
    "Float32": "float",
    "Float64": "double",
    "String": "string",
    "Utf8": "string",
    "Boolean": "boolean",
    "Date": "date",
}

_ENTRY = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("nullable", T.BooleanType()),
    ]
)


def spark_type_name(frame_type: Column) -> Column:
    """Map a frame type name to a Spark SQL type name; unknown names pass through lower-cased."""
    mapped = F.lit(None).cast("string")
    for frame, spark in FRAME_TYPES.items():
        mapped = F.when(frame_type == F.lit(frame), F.lit(spark)).otherwise(mapped)
    naive_time = frame_type.startswith("Datetime") & ~frame_type.contains("time_zone='") & ~frame_type.contains('time_zone="')
    zoned_time = frame_type.startswith("Datetime") & ~naive_time
    return (
        F.when(naive_time, F.lit("timestamp_ntz"))
        .when(zoned_time, F.lit("timestamp"))
        .otherwise(F.coalesce(mapped, F.lower(frame_type)))
    )


def read_profile_files(spark: SparkSession, folder: str, suffix: str = ".schema.json") -> DataFrame:
    """All ``<dataset><suffix>`` files of ``folder`` as ``dataset, name, type, nullable`` rows."""
    raw = spark.read.schema(_ENTRY).option("multiLine", "true").json(f"{folder.rstrip('/')}/*{suffix}")
    dataset = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)" + suffix.replace(".", r"\.") + "$", 1)
    return raw.select(dataset.alias("dataset"), "name", spark_type_name(F.col("type")).alias("type"), "nullable")
