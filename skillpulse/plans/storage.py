"""Size of stored tables on disk, largest first, in readable units.

File sizes come from the ``binaryFile`` source with only its metadata columns selected,
so no file content is read; the listing runs as a Spark job over the table folders.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_UNITS = ("kB", "MB", "GB", "TB", "PB")


def pretty_size(num_bytes: Column) -> Column:
    """Readable size in the style of PostgreSQL's ``pg_size_pretty``.

    Below 10 kB the exact byte count; above, each unit is used while the value, rounded
    half up, stays below 10240 of it.
    """
    expr = F.when(num_bytes < 10 * 1024, F.concat(num_bytes.cast("string"), F.lit(" bytes")))
    shifted = F.shiftright(num_bytes, 9)
    for i, unit in enumerate(_UNITS):
        value = shifted if i == 0 else F.shiftright(shifted, 10 * i)
        half = F.shiftright(value + 1, 1)
        if i < len(_UNITS) - 1:
            expr = expr.when(value < 20 * 1024 - 1, F.concat(half.cast("string"), F.lit(f" {unit}")))
        else:
            expr = expr.otherwise(F.concat(half.cast("string"), F.lit(f" {unit}")))
    return expr


def storage_report(spark: SparkSession, table_paths: Mapping[str, str]) -> DataFrame:
    """``table_name, bytes, size`` for each table folder or file, largest first."""
    if not table_paths:
        return spark.createDataFrame([], "table_name string, bytes bigint, size string")
    parts = [
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        .select(F.lit(name).alias("table_name"), F.col("length"))
        for name, path in table_paths.items()
    ]
    files = parts[0]
    for p in parts[1:]:
        files = files.unionByName(p)
    sizes = files.groupBy("table_name").agg(F.sum("length").cast("bigint").alias("bytes"))
    return sizes.select("table_name", "bytes", pretty_size(F.col("bytes")).alias("size")
                        ).orderBy(F.desc("bytes"), "table_name")
