"""Readers for the landed inputs and stored tables kept as Parquet.

Each reader casts to the declared schema so that later operators see one set of types
(counts widen to BIGINT), and Parquet column pruning and filter pushdown still apply:
the casts sit in a projection above the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpulse import schemas
from skillpulse.session import has_checkpoint_dir


def conform_types(df: DataFrame, table: str) -> DataFrame:
    """Project ``df`` onto the declared columns of ``table``, casting each one."""
    target = schemas.struct(table)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet table (a file or a partitioned folder) with its declared types."""
    return conform_types(spark.read.parquet(path), table)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` checkpointed and, when it holds at most ``max_rows`` rows, marked for broadcast.

    For join sides whose size the optimizer cannot estimate (a selective filter or a
    ``HAVING``-like condition over a large input): the side is computed once, counted,
    and broadcast only under the bound; above it the join stays a shuffle join.
    """
    if not has_checkpoint_dir(df.sparkSession):
        return df
    checked = df.checkpoint()
    if checked.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(checked)
    return checked


def table_path(root: str, table: str) -> str:
    """Path of a single-file table under a folder of landed tables."""
    return f"{root.rstrip('/')}/{table}.parquet"


def load(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read ``table`` from a folder of landed ``<table>.parquet`` files."""
    return read_table(spark, table_path(root, table), table)
