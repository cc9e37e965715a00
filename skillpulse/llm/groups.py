"""Helpers for work on many groups: sorted runs inside tasks, and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sorted_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups, with the groups' edges, from batches sorted by integer keys."""
    rest: list[pa.RecordBatch] = []

    def edges_of(table: pa.Table) -> np.ndarray:
        columns = [table[k].to_numpy() for k in keys]
        new = np.zeros(max(0, len(table) - 1), bool)
        for c in columns:
            new |= c[1:] != c[:-1]
        return np.concatenate([[0], np.flatnonzero(new) + 1, [len(table)]])

    for batch in batches:
        if not len(batch):
            continue
        if rest and all(rest[0][k][0].as_py() == batch[k][len(batch) - 1].as_py() for k in keys):
            rest.append(batch)  # still one group
            continue
        table = pa.Table.from_batches([*rest, batch])
        edges = edges_of(table)
        if len(edges) > 2:
            yield table.slice(0, edges[-2]), edges[:-1]
        rest = table.slice(edges[-2]).combine_chunks().to_batches()
    if rest:
        table = pa.Table.from_batches(rest)
        yield table, edges_of(table)


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest id reachable from each linked id: ``id, component``.

    Every round points each id at its lowest neighbour and merges the two, which at least
    halves the ids that still have links, until none are left. The rounds' pointers are then
    followed one after the other.
    """
    links = links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a < b").distinct().checkpoint()
    steps: list[DataFrame] = []
    while not links.isEmpty():
        lowest = (
            links.select(F.col("b").alias("id"), F.col("a").alias("to"))
            .unionByName(links.select(F.col("a").alias("id"), F.col("a").alias("to")))
            .groupBy("id").agg(F.min("to").alias("to")).checkpoint()
        )
        steps.append(lowest)
        links = (
            links.join(lowest.withColumnRenamed("id", "a"), "a").select(F.col("to").alias("a"), "b")
            .join(lowest.withColumnRenamed("id", "b"), "b").select("a", F.col("to").alias("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct().checkpoint()
        )
    if not steps:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = steps[0].withColumnRenamed("to", "component")
    for step in steps[1:]:
        later = step.select(F.col("id").alias("component"), F.col("to").alias("_to"))
        found = found.join(later, "component", "left").select("id", F.coalesce("_to", "component").alias("component"))
    return found
