"""Placing rows in a hierarchical weighted hash tree of regions, racks and shards.

A row descends from the root to a shard. At each level every child draws a number from the
hash of the row's key and the child's name, divided by the child's weight, and the lowest
draw wins. So a child receives rows in proportion to its weight, and a change of weights
moves rows only into or out of the subtrees whose weights changed. Capacity that is added as
a region of its own therefore takes rows from everywhere and moves none between old shards.

Defined results: null keys are placed like any other value, all in one shard; repeated rows go
to the same shard and get slots of their own; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Groups that the rows of a shard are numbered in, so that no task numbers a whole shard.
SLOT_GROUPS = 1024


@dataclass(frozen=True)
class Shard:
    region: str
    rack: str
    shard: int
    weight: float = 1.0


def topology(shards: int, per_rack: int = 4, racks_per_region: int = 2) -> list[Shard]:
    """Full regions of equal shards; those left over form regions of one shard each.

    With that, one more shard than a whole number of regions takes rows only into itself.
    """
    full = shards - shards % (per_rack * racks_per_region)
    tree = [Shard(f"region-{i // (per_rack * racks_per_region)}", f"rack-{i // per_rack}", i) for i in range(full)]
    return tree + [Shard(f"region-of-{i}", f"rack-of-{i}", i) for i in range(full, shards)]


def _children(tree: list[Shard]) -> dict[str, dict[str, float]]:
    """The children of each node by name, with the summed weight of their shards."""
    nodes: dict[str, dict[str, float]] = {}
    for s in tree:
        if not s.weight > 0:
            raise ValueError(f"shard {s.shard} needs a weight above 0")
        path = ["", s.region, f"{s.region}/{s.rack}", str(s.shard)]
        for parent, child in zip(path, path[1:], strict=False):
            below = nodes.setdefault(parent, {})
            below[child] = below.get(child, 0.0) + s.weight
    return nodes


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard that a key belongs to."""
    nodes = _children(tree)
    table = F.create_map(*[
        x for parent, below in nodes.items()
        for x in (F.lit(parent), F.array(*[F.struct(F.lit(c).alias("name"), F.lit(w).alias("weight")) for c, w in below.items()]))
    ])

    def draw(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + F.lit(1)) / F.lit(float(2**53))
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["name"].alias("name"))

    node = F.lit("")
    for _ in ("region", "rack", "shard"):
        node = F.array_min(F.transform(table[node], draw))["name"]
    return node.cast("int")


def number_rows(placed: DataFrame, group: str, key: str, out: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 without gaps, in many small parts per group."""
    placed = placed.withColumn("_part", F.pmod(F.xxhash64(F.col(key), F.lit(out)), F.lit(SLOT_GROUPS)))
    counts = placed.groupBy(group, "_part").agg(F.count("*").alias("_n"))
    upto = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # at most SLOT_GROUPS rows for each group
    before = counts.select(F.col(group), F.col("_part"), F.coalesce(F.sum("_n").over(upto), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy(group, "_part").orderBy(key))
    return (
        placed.withColumn("_own", own)
        .join(F.broadcast(before), [group, "_part"])
        .withColumn(out, (F.col("_before") + F.col("_own") - 1).cast("long"))
        .drop("_part", "_own", "_before")
    )


def assign_shards(docs: DataFrame, tree: list[Shard], grown: list[Shard], key: str = "doc_id", text: str = "text") -> DataFrame:
    """The shard and slot of every document, and its shard after the tree has grown.

    Returns ``key, size, text_crc32, law, shard, slot, grown_shard``. The size is the text's
    UTF-8 bytes plus 1; a null text has a size of 1 and the checksum of an empty one.
    """
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    placed = docs.select(
        F.col(key),
        (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col(key), tree).alias("shard"),
        shard_of(F.col(key), grown).alias("grown_shard"),
    )
    return number_rows(placed, "shard", key).select(key, "size", "text_crc32", "law", "shard", "slot", "grown_shard")
