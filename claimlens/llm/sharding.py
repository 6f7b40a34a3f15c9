"""Place documents in shards by descending a weighted tree of regions, racks and shards.

At each level every child draws a number from the document's key and the
child's name, scaled by the child's weight, and the lowest draw wins. A draw
depends on nothing else, so a change of one weight moves documents only into
or out of the subtree that has it.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts in which each shard's documents are numbered.
NUMBERING_PARTS = 4096


@dataclass(frozen=True)
class ShardTree:
    """Regions hold racks, racks hold numbered shards, and each shard has a weight."""

    regions: Mapping[str, Mapping[str, Mapping[int, float]]]

    @classmethod
    def even(cls, shards: int, regions: int = 2, racks: int = 2) -> ShardTree:
        """``shards`` equal shards dealt in turn to the racks of each region."""
        tree: dict[str, dict[str, dict[int, float]]] = {}
        for shard in range(shards):
            rack = shard % (regions * racks)
            tree.setdefault(f"region-{rack % regions}", {}).setdefault(f"rack-{rack // regions}", {})[shard] = 1.0
        return cls(tree)

    def grown(self, region: str, shard: int, weight: float = 1.0) -> ShardTree:
        """Add a shard in a region of its own, so that documents move only into it."""
        if region in self.regions:
            raise ValueError(f"{region} exists already; its other shards would gain documents too")
        return ShardTree({**self.regions, region: {"rack-0": {shard: weight}}})

    def levels(self) -> list[dict[str, list[tuple[str, float]]]]:
        """For each level, the weighted children of every node, by the node's path."""
        top: dict[str, list[tuple[str, float]]] = {"": []}
        middle: dict[str, list[tuple[str, float]]] = {}
        low: dict[str, list[tuple[str, float]]] = {}
        for region, racks in self.regions.items():
            top[""].append((region, sum(w for shards in racks.values() for w in shards.values())))
            middle[region] = [(f"{region}/{rack}", sum(shards.values())) for rack, shards in racks.items()]
            for rack, shards in racks.items():
                low[f"{region}/{rack}"] = [(f"{region}/{rack}/{shard}", weight) for shard, weight in shards.items()]
        return [top, middle, low]


def shard_of(key: Column, tree: ShardTree, seed: int = 5) -> Column:
    """The shard number of a key. Equal keys share a shard; NULL is a key like any other."""
    node = F.lit("")
    for children in tree.levels():
        options = F.create_map(*(
            part
            for path, below in children.items()
            for part in (F.lit(path), F.array(*(F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight")) for name, weight in below if weight > 0)))
            if below
        ))
        node = F.array_min(F.transform(options[node], lambda child: F.struct(_clock(key, child, seed), child["name"].alias("name"))))["name"]
    return F.substring_index(node, "/", -1).cast("int")


def _clock(key: Column, child: Column, seed: int) -> Column:
    """An exponential waiting time: a child is first as often as its weight says."""
    draw = (F.shiftrightunsigned(F.xxhash64(key, child["name"], F.lit(seed)), 11) + 0.5) / F.lit(float(1 << 53))
    return (-F.ln(draw) / child["weight"]).alias("clock")


def number_in_shards(rows: DataFrame, order: list[str], shard_col: str = "shard", slot_col: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    A shard may hold more than one task can sort, so its rows are numbered in
    many parts, each starting where the parts before it end. ``order`` names
    the columns that tell rows apart; rows equal in all of them take
    neighbouring numbers.
    """
    parted = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(NUMBERING_PARTS)))
    counts = parted.groupBy(shard_col, "_part").agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(shard_col).orderBy("_part")) - F.col("_rows")
    starts = counts.select(shard_col, "_part", before.alias("_before"))
    own = F.row_number().over(Window.partitionBy(shard_col, "_part").orderBy(*order)) - 1
    numbered = parted.withColumn("_own", own).join(starts, [shard_col, "_part"])
    return numbered.withColumn(slot_col, (F.col("_before") + F.col("_own")).cast("long")).drop("_part", "_own", "_before")
