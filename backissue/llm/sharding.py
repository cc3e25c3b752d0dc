"""Assign rows to shards by traversing a weighted tree of regions, racks and shards.

Each level uses weighted rendezvous hashing: every child gets an exponential score from the row's
key and its own name, scaled by its subtree's weight, and the highest score wins (Weil, Brandt,
Miller and Maltzahn, "CRUSH", 2006). A score does not depend on the other children, so a row never
moves between two subtrees whose weights are both unchanged.
"""

import json
import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backissue.llm.scratch import stored
from backissue.operators.ordered import OrderedGroups

_CHILDREN_TYPE = "array<array<struct<node: int, name: string, weight: double>>>"


class Shard(NamedTuple):
    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_topology(
    n_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards, filling racks sequentially.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region
    also moves some rows to the other shards there, which lose just as many to the new shard.
    """
    racks = [number // shards_per_rack for number in range(n_shards)]
    return [
        Shard(number, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for number, rack in enumerate(racks)
    ]


def shard_for_key(key: Column | str, shards: Sequence[Shard]) -> Column:
    """Return the key's shard number. Equal keys map to the same shard, as do all null keys."""
    node = F.lit(0)
    for level in _build_tree_levels(shards):
        children = F.from_json(F.lit(json.dumps(level)), _CHILDREN_TYPE)[node]
        scores = F.transform(
            children,
            lambda child: F.struct(_rendezvous_score(key, child), child["node"]),
        )
        node = F.array_max(scores)["node"]
    return node


def assign_shards(
    df: DataFrame, shards: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a gapless 0-based index within the shard in key order.

    Existing columns with those names are replaced. Null keys sort first, and rows with equal keys
    get consecutive slots. Slots are computed over equal-sized ranges, never in one task per shard.
    """
    input_df = df.drop("shard", "slot")
    sharded_df = input_df.select(
        F.struct("*").alias("row"),
        shard_for_key(input_df[key], shards).alias("shard"),
        input_df[key].alias("key"),
        F.monotonically_increasing_id().alias("copy"),
    )
    with stored(sharded_df) as materialized:
        ranges = OrderedGroups.of(materialized.rows, ["shard"], ["key", "copy"])
    numbered_df = ranges.scan(running={"n_rows": "1"}).rows
    return numbered_df.select("row.*", "shard", (F.col("n_rows") - 1).alias("slot"))


def _rendezvous_score(key: Column | str, child: Column) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 1) / float(
        2**53
    )
    return F.log(uniform) / child["weight"]


def _build_tree_levels(shards: Sequence[Shard]) -> list[list[list[dict]]]:
    """Return each level's child lists, indexed by parent node number."""
    if len({shard.number for shard in shards}) < len(shards):
        raise ValueError("Each shard needs a number of its own.")
    if not all(0 <= shard.weight < math.inf for shard in shards):
        raise ValueError("Weights must be finite and not negative.")
    leaves = {(s.region, s.rack, s.number): s.weight for s in shards if s.weight}
    if not leaves:
        raise ValueError("At least one shard needs a positive weight.")

    levels, parents = [], [()]
    for depth in (1, 2, 3):
        weights = Counter()
        for path, weight in leaves.items():
            weights[path[:depth]] += weight
        children = defaultdict(list)
        for index, (path, weight) in enumerate(weights.items()):
            node = path[-1] if path in leaves else index
            children[path[:-1]].append(
                {"node": node, "name": json.dumps(path), "weight": weight}
            )
        levels.append([children[parent] for parent in parents])
        parents = list(weights)
    return levels
