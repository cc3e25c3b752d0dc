"""Groups of documents that an exact n-gram Jaccard join connects, found with signature trees.

One tree over a whole corpus would prune nothing, because the OR of many unrelated signatures has
every bit set. So there is a forest:

1. Equal sets are merged. The others get a tree by their rarest shared shingles, and trees that
   have such a shingle in common are neighbours. Similar sets are always in one tree or in two
   neighbours.
2. A tree is cut into branches of bounded size. A task traverses one branch against itself, together
   with the tree's most central set, its *anchor*. A crowd of near copies is thereby connected in
   linear time, and its pairs are never listed.
3. The top levels are traversed with joins: root against root, branch against root, branch against
   branch. A task traverses each pair of branches that is left.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from backissue.llm.blocks import BLOCK_BYTES
from backissue.llm.scratch import materialize, stored
from backissue.llm.shingles import build_shingle_sets
from backissue.llm.signature_tree import (
    Nodes,
    link_similar_sets,
    may_link_sql,
    merged_sql,
)
from backissue.operators.graph import connected_components
from backissue.operators.joins import lookup_join

_NODE = pa.struct(
    {"bitmap": pa.list_(pa.int64()), **dict.fromkeys(Nodes._fields[1:], pa.int64())}
)
_MEMBER = pa.struct(
    {
        "shared": pa.binary(),
        **dict.fromkeys(["set_id", "size", "n_unmet", "label"], pa.int64()),
    }
)
# A branch is saved in two halves: the sets that are connected to the anchor, and the others.
_BRANCHES = pa.schema(
    {
        "tree": pa.int64(),
        "anchored": pa.bool_(),
        "branch": pa.int64(),
        "node": _NODE,
        "members": pa.list_(_MEMBER),
    }
)
_HALF = ["tree", "anchored"]
_BYTES_PER_SET = 8192


def cluster_near_duplicates(
    docs: DataFrame,
    n_words: int = 5,
    min_percent: int = 80,
    sets_per_branch: int = 128,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Each row's ``doc_id``, ``n_shingles`` and ``component_id``, the least id that links reach.

    A document's set has its distinct runs of ``n_words`` words, split at ASCII white space with A
    to Z lower-cased; a shorter text is one shingle. Two documents link if their intersection is at
    least ``min_percent`` of their union, ties included. A null or blank text has an empty set and
    links with nothing. A repeated row is returned again, and a row without an id is left out.
    """
    if n_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "A shingle needs a word, and the similarity must be from 1 to 100%."
        )
    sets = build_shingle_sets(
        docs.where("doc_id IS NOT NULL"), n_words, min_percent, block_bytes
    )
    merged = (
        F.first(name).alias(name) for name in ("size", "shared", "prefix", "centrality")
    )
    candidates = sets.where("digest IS NOT NULL").groupBy("digest")
    distinct = materialize(
        candidates.agg(F.min("doc_id").alias("set_id"), *merged)
    ).rows

    with (
        stored(_assign_trees(distinct)) as planted,
        stored(
            _build_branches(distinct, planted.rows, min_percent, sets_per_branch)
        ) as branches,
    ):
        inside = branches.rows.selectExpr(
            "inline(arrays_zip(members.set_id, members.label))"
        )
        pairs = _find_branch_pairs(
            branches.rows, _find_tree_pairs(planted.rows), min_percent
        )
        links = _to_star_edges(_links_between(pairs, min_percent).union(inside))
        components = connected_components(
            planted.rows.selectExpr("set_id AS node"), links
        )

    groups = distinct.join(components, F.expr("set_id = node"), "left")
    groups = materialize(
        groups.selectExpr("digest", "nvl(group_id, set_id) AS component_id")
    ).rows
    sizes = sets.selectExpr("doc_id", "size AS n_shingles", "digest")
    alone = sizes.where("digest IS NULL").withColumn("component_id", F.col("doc_id"))
    grouped = lookup_join(
        sizes.where("digest IS NOT NULL"), groups, "digest", spread_by="doc_id"
    )
    return alone.unionByName(grouped).drop("digest")


def _assign_trees(distinct: DataFrame) -> DataFrame:
    """The sets that share a prefix shingle with another; their ``tree`` is the least such set.

    The ``n_unmet`` shingles that come before the first such one are in no similar set.
    """
    postings = distinct.selectExpr("*", "posexplode(prefix) AS (position, shingle)")
    holders = postings.groupBy("shingle").agg(
        F.expr("min(set_id) AS tree"), F.expr("count(*) n")
    )
    met = lookup_join(postings, holders.where("n > 1"), "shingle", spread_by="set_id")
    return met.groupBy("set_id", "size", "centrality").agg(
        F.min("tree").alias("tree"),
        F.min("position").alias("n_unmet"),
        F.collect_list("shingle").alias("prefix"),
    )


def _find_tree_pairs(planted: DataFrame) -> DataFrame:
    """Each tree with itself, and with every later tree that has one of its prefix shingles."""
    held = planted.select(F.explode("prefix"), "tree").distinct()
    others = held.toDF("shingle", "b_tree").hint("merge")
    met = held.toDF("shingle", "a_tree").join(others, "shingle")
    return met.where("a_tree <= b_tree").drop("shingle").distinct()


def _build_branches(
    distinct: DataFrame, planted: DataFrame, percent: int, sets_per_branch: int
) -> DataFrame:
    """Traverse each branch against itself. A long set counts as several."""
    trees = planted.groupBy("tree").agg(
        F.expr("max(struct(centrality, set_id)).set_id AS anchor"),
        F.expr(
            f"ceil(sum(greatest(8 * size / {_BYTES_PER_SET}, 1)) / {sets_per_branch}) AS n"
        ),
    )
    members = lookup_join(
        planted.select("set_id", "tree", "n_unmet"), trees, "tree", spread_by="set_id"
    )
    own = "if(set_id = anchor, sequence(0, n - 1), array(pmod(xxhash64(set_id), n)))"
    filled = members.join(distinct.select("set_id", "size", "shared"), "set_id")
    dealt = filled.selectExpr("*", f"explode({own}) AS branch")

    def traverse(rows: pa.Table) -> pa.Table:
        sets, leaves = _build_signatures(rows, percent)
        ids = rows["set_id"].to_numpy()
        tree, branch, anchor = (
            rows[name][0].as_py() for name in ("tree", "branch", "anchor")
        )
        first = np.argmax(ids == anchor)
        labels = link_similar_sets(
            sets, leaves, percent, ids, np.arange(len(ids)), first
        )
        is_anchored = labels == labels[first]
        rows = rows.append_column("label", [np.where(is_anchored, anchor, labels)])

        halves = []
        for anchored in set(is_anchored.tolist()):
            own = is_anchored == anchored
            bitmap, *bounds = (
                field[0] for field in leaves.only(own).merged(np.zeros(1, int))
            )
            members = rows.select(_MEMBER.names).filter(own).to_pylist()
            halves.append(
                (tree, anchored, branch, (bitmap.view(np.int64), *bounds), members)
            )
        return pa.table(list(map(list, zip(*halves))), schema=_BRANCHES)

    return dealt.groupBy("tree", "branch").applyInArrow(
        traverse, from_arrow_schema(_BRANCHES)
    )


def _find_branch_pairs(
    branches: DataFrame, neighbours: DataFrame, percent: int
) -> DataFrame:
    """The members of those pairs of branches that the bounds of the top levels do not rule out."""
    roots = branches.groupBy(_HALF).agg(
        F.expr(f"{merged_sql('node')} AS node"), F.expr("max(branch) AS last_branch")
    )
    may_link = may_link_sql("a_node", "b_node", percent)

    def joined(
        pairs: DataFrame, side: str, table: DataFrame, key: list[str]
    ) -> DataFrame:
        sided = table.toDF(*(f"{side}_{name}" for name in table.columns))
        return pairs.join(sided.hint("merge"), [f"{side}_{name}" for name in key])

    pairs = joined(joined(neighbours, "a", roots, ["tree"]), "b", roots, ["tree"])
    # Within one tree, the anchored sets are connected and each branch has met itself.
    pairs = pairs.where(may_link).where(
        "a_tree != b_tree OR NOT a_anchored AND b_last_branch > 0"
    )
    key = [*_HALF, "branch"]
    for side in "ab":
        children = F.explode(F.sequence(F.lit(0), f"{side}_last_branch"))
        pairs = pairs.drop(f"{side}_node").withColumn(f"{side}_branch", children)
        pairs = joined(pairs, side, branches.select(*key, "node"), key).where(may_link)
    is_new = "if(b_anchored, a_branch != b_branch, a_branch < b_branch)"
    pairs = pairs.where(f"a_tree != b_tree OR {is_new}")
    for side in "ba":
        pairs = joined(pairs, side, branches.select(*key, "members"), key)
    return pairs.select("a_members", "b_members")


def _links_between(pairs: DataFrame, percent: int) -> DataFrame:
    def traverse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(*batch.columns):
                rows = pa.Table.from_struct_array(
                    pa.concat_arrays([a.values, b.values])
                )
                before = rows["label"].to_numpy()
                origins = np.repeat([0, 1], [len(a), len(b)])
                after = link_similar_sets(
                    *_build_signatures(rows, percent), percent, before, origins
                )
                yield pa.record_batch({"source": before, "target": after}).filter(
                    before != after
                )

    return pairs.mapInArrow(traverse, "source long, target long")


def _to_star_edges(links: DataFrame) -> DataFrame:
    """Link each set straight to the least that it reaches in its partition, to save passes."""

    def shorten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if pairs := [np.column_stack(batch.columns) for batch in batches]:
            ids, ends = np.unique(np.concatenate(pairs), return_inverse=True)
            roots = np.arange(len(ids))
            while len(ends := ends[ends[:, 0] != ends[:, 1]]):
                np.minimum.at(roots, ends.max(axis=1), ends.min(axis=1))
                while (roots[roots] != roots).any():
                    roots = roots[roots]
                ends = roots[ends]
            yield pa.record_batch({"source": ids, "target": ids[roots]})

    return links.hint("rebalance", "target").mapInArrow(shorten, links.schema)


def _build_signatures(rows: pa.Table, percent: int) -> tuple[list[np.ndarray], Nodes]:
    sets = [np.frombuffer(shared, np.int64) for shared in rows["shared"].to_pylist()]
    return sets, Nodes.of_sets(
        sets, rows["size"].to_numpy(), rows["n_unmet"].to_numpy(), percent
    )
