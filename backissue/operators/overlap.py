"""Member co-occurrence counts and set similarity joins.

Identical sets are deduplicated before pairs are generated, and items are never paired just because
they share a frequent member. The cost is therefore independent of the number of items per member.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backissue.operators.joins import lookup_join
from backissue.operators.keyed import top_per_key
from backissue.session import checkpoint, spool

# A member is rare if it occurs in at most this many distinct sets, and frequent otherwise.
_MAX_SETS_OF_RARE_MEMBER = 32

# Up to this many frequent members, enumerating subsets is cheaper than pairwise comparison.
_MAX_ENUMERATED_CORE_SIZE = 10
_PROBES_PER_SALT = 200

# Rows that would produce more pairs than this are repartitioned before they are exploded.
_LONG_TAIL = 100


def count_member_pairs(sets: DataFrame) -> DataFrame:
    """Count co-occurrences (``n_both``) of members ``a`` < ``b`` in one column of sorted arrays."""
    set_counts = (
        sets.toDF("members").where("array_size(members) > 1").groupBy("members").count()
    )
    suffixes = set_counts.selectExpr(
        "*", "posexplode(members) AS (position, a)"
    ).selectExpr(
        "count", "a", "slice(members, position + 2, array_size(members)) AS tail"
    )
    is_long = F.array_size("tail") > _LONG_TAIL
    rebalanced = suffixes.where(~is_long).union(
        suffixes.where(is_long).repartition("a", "tail")
    )
    pairs = rebalanced.selectExpr("count", "a", "explode(tail) AS b")
    return pairs.groupBy("a", "b").agg(F.sum("count").alias("n_both"))


def find_most_similar(items: DataFrame, n: int) -> DataFrame:
    """Return each item's exact top ``n`` neighbours with a Jaccard similarity of at least 0.5.

    ``items`` has an id and an array of distinct members. The result has ``item``, ``other``,
    ``n_shared`` and ``similarity``. Ties are broken arbitrarily.
    """
    # Hash members to 64-bit integers, which compare much faster than strings.
    hashed_members = (
        "sort_array(transform(members, member -> xxhash64(member))) AS members"
    )
    items = checkpoint(items.toDF("item", "members").selectExpr("item", hashed_members))
    # Keep n + 1 to allow for a self-match. Further items with the same set would only tie.
    representatives = top_per_key(items, ["members"], ["item"], n + 1).groupBy(
        "members"
    )
    sets, _ = spool(
        representatives.agg(
            F.expr("min(item) AS name"),
            F.expr("sort_array(collect_list(item)) AS items"),
        )
    )

    other_sets = sets.toDF("other_members", "other_name", "others")
    candidates = find_candidate_pairs(sets, n + 1).join(sets.drop("items"), "name")
    scored = (
        candidates.join(other_sets, "other_name")
        .selectExpr(
            "*",
            "bigint(array_size(array_intersect(members, other_members))) AS n_shared",
        )
        .selectExpr(
            "*",
            "n_shared / (size(members) + size(other_members) - n_shared) similarity",
        )
        .where("similarity >= 0.5")
    )
    top_matches = top_per_key(
        scored, ["name"], [F.desc("similarity"), "other_name"], n + 1
    )
    ranked_sets_sql = (
        "sort_array(collect_list(struct(seq_no, others, n_shared, similarity)))"
    )
    scored_items_sql = (
        "transform(set.others, other -> struct(other, set.n_shared, set.similarity))"
    )
    matches_by_set = top_matches.groupBy("name", "members").agg(
        F.expr(
            f"slice(flatten(transform({ranked_sets_sql}, set -> {scored_items_sql})), 1, {n + 1}) AS offers"
        )
    )
    top_n_sql = f"inline(slice(filter(offers, offer -> offer.other != item), 1, {n}))"
    return lookup_join(items, matches_by_set, "members", spread_by="item").selectExpr(
        "item", top_n_sql
    )


def find_candidate_pairs(sets: DataFrame, n: int) -> DataFrame:
    """Return ``name``, ``other_name`` pairs covering each set's top ``n`` matches and itself.

    Uses prefix filtering: with members sorted by ascending frequency, two similar sets have their
    first common member in the first half of each. If that member is rare, its few sets are joined
    directly. Otherwise the two overlap only in their frequent members, their *cores*. Among sets
    with the same subset of a core, the ``n`` smallest are the most similar, so the rest are pruned.
    """
    postings = sets.selectExpr("name", "explode(members) AS member")
    with_frequencies = lookup_join(
        postings, postings.groupBy("member").count(), "member", spread_by="name"
    )
    sorted_sets, _ = spool(
        with_frequencies.groupBy("name").agg(
            F.expr("sort_array(collect_list(struct(count, member))).member AS members"),
            F.expr("int(count(*)) AS size"),
            F.expr(f"int(count_if(count <= {_MAX_SETS_OF_RARE_MEMBER})) AS n_rare"),
        )
    )
    rare_postings = (
        _explode_prefixes(sorted_sets)
        .where("position < n_rare")
        .select("member", "name", "size", "position")
    )
    rare_pairs = _apply_positional_filter(
        rare_postings.join(_rename_as_other(rare_postings).hint("merge"), "member")
    )
    cores = sorted_sets.where("2 * n_rare <= size").selectExpr(
        "*",
        "slice(members, n_rare + 1, size) AS core",
        f"size - n_rare > {_MAX_ENUMERATED_CORE_SIZE} AS is_wide",
    )
    pairs = rare_pairs.union(_match_narrow_cores(cores, n)).union(
        _match_wide_cores(cores, n)
    )
    return pairs.distinct()


def _match_narrow_cores(cores: DataFrame, n: int) -> DataFrame:
    """Join narrow cores on each common subset that covers at least half of both sets."""
    masks = cores.where("NOT is_wide").selectExpr(
        "*", "explode(sequence(1, shiftleft(1, size - n_rare) - 1)) AS mask"
    )
    subsets = masks.where("2 * bit_count(mask) >= size").selectExpr(
        "xxhash64(filter(core, (member, i) -> getbit(mask, i) = 1)) AS subset",
        "name",
        "size",
        "bit_count(mask) AS n_shared",
    )
    # The planner estimates exploded rows at the size of their input and might broadcast them.
    subsets, _ = spool(subsets)
    smallest_sets = top_per_key(subsets, ["subset"], ["size", "name"], n).drop(
        "n_shared"
    )
    pairs = lookup_join(
        subsets, _rename_as_other(smallest_sets), "subset", spread_by="name"
    )
    return pairs.where("3 * n_shared >= size + other_size").select("name", "other_name")


def _match_wide_cores(cores: DataFrame, n: int) -> DataFrame:
    """Pair cores too wide for subset enumeration with each distinct core that could be similar."""
    cores = cores.where(
        2 * (F.col("size") - F.col("n_rare")) > _MAX_ENUMERATED_CORE_SIZE
    )

    def build_join_keys(df: DataFrame, wide_flags_sql: str) -> DataFrame:
        frequent_postings = (
            _explode_prefixes(df)
            .where("position >= n_rare")
            .selectExpr("*", f"explode({wide_flags_sql}) wide")
        )
        return frequent_postings.selectExpr(
            "xxhash64(member, wide) AS key", "name", "size", "position"
        )

    smallest_sets, _ = spool(
        build_join_keys(
            top_per_key(cores, ["core"], ["size", "name"], n), "array(is_wide)"
        )
    )
    probes = build_join_keys(cores, "if(is_wide, array(true, false), array(true))")
    other_sets = _rename_as_other(smallest_sets)
    return _apply_positional_filter(
        lookup_join(
            probes, other_sets, "key", spread_by="name", rows_per_salt=_PROBES_PER_SALT
        )
    )


def _explode_prefixes(sorted_sets: DataFrame) -> DataFrame:
    prefix = "slice(members, 1, int(size / 2) + 1)"
    return sorted_sets.selectExpr("*", f"posexplode({prefix}) AS (position, member)")


def _rename_as_other(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"other_{name}" for name in ("name", "size", "position")}
    )


def _apply_positional_filter(pairs: DataFrame) -> DataFrame:
    """Prune pairs by bounding their overlap with the shorter suffix from the first common member."""
    max_overlap = "least(size - position, other_size - other_position)"
    return pairs.where(f"3 * {max_overlap} >= size + other_size").select(
        "name", "other_name"
    )
