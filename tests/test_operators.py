"""Tests for the skew-handling operators, compared with plain Python references on skewed data."""

import random
from collections import Counter
from itertools import accumulate, combinations, groupby
from statistics import median

import pytest
from pyspark.sql import functions as F

from backissue.operators.graph import connected_components, page_rank
from backissue.operators.hierarchy import build_ancestor_paths
from backissue.operators.joins import (
    lookup_join,
    filter_by_keys,
    split_by_bloom_filter,
    anti_join,
)
from backissue.operators.ordered import OrderedGroups, exact_medians
from backissue.operators.overlap import (
    find_candidate_pairs,
    count_member_pairs,
    find_most_similar,
)
from backissue.operators.periods import consecutive_runs
from tests.support import graphs
from tests.support.bounds import assert_most_similar
from tests.support.reading import group_by
from tests.support.tables import assert_same_rows, make_df, collect_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which about half of the rows have the key ``hot``."""
    rng = random.Random(1)
    return make_df(
        spark,
        key=[rng.choice(["hot", f"k{rng.randrange(200)}"]) for _ in range(4000)],
        place=rng.sample(range(-10_000, 10_000), 4000),
        value=[rng.choice([None, rng.randrange(500)]) for _ in range(4000)],
    )


def largest_partition_share(df):
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id()).collect())
    return max(sizes.values()) / sizes.total()


def make_graph(spark, nodes, edges):
    sources, targets = zip(*sorted(edges), strict=True)
    return make_df(spark, node=nodes), make_df(spark, source=sources, target=targets)


def test_scan_matches_window_and_splits_hot_key(skewed):
    expected = []
    for rows in group_by(
        sorted(collect_rows(skewed), key=lambda row: row["place"]), "key"
    ).values():
        values = [row["value"] for row in rows]
        sums = accumulate(value or 0 for value in values)
        for row, running_sum, previous in zip(
            rows, sums, [None, *values], strict=False
        ):
            expected.append(
                row | {"so_far": running_sum, "n": len(rows), "before": previous}
            )

    groups = OrderedGroups.of(skewed, ["key"], ["place"])
    scanned = groups.scan(
        running={"so_far": "nvl(value, 0)"},
        total={"n": "1"},
        previous={"before": "value"},
    )

    assert_same_rows(collect_rows(scanned.rows), expected)
    assert largest_partition_share(groups.rows) < 0.2


def test_medians_are_exact(skewed):
    groups = group_by(collect_rows(skewed.where("value IS NOT NULL")), "key")
    expected = [
        {"key": key, "median": float(median(row["value"] for row in rows))}
        for key, rows in groups.items()
    ]

    assert_same_rows(collect_rows(exact_medians(skewed, ["key"], "value")), expected)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_and_salts_hot_keys(spark, skewed, how):
    df = skewed.withColumn("key", F.expr("if(place % 3 = 0, null, key)"))
    lookup_df = make_df(
        spark, key=["hot", "hot", "k1", None], title=["a", "b", "c", "d"]
    )

    joined_df = lookup_join(
        df, lookup_df, "key", how, spread_by="place", rows_per_salt=10
    )

    assert_same_rows(
        collect_rows(joined_df), collect_rows(df.join(lookup_df, "key", how))
    )
    assert largest_partition_share(joined_df) < 0.25


@pytest.mark.usefixtures("no_broadcasts")
def test_bloom_filter_keeps_all_matches_with_few_false_positives(skewed):
    keys_df = skewed.where("place % 50 = 0").select("key", "value")
    matched_df = skewed.join(keys_df, keys_df.columns, "left_semi")

    candidates_df, rejected_df = split_by_bloom_filter(skewed, keys_df)

    assert candidates_df.count() + rejected_df.count() == skewed.count()
    assert candidates_df.dropna().count() == matched_df.count()
    assert_same_rows(
        collect_rows(filter_by_keys(skewed, keys_df, exactly=True)),
        collect_rows(matched_df),
    )
    assert anti_join(skewed, keys_df).count() == skewed.count() - matched_df.count()


def test_consecutive_runs_span_block_boundaries(spark):
    rng = random.Random(2)
    steps = {
        "full": set(range(-130, 200)),
        "borders": {-65, -64, -1, 0, 63, 65, 127, 128, 129},
        "random": {step for step in range(-100, 300) if rng.random() < 0.8},
    }
    expected = []
    for key, key_steps in steps.items():
        for _, indexed_steps in groupby(
            enumerate(sorted(key_steps)), lambda x: x[1] - x[0]
        ):
            run = [step for _, step in indexed_steps]
            expected.append({"key": key, "first_step": run[0], "last_step": run[-1]})
    keys, numbers = zip(
        *[(key, step) for key in steps for step in steps[key]] * 2, strict=True
    )

    runs_df = consecutive_runs(make_df(spark, key=keys, step=numbers), ["key"])

    assert_same_rows(collect_rows(runs_df), expected)


def test_ancestor_paths_reach_root_of_deep_hierarchy(spark):
    ids = [f"r{i}" for i in range(150)]
    rubrics_df = make_df(spark, id=ids, parent_id=[None, *ids[:-1]], title=ids)

    actual = {
        row.id: row.ids
        for row in build_ancestor_paths(rubrics_df).where("is_rooted").collect()
    }

    assert actual == {rubric_id: ids[i::-1] for i, rubric_id in enumerate(ids)}


def test_page_rank_with_hub_cycles_and_dangling_nodes(spark):
    rng = random.Random(4)
    nodes = [str(i) for i in range(120)]
    edges = {tuple(rng.sample(nodes[:100], 2)) for _ in range(150)}
    edges |= {(node, "0") for node in nodes[1:60]}

    ranks_df = page_rank(*make_graph(spark, nodes, edges), iterations=7)

    assert_same_rows(
        collect_rows(ranks_df), graphs.page_rank(nodes, edges, iterations=7)
    )


def test_connected_components_with_long_chain_star_and_isolated_nodes(spark):
    nodes = [f"{i:03}" for i in range(400)]
    edges = {(nodes[i], nodes[i + 1]) for i in range(250)} | {
        (n, "399") for n in nodes[300:]
    }

    components_df = connected_components(*make_graph(spark, nodes, edges))

    assert_same_rows(collect_rows(components_df), graphs.components(nodes, edges))


def test_member_pair_counts_are_exact_for_duplicate_and_large_sets(spark):
    sets = [list("abc")] * 50 + [
        list("bcdefgh"),
        ["a"],
        [],
        [f"{i:03}" for i in range(120)],
    ]
    expected = Counter(pair for members in sets for pair in combinations(members, 2))

    actual = count_member_pairs(make_df(spark, members=sets)).collect()

    assert {(a, b): n_both for a, b, n_both in actual} == expected


def collect_most_similar(spark, sets):
    df = make_df(
        spark, item=list(sets), members=[sorted(members) for members in sets.values()]
    )
    return collect_rows(find_most_similar(df, 5))


def test_most_similar_is_exact_when_all_sets_share_a_member(spark):
    rng = random.Random(5)
    sets = {
        f"i{i}": {"everywhere", *rng.sample("abcdefghijklmn", rng.randrange(15))}
        for i in range(400)
    }

    assert_most_similar(collect_most_similar(spark, sets), sets, min_share=1)


def test_most_similar_is_exact_for_large_sets(spark):
    rng = random.Random(6)
    members = [f"m{i}" for i in range(300)]
    base_sets = [rng.sample(members, rng.randrange(12, 60)) for _ in range(30)]
    sets = {
        f"i{i}": set(
            rng.sample(base_set, rng.randrange(len(base_set) // 2, len(base_set)))
        )
        for i, base_set in enumerate(base_sets * 6)
    }

    assert_most_similar(collect_most_similar(spark, sets), sets, min_share=1)


def test_most_similar_is_exact_for_many_overlapping_large_sets(spark):
    rng = random.Random(7)
    members = [f"m{i}" for i in range(60)]
    sets = {f"alike {i}": set(rng.sample(members, 40)) for i in range(500)}
    sets |= {f"nearly equal {i}": {*members[:40], f"own {i}"} for i in range(500)}

    assert_most_similar(collect_most_similar(spark, sets), sets, min_share=1)


@pytest.mark.parametrize(("n_hot", "n_own"), [(6, 3), (8, 4), (20, 10), (40, 1)])
def test_most_similar_handles_hot_members_without_pair_explosion(spark, n_hot, n_own):
    hot_members = [f"hot {i}" for i in range(n_hot)]
    unique_members = {i: [f"{i}/{j}" for j in range(n_own)] for i in range(300)}
    sets = {
        f"i{i}": {*hot_members, f"pair {i // 2}", *unique_members[i]}
        for i in unique_members
    }

    pairs_df = find_candidate_pairs(
        make_df(spark, name=list(sets), members=[*map(list, sets.values())]), 6
    )

    assert pairs_df.count() <= 8 * len(sets)
    assert_most_similar(collect_most_similar(spark, sets), sets, min_share=1)
