"""Test generic operators against brute-force references, with hot-key handling enabled."""

from collections import Counter, defaultdict
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import functions as F

from filmstar.operators.components import connected_components
from filmstar.operators.edit_distance import find_similar_pairs, find_one_edit_links
from filmstar.operators.expansion import repeat_rows
from filmstar.operators.ordered import number_rows, rank_descending, with_previous_value
from filmstar.operators.quantiles import exact_quantiles
from filmstar.operators.ranking import top_per_group
from filmstar.operators.skew import HotKeys
from filmstar.sizing import input_bytes
from tests.support import assert_same_rows, create_df, collect_rows

SKEWED_ROWS = [("hot" if n % 3 == 0 else f"k{n % 200}", n) for n in range(450)]


@pytest.fixture(scope="module")
def skewed(cluster):
    return create_df(cluster, SKEWED_ROWS, "key string, n bigint")


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def compute_expected_components(edges) -> dict:
    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }


def test_hot_key_is_detected_and_sharded(skewed):
    hot_keys = HotKeys.find(skewed, "key")
    assert collect_rows(skewed.filter(hot_keys.is_hot).select("key").distinct()) == [
        ("hot",)
    ]
    shard_sizes = Counter(
        collect_rows(hot_keys.spread(skewed).select(*hot_keys.sharded_columns))
    )
    assert max(shard_sizes.values()) < 150 / 3


def test_hot_key_is_detected_in_highly_compressed_input(spark, tmp_path):
    df = spark.range(2_000_000).selectExpr("IF(id < 5, string(id), 'hot') AS key")
    df.write.parquet(str(tmp_path / "rows"))
    stored_df = spark.read.parquet(str(tmp_path / "rows"))
    assert input_bytes(stored_df) < 50_000
    assert collect_rows(
        stored_df.filter(HotKeys.find(stored_df, "key").is_hot).distinct()
    ) == [("hot",)]


def test_self_join_has_lower_hot_key_threshold_than_regular_join(spark):
    df = spark.range(9_000).selectExpr("least(id, 6000) AS key")
    assert (
        not HotKeys.find(df, "key")
        and len(HotKeys.find_for_pairs(df, "key").shards) == 1
    )


def test_hot_key_limit_scales_with_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "400")
    df = session.range(15_000).selectExpr("id % 1500 AS key")
    assert len(HotKeys.with_at_least(10, df, "key").shards) == 1_500


def test_repeat_rows_scales_partitions_with_output_size(spark):
    weights = spark.sql("SELECT 1000000000L AS n")
    assert repeat_rows(weights, "n", n_copies=10**9).rdd.getNumPartitions() == 200


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("keys", [["hot", "hot", "k1"], ["k1"]])
def test_sharded_join_matches_regular_join(cluster, skewed, how, keys):
    small_df = create_df(cluster, list(enumerate(keys)), "tag bigint, key string")
    result_df = HotKeys.find(skewed, "key").join(skewed, small_df, how)
    assert_same_rows(
        collect_rows(result_df), collect_rows(skewed.join(small_df, "key", how))
    )


def test_group_totals(skewed):
    sizes = Counter(key for key, _ in SKEWED_ROWS)
    totals = HotKeys.find(skewed, "key").with_totals(skewed, size=F.count("*"))
    assert_same_rows(
        collect_rows(totals), [(key, n, sizes[key]) for key, n in SKEWED_ROWS]
    )


def test_row_numbers_and_ranks_are_global_across_partitions(skewed):
    numbered_df = number_rows(skewed, ["key", "n"], "number")
    assert_same_rows(
        collect_rows(numbered_df),
        [(*row, i) for i, row in enumerate(sorted(SKEWED_ROWS), 1)],
    )
    expected_ranks = [
        (key, n, 1 + sum(other > key for other, _ in SKEWED_ROWS))
        for key, n in SKEWED_ROWS
    ]
    assert_same_rows(
        collect_rows(rank_descending(skewed, "key", "rank")), expected_ranks
    )


@pytest.mark.parametrize("limit", [2, 1500])
def test_top_per_group(cluster, limit):
    df = cluster.range(4000).selectExpr("id % 2 AS key", "id")
    result_df = top_per_group(df, ["key"], ["id"], limit)
    assert_same_rows(
        collect_rows(result_df), [(n % 2, n, n // 2 + 1) for n in range(2 * limit)]
    )


def test_previous_value_is_forward_filled_across_all_null_partitions(skewed):
    df = skewed.withColumn("value", F.expr("IF(n IN (1, 3, 6, 444), n, NULL)"))
    last_values, expected = {}, []
    for key, n in SKEWED_ROWS:
        expected.append((n, last_values.get(key)))
        if n in (1, 3, 6, 444):
            last_values[key] = n
    result_df = with_previous_value(
        df, HotKeys.find(skewed, "key"), ["n"], "value", "before"
    )
    assert_same_rows(collect_rows(result_df.select("n", "before")), expected)


def test_repeat_rows_distributes_copies_of_one_row_across_tasks(spark):
    weights = create_df(
        spark, [("none", 0), ("one", 1), ("many", 300_001)], "key string, n bigint"
    )
    repeated_df = repeat_rows(weights, "n").withColumn("task", F.spark_partition_id())
    summary_df = repeated_df.groupBy("key").agg(
        F.count("*"), F.count_distinct("copy"), F.max("copy"), F.count_distinct("task")
    )
    n_tasks = spark.sparkContext.defaultParallelism
    expected = [("one", 1, 1, 0, 1), ("many", 300_001, 300_001, 300_000, n_tasks)]
    assert_same_rows(collect_rows(summary_df), expected)


def test_exact_quantiles(spark):
    rng = Random(0)
    groups = {
        "large": [int(rng.lognormvariate(14, 2)) for _ in range(60_000)],
        "tied": [5] * 20_000 + list(range(10_000)),
        "beyond doubles": [2**63 - n for n in range(1, 8)],
        "two": [9, -3],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    quantiles = {"median": 0.5, "p99": 0.99}
    result_df = exact_quantiles(
        create_df(spark, rows, "key string, x bigint"), ["key"], "x", quantiles
    )
    expected = [
        (
            key,
            len(values),
            *(sorted(values)[(len(values) * p - 1) // 100] for p in (50, 99)),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_connected_components_on_chain_star_and_random_edges(request, session):
    rng = Random(0)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(400, 450)), (7000, 7000)]
    edges += [(rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(70)]
    result_df = connected_components(
        create_df(request.getfixturevalue(session), edges, "a int, b int")
    )
    assert_same_rows(
        collect_rows(result_df), list(compute_expected_components(edges).items())
    )


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rng = Random(0)
    short_texts = [
        "".join(chars) for size in range(4) for chars in product("a😀", repeat=size)
    ]
    long_texts = ["".join(rng.choices("abc", k=rng.randint(4, 9))) for _ in range(150)]
    rows = [
        (n, 0, text)
        for n, text in enumerate(short_texts + long_texts + ["the same"] * 6)
    ]
    rows += [
        (500, 1, "ab"),
        (501, 1, "b"),
        (501, 0, "a"),
        (501, 0, "aaaa"),
        (502, 2, "ab"),
    ]
    return rows


@pytest.mark.parametrize("limits", [(1, 1), (6, 6), (1, 9999), (9999, 9999)])
def test_each_search_strategy_finds_all_similar_pairs(spark, texts, limits):
    min_edits = {}
    for (id_a, block_a, a), (id_b, block_b, b) in combinations(texts, 2):
        if id_a != id_b and block_a == block_b:
            min_edits[id_a, id_b] = min(
                edit_distance(a, b), min_edits.get((id_a, id_b), 99)
            )
    df = create_df(spark, texts, "id int, block int, text string")

    pairs = find_similar_pairs(df, 2, limits)
    assert_same_rows(
        collect_rows(pairs),
        [(*ids, edits) for ids, edits in min_edits.items() if edits <= 2],
    )
    links = collect_rows(find_one_edit_links(df, limits))
    assert compute_expected_components(links) == compute_expected_components(
        ids for ids in min_edits if min_edits[ids] <= 1
    )


def test_duplicate_texts_yield_all_pairs_but_linear_link_count(cluster):
    rows = [(n, 0, "same" if n else "some") for n in range(80)]
    df = create_df(cluster, rows, "id int, block int, text string")
    expected = [(a, b, int(a == 0)) for a, b in combinations(range(80), 2)]
    assert_same_rows(collect_rows(find_similar_pairs(df, 2)), expected)
    links = collect_rows(find_one_edit_links(df))
    assert len(links) < 2 * 80 and compute_expected_components(links) == dict.fromkeys(
        range(1, 80), 0
    )
