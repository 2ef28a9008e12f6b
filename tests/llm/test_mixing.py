"""Test histogram thresholds against a per-source sort, and targets against hand-computed values."""

import re
from collections import Counter
from itertools import accumulate
from random import Random

import pytest

from filmstar.llm import queries
from filmstar.llm.mixing import Mix, assign_cyclic_weights
from filmstar.llm.recipe import MIX_BUDGET, plan_mix
from tests.llm.conftest import read_dataset_rows
from tests.support import get_data_dir, create_df, collect_rows

DOCUMENT_SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS_SCHEMA = "source string, weight double"


def test_samples_match_hash_order_and_are_nested_across_budgets(cluster):
    rng, budgets = Random(0), (0.2, 0.7, 1.5)
    sources = ["hot"] * 8 + ["cold", None]
    rows = [(n, rng.choice(sources), rng.choice([0, 1, 5, 40])) for n in range(12_000)]
    documents_df = create_df(cluster, rows, DOCUMENT_SIZES_SCHEMA)
    documents_df = documents_df.selectExpr(
        "*", "shiftrightunsigned(xxhash64(0, doc_id), 4) AS draw"
    )
    weights_df = create_df(
        cluster, [("hot", 5.0), ("cold", 1.0), (None, 2.0)], WEIGHTS_SCHEMA
    )
    mix = Mix.plan(documents_df, weights_df, budgets)
    previous_counts = Counter()
    for budget in budgets:
        sorted_rows = sorted(
            mix.count_copies(documents_df, budget).collect(), key=lambda row: row.draw
        )
        for source in set(sources):
            source_rows = [row for row in sorted_rows if row.source == source]
            copies = [row.copies for row in source_rows]
            assert (
                copies == sorted(copies, reverse=True) and copies[0] - copies[-1] <= 1
            )
            full_epochs_size = (
                source_rows[0].target
                // source_rows[0].source_size
                * source_rows[0].source_size
            )
            cumulative_sizes = accumulate(
                (row.size for row in source_rows), initial=full_epochs_size
            )
            min_error = min(
                abs(total - source_rows[0].target) for total in cumulative_sizes
            )
            assert (
                abs(
                    sum(row.size * row.copies for row in source_rows)
                    - source_rows[0].target
                )
                == min_error
            )
        current_counts = Counter({row.doc_id: row.copies for row in sorted_rows})
        assert previous_counts <= current_counts and max(current_counts.values()) <= 2
        previous_counts = current_counts


def test_excess_budget_from_capped_sources_is_redistributed(spark):
    sizes = {
        "a": 10,
        "b": 100,
        "c": 290,
        "unweighted": 0,
        "empty": None,
        "negative": -5,
    }
    documents_df = create_df(
        spark,
        [(i, *item) for i, item in enumerate(sizes.items())],
        DOCUMENT_SIZES_SCHEMA,
    )
    weights = [("a", 2.0), ("b", 0.5), ("b", 0.5), ("c", 1.0), ("empty", 1.0)]
    mix = Mix.plan(
        documents_df, create_df(spark, weights, WEIGHTS_SCHEMA), budgets=[1.5, 9]
    )
    for budget, expected_c_target in ((1.5, 380.0), (9, 580.0)):
        targets = dict(
            collect_rows(
                mix.count_copies(documents_df, budget).select("source", "target")
            )
        )
        assert targets == dict.fromkeys(sizes, 0.0) | {
            "a": 20.0,
            "b": 200.0,
            "c": expected_c_target,
        }


def test_weights_cycle_in_code_point_order(spark):
    names = ["", "B", "a10", "a2", "\uffff", "😀", None]
    sources_df = create_df(spark, [(name,) for name in 2 * names], "source string")
    assert dict(collect_rows(assign_cyclic_weights(sources_df, (3, 1, 2)))) == dict(
        zip(names, [3, 1, 2] * 3)
    )


def test_dataset_mix_meets_targets_without_udfs_or_sorts(spark, capsys):
    result_df = queries.source_mix(spark, get_data_dir("sf0.01"))
    rows = result_df.collect()
    texts = {row["doc_id"]: row["text"] for row in read_dataset_rows("documents")}
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(text.encode().split()) for doc_id, text in texts.items()
    }
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            target
            <= 2 * source_rows[0].source_size
            == 2 * sum(row.size for row in source_rows)
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas|Sort", capsys.readouterr().out)


def test_edge_case_documents_are_sampled_unchanged(odd_documents):
    mix, sizes_df = plan_mix(odd_documents)
    assert dict(collect_rows(sizes_df.select("doc_id", "size"))) == {
        **{1: 9, 2: 9, 3: 0, 4: 0, 5: 0, 6: 3, 7: 13},
        **{-8: 48_000, None: 5},
    }
    sampled_df = mix.take(odd_documents, MIX_BUDGET)
    assert sampled_df.dtypes == odd_documents.dtypes
    rows = collect_rows(sampled_df)
    originals = collect_rows(odd_documents)
    assert all(row in originals for row in rows)
    assert Counter(row[0] for row in rows) == {
        1: 4,
        2: 2,
        3: 2,
        6: 2,
        7: 2,
        -8: 1,
        None: 2,
    }


def test_empty_input_returns_no_rows(no_documents):
    assert collect_rows(plan_mix(no_documents)[0].take(no_documents, MIX_BUDGET)) == []
