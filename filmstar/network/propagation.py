"""Label propagation over the bipartite graph of people and films.

Labels are sent to the film blocks and returned as votes pre-aggregated by person and label, so no
person pairs are generated and no iteration shuffles the credits.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstar.network.blocks import (
    Block,
    CreditBlocks,
    group_by_block,
    credit_blocks,
    flatten_list_column,
    run_starts,
)
from filmstar.operators.skew import skew_join
from filmstar.runtime import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LABELS_SCHEMA = "block int, other int, sent array<bigint>"
_VOTES_SCHEMA = (
    "block int, people array<bigint>, labels array<bigint>, counts array<bigint>"
)

# Parallel arrays of receiver ids, labels and vote counts.
_VoteCounts = tuple[np.ndarray, np.ndarray, np.ndarray]


def collaboration_communities(credits: DataFrame, iterations: int = 8) -> DataFrame:
    """Detect communities of frequent collaborators using label propagation.

    Each person's label is initialized to their id. In each iteration, films take their people's
    most frequent label, then people take their films' most frequent. The largest label wins ties.
    """
    with credit_blocks(credits) as blocks:
        votes = None
        for iteration in range(iterations):
            votes = _compute_votes(
                blocks,
                blocks.settled(
                    blocks.at_people(votes, _send_labels, _LABELS_SCHEMA), iteration
                ),
            )
        labels = materialize(
            blocks.at_people(votes, _assign_labels, "person bigint, label bigint")
        )
    communities = (
        labels.groupBy("label")
        .agg(F.count("*").alias("community_size"))
        .join(
            blocks.people.selectExpr("person AS label", "name_id AS community_id"),
            "label",
        )
    )
    return (
        skew_join(labels, communities, "label")
        .join(blocks.people, "person")
        .select("name_id", "community_id", "community_size")
    )


def _compute_votes(blocks: CreditBlocks, labels: DataFrame) -> DataFrame:
    """Label each film, count those labels per person and route the counts to the person's block.

    Votes for high-degree people are first partitioned by label, and only each partition's top
    label per person is forwarded.
    """
    n_blocks = blocks.n_blocks
    n_large_films = len(blocks.crowds)
    hot_people = blocks.busy

    def count_film_votes(block: Block, messages: pa.Table) -> _VoteCounts:
        return _count_votes(block.films, block.receive(messages).repeat(block.n_films))

    def count_large_film_votes(block: Block, messages: pa.Table) -> pa.Table:
        vote_counts = count_film_votes(block, messages)
        return pa.table(list(vote_counts), ["film", "label", "n"]).filter(
            vote_counts[0] < n_large_films
        )

    large_film_labels = np.zeros(n_large_films, np.int64)
    if n_large_films:
        partial_counts = blocks.at_films(
            labels, count_large_film_votes, "film bigint, label bigint, n bigint"
        )
        totals = partial_counts.groupBy("film", "label").agg(F.sum("n").alias("n"))
        for film, best in (
            totals.groupBy("film").agg(F.max(F.struct("n", "label"))).collect()
        ):
            large_film_labels[film] = best.label

    def send_votes(block: Block, messages: pa.Table) -> pa.Table:
        films, top_labels, _ = _select_top_labels(*count_film_votes(block, messages))
        film_labels = np.zeros(max(films[-1] + 1, n_large_films), np.int64)
        film_labels[films] = top_labels
        film_labels[:n_large_films] = large_film_labels
        people, vote_labels, counts = _count_votes(
            block.people.repeat(block.n_films), film_labels[block.films]
        )
        target_blocks = (
            np.where(np.isin(people, hot_people), vote_labels, people) % n_blocks
        )
        return group_by_block(
            target_blocks, people=people, labels=vote_labels, counts=counts
        )

    def forward_top_votes(votes: pa.Table) -> pa.Table:
        people, vote_labels, counts = _aggregate_votes(votes)
        return group_by_block(
            people % n_blocks, people=people, labels=vote_labels, counts=counts
        )

    votes = blocks.at_films(labels, send_votes, _VOTES_SCHEMA)
    return (
        blocks.delivered(votes)
        .groupBy("block")
        .applyInArrow(forward_top_votes, _VOTES_SCHEMA)
        if hot_people
        else votes
    )


def _assign_labels(block: Block, votes: pa.Table | None) -> pa.Table:
    """Return the label of each person in a block, sorted by person id."""
    people, labels, *_ = (
        [np.unique(block.people)] * 2 if votes is None else _aggregate_votes(votes)
    )
    return pa.table({"person": people, "label": labels})


def _send_labels(block: Block, votes: pa.Table | None) -> pa.Table:
    people, labels = (
        column.to_numpy() for column in _assign_labels(block, votes).columns
    )
    return block.send(labels[np.searchsorted(people, block.people)])


def _aggregate_votes(votes: pa.Table) -> _VoteCounts:
    return _select_top_labels(
        *_count_votes(
            *(
                flatten_list_column(votes, name)
                for name in ("people", "labels", "counts")
            )
        )
    )


def _count_votes(
    receivers: np.ndarray, labels: np.ndarray, counts: np.ndarray | None = None
) -> _VoteCounts:
    """Sum votes, grouped and sorted by (receiver, label). ``counts`` defaults to one per entry."""
    shape = (receivers.max() + 1, labels.max() + 1)
    packed_keys = np.ravel_multi_index((receivers, labels), shape)
    if counts is None:
        packed_keys, counts = np.unique(packed_keys, return_counts=True)
    else:
        packed_keys, inverse_indices = np.unique(packed_keys, return_inverse=True)
        counts = np.bincount(inverse_indices, counts).astype(np.int64)
    return *np.divmod(packed_keys, shape[1]), counts


def _select_top_labels(
    receivers: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> _VoteCounts:
    """Return each receiver's most-voted label and its count, breaking ties by largest label."""
    starts = run_starts(receivers)
    shape = (counts.max() + 1, labels.max() + 1)
    best = np.maximum.reduceat(np.ravel_multi_index((counts, labels), shape), starts)
    return receivers[starts], best % shape[1], best // shape[1]
