"""PageRank over the bipartite graph of people and films.

Contributions are sent to the film blocks and returned pre-aggregated by person, so no person pairs
are generated and each iteration shuffles at most two numeric values per credit.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstar.network.blocks import Block, CreditBlocks, credit_blocks
from filmstar.runtime import materialize

_CONTRIBUTIONS_SCHEMA = "block int, other int, sent array<double>"


def person_influence(
    credits: DataFrame, iterations: int = 15, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of every credited person. The scores sum to 1.

    In each iteration, a person's score is split evenly across their films, and each film's total
    is split evenly across its credited people.
    """
    with credit_blocks(credits) as blocks:
        uniform_score = 1 / max(blocks.n_people, 1)
        n_blocks = blocks.n_blocks

        def compute_scores(
            block: Block, incoming: pa.Table | None
        ) -> tuple[np.ndarray, np.ndarray]:
            local_indices = block.people // n_blocks
            n_movies = np.bincount(local_indices, block.n_films).astype(np.int64)[
                local_indices
            ]
            if incoming is None:
                return n_movies, np.full(len(local_indices), uniform_score)
            incoming_totals = np.bincount(local_indices, block.receive(incoming))[
                local_indices
            ]
            return n_movies, (1 - damping) * uniform_score + damping * incoming_totals

        def send_to_films(block: Block, incoming: pa.Table | None) -> pa.Table:
            n_movies, scores = compute_scores(block, incoming)
            return block.send(scores / n_movies)

        def build_score_table(block: Block, incoming: pa.Table | None) -> pa.Table:
            entries = pa.table(
                [block.people, *compute_scores(block, incoming)],
                ["person", "n", "score"],
            )
            return entries.take(np.unique(block.people, return_index=True)[1])

        incoming = None
        for iteration in range(iterations):
            incoming = _propagate_scores(
                blocks,
                blocks.settled(
                    blocks.at_people(incoming, send_to_films, _CONTRIBUTIONS_SCHEMA),
                    iteration,
                ),
            )
        scores = materialize(
            blocks.at_people(
                incoming, build_score_table, "person long, n long, score double"
            )
        )
    return scores.join(blocks.people, "person").selectExpr(
        "name_id", "n AS n_movies", "score"
    )


def _propagate_scores(blocks: CreditBlocks, contributions: DataFrame) -> DataFrame:
    """Sum the contributions each person receives from their films in each block."""
    n_large_films = len(blocks.crowds)

    def aggregate_by_film(
        block: Block, messages: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        totals = np.bincount(
            block.films, block.receive(messages).repeat(block.n_films), n_large_films
        )
        return totals, np.bincount(block.films, minlength=n_large_films)

    def aggregate_large_films(block: Block, messages: pa.Table) -> pa.Table:
        totals, sizes = (
            values[:n_large_films] for values in aggregate_by_film(block, messages)
        )
        return pa.table(
            {"film": np.arange(n_large_films), "amount": totals, "size": sizes}
        )

    large_film_contributions = np.zeros(n_large_films)
    if n_large_films:
        partial_sums = blocks.at_films(
            contributions, aggregate_large_films, "film long, amount double, size long"
        )
        for film, contribution in (
            partial_sums.groupBy("film")
            .agg(F.expr("sum(amount) / sum(size)"))
            .collect()
        ):
            large_film_contributions[film] = contribution

    def send_to_people(block: Block, messages: pa.Table) -> pa.Table:
        totals, sizes = aggregate_by_film(block, messages)
        per_person = totals / np.maximum(sizes, 1)
        per_person[:n_large_films] = large_film_contributions
        offsets = block.n_films.cumsum() - block.n_films
        return block.send(np.add.reduceat(per_person[block.films], offsets))

    return blocks.at_films(contributions, send_to_people, _CONTRIBUTIONS_SCHEMA)
