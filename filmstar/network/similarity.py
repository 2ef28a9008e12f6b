"""Pairs of films with nearly the same cast: sequels, troupe productions and double entries.

No pair is missed. Similar casts must share one of their rarest few people, so only films that do
are compared (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Stars
and placeholder ids come last in every cast and bring no candidates.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstar.network.graph import LARGE_CAST_THRESHOLD, Casts
from filmstar.operators.skew import HotKeys
from filmstar.runtime import materialize_measured
from filmstar.sizing import repartition_for_compute


def similar_casts(
    role_mapping: DataFrame,
    min_jaccard: Fraction = Fraction(3, 5),
    min_shared: int = 3,
    crowd_size: int = LARGE_CAST_THRESHOLD,
) -> DataFrame:
    """Films that share ``min_shared`` people who make up ``min_jaccard`` of both casts together."""
    casts = Casts(role_mapping, crowd_size, order=("n_rows", "name_id"))
    overlaps = _ordinary_overlaps(casts.ordinary, min_jaccard, min_shared)
    if casts.crowds is not None:
        overlaps = overlaps.unionByName(_large_cast_overlaps(casts, min_jaccard))
    n_union = "(size_a + size_b - n_shared)"
    return (
        overlaps.filter(
            f"n_shared >= greatest({min_shared}, {_ceil_fraction_sql(n_union, min_jaccard)})"
        )
        .selectExpr(
            "least(film_a, film_b) AS movie_id_a",
            "greatest(film_a, film_b) AS movie_id_b",
            "n_shared",
            f"n_shared / {n_union} AS jaccard",
        )
        .distinct()
    )


def _ceil_fraction_sql(count: str, share: Fraction) -> str:
    """SQL for that share of a count, rounded up without any floating-point error."""
    return f"(({count} * {share.numerator}L + {share.denominator - 1}) div {share.denominator})"


def _ordinary_overlaps(
    casts: DataFrame, min_jaccard: Fraction, min_shared: int
) -> DataFrame:
    """The overlap of each two casts that still could be similar after a person they share."""

    def entries(side: str, least_overlap: Fraction) -> DataFrame:
        needed = (
            f"greatest({min_shared}, {_ceil_fraction_sql('size(cast)', least_overlap)})"
        )
        rarest = f"slice(cast, 1, int(size(cast) - {needed} + 1))"
        return (
            casts.filter(f"size(cast) >= {min_shared}")
            .selectExpr("*", f"posexplode({rarest}) AS (place, person)")
            .selectExpr(
                "person",
                f"movie_id AS film_{side}",
                f"cast AS cast_{side}",
                f"size(cast) AS size_{side}",
                f"size(cast) - place AS rest_{side}",
            )
        )

    of_both = min_jaccard / (1 + min_jaccard)
    # The smaller cast of a pair has to overlap by more of itself, so fewer of its people are tried.
    smaller = entries("a", 2 * of_both)
    larger = entries("b", min_jaccard)
    hot = HotKeys.find_for_pairs(larger, "person")
    return (
        repartition_for_compute(hot.spread(smaller), *hot.sharded_columns)
        .join(hot.replicate(larger).hint("merge"), hot.sharded_columns)
        .filter("size_a < size_b OR (size_a = size_b AND film_a < film_b)")
        .filter(
            f"least(rest_a, rest_b) >= {_ceil_fraction_sql('(size_a + size_b)', of_both)}"
        )
        .selectExpr(
            "film_a",
            "film_b",
            "size_a",
            "size_b",
            # As a generator, this runs after the cheap filters above and not inside the join.
            "explode(array(bigint(size(array_intersect(cast_a, cast_b))))) AS n_shared",
        )
    )


def _large_cast_overlaps(casts: Casts, min_jaccard: Fraction) -> DataFrame:
    """The overlap of each crowd with the films that could be similar to it, counted row by row.

    A similar film lacks at most a known part of the crowd. So the crowd's rarer people, somewhat
    more than that part, are looked up first, and only films that have enough of them are counted.
    """
    crowded = HotKeys.find(casts.crowds, "movie_id")
    rare_part = float(1 - min_jaccard * Fraction(5, 6))
    crowds = crowded.with_totals(
        casts.crowds,
        size_a=F.count("*"),
        last_rare=F.percentile_approx("person", rare_part, 100),
    )
    probes, measured = materialize_measured(
        crowds.filter("person <= last_rare").drop("last_rare"), smallest=F.min("size_a")
    )
    probes = crowded.with_totals(probes, n_probes=F.count("*"))
    roles = casts.ordinary_roles(ceil(measured["smallest"] * min_jaccard)).unionByName(
        casts.crowds
    )
    others = crowded.with_totals(roles, size_b=F.count("*")).withColumnRenamed(
        "movie_id", "film_b"
    )

    def is_within_reach(size: str, other: str) -> str:
        return f"{size} >= {_ceil_fraction_sql(other, min_jaccard)}"

    candidates = (
        HotKeys.find_in_exploded(roles, "person")
        .join(others, probes)
        .filter(f"movie_id != film_b AND {is_within_reach('size_a', 'size_b')}")
        .filter(is_within_reach("size_b", "size_a"))
        .groupBy("movie_id", "film_b", "size_a", "size_b", "n_probes")
        .count()
        .filter(is_within_reach("size_a - (n_probes - count)", "size_a"))
    )
    return (
        crowded.join(casts.crowds, candidates)
        .join(
            roles.withColumnRenamed("movie_id", "film_b"), ["film_b", "person"], "semi"
        )
        .groupBy(F.col("movie_id").alias("film_a"), "film_b", "size_a", "size_b")
        .agg(F.count("*").alias("n_shared"))
    )
