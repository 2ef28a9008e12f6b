"""Count each performer's distinct co-stars and find the most frequent one.

An ordinary film has a bounded cast, so each credit expands to a bounded number of co-star pairs.
Large casts are unbounded and are never expanded pairwise. Instead, people who appear in exactly the
same large casts form a cast group (the ``troupe`` column), and co-stars are counted per group.

Both paths produce partial aggregates with a ``person``, a ``costar``, a lower bound on their
``shared`` films, and ``n_met``, the row's contribution to the person's co-star count. Summing
``shared`` over the rows where person equals costar gives that person's film count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstar.network.graph import LARGE_CAST_THRESHOLD, Casts
from filmstar.operators.skew import HotKeys, skew_join
from filmstar.runtime import materialize
from filmstar.sizing import repartition_for_compute

_CAST_GROUPS_PER_TILE = 256


def closest_costars(
    role_mapping: DataFrame, crowd_size: int = LARGE_CAST_THRESHOLD
) -> DataFrame:
    """Return each performer's film count, co-star count and co-star with the most shared films.

    Ties are broken by the smallest id. The result is exact and does not depend on ``crowd_size``.
    """
    casts = Casts(role_mapping, crowd_size)
    people = casts.people
    partial_stats = _ordinary_costar_stats(casts.ordinary)
    if casts.crowds is not None:
        partial_stats = partial_stats.unionByName(_large_cast_costar_stats(casts))
    sort_key = f"IF(person = costar, NULL, {people.precedence('shared', '-costar')})"
    top_costars = materialize(
        partial_stats.groupBy("person").agg(
            F.expr("sum(IF(person = costar, shared, 0)) AS n_movies"),
            F.expr("sum(n_met) AS n_costars"),
            F.expr(f"max_by(costar, {sort_key}) AS costar"),
            F.expr("max(IF(person != costar, shared, 0)) AS shared_movies"),
        )
    )
    return (
        skew_join(top_costars, people.ids("costar", "top_costar_id"), "costar", "left")
        .join(people.ids(), "person")
        .select("name_id", "n_movies", "n_costars", "top_costar_id", "shared_movies")
    )


def _ordinary_costar_stats(casts: DataFrame) -> DataFrame:
    """Compute partial aggregates for ordinary films from a sorted array of each person's co-stars.

    Most pairs occur only once, so only an array's smallest entry and its duplicates are exploded.
    The ``stars`` have too many co-stars for one array, so their pairs are counted directly.
    """
    appearances = casts.selectExpr(
        "cast", "explode(array_except(cast, stars)) AS person"
    )
    costar_lists = (
        repartition_for_compute(appearances, "person")
        .groupBy("person")
        .agg(F.collect_list("cast").alias("casts"))
        .selectExpr("person", "size(casts) AS n", "sort_array(flatten(casts)) AS met")
        .selectExpr("person", "n", "array_remove(met, person) AS met")
        .selectExpr(
            "*",
            "filter(met, (costar, place) -> costar <=> get(met, place + 1)) AS again",
        )
    )
    non_star_stats = (
        costar_lists.selectExpr(
            "person",
            "n",
            "size(met) - size(again) AS n_met",
            "get(met, 0) AS least",
            "explode(concat(array(person), slice(met, 1, 1), again)) AS costar",
        )
        .groupBy("person", "costar", "n", "n_met", "least")
        .count()
        .selectExpr(
            "person",
            "costar",
            "CASE costar WHEN person THEN n WHEN least THEN count ELSE count + 1 END AS shared",
            "IF(costar = person, n_met, 0L) AS n_met",
        )
    )
    star_stats = _count_shared_films(casts, "stars").selectExpr(
        "*", "bigint(person != costar) AS n_met"
    )
    return non_star_stats.union(star_stats)


def _count_shared_films(casts: DataFrame, members_column: str) -> DataFrame:
    """Count the films that each person in ``members_column`` shares with each cast member."""
    return (
        casts.selectExpr("cast", f"explode({members_column}) AS person")
        .selectExpr("person", "explode(cast) AS costar")
        .groupBy("person", "costar")
        .agg(F.count("*").alias("shared"))
    )


def _large_cast_costar_stats(casts: Casts) -> DataFrame:
    members = _group_by_cast_membership(casts.crowds)
    groups = members.groupBy("troupe").agg(
        F.count("*").alias("size"), F.expr("min(nullif(person, troupe)) AS second")
    )
    representatives = groups.selectExpr("troupe AS person", "size")
    group_credits = materialize(skew_join(casts.crowds, representatives, "person"))

    sort_key = (
        f"IF(troupe = other, NULL, {casts.people.precedence('n_crowds', '-other')})"
    )
    group_stats = (
        _group_overlaps(group_credits)
        .groupBy("troupe")
        .agg(
            F.expr("sum(other_size) - 1 AS n_met"),
            F.expr(f"max_by(other, {sort_key}) AS closest"),
            F.expr("max(IF(troupe = other, 0, n_crowds)) AS closest_shared"),
        )
    )
    member_stats = skew_join(
        members, group_stats.join(groups, "troupe"), "troupe"
    ).selectExpr(
        "person",
        """stack(3, person, n_crowds, n_met,
                    IF(person = troupe, second, troupe), n_crowds, 0L,
                    closest, closest_shared, 0L) AS (costar, shared, n_met)""",
    )

    # Pairs sharing both ordinary and large casts were counted twice, with partial film counts.
    ordinary_casts = (
        skew_join(casts.ordinary_roles(), members, "person")
        .groupBy("movie_id")
        .agg(F.expr("collect_list(struct(person, troupe)) AS cast"))
    )
    ordinary_pairs = materialize(
        _count_shared_films(ordinary_casts, "cast")
        .filter("person != costar")
        .selectExpr(
            "person.*", "costar.person AS costar", "costar.troupe AS other", "shared"
        )
    )
    corrections = (
        HotKeys.find(ordinary_pairs, "troupe", "other")
        .join(
            ordinary_pairs,
            _with_shared_cast_counts(
                ordinary_pairs.select("troupe", "other").distinct(), group_credits
            ),
        )
        .selectExpr("person", "costar", "shared + n_crowds AS shared", "-1L AS n_met")
    )
    return member_stats.union(corrections)


def _group_by_cast_membership(large_casts: DataFrame) -> DataFrame:
    """Return (person, n_crowds, troupe), where troupe is the cast group's smallest person index.

    A person's set of large casts is unbounded, so sets are compared by a 128-bit fingerprint.
    """
    fingerprints = materialize(
        large_casts.groupBy("person").agg(
            F.count("*").alias("n_crowds"),
            F.expr("bit_xor(xxhash64(1, movie_id)) AS print_1"),
            F.expr("bit_xor(xxhash64(2, movie_id)) AS print_2"),
        )
    )
    hot_keys = HotKeys.find(fingerprints, "print_1", "print_2")
    return materialize(
        hot_keys.with_totals(fingerprints, troupe=F.min("person")).drop(
            *hot_keys.columns
        )
    )


def _with_shared_cast_counts(pairs: DataFrame, group_credits: DataFrame) -> DataFrame:
    """Count shared large casts as ``n_crowds`` for each distinct (troupe, other) that has any."""
    left, right = (
        group_credits.selectExpr("movie_id", f"person AS {column}")
        for column in pairs.columns
    )
    return (
        HotKeys.find(pairs, "troupe")
        .join(pairs, left)
        .join(right, ["movie_id", "other"], "semi")
        .groupBy("troupe", "other")
        .agg(F.count("*").alias("n_crowds"))
    )


def _group_overlaps(group_credits: DataFrame) -> DataFrame:
    """Return (troupe, other, other_size, n_crowds) for all pairs of groups sharing a large cast.

    Self-pairs are included. The result is large, so it is only streamed into an aggregation and
    never materialized.
    """
    # Salt the join key with a tile number to spread films with many groups across tasks.
    group_credits = HotKeys.find(group_credits, "movie_id").with_totals(
        group_credits, n_troupes=F.count("*")
    )
    group_credits = group_credits.withColumn(
        "n_tiles", F.expr(f"1 + n_troupes div {_CAST_GROUPS_PER_TILE}")
    )
    salt = "pmod(xxhash64(person), n_tiles)"
    all_salts = "explode(sequence(0, n_tiles - 1))"
    salted = group_credits.selectExpr("movie_id", f"{salt} AS tile", "person AS troupe")
    replicated = group_credits.selectExpr(
        "movie_id", f"{all_salts} AS tile", "person AS other", "size AS other_size"
    )
    return (
        repartition_for_compute(salted, "movie_id", "tile")
        .join(replicated.hint("merge"), ["movie_id", "tile"])
        .groupBy("troupe", "other", "other_size")
        .agg(F.count("*").alias("n_crowds"))
    )
