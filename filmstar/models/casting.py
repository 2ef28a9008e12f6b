"""Recommend performers to each director, based on their own and their peers' casting history.

A director's cohort (``_CIRCLE``) is their home country and the period of their latest film. A
performer's popularity (``standing``) is their weighted film count in that cohort. Their affinity
to a director is the fraction of the director's castings that went to someone they co-starred with
in one of those films. The score is popularity * (1 + affinity), so ties to the director's
collaborators can at most double it. Performers are eligible if the director has not cast them yet.
If a cohort has too few eligible performers, the industry-wide ranking is used as a fallback.

The most popular eligible performers set each director's score threshold (``bar``). Even with full
affinity, a performer needs a popularity of at least half the threshold to reach it, so affinity is
computed only for these candidates and the top-k result is still exact. Candidates are grouped into
pages and encoded as bitmasks, which avoids shuffling one row per (film, candidate) or
(director, candidate) pair.
"""

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstar.functions.text import split_comma_list
from filmstar.operators.ordered import number_rows_per_key
from filmstar.operators.ranking import top_per_group
from filmstar.operators.skew import HotKeys
from filmstar.plans.film_grain import films
from filmstar.runtime import cached, materialize, materialize_measured
from filmstar.sizing import bounded_partitions, repartition_for_compute

_PERIOD_YEARS = 5

# Weights of a film in the period after its release, and in a co-producing country that is not
# the home country of any of its directors.
_FADED_WEIGHT = 0.75
_COPRODUCER_WEIGHT = 0.0625

# Rankings are scanned one page deep at first, then progressively deeper for directors who still
# need results. A page has one slot per bit of a bigint.
_PAGE = 64
_DEEPENING = 10

# Films with more directors are treated as anthologies: the cast is aggregated once per film
# instead of once per director.
_FEW_DIRECTORS = 16

_CIRCLE = ["home", "period"]
_REQUEST = ["director_id", *_CIRCLE]

# The industry-wide cohort uses an empty home as a sentinel, which cannot collide with a country.
_INDUSTRY = ("'' AS home", "-1L AS period")
_IS_INDUSTRY = "home = ''"


def casting_recommendations(
    director_mapping: DataFrame,
    role_mapping: DataFrame,
    movies: DataFrame,
    count: int = 10,
) -> DataFrame:
    """Recommend ``count`` performers each director has not yet cast, or all if there are fewer.

    Columns: director_id, position (1-based), performer_id, basis and score. The basis is
    'collaborators' for performers with ties to the director, 'peers' for others in the cohort, and
    'industry' for fallback recommendations, which are scored by total film count.
    """
    with ExitStack() as cache_stack:
        history = _CastingHistory(director_mapping, role_mapping, movies, cache_stack)
        top_eligible = history.first_strangers(count)
        baseline = top_eligible.selectExpr(
            *_REQUEST, "performer_id", "standing score", "false is_tied"
        )
        return materialize(
            _top_performers(
                baseline.unionByName(history.tied_strangers(top_eligible)), count
            )
        )


class _CastingHistory:
    """Cohort assignments for directors and films, and performer popularity per cohort."""

    def __init__(
        self,
        director_mapping: DataFrame,
        role_mapping: DataFrame,
        movies: DataFrame,
        cache_stack: ExitStack,
    ):
        self._crowded = HotKeys.find(role_mapping, "movie_id")
        self._codirected = HotKeys.find_for_pairs(director_mapping, "movie_id")
        self._prolific = HotKeys.find(director_mapping, "name_id").named("director_id")
        self._busy = HotKeys.find(role_mapping, "name_id").named("performer_id")
        cast = role_mapping.selectExpr("movie_id", "name_id AS performer_id")
        if not self._crowded:
            # Nearly every step joins the cast on movie_id, so pre-partition to avoid reshuffling.
            cast = cast.repartition(
                bounded_partitions(cast.sparkSession, cast.count()), "movie_id"
            )
        self._cast = cache_stack.enter_context(cached(cast.distinct()))
        releases = films(movies, "date_published", "country").select(
            "movie_id",
            split_comma_list("country").alias("countries"),
            F.expr(f"year(date_published) div {_PERIOD_YEARS} AS period"),
        )
        film_details = releases.join(
            self._cast.groupBy("movie_id").count(), "movie_id", "full"
        )
        credits = director_mapping.selectExpr(
            "movie_id", "name_id AS director_id"
        ).distinct()
        self._directed = materialize(
            self._codirected.join(credits, film_details, "left")
        )
        self.directors = materialize(_build_director_profiles(self._directed))
        self._large = HotKeys.find(self.directors, *_CIRCLE)
        self._film_circles = materialize(self._circles_of_films(releases))
        self._standings = materialize(
            self._crowded.join(self._cast, self._film_circles)
            .unionByName(self._cast.selectExpr("*", *_INDUSTRY, "1D AS weight"))
            .filter("performer_id IS NOT NULL")
            .groupBy(*_CIRCLE, "performer_id")
            .agg(F.sum("weight").alias("standing"))
        )
        self._populous = HotKeys.find(self._standings, *_CIRCLE)

    def first_strangers(self, count: int) -> DataFrame:
        """Return the ``count`` most popular eligible performers per director and cohort."""
        cohort_sizes = self._standings.groupBy(*_CIRCLE).agg(
            F.count("*").alias("n_ranked")
        )
        pending = materialize(
            _build_ranking_requests(
                self._large.join(self.directors, cohort_sizes, "left"), count
            )
        )
        hot_cohorts = HotKeys.find(pending, *_CIRCLE)
        results = []
        depth = _PAGE
        while True:
            pending_cohorts = materialize(pending.select(*_CIRCLE).distinct())
            popularity = self._populous.join(self._standings, pending_cohorts, "semi")
            top_ranked = materialize(
                top_per_group(popularity, _CIRCLE, _ranking_order(), depth, "place")
            )
            truncated = top_ranked.filter(f"place = {depth}").selectExpr(
                *_CIRCLE, "true AS has_more"
            )
            needs_more = F.expr(f"(has_more AND array_max(places) > {depth}) IS TRUE")
            eligible_ranks = hot_cohorts.join(
                self._free_places(pending, top_ranked, count), truncated, "left"
            )
            eligible_ranks, metrics = materialize_measured(
                eligible_ranks.withColumn("reads_on", needs_more),
                n=F.count_if("reads_on"),
            )
            completed = eligible_ranks.filter("NOT reads_on").selectExpr(
                *_REQUEST, "explode(places) AS place"
            )
            results.append(hot_cohorts.join(completed, top_ranked, also_on=["place"]))
            if not metrics["n"]:
                return materialize(reduce(DataFrame.union, results).drop("place"))
            pending = eligible_ranks.filter("reads_on").select(*_REQUEST)
            depth = depth * _DEEPENING

    def tied_strangers(self, top_eligible: DataFrame) -> DataFrame:
        """Return eligible performers with ties to a director whose score meets the threshold.

        The threshold is the lowest cohort popularity among the director's ``top_eligible`` rows.
        """
        thresholds = materialize(
            top_eligible.filter(f"NOT {_IS_INDUSTRY}")
            .groupBy("director_id")
            .agg(F.min("standing").alias("bar"))
            .join(self.directors, "director_id")
        )
        pages = materialize(self._contenders(thresholds))
        tie_counts = self._ties(thresholds, pages).join(
            thresholds.drop(*_CIRCLE), "director_id"
        )
        return (
            self._large.join(tie_counts, pages, also_on=["page"])
            .selectExpr("*", "posexplode(ties) AS (seat, n_tied)")
            .filter("n_tied > 0 AND getbit(known, seat) = 0")
            .withColumn("performer_id", F.expr("seats[seat].performer_id"))
            .withColumn(
                "score", F.expr("seats[seat].standing * (1 + n_tied / n_castings)")
            )
            .filter("score >= bar AND performer_id != director_id")
            .selectExpr(*_REQUEST, "performer_id", "score", "true AS is_tied")
        )

    def _circles_of_films(self, releases: DataFrame) -> DataFrame:
        """Return (movie_id, home, period, weight) for each cohort a film contributes to."""
        home_countries = self._prolific.join(
            self._directed, self.directors.select("director_id", "home")
        )
        production_countries = releases.selectExpr(
            "movie_id", "explode(countries)", "period", f"{_COPRODUCER_WEIGHT}D"
        )
        period_weights = (
            f"stack(2, period, weight, period + 1, weight * {_FADED_WEIGHT}D)"
        )
        return (
            home_countries.selectExpr("movie_id", *_CIRCLE, "1D AS weight")
            .union(production_countries)
            .dropna()
            .groupBy("movie_id", *_CIRCLE)
            .agg(F.max("weight").alias("weight"))
            .selectExpr("movie_id", "home", f"{period_weights} AS (period, weight)")
        )

    def _credits(self, requests: DataFrame) -> DataFrame:
        """Join ``requests`` to each director's films, giving one row per request and film."""
        return self._prolific.join(
            self._directed.select("movie_id", "director_id"), requests
        )

    def _appearances(self, ranked: DataFrame, film_cohorts: DataFrame) -> DataFrame:
        """Join ranked performers to their films in the same cohort, one row per appearance."""
        roles = self._busy.join(
            self._cast, ranked.select("performer_id").distinct(), "semi"
        )
        return self._busy.join(
            self._crowded.join(roles, film_cohorts), ranked, also_on=_CIRCLE
        )

    def _free_places(
        self, requests: DataFrame, top_ranked: DataFrame, count: int
    ) -> DataFrame:
        """Return the first ``count`` ranks not held by the director or anyone they have cast."""
        credits = self._credits(requests)
        appearances = self._appearances(
            top_ranked, credits.select("movie_id", *_CIRCLE).distinct()
        )
        director_ranks = top_ranked.withColumnRenamed("performer_id", "director_id")
        eligible_expr = f"array_except(sequence(1L, size(taken) + {count}), taken)"
        return (
            self._codirected.join(credits, appearances, also_on=_CIRCLE)
            .select(*_REQUEST, "place")
            .union(
                requests.join(director_ranks, _REQUEST, "left").select(
                    *_REQUEST, "place"
                )
            )
            .groupBy(*_REQUEST)
            .agg(F.collect_set("place").alias("taken"))
            .selectExpr(*_REQUEST, f"slice({eligible_expr}, 1, {count}) AS places")
        )

    def _contenders(self, thresholds: DataFrame) -> DataFrame:
        """Group candidates who could reach their cohort's lowest threshold into pages of ``seats``."""
        min_thresholds = materialize(
            thresholds.groupBy(*_CIRCLE).agg(F.min("bar").alias("bar"))
        )
        candidates = self._populous.join(self._standings, min_thresholds).filter(
            "2 * standing >= bar"
        )
        return (
            number_rows_per_key(candidates, _CIRCLE, _ranking_order(), "place")
            .groupBy(*_CIRCLE, F.expr(f"(place - 1) div {_PAGE} AS page"))
            .agg(
                F.expr(
                    "sort_array(collect_list((place, performer_id, standing))) AS seats"
                )
            )
        )

    def _acquaintances(self, pages: DataFrame) -> DataFrame:
        """Build co-star bitmasks per performer and candidate page.

        ``met`` marks the candidates a performer appeared with in the cohort's films, and ``known``
        marks the performer's own slot.
        """
        candidate_bits = pages.selectExpr(
            *_CIRCLE,
            "page",
            "seats[0].standing AS best",
            "posexplode(seats.performer_id)",
        ).selectExpr(
            *_CIRCLE, "page", "best", "col AS performer_id", "shiftleft(1L, pos) AS met"
        )
        candidate_bits = materialize(candidate_bits)
        film_masks = (
            self._appearances(candidate_bits, self._film_circles)
            .groupBy("movie_id", *_CIRCLE, "page", "best")
            .agg(F.bit_or("met").alias("met"))
        )
        return (
            self._crowded.join(self._cast, film_masks)
            .selectExpr(*candidate_bits.columns, "0L AS known")
            .union(candidate_bits.selectExpr("*", "met AS known"))
            .groupBy(*_CIRCLE, "performer_id", "page", "best")
            .agg(F.bit_or("met").alias("met"), F.bit_or("known").alias("known"))
        )

    def _ties(self, thresholds: DataFrame, pages: DataFrame) -> DataFrame:
        """Count the castings that went to each candidate's co-stars, per director and page.

        The ``known`` bitmask marks candidates the director has already cast.
        """
        costar_masks = self._acquaintances(pages)
        credits = self._credits(thresholds)

        def count_ties(requests: DataFrame, group_keys: HotKeys) -> DataFrame:
            roles = self._crowded.join(self._cast, requests).select(
                *group_keys.columns, *_CIRCLE, "bar", "performer_id"
            )
            masks = self._busy.join(roles, costar_masks, also_on=_CIRCLE).filter(
                "2 * best >= bar"
            )
            masks = group_keys.spread(masks.drop("performer_id", "best", "bar"))
            return _sum_by_slot(
                repartition_for_compute(masks, *group_keys.sharded_columns),
                group_keys,
                "getbit(met, {})",
            )

        director_counts = self._directed.groupBy("movie_id").agg(
            F.count("*").alias("n_directors")
        )
        anthologies, metrics = materialize_measured(
            director_counts.filter(f"n_directors > {_FEW_DIRECTORS}"), n=F.count("*")
        )
        if not metrics["n"]:
            return count_ties(credits, self._prolific)
        regular_credits, anthology_credits = (
            self._codirected.join(credits, anthologies, how) for how in ("anti", "semi")
        )
        film_thresholds = anthology_credits.groupBy("movie_id", *_CIRCLE).agg(
            F.min("bar").alias("bar")
        )
        anthology_ties = self._codirected.join(
            anthology_credits,
            count_ties(film_thresholds, self._crowded),
            also_on=_CIRCLE,
        )
        ties = count_ties(regular_credits, self._prolific)
        return _sum_by_slot(
            ties.union(anthology_ties.select(*ties.columns)), self._prolific, "ties[{}]"
        )


def _ranking_order() -> list[Column]:
    return [F.desc("standing"), F.asc("performer_id")]


def _sum_by_slot(df: DataFrame, group_keys: HotKeys, sql_template: str) -> DataFrame:
    """Sum ``sql_template`` for each slot, per group and page, substituting the slot index for {}."""
    sum_exprs = ", ".join(f"sum({sql_template.format(slot)})" for slot in range(_PAGE))
    return df.groupBy(*group_keys.columns, *_CIRCLE, "page").agg(
        F.expr(f"array({sum_exprs}) AS ties"), F.bit_or("known").alias("known")
    )


def _build_director_profiles(director_films: DataFrame) -> DataFrame:
    """Return each director's ``home`` country, latest film period and number of castings.

    The home country is the most frequent country across their films. Ties are broken by how often
    a country is listed first.
    """
    is_first = "nvl(pos, 0) = 0"
    return (
        director_films.selectExpr("*", "posexplode_outer(countries) AS (pos, country)")
        .groupBy("director_id", "country")
        .agg(
            F.expr("count(country) AS n_films"),
            F.expr(f"count_if({is_first}) AS n_first"),
            F.expr("max(period) AS period"),
            F.expr(f"sum(IF({is_first}, count, NULL)) AS n_castings"),
        )
        .groupBy("director_id")
        .agg(
            F.expr("max_by(country, (n_films, n_first, country)) AS home"),
            F.expr("max(period) AS period"),
            F.expr("sum(n_castings) AS n_castings"),
        )
    )


def _build_ranking_requests(directors: DataFrame, count: int) -> DataFrame:
    """List each director's rankings to scan: their cohort's, plus the industry's if it may run out."""
    directors = directors.filter("director_id IS NOT NULL")
    may_need_fallback = f"nvl(n_ranked, 0) <= nvl(n_castings, 0) + {count}"
    cohort_requests = directors.filter("n_ranked > 0").select(*_REQUEST)
    return cohort_requests.union(
        directors.filter(may_need_fallback).selectExpr("director_id", *_INDUSTRY)
    )


def _top_performers(scored: DataFrame, count: int) -> DataFrame:
    """Return each director's top ``count`` performers, ranking cohort scores above fallbacks."""
    candidates = (
        repartition_for_compute(scored, "director_id")
        .groupBy("director_id", "performer_id")
        .agg(
            F.expr(f"min({_IS_INDUSTRY}) AS is_fallback"),
            F.expr("max(is_tied) AS is_tied"),
            F.expr(f"nvl(max(IF({_IS_INDUSTRY}, NULL, score)), max(score)) AS score"),
        )
    )
    order_by = ["is_fallback", F.desc("score"), "performer_id"]
    return top_per_group(candidates, ["director_id"], order_by, count).selectExpr(
        "director_id",
        "position",
        "performer_id",
        "IF(is_fallback, 'industry', IF(is_tied, 'collaborators', 'peers')) AS basis",
        "score",
    )
