"""Exact edit-distance self-join within blocks that avoids all-pairs comparison of large blocks.

Entries are bucketed so that every matching pair shares a bucket. Small buckets are compared
pairwise; entries in oversized ones overflow to a more selective but more expensive stage:

1. bucket by blocking key;
2. bucket by blocking key and text segment, since k edits leave one of k + 1 segments unchanged
   (Li et al., "Pass-Join", 2011);
3. bucket by blocking key and each variant of the text with up to k deletions (its deletion
   neighbourhood), which only similar texts have in common.

Entries are (id, block, text) rows without nulls. The blocking key ``block`` may be of any type.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmstar.operators.skew import HotKeys
from filmstar.runtime import materialize, materialize_measured
from filmstar.sizing import repartition_for_compute

# Largest bucket sizes in stages 1 and 2 for which pairwise comparison is cheaper than the next stage.
BUCKET_LIMITS = (64, 512)

_PAIR_COLUMNS = ["block", "id_a", "text_a", "id_b", "text_b", "distance"]


def find_similar_pairs(
    entries: DataFrame, max_edits: int, limits: tuple[int, int] = BUCKET_LIMITS
) -> DataFrame:
    """Return (id_a, id_b, distance) for all ids with texts within ``max_edits`` in the same block.

    ``id_a`` is the smaller id, and ``distance`` is the minimum across the entries of the two ids.
    """
    pairs, overflow = _compare_blocks(entries, max_edits, limits[0])
    if overflow is not None:
        texts = _deduplicate_texts(overflow)
        exact_matches = texts.selectExpr(
            "block", "text AS text_a", "text AS text_b", "0 AS distance"
        )
        fuzzy_matches = _compare_texts(texts, max_edits, limits[1], _pairs_by_deletion)
        hot_texts = HotKeys.find(overflow, "block", "text")
        expanded = (
            fuzzy_matches.select(*exact_matches.columns).distinct().union(exact_matches)
        )
        for side in "ab":
            side_entries = overflow.selectExpr(
                "block", f"id AS id_{side}", f"text AS text_{side}"
            )
            expanded = hot_texts.named("block", f"text_{side}").join(
                side_entries, expanded
            )
        pairs = pairs.unionByName(expanded)
    return (
        pairs.filter("id_a != id_b")
        .groupBy(
            F.expr("least(id_a, id_b) AS id_a"), F.expr("greatest(id_a, id_b) AS id_b")
        )
        .agg(F.expr("bigint(min(distance)) AS distance"))
    )


def find_one_edit_links(
    entries: DataFrame, limits: tuple[int, int] = BUCKET_LIMITS
) -> DataFrame:
    """Return enough (id_a, id_b) edges to connect all ids whose texts are at most one edit apart.

    A large group of mutually similar entries is linked to one representative instead of pairwise,
    so the edge count grows linearly with the number of entries.
    """
    pairs, overflow = _compare_blocks(entries, 1, limits[0])
    links = pairs.select("id_a", "id_b")
    if overflow is None:
        return links
    fuzzy_matches = _compare_texts(
        _deduplicate_texts(overflow),
        1,
        limits[1],
        lambda texts, _: _star_links_by_wildcard(texts),
    )
    return links.union(overflow.select("id", "first_id")).union(
        fuzzy_matches.select("id_a", "id_b")
    )


def _compare_blocks(
    entries: DataFrame, max_edits: int, max_bucket_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Run stage 1. Overflow entries include ``first_id``, the minimum id per block and text."""
    bucketed = entries.withColumn("bucket", F.xxhash64("block"))
    hot_buckets = HotKeys.find(bucketed, "bucket")
    pairs, overflow = _compare_small_buckets(
        bucketed.distinct(), hot_buckets, "a.id < b.id", max_edits, max_bucket_size
    )
    if overflow is None:
        return pairs, None
    hot_texts = HotKeys.find(overflow, "block", "text")
    return pairs, materialize(hot_texts.with_totals(overflow, first_id=F.min("id")))


def _deduplicate_texts(overflow: DataFrame) -> DataFrame:
    return overflow.filter("id = first_id").drop("first_id")


def _compare_texts(
    texts: DataFrame,
    max_edits: int,
    max_bucket_size: int,
    final_stage: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Run stages 2 and 3 on entries already deduplicated by block and text."""
    segments_sql = f"inline({_segment_buckets_sql(max_edits)})"
    bucketed = repartition_for_compute(texts, "block", "text").selectExpr(
        "*", segments_sql
    )
    pairs, overflow = _compare_small_buckets(
        bucketed,
        HotKeys.find_in_exploded(bucketed, "bucket"),
        "a.is_own AND a.text != b.text",
        max_edits,
        max_bucket_size,
    )
    if overflow is None:
        return pairs
    return pairs.union(
        final_stage(
            repartition_for_compute(overflow, "block", "text").distinct(), max_edits
        )
    )


def _compare_small_buckets(
    bucketed: DataFrame,
    hot_buckets: HotKeys,
    candidate_filter: str,
    max_edits: int,
    max_bucket_size: int,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the matching pairs in small buckets and the entries of oversized ones (or None)."""
    non_singletons, metrics = materialize_measured(
        hot_buckets.with_totals(bucketed, size=F.count("*")).filter("size > 1"),
        left_over=F.count_if(F.col("size") > max_bucket_size),
    )
    pairs = _compare_candidates(
        non_singletons.filter(f"size <= {max_bucket_size}"), candidate_filter, max_edits
    )
    overflow = non_singletons.filter(f"size > {max_bucket_size}").select(
        "id", "block", "text"
    )
    return pairs, overflow if metrics["left_over"] else None


def _compare_candidates(
    bucketed: DataFrame,
    candidate_filter: str,
    max_edits: int,
    hot_buckets: HotKeys = HotKeys(("bucket",)),
) -> DataFrame:
    join_condition = " AND ".join(
        f"a.{column} = b.{column}" for column in hot_buckets.sharded_columns
    )
    distance = f"levenshtein(a.text, b.text, {max_edits})"
    # Compare blocks with BETWEEN instead of = to keep them out of the join and shuffle key.
    is_match = f"{candidate_filter} AND {distance} >= 0 AND a.block BETWEEN b.block AND b.block"
    # Force a sort-merge join: Spark estimates size from the unexploded entries and might broadcast.
    return (
        hot_buckets.spread(bucketed)
        .alias("a")
        .join(
            hot_buckets.replicate(bucketed).alias("b").hint("merge"),
            F.expr(f"{join_condition} AND {is_match}"),
        )
        .selectExpr("a.block", "a.id", "a.text", "b.id", "b.text", distance)
        .toDF(*_PAIR_COLUMNS)
    )


def _segment_buckets_sql(max_edits: int) -> str:
    """Build SQL to bucket a text by its segments and those it may share with texts no longer than it."""
    n_segments = max_edits + 1
    buckets = []
    for length_diff in range(n_segments):
        length = f"(length(text) - {length_diff})"
        for segment in range(n_segments):
            start, end = (
                f"({boundary} * {length} div {n_segments})"
                for boundary in (segment, segment + 1)
            )
            # Some unchanged segment has at most `segment` edits before it and the rest after it.
            edits_after = max_edits - segment
            min_shift = max(-segment, length_diff - edits_after)
            max_shift = min(segment, length_diff + edits_after)
            for shift in range(min_shift, max_shift + 1):
                substring = f"substring(text, {start} + {shift + 1}, {end} - {start})"
                buckets.append(
                    f"struct(xxhash64(block, {length}, {segment}, {substring}) AS bucket, "
                    f"{length_diff == shift == 0} AS is_own)"
                )
    return f"array({', '.join(buckets)})"


def _pairs_by_deletion(texts: DataFrame, max_edits: int) -> DataFrame:
    """Run stage 3. Deletions are applied left to right; deleting just past the end is a no-op."""
    variants = texts.selectExpr("*", "text AS rest", "1 AS at")
    for _ in range(max_edits):
        variants = variants.withColumn(
            "at", F.expr("explode(sequence(at, length(rest) + 1))")
        )
        variants = variants.withColumn(
            "rest", F.expr("overlay(rest PLACING '' FROM at FOR 1)")
        )
    bucketed = variants.selectExpr(
        "id", "block", "text", "xxhash64(block, rest) AS bucket"
    )
    hot_buckets = HotKeys.find_for_pairs(bucketed, "bucket")
    return _compare_candidates(
        bucketed.distinct(), "a.text < b.text", max_edits, hot_buckets
    )


def _star_links_by_wildcard(texts: DataFrame) -> DataFrame:
    """Run stage 3 for one edit, linking texts that share a wildcard pattern to one representative.

    The wildcard matches zero or one character, so these texts are all within one edit. A pattern
    matches at most one text per character of the alphabet, which bounds the window partition size.
    """
    patterns = texts.selectExpr(
        "*", "explode(sequence(0, 2 * length(text))) AS step"
    ).selectExpr(
        "*",
        "left(text, step div 2) AS head",
        "substring(text, (step + 1) div 2 + 1) AS tail",
    )
    representative = F.min(F.struct("id", "text")).over(
        Window.partitionBy("block", "head", "tail")
    )
    return (
        patterns.withColumn("hub", representative)
        .filter("text != hub.text")
        .selectExpr("block", "id", "text", "hub.id", "hub.text", "1")
        .toDF(*_PAIR_COLUMNS)
    )
