"""Mix the sources of a corpus to target weights using only Spark SQL.

Each document gets a sampling hash (``draw``). A source is repeated for as many full passes as fit
its target, plus a partial pass over the documents whose hash is below a threshold. The threshold
comes from a histogram of token counts by hash prefix, where only the bucket that exhausts the
budget is split further. Documents are never sorted, and a skewed source is spread over all buckets.

Thresholds for several budgets are computed together, and the mixes are nested: a larger budget
includes every document at least as often as a smaller one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmstar.functions.columns import ColumnOrName
from filmstar.llm.frames import Lookup, pack_input_columns, unpack_with_results
from filmstar.operators.ordered import number_rows
from filmstar.runtime import materialize, materialize_measured

_SAMPLING_HASH_BITS = 60
_BITS_PER_LEVEL = 10


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), repeating ``cycle`` over sources in code point order, nulls last."""
    sources = documents.select("source").distinct()
    numbered = number_rows(sources, [F.asc_nulls_last("source")], "number")
    weights = F.lit([float(weight) for weight in cycle])
    return numbered.select(
        "source", weights[(F.col("number") - 1) % len(cycle)].alias("weight")
    )


@dataclass(frozen=True)
class Mix:
    """A sampling plan: the token target, full passes and hash threshold per source and budget."""

    rules: DataFrame
    budgets: tuple[float, ...]
    seed: int

    @classmethod
    def plan(
        cls,
        documents: DataFrame,
        weights: DataFrame,
        budgets: Sequence[float] = (1.0,),
        max_repeats: int = 2,
        seed: int = 0,
    ) -> "Mix":
        """Build a sampling plan from documents (doc_id, source, size) and weights (source, weight).

        Each budget is a multiple of the total corpus size, allocated to sources by weight. Targets
        are capped at ``max_repeats`` times the source's size, and the excess is redistributed.

        A null source is treated as its own source. A source without a positive weight or size gets
        no allocation, and duplicate weight rows are summed. A null or negative size counts as 0.
        ``documents`` is scanned twice, so materialize it first if sizes are expensive to compute.
        """
        size = F.expr("greatest(bigint(size), 0) AS size")
        hashed = documents.select(_source_key(), _sampling_hash(seed), size)
        histogram = materialize(
            _build_histogram(hashed, ["key"], _SAMPLING_HASH_BITS - _BITS_PER_LEVEL)
        )
        sources = materialize(_join_source_weights(histogram, weights))
        targets = _compute_token_targets(sources, budgets, max_repeats)
        thresholds = _find_sampling_thresholds(hashed, histogram, targets)
        rules = targets.join(thresholds, ["key", "budget"], "left").fillna(
            {"threshold": 0}
        )
        return cls(rules.drop("wanted"), tuple(budgets), seed)

    def count_copies(self, documents: DataFrame, budget: float) -> DataFrame:
        """Add ``source_size``, ``target`` and the repeat count ``copies`` for a planned budget.

        Documents are never split, so a source can miss its target by up to half a document. Rows
        with equal or null ids share a hash and are sampled together. Sources missing from the plan
        get 0 in all three columns. Other columns are kept unless a result has the same name.
        """
        rules = Lookup.of(
            self.rules.filter(F.col("budget") == self.budgets.index(budget))
        )
        hashed = documents.select(
            pack_input_columns(documents), _source_key(), _sampling_hash(self.seed)
        )
        with_copies = (
            rules.join_to(hashed, "key")
            .withColumn("copies", F.expr("int(passes) + int(draw < threshold)"))
            .fillna(0, ["source_size", "target", "copies"])
        )
        return unpack_with_results(with_copies, "source_size", "target", "copies")

    def take(self, documents: DataFrame, budget: float) -> DataFrame:
        """Return the mixed corpus, repeating each row unchanged according to ``count_copies``."""
        packed = documents.select("doc_id", "source", pack_input_columns(documents))
        with_copies = self.count_copies(packed, budget)
        return unpack_with_results(
            with_copies.selectExpr("*", "explode(array_repeat(0, copies))")
        )


def _source_key() -> Column:
    # Wrap the source in a struct to make the join key null-safe.
    return F.struct(F.col("source").cast("string").alias("source")).alias("key")


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id"), 64 - _SAMPLING_HASH_BITS
    ).alias("draw")


def _build_histogram(
    hashed: DataFrame, group_cols: Sequence[str], shift: int
) -> DataFrame:
    return hashed.groupBy(*group_cols, F.shiftright("draw", shift).alias("bucket")).agg(
        F.sum("size").alias("tokens"),
        F.min("draw").alias("low"),
        F.max("draw").alias("high"),
    )


def _join_source_weights(histogram: DataFrame, weights: DataFrame) -> DataFrame:
    source_weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    return (
        histogram.groupBy("key")
        .agg(F.sum("tokens").alias("source_size"))
        .join(source_weights, "key", "left")
        .withColumn("weight", F.expr("greatest(weight, 0D)"))
    )


def _compute_token_targets(
    sources: DataFrame, budgets: Sequence[float], max_repeats: int
) -> DataFrame:
    """Compute the target, full passes and remaining tokens (``wanted``) per source and budget."""
    token_cap = F.col("source_size") * float(max_repeats)
    rates = [_tokens_per_weight(sources, token_cap, budget) for budget in budgets]
    return (
        sources.select("*", F.posexplode(F.lit(rates)).alias("budget", "level"))
        .withColumn("target", F.least(token_cap, F.col("level") * F.col("weight")))
        .withColumn(
            "passes", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("wanted", F.expr("target - passes * source_size"))
        .drop("weight", "level")
    )


def _tokens_per_weight(sources: DataFrame, token_cap: Column, budget: float) -> float:
    """Compute tokens per unit weight, redistributing the excess of capped sources to the others."""
    rate, n_capped = 0.0, -1
    while True:
        is_capped = (F.col("weight") > 0) & (F.col("weight") * rate >= token_cap)
        capped_tokens = F.sum(F.when(is_capped, token_cap).otherwise(0))
        totals = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            (F.sum("source_size") * budget - capped_tokens).alias("rest"),
            F.sum(F.when(~is_capped, F.col("weight"))).alias("weight"),
        ).first()
        if totals.n_full == n_capped or not totals.weight:
            return rate
        rate = max(rate, totals.rest / totals.weight)
        n_capped = totals.n_full


def _find_sampling_thresholds(
    hashed: DataFrame, histogram: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return (key, budget, threshold) by splitting boundary buckets until each holds one hash."""
    buckets = histogram.join(targets.select("key", "budget", "wanted"), "key")
    resolved = []
    for shift in range(_SAMPLING_HASH_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        boundaries, metrics = materialize_measured(
            _find_boundary_buckets(buckets), n_open=F.expr("count_if(low < high)")
        )
        resolved.append(boundaries.filter("low = high"))
        if not metrics["n_open"]:
            break
        unresolved = boundaries.filter("low < high").select(
            "key", "bucket", "budget", "wanted"
        )
        bucketed = hashed.withColumn("bucket", F.shiftright("draw", shift))
        hashed = materialize(bucketed.join(unresolved, ["key", "bucket"], "semi"))
        boundary_docs = hashed.join(unresolved, ["key", "bucket"])
        buckets = _build_histogram(
            boundary_docs, ["key", "budget", "wanted"], shift - _BITS_PER_LEVEL
        )
    # Include the boundary document if that brings the total at least as close to the target.
    threshold = "low + int(2 * wanted >= tokens) AS threshold"
    return reduce(DataFrame.unionByName, resolved).selectExpr(
        "key", "budget", threshold
    )


def _find_boundary_buckets(buckets: DataFrame) -> DataFrame:
    """Return the bucket that exhausts each budget, with the remaining tokens in ``wanted``."""
    running_total = F.sum("tokens").over(
        Window.partitionBy("key", "budget").orderBy("bucket")
    )
    remaining = F.col("wanted") - (running_total - F.col("tokens"))
    return buckets.withColumn("wanted", remaining).filter(
        "wanted > 0 AND wanted <= tokens"
    )
