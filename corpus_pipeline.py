"""Corpus preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the table directory.
All stages except the last preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession

from filmstar.llm import recipe
from filmstar.llm.language import filter_known_languages, learn_profiles
from filmstar.llm.pii import pseudonymize
from filmstar.llm.queries import read_corpus_table
from filmstar.llm.simhash import drop_near_duplicates
from filmstar.runtime import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's language profiles."""
    return filter_known_languages(docs, learn_profiles(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the lowest document id in each near-duplicate group."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.SIMHASH_RADIUS)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII, preserving text length."""
    return pseudonymize(docs, recipe.get_pseudonym_secret(spark), kinds_column=None)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their id."""
    mix, _ = recipe.plan_mix(docs)
    return mix.take(docs, recipe.MIX_BUDGET)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk, including repeats, a position in a training sequence."""
    return recipe.build_packing_manifest(docs)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", replace_personal_data),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing each result as Parquet in shared scratch space."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
