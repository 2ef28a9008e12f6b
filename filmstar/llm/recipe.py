"""Corpus preparation settings shared by the queries and the pipeline."""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstar.llm.mixing import Mix, assign_cyclic_weights, word_count
from filmstar.llm.packing import pack_pieces
from filmstar.llm.tokens import tokenize_into_pieces
from filmstar.runtime import materialize

_LOG = logging.getLogger(__name__)

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"

SHINGLE_WORDS = 3
SIMHASH_RADIUS = 3

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_REPEATS = 2

SECRET_CONFIG_KEY = "spark.filmstar.pseudonyms.secret"
_INSECURE_DEFAULT_SECRET = "not a secret"


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's secret, or warn and fall back to an insecure default for testing."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        _LOG.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_CONFIG_KEY
        )
    return secret or _INSECURE_DEFAULT_SECRET


def plan_mix(documents: DataFrame) -> tuple[Mix, DataFrame]:
    """Plan the source mix by word count and return it with its (doc_id, source, size) input."""
    doc_sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    weights = assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    return Mix.plan(doc_sizes, weights, [MIX_BUDGET], MAX_REPEATS), doc_sizes


def build_packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position, replacing its token ids with a checksum to avoid shuffling them."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
