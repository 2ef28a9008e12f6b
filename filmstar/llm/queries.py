"""Queries that run the corpus operators on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstar.llm import recipe
from filmstar.llm.embedding_dedup import find_near_duplicate_vectors
from filmstar.llm.language import identify_language, learn_profiles
from filmstar.llm.neighbours import find_nearest_neighbours
from filmstar.llm.pii import pseudonymize
from filmstar.llm.quality import score_quality
from filmstar.llm.simhash import find_near_duplicate_groups
from filmstar.llm.warc_reader import read_archives, resolve_revisits
from filmstar.llm.warc_writer import PAGE_ID_FIELD, write_archives
from filmstar.runtime import materialize, new_scratch_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return recipe.build_packing_manifest(
        read_corpus_table(spark, data_dir, "documents")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter("vec_id % 100 = 0"), embeddings, k=10
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    documents = read_corpus_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(
        documents, recipe.SHINGLE_WORDS, recipe.SIMHASH_RADIUS
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding out a fifth of the documents from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    profiles = learn_profiles(documents.filter(~held_out))
    texts = documents.select("doc_id", held_out.alias("held_out"), "text")
    return identify_language(texts, profiles).drop("text")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read back each page's record metadata."""
    archive_dir = new_scratch_path(spark)
    pages = read_corpus_table(spark, data_dir, "pages")
    write_archives(pages, archive_dir, segment_bytes=16_384, chunk_bytes=4_096)
    records = read_archives(spark, archive_dir).selectExpr(
        f"bigint(fields['{PAGE_ID_FIELD}']) AS page_id",
        "bigint(length(payload)) AS payload_bytes",
        *("payload_digest", "record_id", "record_type", "refers_to", "fault"),
    )
    resolved = resolve_revisits(
        materialize(records), "page_id", "payload_bytes", "payload_digest"
    )
    return resolved.selectExpr(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        "IF(record_type = 'revisit', original.page_id, NULL) AS refers_to",
        "fault",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    mix, doc_sizes = recipe.plan_mix(read_corpus_table(spark, data_dir, "documents"))
    return mix.count_copies(doc_sizes, recipe.MIX_BUDGET).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with their PII replaced by pseudonyms."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return pseudonymize(documents, recipe.get_pseudonym_secret(spark))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    held_out = _assign_fold(4) == 2
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored = score_quality(read_corpus_table(spark, data_dir, "documents"), labels)
    predicted = F.expr("int(score >= 0.7D) AS predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and group, matching within the same label."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_near_duplicate_vectors(embeddings, threshold=0.98, within="label")


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
