"""Language identification by rank-order profiles (Cavnar and Trenkle 1994).

A profile lists the most frequent n-grams of a text or a language in order of frequency. The n-grams
are sequences of one to three characters from its lower-cased words, each word padded with a space
on either side. Ties are broken by length, shortest first, and then by code point.
"""

import unicodedata
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstar.llm.batches import to_code_points, slice_batches
from filmstar.llm.frames import (
    ROW_COLUMN,
    pack_input_columns,
    prepare_for_python_udf,
    unpack_with_results,
)
from filmstar.operators.ranking import top_per_group

UNDETERMINED = "und"

# Each n-gram is encoded as one integer, using this many bits per code point.
_CHARACTER_BITS = 21
_SPACE = ord(" ")
_SLICE_BYTES = 2**20
_CHARACTERS_PER_CHUNK = 2**17
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "margin": pa.float64()}
)


def learn_profiles(
    documents: DataFrame, profile_size: int = 1_000, max_languages: int = 300
) -> dict[str, list[str]]:
    """Build an n-gram profile for each language from rows of (text, lang).

    Rows with a null text or language are ignored, and duplicates are counted each time. A language
    whose texts contain no letters gets no profile. Only the profiles are collected to the driver.
    Raises ``ValueError`` if they exceed ``max_languages * profile_size`` entries in total.
    """
    labelled = prepare_for_python_udf(documents.select("lang", "text").dropna())
    counts = (
        labelled.mapInArrow(
            _count_ngrams_by_language, "lang string, gram bigint, n bigint"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    ranked = top_per_group(counts, ["lang"], [F.desc("n"), "gram"], profile_size)
    entries = ranked.select("lang", "position", "gram").take(
        max_languages * profile_size + 1
    )
    if len(entries) > max_languages * profile_size:
        raise ValueError(f"lang has more than {max_languages} values")
    profiles: dict[str, list[str]] = {}
    for language, _, ngram in sorted(entries):
        profiles.setdefault(language, []).append(_decode_ngram(ngram))
    return profiles


def identify_language(
    documents: DataFrame,
    profiles: Mapping[str, Sequence[str]],
    document_grams: int = 400,
) -> DataFrame:
    """Predict the language of ``text``, adding ``lang_pred``, ``score`` and ``margin`` columns.

    The distance to a language is the sum of rank differences over the ``document_grams`` most
    frequent n-grams of the whole text, with the maximum penalty for those missing from its profile.
    The nearest language is predicted, with ties broken by name. ``score`` is 1 minus its distance
    as a fraction of the maximum possible, and ``margin`` is its lead over the second-best score.

    Returns ``und`` with score 0 if the text is null or has no letters, or if there are no profiles.
    Rows are classified independently. Other columns are kept unless a result has the same name.
    """
    rank_table = _RankTable(profiles, document_grams)

    @F.arrow_udf("lang_pred string, score double, margin double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.array(
            [rank_table.nearest(text.as_py() or "") for text in texts], _PREDICTION_TYPE
        )

    # Mark the UDF nondeterministic so a filter on the prediction does not evaluate it twice.
    prediction = predict_language.asNondeterministic()("text").alias("verdict")
    classified = prepare_for_python_udf(documents).select(
        pack_input_columns(documents), prediction
    )
    return unpack_with_results(
        classified.select(ROW_COLUMN, "verdict.*"), *_PREDICTION_TYPE.names
    )


def filter_known_languages(
    documents: DataFrame, profiles: Mapping[str, Sequence[str]], min_score: float = 0.3
) -> DataFrame:
    """Keep rows of (text, lang, ...) that match a profile, filling null ``lang`` with the match.

    Drops texts that have no letters or score below ``min_score``, such as those in an unknown
    script. If there are no profiles, every text that contains a letter is kept.
    """
    if not profiles:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    classified = identify_language(
        documents.select(pack_input_columns(documents), "text"), profiles
    )
    matched = classified.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )
    language = F.coalesce(F.col(ROW_COLUMN)["lang"], "lang_pred")
    return unpack_with_results(
        matched.withColumn(ROW_COLUMN, F.col(ROW_COLUMN).withField("lang", language))
    )


class _RankTable:
    """Lookup table of the rank of every profiled n-gram in every language."""

    def __init__(
        self, profiles: Mapping[str, Sequence[str]], document_grams: int
    ) -> None:
        self._languages = sorted(profiles)
        self._document_grams = document_grams
        self._penalty = max([document_grams, *map(len, profiles.values())])
        encoded = [
            [_encode_ngram(ngram) for ngram in profiles[name]]
            for name in self._languages
        ]
        # Row 0 is a sentinel for n-grams that appear in no profile.
        self._grams = np.unique([0, *(ngram for ngrams in encoded for ngram in ngrams)])
        self._ranks = np.full(
            (len(self._grams), len(encoded)), 2 * self._penalty, np.int32
        )
        for lang_idx, ngrams in enumerate(encoded):
            self._ranks[np.searchsorted(self._grams, ngrams), lang_idx] = np.arange(
                len(ngrams)
            )

    def nearest(self, text: str) -> tuple[str, float, float]:
        ngrams, counts = _count_ngrams(text)
        if not len(ngrams) or not self._languages:
            return UNDETERMINED, 0.0, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self._document_grams]]
        indices = np.searchsorted(self._grams, profile, side="right") - 1
        indices[self._grams[indices] != profile] = 0
        rank_diffs = np.abs(self._ranks[indices] - np.arange(len(profile))[:, None])
        scores = 1 - np.minimum(rank_diffs, self._penalty).mean(axis=0) / self._penalty
        *_, second_best, best = sorted([0.0, *scores.tolist()])
        return self._languages[scores.argmax()], best, best - second_best


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            language_batch = batch.filter(pc.equal(batch["lang"], language))
            for batch_slice in slice_batches([language_batch], "text", _SLICE_BYTES):
                ngrams, counts = _count_ngrams(
                    " ".join(batch_slice["text"].to_pylist())
                )
                labels = pa.repeat(language, len(ngrams))
                yield pa.record_batch({"lang": labels, "gram": ngrams, "n": counts})


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct encoded n-grams of ``text`` in ascending order, and their counts."""
    code_points = to_code_points(f" {unicodedata.normalize('NFC', text).lower()} ")
    ngrams, counts = _count_chunk_ngrams(code_points, 0)
    for start in range(_CHARACTERS_PER_CHUNK, len(code_points), _CHARACTERS_PER_CHUNK):
        chunk_ngrams, chunk_counts = _count_chunk_ngrams(code_points, start)
        ngrams, inverse = np.unique(
            np.append(ngrams, chunk_ngrams), return_inverse=True
        )
        counts = np.bincount(inverse, np.append(counts, chunk_counts)).astype(np.int64)
    return ngrams, counts


def _count_chunk_ngrams(
    code_points: np.ndarray, start: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that start in one chunk. Chunking bounds memory use for any text size."""
    code_points = code_points[start : start + _CHARACTERS_PER_CHUNK + 2]
    chunk = slice(_CHARACTERS_PER_CHUNK)
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    unigrams = np.where(is_letter, code_points, _SPACE).astype(np.int64)
    bigrams = unigrams[:-1] << _CHARACTER_BITS | unigrams[1:]
    trigrams = bigrams[:-1] << _CHARACTER_BITS | unigrams[2:]
    word_masks = is_letter, is_letter[:-1] | is_letter[1:], is_letter[1:-1]
    ngrams = [
        codes[chunk][mask[chunk]]
        for codes, mask in zip((unigrams, bigrams, trigrams), word_masks)
    ]
    return np.unique(np.concatenate(ngrams), return_counts=True)


def _encode_ngram(ngram: str) -> int:
    return sum(
        ord(char) << _CHARACTER_BITS * i for i, char in enumerate(reversed(ngram))
    )


def _decode_ngram(encoded: int) -> str:
    prefix, code_point = divmod(encoded, 2**_CHARACTER_BITS)
    return (_decode_ngram(prefix) if prefix else "") + chr(code_point)
