"""Test language profiles and distances against a Python reference, and check held-out accuracy."""

from collections import Counter
from zlib import crc32

import pytest
import regex

from filmstar.llm import queries
from filmstar.llm.language import (
    identify_language,
    filter_known_languages,
    learn_profiles,
)
from tests.llm.conftest import DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS, read_dataset_rows
from tests.support import assert_same_rows, get_data_dir, create_df, collect_rows


def compute_expected_profile(texts, size: int) -> list[str]:
    counts = Counter()
    for word in regex.findall(r"\p{L}+", " ".join(filter(None, texts)).lower()):
        padded = f" {word} "
        counts.update(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def compute_expected_prediction(
    text: str | None, profiles: dict, size: int, penalty: int
) -> tuple:
    ngrams = compute_expected_profile([text], size)
    if not ngrams:
        return "und", 0.0
    distances = {
        language: sum(
            abs(profile.index(g) - rank) if g in profile else penalty
            for rank, g in enumerate(ngrams)
        )
        for language, profile in sorted(profiles.items())
    }
    return min(distances, key=distances.get), 1 - min(distances.values()) / (
        penalty * len(ngrams)
    )


def test_edge_case_predictions_match_reference(odd_documents):
    profiles = learn_profiles(odd_documents, profile_size=60)
    assert profiles == {
        language: compute_expected_profile(
            [text for _, text, lang, _ in EDGE_CASE_DOCUMENTS if lang == language], 60
        )
        for language in ("de", "en")
    }
    predictions_df = identify_language(odd_documents, profiles, document_grams=30)
    passthrough_columns = [name for name in odd_documents.columns if name != "score"]
    assert predictions_df.columns == [
        *passthrough_columns,
        "lang_pred",
        "score",
        "margin",
    ]
    assert_same_rows(
        collect_rows(predictions_df.select("doc_id", "lang_pred", "score")),
        [
            (doc_id, *compute_expected_prediction(text, profiles, 30, 60))
            for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
        ],
    )


def test_held_out_accuracy(spark):
    true_labels = {row["doc_id"]: row["lang"] for row in read_dataset_rows("documents")}
    rows = collect_rows(queries.document_languages(spark, get_data_dir("sf0.01")))
    assert sorted(row[0] for row in rows) == sorted(true_labels)
    assert all(
        row[1] == (crc32(b"%d" % row[0]) % 5 == 0) and 0 <= row[3] <= 1 for row in rows
    )
    is_correct = [
        true_labels[doc_id] == predicted
        for doc_id, held_out, predicted, *_ in rows
        if held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_prediction_uses_full_text(spark):
    profiles = {
        "a": compute_expected_profile(["abab baba"], 50),
        "x": compute_expected_profile(["xyxy yxyx"], 50),
    }
    text_df = create_df(
        spark, [("abab " * 20_000 + "xyxy yxyx " * 30_000,)], "text string"
    )
    assert collect_rows(
        identify_language(text_df, profiles, 10).select("lang_pred")
    ) == [("x",)]


def test_unknown_scripts_and_texts_without_letters_are_rejected(spark):
    rows = [
        (1, "the cat sat", "en"),
        (2, "the cat", None),
        (3, "кошка", None),
        (4, "42", "en"),
    ]
    documents_df = create_df(spark, [(*row, "web") for row in rows], DOCUMENTS_SCHEMA)
    filtered_df = filter_known_languages(documents_df, learn_profiles(documents_df))
    assert_same_rows(
        collect_rows(filtered_df),
        [(1, "the cat sat", "en", "web"), (2, "the cat", "en", "web")],
    )
    assert filter_known_languages(documents_df, {}).count() == 3


def test_language_is_undetermined_without_training_data(no_documents, odd_documents):
    profiles = learn_profiles(no_documents)
    assert collect_rows(identify_language(no_documents, profiles)) == []
    predictions_df = identify_language(odd_documents, profiles).select(
        "lang_pred", "score"
    )
    assert set(collect_rows(predictions_df)) == {("und", 0.0)}


def test_raises_when_max_languages_is_exceeded(odd_documents):
    with pytest.raises(ValueError, match="more than 1 values"):
        learn_profiles(odd_documents, profile_size=10, max_languages=1)
