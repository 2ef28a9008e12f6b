"""Document-level statistics that distinguish prose from lists, all caps, markup and repetition."""

from collections import Counter
from collections.abc import Iterator
from math import log1p
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from filmstar.llm.batches import to_code_points
from filmstar.llm.frames import prepare_for_python_udf

_SENTENCE_TERMINATORS = tuple(".!?。")
_PROSE_PUNCTUATION = ".,;:'\"-。、"
_SHORT_WORD_LENGTH = 3


class TextStatistics(NamedTuple):
    """Log-scaled lengths and character-, word- and line-level ratios of a text."""

    log_words: float
    log_word_length: float
    log_line_words: float
    letters: float
    capitals: float
    digits: float
    prose_marks: float
    other_symbols: float
    short_words: float
    distinct_words: float
    commonest_word: float
    doubled_words: float
    repeated_lines: float
    ended_lines: float

    @classmethod
    def of(cls, text: str) -> "TextStatistics":
        """Compute the statistics of a text, returning all zeros if it has no words."""
        words = text.split()
        if not words:
            return cls(*[0.0] * len(cls._fields))
        lines = list(filter(None, map(str.strip, text.splitlines())))
        word_counts = Counter(words)
        word_lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points, counts = np.unique(to_code_points(text), return_counts=True)
        characters = code_points.view("<U1")
        char_ratios = counts / word_lengths.sum()
        letter_ratio = char_ratios @ np.strings.isalpha(characters)
        digit_ratio = char_ratios @ np.strings.isdigit(characters)
        punctuation_ratio = (
            sum(map(text.count, _PROSE_PUNCTUATION)) / word_lengths.sum()
        )
        return cls(
            log_words=log1p(len(words)),
            log_word_length=log1p(word_lengths.mean()),
            log_line_words=log1p(len(words) / len(lines)),
            letters=letter_ratio,
            capitals=char_ratios @ np.strings.isupper(characters),
            digits=digit_ratio,
            prose_marks=punctuation_ratio,
            other_symbols=1 - letter_ratio - digit_ratio - punctuation_ratio,
            short_words=np.count_nonzero(word_lengths <= _SHORT_WORD_LENGTH)
            / len(words),
            distinct_words=len(word_counts) / len(words),
            commonest_word=(max(word_counts.values()) - 1) / len(words),
            doubled_words=sum(map(eq, words, words[1:])) / len(words),
            repeated_lines=1 - len(set(lines)) / len(lines),
            ended_lines=sum(line.endswith(_SENTENCE_TERMINATORS) for line in lines)
            / len(lines),
        )


def text_statistics(documents: DataFrame) -> DataFrame:
    """Return (doc_id, statistics) for each (doc_id, text) row. Null text is treated as empty."""

    def compute_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [TextStatistics.of(text.as_py() or "") for text in batch["text"]]
            statistics = pa.array(rows, pa.list_(pa.float64()))
            yield pa.record_batch({"doc_id": batch["doc_id"], "statistics": statistics})

    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    return prepare_for_python_udf(texts).mapInArrow(
        compute_statistics, "doc_id bigint, statistics array<double>"
    )
