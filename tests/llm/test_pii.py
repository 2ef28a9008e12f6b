"""Test that pseudonymization is format-preserving, consistent and reversible. All PII is synthetic."""

import ipaddress
import re
from datetime import date, datetime, timedelta
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from filmstar.llm import queries
from filmstar.llm.feistel import FeistelCipher
from filmstar.llm.pii import pseudonymize, depseudonymize
from tests.llm.conftest import read_dataset_rows
from tests.support import assert_same_rows, get_data_dir, create_df, collect_rows

SECRET = "made up for the tests"

# Each list holds the same value in different formats.
FORMAT_VARIANTS = [
    ("card", ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"]),
    ("card", ["378282246310005", "3782 822463 10005"]),
    (
        "phone",
        ["+1 (202) 555-0143", "+12025550143", "+1 202 555 0143", "1-202-555-0143"],
    ),
    ("phone", ["(202) 555-0143", "202.555.0143"]),
    ("phone", ["+44 20 7946 0958", "+442079460958"]),
    ("iban", ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00"]),
    ("iban", ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32"]),
    ("email", ["ann.lee+x7@mail.example.com", "Ann.Lee+X7@Mail.Example.com"]),
    ("email", ["zoé_ß@example.org"]),
    ("ssn", ["123-45-6789"]),
    ("ip", ["192.0.2.17"]),
]
FORMAT_BY_DATE = {
    "1984-02-29": "%Y-%m-%d",
    "29.02.1984": "%d.%m.%Y",
    "02/29/1984": "%m/%d/%Y",
}
FORMAT_BY_DATE |= {
    "29-02-1984": "%d-%m-%Y",
    "29 Feb 1984": "%d %b %Y",
    "Feb 29, 1984": "%b %d, %Y",
}
DAY_FIRST_DATES = [
    f"{day}/{month:02}/1990" for day in range(13, 29) for month in range(1, 13)
]
NON_PII_VALUES = [
    *[
        "31/04/1990",
        "13/13/1990",
        "30 Feb 1984",
        "Feb 30, 1984",
        "12 Foo 1984",
        "12-34-5678",
    ],
    *[
        "4111111111111112",
        "x4111111111111111",
        "0.4111111111111111",
        "DE88370400440532013000",
    ],
    *["256.1.1.1", "1.2.3.4.5", "01.2.3.4", "2019-02-30", "1850-01-01", "666-12-3456"],
    *[
        "Version 2.0.",
        "a@b",
        "@example.com",
        "12345",
        "+1",
        "9" * 5_000,
        "a" * 200_000 + "@",
    ],
]
ADJACENT_PII_TEXT = (
    "é+1 (202) 555-0143 4111111111111111 192.0.2.17, +44 20 7946 0958 192.0.2.17!! 😀"
)


def passes_luhn(digits: str) -> bool:
    doubled = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return sum(doubled) % 10 == 0


def normalize_value(value: str) -> str:
    return re.sub(r"\W", "", value.lower())


def shape(text: str) -> list[str]:
    return [
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    ]


def generate_pii_values() -> dict[str, list[str]]:
    rng = Random(0)
    card_candidates = (f"5{rng.randrange(10**15):015}" for _ in range(3_000))
    return {
        "card": list(filter(passes_luhn, card_candidates)),
        "ip": [str(ipaddress.ip_address(rng.randrange(2**32))) for _ in range(300)],
        "date": [
            str(date(1900, 1, 1) + timedelta(n))
            for n in (*range(0, 73_049, 199), 73_048)
        ],
        "ssn": [f"{area:03}-99-0001" for area in range(1, 900) if area != 666],
    }


@pytest.fixture(scope="module")
def rewritten(spark) -> dict[str, tuple[str, list[str], str]]:
    """Map each input text to (pseudonymized text, detected PII kinds, restored text)."""
    texts = [
        text
        for _, texts in [*FORMAT_VARIANTS, *generate_pii_values().items()]
        for text in texts
    ]
    texts += [*FORMAT_BY_DATE, *DAY_FIRST_DATES, *NON_PII_VALUES, ADJACENT_PII_TEXT]
    texts_df = create_df(
        spark, [(text, text) for text in texts], "original string, text string"
    )
    pseudonymized_df = pseudonymize(texts_df, SECRET).withColumn(
        "hidden", F.col("text")
    )
    restored_df = depseudonymize(pseudonymized_df, SECRET).select(
        "original", "hidden", "pii_kinds", "text"
    )
    return {original: tuple(rest) for original, *rest in collect_rows(restored_df)}


def test_feistel_cipher_is_a_key_dependent_permutation(spark):
    domain = [
        list(symbols) for symbols in product(range(7), range(1), range(10), range(3))
    ]
    domain_df = create_df(
        spark, [(symbols,) for symbols in domain], "symbols array<int>"
    )
    permuted_columns = [
        FeistelCipher(key).permute(F.col("symbols"), F.lit([7, 1, 10, 3]), "test")
        for key in "ab"
    ]
    permutation_a, permutation_b = map(
        list, zip(*collect_rows(domain_df.select(*permuted_columns)))
    )
    assert sorted(permutation_a) == sorted(permutation_b) == domain
    assert sum(a == b for a, b in zip(permutation_a, permutation_b)) < 10


def test_pseudonymization_preserves_format_and_is_reversible(rewritten):
    for original, (pseudonymized, _, restored) in rewritten.items():
        assert shape(pseudonymized) == shape(original) and restored == original


@pytest.mark.parametrize("kind, spellings", FORMAT_VARIANTS)
def test_format_variants_map_to_same_pseudonym(rewritten, kind, spellings):
    assert all(rewritten[text][1] == [kind] for text in spellings)
    (pseudonym,) = {normalize_value(rewritten[text][0]) for text in spellings}
    assert pseudonym != normalize_value(spellings[0])
    if kind == "iban":
        assert (
            int("".join(str(int(c, 36)) for c in pseudonym[4:] + pseudonym[:4])) % 97
            == 1
        )


def test_date_pseudonym_is_consistent_across_formats(rewritten):
    (day,) = {
        datetime.strptime(rewritten[text][0], date_format)
        for text, date_format in FORMAT_BY_DATE.items()
    }
    assert day != datetime(1984, 2, 29)


def test_day_first_dates_remain_unambiguous(rewritten):
    assert all(
        rewritten[text][1] == ["date"] and rewritten[text][0] != text
        for text in DAY_FIRST_DATES
    )
    parsed_dates = {
        datetime.strptime(rewritten[text][0], "%d/%m/%Y") for text in DAY_FIRST_DATES
    }
    assert (
        len(parsed_dates) == len(DAY_FIRST_DATES)
        and min(parsed.day for parsed in parsed_dates) == 13
    )


def test_pseudonyms_are_valid_values(rewritten):
    is_ssn = re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}").fullmatch
    validators = {
        "card": passes_luhn,
        "ip": ipaddress.ip_address,
        "date": date.fromisoformat,
    }
    for kind, values in generate_pii_values().items():
        for pseudonym, kinds, original in map(rewritten.get, values):
            assert (
                kinds == [kind]
                and pseudonym != original
                and validators.get(kind, is_ssn)(pseudonym)
            )


def test_non_pii_values_are_unchanged(rewritten):
    assert all(rewritten[text][:2] == (text, []) for text in NON_PII_VALUES)


def test_adjacent_pii_values_are_detected_separately(rewritten):
    pseudonymized, kinds, _ = rewritten[ADJACENT_PII_TEXT]
    assert kinds == ["phone", "card", "ip", "phone", "ip"]
    assert pseudonymized.count(rewritten["192.0.2.17"][0]) == 2


def test_dataset_pii_is_replaced_and_clean_documents_are_unchanged(spark, capsys):
    result_df = queries.pseudonymized_documents(spark, get_data_dir("sf0.01"))
    pseudonymized = dict(collect_rows(result_df.select("doc_id", "text")))
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+|\+1 \(\d+\) [\d-]+|\b\d{16}\b|\d+\.\d+\.\d+\.\d+"
    )
    n_matches = 0
    for row in read_dataset_rows("documents"):
        values = [
            v
            for v in pii_pattern.findall(row["text"])
            if not v.isdigit() or passes_luhn(v)
        ]
        assert not any(value in pseudonymized[row["doc_id"]] for value in values)
        assert values or pseudonymized[row["doc_id"]] == row["text"]
        n_matches += len(values)
    assert n_matches > 20
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_handles_edge_case_documents_and_empty_input(odd_documents):
    result_df = pseudonymize(odd_documents, SECRET)
    assert_same_rows(
        collect_rows(result_df), [(*row, []) for row in collect_rows(odd_documents)]
    )
    assert collect_rows(pseudonymize(odd_documents.limit(0), SECRET)) == []
