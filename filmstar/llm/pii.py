"""Format-preserving pseudonymization of PII in text, using only Spark SQL expressions.

A regex finds candidates, each is validated, and valid ones are mapped through a keyed permutation
of all valid values of their kind. Card numbers map to card numbers with a valid check digit, and
dates map to dates. Equal values get the same pseudonym across documents, even when formatted
differently, and distinct values never collide. Rows are processed independently.
"""

import string
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstar.llm.feistel import FeistelCipher, let
from filmstar.llm.frames import (
    ROW_COLUMN,
    pack_input_columns,
    unpack_with_results,
    repartition_if_small,
)

# Lowercase alphabets used to permute email addresses; the uppercase ones are derived from them.
_LOWERCASE_ALPHABETS = (
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïñòóôõöøùúûüý",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
    "αβγδεζηθικλμνξοπρστυφχψω",
)
_ALPHABETS = (
    string.digits,
    *_LOWERCASE_ALPHABETS,
    *map(str.upper, _LOWERCASE_ALPHABETS),
)

# Supported date formats, mapping each regex to its Spark datetime pattern. Dates with slashes
# are parsed month-first, unless the first number is too large to be a month.
_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
_MONTH_PATTERN = f"(?:{'|'.join(_MONTHS)})"
_DAY_FIRST_PATTERN = r"(?:1[3-9]|[23]\d)/\d\d/\d{4}"
_DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": "yyyy-MM-dd",
    r"\d{4}/\d\d/\d\d": "yyyy/MM/dd",
    r"\d\d\.\d\d\.\d{4}": "dd.MM.yyyy",
    r"\d\d-\d\d-\d{4}": "dd-MM-yyyy",
    r"(?:0\d|1[0-2])/\d\d/\d{4}": "MM/dd/yyyy",
    _DAY_FIRST_PATTERN: "dd/MM/yyyy",
    rf"\d\d {_MONTH_PATTERN} \d{{4}}": "dd MMM yyyy",
    rf"{_MONTH_PATTERN} \d\d, \d{{4}}": "MMM dd, yyyy",
}
# The years 1900 to 2099 contain 17 * 4,297 days.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4_297)
# Three in five days fall after the 12th, so only about one in 10**25 cycle walks needs more steps.
_MAX_CYCLE_WALK_STEPS = 64

# A match cannot start or end inside a word or a longer dotted number. A time may follow a date.
_NUMBER_START = r"(?<![A-Za-z\d_])(?<!\d\.)"
_NUMBER_END = r"(?:(?![A-Za-z\d_]|\.\d)|(?=T\d\d:))"
_LOCAL_PART_CHAR = r"[\p{L}\p{M}\d._%+-]"


def pseudonymize(
    documents: DataFrame, secret: str, kinds_column: str | None = "pii_kinds"
) -> DataFrame:
    """Replace PII in ``text`` and list the kind of each replaced value in ``kinds_column``.

    Supported kinds are email, iban, card, phone, ssn, ip and date. Candidates that fail validation,
    such as a wrong check digit or February 30, are left unchanged. Text length is preserved. Only
    the fixed-length date formats above are detected; names and street addresses are not detected.
    A date like 25/12/1990 must map to a day after the 12th to still parse as day-first, so its
    pseudonym is only guaranteed to be unique and consistent among dates in that format.

    Null text stays null and has no kinds. Rows are processed independently. Other columns are
    preserved, but an existing ``kinds_column`` is overwritten. The key derived from ``secret``
    appears in the query plan, so event logs need the same protection as the secret.
    """
    pseudonymized = _replace_pii(documents, FeistelCipher(secret))
    if kinds_column is None:
        return unpack_with_results(pseudonymized)
    return unpack_with_results(
        pseudonymized.withColumnRenamed("kinds", kinds_column), kinds_column
    )


def depseudonymize(documents: DataFrame, secret: str) -> DataFrame:
    """Reverse ``pseudonymize`` using the same secret."""
    return unpack_with_results(
        _replace_pii(documents, FeistelCipher(secret, inverse=True))
    )


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the local part and domain separately, so addresses that share a domain still do."""
    local_part, domain, tld = (
        F.regexp_extract(value, r"(.+)@(.+)(\..+)", i) for i in (1, 2, 3)
    )
    parts = F.transform(
        F.array(local_part, domain),
        lambda part: cipher.permute_text(part, _ALPHABETS, "email"),
    )
    return F.concat(F.array_join(parts, "@"), tld)


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Keep the country code, permute the account number and recompute the check digits."""
    country = F.substring(value, 1, 2)

    def build_iban(account: Column) -> Column:
        char_values = F.transform(
            F.split(F.concat(account, country, F.lit("00")), ""),
            lambda character: F.conv(character, 36, 10).cast("int"),
        )
        remainder = F.aggregate(
            char_values,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )
        return F.concat(country, F.format_string("%02d", 98 - remainder), account)

    account = F.substr(_strip_formatting(value), F.lit(5))
    permuted = cipher.permute_text(
        account, [string.digits, string.ascii_uppercase], "iban"
    )
    is_valid = build_iban(account) == _strip_formatting(value)
    return F.when(is_valid, _restore_formatting(value, let(permuted, build_iban)))


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """Keep the leading network digit, permute the account and recompute the Luhn check digit."""

    def append_check_digit(payload: Column) -> Column:
        digits = F.split(F.reverse(payload), "").cast("array<int>")
        terms = F.transform(
            digits, lambda n, i: F.when((i % 2 == 1) | (n == 9), n).otherwise(2 * n % 9)
        )
        total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))

    network, account = (
        F.regexp_extract(_strip_formatting(value), "(.)(.+).", i) for i in (1, 2)
    )
    payload = F.concat(network, cipher.permute_text(account, [string.digits], "card"))
    is_valid = append_check_digit(F.concat(network, account)) == _strip_formatting(
        value
    )
    return F.when(
        is_valid, _restore_formatting(value, let(payload, append_check_digit))
    )


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the digits after the calling code prefix (one digit in zones 1 and 7, else two)."""
    digits = _strip_formatting(value)
    prefix_length = (
        F.when(value.rlike(r"^\+[17]"), 1)
        .when(value.startswith("+"), 2)
        .otherwise(F.length(digits) - 10)
    )
    permuted = cipher.permute_text(
        F.substr(digits, prefix_length + 1), [string.digits], "phone"
    )
    return _restore_formatting(
        value, F.concat(F.substring(digits, 1, prefix_length), permuted)
    )


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Permute within valid SSNs: area 1 to 899 except 666, with a nonzero group and serial."""
    area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + F.when(permuted[0] >= 665, 2).otherwise(1)
        return F.format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    symbols = F.array(area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1)
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(
        is_valid,
        let(cipher.permute(symbols, F.lit([898, 99, 9_999]), "ssn"), format_ssn),
    )


def _pseudonymize_ip(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an IPv4 address, keeping each octet's digit count (0-9, 10-99 or 100-255)."""
    octets = F.split(value, r"\.")
    offsets = F.transform(
        octets, lambda octet: F.lit([0, 10, 100])[F.length(octet) - 1]
    )
    radices = F.transform(
        octets, lambda octet: F.lit([10, 90, 156])[F.length(octet) - 1]
    )
    symbols = F.zip_with(
        octets, offsets, lambda octet, offset: octet.cast("int") - offset
    )
    in_range = F.zip_with(
        symbols, radices, lambda symbol, radix: symbol.between(0, radix - 1)
    )
    permuted = let(radices, lambda sizes: cipher.permute(symbols, sizes, "ip"))
    new_octets = F.zip_with(
        permuted, offsets, lambda symbol, offset: (symbol + offset).cast("string")
    )
    return F.when(F.array_min(in_range), F.array_join(new_octets, "."))


def _pseudonymize_date(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a date within the years 1900 to 2099, preserving its format."""
    first_day, (n_spans, span_days) = F.to_date(F.lit(_FIRST_DAY)), _DAY_RADICES

    def apply_matching_format(convert: Callable[[str], Column]) -> Column:
        formats = _DATE_FORMATS.items()
        return F.coalesce(
            *(F.when(value.rlike(pattern), convert(fmt)) for pattern, fmt in formats)
        )

    def parse_date(fmt: str) -> Column:
        year, month, day = (
            F.substring(value, fmt.index(f) + 1, fmt.count(f)) for f in "yMd"
        )
        if "MMM" in fmt:
            month = F.array_position(F.lit(_MONTHS), month)
        return F.concat_ws("-", year, month, day).try_cast("date")

    def format_date(date: Column) -> Column:
        return apply_matching_format(lambda fmt: F.date_format(date, fmt))

    def permute_date(date: Column) -> Column:
        day_offset = F.datediff(date, first_day)
        symbols = F.array(F.floor(day_offset / span_days), day_offset % span_days)
        permuted = cipher.permute(symbols, F.lit([n_spans, span_days]), "date")
        return let(
            permuted,
            lambda parts: F.date_add(first_day, parts[0] * span_days + parts[1]),
        )

    def cycle_walk(date: Column, step: Column) -> Column:
        """Apply one cycle-walking step; iterating restricts the permutation to days after the 12th."""
        return F.when(
            (step == 1) | (F.dayofmonth(date) <= 12), permute_date(date)
        ).otherwise(date)

    def replace_date(date: Column) -> Column:
        steps = F.sequence(
            F.lit(1),
            F.when(value.rlike(_DAY_FIRST_PATTERN), _MAX_CYCLE_WALK_STEPS).otherwise(1),
        )
        in_range = F.datediff(date, first_day).between(0, n_spans * span_days - 1)
        return F.when(in_range, let(F.aggregate(steps, date, cycle_walk), format_date))

    return let(apply_matching_format(parse_date), replace_date)


def _strip_formatting(value: Column) -> Column:
    return F.regexp_replace(value, r"[^A-Z\d]", "")


def _restore_formatting(value: Column, unformatted: Column) -> Column:
    """Insert the separators of ``value`` (spaces, brackets, dashes) into ``unformatted``."""
    separators = F.split(value, r"[A-Z\d]")
    parts = F.zip_with(
        separators,
        F.split(unformatted, ""),
        lambda sep, char: F.concat_ws("", sep, char),
    )
    return F.array_join(parts, "")


class _PiiKind(NamedTuple):
    name: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


_EMAIL_KIND = _PiiKind(
    "email",
    _LOCAL_PART_CHAR + r"++@(?:[\p{L}\d-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    _pseudonymize_email,
)
_NUMERIC_KINDS = (
    _PiiKind(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}"
        r"| [A-Z\d]{4}(?: (?![A-Z]{4})[A-Z\d]{4}){2,6}(?: \d{1,3})?)",
        _pseudonymize_iban,
    ),
    _PiiKind(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
    _PiiKind(
        "phone",
        r"(?:\+1[ .-]?|1-)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+1(?:[ .-]?\d){10}"
        r"|\+[2-9](?:[ .()-]{0,2}\d){7,14}",
        _pseudonymize_phone,
    ),
    _PiiKind("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    _PiiKind("ip", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ip),
    _PiiKind("date", "|".join(_DATE_FORMATS), _pseudonymize_date),
)
_NUMERIC_PATTERN = "|".join(kind.pattern for kind in _NUMERIC_KINDS)
_CANDIDATE_PATTERN = (
    rf"(?<!{_LOCAL_PART_CHAR}){_EMAIL_KIND.pattern}"
    rf"|(?=[A-Z\d(+]){_NUMBER_START}(?:{_NUMERIC_PATTERN}){_NUMBER_END}"
)


def _replace_pii(documents: DataFrame, cipher: FeistelCipher) -> DataFrame:
    text = F.col("text")

    def build_replacement(value: Column) -> Column:
        def add_case(case_expr: Column, kind: _PiiKind) -> Column:
            pseudonym = kind.pseudonym(value, cipher).alias("pseudonym")
            replacement = F.struct(
                F.lit(kind.name).alias("kind"), value.alias("value"), pseudonym
            )
            return case_expr.when(value.rlike(f"^(?:{kind.pattern})$"), replacement)

        return reduce(
            add_case, (_EMAIL_KIND, *_NUMERIC_KINDS), F.when(value.isNull(), None)
        )

    def apply_replacements(replacements: Column) -> Column:
        parts = F.zip_with(
            F.split(text, _CANDIDATE_PATTERN),
            replacements,
            lambda prefix, x: F.concat_ws(
                "", prefix, F.coalesce(x["pseudonym"], x["value"])
            ),
        )
        kinds = F.filter(replacements, lambda x: x["pseudonym"].isNotNull())["kind"]
        new_text = F.when(F.size(kinds) > 0, F.array_join(parts, "")).otherwise(text)
        return F.struct(new_text.alias("text"), kinds.alias("kinds"))

    # Skip the expensive regex for text that contains no digit or "@".
    matches = F.regexp_extract_all(text, F.lit(_CANDIDATE_PATTERN), 0)
    candidates = F.when(text.rlike(r"[\d@]"), matches).otherwise(F.array())
    result = let(F.transform(candidates, build_replacement), apply_replacements)
    result_df = repartition_if_small(documents).select(
        pack_input_columns(documents), result.alias("result")
    )
    row = F.col(ROW_COLUMN).withField("text", F.col("result.text"))
    return result_df.select(row.alias(ROW_COLUMN), "result.kinds")
