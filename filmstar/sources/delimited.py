"""Strict parsing of delimited lines, with a reject reason for every line that fails validation.

Spark's CSV reader silently repairs malformed quoting, supports only one null token and does not
report why it rejected a row. Loads need strict quoting, multiple null tokens and reject reasons,
so lines are split and validated with SQL expressions.
"""

import re
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame

from filmstar.schemas import DATE, INTEGER, RATING, TEXT, FileFormat, SourceTable

# The only formats accepted for each type; Spark's casts alone are much more permissive.
_TYPE_PATTERNS = {
    INTEGER: r"[+-]?[0-9]+",
    RATING: r"[+-]?[0-9]+(\.[0-9]+)?",
    DATE: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def split_lines(
    lines: DataFrame, column_names: Sequence[str], file_format: FileFormat
) -> DataFrame:
    """Add ``n_fields`` and the string fields to ``lines``, mapped to ``column_names`` by position.

    A quoted field must end at its closing quote, and embedded quotes must be doubled; otherwise
    ``n_fields`` is null. Quotes in unquoted fields are literal. Whitespace is not trimmed.
    """
    field_exprs = [
        f"{_field_text_sql(i, file_format)} AS {name}"
        for i, name in enumerate(column_names)
    ]
    return _split(lines, len(column_names), file_format).selectExpr(
        *lines.columns, "n_fields", *field_exprs
    )


def typed_rows(lines: DataFrame, table: SourceTable) -> DataFrame:
    """Add the table's typed columns to lines that have already been validated."""
    split_df = _split(lines, len(table.file_fields), table.file_format)
    return split_df.selectExpr(*lines.columns, *_typed_columns(table))


def parse_lines(lines: DataFrame, table: SourceTable) -> DataFrame:
    """Add the table's typed columns and a reject ``reason``, which is null for valid lines.

    The reason is the first failed check, in this order: 'quoting', 'field_count', 'required',
    'length', 'number', 'date'.
    """
    parsed_expr = _pushdown_barrier(
        *_typed_columns(table), f"{_reject_reason_sql(table)} AS reason"
    )
    split_df = _split(lines, len(table.file_fields), table.file_format)
    return split_df.selectExpr(*lines.columns, parsed_expr)


def validate_lines(lines: DataFrame, tables: Sequence[SourceTable]) -> DataFrame:
    """Validate the lines of several tables in one scan, adding a reject ``reason`` column.

    Lines are matched to tables by ``file_name``; unmatched lines get the reason 'file'. All
    tables must use the same delimiter and quote character.
    """
    branches = [
        f"WHEN {_sql_literal(table.file_name)} THEN {_reject_reason_sql(table)}"
        for table in tables
    ]
    reason_expr = _pushdown_barrier(
        f"CASE file_name {' '.join(branches)} ELSE 'file' END AS reason"
    )
    width = max(len(table.file_fields) for table in tables)
    return _split(lines, width, shared_dialect(tables)).selectExpr(
        *lines.columns, reason_expr
    )


def shared_dialect(tables: Sequence[SourceTable]) -> FileFormat:
    """Return the common format of tables read in one scan; only their null tokens may differ."""
    (dialect,) = {replace(table.file_format, null_tokens=()) for table in tables}
    return dialect


def ends_inside_quotes(line: Column, file_format: FileFormat) -> Column:
    """Return whether the line ends in an unterminated quoted field."""
    quote = re.escape(file_format.quote)
    delimiter = re.escape(file_format.delimiter)
    unclosed_pattern = f"{quote}(?:[^{quote}]++|{quote}{quote})*+"
    field_pattern = (
        f"(?:{unclosed_pattern}{quote}|(?!{quote}))[^{delimiter}]*+{delimiter}"
    )
    return line.rlike(rf"\A(?:{field_pattern})*+{unclosed_pattern}\z")


def _split(lines: DataFrame, width: int, file_format: FileFormat) -> DataFrame:
    """Add ``n_fields`` and the first ``width`` fields, unquoted, as columns _0, _1 and so on."""
    field_exprs = [
        f"{_unquote_sql(f'get(_raw, {i})', file_format)} AS _{i}" for i in range(width)
    ]
    raw_df = lines.selectExpr("*", f"{_raw_fields_sql(file_format)} AS _raw")
    return raw_df.selectExpr("*", "bigint(array_size(_raw)) AS n_fields", *field_exprs)


def _pushdown_barrier(*columns: str) -> str:
    """Wrap columns in a generator to block filter pushdown, which would re-split the line per field."""
    return f"inline(array(struct({', '.join(columns)})))"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _full_match_sql(text: str, pattern: str) -> str:
    anchored_pattern = rf"\A{pattern}\z"
    return f"{text} RLIKE {_sql_literal(anchored_pattern)}"


def _raw_fields_sql(file_format: FileFormat) -> str:
    """Build SQL that splits ``line`` into fields, preserving quotes; null if quoting is malformed."""
    quote = re.escape(file_format.quote)
    delimiter = re.escape(file_format.delimiter)
    # Possessive quantifiers keep matching linear and non-recursive on lines of any length.
    quoted_pattern = f"{quote}(?:[^{quote}]++|{quote}{quote})*+{quote}"
    field_pattern = f"{quoted_pattern}|(?!{quote})[^{delimiter}]*+"
    terminated_line = f"concat(line, {_sql_literal(file_format.delimiter)})"
    return f"""
        CASE WHEN NOT contains(line, {_sql_literal(file_format.quote)})
                  THEN split(line, {_sql_literal(delimiter)}, -1)
             WHEN {_full_match_sql(terminated_line, f"(?:(?:{field_pattern}){delimiter})++")}
                  THEN regexp_extract_all({terminated_line}, {_sql_literal(f"({field_pattern}){delimiter}")}, 1)
        END"""


def _unquote_sql(raw_field: str, file_format: FileFormat) -> str:
    quote = _sql_literal(file_format.quote)
    escaped_quote = _sql_literal(file_format.quote * 2)
    return f"""
        CASE WHEN startswith({raw_field}, {quote})
                  THEN replace(substring({raw_field}, 2, length({raw_field}) - 2), {escaped_quote}, {quote})
             WHEN {raw_field} != '' THEN {raw_field}
        END"""


def _field_text_sql(position: int, file_format: FileFormat) -> str:
    null_tokens = ", ".join(map(_sql_literal, file_format.null_tokens)) or "NULL"
    return f"IF(_{position} IN ({null_tokens}), NULL, _{position})"


def _typed_value_sql(position: int, table: SourceTable) -> str:
    """Build SQL that casts a field to its declared type; null if it is missing or unparseable."""
    text = _field_text_sql(position, table.file_format)
    data_type = table.file_fields[position].type
    if data_type == TEXT:
        return text
    matches_format = _full_match_sql(text, _TYPE_PATTERNS[data_type])
    return f"IF({matches_format}, try_cast(_{position} AS {data_type}), NULL)"


def _typed_columns(table: SourceTable) -> list[str]:
    exprs = {field.name: f"CAST(NULL AS {field.type})" for field in table.fields}
    exprs |= {
        field.name: _typed_value_sql(i, table)
        for i, field in enumerate(table.file_fields)
    }
    return [f"{exprs[name]} AS {name}" for name in table.columns]


def _reject_reason_sql(table: SourceTable) -> str:
    conditions_by_reason = {
        "quoting": ["n_fields IS NULL"],
        "field_count": [f"n_fields != {len(table.file_fields)}"],
        "required": [],
        "length": [],
        "number": [],
        "date": [],
    }
    for position, field in enumerate(table.file_fields):
        text = _field_text_sql(position, table.file_format)
        if field.required:
            conditions_by_reason["required"].append(f"{text} IS NULL")
        if field.max_length is not None:
            conditions_by_reason["length"].append(
                f"length({text}) > {field.max_length}"
            )
        if field.type != TEXT:
            parse_failed = (
                f"({text} IS NOT NULL AND {_typed_value_sql(position, table)} IS NULL)"
            )
            conditions_by_reason["date" if field.type == DATE else "number"].append(
                parse_failed
            )
    branches = [
        f"WHEN {' OR '.join(conditions)} THEN '{reason}'"
        for reason, conditions in conditions_by_reason.items()
        if conditions
    ]
    return f"CASE {' '.join(branches)} END"
