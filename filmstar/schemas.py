"""Schemas and file formats for the six source tables, and schemas for the change feeds."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

TEXT = "string"
INTEGER = "bigint"
RATING = "decimal(3,1)"
DATE = "date"

# Snapshot date of the catalogue and start date of its change feeds.
CATALOGUE_DATE = date(2025, 1, 1)


@dataclass(frozen=True)
class FileFormat:
    """A delimited text dialect. An unquoted empty field is always null.

    ``line_end`` is the only line terminator, so carriage returns are treated as data by default.
    ``header_lines`` are skipped in every file and part file. ``multi_line`` allows line terminators
    in quoted fields, but an unclosed quote then consumes the rest of the file.
    """

    delimiter: str = ";"
    quote: str = '"'
    null_tokens: tuple[str, ...] = ("\\N",)
    line_end: str = "\n"
    header_lines: int = 0
    multi_line: bool = False

    def with_null_tokens(self, *tokens: str) -> "FileFormat":
        """Return a copy of this format with additional null tokens."""
        return replace(self, null_tokens=self.null_tokens + tokens)


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``required`` and ``max_length`` are enforced on load. The foreign key to ``parent`` is only
    audited.
    """

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    parent: str | None = None


@dataclass(frozen=True)
class SourceTable:
    """A source table definition: its table, staging and file names, and fields in file order."""

    name: str
    staging_name: str
    file_name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...]
    file_format: FileFormat = FileFormat()
    column_list: tuple[str, ...] | None = None

    def read_as(
        self, columns: Sequence[str] | None = None, **options: object
    ) -> "SourceTable":
        """Return a copy for loading files with different ``columns`` or format options.

        Fields map to the listed columns by position, and unlisted columns are null. ``options``
        override the corresponding ``FileFormat`` settings.
        """
        if columns is not None:
            required = {field.name for field in self.fields if field.required}
            if len(set(columns)) < len(columns) or not required <= {*columns} <= {
                *self.columns
            }:
                raise ValueError(
                    f"a load of {self.name} must list each of {sorted(required)} once, "
                    f"and may list only {self.columns}"
                )
        column_list = self.column_list if columns is None else tuple(columns)
        file_format = replace(self.file_format, **options)
        return replace(self, column_list=column_list, file_format=file_format)

    @property
    def file_fields(self) -> list[Field]:
        """Fields present in the input file, in file order."""
        fields_by_name = {field.name: field for field in self.fields}
        return [fields_by_name[name] for name in self.column_list or fields_by_name]

    @property
    def columns(self) -> list[str]:
        """Column names in staging table order, with the primary key first."""
        non_key_cols = [
            field.name for field in self.fields if field.name not in self.primary_key
        ]
        return [*self.primary_key, *non_key_cols]

    @property
    def schema(self) -> str:
        """Staging table schema as a DDL string."""
        types = {field.name: field.type for field in self.fields}
        return ", ".join(f"{name} {types[name]}" for name in self.columns)


_MOVIE_FOREIGN_KEY = Field(
    "movie_id", TEXT, required=True, max_length=20, parent="movies"
)
_PERSON_FOREIGN_KEY = Field(
    "name_id", TEXT, required=True, max_length=20, parent="persons"
)

MOVIES = SourceTable(
    name="movies",
    staging_name="movie_staging",
    file_name="moviee.csv",
    fields=(
        Field("movie_id", TEXT, required=True, max_length=20),
        Field("title", TEXT, required=True, max_length=256),
        Field("yearr", INTEGER, required=True),
        Field("date_published", DATE, required=True),
        Field("duration", INTEGER, required=True),
        Field("country", TEXT, max_length=256),
        Field("worldwide_gross_income", INTEGER),
        Field("languages", TEXT, max_length=256),
        Field("production_company", TEXT, max_length=256),
    ),
    primary_key=("movie_id",),
    file_format=FileFormat().with_null_tokens("NULL", "null"),
)

PERSONS = SourceTable(
    name="persons",
    staging_name="names_staging",
    file_name="namess.csv",
    fields=(
        Field("name_id", TEXT, required=True, max_length=20),
        Field("name", TEXT, required=True, max_length=48),
        Field("height", INTEGER),
        Field("date_of_birth", DATE),
        Field("known_for_movies", TEXT),
    ),
    primary_key=("name_id",),
)

RATINGS = SourceTable(
    name="ratings",
    staging_name="ratings_staging",
    file_name="ratingss.csv",
    fields=(
        Field("movie_id", TEXT, required=True, max_length=20),
        Field("avg_rating", RATING, required=True),
        Field("total_votes", INTEGER, required=True),
        Field("median_rating", RATING, required=True),
    ),
    primary_key=("movie_id",),
)

GENRES = SourceTable(
    name="genres",
    staging_name="genre_staging",
    file_name="genree.csv",
    fields=(_MOVIE_FOREIGN_KEY, Field("genre", TEXT, required=True, max_length=50)),
    primary_key=("genre",),
)

DIRECTOR_MAPPING = SourceTable(
    name="director_mapping",
    staging_name="director_mapping_staging",
    file_name="director_mappingg.csv",
    fields=(_MOVIE_FOREIGN_KEY, _PERSON_FOREIGN_KEY),
    primary_key=("movie_id", "name_id"),
)

ROLE_MAPPING = SourceTable(
    name="role_mapping",
    staging_name="role_mapping_staging",
    file_name="role_mappingg.csv",
    fields=(
        _MOVIE_FOREIGN_KEY,
        _PERSON_FOREIGN_KEY,
        Field("category", TEXT, required=True, max_length=20),
    ),
    primary_key=("movie_id", "name_id"),
)

SOURCE_TABLES = (MOVIES, PERSONS, RATINGS, GENRES, DIRECTOR_MAPPING, ROLE_MAPPING)

MOVIE_ATTRIBUTES = MOVIES.columns[1:]
RATING_MEASURES = RATINGS.columns[1:]

# Natural key of a credit. A null category marks a directing credit.
CREDIT_COLUMNS = ROLE_MAPPING.columns

FEED_SCHEMAS = {
    "stage_lines": "line_id bigint, delivery date, file_name string, line string",
    "line_corrections": (
        "correction_id bigint, line_id bigint, line string, "
        "corrected_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "movie_changes": (
        f"change_id bigint, op string, {MOVIES.schema}, "
        "changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "credit_changes": (
        f"change_id bigint, op string, {ROLE_MAPPING.schema}, "
        "changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "rating_updates": (
        f"update_id bigint, {RATINGS.schema}, rated_at timestamp_ntz, received_at timestamp_ntz"
    ),
}

# Sort keys that put feed messages in event-time order, regardless of arrival order.
CHANGE_ORDER = ["changed_at", "change_id"]
READING_ORDER = ["rated_at", "update_id"]
