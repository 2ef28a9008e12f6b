"""DuckDB reference queries that the tests use to verify the individual pipeline steps."""

from filmstar.plans.sql import (
    CATALOGUE_STAR,
    VALIDATED_LINES,
    ONE_ROW_PER_FILM,
    STAGED_STAR,
    age_band,
    duration_band,
    exact_mean,
    income_band,
    rating_band,
)
from filmstar.schemas import MOVIES, PERSONS, SOURCE_TABLES, SourceTable


def _text_fields(table: SourceTable, null_tokens: str) -> str:
    fields = ", ".join(
        f"IF(is_whole AND NOT list_contains({null_tokens}, texts[{index}]), texts[{index}], NULL) "
        f"AS {field.name}"
        for index, field in enumerate(table.fields, start=1)
    )
    return f"""
        WITH {VALIDATED_LINES}
        SELECT line_id, IF(is_whole, len(raw), NULL) AS n_fields, {fields}
        FROM (SELECT *, array_to_string(raw, ';') = line AS is_whole FROM unquoted)
        WHERE file_name = '{table.file_name}'"""


def _release_dates(select_list: str) -> str:
    return f"""
        WITH {CATALOGUE_STAR}
        SELECT movie_id, date_published, {select_list}
        FROM movies JOIN dim_date ON date = date_published"""


def _birth_dates(select_list: str) -> str:
    return f"SELECT name_id, date_of_birth, {select_list} FROM persons"


def _reading_times(select_list: str) -> str:
    return f"SELECT update_id, rated_at, {select_list} FROM rating_updates"


PUBLISH_TO_DATABASE = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, count(*) AS n_rows,
               count(DISTINCT {table.primary_key[0]}) AS n_keys FROM {table.name}"""
    for table in SOURCE_TABLES
)
TYPED_STAGING_TABLE = "SELECT genre, movie_id FROM genres"
STAGE_FILE_SCAN = """
SELECT delivery, file_name, count(*) AS n_lines, sum(length(line))::BIGINT AS n_characters
FROM stage_lines GROUP BY ALL"""
CSV_QUOTED_SCAN = _text_fields(PERSONS, "[]")
CSV_NULL_TOKENS = _text_fields(MOVIES, r"['\N', 'NULL', 'null']")
CSV_FORMAT_OVERRIDE = _text_fields(PERSONS, r"['\N', 'NULL']")
COPY_INTO = f"""
WITH {VALIDATED_LINES}
SELECT delivery, file_name, count(*) AS n_lines, count(reason) AS n_bad_lines,
       first(reason ORDER BY line) FILTER (reason IS NOT NULL) AS reason,
       min(line) FILTER (reason IS NOT NULL) AS bad_line
FROM judged WHERE file_name = 'ratingss.csv' GROUP BY delivery, file_name"""
LOAD_CONSTRAINTS = f"""
WITH {VALIDATED_LINES}
SELECT file_name, reason, count(*) AS n_lines FROM judged WHERE reason IS NOT NULL GROUP BY ALL"""
CTAS_REPLACE = "SELECT DISTINCT * FROM ratings"
DROP_STAGING = f"WITH {STAGED_STAR} SELECT * FROM dim_movie"

DURATION_SCORE = (
    f"SELECT movie_id, duration, {duration_band()} AS duration_score FROM movies"
)
INCOME_SCORE = f"""
SELECT movie_id, worldwide_gross_income, {income_band()} AS income_score FROM movies"""
RATING_SCORE = (
    f"SELECT movie_id, avg_rating, {rating_band()} AS rating_score FROM ratings"
)
AGE_CATEGORY = _birth_dates(f"{age_band()} AS age_category")
EXTRACT_YEAR = _birth_dates("year(date_of_birth) AS birth_year")
CURRENT_DATE_AS_OF = _birth_dates(
    "DATE '2025-01-01' AS as_of, 2025 - year(date_of_birth) AS age"
)
DATE_PART_CALENDAR = _release_dates("day, month, quarter, year")
DATE_PART_DOW = _release_dates("day_of_week")
DATE_PART_WEEK = _release_dates("week")
WEEKDAY_NAME = _release_dates("day_of_week_name")
MONTH_NAME = _release_dates("month_name")
CAST_DATE = _reading_times("rated_at::DATE AS day")
DATE_TRUNC_HOUR = _reading_times("date_trunc('hour', rated_at) AS hour_start")
TO_CHAR_HOUR = _reading_times("strftime(rated_at, '%H') AS hour_label")
TO_NUMBER = """
SELECT hour(rated_at) AS hour_of_day, count(*) AS n_readings FROM rating_updates GROUP BY 1"""
HOUR_12 = _reading_times("strftime(rated_at, '%I')::BIGINT AS hour")
AM_PM = _reading_times("strftime(rated_at, '%p') AS ampm")
INTEGER_ARITHMETIC = (
    "SELECT movie_id, yearr - year(date_published) AS years_off FROM movies"
)
ROUND_HALF_UP = """
SELECT movie_id,
       ((sign(income * minutes) * ((200 * abs(income) + abs(minutes)) // (2 * abs(minutes))))
            ::DECIMAL(30, 0) * 0.01)::DECIMAL(22, 2) AS income_per_minute
FROM (SELECT movie_id, worldwide_gross_income::HUGEINT AS income,
             nullif(duration, 0)::HUGEINT AS minutes FROM movies)"""

PROJECT_ALIAS = "SELECT movie_id AS fact_movie_id, * EXCLUDE (movie_id) FROM ratings"
FILTER_NOT_NULL = """
SELECT * FROM movies WHERE worldwide_gross_income IS NOT NULL AND production_company IS NOT NULL"""
PREDICATE_BETWEEN = """
SELECT * FROM ratings WHERE avg_rating BETWEEN 0 AND 10 AND median_rating BETWEEN 0 AND 10"""
PREDICATE_COMPARE = """
SELECT update_id, gap < 0 AS below_median, gap = 0 AS at_median, gap > 0 AS above_median
FROM (SELECT update_id, avg_rating - median_rating AS gap FROM rating_updates)"""
CASE_SEARCHED = """
SELECT CASE WHEN received_at > rated_at + INTERVAL 1 DAY THEN 'later'
            WHEN received_at > rated_at + INTERVAL 1 HOUR THEN 'within a day'
            ELSE 'within an hour' END AS arrival, count(*) AS count
FROM rating_updates GROUP BY 1"""
CASE_SIMPLE = """
SELECT dayname(date_published + 1) AS day_of_week_name, count(*) AS count FROM movies GROUP BY 1"""
JOIN_INNER = """
SELECT name_id, movie_id, category, name FROM role_mapping JOIN persons USING (name_id)"""
JOIN_LEFT = """
SELECT name_id, name, movie_id AS starred_movie_id
FROM persons LEFT JOIN (SELECT DISTINCT * FROM director_mapping) USING (name_id)"""
JOIN_DATE_LOOKUP = """
SELECT movie_id, dense_rank() OVER (ORDER BY date_published) AS dim_date_id FROM movies"""
JOIN_STAR = f"""
WITH {CATALOGUE_STAR}
SELECT fact_movie_id, person_id, dim_dateId, avg_rating, total_votes, median_rating, rating_score,
       count(*) AS weight, min(dim_timeId) AS first_time_id,
       count(DISTINCT dim_timeId) AS n_time_ids
FROM fact_movie GROUP BY ALL"""
SELECT_DISTINCT = "SELECT DISTINCT name_id, category FROM role_mapping"
GROUP_BY_EXPRESSIONS = (
    f"WITH {CATALOGUE_STAR} SELECT DISTINCT year, quarter, month FROM dim_date"
)
GROUP_COUNT = "SELECT category, count(*) AS count FROM role_mapping GROUP BY category"
GROUP_AVG = f"""
SELECT production_company, {exact_mean("worldwide_gross_income")} AS avg_income
FROM movies GROUP BY production_company"""
GROUP_MULTI_AGG = f"""
SELECT movie_id, {exact_mean("avg_rating")} AS avg_rating, count(*) AS count
FROM rating_updates GROUP BY movie_id"""
ROW_NUMBER_OVER_GROUPS = f"""
WITH {CATALOGUE_STAR}
SELECT dim_date_id, date, min(dim_time_id) AS first_time_id, count(*) AS n_time_ids
FROM dim_date JOIN dim_time ON "timestamp" = date GROUP BY ALL"""
ROW_NUMBER_OVER_ROWS = f"""
WITH {ONE_ROW_PER_FILM}
SELECT movie_id, date_published,
       row_number() OVER (ORDER BY date_published, movie_id) AS release_number
FROM films"""
SORT_ASC = """
SELECT year(date_of_birth) AS birth_year, count(*) AS count
FROM persons GROUP BY 1 ORDER BY 1 NULLS LAST"""
SORT_DESC = (
    f"{GROUP_AVG} ORDER BY avg_income DESC NULLS FIRST, production_company NULLS LAST"
)
TOP_K = f"""
WITH {ONE_ROW_PER_FILM} SELECT * FROM film_ratings ORDER BY total_votes DESC, movie_id LIMIT 10"""
