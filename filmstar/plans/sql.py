"""DuckDB reference SQL for the staging loads, the star schema and the dashboard.

The tests compare each query against its reference SQL. The SQL favours readability over
performance: the fact table, for example, is built with plain fan-out joins.
"""


def duration_band(column: str = "duration") -> str:
    """Return a SQL expression that buckets a duration into a band."""
    return f"""CASE WHEN coalesce({column}, -1) < 0 THEN 'unknown' WHEN {column} <= 30 THEN 'short'
                    WHEN {column} <= 90 THEN 'medium' ELSE 'long' END"""


def income_band(column: str = "worldwide_gross_income") -> str:
    """Return a SQL expression that buckets an income into a band."""
    return f"""CASE WHEN coalesce({column}, -1) < 0 THEN 'unknown' WHEN {column} <= 500000 THEN 'poor'
                    WHEN {column} <= 5000000 THEN 'good' ELSE 'great' END"""


def rating_band(column: str = "avg_rating") -> str:
    """Return a SQL expression that buckets a rating into a band."""
    return f"""CASE WHEN coalesce({column}, -1) < 0 OR {column} > 10 THEN 'unknown'
                    WHEN {column} <= 2.5 THEN 'bad' WHEN {column} <= 5 THEN 'average'
                    WHEN {column} <= 7.5 THEN 'good' ELSE 'great' END"""


def age_band(column: str = "date_of_birth") -> str:
    """Return a SQL expression that maps a birth date to its age band as of 2025."""
    return f"""CASE WHEN {column} IS NULL THEN 'unknown' WHEN 2025 - year({column}) <= 30 THEN 'young'
                    WHEN 2025 - year({column}) <= 65 THEN 'middle-aged' ELSE 'senior' END"""


def exact_mean(column: str) -> str:
    """Return SQL for a mean rounded half away from zero to two decimals, in integer arithmetic."""
    tenths = f"sum((({column})::DECIMAL(30, 1) * 10)::HUGEINT)"
    n = f"nullif(count({column}), 0)"
    hundredths = f"sign({tenths}) * ((20 * abs({tenths}) + {n}) // (2 * {n}))"
    return f"(({hundredths})::DECIMAL(30, 0) * 0.01)::DECIMAL(22, 2)"


CALENDAR_COLUMNS = """
    day(date) AS day, dayofweek(date) + 1 AS day_of_week, weekofyear(date) AS week,
    month(date) AS month, quarter(date) AS quarter, year(date) AS year,
    dayname(date + 1) AS day_of_week_name, monthname(date) AS month_name"""

MOVIE_COLUMNS = """title, yearr, date_published, duration, country, worldwide_gross_income,
    languages, production_company"""

ONE_ROW_PER_FILM = """
films AS (
    SELECT * FROM movies
    QUALIFY row_number() OVER (
        PARTITION BY movie_id
        ORDER BY title DESC, yearr DESC, date_published DESC, duration DESC,
                 country DESC NULLS LAST, worldwide_gross_income DESC NULLS LAST,
                 languages DESC NULLS LAST, production_company DESC NULLS LAST) = 1),
film_ratings AS (
    SELECT * FROM ratings
    QUALIFY row_number() OVER (
        PARTITION BY movie_id ORDER BY total_votes DESC, avg_rating DESC, median_rating DESC) = 1),
film_genres AS (SELECT DISTINCT movie_id, genre FROM genres),
film_directors AS (SELECT DISTINCT movie_id, name_id FROM director_mapping)"""

# In layouts, kinds are t (text), i (integer), r (rating) or d (date); a limit of 0 is unlimited.
VALIDATED_LINES = r"""
layouts(file_name, kinds, limits, n_required, null_tokens) AS (VALUES
    ('moviee.csv', 'ttidititt', [20, 256, 0, 0, 0, 256, 0, 256, 256], 5, ['\N', 'NULL', 'null']),
    ('namess.csv', 'ttidt', [20, 48, 0, 0, 0], 2, ['\N']),
    ('ratingss.csv', 'trir', [20, 0, 0, 0], 4, ['\N']),
    ('genree.csv', 'tt', [20, 50], 2, ['\N']),
    ('director_mappingg.csv', 'tt', [20, 20], 2, ['\N']),
    ('role_mappingg.csv', 'ttt', [20, 20, 20], 3, ['\N'])),
cut AS (
    SELECT *, regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^";][^;]*|);', 1) AS raw
    FROM stage_lines LEFT JOIN layouts USING (file_name)),
unquoted AS (
    SELECT *, [CASE WHEN r LIKE '"%' THEN replace(r[2:-2], '""', '"') ELSE nullif(r, '') END
               FOR r IN raw] AS texts
    FROM cut),
decoded AS (
    SELECT *, [CASE WHEN NOT list_contains(null_tokens, t) THEN t END FOR t IN texts] AS f
    FROM unquoted),
faults AS (
    SELECT line_id,
           bool_or(i <= n_required AND f[i] IS NULL) AS lacks_value,
           bool_or(limits[i] > 0 AND length(f[i]) > limits[i]) AS too_long,
           bool_or(f[i] IS NOT NULL AND CASE kinds[i]
               WHEN 'i' THEN NOT f[i] SIMILAR TO '[+-]?\d+' OR try_cast(f[i] AS BIGINT) IS NULL
               WHEN 'r' THEN NOT f[i] SIMILAR TO '[+-]?\d+(\.\d+)?'
                             OR abs(try_cast(f[i] AS DOUBLE)) >= 99.95 END) AS bad_number,
           bool_or(f[i] IS NOT NULL AND kinds[i] = 'd' AND (
               NOT f[i] SIMILAR TO '\d{4}-\d\d-\d\d' OR f[i] LIKE '0000%'
               OR try_cast(f[i] AS DATE) IS NULL)) AS bad_date
    FROM (SELECT *, generate_subscripts(f, 1) AS i FROM decoded)
    GROUP BY line_id),
judged AS (
    SELECT line_id, delivery, file_name, line, f,
           CASE WHEN kinds IS NULL THEN 'file'
                WHEN array_to_string(raw, ';') IS DISTINCT FROM line THEN 'quoting'
                WHEN len(f) <> length(kinds) THEN 'field_count'
                WHEN lacks_value THEN 'required' WHEN too_long THEN 'length'
                WHEN bad_number THEN 'number' WHEN bad_date THEN 'date' END AS reason
    FROM decoded LEFT JOIN faults USING (line_id))"""

STAGED_TABLES = f"""{VALIDATED_LINES},
loaded AS (SELECT * FROM judged QUALIFY count(reason) OVER (PARTITION BY delivery, file_name) = 0),
delivered_movies AS (
    SELECT f[1] AS movie_id, f[2] AS title, try_cast(f[3] AS BIGINT) AS yearr,
           try_cast(f[4] AS DATE) AS date_published, try_cast(f[5] AS BIGINT) AS duration,
           f[6] AS country, try_cast(f[7] AS BIGINT) AS worldwide_gross_income, f[8] AS languages,
           f[9] AS production_company, delivery, line_id
    FROM loaded WHERE file_name = 'moviee.csv'),
staged_movies AS (SELECT * EXCLUDE (delivery, line_id) FROM delivered_movies),
staged_persons AS (
    SELECT f[1] AS name_id, f[2] AS name, try_cast(f[3] AS BIGINT) AS height,
           try_cast(f[4] AS DATE) AS date_of_birth, f[5] AS known_for_movies
    FROM loaded WHERE file_name = 'namess.csv'),
staged_ratings AS (
    SELECT f[1] AS movie_id, try_cast(f[2] AS DECIMAL(3, 1)) AS avg_rating,
           try_cast(f[3] AS BIGINT) AS total_votes, try_cast(f[4] AS DECIMAL(3, 1)) AS median_rating
    FROM loaded WHERE file_name = 'ratingss.csv'),
staged_genres AS (
    SELECT f[2] AS genre, f[1] AS movie_id FROM loaded WHERE file_name = 'genree.csv'),
staged_director_mapping AS (
    SELECT f[1] AS movie_id, f[2] AS name_id FROM loaded WHERE file_name = 'director_mappingg.csv'),
staged_role_mapping AS (
    SELECT f[1] AS movie_id, f[2] AS name_id, f[3] AS category
    FROM loaded WHERE file_name = 'role_mappingg.csv')"""


def build_star_sql(table_prefix: str) -> str:
    """Return CTEs for the five star tables and six charts, from sources with ``table_prefix``."""
    return f"""
dim_movie AS (
    SELECT DISTINCT movie_id AS dim_movie_id, title, yearr, duration, country,
           worldwide_gross_income, languages, production_company, date_published, genre,
           {duration_band()} AS duration_score, {income_band()} AS income_score
    FROM {table_prefix}movies JOIN {table_prefix}genres USING (movie_id)),
dim_person AS (
    SELECT DISTINCT name_id AS dim_person_id, name, height, date_of_birth, known_for_movies,
           category, movie_id AS starred_movie_id, {age_band()} AS age_category
    FROM {table_prefix}persons
    JOIN (SELECT DISTINCT name_id, category FROM {table_prefix}role_mapping) USING (name_id)
    LEFT JOIN {table_prefix}director_mapping USING (name_id)),
dim_date AS (
    SELECT row_number() OVER (ORDER BY date) AS dim_date_id, date, {CALENDAR_COLUMNS}
    FROM (SELECT DISTINCT date_published AS date FROM {table_prefix}movies)),
dim_time AS (
    SELECT row_number() OVER (ORDER BY date_published) AS dim_time_id,
           date_published AS "timestamp", 12::BIGINT AS hour, 'AM' AS ampm
    FROM {table_prefix}movies),
fact_movie AS (
    SELECT movie_id AS fact_movie_id, avg_rating, total_votes, median_rating,
           dim_person_id AS person_id, dim_date_id AS dim_dateId, dim_time_id AS dim_timeId,
           dim_movie_id, {rating_band()} AS rating_score
    FROM {table_prefix}ratings
    JOIN dim_movie ON dim_movie_id = movie_id
    JOIN dim_person ON starred_movie_id = movie_id
    JOIN dim_date ON date = date_published
    JOIN dim_time ON "timestamp" = date_published),
top_production_companies AS (
    SELECT production_company, count(*) AS movie_count,
           row_number() OVER (ORDER BY count(*) DESC, production_company NULLS LAST) AS position
    FROM dim_movie GROUP BY 1 QUALIFY position <= 10),
people_by_age AS (
    SELECT age_category, count(*) AS count,
           row_number() OVER (ORDER BY count(*) DESC, age_category) AS position
    FROM dim_person GROUP BY 1),
movies_per_year AS (
    SELECT *, row_number() OVER (ORDER BY year) AS position
    FROM (SELECT year, count(*) AS movie_count
          FROM dim_movie JOIN dim_date ON date = date_published GROUP BY 1)),
genre_income_rating AS (
    SELECT *, row_number() OVER (ORDER BY avg_income DESC NULLS FIRST, genre) AS position
    FROM (SELECT genre, {exact_mean("worldwide_gross_income")} AS avg_income,
                 {exact_mean("avg_rating")} AS avg_rating
          FROM fact_movie JOIN dim_movie USING (dim_movie_id) GROUP BY 1)),
top_directors AS (
    SELECT *, row_number() OVER (ORDER BY avg_rating DESC, director_name) AS position
    FROM (SELECT name AS director_name, {exact_mean("avg_rating")} AS avg_rating,
                 count(*) AS movie_count
          FROM fact_movie JOIN dim_person ON person_id = dim_person_id GROUP BY 1)
    QUALIFY position <= 5),
duration_vs_rating AS (
    SELECT title, duration, avg_rating,
           row_number() OVER (ORDER BY duration DESC, title, avg_rating) AS position
    FROM fact_movie JOIN dim_movie USING (dim_movie_id) QUALIFY position <= 10)"""


CATALOGUE_STAR = build_star_sql("")
STAGED_STAR = f"{STAGED_TABLES}, {build_star_sql('staged_')}"


def _chart_sql(name: str) -> str:
    return f"WITH {CATALOGUE_STAR} SELECT * EXCLUDE (position) FROM {name} ORDER BY position"


LOAD_MOVIES = f"WITH {STAGED_TABLES} SELECT * FROM staged_movies"
LOAD_NAMES = f"WITH {STAGED_TABLES} SELECT * FROM staged_persons"
LOAD_RATINGS = f"WITH {STAGED_TABLES} SELECT * FROM staged_ratings"
LOAD_GENRES = f"WITH {STAGED_TABLES} SELECT * FROM staged_genres"
LOAD_DIRECTOR_MAPPING = f"WITH {STAGED_TABLES} SELECT * FROM staged_director_mapping"
LOAD_ROLE_MAPPING = f"WITH {STAGED_TABLES} SELECT * FROM staged_role_mapping"
LOAD_QUARANTINE = (
    f"WITH {VALIDATED_LINES} SELECT * EXCLUDE (f) FROM judged WHERE reason IS NOT NULL"
)

DIM_MOVIE = f"WITH {CATALOGUE_STAR} SELECT * FROM dim_movie"
DIM_PERSON = f"WITH {CATALOGUE_STAR} SELECT * FROM dim_person"
DIM_DATE = f"WITH {CATALOGUE_STAR} SELECT * FROM dim_date"
DIM_TIME = f"WITH {CATALOGUE_STAR} SELECT * FROM dim_time"
FACT_MOVIE = f"WITH {CATALOGUE_STAR} SELECT * FROM fact_movie"

TOP_PRODUCTION_COMPANIES = _chart_sql("top_production_companies")
PEOPLE_BY_AGE = _chart_sql("people_by_age")
MOVIES_PER_YEAR = _chart_sql("movies_per_year")
GENRE_INCOME_RATING = _chart_sql("genre_income_rating")
TOP_DIRECTORS = _chart_sql("top_directors")
DURATION_VS_RATING = _chart_sql("duration_vs_rating")

WAREHOUSE_FULL_REFRESH = f"""
WITH {STAGED_STAR},
sizes(table_name, n_rows, n_keys) AS (
    SELECT 'movie_staging', count(*), count(DISTINCT movie_id) FROM staged_movies
    UNION ALL SELECT 'names_staging', count(*), count(DISTINCT name_id) FROM staged_persons
    UNION ALL SELECT 'ratings_staging', count(*), count(DISTINCT movie_id) FROM staged_ratings
    UNION ALL SELECT 'genre_staging', count(*), count(DISTINCT genre) FROM staged_genres
    UNION ALL SELECT 'director_mapping_staging', count(*), count(DISTINCT movie_id)
              FROM staged_director_mapping
    UNION ALL SELECT 'role_mapping_staging', count(*), count(DISTINCT movie_id)
              FROM staged_role_mapping
    UNION ALL SELECT 'dim_movie', count(*), count(DISTINCT dim_movie_id) FROM dim_movie
    UNION ALL SELECT 'dim_person', count(*), count(DISTINCT dim_person_id) FROM dim_person
    UNION ALL SELECT 'dim_date', count(*), count(DISTINCT dim_date_id) FROM dim_date
    UNION ALL SELECT 'dim_time', count(*), count(DISTINCT dim_time_id) FROM dim_time
    UNION ALL SELECT 'fact_movie', count(*), count(DISTINCT fact_movie_id) FROM fact_movie)
SELECT *, table_name NOT LIKE '%staging' AS is_kept FROM sizes"""

WAREHOUSE_REFRESH_RESTART = f"""
WITH {STAGED_STAR}
SELECT year, rating_score, count(*) AS n_rows, count(DISTINCT fact_movie_id) AS n_movies,
       count(DISTINCT person_id) AS n_persons, max(dim_dateId) AS max_date_id,
       max(dim_timeId) AS max_time_id
FROM fact_movie JOIN dim_date ON dim_date_id = dim_dateId
GROUP BY year, rating_score"""

ALL_CHARTS = """
charts(report, position, label, amount, avg_income, avg_rating) AS (
    SELECT 'genre_income_rating', position, genre, NULL, avg_income, avg_rating
    FROM genre_income_rating
    UNION ALL SELECT 'top_production_companies', position, production_company, movie_count, NULL,
                     NULL
              FROM top_production_companies
    UNION ALL SELECT 'people_by_age', position, age_category, count, NULL, NULL FROM people_by_age
    UNION ALL SELECT 'movies_per_year', position, year::VARCHAR, movie_count, NULL, NULL
              FROM movies_per_year
    UNION ALL SELECT 'top_directors', position, director_name, movie_count, NULL, avg_rating
              FROM top_directors
    UNION ALL SELECT 'duration_vs_rating', position, title, duration, NULL, avg_rating
              FROM duration_vs_rating)"""

FILES_TO_DASHBOARD = f"WITH {STAGED_STAR}, {ALL_CHARTS} SELECT * FROM charts"

# Serialise every star row as text, with date and time ids kept separate to detect renumbering.
_STAR_ROWS = f"""{STAGED_STAR},
star_rows(table_name, entity, content, ids) AS (
    SELECT 'dim_movie', dim_movie_id, to_json(t)::VARCHAR, []::BIGINT[] FROM dim_movie t
    UNION ALL SELECT 'dim_person', dim_person_id, to_json(t)::VARCHAR, [] FROM dim_person t
    UNION ALL SELECT 'dim_date', date::VARCHAR, '', [dim_date_id] FROM dim_date
    UNION ALL SELECT 'dim_time', "timestamp"::VARCHAR, '', [dim_time_id] FROM dim_time
    UNION ALL SELECT 'fact_movie', fact_movie_id,
                     concat_ws(' ', avg_rating, total_votes, median_rating, person_id),
                     [dim_dateId, dim_timeId]
              FROM fact_movie)
SELECT *, row_number() OVER (PARTITION BY table_name, entity, content, ids) AS copy,
       row_number() OVER (PARTITION BY table_name, entity, content) AS like_copy
FROM star_rows"""

STAR_REFRESH_DIFF = f"""
WITH early AS (SELECT * FROM stage_lines WHERE delivery < '2025-07-01'),
earlier AS MATERIALIZED (WITH stage_lines AS (FROM early), {_STAR_ROWS}),
later AS MATERIALIZED (WITH {_STAR_ROWS}),
marks(table_name, entity, mark) AS (
    SELECT table_name, entity, 'old' FROM earlier
    UNION ALL SELECT table_name, entity, 'new' FROM later
    UNION ALL SELECT table_name, entity, 'equal'
              FROM earlier JOIN later USING (table_name, entity, content, ids, copy)
    UNION ALL SELECT table_name, entity, 'alike'
              FROM earlier JOIN later USING (table_name, entity, content, like_copy)),
counted AS (
    SELECT table_name, entity, count(*) FILTER (mark = 'old') AS old_rows,
           count(*) FILTER (mark = 'new') AS new_rows,
           count(*) FILTER (mark = 'equal') AS n_unchanged, count(*) FILTER (mark = 'alike') AS n
    FROM marks GROUP BY ALL)
SELECT * EXCLUDE (n), n - n_unchanged AS n_renumbered, old_rows - n AS n_removed,
       new_rows - n AS n_added
FROM counted WHERE n_renumbered + n_removed + n_added > 0"""

QUARANTINE_RELOAD = f"""
WITH {VALIDATED_LINES},
corrections AS (SELECT DISTINCT * FROM line_corrections),
as_lines AS (
    SELECT correction_id AS line_id, delivery, file_name, c.line
    FROM corrections c LEFT JOIN stage_lines USING (line_id)),
verdicts AS (WITH stage_lines AS (FROM as_lines), {VALIDATED_LINES} FROM judged),
best AS (
    SELECT c.line_id, correction_id, reason, f
    FROM corrections c JOIN verdicts v ON v.line_id = correction_id
    QUALIFY row_number() OVER (
        PARTITION BY c.line_id
        ORDER BY reason IS NULL DESC, corrected_at DESC, correction_id DESC) = 1),
outcomes AS (
    SELECT line_id, file_name,
           CASE WHEN file_name IS NULL THEN 'unknown_line'
                WHEN j.reason IS NULL THEN 'already_staged'
                WHEN correction_id IS NOT NULL AND b.reason IS NULL THEN 'reloaded'
                ELSE 'quarantined' END AS status,
           IF(j.reason IS NULL, NULL, correction_id) AS correction_id,
           IF(status = 'quarantined', coalesce(b.reason, j.reason), NULL) AS reason,
           CASE status WHEN 'reloaded' THEN b.f WHEN 'already_staged' THEN j.f END AS texts
    FROM judged j FULL JOIN best b USING (line_id)
    WHERE j.reason IS NOT NULL OR b.correction_id IS NOT NULL)
SELECT line_id, file_name, status, correction_id, reason, (texts IS NOT NULL)::BIGINT AS n_staged,
       [CASE kinds[i] WHEN 'i' THEN try_cast(t AS BIGINT)::VARCHAR
                      WHEN 'r' THEN try_cast(t AS DECIMAL(3, 1))::VARCHAR ELSE t END
        FOR t, i IN texts] AS staged_values
FROM outcomes LEFT JOIN layouts USING (file_name)"""

LOAD_DEFERRED_REFERENCES = f"""
WITH {VALIDATED_LINES},
good AS (SELECT * FROM judged WHERE reason IS NULL),
known(source, id, since) AS (
    SELECT file_name, id, min(delivery)
    FROM (SELECT file_name, f[1] AS id, delivery FROM good
          UNION ALL SELECT 'moviee.csv', movie_id, DATE '0001-01-01' FROM movies
          UNION ALL SELECT 'namess.csv', name_id, DATE '0001-01-01' FROM persons)
    GROUP BY ALL),
needs AS (
    SELECT line_id, delivery, file_name, f[1] AS movie_id,
           IF(file_name = 'genree.csv', NULL, f[2]) AS name_id,
           coalesce(m.since, 'infinity') AS film_from,
           IF(file_name = 'genree.csv', delivery, coalesce(p.since, 'infinity')) AS person_from
    FROM good
    LEFT JOIN known m ON m.source = 'moviee.csv' AND m.id = f[1]
    LEFT JOIN known p ON p.source = 'namess.csv' AND p.id = f[2]
    WHERE file_name IN ('genree.csv', 'director_mappingg.csv', 'role_mappingg.csv'))
SELECT * EXCLUDE (film_from, person_from),
       CASE WHEN film_from <= delivery THEN 'person' WHEN person_from <= delivery THEN 'movie'
            ELSE 'both' END AS missing,
       nullif(greatest(film_from, person_from), DATE 'infinity') AS admitted_on
FROM needs WHERE greatest(film_from, person_from) > delivery"""

CLOCK_DIMENSION = """
SELECT row_number() OVER (ORDER BY rated_at) AS dim_time_id, rated_at AS "timestamp",
       strftime(rated_at, '%I')::BIGINT AS hour, strftime(rated_at, '%p') AS ampm
FROM rating_updates"""

FILM_GRAIN_STAR = f"""
WITH {ONE_ROW_PER_FILM}, {CATALOGUE_STAR}
SELECT movie_id, dim_date_id, avg_rating, total_votes, median_rating,
       {rating_band()} AS rating_score,
       coalesce((SELECT list(genre ORDER BY genre) FROM film_genres g
                 WHERE g.movie_id = films.movie_id), []) AS genres,
       coalesce((SELECT list(name_id ORDER BY name_id) FROM film_directors d
                 WHERE d.movie_id = films.movie_id), []) AS director_ids
FROM films JOIN film_ratings USING (movie_id) JOIN dim_date ON date = date_published"""
