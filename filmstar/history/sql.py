"""DuckDB reference SQL that produces the expected results for the merge and history tests.

Histories are computed by brute force, using a full snapshot for every day that has a change.
"""

from filmstar.plans.sql import (
    ALL_CHARTS,
    CALENDAR_COLUMNS,
    CATALOGUE_STAR,
    MOVIE_COLUMNS,
    ONE_ROW_PER_FILM,
    STAGED_TABLES,
    duration_band,
    income_band,
    rating_band,
    build_star_sql,
)

FILM_VERSIONS = f"""{ONE_ROW_PER_FILM},
versions AS (
    SELECT movie_id, {MOVIE_COLUMNS}, op, changed_at, change_id FROM movie_changes
    UNION SELECT movie_id, {MOVIE_COLUMNS}, 'original', TIMESTAMP '0001-01-01', NULL FROM films),
final_films AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND op <> 'delete')"""

LATEST_RATING_UPDATES = """
complete_readings AS (
    SELECT DISTINCT * FROM rating_updates
    WHERE avg_rating IS NOT NULL AND total_votes IS NOT NULL AND median_rating IS NOT NULL),
last_readings AS (
    SELECT * FROM complete_readings
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY rated_at DESC, update_id DESC) = 1)"""

CREDIT_VERSIONS = """
starting_credits AS (
    SELECT movie_id, name_id, category FROM role_mapping
    UNION SELECT movie_id, name_id, NULL FROM director_mapping),
credit_versions AS (
    SELECT movie_id, name_id, category, op, changed_at, change_id FROM credit_changes
    UNION SELECT *, 'original', TIMESTAMP '0001-01-01', NULL FROM starting_credits)"""

SCD2_MOVIE = f"""
WITH {FILM_VERSIONS},
days AS (
    SELECT *, row_number() OVER by_day AS day_number, lead(day) OVER by_day AS next_day
    FROM (SELECT DISTINCT movie_id, greatest(changed_at::DATE, DATE '2025-01-01') AS day
          FROM versions)
    WINDOW by_day AS (PARTITION BY movie_id ORDER BY day)),
snapshots AS (
    SELECT * FROM days JOIN versions USING (movie_id) WHERE changed_at::DATE <= day
    QUALIFY op <> 'delete' AND row_number() OVER (
        PARTITION BY movie_id, day ORDER BY changed_at DESC, change_id DESC) = 1),
runs AS (
    SELECT *, day_number - row_number() OVER (
        PARTITION BY movie_id, {MOVIE_COLUMNS} ORDER BY day) AS run
    FROM snapshots)
SELECT movie_id AS dim_movie_id, genre, {MOVIE_COLUMNS},
       {duration_band()} AS duration_score, {income_band()} AS income_score, min(day) AS valid_from,
       last(next_day ORDER BY day) AS valid_to, count(next_day) < count(*) AS is_current
FROM runs JOIN film_genres USING (movie_id)
GROUP BY movie_id, genre, {MOVIE_COLUMNS}, run"""

SCD2_PERSON = f"""
WITH {CREDIT_VERSIONS},
days AS (
    SELECT *, row_number() OVER by_day AS day_number, lead(day) OVER by_day AS next_day
    FROM (SELECT DISTINCT name_id, greatest(changed_at::DATE, DATE '2025-01-01') AS day
          FROM credit_versions WHERE name_id IN (SELECT name_id FROM persons))
    WINDOW by_day AS (PARTITION BY name_id ORDER BY day)),
holding AS (
    SELECT * FROM days JOIN credit_versions USING (name_id) WHERE changed_at::DATE <= day
    QUALIFY op <> 'delete' AND row_number() OVER (
        PARTITION BY name_id, day, movie_id, category
        ORDER BY changed_at DESC, change_id DESC) = 1),
snapshots AS (
    SELECT * FROM (SELECT DISTINCT name_id, day, day_number, next_day, category
                   FROM holding WHERE category IS NOT NULL)
    LEFT JOIN (SELECT name_id, day, movie_id FROM holding WHERE category IS NULL)
    USING (name_id, day)),
runs AS (
    SELECT *, day_number - row_number() OVER (
        PARTITION BY name_id, category, movie_id ORDER BY day) AS run
    FROM snapshots)
SELECT name_id AS dim_person_id, category, movie_id AS starred_movie_id, min(day) AS valid_from,
       last(next_day ORDER BY day) AS valid_to, count(next_day) < count(*) AS is_current
FROM runs GROUP BY name_id, category, movie_id, run"""


def _dashboard_as_of_sql(day: str) -> str:
    return f"""(
WITH {FILM_VERSIONS}, {CREDIT_VERSIONS}, {LATEST_RATING_UPDATES},
past_movies AS (
    SELECT * FROM versions WHERE changed_at::DATE <= '{day}'
    QUALIFY op <> 'delete' AND row_number() OVER (
        PARTITION BY movie_id ORDER BY changed_at DESC, change_id DESC) = 1),
past_credits AS (
    SELECT movie_id, name_id, category FROM credit_versions WHERE changed_at::DATE <= '{day}'
    QUALIFY op <> 'delete' AND row_number() OVER (
        PARTITION BY movie_id, name_id, category ORDER BY changed_at DESC, change_id DESC) = 1),
past_role_mapping AS (SELECT * FROM past_credits WHERE category IS NOT NULL),
past_director_mapping AS (SELECT movie_id, name_id FROM past_credits WHERE category IS NULL),
past_readings AS (
    SELECT movie_id, avg_rating, total_votes, median_rating FROM complete_readings
    WHERE rated_at::DATE <= '{day}'
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY rated_at DESC, update_id DESC) = 1),
past_ratings AS (
    SELECT * FROM past_readings
    UNION ALL SELECT * FROM ratings ANTI JOIN past_readings USING (movie_id)),
past_persons AS (FROM persons), past_genres AS (FROM genres), {build_star_sql("past_")}, {ALL_CHARTS}
SELECT DATE '{day}' AS as_of, * FROM charts)"""


DASHBOARD_AS_OF = " UNION ALL ".join(
    map(_dashboard_as_of_sql, ["2025-02-14", "2025-06-30", "2025-12-31"])
)

MOVIE_CHANGES_MERGE = f"""
WITH {FILM_VERSIONS}
SELECT movie_id, {MOVIE_COLUMNS}, change_id AS last_change_id FROM final_films"""

DELIVERY_MERGE_MOVIES = f"""
WITH {ONE_ROW_PER_FILM}, {STAGED_TABLES},
winners AS (
    SELECT movie_id, {MOVIE_COLUMNS} FROM delivered_movies
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY delivery DESC, line_id DESC) = 1),
altered AS (SELECT * FROM winners EXCEPT SELECT movie_id, {MOVIE_COLUMNS} FROM films)
SELECT *, IF(movie_id IN (SELECT movie_id FROM films), 'updated', 'inserted') AS action FROM altered
UNION ALL
SELECT movie_id, {MOVIE_COLUMNS}, 'unchanged' FROM films ANTI JOIN altered USING (movie_id)"""

DIM_DATE_EXTEND = f"""
WITH dates AS (
    SELECT date, bool_and(is_new) AS is_new
    FROM (SELECT date_published AS date, false AS is_new FROM movies
          UNION SELECT date_published, true FROM movie_changes WHERE op <> 'delete')
    WHERE date IS NOT NULL GROUP BY date)
SELECT row_number() OVER (ORDER BY is_new, date) AS dim_date_id, date, {CALENDAR_COLUMNS}, is_new
FROM dates"""

FACT_RATINGS_UPSERT = f"""
WITH {CATALOGUE_STAR}, {LATEST_RATING_UPDATES},
refreshed AS (
    SELECT movie_id, avg_rating, total_votes, median_rating FROM last_readings
    UNION ALL SELECT * FROM ratings ANTI JOIN last_readings USING (movie_id))
SELECT movie_id AS fact_movie_id, dim_person_id AS person_id, dim_date_id AS dim_dateId, avg_rating,
       total_votes, median_rating, {rating_band()} AS rating_score, count(*) AS weight
FROM refreshed
JOIN dim_movie ON dim_movie_id = movie_id
JOIN dim_person ON starred_movie_id = movie_id
JOIN dim_date ON date = date_published
JOIN dim_time ON "timestamp" = date_published
GROUP BY ALL"""

RATINGS_POINT_IN_TIME = f"""
WITH {FILM_VERSIONS}
SELECT update_id, r.movie_id, rated_at, avg_rating,
       CASE WHEN op IS NULL THEN 'unknown' WHEN op = 'delete' THEN 'deleted'
            WHEN change_id IS NULL THEN 'original' ELSE 'changed' END AS status,
       change_id, IF(op = 'delete', NULL, duration) AS duration,
       IF(op = 'delete', NULL, worldwide_gross_income) AS worldwide_gross_income,
       IF(op = 'delete', NULL, production_company) AS production_company
FROM rating_updates r LEFT JOIN versions v ON v.movie_id = r.movie_id AND changed_at <= rated_at
QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY changed_at DESC, change_id DESC) = 1"""

MONTHLY_RATING_SNAPSHOT = f"""
WITH {ONE_ROW_PER_FILM}, {LATEST_RATING_UPDATES},
readings AS (
    SELECT movie_id, avg_rating, total_votes, rated_at, update_id FROM complete_readings
    UNION ALL
    SELECT movie_id, avg_rating, total_votes, TIMESTAMP '0001-01-01', NULL FROM film_ratings),
month_ends AS (
    SELECT movie_id, month::DATE AS month, avg_rating, total_votes,
           count(*) FILTER (rated_at >= month) OVER (PARTITION BY movie_id, month) AS n_updates
    FROM (SELECT *, unnest(range(DATE '2024-12-01', DATE '2026-01-01', INTERVAL 1 MONTH)) AS month
          FROM readings)
    WHERE rated_at < month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (
        PARTITION BY movie_id, month ORDER BY rated_at DESC, update_id DESC) = 1)
SELECT movie_id, month, avg_rating, total_votes,
       total_votes - lag(total_votes) OVER (PARTITION BY movie_id ORDER BY month) AS votes_gained,
       n_updates
FROM month_ends QUALIFY year(month) = 2025"""
