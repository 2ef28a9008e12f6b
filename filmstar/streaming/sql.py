"""DuckDB reference queries that the tests use to verify the streaming jobs' final results."""

from filmstar.history.sql import CREDIT_VERSIONS, FILM_VERSIONS, LATEST_RATING_UPDATES
from filmstar.plans.sql import (
    VALIDATED_LINES,
    ONE_ROW_PER_FILM,
    exact_mean,
    rating_band,
)

STREAM_STAGE_INGEST = f"""
WITH {VALIDATED_LINES}
SELECT delivery, file_name, count(*) AS n_lines, count(*) - count(reason) AS n_staged,
       count(reason) AS n_quarantined,
       min(line_id) FILTER (reason IS NOT NULL) AS first_bad_line_id,
       first(reason ORDER BY line_id) FILTER (reason IS NOT NULL) AS first_reason
FROM judged GROUP BY delivery, file_name"""

STREAM_CURRENT_RATINGS = f"""
WITH {ONE_ROW_PER_FILM}, {LATEST_RATING_UPDATES}
SELECT movie_id, avg_rating, total_votes, median_rating, {rating_band()} AS rating_score, rated_at
FROM (SELECT * FROM last_readings
      UNION ALL BY NAME SELECT * FROM film_ratings ANTI JOIN last_readings USING (movie_id))"""

STREAM_GENRE_RATING_ACTIVITY = f"""
SELECT rated_at::DATE AS day, genre, count(*) AS n_updates, count(DISTINCT movie_id) AS n_movies,
       count(*) FILTER (received_at > rated_at + INTERVAL 1 HOUR) AS n_late,
       {exact_mean("avg_rating")} AS avg_rating
FROM (SELECT DISTINCT * FROM rating_updates)
LEFT JOIN (SELECT DISTINCT * FROM genres) USING (movie_id)
GROUP BY 1, 2"""

STREAM_RATING_BAND_CHANGES = f"""
SELECT update_id, movie_id, rated_at,
       lag(band) OVER (PARTITION BY movie_id ORDER BY rated_at, update_id) AS old_score,
       band AS new_score
FROM (SELECT DISTINCT *, {rating_band()} AS band FROM rating_updates WHERE avg_rating IS NOT NULL)
QUALIFY old_score <> new_score"""

STREAM_COMPANY_COUNTS = f"""
WITH {FILM_VERSIONS}
SELECT production_company, count(*) AS movie_count
FROM final_films JOIN film_genres USING (movie_id) GROUP BY production_company"""

STREAM_CREDIT_MERGE = f"""
WITH {CREDIT_VERSIONS},
outcomes AS (
    SELECT movie_id, name_id, category,
           last(op ORDER BY changed_at, change_id) <> 'delete' AS holds,
           count(change_id) < count(*) AS held
    FROM credit_versions GROUP BY movie_id, name_id, category)
SELECT name_id, count(DISTINCT movie_id) FILTER (holds AND category IS NOT NULL) AS n_performed,
       count(DISTINCT movie_id) FILTER (holds AND category IS NULL) AS n_directed,
       count(*) FILTER (holds AND NOT held) AS n_added,
       count(*) FILTER (held AND NOT holds) AS n_removed
FROM outcomes WHERE name_id IN (SELECT name_id FROM credit_changes) GROUP BY name_id"""
