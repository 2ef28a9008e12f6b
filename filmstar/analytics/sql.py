"""DuckDB reference queries that the tests use to validate the exact reports."""

from filmstar.plans.sql import (
    ONE_ROW_PER_FILM,
    age_band,
    duration_band,
    exact_mean,
    income_band,
    rating_band,
)

GENRE_INCOME_RATING_PER_FILM = f"""
WITH {ONE_ROW_PER_FILM}
SELECT genre, count(*) AS n_movies, count(worldwide_gross_income) AS n_with_income,
       count(avg_rating) AS n_rated, {exact_mean("worldwide_gross_income")} AS avg_income,
       list(worldwide_gross_income ORDER BY worldwide_gross_income NULLS LAST)
           [(count(worldwide_gross_income) + 1) // 2] AS median_income,
       {exact_mean("avg_rating")} AS avg_rating
FROM films JOIN film_genres USING (movie_id) LEFT JOIN film_ratings USING (movie_id)
GROUP BY genre"""

DURATION_RATING_CORRELATION = f"""
WITH {ONE_ROW_PER_FILM},
usable AS (
    SELECT movie_id, duration AS x, avg_rating::DOUBLE AS y
    FROM films JOIN film_ratings USING (movie_id) WHERE x >= 0 AND y BETWEEN 0 AND 10),
points AS (
    SELECT genre, x, y FROM usable JOIN film_genres USING (movie_id)
    UNION ALL SELECT NULL, x, y FROM usable UNION ALL SELECT NULL, NULL, NULL)
SELECT genre, count(x) AS n_movies,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept
FROM points GROUP BY genre"""

YEARLY_OUTPUT_TREND = f"""
WITH {ONE_ROW_PER_FILM},
counts AS (
    SELECT genre, year(date_published) AS year, count(*) AS n
    FROM films JOIN film_genres USING (movie_id) GROUP BY ALL),
years AS (SELECT genre, unnest(range(min(year), max(year) + 1)) AS year FROM counts GROUP BY genre),
filled AS (
    SELECT genre, year, coalesce(n, 0) AS movie_count
    FROM years LEFT JOIN counts USING (genre, year))
SELECT *, movie_count - lag(movie_count) OVER by_year AS count_change,
       avg(movie_count) OVER (by_year ROWS 4 PRECEDING) AS moving_avg,
       (sum(movie_count) OVER by_year)::BIGINT AS running_total
FROM filled WINDOW by_year AS (PARTITION BY genre ORDER BY year)"""

SCORE_BAND_CUBE = f"""
WITH {ONE_ROW_PER_FILM},
banded AS (
    SELECT movie_id, {duration_band()} AS duration_score, {income_band()} AS income_score,
           {rating_band()} AS rating_score, worldwide_gross_income AS income, total_votes AS votes
    FROM films LEFT JOIN film_ratings USING (movie_id)),
genre_or_all AS (SELECT * FROM film_genres UNION SELECT movie_id, NULL FROM film_genres)
SELECT genre, duration_score, income_score, rating_score, count(*) AS n_movies,
       coalesce(sum(income), 0)::DECIMAL(38, 0) AS total_income,
       coalesce(sum(votes), 0)::DECIMAL(38, 0) AS total_votes
FROM banded JOIN genre_or_all USING (movie_id)
GROUP BY genre, CUBE (duration_score, income_score, rating_score)"""

GENRE_PAIRS = """
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY genre) AS size FROM (SELECT DISTINCT * FROM genres))
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_movies,
       count(*) * (SELECT count(DISTINCT movie_id) FROM genres) / (a.size * b.size) AS lift,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY a.genre, b.genre, a.size, b.size"""

TOP_FILMS_PER_GENRE_YEAR = f"""
WITH {ONE_ROW_PER_FILM},
names AS (SELECT name_id, max(name) AS name FROM persons GROUP BY name_id),
credited AS (
    SELECT movie_id, list(name ORDER BY name) AS directors
    FROM film_directors JOIN names USING (name_id) GROUP BY movie_id)
SELECT genre, year(date_published) AS year,
       row_number() OVER (PARTITION BY genre, year(date_published)
                          ORDER BY avg_rating DESC, total_votes DESC, movie_id) AS position,
       movie_id, title, avg_rating, total_votes, coalesce(directors, []) AS directors
FROM films JOIN film_ratings USING (movie_id) JOIN film_genres USING (movie_id)
LEFT JOIN credited USING (movie_id)
QUALIFY position <= 10"""

STUDIO_HIT_FILMS = f"""
WITH {ONE_ROW_PER_FILM},
earners AS (
    SELECT * FROM films WHERE production_company IS NOT NULL AND worldwide_gross_income > 0),
companies AS (
    SELECT production_company, sum(worldwide_gross_income) AS income,
           rank() OVER (ORDER BY sum(worldwide_gross_income) DESC) AS company_rank
    FROM earners GROUP BY production_company)
SELECT production_company,
       row_number() OVER (PARTITION BY production_company
                          ORDER BY worldwide_gross_income DESC, movie_id) AS film_rank,
       movie_id, title, worldwide_gross_income, income::DECIMAL(38, 0) AS company_income,
       worldwide_gross_income / income::DOUBLE AS share, company_rank
FROM earners JOIN companies USING (production_company)
QUALIFY film_rank <= 3"""

RELEASE_CALENDAR = f"""
WITH {ONE_ROW_PER_FILM},
dated AS (
    SELECT *, year(date_published) // 10 * 10 AS decade, month(date_published) AS month,
           dayofweek(date_published) + 1 AS day_of_week
    FROM films LEFT JOIN film_ratings USING (movie_id))
SELECT decade, month, day_of_week, count(*) AS n_movies,
       count(*) / (sum(count(*)) OVER (PARTITION BY decade))::DOUBLE AS share,
       {exact_mean("avg_rating")} AS avg_rating,
       {exact_mean("worldwide_gross_income")} AS avg_income
FROM dated GROUP BY decade, month, day_of_week"""

COUNTRY_LANGUAGE_OUTPUT = f"""
WITH {ONE_ROW_PER_FILM},
countries AS (
    SELECT DISTINCT movie_id, trim(item, ' ') AS item
    FROM (SELECT movie_id, unnest(string_split(country, ',')) AS item FROM films)),
languages AS (
    SELECT DISTINCT movie_id, trim(item, ' ') AS item
    FROM (SELECT movie_id, unnest(string_split(languages, ',')) AS item FROM films)),
combinations AS (
    SELECT c.item AS country, l.item AS language,
           coalesce(worldwide_gross_income, 0) / count(*) OVER (PARTITION BY f.movie_id) AS part
    FROM films f
    LEFT JOIN countries c ON c.movie_id = f.movie_id AND c.item <> ''
    LEFT JOIN languages l ON l.movie_id = f.movie_id AND l.item <> '')
SELECT country, language, count(*) AS n_movies, sum(part) AS allocated_income
FROM combinations GROUP BY ALL"""

DIRECTOR_RANKING = f"""
WITH {ONE_ROW_PER_FILM},
records AS (
    SELECT name_id, (SELECT max(name) FROM persons p WHERE p.name_id = d.name_id) AS director_name,
           count(*) AS movie_count, sum(total_votes)::DECIMAL(38, 0) AS total_votes,
           {exact_mean("avg_rating")} AS avg_rating
    FROM film_directors d JOIN film_ratings USING (movie_id) GROUP BY name_id)
SELECT *, row_number() OVER (ORDER BY avg_rating DESC, movie_count DESC, name_id) AS position
FROM records"""

AGE_MIX_BY_GENRE_ROLE = f"""
WITH work AS (
    SELECT movie_id, name_id, category FROM role_mapping
    UNION ALL SELECT movie_id, name_id, 'director' FROM director_mapping),
ages AS (
    SELECT name_id, {age_band("min(date_of_birth)")} AS age_category FROM persons GROUP BY name_id),
counts AS (
    SELECT genre, category, age_category, count(DISTINCT name_id) AS n_people
    FROM work JOIN genres USING (movie_id) JOIN ages USING (name_id) GROUP BY ALL)
SELECT *, n_people / (sum(n_people) OVER (PARTITION BY genre, category))::DOUBLE AS share
FROM counts"""

PERSON_CAREERS = f"""
WITH {ONE_ROW_PER_FILM},
work AS (
    SELECT name_id, movie_id, kind, date_published AS day
    FROM (SELECT movie_id, name_id, 'role' AS kind FROM role_mapping
          UNION SELECT movie_id, name_id, 'director' FROM director_mapping)
    JOIN films USING (movie_id)),
pauses AS (
    SELECT name_id, max(pause) AS longest_gap_days
    FROM (SELECT name_id, day - lag(day) OVER (PARTITION BY name_id ORDER BY day) AS pause
          FROM (SELECT DISTINCT name_id, day FROM work))
    GROUP BY name_id),
main_genres AS (
    SELECT name_id, genre AS main_genre FROM work JOIN film_genres USING (movie_id)
    GROUP BY name_id, genre
    QUALIFY row_number() OVER (
        PARTITION BY name_id ORDER BY count(DISTINCT movie_id) DESC, genre) = 1)
SELECT name_id, count(DISTINCT movie_id) AS n_movies,
       count(*) FILTER (kind = 'role') AS n_performed,
       count(*) FILTER (kind = 'director') AS n_directed,
       min(day) AS first_date, max(day) AS last_date, longest_gap_days, main_genre
FROM work JOIN pauses USING (name_id) LEFT JOIN main_genres USING (name_id)
GROUP BY name_id, longest_gap_days, main_genre"""

APPROX_BUSIEST_PEOPLE = """
SELECT name_id, count(*) AS n_rows, (SELECT count(*) FROM role_mapping) AS total_rows
FROM role_mapping GROUP BY name_id HAVING 1000 * count(*) >= (SELECT count(*) FROM role_mapping)"""
