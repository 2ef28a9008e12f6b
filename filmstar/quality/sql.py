"""What the quality checks compute, stated plainly in DuckDB's SQL for the tests to compare with."""

from filmstar.analytics.sql import GENRE_INCOME_RATING_PER_FILM
from filmstar.plans.sql import GENRE_INCOME_RATING
from filmstar.schemas import SOURCE_TABLES, TEXT

PRIMARY_KEY_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {key_1} AS key_1, {key_2}::VARCHAR AS key_2,
               count(*) AS n_rows, count(DISTINCT whole_row::VARCHAR) AS n_versions
        FROM {table} whole_row GROUP BY 2, 3 HAVING count(*) > 1"""
    for table, key_1, key_2 in [
        ("movies", "movie_id", "NULL"),
        ("persons", "name_id", "NULL"),
        ("ratings", "movie_id", "NULL"),
        ("genres", "genre", "NULL"),
        ("director_mapping", "movie_id", "name_id"),
        ("role_mapping", "movie_id", "name_id"),
    ]
)

FOREIGN_KEY_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value,
               count(*) AS n_rows
        FROM {table} WHERE {column} NOT IN (SELECT {column} FROM {parent}) GROUP BY {column}"""
    for table, column, parent in [
        ("genres", "movie_id", "movies"),
        ("director_mapping", "movie_id", "movies"),
        ("role_mapping", "movie_id", "movies"),
        ("director_mapping", "name_id", "persons"),
        ("role_mapping", "name_id", "persons"),
    ]
)

FACT_FANOUT_AUDIT = """
WITH factors AS (
    SELECT id AS movie_id,
           (SELECT count(*) FROM ratings WHERE movie_id = id) AS rating_rows,
           (SELECT count(DISTINCT genre) FROM genres WHERE movie_id = id) AS n_genres,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM director_mapping)
            JOIN (SELECT DISTINCT * FROM persons) USING (name_id)
            JOIN (SELECT DISTINCT name_id, category FROM role_mapping) USING (name_id)
            WHERE movie_id = id) AS person_rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM movies) own
            JOIN movies USING (date_published) WHERE own.movie_id = id) AS time_rows
    FROM (SELECT movie_id AS id FROM movies UNION SELECT movie_id FROM ratings))
SELECT *, rating_rows * n_genres * person_rows * time_rows AS fact_rows,
       CASE WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'no_movie'
            WHEN rating_rows = 0 THEN 'no_rating'
            WHEN n_genres = 0 THEN 'no_genre'
            WHEN movie_id NOT IN (SELECT movie_id FROM director_mapping) THEN 'no_director'
            WHEN movie_id NOT IN (SELECT movie_id FROM director_mapping
                                  JOIN persons USING (name_id)) THEN 'no_person'
            WHEN person_rows = 0 THEN 'no_role' ELSE 'ok' END AS status
FROM factors"""

CATALOGUE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, count(*) AS n_rows,
               count(*) - count(cell) AS n_null, count(DISTINCT cell) AS n_distinct,
               min(cell)::VARCHAR AS min_value, max(cell)::VARCHAR AS max_value,
               {"max(length(cell))" if field.type == TEXT else "NULL"}::BIGINT AS max_length
        FROM (SELECT {field.name} AS cell FROM {table.name})"""
    for table in SOURCE_TABLES
    for field in table.fields
)

CATALOGUE_RULE_VIOLATIONS = """
WITH credits AS (SELECT movie_id, name_id FROM role_mapping
                 UNION SELECT movie_id, name_id FROM director_mapping),
offences(rule, entity_id) AS (
    SELECT 'negative_duration', movie_id FROM movies WHERE duration < 0
    UNION ALL SELECT 'negative_income', movie_id FROM movies WHERE worldwide_gross_income < 0
    UNION ALL SELECT 'year_mismatch', movie_id FROM movies WHERE yearr <> year(date_published)
    UNION ALL SELECT 'rating_out_of_range', movie_id FROM ratings
              WHERE least(avg_rating, median_rating) < 0 OR greatest(avg_rating, median_rating) > 10
    UNION ALL SELECT 'no_votes', movie_id FROM ratings WHERE total_votes < 1
    UNION ALL SELECT 'born_in_future', name_id FROM persons WHERE date_of_birth > '2025-01-01'
    UNION ALL SELECT 'born_after_film', name_id FROM persons p
              WHERE EXISTS (SELECT 1 FROM credits c JOIN movies USING (movie_id)
                            WHERE c.name_id = p.name_id AND date_published < p.date_of_birth))
SELECT rule, entity_id, count(*) AS n_rows FROM offences GROUP BY ALL"""

KNOWN_FOR_CHECK = """
WITH listed AS (
    SELECT DISTINCT name_id, trim(item, ' ') AS movie_id
    FROM (SELECT name_id, unnest(string_split(known_for_movies, ',')) AS item FROM persons))
SELECT name_id, movie_id, movie_id IN (SELECT movie_id FROM movies) AS in_catalogue,
       EXISTS (SELECT 1 FROM role_mapping r
               WHERE r.name_id = l.name_id AND r.movie_id = l.movie_id) AS performs,
       EXISTS (SELECT 1 FROM director_mapping d
               WHERE d.name_id = l.name_id AND d.movie_id = l.movie_id) AS directs
FROM listed l WHERE movie_id <> ''"""

# DuckDB counts edits in bytes, so the characters of each pair are first mapped to single bytes.
_DISTANCES = """
distances AS (
    SELECT id_a, id_b, levenshtein(translate(text_a, letters, codes),
                                   translate(text_b, letters, codes)) AS distance
    FROM (SELECT *,
                 array_to_string(list_distinct(string_split(text_a || text_b, '')), '') AS letters,
                 array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS codes
          FROM candidates WHERE abs(length(text_a) - length(text_b)) <= 2))"""

DUPLICATE_MOVIE_PAIRS = f"""
WITH entries AS (
    SELECT DISTINCT movie_id, date_published, duration,
           trim(regexp_replace(lower(title), ' +', ' ', 'g'), ' ') AS text
    FROM movies),
candidates AS (
    SELECT a.movie_id AS id_a, b.movie_id AS id_b, a.text AS text_a, b.text AS text_b
    FROM entries a JOIN entries b USING (date_published, duration) WHERE a.movie_id < b.movie_id),
{_DISTANCES}
SELECT id_a AS movie_id_a, id_b AS movie_id_b, min(distance) AS distance
FROM distances WHERE distance <= 2 GROUP BY ALL"""

DUPLICATE_PERSON_CLUSTERS = f"""
WITH RECURSIVE entries AS (
    SELECT DISTINCT name_id, date_of_birth,
           trim(regexp_replace(lower(name), ' +', ' ', 'g'), ' ') AS text
    FROM persons),
candidates AS (
    SELECT a.name_id AS id_a, b.name_id AS id_b, a.text AS text_a, b.text AS text_b
    FROM entries a JOIN entries b USING (date_of_birth) WHERE a.name_id <> b.name_id),
{_DISTANCES},
links AS MATERIALIZED (SELECT id_a, id_b FROM distances WHERE distance <= 1),
reach(name_id, other) AS (
    SELECT name_id, name_id FROM persons
    UNION SELECT name_id, id_b FROM reach JOIN links ON id_a = other)
SELECT name_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY name_id"""

DEDUPLICATED_CATALOGUE = f"""
WITH RECURSIVE film_pairs AS MATERIALIZED ({DUPLICATE_MOVIE_PAIRS}),
film_links(one, other) AS (
    SELECT movie_id_a, movie_id_b FROM film_pairs
    UNION SELECT movie_id_b, movie_id_a FROM film_pairs),
film_reach(movie_id, reached) AS (
    SELECT one, one FROM film_links
    UNION SELECT movie_id, other FROM film_reach JOIN film_links ON one = reached),
film_ids AS (SELECT movie_id, min(reached) AS film FROM film_reach GROUP BY 1),
person_ids AS MATERIALIZED ({DUPLICATE_PERSON_CLUSTERS}),
kept(table_name, movie_id, name_id, label, rating, n_source_rows) AS (
    SELECT 'ratings', coalesce(film, movie_id), NULL::VARCHAR, NULL::VARCHAR,
           max(struct_pack(total_votes, avg_rating, median_rating)), count(*)
    FROM ratings LEFT JOIN film_ids USING (movie_id) GROUP BY 2
    UNION ALL
    SELECT 'movies', coalesce(film, movie_id), NULL,
           max(title) FILTER (coalesce(film, movie_id) = movie_id), NULL, count(*)
    FROM movies LEFT JOIN film_ids USING (movie_id) GROUP BY 2
    UNION ALL
    SELECT 'persons', NULL, cluster_id, max(name) FILTER (cluster_id = name_id), NULL, count(*)
    FROM persons JOIN person_ids USING (name_id) GROUP BY 3
    UNION ALL
    SELECT source, coalesce(film, movie_id), coalesce(cluster_id, name_id), label, NULL, count(*)
    FROM (SELECT 'role_mapping' AS source, movie_id, name_id, category AS label FROM role_mapping
          UNION ALL SELECT 'director_mapping', movie_id, name_id, NULL FROM director_mapping
          UNION ALL SELECT 'genres', movie_id, NULL, genre FROM genres)
    LEFT JOIN film_ids USING (movie_id) LEFT JOIN person_ids USING (name_id) GROUP BY 1, 2, 3, 4)
SELECT table_name, movie_id, name_id, label, rating.avg_rating, rating.total_votes,
       rating.median_rating, n_source_rows
FROM kept"""

LABEL_VARIANTS = """
WITH spellings(column_name, variant, n_rows) AS (
    SELECT 'production_company', production_company, count(*) FROM movies GROUP BY 2
    UNION ALL SELECT 'genre', genre, count(*) FROM genres GROUP BY 2
    UNION ALL SELECT 'category', category, count(*) FROM role_mapping GROUP BY 2)
SELECT *, first(variant) OVER by_use AS usual, first(n_rows) OVER by_use AS n_usual
FROM spellings
WINDOW by_use AS (
    PARTITION BY column_name, trim(regexp_replace(lower(variant), ' +', ' ', 'g'), ' ')
    ORDER BY n_rows DESC, variant)
QUALIFY variant <> usual"""

DASHBOARD_WEIGHTING_BIAS = f"""
SELECT genre, chart.avg_income AS charted_income, film.avg_income AS per_film_income,
       chart.avg_income - film.avg_income AS income_bias,
       chart.avg_rating AS charted_rating, film.avg_rating AS per_film_rating,
       chart.avg_rating - film.avg_rating AS rating_bias
FROM ({GENRE_INCOME_RATING_PER_FILM}) film LEFT JOIN ({GENRE_INCOME_RATING}) chart USING (genre)"""
