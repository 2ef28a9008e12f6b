"""DuckDB reference queries that the tests use to validate the network jobs."""

from filmstar.plans.sql import ONE_ROW_PER_FILM, exact_mean

_CREDITS = """
credits AS MATERIALIZED (
    SELECT movie_id, name_id FROM role_mapping
    UNION SELECT movie_id, name_id FROM director_mapping)"""

_CASTS = "casts AS (SELECT DISTINCT movie_id, name_id FROM role_mapping)"

_NEIGHBOURS = """
neighbours AS MATERIALIZED (
    SELECT a.name_id AS here, b.name_id AS there, min(movie_id) AS film
    FROM credits a JOIN credits b USING (movie_id) GROUP BY ALL)"""

COLLABORATION_COMPONENTS = f"""
WITH RECURSIVE {_CREDITS}, {_NEIGHBOURS},
labels(name_id, label, has_moved) AS (
    SELECT DISTINCT name_id, name_id, true FROM credits
    UNION ALL
    SELECT there, min(label), min(label) < min(label) FILTER (here = there)
    FROM (SELECT * FROM labels QUALIFY bool_or(has_moved) OVER ())
    JOIN neighbours ON here = name_id GROUP BY there),
members AS (SELECT name_id, min(label) AS component_id FROM labels GROUP BY name_id),
sizes AS (
    SELECT component_id, count(DISTINCT name_id) AS n_people, count(DISTINCT movie_id) AS n_movies
    FROM members JOIN credits USING (name_id) GROUP BY component_id)
SELECT name_id, component_id, n_people, n_movies FROM members JOIN sizes USING (component_id)"""

DEGREES_OF_SEPARATION = f"""
WITH RECURSIVE {_CREDITS}, {_NEIGHBOURS},
start_film AS (
    SELECT movie_id FROM ratings WHERE movie_id IN (SELECT movie_id FROM credits)
    ORDER BY total_votes DESC, movie_id LIMIT 1),
waves(name_id, distance, wave) AS (
    SELECT name_id, 0::BIGINT, 0 FROM credits JOIN start_film USING (movie_id)
    UNION ALL
    SELECT there, min(distance + (here <> there)::INT), wave + 1
    FROM (SELECT * FROM waves QUALIFY max(distance) OVER () = wave)
    JOIN neighbours ON here = name_id GROUP BY there, wave),
distances AS (SELECT name_id, min(distance) AS distance FROM waves GROUP BY name_id),
ways AS (
    SELECT there AS name_id, min(film) AS via_movie_id
    FROM neighbours JOIN distances near ON near.name_id = here
    JOIN distances far ON far.name_id = there
    WHERE far.distance > near.distance GROUP BY there)
SELECT name_id, distance, via_movie_id
FROM (SELECT DISTINCT name_id FROM credits)
LEFT JOIN distances USING (name_id) LEFT JOIN ways USING (name_id)"""

_INFLUENCE_STEPS = "".join(f""",
scores_{step} AS MATERIALIZED (
    SELECT name_id, count(*) AS n_movies,
           0.15 / (SELECT count(*) FROM scores_0) + 0.85 * sum(share) AS score
    FROM credits
    JOIN (SELECT movie_id, sum(score / n_movies) / count(*) AS share
          FROM credits JOIN scores_{step - 1} USING (name_id) GROUP BY movie_id) USING (movie_id)
    GROUP BY name_id)""" for step in range(1, 16))

PERSON_INFLUENCE = f"""
WITH {_CREDITS},
scores_0 AS MATERIALIZED (
    SELECT name_id, count(*) AS n_movies, 1 / count(*) OVER () AS score
    FROM credits GROUP BY name_id){_INFLUENCE_STEPS}
SELECT * FROM scores_15"""

_LABEL_PROPAGATION_STEPS = "".join(
    f""",
labels_{step} AS MATERIALIZED (
    SELECT {receiver}, label FROM credits JOIN labels_{step - 1} USING ({sender})
    GROUP BY {receiver}, label
    QUALIFY row_number() OVER (PARTITION BY {receiver} ORDER BY count(*) DESC, label DESC) = 1)"""
    for step, (sender, receiver) in enumerate(
        [("name_id", "movie_id"), ("movie_id", "name_id")] * 8, start=1
    )
)

COLLABORATION_COMMUNITIES = f"""
WITH {_CREDITS},
labels_0 AS (SELECT DISTINCT name_id, name_id AS label FROM credits){_LABEL_PROPAGATION_STEPS}
SELECT name_id, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size
FROM labels_16"""

CLOSEST_COSTARS = f"""
WITH {_CASTS},
closest AS (
    SELECT a.name_id, b.name_id AS costar, count(*) AS shared,
           count(*) OVER (PARTITION BY a.name_id) AS n_costars
    FROM casts a JOIN casts b ON a.movie_id = b.movie_id AND a.name_id <> b.name_id
    GROUP BY a.name_id, b.name_id
    QUALIFY row_number() OVER (PARTITION BY a.name_id ORDER BY count(*) DESC, b.name_id) = 1)
SELECT name_id, n_movies, coalesce(n_costars, 0) AS n_costars, costar AS top_costar_id,
       coalesce(shared, 0) AS shared_movies
FROM (SELECT name_id, count(*) AS n_movies FROM casts GROUP BY name_id)
LEFT JOIN closest USING (name_id)"""

SIMILAR_CASTS = f"""
WITH {_CASTS},
sized AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS size FROM casts QUALIFY size >= 3)
SELECT a.movie_id AS movie_id_a, b.movie_id AS movie_id_b, count(*) AS n_shared,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.name_id = b.name_id AND a.movie_id < b.movie_id
WHERE 5 * least(a.size, b.size) >= 3 * greatest(a.size, b.size)
GROUP BY a.movie_id, b.movie_id, a.size, b.size
HAVING count(*) >= 3 AND 5 * count(*) >= 3 * (a.size + b.size - count(*))"""

DIRECTOR_PERFORMER_PARTNERSHIPS = f"""
WITH {ONE_ROW_PER_FILM}, {_CASTS},
partners AS (
    SELECT d.name_id AS director_id, c.name_id AS performer_id, count(*) AS n_movies
    FROM film_directors d JOIN casts c ON d.movie_id = c.movie_id AND d.name_id <> c.name_id
    GROUP BY ALL HAVING count(*) >= 2)
SELECT director_id, performer_id, n_movies,
       {exact_mean("IF(c.name_id IS NULL, NULL, avg_rating)")} AS avg_rating_together,
       {exact_mean("IF(c.name_id IS NULL, avg_rating, NULL)")} AS avg_rating_apart
FROM partners
JOIN film_directors d ON d.name_id = director_id
LEFT JOIN film_ratings r ON r.movie_id = d.movie_id
LEFT JOIN casts c ON c.movie_id = d.movie_id AND c.name_id = performer_id
GROUP BY director_id, performer_id, n_movies"""
