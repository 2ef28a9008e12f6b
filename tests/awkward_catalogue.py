"""A small edge-case catalogue with ties, duplicates, orphans, nulls, hot keys and extreme values.

All data is synthetic, including the deliberately malformed lines.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

MOVIE_IDS = [f"m{number}" for number in range(30)] + ["M1", "", "x1"]
PERSON_IDS = [f"p{number}" for number in range(36)] + ["P1", "", "x1"]

TITLES = ["Alpha", " alpha ", "ALPHAS", "Al  pha", "Älpha", "a\u0308lpha"]
TITLES += ["Beta; Two", "😀", "😁b", ""]
NAMES = [
    "Ann Lee",
    "ann  lee",
    "Anna Lee",
    "Anna Leen",
    "Hanna Leen",
    "Bo Kim",
    "Во Kim",
    "�",
    "😀",
]
DATES = [
    date(1, 1, 1),
    date(1582, 10, 10),
    date(1999, 12, 31),
    date(2017, 1, 1),
    date(2020, 2, 29),
]
BIRTH_DATES = [
    None,
    date(1959, 12, 31),
    date(1960, 1, 1),
    date(1995, 6, 1),
    date(2030, 1, 1),
]
DURATIONS = [-1, 0, 30, 31, 90, 91]
INCOMES = [
    None,
    None,
    -1,
    0,
    500_000,
    500_001,
    5_000_000,
    5_000_001,
    2**63 - 1,
    2**63 - 2,
]
RATINGS = [
    Decimal(text) for text in "-0.1 0.0 2.5 2.6 5.0 5.1 7.5 7.6 10.0 10.1".split()
]
VOTES = [-1, 0, 7, 7, 500, 2**62]
COMMA_SEPARATED_LISTS = [
    None,
    "",
    " , ",
    "Peru",
    "Peru, Chad,Peru",
    " Chad ,,peru",
    "\tPeru",
]
COMPANIES = [None, "", "Acme", "acme", "Acme ", "�", "😀"]
GENRES = ["Drama", "Drama", "drama", "Drama ", "Comedy", ""]
CATEGORIES = ["actor", "actor", "Actor", "voice", "director", ""]
OPS = ["upsert", "upsert", "delete", "DELETE"]
TIMESTAMPS = [
    datetime(2023, 5, 5, 12),
    datetime(2024, 12, 31, 23, 59, 59, 999_999),
    datetime(2025, 1, 1),
    datetime(2025, 1, 1, 11, 59),
    datetime(2025, 1, 2, 13),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 4, 1),
    datetime(2025, 11, 2, 1, 30),
    datetime(2026, 1, 1),
]
DELAYS = [
    timedelta(seconds=seconds) for seconds in (-5, 0, 3600, 3600.000001, 3e7, 6e7)
]

DELIVERY_DATES = [date(2025, 1, 1), date(2025, 6, 15), date(2025, 7, 1)]
VALID_EDGE_CASE_LINE = 'new;Say "Hi"\r;+07;2001-01-01;-0;"a\nb";null;Null;"NULL"'
MALFORMED_DELIVERY_DATE = date(2025, 9, 1)
MALFORMED_DELIVERY_LINES = {
    "moviee.csv": [
        "m1;Fine;2001;2001-01-01;90;;;;",
        "m1;NULL;2001;2001-01-01;90;;;;",
        'm1;"Open;2001;2001-01-01;90;;;;',
        "m1;Short;2001",
        "m1;Late;2001;2019-02-30;90;;;;",
        "m1;Rich;2001;2019;90;;$ 12;;",
    ],
    "namess.csv": [f"p1;{'n' * 49};;;", 'p1;Ann;"";;', 'p1;"Ann"x;;;'],
    "ratingss.csv": [
        "m1;7,5;1;7",
        "m1;99.95;1;7",
        "m1;7;9223372036854775808;7",
        "m1;7;1;7",
    ],
    "genree.csv": ["", "", "m1;Drama"],
    "director_mappingg.csv": ['m1;"\\N"'],
    "role_mappingg.csv": ["m1;p1;actor;extra"],
    "Moviee.csv": ["m1;Stray;2001;2001-01-01;90;;;;"],
    "notes=a/b.txt": ["hello"],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all tables from small value pools so that duplicates and ties are common."""
    rng = Random(seed)
    choice = rng.choice

    def random_movie_id() -> str:
        return "m0" if rng.random() < 0.25 else choice(MOVIE_IDS)

    def random_person_id() -> str:
        return "p0" if rng.random() < 0.25 else choice(PERSON_IDS)

    def random_attributes() -> tuple:
        time_fields = choice([2017, 0, 9999]), choice(DATES), choice(DURATIONS)
        return (
            choice(TITLES),
            *time_fields,
            choice(COMMA_SEPARATED_LISTS),
            choice(INCOMES),
            choice(COMMA_SEPARATED_LISTS),
            choice(COMPANIES),
        )

    def random_measures() -> tuple:
        return choice(RATINGS), choice(VOTES), choice(RATINGS)

    def random_known_for() -> str | None:
        return choice(
            [
                None,
                "",
                "NULL",
                f"{random_movie_id()}, {random_movie_id()} ,,nowhere,{random_movie_id()}",
            ]
        )

    def inject_nulls(values: tuple) -> tuple:
        return tuple(None if rng.random() < 0.1 else value for value in values)

    def random_timestamps() -> tuple:
        event_time = choice(TIMESTAMPS)
        return event_time, event_time + choice(DELAYS)

    movies = [
        (choice(MOVIE_IDS[:-4] + MOVIE_IDS[-3:]), *random_attributes())
        for _ in range(60)
    ]
    shared_cast_roles = [
        (f"m{16 + n}", f"p{30 + i}", "actor") for n in (4, 5, 6) for i in range(n)
    ]
    chained_roles = [
        (f"c{i}", f"q{7 * (i + offset) % 13}", "voice")
        for i in range(12)
        for offset in (0, 1)
    ]
    catalogue = {
        "movies": movies,
        "persons": [
            (
                name_id,
                choice(NAMES),
                choice([None, 170]),
                choice(BIRTH_DATES),
                random_known_for(),
            )
            for name_id in ["p0", *rng.choices(PERSON_IDS, k=50)]
        ],
        "ratings": [(choice(MOVIE_IDS), *random_measures()) for _ in range(50)],
        "genres": [(choice(MOVIE_IDS), choice(GENRES)) for _ in range(60)],
        "director_mapping": [(random_movie_id(), random_person_id()) for _ in range(60)]
        + [("solo", "hermit")],
        "role_mapping": [
            (random_movie_id(), random_person_id(), choice(CATEGORIES))
            for _ in range(70)
        ]
        + shared_cast_roles
        + chained_roles,
    }
    versions = [random_attributes(), inject_nulls(random_attributes()), movies[0][1:]]
    credits = rng.sample(catalogue["role_mapping"], 15) + [
        (random_movie_id(), random_person_id(), "voice")
    ]
    credits += [(*pair, None) for pair in rng.sample(catalogue["director_mapping"], 10)]
    credits += [
        (random_movie_id(), random_person_id(), choice([None, *CATEGORIES]))
        for _ in range(10)
    ]
    feeds = {
        "movie_changes": [
            (n, random_movie_id(), choice(OPS), *choice(versions), *random_timestamps())
            for n in range(80)
        ],
        "credit_changes": [
            (n, *choice(credits), choice(OPS), *random_timestamps()) for n in range(120)
        ],
        "rating_updates": [
            (
                n,
                random_movie_id(),
                *inject_nulls(random_measures()),
                *random_timestamps(),
            )
            for n in range(120)
        ],
    }
    tables = {
        name: rows + rng.sample(rows, 8) for name, rows in (catalogue | feeds).items()
    }
    lines = _generate_stage_lines(catalogue, rng)
    corrections = []
    for n in range(60):
        line_id, _, file_name, _ = choice(
            [*lines[-25:], (-1, None, "moviee.csv", None)]
        )
        same_file_lines = [line for _, _, name, line in lines if name == file_name]
        corrections.append(
            (
                n,
                line_id,
                choice(choice([same_file_lines, same_file_lines[-3:]])),
                *random_timestamps(),
            )
        )
    return tables | {
        "stage_lines": lines,
        "line_corrections": corrections + corrections[:8],
    }


def _generate_stage_lines(
    catalogue: dict[str, list[tuple]], rng: Random
) -> list[tuple]:
    def format_csv_field(value: object) -> str:
        if value is None:
            return rng.choice(["", "\\N", '"\\N"'])
        text = str(value)
        must_quote = text == "" or ";" in text
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.2
            else text
        )

    lines = [
        (rng.choice(DELIVERY_DATES), file_name, ";".join(map(format_csv_field, row)))
        for file_name, rows in zip(MALFORMED_DELIVERY_LINES, catalogue.values())
        for row in rows
    ]
    lines.append((DELIVERY_DATES[0], "moviee.csv", VALID_EDGE_CASE_LINE))
    lines += [
        (MALFORMED_DELIVERY_DATE, name, line)
        for name, file_lines in MALFORMED_DELIVERY_LINES.items()
        for line in file_lines
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]
