"""Files as users and other tools write them. The films and people are made up for the tests."""

from datetime import date
from pathlib import Path
from random import Random

import pytest

from filmstar.plans.staging import LOAD_LOG, StrictStaging
from filmstar.schemas import FEED_SCHEMAS, GENRES, PERSONS, FileFormat
from filmstar.sources.stage import write_stage, read_stage
from tests.support import assert_same_rows, create_df, collect_rows

DELIVERY_DATE = date(2025, 1, 1)


def write_files(stage_dir: Path, files: dict[str, str]) -> str:
    for name, content in files.items():
        (stage_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (stage_dir / name).write_bytes(content.encode())
    return str(stage_dir)


@pytest.fixture
def staging(warehouse) -> StrictStaging:
    staging = StrictStaging(warehouse, [GENRES])
    staging.reset()
    return staging


def test_read_stage_supports_mixed_flat_partitioned_and_multipart_layouts(
    spark, tmp_path
):
    files = {
        "genree.csv": "flat\n",
        "namess.csv/part-1": "flat part\n",
        "100% a+b [é].csv": "odd name",
        "delivery=2025-01-01/moviee.csv": "dated\n",
        "delivery=2025-01-01/file_name=ratingss.csv/part-1.txt": "dated part\n",
        "delivery=2025-01-01/genree.csv/part-1.txt": "plain folder\n",
        "delivery=soon/moviee.csv": "undated\n",
    }
    stage_dir = write_files(tmp_path / "my stage", files)
    escape_chars = "\ufdd0\n\ufdd01\ufdd1"
    lines = create_df(
        spark,
        [(1, DELIVERY_DATE, "a=b/c.csv", escape_chars)],
        FEED_SCHEMAS["stage_lines"],
    )
    write_stage(lines, stage_dir)
    assert_same_rows(
        collect_rows(read_stage(spark, stage_dir)),
        [
            (None, "genree.csv", "flat"),
            (None, "namess.csv", "flat part"),
            (None, "100% a+b [é].csv", "odd name"),
            (DELIVERY_DATE, "moviee.csv", "dated"),
            (DELIVERY_DATE, "ratingss.csv", "dated part"),
            (DELIVERY_DATE, "genree.csv", "plain folder"),
            (None, "delivery=soon", "undated"),
            (DELIVERY_DATE, "a=b/c.csv", escape_chars),
        ],
    )


def test_file_name_filter_prunes_other_files(spark, tmp_path):
    stage_dir = write_files(
        tmp_path, {"genree.csv": "m;Drama\n", "namess.csv/part.gz": "not gzip"}
    )
    genres = read_stage(spark, stage_dir).filter(
        "file_name = 'genree.csv' AND delivery IS NULL"
    )
    assert collect_rows(genres) == [(None, "genree.csv", "m;Drama")]


def test_flat_file_load_is_idempotent_and_preserves_text(staging, tmp_path):
    stage_dir = write_files(
        tmp_path, {"genree.csv": "m;a\ufdd0b\ufdd1\ufdd01\nm;Drama\r\n"}
    )
    staging.copy_from(stage_dir)
    staging.copy_from(stage_dir)
    expected = [("a\ufdd0b\ufdd1\ufdd01", "m"), ("Drama\r", "m")]
    assert_same_rows(collect_rows(staging.rows(GENRES)), expected)


def test_headers_and_crlf_line_endings_are_stripped(staging, tmp_path):
    first_part = "id;genre\r\nm1;Drama \r\nid;genre\r\n"
    stage_dir = write_files(
        tmp_path, {"genree.csv/1": first_part, "genree.csv/2": "id;genre\r\nm2;War"}
    )
    staging.copy_from(stage_dir, line_end="\r\n", header_lines=1)
    expected = [("Drama ", "m1"), ("genre", "id"), ("War", "m2")]
    assert_same_rows(collect_rows(staging.rows(GENRES)), expected)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quoted_fields_can_span_lines_and_input_splits(spark, tmp_path, line_end):
    rng = Random(0)
    tokens = ["a", ";", '""', "\n", "\r\n"]

    def generate_field() -> str:
        quoted = '"' + "".join(rng.choices(tokens, k=rng.randint(0, 5))) + '"'
        return rng.choice([quoted, quoted, "", 'a"b'])

    records = [";".join(generate_field() for _ in range(3)) for _ in range(300)]
    stage_dir = write_files(
        tmp_path, {"x.csv": line_end.join(['"open header', *records, ""])}
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    file_format = FileFormat(line_end=line_end, header_lines=1, multi_line=True)
    lines = read_stage(session, stage_dir, file_format)
    assert sorted(line for *_, line in collect_rows(lines)) == sorted(records)


def test_column_list_and_null_tokens_apply_to_single_load(warehouse, tmp_path):
    staging = StrictStaging(warehouse, [PERSONS])
    staging.reset()
    custom_format_dir = write_files(
        tmp_path / "a", {"namess.csv": '"n/a";\\N;p1\n1990-01-02;NULL;p2\n'}
    )
    staging.copy_from(
        custom_format_dir, ["date_of_birth", "name", "name_id"], null_tokens=("n/a",)
    )
    default_format_files = {"delivery=2025-01-01/namess.csv": "p3;n/a;\\N;;\n"}
    staging.copy_from(write_files(tmp_path / "b", default_format_files))
    assert sorted(collect_rows(staging.rows(PERSONS))) == [
        ("p1", "\\N", None, None, None),
        ("p2", "NULL", None, date(1990, 1, 2), None),
        ("p3", "n/a", None, None, None),
    ]


@pytest.mark.parametrize("columns", ["name", "name_id name age", "name_id name name"])
def test_invalid_column_list_is_rejected(columns):
    with pytest.raises(ValueError, match="must list"):
        PERSONS.read_as(columns.split())


def test_unknown_file_name_is_reported(staging, warehouse, tmp_path, caplog):
    staging.copy_from(
        write_files(tmp_path, {"genre.csv": "m;Drama\nm;War\n", "moviee.csv": "x"})
    )
    assert collect_rows(warehouse.table(LOAD_LOG)) == [
        (None, "genre.csv", 2, 2, "file", "", 0)
    ]
    assert "aborted genre.csv" in caplog.text
