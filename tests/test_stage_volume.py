"""Test the shuffle volume of stage reads and the on-disk size of stored tables."""

from pathlib import Path
from random import Random
from urllib.parse import urlsplit

from filmstar.schemas import FileFormat
from filmstar.sources.stage import read_stage
from tests.support import collect_rows, measure_shuffle_bytes


def test_only_files_with_quoted_line_breaks_are_shuffled(spark, tmp_path):
    rng, actual = Random(0), []
    single_line_records = [f'"{rng.getrandbits(128):x}";1' for _ in range(20_000)]
    multi_line_records = ['"a\r\nb";1', "id;n", '"c";2']
    for name, records in {
        "plain.csv": single_line_records,
        "broken.csv": multi_line_records,
    }.items():
        (tmp_path / name).write_bytes("\r\n".join(["id;n", *records, ""]).encode())
    file_format = FileFormat(line_end="\r\n", header_lines=1, multi_line=True)
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: actual.extend(
            collect_rows(read_stage(spark, str(tmp_path), file_format))
        ),
    )
    assert sorted(line for *_, line in actual) == sorted(
        single_line_records + multi_line_records
    )
    assert shuffle_bytes < len(single_line_records)


def test_sequential_ids_compress_to_under_one_byte_each(spark, warehouse):
    stored_df = warehouse.replace("runs", spark.range(1_000_000, numPartitions=1))
    assert (
        sum(Path(urlsplit(uri).path).stat().st_size for uri in stored_df.inputFiles())
        < 1_000_000
    )
    assert collect_rows(stored_df.selectExpr("count(*)", "sum(id)")) == [
        (1_000_000, 499_999_500_000)
    ]
