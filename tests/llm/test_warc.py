"""Round trips, and archives written by hand. The damaged records are made up for the tests."""

import base64
import gzip
import hashlib
from random import Random

import pytest

from filmstar.llm import queries
from filmstar.llm.warc_format import split_http
from filmstar.llm.warc_reader import read_archives, resolve_revisits
from filmstar.llm.warc_writer import write_archives
from tests.llm.conftest import read_dataset_rows, with_conflicting_columns
from tests.support import assert_same_rows, get_data_dir, create_df, collect_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
CHUNKED_RESPONSE_HEADERS = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\nServer: x\r\n\r\n"
)


def record(block: bytes, *fields: str) -> bytes:
    header = "\r\n".join(["WARC/1.0", *fields, f"Content-Length: {len(block)}"])
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def response(record_id: str, block: bytes, *fields: str) -> bytes:
    type_fields = (
        "WARC-Type: response",
        "Content-Type: application/http;\r\n msgtype=response",
    )
    return record(block, *type_fields, f"WARC-Record-ID: {record_id}", *fields)


def segments(
    record_id: str, block: bytes, size: int, total: int | None = None
) -> list[bytes]:
    first, *continuations = (
        block[offset : offset + size] for offset in range(0, len(block), size)
    )
    records = [response(record_id, first, "WARC-Segment-Number: 1")]
    for number, segment in enumerate(continuations, 2):
        fields = [
            f"WARC-Segment-Origin-ID: {record_id}",
            f"warc-segment-number: {number}",
        ]
        if number > len(continuations):
            fields.append(f"WARC-Segment-Total-Length: {total or len(block)}")
        records.append(record(segment, "WARC-Type: continuation", *fields))
    return records


@pytest.mark.parametrize(
    "body, payload",
    [
        (
            b"3\r\nabc\r\nA;name=value\r\n\r\n0\r\n\r\nxyz\r\n0\r\nTrailer: 1\r\n\r\n",
            b"abc\r\n0\r\n\r\nxyz",
        ),
        (b"0\r\n\r\n", b""),
        (b"", b""),
        (b"3\r\nabc\r\n", None),
        (b"2\r\nabc\r\n0\r\n\r\n", None),
        (b"f" * 40 + b"\r\nabc", None),
        (b"<html>", None),
    ],
)
def test_decodes_chunked_bodies(body, payload):
    assert split_http(CHUNKED_RESPONSE_HEADERS + body)[1] == payload


def test_reassembles_segments_across_files_and_reports_faults(spark, tmp_path):
    content = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n\r"
    block = CHUNKED_RESPONSE_HEADERS + b"%x\r\n%b\r\n0\r\n\r\n" % (
        len(content),
        content,
    )
    whole, gap, differing = (
        segments(name, block, 25) for name in ("whole", "gap", "differing")
    )
    records = [
        *whole,
        *whole[:3],
        *gap[:4] + gap[5:],
        *differing,
        segments("differing", block[::-1], 25)[3],
        *segments("headless", block, 25)[1:],
        *segments("endless", block, 25)[:-1],
        *segments("short", block, 25, total=9_999),
        response("plain", b"HTTP/1.1 200 OK\r\n\r\n" + content + b"\n"),
        response("torn", CHUNKED_RESPONSE_HEADERS + b"9\r\nabc"),
        response(
            "altered",
            b"HTTP/1.1 200 OK\r\n\r\nx",
            f"WARC-Payload-Digest: sha1:{'A' * 32}",
        ),
        response("misframed", b"12345").replace(b"Length: 5", b"Length: 2"),
        response("unsized", b"12345").replace(b"Length: 5", b"Length: five"),
        record(b"a: b", "WARC-Type: metadata", "WARC-Record-ID: note"),
    ]
    Random(0).shuffle(records)
    (tmp_path / "deep").mkdir()
    (tmp_path / "a.warc").write_bytes(
        b"".join(records[::3]) + response("cut", block)[:-40]
    )
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::3])))
    (tmp_path / "deep/c.warc.gz").write_bytes(gzip.compress(b"".join(records[2::3])))
    expected_faults = dict.fromkeys(
        ["gap", "differing", "headless", "endless"], "segments"
    ) | {
        "short": "length",
        "torn": "chunks",
        "altered": "digest",
        "misframed": "framing",
        "unsized": "header",
        "cut": "truncated",
    }
    assert_same_rows(
        collect_rows(
            read_archives(spark, str(tmp_path)).select("record_id", "payload", "fault")
        ),
        [
            ("whole", content, None),
            ("plain", content + b"\n", None),
            ("note", b"a: b", None),
        ]
        + [(record_id, None, fault) for record_id, fault in expected_faults.items()],
    )


def test_records_without_an_id_are_not_treated_as_duplicates(spark, tmp_path):
    records = [record(block, "WARC-Type: resource") for block in (b"one", b"two")]
    (tmp_path / "a.warc").write_bytes(
        b"".join([*records, record(b"", "WARC-Type: revisit")])
    )
    resolved_df = resolve_revisits(read_archives(spark, str(tmp_path)), "payload")
    assert_same_rows(
        collect_rows(resolved_df.select("record_type", "original.payload")),
        [("resource", b"one"), ("resource", b"two"), ("revisit", None)],
    )


@pytest.mark.parametrize("chunk_bytes", [None, 7])
def test_edge_case_pages_round_trip(cluster, tmp_path, chunk_bytes):
    edge_case_html = "é😀\0\r\n\r\nWARC/1.1\r\n0\r\n"
    pages = [(n, f"http://example.com/{n}", edge_case_html * 30) for n in range(12)]
    pages += [(20, None, None), (21, "http://example.com/a b\r\nX: é", "")]
    pages += [
        (22, "u", edge_case_html * 9_000),
        (None, "u", "no id"),
        *2 * [(23, "u", "twice")],
    ]
    folder = str(tmp_path / "archives")
    pages_df = with_conflicting_columns(create_df(cluster, pages, PAGES_SCHEMA))
    write_archives(
        pages_df,
        folder,
        least_revisit_bytes=1,
        segment_bytes=500,
        chunk_bytes=chunk_bytes,
    )

    records_df = read_archives(cluster, folder).selectExpr(
        "*", "bigint(fields['page-id']) page_id"
    )
    resolved_df = resolve_revisits(records_df, "page_id", "payload")
    assert_same_rows(
        collect_rows(
            resolved_df.selectExpr(
                "page_id AS id", "record_type", "original.*", "fault"
            )
        ),
        [
            (
                n,
                "revisit" if n in range(11) else "response",
                11 if n in range(11) else n,
            )
            + ((html or "").encode(), None)
            for n, _, html in set(pages)
        ],
    )
    warc_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*/*.warc.gz")
    )
    assert (
        b"WARC-Target-URI: http://example.com/a%20b%0D%0AX:%20%C3%A9\r\n" in warc_bytes
    )
    assert warc_bytes.count(b"WARC-Segment-Total-Length") == 2


def test_archived_pages_match_source_dataset(spark):
    payloads = {
        row["page_id"]: (row["html"] or "").encode()
        for row in read_dataset_rows("pages")
    }
    max_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    assert_same_rows(
        collect_rows(queries.archived_pages(spark, get_data_dir("sf0.01"))),
        [
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            )
            + (
                ("response", None)
                if max_ids[payload] == page_id
                else ("revisit", max_ids[payload])
            )
            + (None,)
            for page_id, payload in payloads.items()
        ],
    )


def test_empty_input_round_trips(spark, tmp_path):
    write_archives(create_df(spark, [], PAGES_SCHEMA), str(tmp_path / "archives"))
    assert collect_rows(read_archives(spark, str(tmp_path / "archives"))) == []
