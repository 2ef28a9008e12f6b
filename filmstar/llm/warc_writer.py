"""Write web pages to WARC archives, segmenting large records and storing duplicates as revisits."""

import gzip
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstar.llm.batches import slice_batches
from filmstar.llm.frames import Lookup, prepare_for_python_udf
from filmstar.llm.warc_format import (
    RECORD_TERMINATOR,
    encode_chunked,
    serialize_record,
    sha1_base32,
)

PAGE_ID_FIELD = "page-id"

# Profile URI that the WARC standard defines for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_URL_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_SLICE_BYTES = 4 * 2**20
_MAX_SEGMENT_BYTES = 8 * 2**20


def write_archives(
    pages: DataFrame,
    output_dir: str,
    least_revisit_bytes: int = 0,
    segment_bytes: int = 2**20,
    chunk_bytes: int | None = None,
    captured_at: datetime | None = None,
) -> None:
    """Write (page_id, url, html) rows to ``.warc.gz`` files in a new directory.

    The payload is the UTF-8 encoded html, or empty if html is null. Identical payloads of at least
    ``least_revisit_bytes`` are deduplicated: the page with the highest id is written as a response
    and the others as revisits of it. Blocks longer than ``segment_bytes`` are split across
    continuation records. If ``chunk_bytes`` is set, payloads use chunked transfer encoding.

    Record ids are derived from row contents, so duplicate rows produce identical records. A null
    page_id is omitted from the record and sorts lowest. A null url becomes ``about:blank``, and
    characters that are invalid in a URL are percent-encoded. Other columns are ignored.
    """
    if not 0 < segment_bytes <= _MAX_SEGMENT_BYTES:
        raise ValueError(f"segment_bytes must lie between 1 and {_MAX_SEGMENT_BYTES}")
    records = (
        pages.selectExpr(
            "bigint(page_id) AS page_id",
            "nvl(url, 'about:blank') AS url",
            "binary(nvl(html, '')) AS payload",
        )
        .withColumn("content", F.sha2("payload", 256))
        .withColumn(
            "record_id", _record_id(F.concat_ws(" ", "page_id", "url", "content"))
        )
    )
    duplicate_payloads = (
        records.filter(F.length("payload") >= least_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "record_id", "url")).alias("original"),
            F.expr("count(*) n"),
        )
        .filter("n > 1")
        .drop("n")
    )
    timestamp = (captured_at or datetime.now(UTC)).astimezone(UTC)
    encoder = _WarcEncoder(
        f"{timestamp:%Y-%m-%dT%H:%M:%SZ}", segment_bytes, chunk_bytes
    )
    with_originals = Lookup.of(duplicate_payloads).join_to(records, "content")
    members = prepare_for_python_udf(with_originals).mapInArrow(
        encoder.members, "member binary"
    )
    _write_gzip_members(members, output_dir)


def _record_id(key: Column) -> Column:
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(F.sha2(key, 256), uuid_pattern, "urn:uuid:$1-$2-8$3-8$4-$5")


def _write_gzip_members(members: DataFrame, output_dir: str) -> None:
    """Write concatenated gzip members using Spark's text sink, which tolerates task failures.

    The sink appends a separator to every row. A gzip member ends with the high byte of its
    uncompressed size, which is zero below 16 MiB, so that byte is stripped and restored by using
    NUL as the separator.
    """
    trimmed = members.selectExpr("string(substring(member, 1, length(member) - 1))")
    trimmed.write.text(output_dir, compression="none", lineSep="\0")
    _rename_part_files(members.sparkSession, output_dir)


def _rename_part_files(spark: SparkSession, output_dir: str) -> None:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(output_dir).getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    for status in fs.listStatus(hadoop_path(output_dir)):
        if (name := status.getPath().getName()).endswith(".txt"):
            archive_path = hadoop_path(
                output_dir, f"{name.removesuffix('.txt')}.warc.gz"
            )
            if status.getLen() and not fs.rename(status.getPath(), archive_path):
                raise OSError(f"could not rename {name} in {output_dir}")


@dataclass(frozen=True)
class _WarcEncoder:
    date: str
    segment_bytes: int
    chunk_bytes: int | None

    def members(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compress each record as a separate gzip member so that readers can seek to it."""
        for batch in slice_batches(batches, "payload", _SLICE_BYTES):
            records = (
                record for page in batch.to_pylist() for record in self._records(page)
            )
            members = [
                gzip.compress(record, compresslevel=3, mtime=0) for record in records
            ]
            if any(member[-1] for member in members):
                raise ValueError("a record with its header must stay below 16 MiB")
            yield pa.record_batch({"member": pa.array(members, pa.binary())})

    def _records(self, page: dict) -> Iterator[bytes]:
        payload = page["payload"]
        original = page["original"]
        fields = {
            **self._fields("response", page["record_id"], page["url"]),
            "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
            "Content-Type": "application/http; msgtype=response",
            PAGE_ID_FIELD.title(): page["page_id"],
        }
        if self.chunk_bytes:
            header = _HTTP_HEAD + b"Transfer-Encoding: chunked" + RECORD_TERMINATOR
        else:
            header = (
                _HTTP_HEAD + b"Content-Length: %d" % len(payload) + RECORD_TERMINATOR
            )
        if original and original["record_id"] != page["record_id"]:
            yield serialize_record(fields | self._revisit_fields(original), header)
            return
        block = header + (
            encode_chunked(payload, self.chunk_bytes) if self.chunk_bytes else payload
        )
        size = self.segment_bytes
        first, *continuations = (
            block[i : i + size] for i in range(0, len(block), size)
        )
        yield serialize_record(
            fields | {"WARC-Segment-Number": 1 if continuations else None}, first
        )
        for number, segment in enumerate(continuations, 2):
            fields = {
                **self._fields(
                    "continuation", f"{page['record_id']}#{number}", page["url"]
                ),
                "WARC-Segment-Origin-ID": f"<{page['record_id']}>",
                "WARC-Segment-Number": number,
                "WARC-Segment-Total-Length": (
                    len(block) if number > len(continuations) else None
                ),
            }
            yield serialize_record(fields, segment)

    def _fields(self, record_type: str, record_id: str, url: str) -> dict[str, object]:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": f"<{record_id}>",
            "WARC-Date": self.date,
            "WARC-Target-URI": quote(url, _URL_SAFE_CHARACTERS),
        }

    def _revisit_fields(self, original: dict) -> dict[str, object]:
        return {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": quote(original["url"], _URL_SAFE_CHARACTERS),
            "WARC-Refers-To-Date": self.date,
        }
