"""Read WARC archives, reassembling segmented records and decoding chunked transfer encoding.

Files are parsed as streams. Only segmented records are shuffled, because their segments can be in
any file and in any order. The files are scanned twice so that all other records avoid the shuffle.
Each complete record must fit in a single row.
"""

import io
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from filmstar.llm.batches import slice_batches
from filmstar.llm.warc_format import (
    RECORD_TERMINATOR,
    parse_records,
    sha1_base32,
    split_http,
)
from filmstar.operators.skew import skew_join

_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_RAW_SCHEMA = pa.schema(
    {"fields": _FIELDS_TYPE, "block": pa.binary(), "fault": pa.string()}
)
_DECODED_SCHEMA = pa.schema(
    {
        "fields": _FIELDS_TYPE,
        "http_head": pa.string(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "fault": pa.string(),
    }
)
_BATCH_BYTES = 4 * 2**20


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``input_dir``, one row per complete record.

    The columns are record_id, record_type, url, refers_to, ``fields`` (all WARC fields, keyed by
    lowercase name), http_head, payload, payload_digest (base32 SHA-1) and fault.

    A corrupt record has a null payload and one of these error codes in ``fault``:

    - ``header``, ``truncated`` or ``framing``: the record cannot be parsed from its file.
    - ``segments``: a segment is missing or has conflicting duplicates.
    - ``length``: the segment lengths do not add up to the declared total.
    - ``chunks``: the chunked transfer encoding is malformed.
    - ``digest``: the payload does not match the declared digest.

    Identical segments are deduplicated. A revisit has no payload of its own; see
    ``resolve_revisits``.
    """
    raw = _read_file_parts(spark, input_dir).mapInArrow(
        _parse_files, from_arrow_schema(_RAW_SCHEMA)
    )
    is_segment = F.expr(
        "map_contains_key(fields, 'warc-segment-number') OR fields['warc-type'] <=> 'continuation'"
    )
    records = raw.where(~is_segment).unionByName(
        reassemble_segments(raw.where(is_segment))
    )
    return records.mapInArrow(
        _decode_blocks, from_arrow_schema(_DECODED_SCHEMA)
    ).selectExpr(
        "fields['warc-record-id'] AS record_id",
        "fields['warc-type'] AS record_type",
        "fields['warc-target-uri'] AS url",
        "fields['warc-refers-to'] AS refers_to",
        "*",
    )


def reassemble_segments(segments: DataFrame) -> DataFrame:
    """Merge the (fields, block, fault) segments of each record into one row of the same schema."""
    origin_expr = "nvl(fields['warc-segment-origin-id'], fields['warc-record-id'])"
    segment_struct = """struct(
        try_cast(fields['warc-segment-number'] AS int) AS number,
        try_cast(fields['warc-segment-total-length'] AS bigint) AS total,
        IF(fields['warc-type'] = 'continuation', NULL, map_entries(fields)) AS fields,
        fault,
        block)"""
    fault_expr = """CASE
        WHEN array_min(parts.fault) IS NOT NULL THEN array_min(parts.fault)
        WHEN parts.number != sequence(1, size(parts)) OR total IS NULL THEN 'segments'
        WHEN total != aggregate(parts, 0L, (n, part) -> n + length(part.block)) THEN 'length' END"""
    return (
        segments.groupBy(F.expr(origin_expr).alias("origin"))
        .agg(F.expr(f"sort_array(collect_set({segment_struct}))").alias("parts"))
        .withColumn("total", F.expr("element_at(parts, -1).total"))
        .selectExpr(
            "nvl(map_from_entries(parts[0].fields), map('warc-record-id', origin)) AS fields",
            "binary(array_join(CAST(parts.block AS array<string>), '')) AS block",
            f"{fault_expr} AS fault",
        )
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record that holds each row's payload.

    For a revisit this is the referenced record, or null if that record is not in ``records``. For
    any other row it is the record itself. Records are deduplicated by id; those with a null id are
    all kept. ``records`` is scanned more than once, so it should be materialized first.
    """
    with_id = records.where("record_id IS NOT NULL").dropDuplicates(["record_id"])
    deduped = with_id.unionByName(records.where("record_id IS NULL"))
    deduped = deduped.withColumn("original", F.struct(*columns))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = deduped.where(~is_revisit)
    targets = originals.selectExpr("record_id AS refers_to", "original")
    revisits = skew_join(
        deduped.where(is_revisit).drop("original"), targets, "refers_to", "left"
    )
    return originals.unionByName(revisits)


def _read_file_parts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each file as ordered (file, part) rows. Callers must append a record terminator to each.

    Spark never splits a gzip file, so a single task streams it. An uncompressed file is read as a
    single row.
    """

    def read_parts(pattern: str, **options: object) -> DataFrame:
        parts = spark.read.text(
            input_dir, pathGlobFilter=pattern, recursiveFileLookup=True, **options
        )
        return parts.selectExpr(
            "xxhash64(_metadata.file_path) AS file", "binary(value) AS part"
        )

    return read_parts("*.warc.gz", lineSep=RECORD_TERMINATOR.decode()).union(
        read_parts("*.warc", wholetext=True)
    )


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in slice_batches(batches, "part", _BATCH_BYTES)
        for row in zip(batch["file"].to_pylist(), batch["part"].to_pylist())
    )
    records, n_bytes = [], 0
    for _, parts in groupby(rows, key=itemgetter(0)):
        stream = io.BufferedReader(
            _ConcatenatedStream(part + RECORD_TERMINATOR for _, part in parts)
        )
        for fields, block, fault in parse_records(stream):
            records.append((fields, block, fault))
            n_bytes += len(block) + sum(map(len, fields.values()))
            if n_bytes > _BATCH_BYTES:
                yield pa.record_batch(list(zip(*records)), schema=_RAW_SCHEMA)
                records, n_bytes = [], 0
    if records:
        yield pa.record_batch(list(zip(*records)), schema=_RAW_SCHEMA)


class _ConcatenatedStream(io.RawIOBase):
    """Readable stream over an iterable of non-empty byte strings."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        self._pieces = iter(pieces)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if n_read := self._current.readinto(buffer):
            return n_read
        self._current = io.BytesIO(next(self._pieces, b""))
        return self._current.readinto(buffer)


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "block", _BATCH_BYTES):
        header_values = (
            pc.map_lookup(batch["fields"], name, "first")
            for name in ("warc-type", "content-type", "warc-payload-digest")
        )
        columns = (
            column.to_pylist()
            for column in (*header_values, batch["block"], batch["fault"])
        )
        yield pa.record_batch(
            [batch["fields"], *zip(*map(_decode_record, *columns))],
            schema=_DECODED_SCHEMA,
        )


def _decode_record(
    kind: str | None,
    content_type: str | None,
    stated: str | None,
    block: bytes,
    fault: str | None,
) -> tuple[str | None, bytes | None, str | None, str | None]:
    """Decode a complete record into (http_head, payload, payload_digest, fault)."""
    if fault:
        return None, None, None, fault
    is_http = (content_type or "").lower().startswith("application/http")
    header, payload = split_http(block) if is_http else (None, block)
    algorithm, _, expected = (stated or "").upper().partition(":")
    expected = expected if algorithm == "SHA1" and len(expected) == 32 else None
    if kind == "revisit":
        return header, None, expected, None
    if payload is None:
        return header, None, None, "chunks"
    digest = sha1_base32(payload)
    # Many crawlers compute the digest over the raw body, including the chunk framing.
    if expected not in (None, digest) and expected != sha1_base32(
        block.partition(RECORD_TERMINATOR)[2]
    ):
        return header, None, None, "digest"
    return header, payload, digest, None
