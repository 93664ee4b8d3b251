"""Parallel WARC reader that validates the chain of record boundaries.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Each task therefore only
emits the candidate records in its byte range, each with the offset where the next record would start. Valid records
are those reachable from the start of the file. Pointer jumping finds them, first within each range and then across
ranges in a logarithmic number of joins. The validated segments are then read in parallel.

Files may be uncompressed or have one gzip member per record. Executors open them with ``pyarrow.fs``.
"""

import math
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, explode, expr, least, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from textwarden.cluster import map_batches, materialise

RANGE_BYTES = 4 << 20
TASK_BYTES = 128 << 20

CORRUPT_RECORD_TYPE = "damaged"

RECORD_SCHEMA = (
    "path string, offset bigint, record_type string, headers map<string, string>, http_headers map<string, string>,"
    " payload binary"
)

_BLANK_LINE = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_CHUNK_BYTES = 1 << 13

_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_HEADER_FIELD_PATTERN = re.compile(r"\r\n([^:\r\n]+):[ \t]*([^\r\n]*)")
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_URI_PATTERN = re.compile(r"([\w+.-]+):(?://([^/]*))?(/.*)/([^/]+)", re.DOTALL)

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class _ArchiveReader:
    """Reads an open archive, buffering one byte range in memory."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self._start = start
        self.size = file.size()
        self._held = file.read_at(min(end + _CHUNK_BYTES, self.size) - start, start)
        self._is_gzip = self.read(0, len(_GZIP_MAGIC)) == _GZIP_MAGIC

    def read(self, offset: int, num_bytes: int) -> bytes:
        """Read ``num_bytes`` bytes at ``offset``, or fewer at the end of the file."""
        if self._start <= offset and offset + num_bytes <= self._start + len(
            self._held
        ):
            return self._held[offset - self._start : offset - self._start + num_bytes]
        return (
            self._file.read_at(min(num_bytes, self.size - offset), offset)
            if offset < self.size
            else b""
        )

    def magic_offsets(self, start: int, end: int) -> Iterator[int]:
        """Yield the offsets in a range where magic bytes suggest a boundary between two records."""
        separator, magic = (
            (b"", _GZIP_MAGIC) if self._is_gzip else (_BLANK_LINE, _VERSION_PREFIX)
        )
        scan_start = max(start - len(separator), 0)
        for match in re.finditer(
            re.escape(separator + magic),
            self.read(scan_start, end - scan_start + len(magic) - 1),
        ):
            yield scan_start + match.start() + len(separator)

    def successor(self, offset: int, chunks: list[bytes] | None = None) -> int | None:
        """Return the end offset of the record at ``offset``, or None if no complete record starts there.

        The record's bytes are appended to ``chunks``, if provided.
        """
        return (self._member_end if self._is_gzip else self._plain_end)(offset, chunks)

    def _plain_end(self, offset: int, chunks: list[bytes] | None) -> int | None:
        head = self.read(offset, _CHUNK_BYTES)
        while (
            head.startswith(_VERSION_PREFIX)
            and _BLANK_LINE not in head
            and offset + len(head) < self.size
        ):
            head = self.read(offset, 2 * len(head))
        header_size = head.find(_BLANK_LINE) + len(_BLANK_LINE)
        if not head.startswith(_VERSION_PREFIX) or not (
            length_match := _CONTENT_LENGTH_PATTERN.search(head, 0, header_size)
        ):
            return None
        end = offset + header_size + int(length_match[1]) + len(_BLANK_LINE)
        if self.read(end - len(_BLANK_LINE), len(_BLANK_LINE)) != _BLANK_LINE:
            return None
        if chunks is not None:
            chunks.append(self.read(offset, end - offset))
        return end

    def _member_end(self, offset: int, chunks: list[bytes] | None) -> int | None:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        head = b""
        while not decompressor.eof:
            compressed = self.read(offset, _CHUNK_BYTES)
            try:
                decompressed = decompressor.decompress(compressed)
            except zlib.error:
                return None
            offset = offset + len(compressed)
            head = (head + decompressed)[: len(_VERSION_PREFIX)]
            if not compressed or not _VERSION_PREFIX.startswith(head):
                return None
            if chunks is not None:
                chunks.append(decompressed)
        return (
            offset - len(decompressor.unused_data) if head == _VERSION_PREFIX else None
        )


@cache
def _resolve_filesystem(
    scheme: str, authority: str | None, path: str
) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}{quote(path)}"
    )


@contextmanager
def _open_archive(path: str, start: int, end: int) -> Iterator[_ArchiveReader]:
    *uri_parts, filename = _URI_PATTERN.fullmatch(path).groups()
    filesystem, directory = _resolve_filesystem(*uri_parts)
    with filesystem.open_input_file(f"{directory}/{filename}") as file:
        yield _ArchiveReader(file, start, end)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _find_candidates(ranges: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield candidate records with their ``successor`` and ``exit`` (where the chain leaves the range or ends)."""
    for path, start, end in _rows(ranges):
        with _open_archive(path, start, end) as archive:
            candidates = {
                offset: next_offset
                for offset in archive.magic_offsets(start, end)
                if (next_offset := archive.successor(offset))
            }
            # A file that does not start with a valid record gets a zero-length chain, so it is reported as corrupt.
            candidates = (
                {0: archive.successor(0) or 0} | candidates
                if start == 0
                else candidates
            )
        if candidates:
            offsets, successors = np.array(list(candidates.items())).T
            next_indices = np.searchsorted(offsets, successors).clip(
                max=len(offsets) - 1
            )
            tail_indices = np.where(
                offsets[next_indices] == successors,
                next_indices,
                np.arange(len(offsets)),
            )
            while not np.array_equal(tail_indices, tail_indices[tail_indices]):
                tail_indices = tail_indices[tail_indices]
            columns = {
                "offset": offsets,
                "successor": successors,
                "exit": successors[tail_indices],
            }
            yield pa.record_batch({"path": pa.repeat(path, len(offsets)), **columns})


def _find_reachable_segments(candidates_df: DataFrame, max_ranges: int) -> DataFrame:
    """Return ``path``, ``offset`` and ``exit`` for the candidates where the chain from offset 0 enters a range."""
    exits_df = candidates_df.select(
        "path", explode(array(lit(0), "exit")).alias("offset")
    ).distinct()
    entries_df = candidates_df.join(exits_df, ["path", "offset"], "semi")
    entries_df = entries_df.select(
        "path",
        "offset",
        "exit",
        col("exit").alias("target"),
        expr("offset = 0 AS reached"),
    )
    # After n iterations every pointer spans 2^n ranges, and the first 2^n entries of each valid chain are marked.
    for _ in range(math.ceil(math.log2(max_ranges))):
        entries_df = materialise(entries_df)
        next_hops_df = entries_df.selectExpr(
            "path", "offset AS target", "target AS beyond"
        )
        reached_targets_df = entries_df.where("reached").selectExpr(
            "path", "target AS offset", "true AS arrived"
        )
        entries_df = entries_df.join(next_hops_df, ["path", "target"], "left").join(
            reached_targets_df, ["path", "offset"], "left"
        )
        is_reached = col("reached") | col("arrived").isNotNull()
        entries_df = entries_df.select(
            "path",
            "offset",
            "exit",
            col("beyond").alias("target"),
            is_reached.alias("reached"),
        )
    return entries_df.where("reached").select("path", "offset", "exit")


def _parse_headers(header: bytes) -> dict[str, str]:
    return {
        name.lower(): value
        for name, value in _HEADER_FIELD_PATTERN.findall(
            _HEADER_FOLD_PATTERN.sub(" ", header.decode(errors="replace"))
        )
    }


def _parse_record(record: bytes) -> dict:
    header, _, payload = record.partition(_BLANK_LINE)
    headers = _parse_headers(header)
    http_header = b""
    payload = payload.removesuffix(_BLANK_LINE)
    if headers.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(_BLANK_LINE)
    record_type = headers.get("warc-type")
    return {
        "record_type": record_type,
        "headers": headers,
        "http_headers": _parse_headers(http_header),
        "payload": payload,
    }


def _read_segment(path: str, offset: int, end: int) -> Iterator[dict]:
    with _open_archive(path, offset, end) as archive:
        while offset < end:
            chunks: list[bytes] = []
            next_offset = archive.successor(offset, chunks)
            yield {"path": path, "offset": offset, **_parse_record(b"".join(chunks))}
            offset = next_offset
        if offset < archive.size and archive.successor(offset) is None:
            yield {"path": path, "offset": offset, "record_type": CORRUPT_RECORD_TYPE}


def read_warc(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read the archives at ``path`` (a file, directory or glob) into one row per record; see ``RECORD_SCHEMA``.

    Header names are lowercased, and duplicate headers keep the last value. The payload of an HTTP record is its HTTP
    body. For a truncated or corrupt file, the records before the corruption are returned, followed by one row of type
    ``damaged`` with its offset. Empty files and directories produce no rows.
    """
    files_df = materialise(
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length")
        .where("length > 0")
    )
    num_ranges = ceil(col("length") / range_bytes)
    total_bytes, total_ranges, max_ranges = files_df.agg(
        F.sum("length"), F.sum(num_ranges), F.max(num_ranges)
    ).first()
    num_partitions = min(
        max(spark.sparkContext.defaultParallelism, (total_bytes or 0) // TASK_BYTES),
        total_ranges or 1,
    )

    start_offsets = explode(
        sequence(lit(0), col("length") - 1, lit(range_bytes))
    ).alias("start")
    ranges_df = files_df.select("path", "length", start_offsets).repartition(
        num_partitions
    )
    ranges_df = ranges_df.select(
        "path", "start", least(col("start") + range_bytes, col("length")).alias("end")
    )
    candidates_df = map_batches(
        ranges_df,
        _find_candidates,
        "path string, offset bigint, successor bigint, exit bigint",
    )
    segments_df = _find_reachable_segments(materialise(candidates_df), max_ranges or 1)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _rows(batches):
            yield pa.RecordBatch.from_pylist(list(_read_segment(*segment)), schema)

    return map_batches(
        segments_df.repartition(num_partitions), read_records, RECORD_SCHEMA
    )
