"""Near-duplicate detection using SimHash fingerprints and a range join on a grid of bit counts.

Each fingerprint is split into segments, and each segment's popcount is one coordinate of its grid cell. Flipping a
bit changes one coordinate by one, so the Manhattan distance between cells is a lower bound on the Hamming distance.
Each side of the join expands to cells within half the maximum distance. Fingerprints that share a cell become
candidate pairs, which are then filtered by exact distance. There are no false negatives.

With 2-bit segments, two unrelated fingerprints collide with a probability of about 1 in 10^10, so there are few false
positives per document even among tens of billions. Wider segments shuffle fewer rows but produce more false positives.
"""

import re
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bitwise_not,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
)
from xxhash import xxh64_intdigest

from textwarden.cluster import materialise
from textwarden.llm.batches import SLICE_BYTES, with_text_udf_columns
from textwarden.llm.components import connected_components
from textwarden.llm.frames import document_key, unique_column_name

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
SEGMENT_BITS = 2

_WORD_END_PATTERN = re.compile(rb"\s|\Z")


def add_fingerprints(docs: DataFrame, shingle_size: int = SHINGLE_WORDS) -> DataFrame:
    """Add or replace ``fingerprint``, the SimHash of the full ``text`` as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if more than half of the
    shingles, including duplicates, have it set in their XXH64 hash. Text with fewer than ``shingle_size`` words is
    treated as a single shingle; null or blank text has fingerprint 0.
    """

    def simhash(texts: pa.Array) -> list[tuple[int]]:
        return [
            (_compute_fingerprint(text, shingle_size),)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]

    return with_text_udf_columns(docs, simhash, "fingerprint bigint")


def _compute_fingerprint(text: bytes, shingle_size: int) -> int:
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    for shingles in _iter_shingle_batches(text, shingle_size):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def _iter_shingle_batches(text: bytes, shingle_size: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles in batches to avoid holding all the words of a very long text in memory."""
    words, start, has_shingle = [], 0, False
    while start < len(text):
        end = _WORD_END_PATTERN.search(text, start + SLICE_BYTES).end()
        words = (
            words[max(len(words) - shingle_size + 1, 0) :]
            + text[start:end].lower().split()
        )
        has_shingle |= len(words) >= shingle_size
        yield map(b" ".join, zip(*(words[shift:] for shift in range(shingle_size))))
        start = end
    if words and not has_shingle:
        yield iter([b" ".join(words)])


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
) -> DataFrame:
    """Return all ``fingerprint`` pairs (``node`` < ``other``) within Hamming distance ``max_distance``.

    Fingerprints should be distinct, which bounds the number of matches for each (2,080 at distance 2).
    """
    points = fingerprints.select(
        "fingerprint", _cell(col("fingerprint"), segment_bits).alias("cell")
    )
    # In any pair of cells, the one with the higher total popcount can cover its half of the path by decrements alone.
    left = _expand_to_nearby_cells(
        points, (max_distance + 1) // 2, segment_bits, upwards=False
    ).toDF("a", "cell", "a_way")
    right = _expand_to_nearby_cells(
        points, max_distance // 2, segment_bits, upwards=True
    ).toDF("b", "cell", "b_way")
    is_shortest_path = col("a_way").bitwiseAND(col("b_way")) == 0
    is_within_distance = bit_count(col("a").bitwiseXOR(col("b"))).between(
        1, max_distance
    )
    matches = left.join(right, "cell").filter(is_shortest_path & is_within_distance)
    return matches.select(
        least("a", "b").alias("node"), greatest("a", "b").alias("other")
    ).distinct()


def _cell(fingerprint: Column, segment_bits: int) -> Column:
    """Pack the grid coordinates into one integer, encoding a popcount of n as the n lowest bits of its segment."""

    def encode_coordinate(start: int) -> Column:
        popcount = bit_count(
            shiftrightunsigned(fingerprint, start).bitwiseAND((1 << segment_bits) - 1)
        )
        return shiftleft(call_function("shiftleft", _bit_mask(0), popcount) - 1, start)

    return reduce(
        lambda acc, x: acc.bitwiseOR(x),
        map(encode_coordinate, range(0, FINGERPRINT_BITS, segment_bits)),
    )


def _expand_to_nearby_cells(
    points: DataFrame, max_steps: int, segment_bits: int, upwards: bool
) -> DataFrame:
    """Replicate each point to the cells reachable within ``max_steps``. ``way`` is a bitmask of the steps taken."""
    cell, step = col("cell"), col("step")
    low_bits = _bit_mask(*range(0, FINGERPRINT_BITS, segment_bits))
    # A decrement clears the highest set bit of a segment, and an increment sets its lowest clear bit.
    valid_steps = cell.bitwiseAND(
        bitwise_not(shiftrightunsigned(cell.bitwiseAND(bitwise_not(low_bits)), 1))
    )
    if upwards:
        valid_steps = valid_steps.bitwiseOR(
            bitwise_not(cell).bitwiseAND(shiftleft(cell, 1).bitwiseOR(low_bits))
        )
    expanded = points.withColumn("way", _bit_mask())
    for step_idx in range(max_steps):
        expanded = expanded.withColumn(
            "step",
            explode(array(_bit_mask(), *map(_bit_mask, range(FINGERPRINT_BITS)))),
        )
        expanded = expanded.filter(step.bitwiseAND(valid_steps) == step).select(
            "fingerprint",
            cell.bitwiseXOR(step).alias("cell"),
            col("way").bitwiseXOR(step).alias("way"),
        )
        if step_idx:
            expanded = expanded.distinct()
    return expanded


def _bit_mask(*bits: int) -> Column:
    return lit(int(np.uint64(sum(1 << bit for bit in bits)).astype(np.int64))).cast(
        "bigint"
    )


def _with_group_representative(
    fingerprints: DataFrame, sort_key: Column, max_distance: int, segment_bits: int
) -> DataFrame:
    """Add ``first``, the minimum ``sort_key`` in each connected component of matching fingerprints.

    Fingerprints are deduplicated before the search. Both sides of each later join are materialised so that Spark can
    split skewed partitions.
    """
    fingerprints = materialise(fingerprints)
    deduped = materialise(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    labels = connected_components(
        find_hamming_pairs(deduped, max_distance, segment_bits)
    ).toDF("fingerprint", "label")
    labelled = deduped.join(labels, "fingerprint", "left").withColumn(
        "label", coalesce("label", "fingerprint")
    )
    labelled = materialise(labelled)
    representatives = materialise(
        labelled.groupBy("label").agg(F.min("first").alias("first"))
    )
    return fingerprints.join(
        labelled.drop("first").join(representatives, "label").drop("label"),
        "fingerprint",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``document_key`` and ``is_first`` for each input row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest ``doc_id`` in the connected component, and ``is_first`` flags that document. Null and blank texts have
    fingerprint 0 and so form one group. Duplicate rows are preserved, and null ids sort last. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    fingerprints = add_fingerprints(docs, shingle_size).select(
        "doc_id", "fingerprint", document_key().alias("document_key")
    )
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "document_key")
    return _with_group_representative(
        fingerprints, sort_key, max_distance, segment_bits
    ).select(
        "doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "document_key",
        (col("first.document_key") == col("document_key")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the first row of each near-duplicate group, with all its columns. Exact duplicates are dropped too."""
    key_col = unique_column_name(docs, "key")
    row_num_col = unique_column_name(docs, "copy")
    representatives = find_near_duplicate_groups(
        docs, shingle_size, max_distance
    ).filter("is_first")
    matched = docs.withColumn(key_col, document_key()).join(
        representatives.select(col("document_key").alias(key_col)), key_col, "semi"
    )
    ranked = matched.withColumn(
        row_num_col, row_number().over(Window.partitionBy(key_col).orderBy("doc_id"))
    )
    return ranked.filter(col(row_num_col) == 1).drop(key_col, row_num_col)
