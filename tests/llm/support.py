"""Test data helpers and reference implementations for the corpus operator tests."""

import base64
import os
import random
import re
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
import xxhash
from pyspark.sql import DataFrame, SparkSession

from textwarden.cluster import create_local_df
from textwarden.llm.jobs import ENCODING_RANKS
from textwarden.llm.token_counts import BYTE_LEVEL_PATTERN

# Synthetic texts that are null, blank, very long, duplicated or full of unusual characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "word",
    "word",
    "It's 12:30 o'clock, they'll say  'twas\tlate''s\n\n  x ",
    "İstanbul ΟΔΟΣ Straße é ́ ǅ ﬁ ½ ²",
    "a  b 　 c\x1c d\x85 \x00 ​",
    "日本語のテキスト 👩‍👩‍👧 \U0010ffff \U00010d50 ͸",
    "<|endoftext|>in<|startoftext|> <|ENDOFTEXT|>",
    "ab" * 20_000,
    " " * 5_000 + "x",
    "The quick brown fox. " * 60_000,
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with a zero-based ``doc_id`` and a ``text`` column."""
    return create_local_df(spark, enumerate(texts), "doc_id bigint, text string")


def collect_column_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def read_document_texts(data_dir: str) -> list[str]:
    """Read the document texts from a data directory, ordered by ``doc_id``."""
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def write_tables(output_dir: Path, **tables: DataFrame) -> str:
    """Write each table to ``output_dir`` as Parquet and return the directory path."""
    for name, df in tables.items():
        pq.write_table(df.toArrow(), output_dir / f"{name}.parquet")
    return str(output_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement with every table in the data directory registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(statement))


def generate_random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate a text of random words. Texts from different seeds have almost no overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def get_tokenizer_path(name: str) -> str:
    """Return the path of a public vocabulary file in ``TOKENIZER_DIR``."""
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


@cache
def library_encoding(path: str | None = None) -> tiktoken.Encoding:
    """Build the reference ``tiktoken`` encoder from a rank file."""
    lines = map(
        bytes.split,
        Path(path or get_tokenizer_path(ENCODING_RANKS)).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def plain_fingerprint(text: str | None, size: int = 3) -> int:
    """Compute a text's unsigned SimHash bit by bit, as a reference implementation."""
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
