"""Test SimHash fingerprints, the grid join and connected components against brute force."""

import itertools
import random

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    documents,
    reference_connected_components,
    plain_fingerprint,
    generate_random_text,
    read_document_texts,
    write_tables,
)
from textwarden.cluster import create_local_df
from textwarden.llm import jobs
from textwarden.llm.components import connected_components
from textwarden.llm.simhash import (
    add_fingerprints,
    find_hamming_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so small shuffles still run as multiple tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprints_match_reference_for_edge_case_texts(spark, size):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "A b",
        "a  B\tc",
        "a b c d",
        "É é",
        "one" + " " * 2**20 + "two " + generate_random_text(0, 8),
    ]
    actual = collect_column_by_doc_id(
        add_fingerprints(documents(spark, texts), size), "fingerprint"
    )
    assert [value % 2**64 for value in actual] == [
        plain_fingerprint(text, size) for text in texts
    ]


@pytest.mark.parametrize(
    ("distance", "segment_bits"),
    [(0, 2), (1, 2), (2, 2), (2, 4), (2, 8), (3, 2), (4, 8)],
)
def test_grid_join_finds_exactly_the_pairs_within_hamming_distance(
    spark, distance, segment_bits
):
    rng = random.Random(distance)
    fingerprints = set()
    for centre in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))):
        flippable_bits = [0, 1, 2, 3, 62, 63, *rng.sample(range(4, 62), 4)]
        fingerprints |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(5)))
            for _ in range(50)
        }
    fingerprints = sorted(value - 2**64 * (value >= 2**63) for value in fingerprints)
    pairs_df = find_hamming_pairs(
        create_local_df(spark, zip(fingerprints), "fingerprint bigint"),
        distance,
        segment_bits,
    )
    expected = [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    assert sorted(map(tuple, pairs_df.collect())) == expected


def test_finds_components_of_path_star_and_random_graphs_across_tasks(
    spark, many_tasks
):
    rng = random.Random(0)
    edges = [
        *itertools.pairwise(range(60)),
        *((500, leaf) for leaf in range(300, 700) if leaf != 500),
    ]
    edges += [tuple(rng.sample(range(1000, 1300), 2)) for _ in range(200)]
    edges_df = create_local_df(
        spark,
        [*edges, *edges[:5], (9000, 9000), (None, 9001)],
        "node bigint, other bigint",
    )
    assert dict(
        connected_components(edges_df).collect()
    ) == reference_connected_components(itertools.chain(*edges), edges)


def test_job_matches_all_pairs_comparison(spark, data_dir, tmp_path):
    texts = read_document_texts(data_dir)
    texts += [
        f"{text} {generate_random_text(0, n_extra_words)}"
        for text in texts[:60]
        for n_extra_words in (1, 2, 3)
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    pairs = itertools.combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    result = jobs.near_duplicate_documents(
        spark, write_tables(tmp_path, documents=documents(spark, texts))
    ).cache()
    assert collect_column_by_doc_id(result, "fingerprint") == [
        f"{value:016x}" for value in fingerprints
    ]
    assert collect_column_by_doc_id(result, "component_id") == list(
        reference_connected_components(range(len(fingerprints)), edges).values()
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_random_text(1, 2000)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (None, text),
        (7, None),
        (8, " "),
        (9, "twice"),
        (9, "twice"),
        (9, "other"),
    ]
    docs = create_local_df(
        spark, [*rows, (None, "nameless")], "doc_id bigint, text string"
    )
    docs = docs.withColumns(
        {name: lit(name) for name in ("key", "copy", "fingerprint", "first", "label")}
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (3, f"{text} more"),
        (7, None),
        (9, "other"),
        (9, "twice"),
        (None, "nameless"),
    ]
    assert sorted(map(tuple, deduplicated_df.collect()), key=str) == [
        (*row, *docs.columns[2:]) for row in expected
    ]


def test_empty_input_has_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
