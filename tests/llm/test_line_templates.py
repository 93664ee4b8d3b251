"""Test recurring line template detection on hand-written documents and against exact duplicates in the corpus."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    documents,
    generate_random_text,
    read_document_texts,
)
from textwarden.cluster import create_local_df
from textwarden.llm import jobs
from textwarden.llm.line_templates import (
    TemplateRules,
    describe_templates,
    drop_recurring_lines,
    find_recurring_lines,
)

# The names and footers are synthetic test data.
NAMES = ["ada", "ada", "ada", "bo", "cy", "di"]
FOOTERS = [
    f"Posted by {name} on 2024-03-0{day} in the general forum"
    for day, name in enumerate(NAMES)
]
BODIES = [
    f"Posted by {generate_random_text(seed, 7)}\n\n{generate_random_text(seed + 50, 30)}"
    for seed in range(len(NAMES))
]


def replace_words(line, positions, seed):
    words = line.split()
    for position, word in zip(
        positions, generate_random_text(seed, len(positions)).upper().split()
    ):
        words[position] = word
    return " ".join(words)


@pytest.fixture(scope="module")
def posts(spark):
    return documents(
        spark, (f"{body}\n{footer}" for body, footer in zip(BODIES, FOOTERS))
    )


def test_drops_template_with_variable_fields_and_keeps_other_lines_in_same_leaf(
    posts, all_plans
):
    result = drop_recurring_lines(posts, count_column="dropped")
    assert collect_column_by_doc_id(result, "text") == [
        f"{BODIES[0]}\n{FOOTERS[0]}",
        *BODIES[1:],
    ]
    assert collect_column_by_doc_id(result, "dropped") == [0, 1, 1, 1, 1, 1]
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", all_plans(result))


def test_drops_first_occurrence_when_keep_first_is_false(posts):
    assert (
        collect_column_by_doc_id(drop_recurring_lines(posts, keep_first=False), "text")
        == BODIES
    )


def test_describes_templates_with_wildcards(posts):
    assert list(map(tuple, describe_templates(posts).collect())) == [
        ("Posted by <*> on <*> in the general forum", 6)
    ]
    assert describe_templates(posts, TemplateRules(min_documents=7)).collect() == []


def test_drops_repeated_passages_but_keeps_short_lines_numeric_lines_and_duplicate_documents(
    spark,
):
    passage = generate_random_text(1, 60)
    unshared_line = generate_random_text(2, 40)
    edited = passage.replace(passage.split()[30], "changed")
    numeric_lines = [
        " ".join(map(str, range(start, start + 25))) for start in (100, 200)
    ]
    texts = [
        f"Yes.\n{passage}",
        f"Yes.\r\n  {edited}\r\nend",
        passage,
        f"{unshared_line}\n{unshared_line}",
        f"{unshared_line}\n{unshared_line}",
        *numeric_lines,
    ]
    assert collect_column_by_doc_id(
        drop_recurring_lines(documents(spark, texts)), "text"
    ) == [texts[0], "Yes.\r\nend", "", *texts[3:]]


def test_compares_long_lines_token_by_token(spark):
    notice = generate_random_text(4, 200)
    other = generate_random_text(5, 200)
    similar = [
        replace_words(notice, range(10, 200, 33), 6),
        replace_words(notice, range(2, 182, 3), 7),
    ]
    below_threshold = [
        replace_words(other, range(2, 185, 3), 8),
        replace_words(other, range(2, 63), 9),
    ]
    docs = documents(spark, [notice, *similar, other, *below_threshold])
    assert collect_column_by_doc_id(
        drop_recurring_lines(docs, count_column="dropped"), "dropped"
    ) == [0, 1, 1, 0, 0, 0]


def test_detects_template_despite_frequent_unrelated_lines(spark):
    # The footers are synthetic test data.
    unrelated = [
        "Posted by admin in the general news section of site",
        "Posted by staff of our own forum about cooking today",
    ]
    footers = [
        f"Posted by {name} in the general forum about cooking today"
        for name in generate_random_text(10, 300).split()
    ]
    docs = documents(
        spark,
        (
            f"{generate_random_text(seed, 5)}\n{line}"
            for seed, line in enumerate(unrelated * 2 + footers)
        ),
    )
    assert (
        collect_column_by_doc_id(
            drop_recurring_lines(docs, count_column="dropped"), "dropped"
        )
        == [0] * 5 + [1] * 299
    )


@pytest.mark.parametrize(
    ("similarity", "words"), [(0.7, "cdefg"), (0.5, "cdefghijklmnopqrstuv")]
)
def test_templates_match_all_pairs_comparison(spark, similarity, words):
    rng = random.Random(11)
    same_leaf_lines = {"a b " + " ".join(rng.choices(words, k=8)) for _ in range(150)}
    edit_chain = [generate_random_text(12, 20)]
    for step in range(20):
        edit_chain.append(
            replace_words(edit_chain[-1], range(2 + step % 3, 20, 3), 100 + step)
        )
    lines = [*sorted(same_leaf_lines), *edit_chain, "a b c d", "a b e f"]
    tokens = [line.split() for line in lines]
    groups = [{line_index} for line_index in range(len(lines))]
    for (i, left), (j, right) in combinations(enumerate(tokens), 2):
        same_leaf = len(left) == len(right) and left[:2] == right[:2]
        if same_leaf and sum(a == b for a, b in zip(left, right)) >= similarity * len(
            left
        ):
            for line_index in (merged := groups[i] | groups[j]):
                groups[line_index] = merged

    actual = defaultdict(set)
    rules = TemplateRules(similarity=similarity, min_repeated_tokens=1)
    for row in find_recurring_lines(documents(spark, lines), rules).collect():
        actual[row.template].add(int(row.key.split(":")[0]))
    assert set(map(frozenset, actual.values())) == {
        frozenset(group) for group in groups if len(group) > 1
    }


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    passage = generate_random_text(3, 30)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, f"a\n{passage}"),
        (50, f"b\n{passage}"),
        *[(51, f"{passage}\nc")] * 2,
    ]
    colliding_columns = ("key", "found", "line_nos", "content", "tokens", "template")
    docs = create_local_df(spark, rows, "doc_id bigint, text string").withColumns(
        {name: lit(name) for name in colliding_columns}
    )
    expected = [
        (*row, *colliding_columns)
        for row in (
            *enumerate(EDGE_CASE_TEXTS),
            (None, "a"),
            rows[-3],
            (51, "c"),
            (51, "c"),
        )
    ]
    assert sorted(map(tuple, drop_recurring_lines(docs).collect()), key=str) == sorted(
        expected, key=str
    )
    assert drop_recurring_lines(docs.limit(0)).collect() == []


def test_job_drops_repeated_passages_and_keeps_unique_lines(spark, data_dir):
    before = read_document_texts(data_dir)
    after = collect_column_by_doc_id(
        jobs.documents_without_recurring_lines(spark, data_dir), "text"
    )

    def get_leaf_key(line):
        return len(line.split()), *(
            "" if re.search("[0-9]", token) else token for token in line.split()[:2]
        )

    texts_by_leaf = defaultdict(set)
    texts_by_retained_line = defaultdict(set)
    for original, cleaned in zip(before, after, strict=True):
        for line in original.split("\n"):
            texts_by_leaf[get_leaf_key(line)].add(original)
        for line in cleaned.split("\n"):
            texts_by_retained_line[line].add(original)
    assert before != after
    assert all(
        (len(texts) - 1) * len(line.split()) < 20
        for line, texts in texts_by_retained_line.items()
    )
    for original, cleaned in zip(before, after):
        assert all(
            len(texts_by_leaf[get_leaf_key(line)]) > 1
            for line in set(original.split("\n")).difference(cleaned.split("\n"))
        )
