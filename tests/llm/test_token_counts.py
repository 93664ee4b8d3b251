"""Test token counts against the ``tokenizers`` library."""

import itertools
import json
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    documents,
    read_document_texts,
    get_tokenizer_path,
    write_tables,
)
from textwarden.cluster import create_local_df
from textwarden.llm import jobs
from textwarden.llm.token_counts import TokenCounter, count_tokens


def reference_token_counts(tokenizer: Tokenizer, texts) -> list[int]:
    return list(
        map(
            len,
            tokenizer.encode_batch(
                [text or "" for text in texts], add_special_tokens=False
            ),
        )
    )


@pytest.fixture(scope="module", params=[jobs.COUNTING_TOKENIZER, "byte_bpe_50k.json"])
def both(request) -> tuple[TokenCounter, Tokenizer]:
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text()
    return TokenCounter(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=200)
@given(
    texts=st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from("'  \nsAé ́")),
        min_size=1,
    )
)
def test_counts_match_reference_for_arbitrary_text(both, texts):
    assert both[0].count(pa.array(texts)).tolist() == reference_token_counts(
        both[1], texts
    )


def test_counts_match_reference_for_latin_and_whitespace_characters(both):
    whitespace_chars = [
        character
        for character in map(chr, range(sys.maxunicode + 1))
        if character.isspace()
    ]
    texts = [
        f"{character} a{character}b '{character}s\n{character}1"
        for character in map(chr, range(0x260))
    ]
    texts += [
        f"a{''.join(run)}b"
        for space in whitespace_chars
        for run in itertools.product([space, " ", "\n"], repeat=3)
    ]
    assert both[0].count(pa.array(texts)).tolist() == reference_token_counts(
        both[1], texts
    )


def test_whole_tokens_excludes_vocabulary_entries_unreachable_by_merges():
    tokens = [*sorted(pre_tokenizers.ByteLevel.alphabet()), "bc", "ab", "abc"]
    tokenizer = Tokenizer(
        models.BPE(
            dict(zip(tokens, itertools.count())), [("b", "c"), ("a", "b"), ("ab", "c")]
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    counter = TokenCounter(tokenizer.to_str())
    assert {token for token in counter.whole_tokens.to_pylist() if len(token) > 1} == {
        b"ab",
        b"bc",
    }
    assert (
        counter.count(pa.array(["ab", "abc"])).tolist()
        == reference_token_counts(tokenizer, ["ab", "abc"])
        == [1, 2]
    )


def test_rejects_unsupported_tokenizer():
    tokenizer_config = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text()
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="supported"):
        TokenCounter(json.dumps(tokenizer_config))


def test_handles_column_name_collisions_null_ids_duplicates_and_empty_input(spark):
    path = get_tokenizer_path(jobs.COUNTING_TOKENIZER)
    docs = create_local_df(
        spark, [(None, "a cat", "x")] * 2, "doc_id bigint, text string, N_TOKENS string"
    )
    assert (
        list(map(tuple, count_tokens(docs, path).collect())) == [(None, "a cat", 2)] * 2
    )
    assert count_tokens(docs.limit(0), path).collect() == []


def test_job_counts_tokens_in_corpus_and_edge_case_texts(spark, data_dir, tmp_path):
    texts = [*read_document_texts(data_dir), *EDGE_CASE_TEXTS, "a " * 2048, "a " * 2049]
    result = jobs.document_token_counts(
        spark, write_tables(tmp_path, documents=documents(spark, texts))
    ).cache()
    expected_counts = reference_token_counts(
        Tokenizer.from_file(get_tokenizer_path(jobs.COUNTING_TOKENIZER)), texts
    )
    assert collect_column_by_doc_id(result, "n_tokens") == expected_counts
    assert collect_column_by_doc_id(result, "n_bytes") == [
        len((text or "").encode()) for text in texts
    ]
    assert collect_column_by_doc_id(result, "over_limit") == [
        count > 2048 for count in expected_counts
    ]
