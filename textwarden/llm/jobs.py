"""Jobs that run the corpus operators over the full tables in a data directory. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lower,
    lpad,
    octet_length,
    sha1,
    sha2,
    size,
    substring_index,
    when,
)

from textwarden.cluster import new_scratch_path, spread
from textwarden.llm import byte_bpe
from textwarden.llm.chat import format_chats
from textwarden.llm.decontamination import find_contamination
from textwarden.llm.frames import whole_text
from textwarden.llm.graph_search import DEFAULT_BEAM_WIDTH, search_graph
from textwarden.llm.language import fit_language_model, identify_languages
from textwarden.llm.line_templates import drop_recurring_lines
from textwarden.llm.merging import vocabulary_path
from textwarden.llm.neighbour_graph import build_graph
from textwarden.llm.search_recall import tune_beam_width
from textwarden.llm.simhash import find_near_duplicate_groups
from textwarden.llm.tables import read_corpus_table
from textwarden.llm.token_counts import count_tokens
from textwarden.llm.url_lists import apply_url_lists
from textwarden.llm.warc_reader import read_warc
from textwarden.llm.warc_writer import (
    PAGE_ID_HEADER,
    REFERS_TO_PAGE_ID_HEADER,
    write_warc,
)

COUNTING_TOKENIZER = "word_bpe_49k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"

CONTEXT_TOKENS = 2048
NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _array_sha256(column: str) -> Column:
    return sha2(array_join(col(column).cast("array<string>"), ","), 256)


def embedding_neighbours(
    spark: SparkSession, data_dir: str, recall: float | None = None
) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, using a neighbour graph.

    If ``recall`` is set, the beam width is first tuned to reach that recall on a sample of queries.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    graph = build_graph(embeddings)
    queries = embeddings.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    beam_width = (
        DEFAULT_BEAM_WIDTH
        if recall is None
        else tune_beam_width(graph, queries, NUM_NEIGHBOURS, recall)
    )
    return search_graph(graph, queries, NUM_NEIGHBOURS, beam_width)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a 2,048-token context window."""
    token_counts = count_tokens(
        _read_documents(spark, data_dir),
        vocabulary_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    n_bytes = octet_length(whole_text()).cast("bigint")
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return token_counts.select(
        "doc_id", n_bytes.alias("n_bytes"), "n_tokens", over_limit.alias("over_limit")
    )


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines whose template recurs across documents, keeping them only in the first such document."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_recurring_lines(docs, count_column="n_lines_dropped")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format logged conversations for training, dropping any that are a prefix of a longer conversation."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training for evaluation."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = fit_language_model(
        read_corpus_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = identify_languages(_read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matching items."""
    matches = find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    n_items = size("items").cast("bigint")
    items_sha256 = _array_sha256("items")
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items.alias("n_items"),
        items_sha256.alias("items_sha256"),
        "contaminated",
    )


def capture_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each row of ``captures`` against the ``url_list_changes`` entries in effect at its fetch time."""
    captures, changes = (
        read_corpus_table(spark, data_dir, name)
        for name in ("captures", "url_list_changes")
    )
    return apply_url_lists(captures, changes)


def compute_encoding_digests(
    docs: DataFrame, tokenizer_dir: str | None = None, *extra_outputs: str
) -> DataFrame:
    """Round-trip each text and return its token count, digests of the ids and decoded bytes, and ``extra_outputs``."""
    outputs = list(dict.fromkeys(["token_ids", "decoded", *extra_outputs]))
    return byte_bpe.encode(
        docs, vocabulary_path(ENCODING_RANKS, tokenizer_dir), outputs=outputs
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        _array_sha256("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        *extra_outputs,
    )


def document_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE and return digests of the token ids and decoded bytes."""
    return compute_encoding_digests(_read_documents(spark, data_dir), tokenizer_dir)


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives to a new directory, read them back and return each record's metadata."""
    warc_dir = output_dir or new_scratch_path(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    headers = col("headers")
    is_revisit = col("record_type") == "revisit"
    content_length = col("http_headers")["content-length"].cast("bigint")
    header_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return read_warc(spark, warc_dir).select(
        headers[PAGE_ID_HEADER.lower()].cast("bigint").alias("page_id"),
        when(is_revisit, content_length)
        .otherwise(octet_length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, header_digest)
        .otherwise(sha1("payload"))
        .alias("payload_digest"),
        "record_type",
        headers[REFERS_TO_PAGE_ID_HEADER.lower()].cast("bigint").alias("refers_to"),
    )
