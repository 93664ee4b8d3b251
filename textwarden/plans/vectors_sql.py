"""DuckDB SQL builders for the vectorisation steps shared by the reference queries of several corpora."""


def term_counts(occurrences_sql: str) -> str:
    """Build a query for each term's total and document counts, given one (``id``, ``term``) row per occurrence."""
    return f"SELECT term, count(*) AS total_count, count(DISTINCT id) AS doc_count FROM ({occurrences_sql}) GROUP BY term"


def vocabulary(occurrences_sql: str, documents_sql: str, vocab_size: int) -> str:
    """Build a query for the ``vocab_size`` most frequent terms, with their index and IDF."""
    return f"""
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS idx, total_count, doc_count,
        ln((1 + (SELECT count(*) FROM ({documents_sql}))) / (1 + doc_count)) + 1 AS idf
    FROM ({term_counts(occurrences_sql)} ORDER BY total_count DESC, term LIMIT {vocab_size})
    """


def term_weights(occurrences_sql: str, vocabulary_sql: str) -> str:
    """Build a query for the count ``n`` and L2-normalised TF-IDF ``weight`` per ``id`` and in-vocabulary term."""
    return f"""
    SELECT id, idx, term, n, n * idf / sqrt(sum((n * idf) ^ 2) OVER (PARTITION BY id)) AS weight
    FROM (SELECT id, term, count(*) AS n FROM ({occurrences_sql}) GROUP BY ALL) JOIN ({vocabulary_sql}) USING (term)
    """


def mean_vectors(
    texts_sql: str,
    key_columns: str,
    vectors_table: str,
    width: int,
    unit_length: bool = False,
) -> str:
    """Build a query for ``key_columns`` and the mean-pooled token ``embedding`` of each ``cleaned_text``."""
    norm_expr = "sqrt(sum(x * x))" if unit_length else "1"
    return f"""
    WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS text_no, * FROM ({texts_sql})),
    tokens AS (SELECT text_no, unnest(string_split(cleaned_text, ' ')) AS token FROM texts),
    numbers AS (
        SELECT token, generate_subscripts(embedding, 1) AS dimension, unnest(embedding)::DOUBLE AS x
        FROM {vectors_table}
        WHERE len(embedding) = {width} AND len(list_filter(embedding, lambda x: isfinite(x))) = {width} AND token <> ''
    ),
    means AS (
        SELECT text_no, list(x ORDER BY dimension) AS mean, {norm_expr} AS length
        FROM (SELECT text_no, dimension, avg(x) AS x FROM tokens JOIN numbers USING (token) GROUP BY ALL)
        GROUP BY text_no
    )
    SELECT {key_columns}, if(length > 0, [x / length FOR x IN mean], list_resize([]::DOUBLE[], {width}, 0)) AS embedding
    FROM texts LEFT JOIN means USING (text_no)
    """


def email_verdict(log_odds: str, decimals: int) -> str:
    """Build the five verdict column expressions from the phishing log-odds."""
    return f"""
    ({log_odds} > 0)::INT AS prediction,
    if({log_odds} > 0, 'PHISHING', 'LEGITIMATE') AS verdict,
    round(50 + 50 * tanh(abs({log_odds}) / 2), {decimals}) AS confidence,
    round(50 + 50 * tanh({log_odds} / 2), {decimals}) AS phishing_prob,
    round(50 - 50 * tanh({log_odds} / 2), {decimals}) AS legit_prob
    """
