"""DuckDB reference queries that the tests use to verify the ``loading`` jobs."""

from textwarden.sources.csv import NULL_TOKENS

_RECORD_PATTERN = r'(?:"[^"]*"|[^"\n])*\n'
_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,]*),'

PARSED_RECORDS = rf"""
WITH files AS (
    SELECT file_id, corpus, CASE corpus WHEN 'email' THEN 6 WHEN 'mixed' THEN 4 ELSE 3 END AS width,
        [regexp_replace(line, '\r?\n$', '') FOR line IN regexp_extract_all(content || chr(10), '{_RECORD_PATTERN}')] AS lines
    FROM csv_files WHERE corpus IN ('email', 'mixed', 'fake', 'real')
),
records AS (SELECT * EXCLUDE (lines), unnest(list_filter(lines, lambda line: line <> '')[2:]) AS record FROM files),
texts AS (
    SELECT *, [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(record || ',', '{_FIELD_PATTERN}', 1)
    ] AS texts
    FROM records
),
parsed AS (SELECT *, [if(text IN {NULL_TOKENS}, NULL, text) FOR text IN texts] AS fields FROM texts)
SELECT file_id, corpus, fields, width - list_count(fields) AS nulls,
    try_cast(regexp_extract(fields[1], '^[+-]?[0-9]+$') AS BIGINT) AS id,
    if(width > 3, try_cast(regexp_extract(fields[width], '^[+-]?[0-9]+$') AS INT), (corpus = 'fake')::INT) AS label,
    len(fields) <= width AND id IS NOT NULL AND (label IS NOT NULL OR fields[width] IS NULL) AS accepted
FROM parsed
"""

LOADED_EMAILS = f"""
SELECT file_id, id, fields[2] AS sender, fields[3] AS receiver, fields[4] AS subject, fields[5] AS body, label
FROM ({PARSED_RECORDS}) WHERE accepted AND corpus = 'email'
"""

LOADED_NEWS_ARTICLES = f"""
SELECT file_id, id, coalesce(fields[2], '') AS title, coalesce(fields[3], '') AS text, label
FROM ({PARSED_RECORDS}) WHERE accepted AND corpus IN ('fake', 'real')
"""

LOADED_MIXED_ARTICLES = f"""
SELECT file_id, id, coalesce(fields[2], '') AS title, fields[3] AS text, label
FROM ({PARSED_RECORDS}) WHERE accepted AND corpus = 'mixed' AND fields[3] IS NOT NULL
"""

FILE_AUDIT = f"""
SELECT file_id, corpus, count(accepted) AS n_records, count(*) FILTER (NOT accepted) AS n_rejected,
    count(*) FILTER (accepted) AS n_accepted, coalesce(sum(nulls) FILTER (accepted), 0)::BIGINT AS n_null_fields
FROM csv_files LEFT JOIN ({PARSED_RECORDS}) USING (file_id, corpus)
WHERE corpus IN ('email', 'mixed', 'fake', 'real')
GROUP BY ALL
"""
