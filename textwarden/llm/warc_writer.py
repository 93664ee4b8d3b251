"""WARC 1.1 writer that deduplicates payloads with revisit records.

Records are built with column expressions and written by Spark's text sink, so archives can be written to any file
system, and failed or retried tasks leave no partial or duplicate output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    current_timestamp,
    date_format,
    expr,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    unix_seconds,
    when,
)

from textwarden.cluster import materialise
from textwarden.llm.frames import broadcast_if_small

MIN_REVISIT_BYTES = 1000

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Extension headers for a record's page ID and the ID of the page that a revisit refers to.
PAGE_ID_HEADER = "WARC-Page-ID"
REFERS_TO_PAGE_ID_HEADER = "WARC-Refers-To-Page-ID"

_CRLF = "\r\n"


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block with its trailing blank line, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws(_CRLF, lit(first_line), *lines, lit(_CRLF))


def _record_id(page_id: Column) -> Column:
    """Build a name-based UUID from the page ID and payload digest, so a revisit needs no lookup of its response."""
    md5_hex = md5(concat_ws(":", page_id.cast("string"), "digest"))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_utc_timestamp(timestamp: Column) -> Column:
    since_epoch = unix_seconds(timestamp) * expr("INTERVAL 1 SECOND")
    return date_format(
        expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch, "yyyy-MM-dd'T'HH:mm:ss'Z'"
    )


def _format_record() -> Column:
    page_id = col("page_id")
    response_id = col("response_id")
    is_revisit = response_id.isNotNull() & ~response_id.eqNullSafe(page_id)
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length("payload"),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    body = when(is_revisit, "").otherwise(col("payload"))
    escaped_url = replace(
        replace(col("url"), lit("\r"), lit("%0D")), lit("\n"), lit("%0A")
    )
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": _format_utc_timestamp(col("fetched_at")),
        "WARC-Target-URI": coalesce(escaped_url, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(response_id)),
        PAGE_ID_HEADER: page_id,
        REFERS_TO_PAGE_ID_HEADER: when(is_revisit, response_id),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(body),
    }
    return concat(_format_header("WARC/1.1", warc_fields), http_header, body)


def write_warc(
    pages_df: DataFrame, output_dir: str, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to ``output_dir``, which must not already exist.

    Among identical payloads of at least ``min_revisit_bytes``, the highest page ID is written as the response and the
    rest as revisits. A revisit keeps the HTTP header, including the payload length. Only digests are shuffled to find
    duplicates; the pages themselves are shuffled only if there are too many duplicate digests to broadcast.

    The record date is ``fetched_at`` if available, otherwise the write time. A null ``html`` becomes an empty payload
    and a null ``url`` becomes ``about:blank``. A page with a null ID is never referenced. Duplicate rows produce
    duplicate records, and other columns are ignored.
    """
    payload = coalesce("html", lit(""))
    fetch_time = (
        col("fetched_at").cast("timestamp")
        if "fetched_at" in pages_df.columns
        else lit(None)
    )
    payloads_df = pages_df.select(
        "page_id",
        "url",
        payload.alias("payload"),
        sha1(payload).alias("digest"),
        coalesce(fetch_time, current_timestamp()).alias("fetched_at"),
    )
    digest_groups = payloads_df.filter(
        octet_length("payload") >= min_revisit_bytes
    ).groupBy("digest")
    duplicates_df = digest_groups.agg(
        F.max("page_id").alias("response_id"), count("*").alias("copies")
    ).filter("copies > 1")
    records_df = payloads_df.join(
        broadcast_if_small(materialise(duplicates_df.drop("copies"))), "digest", "left"
    ).select(_format_record())
    records_df.write.text(output_dir, compression="none", lineSep=2 * _CRLF)
