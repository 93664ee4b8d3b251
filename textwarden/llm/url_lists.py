"""Point-in-time URL blocklists and allowlists, using only built-in DataFrame functions.

Domain ownership changes, so each capture is checked against the lists as of its fetch time. Each entry's change log is
converted to non-overlapping validity intervals. A capture is exploded into its few possible lookup keys, and an as-of
join finds the interval of each entry that contains the fetch time.

The join runs in two steps to avoid row explosion on heavily crawled hosts with long histories. The distinct (key, day,
salt) combinations are joined to the intervals first. Captures are then joined only to the intervals active on their
fetch day, and salting spreads a skewed host across many tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    concat_ws,
    explode,
    lead,
    least,
    lit,
    lower,
    pmod,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    unix_micros,
    xxhash64,
)

from textwarden.cluster import materialise
from textwarden.llm.frames import left_join_as_struct

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"
NUM_SALT_BUCKETS = 64

_MICROSECONDS_PER_DAY = 86_400 * 10**6
_MAX_TIMESTAMP = 2**63 - 1

# Optional scheme and user, the host, an optional port, and the path up to any query or fragment.
_URL_PATTERN = r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?(\[[^\]/]*+\]|[^/?#:\s]*+)(?::[0-9]*+)?(/[^?#\s]*+)?"

_ENTRY_KEY_COLUMNS = ["list_name", "entry"]


def _split_host_and_path(url: Column) -> tuple[Column, Column]:
    """Split a URL into lowercase host labels and path segments, dropping empty elements."""
    labels = split(lower(regexp_extract(url, _URL_PATTERN, 1)), r"\.")
    return array_remove(labels, ""), array_remove(
        split(regexp_extract(url, _URL_PATTERN, 2), "/"), ""
    )


def _format_entry(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _epoch_day(microseconds: Column) -> Column:
    return call_function("div", microseconds, lit(_MICROSECONDS_PER_DAY))


def build_validity_intervals(changes_df: DataFrame) -> DataFrame:
    """Convert a change log (``list_name``, ``pattern``, ``action``, ``changed_at``) into validity intervals.

    A pattern is a domain, which also matches its subdomains, with an optional path, which also matches its subpaths.
    ``block`` and ``allow`` are valid until the next change to that pattern in that list; ``remove`` only closes the
    interval. Returns ``list_name``, ``entry``, ``action``, ``valid_from`` and ``valid_to`` (exclusive, null if open).

    On timestamp ties ``remove`` takes precedence, then ``block``. Changes are deduplicated, and a null list name is
    treated as an empty string. Changes without a host, a timestamp or a valid action are ignored.
    """
    labels, segments = _split_host_and_path(col("pattern"))
    events_df = changes_df.filter(size(labels) > 0).select(
        coalesce("list_name", lit("")).alias("list_name"),
        _format_entry(labels, segments).alias("entry"),
        lower("action").alias("action"),
        col("changed_at").cast("timestamp").alias("valid_from"),
    )
    events_df = events_df.filter(
        col("valid_from").isNotNull() & col("action").isin(BLOCK, ALLOW, REMOVE)
    )
    events_df = events_df.groupBy(*_ENTRY_KEY_COLUMNS, "valid_from").agg(
        F.max("action").alias("action")
    )
    events_df = events_df.withColumn("day", _epoch_day(unix_micros("valid_from")))
    # Partition each entry's history by day so that a frequently changing entry does not overload a single task.
    days_df = events_df.groupBy(*_ENTRY_KEY_COLUMNS, "day").agg(
        F.min("valid_from").alias("first")
    )
    days_df = days_df.select(
        *_ENTRY_KEY_COLUMNS,
        "day",
        lead("first")
        .over(Window.partitionBy(*_ENTRY_KEY_COLUMNS).orderBy("day"))
        .alias("later"),
    )
    next_change_in_day = lead("valid_from").over(
        Window.partitionBy(*_ENTRY_KEY_COLUMNS, "day").orderBy("valid_from")
    )
    intervals_df = events_df.join(days_df, [*_ENTRY_KEY_COLUMNS, "day"]).withColumn(
        "valid_to", coalesce(next_change_in_day, "later")
    )
    return intervals_df.filter(col("action") != REMOVE).select(
        *_ENTRY_KEY_COLUMNS, "action", "valid_from", "valid_to"
    )


def _build_lookup_keys(captures_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Explode each distinct capture into the entries that could match it, up to the maximum depth in the lists."""
    entry_labels, entry_segments = _split_host_and_path(col("entry"))
    depths_df = intervals_df.agg(
        F.min(size(entry_labels)),
        F.max(size(entry_labels)),
        F.max(size(entry_segments)),
    )
    min_labels, max_labels, max_segments = (depth or 0 for depth in depths_df.first())

    labels, segments = _split_host_and_path(col("key.url"))
    parsed_df = captures_df.select(_capture_key().alias("key")).distinct()
    parsed_df = parsed_df.withColumns({"labels": labels, "segments": segments})
    parsed_df = parsed_df.filter(size("labels") >= max(min_labels, 1))
    label_counts = sequence(
        lit(max(min_labels, 1)), least(size("labels"), lit(max(max_labels, 1)))
    )
    segment_counts = sequence(lit(0), least(size("segments"), lit(max_segments)))
    exploded_df = parsed_df.withColumn("n_labels", explode(label_counts))
    exploded_df = exploded_df.withColumn("n_segments", explode(segment_counts))
    n_labels = col("n_labels")
    n_segments = col("n_segments")
    return exploded_df.select(
        "key",
        n_labels,
        n_segments,
        _format_entry(
            F.slice("labels", -n_labels, n_labels), F.slice("segments", 1, n_segments)
        ).alias("entry"),
        _epoch_day(col("key.time")).alias("day"),
        pmod(xxhash64("key"), lit(NUM_SALT_BUCKETS)).alias("salt"),
    )


def _capture_key() -> Column:
    fetch_time = coalesce(
        unix_micros(col("fetched_at").cast("timestamp")), lit(_MAX_TIMESTAMP - 1)
    )
    return struct(coalesce("url", lit("")).alias("url"), fetch_time.alias("time"))


def apply_url_lists(captures_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Match each capture (``url``, ``fetched_at``) against the list entries active at its fetch time.

    Adds ``blocked`` and the best match's ``list_name``, ``entry``, ``action`` and ``listed_since`` (null if nothing
    matches), overwriting existing columns with those names. Precedence is longest domain, then longest path, then
    ``allow`` over ``block``, then the list name that sorts last. See ``build_validity_intervals`` for ``changes_df``.

    All rows are preserved, including duplicates. A URL that is null or has no host matches nothing. A capture with no
    fetch time is checked against the latest state of the lists. Empty lists block nothing.
    """
    intervals_df = materialise(build_validity_intervals(changes_df))
    start = unix_micros("valid_from")
    end = coalesce(unix_micros("valid_to"), lit(_MAX_TIMESTAMP))
    lookups_df = _build_lookup_keys(captures_df, intervals_df)
    join_keys = ["entry", "day", "salt"]
    active_df = lookups_df.select(*join_keys).distinct().join(intervals_df, "entry")
    active_df = active_df.filter(col("day").between(_epoch_day(start), _epoch_day(end)))
    matches_df = lookups_df.join(active_df, join_keys).filter(
        (start <= col("key.time")) & (col("key.time") < end)
    )
    precedence = struct(
        "n_labels",
        "n_segments",
        col("action") == ALLOW,
        *_ENTRY_KEY_COLUMNS,
        "action",
        "valid_from",
    )
    best_matches_df = materialise(
        matches_df.groupBy("key").agg(F.max(precedence).alias("deciding"))
    )
    joined_df, struct_name = left_join_as_struct(
        captures_df, _capture_key(), best_matches_df
    )
    best_match = col(struct_name)["deciding"]
    result_columns = {
        "blocked": best_match["action"].eqNullSafe(BLOCK),
        **{field: best_match[field] for field in (*_ENTRY_KEY_COLUMNS, "action")},
    }
    return joined_df.withColumns(
        {**result_columns, "listed_since": best_match["valid_from"]}
    ).drop(struct_name)
