"""Chat formatting with deduplication of cumulative snapshots, using only built-in DataFrame functions.

A service that logs every request stores a new snapshot each time a conversation grows. To deduplicate them, each turn
gets a rolling hash of all turns up to it. A conversation whose final hash equals a non-final hash of another is a
prefix of it, so an anti-join leaves the maximal conversations, and only those are rendered.

The rolling hash is the XOR of the turn hashes, each salted with its position. It can be aggregated in parts, so no
window or group ever holds more than one part of a conversation, regardless of the conversation's length.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_join,
    arrays_zip,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    count,
    element_at,
    expr,
    get,
    inline,
    lead,
    length,
    lit,
    md5,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from textwarden.llm.frames import broadcast_if_small, materialise_step

TURNS_PER_PART = 1024
UNKNOWN_ROLE = "unknown"

# Two independent 64-bit hashes make a collision unlikely even among trillions of turns.
_HASH_LANES = ("high", "low")

# The conversation id wrapped in a struct, for use as a null-safe join key.
_CONVERSATION = "conversation"
_RUN = [_CONVERSATION, "run"]
_PART = [_CONVERSATION, "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters around a turn's role and text. Defaults to the ChatML format."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    learned_role: str = "assistant"


def _turn_digest(role: Column, text: Column) -> Column:
    return unhex(md5(concat_ws(":", length(role), role, text)))


def _prepare_turns(conversations: DataFrame, turns_per_part: int) -> DataFrame:
    """Fill nulls, and add a ``digest`` of each turn's role and text and its ``run`` (bucket of turn numbers)."""
    turn = coalesce(col("turn").cast("bigint"), lit(0))
    turns = conversations.select(
        struct("conv_id").alias(_CONVERSATION),
        call_function("div", turn, lit(turns_per_part)).alias("run"),
        turn.alias("turn"),
        coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    return turns.withColumn("digest", _turn_digest(col("role"), col("text")))


def _find_oversized_runs(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Find runs with over ``turns_per_part`` distinct turns. ``shares`` is the number of hash buckets each needs."""

    def find_oversized(df: DataFrame) -> DataFrame:
        runs = df.groupBy(*_RUN).agg(ceil(count("*") / turns_per_part).alias("shares"))
        return broadcast_if_small(materialise_step(runs.filter(col("shares") > 1)))

    # Count with duplicates first: this does not read the text column and normally rules out every run.
    return find_oversized(
        turns.join(find_oversized(turns), _RUN, "semi").drop("role", "text").distinct()
    )


def _assign_parts(turns: DataFrame, oversized_runs: DataFrame) -> DataFrame:
    """Add a ``part`` key that sorts in turn order: the run, split by turn number and hash bucket if it is oversized."""
    is_oversized = col("shares").isNotNull()
    leading_bits = conv(
        F.hex(substring(_turn_digest(col("role"), col("text")), 1, 4)), 16, 10
    ).cast("bigint")
    bucket = when(is_oversized, shiftright(leading_bits * col("shares"), 32)).otherwise(
        0
    )
    turn = when(is_oversized, col("turn")).otherwise(0)
    part = struct("run", turn.alias("turn"), bucket.alias("share"))
    return (
        turns.join(oversized_runs, _RUN, "left")
        .withColumn("part", part)
        .drop("run", "shares")
    )


def _rolling_hashes(turns: DataFrame) -> DataFrame:
    """Return each part's ``number``, an ``is_last`` flag and the conversation's rolling ``hashes`` at each turn."""
    part_window = Window.partitionBy(_CONVERSATION).orderBy("part")
    preceding_window = part_window.rowsBetween(Window.unboundedPreceding, -1)

    def hash_within_part(lane: str) -> Column:
        def append_hash(hashes: Column, digest: Column) -> Column:
            turn_hash = xxhash64(lit(lane), col("turns_before") + size(hashes), digest)
            return array_append(hashes, element_at(hashes, -1).bitwiseXOR(turn_hash))

        return aggregate("digests", expr("array(0L)"), append_hash)

    def xor_with_preceding(local_hash: Column) -> Column:
        return struct(
            *(
                local_hash[lane].bitwiseXOR(col(f"{lane}_before")).alias(lane)
                for lane in _HASH_LANES
            )
        )

    def aggregate_preceding(agg_expr: Column) -> Column:
        return coalesce(agg_expr.over(preceding_window), lit(0))

    digests = sort_array(collect_set(struct("turn", "digest")))["digest"]
    parts = (
        turns.groupBy(*_PART)
        .agg(digests.alias("digests"))
        .withColumn("turns_before", aggregate_preceding(F.sum(size("digests"))))
        .withColumns({lane: hash_within_part(lane) for lane in _HASH_LANES})
        .withColumns(
            {
                f"{lane}_before": aggregate_preceding(bit_xor(element_at(lane, -1)))
                for lane in _HASH_LANES
            }
        )
    )
    return parts.select(
        *_PART,
        (row_number().over(part_window) - 1).alias("number"),
        lead("part").over(part_window).isNull().alias("is_last"),
        transform(
            F.slice(arrays_zip(*_HASH_LANES), 2, size("digests")), xor_with_preceding
        ).alias("hashes"),
    )


def _filter_maximal_parts(turns: DataFrame) -> DataFrame:
    """Return the parts of conversations that are not a prefix of a longer one, keeping the lowest id of duplicates."""
    parts = materialise_step(_rolling_hashes(turns))
    non_final_hashes = F.slice("hashes", 1, size("hashes") - col("is_last").cast("int"))
    prefixes = parts.select(inline(non_final_hashes)).distinct()
    final_hashes = parts.filter("is_last").select(
        _CONVERSATION, inline(F.slice("hashes", -1, 1))
    )
    min_id = F.min(struct(col(_CONVERSATION)["conv_id"].isNull(), _CONVERSATION))[
        _CONVERSATION
    ]
    maximal = (
        final_hashes.groupBy(*_HASH_LANES)
        .agg(min_id.alias(_CONVERSATION))
        .join(prefixes, list(_HASH_LANES), "anti")
    )
    return materialise_step(
        parts.select(*_PART, "number").join(maximal, _CONVERSATION, "semi")
    )


def _sort_turns(turns: Column) -> Column:
    """Sort a part's turns by number and digest. Digests do not compress, so they are recomputed after the shuffle."""

    def with_sort_key(turn: Column) -> Column:
        role, text = turn["role"], turn["text"]
        return struct(
            turn["turn"],
            _turn_digest(role, text),
            role.alias("role"),
            text.alias("text"),
        )

    return sort_array(transform(turns, with_sort_key))


def _render_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_header(turn: Column) -> Column:
        return concat(lit(template.before_role), turn["role"], lit(template.after_role))

    def append_offset(offsets: Column, rendered_turn: Column) -> Column:
        return array_append(offsets, element_at(offsets, -1) + length(rendered_turn))

    def get_learned_span(turn: Column, index: Column) -> Column:
        start = get("offsets", index) + length(render_header(turn))
        end = get("offsets", index + 1)
        return when(
            turn["role"] == template.learned_role,
            struct(start.alias("start"), end.alias("end")),
        )

    rendered_turns = transform(
        "turns",
        lambda turn: concat(
            render_header(turn), turn["text"], lit(template.after_text)
        ),
    )
    with_offsets = parts.withColumn("pieces", rendered_turns).withColumn(
        "offsets", aggregate("pieces", lit([0]), append_offset)
    )
    return with_offsets.select(
        f"{_CONVERSATION}.conv_id",
        col("number").alias("part"),
        size("turns").alias("n_turns"),
        array_join("pieces", "").alias("text"),
        array_compact(transform("turns", get_learned_span)).alias("learned_spans"),
    )


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations of a log with one row per turn (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, a zero-based ``part``, ``n_turns``, the rendered ``text`` and ``learned_spans``: the
    zero-based, end-exclusive character ranges of the turns to train on. A part covers ``turns_per_part`` turn numbers,
    and is split if it contains more turns than that. A conversation is therefore normally one row; longer ones span
    multiple rows and are never truncated. Texts are shuffled once and are not escaped.

    Snapshots are compared by their sequence of roles and texts, not by turn numbers. Among duplicate conversations,
    the smallest id is kept. Duplicate rows count once. Ties on turn number are broken by a hash of role and text.
    A null turn number defaults to 0, a null role to ``unknown`` and a null text to empty; rows with a null id form one
    conversation. Other columns are ignored, and empty input returns no rows.
    """
    turns = _prepare_turns(conversations, turns_per_part)
    turns = _assign_parts(turns, _find_oversized_runs(turns, turns_per_part))
    parts = turns.groupBy(*_PART).agg(
        collect_set(struct("turn", "role", "text")).alias("turns")
    )
    maximal_parts = parts.join(_filter_maximal_parts(turns), _PART)
    return _render_parts(
        maximal_parts.withColumn("turns", _sort_turns(col("turns"))), template
    )
