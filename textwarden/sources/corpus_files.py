"""Read records from CSV files of any size.

A small file is parsed by a single task. In a large file, a task that starts mid-file cannot locate record boundaries,
because fields can span lines. Each block of lines therefore computes its final quote state for both possible initial
states (inside or outside a quoted field). Chaining these transitions gives every block's actual initial state (the
two-pass method of Ge et al. 2019, "Speculative Distributed CSV Data Parsing for Big Data Analytics"). Both code paths
follow the quoting rule in ``csv`` and produce the same records.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    get,
    last,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from textwarden import filesystem
from textwarden.cluster import materialise
from textwarden.sources import csv

# Files up to this size are each read by a single task, which avoids a shuffle.
MAX_WHOLE_FILE_BYTES = 32 * 2**20

# Larger files are split into blocks of about this many lines.
BLOCK_LINES = 4096

# Fallback header name for the key column, used when its schema name is absent.
DEFAULT_KEY_COLUMN = "id"


def read_corpus_files(
    spark: SparkSession, path: str, schema: StructType, required: Collection[str] = ()
) -> DataFrame:
    """Parse a CSV file, or all files under a directory, matching the columns of ``schema`` by header name.

    The first column of ``schema`` is the key, which may also be named ``id`` in the header. Only if a file has neither
    name do its records get a surrogate key, hashed from the file name and record number. Reading fails if a header is
    missing a ``required`` column.
    """
    key_field, header = schema[0], col("header")
    renamed_header = transform(
        header,
        lambda name: when(name == DEFAULT_KEY_COLUMN, key_field.name).otherwise(name),
    )
    validated_header = when(array_contains(header, key_field.name), header).otherwise(
        renamed_header
    )
    for name in required:
        missing_column_error = raise_error(
            concat(lit(f"there is no column '{name}' in the header of "), "file_name")
        )
        validated_header = when(
            array_contains(header, name), validated_header
        ).otherwise(missing_column_error)
    records_df = read_raw_records(spark, path).withColumn("header", validated_header)
    records_df = records_df.withColumn(
        "has_key", array_contains(header, key_field.name)
    )
    parsed_df = csv.parse_records(records_df, schema.toNullable(), by_header=True)
    missing_key_reason = when(
        col("has_key") & col(key_field.name).isNull(), f"missing {key_field.name}"
    )
    key_expr = when(col("has_key"), col(key_field.name)).otherwise(
        xxhash64("file_name", "record_no")
    )
    return parsed_df.withColumns(
        {key_field.name: key_expr, "reason": coalesce("reason", missing_key_reason)}
    ).drop("has_key")


def read_raw_records(
    spark: SparkSession, root: str, files: Sequence[str] | None = None
) -> DataFrame:
    """Read raw records from ``files``, or from all files under ``root`` by default.

    The output matches that of ``csv.extract_raw_records``, with ``file_name`` relative to ``root``.
    """
    paths = [root] if files is None else list(map(filesystem.literal, files))
    reader = spark.read.option("recursiveFileLookup", True)
    root_prefix_pattern = (
        f"^[^/]*(?://[^/]*)?/(?:[^/]*/){{0,{filesystem.depth(spark, root)}}}"
    )
    file_name = regexp_replace("_metadata.file_path", root_prefix_pattern, "").alias(
        "file_name"
    )
    is_large = col("_metadata.file_size") > MAX_WHOLE_FILE_BYTES
    small_files_df = reader.text(paths, wholetext=True).filter(~is_large)
    records_df = csv.extract_raw_records(
        small_files_df.select(file_name, col("value").alias("content"))
    )
    if reader.format("binaryFile").load(paths).filter(is_large).isEmpty():
        return records_df
    lines_df = reader.text(paths, wholetext=False, lineSep="\n").filter(is_large)
    return records_df.unionByName(
        _number_records(_split_into_record_chunks(lines_df, file_name))
    )


def _split_into_record_chunks(lines_df: DataFrame, file_name: Column) -> DataFrame:
    """Group each file's lines into chunks of complete raw ``records``. The chunk ID ``piece`` sorts in file order."""
    lines_df = materialise(
        lines_df.withColumn("line", monotonically_increasing_id()).select(
            file_name,
            struct("_metadata.file_block_start", expr(f"line DIV {BLOCK_LINES}")).alias(
                "block"
            ),
            "line",
            "value",
        )
    )
    chunk_id = when(col("line") >= col("owns_from"), col("block")).otherwise(
        col("piece_before")
    )
    sorted_lines = sort_array(collect_list(struct("block", "line", "value")))
    return (
        lines_df.join(_find_block_starts(lines_df), ["file_name", "block"])
        .groupBy("file_name", chunk_id.alias("piece"))
        .agg(
            csv.split_records(
                concat(array_join(sorted_lines["value"], "\n"), lit("\n"))
            ).alias("records")
        )
    )


def _find_block_starts(lines_df: DataFrame) -> DataFrame:
    """Find the first record boundary (``owns_from``) in each block.

    If a block starts inside a quoted field, the rest of that record belongs to the previous chunk, ``piece_before``.
    """
    value = col("value")
    from_outside = csv.ends_inside_quotes(value)
    from_inside = csv.ends_inside_quotes(concat(lit('"'), value))
    line_transition = struct(
        "line", from_outside.alias("from_outside"), from_inside.alias("from_inside")
    )
    blocks_df = lines_df.groupBy("file_name", "block").agg(
        sort_array(collect_list(when(value.contains('"'), line_transition))).alias(
            "steps"
        ),
        bool_or(replace(value, lit('""')).contains('"')).alias("can_close"),
    )

    def block_ends_in_quotes(starts_in_quotes: bool) -> Column:
        def apply_transition(in_quotes: Column, transition: Column) -> Column:
            return when(in_quotes, transition["from_inside"]).otherwise(
                transition["from_outside"]
            )

        return aggregate("steps", lit(starts_in_quotes), apply_transition)

    first_record_end = get(
        F.filter("steps", lambda transition: ~transition["from_inside"]), 0
    )["line"]
    summary_columns = {
        "from_outside": block_ends_in_quotes(False),
        "from_inside": block_ends_in_quotes(True),
        "first_end": first_record_end,
    }
    file_window = Window.partitionBy("file_name").orderBy("block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    # A block preserves the quote state, toggles it, or resets it to a fixed value. A block's initial state is
    # therefore the state after the most recent reset, inverted once for each toggle since then.
    toggles_state = (col("from_outside") & ~col("from_inside")).cast("int")
    reset_offset = when(
        col("from_outside") == col("from_inside"),
        col("from_inside").cast("int") + col("flips"),
    )
    is_quote_open = (
        coalesce(last(reset_offset, ignorenulls=True).over(preceding_window), lit(0))
        + col("flips")
    ) % 2 == 1
    has_closing_quote = bool_or("can_close").over(
        Window.partitionBy("file_name").orderBy(desc("block"))
    )
    return (
        blocks_df.withColumns(summary_columns)
        .drop("steps")
        .withColumn(
            "flips", coalesce(F.sum(toggles_state).over(preceding_window), lit(0))
        )
        .withColumn(
            "owns_from",
            when(is_quote_open & has_closing_quote, col("first_end") + 1).otherwise(0),
        )
        .withColumn(
            "piece_before",
            F.max(when(col("owns_from").isNotNull(), col("block"))).over(
                preceding_window
            ),
        )
        .select("file_name", "block", "owns_from", "piece_before")
    )


def _number_records(chunks_df: DataFrame) -> DataFrame:
    """Explode chunks into numbered records, matching the output of ``csv.extract_raw_records`` for whole files.

    The per-file window runs on chunk sizes only, so a file's records are not shuffled into a single partition.
    """
    chunks_df = materialise(chunks_df).filter(size("records") > 0)
    cumulative_window = Window.partitionBy("file_name").orderBy("piece")
    sizes_df = chunks_df.select("file_name", "piece", size("records").alias("size"))
    offsets_df = sizes_df.withColumn(
        "start", F.sum("size").over(cumulative_window) - col("size")
    )
    headers_df = chunks_df.groupBy("file_name").agg(
        csv.split_fields(min_by(get("records", 0), "piece")).alias("header")
    )
    return (
        chunks_df.join(offsets_df.join(headers_df, "file_name"), ["file_name", "piece"])
        .select(
            "file_name",
            "header",
            "start",
            posexplode("records").alias("place", "record"),
        )
        .select(
            "file_name",
            "header",
            (col("start") + col("place")).alias("record_no"),
            "record",
        )
        .filter(col("record_no") > 0)
    )
