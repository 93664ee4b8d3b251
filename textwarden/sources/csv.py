"""Parse CSV files into typed records. Each input row holds one file in its ``content`` column.

Spark's CSV reader normalises line endings inside quoted fields, which changes a body's length, and it cannot
distinguish records with too few fields from those with too many. This module uses string functions to split records and
fields instead. Parsing is parallelised across files and needs no shuffle; ``corpus_files`` handles files that are too
large for a single task.

A quote opens a quoted field only at the start of a field, and only if it is closed later. Any other quote is literal.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    ltrim,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    substring,
    transform,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from textwarden.sources.store import publish_table

# Strings that spreadsheets and data tools use to represent null.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

ACCEPTED, REJECTED = "accepted", "rejected"

# Possessive quantifiers never backtrack, so long fields cannot cause a stack overflow.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a line ends inside a quoted field, assuming it starts at a record boundary."""
    return line.rlike(
        rf'\A(?:(?:{_QUOTED_PATTERN}|(?!"))[^,]*+,)*+{_QUOTED_PATTERN[:-1]}\z'
    )


def split_records(content: Column | str) -> Column:
    """Split file content into raw records, including the header. Record terminators and empty lines are dropped."""
    return regexp_extract_all(
        ltrim(content, lit(_BYTE_ORDER_MARK)), lit(_RECORD_PATTERN), 0
    )


def split_fields(record: Column | str) -> Column:
    """Split a raw record into fields and unquote them."""
    return transform(
        regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1),
        _unquote,
    )


def extract_raw_records(files_df: DataFrame) -> DataFrame:
    """Explode each file into one row per record, skipping the header row.

    The result has the columns of ``files_df`` except ``content``, plus the ``header`` column names, the 1-based
    ``record_no`` and the raw ``record``.
    """
    passthrough_columns = [name for name in files_df.columns if name != "content"]
    return (
        files_df.select(*passthrough_columns, split_records("content").alias("records"))
        .withColumn("header", split_fields(get("records", 0)))
        .select(
            *passthrough_columns,
            "header",
            posexplode_outer("records").alias("record_no", "record"),
        )
        .filter(col("record_no") > 0)
        .withColumn("record_no", col("record_no").cast("bigint"))
    )


def parse_records(
    records_df: DataFrame, schema: StructType, by_header: bool = False
) -> DataFrame:
    """Parse raw records, adding the columns of ``schema`` and a rejection ``reason`` that is null for valid records.

    Fields are matched to ``schema`` by position, or by each file's header names if ``by_header`` is set. In that case,
    extra columns are ignored and missing columns are null.
    """
    passthrough_columns = [name for name in records_df.columns if name != "header"]
    header = col("header") if by_header else lit(schema.names)
    records_df = records_df.withColumns(
        {"fields": field_values("record"), "header": header}
    )
    values, reason = parse_fields(col("fields"), col("header"), schema)
    return records_df.select(
        *passthrough_columns,
        *(value.alias(name) for name, value in values.items()),
        reason.alias("reason"),
    )


def field_values(record: Column | str) -> Column:
    """Split a raw record into fields, replacing any value in ``NULL_TOKENS`` with null."""
    return transform(
        split_fields(record), lambda field: when(~field.isin(*NULL_TOKENS), field)
    )


def parse_fields(
    fields: Column, header: Column, schema: StructType
) -> tuple[dict[str, Column], Column]:
    """Cast a record's fields to ``schema``. Return the values by column name and the rejection reason, if any."""
    raw_values = {
        name: get(fields, array_position(header, name).cast("int") - 1)
        for name in schema.names
    }
    reason = coalesce(
        when(size(fields) > size(header), "surplus fields"),
        *(
            error
            for field in schema
            for error in _validation_errors(raw_values[field.name], field)
        ),
    )
    return {
        field.name: _cast_field(raw_values[field.name], field) for field in schema
    }, reason


def with_status(records_df: DataFrame) -> DataFrame:
    """Add a ``status`` column (accepted or rejected), keeping the raw text only for rejected records."""
    is_rejected = col("reason").isNotNull()
    return records_df.withColumns(
        {
            "record": when(is_rejected, col("record")),
            "status": when(is_rejected, REJECTED).otherwise(ACCEPTED),
        }
    )


def accepted(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Filter to the accepted records and select ``columns``."""
    return records_df.filter(col("status") == ACCEPTED).select(*columns)


def publish_records(
    records_df: DataFrame, folder: str, columns: Sequence[str]
) -> DataFrame:
    """Publish parsed records partitioned by ``status`` and return ``columns`` of the accepted records.

    A single pass writes both the valid records (``status=accepted``) and the quarantined records (``status=rejected``).
    """
    return accepted(
        publish_table(with_status(records_df), folder, partition_by=["status"]), columns
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)


def _cast_field(raw_value: Column, field: StructField) -> Column:
    if isinstance(field.dataType, IntegralType):
        raw_value = when(raw_value.rlike(r"\A[+-]?[0-9]+\z"), raw_value)
    return raw_value.try_cast(field.dataType)


def _validation_errors(raw_value: Column, field: StructField) -> list[Column]:
    errors = []
    if not field.nullable:
        errors.append(when(raw_value.isNull(), f"missing {field.name}"))
    if not isinstance(field.dataType, StringType):
        errors.append(
            when(
                raw_value.isNotNull() & _cast_field(raw_value, field).isNull(),
                f"invalid {field.name}",
            )
        )
    return errors
