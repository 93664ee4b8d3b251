"""Line deduplication with a log-template tree, using only DataFrame functions.

Based on the fixed-depth parse tree of He et al., "Drain" (2017), adapted to be independent of row order.

1. Each line is tokenised, and tokens containing a digit become wildcards. The token count and leading tokens determine
   the line's leaf in the tree.
2. Lines are shuffled as hashes. Only those with candidates to compare against get one hashed field per token.
3. Within a leaf, lines share a template if they are similar, either directly or transitively; see ``similar_lines``.
   The token positions where its lines differ are the template's variables.
4. Lines whose template recurs across documents are dropped.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from textwarden.cluster import materialise
from textwarden.llm.frames import (
    left_join_as_struct,
    document_key,
    short_lived_shuffles,
)
from textwarden.llm.similar_lines import cluster_similar_lines

WILDCARD = "<*>"

_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for grouping lines into templates and for treating a template as recurring.

    Lines are similar if the fraction of matching token positions is at least ``similarity``. A template is recurring if
    it appears in at least ``min_documents`` distinct texts and its repeats total at least ``min_repeated_tokens``. By
    default, a paragraph needs only two documents, while a two-word line, which could repeat by chance, needs eleven.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_documents: int = 2
    min_repeated_tokens: int = 20


def _tokens(line: Column) -> Column:
    """Tokenise a line, replacing tokens that contain a digit with wildcards unless that would leave no letters."""
    masked = regexp_replace(line, _TOKEN_WITH_DIGIT, WILDCARD)
    normalised = when(line.rlike("[0-9]") & masked.rlike(r"\p{L}"), masked).otherwise(
        line
    )
    return regexp_extract_all(normalised, lit(r"\S+"), 0)


def _tokenise_lines(docs: DataFrame) -> DataFrame:
    keyed = docs.select(
        document_key().alias("key"), "doc_id", xxhash64("text").alias("content"), "text"
    )
    lines = keyed.select(
        "key",
        "doc_id",
        "content",
        posexplode(split("text", "\n")).alias("line_no", "line"),
    )
    return (
        lines.filter(col("line").rlike(r"\S"))
        .withColumn("tokens", _tokens(col("line")))
        .drop("line")
    )


def _parse_lines(docs: DataFrame, leading_tokens: int) -> DataFrame:
    """Return each non-blank line with its ``leaf`` and its ``variant``, the hash of all its tokens."""
    n_tokens = size("tokens")
    leaf = xxhash64(n_tokens, F.slice("tokens", 1, leading_tokens))
    parsed = _tokenise_lines(docs).withColumns(
        {"n_tokens": n_tokens, "leaf": leaf, "variant": xxhash64("tokens")}
    )
    return parsed.drop("tokens")


def _get_line_variants(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the distinct lines of leaves that have multiple variants, with their token hashes (``fields``).

    Token hashes for all lines would be as large as the corpus, so only these lines are re-read, each from one document.
    """
    leaf_flags = lines.groupBy("leaf").agg(
        (F.min("variant") != F.max("variant")).alias("is_mixed")
    )
    variants = lines.groupBy("leaf", "variant").agg(
        F.min(struct("key", "line_no")).alias("source")
    )
    variants = variants.join(
        materialise(leaf_flags.filter("is_mixed").select("leaf")), "leaf", "semi"
    )
    line_refs = collect_list(struct("leaf", "variant", "source.line_no")).alias(
        "wanted"
    )
    texts = docs.select(document_key().alias("key"), "text").join(
        variants.groupBy("source.key").agg(line_refs), "key"
    )

    def attach_line_text(text_lines: Column) -> Column:
        return transform(
            "wanted", lambda ref: ref.withField("line", get(text_lines, ref["line_no"]))
        )

    variant_lines = texts.select(
        inline(transform(array(split("text", "\n")), attach_line_text)[0])
    )
    token_hashes = transform(_tokens(col("line")), lambda token: F.hash(token))
    return variant_lines.select(
        "leaf", "variant", token_hashes.alias("fields")
    ).distinct()


def find_recurring_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Find the lines that match a recurring template.

    Returns the document ``key``, ``line_no``, ``template``, ``n_documents`` and ``is_first``. Exact duplicates of a
    text count as one document and get the same result. ``is_first`` flags the text with the smallest ``doc_id``. Counts
    are pre-aggregated and the aggregated side of each join is materialised, so Spark can split skewed join keys.
    """
    with short_lived_shuffles(docs.sparkSession):
        lines = materialise(_parse_lines(docs, rules.leading_tokens))
        # Prune early: most lines belong to a leaf that occurs in only one distinct text.
        leaf_flags = lines.groupBy("leaf").agg(
            (F.min("content") != F.max("content")).alias("is_shared")
        )
        lines = materialise(
            lines.join(
                materialise(leaf_flags.filter("is_shared").select("leaf")),
                "leaf",
                "semi",
            )
        )
        variants = materialise(_get_line_variants(docs, lines))
        lines = lines.drop("leaf").join(
            materialise(cluster_similar_lines(variants, rules.similarity)),
            "variant",
            "left",
        )
        lines = materialise(
            lines.withColumn("template", coalesce("template", "variant")).drop(
                "variant"
            )
        )

    texts = lines.groupBy("template", "n_tokens", "content").agg(
        F.min("doc_id").alias("doc_id")
    )
    first_hash = F.min(struct(col("doc_id").isNull(), "doc_id", "content"))["content"]
    templates = texts.groupBy("template", "n_tokens").agg(
        count("*").alias("n_documents"), first_hash.alias("first")
    )
    n_documents = col("n_documents")
    is_recurring = (n_documents >= rules.min_documents) & (
        (n_documents - 1) * col("n_tokens") >= rules.min_repeated_tokens
    )
    return lines.join(
        materialise(templates.filter(is_recurring).drop("n_tokens")), "template"
    ).select(
        "key",
        "line_no",
        "template",
        "n_documents",
        (col("content") == col("first")).alias("is_first"),
    )


def drop_recurring_lines(
    docs: DataFrame,
    rules: TemplateRules = TemplateRules(),
    keep_first: bool = True,
    count_column: str | None = None,
) -> DataFrame:
    """Remove lines matching a recurring template from ``docs`` (``doc_id``, ``text``), preserving all rows and columns.

    With ``keep_first``, the first document containing a template keeps it, so no passage is lost from the corpus.
    ``count_column`` names a column to add or overwrite with the number of dropped lines.

    Lines are split on line feeds. Blank lines and lines repeated only within one text are kept. A null text stays null,
    and a text that loses all its lines becomes empty. Duplicate rows and texts get identical results; use ``simhash``
    to deduplicate them. Null ids sort last, and ties on id are broken by the text hash.
    """
    lines_to_drop = find_recurring_lines(docs, rules)
    lines_to_drop = (
        lines_to_drop.filter(~col("is_first")) if keep_first else lines_to_drop
    )
    joined, struct_name = left_join_as_struct(
        docs,
        document_key(),
        lines_to_drop.groupBy("key").agg(collect_set("line_no").alias("line_nos")),
    )
    dropped_line_nos = col(struct_name)["line_nos"]

    def remove_lines(lines: Column) -> Column:
        retained_line_nos = array_except(
            sequence(lit(0), size(lines) - 1), dropped_line_nos
        )
        return array_join(
            transform(retained_line_nos, lambda line_no: get(lines, line_no)), "\n"
        )

    # Transform a single-element array so that the text is split once rather than once per line.
    cleaned = transform(array(split("text", "\n")), remove_lines)[0]
    updated_columns = {
        "text": when(dropped_line_nos.isNull(), col("text")).otherwise(cleaned)
    }
    if count_column:
        updated_columns[count_column] = coalesce(
            array_size(dropped_line_nos), lit(0)
        ).cast("bigint")
    return joined.withColumns(updated_columns).drop(struct_name)


def describe_templates(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return each recurring template's ``pattern``, with ``<*>`` where its lines differ, and its ``n_documents``."""
    lines = _tokenise_lines(docs).join(
        find_recurring_lines(docs, rules), ["key", "line_no"]
    )
    tokens = lines.select(
        "template", "n_documents", posexplode("tokens").alias("place", "token")
    )
    template_token = when(F.min("token") == F.max("token"), F.min("token")).otherwise(
        WILDCARD
    )
    positions = tokens.groupBy("template", "n_documents", "place").agg(
        template_token.alias("token")
    )
    pattern = array_join(
        sort_array(collect_list(struct("place", "token")))["token"], " "
    )
    return (
        positions.groupBy("template", "n_documents")
        .agg(pattern.alias("pattern"))
        .select("pattern", "n_documents")
    )
