"""Cluster similar lines using only DataFrame functions. The result matches an all-pairs comparison within each leaf.

1. A value identifies a token and its position within a leaf. If similar lines may differ in d positions, they share
   one of each line's d + 1 rarest values (the prefix filter of Chaudhuri et al., 2006), so only those values are used
   as blocking keys.
2. Each pass selects leaders among the lines that share a value (its members). Leaders are compared with all members
   from other templates and then removed from that value. The templates of similar lines are merged.
3. A value is resolved when its remaining members share one template. Iteration stops when all values are resolved.

Lines already known to share a template are not compared, so the cost of a very common template is roughly linear in
its line count. Dissimilar lines that share even their rarest values are compared pairwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from textwarden.cluster import new_scratch_path, materialise

# The leader count grows by this factor each pass, so even a high-frequency value needs few passes.
LEADER_GROWTH_FACTOR = 32


def cluster_similar_lines(variants: DataFrame, min_similarity: float) -> DataFrame:
    """Map ``variant`` to ``template`` for a materialised table of distinct lines (``leaf``, ``variant``, ``fields``).

    Lines in the same leaf share a template if their fraction of matching fields is at least ``min_similarity``, or if
    such matches connect them transitively. The template id is the smallest ``variant`` in the cluster.
    """
    min_matches = ceil(min_similarity * size("fields")).cast("int")
    templates = variants.select("variant", col("variant").alias("template"))
    members = materialise(_select_rarest_values(variants, min_matches)).withColumn(
        "template", col("variant")
    )
    n_leaders = 1
    while not (unresolved := materialise(_find_unresolved_values(members))).isEmpty():
        members = materialise(_select_leaders(members, unresolved, n_leaders))
        parents = _merge_connected_templates(
            _build_similarity_edges(members, variants, min_matches)
        )
        templates = _relabel_templates(templates, parents)
        members = materialise(
            _relabel_templates(members.filter(~col("leads")).drop("leads"), parents)
        )
        n_leaders *= LEADER_GROWTH_FACTOR
    return templates


def _select_rarest_values(variants: DataFrame, min_matches: Column) -> DataFrame:
    """Return ``variant`` and ``value`` for each line's rarest values, excluding values unique to that line."""
    values = variants.select(
        "leaf", "variant", min_matches.alias("needed"), posexplode("fields")
    )
    values = values.select(
        xxhash64("leaf", "pos", "col").alias("value"), "variant", "needed"
    )
    shared_values = materialise(
        values.groupBy("value").count().filter(col("count") > 1)
    )
    ranked = sort_array(collect_list(struct("count", "value")))["value"].alias("ranked")
    lines = values.join(shared_values, "value").groupBy("variant", "needed").agg(ranked)
    prefix_length = greatest(size("ranked") - col("needed") + 1, lit(0))
    return lines.select(
        "variant", explode(F.slice("ranked", 1, prefix_length)).alias("value")
    )


def _find_unresolved_values(members: DataFrame) -> DataFrame:
    """Return the values whose members span multiple templates.

    ``largest`` is the largest template, ``n_others`` counts the members outside it, and ``first`` is one of those.
    """
    sizes = members.groupBy("value", "template").agg(
        count("*").alias("size"), F.min("variant").alias("first")
    )
    sort_key = struct("size", "template", "first")
    values = sizes.groupBy("value").agg(
        F.max(sort_key)["template"].alias("largest"),
        F.min(sort_key)["first"].alias("first"),
        (F.sum("size") - F.max("size")).alias("n_others"),
    )
    return values.filter(col("n_others") > 0)


def _select_leaders(
    members: DataFrame, unresolved: DataFrame, n_leaders: int
) -> DataFrame:
    """Return the members of unresolved values, with ``leads`` flagging the sampled leaders.

    Each value gets about ``n_leaders`` leaders (at least one) from outside its largest template. Sampling uses the same
    line hash for every value, so a line is paired with the same leaders across values and compared with each only once.
    """
    scaled_hash = col("variant") / 2.0**64 + 0.5
    is_sampled = (col("variant") == col("first")) | (
        scaled_hash * col("n_others") <= n_leaders
    )
    is_leader = is_sampled & (col("template") != col("largest"))
    return members.join(unresolved, "value").select(
        "value", "variant", "template", is_leader.alias("leads")
    )


def _build_similarity_edges(
    members: DataFrame, variants: DataFrame, min_matches: Column
) -> DataFrame:
    """Return edges (``template``, ``other``) between the templates of similar member-leader pairs."""
    leaders = members.filter("leads").select(
        "value", col("variant").alias("leader"), col("template").alias("other")
    )
    is_canonical_pair = ~col("leads") | (col("variant") > col("leader"))
    pairs = members.join(leaders, "value").filter(
        is_canonical_pair & (col("template") != col("other"))
    )
    pairs = pairs.select("variant", "leader", "template", "other").distinct()
    pairs = pairs.join(variants.select("variant", "fields"), "variant")
    leader_fields = variants.select(
        col("variant").alias("leader"), col("fields").alias("leader_fields")
    )
    n_matches = size(
        F.filter(
            zip_with("fields", "leader_fields", lambda a, b: a == b),
            lambda is_match: is_match,
        )
    )
    return (
        pairs.join(leader_fields, "leader")
        .filter(n_matches >= min_matches)
        .select("template", "other")
    )


def _merge_connected_templates(edges: DataFrame) -> DataFrame:
    """Map each non-root ``template`` to ``parent``, the smallest template in its connected component.

    Each template takes its smallest neighbour as its parent. That edge is shortcut to the grandparent, and its other
    edges move to the parents of their endpoints, until every component is a star (Liu and Tarjan, 2019).
    """
    template = col("template")
    other = col("other")
    parent = col("parent")
    endpoints = greatest(template, other).alias("template"), least(
        template, other
    ).alias("other")
    edges = edges.withColumn("moved", lit(True))
    while (
        not (
            edges := _materialise_edges(
                edges.select(*endpoints, "moved").filter(template != other)
            )
        )
        .filter("moved")
        .isEmpty()
    ):
        parents = edges.groupBy("template").agg(F.min("other").alias("parent"))
        edges = edges.join(parents, "template").join(
            parents.toDF("other", "above"), "other", "left"
        )
        edges = edges.select(
            when(other == parent, template).otherwise(parent).alias("template"),
            coalesce("above", "other").alias("other"),
            ((other != parent) | col("above").isNotNull()).alias("moved"),
        )
    return edges.select("template", other.alias("parent"))


def _materialise_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate the edges and materialise them as Parquet.

    A checkpoint would retain the plan's size estimate, whose digit count triples with each iteration.
    """
    spark = edges.sparkSession
    scratch_path = new_scratch_path(spark, "links")
    edges = edges.groupBy("template", "other").agg(F.max("moved").alias("moved"))
    edges.write.parquet(scratch_path)
    return spark.read.schema(edges.schema).parquet(scratch_path)


def _relabel_templates(df: DataFrame, parents: DataFrame) -> DataFrame:
    return (
        df.join(parents, "template", "left")
        .withColumn("template", coalesce("parent", "template"))
        .drop("parent")
    )
