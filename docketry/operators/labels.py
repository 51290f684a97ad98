"""OCR label vocabulary: find frequent labels, cluster spelling variants and map labels to known fields.

A label is a non-empty, lowercased ``field_name``. Similar labels are found by joining on blocking keys, which avoids
an all-pairs comparison.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.functions.edits import edit_counts
from docketry.functions.probability import noise_log_likelihood
from docketry.operators.components import connected_components
from docketry.operators.matching import (
    CANDIDATE_LABEL_COLUMNS,
    field_length_scale,
    slices,
)
from docketry.operators.relational import salted_join, spread, materialize_with_stats
from docketry.settings import NoiseRates
from docketry.storage import materialize

# HyperLogLog sketches with 2 ** 14 registers have a standard error under 1%, and count small sets exactly.
_SKETCH_BITS = 14


def _with_normalized_label(df: DataFrame) -> DataFrame:
    return df.where("field_name != ''").withColumn("label", F.lower("field_name"))


def find_frequent_labels(df: DataFrame, min_share: float) -> DataFrame:
    """Return labels estimated to occur in at least ``min_share`` of documents, with approximate document counts."""
    approx_doc_count = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64("doc_id"), _SKETCH_BITS)
    )
    doc_frequencies = (
        _with_normalized_label(df)
        .groupBy("label")
        .agg(approx_doc_count.alias("n_documents"))
    )
    return doc_frequencies.where(
        F.col("n_documents") >= df.agg(approx_doc_count).scalar() * min_share
    )


def cluster_label_variants(df: DataFrame) -> DataFrame:
    """Cluster labels transitively connected by single edits, naming each cluster after its most frequent label."""
    distinct_rows = slices(df, CANDIDATE_LABEL_COLUMNS).select(F.inline("candidates"))
    label_counts = (
        _with_normalized_label(distinct_rows)
        .groupBy("label")
        .agg(F.count("*").alias("n_rows"))
    )
    labels = materialize(
        label_counts.withColumn("node", F.monotonically_increasing_id())
    )

    roots = connected_components(_build_single_edit_edges(labels))
    members, _, hot_keys = materialize_with_stats(
        labels.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        ),
        "root",
    )
    clusters = members.groupBy("root").agg(
        F.expr("min(struct(-n_rows, label)).label AS group_label"),
        F.count("*").alias("group_size"),
        F.sum("n_rows").alias("group_rows"),
    )
    return salted_join(members, clusters, "root", spread_by="node", hot=hot_keys).drop(
        "root", "node"
    )


def _build_single_edit_edges(labels: DataFrame) -> DataFrame:
    """Build edges with the same connected components as the graph of all label pairs at edit distance 1.

    Deleting one character from a label gives a deletion variant (``remainder``). The label is one edit from the label
    equal to that variant, and from all labels with the same variant at the same position. Those are linked to one hub
    node rather than pairwise. A variant has at most one label per position and character, so its window partition is
    bounded.
    """
    deletion_variants = (
        spread(labels, "node")
        .selectExpr("node", "label", "explode(sequence(0, length(label))) AS position")
        .selectExpr(
            "node",
            "position",
            "IF(position = 0, label, overlay(label, '', position, 1)) AS remainder",
        )
        .withColumn(
            "remainder",
            F.expr("IF(octet_length(remainder) < 64, remainder, sha2(remainder, 256))"),
        )
    )
    variant_window = Window.partitionBy("remainder").orderBy("position")
    exact_match_node = F.max(F.expr("IF(position = 0, node, NULL)")).over(
        variant_window
    )
    min_peer_node = F.min("node").over(
        variant_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return deletion_variants.select(
        F.col("node").alias("a"), F.coalesce(exact_match_node, min_peer_node).alias("b")
    ).where("a != b")


def find_similar_pairs(
    labels: DataFrame, fields: DataFrame, max_distance: int
) -> DataFrame:
    """Join each ``label`` to the rows of ``fields`` whose ``field`` is within edit distance ``max_distance``.

    Each field is split into ``max_distance + 1`` segments, so at least one appears unchanged in a matching label, with
    a shift bounded by the edits on either side of it (Li, Deng, Wang and Feng, "Pass-Join", 2011). Label substrings at
    those few positions serve as join keys, and edit distance is computed only for pairs that share a segment.
    """
    n_segments = max_distance + 1
    segment_start = f"int(segment * length DIV {n_segments})"
    segment_length = f"int((segment + 1) * length DIV {n_segments}) - {segment_start}"
    exploded_fields = fields.selectExpr(
        "*",
        "length(field) AS length",
        f"explode(sequence(0, {max_distance})) AS segment",
    )
    segments = exploded_fields.withColumn(
        "text", F.expr(f"substring(field, {segment_start} + 1, {segment_length})")
    )

    probe_positions = [
        f"({length_diff}, {segment}, {shift})"
        for length_diff in range(-max_distance, n_segments)
        for segment in range(n_segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_distance - segment
    ]
    probes = (
        labels.selectExpr(
            "label",
            f"inline(array({', '.join(probe_positions)})) AS (surplus, segment, shift)",
        )
        .withColumn("length", F.expr("length(label) - surplus"))
        .where(f"length > 0 AND {segment_start} + shift >= 0")
        .withColumn(
            "text",
            F.expr(f"substring(label, {segment_start} + shift + 1, {segment_length})"),
        )
    )
    return (
        salted_join(
            probes,
            segments,
            "length",
            "segment",
            "text",
            spread_by="label",
            how="inner",
        )
        .where(f"levenshtein(label, field, {max_distance}) >= 0")
        .select("label", *fields.columns)
        .distinct()
    )


def classify(
    df: DataFrame, fields: DataFrame, rates: NoiseRates, max_distance: int
) -> DataFrame:
    """Map each distinct label to the most probable known field within ``max_distance`` edits, weighted by ``prior``."""
    labels = materialize(_with_normalized_label(df).select("label").distinct())
    score = F.col("prior") * F.exp(
        noise_log_likelihood(F.col("edits"), rates, field_length_scale())
    )
    return (
        find_similar_pairs(labels, fields.select("field", "prior"), max_distance)
        .withColumn("edits", edit_counts("label", "field"))
        .select("label", "field", score.alias("score"))
        .unionByName(labels, allowMissingColumns=True)
        .groupBy("label")
        .agg(
            F.expr("int(count(field)) AS n_fields"),
            F.expr(
                "min(IF(score > 0, struct(-score, field), NULL)).field AS best_field"
            ),
            F.expr("try_divide(max(score), sum(score)) AS posterior"),
        )
    )
