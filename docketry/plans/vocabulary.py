"""Jobs that profile the labels printed on tickets to identify candidate fields for extraction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.edits import EDIT_COUNT_FIELDS
from docketry.operators import labels, layouts, matching, noise
from docketry.operators.relational import salted_join, materialize_with_stats
from docketry.plans.noise_model import store_rates
from docketry.run import Run
from docketry.schemas import LABELLED_FIELDS, LAYOUTS, OCR_FIELDS
from docketry.settings import TOTAL_WEIGHT, Settings
from docketry.storage import materialize

# The target document frequency is 1%. The threshold is many standard errors lower to avoid false negatives.
_MIN_REPORTED_SHARE = 0.0075

_MAX_MISREADINGS = 3


def frequent_labels(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Find labels that appear in roughly 1% or more of documents, with approximate document counts."""
    run = Run(spark, data_dir, settings, reads=[OCR_FIELDS])
    return labels.find_frequent_labels(run.read(OCR_FIELDS), _MIN_REPORTED_SHARE)


def label_variant_groups(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Cluster labels connected by single edits to discover fields and their spelling variants without hand labels."""
    run = Run(spark, data_dir, settings, reads=[OCR_FIELDS])
    return labels.cluster_label_variants(run.read(OCR_FIELDS))


def classify_labels(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Classify each distinct OCR label as the most probable true field within an edit distance of three.

    The fields, their priors and the noise rates are learned from the hand labels and stored.
    """
    run = Run(spark, data_dir, settings, reads=[LABELLED_FIELDS, OCR_FIELDS])
    field_totals = materialize(
        noise.aggregate_totals_by_field(
            noise.count_distinct_pairs(run.read(LABELLED_FIELDS))
        )
    )
    totals = field_totals.agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_pairs", "n_chars", *EDIT_COUNT_FIELDS)
        )
    ).first()
    rates = store_rates(run, totals)
    prior = (F.col("n_pairs") / (totals.n_pairs or 1)).alias("prior")
    fields = run.store_report("known_fields", field_totals.select("field", prior))
    return labels.classify(run.read(OCR_FIELDS), fields, rates, _MAX_MISREADINGS)


def discover_ticket_layouts(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Cluster documents into layouts by their labels and report the share missing a total weight in each layout.

    A share near 1 suggests the layout uses a different label for the weight; a low share suggests isolated bad scans.
    Each layout is stored in ``ticket_layouts`` with the common labels of its representative document. Documents
    without common labels are not assigned a layout.
    """
    run = Run(spark, data_dir, settings, reads=[OCR_FIELDS])
    ocr_rows = run.read(OCR_FIELDS)
    layout_table = run.stored(LAYOUTS)
    slices = matching.slices(ocr_rows, matching.CANDIDATE_LABEL_COLUMNS).withColumn(
        "field", F.lit(TOTAL_WEIGHT)
    )
    outcome = matching.best_match(run.settings.thresholds)["outcome"].alias("outcome")
    outcomes, n_documents, _ = materialize_with_stats(
        matching.score(slices, run.settings.rates).groupBy("doc_id").agg(outcome)
    )
    assignments = layouts.assign_layouts(
        layouts.collect_common_label_sets(ocr_rows, n_documents)
    )
    documents, _, hot_keys = materialize_with_stats(
        outcomes.join(assignments, "doc_id", "left"), "layout_id"
    )

    aggregates = (
        F.expr("any_value(IF(doc_id = layout_id, labels, NULL), true) AS labels"),
        F.expr("count(*) AS layout_size"),
        F.expr("count_if(outcome = 'absent') / count(*) AS absent_share"),
    )
    layout_table.replace(
        documents.dropna(subset="layout_id").groupBy("layout_id").agg(*aggregates)
    )
    enriched = salted_join(
        documents,
        layout_table.read().drop("labels"),
        "layout_id",
        spread_by="doc_id",
        hot=hot_keys,
    )
    layout_columns = ("layout_id", "similarity", "layout_size", "absent_share")
    return enriched.selectExpr(
        "doc_id", "nvl(array_size(labels), 0) AS n_labels", "outcome", *layout_columns
    )
