"""Evaluate matcher accuracy and OCR confidence calibration against hand-labelled ground truth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.operators.matching import (
    REQUEST_KEY,
    CANDIDATE_LABEL_COLUMNS,
    best_match,
    score,
    slices,
)
from docketry.operators.noise import IS_PAIR_SQL
from docketry.operators.relational import explode_records
from docketry.settings import NoiseRates, Thresholds


def match_labelled(
    labelled: DataFrame,
    fields: Sequence[str],
    rates: NoiseRates,
    thresholds: Thresholds,
) -> DataFrame:
    """Match each field in every labelled document, flagging whether it ``is_present`` and the match ``is_correct``.

    Each field also gets a placeholder row with a null ``doc_id``, so per-field counts exist even with no documents.
    """
    field_col = F.explode(F.lit(list(fields))).alias("field")
    rows = labelled.selectExpr(
        "doc_id",
        "sample_id AS row_idx",
        "field_name",
        "lower(actual_field_name) AS actual",
    )
    sliced = slices(
        rows,
        (*CANDIDATE_LABEL_COLUMNS, "actual"),
        F.collect_set("actual").alias("actuals"),
    ).select("*", field_col)
    is_present = F.expr("bool_or(array_contains(actuals, field)) AS is_present")
    matches = (
        score(sliced, rates)
        .groupBy(*REQUEST_KEY)
        .agg(best_match(thresholds).alias("match"), is_present)
    )
    evaluated = matches.selectExpr(
        *REQUEST_KEY, "match.*", "is_present", "match.best.actual = field AS is_correct"
    )
    placeholders = labelled.sparkSession.range(0, 1, numPartitions=1).select(field_col)
    return evaluated.drop("best").unionByName(placeholders, allowMissingColumns=True)


def compute_accuracy_metrics(matches: DataFrame) -> DataFrame:
    """Compute per-field outcome counts, precision and recall from the output of ``match_labelled``."""
    counts = matches.groupBy("field").agg(
        F.expr("count(doc_id) AS n_documents"),
        F.expr("count_if(is_present) AS n_present"),
        *(
            F.expr(f"count_if(outcome = '{outcome}') AS n_{outcome}")
            for outcome in ("matched", "absent", "ambiguous")
        ),
        F.expr("count_if(outcome = 'matched' AND is_correct) AS n_correct"),
    )
    return counts.selectExpr(
        "*",
        "try_divide(n_correct, n_matched) AS match_precision",
        "try_divide(n_correct, n_present) AS match_recall",
    )


def sweep_thresholds(matches: DataFrame, grid: Sequence[Thresholds]) -> DataFrame:
    """Compute the F1 score of the ``match_labelled`` output for each threshold pair.

    The best candidate does not depend on the thresholds, so matching is not rerun.
    """
    threshold_pairs = explode_records(
        {"likelihood_threshold": pair.likelihood, "posterior_threshold": pair.posterior}
        for pair in grid
    )
    is_matched = (
        "likelihood >= likelihood_threshold AND posterior >= posterior_threshold"
    )
    counts = (
        matches.select("*", threshold_pairs)
        .groupBy("likelihood_threshold", "posterior_threshold")
        .agg(
            F.expr("count_if(is_present) AS n_present"),
            F.expr(f"count_if({is_matched}) AS n_matched"),
            F.expr(f"count_if({is_matched} AND is_correct) AS n_correct"),
        )
    )
    return counts.withColumn(
        "f1", F.expr("coalesce(try_divide(2 * n_correct, n_matched + n_present), 0)")
    )


def compute_calibration(labelled: DataFrame) -> DataFrame:
    """Compute the share of rows that are real fields, and their mean edit distance, per label confidence bucket.

    Buckets are 0.1 wide. Rows with a null or out-of-range confidence get ``band`` -1.
    """
    confidence_bucket = F.expr(
        "IF(field_name_conf BETWEEN 0 AND 1, least(int(floor(field_name_conf * 10)), 9), -1) AS band"
    )
    return labelled.groupBy(confidence_bucket).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"count_if({IS_PAIR_SQL}) AS n_pairs"),
        F.expr(f"count_if({IS_PAIR_SQL}) / count(*) AS real_share"),
        F.expr(
            f"avg(IF({IS_PAIR_SQL}, levenshtein(lower(field_name), lower(actual_field_name)), NULL)) AS mean_distance"
        ),
    )
