"""Jobs that match requested fields to OCR labels and report match diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.edits import edit_counts
from docketry.functions.probability import from_log, noise_log_likelihood
from docketry.functions.text import first_number
from docketry.indexes.mirrors import BucketedOcrTable
from docketry.operators import matching
from docketry.operators.matching import CANDIDATE_COLUMNS, REQUEST_KEY
from docketry.run import Run
from docketry.schemas import OCR_FIELDS, TASK_REQUESTS
from docketry.settings import TOTAL_WEIGHT, Settings

MATCH_INPUTS = (TASK_REQUESTS, OCR_FIELDS)

_SCORE_COLUMNS = ("likelihood", "posterior")
_MATCH_COLUMNS = ("row_idx", "value_string")
_POSTERIOR_TOLERANCE = 0.01
_N_REVIEW_CANDIDATES = 3


def get_current_requests(ctx: Run, queue: str = "match") -> DataFrame:
    """Return the fields requested by each document's latest valid task on ``queue``."""
    return matching.explode_requests(
        matching.get_latest_valid_tasks(
            matching.validate_tasks(ctx.read(TASK_REQUESTS), queue)
        )
    )


def _load_requests_and_rows(ctx: Run) -> tuple[DataFrame, DataFrame]:
    return get_current_requests(ctx).select(*REQUEST_KEY), BucketedOcrTable(ctx).read()


def requested_fields(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return the fields currently requested for each document on the match queue, with their extractors."""
    ctx = Run(spark, data_dir, settings, reads=[TASK_REQUESTS])
    return get_current_requests(ctx).select(
        *REQUEST_KEY, "extractor", "field_pos", "task_id"
    )


def label_likelihoods(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Compute the noise model likelihood of each distinct (requested field, OCR label) pair that shares a document."""
    ctx = Run(spark, data_dir, settings, reads=MATCH_INPUTS)
    request_slices = matching.join_requests_to_slices(
        *_load_requests_and_rows(ctx), identity=["field_name"]
    )
    pairs = (
        request_slices.select("field", F.inline("candidates"))
        .selectExpr("field", "lower(field_name) AS label")
        .distinct()
    )
    likelihood = from_log(
        noise_log_likelihood(F.col("edits"), ctx.settings.rates)
    ).alias("likelihood")
    return pairs.withColumn("edits", edit_counts("label", "field")).select(
        "field", "label", "edits.*", likelihood
    )


def candidate_posteriors(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Compute the posterior probability that each OCR row matches each field requested for its document."""
    ctx = Run(spark, data_dir, settings, reads=MATCH_INPUTS)
    request_slices = matching.join_requests_to_slices(
        *_load_requests_and_rows(ctx), identity=matching.CANDIDATE_LABEL_COLUMNS
    )
    return matching.compute_posteriors(
        matching.score(request_slices, ctx.settings.rates)
    )


def match_fields(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Select the best OCR row for each requested field, or mark the field as absent or ambiguous."""
    ctx = Run(spark, data_dir, settings, reads=MATCH_INPUTS)
    matches = matching.match_requests(
        *_load_requests_and_rows(ctx), ctx.settings.rates, ctx.settings.thresholds
    )
    return matches.select(*REQUEST_KEY, "outcome", *_SCORE_COLUMNS, *_MATCH_COLUMNS)


def match_fields_per_char(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Match fields with noise rates scaled by field name length, and include the fixed-rate outcome for comparison."""
    ctx = Run(spark, data_dir, settings, reads=MATCH_INPUTS)
    rates = ctx.settings.rates
    thresholds = ctx.settings.thresholds
    matches = matching.compare_models(
        *_load_requests_and_rows(ctx),
        thresholds,
        rates,
        rates,
        matching.field_length_scale(),
    )
    return matches.select(
        *REQUEST_KEY,
        "outcome",
        F.col("old.outcome").alias("fixed_outcome"),
        *_SCORE_COLUMNS,
        *_MATCH_COLUMNS,
    )


def match_fields_approx(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Match fields, pruning dissimilar labels before alignment. The best match is exact; its posterior is within 0.01."""
    ctx = Run(spark, data_dir, settings, reads=MATCH_INPUTS)
    rates = ctx.settings.rates
    thresholds = ctx.settings.thresholds
    matches = matching.match_requests_pruned(
        *_load_requests_and_rows(ctx), rates, thresholds, _POSTERIOR_TOLERANCE
    )
    return matches.withColumn("found", F.expr("outcome != 'absent'")).selectExpr(
        *REQUEST_KEY,
        "found",
        "IF(found, best.row_idx, NULL) AS row_idx",
        "IF(found, best.field_value, NULL) AS value_string",
        "IF(found, posterior, NULL) AS posterior",
        "outcome",
    )


def review_candidates(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return the three most probable rows for each unmatched field, for manual review."""
    ctx = Run(spark, data_dir, settings, reads=MATCH_INPUTS)
    scored = matching.score(
        matching.join_requests_to_slices(*_load_requests_and_rows(ctx)),
        ctx.settings.rates,
    )
    top_candidates = matching.get_top_candidates(
        scored, ctx.settings.thresholds, _N_REVIEW_CANDIDATES
    )
    return top_candidates.where("outcome != 'matched'").select(
        *REQUEST_KEY, "place", "outcome", *CANDIDATE_COLUMNS, *_SCORE_COLUMNS
    )


def near_miss_labels(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Report the closest labels for fields marked absent, to help tune thresholds and field names."""
    ctx = Run(spark, data_dir, settings, reads=MATCH_INPUTS)
    matches = matching.match_requests(
        *_load_requests_and_rows(ctx), ctx.settings.rates, ctx.settings.thresholds
    )
    return matching.find_near_misses(matches)


def guess_total_weight(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return each document's most probable total weight and its posterior, ignoring tasks and thresholds."""
    ctx = Run(spark, data_dir, settings, reads=[OCR_FIELDS])
    slices = matching.slices(ctx.read(OCR_FIELDS)).withColumn(
        "field", F.lit(TOTAL_WEIGHT)
    )
    scored = matching.score(slices, ctx.settings.rates)
    best_matches = matching.select_best_matches(
        scored, ["doc_id"], ctx.settings.thresholds
    ).where("likelihood > 0")
    value = first_number("best.field_value").alias("value")
    return best_matches.select(
        "doc_id", *(f"best.{name}" for name in CANDIDATE_COLUMNS), "posterior", value
    )
