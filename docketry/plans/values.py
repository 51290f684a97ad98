"""Jobs that serve calls to extractors: pull a value out of a matched text and check it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.replies import REPLY_COLUMNS, failed_checks
from docketry.functions.text import first_number, has_expected_decimals, parse_number
from docketry.operators import replies, weights
from docketry.operators.relational import evaluate_once
from docketry.operators.validation import CALL_SPEC
from docketry.plans import stages
from docketry.plugins import delivery_date, unit_check
from docketry.run import Run
from docketry.schemas import (
    CALL_OUTCOME,
    EXTRACTOR_CALLS,
    EXTRACTOR_REPLIES,
    OCR_FIELDS,
    REFERENCE_WEIGHTS,
)
from docketry.settings import WEIGHT_EXTRACTOR, Settings
from docketry.storage import materialize

WEIGHT_INPUTS = (EXTRACTOR_CALLS, REFERENCE_WEIGHTS)
REPLY_INPUTS = (EXTRACTOR_CALLS, EXTRACTOR_REPLIES)


def get_extracted_weights(run: Run) -> DataFrame:
    """The ``call_id`` and ``value`` of each valid call to the weight extractor whose text holds a number."""
    calls = stages.validate_weight_calls(run.read(EXTRACTOR_CALLS)).where(
        "reason IS NULL"
    )
    return (
        calls.select(
            "call_id", evaluate_once(first_number("value_string")).alias("value")
        )
        .dropna()
        .distinct()
    )


def _publish_replies(run: Run, answered: DataFrame) -> DataFrame:
    answered = materialize(replies.with_reply_json(answered))
    stages.store_replies(run, answered)
    return answered


def extract_total_weight(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Pull the number out of each text sent to the weight extractor, flag implausible ones, and store the replies."""
    run = Run(spark, data_dir, settings, reads=WEIGHT_INPUTS)
    calls = stages.validate_weight_calls(run.read(EXTRACTOR_CALLS)).distinct()
    answered = _publish_replies(
        run, stages.load_extractors(run).reply(calls, run.settings.timeout_seconds)
    )
    return answered.selectExpr(
        "call_id",
        "IF(reason IS NULL, coalesce(error_type, 'ok'), 'rejected') AS status",
        "IF(reason IS NULL, value, NULL) AS value",
        "IF(reason IS NULL, extreme_value_check, NULL) AS extreme_value_check",
        "IF(reason IS NULL, decimal_place_check, NULL) AS decimal_place_check",
    )


def extract_numbers(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Pull the first number out of every OCR value and check its decimal places."""
    run = Run(spark, data_dir, settings, reads=[OCR_FIELDS])
    values = (
        run.read(OCR_FIELDS)
        .select("doc_id", "row_idx", first_number("field_value").alias("value"))
        .distinct()
    )
    return values.withColumn("number", parse_number(F.col("value"))).withColumns(
        {
            "number": F.when(weights.is_finite("number"), F.col("number")),
            "decimal_place_check": has_expected_decimals("value"),
        }
    )


def weight_tail_probability(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Say exactly how far out each extracted weight lies among all reference weights."""
    run = Run(spark, data_dir, settings, reads=WEIGHT_INPUTS)
    values = materialize(get_extracted_weights(run))
    return weights.with_tail_probability(
        values, run.read(REFERENCE_WEIGHTS), spread_by="call_id"
    )


def approx_extreme_check(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Flag extreme weights against a pass band that is sketched in a single pass over the reference weights."""
    run = Run(spark, data_dir, settings, reads=WEIGHT_INPUTS)
    band = weights.approximate_pass_band(run.read(REFERENCE_WEIGHTS))
    check = band.admits(parse_number(F.col("value"))).alias("extreme_value_check")
    return get_extracted_weights(run).select("call_id", "value", *band.columns(), check)


def custom_checks(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Run every named check on the extracted weights: the shipped two, ``unitCheck`` and those of further plugins."""
    run = Run(spark, data_dir, settings, reads=WEIGHT_INPUTS)
    calls = stages.validate_weight_calls(run.read(EXTRACTOR_CALLS)).where(
        "reason IS NULL"
    )
    texts = calls.select("call_id", "extractor", "value_string").distinct()
    answered = stages.load_extractors(run, unit_check.__name__).reply(
        texts, run.settings.timeout_seconds
    )
    return (
        answered.where("success")
        .withColumn("is_flagged", F.expr("array_contains(map_values(checks), false)"))
        .select(
            "call_id",
            F.explode_outer("checks").alias("check_name", "passed"),
            "value",
            "is_flagged",
        )
        .select("call_id", "check_name", "value", "passed", "is_flagged")
    )


def reply_timeout(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Settle each call to an outside extractor with its last reply within the timeout, or with a timeout error."""
    run = Run(spark, data_dir, settings, reads=REPLY_INPUTS)
    calls = replies.filter_external_calls(run.read(EXTRACTOR_CALLS))
    settled = replies.resolve_calls(
        calls, run.read(EXTRACTOR_REPLIES), run.settings.timeout_seconds
    )
    return settled.select(*CALL_OUTCOME)


def dispatch_extractors(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Answer each call by the extractor it names: the shipped one, one from a plugin, or an outside service.

    ``deliveryDate`` comes from a plugin. All replies are stored in the one common form.
    """
    run = Run(spark, data_dir, settings, reads=[*REPLY_INPUTS, REFERENCE_WEIGHTS])
    extractors = stages.load_extractors(run, delivery_date.__name__)
    timeout = run.settings.timeout_seconds
    route = (
        F.when(F.isnotnull("reason"), "rejected")
        .when(F.col("extractor") == WEIGHT_EXTRACTOR, "shipped")
        .when(F.col("extractor").isin(extractors.names), "user")
        .otherwise("outside")
    )
    calls = (
        run.read(EXTRACTOR_CALLS)
        .withColumn("reason", CALL_SPEC.first_complaint())
        .withColumn("route", route)
    )

    def on(*routes: str) -> DataFrame:
        return calls.where(F.col("route").isin(*routes))

    inside = extractors.reply(on("shipped", "user").distinct(), timeout)
    outside = replies.resolve_calls(on("outside"), run.read(EXTRACTOR_REPLIES), timeout)
    kept = (*calls.columns, *REPLY_COLUMNS)
    answered = inside.select(*kept).union(outside.select(*kept))
    answered = answered.unionByName(on("rejected").distinct(), allowMissingColumns=True)
    n_failed_checks = F.when(F.col("success"), F.size(failed_checks())).alias(
        "n_failed_checks"
    )
    return _publish_replies(run, answered).select(
        "call_id", "route", "success", "error_type", "value", n_failed_checks
    )


def extractor_latency(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Estimate how long each outside extractor takes to reply, to choose the timeout."""
    run = Run(spark, data_dir, settings, reads=REPLY_INPUTS)
    calls = replies.filter_external_calls(run.read(EXTRACTOR_CALLS))
    delays = replies.compute_reply_delays(calls, run.read(EXTRACTOR_REPLIES))
    return replies.summarize_latency(delays, run.settings.timeout_seconds)
