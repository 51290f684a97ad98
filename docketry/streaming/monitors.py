"""Streaming jobs that maintain running aggregates. Each batch adds its counts to the stored totals exactly once."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.edits import EDIT_OPERATIONS
from docketry.functions.replies import NAME_ERROR, TIMEOUT_ERROR, VALUE_ERROR
from docketry.operators import noise, results
from docketry.plans.noise_model import store_rates
from docketry.run import Run
from docketry.schemas import (
    HOURLY_FAILURES,
    LABELLED_FIELDS,
    NOISE_TOTALS,
    RESULT_FILES,
)
from docketry.settings import Settings
from docketry.storage import materialize
from docketry.streaming.runner import Stream

_HOURLY_COUNT_CONDITIONS = {
    "n_fields": "true",
    "n_success": "success",
    "n_flagged": "success AND size(failed) > 0",
    "n_name_errors": f"NOT success AND error_type = '{NAME_ERROR}'",
    "n_value_errors": f"NOT success AND error_type = '{VALUE_ERROR}'",
    "n_timeouts": f"NOT success AND error_type = '{TIMEOUT_ERROR}'",
}


def stream_noise_rates(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Incrementally fit the noise rates to all manual labels, writing them to a settings file after each batch."""
    run = Run(spark, data_dir, settings, reads=[LABELLED_FIELDS])

    def process_batch(run: Run, labelled_fields: DataFrame) -> None:
        totals_table = run.stored(NOISE_TOTALS)
        batch_totals = noise.count_distinct_pairs(labelled_fields).agg(
            *noise.pair_total_aggregates()
        )
        totals_table.replace(
            batch_totals.unionByName(totals_table.read()).agg(
                *_sum_columns(NOISE_TOTALS.columns)
            )
        )
        store_rates(run, totals_table.read().first())

    stream = Stream(run, "noise_rates")
    stream.process(stream.read_once(LABELLED_FIELDS), process_batch)

    # The global aggregation returns one row even if no batch has been processed yet.
    rates = (
        noise.fitted_rate(operation).alias(f"{operation}_rate")
        for operation in EDIT_OPERATIONS
    )
    return (
        run.stored(NOISE_TOTALS)
        .read()
        .agg(*_sum_columns(NOISE_TOTALS.columns))
        .select("n_pairs", "n_chars", *rates)
    )


def stream_hourly_failures(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Count unmatched labels, unparseable values, timeouts and failed checks in incoming results, by UTC hour."""
    run = Run(spark, data_dir, settings, reads=[RESULT_FILES])

    def process_batch(run: Run, events: DataFrame) -> None:
        fields = results.explode_result_fields(results.get_readable_results(events))
        table = run.stored(HOURLY_FAILURES)
        count_exprs = (
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in _HOURLY_COUNT_CONDITIONS.items()
        )
        hourly_counts = fields.groupBy(F.window("written_ts", "1 hour")).agg(
            *count_exprs
        )
        batch_counts = materialize(
            hourly_counts.selectExpr(
                "window.start AS hour_start", *_HOURLY_COUNT_CONDITIONS
            )
        )
        stored_counts = table.read().join(batch_counts, "hour_start", "left_semi")
        table.upsert(
            batch_counts.unionByName(stored_counts)
            .groupBy("hour_start")
            .agg(*_sum_columns(_HOURLY_COUNT_CONDITIONS))
        )

    stream = Stream(run, "hourly_failures")
    stream.process(stream.read_once(RESULT_FILES), process_batch)
    return run.stored(HOURLY_FAILURES).read()


def _sum_columns(names: Iterable[str]) -> list[Column]:
    return [F.zeroifnull(F.sum(name)).alias(name) for name in names]
