"""Jobs that analyse and refresh the reference weights, and validate extracted weights against them."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from docketry.functions.instants import utc_date
from docketry.functions.probability import from_log
from docketry.functions.text import parse_number
from docketry.operators import mixture, results, weights
from docketry.operators.mixture import Mixture
from docketry.operators.relational import get_latest_records, create_small_dataframe
from docketry.operators.results import VERSION_ORDER
from docketry.plans.values import WEIGHT_INPUTS, get_extracted_weights
from docketry.run import Run
from docketry.schemas import (
    ACCUMULATED_WEIGHTS,
    REFERENCE_WEIGHTS,
    RESULT_FILES,
    RESULTS,
    WEIGHT_MIXTURE,
)
from docketry.settings import Settings
from docketry.storage import materialize

_MIXTURE_PARAMS_SCHEMA = ", ".join(f"{name} array<double>" for name in Mixture._fields)


def weight_pass_band(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return the exact range of weights that pass the extreme value check."""
    ctx = Run(spark, data_dir, settings, reads=[REFERENCE_WEIGHTS])
    return weights.summarize_pass_band(ctx.read(REFERENCE_WEIGHTS)).drop("mean")


def weight_histogram(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return the density histogram of the reference weights in 100 equal-width bins."""
    reference_df = Run(spark, data_dir, settings, reads=[REFERENCE_WEIGHTS]).read(
        REFERENCE_WEIGHTS
    )
    return weights.compute_histogram(reference_df, weights.compute_bins(reference_df))


def weight_normal_fit(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Fit a single normal distribution to the reference weights as a baseline for more complex models."""
    ctx = Run(spark, data_dir, settings, reads=[REFERENCE_WEIGHTS])
    return weights.fit_normal(ctx.read(REFERENCE_WEIGHTS))


def study_weight_distribution(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Store the weight histogram, the fitted model parameters, and the fitted and observed density curves.

    The model maximises the share-weighted log-likelihood of three normal components. The optimum for each component is
    the single normal fit, so no numerical optimisation is needed; ``fit_weight_mixture`` fits a true mixture.
    """
    ctx = Run(spark, data_dir, settings, reads=[REFERENCE_WEIGHTS])
    reference_df = ctx.read(REFERENCE_WEIGHTS)
    bins = weights.compute_bins(reference_df)
    histogram_df, fit = ctx.together(
        lambda: ctx.store_report(
            "weight_study/histogram", weights.compute_histogram(reference_df, bins)
        ),
        lambda: ctx.store_report(
            "weight_study/parameters", weights.fit_normal(reference_df)
        ).first(),
    )
    return ctx.store_report(
        "weight_study/curve",
        weights.compute_density_curves(histogram_df, bins, fit.mean, fit.stddev),
    )


def mixture_objective(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Convert ``raw_mixture`` to means, standard deviations and shares, and score it on the reference weights."""
    ctx = Run(spark, data_dir, settings, reads=[REFERENCE_WEIGHTS])
    return mixture.compute_objective_terms(
        ctx.read(REFERENCE_WEIGHTS), Mixture.from_raw(ctx.settings.raw_mixture)
    )


def fit_weight_mixture(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Fit and store a three-component Gaussian mixture for light, medium and heavy loads.

    With fewer than three distinct weights, no mixture is fitted and downstream jobs return no rows.
    """
    return _fit_and_store(Run(spark, data_dir, settings, reads=[REFERENCE_WEIGHTS]))


def _fit_and_store(ctx: Run) -> DataFrame:
    fit = mixture.fit_mixture(ctx.read(REFERENCE_WEIGHTS))
    components = fit.mixture.components() if fit else []
    rows = [
        (index, *component, fit.n_weights, fit.score)
        for index, component in enumerate(components)
    ]
    table = ctx.stored(WEIGHT_MIXTURE)
    table.replace(create_small_dataframe(ctx.spark, rows, WEIGHT_MIXTURE.ddl))
    return table.read()


def _mixture_from_components(components: list[Row]) -> Mixture | None:
    return Mixture.from_rows(components) if components else None


def mixture_density_curve(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Fit and store the mixture for the current reference weights, and return its density curve."""
    model = _mixture_from_components(
        fit_weight_mixture(spark, data_dir, settings).collect()
    )
    if model is None:
        return create_small_dataframe(
            spark, [], f"point int, x double, density double, {_MIXTURE_PARAMS_SCHEMA}"
        )
    density = from_log(model.log_density(F.col("x"))).alias("density")
    return weights.build_curve_grid(spark).select(
        "point", "x", density, *model.columns()
    )


def score_weight_likelihood(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Compute each extracted weight's likelihood and load class under the stored mixture, fitting one if missing."""
    ctx = Run(spark, data_dir, settings, reads=WEIGHT_INPUTS)
    model = _mixture_from_components(
        ctx.stored(WEIGHT_MIXTURE).read().collect() or _fit_and_store(ctx).collect()
    )
    if model is None:
        score_schema = "log_density double, component int, membership double"
        return create_small_dataframe(
            spark,
            [],
            f"call_id bigint, value string, {score_schema}, {_MIXTURE_PARAMS_SCHEMA}",
        )
    scored_df = mixture.with_load_class(
        get_extracted_weights(ctx), parse_number(F.col("value")), model
    )
    return scored_df.select("*", *model.columns())


def recheck_stored_weights(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Rerun the extreme value check on the latest results with the current reference weights, and update changed flags.

    Each document's latest result is selected from the result files and the stored ``results`` table. Changes are
    upserted into that table as new versions, so the job is idempotent and the ticket load picks them up.
    """
    ctx = Run(spark, data_dir, settings, reads=[RESULT_FILES, REFERENCE_WEIGHTS])
    pass_band = weights.compute_pass_band(ctx.read(REFERENCE_WEIGHTS))
    table = ctx.stored(RESULTS)
    input_df = ctx.read(RESULT_FILES).withColumns(
        {**results.version_columns(*VERSION_ORDER), "is_stored": F.lit(False)}
    )
    stored_df = (
        table.read()
        .drop("doc_id", "fields", "is_amended")
        .withColumn("is_stored", F.lit(True))
    )
    valid_df = results.validate_result_files(input_df.unionByName(stored_df)).where(
        "reason IS NULL"
    )
    rechecked_df = results.recheck_weights(
        get_latest_records(valid_df, ["doc_id"], (*VERSION_ORDER, "is_stored")),
        pass_band,
    )
    check_columns = ("value", "old_check", "new_check", "changed")
    rechecked_df = materialize(rechecked_df.select(*RESULTS.columns, *check_columns))
    table.upsert(rechecked_df.where("changed"))
    return rechecked_df.select("doc_id", *check_columns)


def detect_weight_drift(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Detect daily drift between the extracted ticket weights and the reference weights.

    Each document's latest total weight is grouped by the UTC date of its result. A day is flagged if the exact
    Kolmogorov-Smirnov distance between its weights and the reference weights is significant at the 5% level.
    """
    ctx = Run(spark, data_dir, settings, reads=[RESULT_FILES, REFERENCE_WEIGHTS])
    weights_df = results.get_numeric_weights(
        results.get_latest_results(ctx.read(RESULT_FILES))
    )
    dated_df = weights_df.select(
        "doc_id",
        utc_date("written_ts").alias("result_date"),
        F.col("value").cast("double").alias("x"),
    )
    return weights.compute_drift(
        dated_df, ctx.read(REFERENCE_WEIGHTS), "result_date", spread_by="doc_id"
    )


def refresh_reference_weights(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Add trusted weights from completed documents to the reference weights, and return the pass band before and after.

    The stored table is seeded with the input weights on the first run, and holds at most one weight per document.
    """
    ctx = Run(spark, data_dir, settings, reads=[RESULT_FILES, REFERENCE_WEIGHTS])
    reference_df = ctx.read(REFERENCE_WEIGHTS)
    table = ctx.stored(ACCUMULATED_WEIGHTS)

    def upsert_weights() -> DataFrame:
        latest_df = results.with_total_weight(
            results.get_latest_results(ctx.read(RESULT_FILES))
        )
        trusted_df = latest_df.selectExpr("doc_id", "trusted_weight AS weight").dropna()
        if table.exists():
            stored_df = table.read()
            unmatched_df = stored_df.where("doc_id IS NOT NULL").join(
                trusted_df, "doc_id", "left_anti"
            )
            retained_df = stored_df.where("doc_id IS NULL").unionByName(unmatched_df)
        else:
            retained_df = reference_df
        table.replace(trusted_df.unionByName(retained_df, allowMissingColumns=True))
        return table.read()

    before_df, after_df = ctx.together(
        lambda: weights.summarize_pass_band(reference_df),
        lambda: weights.summarize_pass_band(upsert_weights()),
    )
    metric_columns = ("n_weights", "low", "high", "mean")
    return before_df.selectExpr("'before' AS state", *metric_columns).union(
        after_df.selectExpr("'after'", *metric_columns)
    )
