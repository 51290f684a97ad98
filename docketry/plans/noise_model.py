"""Jobs that fit and evaluate the OCR noise model and tune the matcher on hand-labelled documents."""

from itertools import product

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from docketry.functions.edits import EDIT_COUNT_FIELDS, EDIT_OPERATIONS
from docketry.operators import evaluation, hand_labels, matching, noise
from docketry.operators.matching import REQUEST_KEY
from docketry.plans.field_matching import MATCH_INPUTS, get_current_requests
from docketry.run import Run
from docketry.schemas import (
    AUDITED_LABELS,
    CLEAN_LABELS,
    LABELLED_FIELDS,
    NOISE_TOTALS,
    OCR_FIELDS,
    quarantine_of,
)
from docketry.settings import TOTAL_WEIGHT, NoiseRates, Settings, Thresholds
from docketry.storage import materialize

EVALUATED_FIELDS = (TOTAL_WEIGHT, "net weight", "ticket no", "date")
THRESHOLD_GRID = [
    Thresholds(*pair)
    for pair in product((0.001, 0.01, 0.02, 0.05, 0.1), (0.6, 0.7, 0.8, 0.9))
]
RATE_PERCENTS = (25, 50, 100, 200, 400)

_N_FOLDS = 5
_N_RESAMPLES = 400
_ADAPTATION_STEPS = 10
_MIN_ADAPTATION_LIKELIHOOD = 0.001


def store_rates(run: Run, totals: Row) -> NoiseRates:
    """Compute rates from pair totals and write them to a settings file. Keep the current rates if there are no pairs."""
    rates = noise.rates_from_totals(totals) or run.settings.rates
    run.store_setting("rates", rates)
    return rates


def audit_hand_labels(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Audit the hand labels before fitting: flag copy-pasted rows and missing, conflicting or unnormalized labels.

    Rows with the same OCR label vote on its true field name. Usable rows are written with normalized labels to
    ``clean_labels``, which any job can read as ``labelled_fields`` using the ``stored`` format. The rest are
    quarantined with the consensus label and their verdict as the reason. New rows can change the consensus, so each
    audit overwrites both tables.
    """
    run = Run(spark, data_dir, settings, reads=[LABELLED_FIELDS])
    audited = materialize(hand_labels.audit_labels(run.read(LABELLED_FIELDS)))
    is_usable = F.col("verdict").isin(*hand_labels.USABLE_VERDICTS)
    clean_labels = audited.where(is_usable).withColumn(
        "actual_field_name", F.col("tidy_label")
    )
    rejected_labels = audited.where(~is_usable).withColumnRenamed("verdict", "reason")
    run.together(
        lambda: run.stored(CLEAN_LABELS).replace(clean_labels),
        lambda: run.stored(quarantine_of(AUDITED_LABELS)).replace(rejected_labels),
    )
    return audited.select("sample_id", "tidy_label", "n_votes", "consensus", "verdict")


def edit_operations(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Split the edit distance from each true label to its OCR text into insertions, deletions and replacements."""
    run = Run(spark, data_dir, settings, reads=[LABELLED_FIELDS])
    label_columns = ("field_name", "actual_field_name")
    pairs = run.read(LABELLED_FIELDS).select(*label_columns).dropna().distinct()
    return noise.with_edit_counts(pairs).selectExpr(
        *label_columns, "n_ins + n_del + n_rep AS distance", *EDIT_COUNT_FIELDS
    )


def character_confusions(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Count OCR deletions, insertions and replacements per character. The noise model treats all characters equally."""
    run = Run(spark, data_dir, settings, reads=[LABELLED_FIELDS])
    return noise.count_character_confusions(run.read(LABELLED_FIELDS))


def fit_noise_rates(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Fit the insertion, deletion and replacement rates on hand labels and write them to a settings file."""
    run = Run(spark, data_dir, settings, reads=[LABELLED_FIELDS])
    totals = run.stored(NOISE_TOTALS)
    totals.replace(
        noise.count_distinct_pairs(run.read(LABELLED_FIELDS)).agg(
            *noise.pair_total_aggregates()
        )
    )
    store_rates(run, totals.read().first())
    return noise.unpivot_rates_by_operation(totals.read())


def noise_rates_by_field(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Fit noise rates per true field name to identify the fields with the highest OCR error rates."""
    run = Run(spark, data_dir, settings, reads=[LABELLED_FIELDS])
    totals = noise.aggregate_totals_by_field(
        noise.count_distinct_pairs(run.read(LABELLED_FIELDS))
    )
    rate_exprs = (
        f"n_{operation} / n_chars AS {operation}_per_char"
        for operation in EDIT_OPERATIONS
    )
    return totals.selectExpr("field", "n_pairs", "n_exact", "n_chars", *rate_exprs)


def noise_log_likelihood(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Compute the log-likelihood of the hand labels under the current noise rates and scaled versions of them."""
    run = Run(spark, data_dir, settings, reads=[LABELLED_FIELDS])
    return noise.compute_log_likelihoods(
        noise.count_distinct_pairs(run.read(LABELLED_FIELDS)),
        run.settings.rates,
        RATE_PERCENTS,
    )


def noise_model_fit_check(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Test the Poisson assumption by comparing the observed edit count distribution with the fitted model's."""
    run = Run(spark, data_dir, settings, reads=[LABELLED_FIELDS])
    return noise.compare_edit_distributions(
        noise.count_distinct_pairs(run.read(LABELLED_FIELDS))
    )


def cross_validate_noise_rates(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Compare refitted rates with the current rates using five-fold cross-validation, split by document."""
    run = Run(spark, data_dir, settings, reads=[LABELLED_FIELDS])
    return noise.cross_validate(run.read(LABELLED_FIELDS), run.settings.rates, _N_FOLDS)


def noise_rate_uncertainty(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Estimate the fitted rates' uncertainty by bootstrapping documents, to decide whether more labels are needed."""
    run = Run(spark, data_dir, settings, reads=[LABELLED_FIELDS])
    return noise.bootstrap_rates(run.read(LABELLED_FIELDS), _N_RESAMPLES)


def adapt_noise_rates(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Iteratively re-estimate the noise rates from the total weight labels of unlabelled documents."""
    run = Run(spark, data_dir, settings, reads=[OCR_FIELDS])
    ocr_rows = run.read(OCR_FIELDS)
    return noise.adapt_rates(
        ocr_rows,
        TOTAL_WEIGHT,
        run.settings.rates,
        _MIN_ADAPTATION_LIKELIHOOD,
        _ADAPTATION_STEPS,
    )


def refit_and_rematch(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Rerun matching with refitted rates and flag the requests whose match changes. Stores the rates and matches."""
    run = Run(spark, data_dir, settings, reads=[LABELLED_FIELDS, *MATCH_INPUTS])
    fitted_rates = store_rates(
        run,
        noise.count_distinct_pairs(run.read(LABELLED_FIELDS))
        .agg(*noise.pair_total_aggregates())
        .first(),
    )
    requests = get_current_requests(run).select(*REQUEST_KEY)
    ocr_rows = run.read(OCR_FIELDS)
    matches = matching.compare_models(
        requests, ocr_rows, run.settings.thresholds, run.settings.rates, fitted_rates
    ).selectExpr(
        *REQUEST_KEY,
        "old.outcome AS old_outcome",
        "outcome",
        "outcome != old.outcome OR (outcome = 'matched' AND row_idx != old.best.row_idx) AS changed",
        "likelihood",
        "posterior",
        "value_string",
    )
    return run.store_report("refitted_matches", matches)


def match_accuracy(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Measure the matcher's precision and recall on four common fields against the hand labels."""
    run = Run(spark, data_dir, settings, reads=[LABELLED_FIELDS])
    rates = run.settings.rates
    thresholds = run.settings.thresholds
    matches = evaluation.match_labelled(
        run.read(LABELLED_FIELDS), EVALUATED_FIELDS, rates, thresholds
    )
    return evaluation.compute_accuracy_metrics(matches)


def threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Grid-search both thresholds by total weight F1 and store the best pair as settings. Ties go to the strictest."""
    run = Run(spark, data_dir, settings, reads=[LABELLED_FIELDS])
    rates = run.settings.rates
    thresholds = run.settings.thresholds
    matches = evaluation.match_labelled(
        run.read(LABELLED_FIELDS), [TOTAL_WEIGHT], rates, thresholds
    )
    scores = run.store_report(
        "threshold_scores", evaluation.sweep_thresholds(matches, THRESHOLD_GRID)
    )

    threshold_pair = F.struct("likelihood_threshold", "posterior_threshold")
    best = Thresholds(
        *scores.agg(F.max_by(threshold_pair, F.struct("f1", threshold_pair))).first()[0]
    )
    run.store_setting("thresholds", best)
    is_best = (F.col("likelihood_threshold") == best.likelihood) & (
        F.col("posterior_threshold") == best.posterior
    )
    return scores.withColumn("is_best", is_best)


def confidence_calibration(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Measure how well OCR confidence, which the matcher ignores, predicts that a label is real and read correctly."""
    run = Run(spark, data_dir, settings, reads=[LABELLED_FIELDS])
    return evaluation.compute_calibration(run.read(LABELLED_FIELDS))
