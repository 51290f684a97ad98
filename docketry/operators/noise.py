"""Fit and evaluate the OCR noise model.

A pair is a hand-labelled row with both an observed and a true label, compared without normalization. Each of its three
edit counts is modelled as Poisson, with a mean proportional to the observed label's length. The maximum likelihood
rate per character is the total edit count divided by the total length, so fitting requires only sums.
"""

import math
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from docketry.functions.edits import (
    EDIT_COUNT_FIELDS,
    EDIT_OPERATIONS,
    alignment,
    edit_counts,
)
from docketry.functions.probability import (
    array_sum,
    log_factorial,
    noise_log_likelihood,
    xlogy,
    total,
)
from docketry.operators.matching import CANDIDATE_LABEL_COLUMNS, score, slices
from docketry.operators.relational import explode_records, create_small_dataframe
from docketry.settings import RATE_LABEL_LENGTH, NoiseRates
from docketry.storage import materialize

IS_PAIR_SQL = "field_name != '' AND actual_field_name != ''"

_ADAPTATION_STEP_SCHEMA = "iteration int, n_documents bigint, ins_rate double, del_rate double, rep_rate double, log_likelihood double"

# The goodness-of-fit check groups edit counts at or above this value into one bin.
_EDIT_COUNT_CAP = 3

# The Poisson(1) tail probability above this value is below the resolution of a 53-bit uniform draw.
_MAX_POISSON_DRAW = 17

# Beyond this precision, a distributed sum depends on task completion order.
_ROUNDING_DECIMALS = 12


def build_labelled_pairs(labelled: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per pair, with its edit counts, ``length`` and ``n`` = 1."""
    pairs = labelled.where(IS_PAIR_SQL).selectExpr(
        "field_name", "actual_field_name", *extra_columns, "1L AS n"
    )
    return with_edit_counts(pairs)


def count_distinct_pairs(labelled: DataFrame) -> DataFrame:
    """Build pairs like ``build_labelled_pairs``, but deduplicate before alignment and store the count in ``n``."""
    pair_counts = (
        labelled.where(IS_PAIR_SQL)
        .groupBy("field_name", "actual_field_name")
        .agg(F.count("*").alias("n"))
    )
    return with_edit_counts(pair_counts)


def with_edit_counts(labelled: DataFrame) -> DataFrame:
    """Add the three edit counts from the true label to the observed label, and the observed label's ``length``."""
    aligned = labelled.withColumn(
        "edits", edit_counts("field_name", "actual_field_name")
    )
    return aligned.selectExpr(
        "* EXCEPT (edits)", "edits.*", "length(field_name) AS length"
    )


def count_character_confusions(labelled: DataFrame) -> DataFrame:
    """Compute confusion counts and rates for true and observed characters, including deletions and insertions.

    Each true character appears in exactly one alignment step, so its step counts sum to its number of occurrences.
    """
    pair_counts = (
        labelled.where(IS_PAIR_SQL).groupBy("field_name", "actual_field_name").count()
    )
    alignment_steps = pair_counts.select(
        "count", F.inline(alignment("field_name", "actual_field_name"))
    )
    confusion_counts = materialize(
        alignment_steps.groupBy("true_char", "observed_char").agg(
            F.sum("count").alias("n_times")
        )
    )
    occurrences = confusion_counts.where("true_char != ''").selectExpr(
        "explode(array(true_char, '')) AS true_char", "n_times"
    )
    totals = occurrences.groupBy("true_char").agg(F.sum("n_times").alias("n_true"))
    return confusion_counts.join(totals, "true_char").withColumn(
        "rate", F.expr("n_times / n_true")
    )


def pair_total_aggregates() -> list[Column]:
    """Return the aggregates needed to fit rates: ``n_pairs``, ``n_chars`` and the three edit count totals."""
    sum_terms = {
        "n_pairs": "n",
        "n_chars": "n * length",
        **{count_col: f"n * {count_col}" for count_col in EDIT_COUNT_FIELDS},
    }
    return [
        F.expr(f"coalesce(sum({term}), 0) AS {name}")
        for name, term in sum_terms.items()
    ]


def fitted_rate(operation: str) -> Column:
    """Compute an operation's rate from the ``pair_total_aggregates`` columns, or null if there are no pairs."""
    return F.expr(f"try_divide(n_{operation}, n_chars) * {RATE_LABEL_LENGTH}")


def rates_from_totals(totals: Row) -> NoiseRates | None:
    """Compute noise rates from a row of ``pair_total_aggregates``, or return None if there are no pairs."""
    if not totals.n_chars:
        return None
    return NoiseRates(
        *(
            totals[count_col] / totals.n_chars * RATE_LABEL_LENGTH
            for count_col in EDIT_COUNT_FIELDS
        )
    )


def unpivot_rates_by_operation(totals: DataFrame) -> DataFrame:
    """Unpivot a row of ``pair_total_aggregates`` into one row per edit operation."""
    return totals.select(
        explode_records(
            {
                "operation": operation,
                "n_pairs": F.col("n_pairs"),
                "n_chars": F.col("n_chars"),
                "n_ops": F.col(f"n_{operation}"),
                "rate_per_char": F.try_divide(f"n_{operation}", "n_chars"),
                "rate": fitted_rate(operation),
            }
            for operation in EDIT_OPERATIONS
        )
    )


def aggregate_totals_by_field(pairs: DataFrame) -> DataFrame:
    """Compute ``pair_total_aggregates`` and the exact match count for each lowercased true field name."""
    n_exact = F.expr("sum(IF(n_ins + n_del + n_rep = 0, n, 0)) AS n_exact")
    return pairs.groupBy(F.lower("actual_field_name").alias("field")).agg(
        n_exact, *pair_total_aggregates()
    )


def _rate_independent_sums() -> list[Column]:
    """Return an aggregate per operation for the rate-independent part of the pairs' log-likelihood."""
    terms = {
        count_col: F.expr(f"{count_col} * ln(length)") - log_factorial(F.col(count_col))
        for count_col in EDIT_COUNT_FIELDS
    }
    return [
        F.zeroifnull(F.sum(F.col("n") * term)).alias(f"free_{count_col}")
        for count_col, term in terms.items()
    ]


def _log_likelihood(operation: str, rate: Column | float) -> Column:
    """Compute an operation's log-likelihood at ``rate`` using only the pair totals and rate-independent sums."""
    rate_per_char = F.lit(rate) / RATE_LABEL_LENGTH
    return (
        xlogy(F.col(f"n_{operation}"), rate_per_char)
        - rate_per_char * F.col("n_chars")
        + F.col(f"free_n_{operation}")
    )


def compute_log_likelihoods(
    pairs: DataFrame, rates: NoiseRates, rate_percents: Sequence[int]
) -> DataFrame:
    """Compute the pairs' per-operation and total log-likelihoods with ``rates`` scaled by each percentage."""
    totals_by_percent = pairs.agg(
        *pair_total_aggregates(), *_rate_independent_sums()
    ).withColumn("rate_percent", F.explode(F.lit(list(rate_percents))))
    log_likelihoods = {
        f"{operation}_part": _log_likelihood(
            operation, F.col("rate_percent") / 100 * rate
        )
        for operation, rate in zip(EDIT_OPERATIONS, rates, strict=True)
    }
    log_likelihoods["log_likelihood"] = total(log_likelihoods.values())
    return totals_by_percent.withColumns(log_likelihoods).select(
        "rate_percent", *log_likelihoods
    )


def compare_edit_distributions(pairs: DataFrame) -> DataFrame:
    """Compare observed and model-expected counts of pairs with 0, 1, 2 and 3+ edits for each operation."""
    histogram = materialize(
        pairs.groupBy("length", *EDIT_COUNT_FIELDS).agg(F.sum("n").alias("n"))
    )
    rates = (
        rates_from_totals(histogram.agg(*pair_total_aggregates()).first())
        or NoiseRates()
    )

    bins = []
    for operation, rate in zip(EDIT_OPERATIONS, rates, strict=True):
        mean_sql = f"({rate / RATE_LABEL_LENGTH}D * length)"
        probabilities = [
            f"exp(-{mean_sql}) * pow({mean_sql}, {k}) / {math.factorial(k)}"
            for k in range(_EDIT_COUNT_CAP)
        ]
        probabilities.append(
            f"greatest(-expm1(-{mean_sql}) - {' - '.join(probabilities[1:])}, 0)"
        )
        bins += [
            {
                "operation": operation,
                "n_edits": k,
                "n_observed": F.expr(
                    f"coalesce(sum(n) FILTER (WHERE least(n_{operation}, {_EDIT_COUNT_CAP}) = {k}), 0)"
                ),
                "n_expected": F.expr(f"coalesce(sum(n * {probability}), 0)"),
            }
            for k, probability in enumerate(probabilities)
        ]
    return histogram.select(explode_records(bins))


def cross_validate(
    labelled: DataFrame, baseline_rates: NoiseRates, n_folds: int
) -> DataFrame:
    """Run k-fold cross-validation grouped by document, scoring the fitted and baseline rates on each held-out fold.

    Folds are assigned by each document's minimum sample ID. Per-document sums are sufficient for both fitting and
    scoring, so the input is scanned once with no joins.
    """
    aligned = with_edit_counts(
        labelled.withColumn("n", F.expr(f"IF({IS_PAIR_SQL}, 1L, 0L)"))
    )
    doc_totals = aligned.groupBy("doc_id").agg(
        F.expr(f"int(pmod(min(sample_id), {n_folds})) AS own_fold"),
        *pair_total_aggregates(),
        *_rate_independent_sums(),
    )
    sum_columns = doc_totals.columns[2:]
    fold_totals = doc_totals.groupBy("own_fold").agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )

    def sum_training_folds(name: str) -> Column:
        return F.expr(f"sum(IF(own_fold = fold, 0, {name}))")

    splits = (
        fold_totals.withColumn("fold", F.explode(F.lit(list(range(n_folds)))))
        .groupBy("fold")
        .agg(
            sum_training_folds("n_pairs").alias("n_train"),
            *(
                (
                    F.try_divide(
                        sum_training_folds(f"n_{operation}"),
                        sum_training_folds("n_chars"),
                    )
                    * RATE_LABEL_LENGTH
                ).alias(f"{operation}_rate")
                for operation in EDIT_OPERATIONS
            ),
            *(
                F.expr(f"sum(IF(own_fold = fold, {name}, 0)) AS {name}")
                for name in sum_columns
            ),
        )
    )

    def mean_log_likelihood(rates: Iterable[Column | float]) -> Column:
        return total(map(_log_likelihood, EDIT_OPERATIONS, rates)) / F.col("n_pairs")

    fitted_rates = [F.col(f"{operation}_rate") for operation in EDIT_OPERATIONS]
    return splits.where("n_pairs > 0").select(
        "fold",
        "n_train",
        F.col("n_pairs").alias("n_test"),
        *fitted_rates,
        F.when(F.least(*fitted_rates) > 0, mean_log_likelihood(fitted_rates)).alias(
            "fitted_score"
        ),
        mean_log_likelihood(baseline_rates).alias("shipped_score"),
    )


def bootstrap_rates(labelled: DataFrame, n_resamples: int) -> DataFrame:
    """Estimate each rate with its standard error and 95% confidence interval using a document-level Poisson bootstrap.

    Each resample weights every document by a Poisson(1) draw. Draws are seeded by a hash of the document ID, so tasks
    need no coordination and the result is deterministic.
    """
    doc_totals = (
        build_labelled_pairs(labelled, "doc_id")
        .groupBy("doc_id")
        .agg(*pair_total_aggregates())
    )
    poisson_cdf = accumulate(
        math.exp(-1) / math.factorial(k) for k in range(_MAX_POISSON_DRAW)
    )
    poisson_cases_sql = " ".join(
        f"WHEN uniform < {cumulative_prob}D THEN {k}"
        for k, cumulative_prob in enumerate(poisson_cdf)
    )

    # Resample 0 is the original dataset.
    resamples = (
        doc_totals.withColumn("seed", F.xxhash64("doc_id"))
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(n_resamples))))
        .withColumn(
            "uniform",
            F.shiftrightunsigned(F.xxhash64("seed", "resample"), 11) / 2.0**53,
        )
        .withColumn(
            "draws",
            F.expr(
                f"CASE WHEN resample = 0 THEN 1 {poisson_cases_sql} ELSE {_MAX_POISSON_DRAW} END"
            ),
        )
        .groupBy("resample")
        .agg(
            F.sum("draws").alias("n_documents"),
            *(
                F.expr(f"sum(draws * {name}) AS {name}")
                for name in ("n_chars", *EDIT_COUNT_FIELDS)
            ),
        )
    )

    is_original = F.col("resample") == 0
    n_documents = F.zeroifnull(F.max(F.when(is_original, F.col("n_documents"))))
    summaries = []
    for operation in EDIT_OPERATIONS:
        resampled_rate = F.when(~is_original, fitted_rate(operation))
        uncertainty_stats = {
            "std_error": F.round(F.stddev(resampled_rate), _ROUNDING_DECIMALS),
            "low": F.percentile(resampled_rate, 0.025),
            "high": F.percentile(resampled_rate, 0.975),
        }
        summaries.append(
            {
                "operation": operation,
                "n_documents": n_documents,
                "rate": F.max(F.when(is_original, fitted_rate(operation))),
                **{
                    name: F.when(n_documents >= 2, stat)
                    for name, stat in uncertainty_stats.items()
                },
            }
        )
    return resamples.select(explode_records(summaries))


def adapt_rates(
    ocr_rows: DataFrame,
    field: str,
    initial_rates: NoiseRates,
    min_likelihood: float,
    n_steps: int,
) -> DataFrame:
    """Re-estimate rates from unlabelled data by expectation-maximisation, treating the row holding ``field`` as latent.

    Only documents whose best candidate meets ``min_likelihood`` at the initial rates are included.
    """
    profiles = materialize(
        _build_edit_profiles(ocr_rows, field, initial_rates).where(
            F.col("greatest") >= min_likelihood
        )
    )
    history, rates = [], initial_rates
    for iteration in range(n_steps + 1):
        n_documents, log_likelihood, *mean_counts = _run_e_step(profiles, rates)
        if not n_documents:
            break
        history.append((iteration, n_documents, *map(float, rates), log_likelihood))
        rates = NoiseRates(*mean_counts)
    return create_small_dataframe(
        ocr_rows.sparkSession, history, _ADAPTATION_STEP_SCHEMA
    )


def _build_edit_profiles(
    ocr_rows: DataFrame, field: str, rates: NoiseRates
) -> DataFrame:
    """Return each document's ``greatest`` likelihood and distinct edit count ``triples`` with rate-independent terms.

    The number of triples is bounded by label length rather than label count, so even a large document reduces to one
    small row and the EM iterations do not need to shuffle the profiles.
    """
    scored = score(
        slices(ocr_rows, CANDIDATE_LABEL_COLUMNS).withColumn("field", F.lit(field)),
        rates,
    )
    triple_counts = (
        scored.select("doc_id", F.inline("edits"))
        .groupBy("doc_id", *EDIT_COUNT_FIELDS)
        .count()
    )
    rate_independent_term = F.ln("count") - total(
        log_factorial(F.col(count_col)) for count_col in EDIT_COUNT_FIELDS
    )
    profiles = triple_counts.groupBy("doc_id").agg(
        F.exp(F.max(noise_log_likelihood(F.struct(*EDIT_COUNT_FIELDS), rates))).alias(
            "greatest"
        ),
        F.collect_list(
            F.struct(*EDIT_COUNT_FIELDS, rate_independent_term.alias("rate_free"))
        ).alias("triples"),
    )
    return profiles.drop("doc_id")


def _run_e_step(profiles: DataFrame, rates: NoiseRates) -> Row:
    """Return the document count, total log-likelihood and mean expected count of each edit operation."""

    def compute_mass(triple: Column) -> Column:
        terms = (
            xlogy(triple[count_col], F.lit(rate))
            for count_col, rate in zip(EDIT_COUNT_FIELDS, rates, strict=True)
        )
        return F.exp(triple["rate_free"] + total(terms) - sum(rates))

    weighted_counts = (
        array_sum(f"zip_with(masses, triples.{count_col}, (mass, n) -> mass * n)")
        for count_col in EDIT_COUNT_FIELDS
    )
    doc_totals = profiles.withColumn(
        "masses", F.transform("triples", compute_mass)
    ).select(
        array_sum("masses").alias("mass"),
        *map(Column.alias, weighted_counts, EDIT_COUNT_FIELDS),
    )
    mean_counts = (
        f"avg(try_divide({count_col}, mass))" for count_col in EDIT_COUNT_FIELDS
    )
    return doc_totals.selectExpr("count(*)", "sum(ln(mass))", *mean_counts).first()
