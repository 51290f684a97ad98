"""Match requested fields to a document's noisy OCR labels.

Every row with a label is a candidate. Its likelihood is the probability that OCR read the requested field name as
that label, modelling insertions, deletions and replacements as independent Poisson counts. Its posterior is its
likelihood normalized over all candidates in the document. A field is absent if no candidate meets the likelihood
threshold, and ambiguous if none meets the posterior threshold.
"""

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketry.functions.edits import array_edit_counts
from docketry.functions.names import stem
from docketry.functions.probability import array_sum, from_log, noise_log_likelihood
from docketry.operators.ocr import TASK_ORDER
from docketry.operators.relational import (
    evaluate_once,
    get_latest_records,
    salted_join,
    materialize_with_stats,
)
from docketry.operators.validation import TASK_SPEC
from docketry.settings import RATE_LABEL_LENGTH, NoiseRates, Thresholds
from docketry.storage import materialize

REQUEST_KEY = ("doc_id", "field")
CANDIDATE_COLUMNS = ("row_idx", "field_name", "field_value")
CANDIDATE_LABEL_COLUMNS = ("row_idx", "field_name")

# Documents are processed in slices of 2 ** SLICE_BITS consecutive row indices. A typical document has only slice 0.
SLICE_BITS = 9
SLICE_KEY = "slice_key"
_SLICE_NUMBER_SQL = f"shiftright(row_idx, {SLICE_BITS})"

# Row indices in a typical document are below this value; see ``match_requests_pruned``.
_TYPICAL_DOC_ROWS = 32
_MAX_LISTED_FIELDS = 100


def validate_tasks(tasks: DataFrame, queue_name: str) -> DataFrame:
    """Filter tasks to one queue, adding ``doc_id`` and a ``reason`` for invalid tasks."""
    return tasks.where(F.col("queue_name") == queue_name).withColumns(
        {"doc_id": stem("file_name"), "reason": TASK_SPEC.first_complaint()}
    )


def get_latest_valid_tasks(validated_tasks: DataFrame) -> DataFrame:
    """Return the latest valid task for each document. Only this task determines the requested fields."""
    valid_tasks = validated_tasks.where("reason IS NULL").select(
        "doc_id", "file_name", "field_map", *TASK_ORDER
    )
    return get_latest_records(valid_tasks, ["doc_id"], TASK_ORDER)


def explode_requests(tasks: DataFrame) -> DataFrame:
    """Explode each task's ``field_map`` into one request per entry."""
    return tasks.selectExpr(
        "* EXCEPT (field_map)", "posexplode(field_map) AS (field_pos, field, extractor)"
    )


def slices(
    ocr_rows: DataFrame,
    identity: Sequence[str] = CANDIDATE_COLUMNS,
    *extra_aggs: Column,
) -> DataFrame:
    """Return one row per document slice, with its sorted, distinct ``candidates`` and any extra aggregates.

    A single shuffle deduplicates on the ``identity`` columns (starting on the map side), splits large documents into
    bounded slices, and partitions the slices for the join with requests.
    """
    return ocr_rows.groupBy("doc_id", F.expr(f"{_SLICE_NUMBER_SQL} AS slice")).agg(
        _collect_candidates(identity), *extra_aggs
    )


def _collect_candidates(identity: Sequence[str]) -> Column:
    return F.sort_array(
        F.collect_set(F.when(F.expr("field_name != ''"), F.struct(*identity)))
    ).alias("candidates")


def find_overflow_slices(ocr_rows: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``slice`` for rows outside slice 0. Parquet row group pruning skips typical documents."""
    overflow_rows = ocr_rows.where(f"row_idx < 0 OR row_idx >= {1 << SLICE_BITS}")
    return overflow_rows.selectExpr("doc_id", f"{_SLICE_NUMBER_SQL} AS slice")


def join_requests_to_slices(
    requests: DataFrame,
    ocr_rows: DataFrame,
    identity: Sequence[str] = CANDIDATE_COLUMNS,
) -> DataFrame:
    """Join each request to its document's ``slices``. Slice 0 is always included, possibly with null candidates.

    Rows of unrequested documents are filtered out during the scan. Rows keyed with ``with_slice_key`` and bucketed
    by that key need no shuffle.
    """
    if SLICE_KEY in ocr_rows.columns:
        return _join_on_slice_key(requests, ocr_rows, identity)
    materialized_requests = materialize_with_stats(requests)
    doc_slices = slices(materialized_requests.keys("doc_id").within(ocr_rows), identity)
    return _explode_request_slices(
        materialized_requests.rows, find_overflow_slices(ocr_rows)
    ).join(doc_slices.hint("merge"), ["doc_id", "slice"], "left")


def with_slice_key(ocr_rows: DataFrame) -> DataFrame:
    """Add a bucketing key per document slice, so that large documents are distributed across all buckets.

    A lookup initially knows only the key of slice 0, so a pointer row to each overflow slice is added under that key.
    A pointer row holds the slice's first row index and has no label, so it is never a candidate.
    """
    overflow_slices = find_overflow_slices(ocr_rows).distinct()
    pointer_rows = overflow_slices.selectExpr(
        "doc_id", f"shiftleft(slice, {SLICE_BITS}) AS row_idx", _slice_key_sql("0")
    )
    return ocr_rows.selectExpr("*", _slice_key_sql(_SLICE_NUMBER_SQL)).unionByName(
        pointer_rows, allowMissingColumns=True
    )


def _slice_key_sql(slice_expr: str) -> str:
    return f"concat(string({slice_expr}), ':', doc_id) AS {SLICE_KEY}"


def _join_on_slice_key(
    requests: DataFrame, ocr_rows: DataFrame, identity: Sequence[str]
) -> DataFrame:
    keyed_requests = materialize_with_stats(
        requests.selectExpr("*", _slice_key_sql("0"))
    )
    overflow_slices = find_overflow_slices(
        keyed_requests.keys(SLICE_KEY).within(
            ocr_rows.where(F.col(SLICE_KEY).startswith("0:"))
        )
    )
    request_slices = materialize_with_stats(
        _explode_request_slices(
            keyed_requests.rows.drop(SLICE_KEY), overflow_slices
        ).selectExpr("*", _slice_key_sql("slice"))
    )
    doc_slices = (
        request_slices.keys(SLICE_KEY)
        .within(ocr_rows)
        .groupBy(SLICE_KEY)
        .agg(_collect_candidates(identity))
    )
    return request_slices.rows.join(doc_slices.hint("merge"), SLICE_KEY, "left").drop(
        SLICE_KEY
    )


def _explode_request_slices(
    requests: DataFrame, overflow_slices: DataFrame
) -> DataFrame:
    """Return one row per request and slice.

    Grouping up to 4,096 slices per row leaves at most 2,048 rows per document, which prevents hot join keys.
    """
    slice_groups = overflow_slices.groupBy("doc_id", F.shiftright("slice", 12)).agg(
        F.collect_set("slice").alias("slices")
    )
    overflow_requests = requests.join(slice_groups, "doc_id").select(
        *requests.columns, F.explode("slices").alias("slice")
    )
    return overflow_requests.unionByName(requests.withColumn("slice", F.lit(0)))


def field_length_scale() -> Column:
    """Return the factor that scales noise rates by the length of the requested ``field``."""
    return F.length("field") / RATE_LABEL_LENGTH


def _compute_likelihoods(rates: NoiseRates, scale: Column | None = None) -> Column:
    return F.transform(
        F.transform("edits", lambda edits: noise_log_likelihood(edits, rates, scale)),
        from_log,
    )


def score(
    request_slices: DataFrame, rates: NoiseRates, scale: Column | None = None
) -> DataFrame:
    """Score each slice's candidates against ``field``, adding ``edits`` and ``likelihoods``."""
    labels = F.transform("candidates.field_name", F.lower)
    aligned = request_slices.withColumn("edits", array_edit_counts(labels, "field"))
    return aligned.withColumn("likelihoods", _compute_likelihoods(rates, scale))


def classify_outcome(
    max_likelihood: Column, posterior: Column, thresholds: Thresholds
) -> Column:
    """Classify a request as ``absent``, ``ambiguous`` or ``matched`` by its best candidate. Thresholds are inclusive."""
    return (
        F.when(max_likelihood < thresholds.likelihood, "absent")
        .when(posterior < thresholds.posterior, "ambiguous")
        .otherwise("matched")
    )


def best_match(thresholds: Thresholds, by: str = "likelihoods") -> Column:
    """Aggregate a request's scored slices into ``(outcome, likelihood, posterior, best)``.

    ``best`` is the candidate with the highest likelihood, with ties broken by row order.
    """
    max_likelihood = F.zeroifnull(F.max(F.array_max(by)))
    posterior = F.try_divide(max_likelihood, F.sum(array_sum(by)))
    top_candidate_sql = (
        f"get(candidates, int(array_position({by}, array_max({by}))) - 1)"
    )
    return F.struct(
        classify_outcome(max_likelihood, posterior, thresholds).alias("outcome"),
        max_likelihood.alias("likelihood"),
        posterior.alias("posterior"),
        F.expr(
            f"min(struct(coalesce(-array_max({by}), 1) AS order, {top_candidate_sql} AS leader)).leader AS best"
        ),
    )


def with_match_columns(matches: DataFrame) -> DataFrame:
    """Flatten the ``match`` struct from ``best_match``, adding ``row_idx`` and ``value_string`` for matched requests."""
    return matches.selectExpr(
        "* EXCEPT (match)",
        "match.*",
        "IF(match.outcome = 'matched', match.best.row_idx, NULL) AS row_idx",
        "IF(match.outcome = 'matched', match.best.field_value, NULL) AS value_string",
    )


def select_best_matches(
    scored: DataFrame, request_columns: Sequence[str], thresholds: Thresholds
) -> DataFrame:
    """Group by ``request_columns`` and return the best match per request, flattened by ``with_match_columns``."""
    return with_match_columns(
        scored.groupBy(*request_columns).agg(best_match(thresholds).alias("match"))
    )


def match_requests(
    requests: DataFrame,
    ocr_rows: DataFrame,
    rates: NoiseRates,
    thresholds: Thresholds,
    identity: Sequence[str] = CANDIDATE_COLUMNS,
) -> DataFrame:
    """Match each request against its document's OCR rows, preserving all request columns."""
    return select_best_matches(
        score(join_requests_to_slices(requests, ocr_rows, identity), rates),
        requests.columns,
        thresholds,
    )


def compare_models(
    requests: DataFrame,
    ocr_rows: DataFrame,
    thresholds: Thresholds,
    old_rates: NoiseRates,
    new_rates: NoiseRates,
    new_scale: Column | None = None,
) -> DataFrame:
    """Match with the new model and add the old model's ``best_match`` as ``old``. Labels are aligned only once."""
    scored = score(
        join_requests_to_slices(requests, ocr_rows), new_rates, new_scale
    ).withColumn("old", _compute_likelihoods(old_rates))
    match_aggs = best_match(thresholds).alias("match"), best_match(
        thresholds, by="old"
    ).alias("old")
    return with_match_columns(scored.groupBy(*requests.columns).agg(*match_aggs))


def match_requests_pruned(
    requests: DataFrame,
    ocr_rows: DataFrame,
    rates: NoiseRates,
    thresholds: Thresholds,
    tolerance: float,
) -> DataFrame:
    """Match like ``match_requests``, but prune distant labels with a bounded ``levenshtein`` before alignment.

    Field presence and the selected candidate remain exact. The posterior is overestimated by at most ``tolerance``
    regardless of document size: half of the likelihood error budget goes to the first ``_TYPICAL_DOC_ROWS`` row
    indices and half to the rest. Labels too long for any requested field, and values of rows that cannot be selected,
    are dropped before the shuffle.
    """
    error_budget = tolerance * thresholds.likelihood / 2
    head_distance = _compute_max_edit_distance(rates, error_budget / _TYPICAL_DOC_ROWS)
    tail_distance = _compute_max_edit_distance(rates, error_budget / 2**32)
    max_distance_template = f"IF({{}} BETWEEN 0 AND {_TYPICAL_DOC_ROWS - 1}, {head_distance}, {tail_distance})"
    ocr_rows = _prune_candidates(
        ocr_rows,
        requests,
        F.expr(max_distance_template.format("row_idx")),
        _compute_max_edit_distance(rates, thresholds.likelihood),
    )
    within_distance_sql = f"levenshtein(lower(row.field_name), field, {max_distance_template.format('row.row_idx')}) >= 0"
    pruned_candidates = evaluate_once(
        F.expr(f"filter(candidates, row -> {within_distance_sql})")
    )
    request_slices = join_requests_to_slices(requests, ocr_rows).withColumn(
        "candidates", pruned_candidates
    )
    return select_best_matches(
        score(request_slices, rates), requests.columns, thresholds
    )


def _prune_candidates(
    ocr_rows: DataFrame,
    requests: DataFrame,
    max_distance: Column,
    max_match_distance: int,
) -> DataFrame:
    """Drop rows with labels too long for any requested field, and null out the values of rows that cannot match.

    If there are too many requested fields to collect, all remaining rows keep their values.
    """
    fields_by_length = (
        requests.select("field").distinct().orderBy(F.desc(F.length("field")))
    )
    fields = [row.field for row in fields_by_length.take(_MAX_LISTED_FIELDS)] or [""]
    label = F.lower("field_name")
    can_match = F.exists(
        F.lit(fields),
        lambda field: F.levenshtein(label, field, max_match_distance) >= 0,
    )
    value = F.when(
        F.lit(len(fields) == _MAX_LISTED_FIELDS) | can_match, F.col("field_value")
    )
    return ocr_rows.where(
        F.zeroifnull(F.length(label)) <= len(fields[0]) + max_distance
    ).withColumn("field_value", value)


def _compute_max_edit_distance(rates: NoiseRates, min_likelihood: float) -> int:
    """Return the edit distance beyond which every label's likelihood is below ``min_likelihood``.

    Greedy search is exact because Poisson counts are log-concave: the most likely allocation of n + 1 edits across
    operations always extends the most likely allocation of n edits.
    """
    means = list(rates)
    edit_counts = [0, 0, 0]
    max_likelihood = math.exp(-sum(rates))
    for distance in count():
        factor, op_idx = max(
            (mean / (n + 1), op_idx)
            for op_idx, (mean, n) in enumerate(zip(means, edit_counts, strict=True))
        )
        max_likelihood *= factor
        if factor <= 1 and max_likelihood < min_likelihood:
            break
        edit_counts[op_idx] += 1
    return distance


def compute_posteriors(scored: DataFrame) -> DataFrame:
    """Return one row per request and candidate, with its ``row_idx``, ``likelihood`` and ``posterior``."""
    slice_sum = array_sum("likelihoods").alias("slice_sum")
    scored, _, hot_keys = materialize_with_stats(
        scored.select(
            *REQUEST_KEY, "slice", "candidates.row_idx", "likelihoods", slice_sum
        ),
        *REQUEST_KEY,
    )
    totals = scored.groupBy(*REQUEST_KEY).agg(F.sum("slice_sum").alias("total"))
    return (
        salted_join(scored, totals, *REQUEST_KEY, spread_by="slice", hot=hot_keys)
        .selectExpr(
            *REQUEST_KEY,
            "total",
            "inline(arrays_zip(row_idx, likelihoods)) AS (row_idx, likelihood)",
        )
        .selectExpr("* EXCEPT (total)", "try_divide(likelihood, total) AS posterior")
    )


def get_top_candidates(
    scored: DataFrame, thresholds: Thresholds, top_k: int
) -> DataFrame:
    """Return each request's ``top_k`` candidates by likelihood, with ``place``, ``posterior`` and the request outcome.

    The ranking window is kept separate so Spark can push the ``top_k`` limit into each task before the shuffle.
    """
    sort_order_sql = "sort_array(transform(likelihoods, (likelihood, i) -> struct(-likelihood AS order, i AS i)))"
    top_per_slice = materialize(
        scored.withColumn("slice_sum", array_sum("likelihoods"))
        .selectExpr(
            "*",
            f"posexplode(slice({sort_order_sql}, 1, {top_k})) AS (slice_place, leader)",
        )
        .selectExpr(
            *REQUEST_KEY,
            "slice_sum",
            "slice_place",
            "-leader.order AS likelihood",
            "candidates[leader.i] AS row",
        )
        .where("likelihood > 0")
    )
    request_aggs = F.max("likelihood").alias("greatest"), F.expr(
        "sum(IF(slice_place = 0, slice_sum, 0)) AS total"
    )
    rank = F.row_number().over(
        Window.partitionBy(*REQUEST_KEY).orderBy(F.desc("likelihood"), "row_idx")
    )
    ranked = (
        top_per_slice.select(*REQUEST_KEY, "row.*", "likelihood")
        .withColumn("place", rank)
        .where(F.col("place") <= top_k)
    )
    return ranked.join(
        top_per_slice.groupBy(*REQUEST_KEY).agg(*request_aggs), list(REQUEST_KEY)
    ).withColumns(
        {
            "posterior": F.try_divide("likelihood", "total"),
            "outcome": classify_outcome(
                F.col("greatest"), F.try_divide("greatest", "total"), thresholds
            ),
        }
    )


def find_near_misses(matches: DataFrame) -> DataFrame:
    """Return the closest labels for absent fields, with each label's share of that field's absences."""
    closest_label = F.expr("IF(likelihood > 0, lower(best.field_name), NULL) AS label")
    label_aggs = F.count("*").alias("n_documents"), F.max("likelihood").alias(
        "likelihood"
    )
    label_counts, _, hot_keys = materialize_with_stats(
        matches.where("outcome = 'absent'")
        .groupBy("field", closest_label)
        .agg(*label_aggs),
        "field",
    )
    absent_counts = label_counts.groupBy("field").agg(
        F.sum("n_documents").alias("n_absent")
    )
    return salted_join(
        label_counts.where("label IS NOT NULL"),
        absent_counts,
        "field",
        spread_by="label",
        hot=hot_keys,
    ).selectExpr(
        "field",
        "label",
        "n_documents",
        "n_documents / n_absent AS share",
        "levenshtein(label, field) AS distance",
        "likelihood",
    )
