"""Brute-force reference implementations for the noise model, weight models and label vocabulary."""

import math
import unicodedata
from bisect import bisect_right
from collections import Counter, defaultdict, namedtuple
from datetime import UTC
from functools import cache
from itertools import combinations, product
from statistics import NormalDist, fmean, pstdev

import numpy as np
import pytest

from tests.brute_force.basics import (
    RATES,
    conditions,
    edits,
    expected,
    finite_weights,
    group_by_key,
    likelihood,
    log_poisson,
    newest,
    ratio,
)
from tests.brute_force.documents import Record, match, matches, scanned
from tests.brute_force.messages import (
    current_weights,
    extracted_weights,
    is_plain_success,
    is_trusted,
    versions,
)

OPERATIONS = ("ins", "del", "rep")
WEIGHT_GRID = [point * 10000 / 9999 for point in range(10000)]

Pair = namedtuple("Pair", "doc_id field length counts")


@cache
def pairs(tables):
    return [
        Pair(doc_id, actual.lower(), len(observed), edits(observed, actual))
        for _, doc_id, observed, *_, actual in tables.labelled_fields
        if observed and actual
    ]


def n_chars(label_pairs):
    return sum(pair.length for pair in label_pairs)


def n_edits(label_pairs, op_idx):
    return sum(pair.counts[op_idx] for pair in label_pairs)


def fit_rates(label_pairs, length=12):
    return [
        ratio(n_edits(label_pairs, op_idx) * length, n_chars(label_pairs))
        for op_idx in range(3)
    ]


def log_likelihoods(label_pairs, rates):
    return [
        math.fsum(
            log_poisson(p.counts[i], rates[i] / 12 * p.length) for p in label_pairs
        )
        for i in range(3)
    ]


@expected
def edit_operations(tables):
    text_pairs = {
        (row.field_name, row.actual_field_name) for row in tables.labelled_fields
    }
    return [
        (*pair, sum(edits(*pair)), *edits(*pair))
        for pair in text_pairs
        if None not in pair
    ]


@expected
def fit_noise_rates(tables):
    samples = pairs(tables)
    return [
        (
            name,
            len(samples),
            n_chars(samples),
            n_edits(samples, i),
            fit_rates(samples, 1)[i],
            fit_rates(samples)[i],
        )
        for i, name in enumerate(OPERATIONS)
    ]


@expected
def stream_noise_rates(tables):
    return [(len(pairs(tables)), n_chars(pairs(tables)), *fit_rates(pairs(tables)))]


@expected
def noise_rates_by_field(tables):
    return [
        (
            field,
            len(samples),
            sum(not any(pair.counts) for pair in samples),
            n_chars(samples),
            *fit_rates(samples, 1),
        )
        for field, samples in group_by_key(pairs(tables), "field").items()
    ]


@expected
def noise_log_likelihood(tables):
    scores = {
        p: log_likelihoods(pairs(tables), [rate * p / 100 for rate in RATES])
        for p in (25, 50, 100, 200, 400)
    }
    return [
        (percent, *op_scores, sum(op_scores)) for percent, op_scores in scores.items()
    ]


@expected
def noise_model_fit_check(tables):
    samples, rows = pairs(tables), []
    for op_idx, rate in enumerate(fit_rates(samples, 1)):
        observed = Counter(min(pair.counts[op_idx], 3) for pair in samples)
        fitted = [
            math.fsum(math.exp(log_poisson(k, rate * pair.length)) for pair in samples)
            for k in range(3)
        ]
        rows += [
            (OPERATIONS[op_idx], k, observed[k], n)
            for k, n in enumerate([*fitted, len(samples) - sum(fitted)])
        ]
    return rows


@expected
def cross_validate_noise_rates(tables):
    documents = group_by_key(tables.labelled_fields, "doc_id")
    folds = {
        doc_id: min(row.sample_id for row in rows) % 5
        for doc_id, rows in documents.items()
    }
    rows = []
    for fold, test in group_by_key(
        pairs(tables), lambda pair: folds[pair.doc_id]
    ).items():
        train = [pair for pair in pairs(tables) if folds[pair.doc_id] != fold]
        fitted = (
            sum(log_likelihoods(test, fit_rates(train))) / len(test)
            if all(fit_rates(train))
            else None
        )
        rows.append(
            (
                fold,
                len(train),
                len(test),
                *fit_rates(train),
                fitted,
                sum(log_likelihoods(test, RATES)) / len(test),
            )
        )
    return rows


@conditions
def noise_rate_uncertainty(tables, rows):
    documents = group_by_key(pairs(tables), "doc_id").values()
    assert sorted(row[0] for row in rows) == sorted(OPERATIONS)
    for operation, n_documents, rate, std_error, low, high in rows:
        op_idx = OPERATIONS.index(operation)
        assert (n_documents, rate) == (
            len(documents),
            pytest.approx(fit_rates(pairs(tables))[op_idx]),
        )
        assert (
            0 <= low <= high
            if n_documents >= 2
            else (std_error, low, high) == (None, None, None)
        )
        if n_documents >= 100:
            error = math.hypot(
                *(
                    12 * n_edits(samples, op_idx) - rate * n_chars(samples)
                    for samples in documents
                )
            )
            error /= n_chars(pairs(tables))
            assert std_error == pytest.approx(error, rel=0.25)
            assert (low, high) == pytest.approx(
                (rate - 1.96 * error, rate + 1.96 * error), abs=1.5 * error
            )


def count_match_outcomes(tables, field, thresholds=(0.1, 0.7)):
    """Count documents per match outcome, plus those containing the field and those matched correctly."""
    counts = Counter()
    for rows in group_by_key(tables.labelled_fields, "doc_id").values():
        true_ids = {
            row.sample_id
            for row in rows
            if (row.actual_field_name or "").lower() == field
        }
        result = match(
            [Record(row.sample_id, *row[2:6]) for row in rows],
            field,
            thresholds=thresholds,
        )
        counts.update(
            {
                "all": 1,
                result.outcome: 1,
                "present": bool(true_ids),
                "correct": result.row_idx in true_ids,
            }
        )
    return defaultdict(int, {name: int(count) for name, count in counts.items()})


@expected
def match_accuracy(tables):
    rows = []
    for field in ("total weight", "net weight", "ticket no", "date"):
        n = count_match_outcomes(tables, field)
        counts = (
            n[name]
            for name in ("all", "present", "matched", "absent", "ambiguous", "correct")
        )
        rows.append(
            (
                field,
                *counts,
                ratio(n["correct"], n["matched"]),
                ratio(n["correct"], n["present"]),
            )
        )
    return rows


@expected
def threshold_sweep(tables):
    rows = []
    for thresholds in product((0.001, 0.01, 0.02, 0.05, 0.1), (0.6, 0.7, 0.8, 0.9)):
        n = count_match_outcomes(tables, "total weight", thresholds)
        f1 = ratio(2 * n["correct"], n["matched"] + n["present"]) or 0.0
        rows.append((*thresholds, n["present"], n["matched"], n["correct"], f1))
    best = max(rows, key=lambda row: (row[-1], *row[:2]))
    return [(*row, row == best) for row in rows]


@expected
def refit_and_rematch(tables):
    rates = fit_rates(pairs(tables)) if pairs(tables) else RATES
    rows = []
    for request, old in matches(tables):
        new = match(scanned(tables).get(request.doc_id, []), request.field, rates)
        changed = (old.outcome, old.row_idx) != (new.outcome, new.row_idx)
        rows.append(
            (
                *request[:2],
                old.outcome,
                new.outcome,
                changed,
                new.likelihood,
                new.posterior,
                new.value_string,
            )
        )
    return rows


@expected
def adapt_noise_rates(tables):
    field, rates, rows = "total weight", RATES, []
    documents = [
        [row.field_name.lower() for row in document if row.field_name]
        for document in scanned(tables).values()
        if match(document, field).likelihood >= 0.001
    ]
    for iteration in range(11 if documents else 0):
        likelihoods = [
            [likelihood(label, field, rates) for label in labels]
            for labels in documents
        ]
        rows.append(
            (
                iteration,
                len(documents),
                *rates,
                sum(math.log(sum(probs)) for probs in likelihoods),
            )
        )
        counts = ([edits(label, field) for label in labels] for labels in documents)
        means = [
            np.average(ops, axis=0, weights=probs)
            for ops, probs in zip(counts, likelihoods, strict=True)
        ]
        rates = np.mean(means, axis=0).tolist()
    return rows


@expected
def confidence_calibration(tables):
    def get_confidence_bin(row):
        confidence = row.field_name_conf
        return (
            min(math.floor(confidence * 10), 9)
            if confidence is not None and 0 <= confidence <= 1
            else -1
        )

    rows = []
    for bin_idx, bin_rows in group_by_key(
        tables.labelled_fields, get_confidence_bin
    ).items():
        valid = [row for row in bin_rows if row.field_name and row.actual_field_name]
        distance = sum(
            sum(edits(row.field_name.lower(), row.actual_field_name.lower()))
            for row in valid
        )
        rows.append(
            (
                bin_idx,
                len(bin_rows),
                len(valid),
                len(valid) / len(bin_rows),
                ratio(distance, len(valid)),
            )
        )
    return rows


@cache
def labels(tables):
    return group_by_key(
        (row for row in tables.ocr_fields if row.field_name),
        lambda row: row.field_name.lower(),
    )


@expected
def classify_labels(tables):
    priors = Counter(pair.field for pair in pairs(tables))
    rates = fit_rates(pairs(tables), 1)
    rows = []
    for label in labels(tables):
        prefiltered = [
            name
            for name in priors
            if abs(len(name) - len(label)) <= 3 and len(set(name) - set(label)) <= 3
        ]
        candidates = [
            name for name in sorted(prefiltered) if sum(edits(label, name)) <= 3
        ]
        scores = {
            name: priors[name] * likelihood(label, name, [r * len(name) for r in rates])
            for name in candidates
        }
        best = max(scores, key=scores.get) if any(scores.values()) else None
        rows.append(
            (label, len(candidates), best, best and scores[best] / sum(scores.values()))
        )
    return rows


def is_one_edit_apart(shorter, longer):
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer, strict=False)) if a != b),
        len(shorter),
    )
    return (
        shorter[prefix_len + (len(shorter) == len(longer)) :]
        == longer[prefix_len + 1 :]
    )


@expected
def label_variant_groups(tables):
    counts = {label: len(occurrences) for label, occurrences in labels(tables).items()}
    rows = []
    unvisited = defaultdict(
        set,
        {length: set(bucket) for length, bucket in group_by_key(counts, len).items()},
    )
    for start in counts:
        if start not in unvisited[len(start)]:
            continue
        unvisited[len(start)].remove(start)
        group = [start]
        for label in group:
            for length in range(len(label) - 1, len(label) + 2):
                adjacent = {
                    other
                    for other in unvisited[length]
                    if is_one_edit_apart(*sorted((label, other), key=len))
                }
                unvisited[length] -= adjacent
                group += adjacent
        canonical_label = max(sorted(group), key=counts.get)
        rows += [
            (
                label,
                counts[label],
                canonical_label,
                len(group),
                sum(map(counts.get, group)),
            )
            for label in group
        ]
    return rows


@conditions
def frequent_labels(tables, rows):
    doc_freq = {
        label: len({row.doc_id for row in occurrences})
        for label, occurrences in labels(tables).items()
    }
    reported = dict(rows)
    n_documents = len(scanned(tables))
    assert len(reported) == len(rows)
    assert {
        label for label, n in doc_freq.items() if n >= 0.01 * n_documents
    } <= reported.keys()
    for label, estimate in rows:
        assert doc_freq[label] >= 0.005 * n_documents
        assert abs(estimate - doc_freq[label]) <= max(2, 0.1 * doc_freq[label])


def band_bounds(weights):
    tail_rank = math.ceil(len(weights) / 20)
    return (
        (sorted(weights)[tail_rank - 1], sorted(weights)[-tail_rank])
        if weights
        else (None, None)
    )


@expected
def weight_pass_band(tables):
    weights = finite_weights(tables)
    low, high = band_bounds(weights)
    outlier_counts = sum(weight < low for weight in weights), sum(
        weight > high for weight in weights
    )
    return [
        (
            len(weights),
            len(tables.reference_weights) - len(weights),
            low,
            high,
            *outlier_counts,
        )
    ]


@expected
def refresh_reference_weights(tables):
    trusted = [
        float(entry.value)
        for entry in current_weights(tables).values()
        if is_trusted(entry)
    ]
    states = {
        "before": finite_weights(tables),
        "after": finite_weights(tables) + trusted,
    }
    return [
        (state, len(vals), *band_bounds(vals), fmean(vals) if vals else None)
        for state, vals in states.items()
    ]


def compute_binning(weights):
    """Return the lower bound, bin width and value-to-bin function for a histogram of sorted weights."""
    margin = 0.5 if weights[0] == weights[-1] else 0
    low = weights[0] - margin
    high = weights[-1] + margin
    width = (high - low) / 100
    return low, width, lambda x: min(math.floor((x - low) / width), 99)


@expected
def weight_histogram(tables):
    if not (weights := finite_weights(tables)):
        return []
    low, width, get_bin = compute_binning(weights)
    counts = Counter(map(get_bin, weights))
    edges = [low + bin_idx * width for bin_idx in range(101)]
    return [
        (b, edges[b], edges[b + 1], counts[b], counts[b] / width / len(weights))
        for b in range(100)
    ]


def log_terms(xs, proportions, means, stddevs):
    z = (np.array(xs, dtype=float)[:, None] - means) / stddevs
    return np.log(proportions) - np.log(stddevs) - math.log(2 * math.pi) / 2 - z * z / 2


def log_densities(xs, *mixture):
    return np.logaddexp.reduce(log_terms(xs, *mixture), axis=1)


@expected
def weight_normal_fit(tables):
    if not (weights := finite_weights(tables)):
        return [(0, None, None, None)]
    mean, stddev = fmean(weights), pstdev(weights)
    return [
        (
            len(weights),
            mean,
            stddev,
            float(log_terms(weights, 1, mean, stddev).sum()) if stddev else None,
        )
    ]


@expected
def study_weight_distribution(tables):
    weights = finite_weights(tables)
    if len(set(weights)) < 2:
        return [(point, x, None, None) for point, x in enumerate(WEIGHT_GRID)]
    normal = NormalDist(fmean(weights), pstdev(weights))
    get_bin = compute_binning(weights)[2]
    rows = []
    for point, x in enumerate(WEIGHT_GRID):
        observed = (
            weight_histogram(tables)[get_bin(x)][-1]
            if weights[0] <= x <= weights[-1]
            else 0.0
        )
        rows.append(
            (point, x, normal.pdf(x) if normal.pdf(x) >= 1e-300 else 0.0, observed)
        )
    return rows


@expected
def mixture_objective(tables):
    weights = finite_weights(tables)
    means = [5.0, 10.0, 100.0]
    stddevs = [100.0] * 3
    proportions = (np.exp([5, 2, 0]) / np.exp([5, 2, 0]).sum()).tolist()
    terms = (log_terms(weights, 1, means, stddevs).sum(axis=0) * proportions).tolist()
    log_likelihood = float(log_densities(weights, proportions, means, stddevs).sum())
    return [
        (k, means[k], stddevs[k], proportions[k], terms[k], sum(terms), log_likelihood)
        for k in range(3)
    ]


def assert_good_mixture(weights, proportions, means, stddevs):
    """Assert the mixture has nearly converged and is no worse than a tertile fit; return its mean log-likelihood."""
    assert min(proportions) > 0 and sum(proportions) == pytest.approx(1)
    assert min(stddevs) >= 0.001 and list(means) == sorted(means)
    score = log_densities(weights, proportions, means, stddevs).mean()

    x = np.array(weights)[:, None]
    terms = log_terms(weights, proportions, means, stddevs)
    posteriors = np.exp(terms - np.logaddexp.reduce(terms, axis=1, keepdims=True))
    next_means = (posteriors * x).sum(axis=0) / posteriors.sum(axis=0)
    next_stddevs = np.sqrt(
        (posteriors * (x - next_means) ** 2).sum(axis=0) / posteriors.sum(axis=0)
    ).clip(0.001)
    assert (
        log_densities(weights, posteriors.mean(axis=0), next_means, next_stddevs).mean()
        - score
        < 0.001
    )

    baseline = [
        (len(tertile) / len(x), tertile.mean(), max(tertile.std(), 0.001))
        for tertile in np.array_split(x, 3)
    ]
    assert score >= log_densities(weights, *zip(*baseline, strict=True)).mean() - 0.001
    return score


def can_fit_mixture(tables):
    return len(set(finite_weights(tables))) >= 3


def common_mixture(tables, rows):
    assert all(row[-3:] == rows[0][-3:] for row in rows)
    assert_good_mixture(finite_weights(tables), *rows[0][-3:])
    return rows[0][-3:]


@conditions
def fit_weight_mixture(tables, rows):
    assert sorted(row[0] for row in rows) == (
        [0, 1, 2] if can_fit_mixture(tables) else []
    )
    if rows:
        _, proportions, means, stddevs, counts, scores = zip(*sorted(rows), strict=True)
        score = assert_good_mixture(finite_weights(tables), proportions, means, stddevs)
        assert set(counts) == {len(finite_weights(tables))} and scores == pytest.approx(
            [score] * 3
        )


@conditions
def mixture_density_curve(tables, rows):
    assert sorted(row[:2] for row in rows) == (
        list(enumerate(WEIGHT_GRID)) if can_fit_mixture(tables) else []
    )
    if rows:
        densities = np.exp(log_densities(WEIGHT_GRID, *common_mixture(tables, rows)))
        assert np.allclose(
            [row[2] for row in sorted(rows)],
            np.where(densities < 1e-300, 0, densities),
            1e-9,
            0,
        )


@conditions
def score_weight_likelihood(tables, rows):
    assert sorted(row[:2] for row in rows) == (
        sorted(extracted_weights(tables).items()) if can_fit_mixture(tables) else []
    )
    mixture = rows and common_mixture(tables, rows)
    for row in rows:
        if float(row[1]) > 1e9:
            assert row[2:5] == (None, None, None)
        else:
            [terms] = log_terms([float(row[1])], *mixture)
            membership = 1 / np.exp(terms - terms.max()).sum()
            assert row[2:5] == pytest.approx(
                (np.logaddexp.reduce(terms), terms.argmax(), membership)
            )


def align_characters(observed, actual):
    while observed or actual:
        candidates = [(observed[:-1], actual)] * bool(observed) + [
            (observed, actual[:-1])
        ] * bool(actual)
        if observed and actual:
            candidates = candidates * (observed[-1] != actual[-1]) + [
                (observed[:-1], actual[:-1])
            ]
        prefixes = min(candidates, key=lambda pair: sum(edits(*pair)))
        yield actual[len(prefixes[1]) :], observed[len(prefixes[0]) :]
        observed, actual = prefixes


@expected
def character_confusions(tables):
    texts = [
        (observed, actual)
        for _, _, observed, *_, actual in tables.labelled_fields
        if observed and actual
    ]
    n_true = Counter(
        key for _, actual in texts for character in actual for key in (character, "")
    )
    confusions = Counter(
        char_pair for pair in texts for char_pair in align_characters(*pair)
    )
    return [
        (actual, observed, n, n_true[actual], n / n_true[actual])
        for (actual, observed), n in confusions.items()
    ]


@expected
def audit_hand_labels(tables):
    def clean_label(row):
        return "".join(
            c for c in row.actual_field_name or "" if unicodedata.category(c)[0] != "P"
        ).strip()

    duplicates = group_by_key(tables.labelled_fields, lambda row: repr(row[1:]))
    original_ids = {min(row[0] for row in rows) for rows in duplicates.values()}
    votes = defaultdict(list)
    audited = []
    for row in tables.labelled_fields:
        if row.field_name and row.sample_id in original_ids:
            votes[row.field_name.lower()].append(clean_label(row).lower())
    majorities = {
        name: vote
        for name, vals in votes.items()
        for vote, n in Counter(vals).items()
        if 2 * n > len(vals)
    }
    for row in tables.labelled_fields:
        observed = (row.field_name or "").lower()
        label = clean_label(row)
        consensus = majorities.get(observed)
        statuses = {
            "pasted": row.sample_id not in original_ids,
            "skipped": not label and consensus,
            "disputed": consensus not in (None, label.lower()),
            "untidy": row.actual_field_name not in (None, label),
            "ok": True,
        }
        audited.append(
            (
                row.sample_id,
                label,
                len(votes[observed]),
                consensus,
                next(filter(statuses.get, statuses)),
            )
        )
    return audited


@expected
def detect_weight_drift(tables):
    weights_by_day = defaultdict(list)
    reference = finite_weights(tables)
    rows = []
    for doc_id, entry in current_weights(tables).items():
        if is_plain_success(entry):
            weights_by_day[
                newest(versions(tables)[doc_id]).written_ts.astimezone(UTC).date()
            ].append(float(entry.value))
    for day, values in weights_by_day.items():
        values, n, m, ks_statistic, critical_value = (
            sorted(values),
            len(values),
            len(reference),
            None,
            None,
        )
        if reference:
            cdf_diffs = (
                bisect_right(values, x) / n - bisect_right(reference, x) / m
                for x in values + reference
            )
            ks_statistic = max(map(abs, cdf_diffs))
            critical_value = 1.358 * math.sqrt(1 / n + 1 / m)
        rows.append(
            (
                day,
                n,
                m,
                ks_statistic,
                critical_value,
                bool(reference) and ks_statistic > critical_value,
            )
        )
    return rows


@conditions
def discover_ticket_layouts(tables, rows):
    observed = {
        doc_id: {row.field_name for row in doc if row.field_name}
        for doc_id, doc in scanned(tables).items()
    }
    doc_freq = Counter(label for labels in observed.values() for label in labels)
    common_labels = {
        label for label, n in doc_freq.items() if n >= 2 and 100 * n >= len(observed)
    }
    labels = {
        doc_id: doc_labels & common_labels for doc_id, doc_labels in observed.items()
    }

    def jaccard(left_id, right_id):
        return len(labels[left_id] & labels[right_id]) / len(
            labels[left_id] | labels[right_id]
        )

    assert sorted(row[0] for row in rows) == sorted(observed)
    clusters = group_by_key((row for row in rows if row[1]), lambda row: row[3])
    assert all(jaccard(*leaders) < 0.5 for leaders in combinations(clusters, 2))
    for doc_id, n_labels, outcome, *layout in rows:
        assert (n_labels, outcome) == (
            len(labels[doc_id]),
            match(scanned(tables)[doc_id], "total weight").outcome,
        )
        if n_labels:
            leader = min(
                clusters, key=lambda candidate: (-jaccard(doc_id, candidate), candidate)
            )
            absent_rate = sum(row[2] == "absent" for row in clusters[leader]) / len(
                clusters[leader]
            )
            assert (
                layout
                == [leader, jaccard(doc_id, leader), len(clusters[leader]), absent_rate]
                and layout[1] >= 0.5
            )
        else:
            assert layout == [None] * 4
