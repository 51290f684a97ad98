"""Stress-test the operators that replace naive query plans, using skewed and edge-case inputs."""

import itertools
import math
import random
import uuid
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docketry.operators import (
    kv_csv,
    labels,
    matching,
    mixture,
    relational,
    replies,
    tickets,
    weights,
)
from docketry.operators.components import connected_components
from docketry.operators.ranking import OrderStatistics
from docketry.settings import NoiseRates, Thresholds
from tests.brute_force.basics import edits
from tests.brute_force.documents import parse_csv_records
from tests.brute_force.learning import assert_good_mixture, band_bounds
from tests.brute_force.messages import has_rank_near
from tests.comparing import assert_same_rows, collect_rows


def frame(spark, **columns):
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def max_partition_size(df):
    """Return the largest partition's row count. Select all columns so the optimizer cannot eliminate the join under test."""
    return max(
        Counter(
            row[0] for row in df.select(F.spark_partition_id(), "*").collect()
        ).values()
    )


def test_salted_join_distributes_hot_key_and_matches_left_join(spark, as_if_large):
    df = spark.range(24_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(0, 24_000, 7).selectExpr("id AS key", "-id AS found")
    joined_df = relational.salted_join(df, lookup_df, "key", spread_by="id")
    assert_same_rows(
        collect_rows(joined_df), collect_rows(df.join(lookup_df, "key", "left"))
    )
    assert max_partition_size(joined_df) < 24_000 / 4
    assert (
        relational.find_hot_keys(lookup_df, "key")
        == relational.find_hot_keys(df.where("id < 0"), "key")
        == {}
    )


def test_row_numbering_stays_distributed_with_constant_first_sort_key(
    spark, as_if_large
):
    df = relational.with_row_number(
        spark.range(9000).selectExpr("'bulk' AS key", "-id AS at"),
        "number",
        "key",
        "at",
    )
    assert df.where("number = at + 8999").count() == 9000
    assert len(df.inputFiles()) > 4


def count_spark_jobs(spark, action):
    """Run an action and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "counted")
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group_id))


def test_materialize_detects_hot_keys_without_extra_job(spark, as_if_large):
    df = spark.range(24_000).selectExpr("id", "IF(id % 3 = 0, 7, id) AS key")
    results = []
    assert (
        count_spark_jobs(
            spark, lambda: results.append(relational.materialize_with_stats(df, "key"))
        )
        == 1
    )
    [(materialized_df, n_rows, hot_keys)] = results
    assert (
        n_rows == 24_000
        and hot_keys.keys() == relational.KeyStats.of(df, "key").hot.keys()
        and len(hot_keys) == 1
    )

    lookup_df = spark.range(24_000).selectExpr("id AS key", "-id AS found")
    join = partial(
        relational.salted_join,
        materialized_df,
        lookup_df,
        "key",
        spread_by="id",
        hot=hot_keys,
    )
    assert count_spark_jobs(spark, join) == 0
    assert (
        max_partition_size(join()) < 24_000 / 4
        and join().where("found = -key").count() == 24_000
    )
    assert relational.materialize_with_stats(df.where("false"), "key")[1:] == (0, {})


def test_key_filter_handles_special_characters(spark):
    names = ["", "it's", "back\\slash", "${spark.master}", "line\nbreak", "📎"]
    df = frame(spark, name=[*names, "other", None])
    key_stats = relational.KeyStats.of(
        frame(spark, name=[*names, *names, None]), "name"
    )
    assert (key_stats.n_rows, key_stats.listed) == (13, sorted(names))
    assert (
        sorted(row.name for row in key_stats.within(df).collect()) == key_stats.listed
    )
    invalid_utf8_df = spark.sql("SELECT string(X'61ff') AS name")
    assert (
        relational.prefilter_by_keys(
            df.union(invalid_utf8_df), invalid_utf8_df, "name"
        ).count()
        == 1
    )
    assert relational.prefilter_by_keys(df, df.where("false"), "name").count() == 0


def test_prefilter_is_skipped_when_batch_is_too_large_to_broadcast(spark, monkeypatch):
    df, batch_df = spark.range(100), spark.range(5)
    assert relational.prefilter_by_keys(df, batch_df, "id").count() == 5
    monkeypatch.setattr(relational, "MAX_LISTED_KEYS", 4)
    assert (
        relational.KeyStats.of(batch_df, "id").listed is None
        and relational.prefilter_by_keys(df, batch_df, "id").count() == 5
    )
    monkeypatch.setattr(relational, "MAX_BROADCAST_KEYS", 4)
    assert relational.prefilter_by_keys(df, batch_df, "id") is df


def test_large_document_is_matched_in_bounded_slices(spark, as_if_large):
    label_expr = "IF(id = 31234, 'Total Weight', 'tot_______ht') AS field_name"
    ocr_df = spark.range(60_000).selectExpr(
        "'bulk' AS doc_id",
        "int(id) AS row_idx",
        label_expr,
        "string(id) AS field_value",
    )
    requests_df = frame(spark, doc_id=["bulk"], field=["total weight"])
    sliced_df = matching.join_requests_to_slices(requests_df, ocr_df.union(ocr_df))
    assert sliced_df.selectExpr(
        "max(size(candidates))", "sum(size(candidates))"
    ).first() == (512, 60_000)
    assert max_partition_size(sliced_df) < sliced_df.count() / 3

    [match] = matching.match_requests(
        requests_df, ocr_df, NoiseRates(), Thresholds()
    ).collect()
    assert (match.outcome, match.value_string) == ("matched", "31234")
    assert match.posterior == pytest.approx(
        1 / (1 + 59_999 * NoiseRates().replacement ** 7 / math.factorial(7))
    )


def test_approximate_matching_stays_within_tolerance_with_many_distant_labels(spark):
    label_expr = "CASE id WHEN 0 THEN 'date' WHEN 1 THEN 'date::::::::::' ELSE 'date' || repeat(':', 9) END AS field_name"
    ocr_df = spark.range(200_000).selectExpr(
        "'bulk' AS doc_id", "int(id) AS row_idx", label_expr, "'1' AS field_value"
    )
    requests_df = frame(spark, doc_id=["bulk"], field=["date"])
    model = (NoiseRates(), Thresholds())
    exact = matching.match_requests(requests_df, ocr_df, *model).first().posterior
    approximate = (
        matching.match_requests_pruned(requests_df, ocr_df, *model, tolerance=0.01)
        .first()
        .posterior
    )
    assert exact < 0.95 and 1e-9 < approximate - exact <= 0.01


def test_csv_parser_matches_reference_on_malformed_input(spark):
    # Synthetic files, deliberately malformed.
    rng = random.Random(3)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "\r\n",
        "1",
        "a",
        "\\",
        ".",
        "1,a,.5,b,1\n",
        ",,",
    ]
    files = {
        f"{i}.csv": "h\n" + "".join(rng.choices(tokens, k=rng.randrange(25)))
        for i in range(3000)
    }
    parsed_df = kv_csv.parse_records(
        frame(spark, file_name=files, file_text=files.values())
    ).dropna(subset="record_no")
    actual = {
        (row.file_name, row.record_no): None if row.reason else row[2:7]
        for row in parsed_df.collect()
    }
    assert actual == {
        (name, i): record
        for name, text in files.items()
        for i, record in enumerate(parse_csv_records(text))
    }


def test_prefix_lookup_handles_ids_that_prefix_other_ids(spark):
    words = [
        "".join(letters)
        for length in range(6)
        for letters in itertools.product("a📎.", repeat=length)
    ]
    doc_ids = [word for word in words if "." not in word]
    names = random.Random(4).sample(words, 150)
    matches_df = tickets.find_images(
        frame(spark, doc_id=doc_ids), frame(spark, file_name=names)
    )
    assert dict(matches_df.select("doc_id", "n_images").collect()) == {
        i: sum(n.startswith(i) for n in names) for i in doc_ids
    }


def test_hot_topic_is_resolved_without_cross_join(spark):
    """All 50,000 calls and replies fall within one timeout window, so a pairwise join would exceed a billion rows."""
    events_df = spark.range(50_000).selectExpr(
        "id", "'busy' AS topic", "timestamp_micros(id * 100) AS ts"
    )
    calls_df = events_df.selectExpr(
        "id AS call_id", "'outside' AS extractor", "topic", "ts AS sent_ts"
    )
    replies_df = events_df.selectExpr(
        "id AS message_id", "topic", "'{}' AS reply_text", "ts AS published_ts"
    )
    resolved_df = replies.resolve_calls(calls_df, replies_df, timeout_seconds=20)
    assert (
        resolved_df.where("n_replies = 50000 - call_id AND message_id = 49999").count()
        == 50_000
    )


def test_identical_timestamps_do_not_cause_partition_skew(spark, as_if_large):
    events_df = spark.range(20_000).selectExpr(
        "id", "'busy' AS topic", "timestamp_seconds(id DIV 19999) AS ts"
    )
    calls_df = events_df.selectExpr(
        "id AS call_id", "'outside' AS extractor", "topic", "ts AS sent_ts"
    )
    replies_df = events_df.selectExpr(
        "id AS message_id", "topic", "'{}' AS reply_text", "ts AS published_ts"
    )
    resolved_df = replies.resolve_calls(calls_df, replies_df, timeout_seconds=20)
    delays_df = replies.compute_reply_delays(calls_df, replies_df)
    assert dict(
        resolved_df.where("message_id = 19999").groupBy("n_replies").count().collect()
    ) == {20_000: 19_999, 1: 1}
    assert delays_df.where("delay = 0").count() == 20_000
    assert (
        max(max_partition_size(resolved_df), max_partition_size(delays_df)) < 20_000 / 3
    )


GENERATOR = np.random.default_rng(5)
DISTRIBUTIONS = {
    "wide": GENERATOR.normal(size=3000) * 10.0 ** GENERATOR.integers(-300, 300, 3000),
    "narrow": 1000 + GENERATOR.integers(0, 500, 3000) * 2.0**-43,
    "tied": GENERATOR.choice([-1.0, -0.0, 0.0, 5e-324, 7.0], 3000),
}


@pytest.mark.parametrize("name", DISTRIBUTIONS)
def test_order_statistics_are_exact(spark, name):
    ranks = [1, 2, 150, 1500, 2851, 3000]
    order_stats = OrderStatistics(frame(spark, x=DISTRIBUTIONS[name], n=[1] * 3000))
    assert order_stats.at(*ranks) == [
        sorted(DISTRIBUTIONS[name])[rank - 1] for rank in ranks
    ]


@pytest.mark.parametrize("count", [1, 2, 20, 21, 43, 60, 100_000])
def test_exact_and_approximate_pass_bands(spark, count):
    values = np.random.default_rng(count).lognormal(7, 1, count).round(3).tolist()
    df = frame(spark, weight=values)
    tail_rank = math.ceil(count / 20)
    assert weights.compute_pass_band(df) == band_bounds(values)
    low, high = weights.approximate_pass_band(df)
    assert has_rank_near(sorted(values), low, tail_rank, 0.001 * count + 1)
    assert has_rank_near(
        sorted(values, reverse=True), high, tail_rank, 0.001 * count + 1
    )


EDGE_CASE_WEIGHTS = {
    "three": [1.0, 2.0, 3.0],
    "one standard load": [1000.0] * 500 + [5.0, 9000.0],
    "tie over a cut": [1000.0] * 400 + GENERATOR.normal(1000, 300, 601).tolist(),
    "narrow": GENERATOR.normal(5000, 0.5, 1000).tolist(),
    "far outlier": [*GENERATOR.normal(0, 1, 500).tolist(), 1e12],
}


@pytest.mark.parametrize("name", EDGE_CASE_WEIGHTS)
def test_mixture_fits_edge_case_weights(spark, name):
    fit = mixture.fit_mixture(frame(spark, weight=EDGE_CASE_WEIGHTS[name]))
    assert fit.score == pytest.approx(
        assert_good_mixture(sorted(EDGE_CASE_WEIGHTS[name]), *fit.mixture)
    )


def test_mixture_recovers_known_components_regardless_of_partitioning(spark):
    normal = np.random.default_rng(6).normal
    weights_df = frame(
        spark,
        weight=[
            *normal(300, 50, 5000),
            *normal(1500, 200, 3000),
            *normal(5000, 700, 2000),
        ],
    )
    fit = mixture.fit_mixture(weights_df)
    assert np.allclose(
        fit.mixture, [(0.5, 0.3, 0.2), (300, 1500, 5000), (50, 200, 700)], rtol=0.05
    )
    assert mixture.fit_mixture(weights_df.repartition(5)).mixture == fit.mixture


def test_fit_mixture_returns_none_for_two_distinct_weights(spark):
    assert (
        mixture.fit_mixture(frame(spark, weight=[0.0, -0.0, 4.0, 4.0, math.nan]))
        is None
    )


def test_connected_components_on_large_disconnected_graph(spark):
    chain = list(itertools.pairwise(range(30_000)))
    star = [(50_000, leaf) for leaf in range(50_001, 70_000)]
    isolated_edges = [(node, node + 1) for node in range(-200, -100, 2)]
    src, dst = zip(*chain, *star, *isolated_edges, strict=True)
    roots_df = connected_components(frame(spark, a=src, b=dst))
    components = sorted(
        row[1]
        for row in roots_df.groupBy("root")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert components == [
        *map(list, isolated_edges),
        list(range(30_000)),
        list(range(50_000, 70_000)),
    ]


def test_finds_all_similar_pairs_within_max_distance(spark):
    rng = random.Random(8)
    observed_labels, known_fields = (
        {"".join(rng.choices("ab📎", k=rng.randint(1, 11))) for _ in range(count)}
        for count in (300, 80)
    )
    pairs_df = labels.find_similar_pairs(
        frame(spark, label=observed_labels),
        frame(spark, field=known_fields),
        max_distance=3,
    )
    assert_same_rows(
        collect_rows(pairs_df),
        [
            pair
            for pair in itertools.product(observed_labels, known_fields)
            if sum(edits(*pair)) <= 3
        ],
    )
