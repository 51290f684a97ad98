import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from docketry.llm import queries
from docketry.llm.stamped_bounds import assign_nearest_entries
from docketry.llm.vector_codes import QuantizationSettings, compress_vectors
from docketry.operators.relational import create_small_dataframe
from docketry.settings import SettingsError
from tests.llm.corpora import sample_dir, sample_rows, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def squared_distance(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))


def brute_force_codes(rows, n_parts=16, n_entries=64, rounds=2):
    """Compute the expected report rows in pure Python, without pruning by distance bounds."""
    valid_rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    width = math.ceil(max((len(row[1]) for row in valid_rows), default=0) / n_parts)
    points = [
        [math.floor(256 * x) for x in row[1]] + [0] * (n_parts * width)
        for row in valid_rows
    ]
    codebooks, assignments_by_part = [], []
    for start in (part * width for part in range(n_parts)):
        subvectors = [point[start : start + width] for point in points]
        codebook = subvectors[:n_entries]
        for step in range(rounds + 1):
            distances = (
                [squared_distance(vec, entry) for entry in codebook]
                for vec in subvectors
            )
            assignments = [(min(dists), dists.index(min(dists))) for dists in distances]
            for index in range(len(codebook) if step < rounds else 0):
                if members := [
                    vec
                    for vec, (_, cluster) in zip(subvectors, assignments, strict=True)
                    if cluster == index
                ]:
                    codebook[index] = [
                        sum(values) // len(members)
                        for values in zip(*members, strict=True)
                    ]
        codebooks.append(codebook)
        assignments_by_part.append(assignments)

    digest = hashlib.sha256(
        ",".join(
            str(x) for codebook in codebooks for entry in codebook for x in entry
        ).encode()
    ).hexdigest()
    encoded_rows, error_by_label = [], Counter()
    for (vec_id, _, label), *assignments in zip(
        valid_rows, *assignments_by_part, strict=True
    ):
        errors, indexes = zip(*assignments, strict=True)
        encoded_rows.append((vec_id, bytes(indexes).hex(), sum(errors), label))
        error_by_label[label] += sum(errors)
    return Counter(
        (*row, error_by_label[label], digest) for *row, label in encoded_rows
    )


def run_embedding_codes(spark, data_dir, rows):
    df = with_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMA).withColumnRenamed("label", "kept")
    )
    df = df.withColumn("label", F.col("kept")).withColumns(
        dict.fromkeys(["code", "error", "point"], F.lit(0))
    )
    df.repartition(3).write.parquet(str(data_dir / "embeddings.parquet"))
    return Counter(
        row[:5] for row in queries.embedding_codes(spark, str(data_dir)).collect()
    )


def test_sample_embeddings_match_reference(spark):
    actual = queries.embedding_codes(spark, sample_dir()).collect()
    expected = brute_force_codes(
        [tuple(row.values()) for row in sample_rows("embeddings")]
    )
    assert Counter(row[:5] for row in actual) == expected
    assert 0 < sum(row.n_rescans for row in actual) < 0.8 * 16 * len(actual)


def test_handles_edge_case_vectors_ties_duplicates_and_conflicting_columns(
    spark, tmp_path
):
    rng = random.Random(1)
    rows = [
        (
            n,
            rng.choices([-1 / 256, -0.001, 0.0, 1 / 128], k=32),
            rng.choice([None, 0, 0, 1]),
        )
        for n in range(300)
    ]
    invalid_rows = [
        (-n, vector, 0)
        for n, vector in enumerate(
            [None, [None] * 32, [math.nan] * 32, [-math.inf] * 32], 1
        )
    ]
    edge_case_rows = [
        (-9, [], 1),
        (-8, [5e5, -5e5, 0.5], None),
        (None, [0.25] * 32, 2),
        (3, [-0.5] * 32, 2),
    ]
    rows += [*invalid_rows, *edge_case_rows, *rows[:40]]
    assert run_embedding_codes(spark, tmp_path, rows) == brute_force_codes(rows)


@pytest.mark.parametrize(
    "rows", [[], [(1, None, 1)], [(1, [], 1)], [(1, [0.5] * 16, None)]]
)
def test_handles_empty_and_single_row_tables(spark, tmp_path, rows):
    assert run_embedding_codes(spark, tmp_path, rows) == brute_force_codes(rows)


def test_many_rounds_match_reference_with_few_rescans(spark):
    rng = np.random.default_rng(2)
    points = (
        rng.normal(size=(6, 10))[rng.integers(6, size=600)]
        + rng.normal(size=(600, 10)) / 5
    )
    rows = [(n, point, 0) for n, point in enumerate(points.tolist())]
    compressed = compress_vectors(
        create_small_dataframe(spark, rows, SCHEMA),
        QuantizationSettings(n_parts=2, n_entries=8, rounds=8),
    )
    actual = compressed.codes.select(
        "*", compressed.decode("code").alias("vector")
    ).collect()
    expected = brute_force_codes(rows, n_parts=2, n_entries=8, rounds=8)
    assert {(row.row.vec_id, row.code.hex(), row.error) for row in actual} == {
        row[:3] for row in expected
    }
    assert sum(row.n_rescans for row in actual) < 0.25 * 2 * len(actual)
    for row in actual:
        assert (
            np.square(
                np.floor(points[row.row.vec_id] * 256)
                + 0.5
                - np.array(row.vector) * 256
            ).sum()
            == row.error
        )
    invalid_codes_df = create_small_dataframe(
        spark, [(None,), (b"\0",), (b"\0\x08",)], "code binary"
    )
    assert invalid_codes_df.select(compressed.decode("code")).collect() == [(None,)] * 3


def test_oscillating_centroids_need_no_rescan_despite_cumulative_drift():
    initial = [[0], [100]]
    shifted = [[-6], [94]]
    subvectors = np.array([[40], [-300], [400]])
    history = np.array([initial, shifted] * 20 + [initial])
    assignments = assign_nearest_entries(subvectors, history[:1])
    for step in range(1, len(history)):
        assignments = assign_nearest_entries(
            subvectors, history[: step + 1], assignments
        )
    assert assignments.entry.tolist() == [0, 0, 1]
    assert (
        assignments.lower_stamp.tolist()
        == assignments.upper_stamp.tolist()
        == [0, 0, 0]
    )


def test_tie_after_centroid_update_resolves_to_lower_index():
    history = np.array([[[0], [12]], [[2], [12]]])
    subvectors = np.array([[7]])
    previous = assign_nearest_entries(subvectors, history[:1])
    assert (
        previous.entry.tolist(),
        assign_nearest_entries(subvectors, history, previous).entry.tolist(),
    ) == ([1], [0])


def test_rejects_components_whose_error_would_overflow(spark):
    with pytest.raises(SettingsError, match="too large"):
        compress_vectors(create_small_dataframe(spark, [(1, [1e300] * 16, 0)], SCHEMA))
