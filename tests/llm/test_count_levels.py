from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from docketry.llm.arrays import mix64
from docketry.llm.count_levels import FAN_IN, AggregationLevel, answer, unpack_totals


@pytest.mark.parametrize("fan_in", [4, FAN_IN])
def test_each_chunk_receives_global_totals_for_its_keys(spark, fan_in):
    rng = np.random.default_rng(1)
    shared_keys = np.array([0, 2**64 - 1], np.uint64)
    chunks = {
        n << 33: np.union1d(mix64(rng.integers(0, 200, n, np.uint64)), shared_keys)
        for n in range(40)
    }
    counts = {
        chunk: rng.integers(0, 2**40, (1, len(keys))) for chunk, keys in chunks.items()
    }
    expected = Counter()
    for chunk, keys in chunks.items():
        expected.update(
            dict(zip(keys.tolist(), counts[chunk][0].tolist(), strict=True))
        )

    level = AggregationLevel.first(len(chunks), fan_in)
    requests = pa.Table.from_batches(
        level.questions_of_chunk(chunk, chunks[chunk], counts[chunk])
        for chunk in chunks
    )
    responses, sums = answer(
        spark.createDataFrame(requests),
        level,
        1,
        lambda keys, totals: [len(keys), totals.sum()],
    )
    assert sums == [len(expected), expected.total()]
    responses = responses.toArrow()
    for chunk, keys in chunks.items():
        (totals,) = unpack_totals(responses.filter(pc.field("asker") == chunk), 1)
        assert totals.tolist() == [expected[key] for key in keys.tolist()]


@pytest.mark.parametrize(
    ("n_chunks", "depth"),
    [(0, 2), (1, 2), (FAN_IN**2, 2), (FAN_IN**2 + 1, 3), (50_000_000, 4)],
)
def test_adds_levels_to_keep_fan_in_bounded(n_chunks, depth):
    level = AggregationLevel.first(n_chunks)
    n_children = n_chunks
    for remaining_levels in reversed(range(depth)):
        assert (level.n_regions == 1) == (remaining_levels == 0)
        assert n_children <= FAN_IN * level.n_regions
        assert level.n_regions * level.n_ranges >= n_chunks
        level, n_children = level.above(), level.n_regions


def test_hot_key_is_distributed_across_all_regions():
    level = AggregationLevel.first(10_000, 100)
    key = np.ones(1, np.uint64)
    count = np.ones((1, 1), np.int64)
    requests_per_cell = Counter(
        level.questions_of_chunk(n << 33, key, count)["cell"][0].as_py()
        for n in range(10_000)
    )
    assert len(requests_per_cell) == 100 and max(requests_per_cell.values()) < 150
