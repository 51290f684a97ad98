"""Edit distance split into insertions, deletions and replacements.

Spark's ``levenshtein`` returns only the total, while the noise model has a separate rate for each edit type. The
breakdown comes from an Arrow UDF that aligns a whole batch of string pairs at once.

Several alignments can have the same cost, so ties are broken by convention. Equal characters always align.
Otherwise an insertion is preferred to a deletion, and a deletion to a replacement. Before the first aligned
character the labels are swapped: a missing prefix counts as insertions and an extra prefix as deletions. The bundled
noise rates were fitted under this convention.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

EDIT_OPERATIONS = ("ins", "del", "rep")
EDIT_COUNT_FIELDS = tuple(f"n_{operation}" for operation in EDIT_OPERATIONS)

_RESULT_TYPE = StructType(
    [StructField(name, IntegerType()) for name in EDIT_COUNT_FIELDS]
)
_LENGTH_BUCKETS = (16, 32, 64, 1024, 8192, 65536)
_MAX_CHARS_PER_BATCH = 250_000
_MAX_CELLS_PER_BATCH = 1 << 23

# Direction bits for the traceback. A match or replacement sets both.
_TAKES_OBSERVED, _TAKES_TRUE = 1, 2


def edit_counts(observed: Column | str, target: Column | str) -> Column:
    """Count the code point edits that turn ``target`` into ``observed``, as a struct ``(n_ins, n_del, n_rep)``.

    Nulls are treated as empty strings.
    """
    return F.arrow_udf(count_edits, _RESULT_TYPE)(observed, target)


def array_edit_counts(observed: Column | str, target: Column | str) -> Column:
    """Return ``edit_counts`` for each string in the array ``observed``. A null array is treated as empty."""
    return F.arrow_udf(_count_array_edits, ArrayType(_RESULT_TYPE))(observed, target)


def alignment(observed: Column | str, target: Column | str) -> Column:
    """Return the alignment used by ``edit_counts`` as an array of ``(true_char, observed_char)`` steps.

    One of the two fields is empty where a character was inserted or deleted.
    """
    return F.arrow_udf(
        trace_edits, "array<struct<true_char: string, observed_char: string>>"
    )(observed, target)


def _count_array_edits(observed: pa.Array, target: pa.Array) -> pa.Array:
    sizes = pc.list_value_length(observed).fill_null(0).to_numpy()
    counts = count_edits(
        observed.flatten(), target.take(np.repeat(np.arange(len(sizes)), sizes))
    )
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]), counts)


def count_edits(observed: pa.Array, target: pa.Array) -> pa.Array:
    """Count edits for one Arrow batch. Labels repeat heavily, so pairs are deduplicated before alignment."""
    pairs = _DistinctPairs(observed, target)
    counts = np.empty((len(EDIT_COUNT_FIELDS), pairs.count), dtype=np.int32)
    for pair_ids, texts in pairs.in_blocks(
        lambda height, width: _MAX_CHARS_PER_BATCH // max(height, width)
    ):
        counts[:, pair_ids] = _align(*texts)
    return pa.StructArray.from_arrays(
        [count[pairs.of_row] for count in counts], names=EDIT_COUNT_FIELDS
    )


def trace_edits(observed: pa.Array, target: pa.Array) -> pa.Array:
    """Compute the ``alignment`` steps for one Arrow batch, using the same kernel as ``count_edits``.

    The kernel stores every cell's direction bits. The traceback is then vectorized across all pairs in a block.
    """
    pairs = _DistinctPairs(observed, target)
    steps = [np.empty((3, 0), np.int64)]
    for pair_ids, texts in pairs.in_blocks(
        lambda height, width: _MAX_CELLS_PER_BATCH // (height * width)
    ):
        obs, i, tgt, j = texts
        directions = np.zeros((len(obs) + 1, len(tgt) + 1, len(pair_ids)), np.uint8)
        directions[1:, 0], directions[0, 1:] = _TAKES_OBSERVED, _TAKES_TRUE
        _align(*texts, directions)
        obs, tgt = (
            np.pad(text.astype(np.int64), [(1, 0), (0, 0)], constant_values=-1)
            for text in (obs, tgt)
        )
        while len(active := np.flatnonzero(i | j)):
            direction = directions[i[active], j[active], active]
            up = direction & _TAKES_OBSERVED > 0
            left = direction & _TAKES_TRUE > 0
            steps.append(
                [
                    pair_ids[active],
                    tgt[j[active] * left, active],
                    obs[i[active] * up, active],
                ]
            )
            i[active] -= up
            j[active] -= left
    steps = np.concatenate(steps[::-1], axis=1)
    sorted_ids, *points = steps[:, np.argsort(steps[0], kind="stable")]
    structs = pa.StructArray.from_arrays(
        list(map(_code_points_to_strings, points)), ["true_char", "observed_char"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(sorted_ids, np.arange(pairs.count + 1)), structs
    ).take(pairs.of_row)


def _code_points_to_strings(points: np.ndarray) -> pa.Array:
    """Convert each code point to a string, mapping -1 to the empty string."""
    distinct, indices = np.unique(points, return_inverse=True)
    return pa.array(
        [chr(point) if point >= 0 else "" for point in distinct.tolist()], pa.string()
    ).take(indices)


class _DistinctPairs:
    """The distinct pairs from two Arrow string arrays, with each row's pair index."""

    def __init__(self, observed: pa.Array, target: pa.Array):
        self._left, self._right = left, right = _DistinctTexts(
            observed
        ), _DistinctTexts(target)
        pairs, self.of_row = np.unique(
            left.of_row * len(right.lengths) + right.of_row, return_inverse=True
        )
        self._left_ids, self._right_ids = np.divmod(pairs, len(right.lengths))
        self.count = len(pairs)

    def in_blocks(
        self, max_pairs: Callable[[int, int], int]
    ) -> Iterator[tuple[np.ndarray, tuple[np.ndarray, ...]]]:
        """Yield the pair indices and ``_align`` arguments for each block.

        Pairs are bucketed by length so that one long string does not inflate the padding of all the others.
        ``max_pairs`` maps the height and width of the alignment matrix to the maximum block size.
        """
        left = self._left
        right = self._right
        left_ids = self._left_ids
        right_ids = self._right_ids
        buckets = (
            left.length_classes[left_ids] * (len(_LENGTH_BUCKETS) + 1)
            + right.length_classes[right_ids]
        )
        for bucket in np.unique(buckets):
            indices = np.flatnonzero(buckets == bucket)
            limit = max_pairs(
                left.lengths[left_ids[indices]].max() + 1,
                right.lengths[right_ids[indices]].max() + 1,
            )
            for pair_ids in np.array_split(indices, -(-len(indices) // max(1, limit))):
                yield pair_ids, (
                    *left.padded(left_ids[pair_ids]),
                    *right.padded(right_ids[pair_ids]),
                )


class _DistinctTexts:
    """The distinct strings of an Arrow array as code points, with each row's dictionary index."""

    def __init__(self, texts: pa.Array):
        encoded = texts.fill_null("").dictionary_encode()
        self.of_row = encoded.indices.to_numpy().astype(np.int64)
        self.lengths = pc.utf8_length(encoded.dictionary).to_numpy().astype(np.int64)
        self.length_classes = np.digitize(self.lengths, _LENGTH_BUCKETS)
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._points = np.frombuffer(
            "".join(encoded.dictionary.to_pylist()).encode("utf-32-le"), dtype="<u4"
        )

    def padded(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a code point matrix with one column per string, and the lengths. Padding values are arbitrary."""
        lengths = self.lengths[ids]
        positions = np.arange(lengths.max())[:, None] + self._starts[ids]
        return self._points.take(positions, mode="clip"), lengths


def _align(
    observed: np.ndarray,
    observed_lengths: np.ndarray,
    target: np.ndarray,
    target_lengths: np.ndarray,
    directions: np.ndarray | None = None,
) -> tuple[np.ndarray, ...]:
    """Fill the alignment matrices of many pairs at once, one anti-diagonal per step.

    A cell packs (cost, preference, insertions, deletions) into one integer, so a plain minimum picks the lowest-cost
    edit, breaks ties and propagates the counts. Only the previous two anti-diagonals are kept, indexed by the number
    of target characters consumed. If ``directions`` is given, each inner cell's direction bits are written to it.
    """
    height = len(observed)
    width = len(target)
    n_pairs = len(target_lengths)
    bits = (max(height, width) + 1).bit_length()
    deletion = 1
    insertion = 1 << bits
    preference = 1 << 2 * bits
    cost = 4 << 2 * bits
    cell_type = np.min_scalar_type(-(cost << bits))

    prev2, prev, curr = (
        np.zeros((width + 1, n_pairs), dtype=cell_type) for _ in range(3)
    )
    last_cells = np.zeros(n_pairs, dtype=cell_type)
    last_steps = observed_lengths + target_lengths
    reversed_observed = observed[::-1]
    for step in range(1, last_steps.max() + 1):
        start = max(1, step - height)
        stop = min(width, step - 1) + 1
        span = slice(start, stop)
        shifted = slice(start - 1, stop - 1)
        best = np.minimum(
            prev[span] + (cost + insertion),
            prev[shifted] + (cost + preference + deletion),
        )
        best = np.minimum(best, prev2[shifted] + (cost + 2 * preference))
        is_match = (
            reversed_observed[height - step + start : height - step + stop]
            == target[shifted]
        )
        curr[span] = np.where(is_match, prev2[shifted], best & ~(3 * preference))
        if directions is not None:
            columns = np.arange(start, stop)
            preferred = best // preference % 4 + 1
            directions[step - columns, columns] = np.where(
                is_match, _TAKES_OBSERVED | _TAKES_TRUE, preferred
            )
        if step <= height:
            curr[0] = step * (cost + deletion)
        if step <= width:
            curr[step] = step * (cost + insertion)

        finished = np.flatnonzero(last_steps == step)
        last_cells[finished] = curr[target_lengths[finished], finished]
        prev2, prev, curr = prev, curr, prev2

    n_ins = last_cells % preference // insertion
    n_del = last_cells % insertion
    return n_ins, n_del, last_cells // cost - n_ins - n_del
