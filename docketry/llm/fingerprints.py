"""Column functions for document fingerprints and span comparisons, based on polynomial prefix hashes.

Lengths and 0-based positions are measured in code points, and null text is treated as empty. All functions run row by
row without a shuffle, so duplicate rows are preserved, empty input produces empty output, and other columns are
ignored. Each text is hashed in full, so memory usage grows with the longest text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from docketry.llm.arrays import (
    make_binary_array,
    get_byte_buffers,
    to_code_points,
    mix64,
    parent_indices,
    chunk_slices,
    text_chunk_slices,
)
from docketry.llm.corpus import sanitize_text
from docketry.llm.polyhash import PolynomialHash, PrefixHashes, longest_match_lengths

_SEED = 20_250_301
_CHUNK_BYTES = 128 << 10
_SPANS_PER_BATCH = 1 << 13

# Checkpoints are the lengths with at most four significant bits: 0, 1, ... 16, 18, ... 32, 36, and so on. A fingerprint
# stores the largest checkpoints that fit in its text, down to a sixteenth of the text's length.
_N_CHECKPOINTS = 32

# One-permutation MinHash: all spans of this length are binned by hash, and each bin keeps its minimum. The selection
# depends only on content, so an edit only affects the bins of the spans it overlaps.
_SPAN_LENGTH = 16
_N_BINS = 64
_EMPTY_BIN = 0xFFFF

_FINGERPRINT_DTYPE = np.dtype(
    [
        ("length", ">u4"),
        ("whole", ">u8"),
        ("starts", ">u4", _N_CHECKPOINTS),
        ("ends", ">u4", _N_CHECKPOINTS),
        ("inner", ">u2", _N_BINS),
    ]
)


def fingerprint(text: Column | str) -> Column:
    """Compute a 396-byte fingerprint: text length, full hash, 32 prefix and 32 suffix hashes, and 64 MinHash values."""
    return F.arrow_udf(_compute_fingerprints, "binary")(sanitize_text(text))


def estimate_similarity(one: Column | str, other: Column | str) -> Column:
    """Estimate from two fingerprints the fraction of the longer text that is shared, regardless of edit position.

    Returns the greater of ``prefix_suffix_similarity`` and a MinHash estimate with a standard error of about 0.06. The
    result is exactly 1 for equal texts, and null unless both values are fingerprints.
    """
    return F.greatest(
        prefix_suffix_similarity(one, other),
        F.arrow_udf(_minhash_similarities, "double")(one, other),
    )


def prefix_suffix_similarity(one: Column | str, other: Column | str) -> Column:
    """Estimate from two fingerprints the fraction of the longer text covered by the common prefix and suffix.

    The result is exactly 1 for equal texts, including empty ones. Each match length is rounded down to a checkpoint,
    losing less than a ninth, and counts as 0 if below a sixteenth of the longer text. Returns null unless both values
    are fingerprints.
    """
    return F.arrow_udf(_prefix_suffix_similarities, "double")(one, other)


def common_extension(
    text: Column | str,
    start: Column | int,
    other: Column | str,
    other_start: Column | int,
) -> Column:
    """Return the longest common extension, in code points, from ``start`` in ``text`` and ``other_start`` in ``other``.

    The two texts may be the same. Returns 0 if either position is null or out of bounds.
    """
    args = (
        sanitize_text(text),
        sanitize_text(other),
        _number(start),
        _number(other_start),
    )
    return F.arrow_udf(_longest_common_extensions, "long")(*args)


def spans_equal(
    text: Column | str,
    start: Column | int,
    other: Column | str,
    other_start: Column | int,
    length: Column | int,
) -> Column:
    """Check whether two spans are equal. Returns false for a null position or length, or an out-of-bounds span."""
    args = (
        sanitize_text(text),
        sanitize_text(other),
        _number(start),
        _number(other_start),
        _number(length),
    )
    return F.arrow_udf(_spans_equal, "boolean")(*args)


def _number(value: Column | int) -> Column:
    return F.coalesce(F.lit(value).cast("long"), F.lit(-1))


def _last_checkpoint(lengths: np.ndarray) -> np.ndarray:
    shift = np.maximum(np.frexp(lengths)[1] - 4, 0)
    return 8 * shift + (lengths >> shift)


def _checkpoint_length(checkpoints: np.ndarray) -> np.ndarray:
    shift = np.maximum(checkpoints // 8 - 1, 0)
    return np.maximum(checkpoints - 8 * shift, 0) << shift


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    hasher = PolynomialHash(_SEED)
    records = np.zeros(len(texts), _FINGERPRINT_DTYPE)
    for chunk in text_chunk_slices(texts, _CHUNK_BYTES):
        code_points, offsets = to_code_points(texts[chunk])
        hashes = hasher.prefixes(code_points)
        lengths = np.diff(offsets)
        checkpoint_lengths = _checkpoint_length(
            _last_checkpoint(lengths)[:, None] - np.arange(_N_CHECKPOINTS)
        )
        records["length"][chunk] = lengths
        records["whole"][chunk] = hashes.of_spans(offsets[:-1], lengths)
        records["starts"][chunk] = (
            hashes.of_spans(offsets[:-1, None], checkpoint_lengths) >> 32
        )
        records["ends"][chunk] = (
            hashes.of_spans(offsets[1:, None] - checkpoint_lengths, checkpoint_lengths)
            >> 32
        )
        records["inner"][chunk] = _minhash_spans(hashes, offsets) >> 16 & _EMPTY_BIN
    return make_binary_array(
        records.view(np.uint8), np.arange(len(texts) + 1) * _FINGERPRINT_DTYPE.itemsize
    )


def _minhash_spans(hashes: PrefixHashes, offsets: np.ndarray) -> np.ndarray:
    min_hashes = np.full((len(offsets) - 1) * _N_BINS, np.iinfo(np.uint64).max)
    for batch_start in range(0, offsets[-1], _SPANS_PER_BATCH):
        spans = mix64(hashes.of_windows(batch_start, _SPANS_PER_BATCH, _SPAN_LENGTH))
        rows = parent_indices(
            np.diff(
                offsets.clip(
                    batch_start, batch_start + _SPANS_PER_BATCH + _SPAN_LENGTH - 1
                )
            )
        )
        spans[rows[: len(spans)] != rows[_SPAN_LENGTH - 1 :]] = np.iinfo(np.uint64).max
        np.minimum.at(
            min_hashes,
            rows[: len(spans)] * _N_BINS + (spans.view(np.int64) & _N_BINS - 1),
            spans,
        )
    return min_hashes.reshape(-1, _N_BINS)


def _unpack_fingerprints(
    one: pa.Array, other: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of the rows where both values are fingerprints, and each side's records for those rows."""
    one, other = one.fill_null(b""), other.fill_null(b"")
    valid = np.all(
        [
            np.diff(get_byte_buffers(side)[1]) == _FINGERPRINT_DTYPE.itemsize
            for side in (one, other)
        ],
        axis=0,
    )
    return valid, *(
        get_byte_buffers(side.filter(valid))[0].view(_FINGERPRINT_DTYPE)
        for side in (one, other)
    )


def _minhash_similarities(one: pa.Array, other: pa.Array) -> pa.Array:
    """Estimate Jaccard similarity from the matching bins and convert it to a shared fraction of the longer text."""
    valid, a, b = _unpack_fingerprints(one, other)
    is_used = (a["inner"] != _EMPTY_BIN) | (b["inner"] != _EMPTY_BIN)
    jaccard = (is_used & (a["inner"] == b["inner"])).sum(axis=1) / np.maximum(
        is_used.sum(axis=1), 1
    )
    lengths = np.array([a["length"], b["length"]], np.int64)
    n_spans = np.maximum(lengths - _SPAN_LENGTH + 1, 0)
    n_common_spans = np.minimum(
        jaccard / (1 + jaccard) * n_spans.sum(axis=0), n_spans.min(axis=0)
    )
    similarities = np.zeros(len(valid))
    similarities[valid] = n_common_spans / np.maximum(lengths.max(axis=0), 1)
    return pa.array(similarities, mask=~valid)


def _prefix_suffix_similarities(one: pa.Array, other: pa.Array) -> pa.Array:
    valid, a, b = _unpack_fingerprints(one, other)
    lengths = np.array([a["length"], b["length"]], np.int64)
    last_checkpoints = _last_checkpoint(lengths)
    base_checkpoint = last_checkpoints.max(axis=0) - _N_CHECKPOINTS

    def find_match_lengths(field: str) -> np.ndarray:
        def hashes_match(rows: np.ndarray, steps: np.ndarray) -> np.ndarray:
            index_a, index_b = last_checkpoints[:, rows] - base_checkpoint[rows] - steps
            return a[field][rows, index_a] == b[field][rows, index_b]

        steps = longest_match_lengths(
            last_checkpoints.min(axis=0) - base_checkpoint, hashes_match
        )
        return np.where(steps > 0, _checkpoint_length(base_checkpoint + steps), 0)

    common_lengths = np.minimum(
        find_match_lengths("starts") + find_match_lengths("ends"), lengths.min(axis=0)
    )
    similarities = np.zeros(len(valid))
    similarities[valid] = np.where(
        a == b, 1.0, common_lengths / np.maximum(lengths.max(axis=0), 1)
    )
    return pa.array(similarities, mask=~valid)


def _iter_prefix_hashes(
    texts: pa.Array, others: pa.Array, starts: pa.Array, other_starts: pa.Array
) -> Iterator[tuple[np.ndarray, PrefixHashes, np.ndarray, np.ndarray]]:
    """Yield, per chunk, the rows with two valid positions, prefix hashes, flattened positions and remaining lengths."""
    hasher = PolynomialHash(_SEED)
    positions = np.array([starts, other_starts])
    for chunk in chunk_slices(
        np.diff(get_byte_buffers(texts)[1] + get_byte_buffers(others)[1]) + 1,
        _CHUNK_BYTES,
    ):
        code_points, offsets = to_code_points(
            pa.concat_arrays([texts[chunk], others[chunk]])
        )
        remaining = (np.diff(offsets).reshape(2, -1) - positions[:, chunk]).min(axis=0)
        valid = np.flatnonzero(
            (remaining >= 0) & (positions[:, chunk] >= 0).all(axis=0)
        )
        flat_positions = offsets[:-1].reshape(2, -1) + positions[:, chunk]
        yield valid + chunk.start, hasher.prefixes(code_points), flat_positions[
            :, valid
        ], remaining[valid]


def _longest_common_extensions(
    texts: pa.Array, others: pa.Array, starts: pa.Array, other_starts: pa.Array
) -> pa.Array:
    extensions = np.zeros(len(texts), np.int64)
    for rows, hashes, positions, remaining in _iter_prefix_hashes(
        texts, others, starts, other_starts
    ):
        extensions[rows] = hashes.common_extension(*positions, remaining)
    return pa.array(extensions)


def _spans_equal(
    texts: pa.Array,
    others: pa.Array,
    starts: pa.Array,
    other_starts: pa.Array,
    lengths: pa.Array,
) -> pa.Array:
    is_equal = np.zeros(len(texts), bool)
    for rows, hashes, positions, remaining in _iter_prefix_hashes(
        texts, others, starts, other_starts
    ):
        length = lengths.to_numpy()[rows]
        in_bounds = (length >= 0) & (length <= remaining)
        is_equal[rows[in_bounds]] = hashes.equal(
            *positions[:, in_bounds], length[in_bounds]
        )
    return pa.array(is_equal)
