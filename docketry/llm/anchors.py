"""Select the subset of corpus suffixes that must be sorted to find all long repeated substrings.

A *window* is a substring of the target length. Its *anchor* is the position of its minimizer: the substring of one
third that length with the smallest rolling hash. The minimizer depends only on the window's content, so equal windows
have equal anchors at the same offset. Adjacent windows usually share an anchor, and such a run of windows is a *piece*.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from docketry.llm.arrays import get_byte_buffers, run_offsets

# A piece covers ``length`` bytes of its document beginning at ``start``, and ``group`` is the hash of the minimizer at
# offset ``anchor`` within it. If the piece repeats periodically, ``periodic_end`` is where the repetition ends.
PIECES_SCHEMA = (
    "doc_id long, group long, start long, length int, anchor int, periodic_end long"
)

_WINDOWS_PER_BATCH = 1 << 16
_POSITION_BITS = 24
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def anchor_length(window: int) -> int:
    return -(-window // 3)


def find_pieces(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the pieces of each ``doc_id`` and binary ``text``. Hashing memory is independent of text length."""
    n = _WINDOWS_PER_BATCH + window
    powers = np.full(n + 1, _HASH_MULTIPLIER, np.uint64).cumprod()[1:]
    inverse_powers = np.full(n, pow(_HASH_MULTIPLIER, -1, 1 << 64), np.uint64).cumprod()
    for batch in batches:
        data, offsets = get_byte_buffers(batch["text"])
        n_windows = np.maximum(np.diff(offsets) - window + 1, 0)
        counts = np.column_stack([n_windows, np.diff(offsets) - n_windows]).ravel()
        is_window_start = np.tile([True, False], len(batch)).repeat(counts)
        segment_results = []
        for segment_start in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
            segment = slice(
                segment_start, segment_start + _WINDOWS_PER_BATCH + window - 1
            )
            pieces = _segment_pieces(
                data[segment], is_window_start[segment], window, powers, inverse_powers
            )
            segment_results.append((pieces[0] + segment_start, *pieces[1:]))
        if segment_results:
            start, length, anchor, group, periodic_length = map(
                np.concatenate, zip(*segment_results, strict=True)
            )
            rows = np.searchsorted(offsets, start, side="right") - 1
            start -= offsets[rows]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "group": group.view(np.int64),
                    "start": start,
                    "length": length.astype(np.int32),
                    "anchor": anchor.astype(np.int32),
                    "periodic_end": pa.array(
                        start + periodic_length, mask=periodic_length == 0
                    ),
                }
            )


def _segment_pieces(
    data: np.ndarray,
    is_window_start: np.ndarray,
    window: int,
    powers: np.ndarray,
    inverse_powers: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the start, length, anchor offset, anchor hash and periodic run length of each piece."""
    k = anchor_length(window)
    mask = np.uint64((1 << _POSITION_BITS) - 1)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=prefix_sums[1:])
    hashes = (prefix_sums[k:] - prefix_sums[:-k]) * inverse_powers[: len(data) - k + 1]

    minimizers = hashes & ~mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, window - k + 1 - covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    anchors = np.where(
        is_window_start[: len(minimizers)], (minimizers & mask).view(np.int64), -1
    )
    runs = run_offsets(anchors)
    is_piece = anchors[runs[:-1]] >= 0
    start = runs[:-1][is_piece]
    end = runs[1:][is_piece] + window - 1
    anchor = anchors[start]

    # Text with a short period produces a piece every few windows. Collapse consecutive duplicates into the first.
    piece_hashes = (prefix_sums[end] - prefix_sums[start]) * inverse_powers[start]
    skipped = start - np.cumsum(end - start - window + 1)
    duplicate_runs = run_offsets(piece_hashes, end - start, skipped)
    keep_mask = np.ones(len(start), bool)
    periodic_length = np.zeros(len(start), np.int64)
    for run in np.flatnonzero(np.diff(duplicate_runs) > 1):
        first = duplicate_runs[run]
        last = duplicate_runs[run + 1] - 1
        if np.array_equal(
            data[start[first] : end[last - 1]], data[start[first + 1] : end[last]]
        ):
            keep_mask[first + 1 : last + 1], periodic_length[first] = (
                False,
                end[last] - start[first],
            )
    return tuple(
        column[keep_mask]
        for column in (
            start,
            end - start,
            anchor - start,
            hashes[anchor],
            periodic_length,
        )
    )
