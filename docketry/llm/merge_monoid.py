"""Byte-pair encoding (BPE) as a monoid: the encoding of a concatenation is derived from the encodings of its parts.

Repeatedly merging the lowest-ranked adjacent pair yields the unique token sequence in which all adjacent pairs are
*compatible*: re-encoding their concatenated bytes produces the same two tokens. This holds because the first merge to
cross a token boundary in such a sequence would also occur when encoding that pair alone.

Two encodings can therefore be joined by re-encoding a window of whole tokens around their boundary. If the window's
first and last tokens are unchanged, every adjacent pair in the result is compatible, which proves that nothing outside
the window changes. Otherwise, the window is doubled on the side that changed.
"""

from collections.abc import Mapping
from heapq import heapify, heappop, heappush

Tokens = tuple[bytes, ...]

_MAX_CACHED_TEXT_BYTES = 12
_TEXT_CACHE_SIZE = 200_000

# Split long texts at a multiple of this so that tokens stay aligned across long runs of a single character.
_ALIGNMENT = 64


class MergeMonoid:
    """Encodings under ``ranks``, which must hold every single byte. The empty tuple is the neutral element."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._rank_of = ranks.get
        self._known: dict[bytes, Tokens] = {}

    def encode(self, text: bytes) -> Tokens:
        """Recursively encode both halves of ``text``, down to single bytes, and join the results."""
        if len(text) < 2:
            return (text,) if text else ()
        mid = len(text) // 2
        mid = mid - mid % _ALIGNMENT or mid
        return self.join(self._encoded_half(text[:mid]), self._encoded_half(text[mid:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Return the encoding of the concatenated bytes of ``left`` and ``right``."""
        if not left or not right:
            return left + right
        n_left = n_right = 1
        while True:
            text = b"".join(left[-n_left:] + right[:n_right])
            window = self._known.get(text) or self._remembered(text, self.merged(text))
            left_stable = n_left >= len(left) or window[0] == left[-n_left]
            right_stable = n_right >= len(right) or window[-1] == right[n_right - 1]
            if left_stable and right_stable:
                return left[:-n_left] + window + right[n_right:]
            n_left *= 1 if left_stable else 2
            n_right *= 1 if right_stable else 2

    def merged(self, text: bytes) -> Tokens:
        """Encode a window with standard BPE: repeatedly merge the lowest-ranked adjacent pair, leftmost first."""
        get_rank, size = self._rank_of, len(text)
        token_ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(text[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            mid = token_ends[start]
            if start < mid < end and token_ends[mid] == end:
                token_ends[start], token_ends[mid], prev_starts[end] = end, 0, start
                if (
                    start
                    and (rank := get_rank(text[prev_starts[start] : end])) is not None
                ):
                    heappush(heap, (rank, prev_starts[start], end))
                if (
                    end < size
                    and (rank := get_rank(text[start : token_ends[end]])) is not None
                ):
                    heappush(heap, (rank, start, token_ends[end]))
        return tuple([text[start:end] for start, end in enumerate(token_ends) if end])

    def _encoded_half(self, text: bytes) -> Tokens:
        return self._known.get(text) or self._remembered(text, self.encode(text))

    def _remembered(self, text: bytes, tokens: Tokens) -> Tokens:
        if len(text) <= _MAX_CACHED_TEXT_BYTES:
            if len(self._known) >= _TEXT_CACHE_SIZE:
                self._known.clear()
            self._known[text] = tokens
        return tokens
