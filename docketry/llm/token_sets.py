"""Sets of 64-bit tokens in one global order, rarest first, and the bounds that a Jaccard threshold implies."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from docketry.llm.arrays import (
    elements,
    ranges,
    run_start_mask,
    pack_by_bucket,
    text_chunk_slices,
)
from docketry.operators.relational import get_shuffle_partitions
from docketry.settings import require

CHUNK_BYTES = 2 << 20

# Tokens are counted in 2 ** 21 cells, so what is collected and broadcast has one size for every corpus.
_CELL_BITS = 21
_REMAINING_BITS = 64 - _CELL_BITS

Tokenize = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class JaccardThreshold:
    """A least Jaccard similarity, applied in exact integer arithmetic to numbers or arrays of them."""

    def __init__(self, similarity: float):
        require(
            0.01 <= similarity <= 1,
            "a similarity threshold must lie between 0.01 and 1",
        )
        self._above, self._below = (
            Fraction(similarity).limit_denominator(10_000).as_integer_ratio()
        )

    def least_partner(self, size):
        """The least size of, and the least overlap with, any set that is similar to one of this size."""
        return -(-size * self._above // self._below)

    def least_overlap(self, size, other_size):
        """Sets of these sizes are similar exactly if they share this many tokens."""
        return -(-(size + other_size) * self._above // (self._above + self._below))

    def is_met(self, overlap, size, other_size):
        """Whether this overlap makes sets of these sizes similar. This also works on columns."""
        return (
            overlap * (self._above + self._below) >= (size + other_size) * self._above
        )

    def largest_partner(self, size, overlap):
        """The size of the largest set that this overlap makes similar to one of this size."""
        return overlap * (self._above + self._below) // self._above - size

    def prefix_length(self, size):
        """The first token that two similar sets share is among this many first tokens of each."""
        return size - self.least_partner(size) + (size > 0)


@dataclass(frozen=True)
class TokenSets:
    """Set ``s`` is the ascending, distinct ``tokens[offsets[s]:offsets[s + 1]]``."""

    tokens: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray, offsets: np.ndarray) -> Self:
        tokens = tokens.copy()
        for start, stop in pairwise(offsets.tolist()):
            tokens[start:stop].sort()
        first = run_start_mask(tokens)
        first[offsets[offsets < len(tokens)]] = True
        return cls(
            tokens[first], offsets - np.searchsorted(np.flatnonzero(~first), offsets)
        )

    def __getitem__(self, number: int) -> np.ndarray:
        return self.tokens[self.offsets[number] : self.offsets[number + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def prefixes(self, lengths: np.ndarray) -> np.ndarray:
        """The first tokens of each set, in a row."""
        return self.tokens[ranges(self.offsets[:-1], lengths)]

    def parity(self, values: np.ndarray) -> np.ndarray:
        """For one value per token, the exclusive or over each set, as a signed number."""
        running = np.concatenate(
            [np.zeros(1, np.uint64), np.bitwise_xor.accumulate(values)]
        )[self.offsets]
        return (running[1:] ^ running[:-1]).view(np.int64)


class RarityOrder:
    """Orders all possible tokens by how often the corpus uses them.

    ``tokenize`` turns a batch of texts into hashed tokens and offsets. Each occurrence in ``texts`` is counted in the
    cell that its token's leading bits name. Replacing those bits by the cell's rank renames tokens one to one, so
    that rarer tokens are smaller numbers. Tokens that share a cell look commoner than they are. That costs a join
    some candidates but never a match, because prefix filters are exact under any order.
    """

    def __init__(self, texts: DataFrame, tokenize: Tokenize):
        counts = _count_tokens_by_cell(texts, tokenize)
        by_count = np.argsort(counts, kind="stable")
        ranks = np.empty(len(counts), np.uint32)
        ranks[by_count] = np.arange(len(counts))

        self.n_occurrences = int(counts.sum())
        self._counts = counts[by_count]
        self._tokenize = tokenize
        self._ranks = texts.sparkSession.sparkContext.broadcast(ranks)

    def sets_function(self) -> Callable[[pa.Array], TokenSets]:
        """For use in tasks: turns a batch of texts into their sets of renamed tokens."""
        tokenize, ranks = self._tokenize, self._ranks

        def sets_of(texts: pa.Array) -> TokenSets:
            tokens, offsets = tokenize(texts)
            rank = ranks.value[(tokens >> _REMAINING_BITS).view(np.int64)].astype(
                np.uint64
            )
            return TokenSets.of(
                rank << _REMAINING_BITS
                | tokens & np.uint64((1 << _REMAINING_BITS) - 1),
                offsets,
            )

        return sets_of

    def last_rare_token(self, margin: int) -> int:
        """No renamed token up to this one occurs more often than the average cell's count plus ``margin``."""
        n_rare_cells = np.searchsorted(
            self._counts, self._counts.mean() + margin, side="right"
        )
        return (int(n_rare_cells) << _REMAINING_BITS) - 1


def _count_tokens_by_cell(texts: DataFrame, tokenize: Tokenize) -> np.ndarray:
    """Every task counts into cells of its own, and ranges of cells are added up on all tasks."""
    per_bucket = -(-(1 << _CELL_BITS) // (4 * get_shuffle_partitions(texts)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << _CELL_BITS, np.int64)
        for batch in batches:
            for part in text_chunk_slices(batch["text"], CHUNK_BYTES):
                tokens, _ = tokenize(batch["text"][part])
                np.add.at(seen, (tokens >> _REMAINING_BITS).view(np.int64), 1)
        cells = np.flatnonzero(seen).astype(np.int32)
        yield pa.record_batch(
            pack_by_bucket(
                cells // per_bucket, cells=cells % per_bucket, counts=seen[cells]
            )
        )

    def add_up(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(per_bucket, np.int64)
        for batch in batches:
            np.add.at(sums, elements(batch["cells"])[0], elements(batch["counts"])[0])
        yield pa.record_batch({"bucket": [key[0].as_py()], "counts": [sums]})

    partial = texts.select("text").mapInArrow(
        count, "bucket long, cells array<int>, counts array<long>"
    )
    totals = (
        partial.groupBy("bucket")
        .applyInArrow(add_up, "bucket long, counts array<long>")
        .toArrow()
    )
    counts = np.zeros((1 << _CELL_BITS) + per_bucket, np.int64)
    sums, offsets = elements(totals["counts"])
    counts[ranges(np.asarray(totals["bucket"]) * per_bucket, np.diff(offsets))] = sums
    return counts[: 1 << _CELL_BITS]
