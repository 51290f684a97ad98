"""Score documents by the cross-entropy difference of two n-gram models (Moore and Lewis, 2010).

The models are as large as the corpus, so they are never collected on one node. The corpus is split into chunks of a few
megabytes. Each chunk sends its distinct n-grams and their counts up the aggregation tree in ``count_levels``, receives
the corpus totals in the same order, and uses them to score its documents. This bounds skew: however frequent an n-gram
is, each chunk sends it once, and no aggregation cell receives it much more than ``fan_in`` times.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.llm.arrays import (
    make_binary_array,
    get_byte_buffers,
    make_list_array,
    mix64,
    parent_indices,
    text_chunk_slices,
)
from docketry.llm.corpus import sanitize_text
from docketry.llm.count_levels import (
    FAN_IN,
    MESSAGE_SCHEMA,
    AggregationLevel,
    answer,
    unpack_totals,
)
from docketry.llm.scratch import leaving_only_its_result, save
from docketry.llm.words import hashed_words
from docketry.settings import require

CHUNK_BYTES = 4 << 20

# The low bits of a key encode its type: 01 for the end-of-text token, 11 for a word, and 0 for a longer n-gram.
_END_OF_TEXT = np.uint64(1)

# Each n-gram has two counts: one over the target documents and one over all documents.
_N_MODELS = 2

_CHUNKS_SCHEMA = (
    "is_target boolean, doc_ids array<long>, offsets array<long>, packed binary"
)
_SCORES_SCHEMA = "doc_id long, is_target boolean, n_tokens long, target_loss double, background_loss double"


@dataclass(frozen=True)
class NgramModel:
    """Hyperparameters shared by the target and background models.

    Unigram probabilities are smoothed by adding ``word_prior`` to every count in the shared vocabulary. Each longer
    context, up to ``order - 1`` tokens, adds ``context_prior`` pseudo-counts distributed by the next lower-order model.
    """

    order: int = 2
    word_prior: float = 0.5
    context_prior: float = 100.0

    def __post_init__(self):
        require(
            min(self.order, self.word_prior, self.context_prior) > 0,
            "order and priors must be positive",
        )


@dataclass(frozen=True)
class _CorpusTotals:
    n_words: int = 0
    n_target: int = 0
    n_background: int = 0


@leaving_only_its_result
def score_cross_entropy(
    docs: DataFrame,
    is_target: Column,
    model: NgramModel = NgramModel(),
    chunk_bytes: int = CHUNK_BYTES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Score how much better a model of the target documents predicts each document than a model of all documents.

    Returns ``doc_id``, ``is_target``, ``n_tokens``, ``target_loss`` and ``background_loss`` in bits per token, and
    their difference ``score`` (lower is closer to the target). Text is split on ASCII whitespace, with A-Z lowercased
    and an end-of-text token appended. To keep the models comparable, both use the full corpus vocabulary and background
    counts are scaled to the target size. Scoring is leave-one-out: a document's own counts are excluded from both
    models, so being in the target set gives it no advantage.

    Returns one row per input row, even for null or duplicate IDs. A null or empty text contains only the end-of-text
    token, a null ``is_target`` is treated as false, and other columns are ignored. With no target documents, both
    models are uniform and every score is 0. A text longer than ``chunk_bytes`` gets its own chunk.
    """

    def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for flag_value in (False, True):
                rows = batch.filter(pc.equal(batch["is_target"], flag_value))
                for chunk in text_chunk_slices(rows["text"], chunk_bytes):
                    yield _pack_chunk(rows[chunk])

    target_flag = F.coalesce(is_target, F.lit(False)).alias("is_target")
    rows = docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text"), target_flag
    )
    chunks = save(
        rows.mapInArrow(pack_chunks, _CHUNKS_SCHEMA).withColumn(
            "chunk", F.monotonically_increasing_id()
        )
    )

    level = AggregationLevel.first(chunks.count(), fan_in)
    responses, sums = answer(
        _build_count_requests(chunks, model.order, level),
        level,
        _N_MODELS,
        _word_totals,
    )
    totals = _CorpusTotals(*sums)

    def score(chunk: pa.Table, chunk_responses: pa.Table) -> pa.Table:
        return _score_chunk(
            chunk, *unpack_totals(chunk_responses, _N_MODELS), model, totals
        )

    losses = (
        chunks.groupBy("chunk")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(score, _SCORES_SCHEMA)
    )
    return losses.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def _pack_chunk(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Pack documents into one row, compressing the text so that Spark stores, sorts and shuffles less data."""
    data, offsets = get_byte_buffers(docs["text"])
    return pa.record_batch(
        {
            "is_target": docs["is_target"][:1],
            "doc_ids": make_list_array(docs["doc_id"], np.array([0, len(docs)])),
            "offsets": [offsets],
            "packed": [pa.compress(data, "zstd", asbytes=True)],
        }
    )


def _unpack_chunk_texts(chunks: pa.RecordBatch | pa.Table, row: int) -> pa.Array:
    offsets = chunks["offsets"][row].values.to_numpy()
    data = pa.decompress(chunks["packed"][row].as_buffer(), offsets[-1], "zstd")
    return make_binary_array(np.frombuffer(data, np.uint8), offsets).view(pa.string())


def _build_count_requests(
    chunks: DataFrame, order: int, level: AggregationLevel
) -> DataFrame:
    """Build requests with each chunk's distinct n-grams and its contribution to their target and background counts."""

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (chunk_id, is_target) in enumerate(
                zip(batch["chunk"], batch["is_target"], strict=True)
            ):
                keys, counts = np.unique(
                    _ngram_keys(_unpack_chunk_texts(batch, row), order)[0],
                    return_counts=True,
                )
                yield level.questions_of_chunk(
                    chunk_id.as_py(),
                    keys,
                    np.array([counts * is_target.as_py(), counts]),
                )

    return chunks.mapInArrow(emit_requests, MESSAGE_SCHEMA)


def _word_totals(keys: np.ndarray, totals: np.ndarray) -> list[int]:
    """Return these keys' contribution to the vocabulary size, target token count and total token count."""
    is_word = keys % 2 == 1
    return [int(is_word.sum()), *totals[:, is_word].sum(axis=1).tolist()]


def _score_chunk(
    chunk: pa.Table,
    target_counts: np.ndarray,
    background_counts: np.ndarray,
    model: NgramModel,
    totals: _CorpusTotals,
) -> pa.Table:
    keys, prev_idx, lengths = _ngram_keys(_unpack_chunk_texts(chunk, 0), model.order)
    doc_idx = parent_indices(lengths)
    is_target = chunk["is_target"][0].as_py()
    _, key_indices = np.unique(keys, return_inverse=True)
    doc_counts = [_occurrence_counts(doc_idx << 32 | idx) for idx in key_indices]
    n_target = totals.n_target - is_target * lengths

    def compute_loss(
        corpus_counts: np.ndarray, includes_chunk: bool, n_tokens: np.ndarray
    ) -> np.ndarray:
        scale = (n_target / np.maximum(n_tokens, 1))[doc_idx]
        counts = [
            (corpus_counts[idx] - includes_chunk * n) * scale
            for idx, n in zip(key_indices, doc_counts, strict=True)
        ]
        probability = (counts[0] + model.word_prior) / (
            n_target + model.word_prior * totals.n_words
        )[doc_idx]
        for length in range(1, model.order):
            context_counts = np.where(
                keys[0] == _END_OF_TEXT, counts[0], counts[length - 1]
            )[prev_idx]
            probability = (counts[length] + model.context_prior * probability) / (
                context_counts + model.context_prior
            )
        return np.bincount(doc_idx, -np.log2(probability)) / lengths

    return pa.table(
        {
            "doc_id": chunk["doc_ids"][0].values,
            "is_target": np.full(len(lengths), is_target),
            "n_tokens": lengths,
            "target_loss": compute_loss(target_counts, is_target, n_target),
            "background_loss": compute_loss(
                background_counts, True, totals.n_background - lengths
            ),
        }
    )


def _ngram_keys(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-gram keys ending at each token (one row per order), previous-token indices and text lengths.

    A text's end-of-text token also serves as the entire context of its first token.
    """
    words, word_offsets = hashed_words(texts)
    tokens = np.insert(words | np.uint64(3), word_offsets[1:], _END_OF_TEXT)
    offsets = word_offsets + np.arange(len(word_offsets))
    prev_idx = np.arange(-1, len(tokens) - 1)
    prev_idx[offsets[:-1]] = offsets[1:] - 1
    keys = [tokens]
    for length in range(1, order):
        context = np.where(tokens == _END_OF_TEXT, tokens, keys[-1])[prev_idx]
        keys.append(mix64(mix64(context + np.uint64(length)) ^ tokens) << 1)
    return np.array(keys), prev_idx, np.diff(offsets)


def _occurrence_counts(values: np.ndarray) -> np.ndarray:
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes]
