"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random sign vector. A trigram vector binds its three letters by multiplying their vectors,
each rotated by its position. A profile bundles the trigrams of a text, or of all training texts for a language, by
summing their vectors. A text is assigned the language whose profile has the highest cosine similarity to its own.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.llm.arrays import (
    to_code_points,
    mix64,
    lengths_to_offsets,
    parent_indices,
    text_chunk_slices,
)
from docketry.llm.corpus import sanitize_text
from docketry.settings import require

UNDETERMINED = "und"
DIMENSIONS = 2048

# Fraction of the expected cosine similarity a text must reach to count as written in a language.
MIN_FIT_SCORE = 0.5

# The prototypes are sent to every task, so their number is capped.
MAX_LANGUAGES = 1000

# Memory overhead of each row's profile within a chunk, in equivalent bytes of text.
_BYTES_PER_PROFILE = 512
_CHUNK_BYTES = 1 << 20
_TRIGRAMS_PER_PRODUCT = 512
_LETTER_BITS = 21
_WORD_BOUNDARY = 0


@dataclass(frozen=True)
class LanguageProfiles:
    """A unit-length prototype and an effective trigram count (``variety``) per language, in alphabetical order."""

    languages: list[str]
    prototypes: np.ndarray
    variety: np.ndarray

    @property
    def chance_deviation(self) -> float:
        """The standard deviation of the cosine similarity between two profiles that share no trigrams."""
        return self.prototypes.shape[1] ** -0.5

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the whole text's ``lang`` and ``score`` (cosine similarity, floored at 0).

        Returns ``und`` with score 0 if the text is null or has no letters, or if no languages were trained.
        Ties go to the first language. The result depends only on the text, so duplicate rows get the same result.
        """
        labels = pa.array([*self.languages, UNDETERMINED])

        def predict_language(texts: pa.Array) -> pa.Array:
            lang_ids, scores, _ = self._compare(texts)
            return pa.StructArray.from_arrays(
                [labels.take(lang_ids), pa.array(scores)], ["lang", "score"]
            )

        return F.arrow_udf(predict_language, "lang string, score double")(
            sanitize_text(text)
        )

    def recognizes(self, text: Column | str, min_fit: float = MIN_FIT_SCORE) -> Column:
        """Return whether the whole text is written in its nearest language, rather than just closest to it.

        A fixed score threshold would not work, because longer texts cover more of their language: ``n`` trigrams drawn
        from it reach a cosine of about ``sqrt(n / (n + variety))`` or more. A text is rejected if its score is more
        than ``2 * chance_deviation`` below ``min_fit`` times that value, as with unseen languages and long gibberish,
        or within that margin of 0. Returns false if the text is null or has no letters, or no languages were trained.
        """
        variety = np.append(self.variety, 1)
        noise_margin = 2 * self.chance_deviation

        def meets_threshold(texts: pa.Array) -> pa.Array:
            lang_ids, scores, lengths = self._compare(texts)
            expected = np.sqrt(lengths / (lengths + variety[lang_ids]))
            return pa.array(
                scores > np.maximum(noise_margin, min_fit * expected - noise_margin)
            )

        return F.arrow_udf(meets_threshold, "boolean")(sanitize_text(text))

    def _compare(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's nearest language index (``len(languages)`` if undetermined), score and trigram count."""
        n_languages, dimensions = self.prototypes.shape
        lang_ids, (scores, lengths) = np.full(len(texts), n_languages), np.zeros(
            (2, len(texts))
        )
        for chunk in (
            text_chunk_slices(texts, _CHUNK_BYTES, _BYTES_PER_PROFILE)
            if n_languages
            else ()
        ):
            trigrams, rows, counts = _count_trigrams(*_extract_trigrams(texts[chunk]))
            profiles = _bundle_profiles(
                trigrams, rows, counts, (chunk.stop - chunk.start, dimensions)
            )
            norms = np.linalg.norm(profiles, axis=1)
            nonempty = np.flatnonzero(norms)
            cosines = (
                np.einsum("td,ld->tl", profiles[nonempty], self.prototypes)
                / norms[nonempty, None]
            )
            lang_ids[chunk][nonempty], scores[chunk][nonempty] = cosines.argmax(
                axis=1
            ), cosines.max(axis=1)
            lengths[chunk] = np.bincount(rows, counts, len(profiles))
        return lang_ids, scores.clip(0, 1), lengths


def train_language_profiles(
    examples: DataFrame, dimensions: int = DIMENSIONS
) -> LanguageProfiles:
    """Train a prototype for each ``lang`` on the full ``text`` of all its examples.

    Bundling is a sum, so trigrams are counted first and each is bound once. Grouping by trigram also spreads a dominant
    language across all tasks. Rows with a null ``lang`` or no letters are skipped, duplicate rows count each time,
    other columns are ignored, and empty input produces profiles with no languages.
    """
    require(
        dimensions >= 256 and dimensions % 64 == 0,
        "dimensions must be a multiple of 64, and at least 256",
    )

    def build_partial_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("trigram")
            langs = batch["lang"].dictionary_encode()
            rows, counts, n_languages = (
                langs.indices.to_numpy(),
                batch["n"].to_numpy(),
                len(langs.dictionary),
            )
            profiles = _bundle_profiles(
                batch["trigram"].to_numpy(),
                rows,
                counts,
                (n_languages, dimensions),
                np.float64,
            )

            # Append the sum of weights and the sum of squared weights as two extra dimensions.
            moments = (
                np.bincount(rows, _trigram_weights(counts) ** power, n_languages)
                for power in (1, 2)
            )
            sums = np.column_stack([profiles, *moments])
            lang, dimension = np.indices(sums.shape).reshape(2, -1)
            yield pa.record_batch(
                {
                    "lang": langs.dictionary.take(lang),
                    "dimension": dimension,
                    "value": sums.ravel(),
                }
            )

    labelled = examples.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    ).where("lang IS NOT NULL")
    counts = labelled.mapInArrow(
        _count_trigrams_by_language, "lang string, trigram long, n long"
    )
    totals = counts.groupBy("lang", "trigram").agg(F.sum("n").alias("n"))
    partial_profiles = totals.mapInArrow(
        build_partial_profiles, "lang string, dimension long, value double"
    )
    entries = partial_profiles.groupBy("lang", "dimension").agg(
        F.sum("value").alias("value")
    )
    max_entries = MAX_LANGUAGES * (dimensions + 2)
    table = entries.orderBy("lang", "dimension").limit(max_entries + 1).toArrow()
    require(
        len(table) <= max_entries,
        f"the examples name more than {MAX_LANGUAGES} languages",
    )
    sums, moments = np.hsplit(
        np.asarray(table["value"]).reshape(-1, dimensions + 2), [dimensions]
    )
    prototypes = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return LanguageProfiles(
        table["lang"].unique().to_pylist(),
        prototypes,
        moments[:, 0] ** 2 / moments[:, 1],
    )


def _count_trigrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        for chunk in text_chunk_slices(batch["text"], _CHUNK_BYTES):
            trigrams, rows = _extract_trigrams(batch["text"][chunk])
            trigrams, lang_ids, counts = _count_trigrams(
                trigrams, langs.indices.to_numpy()[chunk][rows]
            )
            yield pa.record_batch(
                {
                    "lang": langs.dictionary.take(lang_ids),
                    "trigram": trigrams,
                    "n": counts,
                }
            )


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all trigrams, each packed into an integer, and their source row indices.

    Letters are lowercased and combining marks are kept. A run of any other characters counts as one word boundary, as
    does each end of a text.
    """
    code_points, offsets = to_code_points(texts)
    counts = np.bincount(code_points, minlength=1)
    lowercase = np.full(len(counts), _WORD_BOUNDARY, np.int32)
    is_letter = np.zeros(len(counts), bool)
    for code_point in np.flatnonzero(counts).tolist():
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            lowercase[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )

    starts = offsets + np.arange(len(offsets))
    code_points = np.insert(code_points, offsets, 0)
    has_letter = np.logical_or.reduceat(is_letter[code_points], starts)
    letters = lowercase[code_points]
    keep_mask = np.append(
        True, (letters[1:] != _WORD_BOUNDARY) | (letters[:-1] != _WORD_BOUNDARY)
    )
    keep_mask[starts] = True
    letters = letters[keep_mask].astype(np.int64)
    lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)

    # Assign each trigram to the row of its middle character, which cannot be a text separator or a doubled boundary.
    rows = parent_indices(lengths)
    is_boundary = letters == _WORD_BOUNDARY
    is_middle = has_letter[rows] & ~(is_boundary & np.roll(is_boundary, -1))
    is_middle[lengths_to_offsets(lengths)[:-1]] = False
    trigrams = (
        letters[:-2] << 2 * _LETTER_BITS | letters[1:-1] << _LETTER_BITS | letters[2:]
    )
    return trigrams[is_middle[1:-1]], rows[is_middle]


def _count_trigrams(
    trigrams: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (trigram, row) pairs and their counts. Equal trigrams are contiguous in the output."""
    encoded = pa.array(trigrams).dictionary_encode()
    pairs, counts = np.unique(
        encoded.indices.to_numpy().astype(np.int64) << 32 | rows, return_counts=True
    )
    return encoded.dictionary.to_numpy()[pairs >> 32], pairs & 0xFFFFFFFF, counts


def _bind_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the sign vector of each trigram. Signs are computed as bits, so multiplication is XOR."""
    word_indices = np.arange(dimensions // 64, dtype=np.uint64)
    bits = np.zeros((len(trigrams), len(word_indices)), "<u8")
    for position in range(3):
        letters = (
            trigrams >> position * _LETTER_BITS & (1 << _LETTER_BITS) - 1
        ).astype(np.uint64)
        bits ^= np.roll(mix64(letters[:, None] << 32 | word_indices), position, axis=1)
    return np.unpackbits(bits.view(np.uint8), axis=1).view(np.int8) * np.int8(
        2
    ) - np.int8(1)


def _trigram_weights(counts: np.ndarray) -> np.ndarray:
    """Weight each trigram by the square root of its count, so that a few frequent trigrams do not dominate.

    Weights are scaled and rounded to integers so that their sum is independent of summation order.
    """
    return np.rint(8 * np.sqrt(counts))


def _bundle_profiles(
    trigrams: np.ndarray,
    rows: np.ndarray,
    counts: np.ndarray,
    shape: tuple[int, int],
    dtype: type = np.float32,
) -> np.ndarray:
    """Build one profile per row from trigram counts. Equal trigrams must be contiguous in the input."""
    weights = _trigram_weights(counts)
    encoded = pa.array(trigrams).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    columns = encoded.indices.to_numpy()
    profiles = np.zeros(shape, dtype)
    for start in np.arange(
        0, len(distinct), _TRIGRAMS_PER_PRODUCT, dtype=columns.dtype
    ):
        vectors = _bind_trigrams(
            distinct[start : start + _TRIGRAMS_PER_PRODUCT], shape[1]
        ).astype(dtype)
        chunk = slice(*np.searchsorted(columns, [start, start + _TRIGRAMS_PER_PRODUCT]))
        weight_matrix = np.zeros((shape[0], len(vectors)), dtype)
        weight_matrix[rows[chunk], columns[chunk] - start] = weights[chunk]
        nonzero_rows = np.flatnonzero(weight_matrix.any(axis=1))
        profiles[nonzero_rows] += weight_matrix[nonzero_rows] @ vectors
    return profiles.astype(np.float64)
