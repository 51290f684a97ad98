"""Shared utilities for subword tokenizers: distributing model files to executors and caching token ids by word."""

import os
from collections.abc import Callable, Iterable
from itertools import islice
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from docketry.llm.arrays import lengths_to_offsets, ranges
from docketry.llm.words import TokenizedTexts
from docketry.settings import require

CHUNK_BYTES = 2 << 20
MAX_MODEL_BYTES = 64 << 20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    require(folder, "name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def read_model(path: str) -> bytes:
    """Read a tokenizer model file on the driver. The file must be small enough to broadcast."""
    require(os.path.isfile(path), f"no tokenizer file is found at {path}")
    require(
        os.path.getsize(path) <= MAX_MODEL_BYTES, f"{path} is too large for a tokenizer"
    )
    with open(path, "rb") as file:
        return file.read()


def cache_per_worker(
    spark: SparkSession, build: Callable[[bytes], Any], model: bytes
) -> Callable[[], Any]:
    """Return an executor-side getter for ``build(model)``, cached per Python worker while it holds the broadcast."""
    model_broadcast = spark.sparkContext.broadcast({"model": model})

    def get_or_build() -> Any:
        cache = model_broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["model"])
        return cache["built"]

    return get_or_build


class WordCache:
    """Tokenizes texts word by word, caching the token ids of up to roughly ``capacity`` words.

    When full, the cache retains the earliest-inserted half of its words, which are mostly the common ones. This avoids
    any bookkeeping on a cache hit.
    """

    def __init__(self, capacity: int = 800_000):
        self._capacity = capacity
        self._known: dict[str, bytes] = {}

    def ids_of(
        self, words: TokenizedTexts, encode: Callable[[list[str]], Iterable[bytes]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. ``encode`` returns packed int32 ids for uncached words."""
        if len(self._known) > self._capacity:
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        distinct_words = words.distinct.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(
            map(self._known.get, distinct_words), object, len(distinct_words)
        )
        is_miss = np.equal(encoded, None)
        encoded[is_miss] = np.fromiter(encode(distinct_words[is_miss].tolist()), object)
        self._known.update(zip(distinct_words[is_miss], encoded[is_miss], strict=True))

        id_offsets = lengths_to_offsets(
            np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        )
        lengths = np.diff(id_offsets)[words.indices]
        ids = np.frombuffer(b"".join(encoded), np.int32)[
            ranges(id_offsets[words.indices], lengths)
        ]
        return ids, lengths_to_offsets(lengths)[words.offsets]
