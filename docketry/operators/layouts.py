"""Telling the printed forms of tickets apart by the common labels that each document has.

A layout is all documents that are most similar to one *model* document, by the Jaccard similarity of their labels.
Documents are never compared with each other, only their distinct sets of labels with the models. Those are chosen in
passes: the commonest sets that no model covers yet are thinned until no two are similar, and become models too.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.operators.relational import salted_join, spread, materialize_with_stats
from docketry.storage import materialize

# A label is common if two documents have it, and one in this many.
COMMON_ONE_IN = 100
MIN_SIMILARITY = 0.5

# This many sets are collected in a pass, and at most as many sent to the tasks. It bounds memory, not the result.
MODELS_PER_PASS = 2000

_SET_BATCH_SIZE = _LABELS_AT_ONCE = 2048


def collect_common_label_sets(rows: DataFrame, n_documents: int) -> DataFrame:
    """Each ``doc_id`` that has common labels, with those ``labels`` in order.

    There are at most ``COMMON_ONE_IN`` times as many common labels as a mean document has, which bounds every set.
    """
    printed, _, hot = materialize_with_stats(
        rows.where("field_name != ''").select("doc_id", "field_name").distinct(),
        "field_name",
    )
    common = (
        printed.groupBy("field_name")
        .count()
        .where(f"count >= 2 AND count * {COMMON_ONE_IN} >= {n_documents}")
    )
    kept = salted_join(
        printed, common, "field_name", spread_by="doc_id", how="inner", hot=hot
    )
    return kept.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("field_name")).alias("labels")
    )


def assign_layouts(documents: DataFrame) -> DataFrame:
    """Add the ``layout_id`` of each document's most similar model, ties going to the smallest, and that ``similarity``.

    Every document reaches ``MIN_SIMILARITY`` with its model, and no model reaches it with another.
    """
    documents, _, hot = materialize_with_stats(documents, "labels")
    distinct = documents.groupBy("labels").agg(
        F.min("doc_id").alias("example"), F.count("*").alias("n")
    )
    sets = materialize(
        distinct.selectExpr("*", "(0D AS remoteness, '' AS layout_id) AS nearest")
    )
    while True:
        uncovered = sets.where(-F.col("nearest.remoteness") < MIN_SIMILARITY)
        commonest = uncovered.orderBy(
            F.desc("n"), F.desc(F.size("labels")), "example"
        ).limit(MODELS_PER_PASS)
        candidates = commonest.select("example", "labels").collect()
        if candidates:
            nearest = F.least(
                "nearest",
                _find_nearest_model(_select_dissimilar_candidates(candidates)),
            )
            sets = materialize(spread(sets, "example").withColumn("nearest", nearest))
        if len(candidates) < MODELS_PER_PASS:
            break
    found = sets.selectExpr(
        "labels", "nearest.layout_id", "-nearest.remoteness AS similarity"
    )
    return salted_join(documents, found, "labels", spread_by="doc_id", hot=hot)


def compute_jaccard_similarities(
    sets: pa.ListArray, models: pa.ListArray
) -> np.ndarray:
    """The Jaccard similarity of every set with every model, by multiplying their incidence matrices."""
    vocabulary = models.flatten().unique()
    shared = np.zeros((len(sets), len(models)))
    for first in range(0, len(vocabulary), _LABELS_AT_ONCE):
        labels = vocabulary[first : first + _LABELS_AT_ONCE]
        shared += (
            _build_incidence_matrix(sets, labels)
            @ _build_incidence_matrix(models, labels).T
        )
    return shared / (
        sets.value_lengths().to_numpy()[:, None]
        + models.value_lengths().to_numpy()
        - shared
    )


def _build_incidence_matrix(sets: pa.ListArray, labels: pa.Array) -> np.ndarray:
    columns = pc.index_in(sets.flatten(), labels).fill_null(len(labels)).to_numpy()
    matrix = np.zeros((len(sets), len(labels) + 1), np.float32)
    matrix[np.arange(len(sets)).repeat(sets.value_lengths().to_numpy()), columns] = 1
    return matrix[:, :-1]


def _select_dissimilar_candidates(
    candidates: Sequence[tuple[str, list[str]]],
) -> dict[str, list[str]]:
    """In their order, the candidates that are not similar to one that was taken before."""
    sets = pa.array([labels for _, labels in candidates])
    is_covered, models = np.zeros(len(sets), bool), {}
    for number, similar in enumerate(
        compute_jaccard_similarities(sets, sets) >= MIN_SIMILARITY
    ):
        if not is_covered[number]:
            is_covered |= similar
            models.update([candidates[number]])
    return models


def _find_nearest_model(models: dict[str, list[str]]) -> Column:
    """The ``remoteness`` is the negated similarity, so that the least of two such structs is the better model."""
    names, labels = map(pa.array, zip(*sorted(models.items()), strict=True))

    def nearest(sets: pa.Array) -> pa.Array:
        blocks = (
            compute_jaccard_similarities(sets[at : at + _SET_BATCH_SIZE], labels)
            for at in range(0, len(sets), _SET_BATCH_SIZE)
        )
        best, chosen = map(
            np.concatenate,
            zip(*((block.max(1), block.argmax(1)) for block in blocks), strict=True),
        )
        return pa.StructArray.from_arrays(
            [-best, names.take(chosen)], ["remoteness", "layout_id"]
        )

    return F.arrow_udf(nearest, "remoteness double, layout_id string")("labels")
