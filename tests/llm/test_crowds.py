from collections import Counter

import pytest

from docketry.llm import repeats
from tests.measuring import rows_shuffled


@pytest.mark.parametrize("n_crowd", [20_000, 80_000])
def test_hot_anchor_pieces_are_each_assigned_one_block_without_being_shuffled(
    spark, as_if_large, n_crowd
):
    # 100 singleton groups, 100 pairs and one hot key.
    group_expr = (
        "CASE WHEN id < 100 THEN -id WHEN id < 300 THEN id DIV 2 ELSE 7 END AS group"
    )
    pieces_df = spark.range(300 + n_crowd).selectExpr(
        "id AS doc_id", "0L AS start", group_expr
    )
    with rows_shuffled(spark) as shuffled_rows_per_task:
        assigned = (
            repeats._assign_piece_blocks(pieces_df, 1000)
            .select("doc_id", "group", "block", "n_blocks")
            .collect()
        )
    assert sorted(piece.doc_id for piece in assigned) == list(range(100, 300 + n_crowd))
    assert all(
        piece.n_blocks == (n_crowd // 1000 if piece.group == 7 else 1)
        for piece in assigned
    )
    assert (
        max(Counter((piece.group, piece.block) for piece in assigned).values()) < 1200
    )
    assert sum(shuffled_rows_per_task) < 2000
