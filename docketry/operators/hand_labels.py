"""Auditing the hand-labelled sheet: rows that print the same label should have been given the same true label."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.text import normalize_label
from docketry.operators.relational import salted_join, materialize_with_stats
from docketry.schemas import LABELLED_FIELDS

# The verdicts of rows that are good enough to learn from.
USABLE_VERDICTS = ("ok", "untidy")

_VERDICT_SQL = """
    CASE WHEN is_pasted THEN 'pasted'
         WHEN tidy_label = '' AND consensus != '' THEN 'skipped'
         WHEN consensus != lower(tidy_label) THEN 'disputed'
         WHEN actual_field_name != tidy_label THEN 'untidy'
         ELSE 'ok'
    END AS verdict"""


def audit_labels(labelled: DataFrame) -> DataFrame:
    """Add each row's ``tidy_label``, the ``n_votes`` and ``consensus`` of its printed label, and a ``verdict``.

    A row is pasted if it repeats an earlier one in all but its id. The others vote for their tidy label in lower case,
    and the consensus is the label with over half of the votes.
    """
    readings = {
        "tidy_label": normalize_label("actual_field_name"),
        "printed": F.expr("nvl(lower(field_name), '')"),
    }
    rows, _, hot = materialize_with_stats(
        _flag_pasted_duplicates(labelled).withColumns(readings), "printed"
    )
    voters = rows.where("printed != '' AND NOT is_pasted")
    tallies = voters.groupBy("printed", F.lower("tidy_label").alias("vote")).count()
    majority = F.expr(
        "IF(2 * max(count) > sum(count), max_by(vote, count), NULL) AS consensus"
    )
    groups = tallies.groupBy("printed").agg(F.sum("count").alias("n_votes"), majority)
    return salted_join(
        rows, groups, "printed", spread_by="sample_id", hot=hot
    ).selectExpr(
        *LABELLED_FIELDS.columns,
        "tidy_label",
        "nvl(n_votes, 0) AS n_votes",
        "consensus",
        _VERDICT_SQL
    )


def _flag_pasted_duplicates(labelled: DataFrame) -> DataFrame:
    """Inside a struct nulls equal each other, so one equality join finds the copies."""
    rows = labelled.withColumn(
        "cells",
        F.struct(*(name for name in LABELLED_FIELDS.columns if name != "sample_id")),
    )
    copies = (
        rows.groupBy("cells")
        .agg(F.min("sample_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
    )
    marked = salted_join(rows, copies, "cells", spread_by="sample_id")
    return marked.selectExpr(
        *LABELLED_FIELDS.columns, "nvl(original < sample_id, false) AS is_pasted"
    )
