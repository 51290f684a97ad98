"""Find collocations: phrases whose parts occur together much more often than separately.

All statistics come from the merged stripes of ``docketry.llm.stripes``. A stripe's entries are the extensions of its
prefix, which form the candidate phrases. Its total is the prefix count, used to score every split with that prefix as
one side. Its maximum entry determines whether a longer phrase subsumes the prefix.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketry.llm.corpus import sanitize_text
from docketry.llm.scratch import leaving_only_its_result, save
from docketry.llm.stripes import FrequentPhraseFilter, count_stripes
from docketry.operators.relational import (
    evaluate_once,
    write_with_metrics,
    salted_join,
    get_shuffle_partitions,
    materialize_with_stats,
)
from docketry.settings import require

UNKNOWN_LANGUAGE = "und"
WORDS_PER_BUCKET = 2_000_000

_LISTS_MERGED_AT_ONCE = 256
_SCORE_SCALE = 1_000_000


@dataclass(frozen=True)
class PhraseSettings:
    """Thresholds for candidate phrases, which have 2 to ``max_words`` words and occur at least ``min_count`` times.

    A candidate is dropped if a longer candidate containing it has at least ``subsuming_percent`` percent of its count.
    """

    max_words: int = 3
    min_count: int = 10
    subsuming_percent: int = 50

    def __post_init__(self):
        require(
            self.max_words >= 2 and self.min_count > 0,
            "a phrase has two words or more, and a positive count",
        )
        require(self.subsuming_percent > 0, "subsuming_percent must be positive")


@leaving_only_its_result
def find_collocations(
    docs: DataFrame, settings: PhraseSettings = PhraseSettings()
) -> DataFrame:
    """Return each candidate ``phrase`` per ``lang`` with its ``score``, excluding those subsumed by a longer phrase.

    Texts are processed in full, with A-Z lowercased. They are split into segments on ``.,;:!?`` and line breaks, then
    into words on spaces and tabs. ``a`` is the phrase count within segments, including overlaps, and ``n`` is the
    language's total word count. A split into parts with counts ``l`` and ``r`` scores ``1,000,000 * a * a / (l * r)``,
    computed exactly and rounded down. The lowest-scoring split is used, with ties broken by earliest position.

    Null text is treated as empty and a null language as ``und``. Rows are not deduplicated, and ids and other columns
    are ignored. The result is empty if the input is empty or has no frequent phrases.
    """
    lang = F.coalesce(
        F.make_valid_utf8(F.col("lang").cast("string")), F.lit(UNKNOWN_LANGUAGE)
    )
    unigrams, *levels = _count_stripes_by_length(
        docs.select(lang.alias("lang"), sanitize_text().alias("text")), settings
    )
    stripes = reduce(DataFrame.union, levels)
    candidates = _extend_prefixes(stripes)

    # If any longer candidate subsumes a phrase, so does a one-word extension. The maximum entry in the phrase's own
    # stripe is its most frequent right extension, and the entries ending in the phrase are its left extensions.
    right_extensions = stripes.selectExpr(
        "lang", "prefix AS phrase", "array_max(map_values(followers)) AS longer"
    )
    left_extensions = candidates.selectExpr(
        "lang", "substring(phrase, instr(phrase, ' ') + 1)", "a"
    )
    extensions = right_extensions.union(left_extensions).where(
        "longer IS NOT NULL AND contains(phrase, ' ')"
    )
    max_extension_counts = extensions.groupBy("lang", "phrase").agg(
        F.max("longer").alias("longer")
    )
    unsubsumed = candidates.join(
        max_extension_counts.hint("shuffle_hash"), ["lang", "phrase"], "left"
    )
    unsubsumed = unsubsumed.where(
        f"longer IS NULL OR 100 * longer < {settings.subsuming_percent} * a"
    ).drop("longer")

    totals = (
        unigrams.union(stripes)
        .groupBy("lang", F.col("prefix").alias("part"))
        .agg(F.sum("total").alias("total"))
    )
    return _min_split_scores(unsubsumed, totals)


def top_collocations(phrases: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` phrases per language with a 1-based ``rank``, ordered by score, count, then phrase bytes.

    The data may be skewed toward one language, so the top ``k`` is computed per hash bucket and merged in stages.
    """
    n_buckets = get_shuffle_partitions(phrases)
    while True:
        window = Window.partitionBy(
            "lang", F.pmod(F.xxhash64("phrase"), F.lit(n_buckets))
        )
        rank = F.row_number().over(
            window.orderBy(F.desc("score"), F.desc("a"), "phrase")
        )
        phrases = phrases.withColumn("rank", rank.cast("long")).where(
            F.col("rank") <= k
        )
        if n_buckets == 1:
            return phrases
        n_buckets = math.ceil(n_buckets / _LISTS_MERGED_AT_ONCE)


def _count_stripes_by_length(
    texts: DataFrame, settings: PhraseSettings
) -> list[DataFrame]:
    """Count and materialize the stripes for each prefix length from 0. The empty prefix gives the total word count."""
    sc = texts.sparkSession.sparkContext
    n_buckets = max(get_shuffle_partitions(texts), len(texts.inputFiles()))
    levels = []
    phrase_filter = FrequentPhraseFilter.passing_all(16 * n_buckets)
    for length in range(settings.max_words):
        broadcast_filter = sc.broadcast(phrase_filter)
        stripe_counts = count_stripes(
            texts, length, broadcast_filter, settings.min_count, n_buckets
        )
        stripes, n_occurrences = write_with_metrics(
            stripe_counts, F.zeroifnull(F.sum("total")), write=save
        )
        broadcast_filter.destroy()
        levels.append(stripes)
        if len(levels) < settings.max_words:
            n_buckets = max(
                get_shuffle_partitions(texts),
                math.ceil(n_occurrences / WORDS_PER_BUCKET),
            )
            phrase_filter = FrequentPhraseFilter.of(
                _extend_prefixes(stripes),
                length + 1,
                per_slice=max(1, n_occurrences / n_buckets / 4),
            )
    return levels


def _extend_prefixes(stripes: DataFrame) -> DataFrame:
    entries = stripes.selectExpr(
        "lang", "nullif(prefix, '') AS prefix", "explode(followers) AS (word, a)"
    )
    return entries.selectExpr("lang", "concat_ws(' ', prefix, word) AS phrase", "a")


def split_score(a: Column, left: Column, right: Column) -> Column:
    """Compute ``1,000,000 * a * a / (left * right)``, rounded down. Uses decimals to stay exact beyond 64 bits."""
    a = a.cast("decimal(19)")
    left = left.cast("decimal(19)")
    return F.call_function("div", a * a * _SCORE_SCALE, left * right)


def _min_split_scores(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Score each phrase by its lowest-scoring split.

    Phrases join to ``totals`` on their first ``side`` words, or their last ``-side`` words if ``side`` is negative.
    A ``side`` of 0 looks up the total word count.
    """
    n_words = F.size(F.split("phrase", " "))
    sides = phrases.withColumn("side", F.explode(F.sequence(1 - n_words, n_words - 1)))
    parts = sides.withColumn("part", F.expr("substring_index(phrase, ' ', side)"))
    parts, _, hot_keys = materialize_with_stats(parts, "lang", "part", write=save)
    part_counts = salted_join(
        parts,
        totals.hint("shuffle_hash"),
        "lang",
        "part",
        spread_by="phrase",
        how="inner",
        hot=hot_keys,
    )

    def score_split_at(k: Column) -> Column:
        left = F.col("totals")[k]
        right = F.col("totals")[k - n_words]
        return F.struct(
            split_score(F.col("a"), left, right).alias("score"),
            k,
            left.alias("l"),
            right.alias("r"),
        )

    return (
        part_counts.groupBy("lang", "phrase", "a")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("side", "total"))).alias(
                "totals"
            )
        )
        .withColumn(
            "lowest",
            evaluate_once(
                F.array_min(
                    F.transform(F.sequence(F.lit(1), n_words - 1), score_split_at)
                )
            ),
        )
        .selectExpr(
            "lang",
            "phrase",
            "a",
            "lowest.l",
            "lowest.r",
            "totals[0] AS n",
            "lowest.score",
        )
    )
