"""General-purpose DataFrame operators that tolerate key skew."""

import json
import math
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate
from typing import Any, NamedTuple, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docketry.storage import materialize

# monotonically_increasing_id() stores the per-partition row number in this many low bits, below the partition ID.
_ROW_NUMBER_BITS = 33

# Maximum number of hot keys to salt, which bounds the size of each task's top-k sketch.
_MAX_HOT_KEYS = 2000

# Maximum number of keys to inline in an IN filter, and of 8-byte key hashes to broadcast.
MAX_LISTED_KEYS = 1000
MAX_BROADCAST_KEYS = 2_000_000

# Maps each hot key's hash to its salt count. A key is hot if it has over a quarter of an average partition's rows.
HotKeys = Mapping[int, int]

WriteFn = Callable[[DataFrame], DataFrame]


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if the input has fewer files than cores. Use before expensive per-row work."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, key)
        if len(rows.inputFiles()) < parallelism
        else rows
    )


def get_latest_records(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by ``order``. With partial aggregation, each task emits one row per key."""
    value_cols = [name for name in rows.columns if name not in key]
    return (
        rows.groupBy(*key)
        .agg(F.max_by(F.struct(*value_cols), F.struct(*order)).alias("kept"))
        .select(*key, "kept.*")
    )


def with_row_number(rows: DataFrame, name: str, *order: str) -> DataFrame:
    """Add a global 0-based row number by ``order``, using a distributed sort. Only partition sizes are collected."""
    sorted_df = materialize(
        rows.orderBy(*order).withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, _ROW_NUMBER_BITS)
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id.cast("int")
    ]
    return sorted_df.withColumn(name, offset + F.col(name) % (1 << _ROW_NUMBER_BITS))


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so that Catalyst does not inline it into every downstream filter."""
    return F.explode(F.array(value))


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Build a ``select`` expression that expands each input row, or a global aggregate, into one row per record.

    Record values may be columns or literals.
    """
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return F.inline(F.array(*structs))


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as one of fitted parameters. Uses Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    *key: str,
    spread_by: str,
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup`` on ``key``, salting hot keys to reduce skew.

    Rows with a hot key are salted by the ``spread_by`` column, and the matching lookup row is replicated for each salt.
    ``hot`` affects only partition balance, never the result. Prefer passing hot keys from an existing write (see
    ``materialize_with_stats``), since detecting them here recomputes ``rows``. ``how`` must be ``left`` or ``inner``.
    """
    hot = find_hot_keys(rows, *key) if hot is None else hot
    if not hot:
        return rows.join(lookup, list(key), how)
    hot_hashes = ", ".join(map(sql_literal, hot))
    key_hash = _key_hash_sql(key)
    salt_counts = f"map_from_arrays(array({hot_hashes}), array({', '.join(map(str, hot.values()))}))"
    n_salts = F.expr(f"IF({key_hash} IN ({hot_hashes}), {salt_counts}[{key_hash}], 1)")
    replicated = lookup.withColumn("salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return (
        rows.withColumn("salt", F.pmod(F.hash(spread_by), n_salts))
        .join(replicated, [*key, "salt"], how)
        .drop("salt")
    )


def find_hot_keys(rows: DataFrame, *key: str) -> HotKeys:
    """Detect hot keys with an approximate top-k sketch. This takes a separate pass over the data."""
    return _sketch_key_counts(rows, key)[1]


def _sketch_key_counts(rows: DataFrame, key: Sequence[str]) -> tuple[int, HotKeys]:
    n_rows, top_keys = rows.select(F.count("*"), _approx_top_keys(rows, key)).first()
    return n_rows, _pieces(rows, n_rows, top_keys)


def _key_hash_sql(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(key)})"


def _approx_top_keys(rows: DataFrame, key: Sequence[str]) -> Column:
    n_keys = min(4 * get_shuffle_partitions(rows), _MAX_HOT_KEYS)
    return F.expr(
        f"approx_top_k({_key_hash_sql(key)}, {n_keys}, {max(1000, 10 * n_keys)})"
    )


def _pieces(rows: DataFrame, n_rows: int, counts: Iterable[tuple[int, int]]) -> HotKeys:
    rows_per_salt = max(1, n_rows / (4 * get_shuffle_partitions(rows)))
    return {
        key_hash: math.ceil(count / rows_per_salt)
        for key_hash, count in counts
        if count > rows_per_salt
    }


def sql_literal(value: str | int) -> str:
    """Format a string or integer as a SQL literal. Strings that might need escaping are hex-encoded."""
    if not isinstance(value, str):
        return f"{value}L"
    return (
        f"'{value}'"
        if re.fullmatch(r"[\w .:/-]*", value, re.ASCII)
        else f"string(X'{value.encode().hex()}')"
    )


class KeyStats(NamedTuple):
    """Statistics for a string or integer key ``column`` of ``rows``. ``listed`` is None if there are too many keys."""

    rows: DataFrame
    column: str
    n_rows: int
    listed: list | None
    hot: HotKeys | None = None

    @classmethod
    def of(cls, rows: DataFrame, column: str, finds_hot: bool = True) -> Self:
        """Compute key statistics for a DataFrame that did not go through ``materialize_with_stats``.

        Takes one pass for a low-cardinality column and two otherwise.
        """
        counts = (
            rows.groupBy(column)
            .count()
            .select(column, F.xxhash64(column), "count")
            .take(MAX_LISTED_KEYS + 1)
        )
        if len(counts) > MAX_LISTED_KEYS:
            n_rows, hot = (
                _sketch_key_counts(rows, [column])
                if finds_hot
                else (rows.count(), None)
            )
            return cls(rows, column, n_rows, None, hot)
        n_rows = sum(count for *_, count in counts)
        hot = _pieces(rows, n_rows, (row[1:] for row in counts))
        return cls(
            rows, column, n_rows, _to_filter_values([row[0] for row in counts]), hot
        )

    def within(self, table: DataFrame) -> DataFrame:
        """Prefilter a large table by these keys without shuffling it. The result may still contain non-matching rows.

        Listed keys become an IN filter, which lets Spark prune buckets and Parquet pages. Larger key sets are hashed
        and applied as a broadcast semi join. If there are too many to broadcast, the table is returned unfiltered.
        """
        if self.listed is not None:
            return table.where(
                f"{self.column} IN ({', '.join(map(sql_literal, self.listed)) or 'NULL'})"
            )
        if self.n_rows > MAX_BROADCAST_KEYS:
            return table
        key_hashes = F.broadcast(
            self.rows.select(F.xxhash64(self.column).alias("wanted_hash"))
        )
        return table.join(
            key_hashes, F.xxhash64(self.column) == F.col("wanted_hash"), "left_semi"
        )


def _to_filter_values(values: list) -> list | None:
    """Return the sorted distinct non-null values, or None if any contains U+FFFD.

    Invalid UTF-8 reaches Python with that replacement character, so such a value cannot be used in a filter.
    """
    distinct = sorted(set(values) - {None})
    return None if any("\ufffd" in str(value) for value in distinct) else distinct


def prefilter_by_keys(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Prefilter a large table at scan time by the join keys in ``rows``. See ``KeyStats.within``."""
    return KeyStats.of(rows, key, finds_hot=False).within(table)


class MaterializedFrame(NamedTuple):
    """A materialized DataFrame and the statistics observed while writing it."""

    rows: DataFrame
    n_rows: int
    hot: HotKeys

    def keys(self, column: str) -> KeyStats:
        is_small = self.n_rows <= MAX_LISTED_KEYS
        filter_values = (
            _to_filter_values([row[0] for row in self.rows.select(column).collect()])
            if is_small
            else None
        )
        return KeyStats(self.rows, column, self.n_rows, filter_values)


def write_with_metrics(
    df: DataFrame, *metrics: Column, write: WriteFn = materialize
) -> tuple:
    """Write a DataFrame and return it, followed by the values of the aggregate ``metrics`` observed during the write."""
    observation = Observation()
    rows = write(
        df.observe(
            observation,
            *(metric.alias(f"figure_{i}") for i, metric in enumerate(metrics)),
        )
    )
    return rows, *(observation.get[f"figure_{i}"] for i in range(len(metrics)))


def materialize_with_stats(
    df: DataFrame, *key: str, write: WriteFn = materialize
) -> MaterializedFrame:
    """Materialize a DataFrame, collecting its row count and the hot values of ``key`` without an extra job."""
    top_keys = F.to_json(_approx_top_keys(df, key)) if key else F.lit("[]")
    rows, n_rows, counts = write_with_metrics(df, F.count("*"), top_keys, write=write)
    return MaterializedFrame(
        rows,
        n_rows,
        _pieces(rows, n_rows, (entry.values() for entry in json.loads(counts))),
    )
