"""Range partitioning and data skipping for Parquet tables sorted by a single string or integer key.

Large writes are partitioned into folders named by their key range, which lets Spark prune partitions when it plans a
lookup. Within a file, predicate pushdown skips pages using their min/max key statistics.
"""

import math
import sys
from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from docketry.operators.relational import KeyStats, sql_literal

ROWS_PER_PAGE = 1000
ROWS_PER_RANGE = 250_000
BYTES_PER_RANGE = 32 << 20
RANGE_COLUMNS = "range_start string, range_end string"

# Range boundaries are computed from a sample collected to the driver. These two constants limit its size.
_MAX_RANGES = 10_000
_SAMPLES_PER_RANGE = 20

# A longer filter costs more to compile than it saves.
_MAX_PUSHDOWN_SPANS = 48

# A key's *position* is an order-preserving encoding that is safe in folder names: its leading bytes in hexadecimal.
_POSITION_BYTES = 96
_BEFORE_ALL, _AFTER_ALL = "k", "l"


class KeySpan(NamedTuple):
    """An inclusive key interval from ``low`` to ``high``. It has no upper bound if ``high`` is None."""

    low: str | int
    high: str | int | None

    @classmethod
    def starting_with(cls, prefix: str) -> Self:
        trimmed = prefix.rstrip(chr(sys.maxunicode))
        if not trimmed:
            return cls(prefix, None)
        next_code_point = ord(trimmed[-1]) + 1
        return cls(
            prefix,
            trimmed[:-1]
            + chr(0xE000 if next_code_point == 0xD800 else next_code_point),
        )


# The key spans to look up, in ascending order. None means all keys.
KeySpans = Sequence[KeySpan] | None


def at(keys: KeyStats) -> KeySpans:
    return None if keys.listed is None else [KeySpan(key, key) for key in keys.listed]


def under(prefixes: KeyStats) -> KeySpans:
    return (
        None
        if prefixes.listed is None
        else list(map(KeySpan.starting_with, prefixes.listed))
    )


def compute_key_spans(rows: DataFrame, column: str, padding: int = 0) -> KeySpans:
    """Cover an integer column's values with a few spans, so that an outlier does not force a scan of the gap."""
    min_key, max_key = rows.selectExpr(
        f"nvl(min({column}), 0)", f"nvl(max({column}), 0)"
    ).first()
    bucket = F.expr(
        f"{column} DIV {(max_key - min_key) // (_MAX_PUSHDOWN_SPANS - 1) + 1}L"
    )
    bucket_bounds = (
        rows.dropna(subset=column)
        .groupBy(bucket)
        .agg(F.min(column), F.max(column))
        .collect()
    )
    return sorted(
        KeySpan(low - padding, high + padding) for _, low, high in bucket_bounds
    )


def page_options() -> dict[str, int]:
    return {"parquet.page.row.count.limit": ROWS_PER_PAGE}


def compute_range_boundaries(rows: DataFrame, key: str) -> list[str]:
    """Return the key positions that split the rows into roughly equal ranges, or an empty list if one range is enough.

    Each range targets ``ROWS_PER_RANGE`` rows or ``BYTES_PER_RANGE`` bytes, whichever comes first. Rows are sampled in
    proportion to the fraction of a range they fill (``share``), so ranges with wider rows hold fewer of them.
    """
    row_bytes = sum(
        _estimate_size_bytes(F.col(field.name), field.dataType) for field in rows.schema
    )
    range_fraction = F.greatest(
        F.lit(1 / ROWS_PER_RANGE), row_bytes / BYTES_PER_RANGE
    ).alias("share")
    candidates_df = rows.select(
        F.expr(_encode_position_column(rows, key)),
        range_fraction,
        F.rand(0).alias("draw"),
    )
    priority = F.col("draw") / F.col("share")
    sample = (
        candidates_df.where(priority < _SAMPLES_PER_RANGE)
        .orderBy(priority)
        .take(_MAX_RANGES * _SAMPLES_PER_RANGE)
    )
    weighted_positions = sorted(
        (row[0], max(1, row.share * _SAMPLES_PER_RANGE)) for row in sample
    )
    target_weight = max(
        _SAMPLES_PER_RANGE,
        sum(weight for _, weight in weighted_positions) / _MAX_RANGES,
    )
    boundaries, range_weight = set(), 0
    for position, weight in weighted_positions:
        if range_weight >= target_weight:
            boundaries.add(position)
            range_weight = 0
        range_weight += weight
    return sorted(boundaries - {_BEFORE_ALL})


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's uncompressed size as eight bytes plus the size of any variable-length or nested content."""
    content_bytes = zero = F.lit(0).cast("long")
    if isinstance(kind, StringType | BinaryType):
        content_bytes = F.octet_length(value)
    elif isinstance(kind, StructType):
        content_bytes = sum(
            _estimate_size_bytes(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType):
        content_bytes = F.aggregate(
            value,
            zero,
            lambda acc, element: acc + _estimate_size_bytes(element, kind.elementType),
        )
    elif isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        content_bytes = _estimate_size_bytes(
            F.map_entries(value), ArrayType(entry_type)
        )
    return F.coalesce(content_bytes, zero) + 8


def range_partitioned_writer(
    rows: DataFrame, key: str, boundaries: Sequence[str]
) -> DataFrameWriter:
    """Return a writer with one partition folder per key range. With no ``boundaries``, only sort within partitions.

    Each range gets its own task. Hash partitioning on the range index would give some tasks several and others none.
    """
    if not boundaries:
        return rows.sortWithinPartitions(key).write.options(**page_options())
    edges_sql = f"split('{','.join([_BEFORE_ALL, *boundaries, _AFTER_ALL])}', ',')"
    step_sizes = ", ".join(
        str(1 << bit) for bit in reversed(range(len(boundaries).bit_length()))
    )
    step_condition = (
        f"get({edges_sql}, edge + step) <= {_encode_position_column(rows, key)}"
    )
    binary_search_sql = f"aggregate(array({step_sizes}), 0, (edge, step) -> IF({step_condition}, edge + step, edge)) AS edge"
    partitioned_df = rows.selectExpr("*", binary_search_sql).repartitionById(
        len(boundaries) + 1, "edge"
    )
    partitioned_df = partitioned_df.selectExpr(
        "* EXCEPT (edge)",
        f"{edges_sql}[edge] AS range_start",
        f"{edges_sql}[edge + 1] AS range_end",
    )
    partition_columns = ("range_start", "range_end")
    return (
        partitioned_df.sortWithinPartitions(*partition_columns, key)
        .write.options(**page_options())
        .partitionBy(*partition_columns)
    )


def build_partition_filter(spans: KeySpans) -> str:
    """Build a SQL predicate that selects the range partitions overlapping any of the spans."""
    if not spans:
        return str(spans is None)
    bounds = (
        f"('{_encode_position(low)}', '{_AFTER_ALL if high is None else _encode_position(high)}')"
        for low, high in spans
    )
    return f"exists(array({', '.join(bounds)}), span -> range_end > span.col1 AND range_start <= span.col2)"


def build_row_filter(key: str, spans: KeySpans) -> str:
    """Build a SQL predicate for the spans that Parquet can check against page statistics. It may match extra keys."""
    if not spans:
        return str(spans is None)
    chunk_size = math.ceil(len(spans) / _MAX_PUSHDOWN_SPANS)
    conditions = []
    for start in range(0, len(spans), chunk_size):
        lows, highs = zip(*spans[start : start + chunk_size], strict=True)
        upper_bound_sql = (
            "" if None in highs else f" AND {key} <= {sql_literal(max(highs))}"
        )
        conditions.append(f"{key} >= {sql_literal(min(lows))}{upper_bound_sql}")
    return " OR ".join(conditions)


def _encode_position(key: str | int) -> str:
    sortable_bytes = (
        key.encode()[:_POSITION_BYTES]
        if isinstance(key, str)
        else (key + 2**63).to_bytes(8)
    )
    return _BEFORE_ALL + sortable_bytes.hex().upper()


def _encode_position_column(rows: DataFrame, key: str) -> str:
    string_sql = f"hex(left(binary({key}), {_POSITION_BYTES}))"
    integer_sql = f"lpad(hex({key} ^ {-(2**63)}L), 16, '0')"
    hex_sql = string_sql if dict(rows.dtypes)[key] == "string" else integer_sql
    return f"concat_ws('', '{_BEFORE_ALL}', {hex_sql})"
