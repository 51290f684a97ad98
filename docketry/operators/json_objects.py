"""Strict parsing of strings that should each contain exactly one JSON object.

Spark's parser rejects some valid JSON: duplicate keys, very deep nesting, or a very long key, number or string.
Rejected input is therefore rewritten to avoid these limits and parsed again. Rewriting keeps valid JSON valid and
malformed JSON malformed, so Spark's parser still determines validity.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.json_edits import (
    OBJECT_START_PATTERN,
    STRING,
    sql_let,
    split_at_brackets,
)
from docketry.operators.relational import evaluate_once

# No job reads deeper than result -> entry -> checks. In rewritten JSON, keys below this depth are not restored.
MAX_PARSE_DEPTH = 3

# A nesting depth that Spark's parser handles safely, and the string length at which it rejects the input.
LEVELS_PER_BAND = 200
LONGEST_STRING = 20_000_000

_JSON_STRING_PATTERN = (
    r'\A"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"[ \t\n\r]*+\z'
)


def with_json_members(df: DataFrame, text: str) -> DataFrame:
    """Add a ``members`` map column, which is null unless ``text`` is exactly one valid JSON object.

    Duplicate keys keep their last value. Spark stops reading after the first JSON value. To detect trailing content,
    the input is parsed as the array ``[text, hash of text]``, and the sentinel hash must be the second element. Numbers
    are never read from ``members``, and a string of ``LONGEST_STRING`` bytes or more may be null there.
    """
    sentinel = f"',' || xxhash64({text})"

    def parse_as_array(elements: str) -> str:
        return f"try_cast(try_parse_json('[' || {elements} || ']') AS array<variant>)"

    def extract_single_value(array_sql: str) -> str:
        return f"IF(to_json(get({array_sql}, 1)) = string(xxhash64({text})), get({array_sql}, 0), NULL)"

    reparsed = sql_let(
        "resealed",
        parse_as_array(_split_by_depth(_shorten_tokens(text), sentinel)),
        extract_single_value("resealed"),
    )
    fallback = f"IF(sealed IS NULL AND {text} RLIKE {OBJECT_START_PATTERN}, {_restore_member_names(reparsed, MAX_PARSE_DEPTH)}, NULL)"
    members = F.expr(
        f"coalesce(try_cast({extract_single_value('sealed')} AS map<string, variant>), {fallback})"
    )
    parsed = df.withColumn("sealed", F.expr(parse_as_array(f"{text} || {sentinel}")))
    return parsed.withColumn("members", evaluate_once(members)).drop("sealed")


def _shorten_tokens(text: str) -> str:
    """Build SQL that truncates long numbers, nulls out oversized strings and replaces keys with unique positional ones.

    For example, ``"name": value`` at token 7 becomes ``"7a": "name", "7b": value`` (zero padding omitted).
    """

    def null_if_too_long(string: str) -> str:
        is_too_long = f"octet_length({string}) >= {LONGEST_STRING} AND {string} RLIKE r'{_JSON_STRING_PATTERN}'"
        return f"IF({is_too_long}, ' null ', {string})"

    tokens = (
        rf"""regexp_extract_all({text}, r'(?s){STRING}(?:[ \t\n\r]*+:)?|[^"]++', 0)"""
    )
    rewritten_token = f"""
        CASE WHEN left(token, 1) != '"' THEN regexp_replace(token, '([0-9]{{40}})[0-9]++', '$1')
             WHEN right(token, 1) != ':' THEN {null_if_too_long("token")}
             ELSE format_string('"%010da":%s,"%010db":', number, {null_if_too_long("left(token, length(token) - 1)")}, number)
        END"""
    return f"concat_ws('', transform({tokens}, (token, number) -> {rewritten_token}))"


def _split_by_depth(text: str, sentinel: str) -> str:
    """Build SQL that limits nesting depth by splitting the JSON every ``LEVELS_PER_BAND`` levels.

    Nested values at each boundary are replaced with null and appended after ``sentinel`` as extra array elements.
    """
    band = f"greatest(segment.depth - 1, 0) DIV {LEVELS_PER_BAND}"
    levels = LEVELS_PER_BAND

    def build_fragment(band_offset: int, content: str) -> str:
        return f"({band} + {band_offset} AS band, segment.place AS place, {content} AS piece)"

    fragments = f"""
        CASE WHEN segment.opens AND segment.depth > 1 AND (segment.depth - 1) % {levels} = 0
             THEN array({build_fragment(-1, "' null '")}, {build_fragment(0, "',' || segment.piece")})
             WHEN NOT segment.opens AND segment.depth > 0 AND segment.depth % {levels} = 0
             THEN array({build_fragment(1, "left(segment.piece, 1)")}, {build_fragment(0, "substr(segment.piece, 2)")})
             ELSE array({build_fragment(0, "segment.piece")})
        END"""
    all_fragments = (
        f"flatten(transform({split_at_brackets(text)}, segment -> {fragments}))"
    )
    with_sentinel = (
        f"array_append({all_fragments}, (1L AS band, -1 AS place, {sentinel} AS piece))"
    )
    return f"concat_ws('', sort_array({with_sentinel}).piece)"


def _restore_member_names(value: str, depth: int) -> str:
    """Build SQL for a map of a rewritten object with its original keys, down to ``depth``. Non-objects yield null."""
    items, entries, entry = (
        f"{name}_{depth}" for name in ("halves", "entries", "entry")
    )
    indexed_keys = f"transform({items}, (half, k) -> (IF(k % 2 = 0, string(half), NULL) AS name, k + 1 AS at))"
    member_value = f"{items}[{entry}.at]"
    if depth > 1:
        member_value = f"coalesce(to_variant_object({_restore_member_names(member_value, depth - 1)}), {member_value})"
    is_last = f"one.name IS NOT NULL AND NOT one.name <=> get({entries}, k + 1).name"
    deduplicated = f"filter({entries}, (one, k) -> {is_last})"
    members = f"map_from_entries(transform({deduplicated}, {entry} -> ({entry}.name, {member_value})))"
    keys_and_values = f"map_values(try_cast({value} AS map<string, variant>))"
    return sql_let(
        items, keys_and_values, sql_let(entries, f"sort_array({indexed_keys})", members)
    )
