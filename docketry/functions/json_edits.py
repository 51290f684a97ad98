"""Parse and upsert JSON object members while preserving the raw text of all other members.

Spark can only reserialize a parsed object, which rounds long numbers, and its parser has depth and length limits. This
scanner is non-recursive and has no such limits: it splits the text at brackets and counts them to derive nesting depth.
These functions take and return SQL expressions, all of which run in the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketry.operators.relational import sql_literal

# Matches a JSON string, including an unterminated one in truncated input.
STRING = r'"(?:[^"\\]++|\\.)*+"?'

OBJECT_START_PATTERN = r"r'\A[ \t\n\r]*+\{'"

# Well-formed JSON never contains this control character, so it can safely replace the commas between members.
_MEMBER_SEPARATOR = "char(1)"


def to_json_value(value: Column) -> Column:
    """Serialize a value of any type to JSON, including null fields."""
    return F.regexp_extract(
        F.to_json(F.array(value), {"ignoreNullFields": "false"}), r"(?s)\A\[(.*)\]\z", 1
    )


def sql_let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that the value is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def split_at_brackets(text: str) -> str:
    """Split the text before every bracket outside strings, into ``(place, piece, opens, depth)`` structs.

    The ``depth`` after a bracket needs no running sum. If its index among brackets of the same kind (opening or
    closing) is ``k``, all the remaining brackets before it are of the opposite kind.
    """
    segments = rf"""regexp_extract_all({text}, r'(?s)[\[\]{{}}](?:[^\[\]{{}}"]++|{STRING})*+', 0)"""
    segment_struct = (
        "(place AS place, piece AS piece, left(piece, 1) IN ('[', '{') AS opens)"
    )
    indexed_segments = f"transform({segments}, (piece, place) -> {segment_struct})"

    def with_depth(predicate: str, depth: str) -> str:
        depth_struct = f"(cut.place AS place, cut.piece AS piece, cut.opens AS opens, {depth} AS depth)"
        return (
            f"transform(filter(cuts, cut -> {predicate}), (cut, k) -> {depth_struct})"
        )

    opening = with_depth("cut.opens", "2 * k + 1 - cut.place")
    closing = with_depth("NOT cut.opens", "cut.place - 2 * k - 1")
    return sql_let(
        "cuts", indexed_segments, f"sort_array(concat({opening}, {closing}))"
    )


def parse_members(text: str) -> str:
    """Parse a well-formed object's members in order: decoded ``name``, raw key (``spelling``) and raw ``value``."""
    commas_marked = rf"""regexp_replace(segment.piece, r'(?s)\G((?:[^",]++|{STRING})*+),', '$1' || {_MEMBER_SEPARATOR})"""
    marked = f"transform({split_at_brackets(text)}, segment -> IF(segment.depth = 1, {commas_marked}, segment.piece))"
    raw_members = rf"split(regexp_extract(concat_ws('', {marked}), r'(?s)\{{(.*)\}}', 1), {_MEMBER_SEPARATOR})"
    value = f"regexp_extract(written, r'(?s){STRING}[^:]*+:(.*)', 1)"
    member_struct = f"(string(try_parse_json(spelling)) AS name, spelling AS spelling, {value} AS value)"
    member = sql_let(
        "spelling", f"regexp_extract(written, r'(?s){STRING}', 0)", member_struct
    )
    return f"transform(filter({raw_members}, written -> contains(written, ':')), written -> {member})"


def upsert_members(text: str, updates: str) -> str:
    """Upsert ``updates``, a map from member name to JSON text, into a well-formed object.

    Updates are appended and replace all members with the same name. Null or non-object input is treated as ``{}``.
    """
    unchanged = f"filter({_parse_members_or_empty(text)}, kept -> NOT nvl(map_contains_key(put, kept.name), false))"
    unchanged_json = (
        f"transform({unchanged}, kept -> kept.spelling || ':' || kept.value)"
    )
    upserted_json = "transform(map_entries(put), new -> btrim(to_json(array(new.key)), '[]') || ':' || new.value)"
    return sql_let(
        "put",
        updates,
        f"'{{' || concat_ws(',', {unchanged_json}, {upserted_json}) || '}}'",
    )


def upsert_at_path(text: str, path: Sequence[str], value: str) -> str:
    """Upsert one JSON value at a nested key path using ``upsert_members``. For duplicate keys, the last is used."""
    name, rest = sql_literal(path[0]), path[1:]
    if rest:
        inner = f"try_element_at(filter({_parse_members_or_empty(text)}, found -> found.name = {name}), -1).value"
        value = sql_let(
            f"inner_{len(rest)}",
            inner,
            upsert_at_path(f"inner_{len(rest)}", rest, value),
        )
    return upsert_members(text, f"map({name}, {value})")


def _parse_members_or_empty(text: str) -> str:
    return parse_members(f"IF({text} RLIKE {OBJECT_START_PATTERN}, {text}, '{{}}')")
