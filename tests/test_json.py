"""Test strict JSON parsing and editing against Python's json module. Inputs are synthetic, many deliberately malformed."""

import json
import random

import pyarrow as pa
import pytest

from docketry.functions.json_edits import parse_members, upsert_at_path
from docketry.operators import json_objects
from docketry.plans import ticketing
from tests.brute_force.basics import parse_json_object
from tests.odd_rows import at, result, success
from tests.tables import write_tables

NAMES = ["a", "b", "", 'q"', "\\", "{[,:", "é📎", "image_url"]
SCALARS = [
    "1",
    "-0.5e3",
    "true",
    "null",
    '"x"',
    '"]},\\":"',
    "9" * 60,
    '"' + "long " * 9 + '"',
]


def random_json(rng, depth, is_object=False):
    """Generate random JSON text that may contain duplicate keys and whitespace between tokens."""
    if not is_object and (depth == 0 or rng.random() < 0.3):
        return rng.choice(SCALARS)
    whitespace = rng.choice(["", "", " ", "\n\t"])
    values = [random_json(rng, depth - 1) for _ in range(rng.randrange(4))]
    if is_object or rng.random() < 0.6:
        members = (
            f"{json.dumps(rng.choice(NAMES))}{whitespace}:{whitespace}{value}"
            for value in values
        )
        return "{" + f"{whitespace},".join(members) + whitespace + "}"
    return "[" + whitespace + ",".join(values) + "]"


def damaged(rng, text):
    offset = rng.randrange(len(text) + 1)
    return (
        text[:offset]
        + rng.choice(["", "", *'{}[],:"\\1 \x01', "[]", ",{}"])
        + text[offset + rng.randrange(2) :]
    )


def to_readable_value(value, depth):
    """Reduce a JSON value to what jobs can read by masking numbers, objects in arrays and objects beyond ``depth``."""
    if isinstance(value, dict):
        return (
            {
                to_readable_value(key, 0): to_readable_value(child, depth - 1)
                for key, child in value.items()
            }
            if depth
            else "object"
        )
    if isinstance(value, list):
        return [to_readable_value(child, 0) for child in value]
    if isinstance(value, str):
        return value.encode(errors="replace")
    return "number" if type(value) in (int, float) else value


def make_text_df(spark, texts):
    return spark.createDataFrame(pa.table({"text": texts})).repartition(4)


@pytest.mark.parametrize("levels", [1, 3, 200])
def test_parses_valid_objects_and_rejects_malformed_json(spark, monkeypatch, levels):
    monkeypatch.setattr(json_objects, "LEVELS_PER_BAND", levels)
    rng = random.Random(levels)
    texts = [random_json(rng, 6, is_object=True) for _ in range(600)]
    texts += [damaged(rng, text) for text in texts * 4]
    parsed_df = json_objects.with_json_members(
        make_text_df(spark, texts), "text"
    ).selectExpr("text", "to_json(members)")
    for text, members in parsed_df.collect():
        assert (members is None) == (parse_json_object(text) is None), text
        assert levels < 8 or to_readable_value(
            parse_json_object(members), 3
        ) == to_readable_value(parse_json_object(text), 3), text
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_validates_strings_over_parser_length_limit(spark, monkeypatch):
    monkeypatch.setattr(json_objects, "LONGEST_STRING", 12)
    suffixes = {"": True, "\\u00e9": True, "\\x": False, "\n": False}
    examples = {
        f'{{"a": 1, "a": 2, "b": "0123456789{suffix}"}}': is_valid
        for suffix, is_valid in suffixes.items()
    }
    parsed_df = json_objects.with_json_members(
        make_text_df(spark, list(examples)), "text"
    )
    assert (
        dict(parsed_df.selectExpr("text", "members IS NOT NULL").collect()) == examples
    )


def test_upsert_at_path_preserves_other_members(spark):
    rng = random.Random(5)
    texts = [f" {random_json(rng, 4, is_object=True)}\n" for _ in range(500)]
    edited_df = make_text_df(spark, texts).selectExpr(
        "text", parse_members("text"), upsert_at_path("text", ("a", 'q"'), "'[7]'")
    )
    for text, members, edited in edited_df.collect():
        original = json.loads(text)
        assert {member.name: json.loads(member.value) for member in members} == original
        nested = original["a"] if isinstance(original.get("a"), dict) else {}
        assert json.loads(edited) == original | {"a": nested | {'q"': [7]}}


def test_results_with_deep_nesting_and_long_keys_load_unchanged(spark, tmp_path):
    long_key = "n" * 60_000
    nested_json = '{"in":[' * 20_000 + "]}" * 20_000
    members = {
        "named": f'"{long_key}":1',
        "deep": f'"note":{nested_json}',
        "number": f'"n":{"7" * 5000}',
    }
    texts = {doc_id: f"{{{member}}}" for doc_id, member in members.items()}
    texts["linked"] = f'{{"image_url": "stale", {members["deep"]}}}'
    extra_members = {
        "extractedFields": ["total weight", long_key],
        long_key: success("6"),
    }
    texts["fields"] = result(success("5", **{long_key: False}), **extra_members)
    texts["cut"] = texts["deep"][:-2] + "}"
    events = [
        (event_id, "b", f"{doc_id}.json", text, at(0))
        for event_id, (doc_id, text) in enumerate(texts.items())
    ]
    images = [(f"{doc_id}.png", 1, 1, at(0)) for doc_id in texts]
    input_dir = write_tables(tmp_path, result_files=events, image_objects=images)

    tickets = dict(
        ticketing.load_tickets(spark, input_dir)
        .select("doc_id", "ticket_json")
        .collect()
    )
    assert tickets.keys() == texts.keys() - {"cut"}
    for doc_id, member in {**members, "linked": members["deep"]}.items():
        assert (
            tickets[doc_id].replace(" ", "")
            == f'{{{member},"image_url":"ticket-images/{doc_id}.png"}}'
        )
    fields_df = ticketing.read_result_json(spark, input_dir).select(
        "field", "value", "failed_checks"
    )
    assert sorted(fields_df.collect()) == [
        (long_key, "6", ""),
        ("total weight", "5", long_key),
    ]
