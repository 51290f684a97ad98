"""Plugins add extractors and checks without changes to job code. This module doubles as the test plugin."""

import pytest

from docketry.extractors import Extractors, make_python_value_finder
from docketry.operators.weights import PassBand
from docketry.plans import extraction, values
from docketry.settings import Settings, SettingsError
from tests.odd_rows import at
from tests.tables import write_tables

PLUGIN_SETTINGS = Settings(plugins=(__name__,))


def register(extractors):
    extractors.add(
        "plate",
        make_python_value_finder(
            lambda text: text.upper().replace(" ", "") if text[0].isalpha() else None
        ),
    )
    extractors.add_check(
        "totalWeight", "signCheck", lambda value, text: ~text.contains("-")
    )


def test_dispatches_calls_to_python_extractor(spark, tmp_path):
    inputs = [
        ("plate", "ab 12"),
        ("plate", "12"),
        ("totalWeight", "-5"),
        ("Plate", "ab"),
    ]
    calls = [
        (call_id, name, "t", text, at(0)) for call_id, (name, text) in enumerate(inputs)
    ]
    input_dir = write_tables(tmp_path, extractor_calls=calls)
    assert sorted(
        values.dispatch_extractors(spark, input_dir, PLUGIN_SETTINGS).collect()
    ) == [
        (0, "user", True, None, "AB12", 0),
        (1, "user", False, "field value", None, None),
        (2, "shipped", True, None, "5", 1),
        (3, "outside", False, "timeout", None, None),
    ]


def test_document_extraction_uses_plugins(spark, tmp_path):
    task = (1, "match", "b", "d.csv", [("reg", "plate")], at(0))
    row = ("d", 0, "Reg:", 1.0, "ab 12", 1.0)
    input_dir = write_tables(tmp_path, task_requests=[task], ocr_fields=[row])
    assert (
        extraction.extract_document_fields(spark, input_dir).first().error_type
        == "timeout"
    )
    assert (
        extraction.extract_document_fields(spark, input_dir, PLUGIN_SETTINGS)
        .first()
        .value
        == "AB12"
    )


def test_registry_rejects_duplicate_names_and_unknown_extractors():
    extractors = Extractors(PassBand(), [__name__])
    with pytest.raises(SettingsError, match="already"):
        register(extractors)
    with pytest.raises(SettingsError, match="no extractor"):
        extractors.add_check("unknown", "check", lambda value, text: value == text)
