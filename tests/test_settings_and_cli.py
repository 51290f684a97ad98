"""Tests for up-front settings validation and for running jobs from the CLI."""

import json
import math
from dataclasses import replace
from pathlib import Path

import pytest

from docketry.cli import JOBS, main
from docketry.plans.end_to_end import uploads_to_tickets
from docketry.settings import Location, Settings, SettingsError
from tests.odd_rows import WEIGHT_FIELDS, at
from tests.tables import write_tables


@pytest.mark.parametrize(
    "change",
    [
        {"rates": {"insertion": -1}},
        {"rates": {"deletion": math.nan}},
        {"rates": 1},
        {"thresholds": {"posterior": 1.5}},
        {"thresholds": {"likelihood": "0.1"}},
        {"timeout_seconds": 0},
        {"fields": {}},
        {"fields": {"date": None}},
        {"image_bucket": ""},
        {"plugins": "one"},
        {"raw_mixture": {"log_means": [1]}},
        {"inputs": {"ocr_fields": {"format": "parquet"}}},
        {"treshold": 1},
    ],
)
def test_invalid_settings_are_rejected(change):
    with pytest.raises(SettingsError):
        Settings().updated(change)


@pytest.mark.parametrize(
    "change",
    [
        {"inputs": {"reference_weights": Location("/nowhere")}},
        {"inputs": {"reference_weights": Location("/", "json")}},
        {"inputs": {"weights": Location("/")}},
        {"plugins": ("no_such_module",)},
    ],
)
def test_job_with_invalid_inputs_writes_no_output(spark, data_dir, settings, change):
    with pytest.raises(SettingsError):
        uploads_to_tickets(spark, data_dir, replace(settings, **change))
    assert not Path(settings.output_dir).exists()


def test_cli_applies_settings_overrides_and_writes_report(spark, tmp_path, capsys):
    task = (1, "match", "b", "d.csv", WEIGHT_FIELDS, at(0))
    row = ("d", 0, "Total Weigh", 1.0, "5", 1.0)
    input_dir = write_tables(tmp_path, task_requests=[task], ocr_fields=[row])
    (tmp_path / "lenient.json").write_text(
        json.dumps({"thresholds": {"likelihood": 0.05}})
    )
    command = [
        "match_fields",
        "--data",
        input_dir,
        "--output",
        f"{tmp_path}/out",
        "--settings",
        f"{tmp_path}/lenient.json",
    ]

    main(command)
    assert "matched" in capsys.readouterr().out
    assert (
        spark.read.parquet(f"{tmp_path}/out/reports/match_fields/*")
        .first()
        .value_string
        == "5"
    )
    main([*command, "--set", "thresholds.likelihood=0.09"])
    assert "absent" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main([*command, "--set", "thresholds.likelihood=high"])
    assert "thresholds must be" in capsys.readouterr().err


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
