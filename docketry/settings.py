"""Runtime settings. Values are validated on construction, so a job fails before it reads or writes anything."""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from typing import Any, Self

TOTAL_WEIGHT = "total weight"
WEIGHT_EXTRACTOR = "totalWeight"

# Noise rates are normalised to a label of this length.
RATE_LABEL_LENGTH = len(TOTAL_WEIGHT)


class SettingsError(ValueError):
    """Raised when a setting is missing or invalid."""


def require(condition: Any, message: str) -> None:
    if not condition:
        raise SettingsError(message)


def _is_number(value: Any) -> bool:
    return (
        isinstance(value, int | float)
        and not isinstance(value, bool)
        and math.isfinite(value)
    )


def _is_nonempty_string(value: Any) -> bool:
    return isinstance(value, str) and value != ""


@dataclass(frozen=True)
class NoiseRates:
    """Mean number of OCR character insertions, deletions and replacements per label."""

    insertion: float = 0.81489784
    deletion: float = 0.63088535
    replacement: float = 0.60458837

    def __post_init__(self):
        require(
            all(_is_number(rate) and rate >= 0 for rate in self),
            f"rates must be numbers from 0 up: {self}",
        )

    def __iter__(self) -> Iterator[float]:
        return iter((self.insertion, self.deletion, self.replacement))


@dataclass(frozen=True)
class Thresholds:
    """Minimum likelihood for a field to count as present, and minimum posterior for it to count as unambiguous."""

    likelihood: float = 0.1
    posterior: float = 0.7

    def __post_init__(self):
        values = (self.likelihood, self.posterior)
        require(
            all(_is_number(value) and 0 < value <= 1 for value in values),
            f"thresholds must be in (0, 1]: {self}",
        )


@dataclass(frozen=True)
class RawMixture:
    """Unconstrained Gaussian mixture parameters. The last component's share score is fixed at 0 and omitted."""

    log_means: tuple[float, ...] = (math.log(5), math.log(10), math.log(100))
    log_stddevs: tuple[float, ...] = (math.log(100), math.log(100), math.log(100))
    share_scores: tuple[float, ...] = (5.0, 2.0)

    def __post_init__(self):
        require(
            len(self.log_means) == len(self.log_stddevs) == len(self.share_scores) + 1,
            "raw_mixture needs a mean and a spread for each component, and a share score for all but the last",
        )
        values = (*self.log_means, *self.log_stddevs, *self.share_scores)
        require(all(map(_is_number, values)), "raw_mixture must hold finite numbers")


@dataclass(frozen=True)
class Location:
    """The path and format of an input. See ``docketry.sources`` for the supported formats."""

    path: str
    format: str = "parquet"

    def __post_init__(self):
        require(
            _is_nonempty_string(self.path) and _is_nonempty_string(self.format),
            f"an input needs a path and a format: {self}",
        )


@dataclass(frozen=True)
class Settings:
    """All configurable job settings. The README describes each one."""

    output_dir: str | None = None
    inputs: Mapping[str, Location] = field(default_factory=dict)

    fields: Mapping[str, str] = field(
        default_factory=lambda: {"Total Weight": WEIGHT_EXTRACTOR}
    )
    rates: NoiseRates = NoiseRates()
    thresholds: Thresholds = Thresholds()
    timeout_seconds: float = 20.0
    wait_seconds: float = 20.0
    plugins: tuple[str, ...] = ()

    image_bucket: str = "ticket-images"
    csv_bucket: str = "ticket-csv"
    result_bucket: str = "ticket-results"
    link_minutes: int = 30

    backfill_field: str = "net weight"
    backfill_extractor: str = WEIGHT_EXTRACTOR
    raw_mixture: RawMixture = RawMixture()

    backlog_batches: int = 3
    files_per_batch: int | None = None
    poll_seconds: int | None = None
    late_hours: int = 48
    watch_folder: str | None = None
    upload_folder: str | None = None
    image_store: str | None = None

    ocr_url: str | None = None
    ticket_service_url: str | None = None
    signing_key_file: str | None = None

    def __post_init__(self):
        for name in (
            "image_bucket",
            "csv_bucket",
            "result_bucket",
            "backfill_field",
            "backfill_extractor",
        ):
            require(
                _is_nonempty_string(getattr(self, name)),
                f"{name} must be a non-empty text",
            )
        folder_settings = ("output_dir", "watch_folder", "upload_folder", "image_store")
        for name in (
            *folder_settings,
            "ocr_url",
            "ticket_service_url",
            "signing_key_file",
        ):
            require(
                getattr(self, name) is None or _is_nonempty_string(getattr(self, name)),
                f"{name} must be a non-empty text",
            )
        for name in ("link_minutes", "backlog_batches", "late_hours"):
            require(
                type(getattr(self, name)) is int and getattr(self, name) > 0,
                f"{name} must be a positive integer",
            )
        for name in ("files_per_batch", "poll_seconds"):
            value = getattr(self, name)
            require(
                value is None or (type(value) is int and value > 0),
                f"{name} must be a positive integer",
            )
        for name in ("timeout_seconds", "wait_seconds"):
            require(
                _is_number(getattr(self, name)) and getattr(self, name) > 0,
                f"{name} must be above 0",
            )
        require(
            isinstance(self.fields, Mapping) and self.fields,
            "fields must map at least one field to an extractor",
        )
        require(
            all(map(_is_nonempty_string, (*self.fields, *self.fields.values()))),
            "fields must hold non-empty names",
        )
        require(
            not isinstance(self.plugins, str)
            and all(map(_is_nonempty_string, self.plugins)),
            "plugins must list modules",
        )
        require(
            all(isinstance(value, Location) for value in self.inputs.values()),
            "inputs must hold locations",
        )

    @property
    def wanted_fields(self) -> dict[str, str]:
        """The fields to extract from every new upload, lowercased like the labels they are matched against."""
        return {name.lower(): extractor for name, extractor in self.fields.items()}

    def updated(self, overrides: Mapping[str, Any]) -> Self:
        """Return a copy with the overrides from one settings document (nested JSON) applied."""
        try:
            return _apply_overrides(self, overrides)
        except (TypeError, AttributeError) as error:
            raise SettingsError(f"settings have the wrong shape: {error}") from error


def _apply_overrides(config: Any, overrides: Mapping[str, Any]) -> Any:
    unknown_keys = set(overrides) - {
        config_field.name for config_field in fields(config)
    }
    require(not unknown_keys, f"unknown settings: {sorted(unknown_keys)}")
    values = {}
    for name, value in overrides.items():
        if is_dataclass(getattr(config, name)):
            values[name] = _apply_overrides(getattr(config, name), value)
        elif name == "inputs":
            values[name] = {
                **config.inputs,
                **{table: Location(**options) for table, options in value.items()},
            }
        else:
            values[name] = tuple(value) if isinstance(value, list) else value
    return replace(config, **values)
