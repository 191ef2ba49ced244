"""TOML job configuration. See `examples/shop.toml` for an example of every section.

`${NAME}` in any string value expands to that environment variable, which keeps credentials out of the file.
"""

import os
import re
import tomllib
from collections.abc import Callable
from datetime import timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from changeflow.functions.rows import ORDER_COLUMNS
from changeflow.jobs.enrichment import EnrichmentJob
from changeflow.jobs.snapshot import DatabaseSnapshot
from changeflow.sinks.targets import FileSink, Sink, KafkaSink
from changeflow.sources.captured import CapturedTable, LogPosition, Snapshot
from changeflow.sources.logs import LogFolder, KafkaLogSource
from changeflow.spec import Link, TableSpec
from changeflow.streaming.enrich import BufferedLookup, StreamingLookup

_ENV_VAR_PATTERN = re.compile(r"\$\{(\w+)\}")
_CAPTURE_SETTINGS = ("log", "snapshot", "typed")


class ConfigError(ValueError):
    """Raised when the configuration for the requested job is missing or invalid."""


class _Section(dict):
    """A config section that raises `ConfigError` with the section and key name when a key is missing."""

    def __init__(self, name: str, settings: dict):
        super().__init__(settings)
        self._name = name

    def __missing__(self, key: str):
        raise ConfigError(f"[{self._name}] needs the setting {key}")


class Config:
    """Table and job settings from a TOML file. Sections are validated and expanded lazily, on access."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._content = tomllib.loads(Path(path).read_text(encoding="utf-8"))

    def section(self, name: str) -> dict:
        """Return the settings under a dotted section name, with environment variables expanded."""
        settings = self._content
        for part in name.split("."):
            if part not in settings:
                raise ConfigError(f"there is no section [{name}]")
            settings = settings[part]
        return _Section(name, _expand_env_vars(settings))

    def spec(self, name: str) -> TableSpec:
        """Build the table spec from `[tables.NAME]`."""
        settings = self.section(f"tables.{name}")
        spec_settings = {
            key: value
            for key, value in settings.items()
            if key not in _CAPTURE_SETTINGS
        }
        return build_from_settings(
            TableSpec,
            {**spec_settings, "schema": StructType.fromDDL(settings["schema"])},
        )

    def table(self, name: str, with_snapshot: bool = True) -> CapturedTable:
        """Build the captured table from `[tables.NAME]`."""
        settings = self.section(f"tables.{name}")
        spec = self.spec(name)
        if "topic" in settings["log"]:
            log_source = build_from_settings(
                KafkaLogSource,
                {"database": spec.database, "table": spec.name, **settings["log"]},
            )
        else:
            log_source = build_from_settings(LogFolder, settings["log"])
        snapshot = (
            self._snapshot(settings.get("snapshot"), spec) if with_snapshot else None
        )
        return CapturedTable(spec, log_source, snapshot, settings.get("typed", False))

    def target(self, job: str) -> Sink:
        """Build the file or Kafka sink from a job's `target` setting."""
        settings = self.section(job)["target"]
        if "topic" in settings:
            return build_from_settings(KafkaSink, settings)
        return build_from_settings(FileSink, {"spark": self._spark, **settings})

    def enrichment(self) -> EnrichmentJob:
        """Build the enrichment job from `[enrich]`."""
        settings = self.section("enrich")
        tables = {role: self.table(settings[role]) for role in ("facts", "dimension")}
        return build_from_settings(
            EnrichmentJob,
            {
                **tables,
                "link": build_from_settings(Link, settings["link"]),
                "fields": settings["fields"],
            },
        )

    def lookup_type(self) -> Callable[..., StreamingLookup]:
        """Return the lookup factory for `[enrich]`. `hold` enables fact buffering, the default for log order."""
        settings = self.section("enrich")
        order_by = settings.get("order", "seq")
        if order_by not in ORDER_COLUMNS:
            raise ConfigError(f"[enrich] order must be one of {ORDER_COLUMNS}")
        buffering = settings.get("hold", order_by == "seq")
        if buffering is False:
            return partial(StreamingLookup, by=order_by)
        limits = {} if buffering is True else buffering
        max_wait = (
            timedelta(seconds=limits["patience_seconds"])
            if "patience_seconds" in limits
            else None
        )
        return partial(
            BufferedLookup,
            by=order_by,
            patience=max_wait,
            max_lead=limits.get("max_lead"),
        )

    def _snapshot(self, settings: dict | None, spec: TableSpec) -> Snapshot | None:
        if settings is None:
            return None
        if "taken_into" in settings:
            return DatabaseSnapshot.load(self._spark, settings["taken_into"]).of(spec)
        if isinstance(settings.get("cut"), dict):
            settings = {
                **settings,
                "cut": build_from_settings(LogPosition, settings["cut"]),
            }
        return build_from_settings(Snapshot, settings)


def build_from_settings(cls: type, settings: dict):
    """Instantiate `cls` from settings, raising `ConfigError` if any are unknown, missing or conflicting."""
    try:
        return cls(**settings)
    except (TypeError, ValueError) as error:
        raise ConfigError(str(error)) from error


def _expand_env_vars(value):
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    if isinstance(value, list):
        return [_expand_env_vars(item) for item in value]
    return (
        _ENV_VAR_PATTERN.sub(_resolve_env_var, value)
        if isinstance(value, str)
        else value
    )


def _resolve_env_var(match: re.Match) -> str:
    if match[1] not in os.environ:
        raise ConfigError(f"the environment variable {match[1]} is not set")
    return os.environ[match[1]]
