"""Helpers for declaring jobs and their CLI options, plus options shared between jobs."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from salesmart.sources.warehouse import Warehouse

Option = tuple[str, dict[str, Any]]
Action = Callable[[Warehouse, Namespace], DataFrame | None]


def option(flag: str, help_text: str, **kwargs: Any) -> Option:
    """Declare a CLI option. Keyword arguments are passed to ``ArgumentParser.add_argument``."""
    return flag, {"help": help_text, **kwargs}


def flag_option(flag: str, help_text: str) -> Option:
    return option(flag, help_text, action="store_true")


@dataclass(frozen=True)
class Job:
    """A warehouse action and its CLI options. Its return value is printed as the job's report."""

    action: Action
    options: tuple[Option, ...]

    @property
    def name(self) -> str:
        return self.action.__name__.replace("_", "-")


def job(*options: Option) -> Callable[[Action], Job]:
    """Decorate a function as a job, using its name as the command and its docstring as help."""
    return lambda action: Job(action, options)


KAFKA_OPTION = option(
    "--kafka", "Kafka bootstrap servers; needs Spark's Kafka connector"
)
MESSAGE_LOG_OPTION = option(
    "--messages", "Parquet file or folder holding the message log", required=True
)
