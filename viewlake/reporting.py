"""Logging and error reporting for jobs."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

logger = logging.getLogger("viewlake")

_LOGGED_ROWS = 10


class TableBuildError(RuntimeError):
    """Raised when a job fails to build one of its tables."""

    def __init__(self, table_name: str, cause: Exception):
        super().__init__(f"could not build {table_name}: {cause}")
        self.table_name = table_name


@contextmanager
def building(table_name: str) -> Iterator[None]:
    """Log the start of a table build and wrap any failure in a `TableBuildError`."""
    logger.info("building %s", table_name)
    try:
        yield
    except Exception as error:
        raise TableBuildError(table_name, error) from error


def log_problem_rows(problems: DataFrame, description: str, location: str) -> None:
    """Log a warning with the first few problem rows, if any, and the location of the full list."""
    sample_rows = problems.selectExpr("to_json(struct(*))").head(_LOGGED_ROWS)
    if sample_rows:
        lines = "".join(f"\n  {row_json}" for (row_json,) in sample_rows)
        logger.warning(
            "%s, listed in full at %s, include:%s", description, location, lines
        )
