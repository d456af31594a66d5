"""Report failed data quality checks to a job's caller."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

log = logging.getLogger(__name__)


class ChecksFailed(Exception):
    """Raised when checks fail in strict mode, after all output is written. `result` holds the job's return value."""

    def __init__(self, failures: Sequence[str], result: DataFrame):
        super().__init__(f"{len(failures)} failed: {'; '.join(failures)}")
        self.failures = list(failures)
        self.result = result


def report_failures(
    result: DataFrame, failures: Sequence[str], strict: bool
) -> DataFrame:
    """Log any failures in one warning and return `result`. If `strict`, raise them as one `ChecksFailed` instead."""
    if failures:
        error = ChecksFailed(failures, result)
        if strict:
            raise error
        log.warning("Checks: %s", error)
    return result


def failed_checks(checks: DataFrame) -> list[str]:
    """Return the sorted names of the failed checks."""
    return sorted(
        row.check_name
        for row in checks.where(col("status") == "FAIL").select("check_name").collect()
    )
