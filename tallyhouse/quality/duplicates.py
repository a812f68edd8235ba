"""Key uniqueness checks that a run must pass before the dashboard is refreshed."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.operators.frames import union_all
from tallyhouse.plans.marts import Marts

log = logging.getLogger(__name__)


class KeyCheck(NamedTuple):
    """A uniqueness check on `key` in one table of `Marts`."""

    mart: str
    key: str

    @property
    def name(self) -> str:
        return f"duplicate_{self.key}"

    def violations(self, marts: Marts) -> DataFrame:
        counts = getattr(marts, self.mart).groupBy(self.key).count().where("count > 1")
        return counts.selectExpr(
            f"'{self.name}' AS check_name",
            f"{self.key} AS key_value",
            "count AS occurrences",
        )


DIMENSION_CHECKS = (
    KeyCheck("customers", "customer_id"),
    KeyCheck("accounts", "account_id"),
)
CHECKS = (KeyCheck("fact", "transaction_id"), *DIMENSION_CHECKS)


class CheckResult(NamedTuple):
    check_no: int
    check_name: str
    duplicate_keys: int | None
    outcome: str


class DuplicateKeysError(Exception):
    """Raised when a mart has duplicate keys. `results` is the full report, including checks that didn't run."""

    def __init__(self, failed_result: CheckResult, results: Sequence[CheckResult]):
        super().__init__(
            f"check {failed_result.check_name} found {failed_result.duplicate_keys} repeated keys"
        )
        self.check_name = failed_result.check_name
        self.results = list(results)


def find_duplicate_keys(marts: Marts) -> DataFrame:
    """Return the duplicate keys found by all uniqueness checks."""
    return union_all(check.violations(marts) for check in CHECKS)


def enforce_unique_keys(
    marts: Marts, checks: Sequence[KeyCheck] = CHECKS
) -> list[CheckResult]:
    """Run the checks in order and raise `DuplicateKeysError` on the first failure."""
    results = [
        CheckResult(check_no, check.name, None, "not_run")
        for check_no, check in enumerate(checks, start=1)
    ]
    for index, check in enumerate(checks):
        dup_count = check.violations(marts).count()
        results[index] = results[index]._replace(
            duplicate_keys=dup_count, outcome="failed" if dup_count else "passed"
        )
        log.info(
            "check %s %s with %d repeated keys",
            check.name,
            results[index].outcome,
            dup_count,
        )
        if dup_count:
            raise DuplicateKeysError(results[index], results)
    return results
