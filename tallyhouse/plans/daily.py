"""The daily batch job: load, transform and run data quality checks."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from tallyhouse.plans.transform import run_transform
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality.duplicates import enforce_unique_keys
from tallyhouse.sources.landing_folder import LandingFolder

log = logging.getLogger(__name__)


def run_daily(landing: LandingFolder, warehouse: Warehouse, run_at: datetime) -> None:
    """Load the newly landed files, build all layers, then check the star schema for duplicate keys.

    A failed task stops the downstream tasks and leaves every table readable. Rerunning with the same
    `run_at` is idempotent: it finishes the work without loading a file twice or adding extra history.
    """
    with _log_task("load"):
        if warehouse.raw.load_new_files(landing) is None:
            warehouse.raw.register()
    with _log_task("transform"):
        run_transform(warehouse, run_at)
    with _log_task("check"):
        enforce_unique_keys(warehouse.marts())


@contextmanager
def _log_task(name: str) -> Iterator[None]:
    start_time = time.monotonic()
    try:
        yield
    except Exception:
        log.error("task %s failed after %.1f s", name, time.monotonic() - start_time)
        raise
    log.info("task %s succeeded in %.1f s", name, time.monotonic() - start_time)
