"""Track which raw loads a derived table includes, so that a run only needs to read newer loads."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from tallyhouse.storage.tables import StoredTable


class UpstreamVersion(NamedTuple):
    last_load: int
    input_version: int
    """The version of the upstream table that this table was built from."""


class LoadProgress:
    """Checkpoint markers, created after each table version is written. A missing marker forces a full refresh."""

    def __init__(self, table: StoredTable):
        self.table = table

    def record(self, loads: Sequence[int], input_version: int = 0) -> None:
        (
            self.table.folder
            / f"{self._marks}/{max(loads, default=0)}-{len(loads)}-{input_version}"
        ).create()

    def reflected(self, loads: Sequence[int]) -> UpstreamVersion | None:
        """Return the upstream version that the current table version was built from.

        Returns None if there is no marker, or if any of its loads have been purged or superseded.
        """
        for marker in (self.table.folder / self._marks).names():
            last_load, load_count, input_version = map(int, marker.split("-"))
            if sum(load_no <= last_load for load_no in loads) == load_count:
                return UpstreamVersion(last_load, input_version)
        return None

    @property
    def _marks(self) -> str:
        return f"_loads/{self.table.next_version()}"
