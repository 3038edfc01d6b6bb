"""A sequential log of table changes.

Sequence numbers start at 1 and have no gaps. A reader can therefore track its position with a
single offset and fetch later changes without listing the table or any of its earlier versions.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from dataclasses import dataclass
from typing import NamedTuple

from frostbay.sources.files import Location

# Sentinel used instead of a partition folder name to refer to the entire table.
WHOLE_TABLE = ""


class TableChange(NamedTuple):
    """The partitions that a version `replaced`, and those to which it only `added` files.

    `marks` are the writer's progress counters, such as the last processed delivery. They are
    committed together with the data, and each change inherits any marks that it does not set.
    """

    version: str
    replaced: list[str]
    added: list[str]
    marks: dict[str, int]


@dataclass(frozen=True)
class ChangeLog:
    """The change log of the table at `home`. Empty for folders not written by a `Table`."""

    home: Location

    @property
    def versions(self) -> Location:
        """The folder containing this log, the table's drafts and its replaced data."""
        return self.home.parent / "_versions" / self.home.name

    def last_number(self) -> int:
        """Return the latest sequence number, or 0, using exponential search (O(log n) lookups)."""
        upper_bound = 1
        while self._entry(upper_bound).exists():
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        return upper_bound // 2 + bisect_left(
            candidates, True, key=lambda n: not self._entry(n).exists()
        )

    def since(self, sequence_number: int) -> list[TableChange]:
        """Return the completed changes after `sequence_number`, in order."""
        changes = []
        while (entry := self._entry(sequence_number + len(changes) + 1)).exists():
            changes.append(_read(entry))
        return changes

    def marks(self) -> dict[str, int]:
        """Return the progress counters of the latest completed change."""
        last_number = self.last_number()
        return _read(self._entry(last_number)).marks if last_number else {}

    def pending_versions(self) -> list[str]:
        """Return the versions for which publishing has started but not completed."""
        return (self.versions / "pending").find("[0-9]*")

    def unfinished(self) -> list[TableChange]:
        """Return the changes that have started but have no sequence number yet."""
        return [
            _read(intent)
            for intent in map(self._intent, self.pending_versions())
            if intent.exists()
        ]

    def begin(self, change: TableChange) -> None:
        """Write a change's intent file and pending marker.

        This is the commit point: from here on, any process may finish applying the change.
        """
        self._intent(change.version).create(json.dumps(change._asdict()).encode())
        (self.versions / "pending" / change.version).create()

    def finish(self, version: str) -> None:
        """Assign a change its sequence number. Call only once all of its files are in place."""
        if self._intent(version).exists():
            self._intent(version).move_to(self._entry(self.last_number() + 1))
        (self.versions / "pending" / version).move_to(
            self.versions / version / "published"
        )

    def _intent(self, version: str) -> Location:
        return self.versions / version / "change.json"

    def _entry(self, sequence_number: int) -> Location:
        return self.versions / "log" / f"{sequence_number:010}.json"


def _read(entry: Location) -> TableChange:
    return TableChange(**json.loads(entry.read()))
