"""Track the data files written by this run, which are the only ones it may delete.

Spark includes the same UUID in every file name of a write. These IDs are kept in memory, so files
from earlier runs or other writers can never be mistaken for this run's.
"""

from __future__ import annotations

import re

from frostbay.sources.files import Location

WRITE_ID = r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"

_write_ids: dict[str, set[str]] = {}


def register_write(table: Location, file_name: str) -> None:
    """Record a file's write ID, marking all files of that write as owned by this run."""
    _write_ids.setdefault(table.uri, set()).update(re.findall(WRITE_ID, file_name)[-1:])


def get_write_ids(table: Location) -> set[str]:
    """Return the IDs of this run's writes to the table."""
    return {*_write_ids.get(table.uri, ())}


def remove(table: Location, file: Location) -> None:
    """Delete a file that this run wrote to the table. Raise `PermissionError` for any other."""
    if _write_ids.get(table.uri, set()).isdisjoint(re.findall(WRITE_ID, file.name)):
        raise PermissionError(f"this run did not write {file.uri}")
    file.delete_file()
