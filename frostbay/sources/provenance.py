"""Who wrote which row of a raw table, so that a repeated job replaces its own rows and no others.

Rows carry their writer in the audit column `written_by`: `load <first day of its run>`, `merge`, or
null for imported history. It lies in the same files as the rows, so the two cannot disagree.

A loaded row takes the place of stored rows with its key. Those are *displaced*, not lost: they move
to a side table, and come back if a rerun no longer yields the row that displaced them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, isnull, lit, xxhash64

from frostbay.domain import ROOM_KEY_COLUMNS
from frostbay.functions.clock import day_of
from frostbay.operators.reshape import union_all
from frostbay.sources.tables import Table
from frostbay.workspace import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    file_bytes,
    materialize,
)

WRITER_COLUMN = "written_by"
LOAD, MERGE = "load", "merge"

# Given `left_semi`, the stored rows that an earlier attempt wrote; given `left_anti`, all others.
OwnRows = Callable[[DataFrame, str], DataFrame]


def with_writer(rows: DataFrame, writer: str, *details: Column) -> DataFrame:
    """Rows with their writer."""
    return rows.withColumn(WRITER_COLUMN, concat_ws(" ", lit(writer), *details))


def is_loaded() -> Column:
    """Whether a load wrote the row."""
    return col(WRITER_COLUMN).startswith(LOAD).eqNullSafe(True)


def is_imported() -> Column:
    """Whether the row was imported."""
    return isnull(WRITER_COLUMN)


def no_rows(stored: DataFrame, how: str) -> DataFrame:
    """The `OwnRows` of a load that replaces rows by their key alone."""
    return stored if how == "left_anti" else stored.limit(0)


@dataclass(frozen=True)
class ProvenanceTable:
    """A raw table, its displaced rows, and the `key` by which rows displace others, if any.

    A key ends with a time. The displaced rows are laid out as history is, which for batches is not
    how loads file them.
    """

    drops: Table
    displaced: Table
    key: Sequence[str]

    def draft_load(
        self,
        rows: DataFrame,
        folders: Sequence[str],
        own: OwnRows,
        expected: Sequence[str] = (),
    ) -> str:
        """Write signed `rows` for some `folders` in place of the load's `own` earlier ones.

        Only drops that lose or regain a row are rewritten; the others just get further files.
        Returns the version to publish.
        """
        is_filed_apart = (
            self.displaced.layout != self.drops.layout and self.drops.exists()
        )
        if is_filed_apart:
            rows = materialize(rows)
            folders = [*folders, *self.displaced.folders_of(rows)]
        if not (folders := self.drops.stored_folders(folders)):
            return self.drops.draft_append(rows, expected=expected)
        rows = materialize(rows) if self.key and not is_filed_apart else rows
        stored = self.drops.scan(folders)
        earlier = own(stored, "left_semi")
        foreign = own(stored, "left_anti")
        rivals = self._rivals(foreign, rows)
        clashing = self._matching(foreign, rivals, "left_semi")
        repeated, contested = self._folders_of(earlier, clashing)
        if contested:
            self.displaced.upsert(clashing.where(~is_loaded()), self.key)
        returning, homes = self._returning(earlier, rows) if repeated else ([], [])
        # Rivals were only sought in `folders`, and rows may return to other drops.
        newer = rivals if {*homes} <= {*folders} else rows

        def keep(stale: DataFrame) -> DataFrame:
            others = self._matching(own(stale, "left_anti"), newer, "left_anti")
            return union_all([others, *returning])

        return self.drops.draft_append(
            rows, [*repeated, *contested, *homes], keep, expected
        )

    def draft_import(
        self, history: DataFrame, claims: DataFrame, is_claimed: Column
    ) -> str:
        """Write `history` in place of the imported rows that some claim matches, displaced or not.

        What loads and merges have written stays, and displaces the imported rows with its key.
        Returns the version to publish.
        """

        def imported(stored: DataFrame, how: str) -> DataFrame:
            return stored.join(claims, is_claimed & is_imported(), how)

        stored = self.drops.scan()
        newer = stored.where(~is_imported()).join(claims, is_claimed, "left_semi")
        stale, contested = self._folders_of(imported(stored, "left_semi"), newer)
        others = partial(imported, how="left_anti")
        if self.key and (contested or self.displaced.exists()):
            outdated = materialize(self._matching(history, newer, "left_semi"))
            waiting = self.displaced.folders_holding(partial(imported, how="left_semi"))
            self.displaced.publish(
                self.displaced.draft_append(outdated, waiting, others)
            )
            history = self._matching(history, outdated, "left_anti")
        return self.drops.draft_append(history, stale, others)

    def still_displaced(self) -> DataFrame:
        """The rows of the side table whose key another writer's row has at this moment.

        Of a large table, only the rooms' days on which some row waits are shuffled to find them.
        """
        if not self.key:
            return self.displaced.scan([])
        waiting = self.displaced.scan()
        holders = (
            self.drops.scan().where(~is_imported()).select(*self.key, WRITER_COLUMN)
        )
        if file_bytes(waiting) and file_bytes(holders) > MAX_BROADCAST_BYTES:
            holders = self._on(
                broadcast_if_small(self._days(waiting), row_bytes=8), holders
            )
        same_key = " AND ".join(f"waiting.{name} = holder.{name}" for name in self.key)
        is_held = expr(
            f"{same_key} AND waiting.{WRITER_COLUMN} IS DISTINCT FROM holder.{WRITER_COLUMN}"
        )
        return waiting.alias("waiting").join(holders.alias("holder"), is_held, "semi")

    def _matching(self, rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
        if not self.key:
            return no_rows(rows, how)
        return rows.join(others.select(*self.key), list(self.key), how)

    def _rivals(self, stored: DataFrame, rows: DataFrame) -> DataFrame:
        """What matches the same `stored` rows as `rows` do, but is cheaper to join with many.

        A load that is too large to broadcast would shuffle all stored rows for each such join. So
        the keys that both have are found once, among the rooms' days that both have.
        """
        if not self.key or file_bytes(stored) <= MAX_BROADCAST_BYTES:
            return rows
        days = broadcast_if_small(
            self._days(stored).intersect(self._days(rows)), row_bytes=8
        )
        shared = self._matching(
            self._on(days, stored), self._on(days, rows), "left_semi"
        )
        return broadcast_if_small(shared.select(*self.key).distinct(), row_bytes=100)

    def _days(self, rows: DataFrame) -> DataFrame:
        return rows.select(self._room_day().alias("_room_day")).distinct()

    def _on(self, days: DataFrame, rows: DataFrame) -> DataFrame:
        return rows.join(days, self._room_day() == col("_room_day"), "left_semi")

    def _room_day(self) -> Column:
        """A hash that rows with equal keys share. A collision only lets more rows be compared."""
        return xxhash64(
            *[name for name in ROOM_KEY_COLUMNS if name in self.key],
            day_of(self.key[-1]),
        )

    def _folders_of(self, *kinds: DataFrame) -> list[list[str]]:
        """The folders in which each kind of stored row lies, found by one job."""
        layout = self.drops.layout
        labels = union_all(
            rows.select(*layout.partition_by, lit(number).alias("kind"))
            for number, rows in enumerate(kinds)
        )
        found = labels.distinct().collect()
        return [
            [layout.folder(it) for it in found if it.kind == n]
            for n in range(len(kinds))
        ]

    def _returning(
        self, earlier: DataFrame, rows: DataFrame
    ) -> tuple[list[DataFrame], list[str]]:
        """The displaced rows whose key a load had and no longer has, and their folders.

        Where a merged row and imported ones wait for the same key, the merged one is the newer.
        """
        if not self.displaced.exists():
            return [], []
        withdrawn = materialize(
            self._matching(earlier, rows, "left_anti").select(*self.key)
        )
        if not (folders := self.displaced.folders_of(withdrawn)):
            return [], []
        returning = self._matching(self.displaced.scan(folders), withdrawn, "left_semi")
        merged = returning.where(~is_imported())
        history = self._matching(returning.where(is_imported()), merged, "left_anti")
        return [merged, history], self.displaced.folders_of(returning)
