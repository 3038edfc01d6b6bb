"""A priority queue that spills to disk, for tasks whose state may not fit in memory."""

from __future__ import annotations

import heapq
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from itertools import chain, islice

import pyarrow as pa

from frostbay.llm.archive_files import SharedFolder
from frostbay.llm.tasks import iter_rows

# Each run buffers one page, so this many runs use as much memory as the in-memory heap.
_MAX_RUNS = 64


class SpillingQueue(ExitStack):
    """A min-heap of tuples that spills a sorted run to `folder` at `capacity` in-memory items.

    Spill files are deleted when the `with` block exits.
    """

    def __init__(self, folder: SharedFolder, capacity: int) -> None:
        super().__init__()
        self._folder, self._capacity = folder, capacity
        self._fresh: list[tuple] = []
        self._runs: list[tuple[tuple, int, Iterator[tuple]]] = []
        self.n_spills = 0

    def push(self, item: tuple) -> None:
        """Add an item."""
        heapq.heappush(self._fresh, item)
        if len(self._fresh) >= self._capacity:
            self._spill()

    def peek(self) -> tuple | None:
        """Return the smallest item, or None if the queue is empty."""
        if self._least_is_spilled():
            return self._runs[0][0]
        return self._fresh[0] if self._fresh else None

    def pop(self) -> tuple:
        """Remove and return the smallest item."""
        if not self._least_is_spilled():
            return heapq.heappop(self._fresh)
        item, run_id, rest = heapq.heappop(self._runs)
        self._enter(run_id, rest)
        return item

    def _least_is_spilled(self) -> bool:
        return bool(self._runs) and (
            not self._fresh or self._runs[0][0] < self._fresh[0]
        )

    def _enter(self, run_id: int, run: Iterator[tuple]) -> None:
        if (head := next(run, None)) is not None:
            heapq.heappush(self._runs, (head, run_id, run))

    def _spill(self) -> None:
        sources, self._fresh = [sorted(self._fresh)], []
        if len(self._runs) >= _MAX_RUNS:
            sources += [chain([head], rest) for head, _, rest in self._runs]
            self._runs = []
        self.n_spills += 1
        self._enter(self.n_spills, self._stored(heapq.merge(*sources)))

    def _stored(self, items: Iterable[tuple]) -> Iterator[tuple]:
        """Write items to a new spill file and stream them back one page at a time."""
        filesystem, folder = self._folder.resolve()
        path = f"{folder}/frostbay-spill-{uuid.uuid4().hex}"
        page_size = max(self._capacity // _MAX_RUNS, 1)
        pages = map(_to_record_batch, iter(lambda: list(islice(items, page_size)), []))
        first_page = next(pages)
        with filesystem.open_output_stream(path) as file, pa.ipc.new_stream(
            file, first_page.schema
        ) as writer:
            self.callback(filesystem.delete_file, path)
            for page in chain([first_page], pages):
                writer.write_batch(page)
        with filesystem.open_input_stream(path) as file:
            yield from iter_rows(pa.ipc.open_stream(file))


def _to_record_batch(items: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        {str(index): column for index, column in enumerate(zip(*items))}
    )
