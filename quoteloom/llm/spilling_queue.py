"""A priority queue that spills to disk to bound a task's memory usage."""

import heapq
import pickle
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, islice

from quoteloom.sources.task_files import open_file, publishing

# Runs are read in blocks of _BLOCK_ITEMS. Once there are _MAX_RUNS runs, they are merged into one.
_BLOCK_ITEMS = 1_024
_MAX_RUNS = 64


class SpillingPriorityQueue:
    """A min-priority queue of tuples that spills sorted runs to ``folder`` above ``capacity``.

    Spill files are private to one task attempt and are deleted with the scratch folder.
    """

    def __init__(self, capacity: int, folder: str):
        self._capacity = capacity
        self._folder = folder
        self._held: list[tuple] = []
        # Min-heap with one entry per run: (next item, run name, iterator over remaining items).
        self._runs: list[tuple[tuple, str, Iterator[tuple]]] = []

    def push(self, item: tuple) -> None:
        """Add an item."""
        heapq.heappush(self._held, item)
        if len(self._held) > self._capacity:
            self._spill()

    def least(self) -> tuple | None:
        """Return the smallest item without removing it, or None if the queue is empty."""
        if self._is_next_in_run():
            return self._runs[0][0]
        return self._held[0] if self._held else None

    def pop(self) -> tuple:
        """Remove and return the smallest item."""
        if not self._is_next_in_run():
            return heapq.heappop(self._held)
        item, run_name, reader = heapq.heappop(self._runs)
        self._advance(run_name, reader)
        return item

    def _is_next_in_run(self) -> bool:
        return bool(self._runs) and (not self._held or self._runs[0][0] < self._held[0])

    def _spill(self) -> None:
        items: Iterable[tuple] = sorted(self._held)
        self._held = []
        if len(self._runs) >= _MAX_RUNS:
            items = heapq.merge(
                items, *(chain([item], reader) for item, _, reader in self._runs)
            )
            self._runs = []
        run_name = f"run-{uuid.uuid4().hex}"
        items = iter(items)
        with publishing(self._folder, run_name) as file:
            while block := list(islice(items, _BLOCK_ITEMS)):
                file.write(len(data := pickle.dumps(block)).to_bytes(8) + data)
        self._advance(run_name, self._read(run_name))

    def _read(self, run_name: str) -> Iterator[tuple]:
        with open_file(self._folder, run_name) as file:
            while size := int.from_bytes(file.read(8)):
                yield from pickle.loads(file.read(size))

    def _advance(self, run_name: str, reader: Iterator[tuple]) -> None:
        if (item := next(reader, None)) is not None:
            heapq.heappush(self._runs, (item, run_name, reader))
