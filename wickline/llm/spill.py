"""Arrays and priority queues that spill to shared storage when a task exceeds its memory budget.

Spill files are written sequentially, never modified, and accessed with range reads. HDFS and object
stores support exactly this access pattern, so no mounted directory is required.
"""

import re
import uuid
import weakref
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
from numpy.typing import DTypeLike
from pyarrow.fs import FileSystem

from wickline.llm.batches import run_start_mask

_MAX_BLOCK_ITEMS = 1 << 18
# Memory overhead of a NumPy array, excluding its data.
_ARRAY_OVERHEAD_BYTES = 128
# Buckets per queue level. Later priorities are bucketed in groups of this size.
_FAN_OUT = 256
_MAX_WINDOW_ITEMS = 256


@dataclass(frozen=True)
class SpillConfig:
    """Per-task spill settings. Data beyond ``memory_bytes`` spills to ``folder``, which must exist.

    ``folder`` is an absolute path, a Hadoop-style URL, or a path on the given ``filesystem``.
    Processing the stored data needs additional working memory of a few times ``memory_bytes``.
    """

    folder: str
    memory_bytes: int = 128 << 20
    filesystem: FileSystem | None = None


class SpillManager:
    """Enforces one task's memory budget. ``block`` is the number of items to process at a time."""

    def __init__(self, space: SpillConfig) -> None:
        self.space = space
        self.block = min(max(space.memory_bytes // 128, 8), _MAX_BLOCK_ITEMS)
        self.shelves: weakref.WeakSet[BucketStore] = weakref.WeakSet()
        self._held_at_most = 0

    @cached_property
    def location(self) -> tuple[FileSystem, str]:
        if self.space.filesystem is not None:
            return self.space.filesystem, self.space.folder
        # Unlike PyArrow, Hadoop does not percent-encode URLs and has its own schemes for S3.
        url = re.sub(r"^s3[an]:", "s3:", quote(self.space.folder, safe="/:@"))
        return FileSystem.from_uri(f"file:{url}" if url.startswith("/") else url)

    def account(self, n_bytes: int) -> None:
        """Record a store's growth, and spill the largest stores until the total fits the budget."""
        self._held_at_most += n_bytes
        while self._held_at_most > self.space.memory_bytes:
            self._held_at_most = sum(store.held_bytes for store in self.shelves)
            if self._held_at_most > self.space.memory_bytes:
                max(self.shelves, key=lambda store: store.held_bytes).write_out()


class _SpillFile:
    """A file of rows, deleted on garbage collection. Names are unique across task attempts."""

    def __init__(self, spill: SpillManager, arrays: list[np.ndarray]) -> None:
        self._filesystem, folder = spill.location
        self._path = f"{folder}/{uuid.uuid4().hex}.run"
        self._row = np.dtype((arrays[0].dtype, arrays[0].shape[1:]))
        with self._filesystem.open_output_stream(
            self._path, None, 8 * spill.block
        ) as stream:
            for rows in arrays:
                stream.write(rows)
        weakref.finalize(self, self._filesystem.delete_file, self._path)

    def read(self, offset: int, count: int) -> np.ndarray:
        row_bytes = self._row.itemsize
        with self._filesystem.open_input_file(self._path) as file:
            return np.frombuffer(
                file.read_at(count * row_bytes, offset * row_bytes), self._row
            )


class BucketStore:
    """A spillable store of rows of one dtype, bucketed by integer key in insertion order."""

    def __init__(self, spill: SpillManager) -> None:
        self.held_bytes = 0
        self._spill = spill
        self._held: dict[int, deque[np.ndarray]] = defaultdict(deque)
        self._written: dict[int, deque[tuple[_SpillFile, int, int]]] = defaultdict(
            deque
        )
        spill.shelves.add(self)

    def add(self, key: int, rows: np.ndarray) -> None:
        self._held[key].append(rows.copy())
        self.held_bytes += rows.nbytes + _ARRAY_OVERHEAD_BYTES
        self._spill.account(rows.nbytes + _ARRAY_OVERHEAD_BYTES)

    def peek(self, key: int) -> np.ndarray:
        """Return the rows for ``key`` without removing them."""
        spilled = (
            spill_file.read(offset, count)
            for spill_file, offset, count in self._written.get(key, ())
        )
        return np.concatenate([*spilled, *self._held.get(key, ())])

    def drain(self, key: int) -> Iterator[np.ndarray]:
        """Remove and yield the rows for ``key`` in blocks, including any added during iteration."""
        while self._has(key):
            parts, remaining = [], self._spill.block
            while remaining and self._has(key):
                parts.append(self._pop(key, remaining))
                remaining -= len(parts[-1])
            rows, parts = np.concatenate(parts), None
            yield rows
        self._held.pop(key, None)
        self._written.pop(key, None)

    def write_out(self) -> None:
        """Spill all in-memory rows to a single new file."""
        spill_file = _SpillFile(
            self._spill, list(chain.from_iterable(self._held.values()))
        )
        offset = 0
        for key, arrays in self._held.items():
            if count := sum(map(len, arrays)):
                self._written[key].append((spill_file, offset, count))
                offset += count
        self._held.clear()
        self.held_bytes = 0

    def _has(self, key: int) -> bool:
        return bool(self._written.get(key) or self._held.get(key))

    def _pop(self, key: int, max_rows: int) -> np.ndarray:
        if spilled := self._written.get(key):
            spill_file, offset, count = spilled.popleft()
            if count > max_rows:
                spilled.appendleft((spill_file, offset + max_rows, count - max_rows))
            return spill_file.read(offset, min(count, max_rows))
        rows = self._held[key].popleft()
        if len(rows) > max_rows:
            self._held[key].appendleft(rows[max_rows:])
        else:
            self.held_bytes -= _ARRAY_OVERHEAD_BYTES
        self.held_bytes -= rows[:max_rows].nbytes
        return rows[:max_rows]


class BucketQueue:
    """A monotone priority queue of rows of 64-bit integers, FIFO within each priority.

    Implemented as a radix heap: priorities must be drained in ascending order from 0, and cannot be
    pushed once drained. Distant priorities are buffered in a coarser queue, so a spill file is
    never fragmented into many short ranges.
    """

    def __init__(self, spill: SpillManager) -> None:
        self._spill = spill
        self._near = BucketStore(spill)
        self._group = 0

    @cached_property
    def _far(self) -> "BucketQueue":
        return BucketQueue(self._spill)

    def push(self, priorities: np.ndarray, rows: np.ndarray) -> None:
        order = stable_argsort(priorities)
        self.push_sorted(priorities.take(order), rows.take(order, 0))

    def push_sorted(self, priorities: np.ndarray, rows: np.ndarray) -> None:
        starts = np.flatnonzero(run_start_mask(priorities)).tolist()
        for priority, start, end in zip(
            priorities[starts].tolist(), starts, [*starts[1:], None]
        ):
            if priority // _FAN_OUT > self._group:
                far_priorities = priorities[start:]
                self._far.push_sorted(
                    far_priorities // _FAN_OUT,
                    np.column_stack([rows[start:], far_priorities]),
                )
                return
            self._near.add(priority, rows[start:end])

    def drain(self, priority: int) -> Iterator[np.ndarray]:
        """Remove and yield a priority's rows in blocks, including any pushed during iteration."""
        if priority // _FAN_OUT > self._group:
            self._group = priority // _FAN_OUT
            for rows in self._far.drain(self._group):
                self.push(rows[:, -1], rows[:, :-1])
        return self._near.drain(priority)


class _ArraySegment(NamedTuple):
    """An in-memory slice of a ``PagedArray``, starting at position ``first``."""

    first: int
    items: np.ndarray

    def windows(self, positions: np.ndarray, width: int) -> np.ndarray:
        items, itemsize = self.items, self.items.itemsize
        window_dtype = np.int64 if width * itemsize == 8 else f"V{width * itemsize}"
        sliding_view = np.ndarray(
            len(items) - width + 1, window_dtype, items, strides=itemsize
        )
        return (
            sliding_view[positions.ravel() - self.first]
            .view(items.dtype)
            .reshape(*positions.shape, width)
        )


class PagedArray:
    """A spillable array that is written once, sequentially, and stored in pages of one block each.

    A *window* is up to 256 consecutive items whose total size is a multiple of 64 bits. Windows are
    zero-padded beyond either end of the array.
    """

    def __init__(
        self, spill: SpillManager, dtype: DTypeLike, parts: Iterable[np.ndarray]
    ) -> None:
        self.spill, self.dtype = spill, np.dtype(dtype)
        self._shelf, self._length = BucketStore(spill), 0
        self._section = max(
            spill.space.memory_bytes // (2 * self.dtype.itemsize), spill.block
        )
        for items in parts:
            while len(items):
                page, offset = divmod(self._length, spill.block)
                page_items = items[: spill.block - offset]
                items = items[spill.block - offset :]
                self._shelf.add(page, page_items.astype(dtype, copy=False))
                self._length += len(page_items)
        self.n_pages = -(-self._length // spill.block)
        self.fits_memory = self._length <= self._section

    def __len__(self) -> int:
        return self._length

    def pages(self) -> Iterator[np.ndarray]:
        return map(self._shelf.peek, range(self.n_pages))

    def unwind(self) -> Iterator[np.ndarray]:
        """Remove and yield the items in blocks, in reverse order."""
        for page in reversed(range(self.n_pages)):
            yield concat_blocks(self._shelf.drain(page))[::-1]

    def windows_at(self, positions: np.ndarray, width: int) -> np.ndarray:
        """Return the windows at a small number of positions, reading each page that has one."""
        if self.fits_memory:
            return self._loaded.windows(positions, width)
        result = np.empty((len(positions), width), self.dtype)
        page_starts = positions - positions % self.spill.block
        for start in np.unique(page_starts):
            page = self._load(start, start + self.spill.block)
            result[page_starts == start] = page.windows(
                positions[page_starts == start], width
            )
        return result

    def look_up(
        self,
        blocks: Iterable[np.ndarray],
        get_positions: Callable[[np.ndarray], np.ndarray],
        width: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each block with the windows at its positions, using a single scan of the array.

        Requested positions are bucketed by array section, and the resulting windows by block.
        """
        if self.fits_memory:
            for block in blocks:
                yield block, self._loaded.windows(get_positions(block), width)
            return

        def get_section_ids(positions: np.ndarray) -> np.ndarray:
            return np.maximum(positions.ravel(), 0) // self._section

        pending_blocks = BucketStore(self.spill)
        n_blocks = 0
        request_queue = BucketQueue(self.spill)
        response_queue = BucketQueue(self.spill)
        for block in blocks:
            positions = get_positions(block).ravel()
            pending_blocks.add(n_blocks, block)
            request_queue.push(
                get_section_ids(positions),
                np.column_stack([positions, np.full_like(positions, n_blocks)]),
            )
            n_blocks += 1
        for section_id, start in enumerate(range(0, len(self), self._section)):
            segment = self._load(start, start + self._section)
            for requests in request_queue.drain(section_id):
                for part in np.array_split(
                    requests, width * self.dtype.itemsize // 32 + 1
                ):
                    windows = segment.windows(part[:, 0], width)
                    response_queue.push_sorted(part[:, 1], windows.view(np.int64))
            del segment

        def gather_windows(block_idx: int, positions: np.ndarray) -> np.ndarray:
            result = np.empty((positions.size, width), self.dtype)
            result[stable_argsort(get_section_ids(positions))] = concat_blocks(
                response_queue.drain(block_idx)
            ).view(self.dtype)
            return result.reshape(*positions.shape, width)

        for block_idx in range(n_blocks):
            block = concat_blocks(pending_blocks.drain(block_idx))
            yield block, gather_windows(block_idx, get_positions(block))

    @cached_property
    def _loaded(self) -> _ArraySegment:
        return self._load(0, len(self))

    def _load(self, start: int, end: int) -> _ArraySegment:
        start = start - _MAX_WINDOW_ITEMS
        end = end + _MAX_WINDOW_ITEMS
        page_size = self.spill.block
        items = np.zeros(end - start, self.dtype)
        for page_start in range(
            max(start, 0) // page_size * page_size, min(end, len(self)), page_size
        ):
            page = self._shelf.peek(page_start // page_size)[
                max(start - page_start, 0) : end - page_start
            ]
            items[max(page_start - start, 0) :][: len(page)] = page
        return _ArraySegment(start, items)


def concat_blocks(blocks: Iterable[np.ndarray]) -> np.ndarray:
    """Concatenate a small number of blocks into one array."""
    return np.concatenate(list(blocks))


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Stably argsort non-negative integers, downcasting as NumPy sorts narrow types in O(n)."""
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)
    return np.argsort(downcast, kind="stable")
