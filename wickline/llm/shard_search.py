"""Out-of-core search for duplicate byte windows in a shard that may be far larger than memory."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from wickline.llm.batches import (
    expand_ranges,
    flatten_bytes,
    slice_rows_by_bytes,
    run_start_mask,
)
from wickline.llm.spill import (
    BucketQueue,
    BucketStore,
    SpillManager,
    SpillConfig,
    PagedArray,
    concat_blocks,
)
from wickline.llm.suffix_sort import sort_suffixes
from wickline.llm.suffix_tuples import unpack_suffixes

# Doc id for windows that cross a chunk boundary. It never compares less than a real doc id.
_DOC_ID_SENTINEL = np.iinfo(np.int64).max


def find_repeated_spans(
    chunks: Iterable[pa.RecordBatch], window: int, spill_config: SpillConfig
) -> Iterator[pa.RecordBatch]:
    """Yield ``(owner, start, end)`` spans of windows also found in a chunk with a lower ``doc_id``.

    Chunks have the schema ``(owner, doc_id, data)`` and must be at least ``window`` bytes long.
    """
    shard = _Shard(SpillManager(spill_config), window, chunks)
    groups = _group_equal_windows(sort_suffixes(shard.text(), 256, window), window)
    duplicates = BucketQueue(shard.spill)
    for starts in _find_duplicate_window_starts(groups, shard.documents()):
        duplicates.push(
            np.searchsorted(shard.bounds, starts, "right") - 1, starts[:, None]
        )

    for batch_idx, (batch, offsets) in enumerate(shard.batches()):
        is_duplicate = np.zeros(offsets[-1], bool)
        for starts in duplicates.drain(batch_idx):
            is_duplicate[starts[:, 0] - shard.bounds[batch_idx]] = True
        is_duplicate[shard.overruns(offsets)] = False
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        row_indices = np.searchsorted(offsets, run_starts, "right") - 1
        spans = [
            run_starts - offsets[row_indices],
            run_ends - offsets[row_indices] + window - 1,
        ]
        yield pa.record_batch(
            [batch["owner"].take(row_indices), *spans], ["owner", "start", "end"]
        )


class _Shard:
    """Batches of chunks, viewed as one concatenated text. ``bounds`` holds the batch offsets."""

    def __init__(
        self, spill: SpillManager, window: int, chunks: Iterable[pa.RecordBatch]
    ) -> None:
        self.spill = spill
        self._window = window
        self._shelf = BucketStore(spill)
        sizes = []
        for batch in chunks:
            self._schema = batch.schema
            for row_slice in slice_rows_by_bytes(batch["data"], spill.block):
                self._shelf.add(
                    len(sizes), np.frombuffer(batch[row_slice].serialize(), np.uint8)
                )
                sizes.append(len(flatten_bytes(batch["data"][row_slice])[0]))
        self.bounds = np.cumsum([0, *sizes])

    def batches(self) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield each batch with the byte offsets of its chunk boundaries."""
        for batch_idx in range(len(self.bounds) - 1):
            batch = pa.ipc.read_record_batch(
                pa.py_buffer(self._shelf.peek(batch_idx)), self._schema
            )
            yield batch, flatten_bytes(batch["data"])[1]

    def overruns(self, offsets: np.ndarray) -> np.ndarray:
        """Return the positions in a batch where a window would extend past the end of its chunk."""
        tail_lengths = np.full(len(offsets) - 1, self._window - 1)
        return expand_ranges(offsets[1:] - tail_lengths, tail_lengths)

    def text(self) -> PagedArray:
        return PagedArray(
            self.spill,
            np.uint8,
            (flatten_bytes(b["data"])[0] for b, _ in self.batches()),
        )

    def documents(self) -> PagedArray:
        """Return the doc id of the window starting at each position in the text."""

        def expand_doc_ids(batch: pa.RecordBatch, offsets: np.ndarray) -> np.ndarray:
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
            doc_ids[self.overruns(offsets)] = _DOC_ID_SENTINEL
            return doc_ids

        return PagedArray(
            self.spill, np.int64, (expand_doc_ids(*item) for item in self.batches())
        )


def _group_equal_windows(
    sorted_suffixes: Iterable[np.ndarray], window: int
) -> Iterator[np.ndarray]:
    """Yield blocks of ``(start, group_id)``, skipping suffixes known to form singleton groups."""
    n_groups = 0
    for suffixes in sorted_suffixes:
        starts, lcp = unpack_suffixes(suffixes)
        is_group_start = lcp < window
        candidate_indices = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], False))
        )
        group_ids = n_groups + np.cumsum(is_group_start[candidate_indices])
        n_groups = group_ids[-1]
        yield np.column_stack([starts[candidate_indices], group_ids])


def _find_duplicate_window_starts(
    groups: Iterable[np.ndarray], doc_id_by_position: PagedArray
) -> Iterator[np.ndarray]:
    """Yield the start positions of windows whose group contains a lower doc id.

    A block's first and last groups may span other blocks, so their unresolved windows are deferred
    to a second pass.
    """
    deferred = BucketStore(doc_id_by_position.spill)
    min_doc_id_by_group = {}
    n_blocks = 0
    for block, lookup_result in doc_id_by_position.look_up(
        groups, lambda block: block[:, 0], 1
    ):
        (starts, group_ids), doc_ids = block.T, lookup_result[:, 0]
        min_doc_ids = np.minimum.reduceat(
            doc_ids, np.flatnonzero(run_start_mask(group_ids))
        )
        is_duplicate = doc_ids > min_doc_ids[group_ids - group_ids[0]]
        yield starts[is_duplicate]
        for boundary in (0, -1):
            current_min = min_doc_id_by_group.get(group_ids[boundary], _DOC_ID_SENTINEL)
            min_doc_id_by_group[group_ids[boundary]] = min(
                current_min, min_doc_ids[boundary]
            )
        is_unresolved = ~is_duplicate & (
            (group_ids == group_ids[0]) | (group_ids == group_ids[-1])
        )
        deferred.add(
            n_blocks, np.column_stack([block[is_unresolved], doc_ids[is_unresolved]])
        )
        n_blocks += 1
    for block_idx in range(n_blocks):
        starts, group_ids, doc_ids = concat_blocks(deferred.drain(block_idx)).T
        min_doc_ids = np.where(
            group_ids == group_ids[0],
            min_doc_id_by_group[group_ids[0]],
            min_doc_id_by_group[group_ids[-1]],
        )
        yield starts[doc_ids > min_doc_ids]
