import os
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

from tests.llm.corpora import generate_text
from wickline.llm.spill import (
    BucketQueue,
    SpillManager,
    SpillConfig,
    PagedArray,
    concat_blocks,
)
from wickline.llm.suffix_sort import sort_suffixes
from wickline.llm.suffix_tuples import unpack_suffixes


def brute_force_suffix_array(text: bytes, max_lcp: int) -> tuple[list[int], list[int]]:
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    prefixes = [text[start : start + max_lcp] for start in suffix_array]
    return suffix_array, [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]


def sort_suffix_blocks(text: bytes, max_lcp: int, spill: SpillManager):
    paged_text = PagedArray(spill, np.uint8, [np.frombuffer(text, np.uint8)])
    return sort_suffixes(paged_text, 256, max_lcp)


def assert_matches_brute_force(
    text: bytes, max_lcp: int, spill_config: SpillConfig
) -> None:
    blocks = sort_suffix_blocks(text, max_lcp, SpillManager(spill_config))
    starts, lcp = unpack_suffixes(concat_blocks([np.zeros(0, np.int64), *blocks]))
    assert (starts.tolist(), lcp.tolist()) == brute_force_suffix_array(text, max_lcp)


class FakeObjectStore:
    """A file system that supports only sequential writes to new files, reads and deletes."""

    def __init__(self, root):
        self._files = fs.SubTreeFileSystem(str(root), fs.LocalFileSystem())
        self._files.create_dir("bucket")
        self.open_input_file = self._files.open_input_file
        self.delete_file = self._files.delete_file
        self.n_written = 0

    def open_output_stream(self, path, *options):
        assert self._files.get_file_info(path).type == fs.FileType.NotFound
        self.n_written += 1
        return self._files.open_output_stream(path, *options)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Return a Hadoop-style directory URI with characters that a strict URL would escape."""
    return f"file:{tmp_path_factory.mktemp('spill é%20#')}"


@settings(max_examples=80, deadline=None)
@given(
    symbols=st.sampled_from([0, 1, 3, 255]).flatmap(
        lambda max_symbol: st.lists(st.integers(0, max_symbol), max_size=80)
    ),
    copies=st.integers(1, 3),
    max_lcp=st.sampled_from([1, 5, 50, 255]),
    memory_bytes=st.sampled_from([64, 2048, 1 << 20]),
)
def test_suffix_and_lcp_arrays_match_brute_force(
    folder, symbols, copies, max_lcp, memory_bytes
):
    assert_matches_brute_force(
        bytes(symbols) * copies, max_lcp, SpillConfig(folder, memory_bytes)
    )


def test_sorts_fibonacci_word_with_deep_recursion_on_disk(tmp_path):
    prev_text, text = b"a", b"ab"
    while len(text) < 900:
        prev_text, text = text, text + prev_text
    assert_matches_brute_force(text, 255, SpillConfig(str(tmp_path), 1024))


@pytest.mark.parametrize("memory_bytes", [2048, 1 << 20])
def test_sorts_monotonic_runs_longer_than_symbol_buffer(folder, memory_bytes):
    ascending_run = bytes(range(200))
    constant_run = b"m" * 300
    alternating_run = b"".join(
        bytes([0, symbol]) for symbol in [*range(1, 40), *range(40, 0, -1)]
    )
    text = (
        ascending_run
        + ascending_run[::-1]
        + constant_run
        + b"z"
        + constant_run
        + b"a"
        + constant_run
        + b"zz"
        + alternating_run * 2
        + ascending_run
    )
    assert_matches_brute_force(text, 255, SpillConfig(folder, memory_bytes))


def test_sorts_text_twenty_times_memory_budget_on_object_store(tmp_path):
    store = FakeObjectStore(tmp_path)
    memory_bytes = 1 << 16
    spill = SpillManager(SpillConfig("bucket", memory_bytes, store))
    # With such a small memory budget, the default block size would make this test slow.
    spill.block = memory_bytes // 4
    text = generate_text(1, 150_000).encode()[: 10 * memory_bytes] * 2
    suffixes = np.zeros(20 * memory_bytes, np.int64)
    offset = 0
    tracemalloc.start()
    for block in sort_suffix_blocks(text, 50, spill):
        suffixes[offset : offset + len(block)] = block
        offset += len(block)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()

    starts = unpack_suffixes(suffixes)[0]
    rank = np.append(np.argsort(starts), -1)
    keys = (
        np.frombuffer(text, np.uint8)[starts].astype(int) * (len(text) + 1)
        + rank[starts + 1]
    )
    assert (
        np.array_equal(np.sort(starts), np.arange(len(text)))
        and (np.diff(keys) > 0).all()
    )
    assert peak_bytes < suffixes.nbytes / 2
    assert store.n_written > 100 and not list((tmp_path / "bucket").iterdir())


def test_bucket_queue_is_fifo_within_each_priority(folder):
    priorities = np.random.default_rng(0).choice([0, 1, 255, 256, 700, 70_000], 500)
    queue = BucketQueue(SpillManager(SpillConfig(folder, 1024)))
    for batch in np.split(np.arange(500), 25):
        queue.push(priorities[batch], batch[:, None])
    for priority in np.unique(priorities).tolist():
        drained = concat_blocks(queue.drain(priority))[:, 0]
        assert drained.tolist() == np.flatnonzero(priorities == priority).tolist()
