"""Word shingling and MinHash signatures, computed on the executors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wickline.llm.batches import (
    to_binary_array,
    expand_ranges,
    sizes_to_offsets,
    run_start_mask,
    split_words,
)

# Number of bytes of each MinHash value stored in a label.
DIGIT_BYTES = 2

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LshForest:
    """LSH forest parameters. Each document gets ``trees`` labels of ``max_depth`` MinHash values.

    Two documents are neighbors if their labels share the first ``min_depth`` values in any tree. At
    Jaccard similarity ``s`` the false negative rate is ``(1 - s ** min_depth) ** trees``: with the
    defaults, 5e-6 at 0.75 and 5e-8 at 0.8. A prefix shared by more than ``leaf_size`` documents is
    split at a greater depth.
    """

    shingle_words: int = 5
    trees: int = 32
    min_depth: int = 4
    max_depth: int = 8
    leaf_size: int = 24
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = (self.shingle_words, self.trees, self.min_depth, self.leaf_size)
        if min(sizes) < 1 or self.min_depth >= self.max_depth:
            raise ValueError(
                "sizes must be positive and min_depth must be below max_depth"
            )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, shingle set digest and concatenated labels."""
        hashes, offsets = shingle_hashes(texts, self.shingle_words)
        sizes = np.diff(offsets)
        digests = [
            xxhash.xxh3_128_digest(shingle_set)
            for shingle_set in np.split(hashes, offsets[1:-1])
        ]
        n_permutations = self.trees * self.max_depth
        signatures = np.zeros((n_permutations, len(texts)), f">u{DIGIT_BYTES}")
        hashes32 = (hashes >> np.uint64(32)).astype(np.uint32)
        nonempty_idx = np.flatnonzero(sizes)
        permuted = np.empty_like(hashes32)
        starts = offsets[nonempty_idx]
        for i in range(n_permutations):
            multiplier = xxhash.xxh32_intdigest(str(i), self.seed) | 1
            np.multiply(hashes32, np.uint32(multiplier), out=permuted)
            signatures[i, nonempty_idx] = np.minimum.reduceat(permuted, starts)
        labels = to_binary_array(
            signatures.T.ravel(), np.arange(len(texts) + 1) * n_permutations
        )
        columns = [sizes, pa.array(digests, pa.binary()), labels]
        return pa.StructArray.from_arrays(columns, ["size", "digest", "labels"])

    def shingles(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's full shingle set as 64-bit hashes."""
        hashes, offsets = shingle_hashes(texts, self.shingle_words)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.view(np.int64))


def shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, and the per-text offsets into them.

    A shingle is ``shingle_words`` consecutive words, with ASCII letters lowercased. A shorter text
    yields a single shingle, and a text with no words yields none.
    """
    vocabulary, word_ids, offsets = split_words(pc.ascii_lower(texts))
    vocab_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )

    # Zero-pad short texts to the length of one shingle.
    n_words = np.diff(offsets)
    padded_offsets = sizes_to_offsets(np.maximum(n_words, shingle_words))
    padded = np.zeros(padded_offsets[-1] + shingle_words, np.uint64)
    padded[expand_ranges(padded_offsets[:-1], n_words)] = word_hashes[word_ids]
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for i in range(shingle_words):
        hashes ^= hashes >> np.uint64(29)
        hashes += padded[i : i + len(hashes)]
        hashes *= _HASH_MULTIPLIER

    sizes = np.where(n_words > 0, np.diff(padded_offsets) - shingle_words + 1, 0)
    hashes = hashes[expand_ranges(padded_offsets[:-1], sizes)]
    offsets = sizes_to_offsets(sizes)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first = run_start_mask(hashes)
    is_first[offsets[:-1][sizes > 0]] = True
    return hashes[is_first], sizes_to_offsets(is_first)[offsets]
