"""Detect and collapse periodic runs, where a text repeats the same word sequence consecutively.

In generated and scraped text, the period can range from one word to whole pages. Each text is
processed within its input partition, so there is no shuffle. The search algorithm is implemented in
``synchronising``.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wickline.llm.batches import make_batch_udf, sizes_to_offsets, split_words
from wickline.llm.columns import sanitise_text, with_struct_fields
from wickline.llm.synchronising import SHORTEST_RUN, find_runs

_RESULT_SCHEMA = "runs array<struct<start: long, length: long, period: long>>, n_dropped long, collapsed string"


def with_periodic_runs(
    docs: DataFrame, min_words: int = 12, text_col: str = "text"
) -> DataFrame:
    """Add the periodic ``runs``, the ``collapsed`` text and the ``n_dropped`` word count.

    Words are split on ASCII whitespace and indexed from 0. A run ``(start, length, period)`` is a
    maximal periodic span of at least ``min_words`` words that covers at least two repetitions of
    its smallest period. Runs may overlap and are sorted by start, then period. The collapsed text
    drops every word after the first period of each run and joins the rest with spaces.

    Null and empty texts have no runs and collapse to an empty string. Texts are never truncated;
    worst-case memory use is 8 bytes per word for each doubling of the longest repeat's length.
    Each result depends only on the row's text, so duplicate rows get the same result and empty
    input gives empty output. Existing columns with the three output names are overwritten; all
    others are preserved.
    """
    if min_words < SHORTEST_RUN:
        raise ValueError(f"min_words must be at least {SHORTEST_RUN}")
    collapse_udf = make_batch_udf(
        partial(map, partial(_find_and_collapse_runs, min_words)), _RESULT_SCHEMA
    )
    return with_struct_fields(docs, collapse_udf(sanitise_text(text_col)))


def _find_and_collapse_runs(min_words: int, texts: pa.Array) -> pa.StructArray:
    vocabulary, word_ids, offsets = split_words(texts)
    text_idx, start, length, period = find_runs(word_ids, offsets, min_words)
    runs = pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(len(offsets))),
        pa.StructArray.from_arrays(
            [start, length, period], ["start", "length", "period"]
        ),
    )

    def count_boundaries(positions: np.ndarray) -> np.ndarray:
        return np.bincount(offsets[text_idx] + positions, minlength=len(word_ids) + 1)[
            :-1
        ]

    keep_mask = (
        np.cumsum(count_boundaries(start + period) - count_boundaries(start + length))
        == 0
    )
    kept_offsets = sizes_to_offsets(keep_mask)[offsets]
    kept_words = pa.ListArray.from_arrays(
        kept_offsets, vocabulary.take(word_ids[keep_mask])
    )
    collapsed = pc.binary_join(kept_words, pa.scalar(" ", vocabulary.type))
    return pa.StructArray.from_arrays(
        [runs, np.diff(offsets - kept_offsets), collapsed],
        ["runs", "n_dropped", "collapsed"],
    )
