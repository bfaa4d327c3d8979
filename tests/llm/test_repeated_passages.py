import hashlib
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    replace_random_words,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from wickline.llm import queries, repeated_passages
from wickline.llm.anchors import cut_by_window
from wickline.llm.repeated_passages import remove_repeated_passages
from wickline.llm.shard_search import find_repeated_spans
from wickline.llm.spill import SpillConfig


def brute_force_remove_passages(rows, window=50):
    """Return the removed spans and remaining bytes, keyed by ``(doc_id, text)``."""
    first_doc_by_window, results = {}, {}
    for doc_id, text in sorted(rows, key=lambda row: row[0] or 0):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window + 1 if doc_id is not None else 0):
            if (
                first_doc_by_window.setdefault(data[start : start + window], doc_id)
                < doc_id
            ):
                removed_mask[start : start + window] = b"\1" * window
        kept_bytes = b"".join(
            data[slice(*run.span())] for run in re.finditer(b"\0+", removed_mask)
        )
        results[doc_id, text] = [
            run.span() for run in re.finditer(b"\1+", removed_mask)
        ], kept_bytes
    return results


def assert_matches_brute_force(result, rows, window=50):
    expected = brute_force_remove_passages(rows, window)
    assert len(result) == len(rows)
    for row in result:
        spans, kept_bytes = expected[row.doc_id, row.text]
        assert (list(map(tuple, row.removed_spans)), row.kept_bytes) == (
            spans,
            kept_bytes,
        )
        assert row.n_removed == sum(end - start for start, end in spans)


def test_edge_case_rows_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "_SECTION_BYTES", 5000)
    passage = generate_text(1, 40, "ru")
    long_text = generate_text(2, 4000)
    repeated_text = generate_text(3, 20)
    texts = [
        *EDGE_CASE_TEXTS,
        f"before {passage} after",
        f"other start {passage}",
        long_text,
        replace_random_words(long_text, 1, 30),
        f"({long_text[100:149]})",
        f"({long_text[4980:5030]})",
        long_text[300:350] + long_text[900:950],
        f"{repeated_text} {repeated_text}",
        "a" * 3000,
        "b" + "a" * 50,
    ]
    rows = [
        *enumerate(texts),
        (7, texts[7]),
        (6, passage),
        (None, passage),
        (-5, long_text[:70]),
    ]
    docs = with_conflicting_columns(
        make_texts_df(spark, rows), "owner", "data", "start", "kept_bytes"
    )
    result = remove_repeated_passages(docs).collect()
    assert_matches_brute_force(result, rows)
    assert_columns_preserved(result, "owner", "data", "start")


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_text(1, 30)
    rows = [(1, text[:60]), (2, text[60:120]), (3, text[30:90])]
    result = remove_repeated_passages(make_texts_df(spark, rows)).collect()
    assert {row.n_removed for row in result} == {0}


def test_skewed_passage_matches_brute_force_when_split_and_spilled(spark, tmp_path):
    passage = generate_text(0, 12)
    rows = [
        (n, f"{generate_text(n + 1, 4, 'de')} {passage} {generate_text(n + 1, 4)}")
        for n in range(60)
    ]
    spill_config = SpillConfig(str(tmp_path), 1 << 14)
    result = remove_repeated_passages(
        make_texts_df(spark, rows), 20, max_route_bytes=300, space=spill_config
    )
    assert_matches_brute_force(result.collect(), rows, 20)


def test_splitting_enforces_max_route_bytes_with_bounded_overhead(spark, monkeypatch):
    original = generate_text(0, 300)
    passage = generate_text(1, 12)
    texts = [
        *(replace_random_words(original, seed, 5) for seed in range(150)),
        *(
            f"{generate_text(n // 2, 6, 'de')} {passage} {generate_text(n // 3, 6, 'ru')}"
            for n in range(300)
        ),
    ]
    route_sizes = []
    original_search = repeated_passages._search_shards

    def search_spy(window, shard_bytes, spill_config, chunks):
        bytes_by_route = chunks.groupBy("route").agg(F.sum(length("data")))
        route_sizes.append([size for _, size in bytes_by_route.collect()])
        return original_search(window, shard_bytes, spill_config, chunks)

    monkeypatch.setattr(repeated_passages, "_search_shards", search_spy)
    rows = list(enumerate(texts))
    for limit in (1 << 30, 1500):
        result = remove_repeated_passages(
            make_texts_df(spark, rows), max_route_bytes=limit
        )
        assert_matches_brute_force(result.collect(), rows)
    unsplit_sizes, split_sizes = route_sizes
    assert max(unsplit_sizes) > 10 * 1500 and max(split_sizes) <= 1500
    assert sum(split_sizes) < 5 * sum(unsplit_sizes)


def test_merges_spans_of_split_chunks_before_document_level_merge(spark, monkeypatch):
    original = generate_text(0, 150)
    rows = [(seed, replace_random_words(original, seed, 3)) for seed in range(80)]
    span_counts = []
    original_merge = repeated_passages._merged

    def merge_spy(spans):
        span_counts.append(spans.count())
        return original_merge(spans)

    monkeypatch.setattr(repeated_passages, "_merged", merge_spy)
    for limit in (1 << 30, 500):
        result = remove_repeated_passages(
            make_texts_df(spark, rows), max_route_bytes=limit
        )
        assert_matches_brute_force(result.collect(), rows)
    unsplit_count, split_count = span_counts
    assert split_count < 1.1 * unsplit_count


def test_shards_stay_small_when_task_count_is_capped(spark, monkeypatch, tmp_path):
    rows = [
        (n, f"{generate_text(n, 40)} {generate_text(n + 1, 40)}") for n in range(200)
    ]
    monkeypatch.setattr(repeated_passages, "MAX_TASKS", 2)
    # A shard holding half of these texts would exceed this memory budget, and spilling would
    # fail because the directory does not exist.
    spill_config = SpillConfig(str(tmp_path / "absent"), 1 << 19)
    result = remove_repeated_passages(
        make_texts_df(spark, rows), shard_bytes=1 << 12, space=spill_config
    )
    assert_matches_brute_force(result.collect(), rows)


@pytest.mark.parametrize("memory_bytes", [1 << 12, 1 << 24])
def test_keeps_window_in_first_document_when_duplicates_span_blocks(
    tmp_path, memory_bytes
):
    ids = [*range(40, 80), -3, *range(40), 2**63 - 1]
    chunks = {
        "owner": ids,
        "doc_id": ids,
        "data": [b"%d<same words>%d" % (n, n) for n in ids],
    }
    spill_config = SpillConfig(str(tmp_path), memory_bytes)
    spans = pa.Table.from_batches(
        find_repeated_spans([pa.record_batch(chunks)], 12, spill_config)
    )
    assert set(spans["owner"].to_pylist()) == set(ids) - {-3}
    assert not list(tmp_path.iterdir())


def test_task_emits_shared_window_only_for_earliest_document(spark):
    rows = [(b"%d" % n, n // 2, b"<same words>%c" % (65 + n), 0) for n in range(20)]
    chunks = spark.createDataFrame(
        rows, "owner binary, doc_id long, data binary, route long"
    )
    windows = (
        cut_by_window(chunks.coalesce(1), 12).select("owner", "start", "data").collect()
    )
    shared_windows = [(b"0", 0, b"<same words>"), (b"1", 0, b"<same words>")]
    assert sorted(windows) == sorted(
        shared_windows + [(owner, 1, data[1:]) for owner, _, data, _ in rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_texts_df(spark, [])).collect() == []


def test_rejects_window_larger_than_max_lcp(spark):
    with pytest.raises(ValueError):
        remove_repeated_passages(make_texts_df(spark, []), 256)


def test_query_matches_brute_force(spark, sample_dir):
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    expected = set()
    rows = [(document["doc_id"], document["text"]) for document in documents]
    for (doc_id, text), (spans, kept_bytes) in brute_force_remove_passages(
        rows
    ).items():
        size = len((text or "").encode())
        expected.add(
            (
                doc_id,
                size,
                size - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert sorted(queries.repeated_passages(spark, sample_dir).collect()) == sorted(
        expected
    )
