import shutil

import pytest
from pyspark.sql.functions import col, expr

from wickline.sources.store import Store


def ids(df):
    return sorted(row.id for row in df.collect())


def test_changes_become_visible_atomically_on_commit(spark, tmp_path):
    root = tmp_path / "with space"
    writer = Store(spark, root)
    writer.replace("a", spark.range(2))
    writer.commit()

    writer.replace("a", spark.range(5, 7))
    writer.append("b", spark.range(1))
    writer.notes["step"] = 2
    old_snapshot = Store(spark, root)
    assert (list(old_snapshot), old_snapshot.notes) == (["a"], {})

    writer.commit()
    new_snapshot = Store(spark, root)
    assert (
        ids(new_snapshot.read("a")),
        ids(new_snapshot.read("b")),
        new_snapshot.notes,
    ) == ([5, 6], [0], {"step": 2})
    assert ids(old_snapshot.read("a")) == [0, 1]


def test_partitions_are_overwritten_individually_and_unused_paths_can_be_deleted(
    spark, tmp_path
):
    store = Store(spark, tmp_path)
    partition_expr = expr("id div 10")
    assert store.put_parts("t", spark.range(0, 30, 5), partition_expr) == [
        "0",
        "1",
        "2",
    ]
    assert store.put_parts("t", spark.range(11, 13), partition_expr) == ["1"]
    store.forget("t", ["2"])
    store.commit()
    store.replace("never_committed", spark.range(1))

    reader = Store(spark, tmp_path)
    assert len(reader.unused_paths()) == 3
    for path in reader.unused_paths():
        shutil.rmtree(path)
    assert ids(reader.read("t")) == [0, 5, 11, 12]
    assert ids(reader.read("t", ["1", "9"])) == [11, 12]
    assert ids(reader.read("t", [])) == []


def test_compaction_merges_only_appended_partitions(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.put_parts("weekly", spark.range(3), col("id"))
    for start in range(4):
        store.append("log", spark.range(start, start + 1))
        store.compact(threshold=3)
    assert (len(store.parts("log")), ids(store.read("log"))) == (2, [0, 1, 2, 3])
    assert store.parts("weekly") == ["0", "1", "2"]


def test_opens_latest_committed_version(spark, tmp_path):
    for _ in range(25):
        Store(spark, tmp_path).commit()
    assert Store(spark, tmp_path).version == 25


def test_second_concurrent_writer_fails_to_commit(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_unknown_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(KeyError, match="no table 'bars'"):
        Store(spark, tmp_path).read("bars")


def test_rerun_reuses_only_completed_output_directories(spark, tmp_path):
    def write_table():
        store = Store(spark, tmp_path, recipe="the same input")
        store.replace("t", spark.range(3))
        return store.paths("t")

    [first_path] = write_table()
    assert write_table() == [first_path]
    next(tmp_path.glob("t/*/_SUCCESS")).unlink()
    assert write_table() == write_table() != [first_path]
