"""Test store publishing and the staging of intermediate results."""

import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from milekeeper.session import run_concurrently
from milekeeper.sources.files import Location
from milekeeper.sources.scratch import scratch_folder, stage, temporary_staging
from milekeeper.sources.store import Store
from tests.support import collect_sorted_rows


def test_writes_are_invisible_until_published_atomically(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.write_all(a=spark.range(1), b=spark.range(1))
    store.publish(note="first")
    store.write_all(a=spark.range(2), b=spark.range(2))

    reader = Store(spark, str(tmp_path))
    store.publish()
    assert [reader.read(name).count() for name in "ab"] == [1, 1]
    reader = Store(spark, str(tmp_path))
    assert [reader.read(name).count() for name in "ab"] == [2, 2]
    assert (reader.release, reader.notes) == (2, {"note": "first"})
    assert len(reader.superseded_folders()) == 2


def test_second_concurrent_publisher_fails(spark, tmp_path):
    first = Store(spark, str(tmp_path))
    second = Store(spark, str(tmp_path))
    first.publish(by="first")
    with pytest.raises(FileExistsError):
        second.publish(by="second")
    assert Store(spark, str(tmp_path)).notes == {"by": "first"}


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.write_parts("t", spark.range(6), col("id") % 3)
    unchanged_paths = store.folders("t", ["0", "2"])
    assert store.write_parts("t", spark.range(10, 11), col("id") % 3) == ["1"]
    store.publish()

    assert collect_sorted_rows(store.read("t")) == [(0,), (2,), (3,), (5,), (10,)]
    assert collect_sorted_rows(store.read("t", ["7"])) == []
    assert (store.folders("t", ["0", "2"]), store.superseded_folders()) == (
        unchanged_paths,
        [],
    )


def test_appends_are_compacted_without_losing_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("milekeeper.sources.store._COMPACT_EVERY", 2)
    store = Store(spark, str(tmp_path))
    for i in range(7):
        assert collect_sorted_rows(store.append("t", spark.range(i, i + 1))) == [(i,)]
        store.publish()
    assert store.parts("t") == ["4", "6", "7"]
    assert collect_sorted_rows(store.read("t")) == [(i,) for i in range(7)]


def test_interrupted_export_can_be_installed_after_restart(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path))
    store.write_csv("t", spark.range(1))
    store.publish()
    store.write_csv("t", spark.range(2))
    with monkeypatch.context() as patch:
        patch.setattr(Store, "install_exports", lambda _: None)
        store.publish()

    reopened_store = Store(spark, str(tmp_path))
    assert reopened_store.read("t").count() == 2
    reopened_store.install_exports()
    assert spark.read.csv(str(tmp_path / "t"), header=True).count() == 2


def test_copied_store_reads_from_new_location(spark, tmp_path):
    store = Store(spark, str(tmp_path / "old"))
    store.write("t", spark.range(3))
    store.publish()
    shutil.copytree(tmp_path / "old", tmp_path / "new place")
    copied_store = Store(spark, str(tmp_path / "new place"))
    assert (
        copied_store.read("t").count(),
        "new place" in copied_store.folders("t")[0],
    ) == (3, True)


def test_staging_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in path for path in stage(spark.range(3)).inputFiles())


def test_temporary_staging_removes_only_its_own_files(spark):
    def files_exist(df):
        return all(Location(spark, path).exists() for path in df.inputFiles())

    existing_df = stage(spark.range(3))
    with temporary_staging(spark) as retain:
        (temp_df,) = run_concurrently(spark, lambda: stage(spark.range(3)))
        retained_df = retain(temp_df)
        assert files_exist(temp_df)
    assert retained_df.count() == 3
    assert [
        files_exist(existing_df),
        files_exist(temp_df),
        files_exist(stage(spark.range(3))),
    ] == [True, False, True]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_scratch_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")
