"""Test warehouse tables, their file layout and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from tantiem.session import temporary_settings
from tantiem.storage import MissingTableError, Warehouse, materialize, scratch_folder
from tantiem.storage.layout import range_partition_by_keys
from tests.support import data_files, make_df, sorted_rows


@pytest.fixture
def yearly(spark):
    return lambda *rows: make_df(spark, list(rows), "year int, `kön` string")


def test_table_does_not_exist_until_published(warehouse, yearly):
    table = warehouse.table("t")
    draft = table.draft(yearly((2016, "Övriga")))
    assert not table.exists() and warehouse.tables() == []
    with pytest.raises(MissingTableError):
        table.read()
    table.publish(draft)
    assert table.read().dtypes == [("year", "int"), ("kön", "string")]
    assert sorted_rows(table.read()) == [(2016, "Övriga")]


def test_replace_partitions_overwrites_or_clears_only_target_partitions(
    warehouse, yearly
):
    table = warehouse.table("t")
    table.replace(yearly((16, "a"), (2016, "b"), (2017, "c")), ["year"])
    untouched_files = [file for file in data_files(table) if "year=16" in file]
    table.replace_partitions(
        yearly((2016, "new"), (16, "stray")), ["year"], [2016, 2017]
    )
    assert sorted_rows(table.read()) == [(16, "a"), (2016, "new")]
    assert set(untouched_files) < set(data_files(table))


def test_failed_write_leaves_table_unchanged(spark, warehouse, yearly):
    table = warehouse.table("t")
    table.replace(yearly((2016, "a")), progress={"step": 1})
    failing_df = spark.range(100).select(
        expr("if(id = 99, raise_error('stopped'), 2017)")
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(failing_df.toDF("year"), progress={"step": 2})
    assert sorted_rows(table.read()) == [(2016, "a")]
    assert table.progress() == {"step": 1}


def test_overwriting_table_from_itself_preserves_reader_snapshot(warehouse, yearly):
    table = warehouse.table("t")
    table.replace(yearly((2016, "a")))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("year", snapshot_df.year + 1))
    table.append(snapshot_df)
    assert sorted_rows(snapshot_df) == [(2016, "a")]
    assert sorted_rows(table.read()) == [(2016, "a"), (2017, "a")]


def test_rejects_writes_with_mismatched_schema_or_partitioning(warehouse, yearly):
    table = warehouse.table("t")
    table.replace(yearly((2016, "a")))
    with pytest.raises(ValueError, match="differ"):
        table.append(yearly((2017, "b")).drop("year"))
    with pytest.raises(ValueError, match="differ"):
        table.replace_partitions(yearly((2016, "b")), ["year"], [2016])


def test_unused_folders_are_listed_but_not_removed(warehouse, yearly):
    table = warehouse.table("t")
    table.replace(yearly((2016, "a"), (2017, "b")), ["year"])
    table.replace_partitions(yearly((2017, "c")), ["year"], [2017])
    table.draft(yearly((2018, "never published")), ["year"])
    folders = map(Path, table.unused_folders())
    unused_files = {str(file) for folder in folders for file in folder.rglob("part-*")}
    all_files = set(map(str, Path(table.path).rglob("part-*")))
    assert len(unused_files) == 2
    assert all_files - unused_files == set(data_files(table))


def test_reading_by_path_fails_instead_of_mixing_versions(spark, warehouse, yearly):
    warehouse.table("t").replace(yearly((2016, "a")))
    with pytest.raises(PySparkException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(warehouse.table("t").path)


def test_manifest_is_never_overwritten(warehouse):
    path = f"{warehouse.root}/note.json"
    warehouse.files.create_text(path, "första")
    with pytest.raises(FileExistsError):
        warehouse.files.create_text(path, "andra")
    assert warehouse.files.read_text(path) == "första"


def test_tables_can_be_queried_in_sql(spark, warehouse, yearly):
    warehouse.table("stored_years").replace(yearly((2016, "a")), ["year"])
    Warehouse(spark, warehouse.root).register_views()
    assert sorted_rows(spark.sql("SELECT year FROM stored_years")) == [(2016,)]


@pytest.mark.parametrize("payload", ["id", "'all alike' AS text"])
def test_range_partitioning_sorts_across_files_and_splits_hot_key(
    spark, warehouse, payload
):
    ids_df = spark.range(0, 6000, numPartitions=16)
    skewed_df = ids_df.selectExpr(
        "if(id % 2 = 0, 500, pmod(hash(id), 1000)) AS key", payload
    )
    table = warehouse.table("t")
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        table.replace(range_partition_by_keys(skewed_df, ["key"]))
    keys_per_file = [
        pq.read_table(file)["key"].to_pylist() for file in data_files(table)
    ]
    stored_keys = [key for keys in keys_per_file for key in keys]
    assert stored_keys == sorted(stored_keys) and len(stored_keys) == 6000
    assert max(map(len, keys_per_file)) < 1500


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(f"{checkpoint_dir}/numbers-" in file for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}), "anything")
