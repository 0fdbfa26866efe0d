"""Tests for database readers, file publishing and scratch directories. Connectors are stubbed."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from quoteloom.session import side_by_side
from quoteloom.sources import databases
from quoteloom.sources.board import Board
from quoteloom.sources.collections import TABLE_SCHEMA
from quoteloom.sources.families import read_family
from quoteloom.sources.files import ARCHIVE_DIR, Location
from quoteloom.sources.scratch import materialize, create_scratch_folder, scratch_scope
from quoteloom.sources.tables import empty_table, read_table, write_table
from tests import awkward
from tests.support import Stop


def make_stub_session(spark, load_fn):
    """Return a stub Spark session whose ``read.load`` calls ``load_fn``."""
    return SimpleNamespace(
        read=SimpleNamespace(load=load_fn), createDataFrame=spark.createDataFrame
    )


def test_jdbc_read_is_partitioned_and_cast_to_schema(spark, awkward_dir):
    expected_dtypes = read_family(spark, awkward_dir, "commodities_index").dtypes
    load_calls = []

    def fake_load(**options):
        load_calls.append(options)
        return empty_table(spark, "vix decimal(9, 2), id int, date date, dxy float")

    session = make_stub_session(spark, fake_load)
    options = {"url": "jdbc:none"}
    date_range = (date(2020, 1, 1), date(2025, 1, 1))
    df = databases.read_family_from_jdbc(
        session, "commodities_index", options, date_range
    )

    assert df.dtypes == expected_dtypes
    assert load_calls == [
        {
            "format": "jdbc",
            "url": "jdbc:none",
            "dbtable": "commodities_index",
            "partitionColumn": "date",
            "lowerBound": "2020-01-01",
            "upperBound": "2025-01-01",
            "numPartitions": "8",
        }
    ]


def test_mongodb_read_uses_per_collection_schema(spark):
    dfs_by_collection = {}

    def fake_load(schema, collection, **options):
        dfs_by_collection[collection] = empty_table(spark, schema)
        return dfs_by_collection[collection]

    session = make_stub_session(spark, fake_load)
    board = Board(spark.createDataFrame(pa.Table.from_pylist(awkward.board()[-3:])))
    df = databases.read_collections_from_mongodb(session, board, {"database": "none"})

    assert df.dtypes == empty_table(spark, TABLE_SCHEMA).dtypes
    assert dfs_by_collection["VIX"].columns == [
        "_id",
        "date",
        "close",
        "open",
        "high",
        "low",
    ]
    assert dfs_by_collection["US_FED_RATE"].columns == [
        *dfs_by_collection["KOR_BASE_RATE"].columns,
        "series_id",
    ]


def test_write_table_overwrites_only_on_success_and_archives_previous_version(
    spark, tmp_path
):
    def read_ids(path):
        return sorted(pq.read_table(path)["id"].to_pylist())

    table_path = tmp_path / "table"
    write_table(spark.range(2), str(table_path))
    with pytest.raises(PySparkException):
        write_table(
            spark.range(5).selectExpr("if(id < 4, id, raise_error('stop')) id"),
            str(table_path),
        )
    assert read_ids(table_path) == [0, 1]

    assert write_table(spark.range(3), str(table_path)).count() == 3
    assert read_ids(table_path) == [0, 1, 2]
    assert list(map(read_ids, (tmp_path / ARCHIVE_DIR).iterdir())) == [[0, 1]]


@pytest.mark.parametrize("moves", [0, 1, 2])
def test_crash_between_renames_leaves_complete_table(spark, tmp_path, moves):
    class CrashingLocation(Location):
        def _move(self, source, target):
            if next(remaining_moves, None) is None:
                raise Stop
            super()._move(source, target)

    path = f"{tmp_path}/quote_loads.parquet"
    remaining_moves = iter(range(moves))
    write_table(spark.range(2), path)
    with pytest.raises(Stop):
        CrashingLocation(spark, path).publish_folder(spark.range(3).write.parquet)
    assert read_table(spark, str(tmp_path), "quote_loads").count() == (
        3 if moves == 2 else 2
    )
    write_table(spark.range(4), path)
    assert read_table(spark, str(tmp_path), "quote_loads").count() == 4


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def create_scratch_file() -> Path:
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    existing_file = create_scratch_file()
    with scratch_scope(spark):
        scoped_files = side_by_side(spark, create_scratch_file, create_scratch_file)
    assert [
        file.exists() for file in (existing_file, *scoped_files, create_scratch_file())
    ] == [True, False, False, True]


def test_publish_text_replaces_file_when_rename_cannot_overwrite(spark, tmp_path):
    file = tmp_path / "note"
    file.write_text("old")
    location = Location(spark, str(file))
    # Simulate HDFS, where a plain rename fails if the target exists.
    location._system.rename = lambda source, target: False
    location.publish_text("new")
    assert file.read_text() == "new"


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(urlparse(checkpoint_dir).path in file for file in files)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, getLocalProperty={}.get
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))
