"""Tests for incremental file discovery in each table layout."""

import json
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from quoteloom.operators.latest import newest
from quoteloom.sources.versioned import VersionedTable
from quoteloom.streaming.arrivals import MicroBatch, process_new_files, take_up_together
from tests.support import Stop, get_arrow_schema, stopping, write_tables


def make_load_rows(*load_ids: int) -> list[dict]:
    return [{"load_id": load_id} for load_id in load_ids]


def process_new_loads(spark, folder) -> list[list[int]]:
    """Process new files and return the load IDs in each micro-batch."""
    batches = []

    def record_batch(batch: MicroBatch) -> None:
        batches.append(sorted(row.load_id for row in batch.rows.collect()))

    process_new_files(
        spark,
        str(folder),
        ["stored_quotes", "quote_loads"],
        f"{folder}/memory",
        record_batch,
    )
    return batches


def test_directory_files_are_processed_once_in_bounded_batches(cramped, tmp_path):
    data_dir = tmp_path / "a folder"
    write_tables(data_dir, {"quote_loads": make_load_rows(1, 2)}, files=2)
    assert sorted(process_new_loads(cramped, data_dir)) == [[1], [2]]
    assert process_new_loads(cramped, data_dir) == []
    write_tables(data_dir, {"quote_loads": make_load_rows(3, 4)})
    assert process_new_loads(cramped, data_dir) == [[3, 4]]


def test_single_file_is_reprocessed_when_overwritten(spark, tmp_path):
    for load in make_load_rows(1, 22):
        (tmp_path / "quote_loads.json").write_text(json.dumps(load))
        assert process_new_loads(spark, tmp_path) == [[load["load_id"]]]
    assert process_new_loads(spark, tmp_path) == []


def test_versioned_table_yields_only_newly_committed_rows(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/quote_loads", col("instrument"))

    def upsert_loads(**load_ids: int) -> None:
        rows = [
            {"instrument": name, "load_id": load_id}
            for name, load_id in load_ids.items()
        ]
        df = spark.createDataFrame(
            pa.Table.from_pylist(rows, get_arrow_schema("quote_loads"))
        )
        table.merge(df, partial(newest, keys=["instrument"], order=["load_id"]))

    upsert_loads(a=1, b=2)
    upsert_loads(a=3)
    assert process_new_loads(spark, tmp_path) == [[2, 3]]
    with stopping(before=[f"{tmp_path}/quote_loads/versions"]), pytest.raises(Stop):
        upsert_loads(b=4)
    assert process_new_loads(spark, tmp_path) == []
    upsert_loads(b=5)
    assert process_new_loads(spark, tmp_path) == [[5]]


def test_failed_batch_raises_original_error_and_is_replayed(spark, tmp_path):
    def fail_batch(batch: MicroBatch) -> None:
        raise Stop

    loads = pa.Table.from_pylist(make_load_rows(1), get_arrow_schema("quote_loads"))
    pq.write_table(loads, tmp_path / "quote_loads.parquet")
    with pytest.raises(Stop):
        process_new_files(
            spark, str(tmp_path), ["quote_loads"], f"{tmp_path}/memory", fail_batch
        )
    assert process_new_loads(spark, tmp_path) == [[1]]


def test_multi_table_batch_is_fully_replayed_after_failure(cramped, tmp_path):
    def fail_batches(table_batches: list[MicroBatch]) -> None:
        raise Stop

    def record_batches(table_batches: list[MicroBatch]) -> None:
        batches.append([(batch.table, batch.rows.count()) for batch in table_batches])

    tables = {
        "stored_quotes": [{"id": "a"}, {"id": "b"}],
        "quote_loads": make_load_rows(1, 2),
    }
    data_dir = write_tables(tmp_path, tables, files=2)
    batches = []
    run = partial(take_up_together, cramped, data_dir, tables, f"{data_dir}/memory")
    with pytest.raises(Stop):
        run(fail_batches)
    for _ in range(2):
        run(record_batches)
    quote_batch = ("stored_quotes", 1)
    load_batch = ("quote_loads", 1)
    assert batches == [[quote_batch, load_batch], [load_batch], [quote_batch]]


def test_raises_when_no_input_table_exists(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="quote_loads"):
        process_new_loads(spark, tmp_path)
