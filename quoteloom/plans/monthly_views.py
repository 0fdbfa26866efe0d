"""Incremental refresh of the tables derived from the quote store, processing only changed months.

Store files are immutable, so a month whose file list is unchanged since the last refresh is
skipped. The other months are pivoted again and compared with the family tables, and only the
partitions that differ are overwritten. The headline records are also maintained per month.

A refresh is first staged in full as an entry in the ``family_changes`` journal. Renaming it to
``_pending`` commits it. Its partitions are then moved into the tables, and the entry is renamed to
its sequence number::

    family_changes/000000000007/changes/*.parquet
    family_changes/000000000007/_work/plan.json, records, months

After an interruption, each month is therefore either fully old or fully new, and the next refresh
completes the pending one first.
"""

import hashlib
import json
from dataclasses import asdict, dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quoteloom.functions.utc import utc_month
from quoteloom.operators import store
from quoteloom.session import side_by_side
from quoteloom.sources.board import Board
from quoteloom.sources.buckets import choose_bucket_count
from quoteloom.sources.files import Location
from quoteloom.sources.monthly import Layout, MonthlyTable
from quoteloom.sources.scratch import materialize, scratch_scope
from quoteloom.sources.tables import QUOTE_SCHEMA, read_table
from quoteloom.sources.versioned import VersionedTable

_RECORD_SCHEMA = f"month date, id string, {QUOTE_SCHEMA}, n_dates bigint, n_new bigint, previous_date timestamp"


@dataclass(frozen=True)
class _RefreshPlan:
    """The source fingerprints of a refresh, and the partitions it drops and tables it creates."""

    run: int
    # Per month: a hash of the board and the store's file paths.
    sources: dict[str, str]
    # Per section: the table's layout edition, and the month partitions to drop as now empty.
    editions: dict[str, str]
    dropped: dict[str, list[str]]
    # Sections whose table is rebuilt in full.
    created: list[str]


class MonthlyViews:
    """Incrementally refreshed family tables and headline records derived from a quote store.

    A table is treated as empty and rebuilt in full if it is missing, its columns do not match the
    board, or its layout was not written by this library.
    """

    def __init__(self, spark: SparkSession, board: Board, output_dir: str):
        self._spark = spark
        self._board = board
        self._output_dir = output_dir
        self._journal = f"{output_dir}/family_changes"
        self._pending = Location(spark, f"{self._journal}/_pending")
        self._columns = {
            section: [name.lower() for name in names]
            for section, names in board.sections.items()
        }

    def follow(self, quotes: VersionedTable, run: int | None = None) -> None:
        """Refresh the views from a month-partitioned store, writing nothing if they are up to date.

        Changes are logged under ``run``, which defaults to the previous run number plus one.
        """
        self._finish_pending()
        last_entry = self._last_entry()
        last_plan = (
            self._plan(last_entry) if last_entry else _RefreshPlan(-1, {}, {}, {}, [])
        )
        layouts = {
            section: layout
            for section, columns in self._columns.items()
            if (layout := self._table(section).layout()) and layout.columns == columns
        }
        editions = {section: layout.edition for section, layout in layouts.items()}
        layouts_match = (
            layouts.keys() == self._columns.keys() and editions == last_plan.editions
        )

        fingerprints = self._sources(quotes)
        unchanged_months = {
            month
            for month, _ in fingerprints.items() & last_plan.sources.items()
            if layouts_match
        }
        if last_entry and layouts_match and fingerprints == last_plan.sources:
            return
        changed_quotes = quotes.read_partitions(
            month[:-3] for month in fingerprints.keys() - unchanged_months
        )

        def stage_refresh(staging_dir: str) -> None:
            _, plan_fields = side_by_side(
                self._spark,
                partial(
                    self._write_records, changed_quotes, unchanged_months, staging_dir
                ),
                partial(
                    self._write_months,
                    changed_quotes,
                    unchanged_months,
                    layouts,
                    run_number,
                    staging_dir,
                ),
            )
            plan_json = json.dumps(
                asdict(_RefreshPlan(run_number, fingerprints, *plan_fields))
            )
            Location(self._spark, f"{staging_dir}/_work/plan.json").publish_text(
                plan_json
            )

        run_number = last_plan.run + 1 if run is None else run
        with scratch_scope(self._spark):
            self._pending.publish_folder(stage_refresh)
        self._finish_pending()

    def changes(self) -> DataFrame:
        """Return the change log of all refreshes, one row per run, section and changed month."""
        return read_table(self._spark, self._output_dir, "family_changes")

    def records(self) -> DataFrame:
        """Return the headline records as of the last refresh, with load statistics for each."""
        return store.get_headlines_from_monthly(self._monthly_records(), self._board)

    def _sources(self, quotes: VersionedTable) -> dict[str, str]:
        board = [
            [entry.instrument, entry.section, entry.family]
            for entry in self._board.entries
        ]
        return {
            f"{month}-01": hashlib.sha256(
                json.dumps([board, sorted(paths)]).encode()
            ).hexdigest()
            for month, paths in quotes.partitions().items()
        }

    def _write_records(
        self, changed_quotes: DataFrame, unchanged_months: set[str], staging_dir: str
    ) -> None:
        records = store.get_monthly_records(changed_quotes, self._board)
        if unchanged_months:
            unchanged_records = self._monthly_records().filter(
                col("month").cast("string").isin(unchanged_months)
            )
            records = records.unionByName(unchanged_records)
        records.write.parquet(f"{staging_dir}/_work/records")

    def _write_months(
        self,
        changed_quotes: DataFrame,
        unchanged_months: set[str],
        layouts: dict[str, Layout],
        run: int,
        staging_dir: str,
    ) -> tuple[dict[str, str], dict[str, list[str]], list[str]]:
        """Stage the changed month partitions and their change log.

        Returns the ``editions``, ``dropped`` and ``created`` fields of the refresh plan.
        """
        cells = materialize(
            store.build_section_cells(changed_quotes, self._board),
            partition_by="section",
        )
        months_to_compare = {
            section: sorted(set(self._table(section).months()) - unchanged_months)
            for section in layouts
        }
        month_diffs = self._compare(cells, months_to_compare)
        changed_months, non_empty_months = (
            {section: set() for section in self._columns} for _ in range(2)
        )
        for diff in month_diffs.to_pylist():
            if diff["n_rows"]:
                non_empty_months[diff["section"]].add(str(diff["month_start"]))
            if diff["differs"]:
                changed_months[diff["section"]].add(str(diff["month_start"]))

        default_buckets = choose_bucket_count(
            self._spark, sum(month_diffs["n_rows"].to_pylist())
        )
        num_buckets = max(
            (layout.buckets for layout in layouts.values()), default=default_buckets
        )
        created = [section for section in self._columns if section not in layouts]
        layouts = layouts | {
            name: Layout(self._columns[name], num_buckets) for name in created
        }

        def write_section(section: str) -> None:
            in_changed_month = (
                utc_month("date").cast("string").isin(changed_months[section])
            )
            rows = store.cells_to_family_table(cells, self._board, section).filter(
                in_changed_month
            )
            layouts[section].write(rows, f"{staging_dir}/_work/months/{section}")

        change_log = (
            self._spark.createDataFrame(month_diffs).filter("differs").drop("differs")
        )
        change_log = change_log.select(lit(run).alias("run"), "*").coalesce(1)
        sections_to_write = (
            section
            for section in layouts
            if changed_months[section] or section in created
        )
        write_tasks = (partial(write_section, section) for section in sections_to_write)
        side_by_side(
            self._spark,
            partial(change_log.write.parquet, f"{staging_dir}/changes"),
            *write_tasks,
        )
        dropped = {
            section: sorted(set(months) - non_empty_months[section])
            for section, months in months_to_compare.items()
        }
        return (
            {section: layout.edition for section, layout in layouts.items()},
            dropped,
            created,
        )

    def _compare(
        self, cells: DataFrame, months_by_section: dict[str, list[str]]
    ) -> pa.Table:
        """Diff the new cells against the stored months and collect the result to the driver.

        The result has one row per section and month, so its size is bounded by the date range.
        """
        stored_cells = (
            store.family_table_to_cells(
                self._table(section).read_months(months), self._board, section
            )
            for section, months in months_by_section.items()
        )
        previous_cells = reduce(
            lambda acc, df: acc.unionByName(df), stored_cells, cells.limit(0)
        )
        return store.diff_months(previous_cells, cells).toArrow()

    def _finish_pending(self) -> None:
        if not self._pending.exists():
            return
        plan = self._plan(str(self._pending))

        def publish_section(section: str) -> None:
            table = self._table(section)
            staged_path = f"{self._pending}/_work/months/{section}"
            table.location.install_successor()
            if section in plan.created:
                if Location(self._spark, staged_path).exists():
                    table.location.adopt(staged_path)
            # Skip a table that another job has since rewritten, as its bucketing may differ.
            elif (layout := table.layout()) and layout.edition == plan.editions[
                section
            ]:
                table.take_months(staged_path, plan.dropped[section])

        side_by_side(
            self._spark,
            *(partial(publish_section, section) for section in plan.editions),
        )
        sequence_number = int((self._last_entry() or "0").rpartition("/")[2]) + 1
        Location(self._spark, f"{self._journal}/{sequence_number:012d}").adopt(
            str(self._pending)
        )

    def _table(self, section: str) -> MonthlyTable:
        columns = self._columns.get(section, [])
        return MonthlyTable(self._spark, self._output_dir, f"wide_{section}", columns)

    def _last_entry(self) -> str | None:
        name = Location(self._spark, self._journal).last_name("[0-9]*")
        return name and f"{self._journal}/{name}"

    def _plan(self, entry_path: str) -> _RefreshPlan:
        return _RefreshPlan(
            **json.loads(
                Location(self._spark, f"{entry_path}/_work/plan.json").read_text()
            )
        )

    def _monthly_records(self) -> DataFrame:
        path = f"{self._last_entry()}/_work/records"
        return self._spark.read.schema(_RECORD_SCHEMA).parquet(path).coalesce(1)
