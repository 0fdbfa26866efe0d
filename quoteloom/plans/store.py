"""Jobs that keep the quote store and its downstream outputs up to date.

A store is a versioned table with all columns of ``stored_quotes``, loaded incrementally by merging
only unprocessed input files. There are two: ``quote_store`` accepts every row with a non-null date,
and ``clean_store`` only rows that pass validation. Reports read the most recently merged store
instead of ``stored_quotes``. The output directory may be the same as the data directory.
"""

from collections.abc import Callable, Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, isnull

from quoteloom.catalog import (
    CURRENCIES,
    INDICATORS,
    NUMBER_FIELDS,
    QUOTE_FIELDS,
    SECTION_COLUMNS,
)
from quoteloom.functions.numbers import FAMILY_VALUE
from quoteloom.operators import store
from quoteloom.operators.metrics import StatusCounts
from quoteloom.operators.panel import build_aligned_panel
from quoteloom.plans.monthly_views import MonthlyViews
from quoteloom.plans.shared_sql import (
    FAMILY_TABLES,
    SET_CURRENCY_SECTION_SQL,
    finite_columns_sql,
    line_series_sql,
)
from quoteloom.plans.snapshot import publish_snapshot
from quoteloom.session import default_option, side_by_side
from quoteloom.sources.board import Board, read_board
from quoteloom.sources.families import (
    family_sections,
    read_family,
    union_families,
    write_families,
)
from quoteloom.sources.files import Location
from quoteloom.sources.scratch import materialize, create_scratch_folder
from quoteloom.sources.tables import (
    CURRENT_STORE_FILE,
    SCHEMAS,
    empty_table,
    read_quotes,
    read_raw_quotes,
    read_table,
    write_table,
)
from quoteloom.sources.versioned import Extent, VersionedTable, monthly_table
from quoteloom.streaming.arrivals import MicroBatch, process_new_files, take_up_together

_STORES = ("quote_store", "clean_store")

# Date comes first so that files are clustered by date range, as loads mostly touch recent dates.
_MERGE_KEYS = ("date", "instrument")

# The JVM never JIT-compiles larger methods, and whole-stage codegen would fuse the parsers into one.
_METHOD_LIMIT = ("spark.sql.codegen.hugeMethodLimit", 8_000)

# Valid and rejected rows use two concurrent writers; Spark only sorts once this limit is reached.
# Each buffers half a default row group, so together they use no more memory than a single writer.
_OPEN_FILES = ("spark.sql.maxConcurrentOutputFileWriters", 3)
_ROW_GROUP_BYTES = ("parquet.block.size", 64 << 20)

_QUARANTINE_COLUMNS = ("id", "origin", "reason", "content")
_STORE_SCHEMA = f"{SCHEMAS['quote_store']}, origin string, was_stored boolean"
_UNDATED_SCHEMA = f"{SCHEMAS['stored_quotes']}, load_id bigint, loaded_at timestamp"


def upsert_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the staged loads into the quote store by instrument and date (last write wins).

    Merges the stored quotes into ``quote_store`` first, then ``quote_loads`` and any tables the
    ingestion jobs have written to the data directory. Rows with a null date go to ``undated_rows``.
    """
    return store.with_merge_action(
        _upsert(spark, data_dir, output_dir or create_scratch_folder(spark)).read()
    )


def collect_to_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline: ingest raw input, validate, merge and publish the snapshot.

    Ingests new files from ``stored_quotes``, ``provider_replies`` and ``landing_lines``, and new
    plain files under ``landing``. Malformed or invalid records go to ``quarantine``. The rest are
    upserted into ``clean_store`` in a single merge, and the family tables and ``snapshot.json`` are
    refreshed from it. Per-batch status counts go to ``candidate_counts``. Returns the store.
    """
    output_dir, board = output_dir or create_scratch_folder(spark), read_board(
        spark, data_dir
    )
    target = monthly_table(spark, f"{output_dir}/clean_store", "date")
    quarantine = VersionedTable(spark, f"{output_dir}/quarantine")

    def validate_batch(
        batch: MicroBatch,
    ) -> tuple[DataFrame, DataFrame, Observation, Observation]:
        counts = StatusCounts(spark, store.CANDIDATE_STATUSES)
        valid_observation = Observation()
        rejected_observation = Observation()

        def observe_metrics(df: DataFrame) -> DataFrame:
            df = target.watch(df, valid_observation, "reason IS NULL")
            df = quarantine.watch(df, rejected_observation, "reason IS NOT NULL")
            return counts.watch(df, "coalesce(reason, 'ok')")

        valid, rejected = _split_valid_and_rejected(batch, observe_metrics)
        batch_key = f"{batch.stream}-{batch.batch_id}"
        write_table(counts.table(), f"{output_dir}/candidate_counts/batch={batch_key}")
        return valid, rejected, valid_observation, rejected_observation

    def validate_and_merge(batches: list[MicroBatch]) -> None:
        with (
            default_option(spark, *_METHOD_LIMIT),
            default_option(spark, *_OPEN_FILES),
            default_option(spark, *_ROW_GROUP_BYTES),
        ):
            results = side_by_side(
                spark, *(partial(validate_batch, batch) for batch in batches)
            )
        valid, rejected, *observations = zip(*results, strict=True)
        valid = _union_all(valid)
        rejected = _union_all(rejected)
        valid_extent, rejected_extent = map(Extent.observed, observations)
        target.create_if_absent(_STORE_SCHEMA)
        side_by_side(
            spark,
            partial(
                target.merge, valid, store.last_writes, _MERGE_KEYS, extent=valid_extent
            ),
            partial(
                quarantine.merge, rejected, _deduplicate, ["id"], extent=rejected_extent
            ),
        )

    checkpoint_dir = f"{output_dir}/clean_store/taken_up"
    take_up_together(
        spark, data_dir, store.RAW_TABLES, checkpoint_dir, validate_and_merge
    )
    _set_current_store(spark, output_dir, "clean_store")
    return store.with_served_flag(
        target.read(), _publish(spark, target, board, output_dir)
    )


def merge_stored_and_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stored quotes to their reloaded versions so revisions can be reviewed before merging."""
    loads = read_table(spark, data_dir, "quote_loads")
    return store.detect_revisions(read_raw_quotes(spark, data_dir), loads)


def load_family_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the wide family tables from the quote store and return their union.

    Writes ``wide_<section>.parquet`` for each board section, partitioned by month and bucketed by
    date. Each run resizes the buckets, so rerun this when the tables have grown several-fold.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    board = read_board(spark, data_dir)
    cells = materialize(
        store.build_section_cells(read_quotes(spark, data_dir), board), "section"
    )
    tables = {
        section: store.cells_to_family_table(cells, board, section)
        for section in board.sections
    }
    return union_families(write_families(spark, tables, output_dir, cells.count()))


def refresh_changed_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: int | None = None,
) -> DataFrame:
    """Merge new loads and rewrite only the changed month partitions of the family tables.

    Returns the ``family_changes`` log for all runs so far: for each changed section and month, the
    dates added and changed, and the resulting row count and sum of values. Loads that are
    superseded, are duplicates or change no value trigger no rewrite. A scheduler may pass a run
    number as ``run``.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    views = MonthlyViews(spark, read_board(spark, data_dir), output_dir)
    views.follow(_upsert(spark, data_dir, output_dir), run)
    return views.changes().drop("n_removed")


def daily_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the loads, then refresh the family tables and snapshot from the same store version.

    Writes the versioned tables ``quote_store`` and ``undated_rows``, the changed months of the
    family tables and finally ``snapshot.json``. An interrupted run therefore leaves the previous
    snapshot in place and can be completed by rerunning it. A run with no new input writes nothing.
    Returns a change summary for each board instrument.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    board = read_board(spark, data_dir)
    records = _publish(spark, _upsert(spark, data_dir, output_dir), board, output_dir)
    return (
        records.withColumn("value", expr(FAMILY_VALUE))
        .fillna(0, ["n_dates", "n_new"])
        .select(
            "instrument",
            "section",
            "n_dates",
            "n_new",
            "date",
            "value",
            "previous_date",
        )
    )


def indicator_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Align all headline indicators by date, forward-filling missing values.

    Currencies come from the quote store and the other indicators from the family tables. Writes
    ``indicator_panel``.
    """
    currencies = [name.upper() for name in CURRENCIES]
    rate_exprs = (
        f"if(instrument = '{name}', rate, NULL) AS {name.lower()}"
        for name in currencies
    )
    quotes = read_quotes(spark, data_dir).filter(col("instrument").isin(currencies))
    rates = quotes.selectExpr("date", *rate_exprs)
    family_tables = (read_family(spark, data_dir, name) for name in SECTION_COLUMNS)
    panel = build_aligned_panel([rates, *family_tables], INDICATORS)
    return write_table(
        panel, f"{output_dir or create_scratch_folder(spark)}/indicator_panel"
    )


def reconcile_family_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the family tables against the quote store, since they are loaded separately."""
    tables = [
        read_family(spark, data_dir, name) for name in family_sections(spark, data_dir)
    ]
    return store.reconcile(
        read_quotes(spark, data_dir), read_board(spark, data_dir), tables
    )


def _set_current_store(spark: SparkSession, output_dir: str, name: str) -> None:
    """Point reports at the named store, creating it if it does not exist."""
    VersionedTable(spark, f"{output_dir}/{name}").create_if_absent(_STORE_SCHEMA)
    Location(spark, f"{output_dir}/{CURRENT_STORE_FILE}").publish_text(f"{name}\n")


def _upsert(spark: SparkSession, data_dir: str, output_dir: str) -> VersionedTable:
    """Merge all new input files in the data directory and return the store."""
    in_place = Location(spark, data_dir).uri() == Location(spark, output_dir).uri()
    feed_names = [name for name in store.FEEDS if not (in_place and name in _STORES)]
    target = monthly_table(spark, f"{output_dir}/quote_store", "date")
    undated_table = VersionedTable(spark, f"{output_dir}/undated_rows")

    def merge_batch(batch: MicroBatch) -> None:
        updates = store.FEEDS[batch.table].writes(batch.rows)
        # Null dates are counted under a null month, so one scan of the dates sizes both merges.
        month_counts = target.sizes(updates)
        n_undated = month_counts.pop(None, 0)
        dated = updates.filter("date IS NOT NULL")
        extent = Extent.of(month_counts)
        merges = [
            partial(target.merge, dated, store.last_writes, _MERGE_KEYS, extent=extent)
        ]
        if batch.table in ("stored_quotes", "quote_loads"):
            undated = batch.rows.filter("date IS NULL")
            undated = empty_table(spark, _UNDATED_SCHEMA).unionByName(undated, True)
            merges.append(
                partial(
                    undated_table.merge, undated, _deduplicate, extent=Extent(n_undated)
                )
            )
        side_by_side(spark, *merges)

    process_new_files(
        spark, data_dir, feed_names, f"{output_dir}/quote_store/taken_up", merge_batch
    )
    undated_table.create_if_absent(_UNDATED_SCHEMA)
    _set_current_store(spark, output_dir, "quote_store")
    return target


def _publish(
    spark: SparkSession, quotes: VersionedTable, board: Board, output_dir: str
) -> DataFrame:
    """Refresh the family tables, then publish the snapshot and return the headline records."""
    views = MonthlyViews(spark, board, output_dir)
    views.follow(quotes)
    records = views.records()
    publish_snapshot(records, board, output_dir)
    return records


def _split_valid_and_rejected(
    batch: MicroBatch, observe_metrics: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Validate a batch, collect its metrics and return the valid and rejected rows.

    Both results are cheap to rescan, since a merge reads its input more than once.
    """
    validated = store.validate_candidates(batch.table, batch.rows)
    observed = observe_metrics(validated)
    # Materialize text input so it is parsed only once; typed rows are cheaper to revalidate.
    if (batch.table, batch.file_format) == ("stored_quotes", "parquet"):
        valid = validated.filter("reason IS NULL")
        rejected = materialize(
            observed.filter("reason IS NOT NULL").select(*_QUARANTINE_COLUMNS)
        )
    else:
        parsed = materialize(
            observed.withColumn("is_sound", isnull("reason")), "is_sound"
        )
        valid = parsed.filter("is_sound").drop("is_sound")
        rejected = parsed.filter("NOT is_sound").select(*_QUARANTINE_COLUMNS)
    return valid.drop("reason", "content"), rejected


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def _deduplicate(rows: DataFrame) -> DataFrame:
    return rows.distinct()


_MERGED = f"""
writes AS (
    SELECT *, created_at AS written_at, false AS is_load FROM stored_quotes
    UNION ALL BY NAME
    SELECT *, loaded_at AS written_at, true AS is_load FROM quote_loads
),
merged AS (
    SELECT instrument, date, {finite_columns_sql(NUMBER_FIELDS)}, unit_name, written_at,
           CASE WHEN bool_and(is_load) OVER (PARTITION BY instrument, date) THEN 'inserted'
                WHEN is_load THEN 'updated' ELSE 'kept' END AS action
    FROM writes WHERE date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY instrument, date
        ORDER BY written_at DESC NULLS LAST, is_load DESC, load_id DESC, id DESC) = 1
)"""

UPSERT_QUOTES_SQL = f"WITH {_MERGED} SELECT * FROM merged"

DAILY_REFRESH_SQL = f"""
WITH {_MERGED}
SELECT instrument, section, count(date) AS n_dates,
       count(*) FILTER (action = 'inserted') AS n_new, max(date) AS date,
       arg_max_null(if(family IN ('fx', 'rate'), rate, close), date) AS value,
       max(date) FILTER (action <> 'inserted') AS previous_date
FROM board LEFT JOIN merged USING (instrument) GROUP BY instrument, section
"""

MERGE_STORED_AND_LOADED_SQL = f"""
SELECT x.instrument, x.date, id, load_id,
       {", ".join(f"{side}.{field} AS {field}_{side}" for side in "xy" for field in QUOTE_FIELDS)},
       {" OR ".join(f"x.{field} IS DISTINCT FROM y.{field}" for field in NUMBER_FIELDS)} AS revised
FROM stored_quotes x
JOIN quote_loads y ON x.instrument = y.instrument AND x.date IS NOT DISTINCT FROM y.date
"""

_FAMILY_CELLS = ", ".join(
    f"max(value) FILTER (lower(instrument) = '{column}' AND isfinite(value)) AS {column}"
    for column in INDICATORS
)

LOAD_FAMILY_TABLES_SQL = f"""
WITH kept AS (
    SELECT section, instrument, date, if(family IN ('fx', 'rate'), rate, close) AS value
    FROM stored_quotes JOIN board USING (instrument) WHERE date IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY instrument, date)
)
SELECT section, date, {_FAMILY_CELLS} FROM kept GROUP BY section, date
"""

_ALL_CELLS = " UNION ALL ".join(
    line_series_sql(table, columns) for _, table, columns in FAMILY_TABLES
)

RECONCILE_FAMILY_TABLES_SQL = f"""{SET_CURRENCY_SECTION_SQL}
WITH kept AS (
    SELECT instrument, date, if(family IN ('fx', 'rate'), rate, close) AS stored
    FROM stored_quotes JOIN board USING (instrument) WHERE date IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY instrument, date) AND isfinite(stored)
),
cells AS (
    SELECT upper(series) AS instrument, date, value FROM ({_ALL_CELLS})
    WHERE date IS NOT NULL AND value IS NOT NULL
),
dates AS (
    SELECT instrument, count(stored) > 0 AS in_store, count(value) > 0 AS in_table,
           max(abs(value - stored)) AS difference,
           difference > 0.01::DOUBLE * max(abs(stored)) AS off
    FROM kept FULL JOIN cells USING (instrument, date) GROUP BY instrument, date
)
SELECT instrument, count(*) FILTER (NOT off) AS n_agreeing, count(*) FILTER (off) AS n_differing,
       count(*) FILTER (NOT in_table) AS n_only_in_store,
       count(*) FILTER (NOT in_store) AS n_only_in_table, max(difference) AS largest_difference
FROM dates GROUP BY instrument
"""

_RATES = ", ".join(
    f"if(instrument = '{name.upper()}', rate, NULL) AS {name}" for name in CURRENCIES
)
_OTHER_FAMILIES = " UNION ALL BY NAME ".join(
    f"FROM wide_{section}" for section in SECTION_COLUMNS
)

INDICATOR_PANEL_SQL = f"""
WITH stacked AS (
    SELECT date, {_RATES} FROM stored_quotes WHERE instrument IN ('USD', 'JPY', 'EUR', 'CNY')
    UNION ALL BY NAME {_OTHER_FAMILIES}
),
seen AS (
    SELECT date, max(COLUMNS(* EXCLUDE date))
    FROM (SELECT date, {finite_columns_sql(INDICATORS)} FROM stacked)
    WHERE date IS NOT NULL GROUP BY date
)
SELECT date, {", ".join(f"arg_max({name}, date) OVER past AS {name}" for name in INDICATORS)},
       list_count([{", ".join(INDICATORS)}])::INT AS n_observed,
       least({", ".join(f"max(date) FILTER ({name} NOT NULL) OVER past" for name in INDICATORS)})
           AS oldest_date
FROM seen WINDOW past AS (ORDER BY date)
"""
