"""Tests for per-status counts and the plain-file ledger. Malformed payloads are synthetic."""

import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quoteloom.operators import replies
from quoteloom.plans import collect, store
from quoteloom.sources.tables import read_table
from quoteloom.sources.versioned import VersionedTable
from tests import awkward
from tests.plain_landing import validate_landing_lines
from tests.support import collect_rows


def read_written_counts(path: Path) -> Counter:
    counts = Counter()
    for row in pq.read_table(path).to_pylist():
        counts[row["status"]] += row["count"]
    return counts


@pytest.mark.parametrize(
    ("job", "table"),
    [(collect.collect_batch, "line_counts")],
)
def test_every_landing_line_is_counted(cramped, awkward_dir, tmp_path, job, table):
    job(cramped, awkward_dir, str(tmp_path))
    expected = Counter(line["status"] for line in validate_landing_lines(awkward_dir))
    assert read_written_counts(tmp_path / table) == expected


def test_every_observation_and_candidate_is_counted(spark, awkward_dir, tmp_path):
    jobs = (
        collect.collect_price_history,
        collect.collect_rate_series,
        store.collect_to_snapshot,
    )
    for job in jobs:
        job(spark, awkward_dir, str(tmp_path))
    validated_rows = collect_rows(
        replies.check_replies(read_table(spark, awkward_dir, "provider_replies"))
    )
    price_counts, rate_counts, candidate_counts = (
        read_written_counts(tmp_path / f"{name}_counts")
        for name in ("price_history", "rate_series", "candidate")
    )
    expected = Counter(row["reason"] or "ok" for row in validated_rows)
    assert price_counts + rate_counts + Counter(unknown_kind=1) == expected
    other_sources = (
        awkward.tables()[name] for name in ("stored_quotes", "landing_lines")
    )
    assert candidate_counts.total() == len(validated_rows) + sum(
        map(len, other_sources)
    )
    quarantined_count = (
        VersionedTable(spark, str(tmp_path / "quarantine")).read().count()
    )
    assert candidate_counts.total() - candidate_counts["ok"] == quarantined_count
