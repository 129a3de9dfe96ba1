"""Kept runs: reports over a stored summary, reruns, and the whole run from inputs to reports."""

from __future__ import annotations

import tempfile

from pitchlink import jobs
from pitchlink.sources.store import TableStore
from tests.compare import rows_of_spark, same_bag


def test_reports_share_a_stored_summary(spark, data_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-"))
    summary = jobs.player_summary(spark, f"{data_dir}/sf0.01", store=store)
    want = rows_of_spark(jobs.top_positions(spark, f"{data_dir}/sf0.01"))
    # With no inputs to read, the report can only come from the stored summary.
    assert rows_of_spark(jobs.top_positions(spark, "/no/such/folder", store=store, resume=True)) == want
    assert jobs.summary_row_count(spark, "/no/such/folder", store=store, resume=True).first()[0] == summary.count()


def test_full_run_lists_its_results_and_replaces_them(spark, data_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-"))
    jobs.full_run(spark, f"{data_dir}/sf0.001", store=store)
    listed = jobs.full_run(spark, f"{data_dir}/sf0.01", store=store).collect()
    assert [r["step"] for r in listed] == list(range(1, 25))
    for row in listed:
        assert store.load(row["result"]).count() == row["n_rows"]
        assert getattr(jobs, row["result"])(spark, f"{data_dir}/sf0.01", store=store, resume=True).count() == row["n_rows"]
    kept = jobs.full_run(spark, f"{data_dir}/sf0.001", store=store, resume=True).collect()
    assert same_bag([tuple(r) for r in kept], [tuple(r) for r in listed])
