"""Every query with reference SQL gives the same rows as that SQL in DuckDB, at two scales."""

from __future__ import annotations

import os

import pytest

from pitchlink import jobs
from pitchlink.plans.sql import available, reference_sql
from tests.compare import duck, rows_of_duck, rows_of_spark, same_bag

# Queries whose output order is fully determined, so the row order must match too.
ORDERED = {"median_goals_by_height", "goals_histogram", "top_positions", "player_lookup"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, data_dir, scale, name):
    source = f"{data_dir}/{scale}"
    if not os.path.isdir(source):
        pytest.skip(f"no {scale} tables")
    got = rows_of_spark(getattr(jobs, name)(spark, source))
    want = rows_of_duck(duck(source), reference_sql(name))
    assert same_bag(got, want), (name, len(got), len(want))
    if name in ORDERED:
        assert got == want
