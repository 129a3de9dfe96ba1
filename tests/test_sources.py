"""Readers, session views, catalog saves and user-written normalisation steps."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from pitchlink import jobs
from pitchlink.functions.text import fold_accents, normalize, strip_name_noise
from pitchlink.sources import read_source, read_table, register, save_as_table
from pitchlink.sources.schemas import SCHEMAS
from tests.compare import rows_of_spark, same_bag


@pytest.fixture(scope="module")
def roster(spark, data_dir):
    return read_source(spark, f"{data_dir}/sf0.001", "roster")


def test_csv_with_declared_schema_round_trips(spark, roster):
    path = f"{tempfile.mkdtemp(prefix='run-')}/roster.csv"
    roster.write.option("header", True).csv(path)
    back = read_table(spark, path, SCHEMAS["roster"])
    assert back.schema == SCHEMAS["roster"]
    assert same_bag(rows_of_spark(back), rows_of_spark(roster))


def test_csv_without_schema_infers_types(spark, roster):
    path = f"{tempfile.mkdtemp(prefix='run-')}/games.csv"
    cols = ["id", "name", "age", "overall", "height"]
    roster.select(*cols).write.option("header", True).csv(path)
    back = read_table(spark, path)
    types = dict(back.dtypes)
    assert types["id"] in ("int", "bigint") and types["age"] == "int" and types["height"] == "string"
    assert back.count() == roster.count()


def test_semicolon_separated_text_with_quotes(spark):
    # Made-up rows for the test: a quoted field holding the separator, and an empty field.
    path = f"{tempfile.mkdtemp(prefix='run-')}/clubs.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('club;city;founded\n"Harbor; United";Port Vell;1901\nNorth FC;;1888\n')
    back = read_table(spark, path, sep=";")
    got = sorted(tuple(r) for r in back.collect())
    assert got == [("Harbor; United", "Port Vell", 1901), ("North FC", None, 1888)]


def test_registered_view_answers_sql(spark, roster):
    register(roster, "roster_view")
    n = spark.sql("SELECT count(*) AS n FROM roster_view WHERE overall > 70").first()["n"]
    assert n == roster.where(F.col("overall") > 70).count()


def test_catalog_save_modes(spark, roster):
    small = roster.select("id", "name").where(F.col("id") % 2 == 0)
    other = roster.select("id", "name").where(F.col("id") % 2 == 1)
    first = save_as_table(small, "roster_pairs", "overwrite")
    assert first.count() == small.count()
    kept = save_as_table(other, "roster_pairs", "ignore")
    assert kept.count() == small.count()
    with pytest.raises(AnalysisException):
        save_as_table(other, "roster_pairs", "error")
    replaced = save_as_table(other, "roster_pairs", "overwrite")
    assert same_bag(rows_of_spark(replaced), rows_of_spark(other))
    assert same_bag(rows_of_spark(spark.table("roster_pairs")), rows_of_spark(other))


def test_pandas_udf_as_a_normalisation_step(spark):
    @F.pandas_udf("string")
    def collapse_spaces(s: pd.Series) -> pd.Series:
        return s.str.split().str.join(" ")

    # Made-up names for the test.
    df = spark.createDataFrame([("  Jo   Sørlie Jr ",), ("Ana  Ruiz",), (None,)], "name string")
    out = df.select(normalize("name", strip_name_noise, fold_accents, F.lower, collapse_spaces).alias("k"))
    assert [r["k"] for r in out.collect()] == ["jo sorlie", "ana ruiz", None]


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_sql_view_report_equals_dataframe_report(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    assert _bag(jobs.summary_sql(spark, src)) == _bag(jobs.duplicate_ids(spark, src))


def test_catalog_tables_are_created_kept_replaced_and_scanned(spark, data_dir):
    small, larger = f"{data_dir}/sf0.001", f"{data_dir}/sf0.01"
    summary = _bag(jobs.player_summary(spark, small))
    assert _bag(jobs.create_summary_table(spark, small, "kept_summary")) == summary
    assert _bag(jobs.create_summary_table(spark, larger, "kept_summary")) == summary
    assert _bag(jobs.scan_summary_table(spark, larger, "kept_summary")) == summary
    assert _bag(jobs.replace_summary_table(spark, larger, "kept_summary")) == _bag(jobs.player_summary(spark, larger))
    assert _bag(jobs.scan_summary_table(spark, small)) == summary


TWICE = """
import sys
from pyspark.sql import SparkSession
from pitchlink import jobs
spark = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").getOrCreate()
for job in (jobs.create_summary_table, jobs.replace_summary_table, jobs.scan_summary_table):
    print("rows", job(spark, sys.argv[1]).count())
"""


def test_catalog_tables_in_a_second_session(data_dir, tmp_path):
    """Another process has an empty catalog, but finds the folders that the first one left."""
    root = str(Path(__file__).parents[1])
    env = os.environ | {"PYTHONPATH": root}
    runs = [
        subprocess.run(
            [sys.executable, "-c", TWICE, f"{data_dir}/sf0.001"], cwd=tmp_path, env=env, capture_output=True, text=True, check=True
        ).stdout.splitlines()
        for _ in range(2)
    ]
    assert runs[0] == runs[1] and len(set(runs[0])) == 1


def test_csv_keeps_outer_spaces(spark, tmp_path):
    rows = spark.createDataFrame([(1, " ana "), (2, "bo")], "id int, name string")
    writer = rows.write.option("header", True)
    writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    writer.csv(str(tmp_path / "names.csv"))
    assert _bag(read_table(spark, str(tmp_path / "names.csv"), rows.schema)) == _bag(rows)
