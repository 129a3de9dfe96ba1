"""Golden strings for the name and club normalisation expressions.

All names and clubs below are made up for the test.
"""

from __future__ import annotations

from itertools import zip_longest

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pitchlink.functions.text import accent_fold_table, normalize, strip_name_noise
from pitchlink.plans.prepare import custom_name_keys, prepare_events, prepare_roster

ROSTER_NAMES = [
    ("José Peña", "jose pena", "pena"),
    ("M. Sørlie", "m. sorlie", "sorlie"),
    ("G. Weiß", "g. weiß", "weiß"),
    ("Nilo Jr", "nilo", "nilo"),
    ("Nilo Jr.", "nilo.", "nilo."),
    ("A. Jrad", "a.ad", "a.ad"),
    ("Jon Eik-Sigurð", "jon eiksigurd", "eiksigurd"),
    ("B. Ðuric", "b. ðuric", "duric"),
    ("W. van Dorp", "w. van dorp", "van dorp"),
    (None, None, None),
]

EVENT_PLAYERS = [
    ("mats sorlie", "m. sorlie", "sorlie"),
    ("bill van dorp", "b. van dorp", "van dorp"),
    ("rafa", "rafa", "rafa"),
    ("Luc Roy-Pétit", "L. Roy-Pétit", "Roy-Pétit"),
    (" ab", " . ab", "ab"),
    ("ab ", "a. ", ""),
    (None, None, None),
]

TEAMS = [
    ("Harbor Utd", "Harbor United", "Harbor United"),
    ("FC Valle", "Valle", "Valle"),
    ("Valle FC", "Valle FC", "Valle FC"),
    ("AFC Valle", "AValle", "AValle"),
    ("FC Bayern München", "Bayern Munich", "Bayern München"),
    ("Tottenham", "Tottenham", "Tottenham Hotspur"),
    ("Tottenham Hotspur", "Tottenham Hotspur", "Tottenham Hotspur Hotspur"),
    (None, None, None),
]


def test_fold_table_rule():
    src, dst = accent_fold_table()
    fold = dict(zip(src, dst))
    assert len(src) == len(dst) > 1000
    assert [fold.get(c, c) for c in "éøłñüç"] == list("eolnuc")
    assert all(c not in fold for c in "ßæœıðÐ́")
    # LATIN SMALL LETTER R WITHOUT HANDLE has no WITH of its own.
    assert "\uab47" not in fold


def test_roster_keys(spark):
    pad = (None, None, None)
    df = spark.createDataFrame(
        [(i, n, t) for i, ((n, _, _), (t, _, _)) in enumerate(zip_longest(ROSTER_NAMES, TEAMS, fillvalue=pad))],
        "id long, name string, club string",
    )
    got = {r["id"]: r for r in prepare_roster(df).collect()}
    for i, (_, name, last) in enumerate(ROSTER_NAMES):
        assert (got[i]["name"], got[i]["last_name"]) == (name, last)
    for i, (_, club, _) in enumerate(TEAMS):
        assert got[i]["club"] == club


def test_event_keys(spark):
    df = spark.createDataFrame(
        [(i, p, t) for i, ((p, _, _), (t, _, _)) in enumerate(zip(EVENT_PLAYERS, TEAMS))],
        "k int, player string, event_team string",
    )
    got = {r["k"]: r for r in prepare_events(df).collect()}
    for i, (player, name, last) in enumerate(EVENT_PLAYERS):
        assert (got[i]["player"], got[i]["name"], got[i]["last_name"]) == (player, name, last)
    for i, (_, _, team) in enumerate(TEAMS[: len(EVENT_PLAYERS)]):
        assert got[i]["event_team"] == team


@pytest.mark.parametrize("text", ["Ana Jr-Bø", "x"])
def test_normalize_composes_user_steps(spark, text):
    df = spark.createDataFrame([(text,)], "s string")
    out = df.select(normalize("s", strip_name_noise, F.lower).alias("o")).first()["o"]
    assert out == text.replace(" Jr", "").replace("-", "").lower()


def test_money_text_to_whole_euros(spark):
    from pitchlink.functions.text import money_eur

    cases = [
        ("€110.5M", 110_500_000),
        ("€7.1M", 7_100_000),
        ("€500K", 500_000),
        ("€1.25K", 1_250),
        ("€0", 0),
        ("€950", 950),
        ("110M", None),
        ("€M", None),
        ("€1.5B", None),
        (" €1M", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r["e"] for r in df.select(money_eur("t").alias("e")).collect()]
    assert got == [want for _, want in cases]


def test_user_written_step_squeezes_spaces(spark):
    @F.pandas_udf("string")
    def squeeze(names: pd.Series) -> pd.Series:
        return names.str.split().str.join(" ")

    # Made-up names with the spaces that typing leaves.
    roster = spark.createDataFrame([(1, "  Ána   Lopes "), (2, None), (3, " ")], "id long, name string")
    keys = {r["id"]: r["name_key"] for r in custom_name_keys(roster, squeeze).collect()}
    assert keys == {1: "ana lopes", 2: None, 3: ""}
