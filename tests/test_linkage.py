"""Linkage rounds on invented rows: named behaviours, and random inputs against a brute force.

Names, clubs and ids are made up for the test.
"""

from __future__ import annotations

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitchlink.plans.linkage import Cascade, event_match_keys, roster_match_keys
from pitchlink.plans.prepare import prepare_roster
from pitchlink.sources.store import TableStore
from tests.brute import cascade as brute_cascade

EVENT_SCHEMA = "player string, event_team string"
ROSTER_SCHEMA = "id long, name string, club string"


def run_cascade(spark, events, roster):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-"))
    ev = spark.createDataFrame(events, EVENT_SCHEMA)
    ro = prepare_roster(spark.createDataFrame(roster, ROSTER_SCHEMA).withColumn("last_name", F.lit(None)))
    c = Cascade(event_match_keys(ev), roster_match_keys(ro), store)
    return c, {n: {(r["player"], r["id"]) for r in c.round(n).collect()} for n in (1, 2, 3, 4)}


def test_named_behaviours(spark):
    events = [
        ("andre silva", "Harbor United"),  # exact match, then also round 2 (re-link)
        ("adrien silva", "Harbor United"),  # the one free player of the block
        ("luis costa", "Valle"),  # block with two free ids: both linked
        ("petr novak", "Elsewhere"),  # initial round, team ignored
        ("tim weber", "Harbor United"),
        ("tom weber", "Harbor United"),  # two free players, one id: unmatched
        ("bill van dorp", "Harbor United"),  # surname round, surname is "van dorp"
        (None, "Harbor United"),
    ]
    roster = [
        (7, "Andre Silva", "Harbor Utd"),
        (8, "A. Silva", "Harbor Utd"),
        (9, "L. Costa", "FC Valle"),
        (10, "L. Costa", "FC Valle"),
        (11, "P. Novak", "Harbor Utd"),
        (15, "T. Weber", "Harbor Utd"),
        (17, "Willem van Dorp", "Harbor Utd"),
    ]
    c, got = run_cascade(spark, events, roster)
    assert got[1] == {("andre silva", 7)}
    assert got[2] == {("andre silva", 8), ("adrien silva", 8), ("luis costa", 9), ("luis costa", 10)}
    assert got[3] == {("petr novak", 11)}
    assert got[4] == {("bill van dorp", 17)}
    scoped = {(r["player"], r["id"]) for r in c.scoped().collect()}
    assert scoped == got[2]
    assert {(r["player"], r["id"]) for r in c.unscoped().collect()} == got[1] | got[3] | got[4]


def test_stopped_cascade_resumes_after_its_last_stored_round(spark):
    events, roster = [("ana lo", "Valle"), ("bo mi", "Valle")], [(1, "Ana Lo", "Valle"), (2, "B. Mi", "Valle")]
    first, _ = run_cascade(spark, events, roster)
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-"))
    stopped = Cascade(first.event_keys, first.roster_keys, store)
    want = stopped.round(2).collect()
    # The stored rounds are read back: keys that would give other links in them change nothing.
    resumed = Cascade(first.event_keys.where("false"), first.roster_keys, store, resume=True)
    assert resumed.round(2).collect() == want and resumed.round(4).count() == 0
    assert {r["player"] for r in resumed.links.collect()} == {"ana lo", "bo mi"}
    rebuilt = Cascade(first.event_keys.where("false"), first.roster_keys, store)
    assert rebuilt.links.count() == 0


def test_exclusion_resolves_namesakes(spark):
    # Round 2 takes one of two namesakes, which lets round 3 link the other.
    events = [("erik lund", "Harbor United"), ("emil lund", "Elsewhere")]
    roster = [(19, "E. Lund", "Harbor Utd"), (20, "E. Lund", "FC Valle")]
    _, got = run_cascade(spark, events, roster)
    assert got[2] == {("erik lund", 19)}
    assert got[3] == {("emil lund", 20)}


NAMES = st.sampled_from(["ana lo", "abe lo", "bo lo", "ana mi", "cy", "lo", "ana  lo"])
ROSTER_NAMES = st.sampled_from(["A. Lo", "B. Lo", "Ana Lo", "A. Mi", "Cy", "Lo", "Bo Lo"])
CLUBS = st.sampled_from(["Valle", "Harbor United", None])


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    events=st.lists(st.tuples(st.one_of(NAMES, st.none()), CLUBS), min_size=1, max_size=8),
    roster=st.lists(st.tuples(ROSTER_NAMES, CLUBS), min_size=1, max_size=6),
)
def test_rounds_match_brute_force(spark, events, roster):
    roster_rows = [(i, n, c) for i, (n, c) in enumerate(roster)]
    _, got = run_cascade(spark, events, roster_rows)
    prepared = [
        (r["id"], r["name"], r["last_name"], r["club"])
        for r in prepare_roster(spark.createDataFrame(roster_rows, ROSTER_SCHEMA)).collect()
    ]
    want = brute_cascade(events, prepared)
    assert got == want
    for n in (1, 3, 4):
        players = [p for p, _ in got[n]]
        ids = [i for _, i in got[n]]
        assert len(players) == len(set(players)) and len(ids) == len(set(ids))
