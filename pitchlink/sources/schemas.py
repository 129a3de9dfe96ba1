"""Declared schemas of the five input tables.

Reading with a declared schema avoids an inference pass over the data and pins the column types
that every later job relies on.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 34 skill ratings of the roster, in output order.
RATINGS = (
    "crossing finishing headingaccuracy shortpassing volleys dribbling curve fkaccuracy "
    "longpassing ballcontrol acceleration sprintspeed agility reactions balance shotpower "
    "jumping stamina strength longshots aggression interceptions positioning vision penalties "
    "composure marking standingtackle slidingtackle gkdiving gkhandling gkkicking gkpositioning "
    "gkreflexes"
).split()


ROSTER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("nationality", T.StringType()),
        T.StructField("overall", T.IntegerType()),
        T.StructField("potential", T.IntegerType()),
        T.StructField("club", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("wage", T.StringType()),
        T.StructField("special", T.IntegerType()),
        T.StructField("preferred_foot", T.StringType()),
        T.StructField("international_reputation", T.IntegerType()),
        T.StructField("weak_foot", T.IntegerType()),
        T.StructField("skill_moves", T.IntegerType()),
        T.StructField("work_rate", T.StringType()),
        T.StructField("body_type", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("jersey_number", T.IntegerType()),
        T.StructField("joined", T.StringType()),
        T.StructField("loaned_from", T.StringType()),
        T.StructField("contract_valid_until", T.StringType()),
        T.StructField("height", T.StringType()),
        T.StructField("weight", T.StringType()),
    ]
    + [T.StructField(r, T.IntegerType()) for r in RATINGS]
    + [T.StructField("release_clause", T.StringType())]
)

GAMES = T.StructType(
    [
        T.StructField("id_odsp", T.StringType()),
        T.StructField("link_odsp", T.StringType()),
        T.StructField("adv_stats", T.BooleanType()),
        T.StructField("date", T.DateType()),
        T.StructField("league", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("ht", T.StringType()),
        T.StructField("at", T.StringType()),
        T.StructField("fthg", T.IntegerType()),
        T.StructField("ftag", T.IntegerType()),
    ]
    + [
        T.StructField(c, T.DoubleType())
        for c in ("odd_h", "odd_d", "odd_a", "odd_over", "odd_under", "odd_bts", "odd_bts_n")
    ]
)

MATCH_EVENTS = T.StructType(
    [
        T.StructField("id_odsp", T.StringType()),
        T.StructField("id_event", T.StringType()),
        T.StructField("sort_order", T.IntegerType()),
        T.StructField("time", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("event_type", T.IntegerType()),
        T.StructField("event_type2", T.IntegerType()),
        T.StructField("side", T.IntegerType()),
        T.StructField("event_team", T.StringType()),
        T.StructField("opponent", T.StringType()),
        T.StructField("player", T.StringType()),
        T.StructField("player2", T.StringType()),
        T.StructField("player_in", T.StringType()),
        T.StructField("player_out", T.StringType()),
        T.StructField("shot_place", T.IntegerType()),
        T.StructField("shot_outcome", T.IntegerType()),
        T.StructField("is_goal", T.IntegerType()),
        T.StructField("location", T.IntegerType()),
        T.StructField("bodypart", T.IntegerType()),
        T.StructField("assist_method", T.IntegerType()),
        T.StructField("situation", T.IntegerType()),
        T.StructField("fast_break", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

LINK_LABELS = T.StructType(
    [
        T.StructField("label_id", T.LongType()),
        T.StructField("player", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("is_match", T.IntegerType()),
        T.StructField("reviewed_at", T.TimestampType()),
    ]
)

EVENT_CODES = T.StructType(
    [
        T.StructField("field", T.StringType()),
        T.StructField("code", T.IntegerType()),
        T.StructField("label", T.StringType()),
    ]
)

# The roster as published for each earlier season: fewer profile columns, and the season.
SNAPSHOT_COLUMNS = ("name", "age", "overall", "potential", "club", "position", "value", "wage", *RATINGS)
ROSTER_SNAPSHOTS = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("season", T.IntegerType())]
    + [ROSTER[c] for c in SNAPSHOT_COLUMNS]
)

SCHEMAS = {
    "roster": ROSTER,
    "roster_snapshots": ROSTER_SNAPSHOTS,
    "games": GAMES,
    "match_events": MATCH_EVENTS,
    "link_labels": LINK_LABELS,
    "event_codes": EVENT_CODES,
}
