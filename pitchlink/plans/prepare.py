"""Preparation of the three inputs: match keys for roster and events, one row per game."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlink.functions.text import (
    canonical_club,
    canonical_team,
    initial_key,
    normalize,
    roster_name_key,
    roster_surname_key,
    surname_key,
)


def prepare_roster(roster: DataFrame) -> DataFrame:
    """Roster with normalised ``name`` and ``club`` and an added ``last_name`` key.

    ``name``: noise stripped, accents folded, lower-cased. ``last_name``: from the new ``name``,
    noise stripped again, the part after the first space, folded and lower-cased. ``club``: the
    roster spelling rules. Every other column is unchanged.
    """
    named = roster.withColumn("name", roster_name_key("name"))
    return named.withColumns(
        {"last_name": roster_surname_key("name"), "club": canonical_club("club")}
    )


def custom_name_keys(roster: DataFrame, *steps: Callable[[Column], Column]) -> DataFrame:
    """``id``, ``name`` and a ``name_key`` normalised by the given steps after the usual ones.

    A step may be any column expression, also a vectorised user function.
    """
    return roster.select("id", "name", normalize(roster_name_key("name"), *steps).alias("name_key"))


def prepare_events(events: DataFrame) -> DataFrame:
    """Events with ``name`` (initial key) and ``last_name`` (surname key) from ``player``, and
    ``event_team`` in the shared spelling.

    The event side is taken as already lower-case and unaccented, so ``player`` itself is not
    changed and the keys are not trimmed.
    """
    return events.withColumns(
        {
            "name": initial_key("player"),
            "last_name": surname_key("player"),
            "event_team": canonical_team("event_team"),
        }
    )


def unique_games(games: DataFrame) -> DataFrame:
    """One row per ``id_odsp``; rows sharing a key are copies, so the extra copies are dropped."""
    return games.dropDuplicates(["id_odsp"])
