"""The linkage cascade: rounds of decreasing strictness that link event players to roster ids.

Inputs are two narrow frames:

- event keys: one row per distinct ``(player, event_team)`` of the prepared events, with the
  ``name`` (initial) and ``last_name`` (surname) keys. At most a few rows per player, however many
  events the player has.
- roster keys: ``id, name, last_name, club`` of the prepared roster.

Each round excludes the players and ids that any earlier round linked, and each round's links are
stored before the next round starts, so every round reads short, stored inputs.

| round | event key | roster key | rule |
| --- | --- | --- | --- |
| 1 exact | player | name | the name belongs to exactly one id |
| 2 initial and club | name, event_team | name, club | the block has exactly one free player; every player of the block is linked to every free id |
| 3 initial | name | name | the block has exactly one free player and one free id |
| 4 surname | last_name | last_name | as round 3 |

Round 2 links are bound to the club: they are totalled only over the player's events for that
club, and they are left out of the links that hold for every team.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlink.functions.text import initial_key, surname_key
from pitchlink.operators.blocking import exclude, one_free_left, one_to_one
from pitchlink.sources.store import TableStore

ONE_TO_ONE = "one_to_one"
ONE_FREE_PLAYER = "one_free_player"

LINK_COLUMNS = ("player", "id", "club")


@dataclass(frozen=True)
class Round:
    """One linkage round: which keys form a block and which rule decides it."""

    number: int
    table: str
    event_keys: tuple[str, ...]
    roster_keys: tuple[str, ...]
    rule: str
    scoped: bool = False


EXACT = Round(1, "match_exact", ("player",), ("name",), ONE_TO_ONE)
INITIAL_CLUB = Round(2, "match_initial_club", ("name", "event_team"), ("name", "club"), ONE_FREE_PLAYER, scoped=True)
INITIAL = Round(3, "match_initial", ("name",), ("name",), ONE_TO_ONE)
SURNAME = Round(4, "match_surname", ("last_name",), ("last_name",), ONE_TO_ONE)
ROUNDS = (EXACT, INITIAL_CLUB, INITIAL, SURNAME)


def event_match_keys(prepared_events: DataFrame) -> DataFrame:
    """Distinct ``(player, event_team)`` of prepared events with their match keys; NULL players dropped."""
    return (
        prepared_events.where(F.col("player").isNotNull())
        .select("player", "event_team")
        .distinct()
        .withColumns({"name": initial_key("player"), "last_name": surname_key("player")})
    )


def roster_match_keys(prepared_roster: DataFrame) -> DataFrame:
    return prepared_roster.select("id", "name", "last_name", "club")


def match_round(
    event_keys: DataFrame,
    roster_keys: DataFrame,
    rnd: Round,
    links: DataFrame | None = None,
) -> DataFrame:
    """Links ``(player, id, club)`` of one round, excluding players and ids already in ``links``."""
    free_events = exclude(event_keys, links, "player")
    free_roster = exclude(roster_keys, links, "id")
    if rnd.rule == ONE_TO_ONE:
        return one_to_one(
            free_events, free_roster, rnd.event_keys, rnd.roster_keys, "player", "id", ["club"]
        )
    if rnd.rule == ONE_FREE_PLAYER:
        return one_free_left(
            event_keys, free_events, free_roster, rnd.event_keys, rnd.roster_keys, "player", "id", ["club"]
        )
    raise ValueError(f"unknown rule {rnd.rule!r}")


def _tag(links: DataFrame, rnd: Round) -> DataFrame:
    return links.select(
        *LINK_COLUMNS, F.lit(rnd.number).alias("round"), F.lit(rnd.scoped).alias("scoped")
    )


class Cascade:
    """A cascade run whose rounds are computed on demand, in order, and stored.

    Round ``n`` excludes every player and id linked by rounds before it. Each round's links are
    stored as table ``{round.table}`` before the next round reads them, so each round's plan
    reads only short stored inputs. Links so far are the union of the stored round tables.
    With ``resume``, a round whose table an earlier, stopped run stored completely is read back
    instead of recomputed; without it every round table is rebuilt.
    """

    def __init__(
        self,
        event_keys: DataFrame,
        roster_keys: DataFrame,
        store: TableStore,
        rounds: Sequence[Round] = ROUNDS,
        resume: bool = False,
    ):
        self.event_keys = event_keys
        self.roster_keys = roster_keys
        self.store = store
        self.plan = {r.number: r for r in rounds}
        self.order = [r.number for r in rounds]
        self.resume = resume
        self._done: dict[int, DataFrame] = {}

    def round(self, number: int) -> DataFrame:
        """Stored links ``(player, id, club)`` of round ``number``, computing earlier rounds first."""
        for n in self.order[: self.order.index(number) + 1]:
            if n in self._done:
                continue
            rnd = self.plan[n]
            if self.resume and self.store.exists(rnd.table):
                self._done[n] = self.store.load(rnd.table)
            else:
                earlier = self.through(self.order[self.order.index(n) - 1]) if n != self.order[0] else None
                built = match_round(self.event_keys, self.roster_keys, rnd, earlier)
                self._done[n] = self.store.save(built, rnd.table)
        return self._done[number]

    def through(self, number: int) -> DataFrame:
        """Links of every round up to ``number``: ``player, id, club, round, scoped``."""
        parts = [_tag(self.round(n), self.plan[n]) for n in self.order[: self.order.index(number) + 1]]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    @property
    def links(self) -> DataFrame:
        """Every link: ``player, id, club, round, scoped``."""
        return self.through(self.order[-1])

    def unscoped(self) -> DataFrame:
        """Links valid for every team, ``(player, id, club)``: all rounds but the club-bound ones."""
        return self.links.where(~F.col("scoped")).select(*LINK_COLUMNS)

    def scoped(self) -> DataFrame:
        """Club-bound links ``(player, id, club)``."""
        return self.links.where(F.col("scoped")).select(*LINK_COLUMNS)

    def run(self, store_unions: bool = True) -> DataFrame:
        """Run every round; with ``store_unions`` also store the links after each round but the last
        as ``links_through_round_{n}``. Returns all links."""
        for n in self.order[:-1]:
            if store_unions:
                name = f"links_through_round_{n}"
                if not (self.resume and self.store.exists(name)):
                    self.store.save(self.through(n), name)
        return self.links


def match_until_stable(
    cascade: Cascade,
    rounds: Sequence[Round] = (INITIAL, SURNAME),
) -> DataFrame:
    """Repeat the one-to-one ``rounds`` until a pass adds no link.

    Starts from the cascade's first two rounds. Each round of a pass excludes everything linked
    so far, including earlier rounds of the same pass, and is stored before the next one runs.
    Each pass costs one count to decide whether to go on; it ends because every pass but the
    last links at least one more player. Returns ``player, id, club, pass, round``.
    """
    store = cascade.store
    so_far = cascade.through(2)
    added: list[DataFrame] = []
    for number in count(1):
        new_links = 0
        for rnd in rounds:
            found = match_round(cascade.event_keys, cascade.roster_keys, rnd, so_far)
            found = store.save(
                found.withColumns({"pass": F.lit(number), "round": F.lit(rnd.number)}),
                f"stable_pass_{number}_round_{rnd.number}",
            )
            n = found.count()
            new_links += n
            if n:
                added.append(found)
                so_far = so_far.unionByName(_tag(found.select(*LINK_COLUMNS), rnd))
        if new_links == 0:
            break
    if not added:
        empty = store.save(
            match_round(cascade.event_keys, cascade.roster_keys, rounds[0], so_far)
            .where(F.lit(False))
            .withColumns({"pass": F.lit(1), "round": F.lit(rounds[0].number)}),
            "stable_empty",
        )
        return empty
    out = added[0]
    for part in added[1:]:
        out = out.unionByName(part)
    return out.select("player", "id", "club", "pass", "round")
