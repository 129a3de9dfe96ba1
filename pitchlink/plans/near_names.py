"""The fifth linkage round: names that the two sources write slightly differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlink.functions.text import roster_name_key, surname_key
from pitchlink.operators.blocking import exclude, single_valued_blocks
from pitchlink.operators.near_text import near_pairs
from pitchlink.plans.transfers import CORNER

#: What names must share besides a near surname: the team, a first name or none, and the first letter.
SHARED = ("club", "has_first_name", "initial")


def _name_parts(frame: DataFrame, name: Column, surname: str) -> DataFrame:
    """Add the ``SHARED`` name columns and the surname of each row; rows with an empty name go."""
    named = frame.withColumn("__name", F.trim(name)).where("__name != ''")
    parts = {
        "has_first_name": F.instr("__name", " ") > 0,
        "initial": F.substring("__name", 1, 1),
        surname: surname_key("__name"),
    }
    return named.withColumns(parts).drop("__name")


def near_name_pairs(players: DataFrame, roster_keys: DataFrame, edits: int = 2) -> DataFrame:
    """``player, id, club, edits`` of each player and id of one team whose surnames are nearly equal.

    ``players`` has ``player`` and ``club``, a row per team that the player has events for.
    """
    ours = _name_parts(players.select("player", "club"), roster_name_key("player"), "player_surname")
    theirs = _name_parts(roster_keys.select("id", "name", "club"), F.col("name"), "id_surname").drop("name")
    found = near_pairs(ours, theirs, SHARED, "player_surname", "id_surname", edits)
    return found.select("player", "id", "club", "edits")


def own_teams(prepared_events: DataFrame) -> DataFrame:
    """``player, club``: the teams that each player has events for. Corners name an opponent's defender."""
    own = prepared_events.where(F.col("player").isNotNull() & ~F.col("event_type").eqNullSafe(CORNER))
    return own.select("player", F.col("event_team").alias("club")).distinct()


def near_name_links(players: DataFrame, roster_keys: DataFrame, links: DataFrame, edits: int = 2) -> DataFrame:
    """Links ``player, id, club, edits`` between players and ids that no earlier round linked.

    A pair is linked if the player is near no other free id, and the id near no other free player.
    """
    free_ids = exclude(roster_keys, links, "id")
    pairs = near_name_pairs(exclude(players, links, "player"), free_ids, edits)
    one_id = single_valued_blocks(pairs, ["player"], "id")
    one_player = single_valued_blocks(pairs, ["id"], "player", ["club", "edits"])
    return one_player.join(one_id.hint("merge"), ["player", "id"]).select("player", "id", "club", "edits")
