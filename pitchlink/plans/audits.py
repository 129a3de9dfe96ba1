"""Audits of the linkage: candidates, block sizes, round counts, conflicts and goal flows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlink.operators.graph import bipartite_components
from pitchlink.sources.store import TableStore

# Block kinds: (kind, event key columns, roster key columns).
KEY_KINDS = (
    ("exact", ("player",), ("name",)),
    ("initial_club", ("name", "event_team"), ("name", "club")),
    ("initial", ("name",), ("name",)),
    ("surname", ("last_name",), ("last_name",)),
)


def candidate_pairs(event_keys: DataFrame, roster_keys: DataFrame) -> DataFrame:
    """Distinct ``(player, id)`` sharing the exact, initial or surname key, with which keys they
    share and whether any of the player's events names the id's club.

    Each key is an equi-join; a pair's flags come from one grouping of the three join outputs.
    """
    players = event_keys.select("player", "name", "last_name").distinct()
    roster = roster_keys.select("id", F.col("name").alias("r_name"), F.col("last_name").alias("r_last"), "club")
    parts = []
    for flag, left, right in (("exact", "player", "r_name"), ("initial", "name", "r_name"), ("surname", "last_name", "r_last")):
        parts.append(
            players.join(roster, players[left] == roster[right]).select(
                "player", "id", *[F.lit(f == flag).alias(f) for f in ("exact", "initial", "surname")]
            )
        )
    pairs = parts[0].unionByName(parts[1]).unionByName(parts[2])
    flags = pairs.groupBy("player", "id").agg(
        F.bool_or("exact").alias("exact"), F.bool_or("initial").alias("initial"), F.bool_or("surname").alias("surname")
    )
    teams = event_keys.select("player", "event_team").where(F.col("event_team").isNotNull())
    same_team = (
        flags.select("player", "id")
        .join(roster_keys.select("id", "club").where(F.col("club").isNotNull()), "id")
        .join(teams, "player")
        .where(F.col("event_team") == F.col("club"))
        .select("player", "id")
        .distinct()
        .withColumn("same_team", F.lit(True))
    )
    return (
        flags.join(same_team, ["player", "id"], "left")
        .na.fill(False, ["same_team"])
        .select("player", "id", "exact", "initial", "surname", "same_team")
    )


def key_block_sizes(event_keys: DataFrame, roster_keys: DataFrame) -> DataFrame:
    """Per kind and key value: distinct event players and roster ids that carry it.

    Both sides are counted separately and combined by grouping, so a key found on one side only
    gets a zero on the other, and a NULL team for the non-club kinds groups like any value.
    """
    parts = []
    for kind, ek, rk in KEY_KINDS:
        team_e = F.col(ek[1]) if len(ek) > 1 else F.lit(None).cast("string")
        team_r = F.col(rk[1]) if len(rk) > 1 else F.lit(None).cast("string")
        e = (
            event_keys.where(F.col(ek[0]).isNotNull() & (team_e.isNotNull() if len(ek) > 1 else F.lit(True)))
            .select(F.lit(kind).alias("kind"), F.col(ek[0]).alias("key_name"), team_e.alias("key_team"), "player")
            .groupBy("kind", "key_name", "key_team")
            .agg(F.count_distinct("player").alias("n_players"))
            .withColumn("n_ids", F.lit(0).cast("bigint"))
        )
        r = (
            roster_keys.where(F.col(rk[0]).isNotNull() & (team_r.isNotNull() if len(rk) > 1 else F.lit(True)))
            .select(F.lit(kind).alias("kind"), F.col(rk[0]).alias("key_name"), team_r.alias("key_team"), "id")
            .groupBy("kind", "key_name", "key_team")
            .agg(F.count_distinct("id").alias("n_ids"))
            .withColumn("n_players", F.lit(0).cast("bigint"))
        )
        parts += [e, r.select(*e.columns)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("kind", "key_name", "key_team").agg(
        F.sum("n_players").cast("bigint").alias("n_players"), F.sum("n_ids").cast("bigint").alias("n_ids")
    )


def ambiguity_components(event_keys: DataFrame, roster_keys: DataFrame, store: TableStore) -> DataFrame:
    """Connected clusters of event players and roster ids that share a match key, with their sizes.

    The clusters are those of the candidate-pair graph, found without forming the pairs: players
    and ids are joined to the key blocks they belong to (at most three per player, two per id),
    and labels propagate over that membership graph. A block with at least one player and one id
    links all of them, so the clusters are the same. Exact and initial keys both compare with the
    roster ``name``, so they share one block per name value.

    ``n_edges`` counts distinct pairs as block products: pairs through a name block plus pairs
    through a surname block, less pairs counted in both, which are the products of the
    ``(name, surname)`` blocks. Work and memory grow with the number of players, ids and blocks,
    not with the number of pairs.
    """
    sep = "\u0000"
    players = event_keys.where(F.col("player").isNotNull()).select("player", "name", "last_name").distinct()
    ids = roster_keys.select("id", "name", "last_name")

    def block(kind: str, value) -> Column:
        return F.concat(F.lit(kind + sep), value)

    player_node = F.concat(F.lit("p" + sep), F.col("player"))
    id_node = F.concat(F.lit("i" + sep), F.col("id").cast("string"))
    player_in = (
        players.select(player_node.alias("node"), block("n", F.col("player")).alias("block"))
        .unionByName(players.select(player_node.alias("node"), block("n", F.col("name")).alias("block")))
        .unionByName(players.select(player_node.alias("node"), block("l", F.col("last_name")).alias("block")))
        .where(F.col("block").isNotNull())
        .distinct()
    )
    id_in = (
        ids.select(id_node.alias("node"), block("n", F.col("name")).alias("block"))
        .unionByName(ids.select(id_node.alias("node"), block("l", F.col("last_name")).alias("block")))
        .where(F.col("block").isNotNull())
        .distinct()
    )
    blocks = store.save(
        player_in.groupBy("block").agg(F.count(F.lit(1)).alias("n_p"))
        .join(id_in.groupBy("block").agg(F.count(F.lit(1)).alias("n_i")), "block"),
        "ambiguity_blocks",
    )
    members = player_in.unionByName(id_in).join(blocks.select("block"), "block", "left_semi")
    node_labels, block_labels = bipartite_components(members, "node", "block", store)

    is_id = F.col("node").startswith("i" + sep)
    nodes = node_labels.groupBy("label").agg(
        F.min(F.when(is_id, F.substring(F.col("node"), 3, 1 << 20).cast("bigint"))).alias("min_id"),
        F.count(F.when(~is_id, 1)).alias("n_players"),
        F.count(F.when(is_id, 1)).alias("n_ids"),
    )
    through_blocks = blocks.join(block_labels, "block").select(
        "label", (F.col("n_p") * F.col("n_i")).alias("pairs")
    )
    player_pairs = (
        players.where(F.col("last_name").isNotNull())
        .select("player", F.col("player").alias("v"), F.col("last_name").alias("w"))
        .unionByName(players.where(F.col("last_name").isNotNull()).select("player", F.col("name").alias("v"), F.col("last_name").alias("w")))
        .distinct()
        .groupBy("v", "w")
        .agg(F.count(F.lit(1)).alias("n_p"))
    )
    id_pairs = (
        ids.where(F.col("name").isNotNull() & F.col("last_name").isNotNull())
        .groupBy(F.col("name").alias("v"), F.col("last_name").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_i"))
    )
    counted_twice = (
        player_pairs.join(id_pairs, ["v", "w"])
        .select(block("n", F.col("v")).alias("block"), (-F.col("n_p") * F.col("n_i")).alias("pairs"))
        .join(block_labels, "block")
        .select("label", "pairs")
    )
    edges = through_blocks.unionByName(counted_twice).groupBy("label").agg(
        F.sum("pairs").cast("bigint").alias("n_edges")
    )
    return nodes.join(edges, "label").select("min_id", "n_players", "n_ids", "n_edges")


def link_round_counts(spark: SparkSession, links: DataFrame, rounds: tuple[int, ...] = (1, 2, 3, 4)) -> DataFrame:
    """Links, distinct players and distinct ids per round; a round without links shows zeros."""
    counts = links.groupBy("round").agg(
        F.count(F.lit(1)).alias("n_links"),
        F.count_distinct("player").alias("n_players"),
        F.count_distinct("id").alias("n_ids"),
    )
    all_rounds = spark.createDataFrame([(r,) for r in rounds], T.StructType([T.StructField("round", T.IntegerType())]))
    return (
        all_rounds.join(counts, "round", "left")
        .na.fill(0, ["n_links", "n_players", "n_ids"])
        .select("round", "n_links", "n_players", "n_ids")
    )


def link_quality_by_round(spark: SparkSession, links: DataFrame, verdicts: DataFrame, rounds: tuple[int, ...] = (1, 2, 3, 4)) -> DataFrame:
    """How far each round's links agree with reviews, and the share of true pairs found by its end.

    ``verdicts`` has one ``is_match`` per reviewed ``(player, id)``. A round without links shows zeros.
    """
    true = F.count_if(F.col("is_match") == 1)
    counts = links.join(verdicts, ["player", "id"], "left").groupBy("round").agg(
        F.count(F.lit(1)).alias("n_links"), F.count("is_match").alias("n_reviewed"), true.alias("n_true")
    )
    all_true = verdicts.agg(true).first()[0]
    later = F.explode(F.sequence("round", F.lit(max(rounds)))).alias("round")
    found = counts.select(later, "n_true").groupBy("round").agg(F.sum("n_true").alias("found"))
    all_rounds = spark.createDataFrame([(r,) for r in rounds], "round int")
    return (
        all_rounds.join(counts, "round", "left")
        .join(found, "round", "left")
        .fillna(0, ["n_links", "n_reviewed", "n_true", "found"])
        .select(
            "round",
            "n_links",
            "n_reviewed",
            "n_true",
            F.try_divide("n_true", "n_reviewed").alias("precision"),
            F.try_divide(F.col("found"), F.lit(all_true)).alias("recall"),
        )
    )


def link_conflicts(links: DataFrame) -> DataFrame:
    """Players with several links and ids with several links, with their rounds ascending."""

    def side(name: str, col: str) -> DataFrame:
        return (
            links.groupBy(col)
            .agg(F.count(F.lit(1)).alias("n_links"), F.array_sort(F.collect_set("round")).alias("rounds"))
            .where(F.col("n_links") > 1)
            .select(F.lit(name).alias("side"), F.col(col).cast("string").alias("value"), "n_links", "rounds")
        )

    return side("player", "player").unionByName(side("id", "id"))


def players_with_candidates(event_keys: DataFrame, roster_keys: DataFrame) -> DataFrame:
    """Event players whose exact, initial or surname key occurs in the roster.

    Keys are compared with the roster's distinct ones, so a common name costs one row, not one per pair.
    """
    players = event_keys.select("player", "name", "last_name").distinct()
    names = roster_keys.select(F.col("name").alias("key")).distinct()
    surnames = roster_keys.select(F.col("last_name").alias("key")).distinct()
    found = [
        players.join(keys, players[column] == keys["key"], "left_semi").select("player")
        for column, keys in (("player", names), ("name", names), ("last_name", surnames))
    ]
    return found[0].unionByName(found[1]).unionByName(found[2]).distinct()


def unmatched_reason_breakdown(unmatched: DataFrame, links: DataFrame, candidates: DataFrame) -> DataFrame:
    """Why non-NULL unmatched players were not linked, with player and goal counts per reason.

    ``candidates`` lists the players that share a key with some roster row.
    """
    named = unmatched.where(F.col("player").isNotNull())
    linked = links.select("player").distinct().withColumn("__linked", F.lit(True))
    cand = candidates.select("player").distinct().withColumn("__cand", F.lit(True))
    reason = (
        F.when(F.col("__linked"), "linked_without_games")
        .when(F.col("__cand"), "candidate_exists")
        .otherwise("no_candidate")
    )
    return (
        named.join(linked, "player", "left")
        .join(cand, "player", "left")
        .groupBy(reason.alias("reason"))
        .agg(F.count_distinct("player").alias("n_players"), F.sum("sum_goals").cast("bigint").alias("n_goals"))
    )


def goals_conservation(counted: DataFrame, summary: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Goals in counted events against goals reaching the summary and the unmatched list."""
    flows = (
        counted.select(F.lit("event").alias("flow"), F.col("goals").alias("g"))
        .unionByName(summary.select(F.lit("summary").alias("flow"), F.col("sum_goals").alias("g")))
        .unionByName(unmatched.select(F.lit("unmatched").alias("flow"), F.col("sum_goals").alias("g")))
    )

    def total(flow: str):
        return F.coalesce(F.sum(F.when(F.col("flow") == flow, F.col("g"))), F.lit(0)).cast("bigint")

    return flows.agg(
        total("event").alias("event_goals"),
        total("summary").alias("summary_goals"),
        total("unmatched").alias("unmatched_goals"),
    ).withColumn("gap", F.col("event_goals") - F.col("summary_goals") - F.col("unmatched_goals"))


def link_coverage(
    grain: DataFrame, games: DataFrame, summary: DataFrame, by: Sequence[str] = ("league",)
) -> DataFrame:
    """How much of the event log the summary covers, per group of game columns ``by``.

    Per group: named event players with counted events, how many of them have a summary row,
    their goals in that group, and the shares. A player counts as covered in every group once
    any summary row names them, so the shares show where linking falls short, not what the
    summary credits.
    """
    by = list(by)
    per_player = (
        grain.where(F.col("player").isNotNull())
        .join(games.select("id_odsp", *by), "id_odsp")
        .groupBy(*by, "player")
        .agg(F.sum("goals").cast("bigint").alias("goals"))
    )
    covered = summary.select("player").distinct().withColumn("covered", F.lit(True))
    marked = per_player.join(covered, "player", "left")
    linked = F.col("covered").isNotNull()
    totals = marked.groupBy(*by).agg(
        F.count(F.lit(1)).alias("event_players"),
        F.count(F.when(linked, 1)).alias("linked_players"),
        F.sum("goals").cast("bigint").alias("goals"),
        F.coalesce(F.sum(F.when(linked, F.col("goals"))), F.lit(0)).cast("bigint").alias("linked_goals"),
    )
    return totals.select(
        *by,
        "event_players",
        "linked_players",
        (F.col("linked_players") / F.col("event_players")).alias("player_share"),
        "goals",
        "linked_goals",
        F.try_divide(F.col("linked_goals"), F.col("goals")).alias("goal_share"),
    )


def sampled_links(links: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each link kept independently with probability ``fraction``.

    The draw is a hash of the link and the seed, so the same seed and links give the same
    sample however the links are partitioned, and a recomputed partition draws the same rows.
    """
    u = F.pmod(F.xxhash64("player", "id", F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return links.where(u < F.lit(fraction)).select("player", "id", "club", "round")
