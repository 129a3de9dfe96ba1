"""Learned link scores and the rating regression."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlink.functions.text import initial_key, ratio, surname_key
from pitchlink.operators.learn import coefficients_frame, fit_and_score, least_squares
from pitchlink.sources.schemas import RATINGS
from pitchlink.sources.store import TableStore

PAIR_FEATURES = (
    "f_exact",
    "f_initial",
    "f_surname",
    "f_same_team",
    "f_first_letter",
    "f_name_sim",
    "f_surname_sim",
    "f_full_sim",
    "f_ids_per_surname",
    "f_players_per_surname",
    "f_ids_per_initial",
)


def latest_labels(labels: DataFrame) -> DataFrame:
    """One verdict per ``(player, id)``: the latest review by ``reviewed_at``, then ``label_id``."""
    return labels.groupBy("player", "id").agg(
        F.max_by("is_match", F.struct("reviewed_at", "label_id")).alias("is_match")
    )


def _similarity(a, b):
    longest = F.greatest(F.length(a), F.length(b), F.lit(1))
    return F.lit(1.0) - F.levenshtein(a, b).cast("double") / longest


def pair_features(pairs: DataFrame, event_keys: DataFrame, roster_keys: DataFrame) -> DataFrame:
    """Match features of ``(player, id)`` pairs, from name keys, teams and block sizes; all doubles."""
    clean = F.lower(F.trim(F.col("player")))
    roster = roster_keys.select(
        "id", F.col("name").alias("r_name"), F.col("last_name").alias("r_last"), F.col("club").alias("r_club")
    )
    ids_per_surname = roster_keys.where(F.col("last_name").isNotNull()).groupBy(
        F.col("last_name").alias("r_last")
    ).agg(F.count(F.lit(1)).alias("n_ids_s"))
    ids_per_initial = roster_keys.where(F.col("name").isNotNull()).groupBy(F.col("name").alias("r_name")).agg(
        F.count(F.lit(1)).alias("n_ids_i")
    )
    players_per_surname = (
        event_keys.select("player", "last_name")
        .distinct()
        .groupBy(F.col("last_name").alias("p_last"))
        .agg(F.count(F.lit(1)).alias("n_players_s"))
    )
    teams = event_keys.select("player", F.col("event_team").alias("r_club")).where(F.col("r_club").isNotNull())
    same_team = (
        pairs.select("player", "id")
        .join(roster.select("id", "r_club"), "id")
        .join(teams, ["player", "r_club"])
        .select("player", "id")
        .distinct()
        .withColumn("__same", F.lit(1.0))
    )
    base = (
        pairs.select("player", "id")
        .withColumns({"p_init": initial_key(clean), "p_last": surname_key(clean), "p_clean": clean})
        .join(roster, "id", "left")
        .join(ids_per_surname, "r_last", "left")
        .join(ids_per_initial, "r_name", "left")
        .join(players_per_surname, "p_last", "left")
        .join(same_team, ["player", "id"], "left")
    )
    def flag(c):
        return F.coalesce(c.cast("double"), F.lit(0.0))

    return base.select(
        "player",
        "id",
        flag(F.col("player") == F.col("r_name")).alias("f_exact"),
        flag(F.col("p_init") == F.col("r_name")).alias("f_initial"),
        flag(F.col("p_last") == F.col("r_last")).alias("f_surname"),
        flag(F.col("__same")).alias("f_same_team"),
        flag(F.substring("p_clean", 1, 1) == F.substring("r_name", 1, 1)).alias("f_first_letter"),
        flag(_similarity(F.col("p_init"), F.col("r_name"))).alias("f_name_sim"),
        flag(_similarity(F.col("p_last"), F.col("r_last"))).alias("f_surname_sim"),
        flag(_similarity(F.col("p_clean"), F.col("r_name"))).alias("f_full_sim"),
        F.log1p(flag(F.col("n_ids_s"))).alias("f_ids_per_surname"),
        F.log1p(flag(F.col("n_players_s"))).alias("f_players_per_surname"),
        F.log1p(flag(F.col("n_ids_i"))).alias("f_ids_per_initial"),
    )


def learned_link_scores(
    labels: DataFrame,
    candidates: DataFrame,
    event_keys: DataFrame,
    roster_keys: DataFrame,
    extra_pairs: DataFrame | None = None,
) -> DataFrame:
    """Probability that the event player is the roster player, for every candidate or labelled pair
    (and every pair of ``extra_pairs``, if given).

    The model is a logistic regression on :data:`PAIR_FEATURES`, trained on the latest review of
    each labelled pair.
    """
    verdicts = latest_labels(labels)
    pairs = candidates.select("player", "id").unionByName(verdicts.select("player", "id"))
    if extra_pairs is not None:
        pairs = pairs.unionByName(extra_pairs.select("player", "id"))
    pairs = pairs.distinct()
    features = pair_features(pairs, event_keys, roster_keys)
    reviewed = pair_features(verdicts.select("player", "id"), event_keys, roster_keys)
    train = reviewed.join(verdicts, ["player", "id"]).withColumn("is_match", F.col("is_match").cast("double"))
    scored = fit_and_score(train, features, PAIR_FEATURES, "is_match")
    return scored.select("player", "id", "score")


def _best_cut(scores: DataFrame, steps: int = 100) -> float:
    """The score from which pairs should count as links, to agree best with the reviews (largest F1).

    ``scores`` has ``score`` and ``is_match``. Scores are counted in ``steps`` classes, so a fixed number
    of sums reaches the driver. Without a true pair, only a score of 1 counts.
    """
    counted = scores.groupBy(F.floor(F.col("score") * steps).alias("step")).agg(
        F.sum("is_match").alias("true"), F.count(F.lit(1)).alias("pairs")
    )
    classes = {row["step"]: (row["true"], row["pairs"]) for row in counted.collect()}
    all_true = sum(true for true, _ in classes.values())
    best, cut, true, pairs = 0.0, 1.0, 0, 0
    for step in sorted(classes, reverse=True):
        true, pairs = true + classes[step][0], pairs + classes[step][1]
        agreement = 2 * true / (pairs + all_true)
        if agreement > best:
            best, cut = agreement, step / steps
    return cut


def learned_links(
    labels: DataFrame, candidates: DataFrame, event_keys: DataFrame, roster_keys: DataFrame, store: TableStore, folds: int = 3
) -> DataFrame:
    """``player, id, score``: for each roster id its likeliest event player, if that one is credible.

    ``candidates`` has the pairs to consider. A model trained on the reviews scores them; the least
    credible score is the one that fits reviews best which the model has not seen, each in its turn being
    one of ``folds`` parts left out of training. Ties go to the player first in order. Without both true
    and false reviews there is nothing to learn, and no row.
    """
    verdicts = latest_labels(labels)
    pairs = candidates.select("player", "id").unionByName(verdicts.select("player", "id")).distinct()
    features = store.save(pair_features(pairs, event_keys, roster_keys), "pair_features")
    reviewed = features.join(verdicts, ["player", "id"]).withColumns(
        {"is_match": F.col("is_match").cast("double"), "fold": F.pmod(F.xxhash64("player", "id"), F.lit(folds))}
    )
    reviewed = store.save(reviewed, "reviewed_pairs")
    if reviewed.select("is_match").distinct().count() < 2:
        return features.select("player", "id", F.lit(0.0).alias("score")).where("false")
    unseen = [
        fit_and_score(reviewed.where(F.col("fold") != fold), reviewed.where(F.col("fold") == fold), PAIR_FEATURES, "is_match")
        for fold in range(folds)
    ]
    cut = _best_cut(reduce(DataFrame.unionByName, unseen))
    scored = fit_and_score(reviewed, features, PAIR_FEATURES, "is_match").where(F.col("score") >= cut)
    likeliest = F.min_by(F.struct("player", "score"), F.struct(-F.col("score"), "player")).alias("best")
    return scored.groupBy("id").agg(likeliest).select("best.player", "id", "best.score")


def goals_rating_regression(
    spark: SparkSession, summary: DataFrame, above: int = 10, ratings: tuple[str, ...] = tuple(RATINGS)
) -> DataFrame:
    """Least-squares fit of goals per game on the ratings, over rows with more than ``above`` games
    and no NULL rating: one row per term with its coefficient and the row count."""
    rows = summary.where(F.col("num_of_games") > above)
    for r in ratings:
        rows = rows.where(F.col(r).isNotNull())
    rows = rows.select(*[F.col(r).cast("double").alias(r) for r in ratings], ratio("sum_goals", "num_of_games").alias("__y"))
    coef, n = least_squares(rows, ratings, "__y")
    return coefficients_frame(spark, ("intercept", *ratings), coef, n)
