"""Attack and defence of teams, from recorded scores and allowing for the opponents met."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRENGTHS = "league string, team string, n_games long, attack double, leakiness double, base double, home_advantage double"


def fit_strengths(home: np.ndarray, away: np.ndarray, games: np.ndarray, scored: np.ndarray, n_teams: int) -> np.ndarray:
    """Logarithms of base, home advantage, each team's attack and each team's leakiness.

    Each row is a pairing: the home and the away team, their games, and the goals of both sides. The
    logarithms maximise the likelihood of the goals as Poisson counts, less half the sum of their squares.
    That value is concave, so Newton steps that never lower it lead to its only maximum.
    """
    rows, size = len(home), 2 + 2 * n_teams
    design = np.zeros((2 * rows, size))
    design[:, 0] = 1
    design[:rows, 1] = 1
    at = np.arange(rows)
    design[at, 2 + home] = design[at, 2 + n_teams + away] = 1
    design[rows + at, 2 + away] = design[rows + at, 2 + n_teams + home] = 1
    goals, exposure = np.concatenate([scored[:, 0], scored[:, 1]]), np.concatenate([games, games])

    def value(x: np.ndarray) -> float:
        return goals @ (design @ x) - exposure @ np.exp(design @ x) - x @ x / 2

    x = np.zeros(size)
    while True:
        expected = exposure * np.exp(design @ x)
        slope = design.T @ (goals - expected) - x
        step = np.linalg.solve(design.T @ (expected[:, None] * design) + np.eye(size), slope)
        # Newton's error is squared by each step, so after one this small only rounding is left.
        if not np.abs(step).max() > 1e-8:
            return x + step
        length = 1.0
        while value(x + length * step) < value(x) and length > 1e-9:
            length /= 2
        if length <= 1e-9:  # no rise beyond rounding is left
            return x
        x = x + length * step


def _fit_league(pairings: pd.DataFrame) -> pd.DataFrame:
    pairings = pairings.sort_values(["ht", "at"])
    codes, teams = pd.factorize(np.concatenate([pairings["ht"], pairings["at"]]), sort=True)
    home, away = np.split(codes, 2)
    games = pairings["games"].to_numpy(float)
    x = np.exp(fit_strengths(home, away, games, pairings[["home_goals", "away_goals"]].to_numpy(float), len(teams)))
    # A team that is listed against itself still played one game only.
    played = np.bincount(home, games, len(teams)) + np.bincount(away, games * (home != away), len(teams))
    return pd.DataFrame(
        {
            "league": pairings["league"].iloc[0],
            "team": teams,
            "n_games": played.astype(np.int64),
            "attack": x[2 : 2 + len(teams)],
            "leakiness": x[2 + len(teams) :],
            "base": x[0],
            "home_advantage": x[1],
        }
    )


def team_strengths(games: DataFrame) -> DataFrame:
    """Attack and leakiness of each team, with the base rate and home advantage of its league.

    A home team is expected to score ``base * home_advantage * attack * leakiness`` goals, with its own
    attack and the opponent's leakiness, an away team the same without the home advantage. Each league is
    fitted on its own over all seasons. ``games`` has one row per game; their order does not matter.

    Scores are first added up per pairing of teams, so a league's task holds at most one row per pairing,
    however many games were played.
    """
    pairings = games.groupBy("league", "ht", "at").agg(
        F.count(F.lit(1)).alias("games"), F.sum("fthg").alias("home_goals"), F.sum("ftag").alias("away_goals")
    )
    return pairings.groupBy("league").applyInPandas(_fit_league, STRENGTHS)
