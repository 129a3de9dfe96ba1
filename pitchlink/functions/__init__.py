"""Column expressions for name and club normalisation."""

from pitchlink.functions.text import (
    CLUB_RULES,
    NAME_NOISE_RULES,
    TEAM_RULES,
    accent_fold_table,
    canonical_club,
    canonical_team,
    fold_accents,
    initial_key,
    normalize,
    ratio,
    replace_literals,
    roster_name_key,
    roster_surname_key,
    strip_name_noise,
    surname_key,
)

__all__ = [
    "CLUB_RULES",
    "NAME_NOISE_RULES",
    "TEAM_RULES",
    "accent_fold_table",
    "canonical_club",
    "canonical_team",
    "fold_accents",
    "initial_key",
    "normalize",
    "ratio",
    "replace_literals",
    "roster_name_key",
    "roster_surname_key",
    "strip_name_noise",
    "surname_key",
]
