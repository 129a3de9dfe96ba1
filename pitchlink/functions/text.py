"""Column expressions that turn names and club names into match keys.

All of these run inside the JVM as ordinary Spark expressions, so they stay within whole-stage
code generation and apply to whole tables. A NULL input gives a NULL output.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Literal replacements, applied in order, case-sensitive, anywhere in the text.
# Name noise in the roster: drop a " Jr" suffix, drop hyphens, write the letter eth as d.
NAME_NOISE_RULES = ((" Jr", ""), ("-", ""), ("ð", "d"))
# Roster club spelling to the shared spelling.
CLUB_RULES = (("Utd", "United"), ("FC ", ""), ("Bayern München", "Bayern Munich"))
# Event team spelling to the shared spelling.
TEAM_RULES = (("Utd", "United"), ("FC ", ""), ("Tottenham", "Tottenham Hotspur"))


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


@lru_cache(maxsize=1)
def accent_fold_table() -> tuple[str, str]:
    """Characters to fold, and the base letter of each, as two aligned strings.

    A character named ``X WITH ...`` folds to the character named ``X``, if there is one. So é, ø and
    ł fold, while ß, æ, ð and combining marks stay, and so does ``R WITHOUT HANDLE``.
    """
    by_name = {name: char for char in map(chr, range(sys.maxunicode + 1)) if (name := unicodedata.name(char, None))}
    plain = {char: by_name.get(name.partition(" WITH ")[0], char) for name, char in by_name.items()}
    folded = [char for char, base in plain.items() if base != char]
    return "".join(folded), "".join(plain[char] for char in folded)


def fold_accents(c: ColumnOrName) -> Column:
    """Replace each accented character by its base letter, by the rule of :func:`accent_fold_table`."""
    src, dst = accent_fold_table()
    return F.translate(_col(c), src, dst)


def replace_literals(c: ColumnOrName, rules: Iterable[tuple[str, str]]) -> Column:
    """Apply literal ``(old, new)`` replacements in order; each rule replaces every occurrence."""
    out = _col(c)
    for old, new in rules:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def strip_name_noise(c: ColumnOrName) -> Column:
    return replace_literals(c, NAME_NOISE_RULES)


def canonical_club(c: ColumnOrName) -> Column:
    """Roster club spelling normalised to the shared spelling."""
    return replace_literals(c, CLUB_RULES)


def canonical_team(c: ColumnOrName) -> Column:
    """Event team spelling normalised to the shared spelling."""
    return replace_literals(c, TEAM_RULES)


def surname_key(c: ColumnOrName) -> Column:
    """Everything after the first space; the whole text if it has no space.

    ``instr`` is 0 when there is no space, so the substring then starts at position 1.
    """
    c = _col(c)
    return F.substr(c, F.instr(c, " ") + 1)


def initial_key(c: ColumnOrName) -> Column:
    """First character, a dot, then everything from the first space on; unchanged without a space.

    ``mats sorlie`` gives ``m. sorlie``. No trimming: a leading space gives ``" . ab"``.
    """
    c = _col(c)
    pos = F.instr(c, " ")
    return F.when(pos > 0, F.concat(F.substring(c, 1, 1), F.lit("."), F.substr(c, pos))).otherwise(c)


def roster_name_key(c: ColumnOrName) -> Column:
    """Roster display name to its match key: strip noise, fold accents, lower-case."""
    return normalize(c, strip_name_noise, fold_accents, F.lower)


def roster_surname_key(name_key: ColumnOrName) -> Column:
    """Surname key from an already prepared roster name.

    The noise rules run again after lower-casing, so a capital Ð, which lower-cases to ð, becomes
    d here while staying ð in the name key.
    """
    return F.lower(fold_accents(surname_key(strip_name_noise(name_key))))


def normalize(c: ColumnOrName, *steps: Callable[[Column], Column]) -> Column:
    """Compose normalisation steps, each ``Column -> Column``, left to right.

    Steps may be built-in expressions or user functions such as a ``pandas_udf``; for example
    ``normalize("name", strip_name_noise, fold_accents, F.lower)``.
    """
    out = _col(c)
    for step in steps:
        out = step(out)
    return out


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` as a double; NULL when ``den`` is zero or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))



# Money as the roster writes it: a euro sign, a decimal number, then M (millions), K (thousands)
# or nothing.
MONEY_PATTERN = r"^€([0-9]+(?:\.[0-9]+)?)([MK]?)$"


def money_eur(c: ColumnOrName) -> Column:
    """Money text such as ``€110.5M``, ``€500K`` or ``€0`` as whole euros (bigint); NULL for NULL
    or any other text."""
    text = _col(c)
    number = F.regexp_extract(text, MONEY_PATTERN, 1)
    unit = F.regexp_extract(text, MONEY_PATTERN, 2)
    scale = F.when(unit == "M", F.lit(1_000_000)).when(unit == "K", F.lit(1_000)).otherwise(F.lit(1))
    amount = F.round(number.try_cast("decimal(20,6)") * scale)
    return F.when(text.rlike(MONEY_PATTERN), amount.cast("bigint"))
