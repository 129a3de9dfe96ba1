"""Join rows whose texts differ by a few letters, without comparing all pairs.

Two texts that are ``n`` edits apart become equal once each has lost up to ``n`` letters. So every text
is posted under each form of itself with up to ``n`` letters deleted, and texts that are near each other
meet by equality. Only the start of a text is used for these forms, which bounds their number; the
edits between the whole texts then decide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters of a text that its forms are made from: at two edits, 79 forms at most.
FORM_LETTERS = 12


def _one_letter_less(text: Column) -> Column:
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))


def deletion_forms(text: Column, edits: int = 2) -> Column:
    """The first letters of ``text`` with up to ``edits`` of them deleted, as an array without repeats."""
    forms = latest = F.array(F.substring(text, 1, FORM_LETTERS))
    for _ in range(edits):
        latest = F.array_distinct(F.flatten(F.transform(latest, _one_letter_less)))
        forms = F.concat(forms, latest)
    return F.array_distinct(forms)


def near_pairs(
    left: DataFrame, right: DataFrame, on: Sequence[str], left_text: str, right_text: str, edits: int = 2
) -> DataFrame:
    """Rows of both sides that are equal in ``on`` and whose texts are at most ``edits`` edits apart.

    An edit inserts, deletes or replaces one character. Returns each distinct pair of rows once, with its
    number of ``edits``. Nulls are near nothing. Apart from ``on``, the sides share no column name.
    """
    form = "__form"
    posted = [
        side.withColumn(form, F.explode(deletion_forms(F.col(text), edits)))
        for side, text in ((left, left_text), (right, right_text))
    ]
    apart = F.levenshtein(F.col(left_text), F.col(right_text), edits)
    # Forms take many times the room that Spark expects, too much to send one side to every executor.
    met = posted[0].hint("merge").join(posted[1], [*on, form]).withColumn("edits", apart).where(F.col("edits") >= 0)
    return met.drop(form).distinct()
