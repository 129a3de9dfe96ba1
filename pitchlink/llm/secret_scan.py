"""Find secrets in texts: credentials in assignments, access keys, long hexadecimal strings and
vendor tokens that carry a checksum.

One Aho-Corasick pass over a text finds the keywords that every match begins with; a regular
expression, anchored there, then runs only at those places. Hexadecimal strings have no keyword,
so every 32nd character is probed instead: a run of 32 or more holds exactly one such character
for each 32. Vendor tokens count only if the checksum in their last characters is right.
"""

from __future__ import annotations

import re
import zlib

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of spans, in the order in which spans with one start are listed.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "github", "npm")
SPANS = "array<struct<kind:string,start:int,end:int>>"
HEX_LENGTH = 32

ASSIGN = re.compile(
    r"""(?ia:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
GITHUB = re.compile(r"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
NPM = re.compile(r"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
HEX = re.compile(r"[0-9a-f]+")

#: The lower-case beginnings of matches and the kind that each may start.
KEYWORDS = {
    **dict.fromkeys(("password", "passwd", "secret", "token", "apikey", "api_key"), "assign"),
    "akia": "access",
    **dict.fromkeys(("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), "github"),
    "npm_": "npm",
}
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
ASCII_LOWER = {upper: upper + 32 for upper in range(65, 91)}


def checksum(body: str) -> str:
    """CRC-32 of a vendor token's body as six base-62 digits."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def _long_enough(match: re.Match) -> bool:
    return len(match[1]) >= 8


def _has_checksum(match: re.Match) -> bool:
    return checksum(match[1]) == match[2]


RULES = {
    "assign": (ASSIGN, _long_enough),
    "access": (ACCESS, lambda match: len(match[0]) >= 16),
    "github": (GITHUB, _has_checksum),
    "npm": (NPM, _has_checksum),
}


def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        automaton.add_word(word, (kind, len(word) - 1))
    automaton.make_automaton()
    return automaton


def _hex_spans(text: str) -> list[tuple[str, int, int]]:
    spans, done = [], 0
    for probe in HEX.finditer(text[HEX_LENGTH - 1 :: HEX_LENGTH]):
        for step in range(probe.start(), probe.end()):
            at = HEX_LENGTH - 1 + step * HEX_LENGTH
            if at < done:
                continue
            start = at
            while start and text[start - 1] in "0123456789abcdef":
                start -= 1
            done = HEX.match(text, at).end()
            if done - start >= HEX_LENGTH:
                spans.append(("hex", start, done))
    return spans


def secret_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of each secret, by start and then kind; offsets in code points.

    Matches of one kind do not overlap: the leftmost is taken, and one that is then rejected as
    too short or for its checksum still uses up its characters.
    """
    lower = text.lower()
    if len(lower) != len(text):  # a few capitals become two characters
        lower = text.translate(ASCII_LOWER)
    starts: dict[str, list[int]] = {}
    for end, (kind, back) in automaton.iter(lower):
        starts.setdefault(kind, []).append(end - back)
    spans = _hex_spans(text)
    for kind, places in starts.items():
        pattern, accepted = RULES[kind]
        done = 0
        for start in sorted(places):
            if start >= done and (match := pattern.match(text, start)):
                done = match.end()
                if accepted(match):
                    spans.append((kind, start, done))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def find_secrets(text: Column) -> Column:
    """The secrets of each text as an array of ``(kind, start, end)``; null and empty texts have none."""

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        automaton = keyword_automaton()
        found = [
            [{"kind": k, "start": s, "end": e} for k, s, e in secret_spans(t.as_py() or "", automaton)] for t in texts
        ]
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return scan(text)


def redact_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace each secret in column ``text`` by ``mask``; overlapping secrets become one mask.

    All rows and columns stay, and texts without secrets, null ones among them, are unchanged.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        automaton = keyword_automaton()

        def clean(value: str | None) -> str | None:
            spans = secret_spans(value, automaton) if value else []
            if not spans:
                return value
            kept, done = [], 0
            for _, start, end in spans:
                if start >= done:
                    kept += [value[done:start], mask]
                done = max(done, end)
            return "".join([*kept, value[done:]])

        return pa.array([clean(t.as_py()) for t in texts], pa.string())

    return docs.withColumn(text, redact(docs[text]))
