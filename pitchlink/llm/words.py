"""Columnar word splitting shared by the text operators.

A column of texts becomes one array of distinct words and one array of integer codes, so that an
operator works once per distinct word and then with whole-array arithmetic. Callers go through
:func:`slices`, which keeps the arrays of one step small however long the texts are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of text that are split at a time. One longer text is still taken whole.
SLICE_CHARS = 1_500_000
#: Rows of word counts that a task holds before it adds them up.
HELD_COUNTS = 1_000_000


@dataclass
class Words:
    """Words of a run of texts: text ``i`` has ``codes[offsets[i]:offsets[i + 1]]``, each an index
    into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def slices(texts: pa.Array, chars: int = SLICE_CHARS) -> Iterator[pa.Array]:
    """Consecutive runs of ``texts`` of about ``chars`` bytes each; nulls become empty texts."""
    texts = texts.fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + chars, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def letters_and_digits(texts: pa.Array) -> pa.Array:
    """Lower-case A-Z and turn every ASCII character that is no letter or digit into a space."""
    table = bytes(
        b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
    )
    texts = pa.concat_arrays([texts.cast(pa.large_binary())])
    _, offsets, data = texts.buffers()
    cleaned = pa.py_buffer(data.to_pybytes().translate(table) if data else b"")
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, cleaned], offset=texts.offset)


def split_words(texts: pa.Array) -> Words:
    """Split null-free texts at ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    flat, offsets = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    filled = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    if not filled.all():  # white space at either end of a text leaves an empty word there
        flat = flat.filter(pa.array(filled))
        offsets = np.concatenate([[0], np.cumsum(filled)])[offsets]
    encoded = flat.dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def sum_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (one row per word) over each text; an empty text has the sum 0."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype=np.float64)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        out[full] = np.add.reduceat(values, offsets[:-1][full], axis=0, dtype=np.float64)
    return out


def ragged_take(values: np.ndarray, offsets: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the runs ``values[offsets[p]:offsets[p + 1]]`` for each ``p`` in ``picks``.

    Returns the concatenation and the end of each picked run in it.
    """
    lengths = np.diff(offsets)[picks]
    ends = np.cumsum(lengths, dtype=np.int64)
    at = np.arange(ends[-1] if len(ends) else 0, dtype=np.int64)
    at += np.repeat(offsets[:-1][picks] - (ends - lengths), lengths)
    return values[at], ends


def count_words(
    texts: DataFrame, split: Callable[[pa.Array], Words], labels: Sequence[str] = (), once: bool = False
) -> DataFrame:
    """Occurrences ``n`` of each ``word`` in column ``text``, per value of the string ``labels``.

    ``split`` turns null-free texts into words. With ``once``, a text counts a word one time at
    most. Tasks add up their own counts first, so the shuffle carries one row per task, label and
    distinct word, however frequent the word is.
    """
    keys = [*labels, "word"]

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            start = 0
            for part in slices(batch["text"]):
                words = split(part)
                owners, codes = words.owners, words.codes.astype(np.int64)
                group, values = np.zeros(len(part), np.int64), []
                for name in labels:
                    label = batch[name].slice(start, len(part)).dictionary_encode()
                    values.append((label.dictionary, len(label.dictionary)))
                    group = group * max(1, len(label.dictionary)) + label.indices.fill_null(0).to_numpy()
                start += len(part)
                if once and len(codes):
                    pairs = np.unique(owners * len(words.distinct) + codes)
                    owners, codes = np.divmod(pairs, len(words.distinct))
                found, n = np.unique(group[owners] * max(1, len(words.distinct)) + codes, return_counts=True)
                group, codes = np.divmod(found, max(1, len(words.distinct)))
                columns = {}
                for name, (dictionary, size) in zip(reversed(labels), reversed(values)):
                    group, at = np.divmod(group, max(1, size))
                    columns[name] = dictionary.take(pa.array(at)).cast(pa.string())
                columns["word"] = words.distinct.take(pa.array(codes)).cast(pa.string())
                held.append(pa.table({name: columns[name] for name in keys} | {"n": pa.array(n, pa.int64())}))
                if sum(t.num_rows for t in held) > HELD_COUNTS:
                    held = [_added_up(held, keys)]
                    if held[0].num_rows > HELD_COUNTS // 2:
                        yield from held.pop().to_batches(max_chunksize=50_000)
        if held:
            yield from _added_up(held, keys).to_batches(max_chunksize=50_000)

    schema = ", ".join(f"{name} string" for name in keys) + ", n long"
    counted = texts.select(*labels, "text").mapInArrow(partial, schema)
    return counted.groupBy(*keys).agg(F.sum("n").alias("n"))


def _added_up(tables: list[pa.Table], keys: list[str]) -> pa.Table:
    summed = pa.concat_tables(tables).group_by(keys).aggregate([("n", "sum")])
    return summed.select([*keys, "n_sum"]).rename_columns([*keys, "n"])


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """``size`` rows at most, drawn by a hash of ``key``: the same rows on every run."""
    return rows.orderBy(F.xxhash64(key), key).limit(size)
