"""Find passages of benchmark items in documents.

The search is Wu and Manber's multi-pattern search over words instead of characters. A table keyed
by the last two words under the search window tells how far the window may move without missing an
item, which is nearly always its whole length. Where it may not move, those two words select a
bucket of item passages, and comparing words confirms an occurrence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlink.llm.words import letters_and_digits, slices, split_words
from pitchlink.sources.store import TableStore

WINDOW = 13
#: Item words in one search table. A larger benchmark is searched in several passes.
TABLE_WORDS = 200_000
FOUND = "struct<n_words:long,spans:array<struct<start:int,end:int>>,items:array<string>>"
FOUND_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ("items", pa.list_(pa.string())),
    ]
)


class _Patterns:
    """Search tables for the passages of one length."""

    def __init__(self, length: int):
        self.length, self.block = length, min(2, length)
        self.shift: dict[int, int] = {}
        self.buckets: dict[int, list[tuple[int, int]]] = {}


class PassageSearch:
    """Finds every run of ``window`` consecutive words of an item in texts.

    An item with fewer words than ``window`` is searched as a whole; one without words never occurs.
    """

    def __init__(self, items: Iterable[tuple[str, list[str]]], window: int = WINDOW):
        self.names: list[str] = []
        self.items: list[list[int]] = []
        self.vocabulary: dict[str, int] = {}
        groups: dict[int, _Patterns] = {}
        for name, words in items:
            if not words:
                continue
            ids = [self.vocabulary.setdefault(word, len(self.vocabulary) + 1) for word in words]
            length = min(window, len(ids))
            group = groups.setdefault(length, _Patterns(length))
            for start in range(len(ids) - length + 1):
                self._post(group, ids, start)
            self.names.append(name)
            self.items.append(ids)
        self.groups = list(groups.values())

    def _post(self, group: _Patterns, ids: list[int], start: int) -> None:
        """Enter the passage of the next item that begins at word ``start``."""
        last = start + group.length - 1
        for end in range(start + group.block - 1, last + 1):
            key = self._key(ids, end, group.block)
            group.shift[key] = min(last - end, group.shift.get(key, group.length))
        group.buckets.setdefault(self._key(ids, last, group.block), []).append((len(self.items), start))

    @staticmethod
    def _key(ids: list[int], end: int, block: int) -> int:
        return ids[end] if block == 1 else ids[end - 1] << 32 | ids[end]

    def search(self, ids: list[int]) -> tuple[list[tuple[int, int]], set[int]]:
        """Merged word spans ``(start, end)`` that occur in an item, and the items' numbers."""
        spans: list[tuple[int, int]] = []
        found: set[int] = set()
        for group in self.groups:
            length, block, shift = group.length, group.block, group.shift
            furthest = length - block + 1
            end = length - 1
            while end < len(ids):
                key = self._key(ids, end, block)
                if step := shift.get(key, furthest):
                    end += step
                    continue
                start = end - length + 1
                under = ids[start : end + 1]
                hits = [i for i, at in group.buckets[key] if self.items[i][at : at + length] == under]
                if hits:
                    spans.append((start, end + 1))
                    found.update(hits)
                end += 1
        merged: list[tuple[int, int]] = []
        for start, end in sorted(spans):
            if merged and start <= merged[-1][1]:
                merged[-1] = merged[-1][0], max(end, merged[-1][1])
            else:
                merged.append((start, end))
        return merged, found

    def search_texts(self, texts: pa.Array) -> pa.Array:
        """A value of type ``FOUND_TYPE`` for each text."""
        rows = []
        for part in slices(texts):
            words = split_words(letters_and_digits(part))
            known = np.array([self.vocabulary.get(w, 0) for w in words.distinct.to_pylist()] or [0])
            ids, offsets = known[words.codes], words.offsets
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                spans, found = self.search(ids[start:end].tolist())
                rows.append(
                    {
                        "n_words": end - start,
                        "spans": [{"start": s, "end": e} for s, e in spans],
                        "items": sorted({self.names[i] for i in found}),
                    }
                )
        return pa.array(rows, FOUND_TYPE)


def _tables(items: DataFrame, item_id: str, text: str) -> Iterator[PassageSearch]:
    """Search tables of at most ``TABLE_WORDS`` item words each (one longer item makes its own)."""
    rows = items.select(F.col(item_id).cast("string"), F.coalesce(F.col(text), F.lit(""))).toLocalIterator()
    held: list[tuple[str, list[str]]] = []
    size = 0
    for name, value in rows:
        words = letters_and_digits(pa.array([value], pa.string()))[0].as_py().split(" ")
        words = [word for word in words if word]
        if held and size + len(words) > TABLE_WORDS:
            yield PassageSearch(held)
            held, size = [], 0
        held.append((name or "", words))
        size += len(words)
    yield PassageSearch(held)


def _scan(search: Broadcast, text: Column) -> Column:
    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        return search.value.search_texts(texts)

    return scan(text)


def find_benchmark_passages(
    spark: SparkSession,
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Add a struct column ``found``: the text's word count, the word spans that occur in the
    benchmark and the ids of the items they occur in.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Null
    texts have no words; an empty benchmark, or items that are null or without words, find nothing.
    Repeated items count once, a null ``item_id`` counts as the empty one. Rows and other columns
    stay as they are. A benchmark too large for one search table takes several passes, with the
    documents stored in between.
    """
    store, passes = None, 0
    tables = _tables(benchmark, item_id, item_text)
    table = next(tables)
    while table is not None:
        found = _scan(spark.sparkContext.broadcast(table), docs[text])
        if store is not None:
            earlier = F.col("found")
            found = F.struct(
                found["n_words"].alias("n_words"),
                F.concat(earlier["spans"], found["spans"]).alias("spans"),
                F.array_union(earlier["items"], found["items"]).alias("items"),
            )
        docs = docs.withColumn("found", found)
        table = next(tables, None)
        if table is not None:
            store, passes = store or TableStore.for_run(spark), passes + 1
            docs = store.save(docs, f"searched_{passes}")
    return docs


def contamination(docs: DataFrame) -> DataFrame:
    """Turn ``found`` into ``n_words``, ``n_hit`` (words inside an occurring passage), ``items``
    (sorted) and ``contaminated``: at least one word in twenty was hit."""
    positions = F.flatten(F.transform("found.spans", lambda s: F.sequence(s["start"], s["end"] - 1)))
    n_hit = F.when(F.size("found.spans") == 0, 0).otherwise(F.size(F.array_distinct(positions))).cast("long")
    return (
        docs.withColumn("n_words", F.col("found.n_words"))
        .withColumn("n_hit", n_hit)
        .withColumn("items", F.array_sort("found.items"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
        .drop("found")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Keep the documents that are not contaminated, with all their columns unchanged, whatever their names.

    Null, empty and repeated texts are kept like any other without a passage.
    """
    whole = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), docs[text].alias("text"))
    found = contamination(find_benchmark_passages(spark, whole, benchmark))
    return found.where(~F.col("contaminated")).select("doc.*")
