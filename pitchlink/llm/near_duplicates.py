"""Group near-duplicate texts by order MinHash and banded alignment.

Texts are sequences of words. A sketch takes the two word runs with the smallest hashes and keeps them
in the order of the text, so two texts share it when they agree on those runs and on their order, which
follows edit similarity rather than overlap alone. Some sketches take runs of five words and others of
three, of which more survive scattered edits; a short text has so few that one run makes a sketch. Repeated runs are told apart
by the number of their occurrence. Texts that share any of several sketches are candidates, and an
alignment of their words, limited to the band that the required similarity allows, decides.
"""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlink.llm.words import Words, letters_and_digits, ragged_take, slices, split_words, sum_by_text
from pitchlink.operators.components import connected_components
from pitchlink.sources.store import TableStore

#: Texts are near duplicates if at most one word in five has to be edited to make them equal.
SIMILARITY = 0.8
#: Words in the runs of each sketch.
RUN_WORDS = (5,) * 4 + (3,) * 18
SKETCHES = len(RUN_WORDS)
#: Texts with fewer words than this have one run in the sketch. The limits differ, so that two similar texts
#: of different lengths are on the same side of most of them.
ONE_RUN = np.random.default_rng(0).permutation(np.geomspace(24, 64, SKETCHES).astype(np.int64))
#: Shorter texts must be equal to be similar.
SHORTEST = 5
#: Words of the texts that are compared with each other in one piece, about.
BLOCK_WORDS = 200_000
#: Size of the bitmap that keeps texts without any candidate from being moved.
FILTER_BITS = 1 << 24
MIXER = np.uint64(0x9E3779B97F4A7C15)
SEEDS = np.arange(1, SKETCHES + 1, dtype=np.uint64) * MIXER
SKETCH_TYPE = pa.struct([("words", pa.int32()), ("fingerprint", pa.binary()), ("sketches", pa.list_(pa.int64()))])


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * MIXER
    return values ^ (values >> np.uint64(29))


def _split(texts: pa.Array) -> Words:
    return split_words(letters_and_digits(texts))


def _runs(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the run of ``size`` words at each place that has room for one, and where each text's runs begin.

    Runs are labelled with their occurrence in the text. A text shorter than a run has none.
    """
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    owners = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(first[-1]) - first[owners] + offsets[owners]
    runs = np.zeros(len(at), np.uint64)
    for step in range(size):
        runs = _mix(runs + words[at + step])
    marked = runs ^ _mix(owners.astype(np.uint64))
    order = np.argsort(marked, kind="stable")
    ranked = marked[order]
    begins = np.concatenate([[True], ranked[1:] != ranked[:-1]])[: len(ranked)]
    place = np.arange(len(ranked))
    occurrence = np.zeros(len(runs), np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(begins, place, 0))
    return _mix(runs + occurrence), first


def _smallest_runs(runs: np.ndarray, first: np.ndarray, texts: np.ndarray, k: int, many: int) -> list[np.ndarray]:
    """Places of the ``many`` runs of each text that come first in the ``k``-th order of hashes."""
    bits = np.uint64(max(24, int(len(runs)).bit_length()))
    largest = np.iinfo(np.uint64).max
    marked = np.full(len(runs) + 1, largest)  # so that the last span may end at the end
    marked[:-1] = (_mix(runs + SEEDS[k]) >> bits << bits) | np.arange(len(runs), dtype=np.uint64)
    spans = np.column_stack([first[texts], first[texts + 1]]).ravel()
    found = []
    for _ in range(many if len(texts) else 0):
        least = np.minimum.reduceat(marked, spans)[::2] & ((np.uint64(1) << bits) - np.uint64(1))
        found.append(least.astype(np.int64))
        marked[found[-1]] = largest
    return found or [np.zeros(0, np.int64)] * many


def sketch_texts(texts: pa.Array) -> pa.Array:
    """Word count, fingerprint of the word sequence and order MinHash sketches of each text.

    Texts with fewer than ``SHORTEST`` words have no sketches; only equal texts match them.
    """
    out = []
    for part in slices(texts):
        split = _split(part)
        hashes = pd.util.hash_array(np.array(split.distinct.to_pylist() or [""], dtype=object), categorize=False)
        words, offsets, counts = hashes[split.codes], split.offsets, split.counts
        by_size = {size: _runs(words, offsets, size) for size in set(RUN_WORDS)}
        # The runs of short texts once more by themselves, as most sketches look at them alone.
        brief = np.flatnonzero((counts >= SHORTEST) & (counts < ONE_RUN.max()))
        own, ends = ragged_take(*by_size[min(RUN_WORDS)], brief)
        bounds = np.append(0, ends)
        found = np.zeros((len(part), SKETCHES), np.int64)
        for k, size in enumerate(RUN_WORDS):
            single = np.flatnonzero(counts[brief] < ONE_RUN[k])
            (least,) = _smallest_runs(own, bounds, single, k, 1)
            found[brief[single], k] = _mix(own[least] + SEEDS[k]).view(np.int64)
            runs, first = by_size[size]
            double = np.flatnonzero(counts >= ONE_RUN[k])
            one, two = _smallest_runs(runs, first, double, k, 2)
            early, late = runs[np.minimum(one, two)], runs[np.maximum(one, two)]
            found[double, k] = _mix(_mix(early + np.uint64(k)) + late).view(np.int64)
        for i, row in enumerate(found.tolist()):
            fingerprint = hashlib.blake2b(words[offsets[i] : offsets[i + 1]].tobytes(), digest_size=16).digest()
            sketches = row if counts[i] >= SHORTEST else []
            out.append({"words": int(counts[i]), "fingerprint": fingerprint, "sketches": sketches})
    return pa.array(out, SKETCH_TYPE)


def similar(one: list[int], two: list[int], similarity: float = SIMILARITY) -> bool:
    """Whether the edit distance of two word sequences is at most ``1 - similarity`` of the longer one.

    For each number of edits, the alignment keeps how far it gets on each diagonal of the band.
    """
    longer = max(len(one), len(two))
    allowed = int(longer * (1 - similarity) + 1e-9)
    if abs(len(one) - len(two)) > allowed or longer - (Counter(one) & Counter(two)).total() > allowed:
        return False
    goal, n, m = len(two) - len(one), len(one), len(two)
    reach = {0: 0}
    for edits in range(allowed + 1):
        if edits:
            before = reach
            reach = {}
            for d in range(-edits, edits + 1):
                if abs(goal - d) > allowed - edits:
                    continue  # the rest of the edits would not lead back to the end
                far = max(before.get(d, -2) + 1, before.get(d - 1, -2), before.get(d + 1, -2) + 1)
                if far >= 0:
                    reach[d] = min(far, n, m - d)
        for d, i in reach.items():
            while i < n and i + d < m and one[i] == two[i + d]:
                i += 1
            reach[d] = i
        if reach.get(goal, -1) >= n:
            return True
    return False


def _aligned(one: pa.Array, two: pa.Array) -> pa.Array:
    out = []
    for a, b in zip(one, two):
        split = _split(pa.array([a.as_py(), b.as_py()], pa.string()))
        codes, middle = split.codes.tolist(), split.offsets[1]
        out.append(similar(codes[:middle], codes[middle:]))
    return pa.array(out, pa.bool_())


def _nearest(shared: DataFrame) -> DataFrame:
    """Pairs ``(row, other)``: each text with the one it is most likely to be grouped with.

    Of each sketch's texts, the one whose sketches are the most widespread stands for them, as the
    original of many copies does. A text meets the one that stands for most of its sketches.
    """
    spread = shared.groupBy("row").agg(F.sum(F.ceil(F.log2("n"))).alias("spread"))
    central = shared.join(spread, "row").groupBy("sketch").agg(F.max(F.struct("spread", "row"))["row"].alias("other"))
    met = shared.join(central, "sketch").where("row != other").groupBy("row", "other").agg(F.count("*").alias("n"))
    return met.groupBy("row").agg(F.max(F.struct("n", "other"))["other"].alias("other"))


def _links_between_groups(members: pa.Table) -> pa.Table:
    """Similar texts of different groups among those that share a sketch, one link for each two groups.

    Where the texts are of two blocks, only pairs across them are compared. A pair that shares several
    sketches is left to the first. Similar texts have most words in common, so they share one of the few
    words that are the rarest here in each: only such pairs are looked at, and aligned if enough words agree.
    """
    split = _split(members["value"].combine_chunks())
    rows, blocks = members["row"].to_numpy(), members["block"].to_numpy()
    labels = np.unique(members["group"].to_numpy(), return_inverse=True)[1]
    sketches = members["sketches"].combine_chunks().flatten().to_numpy().reshape(-1, SKETCHES)
    here = int((sketches[0] == members["sketch"][0].as_py()).argmax())
    across = blocks.min() < blocks.max()
    counts, owners, offsets = split.counts, split.owners, split.offsets
    allowed = (counts * (1 - SIMILARITY) + 1e-9).astype(np.int64)

    # The second "the" of a text is another token than the first, so that common tokens count common words.
    codes = split.codes.astype(np.int64)
    order = np.lexsort((codes, owners))
    place = np.arange(len(order))
    begins = np.append(True, (np.diff(codes[order]) != 0) | (np.diff(owners[order]) != 0))
    occurrence = place - np.maximum.accumulate(np.where(begins, place, 0))
    marked = codes[order] * (int(occurrence.max()) + 1) + occurrence
    _, tokens, spread = np.unique(marked, return_inverse=True, return_counts=True)
    tokens = tokens[np.lexsort((tokens, spread[tokens], owners))]
    rare = place - offsets[owners] <= allowed[owners]
    by_token = np.argsort(tokens[rare], kind="stable")
    holders = owners[rare][by_token]
    bounds = np.searchsorted(tokens[rare][by_token], np.arange(len(spread) + 1))

    links: list[tuple[int, int]] = []
    common = np.zeros(len(spread), bool)
    for i in range(len(rows)):
        own = tokens[offsets[i] : offsets[i + 1]]
        met = np.unique(ragged_take(holders, bounds, own[: allowed[i] + 1])[0])
        met = met[(met > i) & (labels[met] != labels[i])]
        if across:
            met = met[blocks[met] != blocks[i]]
        met = met[np.abs(counts[met] - counts[i]) <= np.maximum(allowed[met], allowed[i])]
        met = met[(sketches[met] == sketches[i]).argmax(axis=1) == here]
        if not len(met):
            continue
        common[own] = True
        held, ends = ragged_take(tokens, offsets, met)
        differing = np.maximum(counts[met], counts[i]) - sum_by_text(common[held], np.append(0, ends))
        common[own] = False
        for at in np.argsort(differing, kind="stable"):
            j = met[at]
            if differing[at] > max(allowed[i], allowed[j]):
                break
            one, two = (codes[offsets[k] : offsets[k + 1]].tolist() for k in (i, j))
            if labels[i] != labels[j] and similar(one, two):
                links.append((rows[i], rows[j]))
                labels[labels == labels[j]] = labels[i]
    return pa.table({name: pa.array([link[k] for link in links], pa.int64()) for k, name in enumerate(("row", "other"))})


def _remaining_links(shared: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between the ``groups`` that still share a sketch, from all pairs of their texts.

    The texts of a sketch are dealt into blocks of bounded size, and each two blocks are one piece of
    work, so that a widespread sketch is spread over many tasks.
    """
    grouped = shared.join(groups.withColumnRenamed("node", "row"), "row", "left")
    grouped = grouped.select("sketch", "row", "words", F.coalesce("component", "row").alias("group"))
    sizes = F.ceil(F.sum("words") / BLOCK_WORDS).cast("int").alias("blocks")
    mixed = grouped.groupBy("sketch").agg(F.min("group").alias("least"), F.max("group").alias("most"), sizes)
    members = grouped.join(mixed.where("least < most").select("sketch", "blocks"), "sketch")
    members = members.withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with")
    members = members.select("sketch", "row", "group", "block", others)
    members = members.withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")}).drop("with")
    pieces = members.join(texts, "row").groupBy("sketch", "low", "high")
    return pieces.applyInArrow(_links_between_groups, "row long, other long")


def _likely_in(rows: DataFrame, needed: DataFrame) -> DataFrame:
    """Drop most of the rows that ``needed`` does not list, by a bitmap of fixed size, before a join moves them."""
    place = F.pmod(F.xxhash64("row"), F.lit(FILTER_BITS)) + 1
    marked = needed.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
    bits = np.zeros(FILTER_BITS, np.uint8)
    for bucket, bitmap in marked.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place"))).collect():
        part = np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little")
        bits[(bucket - 1) * len(part) : bucket * len(part)] = part
    shared = rows.sparkSession.sparkContext.broadcast(np.packbits(bits))

    @F.arrow_udf("boolean")
    def listed(places: pa.Array) -> pa.Array:
        at = places.to_numpy() - 1
        return pa.array((shared.value[at >> 3] >> (7 - (at & 7)) & 1).astype(bool))

    return rows.where(listed(place))


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    aligned = F.arrow_udf(_aligned, "boolean")
    one = texts.select("row", F.col("value").alias("one"))
    two = texts.select(F.col("row").alias("other"), F.col("value").alias("two"))
    return pairs.join(one, "row").join(two, "other").where(aligned("one", "two")).select("row", "other")


def group_near_duplicates(spark: SparkSession, docs: DataFrame, text: str = "text") -> DataFrame:
    """Number the rows of ``docs`` and give each its group: columns ``doc`` (the row as a struct),
    ``row`` and ``group``, the smallest row number of the group.

    Words are compared with A-Z lower-cased and without ASCII punctuation. Texts with equal words are
    always in one group; null, empty and wordless texts are all equal. Groups are closed: texts that
    are each similar to a third one share its group. Rows may repeat and may have any other columns.

    Two similar texts are found if they share a sketch. Those that have four fifths of their five-word runs
    in common nearly always do, and so do nine in ten of those with edits scattered up to the limit of
    ``SIMILARITY``.

    Each text is first aligned with one other that shares a sketch. All other pairs that share one are
    then compared where they could still join two groups, so a large group of copies costs about one
    alignment per text.
    """
    store = TableStore.for_run(spark)
    sketch = F.arrow_udf(sketch_texts, "struct<words:int,fingerprint:binary,sketches:array<long>>")
    whole = F.struct(*(docs[c] for c in docs.columns))
    numbered = docs.select(whole.alias("doc"), F.coalesce(docs[text], F.lit("")).alias("value"))
    numbered = numbered.withColumn("row", F.monotonically_increasing_id())
    rows = store.save(numbered.select("doc", "row", sketch("value").alias("sketch")), "rows")

    prints = rows.select("row", F.col("sketch.fingerprint").alias("fingerprint"))
    firsts = prints.groupBy("fingerprint").agg(F.min("row").alias("first"))
    unique = rows.select("row", "sketch.words", "sketch.sketches").where(F.size("sketches") > 0)
    unique = unique.join(firsts.select(F.col("first").alias("row")), "row", "left_semi")
    posted = unique.select("row", "words", F.explode("sketches").alias("sketch"))
    sizes = posted.groupBy("sketch").agg(F.count("*").alias("n")).where("n > 1")
    shared = store.save(posted.join(sizes, "sketch"), "shared")
    needed = store.save(shared.select("row").distinct(), "needed")
    texts = _likely_in(rows.select("row", F.col("doc")[text].alias("value"), "sketch.sketches"), needed)
    texts = store.save(texts.join(needed, "row", "left_semi"), "texts")

    links = store.save(_confirmed(_nearest(shared), texts), "links")
    groups = store.save(connected_components(links, "row", "other", store, "first_groups"), "first_group")
    more = _remaining_links(shared, groups, texts)
    groups = connected_components(links.union(more), "row", "other", store, "groups")

    found = firsts.join(groups, F.col("first") == F.col("node"), "left")
    found = found.select("fingerprint", F.coalesce("component", "first").alias("group"))
    printed = rows.select("doc", "row", F.col("sketch.fingerprint").alias("fingerprint"))
    return printed.join(found, "fingerprint").drop("fingerprint")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, text: str = "text") -> DataFrame:
    """Keep the first row of each group of near duplicates, with its columns unchanged."""
    return group_near_duplicates(spark, docs, text).where(F.col("row") == F.col("group")).select("doc.*")
