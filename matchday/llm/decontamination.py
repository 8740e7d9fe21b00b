"""Benchmark decontamination with suffix arrays over the training texts.

Every batch of training texts is a shard with its own suffix array, sorted by
words. All suffixes of the benchmark items are looked up in it by binary
search, which yields their verbatim matches and where they lie. Only suffixes
that can match are sorted: words foreign to the benchmark end a match, so a
position is left out if such a word comes before the shortest window that
starts with the position's word.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.sources.tables import read_table

WINDOW = 13
# A document is contaminated if at least one word in so many is hit.
ONE_WORD_IN = 20
# Benchmark text searched for in one pass over the training texts.
PASS_BYTES = 32_000_000
# Benchmark suffixes looked up at once.
LOOKUPS = 1 << 18
HITS = "n_words long, hits array<struct<doc_word:int,words:int>>, item_ids array<long>"
MATCHES = "matches array<struct<item_id:long,item_word:int,doc_word:int,words:int>>"

# Words are runs of digits, letters and all characters beyond ASCII; A-Z become a-z.
_WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


class Targets:
    """All suffixes of the benchmark items, as places in one row of numbered words.

    Each suffix is looked up by its first ``window`` words; an item with fewer
    words is looked up as a whole. Search keys are made only for the lookup.
    """

    def __init__(self, items: list[tuple[int | None, str]], window: int = WINDOW):
        self.window, self.items, self.numbers = window, [], {}
        words, sizes = array("i"), []
        for item_id, text in items:
            before = len(words)
            words.extend(self.numbers.setdefault(word, len(self.numbers) + 1) for word in split_words(text))
            if len(words) > before:
                self.items.append(item_id)
                sizes.append(len(words) - before)
        self.words, counts = np.array(words, np.int32), np.array(sizes, np.int64)
        self.begins = np.cumsum(counts) - counts
        lengths = np.minimum(counts, window)
        item, start = spread(self.begins, self.begins + counts - lengths + 1)
        self.starts, self.owners, self.lengths = start.astype(np.int32), item.astype(np.int32), lengths[item].astype(np.int32)
        self.shortest = np.full(len(self.numbers) + 1, np.iinfo(np.int32).max, np.int32)
        np.minimum.at(self.shortest, self.words[self.starts], self.lengths)

    def find_in(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The suffixes that occur among the sorted ``keys``, and the range of keys that start with each."""
        found, steps = [], np.arange(self.window)
        for at in range(0, len(self.starts), LOOKUPS):
            starts, lengths = self.starts[at : at + LOOKUPS, None], self.lengths[at : at + LOOKUPS, None]
            rows = self.words[np.minimum(starts + steps, len(self.words) - 1)]
            low = np.searchsorted(keys, _as_text(np.where(steps < lengths, rows, 0)), "left")
            high = np.searchsorted(keys, _as_text(np.where(steps < lengths, rows, 0xFFFFFFFF)), "right")
            some = np.flatnonzero(high > low)
            found.append((some + at, low[some], high[some]))
        return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.empty(0, np.int64),) * 3


def _as_text(keys: np.ndarray) -> np.ndarray:
    """Rows of numbers as byte strings, which sort in the same order."""
    return np.ascontiguousarray(keys.astype(">u4")).view(f"S{4 * keys.shape[1]}").ravel()


def spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers of the ranges from ``low`` to before ``high``, after the number of their range."""
    times = high - low
    which = np.repeat(np.arange(len(low)), times)
    return which, np.arange(len(which)) + (low - np.cumsum(times) + times)[which]


class Shard:
    """The suffix array of a batch of texts, and which benchmark suffixes occur in it."""

    def __init__(self, texts: list[str | None], targets: Targets):
        self.targets = targets
        words = [split_words(text) for text in texts]
        self.counts = np.array([len(w) for w in words], np.int64)
        # All texts' word numbers, each text followed by a zero.
        shard = np.fromiter(chain.from_iterable(
            chain(map(targets.numbers.get, w, repeat(0)), (0,)) for w in words), np.int32, self.counts.sum() + len(words))
        self.begins, self.size = np.cumsum(self.counts + 1) - self.counts - 1, len(shard)
        zeros, known = np.flatnonzero(shard == 0), np.flatnonzero(shard)
        left = zeros[np.searchsorted(zeros, known)] - known
        use = left >= targets.shortest[shard[known]]
        places, left = known[use], left[use]
        steps = np.arange(targets.window)
        keys = _as_text(np.where(steps < left[:, None], shard[np.minimum(places[:, None] + steps, self.size - 1)], 0))
        order = np.argsort(keys, kind="stable")
        self.places = places[order]
        self.found, self.low, self.high = targets.find_in(keys[order])

    def text_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.begins, places, "right") - 1

    def hits(self) -> np.ndarray:
        """Maximal runs of hit words as rows of (text, word in the text, words)."""
        edges, lengths = np.zeros(self.size + 1, np.int64), self.targets.lengths[self.found]
        for length in np.unique(lengths):
            cover = np.zeros(len(self.places) + 1, np.int64)
            np.add.at(cover, self.low[lengths == length], 1)
            np.add.at(cover, self.high[lengths == length], -1)
            first = self.places[np.cumsum(cover)[:-1] > 0]
            edges[first] += 1
            edges[first + length] -= 1
        hit = np.cumsum(edges) > 0
        turns = np.flatnonzero(np.diff(hit, prepend=False))
        first, end = turns[::2], turns[1::2]
        text = self.text_of(first)
        return np.stack([text, first - self.begins[text], end - first], axis=1)

    def items(self) -> np.ndarray:
        """Distinct rows of (text, item).

        Suffixes shared by the same items are taken together, so the work does
        not grow with the number of items times the number of places.
        """
        every = max(len(self.targets.items), 1)
        ranges, which = np.unique(self.low * (len(self.places) + 1) + self.high, return_inverse=True)
        owners = np.unique(which * every + self.targets.owners[self.found])
        owned, item = owners // every, owners % every
        codes = np.random.default_rng(5).integers(0, 1 << 64, every, np.uint64)
        sums = np.zeros(len(ranges), np.uint64)
        np.add.at(sums, owned, codes[item])
        _, one, group = np.unique(sums, return_index=True, return_inverse=True)
        which, at = spread(ranges // (len(self.places) + 1), ranges % (len(self.places) + 1))
        held = np.unique(self.text_of(self.places[at]) * max(len(one), 1) + group[which])
        text, alike = held // max(len(one), 1), one[held % max(len(one), 1)]
        which, at = spread(np.searchsorted(owned, alike, "left"), np.searchsorted(owned, alike, "right"))
        pairs = np.unique(text[which] * every + item[at])
        return np.stack([pairs // every, pairs % every], axis=1)

    def matches(self) -> np.ndarray:
        """All longest matches as rows of (text, item, word in the item, word in the text, words)."""
        which, at = spread(self.low, self.high)
        suffix, place = self.found[which], self.places[at]
        item, length = self.targets.owners[suffix], self.targets.lengths[suffix]
        item_word, text = self.targets.starts[suffix] - self.targets.begins[item], self.text_of(place)
        # Windows on one diagonal that follow each other make one longer match.
        order = np.lexsort((place, place - item_word, item))
        text, item, item_word, place, length = (x[order] for x in (text, item, item_word, place, length))
        new = np.ones(len(place), bool)
        new[1:] = (item[1:] != item[:-1]) | (text[1:] != text[:-1]) | (place[1:] != place[:-1] + 1) | (item_word[1:] != item_word[:-1] + 1)
        heads = np.flatnonzero(new)
        tails = np.flatnonzero(np.append(new[1:], True)) if len(new) else heads
        total = place[tails] + length[tails] - place[heads]
        rows = np.stack([text[heads], item[heads], item_word[heads], place[heads] - self.begins[text[heads]], total], axis=1)
        return rows[np.argsort(rows[:, 0], kind="stable")]


def _find(targets, places: bool) -> Column:
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids = pa.array(targets.value.items, pa.int64())

        def lists(rows: np.ndarray, values: pa.Array) -> pa.Array:
            """One list of values per text; rows are ordered by text."""
            return pa.ListArray.from_arrays(np.searchsorted(rows[:, 0], np.arange(len(shard.counts) + 1)).astype(np.int32), values)

        def structs(rows: np.ndarray, names: list[str], first: list[pa.Array]) -> pa.Array:
            return pa.StructArray.from_arrays(first + [pa.array(column.astype(np.int32)) for column in rows.T], names=names)

        for batch in batches:
            shard = Shard(batch.to_pylist(), targets.value)
            hits, items = shard.hits(), shard.items()
            columns = {"n_words": pa.array(shard.counts), "hits": lists(hits, structs(hits[:, 1:], ["doc_word", "words"], [])),
                       "item_ids": lists(items, ids.take(pa.array(items[:, 1])))}
            if places:
                found = shard.matches()
                columns["matches"] = lists(found, structs(found[:, 2:], ["item_id", "item_word", "doc_word", "words"], [ids.take(pa.array(found[:, 1]))]))
            yield pa.StructArray.from_arrays(list(columns.values()), names=list(columns))

    return F.arrow_udf(run, f"{HITS}, {MATCHES}" if places else HITS)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, places: bool = False) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``hits``, ``item_ids`` and ``contaminated``.

    A word is hit if it lies in a verbatim match of at least ``window`` words
    (or of a whole shorter item) with a benchmark item. ``hits`` has the runs of
    hit words and ``item_ids`` the items found. With ``places``, ``matches``
    also lists where each longest match lies in its item and in the text; text
    shared by many items is then listed for each of them. A document is
    contaminated if at least a twentieth of its words is hit.

    Columns of these names in ``docs`` are replaced, all others stay. Null texts
    have no words, items without words match nothing, repeated items count once,
    and repeated documents get the same result each. An empty benchmark leaves
    every document clean, and an empty table of documents gives no rows.

    The benchmark is searched for in passes of at most about ``PASS_BYTES`` of
    its text, so what is sent to the executors stays bounded.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").filter(F.length("text") > 0).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // PASS_BYTES) or 1
    out, found = docs, []
    for number in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        targets = docs.sparkSession.sparkContext.broadcast(Targets([tuple(r) for r in part.collect()], window))
        found.append(f"_pass_{number}")
        out = out.withColumn(found[-1], _find(targets, places)("text"))
    out = out.withColumn("n_words", F.col(f"{found[0]}.n_words"))
    for name in ["hits", "item_ids"] + ["matches"] * places:
        out = out.withColumn(name, F.concat(*[F.col(f"{one}.{name}") for one in found]))
    hit = F.flatten(F.transform("hits", lambda h: F.sequence(h["doc_word"], h["doc_word"] + h["words"] - 1)))
    out = out.drop(*found).withColumn("n_hit", F.size(F.array_distinct(hit)).cast("long"))
    return out.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * ONE_WORD_IN >= F.col("n_words")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents of ``docs`` that are not contaminated, with their own columns."""
    marked = benchmark_matches(docs.select(F.struct("*").alias("doc"), "text"), benchmark)
    return marked.filter(~F.col("contaminated")).select("doc.*")


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` of every document."""
    ids = F.array_sort(F.array_distinct(F.array_compact("item_ids").cast("array<string>")))
    return benchmark_matches(docs.select("doc_id", "text"), benchmark).withColumn("ids", ids).select(
        "doc_id", "n_words", "n_hit", F.size("ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("ids", ","), 256).alias("items_sha256"), "contaminated")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Contamination of all documents by all benchmark items."""
    return contamination_report(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
