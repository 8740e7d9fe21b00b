"""Removal of long repeated substrings with a family of sorted arrays of sampled suffixes.

A string of ``length`` bytes is found again through the lowest-hashed ``KEY``
bytes inside it: equal strings have that key in the same place. So the suffix
arrays need no entry for every byte. One entry stands for neighbouring strings
with the same key, and entries are ordered by the key's hash instead of its
letters, since only equal keys have to meet.

:class:`SuffixLevels` keeps the arrays as a logarithmic family. Each new batch
gets its own array, is merge-scanned against the existing ones for keys seen
before, and arrays of equal size are merged into one of the next size. Strings
with a key seen twice are then compared whole, at every byte offset.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.common import Scratch
from matchday.sources.tables import read_table

LENGTH, KEY, BATCHES = 400, 100, 4
# Window starts hashed at once; longer texts are taken in overlapping blocks.
BLOCK = 1 << 20
# Different texts of one key in a chunk; every two chunks of a key meet in a task.
CHUNK = 20_000

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(11).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
ENTRIES = "array<struct<key:long,whole:long,start:int,strings:int>>"


class RollingHash:
    """Hashes of any substring of a byte string, from prefix sums modulo 2**64."""

    _up = _down = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(data) + 1 > len(RollingHash._up):
            size = max(1 << 16, 1 << len(data).bit_length())
            for name, base in (("_up", _BASE), ("_down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(RollingHash, name, np.cumprod(steps, dtype=np.uint64))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * self._up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._mix((self.sums[ends] - self.sums[starts]) * self._down[starts])

    def all_of(self, size: int) -> np.ndarray:
        """Hashes of the substrings of ``size`` bytes from every start."""
        raw = self.sums[size:] - self.sums[:-size]
        return self._mix(raw * self._down[: len(raw)])

    @staticmethod
    def _mix(raw: np.ndarray) -> np.ndarray:
        raw ^= raw >> np.uint64(32)
        raw *= np.uint64(0xD6E8FEB86659FD93)
        raw ^= raw >> np.uint64(29)
        return raw


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    size = -(-len(values) // width) * width
    padded = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def text_entries(text: bytes, length: int = LENGTH, key: int = KEY) -> np.ndarray:
    """Array entries of a text: key hash, hash of all it stands for, first start, number of strings."""
    found = []
    for at in range(0, len(text) - length + 1, BLOCK):
        data = np.frombuffer(text, np.uint8, min(BLOCK + length - 1, len(text) - at), at)
        rolling = RollingHash(data)
        keys = rolling.all_of(key)
        place = np.arange(len(keys), dtype=np.uint64)
        # The leftmost of the lowest: hash in the upper half, place in the lower half.
        chosen = lowest(keys & np.uint64(0xFFFFFFFF00000000) | place, length - key + 1) & np.uint64(0xFFFFFFFF)
        starts = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
        strings = np.diff(np.append(starts, len(chosen)))
        whole = rolling.of(starts, starts + strings + length - 1) + strings.astype(np.uint64)
        found.append(np.stack([keys[chosen[starts].astype(np.int64)].view(np.int64), whole.view(np.int64), starts + at, strings], axis=1))
    return np.concatenate(found) if found else np.empty((0, 4), np.int64)


def _as_lists(rows: list[np.ndarray], names: list[str], kinds: list) -> pa.Array:
    flat = np.concatenate(rows)
    columns = [pa.array(flat[:, i].astype(kind)) for i, kind in enumerate(kinds)]
    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, names=names))


def entries(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The suffix array entries of ``docs`` (``doc_id, text_key, text``), one per row."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [text_entries((value.as_py() or "").encode(), length) for value in batch]
            yield _as_lists(rows, ["key", "whole", "start", "strings"], [np.int64, np.int64, np.int32, np.int32])

    return docs.select("doc_id", "text_key", F.explode(F.arrow_udf(run, ENTRIES)("text")).alias("entry")).select("doc_id", "text_key", "entry.*")


class SuffixLevels:
    """A family of stored suffix arrays whose sizes are powers of two, in batches."""

    def __init__(self, spark: SparkSession, length: int = LENGTH):
        self.scratch, self.length, self.batches = Scratch(spark), length, 0
        # Size, name and rows of each array, largest first.
        self.levels: list[tuple[int, str, DataFrame]] = []
        self.seen: list[DataFrame] = []

    def _merge_equal(self) -> None:
        """Merge the two newest arrays while they are of one size."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, newer, a), (_, older, b) = self.levels.pop(), self.levels.pop()
            merged = a.unionByName(b).repartitionByRange("key").sortWithinPartitions("key")
            name = f"{older}-{newer}"
            self.levels.append((2 * size, name, self.scratch.store(merged, name)))
            self.scratch.remove(newer)
            self.scratch.remove(older)

    def add(self, docs: DataFrame) -> None:
        """Give ``docs`` their own array and note the keys that it shares with itself or earlier ones."""
        self._merge_equal()
        name, self.batches = f"array{self.batches}", self.batches + 1
        batch = self.scratch.store(entries(docs, self.length).sortWithinPartitions("key"), name)
        shared = batch.groupBy("key").count().filter("count > 1").select("key")
        for _, _, level in self.levels:
            shared = shared.unionByName(level.select("key").join(batch.select("key"), "key", "left_semi"))
        self.seen.append(self.scratch.store(shared.distinct(), f"shared-{name}"))
        self.levels.append((1, name, batch))

    def repeated(self) -> DataFrame:
        """All entries whose key occurs more than once in the family."""
        arrays, keys = self.levels[0][2], self.seen[0]
        for _, _, level in self.levels[1:]:
            arrays = arrays.unionByName(level)
        for seen in self.seen[1:]:
            keys = keys.unionByName(seen)
        return self.scratch.store(arrays.join(keys, "key", "left_semi"), "repeated")


def repeated_strings(contexts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where strings of ``length`` bytes occur again among the contexts: context, first byte, end."""
    hashes, size, pack = [], 0, []
    for i, context in enumerate(contexts):
        pack.append(context)
        size += len(context)
        if size >= BLOCK or i == len(contexts) - 1:
            sizes = np.array([len(c) for c in pack])
            ends = np.repeat(np.cumsum(sizes), sizes)
            every = RollingHash(np.frombuffer(b"".join(pack), np.uint8)).all_of(length)
            inside = np.arange(len(every)) + length <= ends[: len(every)]
            hashes.append(every[inside])
            pack, size = [], 0
    flat = np.concatenate(hashes)
    order = np.argsort(flat)
    same = flat[order[1:]] == flat[order[:-1]]
    again = np.zeros(len(flat), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    counts = np.array([len(c) - length + 1 for c in contexts])
    begins = np.cumsum(counts) - counts
    edge = np.zeros(len(flat) + 1, bool)
    edge[begins] = edge[-1] = True
    before, after = np.append(False, again[:-1]), np.append(again[1:], False)
    first = np.flatnonzero(again & (edge[:-1] | ~before))
    last = np.flatnonzero(again & (edge[1:] | ~after))
    context = np.searchsorted(begins, first, "right") - 1
    return context, first - begins[context], last - begins[context] + length


def _compare(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come ordered by group; whole groups are compared, several small ones at once."""

        def compared(rows: list[tuple]) -> pa.RecordBatch:
            which, start, end = repeated_strings([row[3] for row in rows], length)
            return pa.RecordBatch.from_arrays([
                pa.array([rows[i][1] for i in which], pa.int64()), pa.array([rows[i][2] for i in which], pa.int64()),
                pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))], names=["key", "whole", "from", "to"])

        rows, size = [], 0
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("low", "high", "key", "whole", "context")]
            for low, high, key, whole, context in zip(*columns):
                group = (key, low, high)
                if size >= BLOCK and rows[-1][0] != group:
                    yield compared(rows)
                    rows, size = [], 0
                rows.append((group, key, whole, context))
                size += len(context)
        if rows:
            yield compared(rows)

    return run


def repeated_spans(docs: DataFrame, found: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, text_key, spans`` of the texts with repeated strings, from their array entries."""
    kinds = found.groupBy("key", "whole").agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "text_key", "start", "strings")).alias("one"))
    # What occurs again as a whole is repeated throughout. What differs under one key is compared.
    per_key = kinds.groupBy("key").agg(F.count("*").alias("texts")).filter("texts > 1")
    unlike = kinds.join(per_key, "key").select("key", "whole", "one.*", F.ceil(F.col("texts") / CHUNK).cast("int").alias("chunks"))
    wanted = unlike.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.collect_list(F.struct("key", "whole", "start", "strings", "chunks")).alias("wanted"))

    def contexts(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lists in batches:
            made = []
            for text, places in zip(texts.to_pylist(), lists.to_pylist()):
                data = text.encode()
                made.append([data[p["start"] : p["start"] + p["strings"] + length - 1] for p in places])
            yield pa.array(made, pa.list_(pa.binary()))

    held = docs.join(wanted, _same_text(docs, wanted)).select("wanted", F.arrow_udf(contexts, "array<binary>")("text", "wanted").alias("context"))
    each = held.select(F.explode(F.arrays_zip("wanted", "context")).alias("e")).select("e.wanted.*", "e.context")
    chunk = F.pmod(F.xxhash64("whole"), F.col("chunks")).cast("int")
    dealt = each.withColumn("chunk", chunk).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        "key", "whole", "context", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"))
    partial = dealt.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high").mapInArrow(
        _compare(length), "key long, whole long, from int, to int")
    through = kinds.filter("times > 1").select("key", "whole", F.lit(0).alias("from"), (F.col("one.strings") + length - 1).alias("to"))
    spans = found.join(through.unionByName(partial), ["key", "whole"])
    return spans.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.collect_set(F.struct((F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to")).alias("end"))).alias("spans"))


def _same_text(docs: DataFrame, other: DataFrame) -> Column:
    return docs["doc_id"].eqNullSafe(other["_id"]) & (docs["text_key"] == other["_key"])


def without_repeated_substrings(docs: DataFrame, length: int = LENGTH, batches: int = BATCHES) -> DataFrame:
    """``doc_id, kept, removed`` of every row of ``docs``.

    A byte of a text's UTF-8 form goes if a string of ``length`` bytes that
    covers it also starts anywhere else, in the same text or another one.
    ``kept`` has the remaining bytes, ``removed`` the maximal removed runs as
    byte offsets. Null texts are empty; repeated rows repeat each other, so
    both lose what is long enough. Other columns are ignored, and an empty
    table gives no rows. The table is indexed in ``batches`` parts.
    """
    spark = docs.sparkSession
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    levels = SuffixLevels(spark, length)
    for number in range(batches):
        levels.add(keyed.filter(F.pmod("text_key", F.lit(batches)) == number))
    spans = repeated_spans(keyed, levels.repeated(), length)

    def cut(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lists in parts:
            kept, removed = [], []
            for text, spans in zip(texts.to_pylist(), lists.to_pylist()):
                data, gone = (text or "").encode(), []
                for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                    if gone and start <= gone[-1]["end"]:
                        gone[-1]["end"] = max(end, gone[-1]["end"])
                    else:
                        gone.append({"start": start, "end": end})
                edges = [0, *(x for span in gone for x in (span["start"], span["end"])), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append(gone)
            yield pa.StructArray.from_arrays([
                pa.array(kept, pa.binary()), pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))], names=["kept", "removed"])

    done = keyed.join(spans, _same_text(keyed, spans), "left").select(
        "doc_id", F.arrow_udf(cut, "kept binary, removed array<struct<start:int,end:int>>")("text", "spans").alias("cut"))
    return done.select("doc_id", "cut.kept", "cut.removed")


def document_substrings(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, removed, kept_text`` of every document.

    ``n_bytes`` is the length of the whole text. What went is in ``removed``, as
    byte offsets, and what is left in ``kept_text``; a character cut in half
    shows there as a replacement mark.
    """
    cleaned = without_repeated_substrings(read_table(spark, root, "documents"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cleaned.select("doc_id", "kept", "removed", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans")).select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        "removed", F.expr("make_valid_utf8(cast(kept AS string))").alias("kept_text"))
