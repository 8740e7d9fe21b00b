"""Removal of repeated passages by hashing lines and sentences.

Texts are cut into units at line breaks and sentence ends. The digests of the
normalised lines and units are grouped over all documents; the earliest
occurrence of each, by ``doc_id`` and place, stays. Later copies of a whole line
always go. Sentences inside a line go where they form a passage of some length,
so a stock phrase inside other text is left alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.sources.tables import read_table

# Sentences with fewer words are compared only as whole lines; inside a line they go with the passage around them.
UNIT_WORDS = 4
# A passage of repeated sentences is removed from so many words on.
PASSAGE_WORDS = 15
# Places from here on are those of lines.
LINES = 1 << 30

_BOUNDARY = re.compile(r"[.!?]+\s+|\n\s*")


def units(text: str) -> list[tuple[int, int]]:
    """Start and end of each unit; together they cover the text."""
    ends = [match.end() for match in _BOUNDARY.finditer(text)]
    if not ends or ends[-1] < len(text):
        ends.append(len(text))
    return list(zip([0, *ends], ends))


def lines(text: str, parts: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The first unit of each line, and the one after its last; ``parts`` are the text's units."""
    ends = [place + 1 for place, (start, end) in enumerate(parts) if text.find("\n", start, end) >= 0]
    if not ends or ends[-1] < len(parts):
        ends.append(len(parts))
    return list(zip([0, *ends], ends))


def unit_digests(text: str | None) -> tuple[list[int], list[bytes]]:
    """Places and digests of the text's lines, and of its units that are long enough to compare."""
    places, digests = [], []
    parts = units(text) if text else []
    words = [text[start:end].lower().split() for start, end in parts]
    for place, own in enumerate(words):
        if len(own) >= UNIT_WORDS:
            places.append(place)
            digests.append(xxhash.xxh3_128_digest(" ".join(own)))
    for line, (first, end) in enumerate(lines(text, parts) if text else []):
        if own := " ".join(word for unit in words[first:end] for word in unit):
            places.append(LINES + line)
            digests.append(xxhash.xxh3_128_digest(own, seed=1))
    return places, digests


def cut(text: str, repeated: set[int], passage_words: int) -> tuple[str, list[tuple[int, int]]]:
    """``text`` without its repeated lines and passages, and the offsets of what went."""
    parts = units(text)
    whole, alone = set(), set()
    for line, (first, end) in enumerate(lines(text, parts)):
        if LINES + line in repeated:
            whole.update(range(first, end))
        elif end == first + 1:
            alone.add(first)
    repeated = repeated | whole
    gone, run, words = [], [], 0
    for place, (start, end) in enumerate([*parts, (len(text), len(text))]):
        size = len(text[start:end].split())
        if start < end and (place in repeated or run and size < UNIT_WORDS and not (size and place in alone)):
            run.append((place, size))
            words += size
            continue
        while run and run[-1][0] not in repeated:  # short units after the passage are not part of it
            words -= run.pop()[1]
        gone += [unit for unit, _ in run if words >= passage_words or unit in whole]
        run, words = [], 0
    found: list[tuple[int, int]] = []
    for start, end in (parts[unit] for unit in gone):
        if found and found[-1][1] == start:
            start = found.pop()[0]
        found.append((start, end))
    kept, at = [], 0
    for start, end in found:
        kept.append(text[at:start])
        at = end
    return "".join([*kept, text[at:]]), found


def without_repeats(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` without later copies of lines and passages; ``removed`` holds their offsets.

    ``removed`` is an array of ``start, end`` in code points of the original
    text. Every row is returned, in the end with an empty text; null texts
    stay null. Rows that share a ``doc_id`` are copies of one document, and
    keep what they share with each other only; rows without ``doc_id`` are
    left as they are. A column named ``removed`` is replaced, others stay. An
    empty table gives no rows. A short line that occurs earlier anywhere, such as
    a one-word line, goes too, so many texts lose a few characters.
    """

    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [unit_digests(value.as_py()) for value in batch]
            offsets = np.cumsum([0, *(len(places) for places, _ in found)]).astype(np.int32)
            flat = pa.StructArray.from_arrays([
                pa.array(np.concatenate([np.array(places, np.int32) for places, _ in found])),
                pa.array([digest for _, digests in found for digest in digests], pa.binary())], names=["place", "digest"])
            yield pa.ListArray.from_arrays(offsets, flat)

    def remove(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, places in batches:
            made = [cut(text, set(repeated), passage_words) if text and repeated else (text, [])
                    for text, repeated in zip(texts.to_pylist(), places.to_pylist())]
            spans = [[{"start": start, "end": end} for start, end in found] for _, found in made]
            yield pa.StructArray.from_arrays([
                pa.array([text for text, _ in made], pa.string()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))], names=["text", "removed"])

    digests = F.arrow_udf(digest, "array<struct<place:int,digest:binary>>")
    found = docs.filter("doc_id is not null").select("doc_id", F.explode(digests("text")).alias("unit")).select("doc_id", "unit.*")
    first = found.groupBy("digest").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("times"))
    later = found.join(first.filter("times > 1").select("digest", "first"), "digest").filter(F.struct("doc_id", "place") > F.col("first"))
    places = later.groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    cut_ = F.arrow_udf(remove, "text string, removed array<struct<start:int,end:int>>")("doc.text", "places")
    cleaned = docs.select("doc_id", F.struct("*").alias("doc")).join(places, "doc_id", "left").select("doc", cut_.alias("cut"))
    kept = [F.col("cut.text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c != "removed"]
    return cleaned.select(*kept, "cut.removed")


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id``, remaining ``text``, ``removed`` offsets and ``n_removed`` characters of every document."""
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return without_repeats(read_table(spark, root, "documents").select("doc_id", "text")).withColumn("n_removed", gone)
