"""SimHash near-duplicate groups by exact tiled comparison.

Distinct fingerprints are laid out in tiles by their number of set bits. Two
fingerprints at distance ``d`` differ by at most ``d`` in that number, so most
tile pairs are never formed; the others are compared whole, by exclusive-or
and bit counts in numpy. Inside a pair of tiles the same rule is applied again
to the bit counts of the four quarters of the fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.common import Scratch, connected
from matchday.sources.tables import read_table

SHINGLE_WORDS, RADIUS, SEED = 3, 3, 42
# Fingerprints in a tile at most; two tiles meet in one task.
TILE_ROWS = 100_000
# Cells of a comparison matrix held at once.
CELLS = 1 << 22


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text's word shingles; zero if it has no words.

    A-Z are lower-cased and words are split at ASCII white space. A bit is set
    if it is set in over half of the shingles' XXH64 hashes, repeats included.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(run, SEED) for run in map(b" ".join, runs)], dtype="<u8")
    set_in = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(hashes)).view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, key: str = "doc_id") -> DataFrame:
    """Column ``key`` and the ``fingerprint`` of each text as a signed long."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.array([fingerprint(v.as_py(), shingle_words) for v in batch], np.uint64).view(np.int64))

    return docs.select(key, F.arrow_udf(run, "long")("text").alias("fingerprint"))


def join_groups(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``parent`` (each row's smallest group member) after joining rows ``a`` with rows ``b``."""
    while True:
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        open_ = low != high
        if not open_.any():
            return parent
        a, b = a[open_], b[open_]
        np.minimum.at(parent, high[open_], low[open_])
        while (parent != (up := parent[parent])).any():
            parent = up


def near_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``left`` and ``right`` of all pairs within ``radius`` bits, in portions."""

    def quarters(values: np.ndarray):
        counts = np.bitwise_count(values.view(np.uint16).reshape(-1, 4)).astype(np.int8)
        kinds, kind = np.unique(counts, axis=0, return_inverse=True)
        order = np.argsort(kind.ravel(), kind="stable")
        return kinds, np.split(order, np.cumsum(np.bincount(kind.ravel(), minlength=len(kinds)))[:-1])

    left_kinds, left_rows = quarters(left)
    right_kinds, right_rows = quarters(right)
    for kind, rows in zip(left_kinds, left_rows):
        near = np.flatnonzero(np.abs(right_kinds - kind).sum(axis=1) <= radius)
        if not len(near):
            continue
        others = np.concatenate([right_rows[i] for i in near])
        step = max(1, CELLS // len(others))
        for at in range(0, len(rows), step):
            part = rows[at : at + step]
            i, j = np.nonzero(np.bitwise_count(left[part][:, None] ^ right[others][None, :]) <= radius)
            yield part[i], others[j]


def tile_links(radius: int):
    """Links that join all near fingerprints of two tiles: a forest, not all pairs."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["fingerprint"].to_numpy().view(np.uint64)
        first = rows["first"].to_numpy()
        here, there = np.flatnonzero(first), np.flatnonzero(~first)
        parent = np.arange(len(values))
        if not len(there):
            there = here  # a tile with itself
        for i, j in near_pairs(values[here], values[there], radius):
            parent = join_groups(parent, here[i], there[j])
        linked = np.flatnonzero(parent != np.arange(len(values)))
        signed = values.view(np.int64)
        return pd.DataFrame({"a": signed[linked], "b": signed[parent[linked]]})

    return run


def fingerprint_links(distinct: DataFrame, radius: int = RADIUS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``a, b`` that connect all of the distinct fingerprints within ``radius`` bits."""
    ones = F.bit_count("fingerprint").cast("int")
    counts = {n: rows for n, rows in distinct.groupBy(ones).count().collect()}  # 65 rows at most
    tiles = F.array(*[F.lit(-(-counts.get(n, 0) // tile_rows)) for n in range(65 + radius)])
    tile = F.struct(F.col("ones"), F.pmod(F.xxhash64("fingerprint"), F.get(tiles, F.col("ones"))).cast("int").alias("part"))
    reach = F.sequence(F.greatest(F.lit(0), F.col("ones") - radius), F.col("ones") + radius)
    partners = F.flatten(F.transform(reach, lambda n: F.when(F.get(tiles, n) > 0, F.transform(
        F.sequence(F.lit(0), F.get(tiles, n) - 1), lambda part: F.struct(n.alias("ones"), part.alias("part"))
    )).otherwise(F.array().cast("array<struct<ones:int,part:int>>"))))
    placed = distinct.select("fingerprint", ones.alias("ones")).withColumn("tile", tile)
    dealt = placed.select("fingerprint", "tile", F.explode(partners).alias("other")).select(
        "fingerprint", (F.col("tile") <= F.col("other")).alias("first"),
        F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
    )
    return dealt.groupBy("low", "high").applyInPandas(tile_links(radius), "a long, b long")


def with_roots(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``distinct`` fingerprints with the ``root`` of their group, the same for all that are linked."""
    groups = connected(fingerprint_links(distinct, radius))
    return distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        distinct["*"], F.coalesce("root", "fingerprint").alias("root"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked,
    and ``component_id`` is the smallest ``doc_id`` reachable over links.
    ``fingerprint`` has 16 hexadecimal digits. Null and blank texts have the
    fingerprint zero, which is linked like any other. Repeated rows stay; a row
    without ``doc_id`` takes part, and a group of only such rows has a null
    ``component_id``. Other columns are ignored, an empty table gives no rows.
    """
    marked = Scratch(docs.sparkSession).store(fingerprints(docs, shingle_words), "fingerprints")
    rooted = with_roots(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), radius)
    smallest = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    named = rooted.select("fingerprint", "root").join(smallest, "root").drop("root")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group.

    It is the one with the smallest ``doc_id``, then with the smallest digest of
    its text; rows without ``doc_id`` come last. Different texts that share a
    ``doc_id``, or have none, are documents of their own.
    """
    # The digest has a fixed length, so a key belongs to one text and one doc_id.
    key = F.concat(F.md5(F.coalesce("text", F.lit(""))), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key.alias("key")).alias("place")
    marked = Scratch(docs.sparkSession).store(fingerprints(docs.select(place, "text"), shingle_words, "place"), "fingerprints")
    rooted = with_roots(marked.groupBy("fingerprint").agg(F.min("place").alias("first")), radius)
    kept = rooted.groupBy("root").agg(F.min("first").alias("first")).select("first.key")
    return docs.select(key.alias("key"), F.struct("*").alias("doc")).join(kept, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_table(spark, root, "documents"))
