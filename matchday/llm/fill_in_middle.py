"""Fill-in-the-middle examples: texts cut at unit boundaries and put in another order.

Each text's characters are classed, and a wavelet matrix over the classes answers
how many characters of a class lie before any place. Such ranks add up to the
number of unit boundaries before a place, and bisection on them finds the place
where a given number of units ends. The texts themselves are cut, joined and
restored in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Percent of texts that are changed, and percent of those that start with their suffix.
CHANGED, SUFFIX_FIRST = 50, 80
SEED = 42

# Classes of characters; a word's last character has its own.
BLANK, LINE_END, INSIDE, WORD_END = range(4)
# The classes of which each character ends a unit.
UNITS = {"words": (WORD_END,), "lines": (LINE_END,), "characters": (BLANK, LINE_END, INSIDE, WORD_END)}

_BLANKS = np.zeros(128, bool)
_BLANKS[[32, *range(9, 14)]] = True


def character_classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    blank = _BLANKS[np.minimum(codes, 127)]
    classes = np.where(blank, BLANK, INSIDE).astype(np.uint8)
    classes[codes == 10] = LINE_END
    classes[~blank & np.append(blank[1:], True)] = WORD_END
    return classes


class WaveletMatrix:
    """Ranks of small symbols: one bit vector a level, its ones counted up to every place."""

    def __init__(self, symbols: np.ndarray, levels: int = 2):
        self.length = len(symbols)
        self.ones, self.zeros = [], []
        for level in reversed(range(levels)):
            bits = (symbols >> level) & 1
            ones = np.zeros(len(bits) + 1, np.int32)
            np.cumsum(bits, out=ones[1:])
            self.ones.append(ones)
            self.zeros.append(len(bits) - int(ones[-1]))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def rank(self, symbol: int, end: int) -> int:
        """How often ``symbol`` occurs before place ``end``."""
        start = 0
        for depth, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            if (symbol >> (len(self.ones) - 1 - depth)) & 1:
                start, end = zeros + int(ones[start]), zeros + int(ones[end])
            else:
                start, end = start - int(ones[start]), end - int(ones[end])
        return end - start

    def boundaries(self, symbols: tuple[int, ...], end: int) -> int:
        return sum(self.rank(symbol, end) for symbol in symbols)

    def place_after(self, symbols: tuple[int, ...], count: int) -> int:
        """The shortest start of the sequence with ``count`` of ``symbols``; all of it if it has fewer."""
        low, high = 0, self.length
        while low < high:
            middle = (low + high) // 2
            if self.boundaries(symbols, middle) < count:
                low = middle + 1
            else:
                high = middle
        return low


def cut_places(text: str, draws: tuple[int, int], unit: str = "words") -> tuple[int, int, int]:
    """Number of units in ``text`` and the two places, in code points, at which drawn unit counts end.

    What follows the last boundary is one more unit.
    """
    if not text:
        return 0, 0, 0
    matrix, ends = WaveletMatrix(character_classes(text)), UNITS[unit]
    whole = matrix.boundaries(ends, len(text))
    units = whole + (matrix.boundaries(ends, len(text) - 1) == whole)
    first, second = sorted(draw % (units + 1) for draw in draws)
    return units, matrix.place_after(ends, first), matrix.place_after(ends, second)


def draws(key: Column, seed: int = SEED) -> list[Column]:
    """Four even draws below 2**32 that depend on ``seed`` and ``key`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def restored(output: Column, form: Column) -> Column:
    """The text from which an example was made."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    one, two, three = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "plain", output).when(form == "psm", F.concat(one, three, two)).otherwise(F.concat(two, three, one))


def fill_in_middle(docs: DataFrame, unit: str = "words", changed: int = CHANGED, suffix_first: int = SUFFIX_FIRST, seed: int = SEED) -> DataFrame:
    """``doc, output, form, units, prefix_chars, middle_chars`` of every row of ``docs``.

    ``doc`` is the whole row, so no column of it can clash. ``changed`` percent of
    the texts are cut into prefix, middle and suffix at two evenly drawn unit
    boundaries. ``form`` is ``spm`` (suffix, prefix, middle), ``psm`` (prefix,
    suffix, middle) or ``plain``: the text as it was. Empty texts and texts that
    hold a marker stay plain, and a null text is taken as empty. The draws depend
    on ``doc_id``, so repeated rows give equal examples, and rows without
    ``doc_id`` share their draws. An empty table gives no rows.
    """

    def run(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, one, two in batches:
            cuts = [cut_places(text.as_py(), (a, b), unit) for text, a, b in zip(texts, one.to_pylist(), two.to_pylist())]
            columns = np.array(cuts, np.int64).reshape(-1, 3).T
            yield pa.StructArray.from_arrays([pa.array(column) for column in columns], names=["units", "first", "second"])

    text, drawn = F.coalesce("doc.text", F.lit("")), draws(F.col("doc.doc_id"), seed)
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    cut = docs.select(F.struct("*").alias("doc")).select("doc", text.alias("text"), F.array(drawn).alias("drawn")).select(
        "doc", "text", F.arrow_udf(run, "units long, first long, second long")("text", F.get("drawn", F.lit(0)), F.get("drawn", F.lit(1))).alias("cut"),
        F.when((F.col("text") == "") | marked | (F.get("drawn", F.lit(2)) % 100 >= changed), "plain")
        .when(F.get("drawn", F.lit(3)) % 100 < suffix_first, "spm").otherwise("psm").alias("form"))
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), first))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", second + 1, F.length("text")))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", first + 1, second - first))
    changed_form = F.col("form") != "plain"
    return cut.select(
        "doc", F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.col("text")).alias("output"), "form", F.col("cut.units").alias("units"),
        F.when(changed_form, F.col("cut.first")).alias("prefix_chars"), F.when(changed_form, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"))


def document_examples(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256`` of every document."""
    made = fill_in_middle(read_table(spark, root, "documents").select("doc_id", "text"))
    return made.select(
        "doc.doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
