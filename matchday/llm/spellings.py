"""Spelling variants: words of a vocabulary that are one edit apart.

The vocabulary's minimal acceptor is composed with a transducer that makes one
edit, and with the acceptor again; what the result accepts are the pairs of
words one edit apart. The work is dealt by the state in which an edit begins: a
pair shares all letters before its edit and all letters behind it, so the words
are grouped by the letters outside a range of places, and each group composes
the acceptor of what lies inside. The range of a large group is halved until the
group is small, so no task holds an unbounded group and no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.common import Scratch

MIN_LENGTH, MIN_COUNT = 5, 3
# A form occurs at least this many times as often as its variant.
TIMES = 2
# Letters in a group at most. Inside a range of one place, all words together have fewer.
GROUP_LETTERS = 100_000

_NO_LETTERS = r"[^A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_GROUP = ["size", "first", "end", "head", "tail"]


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` of every word of every text, A-Z lower-cased.

    Words are runs of Latin letters up to U+00FF. Null texts have none, other
    columns are ignored, and repeated rows count again.
    """
    words = docs.select("doc_id", F.explode(F.split("text", _NO_LETTERS)).alias("word")).filter("word <> ''")
    return words.withColumn("word", F.when(F.col("word").rlike("[A-Z]"), F.translate("word", _UPPER, _LOWER)).otherwise(F.col("word")))


class Acceptor:
    """The minimal deterministic acceptor of sorted, distinct words. State -1 is the initial one."""

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        known: dict[tuple, int] = {}
        # States of the last word's path that may still get arcs.
        path: list[list] = [[False, {}]]
        last = ""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                final, arcs = path.pop()
                same = (final, *arcs.items())
                if same not in known:
                    known[same] = len(self.arcs)
                    self.arcs.append(arcs)
                    self.final.append(final)
                path[-1][1][last[len(path) - 1]] = known[same]

        for word in words:
            shared = 0
            while shared < min(len(word), len(last)) and word[shared] == last[shared]:
                shared += 1
            close(shared)
            path += [[False, {}] for _ in range(len(word) - shared)]
            path[-1][0] = True
            last = word
        close(0)
        self.final.append(path[0][0])
        self.arcs.append(path[0][1])

    def common(self, one: int, other: int, without: str = "") -> Iterator[tuple]:
        """Letters, as nested pairs, that lead from both states to final ones; ``without`` is no first letter."""
        todo = [(one, other, ())]
        while todo:
            p, q, letters = todo.pop()
            if self.final[p] and self.final[q]:
                yield letters
            here, there = self.arcs[p], self.arcs[q]
            for letter in here.keys() & there.keys():
                if letters or letter != without:
                    todo.append((here[letter], there[letter], (letters, letter)))


def _text(letters: tuple) -> str:
    found = []
    while letters:
        letters, letter = letters
        found.append(letter)
    return "".join(reversed(found))


def one_edit_pairs(words: list[str], width: int, places: int) -> Iterator[tuple[str, str]]:
    """Pairs among sorted ``words`` that one replaced or one inserted letter tells apart.

    The first word of a pair has ``width`` letters, the second as many or one more,
    and they first differ at one of the first ``places`` places. Each pair comes once.
    """
    acceptor = Acceptor(words)
    todo = [(len(acceptor.arcs) - 1, (), 0)]
    while todo:
        state, letters, place = todo.pop()
        arcs = sorted(acceptor.arcs[state].items())
        for i, (letter, target) in enumerate(arcs):
            for rest in acceptor.common(state, target, without=letter):
                before, behind = _text(letters), _text(rest)
                if place + len(behind) == width:
                    yield before + behind, before + letter + behind
            for other, reached in arcs[:i]:
                for rest in acceptor.common(reached, target):
                    before, behind = _text(letters), _text(rest)
                    if place + 1 + len(behind) == width:
                        yield before + other + behind, before + letter + behind
            if place + 1 < places:
                todo.append((target, (letters, letter), place + 1))


def _range(size: Column, first: Column, end: Column) -> Column:
    return F.struct(size.cast("int").alias("size"), first.cast("int").alias("first"), end.cast("int").alias("end"))


def _grouped(words: DataFrame, ranges: Column) -> DataFrame:
    """``word, n`` under each of ``ranges``: the letters outside the range name the group, ``middle`` is inside."""
    behind = F.greatest(F.col("size") - F.col("end"), F.lit(0))
    inside = F.length("word") - F.col("first") - behind
    return words.select("word", "n", F.inline(ranges)).select(
        "n", "size", "first", "end", F.substring("word", F.lit(1), F.col("first")).alias("head"),
        F.substring("word", F.col("first") + inside + 1, behind).alias("tail"), F.substring("word", F.col("first") + 1, inside).alias("middle"))


def near_words(vocabulary: DataFrame, group_letters: int = GROUP_LETTERS) -> DataFrame:
    """``word, near, near_n`` of every two words of ``vocabulary`` that are one edit apart, both ways.

    ``vocabulary`` has distinct words and their ``n``.
    """
    scratch, ready = Scratch(vocabulary.sparkSession), []
    # A pair belongs to the length of its shorter word, so each word is dealt for two lengths.
    half = F.floor((F.col("size") + 1) / 2)
    sized = vocabulary.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")).filter("size > 0")
    open_ = _grouped(sized, F.array(_range(F.col("size"), F.lit(0), half), _range(F.col("size"), half, F.col("size") + 1)))
    while True:
        open_ = scratch.store(open_, f"open{len(ready)}")
        large = scratch.store(open_.groupBy(_GROUP).agg(F.sum(F.length("middle")).alias("letters")).filter(F.col("letters") > group_letters), f"large{len(ready)}")
        ready.append(open_.join(large, _GROUP, "left_anti"))
        if large.isEmpty():
            break
        half = F.floor((F.col("first") + F.col("end")) / 2)
        parts = open_.join(large, _GROUP, "left_semi").withColumn("word", F.concat("head", "middle", "tail"))
        open_ = _grouped(parts, F.array(_range(F.col("size"), F.col("first"), half), _range(F.col("size"), half, F.col("end"))))

    def pairs(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for groups in batches:
            found = []
            for words, size, first, end in zip(*(column.to_pylist() for column in groups)):
                at = {word: i for i, word in enumerate(words)}
                near = one_edit_pairs(words, min(size, end) - first, end - first)
                found.append([{"a": at[a], "b": at[b]} for a, b in near])
            yield pa.array(found, pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())])))

    shorter = F.exists("words", lambda w: F.length(w["middle"]) == F.least("size", "end") - F.col("first"))
    groups = reduce(DataFrame.unionByName, ready).groupBy(_GROUP).agg(F.sort_array(F.collect_list(F.struct("middle", "n"))).alias("words"))
    met = groups.filter((F.size("words") > 1) & shorter).select("head", "tail", "words", F.explode(
        F.arrow_udf(pairs, "array<struct<a:int,b:int>>")("words.middle", "size", "first", "end")).alias("pair"))
    a, b = F.get("words", F.col("pair.a")), F.get("words", F.col("pair.b"))
    word, near = F.concat("head", a["middle"], "tail"), F.concat("head", b["middle"], "tail")
    return met.select(F.inline(F.array(
        F.struct(word.alias("word"), near.alias("near"), b["n"].alias("near_n")),
        F.struct(near.alias("word"), word.alias("near"), a["n"].alias("near_n")))))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` of ``word, form`` rows: where following the forms ends. Each pass doubles the steps taken."""
    scratch = Scratch(forms.sparkSession)
    roots = scratch.store(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = scratch.store(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "moved")
        if moved.filter("next is not null").isEmpty():
            return roots
        roots = scratch.store(moved.drop("next"), "roots")


def variant_forms(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, times: int = TIMES) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of each distinct ``word`` of ``words``.

    Only words of ``min_length`` letters that occur ``min_count`` times take part.
    Two are near if one letter inserted, deleted or replaced makes them equal.
    The near word that occurs most (of equals, the first in code-point order) is
    a word's ``form`` if it occurs at least ``times`` as often; ``root`` is where
    following forms ends, the word itself if it has none. Nulls are no words,
    other columns are ignored, and an empty table gives no rows.
    """
    scratch = Scratch(words.sparkSession)
    counted = words.filter(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)
    vocabulary = scratch.store(counted, "vocabulary")
    best = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    likely = -F.col("best.less") >= times * F.col("n")
    named = scratch.store(vocabulary.join(best, "word", "left").select(
        "word", F.when(likely, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(likely, -F.col("best.less")).alias("form_n")), "named")
    roots = last_forms(named.filter("form is not null"))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
