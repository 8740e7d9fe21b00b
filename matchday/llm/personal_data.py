"""Personal data in texts: fixed patterns, and a semi-Markov random field for what they miss.

The field scores whole candidate spans: their digit groups, separators, check
digits and neighbours. Dynamic programming over spans of a bounded number of
pieces then chooses boundaries and kinds together. It finds phone numbers in
national notation, card numbers with other separators and spelt-out at signs.
Its weights are trained from patterns' matches in a sample of the texts and from
drawn values in many notations, next to dates, prices and other numbers.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.common import hash_sample
from matchday.sources.tables import read_table

# Kinds in the order in which spans that start together are listed.
KINDS = ["email", "ip", "card", "phone"]
EMAIL, IP, CARD, PHONE = range(4)
# Documents that the weights are trained from, beside drawn values.
SAMPLE_DOCS = 2000
DRAWN = 3000
# Pieces (letters and digits, or one other character) in an entity at most.
MAX_PIECES = 16
# How much better than nothing, in log odds, an added span must score.
MARGIN = 2.0
SPANS = "array<struct<start:int,kind:int,end:int,fixed:boolean>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGITS = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGITS = re.compile(r"[^0-9]+")

_NUMBERS = re.compile(r"[+(]{0,2}[0-9][0-9().+/ -]{5,}")
_AT = re.compile(r"@|\(at\)|\[at\]")
_HOST = re.compile(r"[A-Za-z0-9.-]{1,64}")
_PIECE = re.compile(r"[A-Za-z0-9]+|[^A-Za-z0-9]")
_EMAIL_LIKE = re.compile(r"[A-Za-z0-9._%+-]+(?:@|\(at\)|\[at\])[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        local = len(text[done:at]) - len(text[done:at].rstrip(_LOCAL))
        host = _DOMAIN.match(text, at + 1) if local else None
        if host:
            yield at - local, EMAIL, host.end()
        done = host.end() if host else at + 1
        at = text.find("@", done)


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every match of the fixed patterns; matches of one kind don't overlap."""
    spans = list(_emails(text))
    spans += [(m.start(), IP, m.end()) for m in _ADDRESS.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.group().split("."))]
    for match in _DIGITS.finditer(text):
        if match.end() - match.start() >= 12:
            digits = _NO_DIGITS.sub("", match.group())
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((match.start(), CARD, match.end()))
    if "+" in text:
        spans += [(m.start(), PHONE, m.end()) for m in _DIALLED.finditer(text) if 9 <= len(_NO_DIGITS.sub("", m.group())) <= 15]
    return sorted(spans)


def _beside(text: str, at: int, step: int) -> str:
    """What stands next to a span: nothing, a letter or digit, one behind a mark, a mark, or a blank."""
    if not 0 <= at < len(text) or text[at].isspace():
        return "blank"
    if text[at].isalnum():
        return "joined"
    beyond = at + step
    return "marked" if 0 <= beyond < len(text) and text[beyond].isalnum() and text[at] in ".-/_@+:" else "mark"


def features(text: str, start: int, end: int) -> list[str]:
    """What is true of a whole candidate span."""
    return [*_inner(text[start:end]), "before " + _beside(text, start - 1, -1), "after " + _beside(text, end, 1)]


@lru_cache(4096)
def _inner(span: str) -> tuple[str, ...]:
    groups = _NO_DIGITS.sub(" ", span).split()
    digits = "".join(groups)
    marks = "".join(sorted({c for c in span if not c.isalnum()}))
    sizes = "-".join(str(len(g)) for g in groups[:6])
    known = ["any", f"digits {min(len(digits), 20)}", f"groups {sizes}", f"marks {marks}", f"groups {sizes} marks {marks}"]
    if _AT.search(span):
        return ("any", "at", "email" if _EMAIL_LIKE.fullmatch(span) else "no email")
    if 12 <= len(digits) <= 19:
        known.append("luhn" if passes_luhn(digits) else "no luhn")
    if marks == "." and len(groups) == 4:
        known.append("octets" if all(len(g) < 4 and int(g) < 256 for g in groups) else "no octets")
    return tuple(known)


def windows(text: str) -> list[tuple[int, int]]:
    """The stretches of ``text`` that can hold an entity: numbers, and what surrounds an at sign."""
    found = [match.span() for match in _NUMBERS.finditer(text)]
    for match in _AT.finditer(text):
        before = text[max(0, match.start() - 64) : match.start()]
        host = _HOST.match(text, match.end())
        if host:
            found.append((match.start() - len(before) + len(before.rstrip(_LOCAL)), host.end()))
    merged: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def candidates(text: str, start: int, end: int, taken: list[tuple[int, int]] = ()) -> tuple[list[int], list[tuple[int, int]]]:
    """Piece boundaries of a window, and the candidate spans as pairs of boundary numbers, ordered by end."""
    pieces = [match.span() for match in _PIECE.finditer(text, start, end)]
    edges = [start, *(piece_end for _, piece_end in pieces)]
    found = []
    for last, (piece, upto) in enumerate(pieces):
        if not text[piece].isalnum():
            continue
        digits, other, at = 0, False, False
        for first in range(last, max(-1, last - MAX_PIECES), -1):
            a, b = pieces[first]
            if any(a < used_end and used < upto for used, used_end in taken):
                break
            if text[a].isalnum():
                number = text[a:b].isdigit()
                digits += b - a if number else 0
                other |= not number
            else:
                at |= text[a] == "@" or text[a] in "([" and text[a + 1 : a + 3] == "at"
            if (at or digits >= 7 and not other) and digits <= 40 and (text[a].isalnum() or text[a] in "+("):
                found.append((first, last + 1))
    return edges, found


class SpanField:
    """Weights of span features per kind; spans of a text don't overlap."""

    def __init__(self, weights: dict[str, list[float]]):
        self.weights = weights

    def scores(self, text: str, start: int, end: int) -> list[float]:
        found = [self.weights[f] for f in features(text, start, end) if f in self.weights]
        return [sum(kind) for kind in zip(*found)] if found else [0.0] * len(KINDS)

    def best(self, text: str, taken: list[tuple[int, int]] = (), margin: float = MARGIN) -> list[tuple[int, int, int]]:
        """The best-scoring set of disjoint (start, kind, end) beside the ``taken`` spans."""
        chosen = []
        for start, end in windows(text):
            edges, spans = candidates(text, start, end, [t for t in taken if t[0] < end and start < t[1]])
            if not spans:
                continue
            total, back, at = [0.0] * len(edges), [None] * len(edges), 0
            for edge in range(1, len(edges)):
                total[edge] = total[edge - 1]
                while at < len(spans) and spans[at][1] == edge:
                    first = spans[at][0]
                    scores = self.scores(text, edges[first], edges[edge])
                    kind = max(range(len(KINDS)), key=scores.__getitem__)
                    if total[first] + scores[kind] - margin > total[edge]:
                        total[edge], back[edge] = total[first] + scores[kind] - margin, (first, kind)
                    at += 1
            edge = len(edges) - 1
            while edge > 0:
                if back[edge]:
                    first, kind = back[edge]
                    chosen.append((edges[first], kind, edges[edge]))
                    edge = first
                else:
                    edge -= 1
        return sorted(chosen)


def _drawn(rng: np.random.Generator) -> tuple[str, int | None]:
    """A made-up value and its kind, or another number and None."""

    def fill(shape: str) -> str:
        return "".join(str(rng.integers(10)) if c == "d" else c for c in shape)

    def card(valid: bool) -> str:
        digits = fill("d" * 15)
        digits += next(c for c in "0123456789" if passes_luhn(digits + c) == valid)
        return rng.choice(["", " ", "-", "."]).join(digits[i : i + 4] for i in range(0, 16, 4))

    def dotted(highest: int, parts: int) -> str:
        return ".".join(str(rng.integers(highest)) for _ in range(parts))

    kind = rng.integers(6)
    if kind == EMAIL:
        name, host = ("".join(rng.choice(list("abdeilmnorst"), rng.integers(3, 9))) for _ in range(2))
        return fill(f"{name}{rng.choice(['', '.d', 'dd'])}{rng.choice(['@', '(at)', '[at]'])}{host}.{rng.choice(['com', 'org', 'net', 'co.uk'])}"), EMAIL
    if kind == IP:
        return dotted(256, 4), IP
    if kind == CARD:
        return card(True), CARD
    if kind == PHONE:
        return fill(rng.choice(["(ddd) ddd-dddd", "ddd-ddd-dddd", "ddd ddd dddd", "ddd.ddd.dddd", "0dd dddd dddd", "+d (ddd) ddd-dddd",
                                "+dd dd dddd dddd", "(0dd) dddd dddd", "+dd ddd dddddd", "0dddd dddddd"])), PHONE
    other = [card(False), card(False), dotted(256, 5), f"{rng.integers(256, 999)}.{dotted(256, 3)}", fill("d" * int(rng.integers(7, 20)))]
    other += map(fill, ["20dd-0d-1d 1d", "1d/0d/20dd 1d", "20dd-20dd", "978-d-dd-dddddd-d", "20dd 20dd 20dd", "d.ddd.ddd", "dd ddd ddd", "(20dd-20dd)", "ddddddd-dd"])
    return str(rng.choice(other)), None


def labelled(texts: list[str], drawn: int = DRAWN) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Stretches of text with their entities: matches of the fixed patterns in ``texts``, and drawn values."""
    rng, rows = np.random.default_rng(3), []
    for _ in range(drawn):
        value, kind = _drawn(rng)
        before, after = str(rng.choice(["", "a ", "a: ", "(", "a="])), str(rng.choice(["", " a", ".", ",", ") a"]))
        rows.append((before + value + after, [] if kind is None else [(len(before), kind, len(before) + len(value))]))
    for text in texts:
        spans = fixed_spans(text)
        for start, end in windows(text):
            from_, to = max(0, start - 2), min(len(text), end + 2)
            inside = [(a - from_, kind, b - from_) for a, kind, b in spans if from_ <= a and b <= to]
            apart = all(one[2] <= other[0] for one, other in zip(inside, inside[1:]))
            if apart and end - start <= 200:
                rows.append((text[from_:to], inside))
    return rows


def train(texts: list[str], epochs: int = 8, rate: float = 0.3, decay: float = 1e-4) -> SpanField:
    """Weights that make the labelled entities likely among all sets of disjoint spans."""
    numbers: dict[str, int] = {}
    lattices = []
    for (text, entities), times in Counter((text, tuple(entities)) for text, entities in labelled(texts)).items():
        spans, named, size = [], [], 0
        for start, end in windows(text):
            edges, found = candidates(text, start, end)
            spans += [(size + first, size + last) for first, last in found]
            named += [(edges[first], edges[last]) for first, last in found]
            size += len(edges)
        if spans:
            known = [[numbers.setdefault(f, len(numbers)) for f in features(text, a, b)] for a, b in named]
            truth = [(named.index((a, b)), kind) for a, kind, b in entities if (a, b) in named]
            width = max(map(len, known))
            lattices.append((size, spans, np.array([k + [-1] * (width - len(k)) for k in known]), truth, min(times, 5)))
    # The last row stays zero and fills up short feature lists.
    weights, seen = np.zeros((len(numbers) + 1, len(KINDS))), np.full((len(numbers) + 1, len(KINDS)), 1e-2)
    order = np.random.default_rng(4).permutation(len(lattices))
    for _ in range(epochs):
        for row in order:
            size, spans, known, truth, times = lattices[row]
            each = np.exp(np.clip(weights[known].sum(axis=1), -30, 30))
            mass = each.sum(axis=1).tolist()
            ahead, behind = [1.0] * size, [1.0] * size
            at = 0
            for edge in range(1, size):
                ahead[edge] = ahead[edge - 1]
                while at < len(spans) and spans[at][1] == edge:
                    ahead[edge] += ahead[spans[at][0]] * mass[at]
                    at += 1
            starts = sorted(range(len(spans)), key=lambda i: -spans[i][0])
            at = 0
            for edge in range(size - 2, -1, -1):
                behind[edge] = behind[edge + 1]
                while at < len(starts) and spans[starts[at]][0] == edge:
                    behind[edge] += behind[spans[starts[at]][1]] * mass[starts[at]]
                    at += 1
            step = np.array([-ahead[a] * behind[b] / ahead[-1] for a, b in spans])[:, None] * each
            for i, kind in truth:
                step[i, kind] += 1
            change = np.zeros_like(weights)
            np.add.at(change, known, times * step[:, None, :])
            change -= decay * weights
            change[-1] = 0
            seen += change**2
            weights += rate * change / np.sqrt(seen)
    return SpanField({feature: weights[i].tolist() for feature, i in numbers.items() if math.sqrt((weights[i] ** 2).sum()) > 1e-3})


def personal_spans(text: str, field: SpanField, margin: float = MARGIN) -> list[tuple[int, int, int, bool]]:
    """All fixed spans, and those that the field adds beside them."""
    fixed = fixed_spans(text)
    added = field.best(text, [(start, end) for start, _, end in fixed], margin)
    return sorted([(*span, True) for span in fixed] + [(*span, False) for span in added])


def masked(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    """``text`` with each span, or overlapping ones together, replaced by the first one's kind in brackets."""
    parts, at = [], 0
    for start, kind, end, _ in spans:
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_personal_data(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, margin: float = MARGIN) -> DataFrame:
    """``doc, spans, masked_text`` of every row of ``docs``.

    ``doc`` is the whole row, so no column of it can clash. ``spans`` holds start
    and end in code points, the number of the kind (:data:`KINDS`) and whether a
    fixed pattern found it, ordered by start, then kind. The weights are trained
    from about ``sample_docs`` documents, chosen by a hash of ``doc_id``. A null
    text has no spans and stays null; repeated rows give equal results, and an
    empty table gives no rows.
    """
    sample = hash_sample(docs.select("doc_id", "text"), "doc_id", sample_docs).select("text").filter("text is not null")
    field = train([row[0] for row in sample.toLocalIterator()])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = ["start", "kind", "end", "fixed"]
        kinds = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("fixed", pa.bool_())]))
        for batch in batches:
            texts = batch.to_pylist()
            found = [personal_spans(text, field, margin) if text else [] for text in texts]
            yield pa.StructArray.from_arrays([
                pa.array([[dict(zip(names, span)) for span in spans] for spans in found], kinds),
                pa.array([masked(text, spans) if spans else text for text, spans in zip(texts, found)], pa.string()),
            ], names=["spans", "masked_text"])

    scanned = docs.select(F.struct("*").alias("doc")).select("doc", F.arrow_udf(run, f"spans {SPANS}, masked_text string")("doc.text").alias("found"))
    return scanned.select("doc", "found.spans", "found.masked_text")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id``, counts and digest of the fixed patterns' spans, and all ``spans`` as kind:start:end."""
    kinds, fixed = F.array(*map(F.lit, KINDS)), F.filter("spans", lambda s: s["fixed"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    counts = [F.size(F.filter(fixed, lambda s: s["kind"] == i)).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    found = find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc.doc_id", *counts, F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
