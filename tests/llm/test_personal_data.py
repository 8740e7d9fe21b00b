"""Personal data: fixed patterns against their plain form, and the learned spans on values kept out of training."""

import random
import re

import numpy as np
import pytest

from matchday.llm import personal_data as pd

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([ -]?[0-9])+", r"\+[0-9][ ().0-9-]+[0-9]"]


def plain_spans(text):
    found = []
    for kind, pattern in enumerate(PLAIN):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match.group())
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            luhn = sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0
            if [True, all(int(p) < 256 for p in match.group().split(".")) if kind == pd.IP else True,
                    12 <= len(digits) <= 19 and luhn, 9 <= len(digits) <= 15][kind]:
                found.append((match.start(), kind, match.end()))
    return sorted(found)


@pytest.fixture(scope="module")
def field():
    return pd.train([])


def test_fixed_spans_equal_the_plain_patterns():
    rng = random.Random(6)
    for _ in range(20_000):
        text = "".join(rng.choices("ab.12 0-+(@)4_é", k=rng.randrange(40)))
        assert pd.fixed_spans(text) == plain_spans(text)


def test_held_out_values_are_found(field):
    rng, right, wrong, wanted = np.random.default_rng(99), 0, 0, 0
    for _ in range(1000):
        value, kind = pd._drawn(rng)
        found = [(kind_, start, end) for start, kind_, end in field.best(f"see {value}, please")]
        expected = [] if kind is None else [(kind, 4, 4 + len(value))]
        right += bool(expected) and found == expected
        wanted += bool(expected)
        wrong += found != expected and bool(found)
    assert right >= 0.9 * wanted and wrong <= 20


def test_spans_are_the_best_disjoint_set(field):
    # Made-up numbers that touch each other.
    text = "(212) 555-0187 212.555.0199 joe(at)mail.com"
    (start, end), = pd.windows(text[:27])
    edges, spans = pd.candidates(text, start, end)
    scored = [(edges[a], edges[b], max(field.scores(text, edges[a], edges[b])) - pd.MARGIN) for a, b in spans]

    def best(at):
        return max([0.0] + [score + best(end) for start, end, score in scored if start >= at and score > 0])

    found = field.best(text[:27] + "\n")
    assert sum(field.scores(text, a, b)[kind] - pd.MARGIN for a, kind, b in found) == pytest.approx(best(0))


def test_odd_documents(spark):
    # Made-up personal data.
    texts = [None, "", "é🙂 a@b.co +1 (555) 010-0199", "1" * 100_000, "(" * 100_000, "@" * 10_000, "a" * 100_000, "1.2.3.4"]
    docs = spark.createDataFrame([(i or None, text, "x", "y") for i, text in enumerate(texts)] * 2, "doc_id long, text string, spans string, doc string")
    found = pd.find_personal_data(docs).collect()
    assert len(found) == 2 * len(texts) and all(row["doc"]["spans"] == "x" for row in found)
    by_text = {row["doc"]["text"]: row for row in found}
    assert by_text[None]["masked_text"] is None and by_text[""]["spans"] == []
    assert by_text[texts[2]]["masked_text"] == "é🙂 [email] [phone]"
    assert [(s["start"], s["end"]) for s in by_text["1.2.3.4"]["spans"]] == [(0, 7)]
    assert pd.find_personal_data(docs.limit(0)).count() == 0
