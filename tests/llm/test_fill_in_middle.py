"""Fill-in-the-middle examples against plain splitting, and as exact round trips."""

import random
import re

import pytest
from pyspark.sql import functions as F

from matchday.llm import fill_in_middle as fim

UNITS = {"words": r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+", "lines": r"[^\n]*\n|[^\n]+", "characters": r"(?s:.)"}


@pytest.mark.parametrize("unit", UNITS)
def test_cuts_equal_plain_splitting(unit):
    rng = random.Random(2)
    for _ in range(500):
        text = "".join(rng.choices("ab é🙂\n\t\x1c ", k=rng.randrange(30)))
        parts, draws = re.findall(UNITS[unit], text), (rng.getrandbits(32), rng.getrandbits(32))
        first, second = sorted(draw % (len(parts) + 1) for draw in draws)
        assert fim.cut_places(text, draws, unit) == (len(parts), len("".join(parts[:first])), len("".join(parts[:second])))


def test_ranks_equal_counts():
    rng = random.Random(4)
    symbols = [rng.randrange(4) for _ in range(200)]
    matrix = fim.WaveletMatrix(fim.np.array(symbols, "u1"))
    assert all(matrix.rank(s, end) == symbols[:end].count(s) for s in range(4) for end in range(201))


def test_round_trip_of_odd_documents(spark):
    texts = [None, "", " ", "a", "has <S> inside", "<", "P> <P", " lead and trail \n", "é🙂 漢字\x00 x" * 50, "word " * 50_000]
    rows = [(i if i else None, text, "f", "o") for i, text in enumerate(texts * 12)]
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, text string, form string, output string")
    made = fim.fill_in_middle(docs, changed=90).withColumn("back", fim.restored(F.col("output"), F.col("form"))).collect()
    assert len(made) == len(rows) + 5
    assert all(row["back"] == (row["doc"]["text"] or "") for row in made)
    assert {row["form"] for row in made} == {"plain", "spm", "psm"}
    for row in made:
        kept = row["doc"]["text"] or ""
        if not kept or "<S>" in kept:
            assert row["form"] == "plain" and row["prefix_chars"] is None
        if row["form"] != "plain":
            assert f"<P>{kept[: row['prefix_chars']]}" in row["output"] and row["output"].startswith("<S>" if row["form"] == "spm" else "<P>")
    assert fim.fill_in_middle(docs.limit(0)).count() == 0
