"""Spelling variants against a brute-force comparison of all words."""

import random

from matchday.llm import spellings


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter makes ``a`` equal ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def made_up_words(count):
    rng = random.Random(3)
    return {"".join(rng.choices("aabé", k=rng.choice([1, 2, 4, 5, 6, 9]))): rng.choice([1, 2, 4, 8, 8]) for _ in range(count)}


def test_pairs_do_not_depend_on_the_size_of_groups(spark):
    counts = made_up_words(300) | {"a" * 3000: 3, "a" * 1500 + "b" + "a" * 1500: 9, "a" * 2999 + "b": 4}
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long")
    expected = {(a, b, counts[b]) for a in counts for b in counts if one_edit(a, b)}
    for letters in (20_000, 60):
        found = [tuple(row) for row in spellings.near_words(vocabulary, group_letters=letters).collect()]
        assert len(found) == len(set(found)) and set(found) == expected


def test_forms_and_roots(spark):
    counts = {w: n for w, n in made_up_words(300).items()}
    rows = [(word,) for word, n in counts.items() for _ in range(n)] + [(None,), ("",)]
    found = {row["word"]: row for row in spellings.variant_forms(spark.createDataFrame(rows, "word string"), min_length=2, min_count=2).collect()}
    kept = {w: n for w, n in counts.items() if len(w) >= 2 and n >= 2}
    assert found.keys() == kept.keys()
    forms = {}
    for word, n in kept.items():
        near = [w for w in kept if one_edit(word, w)]
        best = min(near, key=lambda w: (-kept[w], w), default=None)
        forms[word] = best if best and kept[best] >= 2 * n else None
        assert (found[word]["n"], found[word]["n_near"], found[word]["form"], found[word]["form_n"]) == (n, len(near), forms[word], kept.get(forms[word]))
    for word in kept:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word]["root"] == root


def test_words_of_odd_documents(spark):
    docs = spark.createDataFrame([(1, "Éa ÉA x-y 漢K", "w"), (1, None, "w"), (None, "B÷b b", "w"), (3, " 12 ", "w"), (4, "", "w")], "doc_id long, text string, word string")
    assert [row["word"] for row in spellings.document_words(docs).orderBy("doc_id", "word").collect()] == ["b", "b÷b", "k", "x", "y", "Éa", "Éa"]
    assert spellings.variant_forms(spellings.document_words(docs.limit(0))).count() == 0
