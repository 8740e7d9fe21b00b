"""Every operator that returns documents keeps their own columns, whatever their names, also of an empty table."""

import pytest

from matchday.llm import decontamination, language, passages, secret_scan, simhash

# Names that the operators use inside.
NAMES = ["_id", "_key", "key", "doc", "secrets", "masked_text", "_scan", "scan", "places", "cut", "fingerprint", "root", "score", "lang_pred", "rejected", "found", "spans"]
OPERATORS = {
    "repeated passages": passages.without_repeats,
    "near duplicates": simhash.one_per_group,
    "secrets": secret_scan.with_masked_secrets,
    "language": language.in_known_language,
    "benchmark text": lambda docs: decontamination.without_contaminated(docs, docs.sparkSession.createDataFrame([(1, "no such text")], "item_id long, text string")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_own_columns_stay(spark, name):
    # Made-up texts in two languages.
    texts = {"en": "the cat sat on the mat and looked at number {}", "de": "die Katze lag auf dem Bett und sah die Zahl {}"}
    rows = [(i, texts[lang].format(i * 7919), lang, *[f"{n} {i}" for n in NAMES]) for i in range(40) for lang in [["en", "de"][i % 2]]]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long, text string, lang string", *[f"`{n}` string" for n in NAMES]]))
    kept = OPERATORS[name](docs)
    assert kept.columns[: len(docs.columns)] == docs.columns
    found = kept.collect()
    assert found and all(row[n] == f"{n} {row['doc_id']}" for row in found for n in NAMES)
    assert OPERATORS[name](docs.limit(0)).count() == 0
