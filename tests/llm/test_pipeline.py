"""The whole pipeline on a small table of documents made up for the test."""

import random

import corpus_pipeline
from matchday.llm import bpe

# Words of two made-up languages.
WORDS = {"en": "the of and cat dog house walks sees over under green tree stone river".split(), "de": "der und die Katze Hund Haus geht sieht auf unter Baum Stein Fluss grün".split()}


def prose(rng, language, words=80):
    return " ".join(f"{rng.choice(WORDS[language])}{rng.choice(['', '', '', ' ' + str(rng.randrange(10**6))])}" for _ in range(words))


def test_documents_become_tokens(spark, tmp_path):
    rng = random.Random(1)
    rows = [(i, prose(rng, lang), lang, "made up", None) for i in range(120) for lang in [["en", "de"][i % 2]]]
    benchmark = prose(rng, "en", 40)
    rows += [
        (200, rows[3][1], "de", "copy", None), (201, benchmark, "en", "leak", None), (202, "12345 !!", None, "no language", None), (203, None, None, "null", None),
        (204, rows[4][1] + " " + prose(rng, "en") + " password = hunter2secret", "en", "secret", None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {row["doc_id"]: row for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not found.keys() & {200, 201, 202, 203}
    assert len(found.keys() & set(range(120))) >= 115
    ids = spark.createDataFrame([(found[204]["token_ids"],)], "token_ids binary")
    decoded = bytes(bpe.decode_ids(ids, bpe.read_ranks()).first()["decoded"])
    assert b"hunter2secret" not in decoded and b"password = [secret]" in decoded and found[204]["n_tokens"] > 0
