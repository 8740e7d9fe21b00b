"""Language identification from averaged hashed subword embeddings.

A text is the average of the embeddings of its hashed byte trigrams and
four-grams, followed by a linear softmax. Both layers are trained by
stochastic gradient descent in numpy. Scores are calibrated on texts kept out
of the training, so a text is rejected if its language is more likely wrong
than right.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.common import hash_sample
from matchday.sources.tables import read_table

BUCKETS, SIZE = 8192, 16
# Labelled documents that the model is trained from.
SAMPLE_DOCS = 4000
REJECT_BELOW = 0.5
UNKNOWN = "und"

# Everything in ASCII but letters separates words.
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
_HAS_LETTER = re.compile(r"[^\W\d_]")


def has_letter(text: str | None) -> bool:
    match = _HAS_LETTER.search(text or "")
    return match is not None and (match.group().isalpha() or any(map(str.isalpha, text)))


def subwords(text: str) -> np.ndarray:
    """How often each bucket occurs among the text's subwords, as shares."""
    words = b" ".join(text.lower().encode().translate(_LETTERS).split())
    codes = np.frombuffer(b" " + words + b"  ", np.uint8).astype(np.uint32)
    three = codes[:-3] * np.uint32(0x9E3779B1) + codes[1:-2] * np.uint32(0x85EBCA77) + codes[2:-1] * np.uint32(0xC2B2AE3D)
    four = three * np.uint32(0x27D4EB2F) + codes[3:] * np.uint32(0x165667B1)
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    counts = np.bincount(three >> shift, minlength=BUCKETS) + np.bincount(four >> shift, minlength=BUCKETS)
    return (counts / (2 * len(three))).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


class LanguageModel:
    """Languages and the score table: the product of both layers and the calibration."""

    def __init__(self, texts: list[str], languages: list[str], epochs: int = 30, batch: int = 32, rate: float = 30.0):
        self.languages = sorted(set(languages))
        number = {language: i for i, language in enumerate(self.languages)}
        y = np.array([number[language] for language in languages], np.int64)
        x = np.stack([subwords(text) for text in texts]) if texts else np.zeros((0, BUCKETS), np.float32)
        rng = np.random.default_rng(7)
        order = rng.permutation(len(y))
        kept_out, order = np.split(order, [len(y) // 10])
        embed = rng.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32)
        out = np.zeros((SIZE, len(self.languages)), np.float32)
        bias = np.zeros(len(self.languages), np.float32)
        for epoch in range(epochs):
            rng.shuffle(order)
            step = rate * (1 - epoch / epochs)
            for at in range(0, len(order), batch):
                rows = order[at : at + batch]
                hidden = x[rows] @ embed
                error = _softmax(hidden @ out + bias)
                error[np.arange(len(rows)), y[rows]] -= 1
                error /= len(rows)
                back = error @ out.T
                out -= step / 30 * (hidden.T @ error)
                bias -= step / 300 * error.sum(axis=0)
                embed -= step * (x[rows].T @ back)
        table = embed @ out
        sharp = 1.0
        if len(kept_out):
            logits = x[kept_out] @ table + bias
            loss = {t: -np.log(_softmax(logits * t)[np.arange(len(kept_out)), y[kept_out]] + 1e-9).mean() for t in np.geomspace(0.1, 10, 41)}
            sharp = min(loss, key=loss.get)
        self.table, self.bias = (table * sharp).astype(np.float32), bias * sharp

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        scores = _softmax(subwords(text) @ self.table + self.bias)
        best = int(scores.argmax())
        return self.languages[best], float(min(scores[best], 1.0))


def train_rows(docs: DataFrame) -> DataFrame:
    """Labelled rows that may be learned from: two thirds, by a checksum of ``doc_id``."""
    return docs.filter(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull())


def held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """A model from about ``sample_docs`` labelled documents, chosen by a hash of ``doc_id``."""
    rows = hash_sample(train_rows(docs).select("doc_id", "text", "lang"), "doc_id", sample_docs).select("text", "lang")
    texts, languages = [], []
    for text, language in rows.toLocalIterator():
        texts.append(text)
        languages.append(language)
    return LanguageModel(texts, languages)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, calibrated ``score`` and ``rejected``.

    Only the text decides. Texts that are null or have no letter are ``und``
    with score 0, and so is every text if nothing was learned. Texts that are
    ``und`` or score below :data:`REJECT_BELOW` are rejected. Columns of these
    names are replaced, all others stay.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [model.predict(value.as_py()) for value in batch]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], names=["lang", "score"])

    out = docs.withColumn("_found", F.arrow_udf(run, "lang string, score double")("text"))
    return out.withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")}).withColumn(
        "rejected", (F.col("lang_pred") == UNKNOWN) | (F.col("score") < REJECT_BELOW)).drop("_found")


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents of ``docs`` whose language is not rejected, with their own columns."""
    marked = identify(docs.select(F.struct("*").alias("doc"), "text"), train(docs))
    return marked.filter(~F.col("rejected")).select("doc.*")


def language_report(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, rejected`` of every document."""
    return identify(docs.select("doc_id", "text"), train(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all documents."""
    return language_report(read_table(spark, root, "documents"))
