"""Secret scans: fixed patterns, and character models for what they miss.

Two Markov models over characters, one of random strings and one of ordinary
identifiers, are trained from labelled samples: values that the fixed patterns find
and evenly drawn strings are random, other words of the corpus are ordinary. A long
token counts as a secret if the random model explains it better by a clear
margin (log-likelihood ratio).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.common import hash_sample
from matchday.sources.tables import read_table

# Kinds in the order in which spans that start together are listed.
KINDS = ["assign", "access", "hex", "random"]
# Documents that the character models are trained from.
SAMPLE_DOCS = 2000
# Mean log-likelihood ratio per character above which a token is random.
MARGIN = 0.7
# Weight of a character's overall frequency against what was seen after its predecessor.
BACK_OFF = 5
MASK = "[secret]"
SPANS = "array<struct<start:int,kind:int,end:int,value:int>>"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}")
_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]{5,}")

_ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
_CODES = np.zeros(128, np.int64)
_CODES[[ord(c) for c in _ALPHABET]] = np.arange(len(_ALPHABET))


def fixed_spans(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, start of the secret value) of every fixed-pattern match."""
    spans = []
    lowered = text.lower()
    if any(word in lowered for word in _ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end(), m.start()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end(), m.start()) for m in _HEX.finditer(text)]
    return sorted(spans)


def markov_model(strings: list[str]) -> np.ndarray:
    """Log-probabilities of each next character, backed off to how often it occurs at all.

    From no strings it is the model of evenly random characters.
    """
    counts = np.zeros((len(_ALPHABET), len(_ALPHABET)))
    for string in strings:
        codes = _CODES[np.frombuffer(string.encode(), np.uint8)]
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
    single = (counts.sum(axis=0) + 1) / (counts.sum() + len(_ALPHABET))
    return np.log((counts + BACK_OFF * single) / (counts.sum(axis=1, keepdims=True) + BACK_OFF))


def train(texts: list[str]) -> np.ndarray:
    """Log-likelihood ratios of character pairs, random strings over ordinary identifiers.

    Labelled as random are the values that fixed patterns find and evenly drawn
    strings; as ordinary all other words but those that are to be judged.
    """
    rng = np.random.default_rng(5)
    random = ["".join(_ALPHABET[i] for i in rng.integers(0, 62, 40)) for _ in range(1000)]
    ordinary = []
    for text in texts:
        at = 0
        for start, _, end, value in fixed_spans(text):
            if start >= at:
                random.append(re.sub(r"[^A-Za-z0-9+/_=-]", "", text[value:end]))
                ordinary += _IDENTIFIER.findall(_TOKEN.sub(" ", text[at:start]))
                at = end
        ordinary += _IDENTIFIER.findall(_TOKEN.sub(" ", text[at:]))
    return markov_model(random) - markov_model(ordinary)


def secret_spans(text: str, ratios: np.ndarray, margin: float = MARGIN) -> list[tuple[int, int, int, int]]:
    """All fixed spans, and random tokens that overlap none of them."""
    fixed = fixed_spans(text)
    added = []
    for match in _TOKEN.finditer(text):
        codes = _CODES[np.frombuffer(match.group().encode(), np.uint8)]
        if ratios[codes[:-1], codes[1:]].mean() > margin and not any(s < match.end() and match.start() < e for s, _, e, _ in fixed):
            added.append((match.start(), 3, match.end(), match.start()))
    return sorted(fixed + added) if added else fixed


def masked(text: str, spans: list[tuple[int, int, int, int]]) -> str:
    """``text`` with the secret values replaced; what names them stays."""
    parts, at = [], 0
    for value, end in sorted((value, end) for _, _, end, value in spans):
        if value >= at:
            parts += [text[at:value], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan_texts(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, margin: float = MARGIN) -> DataFrame:
    """``doc, secrets, masked_text`` of every row of ``docs``.

    ``doc`` is the whole row, so no column of it can clash. ``secrets`` holds spans
    in code points and is ordered by start, then kind (:data:`KINDS`); ``value`` is
    where the secret itself begins. The models are trained from about
    ``sample_docs`` documents, chosen by a hash of ``doc_id``. A null text
    has no secrets and stays null; repeated rows give equal results, and an empty
    table gives no rows. Without any labelled secret, evenly random strings are
    looked for.
    """
    texts = [r[0] for r in hash_sample(docs.select("doc_id", "text"), "doc_id", sample_docs).select("text").filter("text is not null").toLocalIterator()]
    ratios = train(texts)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = ["start", "kind", "end", "value"]
        for batch in batches:
            texts = batch.to_pylist()
            found = [secret_spans(text, ratios, margin) if text else [] for text in texts]
            yield pa.StructArray.from_arrays([
                pa.array([[dict(zip(names, span)) for span in spans] for spans in found], pa.list_(pa.struct([(n, pa.int32()) for n in names]))),
                pa.array([masked(text, spans) if spans else text for text, spans in zip(texts, found)], pa.string()),
            ], names=["secrets", "masked_text"])

    scanned = docs.select(F.struct("*").alias("doc")).select("doc", F.arrow_udf(run, f"secrets {SPANS}, masked_text string")("doc.text").alias("scan"))
    return scanned.select("doc", "scan.secrets", "scan.masked_text")


def with_masked_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` masked and ``n_chars`` brought up to date; no document goes."""
    changed = {"text": F.col("masked_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.size("secrets") > 0, F.length("masked_text")).otherwise(F.col("doc.n_chars")).cast(docs.schema["n_chars"].dataType)
    return scan_texts(docs).select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def secret_report(docs: DataFrame) -> DataFrame:
    """``doc_id``, counts and digest of the fixed spans, and all ``spans`` as kind:start:end."""
    kinds = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return scan_texts(docs.select("doc_id", "text")).select(
        "doc.doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents."""
    return secret_report(read_table(spark, root, "documents"))
