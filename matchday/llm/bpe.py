"""Byte-level BPE encoding by dynamic programming over prefixes.

For every prefix of a piece of text, exactly one token can come last in the
prefix's encoding. :class:`PrefixTable` stores that token for each prefix, so
the encoding of any prefix is read off by walking backwards, more bytes can be
appended without touching what is there, and after an edit only the prefixes
behind it are computed again.

Which token comes last is decided by :meth:`Vocabulary.may_follow`: token ``b``
may stand after token ``a`` if merging would never have joined across the
boundary between them.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPLIT = regex.compile(PATTERN)
_NEVER = 1 << 60
# Encoded pieces a worker remembers before it starts afresh.
REMEMBERED = 200_000


class Vocabulary:
    """Tokens and ranks of a rank file, with how each token was merged."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.tokens: dict[int, bytes] = {rank: token for token, rank in self.ranks.items()}
        self.halves: dict[int, tuple[int, int]] = {}
        self.mergeable = dict(self.ranks)
        for token, rank in self.ranks.items():
            if len(token) > 1:
                parts = self._merge(token, rank)
                if len(parts) == 2:
                    self.halves[rank] = (self.ranks[parts[0]], self.ranks[parts[1]])
                else:  # no merge makes it; it only stands for a piece of exactly its bytes
                    del self.mergeable[token]
        self.packed = {rank: rank.to_bytes(4, "little") for rank in self.tokens}
        self.neighbours: dict[int, bool] = {}
        # Every ending of a token, with the token it is, or -1 if it is only an ending.
        self.endings = {token[i:]: -1 for token in self.mergeable for i in range(1, len(token))} | self.mergeable

    def _merge(self, data: bytes, below: int) -> list[bytes]:
        """``data`` merged by all ranks under ``below``, lowest first, leftmost first."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], _NEVER), i) for i in range(len(parts) - 1))
            if rank >= below:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def last_tokens(self, data: bytes, start: int, last: list[int]) -> None:
        """Append to ``last`` the last token of each prefix of ``data`` longer than ``start`` bytes."""
        find, known = self.endings.get, self.neighbours
        for end in range(start + 1, len(data) + 1):
            begin = end - 1
            while True:
                token = find(data[begin:end])
                if token >= 0:
                    if not begin:
                        break
                    pair = last[begin] << 20 | token
                    if pair not in known:
                        self.remember(pair, last[begin], token)
                    if known[pair]:
                        break
                begin -= 1
            last.append(token)

    def remember(self, pair: int, left: int, right: int) -> None:
        if len(self.neighbours) >= REMEMBERED:
            self.neighbours.clear()
        self.neighbours[pair] = self.may_follow(left, right)

    def may_follow(self, left: int, right: int) -> bool:
        """Whether ``right`` may stand directly after ``left``.

        Merging is run backwards from the two finished tokens. At each moment
        one part touches the boundary from either side; had those two been
        joined before either was merged into its own token, the encoding would
        be another one. At equal ranks the leftmost merge comes first.
        """
        left_until = right_until = _NEVER
        while True:
            joined = self.ranks.get(self.tokens[left] + self.tokens[right], _NEVER)
            if joined < left_until and joined <= right_until and joined != _NEVER:
                return False
            left_made = left if left in self.halves else -1
            right_made = right if right in self.halves else -1
            if left_made > right_made:
                left_until, left = left, self.halves[left][1]
            elif right_made >= 0:
                right_until, right = right, self.halves[right][0]
            else:
                return True


class PrefixTable:
    """The last token of every prefix of a growing byte string."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def append(self, data: bytes) -> None:
        start = len(self.data)
        self.data += data
        self.vocabulary.last_tokens(self.data, start, self.last)

    def replace(self, start: int, end: int, data: bytes) -> None:
        """Put ``data`` in place of bytes ``start`` to ``end``; prefixes up to ``start`` are kept."""
        rest, self.data = self.data[end:], self.data[:start]
        del self.last[start + 1 :]
        self.append(data + rest)

    def tokens(self, end: int | None = None) -> list[int]:
        """The encoding of the first ``end`` bytes, of all by default."""
        end, found = len(self.data) if end is None else end, []
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


class Encoder(dict):
    """Packed token ids by piece of text, worked out when first asked for."""

    def __init__(self, rank_file: bytes):
        super().__init__()
        self.vocabulary = Vocabulary(rank_file)

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.vocabulary.ranks.get(data)
        ids = [whole] if whole is not None else PrefixTable(self.vocabulary, data).tokens()
        if len(self) >= REMEMBERED:
            self.clear()
        packed = self[piece] = b"".join([self.vocabulary.packed[token] for token in ids])
        return packed

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, _SPLIT.findall(text)))


class EncodedText:
    """A text with its token ids, kept up to date through appends and edits.

    A change can move piece boundaries only from two pieces before it, as the
    longest pattern that looks beyond a letter run has three characters; the
    pieces behind it are reused from where old and new boundaries meet again.
    """

    def __init__(self, encoder: Encoder, text: str = ""):
        self.encoder, self.pieces = encoder, _SPLIT.findall(text)

    @property
    def text(self) -> str:
        return "".join(self.pieces)

    def ids(self) -> list[int]:
        return np.frombuffer(b"".join(map(self.encoder.__getitem__, self.pieces)), dtype="<u4").tolist()

    def append(self, text: str) -> None:
        kept = self.pieces[:-2]
        self.pieces = kept + _SPLIT.findall("".join(self.pieces[-2:]) + text)

    def replace(self, start: int, end: int, text: str) -> None:
        """Put ``text`` in place of the characters ``start`` to ``end``."""
        ends = np.cumsum([0, *map(len, self.pieces)])
        first = max(0, int(np.searchsorted(ends, start, side="right")) - 3)
        tail_starts = {len(self.text) - int(at): i for i, at in enumerate(ends) if at >= end}
        changed = self.text[ends[first] : start] + text + self.text[end:]
        made, left = [], len(changed)
        for match in _SPLIT.finditer(changed):
            at = len(changed) - match.start()
            if at in tail_starts and at <= len(self.text) - end:
                self.pieces = self.pieces[:first] + made + self.pieces[tail_starts[at] :]
                return
            made.append(match.group())
            left = len(changed) - match.end()
        assert left == 0 or not changed
        self.pieces = self.pieces[:first] + made


@lru_cache(maxsize=1)
def text_encoder(rank_file: bytes) -> Callable[[str | None], bytes]:
    """Encoding of whole texts; one encoder per worker process, shared by its tasks."""
    encoder = Encoder(rank_file)
    return lambda text: encoder.encode(text or "")


@lru_cache(maxsize=1)
def id_decoder(rank_file: bytes) -> Callable[[bytes | None], bytes]:
    """Decoding of packed ids, which needs the tokens alone."""
    tokens = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, rank_file.splitlines())}
    return lambda packed: b"".join(map(tokens.__getitem__, np.frombuffer(packed or b"", dtype="<u4").tolist()))


def _per_value(rank_file, prepare):
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = prepare(rank_file.value)
        for batch in batches:
            yield pa.array((work(value.as_py()) for value in batch), pa.binary(), size=len(batch))

    return F.arrow_udf(run, "binary")


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The rank file in ``tokenizer_dir``, by default the folder in ``TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, rank_file: bytes, text: str = "text", to: str = "token_ids") -> DataFrame:
    """``docs`` with its texts' token ids in column ``to``, replacing one of that name.

    The ids are packed as little-endian unsigned 32-bit integers, the form in
    which token shards are stored. A null or empty text has no ids (an empty
    value). All other columns stay as they are. The rank file is below a
    megabyte and is sent to the executors as it is.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(rank_file)
    return docs.withColumn(to, _per_value(ranks, text_encoder)(F.col(text)))


def decode_ids(docs: DataFrame, rank_file: bytes, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """``docs`` with the UTF-8 bytes that its packed ids stand for; null ids give empty bytes."""
    ranks = docs.sparkSession.sparkContext.broadcast(rank_file)
    return docs.withColumn(to, _per_value(ranks, id_decoder)(F.col(ids)))


def id_count(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every text: encoded, then decoded again."""
    ranks = read_ranks(tokenizer_dir)
    coded = decode_ids(encode_texts(docs.select("doc_id", "text"), ranks).drop("text"), ranks)
    return coded.select(
        "doc_id", id_count(F.col("token_ids")).alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token digests of all documents."""
    return token_digests(read_table(spark, root, "documents"))
