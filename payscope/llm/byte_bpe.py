"""Byte-level BPE as a transducer: tokens come out as bytes go in.

Merging by rank has a local property: a token sequence is the encoding of its
bytes exactly when every border between two neighbours lasts.  The transducer's
states are therefore tokens, each the last one of what has been read so far,
and an arc leads from a token to every token that may follow it.  Exactly one
state is reached at each byte.  Whether an arc exists is worked out from the
merges when a text first asks for it, and kept.  Tokens are emitted as soon as
no longer token can still replace them, so the lookahead is the longest token.
Decoding goes the other way, through an incremental UTF-8 decoder that holds
back an unfinished character.
"""

from __future__ import annotations

import base64
import codecs
import gc
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.text import batch, known_id, original_id, whole_text

#: How a text is split before merging; a single space always opens a match, together with what follows it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts up to this length are encoded in one go.
SHORT = 64

_MATCH = regex.compile(SPLIT)
#: A space that such a match doesn't open: one beside other white space, or at the end.
_LOOSE_SPACE = regex.compile(r"\s | \s| $")


def read_ranks(spark: SparkSession, path: str | None = None) -> dict[bytes, int]:
    """A rank file (one base64 token and its rank a line), read through Spark from any store.

    ``path`` may be left out where the environment variable TOKENIZER_DIR names
    a folder that holds ``byte_bpe_multi_50k.tiktoken``.
    """
    path = path or "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    lines = (row[0].split() for row in spark.read.text(path).collect())  # one row per token of the vocabulary
    return {base64.b64decode(line[0]): int(line[1]) for line in lines if line}


class Encoder:
    """Token ids of texts; what was worked out for one text serves the next."""

    #: Arcs, and endings of words, that are kept before starting afresh.
    LIMIT = 300_000
    #: Words of a generation.
    WORDS = 400_000

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.openings = {token[:n] for token in ranks for n in range(1, len(token))}
        #: For each opening and token, the longest token that it begins with.
        self.longest = {b"": b""}
        for token in ranks:
            last = b""
            for n in range(1, len(token) + 1):
                last = self.longest[token[:n]] = token[:n] if token[:n] in ranks else last
        self.edges: dict[tuple[bytes, int], list[tuple[int, bytes]]] = {}
        self.arcs: dict[tuple[bytes, bytes], bool] = {}
        self.endings: dict[tuple[bytes, bytes], tuple[int, ...] | None] = {}
        self.words: dict[str, tuple[int, ...]] = _Remembered(self)

    def merge(self, data: bytes, until: int = 1) -> list[bytes]:
        """Merges by rank, lowest first, down to ``until`` parts: the definition that the transducer is compiled from."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > until:
            rank, at = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, token: bytes, side: int) -> list[tuple[int, bytes]]:
        """The parts that stand at the left (0) or right (-1) edge of a token as it is merged, with their ranks, last first."""
        found = self.edges.get((token, side))
        if found is None:
            found, part = [], token
            while len(part) > 1:
                found.append((self.ranks[part], part))
                part = self.merge(part, 2)[side]
            found.append((-1, part))
            self.edges[token, side] = found
        return found

    def follows(self, before: bytes, token: bytes) -> bool:
        """Whether the transducer has an arc from ``before`` (empty: the start) to ``token``."""
        found = self.arcs.get((before, token))
        if found is None:
            if len(self.arcs) >= self.LIMIT:
                self.arcs.clear()
            found = self.arcs[before, token] = not before or self.lasts(before, token)
        return found

    def lasts(self, before: bytes, token: bytes) -> bool:
        """Whether no merge across the border of two tokens comes before the merges on either side."""
        left, right = self.edge(before, -1), self.edge(token, 0)
        i, j = len(left) - 1, len(right) - 1
        while True:
            across = self.ranks.get(left[i][1] + right[j][1])
            on_left = left[i - 1][0] if i else len(self.ranks)
            on_right = right[j - 1][0] if j else len(self.ranks)
            if across is not None and across < on_left and across <= on_right:
                return False
            if not i and not j:
                return True
            if on_left <= on_right:
                i -= 1
            else:
                j -= 1

    def transduce(self, data: bytes) -> Iterator[bytes]:
        """The tokens of ``data``, each as soon as no longer token can replace it."""
        ranks, openings = self.ranks, self.openings
        states, done, open_at = {0: b""}, 0, [0]
        for end in range(1, len(data) + 1):
            still = []
            for start in open_at:
                part = data[start:end]
                if end not in states and part in ranks and self.follows(states[start], part):
                    states[end] = part
                if part in openings:
                    still.append(start)
            if not still or end == len(data):
                tokens, at = [], end
                while at > done:
                    tokens.append(states[at])
                    at -= len(states[at])
                yield from reversed(tokens)
                states, done = {end: states[end]}, end
            still.append(end)
            open_at = still

    def onward(self, before: bytes, rest: bytes) -> tuple[int, ...] | None:
        """Token ids of ``rest`` after the token ``before``: the one path along the arcs that reaches the end, if there is one.

        Longer tokens are tried first, which is nearly always right, so this
        takes a few steps for each token where :meth:`transduce` takes some for
        each byte.  Words share their endings, so short ones are remembered.
        """
        found = self.endings.get((before, rest), False)
        if found is not False:
            return found
        ranks, longest, arcs, size = self.ranks, self.longest, self.arcs, len(rest)
        token, found = rest, None
        if rest not in ranks:
            end = min(4, size)
            while rest[:end] not in longest:
                end -= 1
            while end < size and rest[: end + 1] in longest:
                end += 1
            token = longest[rest[:end]]
        while token:
            follows = arcs.get((before, token))
            if follows or follows is None and self.follows(before, token):
                if len(token) == size:
                    found = (ranks[token],)
                    break
                after = self.onward(token, rest[len(token) :])
                if after is not None:
                    found = (ranks[token], *after)
                    break
            token = longest[token[:-1]]
        if size <= 6:
            if len(self.endings) >= self.LIMIT:
                self.endings.clear()
            self.endings[before, rest] = found
        return found

    def match(self, text: str) -> tuple[int, ...]:
        """Token ids of one match of the split pattern."""
        data = text.encode()
        whole = self.ranks.get(data)
        if whole is not None:
            return (whole,)
        return self.onward(b"", data) if len(data) <= SHORT else tuple(self.ranks[t] for t in self.transduce(data))

    def parts(self, text: str) -> Iterator[tuple[int, ...]]:
        """Token ids of a whole text, word by word."""
        if _LOOSE_SPACE.search(text):
            return map(self.words.__getitem__, _MATCH.findall(text))
        first, *words = text.split(" ")
        return chain(map(self.words.__getitem__, _MATCH.findall(first)), map(self.words.__getitem__, [" " + w for w in words]))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        return np.fromiter(chain.from_iterable(self.parts(text)), np.int32)


class _Remembered(dict):
    """Token ids of words, each a run of whole matches; long ones aren't kept.

    There are two generations: a word that is met again moves to the younger
    one, so only words not met for long are forgotten.
    """

    def __init__(self, encoder: Encoder):
        super().__init__()
        self.encoder = encoder
        self.older: dict[str, tuple[int, ...]] = {}

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = self.older.pop(word, None)
        if found is None:
            match = self.encoder.match
            plain = word.isascii() and word[1:].isalpha() and word[0] == " "
            found = match(word) if plain else tuple(chain.from_iterable(map(match, _MATCH.findall(word))))
        if len(self) >= Encoder.WORDS:
            self.older = dict(self)
            self.clear()
        if len(word) <= SHORT:
            self[word] = found
        return found


_encoders: dict[str, Encoder] = {}


def worker_encoder(name: str, ranks: Broadcast) -> Encoder:
    """One encoder for each Python worker and vocabulary ``name``, so that later tasks find its arcs."""
    if name not in _encoders:
        _encoders.clear()
        _encoders[name] = Encoder(ranks.value)
    return _encoders[name]


def decode(ids: Iterable[int], tokens: dict[int, bytes], block: int = 4096) -> Iterator[str]:
    """Text of a stream of token ids, ``block`` tokens at a time; stray bytes become U+FFFD.

    A character cut by a block's end is held back until its last byte arrives.
    """
    utf8, stream = codecs.getincrementaldecoder("utf-8")("replace"), iter(ids)
    while some := b"".join(map(tokens.__getitem__, islice(stream, block))):
        yield utf8.decode(some)
    yield utf8.decode(b"", final=True)


_counting: dict[str, tiktoken.Encoding] = {}


def counter(spark: SparkSession, ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """A function of a text column: how many tokens the whole text has.

    Where only the number matters, the compiled library counts several times
    as fast as the transducer, which gives the same tokens.
    """
    shared, name = spark.sparkContext.broadcast(ranks), uuid.uuid4().hex  # the vocabulary

    @F.arrow_udf("int")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if name not in _counting:
            _counting.clear()
            _counting[name] = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={})
        encode = _counting[name].encode_ordinary
        for texts in batches:
            yield pa.array([len(encode(text.as_py())) for text in texts], pa.int32())

    return tokens


@contextmanager
def no_cycles() -> Iterator[None]:
    """Spares code that keeps many tuples, and makes no cycles, the repeated search for such cycles: a fifth of its time."""
    was_on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_on:
            gc.enable()


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id``, ``tokens``) per row: the token ids of the whole text, none for an empty or null one."""
    shared, name = docs.sparkSession.sparkContext.broadcast(ranks), uuid.uuid4().hex  # the vocabulary
    schema = pa.schema([("id", pa.int64()), ("tokens", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(name, shared)
        for rows in batches:
            for start in range(0, rows.num_rows, 500):
                some = rows.slice(start, 500)
                with no_cycles():
                    found = list(map(encoder.encode, some.column(1).to_pylist()))
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                yield batch(schema, [some.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))])

    texts = docs.select(known_id(id_col).alias("id"), whole_text(text_col).alias("text"))
    return texts.mapInArrow(run, "id long, tokens array<int>").withColumn("id", original_id("id"))


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int], id_col: str = "id", tokens_col: str = "tokens") -> DataFrame:
    """(``id``, ``tokens``, ``text``) per row: the text that the token ids stand for; null tokens are none."""
    shared = encoded.sparkSession.sparkContext.broadcast({i: token for token, i in ranks.items()})
    schema = pa.schema([("id", pa.int64()), ("tokens", pa.list_(pa.int32())), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for start in range(0, rows.num_rows, 500):
                some = rows.slice(start, 500)
                texts = ["".join(decode(ids.values.to_numpy().tolist(), shared.value)) for ids in some.column(1)]
                yield batch(schema, [some.column(0), some.column(1).cast(schema[1].type), texts])

    rows = encoded.select(known_id(id_col).alias("id"), F.coalesce(F.col(tokens_col), F.array().cast("array<int>")).alias("tokens"))
    return rows.mapInArrow(run, "id long, tokens array<int>, text string").withColumn("id", original_id("id"))
