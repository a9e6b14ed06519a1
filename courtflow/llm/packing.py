"""Packs tokenized documents into fixed-length training sequences by patterns of lengths.

Only the histogram of lengths reaches the driver: at most one count per length
up to the sequence length.  Non-negative least squares chooses how often each
pattern of a few documents repeats, what rounding leaves is packed by best fit,
and every document then finds its place from its rank among those as long.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from array import array
from itertools import chain

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtflow.llm.common import checkpointed, map_texts, ship_package, table

SEQUENCE_TOKENS = 4096
END_ID = 1  # follows each document
TOKENIZER_FILE = "word_bpe_49k.json"

BINS = 64  # length classes that patterns are made of
PATTERN_DOCUMENTS = 4

CACHED = 150_000  # words remembered by a worker before it starts anew; workers outlive the job and keep them
CACHED_LENGTH = 64
GROUP_CHARS = 1_000_000

# str.split() also ends words at these, the tokenizer does not.
_not_space = re.compile("[\x1c-\x1f]")
_space = re.compile(r"[^\S\x1c-\x1f]+")
_tokenizers: dict[str, WordTokenizer] = {}


class WordTokenizer:
    """Token ids of whole texts for a tokenizer that drops white space, so that words can be encoded one by one.

    Words and the pieces that the tokenizer splits them into are remembered, up
    to a limit.  Words have two generations: the younger one, once full, replaces
    the older, so that words in frequent use stay.  Most words are letters with at
    most one mark after them; how the tokenizer writes each letter and which marks
    it parts from them is asked once, and only other words are split by it.  Text
    that looks like a special token is ordinary text.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.normalize = self.tokenizer.normalizer.normalize_str
        self.split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.model = self.tokenizer.model
        self.words: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.letters: dict[str, str] = {}
        self.marks = {c for c in string.punctuation if [p for p, _ in self.split(f"a{c}")] == ["a", c]}
        self.pieces: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        out, group, size = [], [], 0
        for t in texts:
            group.append(_space.split(t) if _not_space.search(t) else t.split())
            size += len(t)
            if size >= GROUP_CHARS:
                out += self._encode(group)
                group, size = [], 0
        return out + self._encode(group)

    def _encode(self, group: list[list[str]]) -> list[bytes]:
        if len(self.words) > CACHED:
            self.earlier, self.words = self.words, {}
        if len(self.pieces) > CACHED:
            self.pieces.clear()
        words, earlier, marks = self.words, self.earlier, self.marks
        new = []
        for word in set(chain.from_iterable(group)).difference(words):
            if word in earlier:
                words[word] = earlier[word]
            else:
                new.append(word)
        for word, normal in zip(new, self.normalize(" ".join(new)).split(" ")):
            mark = normal[-1:]
            letters = normal[:-1] if mark in marks else normal
            if letters.isalpha() and (letters.isascii() or (letters := self.written(letters))):
                words[word] = self.piece(letters) + self.piece(mark) if mark in marks else self.piece(letters)
            else:
                words[word] = b"".join([self.piece(p) for p, _ in self.split(normal)])
        out = [b"".join(map(words.__getitem__, g)) for g in group]
        for word in new:
            if len(word) > CACHED_LENGTH:
                del words[word]
        return out

    def written(self, letters: str) -> str:
        """The one piece that the tokenizer makes of ``letters``; empty if it parts any of them from others."""
        try:
            written = [self.letters[c] for c in letters]
            return "".join(written) if all(written) else ""
        except KeyError:
            for c in set(letters).difference(self.letters):
                pieces = [p for p, _ in self.split(f"a{c}a")]
                self.letters[c] = pieces[0][1:-1] if len(pieces) == 1 else ""
            return self.written(letters)

    def piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            ids = array("I", [t.id for t in self.model.tokenize(piece)]).tobytes()
            if len(piece) <= CACHED_LENGTH:
                self.pieces[piece] = ids
        return ids


def _tokenizer(definition: str) -> WordTokenizer:
    if definition not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[definition] = WordTokenizer(definition)
    return _tokenizers[definition]


def nnls(a: np.ndarray, b: np.ndarray, rounds: int = 1000) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by an active set."""
    x = np.zeros(a.shape[1])
    active = np.zeros(a.shape[1], bool)
    for _ in range(rounds):
        gradient = a.T @ (b - a @ x)
        gradient[active] = 0
        if gradient.max(initial=0) <= 1e-6 * max(1.0, b.max(initial=0)):
            break
        active[gradient.argmax()] = True
        while active.any():
            own = np.flatnonzero(active)
            target = np.linalg.lstsq(a[:, own], b, rcond=None)[0]
            if (target > 0).all():
                x[:] = 0
                x[own] = target
                break
            short = target <= 0
            step = (x[own][short] / np.maximum(x[own][short] - target[short], 1e-12)).min()
            x[own] += step * (target - x[own])
            active[own[x[own] <= 1e-9]] = False
            x[~active] = 0
    return x


def patterns(total: int = BINS, most: int = PATTERN_DOCUMENTS) -> list[tuple[int, ...]]:
    """Every way to write ``total`` as a sum of at most ``most`` parts, largest first."""

    def split(rest, top, parts):
        if not rest:
            yield ()
        elif parts:
            for p in range(min(rest, top), (rest - 1) // parts, -1):
                for more in split(rest - p, p, parts - 1):
                    yield (p, *more)

    return list(split(total, total, most))


def plan(histogram: dict[int, int], tokens: int = SEQUENCE_TOKENS) -> list[tuple[int, list[int]]]:
    """(repeats, lengths) of the sequences that hold every length of ``histogram`` as often as it counts."""
    left = np.zeros(tokens + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    present = sum(1 << int(i) for i in np.flatnonzero(left))
    out: list[tuple[int, list[int]]] = []
    bins = min(BINS, tokens)
    bin_of = lambda length: -(-length * bins // tokens)

    def longest(most: int) -> int:
        return (present & ((1 << (most + 1)) - 1)).bit_length() - 1

    def fill(lengths: list[int], repeats: int) -> int:
        """Completes ``lengths`` by best fit and packs the result as often as it can, up to ``repeats``."""
        nonlocal present
        used: dict[int, int] = {}
        for length in lengths:
            used[length] = used.get(length, 0) + 1
        room = tokens - sum(lengths)
        most = room
        while most > 0 and (length := longest(most)) > 0:
            if used.get(length, 0) < left[length]:
                lengths.append(length)
                used[length] = used.get(length, 0) + 1
                room -= length
                most = min(room, length)
            else:
                most = length - 1
        n = min(repeats, *(int(left[k]) // u for k, u in used.items()))
        for k, u in used.items():
            left[k] -= n * u
            if not left[k]:
                present &= ~(1 << k)
        out.append((n, lengths))
        return n

    shapes = patterns(bins)
    matrix = np.zeros((bins, len(shapes)))
    for j, shape in enumerate(shapes):
        for p in shape:
            matrix[p - 1, j] += 1
    counts = np.zeros(bins)
    for length, n in histogram.items():
        counts[bin_of(length) - 1] += n
    wanted = np.floor(nnls(matrix, counts) + 0.5).astype(int)
    for j in np.argsort(-matrix.argmax(0), kind="stable"):
        repeats = int(wanted[j])
        while repeats > 0:
            lengths: list[int] = []
            for p in shapes[j][:-1] or shapes[j]:
                top = p * tokens // bins
                length = longest(top)
                while length > 0 and left[length] <= lengths.count(length):
                    length = longest(length - 1)
                if length <= 0 or bin_of(length) != p:
                    break
                lengths.append(length)
            else:
                repeats -= fill(lengths, repeats)
                continue
            break
    while present:
        length = longest(tokens)
        fill([length], int(left[length]))
    return out


PIECE = "piece:int,start:long,length:long,ids_crc32:long,task:int,nth:long"


def tokenized_pieces(
    docs: DataFrame, tokenizer: str, id_col: str, text_col: str, tokens: int, end_id: int, with_ids: bool
) -> DataFrame:
    """One row per piece of at most ``tokens`` ids; ``nth`` counts pieces of its length within its task."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def start():
        own, task = _tokenizer(shared.value), TaskContext.get().partitionId()
        seen: dict[int, int] = {}

        def cut(ids: bytes):
            pieces = []
            for i, at in enumerate(range(0, len(ids), 4 * tokens)):
                part = ids[at : at + 4 * tokens]
                n = len(part) // 4
                nth = seen[n] = seen.get(n, -1) + 1
                piece = (i, at // 4, n, zlib.crc32(part), task, nth)
                pieces.append((*piece, np.frombuffer(part, "<u4").tolist()) if with_ids else piece)
            return pieces

        return lambda texts: [[cut(ids + end) for ids in own.encode(texts)]]

    kind = f"p array<struct<{PIECE}{',ids:array<int>' if with_ids else ''}>>"
    return map_texts(docs, text_col, [id_col], kind, start).select(id_col, F.explode("p").alias("p")).select(id_col, "p.*")


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece: ``id_col``, piece, start, length, ids_crc32, [ids,] sequence_id, offset.

    ``tokenizer`` is the content of a tokenizer file.  Each document is its ids
    and ``end_id``; only those over ``tokens`` ids are cut.  Every piece has a
    place: pieces of one sequence follow each other from offset 0 without gaps.
    Null and empty texts are ``end_id`` alone, repeated rows are packed each,
    and an empty table gives no rows.
    """
    pieces = checkpointed(tokenized_pieces(docs, tokenizer, id_col, text_col, tokens, end_id, with_ids))
    counts = checkpointed(pieces.groupBy("task", "length").agg(F.count("*").alias("n")))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(offsets, ["task", "length"]).withColumn("rank", F.col("before") + F.col("nth"))
    placed = _placed(ranked, plan(histogram, tokens))
    return placed.select(*[c for c in pieces.columns if c not in ("task", "nth")], "sequence_id", "offset")


def _placed(ranked: DataFrame, sequences: list[tuple[int, list[int]]]) -> DataFrame:
    """Adds sequence_id and offset: the n-th piece of a length takes the n-th slot for it."""
    import pyarrow as pa

    ship_package(ranked.sparkSession)
    slots, given, first = [], {}, 0
    for repeats, lengths in sequences:
        offset = 0
        for length in lengths:
            rank = given.get(length, 0)
            slots.append((length, rank, first, offset))
            given[length] = rank + repeats
            offset += length
        first += repeats
    length, rank, sequence, offset = np.array(sorted(slots), np.int64).reshape(-1, 4).T
    keys = length << 48 | rank
    schema = ranked.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    at_length, at_rank = ranked.columns.index("length"), ranked.columns.index("rank")

    def run(batches):
        for b in batches:
            own_length, own_rank = (b.column(i).to_numpy(zero_copy_only=False) for i in (at_length, at_rank))
            slot = np.searchsorted(keys, own_length << 48 | own_rank, "right") - 1
            places = [pa.array(sequence[slot] + own_rank - rank[slot]), pa.array(offset[slot])]
            yield pa.RecordBatch.from_arrays([*b.columns, *places], schema.names)

    return ranked.mapInArrow(run, schema)


def tokenizer_definition(folder: str | None = None) -> str:
    """The tokenizer file in ``folder`` (default: the folder TOKENIZER_DIR names), under two megabytes."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4096."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_definition())
