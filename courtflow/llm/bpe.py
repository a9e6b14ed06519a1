"""Byte-level BPE encoding and decoding with a rank queue over a hierarchical bitmap.

Merging works on many pre-tokens at once.  Their bytes form linked lists; a
bucket per merge rank holds the positions of pairs with that rank, and two
levels of bitmaps mark the buckets in use, so the lowest rank is found with two
find-first-set steps whatever the length of a pre-token.  Entries whose pair
has changed meanwhile are skipped when they come up.
"""

from __future__ import annotations

import base64
import gc
import os
from heapq import heappop, heappush
from itertools import chain
from re import compile as compile_re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.common import map_texts, ship_package, table

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANK_FILE = "byte_bpe_50k.tiktoken"
CACHED = 400_000  # words remembered by a worker before it starts anew
CACHED_LENGTH = 64  # longer words are not remembered
WIDTH = 9  # bits of a rank that each level of the bitmap resolves
GROUP_CHARS = 400_000  # texts are merged in groups of about this many characters

_wide_space = compile_re(r" (?:\s|\Z)")
_encoders: dict[bytes, Encoder] = {}


def merge_ranks(words: list[bytes], ranks: dict[bytes, int], width: int = WIDTH) -> list[list[int]]:
    """The token ids of each word (byte strings, possibly empty); ranks take at most 2 * ``width`` bits."""
    text = b"".join(words)
    n = len(text)
    if not n:
        return [[] for _ in words]
    part = [bytes((b,)) for b in text]
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    begin = np.cumsum([0] + [len(w) for w in words])
    for b in begin[1:].tolist():
        if b:
            after[b - 1] = -1
        if b < n:
            before[b] = -1

    rank_of = ranks.get
    current = [-1] * n  # rank of the pair that starts at each position
    buckets: dict[int, list[int]] = {}
    low = (1 << width) - 1
    fine = [0] * (1 << width)
    coarse = 0
    pairs: dict[bytes, int] = {}
    for i in range(n - 1):
        if after[i] > 0:
            pair = text[i : i + 2]
            rank = pairs.get(pair)
            if rank is None:
                rank = pairs[pair] = rank_of(pair, -1)
            if rank >= 0:
                current[i] = rank
                if rank in buckets:
                    buckets[rank].append(i)  # ascending, so the list is a heap
                else:
                    buckets[rank] = [i]
                    fine[rank >> width] |= 1 << (rank & low)
                    coarse |= 1 << (rank >> width)

    while coarse:
        high = (coarse & -coarse).bit_length() - 1
        bits = fine[high]
        rank = high << width | ((bits & -bits).bit_length() - 1)
        bucket = buckets[rank]
        lowest = rank
        while bucket and lowest == rank:
            i = heappop(bucket)
            if current[i] != rank:
                continue
            j = after[i]
            k = after[j]
            merged = part[i] = part[i] + part[j]
            after[i] = k
            current[i] = current[j] = -1
            part[j] = b""
            if k >= 0:
                before[k] = i
                new = rank_of(merged + part[k], -1)
                if new >= 0:
                    current[i] = new
                    if new in buckets:
                        heappush(buckets[new], i)
                    else:
                        buckets[new] = [i]
                        fine[new >> width] |= 1 << (new & low)
                        coarse |= 1 << (new >> width)
                    if new < lowest:
                        lowest = new
            h = before[i]
            if h >= 0:
                new = current[h] = rank_of(part[h] + merged, -1)
                if new >= 0:
                    if new in buckets:
                        heappush(buckets[new], h)
                    else:
                        buckets[new] = [h]
                        fine[new >> width] |= 1 << (new & low)
                        coarse |= 1 << (new >> width)
                    if new < lowest:
                        lowest = new
        if not bucket:
            del buckets[rank]
            fine[rank >> width] &= ~(1 << (rank & low))
            if not fine[rank >> width]:
                coarse &= ~(1 << (rank >> width))
    ends = begin.tolist()
    return [[ranks[p] for p in part[a:b] if p] for a, b in zip(ends, ends[1:])]


def parse_ranks(file: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines()) if token}


class Encoder:
    """Encodes and decodes whole texts; remembers words it has met, up to a limit."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.token = {rank: token for token, rank in ranks.items()}
        self.words: dict[str, bytes] = {}  # word to ids, as little-endian int32
        self.tokens: dict[str, bytes] = {}  # the same for pre-tokens

    def cut(self, text: str) -> list[str]:
        """Pieces that no pre-token crosses: a pre-token can only start with the space before a word."""
        if _wide_space.search(text):
            return self.split(text)
        first, *rest = text.split(" ")
        return [first, *[" " + w for w in rest]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids as little-endian int32."""
        out: list[bytes] = []
        group: list[list[str]] = []
        size = 0
        for text in texts:
            group.append(self.cut(text))
            size += len(text)
            if size >= GROUP_CHARS:
                out += self._encode(group)
                group, size = [], 0
        return out + self._encode(group)

    def _encode(self, group: list[list[str]]) -> list[bytes]:
        if len(self.words) > CACHED:
            self.words.clear()
        if len(self.tokens) > CACHED:
            self.tokens.clear()
        words, tokens = self.words, self.tokens
        new = set(chain.from_iterable(group)).difference(words)
        split = {w: self.split(w) for w in new}
        unknown = list(set(chain.from_iterable(split.values())).difference(tokens))
        merged = merge_ranks([t.encode() for t in unknown], self.ranks)
        tokens.update(zip(unknown, (np.array(ids, "<i4").tobytes() for ids in merged)))
        for word, parts in split.items():
            words[word] = b"".join(map(tokens.__getitem__, parts))
        out = [b"".join(map(words.__getitem__, pieces)) for pieces in group]
        for cache, added in ((words, new), (tokens, unknown)):
            for long in [w for w in added if len(w) > CACHED_LENGTH]:
                del cache[long]
        return out

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token.__getitem__, ids))


def encoder(file: bytes, pattern: str) -> Encoder:
    """The worker process's encoder for a rank file; later tasks find its words known."""
    key = file + pattern.encode()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(parse_ranks(file), pattern)
    return _encoders[key]


def rank_file(folder: str | None = None) -> bytes:
    """The rank file in ``folder`` (default: the folder TOKENIZER_DIR names), under a megabyte."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def encode_texts(
    docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """(``id_col``, ids array<int>): every whole text as token ids, without special tokens.

    ``ranks`` is the content of a rank file; each match of ``pattern`` is merged
    by itself.  Null and empty texts give an empty array; every row, repeated or
    not, gives one row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def start():
        own = encoder(shared.value, pattern)

        def work(texts):
            gc.disable()  # no cycles arise, and each pass would visit millions of words
            try:
                found = own.encode(texts)
            finally:
                gc.enable()
            offsets = np.cumsum([0] + [len(f) // 4 for f in found]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(found), "<i4"))
            return [pa.ListArray.from_arrays(pa.array(offsets), values)]

        return work

    return map_texts(docs, text_col, [id_col], "ids array<int>", start)


def decode_ids(encoded: DataFrame, ranks: bytes, ids_col: str = "ids", name: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its token ids stand for, as column ``name`` (null ids: no bytes)."""
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    others = [c for c in encoded.columns if c != name]
    out = encoded.select(*others, F.lit(b"").alias(name)).schema
    at = others.index(ids_col)

    def run(batches):
        decode = encoder(shared.value, SPLIT_PATTERN).decode
        for batch in batches:
            made = pa.array([decode(ids.values.to_numpy(zero_copy_only=False).tolist()) if ids.is_valid else b"" for ids in batch.column(at)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, made], [*others, name])

    return encoded.select(*others).mapInArrow(run, out)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes for every document."""
    ranks = rank_file()
    both = decode_ids(encode_texts(table(spark, folder, "documents"), ranks), ranks)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
