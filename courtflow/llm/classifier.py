"""A small byte-level convolutional network that scores texts for quality.

Every byte becomes a fixed vector (its character class and a code of its own).
Learned filters run over windows of eight bytes, are max-pooled over overlapping
chunks that cover the whole text, and the chunks' mean and maximum give one
probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.common import keep_where, map_texts, table

FILTERS = 16
STEP = 4  # bytes between windows; a window is two steps long
HALF = 32  # windows in half a chunk; chunks overlap by half
CODE_DIMS = 5

TRAIN_ROWS = 4000  # labelled rows that the network is fitted on
UPDATES = 600
BATCH = 64
LEARNING_RATE = 0.01
HELD_OUT_FOLDS = 5  # one fold of ids in so many is never learnt from
GOOD = 0.3  # score from which a text counts as good
GROUP_BYTES = 1 << 19


def _byte_vectors() -> np.ndarray:
    b = np.arange(256)
    lower, upper, digit = (b >= 97) & (b <= 122), (b >= 65) & (b <= 90), (b >= 48) & (b <= 57)
    space, stop = np.isin(b, list(b" \t\n\r")), np.isin(b, list(b".,;:!?'\"()-"))
    known = lower | upper | digit | space | stop
    other = (b > 32) & (b < 127) & ~known
    classes = np.stack([lower, upper, digit, space, stop, other, b >= 128], 1).astype(np.float32)
    codes = np.random.default_rng(7).choice([-0.5, 0.5], (256, CODE_DIMS)).astype(np.float32)
    vectors = np.concatenate([classes, codes], 1)
    vectors[0] = 0  # padding
    return vectors


BYTES = _byte_vectors()
WIDTH = BYTES.shape[1]


@dataclass
class Network:
    filters: np.ndarray  # (2 * STEP * WIDTH, FILTERS)
    bias: np.ndarray
    weights: np.ndarray  # (2 * FILTERS,) for the chunks' mean and maximum
    offset: float

    def pooled(self, texts: list[bytes], where: bool = False):
        """Each chunk's filter maxima, the first chunk of each text, and with ``where`` the windows they come from."""
        block = STEP * HALF
        sizes = [max(2, -(-(len(t) + 1) // block)) for t in texts]
        rows = np.frombuffer(b"".join(t.ljust(n * block, b"\0") for t, n in zip(texts, sizes)), np.uint8)
        steps = BYTES[rows].reshape(-1, STEP * WIDTH)
        half = STEP * WIDTH
        values = steps @ self.filters[:half]
        second = steps @ self.filters[half:]
        values[:-1] += second[1:]
        ends = np.cumsum(sizes)
        last = ends * HALF - 1  # a text's last window must not see the next text
        values[last[:-1]] -= second[last[:-1] + 1]
        values = values.reshape(-1, HALF, FILTERS)
        top = values.max(1)
        inner = np.ones(len(top), bool)
        inner[ends - 1] = False
        begin = np.flatnonzero(inner)
        chunks = np.maximum(top[begin], top[begin + 1])
        first = np.concatenate([[0], np.cumsum(np.array(sizes) - 1)[:-1]])
        if not where:
            return chunks, first
        at = values.argmax(1) + np.arange(len(top))[:, None] * HALF
        return chunks, first, np.where(top[begin] >= top[begin + 1], at[begin], at[begin + 1]), steps

    def features(self, chunks: np.ndarray, first: np.ndarray):
        active = np.maximum(chunks + self.bias, 0)
        counts = np.diff(np.append(first, len(chunks)))[:, None]
        return active, counts, np.add.reduceat(active, first) / counts, np.maximum.reduceat(active, first)

    def score(self, texts: list[bytes]) -> np.ndarray:
        out, group, size = [], [], 0
        for i, t in enumerate(texts):
            group.append(t)
            size += len(t)
            if size >= GROUP_BYTES or i == len(texts) - 1:
                _, _, mean, top = self.features(*self.pooled(group))
                logit = np.concatenate([mean, top], 1) @ self.weights + self.offset
                out.append(1 / (1 + np.exp(-np.clip(logit.astype(float), -50, 50))))
                group, size = [], 0
        return np.concatenate(out) if out else np.empty(0)


def fit(texts: list[bytes], labels: list[int], updates: int = UPDATES, seed: int = 1) -> Network:
    """A network fitted by Adam on logistic loss in which the rarer label weighs more.

    Without texts, its scores mean nothing but are still between 0 and 1.
    """
    rng = np.random.default_rng(seed)
    net = Network(
        (rng.standard_normal((2 * STEP * WIDTH, FILTERS)) * 0.2).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        (rng.standard_normal(2 * FILTERS) * 0.1).astype(np.float32),
        0.0,
    )
    y = np.array(labels, np.float32)
    params = [net.filters, net.bias, net.weights, np.zeros(1, np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    good = y.mean() if len(y) else 0.5
    weight = np.sqrt(np.where(y > 0, 0.5 / max(good, 0.01), 0.5 / max(1 - good, 0.01))).astype(np.float32)
    order = np.empty(0, int)
    for turn in range(1, updates + 1 if len(y) else 1):
        if not len(order):
            order = rng.permutation(len(texts))
        rows, order = order[:BATCH], order[BATCH:]
        rate = LEARNING_RATE * (1 - turn / (updates + 1))
        for p, g, (m, v) in zip(params, _gradients(net, [texts[r] for r in rows], y[rows], weight[rows]), moments):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= rate * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.999**turn)) + 1e-6)
        net.offset = float(params[3][0])
    return net


def _gradients(net: Network, texts: list[bytes], y: np.ndarray, weight: np.ndarray):
    """Gradients of the mean loss, summed over groups of texts so that long ones do not fill the memory together."""
    total, begin, size = None, 0, 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= GROUP_BYTES or i == len(texts) - 1:
            group = slice(begin, i + 1)
            part = _group_gradients(net, texts[group], y[group], weight[group] / len(y))
            total = part if total is None else [a + b for a, b in zip(total, part)]
            begin, size = i + 1, 0
    return total


def _group_gradients(net: Network, texts: list[bytes], y: np.ndarray, weight: np.ndarray):
    chunks, first, at, steps = net.pooled(texts, where=True)
    active, counts, mean, top = net.features(chunks, first)
    features = np.concatenate([mean, top], 1)
    error = (1 / (1 + np.exp(-np.clip(features @ net.weights + net.offset, -50, 50))) - y) * weight
    text_of = np.repeat(np.arange(len(y)), counts[:, 0])
    back = error[text_of, None] * (net.weights[:FILTERS] / counts[text_of] + net.weights[FILTERS:] * (active == top[text_of]))
    back = (back * (active > 0)).astype(np.float32)
    after = np.minimum(at + 1, len(steps) - 1)
    filters = np.stack(
        [np.concatenate([back[:, f] @ steps[at[:, f]], back[:, f] @ steps[after[:, f]]]) for f in range(FILTERS)], 1
    )
    return filters, back.sum(0), features.T @ error, np.array([error.sum()], np.float32)


def held_out(id_col: str) -> F.Column:
    """Whether a row belongs to the fold that no network learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % HELD_OUT_FOLDS == 0


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Network:
    """A network fitted on the whole texts of at most TRAIN_ROWS labelled rows outside the held-out fold.

    Rows are taken in the order of a hash of their id, so the sample is the same
    for the same labels.  Rows without text or label are left out.
    """
    known = labels.where(F.col(label_col).isNotNull() & ~held_out(id_col)).select(id_col, F.col(label_col).alias("_label"))
    chosen = known.dropDuplicates([id_col]).orderBy(F.xxhash64(id_col), id_col).limit(TRAIN_ROWS)
    rows = docs.select(id_col, F.col(text_col).alias("_text")).join(F.broadcast(chosen), id_col).where("_text IS NOT NULL")
    sample = sorted(tuple(r) for r in rows.select(id_col, "_text", "_label").limit(2 * TRAIN_ROWS).collect())
    return fit([t.encode() for _, t, _ in sample], [y for *_, y in sample])


def score_texts(docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, score double) of every row's whole text; null scores as the empty text, repeated rows alike."""

    def start():
        return lambda texts: [network.score([t.encode() for t in texts])]

    return map_texts(docs, text_col, [id_col], "score double", start)


def keep_good_texts(docs: DataFrame, network: Network, text_col: str = "text", good: float = GOOD) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``good``."""
    return keep_where(docs, text_col, lambda: lambda texts: [network.score([t.encode() for t in texts]) >= good])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a network fitted on the labelled ones."""
    docs = table(spark, folder, "documents")
    scored = score_texts(docs, train(docs, table(spark, folder, "labels")))
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )
