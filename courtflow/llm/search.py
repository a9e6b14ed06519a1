"""Ranked lexical search, term at a time with a limited number of accumulators.

Documents are dealt out over the cluster, and each task works through its own in
shards.  A query's terms are taken rarest first.  Every document that holds a term
gets an accumulator for its score, until what the remaining terms can still add is
less than the score of the k-th best document so far: from then on no new document
can be among the best, and only the accumulators at hand go on, to their exact
scores.  Spark merges the best documents of all shards.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtflow.llm.common import arrow_type, checkpointed, plain_words, ship_package, table

TOP = 10
QUERY_CHARS = 8 << 20  # queries are collected and searched in blocks of about so much text
SHARD_ROWS = 1 << 15  # a shard ends after so many documents
SHARD_POSTINGS = 1 << 22  # or after so many pairs of a document and a term


class Shard:
    """Postings of some documents, by term."""

    def __init__(self, sizes: np.ndarray, held: np.ndarray, terms: np.ndarray, counts: np.ndarray, documents: int, words: int):
        """``sizes`` words and ``held`` query terms per document; ``terms`` and ``counts`` of all, in that order."""
        length = 10 + 90 * sizes * documents // max(words, 1)
        where = np.repeat(np.arange(len(sizes)), held)
        order = np.argsort(terms, kind="stable")
        self.size = len(sizes)
        self.where, tf = where[order], counts[order]
        self.strength = 1000000000 * tf // (1000 * tf + 8 * length[self.where])
        names, starts = np.unique(terms[order], return_index=True)
        ends = np.append(starts[1:], len(order))
        best = np.maximum.reduceat(self.strength, starts) if len(order) else starts
        self.postings = {int(t): (int(a), int(b), int(m)) for t, a, b, m in zip(names, starts, ends, best)}

    def scores(self, terms: list[tuple[int, int]], least: int, top: int) -> np.ndarray:
        """Score of every document for a query of (term, weight), rarest first.

        Scores of the ``top`` best documents are exact, as long as they reach ``least``.
        """
        here = [(w, *self.postings[t]) for t, w in terms if t in self.postings and w > 0]
        rest = sum(w * best for w, _, _, best in here)
        seen, creating = 0, True
        total = np.zeros(self.size, np.int64)
        for weight, start, end, best in here:
            if creating and rest < max(seen, least):  # no partial score exceeds what was seen
                creating = rest >= max(least, kth_largest(total, top))
            where, more = self.where[start:end], weight * self.strength[start:end]
            if not creating:
                alive = total[where] > 0
                where, more = where[alive], more[alive]
            total[where] += more
            rest -= weight * best
            seen += weight * best
        return total


def kth_largest(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0


def best_rows(scores: np.ndarray, order: np.ndarray, least: int, top: int) -> np.ndarray:
    """The ``top`` rows with the highest scores of at least ``least`` (and above 0), equal ones by ``order``."""
    rows = np.flatnonzero(scores >= max(least, kth_largest(scores, top), 1))
    return rows[np.lexsort((order[rows], -scores[rows]))][:top]


def count_terms(docs: DataFrame, id_col: str, text_col: str, terms: list[bytes]) -> DataFrame:
    """(id, n, terms, counts) per row: its words, and the given terms it holds, by their index in the list."""
    known = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(terms)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = known.value.get
        for batch in batches:
            sizes, offsets, found, counts = [], [0], [], []
            for text in batch.column(1).to_pylist():
                words = plain_words(text or "")
                held = Counter(map(get, words))
                held.pop(None, None)
                sizes.append(len(words))
                found += held
                counts += held.values()
                offsets.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(x, pa.int32())) for x in (found, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["id", "n", "terms", "counts"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n long, terms array<int>, counts array<int>")


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches of a task, gathered until they fill a shard."""
    held, rows, postings = [], 0, 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        postings += len(batch.column("terms").flatten())
        if rows >= SHARD_ROWS or postings >= SHARD_POSTINGS:
            yield pa.Table.from_batches(held)
            held, rows, postings = [], 0, 0
    if held:
        yield pa.Table.from_batches(held)


def search_block(counted: DataFrame, items: list[tuple], item_kind: pa.DataType, item_type: str, terms: int, top: int) -> DataFrame:
    """(item, id, score): the best documents of every shard for each of ``items`` (id, indexes of its terms)."""
    documents, words = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(terms, np.int64)
    for term, n in counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect():  # one row a term at most
        frequency[term] = n
    weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in frequency]
    queries = [sorted(((t, weight[t]) for t in ts), key=lambda x: (frequency[x[0]], x[0])) for _, ts in items]
    shared = counted.sparkSession.sparkContext.broadcast((queries, pa.array([i for i, _ in items], item_kind)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, names = shared.value
        best = np.zeros((len(queries), top), np.int64)  # scores of the best documents of this task
        for part in shards(batches) if queries else ():
            part = part.combine_chunks()
            ids = part.column("id").combine_chunks()
            order = np.asarray(pc.rank(ids, sort_keys="ascending", null_placement="at_end", tiebreaker="first")).astype(np.int64)
            held = pc.list_value_length(part.column("terms")).to_numpy()
            lists = [pc.list_flatten(part.column(c)).to_numpy().astype(np.int64) for c in ("terms", "counts")]
            shard = Shard(part.column("n").to_numpy(), held, *lists, documents, words)
            items, rows, scores = [], [], []
            for i, query in enumerate(queries):
                least = int(best[i, 0])
                found = shard.scores(query, least, top)
                chosen = best_rows(found, order, least, top)
                items.append(np.full(len(chosen), i))
                rows.append(chosen)
                scores.append(found[chosen])
                best[i] = np.sort(np.concatenate([best[i], found[chosen]]))[-top:]
            items, rows, scores = map(np.concatenate, (items, rows, scores))
            yield pa.RecordBatch.from_arrays([names.take(pa.array(items)), ids.take(pa.array(rows)), pa.array(scores)], ["item", "id", "score"])

    return counted.where("size(terms) > 0").mapInArrow(run, f"item {item_type}, id {counted.schema['id'].dataType.simpleString()}, score long")


def search(
    docs: DataFrame,
    queries: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
    top: int = TOP,
    query_chars: int = QUERY_CHARS,
) -> DataFrame:
    """(``query_id``, rank, ``id_col``, score): the ``top`` best documents of every query, best first.

    Words are runs of letters, digits and non-ASCII characters in lower case.  A
    document's score adds up, over the query's different words, how rare a word is
    times how often it stands in the document for its length.  Equal scores rank by
    ascending id, null last.  Documents without a word of the query are not ranked,
    so a null or empty text is never found and a null or empty query finds nothing.
    Queries with the same id are one query of all their words; repeated documents
    rank one by one.

    Queries are collected in blocks of about ``query_chars`` characters, and every
    block is searched in all documents.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(query_text).cast("string"), F.lit(""))
    asked = queries.select(F.col(query_id).alias("item"), text.alias("text"))
    blocks = -(-(asked.agg(F.sum(F.length("text"))).first()[0] or 0) // query_chars)
    kind = queries.schema[query_id].dataType
    found = None
    for block in range(max(blocks, 1)):
        words: dict[object, set[bytes]] = {}
        for item, query in asked.where(F.pmod(F.xxhash64("item"), F.lit(max(blocks, 1))) == block).collect():
            words.setdefault(item, set()).update(plain_words(query))
        terms = sorted(set().union(*words.values()))
        index = {t: i for i, t in enumerate(terms)}
        items = [(item, [index[w] for w in ws]) for item, ws in words.items()]
        counted = checkpointed(count_terms(docs, id_col, text_col, terms))
        part = search_block(counted, items, arrow_type(kind), kind.simpleString(), len(terms), top)
        found = part if found is None else found.union(part)
    place = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top)
    return ranked.select(F.col("item").alias(query_id), "rank", F.col("id").alias(id_col), "score")


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))

# The same search in SQL, over the tables documents and benchmark.
SEARCH_SQL = r"""
WITH word AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), size AS (
    SELECT doc_id, count(*) AS n FROM word GROUP BY doc_id
), corpus AS (
    SELECT count(*) AS docs, sum(n)::BIGINT AS words FROM size
), posting AS (
    SELECT doc_id, term, count(*) AS tf FROM word WHERE term IN (SELECT term FROM asked) GROUP BY doc_id, term
), weight AS (
    SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM posting, corpus GROUP BY term, docs
), scored AS (
    SELECT item_id, doc_id,
           sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // words))))::BIGINT AS score
    FROM asked JOIN posting USING (term) JOIN weight USING (term) JOIN size USING (doc_id), corpus
    GROUP BY item_id, doc_id
), ranked AS (
    SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
    FROM scored WHERE score > 0
)
SELECT * FROM ranked WHERE rank <= 10
"""
