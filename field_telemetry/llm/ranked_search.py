"""Ranked lexical search: accumulators for rare terms, skipping by bounds for common ones."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from field_telemetry.llm.tables import staged, table

# Terms are what stands between these ASCII characters, A-Z in lower case: only digits and letters are none of them.
SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
FOLD = bytes.maketrans(SEPARATORS + bytes(range(65, 91)), b" " * len(SEPARATORS) + bytes(range(97, 123)))

# Documents of one index block, and those that share one bound.
BLOCK_DOCS, RANGE_DOCS = 8_192, 64
# A term's list is long in a block if it holds at least one document in so many.
LONG = 16


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


def _index(known: dict[bytes, int]):
    """Blocks of documents with the lists of all terms that a query asks for."""
    def block(ids: pa.Array, found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        lengths = np.array([n for n, _, _ in found], "i8")
        term = np.concatenate([t for _, t, _ in found])
        place = np.repeat(np.arange(len(found)), [len(t) for _, t, _ in found])
        often = np.concatenate([c for _, _, c in found])
        order = np.argsort(term, kind="stable")
        term, sizes = np.unique(term, return_counts=True)
        pack = lambda values, kind: pa.array([np.ascontiguousarray(values, kind).tobytes()], pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array([ids.to_pylist()], pa.list_(ids.type)), pack(lengths, "<i8"), pa.array([int((lengths > 0).sum())]),
             pa.array([int(lengths.sum())]), pa.array([term.tolist()], pa.list_(pa.int32())),
             pa.array([sizes.tolist()], pa.list_(pa.int32())), pack(place[order], "<u2"), pack(often[order], "<u4")],
            names=["doc_ids", "lengths", "documents", "terms_read", "terms", "sizes", "places", "counts"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found = [], []
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                some = batch.slice(at, 512)
                for text in some.column(1):
                    words = terms_of(text.as_py())
                    seen = Counter(map(known.get, words))
                    seen.pop(None, None)
                    found.append((len(words), np.fromiter(seen, "i4", len(seen)), np.fromiter(seen.values(), "i8", len(seen))))
                ids.append(some.column(0))
                if len(found) > BLOCK_DOCS - 512:
                    yield block(pa.concat_arrays(ids), found)
                    ids, found = [], []
        if found:
            yield block(pa.concat_arrays(ids), found)
    return read


class Block:
    """One block of the index. A term's ``gain`` in a document is its score there before its weight."""

    def __init__(self, row: dict, documents: int, terms: int) -> None:
        self.ids = np.array([-1 if i is None else i for i in row["doc_ids"]], "i8")
        self.real = np.array([i is not None for i in row["doc_ids"]])
        size = np.frombuffer(row["lengths"], "<i8")
        damp = 8 * (100 - 75 + 75 * size * documents // max(terms, 1))
        places, counts = np.frombuffer(row["places"], "<u2").astype("i8"), np.frombuffer(row["counts"], "<u4").astype("i8")
        gains = 1_000_000_000 * counts // (1000 * counts + damp[places])
        ends = np.cumsum(row["sizes"])
        self.lists, longs = {}, []
        for term, end, n in zip(row["terms"], ends.tolist(), row["sizes"]):
            self.lists[term] = places[end - n:end], gains[end - n:end]
            if n * LONG >= len(self.ids):
                longs.append(term)
        self.ranges = -(-len(self.ids) // RANGE_DOCS)
        self.long = {term: row_ for row_, term in enumerate(longs)}
        self.table = np.zeros((len(longs), self.ranges * RANGE_DOCS), "i8")
        for row_, term in enumerate(longs):
            self.table[row_, self.lists[term][0]] = self.lists[term][1]
        self.most = self.table.reshape(len(longs), self.ranges, RANGE_DOCS).max(2)

    def search(self, query: dict[int, int], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the documents that score at least ``least``, and possibly some others.

        Short lists are summed into accumulators first. From then on these
        are one more list beside the long ones: documents are visited in
        order, and ranges in which all lists' greatest gains together stay
        below ``least`` are skipped.
        """
        summed, rows, weights = np.zeros(self.ranges * RANGE_DOCS, "i8"), [], []
        for term, weight in query.items():
            if term in self.long:
                rows.append(self.long[term])
                weights.append(weight)
            elif term in self.lists:
                places, gains = self.lists[term]
                summed[places] += weight * gains
        summed, weights = summed.reshape(self.ranges, RANGE_DOCS), np.array(weights, "i8")
        bound = summed.max(1) + weights @ self.most[rows]
        open_ = np.flatnonzero(bound >= max(least, 1))
        docs = (open_[:, None] * RANGE_DOCS + np.arange(RANGE_DOCS)).ravel()
        docs = docs[docs < len(self.ids)]
        scores = summed.ravel()[docs] + weights @ self.table[np.ix_(rows, docs)]
        able = (scores >= max(least, 1)) & self.real[docs]
        return self.ids[docs[able]], scores[able]


def _search(queries: list[dict[int, int]], documents: int, terms: int, k: int):
    """Each query's best documents among all blocks that a task reads."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, "i8"), np.zeros(0, "i8"))] * len(queries)
        for batch in batches:
            for at in range(batch.num_rows):
                block = Block(batch.slice(at, 1).to_pylist()[0], documents, terms)
                for number, query in enumerate(queries):
                    ids, scores = best[number]
                    found, new = block.search(query, int(scores[-1]) if len(scores) == k else 1)
                    ids, scores = np.concatenate([ids, found]), np.concatenate([scores, new])
                    order = np.lexsort((ids, -scores))[:k]
                    best[number] = ids[order], scores[order]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(queries)), [len(i) for i, _ in best]), pa.int32()),
             pa.array(np.concatenate([np.zeros(0, "i8"), *(i for i, _ in best)])),
             pa.array(np.concatenate([np.zeros(0, "i8"), *(s for _, s in best)]))], names=["query", "doc_id", "score"])
    return read


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents (``doc_id``, an integer, and ``text``) that match each query (``item_id``, ``text``) best.

    Scores are integers: the weights of a query's terms, repeats included,
    which fall with the number of documents that hold them, times a share
    that grows with their count in a document and falls with its length.
    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` above 0; equal
    scores are ranked by ``doc_id``. Null texts have no terms; documents with a
    null id count in the statistics but are never found. Repeated rows are
    ranked each. All tasks hold the queries, so there must be few enough.

    The index has the lists of the terms asked for, in blocks of documents
    that are searched side by side.
    """
    spark = documents.sparkSession
    asked = [(row["item_id"], Counter(terms_of(row["text"]))) for row in queries.select("item_id", "text").toLocalIterator()]
    known = {term: number for number, term in enumerate(dict.fromkeys(t for _, terms in asked for t in terms))}
    id_type = documents.schema["doc_id"].dataType.simpleString()
    index = staged(documents.select("doc_id", "text").mapInArrow(_index(known), (
        f"doc_ids array<{id_type}>, lengths binary, documents long, terms_read long, terms array<int>, sizes array<int>, "
        "places binary, counts binary")), "search-index")
    n, total = index.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("terms_read"), F.lit(0))).first()
    holders = (index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("list"))
               .groupBy("list.terms").agg(F.sum("list.sizes").alias("n")).collect())  # one row for each term asked for
    weight = {row["terms"]: math.floor(1000 * math.log((2 * n + 2) / (2 * row["n"] + 1))) for row in holders}
    weighted = [{known[t]: often * weight[known[t]] for t, often in terms.items() if known[t] in weight} for _, terms in asked]
    found = index.mapInArrow(_search(weighted, n, total, k), "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    names = spark.createDataFrame([(number, item) for number, (item, _) in enumerate(asked)],
                                  f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item, out of all documents."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
