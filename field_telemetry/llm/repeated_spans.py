"""Passages that documents share word for word, found through a graph of word runs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from field_telemetry.llm.tables import table

# An edge of the graph is a run of so many words. Edges that follow each other and share the same least
# run of ANCHOR words travel together, as one piece of a path.
EDGE, ANCHOR = 13, 5
# Of an edge's code, what is sent along with its anchor's 64 bits.
CODE_BYTES = 5
MAX_WORDS, MAX_PIECES = 300_000, 300_000
# Runs of ANCHOR words count as common if they stand so often in a sample of so many documents.
SAMPLE_DOCS, COMMON = 5_000, 25

_ODD = np.random.default_rng(29).integers(0, 2**63, EDGE, "u8") * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: what stands between ASCII white space."""
    return (text or "").encode().split()


class WordCodes(dict):
    def __missing__(self, word: bytes) -> bytes:
        code = xxhash.xxh3_64_digest(word)
        if len(self) < MAX_WORDS:
            self[word] = code
        return code


def _runs(codes: np.ndarray, size: int) -> np.ndarray:
    """A code for every run of ``size`` words."""
    count = max(len(codes) - size + 1, 0)
    return _mix(sum((codes[i:i + count] * _ODD[i] for i in range(size)), np.zeros(count, "u8")))


def _coded(texts: list[list[bytes]], codes: WordCodes) -> np.ndarray:
    return np.frombuffer(b"".join([codes[w] for words in texts for w in words]), "u8")


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes = WordCodes()
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            texts = [words_of(t) for t in batch.column(0).slice(at, 1000).to_pylist()]
            runs, n = np.unique(_runs(_coded(texts, codes), ANCHOR), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(runs[n > 1].view("i8")), pa.array(n[n > 1])], names=["run", "n"])


def common_runs(documents: DataFrame) -> np.ndarray:
    """Codes of common runs of ANCHOR words, from a sample of about SAMPLE_DOCS documents.

    They only decide which task compares an edge, never what is found.
    """
    share = min(1.0, SAMPLE_DOCS / max(documents.count(), 1))
    runs = (documents.select("text").sample(share, 5).mapInArrow(_count_runs, "run long, n long")
            .groupBy("run").agg(F.sum("n").alias("n")).filter(F.col("n") >= COMMON).select("run").toArrow())
    return np.sort(runs.column("run").to_numpy().view("u8"))


def pieces_of(texts: list[list[bytes]], codes: WordCodes, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """The paths of texts through the graph, in pieces: text, first word, number of edges, anchor; and all edges' codes.

    Common runs are the last to become anchors. An edge has one only if all
    its runs are common, and few different edges do, so no task has to
    remember everything that ever stood around a common phrase.
    """
    sizes = np.array([len(t) for t in texts], int)
    each = _coded(texts, codes)
    edges, anchors = _runs(each, EDGE), _runs(each, ANCHOR)
    if len(common):
        is_common = common[np.minimum(np.searchsorted(common, anchors), len(common) - 1)] == anchors
        anchors = anchors >> np.uint64(1) | is_common.astype("u8") << np.uint64(63)
    least = anchors[:len(edges)]
    for i in range(1, EDGE - ANCHOR + 1):
        least = np.minimum(least, anchors[i:i + len(edges)])
    text = np.repeat(np.arange(len(texts)), sizes)[:len(edges)]
    place = np.arange(len(edges)) - (np.cumsum(sizes) - sizes)[text]
    inside = place <= sizes[text] - EDGE
    edges, least, text, place = edges[inside], least[inside], text[inside], place[inside]
    first = np.ones(len(edges), bool)
    first[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(first)
    return text[at], place[at], np.diff(np.append(at, len(edges))), least[at].view("i8"), edges


PIECE = "anchor long, doc_id {id}, text_key int, start int, codes binary, until int, source_id {id}, source_start int"
FOUND = "doc_id {id}, text_key int, start int, until int, source_id {id}, source_start int"


def keyed_texts(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``text_key``, which tells rows that repeat a ``doc_id`` apart.

    It is 0 throughout where none does, which makes what is sent smaller.
    """
    repeated = documents.groupBy("doc_id").agg(F.count("*").alias("n")).filter("n > 1 and doc_id is not null")
    return documents.select("doc_id", "text", (F.lit(0) if repeated.isEmpty() else F.hash("text")).alias("text_key"))


def _cut(common: np.ndarray):
    """Pieces of every document. One that a smaller document of the same task has is known to be repeated.

    So a passage that most documents share is sent a few times by each task.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, seen = WordCodes(), {}
        for batch in batches:
            for at in range(0, batch.num_rows, 250):
                some = batch.slice(at, 250)
                ids, keys = some.column(0).to_pylist(), some.column(2)
                text, start, edges, anchor, every = pieces_of([words_of(t) for t in some.column(1).to_pylist()], codes, common)
                packed = np.ascontiguousarray(every.view("u1").reshape(-1, 8)[:, :CODE_BYTES]).tobytes()
                until, source, source_start, sent = [], [], [], []
                end = 0
                for t, place, n, key in zip(text.tolist(), start.tolist(), edges.tolist(), anchor.tolist()):
                    code = packed[end:end + n * CODE_BYTES]
                    end += n * CODE_BYTES
                    first = seen.get((key, code))
                    if first is not None and first[0] < ids[t]:
                        until.append(place + n + EDGE - 1)
                        source.append(first[0])
                        source_start.append(first[1])
                        sent.append(None)
                        continue
                    if len(seen) >= MAX_PIECES:
                        seen.clear()
                    seen[key, code] = ids[t], place
                    until.append(None)
                    source.append(None)
                    source_start.append(None)
                    sent.append(code)
                rows = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor, pa.int64()), some.column(0).take(rows), keys.take(rows), pa.array(start, pa.int32()),
                     pa.array(sent, pa.binary()), pa.array(until, pa.int32()), pa.array(source, some.column(0).type),
                     pa.array(source_start, pa.int32())],
                    names=["anchor", "doc_id", "text_key", "start", "codes", "until", "source_id", "source_start"])
    return read


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches of pieces sorted by anchor and document, each with its first source."""
    names = ["doc_id", "text_key", "start", "until", "source_id", "source_start"]
    current, first = None, {}
    for batch in batches:
        if not batch.num_rows:
            continue
        known = batch.filter(pc.is_valid(batch.column("until")))
        yield known.select(names)
        anchors = batch.column("anchor").to_numpy()
        same = anchors[1:] == anchors[:-1]
        shared = np.concatenate([[True], same]) | np.concatenate([same, [True]])  # the neighbours of a batch's ends are unknown
        rows = batch.filter(pa.array(shared)).filter(pc.is_valid(batch.filter(pa.array(shared)).column("codes")))
        found = []
        for anchor, doc, key, start, codes in zip(*(rows.column(n).to_pylist() for n in ("anchor", "doc_id", "text_key", "start", "codes"))):
            if anchor != current:
                current, first = anchor, {}
            open_ = None
            for i in range(len(codes) // CODE_BYTES):
                source, place = first.setdefault(codes[i * CODE_BYTES:(i + 1) * CODE_BYTES], (doc, start + i))
                if source == doc:
                    open_ = None
                elif open_ and open_[4] == source and open_[5] - open_[2] == place - start - i:
                    open_[3] += 1
                else:
                    open_ = [doc, key, start + i, start + i + EDGE, source, place]
                    found.append(open_)
        yield pa.RecordBatch.from_arrays([pa.array([f[c] for f in found], known.column(n).type) for c, n in enumerate(names)], names=names)


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Where documents repeat 13 or more words in a row of one with a smaller ``doc_id``.

    Returns ``doc_id``, ``text_key``, ``start`` and ``until`` (words, from 0, end
    exclusive), and where the same words stand first: ``source_id`` and
    ``source_start``. Words are what stands between ASCII white space,
    unchanged. Spans with different sources may overlap; together they cover
    exactly the words of repeated runs.

    Runs of 13 words are the edges of a graph of word sequences. Edges that
    follow each other in a text travel in pieces, to the task that owns the
    piece's least run of five words, where equal edges meet. Repeated stretches
    are joined to the longest paths along which the source's coordinates
    advance with the document's own.

    Documents with a null id neither have nor give spans. Repeated rows have
    the same spans each.
    """
    return _spans(keyed_texts(documents))


def _spans(documents: DataFrame) -> DataFrame:
    id_type = documents.schema["doc_id"].dataType.simpleString()
    pieces = documents.filter("doc_id is not null").mapInArrow(
        _cut(common_runs(documents)), PIECE.format(id=id_type))
    stretches = (pieces.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
                 .mapInArrow(_match, FOUND.format(id=id_type)).repartition("doc_id", "text_key"))
    path = Window.partitionBy("doc_id", "text_key", "source_id", F.col("source_start") - F.col("start")).orderBy("start", "until")
    reached = F.max("until").over(path.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")
    joined = stretches.withColumn("begins", begins).withColumn("path", F.sum("begins").over(path))
    return joined.groupBy("doc_id", "text_key", "source_id", (F.col("source_start") - F.col("start")).alias("shift"), "path").agg(
        F.min("start").alias("start"), F.max("until").alias("until")).select(
        "doc_id", "text_key", "start", "until", "source_id", (F.col("start") + F.col("shift")).alias("source_start"))


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            some = batch.slice(at, 500)
            total, removed, kept = [], [], []
            for text, spans in zip(some.column(1).to_pylist(), some.column(2).to_pylist()):
                words, parts, behind = words_of(text), [], 0
                for span in spans or []:
                    if span["start"] > behind:
                        parts += words[behind:span["start"]]
                    behind = max(behind, span["until"])
                parts += words[behind:]
                total.append(len(words))
                removed.append(len(words) - len(parts))
                kept.append(b" ".join(parts).decode())
            yield pa.RecordBatch.from_arrays([some.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept)],
                                             names=["doc_id", "n_words", "n_removed", "text"])


def without_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``text``: the words that no earlier document has in the same run of 13.

    Kept words are joined by single spaces. Every row gives one, null texts have no words.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    keyed = keyed_texts(documents)
    spans = _spans(keyed).groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_set(F.struct("start", "until"))).alias("spans"))
    return (keyed.join(spans, ["doc_id", "text_key"], "left")
            .select("doc_id", "text", "spans").mapInArrow(_keep, f"doc_id {id_type}, n_words long, n_removed long, text string"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier ones, with a digest of the words that stay."""
    return without_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
