"""Document quality by ordinal regression on hashed text."""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from field_telemetry.llm.tables import table

BUCKETS = 1 << 18
# Words a task remembers the features of. Once so many are known, new ones are rare.
MAX_WORDS = 300_000


def _hash(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "replace")) % BUCKETS


REPEAT = _hash("repeat")


class WordFeatures(dict):
    """Hashed features of a word: itself, its first letters, its closing signs and its case.

    With ``used``, a flag per bucket, only features with a weight are listed.
    """

    def __init__(self, used: np.ndarray | None = None) -> None:
        self.used = (np.ones(BUCKETS, bool) if used is None else used).tobytes()
        self.hash = lru_cache(50_000)(_hash)

    def __missing__(self, word: str) -> bytes:
        plain, last = word.lower().strip(".,"), word[-1:]
        ids = [_hash("word " + plain), self.hash("start " + plain[:4]),
               self.hash("signs " + ("" if last.isalnum() else word[-2:])),
               self.hash("upper" if len(word) > 1 and word.isupper() else "other")]
        code = array("i", [i for i in ids if self.used[i]]).tobytes()
        if len(self) < MAX_WORDS:
            self[word] = code
        return code


def text_features(text: str | None, words: WordFeatures) -> tuple[np.ndarray, np.ndarray]:
    """Feature ids of a text and, for each, the square root of its share of the words."""
    found = (text or "").split()
    if not found:
        return np.zeros(0, "i4"), np.zeros(0)
    ids, counts = np.unique(np.frombuffer(b"".join([words[w] for w in found]), "<i4"), return_counts=True)
    repeats = sum(map(str.__eq__, found, found[1:]))
    return np.append(ids, REPEAT).astype("i4"), np.sqrt(np.append(counts, repeats) / len(found))


@dataclass
class GradeModel:
    """Weights shared by all grades, and the rising thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tail(self, score: float) -> np.ndarray:
        """Probability of a grade above each threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -35, 35)))


def fit_grades(rows: np.ndarray, ids: np.ndarray, values: np.ndarray, grades: np.ndarray, n_grades: int,
               steps: int = 300, least_rows: int = 8) -> GradeModel:
    """Maximum-likelihood cumulative-link (proportional odds) regression.

    ``rows``, ``ids`` and ``values`` list the features of all texts. Each is
    scaled by how differently the best grade and the others use it;
    features that differ little or occur in fewer than ``least_rows`` texts
    are left out, which keeps chance words of the sample from counting.
    """
    best = grades == n_grades - 1
    n_best, n_rest, prior = best.sum(), (~best).sum(), 3.0
    in_best, in_rest = np.bincount(ids, best[rows], BUCKETS), np.bincount(ids, ~best[rows], BUCKETS)
    scale = np.abs(np.log((in_best + prior) / (n_best + 2 * prior)) - np.log((in_rest + prior) / (n_rest + 2 * prior))) / 2
    scale[(in_best + in_rest < least_rows) | (scale < 0.3)] = 0
    scale[REPEAT] = 2
    kept = scale[ids] > 0
    rows, values = rows[kept], values[kept] * scale[ids[kept]]
    used, ids = np.unique(ids[kept], return_inverse=True)

    weights, size = np.zeros(len(used)), len(used)
    first, gaps = -1.0, np.zeros(n_grades - 2)
    mean, square = np.zeros(size + n_grades - 1), np.zeros(size + n_grades - 1)
    logistic = lambda x: 1 / (1 + np.exp(-np.clip(x, -35, 35)))
    for step in range(1, steps + 1):
        edges = np.concatenate([[-np.inf], first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))]), [np.inf]])
        score = np.bincount(rows, values * weights[ids], len(grades))
        upper, lower = logistic(edges[grades + 1] - score), logistic(edges[grades] - score)
        chance = np.maximum(upper - lower, 1e-12)
        by_upper, by_lower = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        pull = (by_upper - by_lower) / len(grades)
        by_weight = np.bincount(ids, values * pull[rows], size) + 1e-5 * weights
        by_edge = np.array([by_lower[grades == k + 1].sum() - by_upper[grades == k].sum()
                            for k in range(n_grades - 1)]) / len(grades)
        later = np.cumsum(by_edge[::-1])[::-1]
        slope = np.concatenate([by_weight, later[:1], later[1:] * np.exp(gaps)])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        move = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights -= 0.2 * move[:size]
        first -= 0.05 * move[size]
        gaps -= 0.05 * move[size + 1:]
    all_weights = np.zeros(BUCKETS, "f4")
    all_weights[used] = weights * scale[used]
    return GradeModel(all_weights, first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))]))


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = WordFeatures()
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            some = batch.slice(at, 500)
            found = [text_features(t, words) for t in some.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([some.column(0), pa.array([i.tobytes() for i, _ in found], pa.binary()),
                                              pa.array([v.astype("f4").tobytes() for _, v in found], pa.binary())],
                                             names=["grade", "ids", "values"])


def _fit(n_grades: int):
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = sorted((r["grade"], r["ids"], r["values"]) for b in batches for r in b.to_pylist())
        if len({g for g, _, _ in sample}) < 2:
            return
        ids = [np.frombuffer(i, "<i4") for _, i, _ in sample]
        model = fit_grades(np.repeat(np.arange(len(ids)), [len(i) for i in ids]), np.concatenate(ids),
                           np.concatenate([np.frombuffer(v, "<f4") for _, _, v in sample]).astype("f8"),
                           np.array([g for g, _, _ in sample]), n_grades)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()], pa.binary()),
                                          pa.array([model.thresholds.tolist()], pa.list_(pa.float64()))],
                                         names=["weights", "thresholds"])
    return fit


def train_grades(documents: DataFrame, graded: DataFrame, n_grades: int = 3, max_rows: int = 20_000) -> GradeModel | None:
    """Fits a model on texts (``doc_id``, ``text``) with grades (``doc_id``, ``grade`` from 0).

    At most ``max_rows`` graded rows, drawn by a hash of their id, are used,
    which bounds the one task that fits. Rows without id or grade are left
    out. Returns None when fewer than two grades occur.
    """
    drawn = (graded.select("doc_id", F.col("grade").cast("int")).dropna()
             .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(max_rows))
    texts = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("grade", "text")
    fitted = (texts.mapInArrow(_sample_features, "grade int, ids binary, values binary").repartition(1)
              .mapInArrow(_fit(n_grades), "weights binary, thresholds array<double>").collect())
    return GradeModel(np.frombuffer(fitted[0]["weights"], "<f4"), np.array(fitted[0]["thresholds"])) if fitted else None


def _scores(texts: pa.Array, model: GradeModel, words: WordFeatures) -> np.ndarray:
    """Expected grade and probability of the best grade for each text."""
    out = np.empty((len(texts), 2))
    for row, text in enumerate(texts):
        ids, values = text_features(text.as_py(), words)
        above = model.tail(float(values @ model.weights[ids]))
        out[row] = above.sum(), above[-1]
    return out


def _score(model: GradeModel, least: float):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordFeatures(model.weights != 0)
        for batch in batches:
            scores = _scores(batch.column(1), model, words)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores[:, 0]), pa.array(scores[:, 1]),
                                              pa.array(scores[:, 1] >= least)],
                                             names=["doc_id", "expected_grade", "best_probability", "kept"])
    return read


def _select(model: GradeModel, least: float):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordFeatures(model.weights != 0)
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column("text"), model, words)[:, 1] >= least))
    return read


def grade_documents(documents: DataFrame, model: GradeModel | None, least: float = 0.6) -> DataFrame:
    """``doc_id``, ``expected_grade``, ``best_probability`` and ``kept`` of every document.

    A document is kept when it has the best grade with a probability of at
    least ``least``. Null and empty texts get the score of a text without
    features. Without a model, grades are null and everything is kept.
    """
    if model is None:
        unknown = F.lit(None).cast("double")
        return documents.select("doc_id", unknown.alias("expected_grade"), unknown.alias("best_probability"),
                                F.lit(True).alias("kept"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        _score(model, least), f"doc_id {id_type}, expected_grade double, best_probability double, kept boolean")


def select_documents(documents: DataFrame, model: GradeModel | None, least: float = 0.6) -> DataFrame:
    """The rows of ``documents`` that :func:`grade_documents` keeps, with all their columns."""
    return documents if model is None else documents.mapInArrow(_select(model, least), documents.schema)


def label_grades(labels: DataFrame) -> DataFrame:
    """Grades from 0 to 2: a point for good quality and one for not being toxic."""
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of all documents, learned from the labelled ones, and which to keep."""
    documents = table(spark, folder, "documents")
    return grade_documents(documents, train_grades(documents, label_grades(table(spark, folder, "labels"))))
