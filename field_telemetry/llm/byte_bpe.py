"""Byte-level BPE: texts to token ids and back, by the ranks of a public vocabulary."""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from field_telemetry.llm.tables import staged, table

# The split pattern of the vocabulary: every match is encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Where a text can be cut with no match of the pattern reaching across: before
# a single space between other characters. The parts are called words here.
CUT = re.compile(r"(?<=\S)(?= \S)")

# Slots of the rank map. Most hold one piece or none.
SLOTS = 1 << 16
# How many of the most frequent words are merged once for all documents.
MAX_WORDS = 200_000
# Other words that a task remembers at most.
MAX_OTHERS = 60_000


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> dict[bytes, int]:
    """Ranks of a vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}


def _as_text(piece: bytes) -> str:
    """Bytes as a string with one character per byte, the form in which words are merged."""
    return piece.decode("latin-1")


def rank_map(ranks: dict[bytes, int]) -> Column:
    """The ranks as one constant: an array of small maps, found by the checksum of a piece."""
    slots: list[dict[str, int]] = [{} for _ in range(SLOTS)]
    for piece, rank in ranks.items():
        text = _as_text(piece)
        slots[zlib.crc32(text.encode()) % SLOTS][text] = rank
    return F.from_json(F.lit(json.dumps(slots, ensure_ascii=False, separators=(",", ":"))), "array<map<string,int>>")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _merge_piece(ranks: Column, piece: Column) -> Column:
    """Ids of one match of the pattern: neighbours merge, lowest rank first, leftmost first.

    The state of the fold holds the parts, and for each the rank that it would
    have if merged with its right neighbour; a merge changes two of these.
    """
    none, size = F.lit(2**31 - 1), F.length(piece)
    rank = lambda part: F.coalesce(F.try_element_at(F.element_at(
        ranks, (F.crc32(part.cast("binary")) % SLOTS + 1).cast("int")), part), none)
    places = F.sequence(F.lit(1), size)
    start = F.struct(
        F.transform(places, lambda i: F.substring(piece, i, F.lit(1))).alias("parts"),
        F.transform(places, lambda i: F.when(i < size, rank(F.substring(piece, i, F.lit(2)))).otherwise(none)).alias("pairs"))

    def merged(parts: Column, pairs: Column, at: Column, whole: Column) -> Column:
        before = F.when(at > 1, F.concat(F.slice(pairs, F.lit(1), at - 2), F.array(
            rank(F.concat(F.element_at(parts, at - 1), whole))))).otherwise(F.array().cast("array<int>"))
        after = F.when(at + 1 < F.size(parts), rank(F.concat(whole, F.element_at(parts, at + 2)))).otherwise(none)
        return F.struct(
            F.concat(F.slice(parts, F.lit(1), at - 1), F.array(whole), F.slice(parts, at + 2, size)).alias("parts"),
            F.concat(before, F.array(after), F.slice(pairs, at + 2, size)).alias("pairs"))

    def merge(state: Column, _: Column) -> Column:
        parts, pairs = state["parts"], state["pairs"]
        return _let(F.array_min(pairs), lambda least: F.when(least == none, state).otherwise(
            _let(F.array_position(pairs, least).cast("int"), lambda at: _let(
                F.concat(F.element_at(parts, at), F.element_at(parts, at + 1)),
                lambda whole: merged(parts, pairs, at, whole)))))

    folded = F.aggregate(F.sequence(F.lit(2), F.greatest(size, F.lit(2))), start, merge,
                         lambda state: F.transform(state["parts"], rank))
    return _let(rank(piece), lambda known: F.when(known < none, F.array(known)).otherwise(folded))


def encode_word(ranks: Column, word: Column) -> Column:
    """Token ids of a word. ``ranks`` is a :func:`rank_map`."""
    matches = F.regexp_extract_all(word, F.lit("(?U)" + PATTERN), F.lit(0))
    encoded = lambda known: F.flatten(F.transform(
        matches, lambda m: _merge_piece(known, F.decode(F.encode(m, "UTF-8"), "ISO-8859-1"))))
    # The constant is bound to a name once instead of being repeated in the expression.
    return F.element_at(F.transform(F.array(ranks), encoded), 1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their counts. Those seen once are left out, since knowing them ahead saves nothing."""
    counts: Counter[str] = Counter()

    def flush() -> pa.RecordBatch:
        found = [(w, n) for w, n in counts.items() if n > 1]
        counts.clear()
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.string()),
                                           pa.array([n for _, n in found], pa.int64())], names=["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            counts.update(CUT.split(text.as_py() or ""))
            if len(counts) > MAX_WORDS:
                yield flush()
    yield flush()


def frequent_words(documents: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """The most frequent words of ``text``, at most ``max_words``: all that occur more often than some count.

    Words with characters that Java does not know yet are left out, since it would split them otherwise than the library.
    """
    counts = staged(documents.select("text").mapInArrow(_count_words, "word string, n long")
                    .filter(r"length(word) <= 100 and not word rlike '\\p{Cn}'").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    least, total = 2**62, 0
    for n, words in sorted(counts.groupBy("n").agg(F.count("*")).collect(), reverse=True):
        total += words
        if total > max_words:
            break
        least = n
    return counts.filter(F.col("n") >= least).select("word")


@cache
def _library(ranks: tuple[tuple[bytes, int], ...]) -> tiktoken.Encoding:
    """The library's encoder, made once in each worker."""
    return tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=dict(ranks), special_tokens={})


class WordIds(dict):
    """Ids of words as little-endian 32-bit integers; words not known ahead are merged when met."""

    def __init__(self, known: dict[str, bytes], encoding: tiktoken.Encoding) -> None:
        super().__init__(known)
        self.most = len(known) + MAX_OTHERS
        self.encoding = encoding

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.encoding.encode_ordinary(word)).tobytes()
        if len(self) < self.most:
            self[word] = ids
        return ids


def _encode(known: dict[str, bytes], ranks: tuple[tuple[bytes, int], ...]):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(known, _library(ranks))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                ids = [b"".join([words[w] for w in CUT.split(t)]) if t else b"" for t in some.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])
    return read


def encode_texts(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole ``text`` as little-endian 32-bit integers.

    The frequent words of all documents are merged once, by folding the ranked
    merges over their bytes, and handed to every task: a table of at most
    MAX_WORDS short words. Rarer words are merged where they are met, with
    the same result. Null and empty texts have no ids; repeated rows are
    encoded each.
    """
    merged = frequent_words(documents).repartition(64).select("word", encode_word(rank_map(ranks), F.col("word")).alias("ids"))
    known = merged.toArrow()
    ids = known["ids"].combine_chunks()
    flat, ends = np.asarray(ids.flatten()).astype("<u4"), np.cumsum([0, *map(len, ids)]) if len(ids) else np.zeros(1, int)
    words = {w: flat[a:b].tobytes() for w, a, b in zip(known["word"].to_pylist(), ends, ends[1:])}
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(_encode(words, tuple(ranks.items())), f"doc_id {id_type}, ids binary")


def _decode(ranks: dict[bytes, int]):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = {rank: piece for piece, rank in ranks.items()}
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                texts = [b"".join(map(pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())) for ids in some.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.binary())], names=["doc_id", "ids", "decoded"])
    return read


def decode_texts(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds ``decoded``, the bytes that the pieces of ``ids`` make up, to ``doc_id`` and ``ids``."""
    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(_decode(ranks), f"doc_id {id_type}, ids binary, decoded binary")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    ranks = read_ranks()
    decoded = decode_texts(encode_texts(table(spark, folder, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
