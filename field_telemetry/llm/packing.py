"""Documents as token sequences of one length, cut from one long stream."""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from field_telemetry.llm.tables import staged, table

END_ID = 1
# Words a task remembers the tokens of. Once so many are known, new ones are rare.
MAX_WORDS = 500_000


class WordTokens(dict):
    """Token ids, as little-endian 32-bit integers, of text between spaces.

    For tokenizers that ignore case and white space and split letters from
    signs, so that a text's tokens are those of its words one after another,
    and a word's are those of its letters and of a closing comma or period.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        if word[-1:] in (",", ".") and word[:-1].lower().isalpha():  # a letter's lower case may hold signs
            ids = self[word[:-1]] + self[word[-1]]
        elif word.isascii() and word != (lower := word.lower()):
            ids = self[lower]
        elif word.isascii() and word.isalpha():  # one word as the merges see it
            ids = array("I", [token.id for token in self.tokenizer.model.tokenize(word)]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self) < MAX_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join([self[word] for word in text.replace("\n", " ").split(" ")])


@cache
def _tokenizer(definition: str) -> Tokenizer:
    loaded = Tokenizer.from_str(definition)
    loaded.encode_special_tokens = True
    return loaded


def _tokens(tokenizer_json: str):
    """Reads (doc_id, text) and gives each document's tokens with its start in the task's stream."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = WordTokens(_tokenizer(tokenizer_json)), array("I", [END_ID]).tobytes()
        part, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                ids = [words.encode(text or "") + end for text in some.column(1).to_pylist()]
                counts = np.fromiter(map(len, ids), "i8", len(ids)) // 4
                starts = place + np.cumsum(counts) - counts
                place += int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array([part] * len(ids), pa.int32()), pa.array(starts), pa.array(counts),
                     pa.array(ids, pa.binary())], names=["doc_id", "part", "start", "doc_tokens", "ids"])
    return read


def _pieces(window: int, with_ids: bool):
    """Cuts each document's tokens where the stream's windows end."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, out = batch.column(0), {k: [] for k in ("row", "start", "length", "crc", "tokens", "seq", "offset", "ids")}
            for row, (at, tokens, ids) in enumerate(zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)))):
                first = 0
                while first < tokens:
                    seq, offset = divmod(at + first, window)
                    length = min(window - offset, tokens - first)
                    piece = ids[4 * first:4 * (first + length)]
                    for k, v in zip(out, (row, first, length, zlib.crc32(piece), tokens, seq, offset, piece)):
                        out[k].append(v)
                    first += length
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            columns = [rows.take(pa.array(out["row"], pa.int64()))]
            columns += [pa.array(out[k], pa.int64()) for k in ("start", "length", "crc", "tokens", "seq", "offset")]
            if with_ids:
                flat = np.frombuffer(b"".join(out["ids"]), "<u4").astype("i4")
                ends = np.concatenate([[0], np.cumsum(out["length"])]).astype("i4")
                names, columns = [*names, "ids"], [*columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))]
            yield pa.RecordBatch.from_arrays(columns, names=names)
    return read


def packed_pieces(documents: DataFrame, tokenizer_json: str, window: int = 2048, with_ids: bool = True) -> DataFrame:
    """All documents' tokens concatenated and cut into sequences of ``window`` tokens.

    Each document (``doc_id``, ``text``; null text is empty) is followed by
    the end token. A first pass tokenizes, keeps every document's start within
    its task's stream, and totals the tokens of each task; running sums of
    these totals place the tasks in one global stream. A second pass cuts it.
    Every sequence is full except the last, and no text is shuffled.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens
    before it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence, and ``ids``. A document that crosses a
    boundary has a piece on either side: the first ends its sequence, the
    second starts the next at offset 0. Repeated rows are packed each.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    stream = staged(documents.select("doc_id", "text").mapInArrow(
        _tokens(tokenizer_json), f"doc_id {id_type}, part int, start long, doc_tokens long, ids binary"), "token-stream")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task of the first pass.
    parts = (stream.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
             .select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before")))
    placed = stream.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("start")).alias("at"), "doc_tokens", "ids")
    columns = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return placed.mapInArrow(_pieces(window, with_ids), f"doc_id {id_type}, {columns}" + ", ids array<int>" * with_ids)


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's definition from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, one row per piece, without the tokens."""
    return packed_pieces(table(spark, folder, "documents"), read_tokenizer(), with_ids=False)
