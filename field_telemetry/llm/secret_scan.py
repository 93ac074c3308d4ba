"""Secrets in texts: known forms, and strings that compress badly in a sensitive context."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from field_telemetry.llm.tables import table

KINDS = ("assign", "access", "hex", "novel")

# A value assigned to a name that says it is secret; an access key id; a long hexadecimal string.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# Words that make the strings close behind them suspicious, and what such strings look like.
CONTEXT = re.compile(r"passw|passphrase|secret|token|api.?key|credential|bearer|private.?key|client.?id|authorization",
                     re.ASCII | re.IGNORECASE)
RUN = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
NO_LETTERS = "0123456789+/_.=-"
DIGIT = re.compile(r"[0-9]")
SIGNS = str.maketrans("", "", "+/_.=-")
REACH, AROUND = 80, 400

# Names and words that code near secrets is made of; strings built from them are no secrets.
IDENTIFIERS = b"""
access_token refresh_token id_token client_id client_secret api_key apikey private_key public_key session_token
authorization bearer basic password username credentials secret_name secret_version token_type expires_in
config.settings.environment os.environ.get getenv process.env application/json content-type text/html utf-8 utf8
http://localhost https://www.example.com/index.html github.com/user/project/blob/main/README.md
import export function return default value example changeme placeholder your_token_here test_token_123
0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ version-1.0.0 2020-01-01T00:00:00
"""


# Words, names and paths in several languages. The pairs of characters in them and in the texts themselves tell readable
# strings from random ones; in a large corpus these few words no longer matter.
READABLE = """
authentication authorization administrator configuration implementation environment_variable application_properties
internationalization responsibilities characteristics telecommunications representative infrastructure documentation
notwithstanding straightforward acknowledgement understanding development government international organization
transformation recommendations approximately unfortunately simultaneously communication significantly particularly
the quick brown fox jumps over a lazy dog while some people would have known which things they should bring home again
account number before public between through another company because system during without against program question
getUserName setDefaultValue onClickListener createConnectionFactory NullPointerException HttpServletRequest toString
src/main/java/org/apache/commons/lang index.html static/images/background-image.png node_modules/package.json
my_project/settings/local.py test_helper check_password_hash max_retry_count kubernetes-dashboard docker-compose.yaml
north-south twenty-first-century state-of-the-art self-explanatory user-friendly high-quality follow-up week-by-week
Geschwindigkeitsbegrenzung Bundesverfassungsgericht Zusammenarbeit Wissenschaftler Verantwortung Versicherungsgesellschaft
Krankenhaus Rechtsanwalt Arbeitsplatz Entwicklungsumgebung Aufmerksamkeit Landwirtschaft Schwierigkeiten zwischen durch
nicht werden haben sich auch eine einen wurde nach sind noch wie einem jedoch Jahrhundert Grundschule Wohnung
gouvernement developpement professionnellement aujourd quelques toujours environnement particulierement etablissement
les des une dans pour que qui avec sont nous vous leur mais plus tout comme entre heureusement beaucoup chaque
responsabilidad administracion desarrollo universidad conocimiento aproximadamente inmediatamente trabajadores
los las del una por con para como pero sus este cuando muy sobre tambien hasta hay donde quien desde todos durante
ontwikkeling verantwoordelijkheid samenwerking gemeenschappelijk informazione comunicazione organizzazione naturalmente
"""

# From 64 characters on, zstandard also codes a small alphabet in fewer bits, which makes long random strings look known.
PIECE = 63


# What the pair model tells apart: separators (0), a capital inside a word (1), letters in either case, and digits.
SYMBOLS, CAPITAL = 38, 1
LOWER, UPPER = (np.isin(np.arange(256), list(letters)) for letters in (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
CODES = np.zeros(256, "i8")
CODES[LOWER] = CODES[UPPER] = np.arange(2, 28)
CODES[48:58] = np.arange(28, 38)
# Bytes of text whose pairs are counted at once.
STRETCH = 1 << 20


def count_pairs(text: bytes) -> np.ndarray:
    """How often each symbol stands behind each other one in UTF-8 text; several separators count as one."""
    counts = np.zeros(SYMBOLS * SYMBOLS, "i8")
    for at in range(0, len(text) - 1, STRETCH):
        part = np.frombuffer(text, "u1", min(STRETCH + 1, len(text) - at), at)
        left, right = CODES[part[:-1]], CODES[part[1:]]
        inside = LOWER[part[:-1]] & UPPER[part[1:]]
        counts += np.bincount(left * SYMBOLS + np.where(inside, CAPITAL, right), minlength=len(counts))
        counts += np.bincount(CAPITAL * SYMBOLS + right[inside], minlength=len(counts))
    counts[0] = 0
    return counts


def pair_bits(counts: np.ndarray | int = 0) -> np.ndarray:
    """How many bits each symbol costs behind the one before it, in texts with these pairs and in READABLE.

    No pair costs more than 11 bits, however many texts lack it.
    """
    pairs = (count_pairs((READABLE + IDENTIFIERS.decode()).encode()) + counts).reshape(SYMBOLS, SYMBOLS) + 0.3
    return -np.log2(0.98 * pairs / pairs.sum(axis=1, keepdims=True) + 0.02 / SYMBOLS).ravel()


READABLE_BITS = pair_bits()


def is_readable(text: str, bits: np.ndarray = READABLE_BITS, most_bits: float = 4.6) -> bool:
    """Whether ASCII text is made of word-like parts, with no more digits than letters.

    Such parts cost about 4 bits a character, random strings about 6.
    """
    digits = len(DIGIT.findall(text))
    if 2 * digits > len(text.translate(SIGNS)):
        return False
    pairs = count_pairs(text.encode())
    return bool(pairs @ bits < most_bits * max(1, pairs.sum()))


def _added_bytes(text: str, around: str) -> int:
    """How many compressed bytes ASCII text adds to common identifiers and what stands around it."""
    known = zstandard.ZstdCompressionDict(IDENTIFIERS + around.encode("utf-8", "replace"),
                                          dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False, write_dict_id=False)
    return len(packer.compress(text.encode())) - len(packer.compress(b""))


def novelty(candidate: str, before: str, after: str, bits: np.ndarray = READABLE_BITS) -> float:
    """The compressed bytes that ``candidate`` adds to what stands around it, per byte of its own.

    Near 1 for random strings of any length and alphabet, low for text that
    repeats itself or its surroundings or is put together from common
    identifiers. Readable strings, such as long words, names and paths, have
    none; ``bits`` says what is readable. Long strings are also measured in pieces, of which readable ones
    add nothing; the larger result counts.
    """
    if is_readable(candidate, bits):
        return 0.0
    whole = _added_bytes(candidate, before + after)
    if len(candidate) > PIECE:
        size, pieces = math.ceil(len(candidate) / math.ceil(len(candidate) / PIECE)), 0
        for at in range(0, len(candidate), size):
            piece = candidate[at:at + size]
            if not is_readable(piece, bits):
                pieces += _added_bytes(piece, (before + candidate[max(0, at - AROUND):at])[-AROUND:] + after)
        whole = max(whole, pieces)
    return whole / len(candidate)


def suspicious_strings(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of strings of 16 or more characters, a letter among them, close behind a sensitive word.

    A word inside such a string makes only the rest behind it suspicious.
    Runs and words are each found once and then walked side by side, so the
    time grows with the text's length, whatever it is made of.
    """
    words = CONTEXT.finditer(text)
    word = next(words, None)
    if word is None:
        return
    for run in RUN.finditer(text):
        last_letter = run.start() + len(run[0].rstrip(NO_LETTERS))
        # Only the first word whose reach is not over matters: what stands behind it is taken to the run's end.
        while word and max(run.start(), word.end()) > word.end() + REACH:
            word = next(words, None)
        if word is None:
            return
        start = max(run.start(), word.end())
        if run.end() - start >= 16 and start < last_letter:
            yield start, run.end()


class Spans:
    """Matches of one kind, in order, asked about from left to right."""

    def __init__(self, found: list[tuple[int, int]]) -> None:
        self.found, self.at = found, 0

    def meet(self, start: int, end: int, whole: bool) -> bool:
        """Whether a match overlaps the string, or covers all of it if ``whole``."""
        while self.at < len(self.found) and self.found[self.at][1] <= start:
            self.at += 1
        if self.at == len(self.found) or self.found[self.at][0] >= end:
            return False
        return not whole or (self.found[self.at][0] <= start and end <= self.found[self.at][1])


def find_secrets(text: str, bits: np.ndarray = READABLE_BITS, least_novelty: float = 0.85) -> list[tuple[int, int, int]]:
    """The secrets in a text as (start, place of the kind in KINDS, end), in that order.

    Matches of one kind never overlap. ``novel`` strings, those with a
    novelty of ``least_novelty`` within 80 characters behind a sensitive
    word, are reported where no assignment is and no other match covers them.
    """
    known = [[m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 6],
             [m.span() for m in ACCESS.finditer(text)] if "AKIA" in text else [],
             [m.span() for m in HEX.finditer(text)]]
    found = [(start, kind, end) for kind, spans in enumerate(known) for start, end in spans]
    taken = [Spans(spans) for spans in known]
    for start, end in suspicious_strings(text):
        if any([spans.meet(start, end, kind > 0) for kind, spans in enumerate(taken)]):
            continue
        if novelty(text[start:end], text[max(0, start - AROUND):start], text[end:end + AROUND], bits) >= least_novelty:
            found.append((start, 3, end))
    return sorted(found)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SYMBOLS * SYMBOLS, "i8")
    for batch in batches:
        for text in batch.column(0):
            counts += count_pairs((text.as_py() or "").encode("utf-8", "replace"))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], names=["pair", "n"])


def learn_pair_bits(documents: DataFrame) -> np.ndarray:
    """:func:`pair_bits` of every ``text``, so that what the corpus is written in counts as readable.

    Every task counts its texts; one number for each of the 1,444 pairs reaches the driver.
    """
    totals = documents.select("text").mapInArrow(_count, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect()
    counts = np.zeros(SYMBOLS * SYMBOLS, "i8")
    for pair, n in totals:
        counts[pair] = n
    return pair_bits(counts)


def _scan(bits: np.ndarray):
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(text.as_py() or "", bits)]
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["doc_id", "secrets"])
    return read


def secret_spans(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets`` of every document: kind, start and end (exclusive) in code points.

    Spans are ordered by start, then as in KINDS. Null texts are empty and
    have none; repeated rows are each reported. Texts are read twice: first
    to learn which strings are readable in them.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        _scan(learn_pair_bits(documents)), f"doc_id {id_type}, secrets array<struct<kind:string, start:int, end:int>>")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts of the known forms, a digest of their spans, and all spans.

    Spans are written kind:start:end and joined by commas.
    """
    found = secret_spans(table(spark, folder, "documents"))
    known = F.filter("secrets", lambda s: s["kind"] != "novel")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def _redact(mask: str, bits: np.ndarray):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for value in batch.column("text"):
                text, parts, behind = value.as_py(), [], 0
                for start, _, end in find_secrets(text or "", bits):
                    if start >= behind:
                        parts += [text[behind:start], mask]
                    behind = max(behind, end)
                texts.append("".join([*parts, text[behind:]]) if parts else text)
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
    return read


def redact_secrets(documents: DataFrame, mask: str = "<secret>") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mask``, and ``n_chars``, if there, set to its new length.

    Texts without secrets and all other columns stay as they are.
    """
    masked = documents.withColumn("_text", F.col("text")).mapInArrow(
        _redact(mask, learn_pair_bits(documents)), documents.withColumn("_text", F.col("text")).schema)
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        masked = masked.withColumn("n_chars", F.when(F.col("text") != F.col("_text"), length).otherwise(F.col("n_chars")))
    return masked.select(documents.columns)
