"""Chat transcripts as training text, with typed content parts and a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from field_telemetry.llm.tables import table

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"

PART_TYPE = ("array<struct<kind:string, text:string, ref:string, width:int, height:int, "
             "seconds:double, pages:int>>")

# What starts and ends a control string: those of this template (<|...|>) and
# those that common instruction templates reserve.
_OPEN, _REST = r"(<|\[)", r"(\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """``text`` with a backslash put into every control string, so none is left."""
    return F.regexp_replace(text, _OPEN + r"(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, _OPEN + r"\\(\\*)" + _REST, "$1$2$3")


def _count(value: Column) -> Column:
    return F.coalesce(F.greatest(F.ceil(value), F.lit(0)), F.lit(0)).cast("long")


def visit_parts(parts: Column, patch: int = 14, audio_rate: float = 25.0, page_tokens: int = 512) -> Column:
    """Each content part as (shown, kind, ref, tokens), in order.

    Text parts show their escaped text. An image, audio or document part
    shows a placeholder and records its reference and the number of tokens
    the placeholder expands to: image patches, audio frames, or document
    pages times ``page_tokens``. Missing measures count as 0 tokens. A part
    of any other kind, or of none, is read as text; null text is empty.
    """
    visitors = {
        "image": lambda p: _count(p["width"] / patch) * _count(p["height"] / patch),
        "audio": lambda p: _count(p["seconds"] * audio_rate),
        "document": lambda p: _count(p["pages"] * F.lit(page_tokens)),
    }

    def visit(part: Column) -> Column:
        shown, tokens = escape(F.coalesce(part["text"], F.lit(""))), F.lit(0).cast("long")
        for kind, expanded in visitors.items():
            shown = F.when(part["kind"] == kind, F.lit(f"<|{kind}|>")).otherwise(shown)
            tokens = F.when(part["kind"] == kind, expanded(part)).otherwise(tokens)
        kind = F.when(part["kind"].isin(*visitors), part["kind"]).otherwise("text")
        return F.struct(shown.alias("shown"), kind.alias("kind"), part["ref"].alias("ref"), tokens.alias("tokens"))

    return F.transform(F.coalesce(parts, F.array().cast(PART_TYPE)), visit)


def text_part(text: Column) -> Column:
    """A message's content parts when it is plain text."""
    return F.array(F.struct(
        F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
        F.lit(None).cast("int").alias("width"), F.lit(None).cast("int").alias("height"),
        F.lit(None).cast("double").alias("seconds"), F.lit(None).cast("int").alias("pages")))


def format_chats(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One training text per conversation from its messages.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``parts``
    (:data:`PART_TYPE`); other columns are ignored. Returns ``conv_id``;
    ``formatted``, the turns in order, each ``<|turn|>role<|body|>content<|end|>``;
    ``loss_spans``, start and length in code points of every trained content;
    ``attachments``, the placeholders in order with reference and tokens; and
    ``attachment_tokens``, their sum.

    Null roles are empty. Messages with equal or null turns are ordered by
    role and content, nulls first; repeated messages are all kept. Messages
    with a null ``conv_id`` form one conversation. A conversation is one
    string, so it must fit a row. Several parts are set on lines of their own.
    """
    seen = messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                           visit_parts(F.col("parts")).alias("visited"))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(BODY))
    written = seen.select("conv_id", "turn", "role", "visited", head.alias("head"),
                          F.array_join("visited.shown", "\n").alias("body"))
    before = (Window.partitionBy("conv_id").orderBy("turn", "role", "body", F.to_json("visited"))
              .rowsBetween(Window.unboundedPreceding, -1))
    length = F.length("head") + F.length("body") + len(END)
    placed = written.withColumn("start", F.coalesce(F.sum(length.cast("long")).over(before), F.lit(0)))
    turns = F.array_sort(F.collect_list(F.struct("start", "role", "head", "body", "visited")))
    chats = placed.groupBy("conv_id").agg(turns.alias("turns"))
    files = F.filter(F.flatten("turns.visited"), lambda p: p["kind"] != "text")
    return chats.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["role"] == trained_role), lambda t: F.struct(
            (t["start"] + F.length(t["head"])).alias("start"),
            F.length(t["body"]).cast("long").alias("length"))).alias("loss_spans"),
        F.transform(files, lambda p: F.struct(p["kind"], p["ref"], p["tokens"])).alias("attachments"),
        F.aggregate(files, F.lit(0).cast("long"), lambda n, p: n + p["tokens"]).alias("attachment_tokens"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted text without attachments."""
    turns = F.split(formatted, F.lit(r"<\|end\|>"))
    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), lambda t: F.struct(
        unescape(F.substring_index(F.substring(t, F.lit(len(TURN) + 1), F.length(t)), BODY, 1)).alias("role"),
        unescape(F.substring_index(t, BODY, -1)).alias("text")))


def chat_digests(messages: DataFrame) -> DataFrame:
    """Formats plain-text messages and reads turns and trained text back from the result.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``.
    """
    chats = format_chats(messages.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    trained = F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), s["start"].cast("int") + 1, s["length"].cast("int"))))
    read = chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                        F.array_join(trained, "").alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
