"""Formatting conversations for training, with typed content parts.

A turn's content is a list of parts. A visitor walks over them in order: texts are escaped
and joined, every other part becomes one placeholder, and its reference and the number of
tokens the placeholder expands to are recorded. Turns are framed by control strings; the same
strings inside a text are escaped, so a text can never open or close a turn.

The output is a list of segments. Their texts, joined, are the training text, and their
``loss`` flags are the loss mask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
PART = "struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
SEGMENTS = "array<struct<text: string, loss: boolean>>"
# Tokens per placeholder: image patches of 28 x 28 pixels, audio at 25 a second, 256 a page.
PATCH, AUDIO_RATE, PAGE_TOKENS = 28, 25, 256


def escape(text: Column) -> Column:
    r"""Put a backslash into every ``<|``, and one more into what already looks escaped."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The exact text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def text_part(text: Column) -> Column:
    """A content list that holds one text; a null text is empty."""
    empty = "null as ref, null as width, null as height, null as seconds, null as pages"
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                            *(F.expr(e) for e in empty.split(", ")))).cast(f"array<{PART}>")


def part_tokens(part: Column) -> Column:
    """How many tokens a part's placeholder expands to; unknown sizes count as one unit."""
    units = lambda size: F.greatest(F.lit(1), F.ceil(F.coalesce(size, F.lit(1))))
    return (F.when(part.kind == "image", units(part.width / PATCH) * units(part.height / PATCH))
            .when(part.kind == "audio", units(part.seconds * AUDIO_RATE))
            .when(part.kind == "document", units(part.pages) * PAGE_TOKENS)
            .otherwise(F.lit(1)).cast("long"))


def _present(parts: Column) -> Column:
    return F.coalesce(parts, F.array().cast(f"array<{PART}>"))


def visit(parts: Column) -> Column:
    """``body``: the escaped content with placeholders in order.

    Texts that follow each other are joined before escaping, as their joint may form a
    control string. A part of unknown kind gets a placeholder of its kind.
    """
    def step(state: Column, part: Column) -> Column:
        text = F.coalesce(part.text, F.lit(""))
        is_text = F.coalesce(part.kind == "text", F.lit(False))
        placeholder = F.concat(F.lit("<|"), F.coalesce(part.kind, F.lit("unknown")), F.lit("|>"))
        return F.when(is_text, F.struct(state.done.alias("done"), F.concat(state.open, text).alias("open"))) \
            .otherwise(F.struct(F.concat(state.done, escape(state.open), placeholder).alias("done"),
                                F.lit("").alias("open")))
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))
    return F.aggregate(_present(parts), start, step,
                       lambda state: F.concat(state.done, escape(state.open)))


def attachments(parts: Column) -> Column:
    """Reference, kind and expanded tokens of every part that isn't a text, in order."""
    return F.transform(F.filter(_present(parts), lambda p: ~p.kind.eqNullSafe("text")), lambda p: F.struct(
        p.kind.alias("kind"), p.ref.alias("ref"), part_tokens(p).alias("tokens")))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` from ``turns`` (``conv_id``, ``turn``, ``role``, ``content``).

    Returns ``segments``, ``attachments`` and ``placeholder_tokens``. Turns are sorted by
    ``turn``, then role and text; repeated rows are repeated turns. A null role is empty and
    a line end inside a role is written as an escaped mark. Loss covers exactly the contents
    of ``trained_role``.
    """
    role = F.replace(escape(F.coalesce(F.col("role"), F.lit(""))), F.lit("\n"), F.lit("<|line|>"))
    rows = turns.select("conv_id", F.struct(
        "turn", role.alias("role"), visit(F.col("content")).alias("body"),
        attachments(F.col("content")).alias("attachments")).alias("t"))
    segment = lambda text, loss: F.struct(text.alias("text"), F.lit(loss).alias("loss"))
    framed = lambda t: F.when(t.role == trained_role, F.array(
        segment(F.concat(F.lit(START), t.role, F.lit("\n")), False), segment(t.body, True),
        segment(F.lit(END + "\n"), False))).otherwise(F.array(
            segment(F.concat(F.lit(START), t.role, F.lit("\n"), t.body, F.lit(END + "\n")), False)))
    return (rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
            .select("conv_id", F.flatten(F.transform("turns", framed)).cast(SEGMENTS).alias("segments"),
                    F.flatten(F.transform("turns", lambda t: t.attachments)).alias("attachments"))
            .withColumn("placeholder_tokens", F.aggregate(
                "attachments", F.lit(0).cast("long"), lambda n, a: n + a.tokens)))


def formatted_text(segments: Column) -> Column:
    """The training text."""
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def read_turns(text: Column) -> Column:
    """Role and content of every turn of a training text without attachments."""
    frames = F.filter(F.split(text, r"<\|im_start\|>"), lambda frame: frame != "")
    parts = lambda frame: F.split(frame, "\n", 2)
    return F.transform(frames, lambda frame: F.struct(
        unescape(F.replace(parts(frame)[0], F.lit("<|line|>"), F.lit("\n"))).alias("role"),
        unescape(F.substring_index(parts(frame)[1], END, 1)).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) and read the result back.

    Per conversation: the turns found in the training text and a digest of them, and the
    length and digest of all text under the loss mask.
    """
    formatted = (format_conversations(turns.select("conv_id", "turn", "role",
                                                   text_part(F.col("text")).alias("content")))
                 .select("conv_id", formatted_text(F.col("segments")).alias("formatted"),
                         F.array_join(F.transform(F.filter("segments", lambda s: s.loss),
                                                  lambda s: unescape(s.text)), "").alias("loss_text")))
    read = formatted.withColumn("turns", read_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       digest(said).alias("turns_sha256"), F.length("loss_text").cast("long").alias("loss_chars"),
                       digest(F.col("loss_text")).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
