"""Chat transcripts rebuilt from event logs and rendered for training.

A log row is (conv_id, seq, message, role, kind, text).  ``start`` opens a
message, ``delta`` appends to it, ``edit`` replaces it and ``regenerate``
discards what was streamed so far.  Logs are partitioned by conversation and
message first, so a conversation with very many events is folded in parallel;
only its finished messages meet.  All of it is DataFrame functions.

The rendered form of a message is ``<|turn|>role<|learn|>text<|end|>`` for what
the model learns to say and ``<|turn|>role<|read|>text<|end|>`` for the rest;
the loss mask is the text between ``<|learn|>`` and ``<|end|>``.  Every ``<|``
inside a role or text is written ``<||``, so no text can hold a mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, LEARN, READ, END = "<|turn|>", "<|learn|>", "<|read|>", "<|end|>"
RESETS = ("start", "edit", "regenerate")


def escaped(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, message, at, role, text); ``at`` is the first event's seq.

    Null texts are empty, a null role is too, null keys and sequence numbers
    sort first, and events repeated in every column count once.
    """
    def joined(events: Column, last: Column) -> Column:
        kept = F.filter(events, lambda e: last.isNull() | (e["seq"] >= last))
        return F.array_join(F.transform(kept, lambda e: e["text"]), "")

    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    return (events.groupBy("conv_id", "message")
            .agg(F.array_sort(F.collect_set(event)).alias("_events"),
                 F.max(F.when(F.col("kind").isin(*RESETS), F.col("seq"))).alias("_last"),
                 F.min("seq").alias("at"), F.min_by("role", "seq").alias("role"))
            .select("conv_id", "message", "at", F.coalesce("role", F.lit("")).alias("role"),
                    joined(F.col("_events"), F.col("_last")).alias("text")))


def render(messages: DataFrame, learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """(conv_id, formatted): every conversation's messages in order, marked and escaped."""
    mark = F.when(F.col("role").isin(*learned), F.lit(LEARN)).otherwise(F.lit(READ))
    shown = F.concat(F.lit(TURN), escaped(F.col("role")), mark, escaped(F.col("text")), F.lit(END))
    return (messages.groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(F.struct("at", "message", shown.alias("shown"))))
                 .alias("_shown"))
            .select("conv_id", F.array_join(F.transform("_shown", lambda m: m["shown"]), "")
                    .alias("formatted")))


def read_back(formatted: Column) -> Column:
    """The turns of a rendered conversation: an array of (role, text, learned)."""
    shown = F.filter(F.split(formatted, r"<\|end\|>"), lambda s: s != "")

    def turn(part: Column) -> Column:
        learned = F.contains(part, F.lit(LEARN))
        halves = F.split(F.substr(part, F.lit(len(TURN) + 1)), r"<\|(?:learn|read)\|>", 2)
        return F.struct(unescaped(halves[0]).alias("role"), unescaped(halves[1]).alias("text"),
                        learned.alias("learned"))
    return F.transform(shown, turn)


def summarise(rendered: DataFrame) -> DataFrame:
    """What a rendered conversation holds, read back from it.

    conv_id, n_turns, turns_sha256 (role, newline, text, newline a turn),
    loss_chars and loss_sha256 (all text under the loss mask), formatted_chars.
    """
    lines = F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.transform(F.filter("_turns", lambda t: t["learned"]), lambda t: t["text"])
    return (rendered.withColumn("_turns", read_back(F.col("formatted")))
            .select("conv_id", F.size("_turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                    F.array_join(loss, "").alias("_loss"),
                    F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", "n_turns", "turns_sha256",
                    F.length("_loss").cast("long").alias("loss_chars"),
                    F.sha2("_loss", 256).alias("loss_sha256"), "formatted_chars"))


def format_log(events: DataFrame) -> DataFrame:
    """Fold, render and summarise an event log: one row per conversation.

    Other columns are ignored; an empty log gives no rows.
    """
    return summarise(render(fold_events(events)))
