"""Chat transcripts rebuilt from event logs and rendered for training.

A log holds events of messages: "message" and "regenerate" begin a text, "edit"
puts another in its place, "delta" adds to it. Each message is folded on its own
from the last event that began its text; the finished messages of a
conversation are then rendered in order, with a mask over what the assistant says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that steer a model or this format. Inside a text they are escaped.
CONTROL_STRINGS = (TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")


def _quoted(text: str) -> str:
    return "\\Q" + text + "\\E"


def escape(text: Column) -> Column:
    """Double each backslash, and put one after the first character of a control string."""
    rest = "|".join(_quoted(c[1:]) for c in CONTROL_STRINGS)
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), f"([<\\[])(?={rest})", "$1\\\\")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of a log with the columns conv_id, turn, message, sequence,
    kind, role and text.

    ``message`` tells the messages of a conversation apart, ``turn`` orders them
    and ``sequence`` orders a message's events; equal places are ordered by
    content. A message has the role its events named last. Deltas before any
    beginning count from the first; a null text adds nothing. Returns conv_id,
    turn, message, role and text.
    """
    log = F.sort_array(F.collect_list(F.struct("sequence", (F.col("kind") == "delta").alias("adds"), "role", F.coalesce("text", F.lit("")).alias("text"))))
    folded = events.groupBy("conv_id", "message").agg(F.min("turn").alias("turn"), log.alias("log"))
    since_begun = F.array_position(F.reverse(F.transform("log", lambda e: ~F.coalesce(e["adds"], F.lit(False)))), F.lit(True))
    kept = F.when(since_begun > 0, since_begun.cast("int")).otherwise(F.size("log"))
    named = F.filter("log", lambda e: e["role"].isNotNull())
    return folded.select(
        "conv_id",
        "turn",
        "message",
        F.get(named, F.size(named) - 1)["role"].alias("role"),
        F.array_join(F.transform(F.slice("log", F.size("log") - kept + 1, kept), lambda e: e["text"]), "").alias("text"),
    )


def render(messages: DataFrame) -> DataFrame:
    """One row for each conversation: conv_id, formatted, and loss.

    ``loss`` has a (start, end) for each turn: the code points, counted from the
    turn's mark, that a model is trained on. They cover assistant texts; start
    and end are equal elsewhere. Null roles are rendered as empty.
    """
    role = escape(F.coalesce("role", F.lit("")))
    head, said = F.concat(F.lit(TURN), role, F.lit(TEXT)), escape(F.col("text"))
    end = F.char_length("head") + F.when(F.col("role") == "assistant", F.char_length("said")).otherwise(0)
    turns = messages.select("conv_id", "turn", "message", "role", head.alias("head"), said.alias("said"))
    piece = F.struct("turn", F.concat("head", "said", F.lit(END)).alias("piece"), "message", F.struct(F.char_length("head").alias("start"), end.alias("end")).alias("loss"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(piece)).alias("turns"))
    return whole.select("conv_id", F.array_join("turns.piece", "").alias("formatted"), F.col("turns.loss").alias("loss"))


def read_back(rendered: DataFrame) -> DataFrame:
    """Turns and trained texts out of rendered conversations: conv_id, turns (role
    and text of each) and trained (texts under the loss mask)."""
    pieces = F.filter(F.split("formatted", _quoted(TURN)), lambda p: p != "")
    parts = F.transform("pieces", lambda p: F.split(F.substring_index(p, END, 1), _quoted(TEXT)))
    masked = F.transform(F.arrays_zip("pieces", "loss"), lambda p: F.substring(p["pieces"], p["loss"]["start"] + 1 - len(TURN), p["loss"]["end"] - p["loss"]["start"]))
    return rendered.withColumn("pieces", pieces).select(
        "conv_id",
        F.transform(parts, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text"))).alias("turns"),
        F.transform(masked, unescape).alias("trained"),
    )


def format_conversations(events: DataFrame) -> DataFrame:
    """Fold and render a log, read the result back, and describe it with digests.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed for
    each turn), loss_chars and loss_sha256 (of all trained text), formatted_chars,
    and the formatted text with its loss mask. A conversation becomes one row,
    so its text must fit into one.
    """
    rendered = render(fold_events(events))
    read = read_back(rendered.withColumn("conv_id", F.struct("conv_id", "formatted", "loss")))
    trained = F.array_join("trained", "")
    return read.select(
        "conv_id.conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.char_length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.char_length("conv_id.formatted").cast("long").alias("formatted_chars"),
        "conv_id.formatted",
        "conv_id.loss",
    )
