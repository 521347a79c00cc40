r"""Format conversations as training texts of bounded length with a loss mask.

A turn becomes ``<s>role``, a line break, its text and ``</s>``.  Control strings inside a
text (``<s>``, ``</s>``, ``[INST]``, ``[/INST]``) get a backslash after their
first character, and one more where they already have some, so that a text can
neither end its turn nor start another, and reading it back restores it.

A long conversation is spread over several windows, each a training text of its
own.  Prefix sums of the turns' tokens decide where windows begin, always at a
turn: often enough that even the longest turn still fits behind them, while a turn of more than half a window
gets one to itself.  Every window repeats the opening system turn and a little of the
conversation before it; the loss mask covers assistant texts only, and leaves
out repeated ones, so each is learned once.

Everything here is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_TOKENS = 2048
HISTORY_TOKENS = 256
MARK_TOKENS = 4  # what the marks and the role of a turn take
BYTES_PER_TOKEN = 4

_PLAIN = r"([<\[])(\\*)(/?(?:s>|INST\]))"
_ESCAPED = r"([<\[])\\(\\*)(/?(?:s>|INST\]))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _PLAIN, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def estimated_tokens(text: Column) -> Column:
    """Tokens of a text, taken as one for every four bytes."""
    return F.ceil(F.octet_length(text) / BYTES_PER_TOKEN)


def format_conversations(turns: DataFrame, window_tokens: int = WINDOW_TOKENS,
                         history_tokens: int = HISTORY_TOKENS, tokens: str | None = None) -> DataFrame:
    """Turn ``turns(conv_id, turn, role, text)`` into windows of at most ``window_tokens``.

    Returns ``conv_id, window, text, loss_spans, repeated``: the formatted text,
    the character ranges (end exclusive) that carry loss, and how many of the
    first turns are repeated from before.  Turns are never cut: one that is
    longer than a window without history and system turn exceeds its window, and no other does.

    ``tokens`` names a column with exact token counts; without it they are
    estimated.  Turns are ordered by number, then role, then text, nulls first;
    equal rows are all kept.  A null text or role is an empty one.  A
    conversation is sorted within one task, with spilling.  Further columns are
    ignored.
    """
    count = F.coalesce(F.col(tokens), F.lit(0)) if tokens else estimated_tokens(F.coalesce("text", F.lit("")))
    whole = Window.partitionBy("conv_id")
    ordered = whole.orderBy("turn", "role", "text")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    turns = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                          F.coalesce("text", F.lit("")).alias("text"), (count + MARK_TOKENS).cast("long").alias("size"))
             .withColumn("place", F.row_number().over(ordered))
             .withColumn("opening", (F.col("place") == 1) & (F.col("role") == "system"))
             .withColumn("own", F.when(F.col("opening"), 0).otherwise(F.col("size")))
             .withColumn("before", F.sum("own").over(so_far) - F.col("own"))
             .withColumn("total", F.sum("own").over(whole))
             .withColumn("reserved", F.sum(F.col("size") - F.col("own")).over(whole)))
    long, end = F.col("own") > F.col("room") / 2, F.col("before") + F.col("own")
    turns = (turns.withColumn("room", F.greatest(F.lit(1), F.lit(window_tokens - history_tokens) - F.col("reserved")))
             .withColumn("long", long)
             .withColumn("since", F.coalesce(F.max(F.when(long, end)).over(so_far), F.lit(0)))
             .withColumn("longest", F.coalesce(F.max(F.when(~long, F.col("own"))).over(whole), F.lit(0)))
             .withColumn("stretch", F.floor((F.col("before") - F.col("since")) / F.greatest(F.lit(1), F.col("room") - F.col("longest")))))
    # a conversation that fits into one window is never parted
    opens = (F.col("total") + F.col("reserved") > window_tokens) & (F.col("before") > 0) & (
        F.col("long") | F.lag("long").over(ordered) | (F.col("stretch") != F.lag("stretch").over(ordered)))
    turns = (turns.withColumn("opens", opens.cast("int")).withColumn("window", F.sum("opens").over(so_far))
             .withColumn("after", F.max(end).over(Window.partitionBy("conv_id", "window"))))
    recent = ~F.col("opening") & (F.col("after") < F.col("total")) & \
        (F.col("after") - F.col("before") <= history_tokens)
    once = F.struct("window", F.lit(False).alias("repeated"))
    uses = F.when(recent, F.array(once, F.struct((F.col("window") + 1).alias("window"), F.lit(True).alias("repeated")))).otherwise(F.array(once))
    turn = F.struct("place", F.col("use.repeated").alias("repeated"), "opening",
                    ((F.col("role") == "assistant") & ~F.col("use.repeated")).alias("target"),
                    F.concat(F.lit("<s>"), escape(F.col("role")), F.lit("\n")).alias("head"),
                    escape(F.col("text")).alias("body"))
    windows = (turns.withColumn("use", F.explode(uses)).groupBy("conv_id", F.col("use.window").alias("window"))
               .agg(F.sort_array(F.collect_list(turn)).alias("turns")))
    first = F.col("turns")[0]
    system = F.first(F.when(first["opening"], F.concat(first["head"], first["body"]))) \
        .over(whole.orderBy("window"))
    windows = windows.withColumn("system", system).withColumn(
        "lead", F.when(F.col("system").isNotNull() & ~first["opening"], F.concat("system", F.lit("</s>"))))
    spans = F.aggregate(
        "turns", F.struct(F.coalesce(F.length("lead"), F.lit(0)).alias("at"),
                          F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans")),
        lambda seen, t: F.struct(
            (seen["at"] + F.length(t["head"]) + F.length(t["body"]) + 4).alias("at"),
            F.when(t["target"], F.array_append(seen["spans"], F.struct(
                (seen["at"] + F.length(t["head"])).alias("start"),
                (seen["at"] + F.length(t["head"]) + F.length(t["body"])).alias("end"))))
            .otherwise(seen["spans"]).alias("spans")),
        lambda seen: seen["spans"])
    text = F.concat(F.coalesce("lead", F.lit("")), F.array_join(
        F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit("</s>"))), ""))
    repeated = F.size(F.filter("turns", lambda t: t["repeated"])) + F.col("lead").isNotNull().cast("int")
    return windows.select("conv_id", "window", text.alias("text"), spans.alias("loss_spans"), repeated.alias("repeated"))


def read_conversations(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: ``conv_id, turns, loss_texts, formatted_chars``.

    ``turns`` holds the conversation's ``role`` and ``text`` in order, each once;
    ``loss_texts`` what the loss mask covers, in order.
    """
    marked = F.split("text", "</s>", -1)
    fresh = F.slice(marked, F.col("repeated") + 1, F.size(marked) - F.col("repeated") - 1)
    turns = F.transform(fresh, lambda t: F.struct(
        unescape(F.substring_index(F.substr(t, F.lit(4)), "\n", 1)).alias("role"),
        unescape(F.substr(t, F.locate("\n", t) + 1)).alias("text")))
    losses = F.transform("loss_spans", lambda s: unescape(F.substr("text", s["start"] + 1, s["end"] - s["start"])))
    whole = windows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("window", turns.alias("turns"), losses.alias("losses")))).alias("parts"),
        F.sum(F.length("text")).alias("formatted_chars"))
    return whole.select("conv_id", F.flatten("parts.turns").alias("turns"), F.flatten("parts.losses").alias("loss_texts"),
                        "formatted_chars")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and summarise what was found, one row per conversation."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("loss_texts", "")
    return read_conversations(format_conversations(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
