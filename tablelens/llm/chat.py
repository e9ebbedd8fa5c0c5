"""Chat formatting with a loss mask, in plain DataFrame functions.

A conversation becomes one or more windows of marked-up text, each within a token
budget. Prefix sums of the turns' token counts cut the conversation between turns;
a later window repeats the system turn and the last turns that fit the history
allowance, and only turns that are new in a window count for the loss. So every
assistant text is a training target exactly once.

A turn is written ``<|im_start|>role\\ntext<|im_end|>\\n``. A control string inside a
role or text gets a backslash behind its ``<`` (and so does ``<\\`` itself), which
makes the escaping reversible and keeps texts from closing a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TOKEN = r"\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<([|\\])", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\([|\\])", "<$1")


def _escape_role(role: Column) -> Column:
    """A role ends at its line break, so one inside it is written ``<\\n``."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<\\n"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<\\n"), F.lit("\n")))


def format_windows(turns: DataFrame, budget: int = 4096, history: int = 1024, target: str = "assistant") -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) as windows of at most ``budget`` tokens.

    Tokens are counted as words, digits and symbol runs. Returns per window: conv_id, window (from 0),
    formatted, new_from (code points before the first new turn), n_new_turns, n_tokens, and loss_spans
    (start and length in code points of the escaped text of each new ``target`` turn).

    New turns take what the system turn and the history allowance leave. A single turn beyond that stands
    in a window of its own, over the budget if need be; no turn is cut or left out. Null roles and texts
    count as empty. Turns come by turn number, nulls first, equal numbers by role and text; repeated rows
    are turns of their own. A null conv_id is a conversation like any other. Other columns are ignored.
    """
    marked = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text"))
              .select("conv_id", "turn", "role", "text",
                      F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n")).alias("head"),
                      escape(F.col("text")).alias("body"),
                      (F.regexp_count("role", F.lit(TOKEN)) + F.regexp_count("text", F.lit(TOKEN)) + 2)
                      .cast("bigint").alias("tokens"))
              .withColumn("size", (F.length("head") + F.length("body") + len(END)).cast("bigint")))
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    summed = (marked.withColumn("no", F.row_number().over(order) - 1)
              .withColumn("tokens_before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
              .withColumn("at", F.coalesce(F.sum("size").over(before), F.lit(0)))
              .withColumn("system", (F.col("no") == 0) & (F.col("role") == "system"))
              .withColumn("kept", F.max(F.when(F.col("system"), F.col("tokens")).otherwise(0)).over(whole))
              .withColumn("long", F.col("tokens") > F.lit(budget - history) - F.col("kept"))
              .withColumn("longest", F.max(F.when(~F.col("long"), F.col("tokens"))).over(whole))
              .withColumn("long_before", F.coalesce(F.count_if("long").over(before), F.lit(0))))
    # Turns that start in the same cell of the running sum share a window. A cell is narrower than the
    # room for new turns by the longest turn that fits there, so that the last one still does. A turn that
    # doesn't fit has a cell of its own between the turns before and after it.
    width = F.lit(budget - history) - F.col("kept") - F.col("longest") + 1
    cell = F.struct((2 * F.col("long_before") + F.col("long").cast("int")).alias("section"),
                    F.when(F.col("long"), 0).otherwise(F.floor(F.col("tokens_before") / width)).alias("part"))
    opened = (summed.withColumn("cell", cell)
              .withColumn("opening", F.min("tokens_before").over(Window.partitionBy("conv_id", "cell"))))
    turn = F.struct("no", "at", "tokens_before", "tokens", "system", "role", "head", "body", "cell", "opening")
    windows = (opened.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
               .withColumn("cells", F.array_distinct(F.transform("turns", lambda t: F.struct(t["cell"], t["opening"]))))
               .select("conv_id", F.posexplode(F.transform("cells", lambda c: F.struct(
                   F.filter("turns", lambda t: t["cell"] == c["cell"]).alias("new"),
                   F.filter("turns", lambda t: (t["cell"] < c["cell"]) & (
                       t["system"] | (c["opening"] - t["tokens_before"] <= history))).alias("old"))))
                       .alias("window", "parts"))
               .select("conv_id", F.col("window").cast("bigint").alias("window"), "parts.new", "parts.old"))

    def text(turns: str) -> Column:
        return F.array_join(F.transform(turns, lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")

    return (windows.withColumn("repeated", text("old"))
            .withColumn("new_from", F.length("repeated").cast("bigint"))
            .select("conv_id", "window", F.concat("repeated", text("new")).alias("formatted"), "new_from",
                    F.size("new").cast("bigint").alias("n_new_turns"),
                    F.aggregate(F.concat("old", "new"), F.lit(0).cast("bigint"), lambda n, t: n + t["tokens"])
                    .alias("n_tokens"),
                    F.transform(F.filter("new", lambda t: t["role"] == target), lambda t: F.struct(
                        (F.col("new_from") + t["at"] - F.col("new")[0]["at"] + F.length(t["head"])).alias("start"),
                        F.length(t["body"]).cast("bigint").alias("length"))).alias("loss_spans")))


def read_windows(windows: DataFrame) -> DataFrame:
    """Read conversations back from ``format_windows`` output.

    Returns per conversation: conv_id, turns (array of role and text, each turn once, in order),
    loss_texts (array of the texts under the loss mask) and formatted_chars (code points of all windows).
    """
    new = F.substring(F.col("formatted"), (F.col("new_from") + 1).cast("int"), F.length("formatted"))
    pieces = F.filter(F.split(new, r"<\|im_end\|>\n"), lambda p: p != "")
    read = windows.select(
        "conv_id", "window", F.length("formatted").cast("bigint").alias("chars"),
        F.transform(pieces, lambda p: F.struct(
            _unescape_role(F.substring(F.substring_index(p, "\n", 1), len(START) + 1, F.length(p))).alias("role"),
            unescape(F.substring(p, F.length(F.substring_index(p, "\n", 1)) + 2, F.length(p))).alias("text")))
        .alias("turns"),
        F.transform("loss_spans", lambda s: unescape(F.substring(
            F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))).alias("loss"))
    return (read.groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(F.struct("window", "turns", "loss"))).alias("w"),
                 F.sum("chars").alias("formatted_chars"))
            .select("conv_id", F.flatten("w.turns").alias("turns"), F.flatten("w.loss").alias("loss_texts"),
                    "formatted_chars"))


def conversation_digests(turns: DataFrame, budget: int = 4096, history: int = 1024) -> DataFrame:
    """Format conversations, read them back and return digests of what the windows hold: conv_id, n_turns,
    turns_sha256 (role, line break, text, line break per turn), loss_chars, loss_sha256 (all target texts
    in order, nothing between) and formatted_chars."""
    back = read_windows(format_windows(turns, budget, history))
    loss = F.array_join("loss_texts", "")
    return back.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""),
               256).alias("turns_sha256"),
        F.length(loss).cast("bigint").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
