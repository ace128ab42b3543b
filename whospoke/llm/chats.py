"""Chat formatting: reply trees to conversations, and back.

A reply tree may branch.  Self-joins that double their reach each time list the
messages on every path from a leaf to its root, so a thread of 1,000 messages
takes ten joins.  Paths are ranked by the mean score of their messages, and each
chosen one is written as one conversation:

    <|role|>
    text<|end|>

Inside roles and texts a backslash is doubled and one is put into every ``<|``,
so no text can end its turn or open another, and reading gives back what was
written.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from whospoke.session import checkpoint

LOSS_ROLE = "assistant"
_TURN = re.compile(r"<\|((?:[^|\\]|\\.)*)\|>\n(.*?)<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL) if "\\" in text else text


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[list[int]]]:
    """The conversation of some (role, text), and where texts to be learned stand in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"<|{escape(role).replace('|', chr(92) + '|')}|>\n", escape(text)
        if role == LOSS_ROLE:
            spans.append([at + len(head), at + len(head) + len(body)])
        parts += [head, body, "<|end|>\n"]
        at += len(head) + len(body) + 8
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of each turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def leaf_paths(messages: DataFrame) -> DataFrame:
    """(tree, leaf, message, distance) for every message on the way from each leaf to its root.

    Reads tree, message and parent.  A message whose parent is null, missing or
    itself is a root.  Replies that form a cycle raise an error.
    """
    nodes = messages.select("tree", "message", "parent").distinct()
    known = nodes.select("tree", F.col("message").alias("parent")).distinct()
    jumps = checkpoint(nodes.where("parent != message").join(known, ["tree", "parent"]).select("tree", "message", "parent"))
    leaves = nodes.select("tree", "message").distinct().join(
        jumps.select("tree", F.col("parent").alias("message")), ["tree", "message"], "left_anti")
    paths = leaves.select("tree", F.col("message").alias("leaf"), "message", F.lit(0).alias("distance"))
    longest, reach = jumps.count(), 1
    while not jumps.isEmpty():
        if reach > longest:
            raise ValueError("replies form a cycle")
        further = paths.join(jumps, ["tree", "message"]).select(
            "tree", "leaf", F.col("parent").alias("message"), (F.col("distance") + reach).alias("distance"))
        paths = checkpoint(paths.union(further))
        onward = jumps.select("tree", F.col("message").alias("parent"), F.col("parent").alias("further"))
        jumps = checkpoint(jumps.join(onward, ["tree", "parent"]).select("tree", "message", F.col("further").alias("parent")))
        reach *= 2
    return paths


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Write the ``branches`` best paths of each reply tree as conversations.

    Reads tree, message, parent, role, text and score; (tree, message) is
    unique and not null.  Returns tree, leaf, score, n_turns, formatted and
    loss_spans (start and end, in code points, of each text to be learned).

    Paths rank by mean score, then length, then the smaller leaf; a null score
    doesn't count.  A null role or text is empty.  No messages give no rows.
    """
    on_path = leaf_paths(messages).join(messages.select("tree", "message", "role", "text", "score"), ["tree", "message"])
    scores = on_path.groupBy("tree", "leaf").agg(F.avg("score").alias("score"), F.count(F.lit(1)).alias("n_turns"))
    best = Window.partitionBy("tree").orderBy(F.desc_nulls_last("score"), F.desc("n_turns"), "leaf")
    chosen = scores.withColumn("place", F.row_number().over(best)).where(F.col("place") <= branches)
    turn = F.struct((-F.col("distance")).alias("at"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    paths = (on_path.drop("score").join(chosen, ["tree", "leaf"]).groupBy("tree", "leaf")
             .agg(F.first("score").alias("score"), F.first("n_turns").alias("n_turns"), F.sort_array(F.collect_list(turn)).alias("turns")))

    @F.pandas_udf("formatted string, loss_spans array<array<int>>")
    def write(turns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in turns:
            yield pd.DataFrame([format_turns([(t["role"], t["text"]) for t in x]) for x in batch], columns=["formatted", "loss_spans"])

    return paths.withColumn("out", write("turns")).select("tree", "leaf", "score", "n_turns", "out.formatted", "out.loss_spans")


def conversation_threads(conversations: DataFrame) -> DataFrame:
    """Conversations, rows by turn, as reply trees in which each turn answers the one before.

    Repeated turns all stay, ordered by role and text; turns without a number come last.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), F.asc_nulls_last("role"), F.asc_nulls_last("text"))
    place = F.row_number().over(order)
    return conversations.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("tree"), place.alias("message"),
        F.nullif(place - 1, F.lit(0)).alias("parent"), "role", "text", F.lit(None).cast("double").alias("score"))


def read_back(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations hold: digests of all turns and of the texts to be learned."""
    def digest(x: str) -> str:
        return hashlib.sha256(x.encode()).hexdigest()

    def read(text: str, spans: list[list[int]]) -> tuple:
        turns, learned = read_turns(text), "".join(unescape(text[a:b]) for a, b in spans)
        return len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), digest(learned), len(text)

    columns = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    @F.pandas_udf("n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
    def held(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([read(*x) for x in zip(texts, spans, strict=True)], columns=columns)

    return formatted.withColumn("held", held("formatted", "loss_spans")).select("tree", *(f"held.{c}" for c in columns))


def summarise_conversations(conversations: DataFrame) -> DataFrame:
    """Format every conversation and report what can be read back from the result."""
    held = read_back(format_trees(conversation_threads(conversations)))
    return held.withColumn("conv_id", F.nullif("tree", F.lit("")).cast("bigint")).select("conv_id", *held.columns[1:])
