"""Chat transcripts for training from trees of replies."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: What starts a control string of the usual chat templates, and what stands for it inside texts.
ESCAPES = {"&": "&amp;", "<": "&lt;", "[": "&#91;"}


def escape(value: Column) -> Column:
    for plain, escaped in ESCAPES.items():
        value = F.replace(value, F.lit(plain), F.lit(escaped))
    return value


def unescape(value: Column) -> Column:
    for plain, escaped in reversed(ESCAPES.items()):
        value = F.replace(value, F.lit(escaped), F.lit(plain))
    return value


def chain(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Number the rows of each conversation in order; every row replies to the one before.

    Adds message and reply_to.  Equal turns follow each other, ordered by all columns.
    """
    order = Window.partitionBy(conversation).orderBy(turn, *[c for c in rows.columns if c not in (conversation, turn)])
    return rows.withColumn("message", F.row_number().over(order)).withColumn("reply_to", F.when(F.col("message") > 1, F.col("message") - 1))


def best_paths(messages: DataFrame) -> DataFrame:
    """(conv_id, message, place) of the best path from a first message to a last one.

    `messages` has conv_id, message, reply_to and score.  A message whose reply_to
    is null or missing starts a path.  The path with the largest sum of scores wins
    (a null counts 0), then the longest, then that with the smallest last message.
    Messages that reply to each other in a circle are on no path.

    Self-joins double the distance that each message sees, so a path of n messages
    takes about log2(n) of them; a second run over the same steps lists the path.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    nodes = messages.select("conv_id", "message", "reply_to", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    known = nodes.select("conv_id", F.col("message").alias("reply_to"), F.lit(True).alias("there"))
    step = nodes.join(known, ["conv_id", "reply_to"], "left").select("conv_id", "message", F.when(F.col("there"), F.col("reply_to")).alias("above"), "score", F.lit(1).alias("length")).checkpoint()
    parents = step.select("conv_id", F.col("above").alias("message")).distinct()
    steps, most = [step], math.ceil(math.log2(max(step.count(), 2))) + 1
    while len(steps) <= most and not steps[-1].where("above IS NOT NULL").isEmpty():
        further = steps[-1].select("conv_id", F.col("message").alias("above"), F.col("above").alias("_above"), F.col("score").alias("_score"), F.col("length").alias("_length"))
        # Messages that see a first message already are done and stay as they are.
        joined = steps[-1].where("above IS NOT NULL").join(further, ["conv_id", "above"])
        sums = (F.col("score") + F.col("_score")).alias("score"), (F.col("length") + F.col("_length")).alias("length")
        joined = joined.select("conv_id", "message", F.col("_above").alias("above"), *sums)
        steps.append(steps[-1].where("above IS NULL").unionByName(joined).checkpoint())
    ends = steps[-1].where("above IS NULL").join(parents, ["conv_id", "message"], "left_anti")
    best = F.max_by(F.struct("message", "length"), F.struct("score", "length", -F.col("message"))).alias("best")
    path = ends.groupBy("conv_id").agg(best).select("conv_id", F.col("best.message").alias("message"), F.col("best.length").alias("place"))
    for power in reversed(range(len(steps) - 1)):
        above = path.join(steps[power].where("above IS NOT NULL"), ["conv_id", "message"]).select("conv_id", F.col("above").alias("message"), F.col("place") - 2**power)
        # Without the checkpoint, each step would double the plan.
        path = path.unionByName(above.toDF("conv_id", "message", "place")).checkpoint()
    return path


def format_conversations(messages: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_spans): each conversation's best path as one text.

    `messages` has conv_id, message, reply_to, role, text and score, and no message
    twice in a conversation; further columns play no part.  A turn is the opening
    mark, the role, a line end, the text and the closing mark.  Marks that a text
    contains are escaped, and `turns` and `loss_text` undo that.  loss_spans holds
    the start (from 0) and length, in characters, of each text of loss_role.  Null
    roles and texts are empty.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("&#10;"))
    head = F.concat(F.lit(OPEN), role, F.lit("\n"))
    turns = messages.select("conv_id", "message", F.col("role"), head.alias("head"), escape(F.coalesce("text", F.lit(""))).alias("body"))
    turns = turns.join(best_paths(messages), ["conv_id", "message"]).withColumn("piece", F.concat("head", "body", F.lit(CLOSE)))
    before = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.char_length("piece")).over(before), F.lit(0)) + F.char_length("head")
    span = F.when(F.col("role") == loss_role, F.struct(start.alias("start"), F.char_length("body").cast("long").alias("length")))
    whole = turns.withColumn("span", span).groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "piece", "span"))).alias("turns"))
    spans = F.filter(F.transform("turns", lambda x: x["span"]), lambda x: x.isNotNull())
    return whole.select("conv_id", F.array_join(F.transform("turns", lambda x: x["piece"]), "").alias("formatted"), spans.alias("loss_spans"))


def turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    pieces = F.split(formatted, r"<\|im_end\|>\n")
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        cut = F.locate("\n", piece)
        role = F.replace(F.substring(piece, F.lit(len(OPEN) + 1), cut - len(OPEN) - 1), F.lit("&#10;"), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(F.substring(piece, cut + 1, F.char_length(piece))).alias("text"))

    return F.transform(pieces, turn)


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text that the loss mask covers, as it was before formatting."""
    return F.array_join(F.transform(spans, lambda x: unescape(F.substring(formatted, (x["start"] + 1).cast("int"), x["length"].cast("int")))), "")
