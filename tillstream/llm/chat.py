"""Formats conversations as training text, with a mask of what the loss covers.

One conversation becomes one text of blocks, each

    <|start|>role<|text|>text<|next|>text<|end|>

Adjacent turns of one role share a block.  In roles and texts a backslash is
doubled and ``<|`` is written ``<\\|``, so no text can forge a control string
and everything can be read back.  All of it is Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss_spans`` for every conversation.

    ``loss_spans`` are the places, as ``start`` and ``length`` in characters
    and ``first_byte`` and ``bytes`` in UTF-8, from 0, of the texts of
    ``learned_role``.  Turns are ordered by ``turn``, nulls first, and ties by
    role and text.  A null role or text is empty.  Repeated rows are turns of
    their own, and rows without ``conv_id`` form one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # A block begins and ends where the role changes.
    rows = rows.select("conv_id", "turn", "role", "text", F.row_number().over(order).alias("place"),
                       F.lag("role").over(order).eqNullSafe(F.col("role")).alias("goes_on"),
                       F.lead("role").over(order).eqNullSafe(F.col("role")).alias("continued"))
    rows = rows.withColumns({
        "before": F.when(F.col("goes_on"), NEXT).otherwise(F.concat(F.lit(START), escape(F.col("role")), F.lit(TEXT))),
        "escaped": escape(F.col("text")), "after": F.when(F.col("continued"), "").otherwise(END)})
    size = lambda of: [of(c).cast("long") for c in ("before", "escaped", "after")]
    (b, t, a), (b8, t8, a8) = size(F.length), size(F.octet_length)
    span = F.struct((F.sum(b + t + a).over(so_far) - t - a).alias("start"), t.alias("length"),
                    (F.sum(b8 + t8 + a8).over(so_far) - t8 - a8).alias("first_byte"), t8.alias("bytes"))
    pieces = rows.select("conv_id", F.struct("place", F.concat("before", "escaped", "after").alias("piece"),
                                             (F.col("role") == learned_role).alias("learned"), span.alias("span")).alias("x"))
    return pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list("x")).alias("x")).select(
        "conv_id", F.array_join("x.piece", "").alias("formatted"),
        F.transform(F.filter("x", lambda x: x["learned"]), lambda x: x["span"]).alias("loss_spans"))


def read_turns(formatted: Column | str) -> Column:
    """The turns of a formatted conversation, in order, as an array of ``role`` and ``text``."""
    formatted = F.col(formatted) if isinstance(formatted, str) else formatted
    blocks = F.filter(F.split(formatted, r"<\|start\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = F.substring_index(block, TEXT, 1)
        body = F.substring_index(F.substring_index(block, TEXT, -1), END, 1)
        return F.transform(F.split(body, r"<\|next\|>"), lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_learned(formatted: Column | str, spans: Column | str) -> Column:
    """The texts under the loss mask, without escapes, one after the other."""
    formatted = F.col(formatted) if isinstance(formatted, str) else formatted
    spans = F.col(spans) if isinstance(spans, str) else spans
    # As a variable of the outer function, the bytes are made once and not for every span.
    cut = F.transform(F.array(F.encode(formatted, "utf-8")), lambda data: F.transform(
        spans, lambda s: unescape(F.substring(data, (s["first_byte"] + 1).cast("int"), s["bytes"].cast("int")).cast("string"))))
    return F.array_join(cut[0], "")


def formatting_report(turns: DataFrame) -> DataFrame:
    """Formats every conversation and reports what can be read back from the output."""
    made = format_conversations(turns).withColumns({"turns": read_turns("formatted"), "learned": read_learned("formatted", "loss_spans")})
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
