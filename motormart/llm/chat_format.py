"""Write conversations as training text with a loss mask, with Spark expressions only.

The template, where a row that follows one of the same role joins its turn::

    <turn>user
    <text>first message
    <next>second message
    </turn>

A mark inside a role or a text gets a backslash before it and a backslash gets
another one, so that no text can end its turn or pass for another role, and
``unescape`` gives back what was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<turn>", "\n<text>", "\n<next>", "\n</turn>\n"
MARKS = r"<(?=/?(?:turn|text|next)>)"


def escape(text: Column) -> Column:
    """The text with a backslash before each backslash and each mark of the template."""
    return F.regexp_replace(text, rf"\\|{MARKS}", r"\\$0")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def append_total(totals: Column, number: Column) -> Column:
    """Running totals with one more number added."""
    return F.concat(totals, F.array(F.element_at(totals, -1) + number))


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row for each conversation: conv_id, formatted and loss_spans.

    ``turns`` has conv_id, turn, role and text. Rows stand in order of turn, then
    role and text. A null role or text counts as empty; rows without conv_id are
    one conversation. ``loss_spans`` lists start (from 1) and length, in
    characters of ``formatted``, of each text of the role to learn from. Other
    columns are ignored.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))
    # Where a row's role differs from the one before it, a turn begins; each turn takes the rows up to the next beginning.
    begins = F.filter(
        F.sequence(F.lit(1), F.size("rows")),
        lambda i: (i == 1) | (F.element_at("rows", i)["role"] != F.element_at("rows", F.greatest(i - 1, F.lit(1)))["role"]),
    )
    merged = F.transform(
        "begins",
        lambda at, n: F.struct(
            F.element_at("rows", at)["role"].alias("role"),
            F.transform(
                F.slice("rows", at, F.coalesce(F.get("begins", n + 1), F.size("rows") + 1) - at), lambda r: escape(r["text"])
            ).alias("texts"),
        ),
    )
    # Each piece is a mark and what follows it; only texts to learn from have a length under the mask.
    pieces = F.flatten(
        F.transform(
            "merged",
            lambda t: F.concat(
                F.array(F.struct(F.concat(F.lit(TURN), escape(t["role"])).alias("before"), F.lit("").alias("text"), F.lit(False).alias("learn"))),
                F.transform(
                    t["texts"],
                    lambda text, n: F.struct(
                        F.when(n == 0, TEXT).otherwise(NEXT).alias("before"), text.alias("text"), (t["role"] == learn_from).alias("learn")
                    ),
                ),
                F.array(F.struct(F.lit(END).alias("before"), F.lit("").alias("text"), F.lit(False).alias("learn"))),
            ),
        )
    )
    # Where each piece ends. Adding to an array copies it, so totals run within blocks of about the root of all pieces, then over the blocks.
    size = F.ceil(F.sqrt(F.size("pieces"))).cast("int")
    blocks = F.transform(
        F.sequence(F.lit(1), F.size("pieces"), size),
        lambda at: F.aggregate(
            F.slice("pieces", at, size), F.array(F.lit(0)), lambda done, p: append_total(done, F.length(p["before"]) + F.length(p["text"]))
        ),
    )
    starts = F.aggregate("blocks", F.array(F.lit(0)), lambda done, block: append_total(done, F.element_at(block, -1)))
    ends = F.flatten(
        F.zip_with(
            "blocks",
            F.slice("starts", 1, F.size("blocks")),
            lambda block, start: F.transform(F.slice(block, 2, F.size(block)), lambda end: start + end),
        )
    )
    spans = F.filter(
        F.zip_with(
            "pieces",
            "ends",
            lambda p, end: F.struct((end - F.length(p["text"]) + 1).alias("start"), F.length(p["text"]).alias("length"), p["learn"].alias("learn")),
        ),
        lambda s: s["learn"],
    )
    return (
        rows.withColumn("begins", begins)
        .withColumn("merged", merged)
        .withColumn("pieces", pieces)
        .withColumn("blocks", blocks)
        .withColumn("starts", starts)
        .withColumn("ends", ends)
        .select(
            "conv_id",
            F.array_join(F.transform("pieces", lambda p: F.concat(p["before"], p["text"])), "").alias("formatted"),
            F.transform(spans, lambda s: F.struct(s["start"], s["length"])).alias("loss_spans"),
        )
    )


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: conv_id, turns (role and text of each row) and learned (text under the mask)."""
    blocks = F.filter(F.split("formatted", END, -1), lambda b: b != "")
    turns = F.flatten(
        F.transform(
            F.transform(blocks, lambda b: F.split(b, TEXT, 2)),
            lambda b: F.transform(
                F.split(b[1], NEXT, -1),
                lambda text: F.struct(unescape(F.substring(b[0], len(TURN) + 1, 1 << 30)).alias("role"), unescape(text).alias("text")),
            ),
        )
    )
    # Finding a position reads the text up to there, so spans are looked up in the stretch that holds about a root of them.
    count = F.greatest(F.size("loss_spans"), F.lit(1))
    size = F.ceil(F.sqrt(count)).cast("int")
    groups = F.transform(F.sequence(F.lit(1), count, size), lambda at: F.slice("loss_spans", at, size))
    stretches = F.transform(
        groups,
        lambda spans: F.struct(
            spans.alias("spans"),
            F.get(spans, F.lit(0))["start"].alias("start"),
            F.substring(
                F.col("formatted"),
                F.get(spans, F.lit(0))["start"],
                F.get(spans, F.size(spans) - 1)["start"] + F.get(spans, F.size(spans) - 1)["length"] - F.get(spans, F.lit(0))["start"],
            ).alias("text"),
        ),
    )
    learned = F.transform(
        stretches,
        lambda part: F.array_join(
            F.transform(part["spans"], lambda s: unescape(F.substring(part["text"], s["start"] - part["start"] + 1, s["length"]))), ""
        ),
    )
    return formatted.select("conv_id", turns.alias("turns"), F.array_join(learned, "").alias("learned"), F.length("formatted").alias("formatted_chars"))
