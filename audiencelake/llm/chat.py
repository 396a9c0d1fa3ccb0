"""Chat formatting that is proven by reading the rendered text back.

A conversation is rendered as a sequence of ``<|im_start|>role\\ntext<|im_end|>\\n``
turns. Each turn is first rendered as it is and parsed again; where the parse
differs from the source, because the text itself holds control strings, the
turn is rendered with these escaped, and parses back to the source.

Escaping puts a backslash after the ``<|`` of a control string: ``<|im_end|>``
becomes ``<|\\im_end|>``, and ``<|\\im_end|>`` becomes ``<|\\\\im_end|>``. Reading
takes one backslash away again, so nothing is lost at any depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: A line break inside a role, which would otherwise end the role.
BREAK = "<|br|>"
_PLAIN = r"<\|(\\*(?:im_start|im_end|br)\|>)"
_ESCAPED = r"<\|\\(\\*(?:im_start|im_end|br)\|>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _PLAIN, r"<|\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "<|$1")


def parse_turns(formatted: Column) -> Column:
    """The turns of a rendered text, as an array of (role, text).

    Each start mark opens a turn, its first line break ends the role, and the
    next end mark ends the text.
    """
    def turn(body: Column) -> Column:
        role = F.replace(F.substring_index(body, "\n", 1), F.lit(BREAK), F.lit("\n"))
        text = F.substring_index(F.substr(body, F.locate("\n", body) + 1), END, 1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0), turn)


def render_turns(turns: DataFrame, role: str = "role", text: str = "text") -> DataFrame:
    """``turns`` with ``_head`` (start mark and role) and ``_body`` (text), escaped only where reading back needs it."""
    df = turns.withColumns({"_role": F.coalesce(F.col(role), F.lit("")), "_text": F.coalesce(F.col(text), F.lit(""))})
    df = df.withColumn("_back", parse_turns(F.concat(F.lit(START), "_role", F.lit("\n"), "_text", F.lit(f"{END}\n"))))
    same = (F.size("_back") == 1) & F.col("_back")[0].eqNullSafe(F.struct(F.col("_role").alias("role"), F.col("_text").alias("text")))
    safe_role = F.replace(escape(F.col("_role")), F.lit("\n"), F.lit(BREAK))
    return df.withColumns({
        "_head": F.concat(F.lit(START), F.when(same, F.col("_role")).otherwise(safe_role), F.lit("\n")),
        "_body": F.when(same, F.col("_text")).otherwise(escape(F.col("_text"))),
    }).drop("_back")


def format_conversations(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", learn: str = "assistant") -> DataFrame:
    """One rendered text per conversation, with the spans that a model should learn.

    Returns the conversation's id, ``n_turns``, ``formatted`` and ``loss``: the
    (start, end) code points of the texts of role ``learn``. Turns follow
    ``turn`` (NULL first), equal ones by role and text; a repeated row is a turn
    of its own. NULL roles and texts count as empty. Conversations with a NULL
    id form one conversation. Other columns are left out.
    """
    df = render_turns(turns.select(F.col(conv).alias("_conv"), F.col(turn).alias("_turn"), F.col(role).alias("role"), F.col(text).alias("text")))
    order = Window.partitionBy("_conv").orderBy("_turn", "_role", "_text")
    whole = F.length("_head") + F.length("_body") + len(END) + 1
    df = df.withColumns({"_at": F.row_number().over(order), "_end": F.sum(whole).over(order.rowsBetween(Window.unboundedPreceding, 0)) - len(END) - 1})
    span = F.when(F.col("_role") == learn, F.struct((F.col("_end") - F.length("_body")).alias("start"), F.col("_end").alias("end")))
    part = F.struct(F.col("_at"), F.concat("_head", "_body", F.lit(f"{END}\n")).alias("part"), span.alias("span"))
    parts = df.groupBy("_conv").agg(F.sort_array(F.collect_list(part)).alias("_parts"))
    return parts.select(
        F.col("_conv").alias(conv),
        F.size("_parts").cast("long").alias("n_turns"),
        F.array_join("_parts.part", "").alias("formatted"),
        F.filter("_parts.span", lambda s: s.isNotNull()).alias("loss"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and describe each conversation by what its rendered text reads back as.

    ``turns_sha256`` digests the roles and texts, each followed by a line break;
    ``loss_chars`` and ``loss_sha256`` measure the unescaped text in the loss spans.
    """
    df = format_conversations(turns).withColumn("_turns", parse_turns(F.col("formatted")))
    learned = F.transform("loss", lambda s: unescape(F.substr("formatted", (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    df = df.withColumn("_learned", F.array_join(learned, ""))
    return df.select(
        "conv_id",
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("_learned").cast("long").alias("loss_chars"),
        F.sha2("_learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
