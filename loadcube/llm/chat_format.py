"""Format chat conversations as training text with a loss mask, checked by a grammar round trip.

A formatted conversation follows this grammar::

    conversation = "<s>" turn*
    turn         = "[INST] " text " [/INST]"                    the user
                 | text "</s>"                                  the assistant
                 | "[ROLE]" role "[/ROLE]" text "</s>"          any other role

Every turn is rendered as it stands and parsed again. Where the parser does not give back the
same role and text, because a text holds a control string or looks like an escaped one, the
turn is rendered with its content escaped and parsed once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = r"</?s>|\[/?INST\]|\[/?ROLE\]"
# A control string, or one with backslashes behind its bracket: escaping adds a backslash there.
ESCAPABLE = r"([<\[])(\\*)(/?(?:s>|INST\]|ROLE\]))"
ESCAPED = r"([<\[])\\(\\*)(/?(?:s>|INST\]|ROLE\]))"


def escape(text: Column) -> Column:
    """``text`` without control strings; ``unescape`` gives it back."""
    return F.regexp_replace(text, ESCAPABLE, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def segments(role: Column, text: Column) -> Column:
    """A turn's formatted text in pieces ``text``, ``loss``; only the assistant's own words are under the loss."""

    def piece(part: Column, loss: bool) -> Column:
        return F.struct(part.alias("text"), F.lit(loss).alias("loss"))

    user = F.array(piece(F.concat(F.lit("[INST] "), text, F.lit(" [/INST]")), False))
    assistant = F.array(piece(text, True), piece(F.lit("</s>"), False))
    other = F.array(piece(F.concat(F.lit("[ROLE]"), role, F.lit("[/ROLE]"), text, F.lit("</s>")), False))
    return F.when(role == "user", user).when(role == "assistant", assistant).otherwise(other)


def joined(pieces: Column) -> Column:
    """The formatted text of ``pieces``."""
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``.

    What the grammar does not allow gives a turn whose role and text are null.
    """

    def turn(found: Column) -> Column:
        asked = found.startswith("[INST] ") & found.endswith(" [/INST]") & (F.length(found) >= 15)
        named = found.startswith("[ROLE]") & found.contains("[/ROLE]")
        said = found.substr(F.lit(1), F.length(found) - 4)
        role = F.substring_index(said.substr(F.lit(7), F.length(said)), "[/ROLE]", 1)
        role = F.when(asked, F.lit("user")).when(named, role).otherwise(F.lit("assistant"))
        text = F.when(asked, found.substr(F.lit(8), F.length(found) - 15))
        text = text.when(named, said.substr(F.length(role) + 14, F.length(said))).otherwise(said)
        good = (asked | found.endswith("</s>")) & ~text.rlike(CONTROL) & ~role.rlike(CONTROL)
        return F.struct(F.when(good, unescape(role)).alias("role"), F.when(good, unescape(text)).alias("text"))

    body = F.when(formatted.startswith("<s>"), formatted.substr(F.lit(4), F.length(formatted))).otherwise(formatted)
    # A turn ends behind each closing control string.
    turns = F.split(body, r"(?<=</s>|\[/INST\])", -1)
    return F.transform(F.filter(turns, lambda t: t != ""), turn)


def rendered(role: Column, text: Column) -> Column:
    """The turn's ``segments``, escaped only where the parser would not give the turn back."""
    source = F.array(F.struct(role.alias("role"), text.alias("text")))
    plain, safe = segments(role, text), segments(F.when(role.isin("user", "assistant"), role).otherwise(escape(role)), escape(text))
    lost = F.raise_error(F.concat(F.lit("a turn cannot be formatted: "), F.left(text, F.lit(200))))
    return F.when(parse(joined(plain)).eqNullSafe(source), plain).when(parse(joined(safe)).eqNullSafe(source), safe).otherwise(lost)


def format_conversations(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per conversation: ``conversation`` and its formatted text in ``segments`` of ``text`` and ``loss``.

    Turns are in the order of the column ``turn``, nulls first; of equal ones in the order of
    role and text, and repeated rows are turns of their own. A null role or text counts as
    empty. A row without a conversation id is a conversation of its own. Other columns are
    ignored. A conversation is one value of the result, so it must fit into a task's memory.
    """
    who, what = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    rows = turns.select(
        F.col(conversation).alias("id"),
        F.struct(F.col(turn).alias("turn"), who.alias("role"), what.alias("text")).alias("at"),
    ).withColumn("segments", rendered(F.col("at.role"), F.col("at.text")))
    start = F.array(F.struct(F.lit("<s>").alias("text"), F.lit(False).alias("loss")))
    ordered = F.sort_array(F.collect_list(F.struct("at", "segments")))
    grouped = rows.where("id is not null").groupBy("id").agg(F.transform(ordered, lambda t: t["segments"]).alias("all"))
    alone = rows.where("id is null").select("id", F.array("segments").alias("all"))
    return grouped.unionByName(alone).select(
        F.col("id").alias(conversation), F.concat(start, F.flatten("all")).alias("segments")
    )
