r"""Training texts from logs of chat events.

A log tells how each message came about: it is opened, streamed piece by
piece, edited, generated anew.  ``final_messages`` folds it into the messages
as they stand at the end, ``render`` writes them in a template, and
``read_back`` takes them apart again.

In the template a turn that the model should learn to write is
``<s>role\ntext</s>``, any other ``[INST]role\ntext[/INST]``.  Where a role or
text holds one of these four strings, a backslash goes behind its first
character, also where backslashes already stand there, so that no text can end
its turn and each reads back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = r"(/?s>|/?INST\])"
DELTA, MESSAGE, EDIT, REGENERATE = "delta", "message", "edit", "regenerate"


def escape(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", "$1$2$3")


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, message, role, text): what a log of events leaves of each message.

    ``events`` has conv_id, message (its place in the conversation, of any type
    that sorts), seq, kind, role and text.  In the order of seq, ``message``
    opens a message and gives its role, ``delta`` adds text, ``edit`` puts text
    in place of all so far, and ``regenerate`` clears it for new deltas.

    A message's events meet in one task, a conversation's need not, so a very
    long one is dealt over many.  Null texts are empty, as are null roles and
    roles never given; the last role given holds.  Null ids and places are
    values like any other.  Events of one seq apply in the order of kind and
    text (delta, edit, message, regenerate), and repeated events all apply.
    """
    text, role = F.coalesce("text", F.lit("")), F.when(F.col("kind") == MESSAGE, F.coalesce("role", F.lit("")))
    log = F.array_sort(F.collect_list(F.struct("seq", "kind", text.alias("text"), role.alias("role"))))
    folded = events.where(F.col("kind").isin(DELTA, MESSAGE, EDIT, REGENERATE)).groupBy("conv_id", "message").agg(log.alias("log"))
    # Deltas count from the last event on that set the text anew.
    start = F.aggregate("log", F.struct(F.lit(0).alias("at"), F.lit(1).alias("start")), lambda s, e: F.struct(
        (s["at"] + 1).alias("at"), F.when(e["kind"] == DELTA, s["start"]).otherwise(s["at"] + 1).alias("start")), lambda s: s["start"])
    lasting = F.slice("log", start, F.size("log"))
    given = F.filter("log", lambda e: e["role"].isNotNull())
    return folded.select(
        "conv_id", "message", F.coalesce(F.try_element_at(given, F.lit(-1))["role"], F.lit("")).alias("role"),
        F.array_join(F.transform(lasting, lambda e: F.when(e["kind"] == REGENERATE, "").otherwise(e["text"])), "").alias("text"),
    )


def render(messages: DataFrame, learn: str = "assistant") -> DataFrame:
    """(conv_id, message, formatted, loss_start, loss_chars): each turn in the template, and its part under the loss mask.

    A conversation's training text is its turns one after another in the order
    of ``message``.  The mask covers the text of turns whose role is ``learn``,
    from character ``loss_start`` (from 0) of the turn on; others have length 0.
    """
    learnt = F.col("role") == learn
    # The role is one line, so its line breaks and backslashes are written out.
    role = escape(F.replace(F.replace("role", F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))
    opening = F.concat(F.when(learnt, "<s>").otherwise("[INST]"), role, F.lit("\n"))
    text = escape(F.col("text"))
    parts = messages.select("conv_id", "message", learnt.alias("learnt"), opening.alias("opening"), text.alias("body"))
    return parts.select(
        "conv_id", "message", F.concat("opening", "body", F.when(F.col("learnt"), "</s>").otherwise("[/INST]")).alias("formatted"),
        F.length("opening").alias("loss_start"), F.when(F.col("learnt"), F.length("body")).otherwise(0).alias("loss_chars"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """(conv_id, message, role, text, loss_text, formatted): the turns that ``render`` wrote, from its output alone."""
    part = lambda i: F.regexp_extract("formatted", r"(?s)^(?:<s>|\[INST\])([^\n]*)\n(.*)(?:</s>|\[/INST\])$", i)
    pieces = F.split(unescape(part(1)), r"\\\\")  # at doubled backslashes, so that none of theirs starts a line break
    role = F.array_join(F.transform(pieces, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")
    masked = F.substring("formatted", F.col("loss_start") + 1, F.col("loss_chars"))
    return formatted.select("conv_id", "message", role.alias("role"), unescape(part(2)).alias("text"), unescape(masked).alias("loss_text"), "formatted")
