"""Chat formatting from event logs.

A conversation is what its events add up to. Events are grouped by
conversation, ordered by sequence number and folded: deltas append to a
message, an edit replaces what the message said so far, and a regeneration
discards the message and everything that followed it. The final messages are
then rendered with turn markers and a loss mask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "\n</turn>\n"
# Control strings inside a text get one more backslash. A real closing marker
# follows a line break and a real opening marker a closing one, so neither
# ever follows a backslash.
_CONTROL = r"(\\*</?turn>)"
_ESCAPED = r"\\(\\*</?turn>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1")


def _escape_role(role: Column) -> Column:
    """A role stands on the marker's line, so its line breaks are coded too."""
    for char, code in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        role = F.replace(role, F.lit(char), F.lit(code))
    return role


def _unescape_role(role: Column) -> Column:
    for char, code in (("<", "%3C"), ("\n", "%0A"), ("%", "%25")):
        role = F.replace(role, F.lit(code), F.lit(char))
    return role


def log_of_turns(rows: DataFrame) -> DataFrame:
    """A finished conversation table (conv_id, turn, role, text) as an event log: one delta per row.

    Rows go by turn, null first; equal turns by role, then text, each as a message of its own.
    """
    order = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return rows.select("conv_id", order.alias("seq"), order.alias("message"), F.lit("delta").alias("kind"), "role", "text")


def fold(events: DataFrame) -> DataFrame:
    """The final messages of an event log: conv_id and ``messages``, an array of (message, role, text).

    ``events`` has conv_id, seq, message (number within the conversation),
    kind (delta, edit or regenerate), role and text. Events with equal seq go
    by kind, then text. A null text adds nothing; a message's role is the
    first one given. Conversations never mix: all steps share one shuffle by conv_id.
    """
    latest_first = [F.col(c).desc() for c in ("seq", "kind", "text")]
    later = Window.partitionBy("conv_id").orderBy(*latest_first).rowsBetween(Window.unboundedPreceding, -1)
    later_same = Window.partitionBy("conv_id", "message").orderBy(*latest_first).rowsBetween(Window.unboundedPreceding, -1)
    restart = F.min(F.when(F.col("kind") == "regenerate", F.col("message"))).over(later)
    replaced = F.max(F.col("kind") == "edit").over(later_same)
    live = (events.withColumn("_restart", restart)
            .where(F.col("_restart").isNull() | (F.col("message") < F.col("_restart")))
            .withColumn("_replaced", replaced).where(~F.coalesce("_replaced", F.lit(False))))
    parts = F.sort_array(F.collect_list(F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")))
    messages = live.groupBy("conv_id", "message").agg(parts.alias("parts")).select(
        "conv_id", "message",
        F.coalesce(F.get(F.filter(F.col("parts.role"), lambda r: r.isNotNull()), F.lit(0)), F.lit("")).alias("role"),
        F.array_join("parts.text", "").alias("text"))
    return messages.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("message", "role", "text"))).alias("messages"))


def render(folded: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """conv_id, ``segments`` and ``formatted``.

    ``formatted`` is the segments' texts joined. A segment's ``in_loss`` says
    whether a model is trained on it: the texts of ``trained_role`` are, markers are not.
    """
    def turn(m: Column) -> Column:
        def part(text: Column, in_loss: Column) -> Column:
            return F.struct(text.alias("text"), in_loss.alias("in_loss"))
        return F.array(
            part(F.concat(F.lit(OPEN), _escape_role(m["role"]), F.lit("\n")), F.lit(False)),
            part(escape(m["text"]), m["role"] == trained_role),
            part(F.lit(CLOSE), F.lit(False)))

    return folded.select("conv_id", F.flatten(F.transform("messages", turn)).alias("segments")).select(
        "conv_id", "segments", F.array_join("segments.text", "").alias("formatted"))


def parse(formatted: Column) -> Column:
    """The (role, text) turns read back from a formatted conversation."""
    pieces = F.filter(F.split(formatted, CLOSE), lambda piece: piece != "")
    return F.transform(pieces, lambda piece: F.struct(
        _unescape_role(F.regexp_extract(piece, f"^{OPEN}([^\n]*)", 1)).alias("role"),
        unescape(F.regexp_replace(piece, f"^{OPEN}[^\n]*\n", "")).alias("text")))
