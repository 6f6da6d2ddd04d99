"""Chat transcripts: turns laid out by a template, with the parts that count towards the loss.

A template lists, for each role, the pieces of a turn and whether a piece counts.
A state machine over the roles says whether the turns come in a valid order.
Control strings inside texts are broken up by a backslash, so a transcript can
be cut at its markers and read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands for the turn's text in a template.
TEXT = object()


@dataclass(frozen=True)
class ChatTemplate:
    """``labels`` names each role in its turn's header. Roles in ``learned`` have
    their texts under the loss mask. ``follows`` maps a state (the last role, or
    ``start``) to the roles that may come next; ``final`` holds the states in
    which a conversation may end."""

    labels: dict[str, str] = field(default_factory=lambda: {
        "system": "System", "user": "User", "assistant": "Assistant"})
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)
    header: tuple[str, str] = ("### ", ": ")
    turn_end: str = "</turn>\n"


#: A backslash, the slash of a turn's end marker or the third of three hashes gets a backslash before it.
CONTROL = r"(\\|(?<=<)/(?=turn>)|(?<=##)#)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``conv_id, n_turns, valid, segments, formatted``.

    ``turns`` has ``conv_id, turn, role, text``. Turns are laid out by turn
    number, then role and text where numbers repeat (null first); repeated rows
    stay. Null texts count as empty. Conversations in an invalid order are laid
    out too, with ``valid`` false, as are roles that the template lacks: these
    are named in the header after an equals sign, null as an empty name.
    ``segments`` holds (text, loss) in order and ``formatted`` is their texts
    joined. A null ``conv_id`` is a conversation of its own. One conversation
    is one row, so it must fit in a task.
    """
    known = F.create_map(*[F.lit(x) for pair in template.labels.items() for x in pair])
    role = F.coalesce("role", F.lit(""))
    label = F.coalesce(F.try_element_at(known, role),
                       F.concat(F.lit("="), F.regexp_replace(escape(role), ":", r"\\:")))
    before, after = (F.lit(x) for x in template.header)
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.array(piece(F.concat(before, label, after), F.lit(False)),
                       piece(escape(F.coalesce("text", F.lit(""))), role.isin(*template.learned)),
                       piece(F.lit(template.turn_end), F.lit(False)))
    chats = (turns.groupBy("conv_id")
             .agg(F.array_sort(F.collect_list(F.struct("turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                                                       segments.alias("segments")))).alias("turns")))
    steps = F.create_map(*[F.lit(x) for state, roles in template.follows.items() for r in roles
                           for x in (f"{state}>{r}", r)])
    state = F.aggregate("turns", F.lit("start"), lambda state, turn: F.coalesce(
        F.try_element_at(steps, F.concat(state, F.lit(">"), turn["role"])), F.lit("invalid")))
    chats = chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                         state.isin(*template.final).alias("valid"),
                         F.flatten(F.col("turns.segments")).alias("segments"))
    return chats.withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def read_chats(chats: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """The turns in a formatted transcript: adds ``turns``, an array of (role, text), read from ``formatted`` alone."""
    roles = F.create_map(*[F.lit(x) for role, label in template.labels.items() for x in (label, role)])
    before, after = template.header
    parts = F.split("formatted", template.turn_end.replace("/", r"\/"))
    pattern = rf"(?s)^{before}((?:[^\\:]|\\.)*){after}(.*)$"

    def turn(part: Column) -> Column:
        label = F.regexp_extract(part, pattern, 1)
        role = F.coalesce(F.try_element_at(roles, label), unescape(F.substr(label, F.lit(2))))
        return F.struct(role.alias("role"), unescape(F.regexp_extract(part, pattern, 2)).alias("text"))

    return chats.withColumn("turns", F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn))


def chat_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Formats ``turns`` and sums up what can be read back: ``conv_id, n_turns,
    turns_sha256, loss_chars, loss_sha256, formatted_chars, valid``.

    ``turns_sha256`` is over role, newline, text and newline of every turn, and
    ``loss_sha256`` over all text under the loss mask, unescaped and joined.
    """
    chats = read_chats(format_chats(turns, template), template)
    newline = F.lit("\n")
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], newline, t["text"], newline)), "")
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return (chats.withColumn("loss_text", loss)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                    F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "valid"))
