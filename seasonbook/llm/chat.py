r"""Conversations as training text, with a loss mask, from a declarative template.

A template names the control strings and, for each role, the states in which it
may speak, the state it leads to and whether the model learns its text.  One
pass over a conversation's turns runs that state machine and emits segments of
text, each with its loss flag.

Control strings inside texts are escaped, and ``read_turns`` undoes it: a
backslash becomes two, and ``<|`` becomes ``<\|``, so that ``<|`` only ever
starts a mark.  In a role, a line break becomes ``\n``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, INVALID = "start", "invalid"


@dataclass(frozen=True)
class Role:
    """When a role may speak (``after``: states), where that leads, and whether its text is learned."""

    after: tuple[str, ...]
    leads_to: str
    learned: bool = False


@dataclass(frozen=True)
class Template:
    """Marks around a turn, the roles, and the states in which a conversation may end."""

    opens: str = "<|im_start|>"
    closes: str = "<|im_end|>\n"
    roles: dict[str, Role] = field(
        default_factory=lambda: {
            "system": Role(after=(START,), leads_to="instructed"),
            "user": Role(after=(START, "instructed", "answered"), leads_to="asked"),
            "assistant": Role(after=("asked",), leads_to="answered", learned=True),
        }
    )
    ends: tuple[str, ...] = ("answered",)


CHATML = Template()


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("\\n"))


def unescape_role(role: Column) -> Column:
    plain = F.transform(F.split(role, r"\\\\"), lambda part: F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\|"), F.lit("|")))
    return F.array_join(plain, "\\")


def _final_state(turns: Column, template: Template) -> Column:
    """The state machine's state after all turns; a turn out of order leads to ``invalid`` for good."""
    moves = [(f"{state} {name}", role.leads_to) for name, role in template.roles.items() for state in role.after]
    table = F.create_map(*(F.lit(text) for move in moves for text in move))
    return F.aggregate(
        turns,
        F.lit(START),
        lambda state, turn: F.coalesce(F.try_element_at(table, F.concat_ws(" ", state, turn["role"])), F.lit(INVALID)),
    )


def _segments(turns: Column, template: Template) -> Column:
    learned = [name for name, role in template.roles.items() if role.learned]

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def of_turn(turn: Column) -> Column:
        head = F.concat(F.lit(template.opens), escape_role(turn["role"]), F.lit("\n"))
        return F.array(
            segment(head, F.lit(False)),
            segment(escape(turn["text"]), turn["role"].isin(learned)),
            segment(F.lit(template.closes), F.lit(False)),
        )

    return F.flatten(F.transform(turns, of_turn))


def format_conversations(turns: DataFrame, template: Template = CHATML) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, ``segments`` (text and loss flag, in order), ``formatted``
    (the segments joined) and ``valid``: whether the roles took turns as the
    template asks and the last turn may end a conversation.  Invalid
    conversations are formatted too, so the caller decides what to do with them.

    Turns come in the order of ``turn``, NULL first; ties are ordered by role and
    text, and repeated rows are turns of their own.  A NULL role or text is
    empty, and the rows whose conv_id is NULL form one conversation.
    Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.select(
        "conv_id",
        _segments(F.col("turns"), template).alias("segments"),
        _final_state(F.col("turns"), template).isin(*template.ends).alias("valid"),
    ).withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def read_turns(formatted: Column, template: Template = CHATML) -> Column:
    """The turns (role, text) that a formatted conversation holds, as they were before escaping."""
    parts = F.split(formatted, _quoted(template.closes))
    marked = F.slice(parts, F.lit(1), F.greatest(F.size(parts) - 1, F.lit(0)))

    def turn(part: Column) -> Column:
        body = F.substr(part, F.lit(len(template.opens) + 1))
        line = F.instr(body, "\n")
        return F.struct(
            unescape_role(F.substr(body, F.lit(1), line - 1)).alias("role"), unescape(F.substr(body, line + 1)).alias("text")
        )

    return F.transform(marked, turn)


def _quoted(text: str) -> str:
    return "".join("\\" + c if c in r"\^$.|?*+()[]{}" else c for c in text)


def conversation_digests(turns: DataFrame, template: Template = CHATML) -> DataFrame:
    """Counts and SHA-256 digests of each formatted conversation, read back from the output.

    ``turns_sha256`` covers role, line break, text and line break of every
    turn; ``loss_sha256`` and ``loss_chars`` cover the text under the loss mask.
    """
    conversations = format_conversations(turns, template)
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    read = conversations.select(
        "conv_id", "valid", "formatted", read_turns(F.col("formatted"), template).alias("turns"), F.array_join(learned, "").alias("loss")
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
