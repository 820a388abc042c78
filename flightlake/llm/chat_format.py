"""Write conversations as training text with a loss flag for every segment, and read them back.

A template states for each role the text before and after a turn, whether the
turn bears loss, and which roles may follow. The rules form a finite-state machine: the state is the
role that spoke last. The template's own control strings inside a turn are
escaped with a backslash, so the formatted text can be read back exactly.
Everything is built from column expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """How one role is written."""

    before: str
    after: str
    loss: bool = False
    then: tuple[str, ...] = ()


@dataclass(frozen=True)
class Template:
    """Turns by role. Roles that the template doesn't name are written with ``other``.

    ``other`` must hold ``{}`` once in ``before``, for the role's name. Control strings
    start with ``<`` or ``[`` and hold neither again, nor a backslash.
    """

    turns: dict[str, Turn]
    first: tuple[str, ...]
    last: tuple[str, ...]
    other: Turn = field(default_factory=lambda: Turn("[ROLE]{}[TEXT]", "[/ROLE]"))

    def controls(self) -> list[str]:
        parts = [s for turn in self.turns.values() for s in (turn.before, turn.after)]
        parts += [*self.other.before.split("{}"), self.other.after]
        return sorted(set(parts), key=lambda s: (-len(s), s))


INSTRUCTION = Template(
    turns={
        "system": Turn("<SYS>", "</SYS>", then=("user",)),
        "user": Turn("[INST]", "[/INST]", then=("assistant",)),
        "assistant": Turn("<s>", "</s>", loss=True, then=("user",)),
    },
    first=("system", "user"),
    last=("assistant",),
)


def _after_first_sign(template: Template) -> str:
    """A pattern for the controls without their first sign."""
    return "|".join(re.escape(control[1:]) for control in template.controls())


def escape(text: Column, template: Template) -> Column:
    """Put a backslash after the first sign of every control string, escaped or not."""
    return F.regexp_replace(text, rf"([<\[])(\\*(?:{_after_first_sign(template)}))", r"$1\\$2")


def unescape(text: Column, template: Template) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*(?:{_after_first_sign(template)}))", "$1$2")


def format_segments(
    conversations: DataFrame,
    template: Template = INSTRUCTION,
    *,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per turn with its three segments, in the order of the conversation.

    Returns the id column, ``place`` (from 1), ``role``, ``before``, ``body``,
    ``after``, ``loss`` (the body bears loss; the controls never do) and ``allowed``: the state machine takes this
    role here. Turns that it doesn't take are written too, so nothing is lost; ``allowed`` tells them apart.

    A null text is an empty one and a null role is written as an empty name. Turns
    with equal or null numbers follow each other by role and text, nulls first; rows without an id form
    one conversation; other columns are ignored; an empty table gives no rows.
    """
    order = Window.partitionBy("id").orderBy("turn", "role", "text")
    turns = conversations.select(
        F.col(id_col).alias("id"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    name = escape(F.col("role"), template)
    start, end = template.other.before.split("{}")
    before, after = F.concat(F.lit(start), name, F.lit(end)), F.lit(template.other.after)
    loss, allowed = F.lit(template.other.loss), F.lit(False)
    earlier = F.lag("role").over(order)
    for role, turn in template.turns.items():
        here = F.col("role") == role
        from_roles = [other for other, rule in template.turns.items() if role in rule.then]
        before = F.when(here, F.lit(turn.before)).otherwise(before)
        after = F.when(here, F.lit(turn.after)).otherwise(after)
        loss = F.when(here, F.lit(turn.loss)).otherwise(loss)
        follows = F.when(earlier.isNull(), F.lit(role in template.first)).otherwise(earlier.isin(from_roles))
        allowed = F.when(here, follows).otherwise(allowed)
    return turns.select(
        F.col("id").alias(id_col),
        F.row_number().over(order).alias("place"),
        "role",
        before.alias("before"),
        escape(F.col("text"), template).alias("body"),
        after.alias("after"),
        loss.alias("loss"),
        allowed.alias("allowed"),
    )


def format_conversations(segments: DataFrame, template: Template = INSTRUCTION, *, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation from the rows of ``format_segments``.

    Returns the id column, ``formatted`` text, ``segments`` (text and loss flag, in
    order; together they are the formatted text) and ``valid``: all turns are allowed and the last role may end.
    """
    turn = F.struct("place", "role", "before", "body", "after", "loss", "allowed")
    parts = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                F.struct(t["before"].alias("text"), F.lit(False).alias("loss")),
                F.struct(t["body"].alias("text"), t["loss"].alias("loss")),
                F.struct(t["after"].alias("text"), F.lit(False).alias("loss")),
            ),
        )
    )
    gathered = segments.groupBy(id_col).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    ends = F.element_at("turns", -1)["role"].isin(list(template.last))
    return gathered.select(
        id_col,
        F.array_join(F.transform("turns", lambda t: F.concat(t["before"], t["body"], t["after"])), "").alias("formatted"),
        parts.alias("segments"),
        (F.forall("turns", lambda t: t["allowed"]) & ends).alias("valid"),
    )


def read_turns(formatted: Column, template: Template = INSTRUCTION) -> Column:
    """The turns of a formatted text as an array of (role, text, loss), with the escapes undone."""
    start, end = (re.escape(part) for part in template.other.before.split("{}"))
    whole = [
        *(f"{re.escape(t.before)}.*?{re.escape(t.after)}" for t in template.turns.values()),
        f"{start}.*?{end}.*?{re.escape(template.other.after)}",
    ]
    found = F.regexp_extract_all(formatted, F.lit(f"(?s)({'|'.join(whole)})"), F.lit(1))

    def read(turn: Column) -> Column:
        def between(before: Column | str, after: str) -> Column:
            before = F.lit(before) if isinstance(before, str) else before
            text = F.substring(turn, F.length(before) + 1, F.length(turn) - F.length(before) - len(after))
            return unescape(text, template)

        opening, closing = template.other.before.split("{}")
        head = F.concat(F.substring_index(turn, closing, 1), F.lit(closing))
        name = F.substring(head, F.lit(len(opening) + 1), F.length(head) - len(opening) - len(closing))
        out = F.struct(
            unescape(name, template).alias("role"),
            between(head, template.other.after).alias("text"),
            F.lit(template.other.loss).alias("loss"),
        )
        for role, rule in template.turns.items():
            named = F.struct(
                F.lit(role).alias("role"),
                between(rule.before, rule.after).alias("text"),
                F.lit(rule.loss).alias("loss"),
            )
            out = F.when(turn.startswith(F.lit(rule.before)), named).otherwise(out)
        return out

    return F.transform(found, read)
