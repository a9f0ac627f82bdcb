"""Chat conversations as training text from which every turn can be read back exactly.

A template marks where turns begin and end.  A text may hold such marks itself, by accident or to smuggle in a turn:
each turn is rendered, parsed again by the template's own grammar and compared with its source, and where the two
differ the conflicting places are escaped.  An escaped mark has a backslash behind its first character; marks that
had backslashes there already get one more, so that removing one always gives the source.

    conversation = { turn }
    turn         = opening mark, text, closing mark             for the roles that the template knows
                 | "<role>", name, "</role>", text, "</turn>"   for all others
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysense.sources.tables import read_table

CONVERSATIONS = "conversations"
LEARNED_ROLE = "assistant"
ROLE_MARKS = (("system", "<<SYS>>", "<</SYS>>"), ("user", "[INST]", "[/INST]"), ("assistant", "<s>", "</s>"))
NAME, NAME_END, TURN_END = "<role>", "</role>", "</turn>"


@dataclass(frozen=True)
class ChatTemplate:
    """The marks of each role: (role, opening, closing)."""

    roles: tuple[tuple[str, str, str], ...] = ROLE_MARKS

    @cached_property
    def _frames(self) -> dict[str, tuple[str, str]]:
        return {role: (opening, closing) for role, opening, closing in self.roles}

    @cached_property
    def _openings(self) -> dict[str, tuple[str, str]]:
        return {opening: (role, closing) for role, opening, closing in self.roles}

    @cached_property
    def _marks(self) -> list[str]:
        marks = {m for _, *pair in self.roles for m in pair} | {NAME, NAME_END, TURN_END}
        return sorted(marks, key=lambda m: (-len(m), m))

    @cached_property
    def _mark(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self._marks)))

    @cached_property
    def _conflict(self) -> re.Pattern:
        """A mark with any number of backslashes behind its first character, which is the match's place to escape."""
        return re.compile("|".join(rf"(?<={re.escape(m[0])})(?=\\*{re.escape(m[1:])})" for m in self._marks))

    @cached_property
    def _escaped(self) -> re.Pattern:
        return re.compile("|".join(rf"(?<={re.escape(m[0])})\\(?=\\*{re.escape(m[1:])})" for m in self._marks))

    def _frame(self, role: str, name: str, text: str) -> str:
        opening, closing = self._frames.get(role) or (f"{NAME}{name}{NAME_END}", TURN_END)
        return opening + text + closing

    def render(self, role: str, text: str) -> str:
        """The turn as marked text, escaped only if it can't be read back otherwise."""
        rendered = self._frame(role, role, text)
        if self.parse(rendered) != [(role, text)]:
            rendered = self._frame(role, self._conflict.sub(r"\\", role), self._conflict.sub(r"\\", text))
            if self.parse(rendered) != [(role, text)]:
                raise ValueError("the template's marks can't be told from a text next to them")
        return rendered

    def parse(self, rendered: str) -> list[tuple[str, str]] | None:
        """The turns (role, text) of a rendered conversation, or None if it breaks the grammar."""
        turns, at, marks = [], 0, self._mark.finditer(rendered)

        def text_before(closing: str) -> str | None:
            nonlocal at
            mark = next(marks, None)
            if mark is None or mark[0] != closing:
                return None
            text, at = rendered[at:mark.start()], mark.end()
            return self._escaped.sub("", text) if "\\" in text else text

        for mark in marks:
            if mark.start() != at:
                return None
            at = mark.end()
            role, closing = (text_before(NAME_END), TURN_END) if mark[0] == NAME else self._openings.get(mark[0], (None, ""))
            text = None if role is None else text_before(closing)
            if text is None:
                return None
            turns.append((role, text))
        return turns if at == len(rendered) else None


def format_turns(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Every row (conv_id, turn, role, text) as `formatted` text with the part to learn from.

    A conversation's text is that of its rows one after another, by turn (NULL first) and then by formatted text.
    `loss_start` and `loss_length` give the answer's place in `formatted`, in code points, length 0 in other roles.
    A NULL role or text counts as empty.  Repeated rows are all kept; other columns are left out.  One row holds one
    turn, so that a conversation of any length is formatted by many tasks.
    """
    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = batch[["conv_id", "turn"]].copy()
            out["formatted"] = [template.render(role, text) for role, text in zip(batch["role"], batch["text"])]
            opening, closing = template._frames[LEARNED_ROLE]
            learned = batch["role"] == LEARNED_ROLE
            out["loss_start"] = learned * len(opening)
            out["loss_length"] = learned * (out["formatted"].str.len() - len(opening) - len(closing))
            yield out

    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    # Positions stay out of Python, where a NULL would turn whole numbers into fractions.
    packed = rows.select("conv_id", F.col("turn").cast("string").alias("turn"), "role", "text")
    done = packed.mapInPandas(render, "conv_id long, turn string, formatted string, loss_start long, loss_length long")
    return done.withColumn("turn", F.col("turn").cast("long"))


class _Reader:
    """Counts and digests of one conversation, taken turn by turn so that its text is never held as a whole."""

    def __init__(self, conv_id: int):
        self.conv_id, self.turns, self.loss, self.chars = conv_id, 0, 0, 0
        self.all_turns, self.all_loss = hashlib.sha256(), hashlib.sha256()

    def add(self, template: ChatTemplate, formatted: str, loss_start: int, loss_length: int) -> None:
        self.chars += len(formatted)
        for role, text in template.parse(formatted):
            self.turns += 1
            self.all_turns.update(f"{role}\n{text}\n".encode())
        learned = template._escaped.sub("", formatted[loss_start:loss_start + loss_length])
        self.loss += len(learned)
        self.all_loss.update(learned.encode())

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all_turns.hexdigest(), self.loss, self.all_loss.hexdigest(), self.chars


def read_back(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Per conversation of `format_turns`: its turns, the text under the loss mask and its length, read from the output.

    `turns_sha256` is the digest of role, line feed, text, line feed of every turn; `loss_sha256` that of the learned
    texts, nothing between them.  A digest needs its conversation's turns in order, in one task: it reads them one by
    one from a sorted shuffle that can spill, so that memory does not grow with a conversation.
    """
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(batch[c] for c in ("conv_id", "formatted", "loss_start", "loss_length"))):
                if current is None or current.conv_id != conv_id:
                    done += [current.row()] if current else []
                    current = _Reader(conv_id)
                current.add(template, *turn)
            yield pd.DataFrame(done, columns=columns)
        if current:
            yield pd.DataFrame([current.row()], columns=columns)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.drop("turn").mapInPandas(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def format_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Format the conversations of a data set folder and read them back."""
    return read_back(format_turns(read_table(spark, root, CONVERSATIONS)))
