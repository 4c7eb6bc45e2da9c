"""Formatting conversations with chat templates that are known only by their output.

A template is a function from turns to one string. To learn where each turn lies, successive
prefixes of a conversation are rendered and consecutive outputs compared: what a turn adds
is its span. An output that does not begin with the one before it shows that the template
rewrites history, such as one that drops earlier reasoning.

Rendering every whole prefix costs the square of a conversation's length, but only that shows
every change. For a template declared to append only, the first turn and the latest ones stand
in for the history, as long as the last turn renders the same with them.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

TRAINED_ROLE = "assistant"
WINDOW_TURNS = 16
_CONTROL = re.compile(r"\\|\[/?INST\]|</?s>")
_TURN = re.compile(r"<s>\[INST\] (.*?) \[/INST\] (.*?)</s>\n", re.S)
_SPANS = "turn_number bigint, formatted string, start bigint, loss_start bigint, loss_length bigint, rewritten_chars bigint"


@lru_cache(maxsize=4096)
def escape(text: str) -> str:
    """Text in which no control string of ``instruct_template`` occurs: a backslash splits
    each one after its first character, and backslashes are doubled."""
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: m[1], text, flags=re.S) if "\\" in text else text


def instruct_template(turns: list[Turn]) -> str:
    """Each turn between ``<s>`` and ``</s>``, its role between instruction marks."""
    return "".join(f"<s>[INST] {escape(role)} [/INST] {escape(text)}</s>\n" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``instruct_template`` rendered."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


class PrefixRenderer:
    """Renders the growing prefixes of one conversation."""

    def __init__(self, template: Template, append_only: bool = False, window: int = WINDOW_TURNS):
        self.template = template
        self.append_only = append_only
        self.window = self.limit = window
        self.turns: list[Turn] = []
        self.output = template([])
        self.last = ""

    def add(self, turn: Turn) -> tuple[str, int]:
        """What the turn adds to the output, and how many characters before it changed."""
        if self.append_only and len(self.turns) >= self.limit:
            self._shorten()
        output = self.template([*self.turns, turn])
        kept = len(self.output) if output.startswith(self.output) else len(os.path.commonprefix([output, self.output]))
        rewritten = len(self.output) - kept
        self.turns.append(turn)
        self.output, self.last = output, output[kept:]
        return self.last, rewritten

    def content(self, added: str) -> tuple[int, int]:
        """Where the text of the turn just added lies in what it added. Two renderings that
        differ only in a one-letter text first differ where the text starts."""
        before, (role, _) = self.turns[:-1], self.turns[-1]
        one, other = (self.template([*before, (role, letter)]) for letter in "xy")
        start = len(os.path.commonprefix([one, other]))
        after = len(one) - start - 1
        start -= len(self.output) - len(added)
        return start, len(added) - start - after

    def _shorten(self) -> None:
        recent = [self.turns[0], *self.turns[-(self.window // 2) :]]
        output = self.template(recent)
        before = self.template(recent[:-1])
        if output.startswith(before) and output[len(before) :] == self.last:
            self.turns, self.output = recent, output
            self.limit = self.window
        else:
            self.limit = 2 * len(self.turns)


def format_conversations(
    conversations: DataFrame,
    template: Template = instruct_template,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    trained_role: str = TRAINED_ROLE,
    append_only: bool | None = None,
) -> DataFrame:
    """One row per turn: ``key``, ``turn_number`` (from 0), ``formatted`` (the turn's part of
    the output), ``start`` (characters of output before it), ``loss_start`` and ``loss_length``
    (where the text lies in ``formatted`` if the turn's role is trained on, else 0), and
    ``rewritten_chars`` (characters of earlier output that changed; 0 for a usable
    conversation). Rows of a conversation stay together and in order.

    Turns are ordered by ``turn``, ties by role and text. NULL roles and texts are empty, and
    rows with a NULL key form one conversation. A conversation streams through one task, turn
    by turn. Other columns are ignored.

    ``append_only`` declares that the template never changes earlier output, which makes long
    conversations much cheaper; by default only ``instruct_template`` counts as such.
    """
    if append_only is None:
        append_only = template is instruct_template

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, number, start, renderer = object(), 0, 0, None
        for batch in batches:
            rows = []
            for owner, speaker, said in zip(batch["key"], batch["role"], batch["text"]):
                if owner != current:
                    current, number, start, renderer = owner, 0, 0, PrefixRenderer(template, append_only)
                    start = len(renderer.output)
                added, rewritten = renderer.add((speaker, said))
                start -= rewritten
                loss = renderer.content(added) if speaker == trained_role else (0, 0)
                rows.append((owner, number, added, start, *loss, rewritten))
                number, start = number + 1, start + len(added)
            yield pd.DataFrame(rows, columns=["key", "turn_number", "formatted", "start", "loss_start", "loss_length", "rewritten_chars"])

    blank = F.lit("")
    ordered = (
        conversations.select(
            F.col(key).cast("string").alias("key"), F.col(turn).alias("turn"), F.coalesce(role, blank).alias("role"), F.coalesce(text, blank).alias("text")
        )
        .repartition("key")
        .sortWithinPartitions("key", "turn", "role", "text")
    )
    turns = ordered.mapInPandas(render, f"key string, {_SPANS}")
    return turns.withColumn("key", F.col("key").cast(conversations.schema[key].dataType)).withColumnRenamed("key", key)


def conversation_digests(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation, read back from the output of ``instruct_template``:
    turns and their SHA-256 (role, newline, text, newline each), characters under the loss
    mask and their SHA-256, and the length of the output. ``formatted`` must come straight
    from ``format_conversations``, whose order it relies on."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = object(), None
        for batch in batches:
            rows = []
            for owner, piece, start, length in zip(batch["key"], batch["formatted"], batch["loss_start"], batch["loss_length"]):
                if owner != current:
                    if state:
                        rows.append(state.row())
                    current, state = owner, _Digest(owner)
                state.add(piece, piece[start : start + length])
            yield pd.DataFrame(rows, columns=_Digest.columns)
        if state:
            yield pd.DataFrame([state.row()], columns=_Digest.columns)

    kind = formatted.schema[key].dataType
    turns = formatted.select(F.col(key).cast("string").alias("key"), "formatted", "loss_start", "loss_length")
    found = turns.mapInPandas(
        digest, "key string, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
    return found.withColumn("key", F.col("key").cast(kind)).withColumnRenamed("key", key)


class _Digest:
    columns = ["key", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def __init__(self, key: str | None):
        self.key = key
        self.turns = self.loss_chars = self.chars = 0
        self.said, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, piece: str, trained: str) -> None:
        for role, text in read_turns(piece):
            self.turns += 1
            self.said.update(f"{role}\n{text}\n".encode())
        trained = unescape(trained)
        self.loss_chars += len(trained)
        self.loss.update(trained.encode())
        self.chars += len(piece)

    def row(self) -> tuple:
        return self.key, self.turns, self.said.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation of the folder's table formatted, as digests."""
    return conversation_digests(format_conversations(spark.read.parquet(f"{folder}/conversations.parquet")))
