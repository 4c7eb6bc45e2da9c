"""Packing tokenised documents into training sequences of a fixed length.

Harmonic packing: a piece of a document belongs to class k if k pieces of its size, and not
k + 1, fit into one sequence, and a sequence of class k takes exactly k pieces. No search is
needed, so every task packs its own documents. Small pieces waste at most 1/(k+1) of a
sequence; larger ones are cut down to exactly 1/k of it, which wastes almost nothing. The
sequences that a task leaves unfilled at its end are emptied into each other.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweave.llm.words import chunks

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
RANK_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary's byte-pair merges expect text to be split.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as ``\s`` of the split pattern has it, in runs that its search has no stack for.
_LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")
#: Texts that stand for one token, with its id. The rank file lacks them.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
WASTE_SHARE = 1 / 50  #: of a sequence that uncut pieces may waste
_PIECES = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


class Encoder:
    """A byte-pair encoding from a file of base64 tokens and their ranks."""

    def __init__(self, rank_file: str, special_tokens: dict[str, int] = SPECIAL_TOKENS):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._split, self._whole = (
            tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}) for pattern in (SPLIT_PATTERN, "(?s:.+)")
        )
        self._special_tokens = special_tokens
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

    def encode(self, text: str) -> list[int]:
        """Token ids of the text. Special tokens are looked for first, and what lies between them is
        encoded as if it were a text of its own."""
        ids, done = [], 0
        for special in self._special.finditer(text):
            ids += self._encode_ordinary(text[done : special.start()])
            ids.append(self._special_tokens[special.group()])
            done = special.end()
        return ids + self._encode_ordinary(text[done:])

    def _encode_ordinary(self, text: str) -> list[int]:
        """The split pattern leaves the last blank before a word to the word; very long runs of
        blanks are cut out by the same rule and encoded by themselves."""
        ids, done = [], 0
        for run in _LONG_BLANK.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self._split.encode_ordinary(text[done : run.start()])
            ids += self._whole.encode_ordinary(text[run.start() : end])
            done = end
        return ids + self._split.encode_ordinary(text[done:])


def piece_lengths(tokens: int, capacity: int) -> list[int]:
    """Lengths to cut a document into: whole sequences first, then exact fractions of one,
    until the rest fits its class with little waste."""
    pieces = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        count = capacity // rest
        if capacity - count * rest <= capacity * WASTE_SHARE or count >= 1 / WASTE_SHARE:
            return [*pieces, rest]
        pieces.append(capacity // (count + 1))
        rest -= pieces[-1]
    return pieces


class HarmonicPacker:
    """Sequences under construction in one task, one per class."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity = capacity
        self.next_id = first_id
        self.open: dict[int, list[tuple]] = defaultdict(list)

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for document, start, ids, total in pieces:
            yield document, start, len(ids), ids.tobytes(), total, self.next_id, offset
            offset += len(ids)
        self.next_id += 1

    def add(self, document: tuple, ids: np.ndarray) -> Iterator[tuple]:
        start = 0
        for length in piece_lengths(len(ids), self.capacity):
            waiting = self.open[self.capacity // length]
            waiting.append((document, start, ids[start : start + length].copy(), len(ids)))
            start += length
            if len(waiting) == self.capacity // length:
                yield from self._close(waiting)
                waiting.clear()

    def finish(self) -> Iterator[tuple]:
        """Pack what is left end to end, cutting at sequence ends; the last rest becomes
        sequences of a power of two, which need no padding."""
        left = [piece for count in sorted(self.open) for piece in self.open[count]]
        total = sum(len(piece[2]) for piece in left)
        rest = total % self.capacity
        sizes = [self.capacity] * (total // self.capacity) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
        room, current = iter(sizes), []
        free = next(room, 0)
        for document, start, ids, tokens in left:
            while len(ids):
                current.append((document, start, ids[:free], tokens))
                taken = min(free, len(ids))
                start, ids, free = start + taken, ids[taken:], free - taken
                if not free:
                    yield from self._close(current)
                    current, free = [], next(room, 0)


def pack_documents(
    documents: DataFrame, rank_file: str, text: str = "text", key: str = "doc_id", capacity: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN
) -> DataFrame:
    """The pieces of all sequences: ``key``, ``start`` (tokens of the document before the
    piece), ``length``, ``ids`` (unsigned 32-bit little-endian), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (tokens of the sequence before the piece).

    A document is its tokens and ``end_token``; an empty or NULL text is that token alone.
    Every token is in exactly one piece. Sequence ids are unique but have gaps. Sequences
    depend on how rows are dealt to tasks, so read ``documents`` from a stored table. Rows
    may repeat, keys may be NULL, and other columns are ignored.
    """

    columns = ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(rank_file)
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId() << 33)

        for batch in batches:
            keys = iter(batch["key"])
            for chunk in chunks(batch["text"]):
                rows = []
                for content in chunk:
                    ids = encoder.encode(content.decode(errors="replace"))
                    ids.append(end_token)
                    rows.extend(packer.add(next(keys), np.array(ids, "<u4")))
                if rows:
                    yield pd.DataFrame(rows, columns=columns)
        if rows := list(packer.finish()):
            yield pd.DataFrame(rows, columns=columns)

    # Keys travel as text: pandas would turn integers beside a NULL into floats.
    source = documents.select(F.col(key).cast("string").alias("key"), F.col(text).cast("binary").alias("text"))
    pieces = source.mapInPandas(pack, f"key string, {_PIECES}")
    return pieces.withColumn("key", F.col("key").cast(documents.schema[key].dataType)).withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of the packed documents table, with a checksum of its token ids."""
    return packing_report(spark.read.parquet(f"{folder}/documents.parquet"))


def packing_report(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pieces with ``ids_crc32`` in place of the ids. ``tokenizers`` is the folder of the
    vocabulary files, by default the one named by the environment variable TOKENIZER_DIR."""
    pieces = pack_documents(documents, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
