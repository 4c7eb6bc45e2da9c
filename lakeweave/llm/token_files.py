"""Token ids of documents in compressed binary files that give quick access to single documents.

A store is a folder with

* ``data``: one file per task, the documents' zstandard frames one after another. A frame holds
  a document's ids as little-endian unsigned integers and needs only its own bytes and the
  dictionary to be read;
* ``index``: a Parquet table with a row per document: its file, where its frame stands there,
  its number of tokens and the tokens before it in that file;
* ``dictionary``: a Parquet table of one row, the compression dictionary shared by all frames,
  its hash and the bytes per id. Short documents compress badly alone; the dictionary, trained
  on ids of short documents, holds what they have in common.

Documents stand in the order of their keys, within a file and from file to file. Every attempt
at a task writes a file of its own and the index names only files of finished tasks, so lost
executors and repeated tasks leave no wrong data behind.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, normalizers

from lakeweave.llm.storage import shared_folder

VOCABULARY_FILE = "byte_bpe_50k.json"
END_TOKEN = 0
DICTIONARY_BYTES = 64 << 10
#: The dictionary is trained on about so many documents at most, of at most so many characters.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 2000, 4000
#: Texts of about so many bytes are encoded together.
GROUP_BYTES = 32 << 20
BLOCK_PIECES = 10_000

_BYTES = np.arange(256)
_LETTER, _DIGIT, _BEYOND_ASCII = 1, 2, 3
_KINDS = np.select(
    [_BYTES >= 128, np.isin(_BYTES, list(b"0123456789")), np.isin(_BYTES | 32, np.arange(ord("a"), ord("z") + 1))],
    [_BEYOND_ASCII, _DIGIT, _LETTER],
    0,
).astype(np.uint8)


def piece_starts(data: np.ndarray, text_starts: np.ndarray, unsplit: re.Pattern) -> np.ndarray:
    """Where UTF-8 text can be cut without changing its tokens, and the end of the text.

    A byte-level vocabulary never joins a letter or digit to a following character of another
    kind, nor a visible character to a following blank. Characters beyond ASCII may be letters
    or blanks, so there is no cut between them and their neighbours, except before a blank
    that follows what is surely no blank. What ``unsplit`` matches stays whole.
    """
    starts = np.zeros(len(data) + 1, bool)
    if len(data):
        kind = _KINDS[data]
        before, after = kind[:-1], kind[1:]
        ends = ((before == _LETTER) | (before == _DIGIT)) & (after != before) & (after != _BEYOND_ASCII)
        blank_follows = data[1:] == 32
        ends |= blank_follows & (data[:-1] > 32) & (data[:-1] < 127)
        # The first two bytes of every character beyond ASCII that is a blank.
        wide = np.zeros(len(data), bool)
        lead, second = data[:-2], data[1:-1]
        wide[2:] = ((lead == 0xE1) & (second == 0x9A)) | ((lead == 0xE2) & ((second == 0x80) | (second == 0x81))) | ((lead == 0xE3) & (second == 0x80))
        wide[1:] |= data[:-1] == 0xC2
        ends |= blank_follows & (before == _BEYOND_ASCII) & ~wide[:-1]
        starts[1:-1] = ends
        for found in unsplit.finditer(data):
            starts[found.start() + 1 : found.end()] = False
    starts[text_starts] = True
    return np.flatnonzero(starts)


def _is_word(piece: str) -> bool:
    """Whether a piece is letters of a European alphabet, perhaps after one blank."""
    word = piece[1:] if piece.startswith(" ") else piece
    return word.isalpha() and max(word) < "\u0250"


class TextEncoder:
    """Encodes texts piece by piece, each distinct piece of a group of texts once."""

    def __init__(self, vocabulary: str):
        # Spark runs a process per core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self._tokenize = self.tokenizer.model.tokenize
        self._byte_level = normalizers.ByteLevel()
        self._newline = self._byte_level.normalize_str("\n")
        # Texts may hold tokens that the vocabulary finds before it splits the rest.
        added = [re.escape(token.content.encode()) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._added = re.compile(b"|".join(added) or b"(?!)")

    def _encode_distinct(self, pieces: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """The number of tokens of each piece, and all token ids one after another."""
        lengths, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
        # The library's results are many times larger than their ids, so few exist at a time.
        for begin in range(0, len(pieces), BLOCK_PIECES):
            block = [piece.decode(errors="replace") for piece in pieces[begin : begin + BLOCK_PIECES].to_pylist()]
            found = [None if _is_word(piece) else piece for piece in block]
            rest = iter(self.tokenizer.encode_batch_fast([piece for piece in found if piece is not None], add_special_tokens=False))
            # A word is never split further, so the model takes it as it is, in half the time.
            words = iter(self._byte_level.normalize_str("\n".join(p for p, f in zip(block, found) if f is None)).split(self._newline))
            found = [next(rest).ids if piece is not None else [t.id for t in self._tokenize(next(words))] for piece in found]
            lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, int(lengths[-1].sum())))
        return np.concatenate(lengths), np.concatenate(ids)

    def encode(self, texts: pa.LargeBinaryArray) -> Iterator[np.ndarray]:
        """Token ids of each UTF-8 text; a missing one counts as empty."""
        texts = pa.concat_arrays([texts.fill_null(b"")])
        _, offsets, data = texts.buffers()
        text_starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        base = int(text_starts[0])
        content = np.frombuffer(data or b"", np.uint8)[base : int(text_starts[-1])]
        text_starts = text_starts - base
        starts = piece_starts(content, text_starts, self._added)
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(content)]
        ).dictionary_encode()
        lengths, ids = self._encode_distinct(pieces.dictionary)
        first = np.cumsum(lengths) - lengths
        numbers = pieces.indices.to_numpy()
        edges = np.searchsorted(starts, text_starts)
        for begin, end in zip(edges[:-1], edges[1:]):
            used = numbers[begin:end]
            counts = lengths[used]
            shift = first[used] - (np.cumsum(counts) - counts)
            yield ids[np.repeat(shift, counts) + np.arange(counts.sum())]


def _groups(texts: pa.LargeBinaryArray) -> Iterator[pa.LargeBinaryArray]:
    """Consecutive texts of about ``GROUP_BYTES`` together, one at least."""
    sizes = np.array([0 if n is None else n for n in pa.compute.binary_length(texts).to_pylist()], np.int64)
    ends = np.cumsum(sizes)
    begin = 0
    while begin < len(texts):
        limit = ends[begin] - sizes[begin] + GROUP_BYTES
        end = max(begin + 1, int(np.searchsorted(ends, limit, "right")))
        yield texts.slice(begin, end - begin)
        begin = end


@dataclass(frozen=True)
class Codec:
    """How ids become frames: an integer type and a shared dictionary."""

    id_bytes: int
    dictionary: bytes

    @property
    def hash(self) -> str:
        return hashlib.sha256(self.dictionary).hexdigest()

    def _shared(self) -> zstandard.ZstdCompressionDict | None:
        return zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None

    def compressor(self):
        made = zstandard.ZstdCompressor(dict_data=self._shared())
        return lambda ids: made.compress(ids.astype(f"<u{self.id_bytes}").tobytes())

    def decompressor(self):
        made = zstandard.ZstdDecompressor(dict_data=self._shared())
        return lambda frame: np.frombuffer(made.decompress(frame), f"<u{self.id_bytes}").astype("<u4")


def train_codec(documents: DataFrame, vocabulary: str, text: str = "text") -> Codec:
    """A codec whose dictionary is trained on a random sample of short documents. Without
    enough text to train on, their ids themselves are the dictionary."""
    short = documents.where(F.char_length(text).between(1, SAMPLE_CHARACTERS)).select(F.col(text).cast("binary"))
    sample = short.sample(min(1.0, SAMPLE_DOCUMENTS / max(1, documents.count())), seed=1)
    encoder = TextEncoder(vocabulary)
    id_bytes = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4
    texts = pa.array([row[0] for row in sample.collect()], pa.large_binary())
    samples = [ids.astype(f"<u{id_bytes}").tobytes() for ids in encoder.encode(texts)]
    if sum(map(len, samples)) < 10 * DICTIONARY_BYTES:
        return Codec(id_bytes, b"".join(samples)[:DICTIONARY_BYTES])
    return Codec(id_bytes, zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes())


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Hadoop path, and the path there."""
    parts = urlsplit(folder)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), parts.path
    return fs.FileSystem.from_uri(folder)


_INDEX_FIELDS = "file bigint, path string, frame_start bigint, frame_bytes bigint, tokens_before bigint, n_tokens bigint"


def write_token_files(
    documents: DataFrame, folder: str, vocabulary: str, text: str = "text", key: str = "doc_id", end_token: int = END_TOKEN
) -> None:
    """Encode all documents into a new store at ``folder``, which all executors must share.

    A document is its tokens and ``end_token``; a NULL or empty text is that token alone. Rows
    are stored in the order of ``key``, NULL first, and those with equal keys by a hash of
    their text; repeated rows stay. Other columns are ignored. An empty table gives a store
    without documents.
    """
    spark = documents.sparkSession
    codec = train_codec(documents, vocabulary, text)
    spark.createDataFrame(
        [(codec.hash, codec.id_bytes, bytearray(codec.dictionary))], "hash string, id_bytes int, dictionary binary"
    ).coalesce(1).write.parquet(f"{folder}/dictionary")
    files, data = _file_system(f"{folder}/data")
    files.create_dir(data)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, compress = TextEncoder(vocabulary), codec.compressor()
        number = TaskContext.get().partitionId()
        target, place = _file_system(f"{folder}/data/{number:06d}-{uuid.uuid4().hex}.ids")
        position = tokens = 0
        with target.open_output_stream(place) as out:
            for batch in batches:
                sizes, counts = [], []
                for group in _groups(batch.column("text").cast(pa.large_binary())):
                    for ids in encoder.encode(group):
                        frame = compress(np.append(ids, end_token))
                        out.write(frame)
                        sizes.append(len(frame))
                        counts.append(len(ids) + 1)
                sizes, counts = np.array(sizes, np.int64), np.array(counts, np.int64)
                columns = [
                    batch.column("key"),
                    pa.array(np.full(len(sizes), number)),
                    pa.array([place] * len(sizes), pa.string()),
                    pa.array(position + np.cumsum(sizes) - sizes),
                    pa.array(sizes),
                    pa.array(tokens + np.cumsum(counts) - counts),
                    pa.array(counts),
                ]
                position, tokens = position + int(sizes.sum()), tokens + int(counts.sum())
                yield pa.RecordBatch.from_arrays(columns, ["key", *(field.split()[0] for field in _INDEX_FIELDS.split(", "))])

    # The last terms let a key that very many rows share spread over several files.
    order = ["key", F.xxhash64("text"), "row"]
    rows = documents.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"), F.monotonically_increasing_id().alias("row"))
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("row")
    key_type = documents.schema[key].dataType.simpleString()
    index = ordered.mapInArrow(encode, f"key {key_type}, {_INDEX_FIELDS}")
    index.write.parquet(f"{folder}/index")


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """A row per document with its ``key``, the place of its frame, ``n_tokens`` and ``start``,
    the tokens of all documents before it."""
    index = spark.read.parquet(f"{folder}/index")
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("_tokens"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    before = files.select("file", F.coalesce(F.sum("_tokens").over(earlier), F.lit(0)).alias("_before"))
    return index.join(before, "file").withColumn("start", F.col("_before") + F.col("tokens_before")).drop("_before")


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """Rows of ``token_index``, all or some, with the ``ids`` of their documents as unsigned
    32-bit little-endian integers. Only the frames of these rows are read."""
    spark = index.sparkSession
    stored = spark.read.parquet(f"{folder}/dictionary").first()
    codec = Codec(stored["id_bytes"], bytes(stored["dictionary"]))
    if codec.hash != stored["hash"]:
        raise ValueError(f"the dictionary of {folder} is damaged")
    files_root = folder

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = codec.decompressor()
        files, _ = _file_system(files_root)
        path, source = None, None
        for batch in batches:
            ids = []
            for place, start, size in zip(*(batch.column(name).to_pylist() for name in ("path", "frame_start", "frame_bytes"))):
                if place != path:
                    path, source = place, files.open_input_file(place)
                ids.append(decompress(source.read_at(size, start)).tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], [*batch.schema.names, "ids"])

    return index.mapInArrow(decode, T.StructType([*index.schema, T.StructField("ids", T.BinaryType())]))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the token stream, its length and a checksum of its ids, as
    read back from files written to the shared folder. The environment variable TOKENIZER_DIR
    names the folder of the vocabulary files."""
    store = f"{shared_folder(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), store, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return read_token_files(token_index(spark, store), store).select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
