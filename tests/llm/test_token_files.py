"""Token files hold what the tokenizer makes of each whole text. The texts are made up for the
tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeweave.llm.token_files import VOCABULARY_FILE, read_token_files, token_index, write_token_files

RANDOM = random.Random(3)
TEXTS = [
    None,
    "",
    " ",
    "one",
    "a <|endoftext|> b<|endoftext|>",
    "<|endof",
    "text|> it's 12ab's  'll x\n\n y\t z ",
    "é è’ ” x  y　 z   Straße\u0085 中文 字",
    " " * 200_000 + "x",
    "x" * 100_000,
    *("".join(RANDOM.choices("ab1 ,.'\né 中", k=RANDOM.randint(1, 60))) for _ in range(300)),
]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def test_round_trip_and_access_to_single_documents(spark, vocabulary, tmp_path):
    rows = [(i, text, "p", 0) for i, text in enumerate(TEXTS)]
    RANDOM.shuffle(rows)
    schema = "doc_id bigint, text string, path string, start int"
    documents = spark.createDataFrame([*rows, (None, "no id", None, None), (None, "no id", None, None)], schema).repartition(5)
    store = str(tmp_path / "store")
    write_token_files(documents, store, vocabulary)

    tokenizer = Tokenizer.from_file(vocabulary)
    order = [(None, "no id")] * 2 + sorted((i, text) for i, text, *_ in rows)
    found = read_token_files(token_index(spark, store), store).orderBy("start").collect()
    start = 0
    for row, (key, text) in zip(found, order, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.key, row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (key, start, len(ids), ids)
        start += len(ids)

    one = read_token_files(token_index(spark, store).where(F.col("key") == 4), store).first()
    assert tokenizer.decode(np.frombuffer(one.ids, "<u4")[:-1].tolist(), skip_special_tokens=False) == TEXTS[4]


def test_shared_dictionary_makes_short_documents_smaller(spark, vocabulary, tmp_path):
    words = ["".join(RANDOM.choices("abcdeis", k=RANDOM.randint(2, 8))) for _ in range(300)]
    phrases = [" ".join(RANDOM.choices(words, k=12)) for _ in range(200)]
    documents = spark.createDataFrame([(i, " ".join(RANDOM.choices(phrases, k=4))) for i in range(3000)], "doc_id bigint, text string")
    store = str(tmp_path / "store")
    write_token_files(documents, store, vocabulary)
    total = token_index(spark, store).agg(F.sum("frame_bytes"), F.sum("n_tokens")).first()
    assert total[0] < total[1] * 2 / 4


def test_no_documents(spark, vocabulary, tmp_path):
    store = str(tmp_path / "store")
    write_token_files(spark.createDataFrame([], "doc_id string, text string"), store, vocabulary)
    assert read_token_files(token_index(spark, store), store).count() == 0
