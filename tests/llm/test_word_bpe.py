"""Ids and decoded texts equal those of the tokenizers library, odd texts included."""

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citysense.llm.word_bpe import VOCABULARY_FILE, encode_texts, read_vocabulary

TEXTS = [None, "", " \n ", "It's THE Ünïcode—straße, № 42!", "<|startoftext|>Hi<|endoftext|> <|x|>", "ΑΣ ΣΑΣ", "x" * 5000,
         "the" * 3000, "ab" * 60 + "'ll", "각 é é", "İstanbul", "a\x00b\x85c\x1cd", "😀😀 👩‍👩‍👧", "word " * 30_000]


def test_same_ids_and_text_as_the_library(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "id long, text string").withColumn("N_Tokens", F.lit("x"))
    got = encode_texts(docs, read_vocabulary(), decoded="back")
    assert got.columns == ["id", "text", "tokens", "n_tokens", "back"]
    for row in got.collect():
        ids = library.encode(TEXTS[row["id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["tokens"], dtype="<u4").tolist() == ids
        assert row["n_tokens"] == len(ids)
        assert row["back"] == library.decode(ids, skip_special_tokens=False)


def test_empty_table(spark):
    assert encode_texts(spark.createDataFrame([], "text string"), read_vocabulary()).count() == 0
