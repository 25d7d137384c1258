"""Byte-pair encoding against the tokenizers library, and exact round trips."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelcast.llm.bpe import Encoder, decode_ids, encode_texts, merge_symbols

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
# made up for the test: word ends, accents in parts, other scripts, control characters, emoji
LETTERS = "aAbE'sStTre LLl  \n\t\x1c\x85éΣσςİıſKÅﬀ1٣½,.!…\U0001f642‍️漢　Ω–\xa0\x00"


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts():
    rng = random.Random(5)
    texts = ["".join(rng.choice(LETTERS) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    return texts + ["It's <|endoftext|> within<|startoftext|>", "x" * 5000, "ab" * 3000, " ", ""]


@pytest.mark.parametrize("name", FILES)
def test_same_ids_as_the_library(name):
    with open(path(name), encoding="utf-8") as f:
        encoder = Encoder(f.read())
    library = Tokenizer.from_file(path(name))
    for text in odd_texts():
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_merges_by_rank_then_from_the_left():
    # a a a a with (a, a) -> b and (b, b) -> c
    assert merge_symbols([0] * 4, {(0, 0): 0, (1, 1): 1}, [1, 2]) == [2]
    assert merge_symbols([0] * 5, {(0, 0): 0, (1, 1): 1}, [1, 2]) == [2, 0]
    assert merge_symbols([0, 3, 0], {(3, 0): 0, (0, 3): 1}, [4, 5]) == [0, 4]
    assert merge_symbols([], {}, []) == []


def test_tables_keep_their_rows_and_texts_come_back(spark):
    texts = [*odd_texts()[-400:], None]
    rows = spark.createDataFrame([(k % 300, t, 7) for k, t in enumerate(texts)], "doc_id long, text string, `size` int")
    file = path("byte_bpe_50k.json")
    back = decode_ids(encode_texts(rows, file), file)
    assert back.columns == ["doc_id", "text", "size", "token_ids", "decoded"]
    assert back.count() == len(texts)
    assert back.where(F.coalesce("text", F.lit("")) != F.col("decoded")).count() == 0
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    words = decode_ids(encode_texts(rows, path("word_bpe_49k.json")), path("word_bpe_49k.json"))
    for row in words.collect():
        assert row.decoded == library.decode(row.token_ids, skip_special_tokens=False)


def test_empty_table_null_lists_and_taken_names(spark):
    file = path("word_bpe_49k.json")
    none = spark.createDataFrame([], "doc_id long, text string")
    assert decode_ids(encode_texts(none, file), file).count() == 0
    lists = spark.createDataFrame([(None,), ([],)], "token_ids array<int>")
    assert [r.decoded for r in decode_ids(lists, file).collect()] == ["", ""]
    with pytest.raises(ValueError):
        encode_texts(lists.withColumn("text", F.lit("a")), file)
