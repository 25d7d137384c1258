"""Byte-pair encoding of texts with a published vocabulary, and decoding.

A tokenizer file (JSON, as the ``tokenizers`` library stores it) names how texts
are normalised and cut into words. Each word is then merged: a priority queue
holds the possible merges of neighbouring symbols by rank, the symbols form a
doubly linked list, and queue entries whose symbols have changed since are
skipped. So a word of any length takes time in proportion to n log n. Texts
repeat their words, so each task remembers the latest ones.

Tasks get the content of the tokenizer file, a few megabytes whatever the corpus.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

# How byte-level files cut texts that name no pattern of their own: contractions, words and numbers with the blank before them.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Texts are looked up piece by piece: white space with all that follows up to the next. No word crosses pieces.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
# Pieces and words remembered at a time, and the longest of them in characters.
REMEMBERED, LONGEST = 1 << 18, 48
# Token ids handed on at a time, unless a single text has more.
BATCH_IDS = 1 << 20


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable bytes of Latin-1 stand for themselves, the others take the
    characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


def merge_symbols(symbols: list[int], ranks: dict[tuple[int, int], int], merged: list[int]) -> list[int]:
    """Merge neighbours until no merge applies, lowest rank first, leftmost first among equals.

    ``ranks`` holds the rank of each pair that merges, ``merged`` the symbol that
    each rank gives.
    """
    symbols, end = list(symbols), len(symbols)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    # rank at which each symbol merges with the next one, -1 for never
    offered = [ranks.get(pair, -1) for pair in zip(symbols, symbols[1:])]
    offered.append(-1)
    # entries are rank and place in one number, which compares faster than a tuple
    queue = [rank << 32 | at for at, rank in enumerate(offered) if rank >= 0]
    heapq.heapify(queue)
    while queue:
        entry = heapq.heappop(queue)
        rank, at = entry >> 32, entry & 0xFFFFFFFF
        if offered[at] != rank:
            continue  # one of the two has been merged since
        gone = after[at]
        symbols[at] = symbol = merged[rank]
        symbols[gone] = -1
        offered[at] = offered[gone] = -1
        after[at] = right = after[gone]
        if right < end:
            before[right] = at
            offered[at] = rank = ranks.get((symbol, symbols[right]), -1)
            if rank >= 0:
                heapq.heappush(queue, rank << 32 | at)
        left = before[at]
        if left >= 0:
            offered[left] = rank = ranks.get((symbols[left], symbol), -1)
            if rank >= 0:
                heapq.heappush(queue, rank << 32 | left)
    return [s for s in symbols if s >= 0]


def _normalizer(config: dict | None) -> Callable[[str], str]:
    """The text changes that a tokenizer file asks for."""
    kind = config and config["type"]
    if kind is None:
        return str
    if kind == "Sequence":
        steps = [_normalizer(step) for step in config["normalizers"]]
        return lambda text: reduce(lambda t, step: step(t), steps, text)
    if kind in ("NFC", "NFD", "NFKC", "NFKD"):
        return lambda text: text if text.isascii() else unicodedata.normalize(kind, text)
    if kind == "Lowercase":
        return lambda text: text.replace("\u03a3", "\u03c3").lower()  # a capital sigma has one small form, also at word ends
    if kind == "Replace" and "Regex" in config["pattern"]:
        return partial(regex.compile(config["pattern"]["Regex"]).sub, config["content"].replace("\\", r"\\"))
    raise ValueError(f"normalizer {kind} is not supported")


def _word_pattern(config: dict) -> str:
    """The pattern whose matches are the words; text between them is dropped."""
    steps = config["pretokenizers"] if config["type"] == "Sequence" else [config]
    *split, last = steps
    if last["type"] == "ByteLevel" and not last["add_prefix_space"]:
        if not split and last["use_regex"]:
            return BYTE_LEVEL_WORDS
        if [(s["type"], s["behavior"], s["invert"]) for s in split] == [("Split", "Removed", True)] and not last["use_regex"]:
            return split[0]["pattern"]["Regex"]
    raise ValueError("only byte-level files with one word pattern are supported")


class Encoder(dict):
    """Token ids of a text; as a dictionary, the ids (32 bits each) of the pieces seen lately."""

    def __init__(self, file: str):
        super().__init__()
        config = json.loads(file)
        model = config["model"]
        unused = ("unk_token", "continuing_subword_prefix", "byte_fallback", "dropout", "ignore_merges")
        if model["type"] != "BPE" or any(model.get(name) for name in unused):
            raise ValueError("only byte-pair vocabularies without unknown tokens are supported")
        self.normalize = _normalizer(config["normalizer"])
        self.words = regex.compile(_word_pattern(config["pre_tokenizer"]))
        vocabulary, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        letters = byte_letters()
        self.inner = [vocabulary[letters[b]] for b in range(256)]
        self.final = [vocabulary[letters[b] + suffix] for b in range(256)]
        self.word = lru_cache(REMEMBERED)(self._word)
        self.ranks, self.merged = {}, []
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.ranks[vocabulary[left], vocabulary[right]] = rank
            self.merged.append(vocabulary[left + right])
        # added tokens are found in the text as written, the longest first
        self.added = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.around = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")")

    def __missing__(self, piece: str) -> bytes:
        words = self.words.findall(self.normalize(piece))
        ids = b"".join([(self.word if len(word) <= LONGEST else self._word)(word) for word in words])
        if len(piece) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids

    def _word(self, word: str) -> bytes:
        *inner, final = word.encode()
        symbols = [*map(self.inner.__getitem__, inner), self.final[final]]
        return array("i", merge_symbols(symbols, self.ranks, self.merged)).tobytes()

    def encode(self, text: str) -> np.ndarray:
        parts = self.around.split(text) if any(name in text for name in self.added) else [text]
        ids = [b"".join(map(self.__getitem__, PIECE.findall(part))) if k % 2 == 0
               else array("i", [self.added[part]]).tobytes() for k, part in enumerate(parts)]
        return np.frombuffer(b"".join(ids), np.int32)


@lru_cache(maxsize=1)
def _encoder(file: str) -> Encoder:
    return Encoder(file)


def _with_column(batch: pa.RecordBatch, first: int, last: int, column: pa.Array, name: str) -> pa.RecordBatch:
    kept = batch.slice(first, last - first)
    return pa.RecordBatch.from_arrays([*kept.columns, column], [*batch.schema.names, name])


def _encoding(file, at: int, name: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(file.value)
        for batch in batches:
            ids, sizes, first = [], [], 0
            for row, text in enumerate(batch.column(at), start=1):
                ids.append(encoder.encode(text.as_py() or ""))
                sizes.append(len(ids[-1]))
                if sum(sizes) >= BATCH_IDS or row == batch.num_rows:
                    bounds = np.r_[0, np.cumsum(sizes)].astype(np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids)))
                    yield _with_column(batch, first, row, lists, name)
                    ids, sizes, first = [], [], row

    return encode


def _decoding(file, at: int, name: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        config = json.loads(file.value)
        names = {i: token for token, i in config["model"]["vocab"].items()} | {t["id"]: t["content"] for t in config["added_tokens"]}
        strings = [names.get(i, "") for i in range(max(names) + 1)]
        as_bytes = (config["decoder"] or {}).get("type") == "ByteLevel"
        if as_bytes:
            values = {letter: byte for byte, letter in byte_letters().items()}
            strings = [bytes(map(values.get, s)) if all(x in values for x in s) else s.encode() for s in strings]
        vocabulary = pa.array(strings, pa.large_binary() if as_bytes else pa.large_string())
        between = pa.scalar(b"" if as_bytes else " ", vocabulary.type)
        for batch in batches:
            lists, first = batch.column(at), 0
            ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
            while first < batch.num_rows:
                done = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, done + BATCH_IDS, side="right")))
                part = lists.slice(first, last - first).fill_null([])
                bounds = np.r_[0, np.cumsum(pc.list_value_length(part).to_numpy(zero_copy_only=False))]
                tokens = pa.LargeListArray.from_arrays(pa.array(bounds, pa.int64()), vocabulary.take(part.flatten()))
                texts = pc.binary_join(tokens, between)
                if as_bytes:
                    texts = pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.large_string())
                yield _with_column(batch, first, last, texts.cast(pa.string()), name)
                first = last

    return decode


def _run(rows: DataFrame, tokenizer_file: str, source: str, name: str, kind: str, work) -> DataFrame:
    if name in rows.columns:
        raise ValueError(f"the table already has a column {name}")
    with open(tokenizer_file, encoding="utf-8") as f:
        file = rows.sparkSession.sparkContext.broadcast(f.read())
    schema = ", ".join([*(f"`{c}` {k}" for c, k in rows.dtypes), f"`{name}` {kind}"])
    return rows.mapInArrow(work(file, rows.columns.index(source), name), schema)


def encode_texts(documents: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``documents`` with the token ids of each whole text.

    Special tokens written in a text count as such; none are added. A null or
    empty text has no tokens. Rows and other columns stay as they are, repeated
    rows included; a column already named like the result is an error.
    """
    return _run(documents, tokenizer_file, text, ids, "array<int>", _encoding)


def decode_ids(rows: DataFrame, tokenizer_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``rows`` with the text of their token ids: the vocabulary's strings, one after the other.

    Byte-level files join the bytes directly, so the text comes back exactly
    (byte runs that are no UTF-8 become U+FFFD); files without a decoder put a
    blank between tokens. Null or empty lists give an empty text. Ids outside
    the vocabulary are an error.
    """
    return _run(rows, tokenizer_file, ids, text, "string", _decoding)
