"""Encode texts with a SentencePiece vocabulary, and decode them again.

The distinct words of a batch are sorted, which lays them out as a trie walked depth
first: a word keeps the forward table of the prefix that it shares with the word before
it. For a merge-based (BPE) vocabulary the table holds, per prefix, the last piece of
that prefix's encoding. A piece extends a shorter prefix if the two pieces at the joint
stay apart when they are merged by rank, and exactly one piece does.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator, Sequence
from functools import cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from lakeworks.llm.shared import release_memory, whole_text
from lakeworks.session import load_table

SPACE = "▁"  # marks a space inside pieces
# Distinct words, and pairs of pieces, that a task remembers.
REMEMBERED = 150_000
REMEMBERED_PAIRS = 400_000
# Characters that are split into words at once.
SLICE = 500_000


def slices(texts: Iterable[str]) -> Iterator[list[str]]:
    """Neighbouring texts in lists of about ``SLICE`` characters."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= SLICE:
            yield part
            part, size = [], 0
    if part:
        yield part


class PieceCodec:
    """The pieces of a merge-based vocabulary with byte fallback."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        numbers = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in numbers]
        self.bytes = {int(self.pieces[i][1:-1], 16): i for i in numbers if model.is_byte(i)}
        plain = [i for i in numbers if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.written = [b""] * len(self.pieces)
        for i in plain:
            self.written[i] = self.pieces[i].replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            self.written[i] = bytes([byte])
        self.ids = {self.pieces[i]: i for i in plain}
        self.rank = {self.pieces[i]: -model.get_score(i) for i in plain}
        self.ending = ahocorasick.Automaton()
        for piece in {*self.ids, *(c for piece in self.ids for c in piece)}:
            self.ending.add_word(piece, piece)
        self.ending.make_automaton()
        # Words can be encoded apart where no piece spans the joint: before a space sign, and before
        # other signs unless a piece has such a sign after the same letter.
        loose = "".join(sorted({re.escape(m[0]) for piece in self.ids for m in re.finditer(r"\w(?=\W)", piece)}))
        sign = rf"[^\w{SPACE}]"
        bound = rf"(?:{sign}*\w*[{loose}](?={sign}))*" if loose else ""
        self.split = re.compile(rf"{SPACE}*{bound}{sign}*\w*")
        self.apart: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}  # packed ids, which Python's garbage collector need not visit

    def merged(self, text: str) -> list[str]:
        """Merge a short text's characters by rank, leftmost first."""
        rank, never = self.rank.get, float("inf")
        parts = list(text)
        ranks = [rank(a + b, never) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < never:
            at = ranks.index(least)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank(parts[at - 1] + parts[at], never)
            if at < len(ranks):
                ranks[at] = rank(parts[at] + parts[at + 1], never)
        return parts

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether two pieces next to each other are the encoding of their joint text."""
        pair = (left, right)
        if pair not in self.apart:
            if len(self.apart) >= REMEMBERED_PAIRS:
                self.apart.clear()
            self.apart[pair] = self.merged(left + right) == [p for p in pair if p]
        return self.apart[pair]

    def encode_words(self, words: Iterable[str]) -> None:
        """Encode new words in sorted order, reusing the forward table of shared prefixes."""
        apart, stay_apart, found = self.apart, self.stay_apart, self.ending.iter
        before, last = "", [""]
        for word in sorted(words):
            shared = len(os.path.commonprefix([before, word]))
            del last[shared + 1:]
            done = shared
            for at, piece in found(word):
                if at >= done:
                    while at > done:  # characters that no piece has
                        last.append(word[done])
                        done += 1
                    left = last[at + 1 - len(piece)]
                    if apart[left, piece] if (left, piece) in apart else stay_apart(left, piece):
                        last.append(piece)
                        done += 1
            last += word[done:]
            before, pieces, end = word, [], len(word)
            while end:
                pieces.append(last[end])
                end -= len(last[end])
            numbers = [i for piece in reversed(pieces) for i in self.numbers(piece)]
            self.known[word] = struct.pack(f"{len(numbers)}i", *numbers)

    def numbers(self, piece: str) -> list[int]:
        """A piece's id, or the ids of a missing character's bytes."""
        return [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode("utf-8", "replace")]

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Piece ids of each text; an empty text has none."""
        encoded: list[np.ndarray] = []
        for part in slices(texts):
            words = [self.split.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in part]
            distinct = {w for found in words for w in found}
            self.encode_words(distinct - self.known.keys())
            packed = self.known.__getitem__
            encoded += [np.frombuffer(b"".join(map(packed, found)), np.int32) for found in words]
            if len(self.known) > REMEMBERED:  # words of this slice are the likeliest to come again
                self.known = {w: self.known[w] for w in distinct}
        return encoded

    def forget(self) -> None:
        """Drop the words and joints remembered."""
        self.known, self.apart = {}, {}

    def decode(self, ids: Iterable[int]) -> str:
        """The text of piece ids; bytes that form no character become the replacement sign."""
        text = b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@cache
def piece_codec(path: str) -> PieceCodec:
    """One codec per Python worker, so later batches reuse its words."""
    return PieceCodec(path)


def encode_pieces(text: Column, path: str) -> Column:
    """Piece ids of a text that is not null, by the vocabulary file at ``path``."""

    @F.pandas_udf(ArrayType(IntegerType()))
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = piece_codec(path)
        for texts in batches:
            yield pd.Series(codec.encode(texts), dtype=object)

    return encoded(text)


def decode_pieces(ids: Column, path: str) -> Column:
    """The text of an array of piece ids; null stays null."""

    @F.pandas_udf(StringType())
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = piece_codec(path)
        for rows in batches:
            yield rows.map(lambda found: None if found is None else codec.decode(found.tolist()))

    return decoded(ids)


def encode_documents(docs: DataFrame, path: str, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Piece ids of every whole text, and whether decoding them gives the text back.

    Null counts as empty. Only texts that hold the space sign itself come back changed.
    Texts are encoded and passed on in small batches, and a task gives its memory back when it
    ends. Returns the columns ``keep``, n_pieces, pieces and restored.
    """
    kept = [docs.schema[name] for name in keep]
    schema = StructType([*kept, StructField("n_pieces", IntegerType()), StructField("pieces", ArrayType(IntegerType())),
                         StructField("restored", BooleanType())])

    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(path)
        for batch in batches:
            done = 0
            for texts in slices(text.as_py() for text in batch.column(len(kept))):
                found = codec.encode(texts)
                sizes = np.array([len(ids) for ids in found])
                pieces = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()),
                                                  pa.array(np.concatenate(found)))
                restored = [codec.decode(ids.tolist()) == text for ids, text in zip(found, texts)]
                same = [column.slice(done, len(texts)) for column in batch.columns[:len(kept)]]
                done += len(texts)
                yield pa.RecordBatch.from_arrays([*same, pa.array(sizes, pa.int32()), pieces, pa.array(restored)],
                                                 names=schema.names)
        codec.forget()
        release_memory()

    return docs.select(*keep, whole_text().alias("whole_text")).mapInArrow(round_trip, schema)


def piece_codes_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as piece ids by the vocabulary in the folder that TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(load_table(spark, sf_dir, "documents"), path)
