"""Token counts and piece ids against the tokenizer libraries."""

from __future__ import annotations

import os
import random

import pandas as pd
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeworks.llm import piece_codec, token_counts

LETTERS = list("aAbcdZ  \n\t.,'\"!?0129-_&;:é ñßΣσςİıǅ中文ひら한국😀‍́ ▁<|>²")


def _texts():
    rng = random.Random(3)
    words = "the thing's of don't Running 12,5 <|endoftext|> naïve ΟΔΟΣ x_y".split()
    return (["", " ", "a", "<|endoftext|>", "▁", "a" * 3000]
            + ["".join(rng.choices(LETTERS, k=rng.randint(1, 50))) for _ in range(1500)]
            + [" ".join(rng.choices(words, k=30)) for _ in range(100)])


def test_counts_match_the_library(tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    texts, counter = _texts(), token_counts.TokenCounter(path)
    expected = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [counter.count(t) for t in texts] == expected


def test_pieces_match_the_library(tokenizers_dir):
    path = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    texts, codec = _texts(), piece_codec.PieceCodec(path)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [p.tolist() for p in codec.encode(pd.Series(texts))]
    assert pieces == model.encode(texts, num_threads=1)
    assert [codec.decode(p) for p in pieces] == model.decode(pieces)


def test_odd_documents(odd_docs, no_docs, tokenizers_dir):
    words, pieces = (os.path.join(tokenizers_dir, n) for n in ("word_bpe_49k.json", "piece_bpe_32k.model"))
    counts = {r["doc_id"]: r for r in token_counts.count_tokens(odd_docs, words).collect()}
    assert counts[3]["n_tokens"] == counts[4]["n_tokens"] == 0 and counts[6]["n_tokens"] == 30001 and counts[6]["over_limit"]
    coded = {r["doc_id"]: r for r in piece_codec.encode_documents(odd_docs, pieces).collect()}
    assert all(r["restored"] for r in coded.values()) and coded[3]["pieces"] == []
    back = piece_codec.encode_documents(odd_docs, pieces).select(
        "doc_id", piece_codec.decode_pieces(piece_codec.encode_pieces(F.lit("a b"), pieces), pieces).alias("text"))
    assert {r["text"] for r in back.collect()} == {"a b"}
    assert token_counts.count_tokens(no_docs, words).count() == piece_codec.encode_documents(no_docs, pieces).count() == 0
