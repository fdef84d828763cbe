"""Count the tokens of whole texts without producing them.

A text is split into words as the vocabulary file says. Each distinct word starts as a
linked list of symbols; a heap yields the adjacent pair with the lowest merge rank until
no pair can merge, and the count is the number of symbols minus the number of merges.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from lakeworks.llm.shared import whole_text
from lakeworks.session import load_table

# Distinct words whose counts a Python worker remembers.
REMEMBERED = 1_000_000


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordCounts(dict):
    """Token counts by word, worked out when a word is first seen."""

    def __init__(self, ranks: dict[tuple[str, str], int], ending: str):
        super().__init__()
        self.ranks, self.ending, self.letters = ranks, ending, _byte_letters()

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        symbols = [self.letters[b] for b in word.encode("utf-8", "replace")]
        symbols[-1] += self.ending
        self[word] = count = len(symbols) - self.merges(symbols)
        return count

    def merges(self, symbols: list[str]) -> int:
        """How often adjacent symbols merge, always the pair of the lowest rank, leftmost first."""
        ranks, size, merged = self.ranks, len(symbols), 0
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:]))
                if (rank := ranks.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= size or (symbols[i], symbols[j]) != pair:
                continue  # one of the two has merged meanwhile
            symbols[i], symbols[j] = pair[0] + pair[1], None
            merged += 1
            after[i] = right = after[j]
            if right < size:
                before[right] = i
                if (rank := ranks.get(new := (symbols[i], symbols[right]))) is not None:
                    heapq.heappush(heap, (rank, i, new))
            left = before[i]
            if left >= 0 and (rank := ranks.get(new := (symbols[left], symbols[i]))) is not None:
                heapq.heappush(heap, (rank, left, new))
        return merged


class TokenCounter:
    """Counts tokens by a vocabulary file with a word pattern, byte letters and merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        model = spec["model"]
        self.pattern = regex.compile(split["pattern"]["Regex"])
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.words = WordCounts({tuple(p): rank for rank, p in enumerate(pairs)}, model["end_of_word_suffix"] or "")

    def count(self, text: str) -> int:
        """Tokens of a text; special strings inside it count one each."""
        found = self.special.findall(text) if self.special else []
        parts = self.special.split(text) if found else [text]
        total = len(found)
        for part in parts:
            # Letters are lowered one by one, so a final sigma is no special case.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            total += sum(map(self.words.__getitem__, self.pattern.findall(plain)))
        return total


@cache
def token_counter(path: str) -> TokenCounter:
    """One counter per Python worker, so later batches reuse its words."""
    return TokenCounter(path)


def token_count(text: Column, path: str) -> Column:
    """Number of tokens that the vocabulary file at ``path`` gives for a text that is not null."""

    @F.pandas_udf(LongType())
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = token_counter(path)
        for texts in batches:
            yield texts.map(counter.count).astype("int64")

    return counted(text)


def count_tokens(docs: DataFrame, path: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it exceeds ``limit`` tokens; null counts as empty."""
    text = whole_text()
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                        token_count(text, path).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def token_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents by the word vocabulary in the folder that TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(load_table(spark, sf_dir, "documents"), path)
