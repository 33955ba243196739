"""Synthetic documents and simple reference implementations for testing the operators."""

from __future__ import annotations

import random
import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

from creditloom.sources.parquet import create_small_df

# Common edge cases: null, empty, whitespace-only, non-ASCII whitespace and characters, and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "a\u00a0b\u2003c\x1cd\x00e",
    "Ünï ÇÖDE 漢字 🙂\n\n",
    "x" * 70_000,
]


def create_documents_df(spark, rows, schema="doc_id long, text string"):
    return create_small_df(spark, rows, schema).repartition(3)


def read_sample_rows(data_dir, table_name, *columns):
    """Read the given columns of a sample table as a list of tuples."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return list(zip(*(table[name].to_pylist() for name in columns)))


def has_same_rows(df, expected):
    """Return whether a DataFrame has exactly the expected rows, counting duplicates and ignoring order."""
    return Counter(map(tuple, df.collect())) == Counter(map(tuple, expected))


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def make_random_words(seed, num_words, vocab_size=50_000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def apply_random_edits(words, seed, num_edits):
    """Return a copy of ``words`` with up to ``num_edits`` random substitutions, insertions or deletions."""
    rng, words = random.Random(seed), list(words)
    for edit_index in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [
            f"e{seed}x{edit_index}"
        ] * rng.choice([0, 1, 1])
    return words
