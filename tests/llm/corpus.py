"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.helpers import frame

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Ünï çödé\u00a0text \u2003 日本語 😀 İ ΣΑΣ",
    "nul\x00 and \x01 \x1c controls\x85here",
    "x" * 70_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block count copies doc draw ids kept key label lane lap length node payload position rank"
    " row_id rows score shape size target text_hash tile times verdict weight"
).split()


def split_words(text: str | None, lower: bool = True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0d]+", (text or "").translate(_LOWER_CASE if lower else {})
    )


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 2000) -> str:
    """Generate `num_words` random words with a Zipf-like frequency distribution."""
    ranks = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join("etaoinshrd"[int(digit)] for digit in str(rank * 7)) for rank in ranks
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def documents(rows: Iterable[tuple], partitions: int = 3) -> DataFrame:
    """Build a repartitioned (doc_id, text) DataFrame with extra columns operators must ignore."""
    return with_conflicting_columns(
        frame(rows, "doc_id long, text string").repartition(partitions)
    )


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
