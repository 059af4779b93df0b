"""Small test corpora and helpers. All text is synthetic."""

from __future__ import annotations

import os
import random
import string
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tests.support import create_df, fixture_ledger_path

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  spaces,   three ",
    "ÉCOLE école İstanbul ΟΔΟΣ straße é ́x",
    "no break wide\x1fsep\x85next\x00nul",
    "日本語のテキスト 🙂🙃 \U0010fffd",
    "<s> </s> <unk> <0x0A> <|endoftext|> a<|startoftext|>b ▁marked▁▁ it's I'LL",
    "f(x);\r\n}\r\n" + " " * 37 + "12345",
    "a" * 20_000,
]

# Column names the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row",
    "word",
    "bits",
    "node",
    "count",
    "offset",
    "part",
    "label",
    "spans",
    "rest",
    "term",
    "domain",
    "a.b",
)


def words(count: int, seed: int) -> list[str]:
    """Generate random words, about a third of which are stop words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.33
            else "".join(rng.choices("aeinorstl", k=6))
        )
        for _ in range(count)
    ]


def generate_text(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    return create_df(spark, rows, schema).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS}).withColumn(
        "tags", expr("map('k', 1)")
    )


def preserves_clashing_columns(rows: Sequence) -> bool:
    return bool(rows) and all(
        row[name] == name and row.tags == {"k": 1}
        for row in rows
        for name in CLASHING_COLUMNS
    )


def read_fixture_rows(scale: str, table: str) -> list[dict]:
    return pq.read_table(f"{fixture_ledger_path(scale)}/{table}.parquet").to_pylist()


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = ascii_lower(text).encode().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_components(sets: dict, threshold_pct: int = 80) -> dict:
    """Map each key to the smallest key in its connected component, using all-pairs Jaccard similarity."""
    labels = {key: key for key in sets}
    for key_a, set_a in sets.items():
        for key_b, set_b in sets.items():
            if (
                labels[key_a] < labels[key_b]
                and set_a
                and 100 * len(set_a & set_b) >= threshold_pct * len(set_a | set_b)
            ):
                old_label = labels[key_b]
                labels = {
                    key: labels[key_a] if label == old_label else label
                    for key, label in labels.items()
                }
    return labels
