"""Synthetic text and edge-case documents for the corpus tests."""

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

_SYLLABLES = "ka lo mi ra su te vo ne pa di bu ge fa ri zo é ñu".split()


def generate_text(seed: object, n_words: int) -> str:
    """Generate deterministic random words that are unlikely to recur with another seed."""
    rng = random.Random(str(seed))
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(n_words))


def replace_words(text: str, n_replacements: int, seed: object) -> str:
    """Return the text with `n_replacements` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = generate_text((seed, index), 1)
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One two three \x00 😀 é́ İ ß",
    "a" * 70_000,
    "a" * 120,
    "ha " * 30_000,
    "\n" * 500,
    "same line\r\nsame line\r\n \n \nsame line\n#*$%&|<> @_ 12",
    generate_text("long", 40_000),
]


def documents(
    spark: SparkSession, texts: Iterable | Mapping, source: str = "site"
) -> DataFrame:
    """Build a documents DataFrame from texts (with ids starting at 0) or an id-to-text mapping."""
    id_text_pairs = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    rows = [(doc_id, text, source) for doc_id, text in id_text_pairs]
    return make_df(
        spark, "doc_id BIGINT, text STRING, source STRING", rows
    ).repartition(3)


def load_sample_texts(sample_dir: str) -> dict[int, str]:
    table = pq.read_table(Path(sample_dir, "documents.parquet"))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def collect_by_id(df: DataFrame, *columns: str, key: str = "doc_id") -> dict:
    """Map each key to its column value (a tuple for multiple columns). Keys must be unique."""
    rows = df.select(key, *columns).toArrow().to_pylist()
    values_by_id = {row[key]: tuple(row[column] for column in columns) for row in rows}
    assert len(values_by_id) == len(rows)
    return (
        values_by_id
        if len(columns) > 1
        else {row_id: value for row_id, (value,) in values_by_id.items()}
    )
