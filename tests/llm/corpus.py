"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.operators.shaping import create_local_df

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "row digest count score predicted label node size bucket spans ids matches dice kept "
    "group_size host lang_pred n_words start _salt _key_doc_id"
).split()


def words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall((text or "").translate(ASCII_LOWERCASE_TABLE))


def prose(seed: object, length: int = 80, vocabulary: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(length))


def mutate_text(text: str, seed: object, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with words that occur nowhere else."""
    rng = random.Random(str(seed))
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"x{rng.getrandbits(40)}"
    return " ".join(tokens)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "?! ... --"),
    (5, "Ünïcödé wörds, 東京 and 🙂 it's\r\n2 lines\x00"),
    (6, prose("long", 250_000)),
    (7, "z" * 70_000),
    (8, prose("repeated")),
    (8, prose("repeated")),
    (8, prose("same id")),
    (9, prose("repeated")),
    (None, prose("no id")),
    (None, prose("no id")),
    (None, None),
    (-3, "one"),
]


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def make_edge_case_corpus(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(make_corpus(spark, EDGE_CASE_ROWS))


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, quality int, toxic int")


def benchmark(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "item_id long, text string")
