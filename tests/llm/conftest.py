"""Fixtures and helpers that build small document tables for the corpus operator tests. All text is synthetic."""

import random
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "identity row tie score spans found fingerprint size shard node copies bucket length keep_id column0".split()


def generate_text(seed: int, n_words: int, vocabulary: int = 2000) -> str:
    """Generate random text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n"),
    (903, "One"),
    (904, "ÄÖ straße 日本語 🙂 İx y\x00z\x1fq"),
    (905, "a row that is there twice"),
    (905, "a row that is there twice"),
    (906, "one id, first text"),
    (906, "one id with quite another text"),
    (None, "a text without any id"),
    (-5, "x" * 5000),
    (907, generate_text(0, 40_000)),
]


@pytest.fixture(scope="session")
def documents(frame: Callable) -> Callable[[list[tuple]], DataFrame]:
    """Return a factory for multi-partition (doc_id, text) DataFrames whose extra columns have edge-case names and types."""

    def build_documents(rows: list[tuple]) -> DataFrame:
        extra_columns = {
            name: lit(name) for name in (*CONFLICTING_COLUMNS, "odd.name")
        } | {"tags": create_map(lit("k"), lit(1))}
        return (
            frame(rows, "doc_id long, text string")
            .repartition(3)
            .withColumns(extra_columns)
        )

    return build_documents


def sort_rows(rows) -> list[tuple]:
    """Return the rows as sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
