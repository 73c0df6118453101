"""Synthetic test documents: random text, duplicates, near-duplicates and edge cases."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridomen.execution import create_local_df
from tests.support import sample_folder

# Column names the operators use internally, added to inputs to test for name collisions.
CLASHING_COLUMNS = "digest document row file text_id copies key count length group hash spans words piece".split()


def random_text(seed: object, num_words: int) -> str:
    """Generate random words from a vocabulary large enough to avoid accidental shingle overlap."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoäé", k=rng.randint(2, 11)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions."""
    return " ".join(
        f"edit{n}x{len(positions)}" if n in positions else word
        for n, word in enumerate(text.split())
    )


def odd_rows() -> list[tuple[int | None, str | None]]:
    """Return edge cases: nulls, empty and very long texts, duplicate rows and IDs, and unusual characters."""
    duplicate_text = random_text("twice", 70)
    return [
        (-5, None),
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, "One"),
        (9005, "oNE"),
        (9006, "ÄÖ İ ΣΑΣ a b \x00 é \U0001f600 漢字"),
        (9007, "äö i σας a b \x00 é \U0001f600 漢字"),
        (9008, duplicate_text),
        (9008, duplicate_text),
        (9008, random_text("same id", 60)),
        (None, random_text("no id", 60)),
        (None, None),
        (2**62, random_text("long", 200_000)),
        (9009, "x" * 30_000),
        (9010, "again and " * 3_000),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, adding columns that collide with internal names."""
    df = create_local_df(spark, rows, "doc_id long, text string").repartition(3)
    return df.withColumns({name: lit(f"my {name}") for name in CLASHING_COLUMNS})


def read_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.001"
) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    table = pq.read_table(
        f"{sample_folder(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))
