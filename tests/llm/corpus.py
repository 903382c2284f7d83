"""Small test tables for the corpus operators. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from nightledger.llm.words import WORD_PATTERN
from nightledger.sources.tables import create_summary_df

# Column names that the operators themselves use.
CONFLICTING_COLUMN_NAMES = """
    block chosen component_id copies count digest fingerprint host kept lang_pred n_links n_shingles n_words origin
    others part payload rank region score size spans target token_ids weight""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\x00",
    "no\xa0break  em \U0001f3e0 畳",
    "x" * 70_000,
]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of up to three partitions, with extra columns that collide with the operators' column names."""
    columns = StructType.fromDDL(schema).names
    df = create_summary_df(
        spark, (dict(zip(columns, row)) for row in rows), schema
    ).coalesce(3)
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES if name not in columns}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples, which may omit trailing columns."""
    return table(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        rows,
    )


def words_of(text: str | None) -> list[str]:
    """Tokenize text into words."""
    return re.findall(WORD_PATTERN, text or "")


def random_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghij"
) -> list[str]:
    """Generate ``n_words`` random words from ``alphabet``."""
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 11))) for _ in range(n_words)
    ]


def mutate_words(rng: random.Random, words: list[str], n_changes: int) -> list[str]:
    """Return a copy of ``words`` with ``n_changes`` words replaced at random."""
    replacements = dict(
        zip(rng.sample(range(len(words)), n_changes), random_words(rng, n_changes))
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


def connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> Mapping[int, int]:
    """Map each node to the smallest ID in its connected component, relabelling one edge at a time."""
    labels = {node: node for node in ids}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels
