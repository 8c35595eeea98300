"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCS_SCHEMA = "doc_id bigint, text string"
DOCS_WITH_SOURCE_SCHEMA = f"{DOCS_SCHEMA}, source string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key row member keeper digest text_sha256 line dropped chunks changes term found place stream "
    "size positions rank count rows _salt _slice _lookup_key_0 a.b"
).split()

_SYLLABLES = "ka ri to mu ne sha lo vi pe dra ön çu ba zi qua fé go wen".split()


def words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int = 60) -> str:
    return " ".join(words(seed, num_words))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, and duplicate texts, IDs and rows."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, "x"),
        (5, generate_text(1)),
        (5, generate_text(1)),
        (5, generate_text(2)),
        (None, generate_text(1)),
        (None, generate_text(3)),
        (None, None),
        (-(2**63), "Ünï cödé 😀 漢字漢字 İstanbul ΣΑΣ ▁ \x00 end\n"),
        (2**63 - 1, generate_text(2)),
        (6, generate_text(4, 45_000)),
        (7, "a" * 30_000),
        (8, "1 " * 10_000),
    ]


def create_docs_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a documents DataFrame with three partitions."""
    return create_df(spark, schema, rows).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
