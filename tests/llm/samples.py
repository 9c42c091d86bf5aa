"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "It's we'll THEY'RE o'clock, 3.14, 1,000.",
    "a  b   c\n\n d\r\n\te  f  g 　 h\x1c i\x85j",
    "<|endoftext|> <|ENDOFTEXT|>.<|startoftext|>",
    "Ünï çödé ΟΔΟΣ İ J̌ é ́ 日本語のテキスト 🙂👩‍👩‍👧\x00",
    "end.  ,. ... a.,b ",
]


def random_words(
    rng: random.Random, count: int, alphabet: str = string.ascii_lowercase
) -> list:
    """Generate ``count`` words of three to nine random letters."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(count)]


def random_text(
    rng: random.Random, count: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate a text of ``count`` random words."""
    return " ".join(random_words(rng, count, alphabet))


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with two partitions from the given rows."""
    return spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 2), schema)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential ids starting at 0."""
    return make_df(spark, enumerate(texts), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with those an operator uses."""
    return df.withColumns({name: lit("mine") for name in names})
