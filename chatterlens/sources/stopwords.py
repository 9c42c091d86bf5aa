"""Load stop words from lines of comma-separated text."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from chatterlens.functions.columns import constant
from chatterlens.functions.text import trim_whitespace

# Default keyword tracked by the feed.
TRACKED_KEYWORD = "target"

# Additional stop words: the tracked keyword, the repost marker and the tokens left over from
# the HTML entities &gt; and &amp;.
EXTRA_STOPWORDS = (TRACKED_KEYWORD, "gt", "rt", "amp")

MAX_INLINE_WORDS = 10_000


@dataclass(frozen=True)
class StopWords:
    """Stop words from the ``word`` column of ``listed``, combined with ``extra``."""

    listed: DataFrame
    extra: tuple[str, ...] = EXTRA_STOPWORDS

    @classmethod
    def from_lines(
        cls, lines: DataFrame, extra: tuple[str, ...] = EXTRA_STOPWORDS
    ) -> StopWords:
        """Split each ``line`` on commas and trim the entries, preserving case and quotes."""
        entries = lines.selectExpr("explode(split(line, ',')) AS entry")
        words = entries.select(trim_whitespace("entry").alias("word"))
        return cls(words.filter("word <> ''"), extra)

    def without(self, word: str) -> StopWords:
        """Return a copy with ``word`` removed from the stop words."""
        extra = tuple(stopword for stopword in self.extra if stopword != word)
        return replace(
            self, listed=self.listed.filter(col("word") != word), extra=extra
        )

    def table(self) -> DataFrame:
        """Return a DataFrame of distinct stop words."""
        single_row_df = self.listed.sparkSession.range(1, numPartitions=1)
        extra = single_row_df.select(
            explode(constant(self.extra, "array<string>")).alias("word")
        )
        return self.listed.unionByName(extra).distinct()

    @cached_property
    def inline(self) -> frozenset[str] | None:
        """The stop word set, or None if it is too large to inline as query literals."""
        for words_df in (self.listed, self.listed.distinct()):
            if len(rows := words_df.take(MAX_INLINE_WORDS + 1)) <= MAX_INLINE_WORDS:
                return frozenset(row.word for row in rows).union(self.extra)
        return None

    def fetch(self) -> frozenset[str]:
        """Collect all stop words to the driver, with no size limit."""
        return self.inline or frozenset(self.table().toArrow()["word"].to_pylist())


def read_stopwords(
    spark: SparkSession, path: str, extra: tuple[str, ...] = EXTRA_STOPWORDS
) -> StopWords:
    """Read stop words from a comma-separated text file or a folder of such files."""
    return StopWords.from_lines(spark.read.text(path).toDF("line"), extra)
