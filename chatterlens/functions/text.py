"""Text normalisation, tokenization and phrase matching. Null text propagates as null."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    coalesce,
    concat,
    expr,
    length,
    lit,
    lower,
    ltrim,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    transform,
    when,
)

from chatterlens.functions.columns import ColumnOrName, as_column, is_one_of

ASCII_WHITESPACE = " \t\n\x0b\f\r"

# Words with these prefixes are links or mentions, and are never split or dropped.
WHOLE_WORD_PREFIXES = ("http", "@")

# In Java regular expressions, \s, \w and \p{Punct} match exactly the ASCII classes.
_PLAIN_WORD = r"[^\s\p{Punct}]+"
_WHOLE_WORD_START = f"(?:{'|'.join(WHOLE_WORD_PREFIXES)})"


def fold_text(text: ColumnOrName) -> Column:
    """Normalise text by removing non-ASCII characters, even accented letters, then lowercasing."""
    text = as_column(text)
    is_ascii = octet_length(text) == length(text)
    stripped = regexp_replace(text, r"[^\x00-\x7F]+", "")
    return lower(when(is_ascii, text).otherwise(stripped))


def strip_apostrophes(text: ColumnOrName) -> Column:
    """Remove every ``'s``, regardless of position, and then all remaining apostrophes."""
    return replace(replace(text, lit("'s")), lit("'"))


def trim_whitespace(text: ColumnOrName) -> Column:
    """Remove all leading and trailing ASCII whitespace."""
    return btrim(text, lit(ASCII_WHITESPACE))


def clean_text(text: ColumnOrName) -> Column:
    """Normalise text, strip apostrophes and replace each other punctuation mark with a space."""
    return regexp_replace(strip_apostrophes(fold_text(text)), r"\p{Punct}", " ")


def split_words(text: ColumnOrName) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def split_punctuation(text: ColumnOrName) -> Column:
    """Split text on ASCII punctuation and whitespace, dropping empty tokens."""
    return regexp_extract_all(text, lit(_PLAIN_WORD), 0)


def clean_words(text: ColumnOrName) -> Column:
    """Clean and tokenize text for matching against keyword rules."""
    return split_punctuation(strip_apostrophes(fold_text(text)))


def is_link_or_mention(word: ColumnOrName) -> Column:
    """Check whether a normalised word is a link or a mention."""
    return as_column(word).rlike(f"^{_WHOLE_WORD_START}")


def token_candidates(text: ColumnOrName) -> Column:
    """Tokenize text in a single pass, without removing stop words.

    Links and mentions are kept intact, including the preceding whitespace character. That
    character prevents them from matching a stop word; ``finalize_tokens`` strips it afterwards.
    """
    padded = concat(lit(" "), strip_apostrophes(fold_text(text)))
    return regexp_extract_all(
        padded, lit(rf"{_PLAIN_WORD}|\s{_WHOLE_WORD_START}\S*"), 0
    )


def finalize_tokens(candidates: ColumnOrName) -> Column:
    """Strip leading whitespace from filtered ``token_candidates``. Null becomes an empty array."""
    tokens = transform(candidates, lambda word: ltrim(word, lit(ASCII_WHITESPACE)))
    return coalesce(tokens, array())


def remove_stopwords(words_col: str, stopwords: Collection[str]) -> Column:
    """Remove stop words from the named array column, preserving order and duplicates."""
    return expr(f"filter(`{words_col}`, word -> NOT {is_one_of('word', stopwords)})")


def phrase_key(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Build the key for an ordered token pair by joining the tokens with a space."""
    return concat(first, lit(" "), second)


def phrase_words(phrase: ColumnOrName) -> tuple[Column, Column]:
    """Split a phrase into its two tokens. Inverse of ``phrase_key``."""
    return substring_index(phrase, " ", 1), substring_index(phrase, " ", -1)


def phrase_search_terms(phrase: ColumnOrName) -> tuple[Column, Column]:
    """Return the two substrings used to match a phrase: each token with a trailing space."""
    first, second = phrase_words(phrase)
    return concat(first, lit(" ")), concat(second, lit(" "))


def contains_in_order(text: str, first: str, second: str) -> str:
    """Build SQL that checks both substrings occur and their first occurrences are in order."""
    # A byte search is much faster than computing character offsets and decides nearly every case.
    contains_both = f"contains({text}, {first}) AND contains({text}, {second})"
    return f"({contains_both} AND instr({text}, {second}) > instr({text}, {first}))"


def hashtags(text: ColumnOrName) -> Column:
    """Extract distinct, normalised hashtags without the leading ``#``."""
    return array_distinct(regexp_extract_all(fold_text(text), lit(r"#(\w+)"), 1))


def mentioned_handles(text: ColumnOrName) -> Column:
    """Extract distinct, normalised handles from ``@`` mentions, ignoring email addresses."""
    return array_distinct(
        regexp_extract_all(fold_text(text), lit(r"@(?<!\w@)(\w+)"), 1)
    )


def client_app(source: ColumnOrName) -> Column:
    """Extract the link text from ``source``, or use the raw value if it is not a link.

    A null or empty result becomes ``unknown``.
    """
    source = as_column(source)
    pattern = r"\A[^>]*>([^<]*)<"
    app = when(source.rlike(pattern), regexp_extract(source, pattern, 1)).otherwise(
        source
    )
    return coalesce(nullif(app, lit("")), lit("unknown"))
