"""Tokenizing text lines the way the word-count jobs do.

Three modes are supported:

* ``lower``: lower-case (Unicode rules), split at every maximal run of
  characters other than ASCII letters, digits and underscore, drop empty tokens.
* ``keep_case``: the same split without lower-casing, with split-and-trim
  semantics: a line that starts with a separator yields a leading empty token,
  trailing empty tokens are dropped (so a line of separators yields none) and
  an empty line yields one empty token.
* ``comma``: split at every comma, no trimming, with the same trailing rule.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words: anything but ASCII letters, digits and '_'. Java matches its own name for this
# class several times faster than the same set spelled out.
WORD_SEPARATORS = r"\W+"
SEPARATORS_ONLY = rf"\A{WORD_SEPARATORS}\z"
COMMA = ","

MODES = ("lower", "keep_case", "comma")


def trim_trailing_empty(parts: Column, text: Column) -> Column:
    """``parts`` (a split of ``text`` that keeps every token) without trailing
    empty tokens; an empty ``text`` keeps its one empty token."""
    # 1-based position, counted from the end, of the last non-empty token
    last = F.array_position(F.transform(F.reverse(parts), lambda t: t != F.lit("")), True)
    kept = F.when(last == 0, F.array().cast("array<string>")).otherwise(
        F.slice(parts, 1, F.size(parts) - last + 1))
    return F.when(text == F.lit(""), F.array(F.lit(""))).otherwise(kept)


def split_trimmed(text: Column, pattern: str) -> Column:
    """Split ``text`` at ``pattern`` and drop trailing empty tokens.

    An empty string gives one empty token; a string made only of separators
    gives no token. Everything else, leading empty tokens included, is kept.
    """
    if len(pattern) == 1 and re.escape(pattern) == pattern:
        # Without the separators at its end, a line needs one split and no search for the last token.
        kept = F.rtrim(text, F.lit(pattern))
        return (F.when(kept != F.lit(""), F.split(kept, pattern, -1))
                .when(text == F.lit(""), F.array(F.lit(""))).when(text != F.lit(""), F.array().cast("array<string>")))
    return trim_trailing_empty(F.split(text, pattern, -1), text)


def raw_parts(text: Column, mode: str) -> Column:
    """The untrimmed split of ``text`` for ``mode`` (lower-cased for ``lower``)."""
    if mode == "lower":
        return F.split(F.lower(text), WORD_SEPARATORS, -1)
    if mode == "keep_case":
        return F.split(text, WORD_SEPARATORS, -1)
    if mode == "comma":
        return F.split(text, COMMA, -1)
    raise ValueError(f"unknown tokenizing mode {mode!r}; expected one of {MODES}")


def tokens_from_parts(parts: Column, text: Column, mode: str) -> Column:
    """Tokens from :func:`raw_parts`; computing the parts in an earlier
    projection runs the regular-expression split once per line."""
    if mode == "lower":
        return F.filter(parts, lambda t: t != F.lit(""))
    return trim_trailing_empty(parts, text)


def tokens(text: Column, mode: str) -> Column:
    """Array of tokens of ``text`` in one of :data:`MODES`."""
    if mode == "lower":
        parts = F.split(F.lower(text), WORD_SEPARATORS, -1)
        return F.filter(parts, lambda t: t != F.lit(""))
    if mode == "keep_case":
        # Separators are split off in whole runs, so a token behind the first is empty only at the end of the line.
        # The split stands here once: Spark would run it again for every further use.
        words = F.filter(F.split(text, WORD_SEPARATORS, -1), lambda t, i: (t != F.lit("")) | (i == 0))
        return F.when(text.rlike(SEPARATORS_ONLY), F.array().cast("array<string>")).otherwise(words)
    if mode == "comma":
        return split_trimmed(text, COMMA)
    raise ValueError(f"unknown tokenizing mode {mode!r}; expected one of {MODES}")
