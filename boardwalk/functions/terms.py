"""Term analysis for lexical search: tokens and adjacent-token bigrams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token: a maximal run of two or more Unicode letters, digits or underscores.
TOKEN = r"[\p{L}\p{N}_]{2,}"


def tokens(text: Column, stop_words: Sequence[str] = ()) -> Column:
    """Lower-cased tokens in order, stop words removed (before bigrams form)."""
    toks = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN), 0)
    if stop_words:
        stop = F.array(*[F.lit(w) for w in sorted(set(stop_words))])
        toks = F.filter(toks, lambda t: ~F.array_contains(stop, t))
    return toks


def unigrams_and_bigrams(toks: Column) -> Column:
    """Every token plus every pair of adjacent tokens joined by one space."""
    n = F.greatest(F.size(toks) - 1, F.lit(0))
    firsts = F.slice(toks, 1, n)
    seconds = F.slice(toks, 2, n)
    bigrams = F.zip_with(firsts, seconds, lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(toks, bigrams)


def terms(text: Column, stop_words: Sequence[str] = ()) -> Column:
    return unigrams_and_bigrams(tokens(text, stop_words))
