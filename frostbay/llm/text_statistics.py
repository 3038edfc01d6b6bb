"""Text statistics (counts and ratios) computed using only native Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from frostbay.llm.relations import bind_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8


def extract_words(text: Column) -> Column:
    """Extract the words of a text, delimited by ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def extract_terms(text: Column) -> Column:
    """Extract lowercase alphanumeric terms, dropping punctuation."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def build_ngrams(words: Column, n: Column | int) -> Column:
    """Build space-joined word n-grams. `words` must be a column or bound by `bind_once`."""
    starts = sequence(lit(1), size(words) - n + 1)
    ngrams = transform(starts, lambda start: array_join(F.slice(words, start, n), " "))
    return when(size(words) >= n, ngrams).otherwise(array())


def text_counts(text: Column, lexicon: Sequence[str] = ()) -> Column:
    """Return a struct of counts for a non-null text, with `lexicon` matches in `listed_terms`."""

    def build_counts(
        words: Column, terms: Column, lines: Column, distinct_terms: Column
    ) -> Column:
        listed_terms = _filter_listed_terms(distinct_terms, lexicon).alias(
            "listed_terms"
        )
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_digits": regexp_count(text, lit("[0-9]")),
            "term_chars": length(array_join(terms, "")),
            "n_distinct_terms": size(distinct_terms),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()],
            listed_terms,
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parts = array(extract_words(text), extract_terms(text), lines)
    return bind_once(
        parts,
        lambda x: bind_once(
            array_distinct(x[1]), partial(build_counts, x[0], x[1], x[2])
        ),
    )


def shape_statistics() -> dict[str, Column]:
    """Return the metrics available to text structure rules, based on the `text_counts` columns."""
    return {
        "n_words": col("n_words"),
        "mean_word_length": _safe_ratio("word_chars", "n_words"),
        "words_per_line": _safe_ratio("n_words", "n_lines"),
        "symbols_per_word": _safe_ratio("n_symbols", "n_words"),
        "capital_share": _safe_ratio("n_capitals", "word_chars"),
        "digit_share": _safe_ratio("n_digits", "word_chars"),
        "alphanumeric_share": _safe_ratio("term_chars", "word_chars"),
        "distinct_term_share": _safe_ratio("n_distinct_terms", "n_words"),
        "dup_line_share": _safe_ratio("n_dup_lines", "n_lines"),
        "repeat_word_share": _safe_ratio("n_repeat_words", "n_words"),
    }


def lexicon_statistics(high_confidence_terms: Sequence[str]) -> dict[str, Column]:
    """Return the metrics available to lexicon rules.

    A single matched term is treated as noise unless it is in `high_confidence_terms`.
    """
    n_extra_terms = greatest(size("listed_terms") - 1, lit(0))
    return {
        "n_sure_terms": size(
            _filter_listed_terms(col("listed_terms"), high_confidence_terms)
        ),
        "further_listed_terms": n_extra_terms,
        "further_listed_share": n_extra_terms / greatest("n_distinct_terms", lit(1)),
    }


def _filter_listed_terms(terms: Column, lexicon: Sequence[str]) -> Column:
    """Keep the terms in `lexicon`. Spark uses a hash set, so lookups don't depend on its size."""
    return F.filter(terms, lambda term: term.isin(*lexicon))


def _safe_ratio(numerator: str, denominator: str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return coalesce(try_divide(col(numerator), col(denominator)), lit(0.0))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate windows. A hash check skips the sort for most texts."""
    may_repeat = size(array_distinct(_window_hashes(words, REPEAT_WINDOW))) < size(
        words
    )
    indexed_ngrams = transform(
        build_ngrams(words, REPEAT_WINDOW),
        lambda ngram, start: struct(ngram.alias("phrase"), start.alias("start")),
    )
    starts = bind_once(sort_array(indexed_ngrams), _find_duplicate_window_starts)
    return when(may_repeat, bind_once(starts, _count_covered_words)).otherwise(0)


def _window_hashes(words: Column, width: int) -> Column:
    """Hash the `width`-word window at each position by combining the hashes of its two halves."""
    if width == 1:
        return words

    def combine(halves: Column) -> Column:
        second_halves = F.slice(halves, width // 2 + 1, size(halves))
        return zip_with(
            halves, second_halves, lambda first, second: xxhash64(first, second)
        )

    return bind_once(_window_hashes(words, width - width // 2), combine)


def _find_duplicate_window_starts(windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        previous = get(windows, index - 1)
        following = get(windows, index + 1)
        return (window["phrase"] == previous["phrase"]) | (
            window["phrase"] == following["phrase"]
        )

    return sort_array(F.filter(windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count covered words, clipping each window at the next start to avoid double counting."""
    word_counts = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(REPEAT_WINDOW)),
    )
    return aggregate(word_counts, lit(0), lambda total, count: total + count)
