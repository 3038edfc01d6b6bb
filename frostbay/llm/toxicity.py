"""Toxicity scoring with a weighted lexicon, either handwritten or learned.

Each text is normalized (folded) so that homoglyphs and digits cannot obfuscate words, then matched
against all entries in one pass. Matches inside an exception phrase are dropped. The rest are
weighted and divided by the text length, so an isolated match in a long text has little effect.
Scoring takes one scan and no shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    concat,
    count_if,
    explode,
    least,
    length,
    lit,
    make_valid_utf8,
    size,
    split,
    substring,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from frostbay.llm.folding import fold
from frostbay.llm.lexicon import (
    PADDING_WORDS,
    STEM_WILDCARD,
    Lexicon,
    Matcher,
    per_hundred_words,
)
from frostbay.llm.lexicon_weights import TrainingData, fit_weights, logistic
from frostbay.llm.ragged import RaggedArray
from frostbay.llm.relations import text_or_empty, with_struct_fields
from frostbay.llm.tasks import (
    ship_package,
    sliced_udf,
    slice_by_bytes,
    use_small_arrow_batches,
)
from frostbay.workspace import materialize

_STEM_LETTERS = range(3, 13)
# A word or stem is a candidate if its rate is this many times higher in toxic examples than others.
_MIN_LIFT = 4
# When computing lift, cap a word's rate in each example at this many occurrences per hundred words.
_MAX_RATE = 3.0
# A phrase becomes an exception if it is in this many non-toxic examples and almost no toxic ones.
_MIN_EXCEPTION_EXAMPLES = 5
_MAX_EXCEPTION_TOXIC_SHARE = 0.05


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 for each full `text`, and per-entry counts in `matches`.

    A null, empty or wordless text has no matches. Any text without matches is scored from the
    lexicon's bias alone. No other column affects the result.
    """
    entries = list(lexicon.weights)
    weights = list(lexicon.weights.values())

    def score_text(matcher: Matcher, text: str) -> tuple[float, list[tuple[str, int]]]:
        folded = fold(text)
        counts = sorted(
            Counter(match.entry for match in matcher.matches(folded)).items()
        )
        weighted_sum = sum(weights[entry] * count for entry, count in counts)
        score = logistic(lexicon.bias + weighted_sum * per_hundred_words(folded))
        return score, [(entries[entry], count) for entry, count in counts]

    return_type = "struct<score: double, matches: map<string, long>>"
    score_udf = _matching_udf(
        documents.sparkSession, entries, lexicon.exceptions, score_text, return_type
    )
    return with_struct_fields(documents, score_udf(_valid_text()))


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    exceptions: Sequence[str] = (),
) -> Lexicon:
    """Learn entries, weights and additional `exceptions` from the `toxic` flags in `labels`.

    At most `max_examples` labelled documents are sampled by a hash of their id; the lexicon size is
    unbounded. Null ids and labels are ignored. Texts that are identical after folding are
    deduplicated into one example, which is toxic if any of them is. Unless both classes are present,
    the lexicon has no entries and every text scores the smoothed fraction of toxic examples.
    """
    with use_small_arrow_batches(documents.sparkSession):
        examples = materialize(_sample_examples(documents, labels, max_examples))
        example_labels = (
            examples.select("example", "toxic").toArrow().sort_by("example")
        )
        is_toxic = np.asarray(example_labels["toxic"], bool)
        entries = _find_candidate_terms(
            examples, int(is_toxic.sum()), int((~is_toxic).sum())
        )
        learned_exceptions = _find_non_toxic_phrases(examples, entries)
        match_rates = _compute_match_rates(
            examples, entries, [*exceptions, *learned_exceptions]
        )

    lengths = np.bincount(match_rates["entry"].to_numpy(), minlength=len(entries))
    example_indices = np.searchsorted(
        example_labels["example"].to_numpy(), match_rates["example"].to_numpy()
    )
    columns = [
        RaggedArray.of_lengths(values, lengths)
        for values in (example_indices, match_rates["rate"].to_numpy())
    ]
    weights, bias = fit_weights(entries, TrainingData(is_toxic, *columns))
    matcher = Matcher(weights)
    required_exceptions = [
        phrase for phrase in learned_exceptions if matcher.matches(fold(phrase))
    ]
    return Lexicon(weights, (*exceptions, *required_exceptions), bias)


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _matching_udf(
    spark: SparkSession,
    entries: Sequence[str],
    exceptions: Sequence[str],
    func: Callable[[Matcher, str], object],
    return_type: str,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to each text, building the matcher once per task."""
    ship_package(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(entries, exceptions)
        for texts in (
            batch[row_slice] for batch in batches for row_slice in slice_by_bytes(batch)
        ):
            yield pa.array(
                [func(matcher, text) for text in texts.to_pylist()], arrow_type
            )

    # Mark as nondeterministic, or Spark would re-evaluate the UDF for every filter on its result.
    return arrow_udf(process_slices, return_type).asNondeterministic()


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled examples. Ids are sampled first, so only the selected texts are shuffled."""
    sample = (
        labels.where("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    fold_udf = sliced_udf(
        documents.sparkSession,
        lambda texts: pa.array(map(fold, texts.to_pylist())),
        "string",
    )
    return (
        documents.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select("toxic", fold_udf(_valid_text()).alias("folded"))
        .groupBy(xxhash64("folded").alias("example"))
        .agg(F.max("toxic").alias("toxic"), F.max("folded").alias("folded"))
    )


def _find_candidate_terms(
    examples: DataFrame, n_toxic: int, n_non_toxic: int
) -> list[str]:
    """Return high-lift words and stems found in at least two toxic examples, longest first."""
    tokenized = examples.withColumn("words", split(trim("folded"), " "))
    rate_per_occurrence = (100 / (size("words") + PADDING_WORDS)).alias("share")
    word_rates = (
        tokenized.select(
            "example", "toxic", rate_per_occurrence, explode("words").alias("entry")
        )
        .groupBy("example", "toxic", "entry")
        .agg(least(F.sum("share"), lit(_MAX_RATE)).alias("rate"))
        .selectExpr(
            "entry",
            "if(toxic, rate, 0) AS toxic_rate",
            "if(toxic, 0, rate) AS harmless_rate",
            *[f"if(toxic, example, NULL) AS {name}" for name in ("first", "last")],
        )
    )
    aggs = [F.sum(name).alias(name) for name in ("toxic_rate", "harmless_rate")]
    aggs += [F.min("first").alias("first"), F.max("last").alias("last")]
    stems = [
        when(length("entry") >= n, concat(substring("entry", 1, n), lit(STEM_WILDCARD)))
        for n in _STEM_LETTERS
    ]
    candidates = (
        word_rates.groupBy("entry")
        .agg(*aggs)
        .withColumn("entry", explode(array("entry", *stems)))
        .where("entry != ''")
        .groupBy("entry")
        .agg(*aggs)
        .where("first != last")
        .where(
            col("toxic_rate") * n_non_toxic
            >= _MIN_LIFT * col("harmless_rate") * n_toxic
        )
    )
    entries = (
        candidates.select("entry").toArrow()["entry"].to_pylist() if n_non_toxic else []
    )
    return sorted(entries, key=lambda entry: (-len(entry), entry))


def _find_non_toxic_phrases(examples: DataFrame, entries: Sequence[str]) -> list[str]:
    """Return the whole words and bigrams around matches that indicate a non-toxic example."""

    def extract_contexts(matcher: Matcher, folded: str) -> list[str]:
        phrases = set()
        for _, start, match_end in matcher.matches(folded):
            end = folded.find(" ", match_end)
            prev_space = folded.rfind(" ", 0, start - 1)
            next_space = folded.find(" ", end + 1)
            phrases |= {
                folded[start:end],
                folded[prev_space + 1 : end].strip(),
                folded[start:next_space],
            }
        return list(phrases)

    contexts_udf = _matching_udf(
        examples.sparkSession, entries, (), extract_contexts, "array<string>"
    )
    non_toxic_phrases = (
        examples.select("toxic", explode(contexts_udf("folded")).alias("phrase"))
        .groupBy("phrase")
        .agg(count_if("toxic").alias("toxic"), F.count("*").alias("uses"))
        .where(col("uses") - col("toxic") >= _MIN_EXCEPTION_EXAMPLES)
        .where(col("toxic") <= _MAX_EXCEPTION_TOXIC_SHARE * col("uses"))
    )
    return sorted(non_toxic_phrases.select("phrase").toArrow()["phrase"].to_pylist())


def _compute_match_rates(
    examples: DataFrame, entries: Sequence[str], exceptions: Sequence[str]
) -> pa.Table:
    """Return matches per hundred words for each `entry` and `example`, sorted by those columns."""

    def compute_rates(matcher: Matcher, folded: str) -> list[tuple[int, float]]:
        counts = Counter(match.entry for match in matcher.matches(folded))
        rate_per_occurrence = per_hundred_words(folded)
        return [(entry, count * rate_per_occurrence) for entry, count in counts.items()]

    rates_udf = _matching_udf(
        examples.sparkSession, entries, exceptions, compute_rates, "map<int, double>"
    )
    match_rates = examples.select(
        "example", explode(rates_udf("folded")).alias("entry", "rate")
    )
    return match_rates.toArrow().sort_by(
        [("entry", "ascending"), ("example", "ascending")]
    )
