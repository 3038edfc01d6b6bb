"""Interpretable quality rules learned from labelled documents.

Fixed base rules reject texts that are too short or too repetitive. For the rest, one decision list
is learned from the `quality` labels and one from the `toxic` labels. Statistics and rules are
Spark expressions, so classifying a corpus takes one scan with no shuffle or Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    row_number,
    struct,
    xxhash64,
)

from frostbay.llm.decision_list import DecisionList, learn_decision_list
from frostbay.llm.relations import text_or_empty, with_struct_fields
from frostbay.llm.text_statistics import (
    lexicon_statistics,
    shape_statistics,
    extract_terms,
    text_counts,
)
from frostbay.workspace import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Minimum support (toxic documents containing the term) and precision for a lexicon term.
_MIN_TERM_DOCUMENTS = 5
_MIN_TERM_PRECISION = 0.8
# A term is high-confidence if it appears in at least this many documents, all of them toxic.
_HIGH_CONFIDENCE_TERM_DOCUMENTS = 10
# Minimum rule precision per label. Every lexicon term already meets the term precision threshold
# on the training examples, so rules based on those terms need a clearly higher one.
_MIN_RULE_PRECISION = {"poor": 0.8, "toxic": 0.95}


@dataclass(frozen=True)
class QualityRules:
    """Learned quality and toxicity rules. The toxicity rules count terms from `lexicon`."""

    poor: DecisionList = DecisionList()
    toxic: DecisionList = DecisionList()
    lexicon: tuple[str, ...] = ()
    sure_terms: tuple[str, ...] = ()


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    terms_per_doc: int | None = 8,
) -> QualityRules:
    """Learn rules from at most `max_examples` labelled documents, sampled by id hash.

    The lexicon size is unbounded. Each toxic example contributes its top `terms_per_doc` candidate
    terms by support, so a heavily duplicated example cannot add all its rare words. Pass None to
    include every candidate. Null ids and null labels are ignored. Conflicting labels resolve to the
    worst one, and duplicate ids to the lexicographically greatest text. A decision list without
    both positive and negative labels stays empty and flags nothing.
    """
    examples = materialize(_sample_labelled_documents(documents, labels, max_examples))
    lexicon, high_confidence_terms = _learn_lexicon(examples, terms_per_doc)
    statistics = {**shape_statistics(), **lexicon_statistics(high_confidence_terms)}
    rows = sorted(
        _with_text_counts(examples, lexicon)
        .select(
            "doc_id",
            "poor",
            "toxic",
            *[expr.alias(name) for name, expr in statistics.items()],
        )
        .where(~_fails_base_rules())
        .collect(),
        key=lambda row: row["doc_id"],
    )
    return QualityRules(
        poor=_learn(rows, "poor", list(shape_statistics())),
        toxic=_learn(rows, "toxic", list(lexicon_statistics(high_confidence_terms))),
        lexicon=lexicon,
        sure_terms=high_confidence_terms,
    )


def apply_quality_rules(documents: DataFrame, rules: QualityRules) -> DataFrame:
    """Add the `text_counts` columns, computed over the full `text`, and the rule results.

    `base_failed` is true if a base rule rejects the text, `rule` is the first matching learned
    quality rule, and `kept` is true if neither applies. `toxic` is evaluated separately by the
    toxicity rules, since toxic text may be well formed. A null or empty text has counts of 0 and
    fails the base rules. Document ids are not used.
    """
    rule = rules.poor.first_match(shape_statistics())
    return _with_text_counts(documents, rules.lexicon).withColumns(
        {
            "base_failed": _fails_base_rules(),
            "kept": ~_fails_base_rules() & rule.isNull(),
            "rule": rule,
            "toxic": rules.toxic.first_match(
                lexicon_statistics(rules.sure_terms)
            ).isNotNull(),
        }
    )


def drop_rejected(documents: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the rows that pass the base, quality and toxicity rules, unchanged."""
    nested_df = documents.select("text", struct("*").alias("document"))
    return (
        apply_quality_rules(nested_df, rules)
        .where("kept AND NOT toxic")
        .select("document.*")
    )


def _with_text_counts(documents: DataFrame, lexicon: Sequence[str]) -> DataFrame:
    """Add text counts through a generator so that filter pushdown cannot recompute them."""
    return with_struct_fields(
        documents, explode(array(text_counts(text_or_empty(), lexicon)))
    )


def _fails_base_rules() -> Column:
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled ids before joining their texts, so only sampled texts are shuffled."""
    sample = (
        labels.groupBy("doc_id")
        .agg(
            (F.min("quality") == 0).alias("poor"), (F.max("toxic") == 1).alias("toxic")
        )
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        documents.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .groupBy("doc_id", "poor", "toxic")
        .agg(F.max("text").alias("text"))
    )


def _learn_lexicon(
    examples: DataFrame, terms_per_doc: int | None
) -> list[tuple[str, ...]]:
    """Return the toxicity lexicon and its high-confidence subset."""
    term = explode(array_distinct(extract_terms(text_or_empty()))).alias("term")
    doc_terms = examples.where("toxic IS NOT NULL").select("doc_id", "toxic", term)
    candidates = (
        doc_terms.groupBy("term")
        .agg(count_if("toxic").alias("support"), count("*").alias("uses"))
        .where(col("support") >= _MIN_TERM_DOCUMENTS)
        .where(col("support") >= _MIN_TERM_PRECISION * col("uses"))
    )
    if terms_per_doc is not None:
        support_window = Window.partitionBy("doc_id").orderBy(desc("support"), "term")
        term_rank = row_number().over(support_window)
        ranked = (
            doc_terms.where("toxic")
            .join(candidates, "term")
            .withColumn("choice", term_rank)
        )
        candidates = ranked.where(col("choice") <= terms_per_doc)
    is_high_confidence = (col("support") >= _HIGH_CONFIDENCE_TERM_DOCUMENTS) & (
        col("support") == col("uses")
    )
    selected = sorted(
        candidates.select("term", is_high_confidence).distinct().collect()
    )
    return [
        tuple(term for term, _ in selected),
        tuple(term for term, high_confidence in selected if high_confidence),
    ]


def _learn(
    rows: Sequence[Row], label: str, feature_names: Sequence[str]
) -> DecisionList:
    labelled = [row for row in rows if row[label] is not None]
    features = {
        name: np.array([row[name] for row in labelled], float) for name in feature_names
    }
    targets = np.array([row[label] for row in labelled], bool)
    return learn_decision_list(features, targets, _MIN_RULE_PRECISION[label])
