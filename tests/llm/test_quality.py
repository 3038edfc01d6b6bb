"""Test text metrics against a pure-Python reference and learned rules against held-out labels."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import col

from frostbay.llm import queries
from frostbay.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from frostbay.llm.quality import (
    QualityRules,
    drop_rejected,
    apply_quality_rules,
    learn_quality_rules,
)
from frostbay.llm.tables import SCHEMAS, read_table
from tests.comparing import rows_of
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    sort_rows,
    get_physical_plan,
    generate_text,
    sample_rows,
    with_edge_case_rows,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = r"[^ \t\n\v\f\r]+"


def base_counts(text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len({*lines}),
        n_repeat_words,
        failed,
    )


def test_counts_match_reference_on_edge_cases(spark):
    repeated_phrase = generate_text("chorus", 15)
    texts = [
        generate_text(0, 19),
        generate_text(0, 20),
        *[
            f"{repeated_phrase} {generate_text(1, n)} {repeated_phrase}"
            for n in (70, 69)
        ],
    ]
    texts += [
        "la " * 8,
        "la " * 9,
        "a\n \n \na\na \nb\r\nb\n#*$%&|<>",
        generate_text("long", 100_000) * 2,
    ]
    rows = with_edge_case_rows(texts)
    result_df = apply_quality_rules(make_documents_df(spark, rows), QualityRules())
    assert rows_of(result_df, "doc_id", *BASE_COLUMNS) == sort_rows(
        (doc_id, *base_counts(text)) for doc_id, text in rows
    )
    assert [base_counts(text)[-1] for text in texts[:4]] == [True, False, False, True]
    assert result_df.where("kept = base_failed OR digest != 'extra'").isEmpty()


def test_sample_corpus_counts_match_reference_without_udfs_or_shuffles(
    spark, sample_dir
):
    result_df = queries.quality_verdicts(spark, sample_dir)
    rows = sample_rows(sample_dir, "documents", "doc_id", "text")
    assert rows_of(result_df, "doc_id", *BASE_COLUMNS) == sort_rows(
        (doc_id, *base_counts(text)) for doc_id, text in rows
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))


def test_learned_rules_predict_held_out_labels(spark, sample_root):
    corpus_df = read_table(spark, sample_root / "sf0.1", "documents")
    labels_df = read_table(spark, sample_root / "sf0.1", "labels")
    rules = learn_quality_rules(
        corpus_df, labels_df.where("doc_id % 3 > 0"), max_examples=1500
    )
    held_out_df = corpus_df.join(
        labels_df.where("doc_id % 3 = 0").toDF("doc_id", "good", "bad"), "doc_id"
    )
    predictions_df = apply_quality_rules(held_out_df, rules).where("NOT base_failed")
    accuracy, toxic_recall, toxic_false_positive_rate = predictions_df.selectExpr(
        "avg(int(kept = (good = 1)))",
        "avg(int(toxic)) FILTER (WHERE bad = 1)",
        "avg(int(toxic)) FILTER (WHERE bad = 0)",
    ).first()
    assert accuracy >= 0.99
    assert toxic_recall >= 0.8 and toxic_false_positive_rate <= 0.005
    assert len(rules.poor.rules) <= 5


def test_sequential_covering_learns_conjunction_and_second_rule_from_noisy_labels():
    rng = np.random.default_rng(1)
    features = {name: rng.random(6000) for name in "abcd"}
    true_labels = (features["a"] > 0.6) & (features["b"] <= 0.5) | (features["c"] > 0.9)
    model = learn_decision_list(features, true_labels ^ (rng.random(6000) < 0.03))
    predicted = np.any([rule.holds(features) for rule in model.rules], axis=0)
    assert (predicted == true_labels).mean() > 0.99
    assert sum(len(rule.conditions) for rule in model.rules) <= 20


def test_first_match_returns_name_of_first_matching_rule(spark):
    narrow_rule = Rule((Condition("x", True, 1.0), Condition("x", False, 2.0)))
    rules = DecisionList((narrow_rule, Rule((Condition("x", True, 0.0),))))
    matches_df = spark.range(4).select(
        "id", rules.first_match({"x": col("id")}).alias("rule")
    )
    assert rows_of(matches_df, "*") == [
        (0, None),
        (1, "x > 0"),
        (2, "x > 1 AND x <= 2"),
        (3, "x > 0"),
    ]


def test_learns_from_dirty_labels_and_drops_rejected_rows(spark):
    # Synthetic data: uppercase text represents low quality, and an invented word represents an insult.
    transforms = [
        lambda text: text,
        lambda text: text,
        str.upper,
        lambda text: f"{text} Grumblewort!",
    ]
    rows = [(n, transforms[n % 4](generate_text(n, 60))) for n in range(120)]
    labels = [(n, int(n % 4 != 2), int(n % 4 == 3)) for n in range(80)]
    labels += [
        (None, 0, 1),
        (2, 1, 0),
        labels[0],
        (100, None, None),
        (999, 0, 1),
        (200, 1, 0),
    ]
    corpus_df = make_documents_df(
        spark, [*rows, rows[0], (None, rows[1][1]), (200, None)]
    )
    rules = learn_quality_rules(corpus_df, make_df(spark, SCHEMAS["labels"], labels))
    filtered_df = drop_rejected(corpus_df, rules)
    assert rules.lexicon == ("grumblewort",)
    assert filtered_df.columns == corpus_df.columns
    assert rows_of(filtered_df, "doc_id", "kept") == sort_rows(
        (n, "extra") for n in [None, 0, *[n for n in range(120) if n % 4 < 2]]
    )


def test_empty_labels_or_documents_return_default_rules(spark):
    empty_labels_df, single_label_df = (
        make_df(spark, SCHEMAS["labels"], rows) for rows in ([], [(1, 0, 1)])
    )
    assert (
        learn_quality_rules(
            make_documents_df(spark, [(1, generate_text(1, 30))]), empty_labels_df
        )
        == QualityRules()
    )
    assert (
        learn_quality_rules(make_documents_df(spark, []), single_label_df)
        == QualityRules()
    )
    assert (
        apply_quality_rules(make_documents_df(spark, []), QualityRules()).collect()
        == []
    )
