"""Test text normalization, lexicon matching and training. All insults are invented words."""

from __future__ import annotations

import itertools
import math
import random
import zlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from frostbay.llm import queries
from frostbay.llm.folding import AMBIGUOUS_STROKE, fold
from frostbay.llm.lexicon import Lexicon, Matcher
from frostbay.llm.tables import SCHEMAS, read_table
from frostbay.llm.toxicity import learn_lexicon, score_toxicity
from tests.comparing import rows_of
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    sort_rows,
    generate_text,
    with_edge_case_rows,
)

LABELS_SCHEMA = "doc_id long, toxic long"
MANUAL_LEXICON = Lexicon(
    {"grotbeast": 3.0, "snarf*": 1.5, "mud face": 2.0},
    ("grotbeast soup", "snarfle*"),
    bias=-3.0,
)


def find_match_spans(entry: str, words: list[str]) -> list[tuple]:
    """Return (first word index, (last word index, matched length in last word)) for each match."""
    *leading, last = entry.rstrip("*").split()
    return [
        (start, (end, len(last)))
        for start, end in enumerate(range(len(leading), len(words)))
        if words[start:end] == leading
        and (words[end].startswith(last) if entry.endswith("*") else words[end] == last)
    ]


def brute_force_match_counts(
    entries: list[str], exceptions: list[str], words: list[str]
) -> Counter:
    exception_spans = [
        span for phrase in exceptions for span in find_match_spans(phrase, words)
    ]
    return Counter(
        entry
        for entry in entries
        for start, end in find_match_spans(entry, words)
        if not any(low <= start and end <= high for low, high in exception_spans)
    )


@pytest.mark.parametrize(
    "text, folded",
    [
        ("", " "),
        ("?! \n", " "),
        ("Gr0tb3457, GROTBE@$T", " grotbeast grotbeast "),
        ("grotbeast!!you, mud@$ $@face", " grotbeast you mud face "),
        ("g\u0337r\u0337ot\u0336beast\u0332", " grotbeast "),
        ("किताब 한글 й", " किताब 한글 й "),
        ("grоtbеаst ｇｒｏｔ𝐛east grot​be\xadast", " grotbeast grotbeast grotbeast "),
        ("grotbe@st! $$$grotbeast$ @grotbeast", " grotbeast grotbeast grotbeast "),
        ("in 2015, 455 of 4s5", " in 2015 455 of ass "),
        ("École 汉字😀x", " école 汉字 x "),
    ],
)
def test_fold_normalizes_obfuscated_text_and_preserves_numbers(text, folded):
    assert fold(text) == folded


@given(st.text("ail1|!@$ 0é\u0336\u200b.іӏ"))
def test_fold_is_idempotent(text):
    assert fold(fold(text)) == fold(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("g1imp gl1mp g11mp g||mp", ["glimp"] * 4),
        ("giimp gllmp 111", []),
        ("sna1l snai1 sna11", ["snail", "snall", "snail", "snail", "snall"]),
        ("g11mp o11, gl1mp", ["glimp"]),
    ],
)
def test_ambiguous_character_matches_i_or_l_in_entries_and_exceptions(text, expected):
    entries = ["glimp", "snail", "snall", "ill"]
    matches = Matcher(entries, ["glimp oil"]).matches(fold(text))
    assert [entries[match.entry] for match in matches] == expected


@given(
    st.lists(st.from_regex("a[ail]{1,3}", fullmatch=True), unique=True),
    st.from_regex("a[ail1]{1,3}", fullmatch=True),
)
def test_ambiguous_word_matches_entries_for_all_expansions(entries, word):
    expansions = itertools.product(
        *["il" if char == AMBIGUOUS_STROKE else char for char in fold(word).strip()]
    )
    matched_entries = [
        entries[match.entry] for match in Matcher(entries).matches(fold(word))
    ]
    assert sorted(matched_entries) == sorted({*map("".join, expansions)} & {*entries})


PHRASES = st.lists(
    st.from_regex(r"[ab]{1,2}( [ab]{1,2}){0,2}\*?", fullmatch=True), unique=True
)


@given(
    PHRASES, PHRASES, st.lists(st.from_regex("[ab]{1,3}", fullmatch=True), max_size=30)
)
def test_automaton_matches_brute_force(entries, exceptions, words):
    matches = Matcher(entries, exceptions).matches(fold(" ".join(words)))
    assert Counter(
        entries[match.entry] for match in matches
    ) == brute_force_match_counts(entries, exceptions, words)


def test_scores_use_match_weights_per_hundred_words_of_full_text(spark):
    texts = [
        "You GR0TBEAST!",
        "grotbeast soup, snarfles and a mud, face",
        "unsnarf snarfing " * 9,
    ]
    rows = with_edge_case_rows([*texts, f"{generate_text('long', 200_000)} grotbeast"])
    expected = []
    for doc_id, text in rows:
        words = fold(text or "").split()
        counts = brute_force_match_counts(
            list(MANUAL_LEXICON.weights), MANUAL_LEXICON.exceptions, words
        )
        weighted_sum = sum(
            MANUAL_LEXICON.weights[entry] * count for entry, count in counts.items()
        )
        log_odds = -3 + 100 * weighted_sum / (len(words) + 50)
        expected.append(
            (doc_id, counts.total(), round(1 / (1 + math.exp(-log_odds)), 9), "extra")
        )

    scored_df = score_toxicity(
        make_documents_df(spark, rows).selectExpr("*", "'old' AS score"), MANUAL_LEXICON
    )
    match_count_expr = (
        "aggregate(map_values(matches), 0L, (total, count) -> total + count)"
    )
    assert rows_of(
        scored_df, "doc_id", match_count_expr, "round(score, 9)", "digest"
    ) == sort_rows(expected)
    assert [row[1] for row in expected[:4]] == [1, 1, 9, 1]


def test_learned_stems_weights_and_exceptions_generalize_to_unseen_texts(spark):
    def make_text(n: int, obfuscate: bool = False) -> str:
        rng = random.Random(n)
        words = generate_text(n, 20 + n % 200).split()
        insults = ["grotbeast", f"snarf{generate_text(-n, 1)}"]
        injected_terms = {0: insults, 1: ["grotbeast soup"]}.get(n % 7, ["soup"])
        for _ in range(1 if n % 7 else 2 + len(words) // 40):
            words.insert(rng.randrange(len(words)), rng.choice(injected_terms))
        return " ".join(words).replace("rotb", "Rо7b" if obfuscate else "rotb")

    rows = [(n, make_text(n, obfuscate=n >= 700)) for n in range(1050)]
    labels = [(n, int(n % 7 == 0)) for n in range(700)] + [(None, 1), (1, None)]
    lexicon = learn_lexicon(
        make_documents_df(spark, rows),
        make_df(spark, LABELS_SCHEMA, labels),
        max_examples=600,
    )
    assert sorted(lexicon.weights) == ["grotbeast*", "snarf*"]
    assert lexicon.exceptions == ("grotbeast soup",)
    flagged_df = score_toxicity(make_documents_df(spark, rows[700:]), lexicon).where(
        "score >= 0.7"
    )
    assert rows_of(flagged_df, "doc_id") == [(n,) for n in range(700, 1050, 7)]


@pytest.mark.parametrize(
    "flags, score", [([], 0.5), ([0, 0, 0], 0.2), ([1, 1, 1], 0.8)]
)
def test_single_class_or_empty_labels_yield_smoothed_prior(spark, flags, score):
    corpus_df = make_documents_df(
        spark, [(0, None), (1, "one word"), (2, "other word"), (3, "")]
    )
    lexicon = learn_lexicon(corpus_df, make_df(spark, LABELS_SCHEMA, enumerate(flags)))
    assert (
        rows_of(score_toxicity(corpus_df, lexicon), "round(score, 4)") == [(score,)] * 4
    )
    assert score_toxicity(corpus_df.limit(0), lexicon).collect() == []


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, f"{generate_text(n, 30)} {'grotbeast ' * (n % 5 == 0)}", "", "", 0)
        for n in range(200)
    ]
    held_out = [zlib.crc32(str(n).encode()) % 3 == 1 for n in range(200)]
    labels = [(n, 1, int(held_out[n] or n % 5 == 0)) for n in range(200)]
    for name, table_rows in {"documents": rows, "labels": labels}.items():
        make_df(spark, SCHEMAS[name], table_rows).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    scored_df = queries.toxicity_scores(spark, str(tmp_path))
    expected = [(n, held_out[n], int(n % 5 == 0)) for n in range(200)]
    assert rows_of(scored_df, "doc_id", "held_out", "predicted") == expected


def test_held_out_sample_meets_recall_and_false_positive_thresholds(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    labeled_df = scored_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    confusion_matrix = Counter(rows_of(labeled_df, "toxic", "predicted"))
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.005 * confusion_matrix[0, 0]
