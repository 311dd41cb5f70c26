import re
from collections import Counter

import numpy as np
import pytest

from tests.brute_force import read_rows
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, assign_fold, prose
from yearling.llm import queries
from yearling.llm.arrays import GOLDEN_GAMMA
from yearling.llm.language import fit_language_profiles, identify_language
from yearling.sources.frames import create_small_df

# Synthetic languages for testing.
LANGUAGES = {
    "aa": "ka lo mi ren".split(),
    "bb": "ö sch ka ütz".split(),
    "cc": "ла ми до ре".split(),
}
TRAINING_ROWS = [
    (lang, prose(60, n, syllables))
    for lang, syllables in LANGUAGES.items()
    for n in range(9)
]


def ngram_hash(ngram: str) -> int:
    value = 0
    for character in ngram:
        value = (value + ord(character)) * int(GOLDEN_GAMMA) % 2**64
    return value >> 32


def build_ngram_profile(texts: list[str], size: int) -> dict[str, int]:
    padded = [
        f" {word} " for text in texts for word in re.findall(r"[^\W\d_]+", text.lower())
    ]
    ngrams = (
        w[i : i + n]
        for w in padded
        for n in (1, 2, 3, 4)
        for i in range(len(w) - n + 1)
    )
    counts = Counter(ngrams)
    del counts[" "]
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], ngram_hash(ngram)))
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def fit(spark, rows, size: int = 150):
    return fit_language_profiles(
        create_small_df(spark, rows, "lang string, text string").repartition(3), size
    )


def test_distances_match_brute_force(spark):
    reference_profiles = {
        lang: build_ngram_profile(
            [t for label, t in TRAINING_ROWS if label == lang], 150
        )
        for lang in LANGUAGES
    }
    texts = [
        prose(n, 100 + n, syllables)
        for syllables in LANGUAGES.values()
        for n in (1, 4, 70)
    ]
    texts += ["KA, lo-mi 7 Ö!", "ka"]
    expected = []
    for doc_id, text in enumerate(texts):
        doc_profile = build_ngram_profile([text], 40)
        distance, lang = min(
            (
                sum(
                    abs(ranks[g] - rank) if g in ranks else 150
                    for g, rank in doc_profile.items()
                ),
                lang,
            )
            for lang, ranks in reference_profiles.items()
        )
        expected.append((doc_id, text, lang, 1 - distance / (150 * len(doc_profile))))
    profiles = fit(spark, [*TRAINING_ROWS, (None, "ignored"), ("aa", None)])
    assert_rows(
        identify_language(documents(spark, enumerate(texts), 1), profiles, 40), expected
    )


def test_long_document_is_classified_on_full_text(spark):
    text = f"{prose(3_000, 0, LANGUAGES['aa'])} {prose(90_000, 1, LANGUAGES['cc'])}"
    assert (
        identify_language(
            documents(spark, [(0, text)]), fit(spark, TRAINING_ROWS)
        ).first()[2]
        == "cc"
    )


def test_only_texts_without_letters_are_undetermined(spark):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    for row in identify_language(docs, fit(spark, TRAINING_ROWS)).collect():
        has_letters = any(map(str.isalpha, row.text or ""))
        assert row.language in (LANGUAGES if has_letters else ["und"])
        assert 0 <= row.language_score <= has_letters


@pytest.mark.parametrize(
    "rows, expected", [([], "und"), ([("b", "ka"), ("a", "ka")], "a")]
)
def test_handles_empty_training_set_and_ties(spark, rows, expected):
    assert (
        identify_language(documents(spark, [(0, "ka")]), fit(spark, rows)).first()[2]
        == expected
    )


def test_held_out_accuracy(spark, medium_tables):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(medium_tables, "documents")
    }
    rows = queries.document_languages(spark, medium_tables).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 4) == 2) for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
