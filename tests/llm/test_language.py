"""Test language identification on synthetic languages with overlapping alphabets."""

import pytest

from siltgate.llm.language import (
    filter_by_language_score,
    predict_language,
    fit_language_model,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import bag

ALPHABETS = {
    "aa": "aeioubcdfg",
    "bb": "aeiouklmnp",
    "cc": "aeiobcrstv",
    "dd": "жзиклмно",
}


def generate_language_text(language, seed, num_words):
    return generate_text((language, seed), num_words, ALPHABETS[language])


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"aa": 200, "bb": 30, "cc": 30, "dd": 5}
    rows = [
        (n, generate_language_text(lang, n, 80), lang)
        for lang, count in doc_counts.items()
        for n in range(count)
    ]
    edge_cases = [
        (1, None, "aa"),
        (2, "123", "no letters"),
        (3, generate_language_text("bb", 0, 50), None),
    ]
    return fit_language_model(documents(spark, rows + edge_cases, ", lang string"))


def detect_languages(spark, model, texts):
    docs = documents(spark, enumerate(texts))
    return [
        row[1]
        for row in sorted(
            docs.select("doc_id", predict_language(spark, model)).collect()
        )
    ]


def test_identifies_unseen_monolingual_texts(spark, model):
    labels = [language for language in ALPHABETS for _ in range(50)]

    predictions = detect_languages(
        spark,
        model,
        [generate_language_text(lang, -n, 12).upper() for n, lang in enumerate(labels)],
    )

    assert model.languages == list(ALPHABETS)
    assert [row.mixture for row in predictions] == [
        [(language, 1.0)] for language in labels
    ]
    assert all(0.99 < row.score <= 1 for row in predictions)


def test_estimates_mixture_proportions_and_ignores_single_loanword(spark, model):
    mixed_text = " ".join(
        [
            generate_language_text("bb", "x", 120),
            generate_language_text("dd", "x", 60),
            generate_language_text("aa", "x", 20),
        ]
    )

    predictions = detect_languages(
        spark,
        model,
        [
            mixed_text,
            f"{generate_language_text('aa', 'y', 300)} {generate_language_text('dd', 'y', 1)}",
        ],
    )

    assert [component.lang for component in predictions[0].mixture] == [
        "bb",
        "dd",
        "aa",
    ]
    assert [component.share for component in predictions[0].mixture] == pytest.approx(
        [0.6, 0.3, 0.1], abs=0.04
    )
    assert (predictions[0].lang_pred, predictions[0].score) == (
        "bb",
        pytest.approx(0.6, abs=0.04),
    )
    assert predictions[1].mixture == [("aa", 1.0)]


def test_text_without_letters_is_undetermined_and_unknown_script_scores_low(
    spark, model
):
    *no_letters, unknown_script = detect_languages(
        spark, model, [None, "", " \n", "12 + 3 😀 ́", "東京"]
    )

    assert no_letters == [("und", 0.0, [])] * 4
    assert unknown_script.lang_pred in ALPHABETS and unknown_script.score < 0.4


def test_filter_keeps_identified_rows_unchanged(spark, model):
    monolingual_rows = [
        (1, generate_language_text("aa", "z", 30_000)),
        *[(None, generate_language_text("cc", "z", 9))] * 2,
    ]

    filtered = filter_by_language_score(
        documents(spark, monolingual_rows + EDGE_CASE_ROWS[:3]), model
    )

    assert bag(filtered) == bag(documents(spark, monolingual_rows))


def test_filter_with_untrained_model_drops_only_texts_without_letters(
    spark, no_documents
):
    docs = documents(spark, [(1, "12 + 3"), *EDGE_CASE_ROWS])

    filtered = filter_by_language_score(docs, fit_language_model(no_documents))

    assert bag(filtered) == bag(
        documents(spark, [row for row in EDGE_CASE_ROWS[3:] if row[1]])
    )


def test_untrained_model_predicts_undetermined(spark, model, no_documents):
    assert detect_languages(spark, fit_language_model(no_documents), ["some text"]) == [
        ("und", 0.0, [])
    ]
    assert filter_by_language_score(no_documents, model).isEmpty()
