"""Tests for the toxicity classifier. The insults and biased labels are synthetic test data."""

import random

import pytest

from shadowsift.llm.toxicity import (
    IDENTITY_TERMS,
    IdentitySwapper,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from shadowsift.sources.local import create_local_df
from tests.llm.corpora import make_documents_df, prose, add_clashing_columns
from tests.support import assert_rows_equal

INSULTS = ["blockhead", "blockheaded", "nitwit", "nitwits", "dunce"]


def make_labels_df(spark, rows):
    return add_clashing_columns(
        create_local_df(spark, rows, "doc_id bigint, toxic int")
    )


def score_texts(spark, model, *texts):
    return [
        score
        for _, score in sorted(
            score_toxicity(
                make_documents_df(spark, dict(enumerate(texts))), model
            ).collect()
        )
    ]


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where identity terms appear only in toxic texts, some with no known insult."""
    rng, texts = random.Random(0), {}
    for doc_id in range(400):
        toxic_suffix = rng.choice(
            [f"{rng.choice(INSULTS)}!"] * 3 + [f"Women are {prose(1, doc_id)}."]
        )
        texts[doc_id] = f"{prose(30, doc_id)}. {toxic_suffix * (doc_id % 4 == 0)}"
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in texts]
    edge_case_rows = [
        (0, texts[0]),
        (400, None),
        (401, ""),
        (402, "unlabelled"),
        (None, "no id"),
    ]
    docs_df = make_documents_df(spark, [*texts.items(), *edge_case_rows])
    return docs_df, make_labels_df(
        spark,
        [*labels, *labels[:9], (400, 0), (401, 0), (402, None), (None, 1), (999, 1)],
    )


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(*biased)


def test_detects_unseen_insults_and_insults_at_end_of_long_text(spark, model):
    long_text = prose(200_000, "long")
    assert (
        min(
            score_texts(
                spark,
                model,
                "What a DUNCE.",
                "sheer nitwittery",
                f"{long_text} blockhead",
            )
        )
        > 0.5
    )
    assert (
        max(
            score_texts(
                spark,
                model,
                None,
                "",
                long_text,
                *(prose(30, f"new {n}") for n in range(50)),
            )
        )
        < 0.5
    )


def test_counterfactual_pairing_removes_identity_term_bias(spark, biased, model):
    neutral_texts = ["Many women work here.", "Many men work here."]
    women_score, men_score = score_texts(
        spark, fit_toxicity(*biased, pairing_strength=0), *neutral_texts
    )
    assert women_score > 0.5 > men_score
    women_score, men_score = score_texts(spark, model, *neutral_texts)
    assert women_score == pytest.approx(men_score, abs=0.02) and women_score < 0.1


def test_model_is_independent_of_partitioning(biased, model):
    refit_model = fit_toxicity(*(df.repartition(3) for df in biased))
    assert (refit_model.features.tolist(), refit_model.weights.tolist()) == (
        model.features.tolist(),
        model.weights.tolist(),
    )


def test_drop_toxic_preserves_clean_rows(spark, model):
    docs_df = make_documents_df(
        spark,
        [(1, "fine"), (1, "fine"), (None, None), (2, "you dunce"), (None, "you dunce")],
    )
    assert_rows_equal(
        drop_toxic(docs_df, model), docs_df.where("NOT text <=> 'you dunce'")
    )


def test_model_fitted_without_labels_predicts_non_toxic(spark, biased):
    model = fit_toxicity(biased[0], make_labels_df(spark, []))
    assert score_texts(spark, model, "dunce", None) == pytest.approx(
        [0.1, 0.1], abs=0.01
    )


def test_swaps_only_whole_word_identity_terms():
    swapped_words = (
        IdentitySwapper(IDENTITY_TERMS).swap("Many Women mention it").split()
    )
    assert swapped_words[1] in ("men", "girls", "boys") and swapped_words[
        :1
    ] + swapped_words[2:] == ["many", "mention", "it"]
