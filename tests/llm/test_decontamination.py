import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shadowsift.llm.decontamination import (
    align_smith_waterman,
    drop_contaminated,
    find_contamination,
)
from shadowsift.sources.local import create_local_df
from tests.llm.brute_force import alignment_score
from tests.llm.corpora import make_documents_df, prose, add_clashing_columns
from tests.support import assert_rows_equal

QUESTION = prose(40, "question")
ESSAY = prose(1000, "essay")
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, ESSAY),
    (3, "ba de"),
    (4, None),
    (5, ""),
    (None, prose(8, "anonymous")),
]


def perturb_text(text):
    """Apply a substitution, deletion or insertion at every fifth word."""
    words = text.split()
    for i in range(3, len(words) - 2, 5):
        words[i] = ["other", "", f"{words[i]} more"][i % 3]
    return " ".join(words)


TEXTS = {
    1: f"Ñandú… {QUESTION} {prose(50, 1)}",
    2: QUESTION.upper().replace(" ", ",\n"),
    3: f"{prose(50, 3)} {perturb_text(QUESTION)} {prose(50, -3)}",
    4: f"{prose(200_000, 4)} {' '.join(ESSAY.split()[120:140])}",
    5: prose(8, "anonymous"),
    6: " ".join(QUESTION.split()[:6]),
    7: " ".join(QUESTION.split()[6:14]),
    8: " ".join(sorted(QUESTION.split())),
    9: None,
    10: "",
    11: "ba de",
}


def make_benchmark_df(spark, rows=BENCHMARK_ITEMS):
    return add_clashing_columns(
        create_local_df(spark, rows, "item_id bigint, text string")
    )


@pytest.mark.parametrize("block_bytes", [3000, 8 << 20])
def test_finds_exact_fuzzy_and_partial_matches_without_false_positives(
    spark, block_bytes
):
    docs_df = make_documents_df(
        spark, [*TEXTS.items(), (1, TEXTS[1]), (None, QUESTION)]
    ).coalesce(1)
    matches = sorted(
        find_contamination(
            docs_df, make_benchmark_df(spark), block_bytes=block_bytes
        ).collect()
    )
    assert [match[:2] for match in matches] == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 2),
        (5, None),
    ]
    assert TEXTS[1][matches[0].start : matches[0].end] == QUESTION
    assert matches[0].similarity == matches[1].similarity == 1
    assert matches[2].score == alignment_score(QUESTION.split(), TEXTS[3].split())


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = make_documents_df(spark, [*TEXTS.items(), (11, TEXTS[11])])
    assert_rows_equal(
        drop_contaminated(docs_df, make_benchmark_df(spark)),
        docs_df.where("doc_id > 5"),
    )
    assert_rows_equal(drop_contaminated(docs_df, make_benchmark_df(spark, [])), docs_df)


@given(*[st.lists(st.integers(0, 3), min_size=1, max_size=25)] * 2)
def test_smith_waterman_matches_reference_implementation(pattern, window):
    (score,), (start,), (end,) = align_smith_waterman(
        np.array([pattern]), np.array([window])
    )
    assert (
        score
        == alignment_score(pattern, window)
        == alignment_score(pattern, window[start:end])
    )
