import numpy as np
import pytest

from cohortspark.llm.quality import QualityModel
from cohortspark.llm.text_statistics import compute_statistics
from tests.llm.support import documents, prose, with_clashing_columns
from tests.support import collect_sorted, table


def junk(seed: int, words: int) -> str:
    """Generate synthetic, deliberately corrupted text."""
    tokens = prose(seed, words).split()
    return ["!! ".join(tokens).upper(), "### ".join(tokens), f"{tokens[0]} " * words][
        seed % 3
    ]


def labels(*rows):
    return with_clashing_columns(
        table("doc_id long, quality int", *rows), ["text", "score"]
    )


EXAMPLES = [
    (doc_id, (prose if doc_id % 4 else junk)(doc_id, 30 + 7 * doc_id))
    for doc_id in range(120)
]
LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(120)]


@pytest.fixture(scope="module")
def model():
    return QualityModel.fit(
        documents(*EXAMPLES, (None, "x")),
        labels(*LABELS, (1, None), (2, 7), (None, 1), (999, 0)),
    )


def test_log_densities_match_regularised_gaussian_formula(model):
    features = compute_statistics(text.encode() for _, text in EXAMPLES)
    is_good = np.array(LABELS)[:, 1] == 1
    class_features = features[~is_good], features[is_good]
    pooled_cov = sum(
        len(rows) * np.cov(rows.T, bias=True) for rows in class_features
    ) / len(features)
    for rows, density in zip(class_features, (model.poor, model.good)):
        covariance = 0.95 * (
            0.7 * np.cov(rows.T, bias=True) + 0.3 * pooled_cov
        ) + np.diag(0.05 * pooled_cov.diagonal() + 1e-6)
        centred = features - rows.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        expected = (
            np.log((len(rows) + 1) / 122)
            - (np.linalg.slogdet(covariance)[1] + distances) / 2
        )
        np.testing.assert_allclose(density.log_density(features), expected, rtol=1e-6)


def test_filter_drops_unseen_junk_and_preserves_good_rows(model):
    good_rows = [(doc_id, prose(doc_id, 200)) for doc_id in range(200, 230)] + [
        (None, prose(1, 90))
    ] * 2
    junk_rows = [(doc_id, junk(doc_id, 200)) for doc_id in range(300, 330)] + [
        (400, prose(2, 2000) + junk(1, 100_000))
    ]
    assert collect_sorted(
        model.keep_good(documents(*good_rows, *junk_rows))
    ) == collect_sorted(documents(*good_rows))


def test_edge_case_texts_get_valid_probabilities(model):
    texts = [None, "", " \n", "\0", "中", "x" * 2_000_000]
    scores = [
        score
        for _, score in collect_sorted(
            documents(*enumerate(texts)).select("doc_id", model.score())
        )
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]
    assert model.keep_good(documents()).collect() == []


@pytest.mark.parametrize(
    "known, share", [([], 0.5), ([(doc_id, 1) for doc_id in range(100)], 0.9)]
)
def test_score_falls_back_to_prior_of_capped_sample_when_a_class_is_missing(
    known, share
):
    fitted_model = QualityModel.fit(
        documents(*EXAMPLES), labels(*known), max_examples=8
    )
    assert fitted_model.probabilities(
        compute_statistics([b"", b"some words"])
    ) == pytest.approx([share, share])
