import random

import pytest

from cohortspark.llm import spelling
from cohortspark.llm.spelling import group_variants, extract_words
from tests.llm.support import (
    documents,
    reference_spelling_variants,
    with_clashing_columns,
)
from tests.support import collect_sorted, table


def make_words_df(words):
    return with_clashing_columns(
        table("word string", *zip(words)), ["n", "form", "root", "key", "word_id"]
    )


def expand_word_counts(counts):
    return [word for word, n in counts.items() for _ in range(n)]


@pytest.mark.parametrize("most_symbols", [3, 32])
def test_dense_mixed_script_vocabulary_matches_reference(monkeypatch, most_symbols):
    monkeypatch.setattr(spelling, "_MAX_SYMBOLS", most_symbols)
    rng = random.Random(0)
    random_words = (
        "".join(rng.choices("adgé語😀", k=rng.randint(1, 6))) for _ in range(2500)
    )
    words = expand_word_counts(
        {word: int(rng.paretovariate(0.9)) % 300 for word in random_words}
    )
    assert collect_sorted(
        group_variants(make_words_df(words), 1, 1, 2)
    ) == reference_spelling_variants(words, 1, 1, 2)


def test_handles_variant_chains_ties_and_thresholds(any_skew):
    # The misspellings are synthetic test data.
    counts = {
        "spelling": 625,
        "speling": 125,
        "spelin": 25,
        "spelon": 5,
        "spellings": 126,
        "spelim": 4,
        "spell": 999,
    }
    counts |= {
        "banana": 25,
        "bananä": 25,
        "bananx": 5,
        "abcdef": 50,
        "abdcef": 5,
        None: 9,
        "": 9,
    }
    actual = {
        row[0]: row[1:]
        for row in collect_sorted(
            group_variants(make_words_df(expand_word_counts(counts)))
        )
    }
    assert actual["spelon"] == ("spelin", "spelling", 5, 1, 25)
    assert actual["spellings"] == (None, "spellings", 126, 1, None)
    assert actual["bananx"] == ("banana", "banana", 5, 2, 25)
    assert actual["abdcef"] == (None, "abdcef", 5, 0, None)
    assert [
        (word, *rest) for word, rest in actual.items()
    ] == reference_spelling_variants(expand_word_counts(counts))


def test_scales_to_very_long_words():
    word = "".join(random.Random(1).choices("abcdé", k=200_000))
    one_edit = word[:70_000] + word[70_001:]
    two_edits = "x" + word[1:-1] + "x"
    actual = group_variants(
        make_words_df(expand_word_counts({word: 5, one_edit: 1, two_edits: 1})),
        min_count=1,
    ).collect()
    assert {row.word: (row.root, row.n_near) for row in actual} == {
        word: (word, 1),
        one_edit: (word, 1),
        two_edits: (two_edits, 0),
    }


def test_extract_words_matches_latin_letters_and_lowercases_only_ascii():
    docs_df = documents(
        (1, "ÉCOLE×2 Straße,x1Yā😀z"), (2, None), (3, ""), (None, "A"), (None, "A")
    )
    expected = [
        (None, "a"),
        (None, "a"),
        (1, "straße"),
        (1, "x"),
        (1, "y"),
        (1, "z"),
        (1, "École×"),
    ]
    assert collect_sorted(extract_words(docs_df)) == expected


def test_empty_input_returns_no_rows_and_min_ratio_must_exceed_one():
    assert group_variants(extract_words(documents())).count() == 0
    with pytest.raises(ValueError, match="more frequent"):
        group_variants(make_words_df([]), min_ratio=1)
