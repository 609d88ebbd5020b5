import json
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from cohortspark.llm.bpe import decode, encode
from cohortspark.llm.vocabulary import Vocabulary, encode_words, split_words
from tests import support
from tests.llm.support import documents, prose, with_clashing_columns
from tests.support import get_physical_plan, collect_sorted, table

FRAGMENTS = [
    *"aZ7'.,<|>é ß中😀\n\t\r\0\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def decode_rows(encoded, vocabulary):
    return collect_sorted(encoded.select("doc_id", decode(col("ids"), vocabulary)))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"),
        min_size=1,
        max_size=30,
    ).map("".join)
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, text):
    expected = vocabulary.tokenizer.encode(text, add_special_tokens=False).ids
    for long_word_bytes in (64, 0):
        with patch("cohortspark.llm.vocabulary._LONG_WORD_BYTES", long_word_bytes):
            words, _ = split_words(pa.array([text]), vocabulary.word_breaks())
        assert (
            encode_words(vocabulary.tokenizer, words).flatten().to_pylist() == expected
        )


def test_splits_long_non_ascii_text_into_words(vocabulary):
    text = "".join(f"{chr(0x4E00 + i % 50) * 3}\u3002\uff17" for i in range(20_000))
    words, _ = split_words(pa.array([text]), vocabulary.word_breaks())
    assert len(words) == 60_000 and len(words.unique()) == 52
    assert collect_sorted(encode(documents((1, text)), vocabulary)) == [
        (1, vocabulary.tokenizer.encode(text).ids)
    ]


@pytest.mark.parametrize("size", [256, 65_536])
def test_encodes_token_id_at_dtype_maximum(vocabulary, size):
    config = json.loads(vocabulary.tokenizer.to_str()) | {"added_tokens": []}
    tokens = sorted(config["model"]["vocab"], key=config["model"]["vocab"].get)[:size]
    tokens += [f"unused-{i}" for i in range(size - len(tokens))]
    tokens.append(tokens.pop(tokens.index("z")))
    merges = config["model"]["merges"] if size > 256 else []
    config["model"] |= {"vocab": dict(zip(tokens, range(size))), "merges": merges}
    resized_vocabulary = Vocabulary(Tokenizer.from_str(json.dumps(config)))
    text = "a cat,z\nsat on the mat"
    expected = resized_vocabulary.tokenizer.encode(text).ids
    assert size - 1 in expected and collect_sorted(
        encode(documents((1, text)), resized_vocabulary)
    ) == [(1, expected)]


@pytest.mark.parametrize("block_bytes", [100, 1 << 20])
def test_edge_case_rows_round_trip_exactly(vocabulary, block_bytes):
    rows = [
        (None, "it's  <|endoftext|>  done \n"),
        (1, None),
        (2, ""),
        (3, "".join(FRAGMENTS)),
        (4, "twice"),
    ]
    rows += [
        (4, "twice"),
        (5, prose(0, 80_000)),
        (6, "ab" * 20_000),
        *((doc_id, prose(doc_id, 30)) for doc_id in range(7, 30)),
    ]
    encoded = encode(documents(*rows), vocabulary, block_bytes)
    expected = [
        (doc_id, vocabulary.tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert collect_sorted(encoded) == expected
    assert decode_rows(encoded, vocabulary) == [
        (doc_id, text or "") for doc_id, text in rows
    ]


def test_shuffles_only_words_and_their_token_ids(vocabulary):
    with support.settings({"spark.sql.adaptive.enabled": False}):
        plan = get_physical_plan(
            encode(documents((1, "a b")), vocabulary).select(
                decode(col("ids"), vocabulary)
            )
        )
    assert plan.count("Exchange hashpartitioning") == 2 and "Bucketed: true" in plan


def test_decode_matches_tokenizer_for_arbitrary_ids(vocabulary):
    id_lists = [[], [127], [127, 102, 50256, 127], [60_000, 13], list(range(256))]
    df = with_clashing_columns(
        table(
            "doc_id int, ids array<int>",
            *enumerate(id_lists),
            (8, None),
            (9, [None, 13]),
        )
    )
    expected = [
        vocabulary.tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]
    assert decode_rows(df, vocabulary) == [*enumerate(expected), (8, ""), (9, ".")]


@pytest.mark.parametrize("rows", [[], [(1, "")]], ids=["no documents", "no words"])
def test_empty_input_round_trips(vocabulary, rows):
    assert decode_rows(encode(documents(*rows), vocabulary), vocabulary) == rows


def test_rejects_vocabulary_with_normalizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load("word_bpe_49k.json")
