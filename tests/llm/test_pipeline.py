from collections import defaultdict

import pytest

import corpus_pipeline
from cohortspark.llm.queries import quality_scores
from cohortspark.workspace import materialize
from tests.llm.support import (
    assert_packed,
    reference_repeated_spans,
    reference_simhash_groups,
    read_rows,
    with_clashing_columns,
)
from tests.support import data_dir, collect_sorted, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_sequences_contain_exactly_the_text_retained_by_all_stages(spark, vocabulary):
    input_dir = data_dir("sf0.001")
    accepted_ids = {
        row.doc_id
        for row in quality_scores(spark, input_dir).collect()
        if row.predicted
    }
    texts = {row["doc_id"]: row["text"] for row in read_rows("documents", "sf0.001")}
    deduped_ids = set(
        reference_simhash_groups(
            {doc_id: texts[doc_id] for doc_id in accepted_ids}
        ).values()
    )
    span_rows = reference_repeated_spans(
        [(doc_id, texts[doc_id]) for doc_id in deduped_ids], 50
    )
    assert len(texts) > len(accepted_ids) > len(deduped_ids) and any(
        spans for _, spans, _ in span_rows
    )

    pieces = corpus_pipeline.run(spark, input_dir).collect()
    token_ids = defaultdict(list)
    for piece in sorted(pieces):
        token_ids[piece.doc_id] += piece.ids
    decoded = {
        doc_id: vocabulary.tokenizer.decode(ids[:-1], skip_special_tokens=False)
        for doc_id, ids in token_ids.items()
    }
    assert decoded == {
        doc_id: retained.decode(errors="ignore")
        for doc_id, _, retained in span_rows
        if retained
    }
    assert_packed(pieces, 2048)


@pytest.mark.parametrize(
    "stage, kept",
    [
        (corpus_pipeline.keep_good_documents, [None, 3, 3, 4]),
        (corpus_pipeline.drop_near_duplicates, [1, 3, 5]),
        (corpus_pipeline.remove_repeated_passages, [None, 1, 2, 3, 3, 5]),
        (corpus_pipeline.pack_sequences, [None, 1, 2, 3, 3, 4, *[5] * 49]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, stage, kept):
    good_ids = {row["doc_id"] for row in read_rows("labels") if row["quality"]}
    texts = [row["text"] for row in read_rows("documents") if row["doc_id"] in good_ids]
    text = next(text for text in texts if 1000 <= len(text) < 2000)
    rows = [
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (4, text),
        (None, text),
        (5, " spam" * 100_000),
    ]
    docs = with_clashing_columns(
        table(DOCUMENTS_SCHEMA, *((*row, None, None, None) for row in rows))
    )
    result = materialize(stage(spark, docs, data_dir("sf0.01")), "stage")
    assert collect_sorted(result.select("doc_id")) == list(zip(kept))
    assert stage is corpus_pipeline.pack_sequences or result.dtypes == docs.dtypes


def test_all_stages_handle_empty_input(spark):
    docs = table(DOCUMENTS_SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir("sf0.001")), name)
    assert docs.collect() == []


def test_passage_removal_requires_only_doc_id_and_text_columns(spark):
    docs = table("doc_id long, text string", (1, "x" * 60), (2, "x" * 60 + "!"))
    assert collect_sorted(
        corpus_pipeline.remove_repeated_passages(spark, docs, "")
    ) == [(1, "x" * 60), (2, "!")]
