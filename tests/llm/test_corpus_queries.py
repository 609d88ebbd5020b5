"""Test each built-in corpus query on the stored tables against SQL or a reference implementation."""

import math
import random
import zlib
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortspark.llm import queries
from tests.llm.support import (
    assert_contiguous_slots,
    assert_packed,
    reference_fingerprint,
    reference_repeated_spans,
    reference_simhash_groups,
    connected_components,
    read_rows,
)
from tests.support import assert_matches_sql, data_dir, collect_sorted, run_sql


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def texts():
    return dict(
        sorted((row["doc_id"], row["text"] or "") for row in read_rows("documents"))
    )


@pytest.mark.parametrize(
    "query", [queries.archived_pages, queries.url_verdicts, queries.best_matches]
)
def test_query_matches_reference_sql(spark, folder, query):
    assert_matches_sql(
        query(spark, folder), getattr(queries, f"{query.__name__.upper()}_SQL"), folder
    )


def test_quality_scores_are_accurate_on_held_out_labels(spark, folder, texts):
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, folder).collect()
    }
    assert scores.keys() == texts.keys()
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scores.values()
    )
    held_out = [
        label for label in read_rows("labels") if scores[label["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [
                scores[label["doc_id"]].predicted == label["quality"]
                for label in held_out
            ]
        )
        >= 0.98
    )


def test_simhash_groups_match_brute_force(spark, folder, texts):
    groups = reference_simhash_groups(texts)
    assert len(set(groups.values())) < len(texts)
    expected = [
        (doc_id, f"{reference_fingerprint(text):016x}", groups[doc_id])
        for doc_id, text in texts.items()
    ]
    assert collect_sorted(queries.simhash_groups(spark, folder)) == expected


def test_token_round_trip_matches_tokenizer(spark, folder, texts, vocabulary):
    expected = []
    for doc_id, text in texts.items():
        ids = vocabulary.tokenizer.encode(text, add_special_tokens=False).ids
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        ]
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted(queries.token_round_trip(spark, folder)) == expected


def test_repeated_passages_match_sliding_window_reference(spark, folder, texts):
    expected = [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, spans, remaining_bytes in reference_repeated_spans(
            list(texts.items()), 50
        )
    ]
    assert collect_sorted(queries.repeated_passages(spark, folder)) == expected


def test_document_shards_are_balanced_with_contiguous_slots(spark, folder, texts):
    rows = queries.document_shards(spark, folder).collect()
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == expected
    sizes = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert len(sizes) == 24 and np.abs(sizes - sizes.mean()).max() <= max(
        row.size for row in rows
    )
    assert_contiguous_slots(rows)


def test_packing_preserves_all_tokens_with_near_optimal_sequence_count(
    spark, folder, texts, vocabulary
):
    expected = []
    for doc_id, text in texts.items():
        ids = np.array(
            [*vocabulary.tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_idx, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (doc_id, chunk_idx, start, end - start, zlib.crc32(ids[start:end]))
            )
    chunks = queries.packed_pieces(spark, folder).collect()
    assert sorted(chunk[:5] for chunk in chunks) == expected
    assert (
        assert_packed(chunks, 2048)
        <= math.ceil(sum(chunk.length for chunk in chunks) / 2048) + 1
    )


def test_packs_20_mb_text_without_truncation(spark):
    docs = spark.range(1).selectExpr(
        "id AS doc_id", "repeat(' the cat', 2500000) AS text"
    )
    chunks = queries.pack_documents(docs, keep_ids=False).collect()
    ids = np.array([262, 3797] * 2_500_000 + [0], "<u4")
    assert sum(chunk.length for chunk in chunks) == len(ids) and len(
        chunks
    ) == math.ceil(len(ids) / 2048)
    assert all(
        chunk.ids_crc32 == zlib.crc32(ids[chunk.start : chunk.start + chunk.length])
        for chunk in chunks
    )


def make_data_dir_with_table(folder: Path, name: str, rows: list[dict]) -> str:
    schema = pq.read_schema(f"{data_dir('sf0.01')}/{name}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def test_archived_pages_with_injected_duplicates_match_reference_sql(spark, tmp_path):
    pages = read_rows("pages")
    duplicates = [
        page | {"page_id": -1 - i} for i, page in enumerate(pages[::3] + pages[:1] * 50)
    ]
    archived = queries.archived_pages(
        spark, folder := make_data_dir_with_table(tmp_path, "pages", pages + duplicates)
    )
    assert archived.filter("record_type = 'revisit'").count() > 20
    assert_matches_sql(archived, queries.ARCHIVED_PAGES_SQL, folder)


def test_url_verdicts_with_injected_canonical_links_match_reference_components(
    spark, folder, tmp_path
):
    pages = read_rows("pages")
    baseline_verdicts = run_sql(queries.URL_VERDICTS_SQL, folder).to_pylist()
    url_by_page_id = {page["page_id"]: page["url"] for page in pages}
    rng = random.Random(0)
    links = [(page, rng.choice(pages)["url"]) for page in pages[::2]]
    for page, target in links:
        page["html"] = f'<link rel="canonical" href="{target}">'
    roots = connected_components(
        set(url_by_page_id.values()), [(page["url"], target) for page, target in links]
    )
    blocked_roots = {
        roots[url_by_page_id[row["page_id"]]]
        for row in baseline_verdicts
        if row["verdict"] == "block"
    }
    propagated_blocks = {
        row["page_id"]: "block"
        for row in baseline_verdicts
        if not row["rule"] and roots[url_by_page_id[row["page_id"]]] in blocked_roots
    }
    actual = queries.url_verdicts(
        spark, make_data_dir_with_table(tmp_path, "pages", pages)
    ).select("page_id", "verdict")
    assert (
        propagated_blocks
        and dict(actual.collect())
        == {row["page_id"]: row["verdict"] for row in baseline_verdicts}
        | propagated_blocks
    )


def test_embedding_groups_with_injected_near_duplicates_match_brute_force(
    spark, tmp_path
):
    rows = read_rows("embeddings")
    rng = np.random.default_rng(0)
    for i in range(300):
        original = rows[rng.integers(len(rows))]
        perturbed = original["embedding"] + rng.normal(
            0, 0.19 * np.std(original["embedding"]), len(original["embedding"])
        )
        rows.append(
            original
            | {"vec_id": -1 - i, "embedding": perturbed.astype(np.float32).tolist()}
        )
    ids, vectors, labels = (
        np.array([row[name] for row in rows])
        for name in ("vec_id", "embedding", "label")
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    roots = connected_components(ids.tolist(), ids[np.argwhere(is_similar)].tolist())
    expected = sorted(
        (vec_id, n_matches - 1, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, n_matches in zip(ids, is_similar.sum(axis=1))
    )
    assert 100 < sum(not is_root for *_, is_root in expected) < 300
    assert (
        collect_sorted(
            queries.embedding_groups(
                spark, make_data_dir_with_table(tmp_path, "embeddings", rows)
            )
        )
        == expected
    )
