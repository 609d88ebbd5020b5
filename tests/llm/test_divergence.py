import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from cohortspark.llm import divergence, queries
from cohortspark.llm.divergence import SourceProfiles, audit_sources
from tests.llm.support import prose, with_clashing_columns
from tests.support import (
    assert_matches_sql,
    data_dir,
    get_physical_plan,
    collect_sorted,
    table,
)


def make_corpus(*rows):
    return with_clashing_columns(
        table("lang string, source string, text string", *rows),
        ["term", "count", "item"],
    )


def reference_audit(rows, min_documents=3, smoothing=1, top_n=200) -> list[tuple]:
    group_counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        terms = [
            term.decode()
            for term in re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        ]
        group_counts[lang or "", source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_shares(lang, counts):
        vocab = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        total = sum(counts[term] + smoothing for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + smoothing) // total for term in vocab}

    results = []
    for (lang, source), counts in group_counts.items():
        peers = {
            peer: peer_counts
            for (peer_lang, peer), peer_counts in group_counts.items()
            if peer_lang == lang
        }
        p, baseline = compute_shares(lang, counts), compute_shares(
            lang, sum(peers.values(), Counter())
        )
        peer_shares = {
            peer: compute_shares(lang, peer_counts)
            for peer, peer_counts in peers.items()
            if peer != source
        }
        pairs = {
            peer: sum((p[term] - q[term]) ** 2 // q[term] for term in p)
            for peer, q in peer_shares.items()
        }
        terms = {
            term: (p[term] - q) ** 2 // q
            for term, q in baseline.items()
            if counts[term] and p[term] > q
        }
        for part, values, limit in (("pair", pairs, None), ("term", terms, top_n)):
            ranked = sorted(values, key=lambda item: (-values[item], item.encode()))[
                :limit
            ]
            results += [
                (lang, source, part, item, values[item], rank)
                for rank, item in enumerate(ranked, 1)
            ]
    return sorted(results)


def test_edge_case_rows_match_reference(any_mode):
    rows = [
        ("en", source, prose(seed, 300)) for seed, source in enumerate("aaaaaabbcd")
    ]
    rows += [
        rows[0],
        ("en", "long", prose(99, 200_000)),
        ("en", "mute", None),
        ("en", "digits", "12 34"),
    ]
    rows += [
        ("en", "", "Ta TA tA"),
        (None, "a", "É é😀 x_y"),
        ("", "b", "É é😀"),
        (None, "b", "É,É é😀"),
    ]
    rows += [
        ("bare", "a", "once"),
        ("bare", "b", "twice"),
        ("bare", "c", None),
        ("solo", "a", "w"),
        ("en", None, ""),
    ]
    assert collect_sorted(
        audit_sources(make_corpus(*rows).repartition(3))
    ) == reference_audit(rows)


def test_matches_reference_with_custom_settings_ties_and_multiple_source_buckets(
    monkeypatch,
):
    monkeypatch.setattr(divergence, "_LANE_SOURCES", 4)
    rng = random.Random(0)
    rows = [
        ("x", f"s{rng.randrange(15)}", " ".join(rng.choices("abcdéfg", k=3)))
        for _ in range(60)
    ]
    assert collect_sorted(
        audit_sources(make_corpus(*rows), 2, 3, 2)
    ) == reference_audit(rows, 2, 3, 2)


def test_bitsets_partition_group_terms_by_count():
    profiles = SourceProfiles.fit(
        make_corpus(*[("en", "ab"[seed % 2], prose(seed, 500)) for seed in range(8)])
    )
    decoded = [
        (row.source, row["count"], 64 * row.word + bit)
        for row in profiles.bitsets.collect()
        for bit in range(64)
        if row.bits >> bit & 1
    ]
    assert sorted(decoded) == collect_sorted(
        profiles.uses.select("source", "count", "term_id")
    )
    assert profiles.bitsets.count() < len(decoded) / 3


def test_shares_are_exact_for_counts_above_ten_billion(any_mode):
    count, mass = 7 * 10**12 + 1, 3 * 10**13 + 7
    counts_df = table(
        "lang string, source string, term string, count long, lang_count long",
        ("", "", "t", count, count),
    )
    groups_df = counts_df.select(
        "lang", "source", lit(mass).alias("mass"), lit(2 * mass).alias("lang_mass")
    )
    p, q = (1 + 10**9 * (count + 1) // total for total in (mass, 2 * mass))
    assert (
        SourceProfiles(1, counts_df, None, groups_df).marked_terms(1).first().value
        == (p - q) ** 2 // q
    )


def test_empty_input_returns_no_rows_and_zero_smoothing_is_rejected():
    assert audit_sources(make_corpus()).count() == 0
    with pytest.raises(ValueError, match="smoothing"):
        audit_sources(make_corpus(), smoothing=0)


def test_query_matches_sql_and_applies_rank_limit_before_shuffle(spark):
    result = queries.source_divergences(spark, data_dir("sf0.01"))
    assert_matches_sql(result, queries.SOURCE_DIVERGENCES_SQL, data_dir("sf0.01"))
    assert "200, Partial" in get_physical_plan(result) and not re.search(
        "Cartesian|NestedLoop", get_physical_plan(result)
    )
