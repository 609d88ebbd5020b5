"""Small test corpora and single-machine reference implementations for checking the operators' results."""

import random
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import data_dir, table

# Column names that the operators use internally.
CLASHING_NAMES = (
    *(
        "row",
        "row_key",
        "node",
        "root",
        "score",
        "ids",
        "length",
        "size",
        "position",
        "key",
        "kept",
    ),
    *(
        "spans",
        "checksum",
        "component_id",
        "payload",
        "digest",
        "host",
        "rule",
        "vector",
        "range",
        "a.b",
    ),
)


def prose(seed: int, words: int) -> str:
    """Generate deterministic synthetic text with the given number of words."""
    rng = random.Random(seed)
    syllables = [
        "ta",
        "ren",
        "o",
        "mi",
        "sul",
        "é",
        "ka",
        "den",
        "u",
        "lo",
        "ber",
        "in",
    ]
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )
    return " ".join(
        word + rng.choices(["", ",", ".", ".\n"], [30, 2, 2, 1])[0]
        for word in random_words
    )


def documents(*rows: tuple) -> DataFrame:
    return with_clashing_columns(table("doc_id long, text string", *rows))


def with_clashing_columns(
    df: DataFrame, names: Iterable[str] = CLASHING_NAMES
) -> DataFrame:
    return df.withColumns(
        {name: lit("other") for name in names if name not in df.columns}
    )


def read_rows(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    neighbours = defaultdict(list)
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    roots = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in roots:
                roots[node] = start
                stack += neighbours[node]
    return roots


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_simhash_groups(texts: dict[int, str]) -> dict[int, int]:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    similar_pairs = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 3
    ]
    return connected_components(fingerprints, similar_pairs)


def reference_repeated_spans(rows: list[tuple], depth: int) -> list[tuple]:
    """Return the document id, duplicate spans and remaining bytes for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, text in sorted(
        (row for row in texts if row[0] is not None), reverse=True
    ):
        min_doc_id_by_window.update(
            (text[start : start + depth], doc_id)
            for start in range(len(text) - depth + 1)
        )
    results = []
    for doc_id, text in texts:
        is_duplicate = np.zeros(len(text), bool)
        for start in range(len(text) - depth + 1 if doc_id is not None else 0):
            if min_doc_id_by_window[text[start : start + depth]] < doc_id:
                is_duplicate[start : start + depth] = True
        spans = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).reshape(-1, 2)
        results.append(
            (
                doc_id,
                list(map(tuple, spans.tolist())),
                np.frombuffer(text, np.uint8)[~is_duplicate].tobytes(),
            )
        )
    return results


def assert_packed(chunks: list, capacity: int) -> int:
    """Assert that sequences are numbered and filled without gaps or overflow, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def assert_contiguous_slots(assignments: list) -> None:
    counts = Counter(row.shard for row in assignments)
    assert {(row.shard, row.slot) for row in assignments} == {
        (shard, slot) for shard in counts for slot in range(counts[shard])
    }


def reference_spelling_variants(
    words: Iterable[str], min_length: int = 6, min_count: int = 5, min_ratio: int = 5
) -> list[tuple]:
    """Return (word, form, root, n, n_near, form_n) rows, finding similar words by single-character deletion."""
    counts = {
        word: n
        for word, n in Counter(words).items()
        if word and len(word) >= min_length and n >= min_count
    }
    neighbours = {word: set() for word in counts}
    deletion_index = defaultdict(set)
    for word in counts:
        for position in range(len(word)):
            deletion = word[:position] + word[position + 1 :]
            for neighbour in deletion_index[position, deletion] | (
                {deletion} & counts.keys()
            ):
                neighbours[word].add(neighbour)
                neighbours[neighbour].add(word)
            deletion_index[position, deletion].add(word)
    top_neighbours = {
        word: min(candidates, key=lambda candidate: (-counts[candidate], candidate))
        for word, candidates in neighbours.items()
        if candidates
    }
    forms = {
        word: form
        for word, form in top_neighbours.items()
        if counts[form] >= min_ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return sorted(
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    )
