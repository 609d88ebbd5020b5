import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col, length

from cohortspark.llm.sharding import assign_shards, write_shards
from tests.llm.support import assert_contiguous_slots, documents, with_clashing_columns
from tests.support import collect_sorted


def shard_rows(df, n_shards):
    input_df = with_clashing_columns(df, ["shard", "slot"])
    return assign_shards(input_df, n_shards, "doc_id", col("text"), length("text"))


def test_skewed_group_is_split_across_shards_and_small_groups_are_not():
    rng = random.Random(0)
    texts = (
        [f"{number} " * rng.randint(1, 10) for number in range(1000)] * 2
        + ["one text " * 3] * 1000
        + ["z" * 100]
    )
    assigned = shard_rows(documents(*enumerate(texts)), 12).collect()
    sizes = np.bincount(
        [row.shard for row in assigned], [len(row.text) for row in assigned]
    )
    assert len(sizes) == 12 and np.abs(sizes - sizes.mean()).max() <= 100
    shards_by_text = defaultdict(set)
    for row in assigned:
        shards_by_text[row.text].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "one text " * 3
    ]
    assert_contiguous_slots(assigned)


def test_shards_are_equal_sized_ranges_in_hash_order():
    def sort_key(row: tuple[int, str]) -> tuple[int, int]:
        doc_hash, group_hash = (
            xxhash.xxh64_intdigest(key, 42)
            for key in (row[0].to_bytes(8, "little"), row[1].encode())
        )
        return (group_hash + 2**39) % 2**40, doc_hash % 2**24

    rng = random.Random(1)
    rows = [
        (doc_id, "one text" if doc_id % 3 == 0 else f"{doc_id} " * rng.randint(1, 10))
        for doc_id in range(3000)
    ]
    assigned = sorted(
        shard_rows(documents(*rows), 7).collect(), key=lambda row: (row.shard, row.slot)
    )
    expected = sorted(rows, key=sort_key)
    assert [(row.doc_id, row.text) for row in assigned] == expected
    sizes = np.array([len(text) for _, text in expected])
    end_offsets = np.cumsum(sizes)[
        np.cumsum(np.bincount([row.shard for row in assigned])) - 1
    ]
    assert (
        np.abs(end_offsets - sizes.sum() * np.arange(1, 8) / 7).max() <= sizes.max() / 2
    )


def test_shards_are_independent_of_input_order_and_written_in_slot_order(tmp_path):
    rows = [(doc_id, "x" * (doc_id % 97)) for doc_id in range(400)]
    assigned = shard_rows(documents(*rows), 3)
    assert collect_sorted(assigned) == collect_sorted(
        shard_rows(documents(*reversed(rows)).repartition(5), 3)
    )
    write_shards(assigned, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(assigned.filter("shard = 1").count()))


@pytest.mark.parametrize(
    "rows",
    [[], [(None, None), (1, None), (2, ""), (3, "a"), (3, "a"), (4, "b" * 1_000_000)]],
)
def test_every_edge_case_row_is_assigned_a_slot(rows):
    assigned = shard_rows(documents(*rows), 24).collect()
    assert Counter((row.doc_id, row.text) for row in assigned) == Counter(rows)
    assert all(0 <= row.shard < 24 and row.position == "other" for row in assigned)
    assert_contiguous_slots(assigned)
