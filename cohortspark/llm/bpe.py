"""Byte-pair encoding using a table of distinct words, and decoding using a lookup table of token pieces.

Encoding a word is expensive and most words repeat, so each distinct word in the corpus is encoded only once:

1. Texts are split into words block by block. Each block is dictionary-encoded: it stores its distinct words, and its
   texts as positions in that dictionary. A word is therefore shuffled once per block, regardless of its frequency.
2. The dictionaries are shuffled by word hash. Each bucket is one partition of the distinct-word table: it encodes its
   words and returns the token ids for the positions that each block requested.
3. The responses are joined back to their blocks by position. Blocks are bucketed, so they are never shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    collect_list,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
)

from cohortspark.llm.arrays import (
    binary_array,
    to_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    split_by_size,
    run_offsets,
    compress_numbers,
    unsqueeze,
)
from cohortspark.llm.corpus import doc_id, text_bytes
from cohortspark.llm.tasks import (
    Batches,
    Columns,
    iter_bundles,
    iter_chunks,
    map_batches,
    map_groups,
)
from cohortspark.llm.vocabulary import Vocabulary, WordBreaks, encode_words, split_words
from cohortspark.session import get_parallelism
from cohortspark.workspace import materialize_bucketed

# ``words`` holds the distinct words sorted by hash. ``ranks`` stores each chunk's texts as word frequency ranks,
# which compress well, and ``positions`` maps each rank to its index in ``words``.
_BLOCK_SCHEMA = (
    "doc_ids array<long>, word_counts array<array<int>>, ranks array<binary>, positions binary, "
    "distinct_words int, words binary"
)
_REQUEST_SCHEMA = "bucket int, block long, position int, words binary"
_RESPONSE_SCHEMA = "block long, position int, ids binary"
# Each serialised word is terminated by this byte, which never occurs in UTF-8. Its token ids are terminated by the
# maximum value of their dtype, which is wide enough that this value is never a valid id.
_WORD_TERMINATOR = 0xFF
# Block rows are several megabytes each and already compressed.
_BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
}

_CHUNK_BYTES = 1 << 20
_WORDS_PER_BUCKET = 1 << 20
_HASH_BATCH_SIZE = 1 << 14


def encode(
    documents: DataFrame, vocabulary: Vocabulary, block_bytes: int = 16 << 20
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` per row, matching the tokenizer on the full text with no tokens added.

    Null and empty texts produce no ids, special tokens in the text are encoded as such, and nothing is truncated.
    Null and duplicate doc_ids are passed through, other columns are dropped, and empty input gives empty output.
    ``block_bytes`` only affects performance, not the result.
    """
    spark = documents.sparkSession
    split_fn = partial(
        _split_into_blocks, breaks=vocabulary.word_breaks(), block_bytes=block_bytes
    )
    sanitized_df = documents.select("doc_id", make_valid_utf8("text").alias("text"))
    blocks = map_batches(
        sanitized_df.select(doc_id(), text_bytes()), split_fn, _BLOCK_SCHEMA
    )
    blocks_with_id = blocks.withColumn("block", monotonically_increasing_id())
    blocks = materialize_bucketed(
        blocks_with_id, "words", "block", get_parallelism(spark), **_BLOCK_WRITE_OPTIONS
    )

    n_block_words = blocks.agg(F.sum("distinct_words")).first()[0] or 0
    n_buckets = max(
        math.ceil(n_block_words / _WORDS_PER_BUCKET), 4 * get_parallelism(spark)
    )
    requests = map_batches(
        blocks.select("block", "words"),
        partial(_build_encode_requests, buckets=n_buckets),
        _REQUEST_SCHEMA,
    )
    id_type = np.min_scalar_type(max(vocabulary.tokenizer.get_vocab().values()) + 1)
    encode_fn = partial(
        _encode_bucket,
        tokenizer=spark.sparkContext.broadcast(vocabulary.tokenizer),
        id_type=id_type,
    )
    responses = map_groups(requests.groupBy("bucket"), encode_fn, _RESPONSE_SCHEMA)
    block_responses = responses.groupBy("block").agg(
        collect_list(struct("position", "ids")).alias("answers")
    )
    block_texts = blocks.select("block", "doc_ids", "word_counts", "ranks", "positions")
    joined_df = block_texts.join(block_responses, "block", "left").withColumn(
        "answers", coalesce("answers", array())
    )
    return map_batches(
        joined_df,
        partial(_assemble_token_ids, id_type=id_type),
        "doc_id long, ids array<int>",
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text.

    Null and empty arrays give an empty string, null and unknown ids are skipped, special tokens are kept as text, and
    invalid UTF-8 bytes become U+FFFD. The fixed-size table of token pieces is sent to every task, which looks up whole
    batches of ids in it. This keeps each text's pieces together and in order without exploding to one row per token.
    """
    pieces = vocabulary.pieces()

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        token_counts = id_lists.value_lengths().fill_null(0).to_numpy()
        texts = []
        for start, end in split_by_size(token_counts, _CHUNK_BYTES):
            piece_indices = pc.index_in(id_lists[start:end].flatten(), pieces["id"])
            data, offsets = to_bytes_and_offsets(
                pieces["piece"].take(piece_indices).fill_null(b"")
            )
            raw_texts = binary_array(
                data, offsets[lengths_to_offsets(token_counts[start:end])]
            )
            texts += [text.decode(errors="replace") for text in raw_texts.to_pylist()]
        return pa.array(texts, pa.string())

    return arrow_udf(decode_batch, "string")(ids.cast("array<int>"))


class _Chunk(NamedTuple):
    """A small batch of texts, dictionary-encoded as ``codes`` that index into its distinct ``words``."""

    doc_ids: list[int | None]
    word_counts: np.ndarray
    codes: np.ndarray
    words: pa.Array
    nbytes: int


def _split_into_blocks(
    batches: Batches, breaks: WordBreaks, block_bytes: int
) -> Iterator[Columns]:
    chunks = (
        _split_chunk(batch, breaks)
        for batch in iter_chunks(batches, "text", min(_CHUNK_BYTES, block_bytes))
    )
    for bundle in iter_bundles(chunks, block_bytes):
        yield [[value] for value in _build_block(bundle)]


def _split_chunk(batch: pa.RecordBatch, breaks: WordBreaks) -> _Chunk:
    words, word_counts = split_words(batch["text"], breaks)
    dict_encoded = pc.dictionary_encode(words)
    codes = dict_encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(dict_encoded.dictionary))
    )
    return _Chunk(
        batch["doc_id"].to_pylist(),
        word_counts.astype(np.int32),
        codes,
        dict_encoded.dictionary,
        batch.nbytes,
    )


def _build_block(chunks: list[_Chunk]) -> tuple:
    dict_encoded = pc.dictionary_encode(
        pa.concat_arrays([chunk.words for chunk in chunks])
    )
    distinct_words = binary_array(
        *_append_terminators(
            *to_bytes_and_offsets(dict_encoded.dictionary), _WORD_TERMINATOR
        )
    )
    codes = dict_encoded.indices.to_numpy()
    frequencies = np.bincount(
        codes, np.concatenate([np.bincount(chunk.codes) for chunk in chunks])
    )
    frequency_order = np.argsort(-frequencies)
    hash_order = np.argsort(_hash_words(distinct_words))
    ranks = np.argsort(frequency_order).astype(np.int32)
    positions = np.argsort(hash_order).astype(np.int32)
    ranks_by_chunk = np.split(
        ranks[codes], np.cumsum([len(chunk.words) for chunk in chunks])
    )
    return (
        [document_id for chunk in chunks for document_id in chunk.doc_ids],
        [chunk.word_counts for chunk in chunks],
        [
            compress_numbers(chunk_ranks[chunk.codes])
            for chunk, chunk_ranks in zip(chunks, ranks_by_chunk)
        ],
        compress_numbers(positions[frequency_order]),
        len(distinct_words),
        compress_numbers(to_bytes_and_offsets(distinct_words.take(hash_order))[0]),
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    slices = (
        words[start : start + _HASH_BATCH_SIZE]
        for start in range(0, len(words), _HASH_BATCH_SIZE)
    )
    word_bytes = chain.from_iterable(
        word_slice.to_numpy(zero_copy_only=False) for word_slice in slices
    )
    return np.fromiter(map(xxhash.xxh32_intdigest, word_bytes), np.int64, len(words))


def _append_terminators(
    values: np.ndarray, offsets: np.ndarray, terminator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``terminator`` to each segment and return the new values and offsets."""
    return np.insert(values, offsets[1:], terminator), offsets + np.arange(len(offsets))


def _offsets_from_terminators(values: np.ndarray, terminator: int) -> np.ndarray:
    return np.append(0, np.flatnonzero(values == terminator) + 1)


def _build_encode_requests(batches: Batches, buckets: int) -> Iterator[Columns]:
    """Split each block's distinct words into one contiguous slice per hash bucket."""
    for batch in batches:
        for block_id, words in zip(*batch.columns):
            word_bytes = unsqueeze(words.as_py(), np.uint8)
            offsets = _offsets_from_terminators(word_bytes, _WORD_TERMINATOR)
            bucket_ids = _hash_words(binary_array(word_bytes, offsets)) * buckets >> 32
            bounds = run_offsets(bucket_ids)
            starts = bounds[:-1]
            yield bucket_ids[starts], np.full(
                len(starts), block_id.as_py()
            ), starts, binary_array(word_bytes, offsets[bounds])


def _encode_bucket(
    questions: pa.Table, tokenizer: Broadcast, id_type: np.dtype
) -> Iterator[Columns]:
    """Encode the distinct words of one bucket and yield the token ids for each request."""
    (requests,) = questions.combine_chunks().to_batches()
    word_bytes, request_offsets = to_bytes_and_offsets(requests["words"])
    word_offsets = _offsets_from_terminators(word_bytes, _WORD_TERMINATOR)
    dict_encoded = pc.dictionary_encode(binary_array(word_bytes, word_offsets))
    tokens = encode_words(
        tokenizer.value, pc.binary_slice(dict_encoded.dictionary, 0, -1)
    )
    terminated = _append_terminators(
        tokens.values.to_numpy().astype(id_type),
        tokens.offsets.to_numpy(),
        np.iinfo(id_type).max,
    )
    ids = list_array(*terminated).take(dict_encoded.indices)
    bounds = (
        ids.offsets.to_numpy()[np.searchsorted(word_offsets, request_offsets)]
        * id_type.itemsize
    )
    yield requests["block"], requests["position"], binary_array(
        ids.values.to_numpy().view(np.uint8), bounds
    )


def _assemble_token_ids(blocks: Batches, id_type: np.dtype) -> Iterator[Columns]:
    for block in chain.from_iterable(batch.to_struct_array() for batch in blocks):
        terminated_ids = to_bytes_and_offsets(
            block["answers"].values.sort(by="position").field("ids")
        )[0].view(id_type)
        offsets = _offsets_from_terminators(terminated_ids, np.iinfo(id_type).max)
        ids_by_position = list_array(
            np.delete(terminated_ids, offsets[1:] - 1),
            offsets - np.arange(len(offsets)),
        )
        ids_by_rank = ids_by_position.take(
            unsqueeze(block["positions"].as_py(), np.int32)
        )
        doc_ids = block["doc_ids"].values
        for word_counts, ranks in zip(
            block["word_counts"].values, block["ranks"].values
        ):
            ids_by_word = ids_by_rank.take(unsqueeze(ranks.as_py(), np.int32))
            bounds = lengths_to_offsets(ids_by_word.value_lengths().to_numpy())[
                lengths_to_offsets(word_counts.values.to_numpy())
            ]
            yield doc_ids[: len(word_counts)], list_array(ids_by_word.flatten(), bounds)
            doc_ids = doc_ids[len(word_counts) :]
