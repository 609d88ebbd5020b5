"""Predefined ``(spark, data_dir)`` queries that run each corpus operator on a full table and report the results."""

import hashlib
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha1,
    sha2,
    size,
    xxhash64,
)

from cohortspark.llm import (
    bpe,
    packing,
    sharding,
    simhash,
    suffix_dedup,
    top_k,
    url_filter,
    warc,
)
from cohortspark.llm.corpus import read_table, text_bytes
from cohortspark.llm.divergence import audit_sources
from cohortspark.llm.embedding_dedup import CollisionSearch, find_near_duplicate_vectors
from cohortspark.llm.quality import DEFAULT_THRESHOLD, QualityModel
from cohortspark.llm.quality_rules import QualityRules, compute_text_statistics
from cohortspark.llm.tasks import limit_arrow_batch_size
from cohortspark.llm.vocabulary import Vocabulary
from cohortspark.workspace import materialize, new_temp_path

VOCABULARY_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS, END_ID = 2048, 0
SHINGLE_WORDS, MAX_DIFFERING_BITS = 3, 3
MIN_REPEAT_BYTES = 50
SHARDS, RECORD_HEADER_BYTES = 24, 8
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS html FROM pages),
latest AS (
    SELECT *, CASE WHEN strlen(html) >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS response
    FROM payloads)
SELECT page_id, strlen(html) AS payload_bytes, sha1(html) AS payload_digest,
       CASE WHEN response IS NULL THEN 'response' ELSE 'revisit' END AS record_type, response AS refers_to
FROM latest"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read back each page's payload size, digest and record type."""
    archive_dir = new_temp_path(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=1000
    )
    payload_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    records = (
        warc.read_archives(spark, archive_dir).withColumns(payload_cols).drop("payload")
    )
    resolved = warc.resolve_revisits(records, list(payload_cols))
    return resolved.select(
        "page_id",
        *payload_cols,
        "record_type",
        col("response_page_id").alias("refers_to"),
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels are excluded from training and used for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def fit_quality_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> QualityModel:
    return QualityModel.fit(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted probability of being high quality and whether it meets the threshold."""
    documents = read_table(spark, data_dir, "documents")
    score = fit_quality_model(spark, documents, data_dir).score()
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= DEFAULT_THRESHOLD).cast("int")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_DIFFERING_BITS
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""

    def compute_sha256(texts: pa.Array) -> pa.Array:
        """Hash each text. Spark chains this with the decode UDF, so the texts are not sent back to the JVM."""
        return pa.array(
            [hashlib.sha256(text.as_buffer()).hexdigest() for text in texts],
            pa.string(),
        )

    vocabulary = Vocabulary.load(VOCABULARY_FILE)
    token_ids = col("ids")
    summary_cols = {
        "n_tokens": size(token_ids).cast("long"),
        "ids_sha256": sha2(array_join(token_ids.cast("array<string>"), ","), 256),
        "decoded_sha256": arrow_udf(compute_sha256, "string")(
            bpe.decode(token_ids, vocabulary)
        ),
    }
    with limit_arrow_batch_size(spark):
        encoded = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
        return materialize(
            encoded.withColumns(summary_cols).drop("ids"), "token-digests"
        )


URL_VERDICTS_SQL = f"""
WITH rules(action, domain, prefix) AS (VALUES {", ".join(map(repr, URL_RULES))}),
parts AS (
    SELECT page_id, lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(action, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by its URL or an alias. The reference SQL assumes no aliases."""
    verdicts = url_filter.apply_url_rules(
        read_table(spark, data_dir, "pages"),
        url_filter.create_rules_df(spark, URL_RULES),
    )
    return verdicts.drop("blocked_alias")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many bytes of each document duplicate an earlier document, and a digest of the remaining text."""
    deduplicated = suffix_dedup.find_repeats(
        read_table(spark, data_dir, "documents"), MIN_REPEAT_BYTES
    )
    removed_bytes = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return deduplicated.select(
        "doc_id",
        (length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


BEST_MATCHES_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5"""


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th embedding, ranked by inner product of the quantized vectors."""
    vectors = top_k.quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_k.top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts."""
    text = text_bytes()
    record_cols = (
        length(text).cast("long") + RECORD_HEADER_BYTES,
        crc32(text),
        xxhash64(text),
    )
    records = read_table(spark, data_dir, "documents").select("doc_id", *record_cols)
    records = records.toDF("doc_id", "size", "text_crc32", "content")
    assigned = sharding.assign_shards(
        records, SHARDS, "doc_id", group=col("content"), size=col("size")
    )
    strategy_col = lit("bytes").alias("law")
    grown_shard_col = lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", strategy_col, "shard", "slot", grown_shard_col
    )


def pack_documents(documents: DataFrame, keep_ids: bool) -> DataFrame:
    """Tokenize, split and pack documents. ``ids_crc32`` is the CRC-32 of a piece's ids as little-endian uint32."""

    def compute_crc32(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.crc32(np.asarray(ids.values, "<u4")) for ids in id_lists], pa.int64()
        )

    with limit_arrow_batch_size(documents.sparkSession):
        pieces = packing.split_into_pieces(
            bpe.encode(documents, Vocabulary.load(VOCABULARY_FILE)),
            SEQUENCE_TOKENS,
            END_ID,
        )
        pieces = pieces.withColumn("ids_crc32", arrow_udf(compute_crc32, "long")("ids"))
        return packing.pack_pieces(
            pieces if keep_ids else pieces.drop("ids"), SEQUENCE_TOKENS
        )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), keep_ids=False)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label matches with cosine similarity >= 0.98, and its near-duplicate group."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), CollisionSearch(threshold=0.98)
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base statistics and whether the base rule or a rule learned from labels rejects it."""
    text_stats = materialize(
        compute_text_statistics(read_table(spark, data_dir, "documents")), "measures"
    )
    rules = QualityRules.fit(
        text_stats, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return rules.judge(text_stats).select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


SOURCE_DIVERGENCES_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
terms AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM terms GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
usual AS (SELECT lang, term, 1 + 1000000000::HUGEINT * (n + 1) // sum(n + 1) OVER (PARTITION BY lang) AS q FROM kept),
counts AS (
    SELECT lang, source, term, q, coalesce(n, 0) AS n
    FROM (SELECT DISTINCT lang, source FROM docs) JOIN usual USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM terms GROUP BY ALL) USING (lang, source, term)),
shares AS (
    SELECT *, 1 + 1000000000::HUGEINT * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p FROM counts),
padded AS (SELECT lang, source, term, p FROM shares UNION ALL SELECT DISTINCT lang, source, '', 1 FROM docs),
scores AS (
    SELECT lang, a.source, 'pair' AS part, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM padded a JOIN padded b USING (lang, term) WHERE a.source <> b.source GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM scores QUALIFY part = 'pair' OR rank <= 200"""


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source divergences per language, and each source's 200 most overrepresented terms."""
    with limit_arrow_batch_size(spark):
        return audit_sources(
            read_table(spark, data_dir, "documents"),
            min_documents=3,
            smoothing=1,
            top_terms=200,
        )
