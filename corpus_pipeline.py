"""From raw documents to packed training sequences: filter by quality, deduplicate twice, then tokenise and pack.

Run it as ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_PATH``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from cohortspark.llm import packing, queries, simhash, suffix_dedup
from cohortspark.llm.corpus import read_table
from cohortspark.session import build_session
from cohortspark.workspace import clearing_intermediates, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    Texts are scored without truncation, null text is treated as empty, and duplicate rows get the same score. All
    columns are preserved, and empty input gives empty output.
    """
    return queries.fit_quality_model(
        spark, read_table(spark, sf_dir, "documents"), sf_dir
    ).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest doc_id in each SimHash group.

    Texts are hashed without truncation, and null and blank texts form one group. Duplicate rows collapse to one. All
    columns are preserved, and empty input gives empty output.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller doc_id, and recompute n_chars if present.

    A document is dropped if all of its text is removed; texts that were already null or empty are kept. Texts are
    searched without truncation, and rows sharing a doc_id are not deduplicated against each other. All columns are
    preserved, and empty input gives empty output.
    """
    deduplicated_df = suffix_dedup.remove_repeats(docs, queries.MIN_REPEAT_BYTES)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence.

    Only doc_id is preserved from the input columns. Null and empty texts encode to just the EOS token, long texts are
    split into multiple chunks, and duplicate rows are each packed. Empty input gives empty output.
    """
    packed = queries.pack_documents(docs, keep_ids=True)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_folder", help="holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output_path", help="a new folder for the sequences")
    args = parser.parse_args()
    with clearing_intermediates():
        packing.assemble_sequences(
            run(build_session(), args.data_folder)
        ).write.parquet(args.output_path)


if __name__ == "__main__":
    main()
