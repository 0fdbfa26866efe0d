"""Corpus pipeline: filter by quality, deduplicate, mix sources and tokenize raw documents.

Each stage consumes the full output of the previous one. Its result is written to Parquet and
read back, so losing an executor only recomputes part of one stage. All stages except the last
pass whole rows through, with any extra columns unchanged. Texts are never truncated, null text is
treated as empty, and an empty corpus produces an empty result.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from quoteloom.llm import mixing, reports, simhash
from quoteloom.llm.corpus import read_corpus_table
from quoteloom.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from quoteloom.session import build_session
from quoteloom.sources.scratch import create_scratch_folder, scratch_scope
from quoteloom.sources.tables import repartition_for_parsing, write_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``data_dir``.

    Rows are scored independently, regardless of id. Empty texts are scored like any other.
    """
    classifier = reports.fit_quality_classifier(spark, data_dir)
    return classifier.keep(
        repartition_for_parsing(docs, "doc_id"), reports.SCORE_THRESHOLD
    )


def remove_exact_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate identical texts, ignoring ASCII case and keeping the largest id.

    Duplicate rows collapse to one, as do all empty texts. Non-null ids take precedence over null.
    """
    return drop_exact_duplicates(docs, DigestIndex(spark, create_scratch_folder(spark)))


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each SimHash cluster.

    Duplicate rows collapse to one, as do all texts without words. Non-null ids take precedence
    over null.
    """
    return simhash.drop_near_duplicates(docs, **reports.SIMHASH_SETTINGS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample sources to their target weights; a document sampled twice yields two rows.

    Null is treated as a separate source. Duplicate rows are kept or dropped together.
    """
    _, mix = reports.plan_mix(docs)
    return mix.draw(docs, mixing.prose_quality())


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize every row and compute digests of its token ids and decoded bytes.

    Duplicate rows and null document ids are preserved. An empty text produces no tokens.
    """
    return reports.encode_and_hash(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing one table named after each stage."""
    output_dir = output_dir or create_scratch_folder(spark)
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, data_dir), f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder with the tables documents and labels")
    parser.add_argument("output_dir", help="folder for the result of every stage")
    folders = parser.parse_args()
    run(build_session("corpus pipeline"), folders.data_dir, folders.output_dir)
