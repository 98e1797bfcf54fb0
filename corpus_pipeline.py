"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes a SparkSession, the output of the previous stage, and the directory of corpus tables. All stages but
the last preserve their input columns exactly, including extra columns of any name. Texts are never truncated. Null text
is treated as empty, ``lang`` and ``n_chars`` do not affect any decision, and empty input produces empty output.

    spark-submit corpus_pipeline.py <input directory> <new output directory>
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from roadledger.llm.decontamination import drop_contaminated
from roadledger.llm.jaccard import JaccardJoin
from roadledger.llm.jobs import (
    MIN_QUALITY,
    document_sizes,
    production_shares,
    quality_model,
)
from roadledger.llm.mixing import mix_sources
from roadledger.llm.secrets import SecretModel, build_labelled_samples, redact_secrets
from roadledger.llm.tables import read_documents, read_table
from roadledger.session import build_session
from roadledger.workspace import resolve_output_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier, which is trained on the labelled documents in ``sf_dir``.

    The score depends only on the text, so ids may be null and duplicate rows are kept or dropped together. The
    threshold is inclusive.
    """
    return docs.filter(quality_model(spark, sf_dir).score() >= MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact and near duplicates.

    Identical rows count as duplicates, and null ids sort last. Ties on id are broken by row content. Rows with no words
    are always kept.
    """
    return JaccardJoin(docs, n_words=5, min_percent=75).keep_one_per_group()


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item, or that contain a shorter item in full.

    Each row is checked independently, even if its id is null or duplicated. Rows with no words are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder.

    All rows are kept, including duplicates and rows with a null id or text. ``n_chars`` is updated if the text changes.
    """
    return redact_secrets(docs, SecretModel.train(build_labelled_samples(docs)))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target, returning one row per document and sampled ``copy_no``.

    Null is treated as a separate source. Duplicate rows are counted individually, and rows with the same id get the
    same number of copies. Adds or overwrites ``source_size``, ``target``, ``rate``, ``n_copies`` and ``copy_no``.
    """
    return mix_sources(docs, production_shares(document_sizes(docs), "size"))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("source_mix", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage writes a new Parquet table that the next one reads."""
    output_root = resolve_output_folder(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{output_root}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), *sys.argv[1:])
