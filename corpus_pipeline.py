"""From raw documents to token records that are ready for training.

Each stage reads the output of the previous stage and writes its own result as Parquet.
All stages except the last return full rows, including any extra columns, and all return an empty
DataFrame for empty input. Texts are never truncated, and no stage requires non-null or unique ids.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tickerloom.llm import queries
from tickerloom.llm.decontamination import drop_contaminated
from tickerloom.llm.quality import filter_by_quality
from tickerloom.llm.simhash import drop_near_duplicates
from tickerloom.session import (
    apply_runtime_settings,
    build_session,
    generate_scratch_path,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or dissimilar to those labelled as high quality.

    Null and empty texts are dropped. Duplicate rows get the same result, and null labels are ignored.
    """
    return filter_by_quality(docs, queries.fit_quality_model(spark, docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id (nulls last) in each group of near duplicates.

    Duplicate or tied rows are reduced to one row. All texts without words count as a single group.
    """
    apply_runtime_settings(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows are checked independently; null and empty texts are kept."""
    return drop_contaminated(docs, queries.load_benchmark_items(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that every source, including null, reaches its target share.

    Rows with the same id are sampled identically, and null and empty texts have size zero.
    """
    apply_runtime_settings(spark)
    return queries.build_training_mix(docs).documents(queries.MIX_BUDGET)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write one token record per row to ``folder`` (default: shared scratch space) and list the written records.

    Duplicate rows each get a record, null ids sort last, and a null or empty text yields only the end-of-text token.
    """
    return queries.export_and_verify(
        docs, folder or generate_scratch_path(spark, "token-records")
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_records", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the listing of token records.

    Each stage's result is written under the new directory ``output_dir``, with the token records in ``tokens``.
    """
    output_dir = output_dir or generate_scratch_path(spark, "corpus")
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_kwargs = (
            {"folder": f"{output_dir}/tokens"} if stage is write_tokens else {}
        )
        stage(spark, docs, sf_dir, **stage_kwargs).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output", help="new folder for the stages' results and the token records"
    )
    arguments = parser.parse_args()
    records = run(build_session(), arguments.tables, arguments.output)
    records.selectExpr("count(*) AS records", "sum(n_tokens) AS tokens").show()
