import os
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.rows import make_df, values
from tickerloom.llm.records import read_token_records

# A synthetic benchmark item.
BENCHMARK_ITEM = prose(500, 30)


def write_tables(data_dir, docs, labels=(), benchmark_items=()) -> str:
    docs.write.parquet(str(data_dir / "documents.parquet"))
    make_df("doc_id bigint, quality int, toxic int", *labels).write.parquet(
        str(data_dir / "labels.parquet")
    )
    make_df("item_id bigint, text string", *benchmark_items).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return os.fspath(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    clean = [
        (n, prose(n, 120), None, f"s{n % 4}" if n % 5 else None) for n in range(60)
    ] + [(None, prose(60, 120))]
    # Deliberately corrupted texts, and ones that are too short.
    low_quality = [
        (100 + n, prose(n, 120).replace(" ", "### ")) for n in range(5)
    ] + list(enumerate(EDGE_CASE_TEXTS[:-1], 110))
    duplicates = [
        (200, prose(0, 120)),
        (201, prose(1, 120).replace(" ", "\n")),
        clean[2],
    ]
    contaminated = [
        (300, f"{prose(70, 90)} {BENCHMARK_ITEM} {prose(71, 30)}"),
        (301, f"{EDGE_CASE_TEXTS[-1]} {BENCHMARK_ITEM}"),
    ]
    docs = with_conflicting_columns(
        documents(*clean, *low_quality, *duplicates, *contaminated)
    )
    labels = [(n, 1, None) for n in (*range(40), 301)] + [
        (100, 0, 0),
        (101, None, None),
    ]
    data_dir = write_tables(tmp_path, docs, labels, [(1, BENCHMARK_ITEM), (2, None)])

    result_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")

    *filtered_dfs, mixed_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    for stage_df, expected in zip(
        filtered_dfs,
        (clean + duplicates + contaminated, clean + contaminated, clean),
        strict=True,
    ):
        assert stage_df.columns == docs.columns
        assert Counter(values(stage_df, "doc_id")) == Counter(
            row[0] for row in expected
        )
    assert mixed_df.columns == docs.columns
    assert mixed_df.count() == pytest.approx(1.5 * len(clean), abs=3)
    assert max(Counter(values(mixed_df, "doc_id")).values()) == 2
    records_df = read_token_records(spark, f"{tmp_path}/out/tokens")
    assert values(result_df, "doc_id") == values(mixed_df, "doc_id")
    assert values(result_df, "start", "ids_crc32") == values(
        records_df, "start", "crc32(ids)"
    )


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, documents())).count() == 0
