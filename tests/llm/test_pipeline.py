"""Tests that each corpus pipeline stage removes only the rows it is meant to."""

from collections import Counter

import pytest

import corpus_pipeline
from tenurescope.llm.queries import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_words,
    text_of,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import (
    SCALED_DOWN_CONF,
    configured,
    get_max_task_share,
    collect_sorted_rows,
    collect_tuples,
)


def test_each_stage_produces_expected_rows(spark, tmp_path):
    benchmark_words = generate_words(-1, 30)
    clean = [
        (n, text_of(generate_words(n, 80)), "en", "big" if n < 100 else "small")
        for n in range(2, 120)
    ]
    clean += [
        (None, text_of(generate_words(500, 80)), None, "small"),
        (1, text_of(generate_words(501, 80))),
    ]
    low_quality = [*enumerate(EDGE_CASE_TEXTS, 200), (210, "#$% " * 80)]
    duplicates = [clean[0], (300, clean[1][1]), (301, clean[2][1] + " again")]
    contaminated = [(400, text_of(generate_words(400, 80), benchmark_words))]
    tables = {
        "documents": clean + low_quality + duplicates + contaminated,
        "benchmark": [(1, text_of(benchmark_words))],
    }
    corpus_dir = write_corpus(spark, tmp_path, **tables)

    docs_df, id_counts = (
        add_conflicting_columns(read_table(spark, corpus_dir, "documents")),
        [],
    )
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs_df.filter("row = 'mine' AND kept = 'mine'").count() == docs_df.count()
        )
        result_df = stage(spark, docs_df, corpus_dir)
        assert sorted(result_df.columns) == sorted(docs_df.columns)
        result_df.write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        id_counts.append(
            Counter(doc_id for (doc_id,) in collect_tuples(docs_df.select("doc_id")))
        )

    expected = [clean + duplicates + contaminated, clean + contaminated, clean]
    assert id_counts[:3] == [Counter(row[0] for row in rows) for rows in expected]
    assert {id_counts[3][n] for n in range(2, 100)} == {0, 1}
    assert {id_counts[3][n] for n in range(100, 120)} == {1, 2}
    assert (
        id_counts[4] == id_counts[3]
        and docs_df.select("shard", "slot").distinct().count() == docs_df.count()
    )
    end_to_end_df = corpus_pipeline.run(spark, corpus_dir)
    columns = ["doc_id", "text", "shard", "slot"]
    assert collect_sorted_rows(end_to_end_df.select(columns)) == collect_sorted_rows(
        docs_df.select(columns)
    )


def test_document_sampled_twice_gets_distant_slots(spark, tmp_path):
    corpus_dir = write_corpus(
        spark, tmp_path, documents=[(n, "same") for n in range(2000)] * 2
    )
    sharded_df = corpus_pipeline.shard(
        spark, read_table(spark, corpus_dir, "documents"), corpus_dir
    )
    slots = collect_sorted_rows(sharded_df.select("doc_id", "slot"))
    gaps = sorted(
        second - first for (_, first), (_, second) in zip(slots[::2], slots[1::2])
    )
    assert gaps[len(gaps) // 20] > 1 and gaps[len(gaps) // 2] > 100


def test_long_document_is_not_truncated(spark, tmp_path):
    text = text_of(generate_words(1, 150_000))
    corpus_dir = write_corpus(
        spark, tmp_path, documents=[(1, text)], benchmark=[(1, "absent")]
    )
    assert collect_tuples(
        corpus_pipeline.run(spark, corpus_dir).select("text", "slot")
    ) == [(text, 0)]


def test_each_stage_handles_null_and_blank_text(spark, tmp_path):
    corpus_dir = write_corpus(
        spark, tmp_path, documents=[(1, None), (2, ""), (None, " ")]
    )
    docs_df = read_table(spark, corpus_dir, "documents")
    counts = [
        stage(spark, docs_df, corpus_dir).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [0, 3, 3, 0, 3]


@pytest.mark.parametrize(
    "name", ["near_dedup", "decontamination", "mixing", "sharding"]
)
def test_null_ids_do_not_cause_task_skew(spark, tmp_path, name):
    # A third of the rows have a null ID. They also share a source and length, so only their text differs.
    keys = [
        (None, "hot") if n % 3 == 0 else (n, f"source {n % 4}") for n in range(4500)
    ]
    rows = [
        (doc_id, text_of(generate_words(n, 400)), "en", source)
        for n, (doc_id, source) in enumerate(keys)
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, documents=rows, benchmark=[(1, text_of(generate_words(1, 40)))]
    )
    docs_df = read_table(spark, corpus_dir, "documents").repartition(12)
    with configured(
        spark,
        SCALED_DOWN_CONF | {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"},
    ):
        assert (
            get_max_task_share(
                dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus_dir)
            )
            < 0.2
        )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        collect_tuples(corpus_pipeline.run(spark, write_corpus(spark, tmp_path))) == []
    )
