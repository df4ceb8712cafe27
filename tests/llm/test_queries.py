"""Compare queries with their SQL equivalents, where available, on sample, edge-case and empty tables."""

import pytest

from tenurescope.llm import queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    generate_words,
    text_of,
    write_corpus,
)
from tests.support import collect_tuples

QUERIES_WITH_SQL = [
    queries.repeated_passage_removal,
    queries.web_archive_round_trip,
    queries.quality_verdicts,
    queries.benchmark_overlap,
    queries.near_duplicate_components,
    queries.phrase_collocations,
    queries.benchmark_search,
]
QUERIES_WITHOUT_SQL = [
    queries.shard_placement,
    queries.temperature_mix,
    queries.licence_findings,
    queries.toxicity_scores,
    queries.embedding_components,
]


@pytest.fixture(scope="module")
def corpora(spark, sample, tmp_path_factory):
    passage = generate_words(1, 70)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(text_of(generate_words(n, n), passage, passage[:n]) for n in range(0, 40, 4)),
    ]
    edge_case_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("odd"),
        documents=list(enumerate(texts, -3)),
        pages=[(page_id, None, text) for page_id, text in enumerate(texts)],
        embeddings=[(1, None, 1), (2, [0.0], 1), (3, [1.0], None)],
        benchmark=[(9, text_of(passage[:20])), (10, "THE"), (11, None), (12, "🙂")],
    )
    empty_dir = write_corpus(spark, tmp_path_factory.mktemp("empty"))
    return {"sample": sample(0.001), "odd": edge_case_dir, "empty": empty_dir}


@pytest.mark.parametrize("corpus", ["sample", "odd", "empty"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, corpora, query, corpus):
    assert_matches_sql(spark, query, corpora[corpus])


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL, ids=lambda query: query.__name__)
def test_queries_without_sql_handle_edge_case_and_empty_tables(spark, corpora, query):
    assert collect_tuples(query(spark, corpora["odd"])) and not collect_tuples(
        query(spark, corpora["empty"])
    )
