"""Tests for ranked search, using brute-force BM25 scoring as the reference."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tenurescope.llm.max_score import (
    Bm25,
    ShardSearcher,
    compress,
    decompress,
    build_shard_index,
)
from tenurescope.llm.ranked_search import RankedIndex
from tenurescope.llm.words import iter_rows, single_row_batch
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    CORPUS_SCHEMAS,
    documents,
    generate_words,
    text_of,
    add_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows


def terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_bm25_search(docs, queries, k, bm25=Bm25()):
    doc_term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    total_tokens = sum(tf.total() for _, tf in doc_term_freqs)
    doc_freqs = Counter(t for _, tf in doc_term_freqs for t in tf)
    terms_by_query = defaultdict(set)
    for query_id, text in queries:
        terms_by_query[query_id].update(terms(text))

    def idf(term):
        return math.floor(
            1000 * math.log((2 * len(doc_term_freqs) + 2) / (2 * doc_freqs[term] + 1))
        )

    def score(tf, query_terms):
        norm = bm25.k1 * (
            100 - bm25.b + bm25.b * tf.total() * len(doc_term_freqs) // total_tokens
        )
        matched_terms = query_terms & tf.keys()
        return sum(
            idf(t) * (10**9 * tf[t] // (1000 * tf[t] + norm)) for t in matched_terms
        )

    for query_id, query_terms in terms_by_query.items():
        scored = [(doc_id, score(tf, query_terms)) for doc_id, tf in doc_term_freqs]
        scored.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        yield from (
            (query_id, rank, *hit) for rank, hit in enumerate(scored[:k], 1) if hit[1]
        )


def generate_zipfian_text(rng, length):
    return text_of(f"t{int(400 ** rng.random())}" for _ in range(length))


def build_search_shard(texts):
    chunk = pa.table({"doc_id": range(len(texts)), "text": texts})
    columns = build_shard_index(
        chunk, Bm25(), len(texts), sum(len(text.split()) for text in texts)
    )
    (row,) = iter_rows([single_row_batch(**columns)])
    return ShardSearcher(row), columns["terms"].to_pylist()


@given(st.lists(st.integers(0, 2**40), min_size=1))
def test_varint_compression_round_trips(numbers):
    encoded, widths = compress(np.array(numbers))
    assert decompress(encoded).tolist() == numbers
    assert widths.tolist() == [max(math.ceil(n.bit_length() / 7), 1) for n in numbers]


def test_block_max_scores_prune_candidates_before_decompression():
    texts = ["common rare" if n % 64 == 5 else "common other" for n in range(6400)]
    texts[5] = "common common rare"
    searcher, vocabulary = build_search_shard(texts)
    term_ids = np.array([vocabulary.index("common"), vocabulary.index("rare")])
    ((top_score, _),) = searcher.best(term_ids, np.array([700, 1000]), 1, 1)
    # Every block of the common term's posting list has a candidate, and the list-level maximum prunes none.
    searcher.decompressed = 0
    assert searcher.best(term_ids, np.array([700, 1000]), 1, top_score + 1) == []
    assert 0 < searcher.decompressed < 10


@pytest.mark.parametrize(
    ("k", "bm25", "shard_bytes", "batch_bytes"),
    [(10, Bm25(), 1 << 20, 1 << 20), (3, Bm25(k1=12, b=75), 9000, 4000)],
)
def test_top_k_matches_brute_force_with_ties_and_duplicates(
    spark, target, k, bm25, shard_bytes, batch_bytes
):
    rng = random.Random(k)
    texts = [generate_zipfian_text(rng, rng.randrange(40)) for _ in range(3000)]
    texts += [texts[0]] * 1500
    docs = list(zip(rng.sample(range(-2000, 9000), len(texts)), texts))
    queries = [
        *enumerate(generate_zipfian_text(rng, rng.randrange(1, 15)) for _ in range(50)),
        (50, texts[0]),
    ]
    RankedIndex.build(documents(spark, docs), target, bm25, shard_bytes)
    queries_df = documents(spark, queries, CORPUS_SCHEMAS["benchmark"])
    result_df = RankedIndex.open(spark, target).search(queries_df, k, batch_bytes)
    assert collect_sorted_rows(result_df) == sort_rows(
        brute_force_bm25_search(docs, queries, k, bm25)
    )


def test_handles_edge_case_rows(spark, target):
    long_text = text_of(generate_words(1, 60_000))
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, "one " * 70_000),
        (None, "one"),
        (22, "One!"),
    ]
    docs += [(23, "twice é")] * 2
    queries = [
        (None, "one"),
        ("long", long_text),
        ("split", "É"),
        ("split", "twice"),
        ("blank", "?"),
    ]
    queries += [("null", None), ("unseen", "zebra"), *[("again", "one one")] * 2]
    index = RankedIndex.build(add_conflicting_columns(documents(spark, docs)), target)
    queries_df = add_conflicting_columns(
        documents(spark, queries, "item_id string, text string")
    )
    assert collect_sorted_rows(index.search(queries_df)) == sort_rows(
        brute_force_bm25_search(docs, queries, 10)
    )


def test_term_in_every_document_has_zero_weight(spark, target):
    index = RankedIndex.build(
        documents(spark, [(n, f"the w{n}") for n in range(600)]), target
    )
    result_df = index.search(
        documents(spark, [(1, "the"), (2, "the w7")], CORPUS_SCHEMAS["benchmark"])
    )
    assert collect_sorted_rows(result_df.drop("score")) == [(2, 1, 7)]
