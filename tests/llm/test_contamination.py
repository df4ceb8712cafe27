"""Tests for the positional index and decontamination, checked against brute-force phrase search."""

import hashlib
import random
from unittest import mock

import pytest

from tenurescope.llm.contamination import drop_contaminated, measure_contamination
from tenurescope.llm.postings import PostingsIndex
from tenurescope.llm.queries import benchmark_overlap
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    CORPUS_SCHEMAS,
    documents,
    generate_words,
    text_of,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import sort_rows, collect_sorted_rows, collect_tuples


def brute_force_phrase_matches(texts, phrases, slop):
    for doc_id, words in enumerate(texts):
        for phrase_id, (first, *rest) in enumerate(phrases):
            for start in (i for i, word in enumerate(words) if word == first):
                searchable_words = words[: start + 1 + len(rest) + slop]
                end = start + 1
                try:
                    for term in rest:
                        end = searchable_words.index(term, end) + 1
                except ValueError:
                    continue
                yield doc_id, phrase_id, start, end, end - start == 1 + len(rest)


def benchmark(spark, rows):
    return documents(spark, rows, CORPUS_SCHEMAS["benchmark"])


@pytest.mark.parametrize("slop, block_phrases", [(0, 1000), (1, 1000), (3, 7)])
def test_phrase_and_proximity_search_matches_brute_force(
    spark, target, slop, block_phrases
):
    rng = random.Random(slop)

    def sample_words(length):
        return rng.choices("abcdef", weights=[20, 10, 5, 2, 1, 0.1], k=length)

    texts = [sample_words(rng.randrange(40)) for _ in range(120)]
    phrases = [*(sample_words(rng.randrange(1, 7)) for _ in range(40)), ["a", "unseen"]]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    PostingsIndex.build(docs_df, target, segment_bytes=400)
    index = PostingsIndex.open(spark, target)
    phrases_df = documents(
        spark, enumerate([*phrases, [], None]), "number int, terms array<string>"
    )
    matches_df = index.search(phrases_df, slop, block_phrases).join(
        index.documents, ["segment", "row"]
    )
    expected = sorted(brute_force_phrase_matches(texts, phrases, slop))
    assert (
        collect_sorted_rows(
            matches_df.select("doc_id", "number", "start", "end", "exact")
        )
        == expected
    )


def test_posting_lists_are_shuffled_once_regardless_of_block_count(spark, target):
    texts = [generate_words(seed, 60) for seed in range(40)]
    index = PostingsIndex.build(
        documents(spark, enumerate(map(text_of, texts))), target, 3000
    )
    phrases = [(words[i : i + 5],) for words in texts for i in range(0, 32, 4)]
    phrases_df = add_conflicting_columns(
        documents(spark, phrases, "terms array<string>"), "terms"
    )
    original_map_in_arrow = type(phrases_df).mapInArrow
    posting_counts = []

    def spy_map_in_arrow(df, *args):
        posting_counts.append(df.selectExpr("sum(size(postings))").first()[0])
        return original_map_in_arrow(df, *args)

    with mock.patch.object(type(phrases_df), "mapInArrow", spy_map_in_arrow):
        single_block_df, multi_block_df = (
            index.search(phrases_df, 0, len(phrases) // n_blocks)
            for n_blocks in (1, 16)
        )
    assert posting_counts[0] == posting_counts[1] <= 40 * 60
    assert collect_sorted_rows(single_block_df) == collect_sorted_rows(multi_block_df)
    assert (
        single_block_df.filter(
            "block = 'mine' AND term = 'mine' AND end - start = 5"
        ).count()
        == 320
    )


def test_benchmark_overlap_matches_brute_force(spark, tmp_path):
    rng = random.Random(5)
    items = {
        item_id: generate_words(item_id, rng.choice([2, 13, 30]))
        for item_id in (2, 9, 10, 11, 100)
    }
    fragments = [
        item[i : i + size]
        for item in items.values()
        for i in (0, 5)
        for size in (12, 20)
    ]
    texts = [
        sum(rng.choices([*fragments, generate_words(0, 90)], k=i % 6), [])
        for i in range(80)
    ]
    expected = []
    for doc_id, words in enumerate(texts):
        matches = [
            (str(item_id), range(start, start + len(window)))
            for item_id, item in items.items()
            for window in (item[i : i + 13] for i in range(max(len(item) - 12, 1)))
            for start in range(len(words))
            if words[start : start + len(window)] == window
        ]
        item_ids = sorted({item_id for item_id, _ in matches})
        n_matched_words = len({i for _, span in matches for i in span})
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(words),
                n_matched_words,
                len(item_ids),
                digest,
                20 * n_matched_words >= len(words) > 0,
            )
        )
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=list(enumerate(map(text_of, texts))),
        benchmark=[(item_id, text_of(item)) for item_id, item in items.items()],
    )
    assert (
        collect_sorted_rows(benchmark_overlap(spark, corpus_dir).drop("n_near_items"))
        == expected
    )


def test_counts_matched_words_once_and_flags_five_percent_overlap(spark, target):
    item = generate_words(1, 20)
    short_item = generate_words(2, 3)
    rows = [
        (1, text_of(item[:13], generate_words(3, 247))),
        (2, text_of(item[:13], generate_words(3, 248))),
        (3, text_of(item[:12])),
        (4, "; ".join(item + short_item).upper()),
        (5, text_of(item[:10], ["slipped", "in"], item[10:])),
    ]
    benchmark_df = benchmark(
        spark, [(7, text_of(item)), (8, text_of(short_item)), (9, text_of(item[5:]))]
    )
    contamination_df = measure_contamination(
        PostingsIndex.build(documents(spark, rows), target), benchmark_df
    )
    assert collect_sorted_rows(contamination_df.drop("text_hash")) == [
        (1, 260, 13, [7], [], True),
        (2, 261, 13, [7], [], False),
        (3, 12, 0, [], [], False),
        (4, 23, 23, [7, 8, 9], [], True),
        (5, 22, 0, [], [7, 9], False),
    ]


def test_edge_case_rows_are_filtered_by_their_own_text(spark):
    long_text = text_of(generate_words(1, 150_000), ["leak"])
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "fine"),
        *[(20, "fine")] * 2,
        (21, long_text),
        (22, "É"),
    ]
    contaminated_rows = [
        (None, "a LEAK"),
        (20, "leak"),
        *[(23, "leak " * 100_000)] * 2,
        (24, "é!"),
    ]
    benchmark_df = benchmark(
        spark, [(1, "leak"), (1, "leak"), (None, "é"), (2, None), (3, "?!")]
    )
    docs_df = add_conflicting_columns(documents(spark, clean_rows + contaminated_rows))
    decontaminated_df = drop_contaminated(
        docs_df, add_conflicting_columns(benchmark_df)
    )
    assert decontaminated_df.columns == docs_df.columns
    assert collect_sorted_rows(decontaminated_df.select("doc_id", "text")) == sort_rows(
        clean_rows
    )


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, "text")]
    assert (
        collect_tuples(drop_contaminated(documents(spark, rows), benchmark(spark, [])))
        == rows
    )
    assert (
        collect_tuples(drop_contaminated(documents(spark, []), benchmark(spark, rows)))
        == []
    )
