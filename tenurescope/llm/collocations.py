"""Collocation mining with Apriori candidate generation and double-array trie counting.

1. Texts are dictionary-encoded and materialized once as blocks. A symbol is a (word, language)
   pair, which later passes identify by a 64-bit hash.
2. Each n-gram is assigned to a bucket by the hashes of its prefix and suffix (n-1)-grams.
   A bucket's count is an upper bound on the count of any phrase in it (Park, Chen and Yu, 1995).
3. Starting from the frequent words, two overlapping candidates are joined into a longer one if
   their bucket is frequent. This retains every frequent phrase and avoids a cross join of words.
4. Tries count the candidates exactly in each block, and Spark sums the per-block counts.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenurescope.llm.frames import text_or_empty, write_large_rows
from tenurescope.llm.tallies import SCATTER, KeyCounts, aggregate_counts
from tenurescope.llm.tries import DoubleArrayTrie
from tenurescope.llm.words import (
    ASCII_LOWER_TABLE,
    TokenizedTexts,
    iter_rows,
    single_row_batch,
    iter_text_chunks,
)
from tenurescope.operators.joins import lookup_join
from tenurescope.operators.ranking import with_row_number
from tenurescope.sources.scratch import (
    materialize,
    materialize_and_clean_up,
    new_scoped_folder,
)

UNKNOWN_LANGUAGE = "und"

# Lowercases A-Z and maps every segment delimiter to a full stop.
_SEGMENT_BYTE_TABLE = ASCII_LOWER_TABLE.translate(
    bytes.maketrans(b",;:!?\n\v\f\r", b".........")
)

_BLOCK_SCHEMA = "symbols array<string>, counts array<long>, codes binary"
_COUNTS_SCHEMA = "number long, a long"

# Estimated size of one candidate in a trie, and the target size of each trie shard.
_CANDIDATE_BYTES, _TRIE_BYTES = 64, 12 << 20


@dataclass(frozen=True)
class PhraseRules:
    """Phrase selection criteria: 2 to `most_words` words and at least `least_count` occurrences.

    A phrase is dropped as subsumed if a longer qualifying phrase that contains it accounts for
    at least `absorbed_percent` of its occurrences.
    """

    most_words: int = 3
    least_count: int = 10
    absorbed_percent: int = 50

    def __post_init__(self):
        if self.most_words < 2 or self.least_count < 1:
            raise ValueError("A phrase has at least two words and one occurrence.")


def mine_collocations(
    docs: DataFrame,
    rules: PhraseRules = PhraseRules(),
    block_bytes: int = 4 << 20,
    broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Return each `phrase` per `lang` that satisfies `rules`, with `a`, `l`, `r`, `n` and `score`.

    Texts are split into segments on line breaks and any of `.,;:!?`, then tokenized on spaces and
    tabs, with A-Z lowercased. `n` is the language's total word count and `a` is the phrase count
    within segments, including overlaps. Splitting a phrase in two gives parts with counts `l` and
    `r`, and the exact score floor(1,000,000 * a^2 / (l * r)). The lowest-scoring split is used,
    with ties going to the first.

    Tries are broadcast if their estimated total size is at most `broadcast_bytes`. Otherwise each
    block is joined to only the candidates in its own buckets. Both strategies give the same counts.

    A null or empty `text` has no words, long texts are not truncated, and a null `lang` becomes
    `und`. Duplicate rows are counted again, other columns are ignored, and empty input returns
    no rows.
    """

    def mine() -> DataFrame:
        blocks = _write_encoded_blocks(docs, block_bytes)
        symbol_counts = blocks.select(F.inline(F.arrays_zip("symbols", "counts")))
        word_counts = materialize(
            symbol_counts.groupBy("symbols").agg(F.sum("counts")).toDF("symbol", "a")
        )
        lang_totals = word_counts.groupBy(_symbol_language().alias("lang")).agg(
            F.sum("a").alias("n")
        )
        n_words = word_counts.agg(F.sum("a")).first()[0] or 0
        buckets = materialize(_find_frequent_buckets(blocks, n_words, rules))
        unigrams, *levels = _candidates(word_counts, buckets, rules)
        candidates = reduce(DataFrame.union, levels)
        estimated_bytes = candidates.count() * _CANDIDATE_BYTES
        if estimated_bytes <= broadcast_bytes:
            counts = _count_with_broadcast_tries(
                blocks, candidates, estimated_bytes // _TRIE_BYTES + 1, n_words
            )
        else:
            counts = _count_with_block_tries(blocks, candidates, rules.most_words)
        scored = _score_candidates(
            candidates, counts.union(unigrams.select("number", "a")), rules
        )
        columns = ["lang", "phrase", "a", "l", "r", "n", "score"]
        return lookup_join(scored, lang_totals, "lang").select(columns)

    return materialize_and_clean_up(docs.sparkSession, mine)


def top_collocations(collocations: DataFrame, per_language: int) -> DataFrame:
    """Return the top phrases per language with their `rank`, by score, then `a`, then byte order.

    Ranking is distributed across tasks, even if one language has most of the phrases.
    """
    ranked = with_row_number(
        collocations, ["lang"], [F.desc("score"), F.desc("a"), "phrase"], "rank"
    )
    top_phrases = ranked.filter(F.col("rank") <= per_language)
    return top_phrases.select("lang", "rank", *collocations.drop("lang").columns)


def _symbol_language() -> Column:
    return F.split("symbol", " ", 2)[1]


def _ngram_fingerprints(buckets: np.ndarray) -> np.ndarray:
    """Return a 32-bit n-gram fingerprint per bucket. Unigrams use the high 32 bits of their hash."""
    return buckets * SCATTER >> 32


def _write_encoded_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Write one row per `block` id with its distinct `symbols`, `counts`, `hashes` and `codes`."""
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    blocks = docs.select(text_or_empty().alias("text"), lang.alias("lang")).mapInArrow(
        lambda batches: map(_encode_chunk, iter_text_chunks(batches, block_bytes)),
        _BLOCK_SCHEMA,
    )
    hashes = F.transform("symbols", lambda symbol: F.xxhash64(symbol))
    blocks_with_ids = blocks.withColumns(
        {"block": F.monotonically_increasing_id(), "hashes": hashes}
    )
    return write_large_rows(
        blocks_with_ids, new_scoped_folder(docs.sparkSession, "blocks")
    )


def _encode_chunk(chunk: pa.Table) -> pa.RecordBatch:
    """Dictionary-encode the texts as one sequence of symbol codes, with -1 after each segment."""
    texts = chunk["text"].cast(pa.large_binary()).to_pylist()
    delimited = [
        text.translate(_SEGMENT_BYTE_TABLE).replace(b".", b" . ") + b" ."
        for text in texts
    ]
    tokens = TokenizedTexts(pa.array(delimited, pa.large_binary()))
    words = tokens.tokens.dictionary_encode()
    langs = chunk["lang"].combine_chunks().dictionary_encode()
    pairs = (
        words.indices.to_numpy().astype(np.int64) << 32
        | langs.indices.to_numpy()[tokens.rows]
    )
    encoded = pc.if_else(pc.equal(tokens.tokens, "."), None, pairs).dictionary_encode()
    word_ids, lang_ids = np.divmod(encoded.dictionary.to_numpy(), 2**32)
    symbol_parts = words.dictionary.take(word_ids), langs.dictionary.take(lang_ids)
    codes = encoded.indices.fill_null(-1).to_numpy()
    return single_row_batch(
        symbols=pc.binary_join_element_wise(
            *[part.cast(pa.string()) for part in symbol_parts], " "
        ),
        counts=np.bincount(codes + 1)[1:],
        codes=codes.tobytes(),
    )


def _read_block_codes(block: pa.StructScalar) -> np.ndarray:
    return np.frombuffer(block["codes"].as_buffer(), np.int32)


def _count_bucket_hits(block: pa.StructScalar, max_words: int) -> KeyCounts:
    """Return the distinct buckets of a block's n-grams and the count for each.

    A bucket key concatenates the fingerprints of the n-gram's prefix and suffix (n-1)-grams.
    """
    codes = _read_block_codes(block)
    fingerprints = (np.append(block["hashes"].values, 0).view(np.uint64) >> 32)[codes]
    in_segment, bucket_arrays = codes >= 0, []
    for _ in range(1, max_words):
        buckets = fingerprints[:-1] << 32 | fingerprints[1:]
        in_segment = in_segment[:-1] & in_segment[1:]
        bucket_arrays.append(buckets[in_segment])
        fingerprints = _ngram_fingerprints(buckets)
    return np.unique(np.concatenate(bucket_arrays), return_counts=True)


def _find_frequent_buckets(
    blocks: DataFrame, n_words: int, rules: PhraseRules
) -> DataFrame:
    """Return each `bucket` that meets the minimum count, with its n-gram fingerprint as `mark`."""

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[KeyCounts]:
        return (
            _count_bucket_hits(block, rules.most_words) for block in iter_rows(batches)
        )

    def filter_frequent(buckets: np.ndarray, totals: np.ndarray) -> pa.Table:
        frequent = buckets[totals >= rules.least_count]
        return pa.table(
            {
                "bucket": frequent.view(np.int64),
                "mark": _ngram_fingerprints(frequent).view(np.int64),
            }
        )

    encoded = blocks.select("hashes", "codes")
    n_ngrams = n_words * (rules.most_words - 1)
    return aggregate_counts(
        encoded, count_buckets, n_ngrams, filter_frequent, "bucket long, mark long"
    )


def _candidates(
    word_counts: DataFrame, buckets: DataFrame, rules: PhraseRules
) -> Iterator[DataFrame]:
    """Yield the candidate (`lang`, `phrase`) rows for each n-gram length, starting with unigrams.

    Each candidate has a unique id in `number` and its word `hashes`. `firsts` and `rests` hold
    the ids of the prefix and suffix at each split point, in order.
    """

    def assign_ids(level: DataFrame, length: int) -> DataFrame:
        candidate_id = F.monotonically_increasing_id() * rules.most_words + length
        return materialize(level.withColumn("number", candidate_id))

    unigrams = word_counts.filter(F.col("a") >= rules.least_count).select(
        "a",
        _symbol_language().alias("lang"),
        F.substring_index("symbol", " ", 1).alias("phrase"),
        F.array(F.xxhash64("symbol")).alias("hashes"),
        F.shiftrightunsigned(F.xxhash64("symbol"), 32).alias("mark"),
        *[F.array().cast("array<long>").alias(name) for name in ("firsts", "rests")],
    )
    yield (prev_level := assign_ids(unigrams, 1))
    join_keys = {
        "head_mark": F.shiftrightunsigned("bucket", 32),
        "tail_mark": F.col("bucket").bitwiseAND(2**32 - 1),
    }
    for length in range(2, rules.most_words + 1):
        prefixes = prev_level.select(
            F.col("mark").alias("head_mark"),
            F.col("hashes").alias("head"),
            F.substring_index("phrase", " ", 1).alias("first_word"),
            F.array_append("firsts", F.col("number")).alias("firsts"),
        )
        suffixes = prev_level.select(
            F.col("mark").alias("tail_mark"),
            F.col("hashes").alias("tail"),
            *[
                "lang",
                "phrase",
                F.array_prepend("rests", F.col("number")).alias("rests"),
            ],
        )
        with_prefixes = buckets.withColumns(join_keys).join(prefixes, "head_mark")
        overlaps = F.slice("head", 2, length - 2) == F.slice("tail", 1, length - 2)
        joined = with_prefixes.join(suffixes, "tail_mark").filter(overlaps)
        level = joined.select(
            *["lang", "bucket", "mark", "firsts", "rests"],
            F.concat_ws(" ", "first_word", "phrase").alias("phrase"),
            F.concat(F.slice("head", 1, 1), "tail").alias("hashes"),
        )
        yield (prev_level := assign_ids(level, length))


def _count_with_broadcast_tries(
    blocks: DataFrame, candidates: DataFrame, n_tries: int, n_words: int
) -> DataFrame:
    """Count occurrences `a` per candidate `number` using broadcast tries, omitting zero counts."""
    shard = F.pmod(F.col("hashes")[0], F.lit(n_tries)).alias("shard")
    shards = candidates.select("number", "hashes", shard).groupBy("shard")
    serialized_tries = materialize(shards.applyInArrow(_serialize_trie, "trie binary"))
    sc = blocks.sparkSession.sparkContext
    broadcasts = [
        sc.broadcast(pickle.loads(row.trie))
        for row in serialized_tries.toLocalIterator()
    ]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[KeyCounts]:
        tries = [broadcast.value for broadcast in broadcasts]
        totals = [np.zeros_like(numbers) for numbers, _ in tries]
        for block in iter_rows(batches):
            for total, (_, arrays) in zip(totals, tries):
                total += DoubleArrayTrie(*arrays).count(
                    block["hashes"].values, _read_block_codes(block)
                )
        for total, (numbers, _) in zip(totals, tries):
            yield numbers[total > 0], total[total > 0]

    try:
        encoded = blocks.select("hashes", "codes")
        return materialize(
            aggregate_counts(
                encoded, count_partition, n_words, _nonzero_counts, _COUNTS_SCHEMA
            )
        )
    finally:
        for broadcast in broadcasts:
            broadcast.destroy()


def _count_with_block_tries(
    blocks: DataFrame, candidates: DataFrame, max_words: int
) -> DataFrame:
    """Count candidates using one trie per block, limited to the candidates in its buckets."""

    def emit_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            buckets, _ = _count_bucket_hits(block, max_words)
            block_ids = pa.repeat(block["block"], len(buckets))
            yield pa.record_batch(
                {"block": block_ids, "bucket": buckets.view(np.int64)}
            )

    def count_block(block_table: pa.Table, block_candidates: pa.Table) -> pa.Table:
        numbers = block_candidates["number"].to_numpy()
        if not len(block_candidates):
            return _nonzero_counts(numbers, numbers)
        (block,) = iter_rows(block_table.to_batches())
        trie = DoubleArrayTrie.build(block_candidates["hashes"].combine_chunks())
        return _nonzero_counts(
            numbers, trie.count(block["hashes"].values, _read_block_codes(block))
        )

    block_buckets = blocks.select("block", "hashes", "codes").mapInArrow(
        emit_buckets, "block long, bucket long"
    )
    grouped_candidates = (
        block_buckets.join(candidates, "bucket")
        .select("block", "number", "hashes")
        .groupBy("block")
    )
    grouped_blocks = blocks.select("block", "hashes", "codes").groupBy("block")
    block_counts = grouped_blocks.cogroup(grouped_candidates).applyInArrow(
        count_block, _COUNTS_SCHEMA
    )
    return materialize(block_counts.groupBy("number").agg(F.sum("a").alias("a")))


def _serialize_trie(candidates: pa.Table) -> pa.Table:
    """Build a trie of the candidates and pickle their ids and its raw arrays into one value."""
    trie = DoubleArrayTrie.build(candidates["hashes"].combine_chunks())
    return pa.table(
        {"trie": [pickle.dumps((candidates["number"].to_numpy(), tuple(trie)))]}
    )


def _nonzero_counts(numbers: np.ndarray, counts: np.ndarray) -> pa.Table:
    return pa.table(
        {"number": numbers[counts > 0].astype(np.int64), "a": counts[counts > 0]}
    )


def _score_candidates(
    candidates: DataFrame, counts: DataFrame, rules: PhraseRules
) -> DataFrame:
    """Return the count and lowest-scoring split of each frequent phrase that is not subsumed.

    If any longer phrase subsumes a phrase, so does one that has it as a prefix or suffix, because
    the intermediate phrases are at least as frequent. Checking the parts of every split is
    therefore enough to find all subsumed phrases.
    """
    phrases = candidates.join(counts.filter(F.col("a") >= rules.least_count), "number")
    interleaved = F.flatten(
        F.zip_with("firsts", "rests", lambda prefix, suffix: F.array(prefix, suffix))
    )
    exploded = phrases.select(
        "number", "a", F.posexplode(interleaved).alias("side", "part")
    )
    part_counts = materialize(exploded.join(counts.toDF("part", "f"), "part"))
    is_subsumed = 100 * F.col("a") >= rules.absorbed_percent * F.col("f")
    subsumed = part_counts.filter(is_subsumed).select(F.col("part").alias("number"))

    def score_split(split: int) -> Column:
        left_count = F.col(f"l{split}").alias("l")
        right_count = F.col(f"r{split}").alias("r")
        score = cohesion_score("a", f"l{split}", f"r{split}").alias("score")
        return F.when(
            left_count.isNotNull(),
            F.struct(score, F.lit(split).alias("cut"), left_count, right_count),
        )

    splits = range(1, rules.most_words)
    count_columns = [f"{side}{split}" for split in splits for side in "lr"]
    pivot_exprs = [
        F.max(F.when(F.col("side") == i, F.col("f"))) for i in range(len(count_columns))
    ]
    return (
        part_counts.groupBy("number", "a")
        .agg(*pivot_exprs)
        .toDF("number", "a", *count_columns)
        .join(subsumed, "number", "anti")
        .withColumn("weakest", F.array_min(F.array(*map(score_split, splits))))
        .select("number", "a", "weakest.*")
        .join(candidates.select("number", "lang", "phrase"), "number")
    )


def cohesion_score(joint_col: str, left_col: str, right_col: str) -> Column:
    """Return floor(1,000,000 * joint^2 / (left * right)), exact for counts of up to 16 digits."""
    joint, left, right = (
        F.col(name).cast("decimal(16, 0)") for name in (joint_col, left_col, right_col)
    )
    return F.call_function("div", joint * joint * 1_000_000, left * right)
