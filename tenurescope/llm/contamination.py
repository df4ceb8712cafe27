"""Benchmark contamination detection in training documents using a positional inverted index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenurescope.llm.frames import let, text_or_empty, extract_terms
from tenurescope.llm.postings import PostingsIndex
from tenurescope.sources.scratch import materialize_and_clean_up, new_scoped_folder


def build_benchmark_ngrams(benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Return the distinct `window`-grams per `item_id` as `terms`. Shorter items give one n-gram."""

    def build_ngrams(terms: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(terms) - window + 1, F.lit(1)))
        return F.transform(starts, lambda start: F.slice(terms, start, window))

    ngrams = let(extract_terms(text_or_empty()), build_ngrams)
    return benchmark.select("item_id", F.explode(ngrams).alias("terms")).distinct()


def measure_contamination(
    index: PostingsIndex,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    slop: int = 2,
) -> DataFrame:
    """Measure how much of each indexed document overlaps with the benchmark.

    Returns `doc_id`, `text_hash`, `n_words`, `n_hit` (words covered by exact n-gram matches),
    `items` (sorted ids of the matched items) and `contaminated`, which is true if `n_hit` is
    nonzero and at least `min_percent` of the words. `near_items` lists items that match only with
    up to `slop` inserted words; these do not affect `contaminated`.

    In both documents and items, null and empty texts have no words and long texts are not
    truncated. Each row is evaluated independently, even if its id is duplicated or null. Duplicate
    items count once. An item with a null id contributes to `n_hit` but is not listed. An empty
    benchmark matches nothing, and an empty index returns no rows. Other columns are ignored.
    """
    matches = index.search(build_benchmark_ngrams(benchmark, window), slop)
    is_exact = F.col("exact")
    doc_matches = matches.groupBy("segment", "row").agg(
        F.collect_set(F.when(is_exact, F.struct("start", "end"))).alias("spans"),
        F.collect_set(F.when(is_exact, F.col("item_id"))).alias("items"),
        F.collect_set(F.when(~is_exact, F.col("item_id"))).alias("near_items"),
    )
    metrics = index.documents.join(doc_matches, ["segment", "row"], "left").select(
        "doc_id",
        "text_hash",
        "n_words",
        F.coalesce(_count_covered_positions(F.col("spans")), F.lit(0)).alias("n_hit"),
        F.coalesce(F.sort_array("items"), F.array()).alias("items"),
        F.coalesce(
            F.sort_array(F.array_except("near_items", "items")), F.array()
        ).alias("near_items"),
    )
    n_hit = F.col("n_hit")
    return metrics.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows flagged by `measure_contamination`, preserving all input columns."""

    def find_contaminated() -> DataFrame:
        index = PostingsIndex.build(
            docs, new_scoped_folder(docs.sparkSession, "postings")
        )
        metrics = measure_contamination(index, benchmark, window, min_percent, slop=0)
        return metrics.filter("contaminated").select("doc_id", "text_hash")

    contaminated = materialize_and_clean_up(docs.sparkSession, find_contaminated)
    same_text = F.xxhash64(docs["text"].cast("string")) == contaminated["text_hash"]
    return docs.join(
        contaminated,
        docs["doc_id"].eqNullSafe(contaminated["doc_id"]) & same_text,
        "anti",
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by the union of the spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc.end, span.end)
        total = acc.total + end - F.greatest(acc.end, span.start)
        return F.struct(total.alias("total"), end.alias("end"))

    zero = F.lit(0).cast("long")
    initial = F.struct(zero.alias("total"), zero.alias("end"))
    return F.aggregate(F.sort_array(spans), initial, merge_span).total
