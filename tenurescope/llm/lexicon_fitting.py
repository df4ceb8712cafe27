"""Fit the entries and weights of a toxicity lexicon from labelled documents."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenurescope.llm.frames import select_id_and_text
from tenurescope.llm.toxicity import (
    Lexicon,
    normalise_words,
    length_scale,
    score_toxicity,
)
from tenurescope.llm.words import iter_text_chunks
from tenurescope.sources.scratch import materialize

_STEM_LENGTHS = range(4, 9)
_CHUNK_BYTES = 4 << 20

# Minimum number of toxic texts containing an entry, and its minimum lift over clean texts.
_LEAST_TEXTS, _LEAST_LIFT = 3, 4

_STEPS, _PENALTY = 600, 0.02


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    start: Lexicon = Lexicon(),
    max_examples: int = 30_000,
) -> Lexicon:
    """Extend the `start` lexicon using the documents whose `doc_id` has a 0 or 1 `toxic` label.

    At most `max_examples` labels are sampled by a hash of the id. Spark counts the words and stems
    in their texts and selects those strongly associated with toxic texts as candidates.
    A class-balanced sparse logistic regression on the hits then fits their weights and drops
    uninformative entries.

    Null ids and labels are excluded. Texts are deduplicated and treated as toxic if any label is 1.
    A null text is treated as empty (an example with no hits), and long texts are not truncated.
    Other columns are ignored. If either class has no examples, `start` is returned unchanged.
    """
    toxic = F.col("toxic").cast("int")
    valid_labels = labels.filter(F.col("doc_id").isNotNull() & toxic.isin(0, 1))
    valid_labels = valid_labels.select("doc_id", toxic.alias("toxic"))
    # Downsample before the limit so that no single task has to merge every partition's top rows.
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) / 2**40
    downsampled = valid_labels.filter(
        sample_key * valid_labels.count() < 2 * max_examples
    )
    sample = F.broadcast(
        downsampled.orderBy(sample_key, "doc_id", "toxic").limit(max_examples)
    )
    labelled = select_id_and_text(docs).join(sample, "doc_id")
    examples = materialize(labelled.groupBy("text").agg(F.max("toxic").alias("toxic")))
    n_toxic, n_clean = examples.agg(
        F.count_if(toxic == 1), F.count_if(toxic == 0)
    ).first()
    if not n_toxic or not n_clean:
        return start

    candidates = _select_discriminative_entries(examples, n_toxic, n_clean)
    trial = replace(start, weights=dict.fromkeys(candidates, 0.0) | dict(start.weights))
    matched = score_toxicity(examples, trial).select("toxic", "n_words", "hits")
    return _weigh(trial, sorted(zip(*matched.toArrow().to_pydict().values())))


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word and stem's document frequency per chunk, overall and in toxic texts."""
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        doc_counts, toxic_counts = Counter(), Counter()
        texts = chunk["text"].cast(pa.binary()).to_pylist()
        for text, is_toxic in zip(texts, chunk["toxic"].to_pylist()):
            words = set(normalise_words(text.decode(errors="replace")))
            words |= {
                f"{word[:n]}*"
                for n in _STEM_LENGTHS
                for word in words
                if len(word) >= n
            }
            doc_counts.update(words)
            if is_toxic:
                toxic_counts.update(words)
        yield pa.record_batch(
            {
                "entry": pa.array(list(doc_counts), pa.string()),
                "texts": pa.array(list(doc_counts.values()), pa.int64()),
                "toxic": pa.array(
                    [toxic_counts.get(entry, 0) for entry in doc_counts], pa.int64()
                ),
            }
        )


def _select_discriminative_entries(
    examples: DataFrame, n_toxic: int, n_clean: int
) -> list[str]:
    counts = (
        examples.mapInArrow(_count_entries, "entry string, texts long, toxic long")
        .groupBy("entry")
        .agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    )
    toxic_count = F.col("toxic")
    lift = (toxic_count / n_toxic) / (
        (F.col("texts") - toxic_count + 1) / (n_clean + 1)
    )
    selected = counts.filter((toxic_count >= _LEAST_TEXTS) & (lift >= _LEAST_LIFT))
    return sorted(selected.select("entry").toArrow()["entry"].to_pylist())


def _deduplicate_entry_hits(
    trial: Lexicon, examples: list[tuple]
) -> dict[str, list[tuple[int, float]]]:
    """Map each entry to its (example index, length-scaled hit count) pairs.

    Entries with identical hits, such as a word and its stems, are deduplicated. The one with the
    highest weight in `trial` is kept, with ties going to the longest.
    """
    hits_by_entry = defaultdict(list)
    for row_idx, (_, n_words, hits) in enumerate(examples):
        for entry, count in hits:
            hits_by_entry[entry].append((row_idx, count / length_scale(n_words)))
    sorted_entries = sorted(
        hits_by_entry, key=lambda entry: (trial.weights[entry], len(entry), entry)
    )
    entry_by_hits = {tuple(hits_by_entry[entry]): entry for entry in sorted_entries}
    return {entry: hits_by_entry[entry] for entry in entry_by_hits.values()}


def _weigh(trial: Lexicon, examples: list[tuple]) -> Lexicon:
    """Fit an L1-regularised logistic regression, using the `trial` weights as lower bounds.

    Uses accelerated projected gradient descent, with a per-weight step size derived from a
    curvature bound. The last weight is the bias.
    """
    hits = _deduplicate_entry_hits(trial, examples)
    columns = [*hits.values(), [(row_idx, 1.0) for row_idx in range(len(examples))]]
    coo_entries = [
        (col_idx, *cell) for col_idx, column in enumerate(columns) for cell in column
    ]
    col_idx, row_idx, values = map(np.array, zip(*coo_entries))
    labels = np.array([example[0] for example in examples])
    sample_weights = np.where(labels, 1 / labels.mean() - 1, 1)

    lower_bounds = np.array([*(trial.weights[entry] for entry in hits), -np.inf])
    penalty = np.append(np.full(len(hits), _PENALTY), 0)
    curvature = (
        np.bincount(
            col_idx, values**2 * (sample_weights * np.bincount(row_idx))[row_idx]
        )
        / 4
    )
    weights = lookahead = np.maximum(lower_bounds, 0)
    for step in range(_STEPS):
        probs = (1 + np.tanh(np.bincount(row_idx, values * lookahead[col_idx]) / 2)) / 2
        gradient = (
            np.bincount(col_idx, values * (sample_weights * (probs - labels))[row_idx])
            + penalty
        )
        updated = np.maximum(lookahead - gradient / curvature, lower_bounds)
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    fitted = {**trial.weights, **dict(zip(hits, weights.tolist()))}
    nonzero_weights = {entry: weight for entry, weight in fitted.items() if weight}
    return replace(trial, weights=nonzero_weights, bias=float(weights[-1]))
