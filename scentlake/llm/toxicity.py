"""A linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

Based on Wang and Manning (ACL 2012). N-grams are extracted within words, so obfuscated and inflected insults
still share most of them. Features use n-gram density, so chance matches in long texts do not cause false positives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scentlake.llm.arrays import to_list_array, sizes_to_offsets, ranges, records
from scentlake.llm.tables import (
    bounded_sample,
    pack_rows,
    stored,
    unpack_rows,
    with_struct_fields,
)
from scentlake.llm.texts import (
    ALPHANUMERIC,
    Words,
    character_ngrams,
    split_words,
    make_text_udf,
    split_text_batches,
)
from scentlake.operators.workers import register_module_by_value
from scentlake.sources.scratch import scratch_scope

register_module_by_value(__name__)

MAX_LABELLED_EXAMPLES = 200_000
THRESHOLD = 0.5

_NGRAM_SIZES = range(3, 7)
_HASH_BITS = 22
# Longer texts are downweighted to this many words in the naive Bayes counts.
_FULL_WEIGHT_WORDS = 400
# Density is measured per _DENSITY_WORDS words. Padding the word count avoids extreme values for short texts.
_DENSITY_WORDS, _PADDING_WORDS = 300, 60
_EXAMPLES_PER_TASK = 25_000


def _ngram_buckets(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the vocabulary index and hash bucket of every n-gram, one n-gram size at a time."""
    for ngrams in character_ngrams(words.vocabulary, _NGRAM_SIZES):
        yield ngrams.words, (ngrams.hashes >> np.uint64(64 - _HASH_BITS)).astype(
            np.int32
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count one partition's n-grams per hash bucket, separately for clean and toxic texts."""
    counts = np.zeros((2, 1 << _HASH_BITS), np.float32)
    for batch in split_text_batches(batches):
        words, labels = (
            split_words(batch["text"], ALPHANUMERIC).lowered(),
            batch["label"].to_numpy(),
        )
        weights = _FULL_WEIGHT_WORDS / np.maximum(words.counts, _FULL_WEIGHT_WORDS)
        word_counts = [
            np.bincount(words.ids, np.repeat(weights * (labels == label), words.counts))
            for label in (0, 1)
        ]
        for vocab_ids, buckets in _ngram_buckets(words):
            for label in (0, 1):
                np.add.at(
                    counts[label],
                    buckets,
                    word_counts[label].astype(np.float32)[vocab_ids],
                )
    nonzero_buckets = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
    yield pa.record_batch(
        {
            "bucket": nonzero_buckets,
            "clean": counts[0, nonzero_buckets],
            "toxic": counts[1, nonzero_buckets],
        }
    )


@dataclass(frozen=True)
class ScaledNgrams:
    """The hash buckets selected as features, in ascending order, and their log-count ratios."""

    buckets: np.ndarray
    ratios: np.ndarray

    def matrix(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix in COO format (rows, columns, values), sorted by row and column."""
        words = split_words(texts, ALPHANUMERIC).lowered()
        is_feature = np.zeros(1 << _HASH_BITS, bool)
        is_feature[self.buckets] = True
        selected_ngrams = (
            (ids[is_feature[hashes]], hashes[is_feature[hashes]])
            for ids, hashes in _ngram_buckets(words)
        )
        vocab_ids, buckets = map(np.concatenate, zip(*selected_ngrams))
        columns = np.searchsorted(self.buckets, buckets[vocab_ids.argsort()])
        ngrams_per_word = np.bincount(vocab_ids, minlength=len(words.vocabulary))

        positions = np.flatnonzero(ngrams_per_word[words.ids])
        rows = np.searchsorted(words.offsets, positions, "right") - 1
        word_ids = words.ids[positions]
        flat_indices = (
            np.repeat(rows, ngrams_per_word[word_ids]) << _HASH_BITS
            | columns[
                ranges(
                    sizes_to_offsets(ngrams_per_word)[word_ids],
                    ngrams_per_word[word_ids],
                )
            ]
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        rows, columns = np.divmod(flat_indices, 1 << _HASH_BITS)
        densities = counts * _DENSITY_WORDS / (words.counts[rows] + _PADDING_WORDS)
        return rows, columns, np.log1p(densities) * self.ratios[columns]

    def vectors(self, texts: pa.Array) -> pa.Array:
        """Return the features as sparse Spark ML vectors."""
        rows, columns, values = self.matrix(texts)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return records(
            type=np.zeros(len(texts), np.int8),
            size=np.full(len(texts), len(self.buckets), np.int32),
            indices=to_list_array(offsets, columns.astype(np.int32)),
            values=to_list_array(offsets, values),
        )


@dataclass(frozen=True)
class ToxicityModel:
    features: ScaledNgrams
    weights: np.ndarray
    intercept: float

    def predict(self, texts: pa.Array, threshold: float) -> pa.Array:
        rows, columns, values = self.features.matrix(texts)
        margins = (
            np.bincount(rows, values * self.weights[columns], len(texts))
            + self.intercept
        )
        scores = np.exp(-np.logaddexp(0, -margins))
        return records(score=scores, predicted=(scores >= threshold).astype(np.int32))


def _get_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    label = F.max((F.col("toxic").cast("int") != 0).cast("int")).alias("label")
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(label)
    matched_labels = stored(doc_labels.join(docs.select("doc_id").distinct(), "doc_id"))
    sample = F.broadcast(bounded_sample(matched_labels, "doc_id", max_labelled))
    texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text")).join(
        sample, "doc_id"
    )
    return stored(texts.groupBy("text").agg(F.max("label").alias("label")))


def _compute_log_count_ratios(examples: DataFrame, min_ratio: float) -> ScaledNgrams:
    """Select buckets at least `min_ratio` times as frequent in one class as in the other, after add-one smoothing."""
    partial_counts = examples.mapInArrow(
        _count_ngrams, "bucket int, clean float, toxic float"
    )
    sums = [F.sum(label).alias(label) for label in ("clean", "toxic")]
    counts = stored(partial_counts.groupBy("bucket").agg(*sums))
    totals = {
        label: total or 1.0
        for label, total in counts.agg(*sums).first().asDict().items()
    }
    clean, toxic = (
        F.col(label) * min(totals.values()) / total + 1
        for label, total in totals.items()
    )
    ratios = counts.select("bucket", F.log(toxic / clean).alias("ratio"))
    selected = (
        ratios.filter(F.abs("ratio") >= math.log(min_ratio)).toArrow().sort_by("bucket")
    )
    return ScaledNgrams(selected["bucket"].to_numpy(), selected["ratio"].to_numpy())


@scratch_scope()
def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED_EXAMPLES,
    min_ratio: float = 4.0,
    penalty: float = 0.3,
) -> ToxicityModel:
    """Train the classifier on the `docs` (doc_id, text) that have `labels` (doc_id, toxic).

    At most `max_labelled` ids are sampled by hash, so the labels can be broadcast to avoid shuffling the corpus.
    An n-gram becomes a feature if its ratio reaches `min_ratio` in either direction. `penalty` is the L2
    regularisation strength relative to the summed logistic loss.

    Null labels and ids are ignored, texts are deduplicated, and conflicting labels resolve to toxic. Unless both
    classes are present, every text is scored with the smoothed toxic class prior, which is 0.25 with no labels.
    """
    examples = _get_labelled_texts(docs, labels, max_labelled)
    n_examples, n_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    features = _compute_log_count_ratios(examples, min_ratio)
    if not (0 < n_toxic < n_examples and len(features.buckets)):
        return ToxicityModel(
            features,
            np.zeros(len(features.buckets)),
            math.log((n_toxic + 0.5) / (n_examples - n_toxic + 1.5)),
        )

    vectors = make_text_udf(features.vectors, VectorUDT())("text").alias("features")
    training = stored(examples.select("label", vectors)).coalesce(
        math.ceil(n_examples / _EXAMPLES_PER_TASK)
    )
    lr_model = LogisticRegression(
        regParam=penalty / n_examples, standardization=False, maxIter=60, tol=1e-4
    ).fit(training)
    return ToxicityModel(features, lr_model.coefficients.toArray(), lr_model.intercept)


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add score (0 to 1) and predicted (1 if score >= `threshold`) for each row's full text, without a shuffle.

    Existing columns with these names are overwritten. Null or empty texts are scored from the intercept alone.
    """
    predict_udf = make_text_udf(
        partial(model.predict, threshold=threshold), "score double, predicted int"
    )
    return with_struct_fields(docs, predict_udf(F.make_valid_utf8("text")))


def remove_toxic_docs(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out rows that `with_toxicity` predicts to be toxic, preserving all input columns."""
    scored = with_toxicity(pack_rows(docs, text=F.col("text")), model, threshold)
    return unpack_rows(scored.filter(F.col("predicted") == 0))
