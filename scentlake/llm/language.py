"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its character n-grams, its prefixes and suffixes, and its frequency in each language's
lexicon. Learned transition scores link neighbouring words, so context resolves ambiguous words while a text can
still switch language. Corpora only have document-level labels, so code-switched training sequences are synthesised
by concatenating runs of words from different documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scentlake.llm.arrays import (
    run_start_mask,
    to_list_array,
    sizes_to_group_ids,
    ranges,
    records,
)
from scentlake.llm.chains import forward_backward
from scentlake.llm.tables import stored, deterministic_uniform, with_struct_fields
from scentlake.llm.texts import (
    ALPHABETIC,
    Words,
    character_ngrams,
    split_words,
    make_text_udf,
    split_text_batches,
)
from scentlake.operators.workers import register_module_by_value
from scentlake.sources.scratch import scratch_scope

register_module_by_value(__name__)

UNDETERMINED = "und"
PASSAGES_PER_LANGUAGE = 2_000
PASSAGE_CHARS = 256
MIN_LEXICON_SHARE = 5e-5
MAX_LANGUAGES = 256

_LONGEST_NGRAM, _LONGEST_AFFIX = 3, 4
_HASH_BITS = 17
# A lexicon feature combines a language with the log2 bucket of the word's relative frequency in that language.
_FREQUENCY_BANDS = 32
# Tasks hold a few values per word and language, so the text batch size in bytes is this divided by the language count.
_WORKING_MEMORY_BYTES = 16 << 20
_MEAN_RUN_WORDS = 24
_CHAIN_WORDS = 64
_BATCH_WORDS = 4_096
_EPOCHS, _LEARNING_RATE = 2, 0.1

_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<lang string, first_word bigint, n_words bigint>>"


def _tokenize(texts: pa.Array) -> Words:
    words = split_words(texts, ALPHABETIC).lowered()
    return words.only(
        pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
            zero_copy_only=False
        )
    )


@dataclass(frozen=True)
class LanguageModel:
    """A CRF tagger. `lexicon` holds the features of frequent words; `weights` has shape (languages, features)."""

    languages: list[str]
    lexicon: pa.Table
    weights: np.ndarray
    transitions: np.ndarray

    def features(
        self, vocabulary: pa.StringArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of vocabulary indices and feature IDs, one feature type at a time."""
        for ngrams in character_ngrams(vocabulary, range(1, _LONGEST_AFFIX + 2)):
            selector = slice(None) if ngrams.size <= _LONGEST_NGRAM else ngrams.is_affix
            yield ngrams.words[selector], (
                ngrams.hashes[selector] >> np.uint64(64 - _HASH_BITS)
            ).view(np.int64)
        feature_ids = (
            self.lexicon["features"]
            .combine_chunks()
            .take(pc.index_in(vocabulary, self.lexicon["word"]))
        )
        yield sizes_to_group_ids(
            feature_ids.value_lengths().fill_null(0).to_numpy()
        ), feature_ids.flatten().to_numpy()

    def emissions(self, vocabulary: pa.StringArray) -> np.ndarray:
        """Return the emission score for each word and language."""
        scores = np.zeros((len(vocabulary), len(self.languages)), np.float32)
        for word_indices, feature_ids in self.features(vocabulary):
            for language, weights in enumerate(self.weights):
                scores[:, language] += np.bincount(
                    word_indices, weights[feature_ids], len(vocabulary)
                )
        return scores

    def predict(self, texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        names = pa.array([*self.languages, UNDETERMINED])
        marginals = forward_backward(
            self.emissions(words.vocabulary)[words.ids], self.transitions, words.counts
        ).labels
        text_ids = sizes_to_group_ids(words.counts)
        totals = np.stack(
            [np.bincount(text_ids, column, len(texts)) for column in marginals.T],
            axis=1,
        )
        predicted = names.take(
            np.where(words.counts > 0, totals.argmax(axis=1), len(self.languages))
        )
        scores = np.minimum(totals.max(axis=1) / np.maximum(words.counts, 1), 1.0)

        labels = marginals.argmax(axis=1)
        starts = np.flatnonzero(run_start_mask(labels) | run_start_mask(text_ids))
        spans = records(
            lang=names.take(labels[starts]),
            first_word=starts - words.offsets[text_ids[starts]],
            n_words=np.diff(starts, append=len(labels)),
        )
        return records(
            lang_pred=predicted,
            score=pc.if_else(pc.equal(predicted, UNDETERMINED), 0.0, scores),
            spans=to_list_array(np.searchsorted(starts, words.offsets), spans),
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for chunk in split_text_batches(
                [batch.filter(pc.equal(batch["lang"], language))],
                _WORKING_MEMORY_BYTES // 4,
            ):
                words = _tokenize(chunk["text"])
                counts = np.bincount(words.ids)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(counts)),
                        "word": words.vocabulary,
                        "n": counts,
                    }
                )


def _build_lexicon(
    counts: DataFrame, languages: DataFrame, min_share: float
) -> pa.Table:
    """Return word and features for words with relative frequency >= `min_share` (at most 1/min_share per language)."""
    frequency = F.col("n") / F.col("n_words")
    band = F.least(F.floor(-F.log2(frequency)), F.lit(_FREQUENCY_BANDS - 1))
    feature_id = (1 << _HASH_BITS) + F.col("label") * _FREQUENCY_BANDS + band
    frequent_words = counts.join(languages, "lang").filter(frequency >= min_share)
    return (
        frequent_words.groupBy("word")
        .agg(F.sort_array(F.collect_list(feature_id)).alias("features"))
        .toArrow()
    )


def _sample_passages(
    texts: DataFrame, languages: DataFrame, per_language: int
) -> pa.Table:
    """Sample up to `per_language` distinct passages (label, text) uniformly from each language's text."""
    sample_rate = F.least(
        1.5 * per_language * PASSAGE_CHARS / F.col("n_chars"), F.lit(1.0)
    )
    hashed = texts.join(languages, "lang").withColumn("lot", F.xxhash64("text"))
    starts = F.sequence(F.lit(1), F.length("text"), F.lit(PASSAGE_CHARS))
    sampled_starts = F.filter(
        starts, lambda start: deterministic_uniform("lot", start) < sample_rate
    )
    substrings = F.transform(
        sampled_starts, lambda start: F.substring("text", start, PASSAGE_CHARS)
    )
    passages = hashed.select("label", F.explode(substrings).alias("text")).distinct()
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy(F.xxhash64("text"), "text")
    )
    sample = (
        passages.withColumn("place", row_number)
        .filter(F.col("place") <= per_language)
        .toArrow()
    )
    return sample.sort_by([("label", "ascending"), ("place", "ascending")])


def _shuffle_word_runs(words: Words, rng: np.random.Generator) -> np.ndarray:
    """Split the passages into short runs, shuffle the runs and return the word positions in that order."""
    is_run_start = run_start_mask(sizes_to_group_ids(words.counts)) | (
        rng.random(len(words.ids)) < 1 / _MEAN_RUN_WORDS
    )
    starts = np.flatnonzero(is_run_start)
    order = rng.permutation(len(starts))
    return ranges(starts[order], np.diff(starts, append=len(is_run_start))[order])


def _compute_gradients(
    model: LanguageModel, words: pa.StringArray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split labelled words into sequences and return the log-likelihood gradients for weights and transitions."""
    lengths = np.bincount(np.arange(len(labels)) // _CHAIN_WORDS)
    expected = forward_backward(model.emissions(words), model.transitions, lengths)
    observed = np.eye(len(model.languages))[labels]
    word_indices, feature_ids = map(np.concatenate, zip(*model.features(words)))
    errors = (observed - expected.labels).T
    weight_grads = np.stack(
        [
            np.bincount(feature_ids, error[word_indices], model.weights.shape[1])
            for error in errors
        ]
    )
    next_positions = np.flatnonzero(np.arange(len(labels)) % _CHAIN_WORDS)
    return (
        weight_grads,
        observed[next_positions - 1].T @ observed[next_positions]
        - expected.transitions,
    )


def _train(model: LanguageModel, passages: pa.Table, seed: int) -> None:
    """Train the model in place with AdaGrad, maximising the likelihood of code-switched sequences."""
    words = _tokenize(passages["text"].combine_chunks())
    rng = np.random.default_rng(seed)
    labels = np.repeat(passages["label"].to_numpy(), words.counts)
    parameters = (model.weights, model.transitions)
    # Transitions use a higher learning rate because each competes with the sum of a word's many feature weights.
    rates = (_LEARNING_RATE, 10 * _LEARNING_RATE)
    accumulators = [np.ones_like(param) for param in parameters]
    for _ in range(_EPOCHS):
        positions = _shuffle_word_runs(words, rng)
        for start in range(0, len(positions), _BATCH_WORDS):
            batch = positions[start : start + _BATCH_WORDS]
            gradients = _compute_gradients(
                model, words.vocabulary.take(words.ids[batch]), labels[batch]
            )
            for param, rate, accumulator, gradient in zip(
                parameters, rates, accumulators, gradients
            ):
                accumulator += gradient**2
                param += rate * gradient / np.sqrt(accumulator)


@scratch_scope()
def fit(
    docs: DataFrame,
    passages_per_language: int = PASSAGES_PER_LANGUAGE,
    min_lexicon_share: float = MIN_LEXICON_SHARE,
    max_languages: int = MAX_LANGUAGES,
    seed: int = 0,
) -> LanguageModel:
    """Train a language identification model on `docs` (text, lang).

    The lexicon is built from word counts over all documents. The weights are fitted on a sample of at most
    `passages_per_language` passages of `PASSAGE_CHARS` characters per language. Rows with a null language or no
    letters are ignored; if no rows remain, the model predicts `UNDETERMINED` for every text.

    The model is shipped to every task and takes about a megabyte per language. If there are more than `max_languages`
    languages, a ValueError is raised before any data of that size is collected.
    """
    texts = (
        docs.select("lang", F.make_valid_utf8("text").alias("text"))
        .dropna()
        .filter(F.col("text") != "")
    )
    partial_counts = texts.mapInArrow(
        _count_words, "lang string, word string, n bigint"
    )
    counts = stored(partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n")))
    n_chars = F.sum(F.col("n") * (F.length("word") + 1)).alias("n_chars")
    language_stats = counts.groupBy("lang").agg(F.sum("n").alias("n_words"), n_chars)
    totals = language_stats.orderBy("lang").limit(max_languages + 1).toArrow()
    if len(totals) > max_languages:
        raise ValueError(
            f"lang has more than {max_languages} values; clean the labels or raise max_languages."
        )
    languages = F.broadcast(
        docs.sparkSession.createDataFrame(
            totals.append_column("label", [np.arange(len(totals))])
        )
    )

    names = totals["lang"].to_pylist() or [UNDETERMINED]
    weights = np.zeros(
        (len(names), (1 << _HASH_BITS) + len(names) * _FREQUENCY_BANDS), np.float32
    )
    lexicon = _build_lexicon(counts, languages, min_lexicon_share).combine_chunks()
    model = LanguageModel(names, lexicon, weights, np.zeros((len(names), len(names))))
    _train(model, _sample_passages(texts, languages, passages_per_language), seed)
    return model


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every word in each row's text, without a shuffle. Adds or replaces three columns:

    - lang_pred: the language with the largest expected fraction of the words, with ties broken by name.
    - score: that fraction.
    - spans: runs of words with the same most probable language. Positions are 0-based and skip words with no letters.

    A text that is null or has no letters is `UNDETERMINED`, with score 0 and no spans.
    """
    predict_udf = make_text_udf(
        model.predict,
        _PREDICTION_SCHEMA,
        _WORKING_MEMORY_BYTES // max(len(model.languages), 4),
    )
    return with_struct_fields(docs, predict_udf(F.make_valid_utf8("text")))
