"""Licence scanning with a word-level generalised suffix automaton built from the licence texts.

Streaming a text through the automaton gives, at each word, the longest match in any licence. Long matches that occur
in order in both the text and a template are chained, so a notice is still detected with names filled in or a few
words changed. Each notice is reported with the template spans that it covers.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from scentlake.llm.arrays import sizes_to_group_ids, find_true_runs
from scentlake.llm.automaton import SuffixAutomaton
from scentlake.llm.licence_texts import PHRASES, TEMPLATES
from scentlake.llm.tables import with_struct_fields
from scentlake.llm.texts import ALPHANUMERIC, split_words, make_text_udf
from scentlake.operators.workers import register_module_by_value

register_module_by_value(__name__)

MIN_MATCH_WORDS = 3
MAX_GAP_WORDS = 12
MIN_COVERAGE = 0.8
# Templates of up to this many words are too short for partial matching and require full coverage.
SHORT_TEMPLATE_WORDS = 12

_LOCATION_FIELDS = {"label": pa.string(), "first_word": pa.int64()}
_TEMPLATE_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_NOTICE_TYPE = pa.struct(
    {
        **_LOCATION_FIELDS,
        "last_word": pa.int64(),
        "coverage": pa.float64(),
        "template_spans": _TEMPLATE_SPANS_TYPE,
    }
)
_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "phrases": pa.list_(pa.struct(_LOCATION_FIELDS)),
        "notices": pa.list_(_NOTICE_TYPE),
    }
)


class _Match(NamedTuple):
    """An exact match of `length` words, ending at `end` in the text and `template_end` in the template (exclusive)."""

    end: int
    template_end: int
    length: int


class _Chain(NamedTuple):
    """A sequence of matches that occur in order in both the text and the template, covering `covered` words of each."""

    covered: int
    first_word: int
    end: int
    template_spans: tuple[tuple[int, int], ...]

    def followed_by(self, match: _Match) -> "_Chain | None":
        """Return this chain extended by `match`, or None if the match does not advance it or the gap is too large."""
        n_added = min(
            match.length,
            match.end - self.end,
            match.template_end - self.template_spans[-1][1],
        )
        if n_added <= 0 or match.end - n_added - self.end > MAX_GAP_WORDS:
            return None
        span = (match.template_end - n_added, match.template_end)
        return _Chain(
            self.covered + n_added,
            self.first_word,
            match.end,
            (*self.template_spans, span),
        )


def _find_best_chains(matches: list[_Match], template_length: int) -> Iterator[_Chain]:
    """Yield the highest-coverage chain ending at each match of a single template."""
    active_chains = []
    for match in sorted(matches):
        active_chains = [
            chain
            for chain in active_chains
            if chain.end >= match.end - template_length - MAX_GAP_WORDS
        ]
        span = (match.template_end - match.length, match.template_end)
        new_chain = _Chain(match.length, match.end - match.length, match.end, (span,))
        active_chains.append(
            max(
                [
                    new_chain,
                    *filter(
                        None, (chain.followed_by(match) for chain in active_chains)
                    ),
                ]
            )
        )
        yield active_chains[-1]


def _deduplicate_notices(notices: list[dict]) -> list[dict]:
    """Return notices in text order, keeping the higher coverage when two (e.g. licence versions) match one passage."""
    deduped = []
    for notice in sorted(
        notices,
        key=lambda notice: (notice["first_word"], notice["last_word"], notice["label"]),
    ):
        candidates = [*deduped[-1:], notice]
        lengths = [
            candidate["last_word"] - candidate["first_word"] + 1
            for candidate in candidates
        ]
        overlap = (
            min(candidate["last_word"] for candidate in candidates)
            - notice["first_word"]
            + 1
        )
        if not deduped or overlap <= (
            0 if notice["label"] == deduped[-1]["label"] else max(lengths) / 2
        ):
            deduped.append(notice)
        elif (notice["coverage"], lengths[1]) > (deduped[-1]["coverage"], lengths[0]):
            deduped[-1] = notice
    return deduped


class LicenceScanner:
    """Finds exact matches of `phrases`, and approximate matches of `templates` that meet the coverage threshold.

    Both are sequences of (label, text) pairs. Words are runs of ASCII letters, digits and non-ASCII characters, with
    A-Z lowercased, so punctuation, comment markers and line breaks do not affect matching.
    """

    def __init__(
        self,
        phrases: Sequence[tuple[str, str]] = PHRASES,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        min_coverage: float = MIN_COVERAGE,
    ):
        self.labels = [label for label, _ in (*phrases, *templates)]
        self.n_phrases = len(phrases)
        self.min_coverage = min_coverage
        words = split_words(
            pa.array([text for _, text in (*phrases, *templates)], pa.string()),
            ALPHANUMERIC,
        )
        if not words.counts.all():
            raise ValueError("Every phrase and template needs at least one word.")
        sequences = [
            words.ids[start:end].tolist() for start, end in pairwise(words.offsets)
        ]
        self.vocabulary = words.vocabulary
        self.lengths = words.counts.tolist()
        self.automaton = SuffixAutomaton(sequences)
        self.min_length = min([MIN_MATCH_WORDS, *self.lengths])
        self.pairs = np.unique(
            [
                left << 32 | right
                for sequence in sequences
                for left, right in pairwise(sequence)
            ]
        )

    def _stretches(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return (text index, start, end) per candidate span. Matches cannot cross a bigram found in no licence."""
        in_vocab = tokens >= 0
        bigram_starts = np.flatnonzero(in_vocab[:-1] & in_vocab[1:])
        splits = (
            bigram_starts[
                ~np.isin(
                    tokens[bigram_starts] << 32 | tokens[bigram_starts + 1], self.pairs
                )
            ]
            + 1
        )
        starts, ends = find_true_runs(in_vocab, np.concatenate([offsets, splits]))
        long_enough = ends - starts >= self.min_length
        return zip(
            sizes_to_group_ids(np.diff(offsets))[starts[long_enough]].tolist(),
            starts[long_enough].tolist(),
            ends[long_enough].tolist(),
        )

    def _matches(
        self, tokens: list[int], first_word: int
    ) -> Iterator[tuple[int, _Match]]:
        """Yield (phrase or template index, match) for each maximal match in a candidate span."""
        longest = {}
        for end, (state, n_matched) in enumerate(
            self.automaton.matching_statistics(tokens), first_word + 1
        ):
            for pattern_id, template_end, length in self.automaton.occurrences(
                state, n_matched, self.min_length
            ):
                longest[pattern_id, end - length, template_end - length] = _Match(
                    end, template_end, length
                )
        for (pattern_id, _, _), match in longest.items():
            if match.length >= min(MIN_MATCH_WORDS, self.lengths[pattern_id]):
                yield pattern_id, match

    def _findings(self, matches: dict[int, list[_Match]]) -> dict:
        phrase_hits, notices = [], []
        for pattern_id, pattern_matches in matches.items():
            label, length = self.labels[pattern_id], self.lengths[pattern_id]
            if pattern_id < self.n_phrases:
                phrase_hits += (
                    (match.end - length, label)
                    for match in pattern_matches
                    if match.length == length
                )
                continue
            min_covered = (
                length if length <= SHORT_TEMPLATE_WORDS else self.min_coverage * length
            )
            notices += (
                {
                    **chain._asdict(),
                    "label": label,
                    "last_word": chain.end - 1,
                    "coverage": chain.covered / length,
                }
                for chain in _find_best_chains(pattern_matches, length)
                if chain.covered >= min_covered
            )
        return {
            "phrases": [(label, start) for start, label in sorted(phrase_hits)],
            "notices": _deduplicate_notices(notices),
        }

    def scan(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, ALPHANUMERIC)
        tokens = (
            pc.index_in(words.vocabulary, self.vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)[words.ids]
        )
        matches = [defaultdict(list) for _ in range(len(texts))]
        offsets = words.offsets.tolist()
        for text_id, start, end in self._stretches(tokens, words.offsets):
            for pattern_id, match in self._matches(
                tokens[start:end].tolist(), start - offsets[text_id]
            ):
                matches[text_id][pattern_id].append(match)
        rows = [
            {"n_words": count, **self._findings(hits)}
            for count, hits in zip(words.counts.tolist(), matches)
        ]
        return pa.array(rows, _FINDINGS_TYPE)


def with_licences(docs: DataFrame, scanner: LicenceScanner | None = None) -> DataFrame:
    """Scan each row's full text, without a shuffle. Adds or replaces three columns; word positions are 0-based.

    - n_words: the number of words. A null text has no words and no findings.
    - phrases: label and first_word of every phrase occurrence, in text order, including overlapping ones.
    - notices: label, first_word and last_word of each matched template, with coverage (the fraction of template words
      matched) and template_spans (the positions of those words in the template).
    """
    scan_udf = make_text_udf(
        (scanner or LicenceScanner()).scan, from_arrow_type(_FINDINGS_TYPE)
    )
    return with_struct_fields(docs, scan_udf(F.col("text").cast("binary")))
