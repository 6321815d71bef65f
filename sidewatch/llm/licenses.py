"""Detect license names and license text in documents.

All names and templates are indexed in one suffix automaton. Streaming a text through it gives the
longest match ending at each word. Long matches that occur in the same order in both the text and a
template are chained, so a notice is detected even if the copyright holder's name was filled in or
a sentence was changed. The scan is a single pass with no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from sidewatch.llm.corpus import select_texts
from sidewatch.llm.license_texts import LICENSE_TITLES, LICENSE_TEMPLATES
from sidewatch.llm.suffix_automaton import SuffixAutomaton
from sidewatch.llm.words import WordBatch, slice_batches, split_words

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_ONE_LINE_WORDS = 10

_NAME_TYPE = pa.struct({"label": pa.string(), "start": pa.int64()})
_SPAN_TYPE = pa.struct(
    {
        "label": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "coverage": pa.float64(),
    }
)
_FINDINGS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "names": pa.list_(_NAME_TYPE),
        "spans": pa.list_(_SPAN_TYPE),
        "score": pa.float64(),
    }
)

LabelledTexts = Sequence[tuple[str, str]]


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = LICENSE_TEMPLATES,
    names: LabelledTexts = LICENSE_TITLES,
    min_match: int = 3,
    max_gap: int = 12,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Scan each document for license names and template matches.

    Words are runs of ASCII letters, digits and non-ASCII characters; the case of A to Z is ignored.
    Each input row produces one output row, including duplicates and rows with a null id. A null or
    empty text has no words, no findings and a score of 0.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``; other columns are ignored.
        templates: Labelled license texts. A template shorter than ten words must match in full.
        names: Labelled phrases for which every occurrence is reported.
        min_match: Minimum number of consecutive words in a template match.
        max_gap: Maximum number of words between chained matches, in the text or in the template.
        min_coverage: Minimum fraction of a template's words that a chain must cover to become a span.

    Returns:
        ``doc_id``, ``n_words``, ``names`` (label, start), ``spans`` (label, start, exclusive end,
        coverage) and ``score``, the highest coverage of any template. Positions are zero-based word
        offsets. Where spans overlap, only the best-matching template is reported.
    """
    scanner = _LicenseScanner(templates, names, min_match, max_gap, min_coverage)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(scanner.scan, slice_batches(batches))

    return select_texts(docs).mapInArrow(
        scan_partition, from_arrow_schema(_FINDINGS_SCHEMA)
    )


class _MatchChain(NamedTuple):
    """One or more matches that occur in the same order in a text and a template."""

    start: int
    end: int
    template_end: int
    covered: int


class _LicenseScanner:
    def __init__(
        self,
        templates: LabelledTexts,
        names: LabelledTexts,
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        self.min_match = min_match
        self.max_gap = max_gap
        self.min_coverage = min_coverage
        words = _split_license_words(
            pa.array([text for _, text in (*templates, *names)], pa.string())
        )
        if not words.counts().all():
            raise ValueError("Every licence template and name needs at least one word.")
        encoded = words.tokens.dictionary_encode()
        sequences = [
            part.tolist()
            for part in np.split(encoded.indices.to_numpy(), words.bounds[1:-1])
        ]
        self.vocabulary = encoded.dictionary
        self.automaton = SuffixAutomaton(sequences, len(self.vocabulary))
        self.templates = [
            (label, len(tokens)) for (label, _), tokens in zip(templates, sequences)
        ]
        self.names = [
            (label, len(tokens), self.automaton.states_ending_with(tokens))
            for (label, _), tokens in zip(names, sequences[len(templates) :])
        ]

    def scan(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = _split_license_words(batch["text"])
        row_ids = words.owners()
        ends = np.arange(1, len(row_ids) + 1) - words.bounds[row_ids]
        tokens = pc.index_in(words.tokens, self.vocabulary).fill_null(-1).to_numpy()
        states, lengths = self.automaton.matching_statistics(tokens, opens=ends == 1)

        names = [[] for _ in range(len(batch))]
        for label, size, ends_with_name in self.names:
            candidate_positions = np.flatnonzero(lengths >= size)
            for pos in candidate_positions[ends_with_name[states[candidate_positions]]]:
                names[row_ids[pos]].append((label, ends[pos] - size))

        matches = defaultdict(lambda: defaultdict(list))
        is_maximal = (lengths >= self.min_match) & (
            np.append(lengths[1:], 0) <= lengths
        )
        for pos in np.flatnonzero(is_maximal):
            end, length = int(ends[pos]), int(lengths[pos])
            for template_id, template_end in self.automaton.occurrences[states[pos]]:
                if template_id < len(self.templates):
                    matches[row_ids[pos]][template_id].append(
                        _MatchChain(end - length, end, template_end, length)
                    )

        spans = [[] for _ in names]
        scores = np.zeros(len(batch))
        word_counts = words.counts()
        for row_id, matches_by_template in matches.items():
            spans[row_id], scores[row_id] = self._spans_and_score(
                matches_by_template, word_counts[row_id]
            )
        return pa.record_batch(
            [batch["doc_id"], word_counts, names, spans, scores],
            schema=_FINDINGS_SCHEMA,
        )

    def _spans_and_score(
        self, matches: dict[int, list[_MatchChain]], n_words: int
    ) -> tuple[list, float]:
        score, candidates = 0.0, []
        for template_id, template_matches in matches.items():
            label, size = self.templates[template_id]
            for chain in self._chains(template_matches):
                coverage = chain.covered / size
                n_missing = size - chain.covered
                score = max(score, coverage)
                if coverage >= (1 if size < _ONE_LINE_WORDS else self.min_coverage):
                    candidates.append(
                        (
                            n_missing - chain.covered,
                            label,
                            chain.start,
                            chain.end,
                            coverage,
                        )
                    )

        spans, is_covered = [], np.zeros(n_words, bool)
        for _, label, start, end, coverage in sorted(candidates):
            if not is_covered[start:end].any():
                is_covered[start:end] = True
                spans.append((label, start, end, coverage))
        return sorted(spans, key=lambda span: span[1]), score

    def _chains(self, matches: list[_MatchChain]) -> list[_MatchChain]:
        """Return the highest-coverage chain ending at each match, in text order."""
        chains = []
        for match in matches:
            best = match
            for previous in reversed(chains):
                if match.start - previous.end > self.max_gap:
                    break
                template_advance = match.template_end - previous.template_end
                gain = min(match.covered, match.end - previous.end, template_advance)
                can_extend = (
                    gain > 0 and template_advance - match.covered <= self.max_gap
                )
                if can_extend and previous.covered + gain > best.covered:
                    best = match._replace(
                        start=previous.start, covered=previous.covered + gain
                    )
            chains.append(best)
        return chains


def _split_license_words(column: pa.Array) -> WordBatch:
    return split_words(column, _SEPARATORS, fold_case=True)
