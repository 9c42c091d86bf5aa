"""Language identification using unigram models over a fixed public subword vocabulary.

Each language assigns a probability to every subword piece. A word's likelihood is the product of
its piece probabilities, summed over all segmentations (Kudo, 2018). The forward algorithm computes
it in one pass over the word's lattice. A text's likelihood is the product of its word likelihoods.
The probabilities are learned by expectation maximisation (EM) with forward-backward counts.

A word is a space followed by a lower-cased run of letters. Runs longer than ``MAX_WORD_BYTES``, as
found in scripts without spaces, are split into several words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from chatterlens.functions.columns import ColumnOrName
from chatterlens.llm.arrays import (
    make_arrow_udf,
    flatten_bytes,
    list_column,
    offsets_from_lengths,
    row_numbers,
    row_sums,
    run_offsets,
    iter_slices,
    struct_column,
)
from chatterlens.llm.corpus import bounded_sample
from chatterlens.llm.memo import MemoizedKernel
from chatterlens.llm.vocabularies import read_ranks
from chatterlens.llm.words import NON_ALPHANUMERIC, find_words
from chatterlens.sources.scratch import materialize

UNDETERMINED = "und"
MAX_WORD_BYTES = 64

_ASCII_NON_LETTERS = NON_ALPHANUMERIC + b"0123456789"
_LETTER_RUN = r"\p{L}[\p{L}\p{M}]*"
# Fraction of each language's probability mass that is distributed uniformly over all pieces.
_SMOOTHING = 0.01
# Per-byte scaling factor that keeps forward-backward sums within float64 range for any word.
_SCALE_PER_BYTE = 1e4
# Prior added to every text's gain (about four words), so one outlier cannot dominate a short text.
_PRIOR_GAIN = 50
_PREDICTION_FIELDS = "lang: string, score: double, n_words: bigint"


def _letter_words(runs: pa.Array) -> pa.Array:
    """Split each run of ASCII letters and non-ASCII characters into a list of words."""
    find_letters = regex.compile(_LETTER_RUN).findall
    words, offsets = [], [0]
    for run in runs.to_numpy(zero_copy_only=False):
        if run.isascii() and len(run) < MAX_WORD_BYTES:
            words.append(b" " + run)
        else:
            for letters in find_letters(run.decode(errors="replace").lower()):
                word = b" " + letters.encode()
                starts = range(0, len(word), MAX_WORD_BYTES)
                words += [word[start : start + MAX_WORD_BYTES] for start in starts]
        offsets.append(len(words))
    return list_column(pa.array(words, pa.binary()), np.array(offsets))


class PieceTrie:
    """A trie of vocabulary pieces that supports vectorised prefix matching at many positions."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self.lengths = np.array([min(len(piece), MAX_WORD_BYTES) for piece in pieces])
        self._children = pd.Index(np.fromiter(children, np.int64))
        self._piece_at = np.full(len(children) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))

    def occurrences(
        self, data: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the start positions and ids of matching pieces for each length, starting at 1.

        ``limits`` holds the maximum match length at each position.
        """
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        while len(positions):
            nodes = (
                self._children.get_indexer(nodes << 8 | data[positions + length]) + 1
            )
            length += 1
            pieces = self._piece_at[nodes]
            yield positions[pieces >= 0], pieces[pieces >= 0]
            can_extend = (nodes > 0) & (limits[positions] > length)
            positions = positions[can_extend]
            nodes = nodes[can_extend]


class Lattice:
    """A segmentation lattice for a batch of words. Nodes are byte boundaries and edges are pieces.

    Edges are grouped into steps by offset and length, in ascending offset order. A step has at most
    one edge per word, so it can be applied to all words in a single array operation.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie) -> None:
        data, offsets = flatten_bytes(words)
        word_at = row_numbers(offsets)
        offset_at = (np.arange(len(data)) - offsets[word_at]).astype(np.uint8)
        bytes_left = offsets[word_at + 1] - np.arange(len(data))
        self._trie, self._sizes = trie, np.diff(offsets)
        self._nodes = offsets_from_lengths(self._sizes + 1)
        steps = {}
        for length, (positions, pieces) in enumerate(
            trie.occurrences(data, bytes_left), start=1
        ):
            order = np.argsort(offset_at[positions], kind="stable")
            positions = positions[order]
            pieces = pieces[order]
            sources = positions + word_at[positions]
            for start, end in pairwise(run_offsets(offset_at[positions])):
                step = sources[start:end], length, pieces[start:end]
                steps[offset_at[positions[start]], length] = step
        self._steps = [steps[key] for key in sorted(steps)]

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood, marginalised over all segmentations."""
        totals = self._forward(self._scaled(probabilities))[self._nodes[1:] - 1]
        return np.log(totals) - self._sizes * np.log(_SCALE_PER_BYTE)

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over segmentations, weighted by ``word_counts``."""
        weights = self._scaled(probabilities)
        forward = self._forward(weights)
        end_nodes = self._nodes[1:] - 1
        visits = np.zeros_like(forward)
        counts = np.zeros_like(weights)
        visits[end_nodes] = word_counts
        for sources, length, pieces in reversed(self._steps):
            targets = sources + length
            edge_counts = visits[targets] * (
                forward[sources] * weights[pieces] / forward[targets]
            )
            visits[sources] += edge_counts
            np.add.at(counts, pieces, edge_counts)
        return counts

    def _scaled(self, probabilities: np.ndarray) -> np.ndarray:
        return probabilities * _SCALE_PER_BYTE**self._trie.lengths

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        totals = np.zeros(self._nodes[-1])
        totals[self._nodes[:-1]] = 1
        for sources, length, pieces in self._steps:
            totals[sources + length] += totals[sources] * weights[pieces]
        return totals


@dataclass(frozen=True)
class LanguageModel:
    """Row ``i`` of ``probabilities`` is the distribution of pieces in ``languages[i]``."""

    trie: PieceTrie
    languages: list[str]
    probabilities: np.ndarray

    def identify(self, text: ColumnOrName) -> Column:
        """Return a struct of a text's predicted ``lang``, its posterior ``score`` and ``n_words``.

        The prior over languages is uniform, and ties go to the first language in sorted order.
        Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the
        model has no languages. Texts of any length are scored in full, and no other column or row
        is read.
        """
        identify = make_arrow_udf(self._identifier(), f"struct<{_PREDICTION_FIELDS}>")
        return identify.asNondeterministic()(text)

    def fit(self, text: ColumnOrName) -> Column:
        """Score a text's goodness of fit: near 1 if in distribution, near 0 if out of distribution.

        A word's gain is the log-likelihood ratio of its most likely language to a uniform piece
        distribution. The fit is the text's gain divided by the expected gain of those languages on
        the same number of bytes. It can be negative, and mixing known languages does not lower it.
        It is 0 for texts that ``identify`` labels ``und``.
        """
        if not self.languages:
            return lit(0.0)
        return make_arrow_udf(self._fitter(), "double").asNondeterministic()(text)

    def assess(self, text: ColumnOrName) -> Column:
        """Compute ``identify`` and ``fit`` in one UDF, so a task needs only one Python worker."""
        identify, fit = self._identifier(), self._fitter()

        def kernel(texts: pa.Array) -> pa.Array:
            lang, score, n_words = identify(texts).flatten()
            return struct_column(
                lang=lang, score=score, n_words=n_words, fit=fit(texts)
            )

        return make_arrow_udf(
            kernel, f"struct<{_PREDICTION_FIELDS}, fit: double>"
        ).asNondeterministic()(text)

    def _identifier(self) -> Callable[[pa.Array], pa.Array]:
        score_runs = MemoizedKernel(self._score_runs)
        labels = pa.array([*self.languages, UNDETERMINED])

        def kernel(texts: pa.Array) -> pa.Array:
            runs = find_words(texts, _ASCII_NON_LETTERS)
            scores = (
                score_runs(runs.strings()).flatten().to_numpy().reshape(-1, len(labels))
            )
            sums = row_sums(scores, runs.offsets)
            n_words = sums[:, -1].astype(np.int64)
            is_identifiable = (n_words > 0) & bool(self.languages)
            sums[:, -1] = np.where(is_identifiable, -np.inf, 1)
            posterior = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
            predicted = labels.take(sums.argmax(axis=1))
            return struct_column(
                lang=predicted, score=posterior * is_identifiable, n_words=n_words
            )

        return kernel

    def _fitter(self) -> Callable[[pa.Array], pa.Array]:
        if not self.languages:
            return lambda texts: pa.array(np.zeros(len(texts)))
        compute_gains = MemoizedKernel(self._gain_runs)

        def kernel(texts: pa.Array) -> pa.Array:
            runs = find_words(texts, _ASCII_NON_LETTERS)
            gains = compute_gains(runs.strings()).flatten().to_numpy().reshape(-1, 2)
            gain, expected = row_sums(gains, runs.offsets).T
            return pa.array(
                (gain + _PRIOR_GAIN) / (expected + _PRIOR_GAIN) * (expected > 0)
            )

        return kernel

    def _gain_runs(self, runs: pa.Array) -> pa.Array:
        """Return each run's observed gain and the expected gain for the same number of bytes."""
        words = _letter_words(runs)
        probs = self.probabilities
        lattice = Lattice(words.values, self.trie)
        uniform = np.full(probs.shape[1], 1 / probs.shape[1])
        gain_per_byte = (probs * np.log(probs / uniform)).sum(axis=1) / (
            probs @ self.trie.lengths
        )
        scores = np.column_stack([*map(lattice.log_likelihoods, probs)])
        gain = scores.max(axis=1) - lattice.log_likelihoods(uniform)
        expected = (
            gain_per_byte[scores.argmax(axis=1)]
            * pc.binary_length(words.values).to_numpy()
        )
        sums = row_sums(np.column_stack([gain, expected]), words.offsets.to_numpy())
        return pa.FixedSizeListArray.from_arrays(sums.ravel(), 2)

    def _score_runs(self, runs: pa.Array) -> pa.Array:
        """Return each run's log likelihood in every language, followed by its word count."""
        words = _letter_words(runs)
        lattice = Lattice(words.values, self.trie)
        columns = [
            *map(lattice.log_likelihoods, self.probabilities),
            np.ones(len(words.values)),
        ]
        sums = row_sums(np.column_stack(columns), words.offsets.to_numpy())
        return pa.FixedSizeListArray.from_arrays(sums.ravel(), len(columns))


def _split_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    for language in batch["lang"].unique().to_pylist():
        yield language, batch.filter(pc.equal(batch["lang"], language))


def _word_counts(examples: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word`` per ``lang``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, rows in _split_by_language(batch):
                for chunk in iter_slices(rows["text"]):
                    runs = find_words(rows["text"][chunk], _ASCII_NON_LETTERS).strings()
                    distinct_runs, counts = runs.value_counts().flatten()
                    words = _letter_words(distinct_runs)
                    counts = counts.take(words.value_parent_indices())
                    columns = [pa.repeat(language, len(counts)), words.values, counts]
                    yield pa.record_batch(columns, names=["lang", "word", "count"])

    partial_counts = examples.mapInArrow(
        count_words, "lang string, word binary, count bigint"
    )
    return partial_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))


def _reestimate(model: LanguageModel, word_counts: DataFrame) -> LanguageModel:
    """Run one EM iteration. The driver collects at most one row per language and piece."""

    def e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros_like(model.probabilities)
        for batch in batches:
            for language, rows in _split_by_language(batch):
                index = model.languages.index(language)
                lattice = Lattice(rows["word"], model.trie)
                counts = rows["count"].to_numpy()
                piece_counts[index] += lattice.expected_counts(
                    model.probabilities[index], counts
                )
        cells = np.flatnonzero(piece_counts)
        yield pa.record_batch([cells, piece_counts.flat[cells]], names=["cell", "uses"])

    partial_counts = word_counts.mapInArrow(e_step, "cell bigint, uses double")
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    piece_counts = np.zeros_like(model.probabilities)
    piece_counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    probs = piece_counts / piece_counts.sum(axis=1, keepdims=True)
    smoothed = (1 - _SMOOTHING) * probs + _SMOOTHING / piece_counts.shape[1]
    return LanguageModel(model.trie, model.languages, smoothed)


def train_language_model(
    documents: DataFrame,
    ranks_path: str,
    max_documents_per_language: int = 5_000,
    iterations: int = 3,
) -> LanguageModel:
    """Train a unigram model on ``text`` for each ``lang``, using a ``.tiktoken`` vocabulary.

    At most ``max_documents_per_language`` are sampled, by a hash of ``doc_id``. Rows without an id,
    a language or any letters are ignored, and empty input produces a model with no languages.
    Duplicate rows are counted each time. Other columns are ignored.
    """
    labelled = documents.select("doc_id", "lang", "text").dropna(subset="lang")
    examples = bounded_sample(labelled, max_documents_per_language, "lang")
    word_counts = materialize(_word_counts(examples.select("lang", "text")))
    languages = sorted(
        row.lang for row in word_counts.select("lang").distinct().collect()
    )
    pieces = [piece for piece in read_ranks(ranks_path) if piece]
    uniform = np.full((len(languages), len(pieces)), 1 / len(pieces))
    model = LanguageModel(PieceTrie(pieces), languages, uniform)
    for _ in range(iterations):
        model = _reestimate(model, word_counts)
    return model
