"""Toxicity scoring with weak supervision.

1. Lexicons and patterns vote on every document. In addition to the built-in ones, lexicons are
   learned from any available hand labels, which extends coverage to other languages.
2. A ``LabelModel`` learns the voters' accuracies and correlations from the vote pattern counts.
3. A logistic regression on word features is trained on that model's posterior labels. Only this
   classifier is used for scoring. It also learns words that no voter covers but that co-occur
   with covered ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce

from chatterlens.functions.columns import ColumnOrName, exprs
from chatterlens.llm.arrays import (
    make_arrow_udf,
    flatten_lists,
    list_column,
    row_numbers,
    row_sums,
    iter_slices,
)
from chatterlens.llm.corpus import bounded_sample
from chatterlens.llm.label_model import LabelModel, fit_label_model, sigmoid
from chatterlens.llm.toxic_voters import (
    FEATURE_BITS,
    Lexicon,
    VoterEnsemble,
    text_features,
)
from chatterlens.operators.joins import even_lookup
from chatterlens.sources.scratch import materialize

# Minimum G-test statistic for a feature to count as associated with the label (p = 0.0001).
_MIN_EVIDENCE = 15.1
_LEXICON_PRECISION = 0.8
_SHORT_STEM = 5
_RIDGE = 0.05
_LASSO = 0.5
_SECOND_SHOWING = 0.02
_STEPS = 400


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes a text as one indicator for each of ``features``, plus one for any ``abusive`` match.

    The last indicator lets a word contribute even if it is too rare to get a large weight itself.
    """

    features: pd.Index
    abusive: np.ndarray

    def __len__(self) -> int:
        return len(self.features) + 1

    def present(self, texts: pa.Array) -> pa.Array:
        """Return the list of active feature indices for each text."""
        rows, indices = text_features(texts, self.features)
        flagged = np.unique(rows[np.isin(self.features[indices], self.abusive)])
        pos = np.searchsorted(rows, flagged)
        rows = np.insert(rows, pos, flagged)
        indices = np.insert(indices, pos, len(self.features))
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return list_column(indices.astype(np.int32), offsets)


@dataclass(frozen=True)
class ToxicityModel:
    """The fitted classifier, with the voter names and label model used to train it."""

    inputs: FeatureEncoder
    weights: np.ndarray
    bias: float
    voters: list[str]
    label_model: LabelModel

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that a whole text, of any length, is toxic.

        Null and empty texts score the same as a text with no predictive words. The score depends
        on no other column or row, so identical texts get identical scores.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            indices, offsets = flatten_lists(self.inputs.present(texts))
            return pa.array(
                sigmoid(self.bias + row_sums(self.weights[indices], offsets))
            )

        return make_arrow_udf(score_batch, "double").asNondeterministic()(text)


def _select_predictive_features(examples: DataFrame) -> pd.DataFrame:
    """Select the features positively associated with ``target``, using a G-test.

    Each has its document frequency ``n`` and the sum of those documents' targets, ``mass``.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                rows, features = text_features(batch["text"][chunk])
                codes, uniques = pd.factorize(features)
                mass = np.bincount(
                    codes, batch["target"][chunk].to_numpy()[rows]
                ).astype(float)
                yield pa.record_batch(
                    dict(feature=uniques, n=np.bincount(codes), mass=mass)
                )

    # Longer texts contain more features by chance, so also consider a length-weighted base rate.
    length = "(nvl(octet_length(text), 0) + 1)"
    by_length = f"sum(target * {length}) / sum({length})"
    by_count = "(nvl(sum(target), 0) + 0.5) / (count(*) + 1)"
    base_rate = examples.selectExpr(
        f"least(greatest({by_count}, {by_length}), 0.999D)"
    ).first()[0]
    cells = {"mass": f"n * {base_rate}D", "n - mass": f"n * {1 - base_rate}D"}
    terms = (
        f"nvl(({obs}) * ln(({obs}) / ({expected})), 0)"
        for obs, expected in cells.items()
    )
    partial_counts = examples.mapInArrow(
        count_features, "feature bigint, n bigint, mass double"
    )
    sums = partial_counts.groupBy("feature").agg(
        *exprs("sum(n) AS n", "sum(mass) AS mass")
    )
    selected = sums.where(
        f"mass > n * {base_rate}D AND 2 * ({' + '.join(terms)}) >= {_MIN_EVIDENCE}"
    )
    return selected.toArrow().sort_by("feature").to_pandas()


def _learn_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Build lexicons from the words and stems that predict toxicity with high precision."""
    stats = _select_predictive_features(examples)
    precise = stats.feature[stats.mass >= _LEXICON_PRECISION * (stats.n + 1)].to_numpy()
    stem_bytes = precise >> FEATURE_BITS
    return [
        Lexicon("labelled words", precise[stem_bytes == 0]),
        Lexicon("several labelled words", precise[stem_bytes == 0], min_hits=2),
        Lexicon(
            "labelled short stems",
            precise[(stem_bytes > 0) & (stem_bytes <= _SHORT_STEM)],
        ),
        Lexicon("labelled long stems", precise[stem_bytes > _SHORT_STEM]),
    ]


def _fit_logistic(
    examples: DataFrame, encoder: FeatureEncoder
) -> tuple[np.ndarray, float]:
    """Fit weights and bias with Rprop, minimizing cross-entropy against soft targets.

    Weights are non-negative, so no number of harmless words can mask an abusive one. The lexicon
    features alone would explain the targets, so each text with non-lexicon features is added a
    second time, with only those features and a low sample weight.
    """
    active_features = make_arrow_udf(encoder.present, "array<int>")("text")
    design = examples.select(active_features, "target").toArrow()
    cols, offsets = flatten_lists(design[0].combine_chunks())
    rows = row_numbers(offsets)
    targets = design["target"].to_numpy()
    dim = len(encoder)
    non_lexicon = np.append(~encoder.features.isin(encoder.abusive), False)[cols]
    source_rows, new_rows = np.unique(rows[non_lexicon], return_inverse=True)
    rows = np.append(rows, len(targets) + new_rows)
    cols = np.append(cols, cols[non_lexicon])
    sample_weights = np.append(
        np.ones(len(targets)), np.full(len(source_rows), _SECOND_SHOWING)
    )
    targets = np.append(targets, targets[source_rows])
    params = np.zeros(dim + 1)
    steps = np.full(dim + 1, 0.05)
    prev_sign = np.zeros(dim + 1)
    for _ in range(_STEPS):
        errors = (
            sigmoid(params[-1] + np.bincount(rows, params[cols], len(targets)))
            - targets
        )
        errors *= sample_weights
        gradients = np.bincount(cols, errors[rows], dim) + _LASSO
        # One empty, non-toxic pseudo-example keeps the bias negative when there is no signal.
        sign = np.sign(
            np.append(gradients, errors.sum() + sigmoid(params[-1])) + _RIDGE * params
        )
        steps = np.minimum(
            steps * np.choose((sign * prev_sign).astype(int) + 1, [0.5, 1, 1.2]), 1
        )
        prev_sign = np.where(sign * prev_sign < 0, 0, sign)
        params -= steps * prev_sign
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Train on the ``text`` of documents and on ``labels`` (``toxic`` = 0 or 1) for a subset.

    The label model is fitted on the votes of all documents. The learned lexicons and the classifier
    each use at most ``max_examples`` documents, sampled by a hash of ``doc_id``. Data collected to
    the driver from those has at most one row per example, or per feature shared by several.

    Null texts count as empty. Null labels and labels with no matching document are ignored; if a
    document has several labels, the highest is used. Documents with a null id only contribute
    votes, and documents are not deduplicated. Without labels, only the built-in voters provide
    supervision, and without documents nothing scores as toxic. Other columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    valid = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    gold = materialize(
        valid.groupBy("doc_id").agg(F.max("toxic").cast("double").alias("known"))
    )
    labelled = even_lookup(
        texts, materialize(bounded_sample(gold, max_examples)), "doc_id"
    )
    voters = VoterEnsemble(
        _learn_lexicons(materialize(labelled.selectExpr("text", "known AS target")))
    )

    vote_mask = make_arrow_udf(voters.ballots, "bigint")("text").alias("ballot")
    doc_votes = materialize(
        even_lookup(texts.select("doc_id", vote_mask), gold, "doc_id", "left")
    )
    vote_counts = doc_votes.groupBy("ballot", "known").count().toArrow().to_pandas()
    votes = voters.votes(vote_counts["ballot"].to_numpy())
    counts = vote_counts["count"].to_numpy()
    label_model = fit_label_model(
        votes, counts, vote_counts["known"].to_numpy(), voters.labels
    )

    def predict_posterior(vote_masks: pa.Array) -> pa.Array:
        return pa.array(label_model.posterior(voters.votes(vote_masks.to_numpy())))

    target = coalesce("known", arrow_udf(predict_posterior, "double")("ballot"))
    sampled = bounded_sample(doc_votes, max_examples)
    targets = sampled.groupBy("doc_id").agg(F.max(target).alias("target"))
    examples = materialize(
        even_lookup(texts, materialize(targets), "doc_id").drop("doc_id")
    )
    features = np.union1d(_select_predictive_features(examples).feature, voters.abusive)
    encoder = FeatureEncoder(pd.Index(features), voters.abusive)
    return ToxicityModel(
        encoder, *_fit_logistic(examples, encoder), voters.names, label_model
    )
