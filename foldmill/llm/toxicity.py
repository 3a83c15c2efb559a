"""Score texts for toxicity with a linear classifier trained by weak supervision.

1. Lexicon and regex labeling functions vote on every text. Optional hand labels add functions with a learned lexicon.
2. A generative label model estimates the functions' accuracies and correlations from the vote pattern counts.
3. A logistic regression on words and word prefixes is trained on the model's posterior labels. It can therefore
   learn terms that no labeling function covers, and does not need the labeling functions for inference.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldmill.functions.frames import create_local_df
from foldmill.llm.label_model import LabelModel, sigmoid
from foldmill.llm.tables import ScratchStore
from foldmill.llm.toxicity_voters import (
    STANDARD_LABELING_FUNCTIONS,
    TermMatcher,
    LabelingFunction,
    apply_labeling_functions,
    distinct_words,
    text_size_kb,
    word_to_terms,
)

THRESHOLD = 0.7
SAMPLE_ROWS = 12_000
MAX_TERMS = 4000
# Minimum lift in the odds of toxicity, and minimum log-likelihood ratio, for a term to count as predictive.
MIN_LIFT = 6.0
MIN_EVIDENCE = 7.0
# Target number of words for the learned lexicon to match in each toxic example.
COVER_WORDS = 4
# Votes are aggregated by pattern, and there are at most 2 ** MAX_LABELING_FUNCTIONS patterns.
MAX_LABELING_FUNCTIONS = 20

_LEARNED_LABELING_FUNCTIONS = (
    LabelingFunction("learned_word", 1),
    LabelingFunction("learned_pair", 2, least=2),
    LabelingFunction("learned_several", 1, least=COVER_WORDS),
    LabelingFunction("learned_dense", 2, least=2, per_kilobyte=1),
)
_NO_VOTE_LOG_ODDS = -3.0
_RIDGE, _LASSO, _STEPS = 0.05, 0.1, 500


@dataclass(frozen=True)
class ToxicityClassifier:
    """Logistic regression on a text's `Features`. `weights` has one entry per term, then the length weight and bias."""

    terms: list[str]
    weights: np.ndarray
    voters: list[LabelingFunction]
    label_model: LabelModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame | None = None,
        labeling_functions: Sequence[LabelingFunction] = STANDARD_LABELING_FUNCTIONS,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "toxic",
        sample_rows: int = SAMPLE_ROWS,
    ) -> ToxicityClassifier:
        """Train on the texts in `docs` and, optionally, on 0/1 `labels` for a subset of their ids.

        Votes are counted over all rows. The lexicon and the classifier are each fitted on the texts of at most
        `sample_rows` labeled ids, sampled by hash, half from each class; duplicate texts count once. Null labels,
        conflicting labels and labels with no matching document are ignored. Rows with a null id contribute votes
        but are not sampled. With empty input, the vocabulary contains only the labeling functions' own terms.
        """
        if (
            len(labeling_functions) + len(_LEARNED_LABELING_FUNCTIONS)
            > MAX_LABELING_FUNCTIONS
        ):
            raise ValueError(
                f"at most {MAX_LABELING_FUNCTIONS - len(_LEARNED_LABELING_FUNCTIONS)} voters"
            )
        scratch = ScratchStore(docs.sparkSession)
        texts = docs.select(
            F.col(id_column).alias("id"), F.make_valid_utf8(text_column).alias("text")
        )
        priors = {
            term: lf.lean
            for lf in labeling_functions
            if lf.lean > 0
            for term in lf.terms
        }
        if labels is None:
            gold_labels = texts.select("id", F.lit(0.0).alias("target")).limit(0)
        else:
            gold_labels = scratch.table(
                _get_unanimous_labels(labels, id_column, label_column)
            )
            lexicon = _build_covering_lexicon(
                _sample_examples(texts, gold_labels, [], sample_rows, scratch)
            )
            labeling_functions = [
                *labeling_functions,
                *(replace(lf, terms=lexicon) for lf in _LEARNED_LABELING_FUNCTIONS),
            ]

        def compute_votes(column: pa.Array) -> pa.Array:
            return pa.array(apply_labeling_functions(labeling_functions, column))

        raw_votes = texts.select(
            "id", F.arrow_udf(compute_votes, "long")("text").alias("ballot")
        )
        votes = scratch.table(raw_votes.join(gold_labels, "id", "left"))
        label_model, posteriors = _fit_label_model(votes, labeling_functions)
        weak_labels = votes.join(F.broadcast(posteriors), "ballot").selectExpr(
            "id", "nvl(target, posterior) AS target"
        )
        examples = _sample_examples(
            texts, weak_labels, list(priors), sample_rows, scratch
        )
        scratch.drop(votes)
        weights = _fit_logistic(
            examples, [priors.get(term, 0.0) for term in examples.terms]
        )
        return cls(examples.terms, weights, list(labeling_functions), label_model)

    def transform(
        self, docs: DataFrame, text_column: str = "text", threshold: float = THRESHOLD
    ) -> DataFrame:
        """Add `score` (0 to 1) and `predicted` (1 if `score` >= `threshold`), scoring each full text independently.

        Null and empty texts are scored by the bias alone. All rows are preserved, including duplicates, and
        existing `score` and `predicted` columns are overwritten.
        """
        terms, weights = self.terms, self.weights

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                Features.of(
                    TermMatcher(terms).find(texts), text_size_kb(texts)
                ).probabilities(weights)
            )

        scored = docs.withColumn(
            "score", F.arrow_udf(score_texts, "double")(F.make_valid_utf8(text_column))
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


class Features(NamedTuple):
    """Sparse term matches: a word in text `rows[i]` matches term `places[i]`.

    `log_length` compensates for chance matches in long texts.
    """

    rows: np.ndarray
    places: np.ndarray
    log_length: np.ndarray

    @classmethod
    def of(cls, matches: pa.ListArray, sizes_kb: np.ndarray) -> Features:
        return cls(
            pc.list_parent_indices(matches).to_numpy(),
            matches.flatten().to_numpy(),
            np.log1p(sizes_kb),
        )

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        match_scores = np.bincount(
            self.rows, weights[self.places], len(self.log_length)
        )
        return sigmoid(match_scores - weights[-2] * self.log_length + weights[-1])


class Examples(NamedTuple):
    """Sampled texts with their probability of being toxic."""

    terms: list[str]
    features: Features
    targets: np.ndarray


def _get_unanimous_labels(
    labels: DataFrame, id_column: str, label_column: str
) -> DataFrame:
    targets = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("target")
    )
    return (
        targets.groupBy("id")
        .agg(F.avg("target").alias("target"))
        .where("target IN (0, 1)")
    )


def _sample_examples(
    texts: DataFrame,
    targets: DataFrame,
    fixed_terms: list[str],
    sample_rows: int,
    scratch: ScratchStore,
) -> Examples:
    """Sample texts stratified by `targets` and featurize them with `fixed_terms` plus terms predictive of toxicity."""
    toxic, clean = (
        targets.where(f"id IS NOT NULL AND {condition}")
        .orderBy(F.xxhash64("id"), "target")
        .limit(sample_rows // 2)
        for condition in ("target >= 0.5", "target < 0.5")
    )
    sampled_texts = texts.join(F.broadcast(toxic.unionByName(clean)), "id")
    sample = scratch.table(
        sampled_texts.groupBy("text").agg(F.max("target").alias("target"))
    )
    terms = list(dict.fromkeys([*fixed_terms, *_select_predictive_terms(sample)]))

    def match_terms(column: pa.Array) -> pa.Array:
        return TermMatcher(terms).find(column)

    columns = (
        F.xxhash64("text"),
        F.arrow_udf(match_terms, "array<int>")("text"),
        F.expr("nvl(octet_length(text), 0) / 1000"),
    )
    table = (
        sample.select(*columns, "target")
        .toDF("order", "found", "size", "target")
        .toArrow()
        .sort_by("order")
    )
    scratch.drop(sample)
    features = Features.of(table["found"].combine_chunks(), table["size"].to_numpy())
    return Examples(terms, features, table["target"].to_numpy())


def _select_predictive_terms(sample: DataFrame) -> list[str]:
    """Return up to `MAX_TERMS` terms strongly overrepresented in toxic texts, by descending log-likelihood ratio."""
    base_rate = sample.selectExpr("(nvl(sum(target), 0) + 1) / (count(*) + 2)").first()[
        0
    ]

    def extract_words(column: pa.Array) -> pa.Array:
        return distinct_words(column)

    words = sample.select(
        F.explode_outer(F.arrow_udf(extract_words, "array<string>")("text")).alias(
            "word"
        ),
        "target",
    )
    word_counts = words.groupBy("word").agg(
        F.sum("target").alias("toxic"), F.sum(1 - F.col("target")).alias("clean")
    )
    by_term = (
        word_counts.withColumn("term", F.explode(word_to_terms("word")))
        .where("term IS NOT NULL")
        .groupBy("term")
    )
    term_counts = by_term.agg(
        *(
            (F.round(F.sum(label), 6) + 1e-9).alias(label)
            for label in ("toxic", "clean")
        )
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    llr = toxic * F.log(toxic / (toxic + clean) / base_rate) + clean * F.log(
        clean / (toxic + clean) / (1 - base_rate)
    )
    predictive_terms = term_counts.where(
        (toxic / clean >= MIN_LIFT * base_rate / (1 - base_rate))
        & (llr >= MIN_EVIDENCE)
    )
    return [
        row.term
        for row in predictive_terms.orderBy(llr.desc(), F.desc("term"))
        .limit(MAX_TERMS)
        .collect()
    ]


def _build_covering_lexicon(examples: Examples) -> tuple[str, ...]:
    """Select terms by greedy set cover, rewarding new coverage of toxic examples and penalizing matches in clean ones.

    Incidental words in a toxic text are skipped once more common terms cover it. Each word matches at most one term.
    """
    terms, (rows, term_indices, _), targets = examples
    (rows, term_indices), match_counts = np.unique(
        [rows, term_indices], axis=1, return_counts=True
    )
    base_gains = -np.bincount(
        term_indices, match_counts * (1 - targets[rows]), len(terms)
    ).astype(float)
    uncovered, lexicon = COVER_WORDS * targets, []
    while True:
        gains = base_gains + np.bincount(
            term_indices, np.minimum(match_counts, uncovered[rows]), len(terms)
        )
        if gains.max(initial=0) < COVER_WORDS:
            return tuple(lexicon)
        lexicon.append(best_term := terms[gains.argmax()])
        is_best_term = term_indices == gains.argmax()
        uncovered[rows[is_best_term]] = np.maximum(
            uncovered[rows[is_best_term]] - match_counts[is_best_term], 0
        )
        base_gains[
            [term.startswith(best_term) or best_term.startswith(term) for term in terms]
        ] = -np.inf


def _fit_label_model(
    votes: DataFrame, labeling_functions: Sequence[LabelingFunction]
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model and return it with the `posterior` of each observed vote pattern (`ballot`)."""
    pattern_counts = votes.groupBy("ballot", "target").count().toArrow()
    pattern_counts = pattern_counts.sort_by(
        [("ballot", "ascending"), ("target", "ascending")]
    )
    patterns = pattern_counts["ballot"].to_numpy()
    vote_matrix = patterns[:, None] >> np.arange(len(labeling_functions)) & 1
    initial_probs = sigmoid(
        _NO_VOTE_LOG_ODDS + vote_matrix @ [lf.lean for lf in labeling_functions]
    )
    model = LabelModel.fit(
        vote_matrix,
        pattern_counts["count"].to_numpy(),
        pattern_counts["target"].to_numpy(),
        initial_probs,
    )
    posteriors = dict(zip(patterns.tolist(), model.posterior(vote_matrix).tolist()))
    return model, create_local_df(
        votes.sparkSession, posteriors.items(), "ballot long, posterior double"
    )


def _fit_logistic(examples: Examples, priors: Sequence[float]) -> np.ndarray:
    """Fit weights with projected AdaGrad, minimizing cross-entropy with regularization towards `priors`.

    Term weights are constrained to be non-negative, so adding harmless words cannot mask abuse.
    """
    _, features, targets = examples
    prior_weights = np.array([*priors, 0, _NO_VOTE_LOG_ODDS])
    weights = prior_weights.copy()
    squared_grad_sum = np.full(len(prior_weights), 1e-2)
    for _ in range(_STEPS):
        errors = features.probabilities(weights) - targets
        term_grads = np.bincount(
            features.places, errors[features.rows], len(priors)
        ) + _LASSO * (prior_weights[:-2] == 0)
        gradient = np.array(
            [*term_grads, -errors @ features.log_length, errors.sum()]
        ) + _RIDGE * (weights - prior_weights)
        squared_grad_sum += gradient**2
        weights -= gradient / np.sqrt(squared_grad_sum)
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights
