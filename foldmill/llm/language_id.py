"""Identify the language of texts with error-correcting output codes.

Each language is assigned a codeword. Each bit defines a binary split of the languages and has its own linear
classifier over hashed byte n-grams. The prediction is the language whose codeword is nearest to the classifier
margins under loss-weighted decoding (Escalera, Pujol and Radeva 2010), which tolerates a few bit errors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldmill.functions.arrow import matrix_to_list_array, list_array_to_matrix
from foldmill.functions.frames import (
    collect_at_most,
    create_local_df,
    make_unique_column_names,
)
from foldmill.functions.jobs import broadcast
from foldmill.llm.batches import byte_slices, flatten_bytes, sum_over_batches
from foldmill.llm.letters import letters_only
from foldmill.llm.tables import ScratchStore

UNDETERMINED = "und"
SAMPLE_ROWS = 20_000
MAX_LANGUAGES = 256
MAX_CODE_BITS = 63
MIN_SCORE_MARGIN = 0.1

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_CHUNK_BYTES = 1 << 18
_SMOOTHING = 0.01
_RESULT_SCHEMA = "lang_pred string, score double, ambiguous boolean"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model: `codewords` (languages x bits, -1 or 1), per-bit linear classifiers and decoding weights."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    trust: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_column: str = "text",
        language_column: str = "lang",
        sample_rows: int = SAMPLE_ROWS,
    ) -> LanguageIdentifier:
        """Train on at most `sample_rows` distinct labelled texts, sampled by hash and balanced across languages.

        Each bit's weights are the log ratios of n-gram frequencies between its two classes, and logistic regression
        calibrates their sum into a margin. Rows with a null language or no letters in the text are ignored. If no
        rows remain, the model has no languages and always predicts `und`.
        """
        scratch = ScratchStore(docs.sparkSession)
        sample_df = scratch.table(
            _balanced_sample(docs, text_column, language_column, sample_rows)
        )
        languages = sorted(
            row.language for row in sample_df.select("language").distinct().collect()
        )
        codewords = make_codewords(len(languages))
        if len(languages) < 2:
            return cls(
                languages,
                codewords,
                np.zeros((_BUCKETS, 0)),
                np.zeros(0),
                np.zeros(codewords.shape),
            )
        train_df = sample_df.select(
            "text",
            (F.array_position(F.lit(languages), F.col("language")) - 1).alias("label"),
        )
        log_ratios = _log_ratios(train_df, codewords)
        raw_scores, labels = _score_sample(train_df, log_ratios)
        scratch.drop(sample_df)

        coefs = [
            _fit_margin(bit_scores, targets)
            for bit_scores, targets in zip(raw_scores.T, codewords[labels].T)
        ]
        slopes, intercepts = np.transpose(coefs)
        is_correct = (raw_scores * slopes + intercepts) * codewords[labels] > 0
        one_hot = (labels == np.arange(len(languages))[:, None]).astype(float)
        accuracy = (one_hot @ is_correct + 1) / (one_hot.sum(axis=1, keepdims=True) + 2)
        decoding_weights = accuracy / accuracy.mean(axis=1, keepdims=True)
        return cls(
            languages,
            codewords,
            (log_ratios * slopes).astype(np.float32),
            intercepts,
            decoding_weights,
        )

    def transform(
        self,
        docs: DataFrame,
        text_column: str = "text",
        min_margin: float = MIN_SCORE_MARGIN,
    ) -> DataFrame:
        """Add `lang_pred`, its probability `score` and an `ambiguous` flag, using only each row's full text.

        A prediction is ambiguous if the top two scores differ by less than `min_margin`. Ties are broken by language
        sort order. Null texts and texts without letters get `und` with score 0 and are not marked ambiguous.
        All rows are preserved, including duplicates. Existing columns with these three names are overwritten.
        """
        broadcast_model = broadcast(docs.sparkSession, self)

        def identify(texts: pa.Array) -> pa.Array:
            return broadcast_model.value.identify(texts, min_margin)

        [temp_column] = make_unique_column_names(["language"], docs.columns)
        scored_df = docs.withColumn(
            temp_column,
            F.arrow_udf(identify, _RESULT_SCHEMA)(F.make_valid_utf8(text_column)),
        )
        fields = {
            name: F.col(temp_column)[name]
            for name in scored_df.schema[temp_column].dataType.names
        }
        return scored_df.withColumns(fields).drop(temp_column)

    def identify(
        self, texts: pa.Array, min_margin: float = MIN_SCORE_MARGIN
    ) -> pa.StructArray:
        """Return `lang_pred`, `score` and `ambiguous` for one Arrow batch."""
        is_valid = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        is_valid = is_valid & bool(self.languages)
        probabilities = np.pad(
            self.decode(_mean_ngram_weights(texts, self.weights) + self.intercepts),
            ((0, 0), (0, 2)),
        )
        second_best, best = np.sort(probabilities, axis=1)[:, -2:].T
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            is_valid * (1 + probabilities.argmax(axis=1))
        )
        columns = [
            predictions,
            pa.array(best * is_valid),
            pa.array(is_valid & (best - second_best < min_margin)),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "ambiguous"])

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert per-bit margins to language probabilities with a softmax over negative codeword logistic losses.

        For each language, a bit's loss is weighted by its classifier's training accuracy on that language.
        """
        pos_loss = np.logaddexp(0, -margins)
        neg_loss = np.logaddexp(0, margins)
        losses = (
            pos_loss @ (self.trust * (self.codewords > 0)).T
            + neg_loss @ (self.trust * (self.codewords < 0)).T
        )
        # Rescale to avoid overcounting: two codewords differ in about half the bits, which all score the same text.
        losses /= max(1, (self.codewords.shape[1] + 1) / 2)
        odds = np.exp(losses.min(axis=1, keepdims=True, initial=np.inf) - losses)
        return odds / odds.sum(axis=1, keepdims=True)


def make_codewords(n_languages: int) -> np.ndarray:
    """Build an exhaustive code if it fits in `MAX_CODE_BITS`, else the best random code by minimum Hamming distance."""
    n_splits = (1 << max(n_languages - 1, 0)) - 1
    if n_splits <= MAX_CODE_BITS:
        return (
            2 * (np.arange(1, n_splits + 1) >> np.arange(n_languages)[:, None] & 1) - 1
        )
    rng = np.random.default_rng(0)
    balanced_code = np.tile(np.arange(n_languages)[:, None] % 2 * 2 - 1, MAX_CODE_BITS)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _balanced_sample(
    docs: DataFrame, text_column: str, language_column: str, max_rows: int
) -> DataFrame:
    """Sample distinct (text, language) rows, downsampling each language by hash before applying its quota."""
    columns = F.make_valid_utf8(text_column), F.col(language_column).cast("string")
    labelled_df = (
        docs.select(*columns).toDF("text", "language").dropna(subset="language")
    )
    language_counts = collect_at_most(
        labelled_df.groupBy("language").count(), MAX_LANGUAGES, "languages"
    )
    quota = max_rows // max(len(language_counts), 1)
    sampling_rates = [(language, quota / count) for language, count in language_counts]
    rates_df = create_local_df(
        docs.sparkSession, sampling_rates, "language string, rate double"
    )
    sample_df = labelled_df.join(F.broadcast(rates_df), "language").where(
        (F.shiftrightunsigned(F.xxhash64("text"), 11) < F.col("rate") * 2**53)
        & F.col("text").rlike(r"\p{L}")
    )
    rank = F.row_number().over(
        Window.partitionBy("language").orderBy(F.xxhash64("text"))
    )
    return (
        sample_df.distinct()
        .withColumn("turn", rank)
        .where(F.col("turn") <= quota)
        .repartition("turn")
        .drop("turn")
    )


def _log_ratios(sample_df: DataFrame, codewords: np.ndarray) -> np.ndarray:
    """Compute the log ratio of each n-gram bucket's mean frequency between each bit's positive and negative classes."""

    def accumulate_features(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        for label, (buckets, values) in zip(
            batch["label"].to_pylist(), _features(batch["text"])
        ):
            totals[label, buckets] += values

    totals = sum_over_batches(
        sample_df, accumulate_features, (len(codewords), _BUCKETS)
    )
    totals /= np.maximum(totals.sum(axis=1, keepdims=True), 1)
    smoothing = _SMOOTHING * (totals.mean(axis=0) + 1 / _BUCKETS)[:, None]
    pos_freq, neg_freq = (
        totals.T @ (mask / mask.sum(axis=0)) + smoothing
        for mask in (codewords > 0, codewords < 0)
    )
    return np.log(pos_freq / neg_freq).astype(np.float32)


def _score_sample(
    sample_df: DataFrame, log_ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    def score_texts(texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(_mean_ngram_weights(texts, log_ratios))

    table = sample_df.select(
        F.arrow_udf(score_texts, "array<double>")("text").alias("evidence"), "label"
    ).toArrow()
    return list_array_to_matrix(table["evidence"]), table["label"].to_numpy()


def _fit_margin(raw_scores: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept of a logistic regression with a small L2 penalty, using Newton's method."""
    inputs = np.column_stack([raw_scores, np.ones(len(raw_scores))])
    coefs = np.zeros(2)
    l2_penalty = 0.1
    for _ in range(30):
        error_probs = np.exp(-np.logaddexp(0, targets * (inputs @ coefs)))
        hessian = inputs.T * (
            error_probs * (1 - error_probs)
        ) @ inputs + l2_penalty * np.eye(2)
        coefs += np.linalg.solve(
            hessian, inputs.T @ (targets * error_probs) - l2_penalty * coefs
        )
    return coefs


def _mean_ngram_weights(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Compute the mean n-gram weight for each text and bit."""
    means = [
        values @ weights.take(buckets, axis=0) / max(values.sum(), 1)
        for buckets, values in _features(texts)
    ]
    return np.array(means, float).reshape(len(texts), weights.shape[1])


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's n-gram buckets, weighted by 1 + log(count) so repeated lines or words do not dominate."""
    for row_slice in byte_slices(texts):
        data, offsets = flatten_bytes(letters_only(texts[row_slice]))
        for start, stop in zip(offsets, offsets[1:]):
            counts = np.zeros(_BUCKETS, np.int64)
            for chunk_start in range(start, stop, _CHUNK_BYTES):
                chunk = data[chunk_start : min(chunk_start + _CHUNK_BYTES + 3, stop)]
                counts += np.bincount(_ngram_buckets(chunk), minlength=_BUCKETS)
            buckets = np.flatnonzero(counts > 0)
            yield buckets, 1 + np.log(counts[buckets], dtype=np.float32)


def _ngram_buckets(data: np.ndarray) -> np.ndarray:
    """Hash the 2- to 4-byte n-grams that start within a chunk, skipping those with interior spaces or only spaces."""
    ngrams = data.astype(np.uint32)
    non_space = data != ord(" ")
    selected = []
    for n in (2, 3, 4):
        ngrams = ngrams[:-1] << np.uint32(8) | data[n - 1 :]
        is_valid = (
            non_space[:-1] | non_space[1:]
            if n == 2
            else non_space[1 : len(ngrams) + 1] & non_space[n - 2 : -1]
        )
        selected.append(ngrams[:_CHUNK_BYTES][is_valid[:_CHUNK_BYTES]])
    return np.concatenate(selected) * np.uint32(0x9E3779B1) >> np.uint32(
        32 - _BUCKET_BITS
    )
