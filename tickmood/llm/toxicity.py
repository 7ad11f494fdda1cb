"""Detect toxic documents and their offending sentences, training on document-level labels.

This is multiple-instance learning: a logistic model scores each sentence, and a document is clean
only if all its sentences are. Weights are sparse and non-negative, so long clean texts do not
accumulate noise and padding cannot lower a toxic document's score.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    lit,
    octet_length,
    row_number,
    xxhash64,
)

from tickmood.functions.columns import ColumnOrName
from tickmood.llm.arrays import unflatten_lists, slice_by_bytes
from tickmood.llm.noisy_or import MIN_BIAS, FeatureIndex, fit_noisy_or
from tickmood.llm.sentences import Sentences, read_sentences
from tickmood.llm.texts import (
    configure_python_workers,
    select_document_texts,
    sanitize_text,
)
from tickmood.operators.unions import union_by_name
from tickmood.scratch import materialize_with_metrics
from tickmood.sources.tables import literal_table

MAX_EXAMPLES = 10_000
MAX_EXAMPLE_BYTES = 20 << 20
THRESHOLD = 0.5

_MODEL_SCHEMA = "bias double, features array<long>, weights array<double>"
_VERDICT_SCHEMA = (
    "score double, offending array<struct<start: long, end: long, score: double>>"
)
_SLICE_BYTES = 1 << 17
_LOW_BITS = (1 << 18) - 1


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level logistic model with a ``bias`` and ``weights`` for hashed ``features``."""

    bias: float
    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_table(cls, model_df: DataFrame) -> Self:
        """Load a model from :meth:`to_table` output. If that is empty, the model flags nothing."""
        bias, features, weights = next(iter(model_df.collect()), (MIN_BIAS, [], []))
        return cls(bias, np.array(features, np.int64), np.array(weights, float))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame for saving and reuse on other corpora."""
        row = self.bias, self.features.tolist(), self.weights.tolist()
        return literal_table(spark, [row], _MODEL_SCHEMA)

    def verdict(
        self, text: ColumnOrName = "text", threshold: float = THRESHOLD
    ) -> Column:
        """Return a struct of the text's ``score`` (0 to 1) and its ``offending`` sentences.

        Each offending sentence has ``start`` and ``end`` character offsets and a ``score`` at or
        above the threshold. If the text reaches the threshold but no single sentence does, the
        highest-scoring sentences are reported. Texts without words (e.g. null or empty) score 0.
        """

        @arrow_udf(_VERDICT_SCHEMA)
        def score_texts(texts: pa.Array) -> pa.Array:
            batches = map(read_sentences, slice_by_bytes(texts, _SLICE_BYTES))
            return pa.concat_arrays(
                [self._judged(batch, threshold) for batch in batches]
            )

        return score_texts(sanitize_text(text))

    def _log_odds(self, sentences: Sentences) -> np.ndarray:
        """Compute sentence log-odds, prefiltering features by low bits as most have no weight."""
        prefilter = np.zeros(_LOW_BITS + 1, bool)
        prefilter[self.features & _LOW_BITS] = True
        matches = np.flatnonzero(prefilter.take(sentences.features & _LOW_BITS))
        matches = matches[np.isin(sentences.features[matches], self.features)]
        sentence_idx = sentences.holders[matches]
        weight_idx = np.searchsorted(self.features, sentences.features[matches])
        _, unique_idx = np.unique(
            sentence_idx * len(self.features) + weight_idx, return_index=True
        )
        return self.bias + np.bincount(
            sentence_idx[unique_idx],
            self.weights[weight_idx[unique_idx]],
            len(sentences.owners),
        )

    def _judged(self, sentences: Sentences, threshold: float) -> pa.Array:
        hazards = np.logaddexp(0, self._log_odds(sentences))
        sentence_scores = -np.expm1(-hazards)
        doc_scores = np.abs(
            np.expm1(-np.bincount(sentences.owners, hazards, sentences.texts))
        )
        max_scores = np.zeros(sentences.texts)
        np.maximum.at(max_scores, sentences.owners, sentence_scores)
        cutoffs = np.where(
            doc_scores >= threshold, np.minimum(max_scores, threshold), np.inf
        )
        is_offending = sentence_scores >= cutoffs[sentences.owners]
        spans = pa.StructArray.from_arrays(
            [
                sentences.starts[is_offending],
                sentences.ends[is_offending],
                sentence_scores[is_offending],
            ],
            ["start", "end", "score"],
        )
        offending = unflatten_lists(
            spans,
            np.bincount(sentences.owners[is_offending], minlength=sentences.texts),
        )
        return pa.StructArray.from_arrays(
            [pa.array(doc_scores), offending], ["score", "offending"]
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Training runs in a single task on a random sample of whole texts, capped at ``max_examples``
    and ``max_example_bytes`` in total, with half of each budget per class. Examples are weighted
    to preserve the original class proportions. The result is deterministic for a given input.

    Null ids and labels are ignored, duplicate rows count once, and an id with both labels is toxic.
    If no toxic example contains words, the model flags nothing.
    """
    examples = _sample_training_examples(
        documents, labels, max_examples // 2, max_example_bytes // 2
    )
    return ToxicityModel.from_table(
        examples.groupBy().applyInArrow(_fit, _MODEL_SCHEMA)
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each ``doc_id`` with its :meth:`ToxicityModel.verdict` fields, without a shuffle."""
    scored = configure_python_workers(documents).withColumn(
        "verdict", model.verdict("text", threshold)
    )
    return scored.select("doc_id", "verdict.*")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the documents that score below the threshold, preserving all columns."""
    return configure_python_workers(documents).where(
        model.verdict("text", threshold).score < threshold
    )


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample each class in hash (``draw``) order up to both limits, adding its size as ``total``.

    Ids are sampled first, so the corpus text is scanned once and only sampled rows are retained.
    """
    valid_labels = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    class_filters = [col("toxic") == label for label in (0, 1)]
    matched_labels, class_totals = materialize_with_metrics(
        matched_labels, *map(count_if, class_filters)
    )
    matched_labels = matched_labels.withColumn("draw", xxhash64("doc_id"))
    samples = [
        matched_labels.where(condition)
        .orderBy("draw")
        .limit(max_rows)
        .withColumn("total", lit(total or 0))
        for condition, total in zip(class_filters, class_totals)
    ]
    texts = select_document_texts(documents).join(
        broadcast(union_by_name(*samples)), "doc_id"
    )
    class_window = Window.partitionBy("toxic").orderBy("draw", "text")
    n_bytes = octet_length("text")
    within_limits = (row_number().over(class_window) <= max_rows) & (
        F.sum(n_bytes).over(class_window) <= max_bytes
    )
    return (
        texts.where(n_bytes.between(1, max_bytes))
        .distinct()
        .withColumn("fits", within_limits)
        .where("fits")
    )


def _fit(examples: pa.Table) -> pa.Table:
    """Return one row of fitted parameters, or none if toxic examples or features are missing."""
    examples = examples.sort_by([("draw", "ascending"), ("text", "ascending")])
    labels = examples["toxic"].to_numpy()
    sample_weights = examples["total"].to_numpy() / np.bincount(labels)[labels]
    batches = (
        batch
        for chunk in examples["text"].chunks
        for batch in slice_by_bytes(chunk, _SLICE_BYTES)
    )
    index = FeatureIndex.of(map(read_sentences, batches))
    if not labels.any() or not len(index.features):
        return pa.table({})
    bias, features, weights = fit_noisy_or(
        index, labels == 1, sample_weights / sample_weights.min()
    )
    return pa.table({"bias": [bias], "features": [features], "weights": [weights]})
