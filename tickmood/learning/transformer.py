"""Sentiment scoring with a text classifier that was fine-tuned externally and exported to ONNX.

The model's first output has one logit per class, from the most bearish to the most bullish.
Executors need the ``onnxruntime`` and ``tokenizers`` packages, but no copy of the model's files.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Self

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pandas_udf

from tickmood.models.staging import read_posts, valid_score
from tickmood.schemas import ASSET, SENTIMENT_MODEL, SEQ, TEXT, TIME
from tickmood.sources.tables import ensure_min_partitions, read_table

MODEL_FILES = ("model.onnx", "tokenizer.json")

_WINDOWS_PER_CALL = 32

# Maps the standard input names of an exported transformer to tokenizer encoding attributes.
_INPUTS = {
    "input_ids": "ids",
    "attention_mask": "attention_mask",
    "token_type_ids": "type_ids",
}


@dataclass(frozen=True)
class Classifier:
    """A model with broadcast :data:`MODEL_FILES` and a context window of ``window_tokens``."""

    files: Broadcast = field(repr=False)
    window_tokens: int = 128

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, model_dir: str | None = None
    ) -> Self:
        """Load the model from ``model_dir`` if given, else from the model table in ``data_dir``."""
        if model_dir is None:
            table = read_table(spark, data_dir, SENTIMENT_MODEL)
        else:
            table = spark.read.format("binaryFile").load(model_dir)
            table = table.select("_metadata.file_name", "content")
        contents = dict(table.where(col("file_name").isin(*MODEL_FILES)).collect())
        if missing := [name for name in MODEL_FILES if name not in contents]:
            raise FileNotFoundError(
                f"{model_dir or data_dir} lacks {' and '.join(missing)}"
            )
        return cls(
            spark.sparkContext.broadcast(
                [bytes(contents[name]) for name in MODEL_FILES]
            )
        )

    def score(self, posts: DataFrame) -> DataFrame:
        """Compute each staged post's ``model_score`` in [-1, 1] without a shuffle.

        Supports batch and streaming input. A text longer than the context window is split into
        windows whose scores are averaged, weighted by token count. Null text is treated as empty.
        """

        @pandas_udf("double")
        def score_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            tokenizer, model = _load(*self.files.value, self.window_tokens)
            for texts in batches:
                codes, unique_texts = pd.factorize(texts.fillna(""))
                yield pd.Series(
                    _score_texts(list(unique_texts), tokenizer, model)[codes]
                )

        return _with_scores(posts, score_batches(TEXT))


def _with_scores(posts: DataFrame, model_score: Column) -> DataFrame:
    given_score = valid_score().alias("given_score")
    return posts.select(SEQ, ASSET, TIME, given_score, model_score.alias("model_score"))


def _load(model_bytes: bytes, tokenizer_bytes: bytes, window_tokens: int):
    from onnxruntime import InferenceSession, SessionOptions
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
    tokenizer.no_padding()
    # Tokens beyond the first window are retained in the encoding's overflowing windows.
    tokenizer.enable_truncation(window_tokens)
    options = SessionOptions()
    options.intra_op_num_threads = 1
    return tokenizer, InferenceSession(model_bytes, options)


def _score_texts(texts: list[str], tokenizer, model) -> np.ndarray:
    windows = [
        (text_index, window)
        for text_index, encoding in enumerate(tokenizer.encode_batch(texts))
        for window in (encoding, *encoding.overflowing)
        if len(window)
    ]
    # Batch windows of similar length together to minimize padding.
    windows.sort(key=lambda entry: len(entry[1]))
    weighted_sums, token_counts = np.zeros((2, len(texts)))
    for start in range(0, len(windows), _WINDOWS_PER_CALL):
        text_indices, batch = map(
            list, zip(*windows[start : start + _WINDOWS_PER_CALL])
        )
        lengths = [len(window) for window in batch]
        np.add.at(weighted_sums, text_indices, _expected_scores(batch, model) * lengths)
        np.add.at(token_counts, text_indices, lengths)
    return np.clip(weighted_sums / np.maximum(token_counts, 1), -1, 1)


def _expected_scores(windows: list, model) -> np.ndarray:
    max_length = max(map(len, windows))
    for window in windows:
        window.pad(max_length)
    inputs = {
        spec.name: np.array(
            [getattr(window, _INPUTS[spec.name]) for window in windows], np.int64
        )
        for spec in model.get_inputs()
    }
    logits = model.run(None, inputs)[0].astype(float)
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits @ np.linspace(-1, 1, exp_logits.shape[1]) / exp_logits.sum(axis=1)


def score_posts_with_language_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each post's given score and the score predicted by a fine-tuned transformer.

    A missing model raises an error, unless there are no posts to score.
    """
    posts = read_posts(spark, data_dir)
    if posts.isEmpty():
        return _with_scores(posts, lit(None).cast("double"))
    return Classifier.load(spark, data_dir, model_dir).score(
        ensure_min_partitions(posts)
    )
