"""Tests for ONNX model scoring, using a tiny model that sums per-token logit pairs."""

import numpy as np
import pytest

from tests.support import assert_same_table, to_dict_by_key, post, write_tables
from tickmood.learning.transformer import Classifier, score_posts_with_language_model
from tickmood.models.staging import read_posts
from tickmood.schemas import SEQ
from tickmood.streaming.posts import LiveScoring

tokenizers = pytest.importorskip("tokenizers")
pytest.importorskip("onnxruntime")

TOKEN_LOGITS = {"[PAD]": (0, 0), "[UNK]": (0, 0), "up": (0, 30), "down": (30, 0)}
FLOAT, INT64 = 1, 7


def encode_varint(number):
    rest = number >> 7
    return (
        bytes([number & 127 | 128]) + encode_varint(rest) if rest else bytes([number])
    )


def encode_protobuf(*fields):
    """Encode (field number, value) pairs, where a value is an int, string or nested message."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(field_number << 3) + encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                encode_varint(field_number << 3 | 2)
                + encode_varint(len(payload))
                + payload
            )
    return encoded


def build_onnx_model():
    def encode_tensor(name, data_type, values):
        shape = [(1, size) for size in values.shape]
        return encode_protobuf(*shape, (2, data_type), (8, name), (9, values.tobytes()))

    def encode_value_info(name, data_type):
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, data_type)))))
        )

    keepdims_attr = encode_protobuf((1, "keepdims"), (3, 0), (20, 2))
    graph = encode_protobuf(
        (
            1,
            encode_protobuf(
                (1, "table"), (1, "input_ids"), (2, "tokens"), (4, "Gather")
            ),
        ),
        (
            1,
            encode_protobuf(
                (1, "tokens"),
                (1, "axis"),
                (2, "logits"),
                (4, "ReduceSum"),
                (5, keepdims_attr),
            ),
        ),
        (2, "sum of tokens"),
        (
            5,
            encode_tensor("table", FLOAT, np.array(list(TOKEN_LOGITS.values()), "<f4")),
        ),
        (5, encode_tensor("axis", INT64, np.array([1], "<i8"))),
        (11, encode_value_info("input_ids", INT64)),
        (11, encode_value_info("attention_mask", INT64)),
        (12, encode_value_info("logits", FLOAT)),
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("classifier")
    vocabulary = {token: token_id for token_id, token in enumerate(TOKEN_LOGITS)}
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(vocabulary, "[UNK]"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(folder / "tokenizer.json"))
    (folder / "model.onnx").write_bytes(build_onnx_model())
    return str(folder)


def test_batch_and_streaming_score_full_texts_identically(
    spark, model_dir, tmp_path, warehouse
):
    expected = {
        "up": 1,
        "so very down": -1,
        "": 0,
        None: 0,
        "up " * 256 + "down " * 768: -0.5,
    }
    texts = dict(enumerate(list(expected) * 30))
    posts = [post(seq, 0, 0.0, text=text) for seq, text in texts.items()]
    data_dir = write_tables(tmp_path, raw_sentiment=posts)

    batch_result = score_posts_with_language_model(spark, data_dir, model_dir=model_dir)
    scores = to_dict_by_key(batch_result, SEQ, "model_score")
    assert scores == pytest.approx({seq: expected[text] for seq, text in texts.items()})

    classifier = Classifier.load(spark, data_dir, model_dir)
    stream_release = LiveScoring(warehouse, classifier=classifier).run_to_end(data_dir)
    assert_same_table(stream_release.read(LiveScoring.name), batch_result)


def test_bundled_model_scores_every_post_and_correlates_with_labels(spark, sample_dir):
    scored = score_posts_with_language_model(spark, sample_dir).toArrow().to_pandas()
    assert (
        scored[SEQ].is_unique and len(scored) == read_posts(spark, sample_dir).count()
    )
    assert scored["model_score"].between(-1, 1).all()
    assert scored["model_score"].corr(scored["given_score"]) > 0.6


def test_load_error_names_missing_model_file(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, sentiment_model=[("model.onnx", build_onnx_model())]
    )
    with pytest.raises(FileNotFoundError, match="tokenizer.json"):
        Classifier.load(spark, data_dir)
