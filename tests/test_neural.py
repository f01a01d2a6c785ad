"""Tests for the pretrained model adapters, using small stub models."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayput.messaging.neural import model_writer, sentence_encoder
from stayput.session import create_small_df
from tests.support import collect_sorted_tuples

WORD_VECTORS = {
    "[UNK]": [9.0, 9.0],
    "cancel": [1.0, 0.0],
    "해지": [1.0, 0.0],
    "invoice": [0.0, 1.0],
}


def encode_protobuf(*fields) -> bytes:
    """Encode ``(field_number, value)`` pairs as a protobuf message."""

    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    return b"".join(
        (
            encode_varint(field_number << 3) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(field_number << 3 | 2)
            + encode_varint(len(value))
            + value
        )
        for field_number, value in fields
    )


def build_lookup_model(embeddings: np.ndarray) -> bytes:
    """Build a serialized ONNX model with a single Gather node that looks up ``input_ids`` in ``embeddings``."""
    float32, int64 = 1, 7

    def encode_value_info(name, element_type):
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, element_type)))))
        )

    node = encode_protobuf(
        (1, b"table"), (1, b"input_ids"), (2, b"vectors"), (4, b"Gather")
    )
    weights = encode_protobuf(
        *[(1, size) for size in embeddings.shape],
        (2, float32),
        (8, b"table"),
        (9, embeddings.tobytes()),
    )
    io_fields = (11, encode_value_info(b"input_ids", int64)), (
        12,
        encode_value_info(b"vectors", float32),
    )
    return encode_protobuf(
        (1, 8),
        (8, encode_protobuf((2, 13))),
        (7, encode_protobuf((1, node), (2, b"lookup"), (5, weights), *io_fields)),
    )


def test_sentence_encoder_mean_pools_without_truncation(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    vocabulary = {word: token_id for token_id, word in enumerate(WORD_VECTORS)}
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(vocabulary, unk_token="[UNK]")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(f"{tmp_path}/tokenizer.json")
    (tmp_path / "model.onnx").write_bytes(
        build_lookup_model(np.array(list(WORD_VECTORS.values()), np.float32))
    )

    cases = {
        "cancel": [1, 0],
        "cancel " * 6 + "invoice " * 2: [0.75, 0.25],
        None: [0, 0],
        "": [0, 0],
        "해지": [1, 0],
    }
    texts_df = create_small_df(
        spark, [(text,) for text in cases], "text string"
    ).coalesce(1)
    assert (
        dict(
            collect_sorted_tuples(
                sentence_encoder(str(tmp_path), max_tokens=3, batch_size=2)(
                    texts_df, "text"
                )
            )
        )
        == cases
    )


def test_model_writer_falls_back_to_template_on_guardrail_violation(spark):
    completions = {
        "Ada": "A note for Ada",
        "Bo": "Guaranteed savings",
        "Cy": "x" * 251,
        "Di": None,
    }

    def load_model():
        return lambda prompts: [
            completions[prompt.split("Name: ")[1].split("\n")[0]] for prompt in prompts
        ]

    common_fields = {"action_type": "message", "message_template": "Hello {name}"}
    briefs_df = create_small_df(
        spark, [(name,) for name in completions], "name string"
    ).withColumns(
        {
            column: F.lit(common_fields.get(column))
            for column in (*common_fields, "coupon", "factor", "passage")
        }
    )
    messages = collect_sorted_tuples(model_writer(load_model)(briefs_df), "message")
    assert messages == [
        ("A note for Ada",),
        ("Hello Bo",),
        ("Hello Cy",),
        ("Hello Di",),
    ]
