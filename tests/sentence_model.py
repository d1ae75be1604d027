"""A stub sentence model with a tiny vocabulary and an ONNX graph that only performs an embedding lookup."""

import json
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers, processors

VOCABULARY = ["[PAD]", "[UNK]", "[CLS]", "ethics", "in", "ai", "filler", "what", "is"]
WINDOW = 16
_FLOAT, _INT64 = 1, 7


def write_sentence_model(model_dir: Path, seed: int = 0) -> dict[str, np.ndarray]:
    """Write the model's files and return each token's vector."""
    vectors = (
        np.random.default_rng(seed).normal(size=(len(VOCABULARY), 384)).astype("<f4")
    )
    tokenizer = Tokenizer(
        models.WordLevel(
            {token: token_id for token_id, token in enumerate(VOCABULARY)}, "[UNK]"
        )
    )
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.post_processor = processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 2)]
    )

    def encode_value_info(name: bytes, element_type: int) -> bytes:
        return _encode_field(1, name) + _encode_field(
            2, _encode_field(1, _encode_field(1, element_type))
        )

    weights = (
        _encode_field(1, len(VOCABULARY))
        + _encode_field(1, 384)
        + _encode_field(2, _FLOAT)
        + _encode_field(8, b"W")
        + _encode_field(9, vectors.tobytes())
    )
    gather_node = (
        _encode_field(1, b"W")
        + _encode_field(1, b"input_ids")
        + _encode_field(2, b"states")
        + _encode_field(4, b"Gather")
    )
    inputs = b"".join(
        _encode_field(11, encode_value_info(name, _INT64))
        for name in (b"input_ids", b"attention_mask", b"token_type_ids")
    )
    graph = (
        _encode_field(1, gather_node)
        + _encode_field(2, b"test")
        + _encode_field(5, weights)
        + inputs
        + _encode_field(12, encode_value_info(b"states", _FLOAT))
    )

    (model_dir / "onnx").mkdir(parents=True)
    (model_dir / "onnx" / "model.onnx").write_bytes(
        _encode_field(1, 8)
        + _encode_field(7, graph)
        + _encode_field(8, _encode_field(2, 13))
    )
    (model_dir / "tokenizer.json").write_text(tokenizer.to_str())
    (model_dir / "sentence_bert_config.json").write_text(
        json.dumps({"max_seq_length": WINDOW})
    )
    return dict(zip(VOCABULARY, vectors.astype(np.float64)))


def _encode_field(field_number: int, value: int | bytes) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
