"""Pretrained sentence models (Reimers and Gurevych, 2019), run on CPU with ONNX Runtime."""

import functools
import hashlib
import importlib.util
import json
from typing import Any

import numpy as np

from findling.defaults import DIMENSION
from findling.encoders.base import EncodeFunction, PortableEncoder
from findling.errors import MissingModelError
from findling.functions.matrices import normalize_rows
from findling.sources import task_files

DEFAULT_MAX_SEQ_LENGTH = 256

# Candidate paths for an exported model's ONNX graph, tokenizer and sequence length config.
_MODEL_FILES = ("model.onnx", "onnx/model.onnx")
_TOKENIZER_FILES = ("tokenizer.json",)
_CONFIG_FILES = ("sentence_bert_config.json",)


class SentenceEncoder(PortableEncoder):
    """Mean-pools a transformer's token embeddings and L2-normalizes the result.

    ``path`` is a directory that every executor can read, containing ``tokenizer.json`` and
    ``model.onnx`` (or ``onnx/model.onnx``). Text longer than ``window`` tokens is split into
    consecutive windows and pooled across all of them, so nothing is truncated.
    """

    def __init__(
        self, path: str, dimension: int = DIMENSION, window: int | None = None
    ):
        for package in ("onnxruntime", "tokenizers"):
            if importlib.util.find_spec(package) is None:
                raise MissingModelError(f"sentence models need the {package} package")
        self._network = _find_first_existing_file(path, _MODEL_FILES)
        self._tokenizer = _find_first_existing_file(path, _TOKENIZER_FILES)
        if not (self._network and self._tokenizer):
            raise MissingModelError(
                f"no sentence model at {path}: expected tokenizer.json and model.onnx"
            )
        self._window = window or _read_max_seq_length(path)
        self._fingerprint = _fingerprint(self._network, self._tokenizer)
        self.dimension = dimension
        self.name = f"sentence-{dimension}-{self._window}-{self._fingerprint}"

    def load(self) -> EncodeFunction:
        return functools.partial(
            _encode,
            *_load_model(
                self._network, self._tokenizer, self._window, self._fingerprint
            ),
        )


@functools.lru_cache(maxsize=2)
def _load_model(
    network_file: str, tokenizer_file: str, window: int, fingerprint: str
) -> tuple[Any, Any, int]:
    """Load a model once per Python worker."""
    import onnxruntime
    from tokenizers import Tokenizer

    if _fingerprint(network_file, tokenizer_file) != fingerprint:
        raise MissingModelError(
            f"{network_file} is no longer the model that this job started with"
        )
    tokenizer = Tokenizer.from_buffer(_read_bytes(tokenizer_file))
    padding_id = (tokenizer.padding or {}).get("pad_id", 0)
    tokenizer.no_padding()
    tokenizer.enable_truncation(window)
    options = onnxruntime.SessionOptions()
    # Use a single thread, since Spark already runs one task per core.
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    network = onnxruntime.InferenceSession(
        _read_bytes(network_file), options, providers=["CPUExecutionProvider"]
    )
    return network, tokenizer, padding_id


def _encode(
    network: Any, tokenizer: Any, padding_id: int, texts: list[str]
) -> np.ndarray:
    windows = [
        (text_index, window.ids)
        for text_index, encoding in enumerate(map(tokenizer.encode, texts))
        for window in (encoding, *encoding.overflowing)
    ]
    # Batch windows of similar length together to minimize padding.
    windows.sort(key=lambda window: len(window[1]))
    text_indices, token_ids = zip(*windows)
    step = len(texts)
    window_sums = np.concatenate(
        [
            _sum_token_embeddings(network, token_ids[start : start + step], padding_id)
            for start in range(0, len(windows), step)
        ]
    )
    sums = np.zeros((len(texts), window_sums.shape[1]))
    np.add.at(sums, list(text_indices), window_sums)
    return normalize_rows(sums)


def _sum_token_embeddings(
    network: Any, windows: tuple[list[int], ...], padding_id: int
) -> np.ndarray:
    lengths = np.array([len(window) for window in windows])
    mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
    ids = np.full(mask.shape, padding_id, np.int64)
    ids[mask] = [token_id for window in windows for token_id in window]
    inputs = {
        "input_ids": ids,
        "attention_mask": mask.astype(np.int64),
        "token_type_ids": np.zeros_like(ids),
    }
    token_embeddings = network.run(
        None, {spec.name: inputs[spec.name] for spec in network.get_inputs()}
    )[0]
    return token_embeddings.sum(axis=1, dtype=np.float64, where=mask[:, :, None])


def _find_first_existing_file(directory: str, filenames: tuple[str, ...]) -> str | None:
    for filename in filenames:
        try:
            task_files.open_file(f"{directory}/{filename}").close()
        except (FileNotFoundError, NotADirectoryError):
            continue
        return f"{directory}/{filename}"
    return None


def _read_max_seq_length(model_dir: str) -> int:
    config_file = _find_first_existing_file(model_dir, _CONFIG_FILES)
    return (
        json.loads(_read_bytes(config_file)).get(
            "max_seq_length", DEFAULT_MAX_SEQ_LENGTH
        )
        if config_file
        else DEFAULT_MAX_SEQ_LENGTH
    )


def _fingerprint(*paths: str) -> str:
    digest = hashlib.sha256()
    for path in paths:
        for chunk in task_files.read_chunks(path):
            digest.update(chunk)
    return digest.hexdigest()[:16]


def _read_bytes(path: str) -> bytes:
    return b"".join(task_files.read_chunks(path))
