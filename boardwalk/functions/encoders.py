"""Text encoders for dense retrieval, looked up by model name.

Inference runs through ``predict_batch_udf``: Arrow batches of texts go to a
Python worker, which loads the encoder once and returns a float32 matrix.

``HashingEncoder`` is a deterministic feature-hashing encoder (signed hashing
trick, Weinberger et al., 2009): each token adds +-1 to one of ``dim``
buckets chosen by its MD5 digest, and the sum is scaled to unit length.  It
stands in for a learned model wherever that model is not installed; it keeps
the pipeline exact and reproducible, not semantically meaningful.
"""

from __future__ import annotations

import hashlib

import numpy as np
import regex

from boardwalk.session import ship_with_tasks

# Hashing encoders by model name and width.
HASHING_MODELS = {"textenc-mini-v1": 24, "textenc-mini-v2": 32}
# Learned sentence encoders, loaded lazily when the library is installed.
SENTENCE_MODELS = {"all-MiniLM-L6-v2": 384}

_TOKEN = regex.compile(r"[\p{L}\p{N}_]{2,}")

# Task code of this module travels with the task, so executors need not have
# the package installed.
ship_with_tasks(__name__)


class HashingEncoder:
    def __init__(self, dim: int, salt: str = ""):
        self.dim = dim
        self.salt = salt

    def _bucket(self, token: str) -> tuple[int, float]:
        h = int(hashlib.md5((self.salt + token).encode("utf-8")).hexdigest()[:8], 16)
        return h % self.dim, (1.0 if (h // self.dim) % 2 == 0 else -1.0)

    def encode(self, texts) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float64)
        for i, t in enumerate(texts):
            for tok in _TOKEN.findall((t or "").lower()):
                b, s = self._bucket(tok)
                out[i, b] += s
        # Texts without a token, or whose tokens cancel out, get the direction of the whole text.
        for i in np.flatnonzero(~out.any(axis=1)):
            b, s = self._bucket(texts[i] or "")
            out[i, b] = s
        return (out / np.linalg.norm(out, axis=1, keepdims=True)).astype(np.float32)


class SentenceEncoder:
    def __init__(self, name: str):
        from sentence_transformers import SentenceTransformer

        self.model = SentenceTransformer(name)

    def encode(self, texts) -> np.ndarray:
        return self.model.encode(list(texts), batch_size=64, normalize_embeddings=True).astype(np.float32)


def model_dim(model_name: str) -> int:
    if model_name in HASHING_MODELS:
        return HASHING_MODELS[model_name]
    if model_name in SENTENCE_MODELS:
        return SENTENCE_MODELS[model_name]
    raise KeyError(f"unknown embedding model {model_name!r}")


def load_encoder(model_name: str):
    if model_name in HASHING_MODELS:
        return HashingEncoder(HASHING_MODELS[model_name], salt=model_name + ":")
    if model_name in SENTENCE_MODELS:
        return SentenceEncoder(model_name)
    raise KeyError(f"unknown embedding model {model_name!r}")


def encode_udf(model_name: str, batch_size: int = 64):
    """A batched inference UDF: text column -> array<float> of unit length."""
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql.types import ArrayType, FloatType

    def make_predict_fn():
        encoder = load_encoder(model_name)

        def predict(texts: np.ndarray) -> np.ndarray:
            return encoder.encode(texts)

        return predict

    return predict_batch_udf(make_predict_fn, return_type=ArrayType(FloatType()), batch_size=batch_size)
