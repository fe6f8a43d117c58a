"""Batch calls of caller-supplied models: text embeddings and completions.

Models are plain Python callables shipped to the executors, or made there (``PerTask``).  Calls run in
``mapInPandas`` over Arrow batches, one client per task; a failing call is
recorded on its own row and never fails the job.  Outputs should be
materialised (``strata.session.cut_lineage``) before they are read twice, so
that a recomputed partition does not call the model again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame

Encoder = Callable[[list[str]], list[list[float]]]
Completer = Callable[[str, float, int], str]

TEMPERATURE = 0.0
MAX_TOKENS = 512


@dataclass(frozen=True)
class PerTask:
    """A model made on the worker, once per task, by calling ``make``: for
    network clients, which cannot be shipped from the driver."""
    make: Callable[[], Callable]


def _ready(model: Callable | PerTask) -> Callable:
    return model.make() if isinstance(model, PerTask) else model


def embed_text(df: DataFrame, text_col: str, encoder: Encoder | PerTask, id_cols: list[str]) -> DataFrame:
    """One vector per text.  Each Arrow batch is encoded in one call; when
    that call fails, texts are retried one by one so an error stays on its
    own row (vector NULL, error set)."""
    schema = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in id_cols)
    schema += ", vector array<float>, error string"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _ready(encoder)
        for pdf in batches:
            texts = [("" if t is None else str(t)) for t in pdf[text_col].where(pdf[text_col].notna(), None)]
            vectors: list = [None] * len(texts)
            errors: list = [None] * len(texts)
            try:
                out = encode(texts)
                if len(out) != len(texts):
                    raise ValueError("encoder returned a different number of vectors")
                vectors = [list(map(float, v)) for v in out]
            except Exception:
                for i, t in enumerate(texts):
                    try:
                        vectors[i] = list(map(float, encode([t])[0]))
                    except Exception as exc:  # the row keeps its error
                        errors[i] = f"{type(exc).__name__}: {exc}"
            res = pdf[id_cols].copy()
            res["vector"] = vectors
            res["error"] = errors
            yield res

    return df.select(*id_cols, text_col).mapInPandas(run, schema)


def complete_prompts(df: DataFrame, prompt_col: str, model: Completer | PerTask, id_cols: list[str],
                     temperature: float = TEMPERATURE, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Send each prompt to ``model(prompt, temperature, max_tokens)``; record
    the output text, or the error when the call fails."""
    schema = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in id_cols)
    schema += ", output_text string, error_text string"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        complete = _ready(model)
        for pdf in batches:
            outs, errs = [], []
            for p in pdf[prompt_col]:
                try:
                    outs.append(str(complete("" if p is None else p, temperature, max_tokens)))
                    errs.append(None)
                except Exception as exc:  # the row keeps its error
                    outs.append(None)
                    errs.append(f"{type(exc).__name__}: {exc}")
            res = pdf[id_cols].copy()
            res["output_text"] = outs
            res["error_text"] = errs
            yield res

    return df.select(*id_cols, prompt_col).mapInPandas(run, schema)


def hashed_encoder(dim: int = 32, unit: bool = True) -> Encoder:
    """Offline lexical encoder matching ``strata.functions.vectors.hashed_embedding``:
    hashed token counts (MD5 buckets of lower-cased letter and digit runs),
    of unit length unless ``unit`` is false.  A stand-in when no embedding
    service is reachable."""
    import hashlib
    import math
    import regex

    token = regex.compile(r"[\p{L}\p{N}]+")

    def encode(texts: list[str]) -> list[list[float]]:
        out = []
        for t in texts:
            counts = [0.0] * dim
            for tok in token.findall((t or "").lower()):
                counts[int(hashlib.md5(tok.encode("utf-8")).hexdigest()[:8], 16) % dim] += 1.0
            n = math.sqrt(sum(c * c for c in counts)) if unit else 1.0
            out.append([c / n for c in counts] if n else counts)
        return out

    return encode


def offline_chat_model(prompt: str, temperature: float, max_tokens: int) -> str:
    """Offline stand-in for a language model: always a chat reply that says
    no model is connected.  Lets the batch machinery run without network."""
    return '{"action": "chat", "sql": "", "reply": "No language model is connected."}'
