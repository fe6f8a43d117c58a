"""Vector expressions: cosine similarity and a hashed lexical embedding."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_DIM = 32


def dot(a: Column, b: Column) -> Column:
    """Dot product over the positions both arrays have, in double precision.

    ``zip_with`` pads the shorter array with NULL; those products count as 0.
    """
    prods = F.zip_with(a, b, lambda x, y: F.coalesce(x.cast("double") * y.cast("double"), F.lit(0.0)))
    return F.aggregate(prods, F.lit(0.0), lambda acc, v: acc + v)


def norm(a: Column) -> Column:
    """Euclidean norm over the whole array, in double precision."""
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + F.coalesce(x.cast("double") * x.cast("double"), F.lit(0.0))))


def cosine_from_parts(dot_ab: Column, norm_a: Column, norm_b: Column) -> Column:
    """Cosine from a dot product and two norms; 0 when either norm is 0."""
    return F.when((norm_a == 0) | (norm_b == 0), F.lit(0.0)).otherwise(dot_ab / (norm_a * norm_b))


def cosine(a: Column, b: Column) -> Column:
    """Cosine similarity with zero padding of the shorter vector."""
    return cosine_from_parts(dot(a, b), norm(a), norm(b))


def tokens(text: Column) -> Column:
    """Maximal runs of Unicode letters and digits of the lower-cased text."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0)


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def hashed_counts(text: Column, dim: int = HASH_DIM) -> Column:
    """Token counts in ``dim`` buckets; a token's bucket is the first 8 hex
    digits of its MD5 digest, read as an unsigned integer, modulo ``dim``."""
    hashed = F.transform(
        tokens(text),
        lambda t: F.pmod(F.conv(F.substring(F.md5(t), 1, 8), 16, 10).cast("bigint"), F.lit(dim)),
    )
    return computed_once(hashed, lambda buckets: F.transform(
        F.sequence(F.lit(0), F.lit(dim - 1)),
        lambda i: F.size(F.filter(buckets, lambda b: b == i)).cast("double"),
    ))


def hashed_embedding(text: Column, dim: int = HASH_DIM) -> Column:
    """Unit-length hashed token-count vector; all zeros when there is no token."""
    def unit(counts: Column) -> Column:
        length = F.sqrt(F.aggregate(counts, F.lit(0.0), lambda acc, x: acc + x * x))
        return computed_once(length, lambda n: F.transform(
            counts, lambda x: F.when(n == 0, F.lit(0.0)).otherwise(x / n).cast("float")))

    return computed_once(hashed_counts(text, dim), unit)
