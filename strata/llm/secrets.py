"""Scanning texts for credentials, with structural confirmation.

Patterns find labelled secrets, access keys and long hexadecimal runs.  Keys
and signed tokens are also found by what they are: base64 or hexadecimal
candidates are decoded and reported only if they parse, as nested ASN.1
lengths of a private key, as an OpenSSH key or as a token with a JSON header.
Base64 may be wrapped over lines, have its line breaks escaped, and hold a key
file or base64 in turn.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from strata.llm.frames import column, packed, text_of, unpacked

#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "pem", "der", "jwt")
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
_SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())]))

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: A key in PEM armour: what it is, headers if any, and its base64.
_PEM = re.compile(r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----((?:(?:\s|\\+[rnt])*[A-Za-z-]+:\x20[^\n\\]*)*)([A-Za-z0-9+/=\s\\]+)-----END \1-----")
_CIPHER = re.compile(r"DEK-Info:\x20[A-Z0-9-]+,([0-9A-Fa-f]{16}|[0-9A-Fa-f]{32})(?![0-9A-Fa-f])")
_JWT = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]*")
#: The first line of base64, the break before a further one, and that line.
_BASE64 = re.compile(r"(?:(?<![A-Za-z0-9+/\\])|(?<=\\[nrt])|(?<=\\)(?![nrt]))[A-Za-z0-9+/]{40,}={0,2}")
_BREAK = re.compile(r"(?:\\+r)?\\+n[\x20\t]*|\r?\n[\x20\t]*")
_FURTHER = re.compile(r"[A-Za-z0-9+/]+={0,2}(?![A-Za-z0-9+/=]|[\x20\t]*[^\s\\\"'<,;)}\]])")
_ESCAPED_BREAK = re.compile(r"\\+[nrt]|\\")
# A DER sequence begins with byte 0x30.
_DERHEX = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{62,}")

_INTEGER, _OCTETS, _OBJECT, _SEQUENCE = 0x02, 0x04, 0x06, 0x30
_OPENSSH = b"openssh-key-v1\0"
#: How the object identifiers of password-based encryption begin: 1.2.840.113549.1.5 and 1.2.840.113549.1.12.1.
_ENCRYPTION = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) pairs that fill ``data`` exactly, or None."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length & 0x80:
            width = length & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            length, at = int.from_bytes(data[at:at + width], "big"), at + width
        if at + length > len(data):
            return None
        found.append((tag, data[at:at + length]))
        at += length
    return found


def _is_openssh_key(data: bytes) -> bool:
    """Whether the lengths in an OpenSSH key add up: three names, the number
    of keys, a public part of each, and the private parts."""
    at, fields, left = len(_OPENSSH), 0, 4
    while fields < left:
        if fields == 3 and left == 4:
            left, at = 4 + int.from_bytes(data[at:at + 4], "big"), at + 4
        if at + 4 > len(data):
            return False
        size = int.from_bytes(data[at:at + 4], "big")
        # Only the options of the key derivation may be empty.
        if not size and fields != 2:
            return False
        at, fields = at + 4 + size, fields + 1
    return left > 4 and at == len(data)


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a private key: an OpenSSH key, or one DER sequence of
    a version number and what PKCS#1, PKCS#8, SEC 1 or a DSA key put after
    it, or of an encryption scheme and the encrypted key."""
    if data.startswith(_OPENSSH):
        return _is_openssh_key(data)
    outer = _elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != _SEQUENCE:
        return False
    inner = _elements(outer[0][1])
    if not inner:
        return False
    tags = [tag for tag, _ in inner]
    if tags == [_SEQUENCE, _OCTETS]:
        scheme = _elements(inner[0][1])
        return bool(scheme) and scheme[0][0] == _OBJECT and scheme[0][1].startswith(_ENCRYPTION)
    if inner[0][0] != _INTEGER or len(inner[0][1]) != 1:
        return False
    rsa = (len(tags) >= 9 or len(tags) == 6) and set(tags[:9]) == {_INTEGER}
    wrapped = tags[1:3] == [_SEQUENCE, _OCTETS] and bool(_elements(inner[1][1]))
    curve = inner[0][1] == b"\x01" and tags[1:2] == [_OCTETS]
    return rsa or wrapped or curve


def _decoded(text: str, alphabet: bytes | None = None) -> bytes:
    """Base64 with or without padding; empty if it isn't base64."""
    text = "".join((_ESCAPED_BREAK.sub("", text) if "\\" in text else text).split()).rstrip("=")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), altchars=alphabet, validate=True)
    except binascii.Error:
        return b""


def _armours_key(found: re.Match) -> bool:
    """Whether PEM armour holds a private key.  With headers that name a
    cipher the key is encrypted: whole blocks of the cipher, no less than a key takes."""
    data = _decoded(found[3])
    if cipher := _CIPHER.search(found[2]):
        return len(data) >= 64 and len(data) % (len(cipher[1]) // 2) == 0
    return is_private_key(data)


def _holds_key(data: bytes, nested: int = 1) -> bool:
    """Whether bytes are a private key, a text with one in PEM armour, or base64 of either."""
    if is_private_key(data):
        return True
    if not data or not data.isascii():
        return False
    text = data.decode("ascii")
    return any(map(_armours_key, _PEM.finditer(text))) or (nested > 0 and _holds_key(_decoded(text), nested - 1))


def _sequence_size(head: bytes) -> int:
    """Bytes of the DER sequence that begins with ``head``; 0 if none does."""
    if len(head) < 6 or head[0] != _SEQUENCE:
        return 0
    width = head[1] & 0x7F if head[1] & 0x80 else 0
    return 2 + width + (int.from_bytes(head[2:2 + width], "big") if width else head[1]) if width <= 4 else 0


def _encoded_keys(text: str) -> Iterator[tuple[int, int]]:
    """The spans of base64 that decodes to a private key, on one line or several of equal width."""
    at = 0
    while first := _BASE64.search(text, at):
        lines, width = [first.span()], len(first[0])
        while not text.endswith("=", *lines[-1]) and lines[-1][1] - lines[-1][0] == width:
            gap = _BREAK.match(text, lines[-1][1])
            further = gap and _FURTHER.match(text, gap.end())
            if not further or len(further[0]) > width:
                break
            lines.append(further.span())
        at, i = lines[-1][1], 0
        while i < len(lines):
            head = _decoded(text[lines[i][0]:lines[i][1]][:40])
            size = _sequence_size(head)
            # A sequence says how long it is; other keys reach to the end of the lines.
            n = -(-4 * -(-size // 3) // width) if size else len(lines) - i
            ends = [i + n] if size or head.startswith((_OPENSSH[:-1], b"-----BEGIN ")) else []
            if i == 0:
                ends += [len(lines), len(lines) - 1, 1]
            end = next((e for e in dict.fromkeys(ends) if i < e <= len(lines) and _holds_key(_decoded("".join(text[a:b] for a, b in lines[i:e])))), 0)
            if end:
                yield lines[i][0], lines[end - 1][1]
            i = end or i + 1


def _is_token(header: str, claims: str) -> bool:
    """Whether the header of a signed token names an algorithm and its claims are an object."""
    try:
        head, body = (json.loads(_decoded(part, b"-_")) for part in (header, claims))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(body, dict)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """The ``(kind, start, end)`` spans of a text, by start and then by kind."""
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if "-----BEGIN " in text:
        spans += [("pem", *m.span()) for m in _PEM.finditer(text) if _armours_key(m)]
    spans += [("der", *span) for span in _encoded_keys(text)]
    spans += [("der", *m.span()) for m in _DERHEX.finditer(text) if is_private_key(bytes.fromhex(m[0][:len(m[0]) & ~1]))]
    if "eyJ" in text:
        spans += [("jwt", *m.span()) for m in _JWT.finditer(text) if _is_token(m[1], m[2])]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


@F.arrow_udf(_SPANS)
def _spans(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        yield pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t.as_py())] for t in batch], SPAN_TYPE)


def secret_spans(text: str = "text") -> Column:
    """The secrets of each text as an array of ``kind``, ``start`` and ``end``
    (code points, end exclusive); empty for NULL and empty texts."""
    return _spans(text_of(text))


def listed(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every secret in the text column by ``mask``.

    Overlapping spans are masked as one.  Texts without secrets, NULL and all
    other columns stay as they are.
    """
    found = packed(docs, text=column(text), spans=secret_spans(text))
    # Pieces of text between the spans; `to` is how far the text is already dealt with.
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("bigint").alias("to"))

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["to"]
        between = F.substring(F.col("text"), (state["to"] + 1).cast("int"), (span["start"] - state["to"]).cast("int"))
        return F.struct(F.when(fresh, F.concat(state["done"], between, F.lit(mask))).otherwise(state["done"]).alias("done"),
                        F.greatest(state["to"], span["end"]).alias("to"))

    def rest(state: Column) -> Column:
        return F.concat(state["done"], F.substring(F.col("text"), (state["to"] + 1).cast("int"), F.length("text")))

    clean = F.when(F.size("spans") == 0, F.col("text")).otherwise(F.aggregate("spans", start, step, rest))
    result = unpacked(found.withColumn("clean", clean), docs.columns, {text: F.col("clean")})
    return result.select([column(c) for c in docs.columns])
