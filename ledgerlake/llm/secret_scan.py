"""Secrets in texts, by pattern and by structure.

Three patterns find assigned secrets, access key ids and long hex strings.  They
say little about a long base64 string, which may be an image or a private key.
Such candidates are decoded, and reported only when what comes out has the nested
structure of a private key or of a signed web token.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text import column

# Kinds of finding, in the order in which findings at one place are listed.
KINDS = ("assign", "access", "hex", "token", "key")
BASE_KINDS = KINDS[:3]

_NAMES = ("password", "passwd", "secret", "token", "api")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]*")
_BLOCK = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s\\]+)-----END")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{40,}={0,2}")
_ANY_HEX = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9a-f]{64,}|[0-9A-F]{64,})(?![0-9A-Fa-f])")


def scan(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of each finding, sorted; the kind is an index into ``KINDS``."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "eyJ" in text:
        found += [(m.start(), 3, m.end()) for m in _TOKEN.finditer(text) if is_token(m[1], m[2])]
    keys = [m.span(1) for m in _BLOCK.finditer(text) if is_key(_decoded(m[1]))] if "-----BEGIN" in text else []
    keys += [m.span() for m in _BASE64.finditer(text) if is_key(_decoded(m[0]))]
    keys += [m.span() for m in _ANY_HEX.finditer(text) if is_key(bytes.fromhex(m[0][: len(m[0]) // 2 * 2]))]
    found += [(start, 4, end) for start, end in keys]
    return sorted(set(found))


def _decoded(text: str) -> bytes:
    """Base64 of either alphabet, blanks and padding aside; empty if it is none.

    Line ends may be escaped, as in keys kept in JSON files.
    """
    plain = re.sub(r"[\s=]|\\[nr]", "", text).translate({ord("-"): "+", ord("_"): "/"})
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except binascii.Error:
        return b""


def is_token(header: str, claims: str) -> bool:
    """Whether both parts are JSON objects and the header names a signing algorithm."""
    try:
        head, body = (json.loads(_decoded(part)) for part in (header, claims))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(body, dict)


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of DER elements that fill ``data`` exactly, or None."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 128:
            width = size - 128
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at : at + width], "big"), at + width
        if at + size > len(data):
            return None
        found.append((tag, data[at : at + size]))
        at += size
    return found


def is_key(data: bytes) -> bool:
    """Whether ``data`` is a private key: lengths must nest, and the parts must be those of a key format."""
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):  # cipher, key derivation and its options, each with its length
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return at + 4 < len(data) and int.from_bytes(data[at : at + 4], "big") >= 1
    if data[:1] != b"\x30":
        return False
    outer = _elements(data)
    parts = _elements(outer[0][1]) if outer and len(outer) == 1 else None
    if not parts:
        return False
    tags = [tag for tag, _ in parts]
    if tags[:3] == [0x02, 0x30, 0x04]:  # version, algorithm, wrapped key
        algorithm = _elements(parts[1][1])
        return bool(algorithm) and algorithm[0][0] == 0x06
    if tags[:2] == [0x02, 0x04]:  # version, private number of an elliptic curve
        return parts[0][1] == b"\x01" and len(parts[1][1]) >= 16
    if tags[:2] == [0x30, 0x04]:  # algorithm, encrypted key
        algorithm = _elements(parts[0][1])
        return bool(algorithm) and algorithm[0][0] == 0x06
    return len(tags) in (6, 9, 10) and set(tags[:6]) == {0x02}  # version and numbers of a DSA or an RSA key


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, and ``found``, an array of kind, start and end.

    Places count characters, the end exclusive.  The array is sorted by start, then
    kind in the order of ``KINDS``.  Null and empty texts have no findings; ids may be
    null or repeated.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in scan(text or "")] for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "found": found})

    # Ids travel as text: beside a null, pandas would round large numbers.
    rows = docs.select(column(docs, doc_id).cast("string").alias("id"), column(docs, text).alias("text"))
    found = rows.mapInPandas(search, "id string, found array<struct<kind:string,start:int,end:int>>")
    return found.select(F.col("id").cast(docs.schema[doc_id].dataType).alias(doc_id), "found")
