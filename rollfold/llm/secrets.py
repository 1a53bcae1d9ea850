"""Secrets in texts: patterns, and encoded keys and tokens confirmed by their structure."""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollfold.llm.encode import slices
from rollfold.llm.spans import span_text

KINDS = ("assign", "access", "hex", "signed_token", "private_key")
_PATTERN_KINDS = 3

_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_SIGNED = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")
_EDGE = re.compile(r"-----(BEGIN|END) [A-Z0-9 ]*PRIVATE KEY-----")
_ESCAPED_BREAK = re.compile(r"\\+(?:[nrt]|(?=[\r\n]))")
_JOINT = re.compile(r"""["'`]\s*[+,.]?\s*["'`]""")  # between the parts of a text written as several strings
_HEADER = re.compile(r"^[ \t]*[A-Za-z][A-Za-z0-9-]*:.*$", re.M)
_CIPHER = re.compile(r"^[ \t]*DEK-Info:[ \t]*[A-Z0-9-]+,[ \t]*[0-9A-Fa-f]{16,}[ \t]*$", re.M)
_ENCODED = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{43,}+={0,2}")


def patterns(text: str) -> list[tuple[int, int, int]]:
    """Assigned credentials, access key ids and long hexadecimal strings; matches that are too short drop out."""
    found = []
    low = text.lower()
    if any(w in low for w in _WORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]


def _unbase64(text: str) -> bytes:
    text = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def _element(data: bytes, at: int) -> tuple[int, int, int]:
    """Tag, start and end of the contents of the DER element at an offset; ValueError if its length is unsound."""
    if at + 2 > len(data):
        raise ValueError("no element")
    size, at = data[at + 1], at + 2
    tag = data[at - 2]
    if size & 0x80:
        n = size & 0x7F
        if not 1 <= n <= 4 or at + n > len(data):
            raise ValueError("no definite length")
        size, at = int.from_bytes(data[at:at + n]), at + n
    if at + size > len(data):
        raise ValueError("longer than the data")
    return tag, at, at + size


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a private key: nested DER elements, or the length-prefixed fields of an OpenSSH key.

    A DER key is one sequence that fills the data. It starts with a version number, then has further elements
    whose lengths fill the sequence: the numbers of an RSA key, a key of a named algorithm, or a curve's key.
    """
    if data.startswith(b"openssh-key-v1\0"):
        at, fields = 15, 0
        while fields < 3 and at + 4 <= len(data):
            at, fields = at + 4 + int.from_bytes(data[at:at + 4]), fields + 1
        return fields == 3 and at <= len(data)
    try:
        tag, at, end = _element(data, 0)
        if tag != 0x30 or end != len(data):
            return False
        parts = []
        while at < end:
            kind, a, at = _element(data, at)
            parts.append((kind, a, at))
        if len(parts) < 2 or parts[0][0] != 0x02 or parts[0][2] - parts[0][1] != 1 or data[parts[0][1]] > 1:
            return False
        kinds = [p[0] for p in parts]
        return len(parts) >= 9 and set(kinds[:9]) == {0x02} or kinds[1] == 0x04 or kinds[1:3] == [0x30, 0x04]
    except ValueError:
        return False


def _key_blocks(text: str) -> list[tuple[int, int]]:
    """Spans from each BEGIN line to the END line after it that hold a private key.

    Line breaks may be written as escapes, as in JSON and source code, and header lines may precede the key. A key
    whose headers name a cipher is encrypted and has no structure to read; it must be whole cipher blocks.
    """
    found, begin = [], None
    for edge in _EDGE.finditer(text):
        if edge[1] == "BEGIN":
            begin = edge
        elif begin:
            body = _JOINT.sub("", _ESCAPED_BREAK.sub("\n", text[begin.end():edge.start()])).replace("\\/", "/")
            data = _unbase64(_HEADER.sub("", body).strip("\"'`+,. \r\n\t"))
            if is_private_key(data) or data and len(data) % 8 == 0 and _CIPHER.search(body):
                found.append((begin.start(), edge.end()))
            begin = None
    return found


def is_signed_token(text: str) -> bool:
    """Whether a dotted text starts with a JSON header that names a signing algorithm."""
    try:
        head = json.loads(_unbase64(text.split(".")[0]))
    except ValueError:
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str)


def confirmed(text: str) -> list[tuple[int, int, int]]:
    """Encoded candidates whose decoded structure shows that they are signed tokens or private keys."""
    found = []
    if "eyJ" in text:
        found += [(m.start(), 3, m.end()) for m in _SIGNED.finditer(text) if is_signed_token(m[0])]
    if "PRIVATE KEY-----" in text:
        found += [(a, 4, b) for a, b in _key_blocks(text)]
    for m in _ENCODED.finditer(text):
        if any(a <= m.start() and m.end() <= b for a, k, b in found if k == 4):
            continue
        if is_private_key(_unbase64(m[0])) or is_private_key(_unhex(m[0])):
            found.append((m.start(), 4, m.end()))
    return found


def _unhex(text: str) -> bytes:
    try:
        return bytes.fromhex(text)
    except ValueError:
        return b""


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every whole text.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of the pattern spans) and spans, which adds the kinds
    ``signed_token`` and ``private_key``. Needs doc_id and text; other columns are ignored. A null text counts as
    empty and has no spans; null and repeated ids keep their rows.
    """
    def scan(batches):
        import pyarrow as pa

        for batch in batches:
            for part in slices(batch):
                rows = []
                for text in part.column("text").to_pylist():
                    base = patterns(text or "")
                    rows.append((*(sum(s[1] == k for s in base) for k in range(_PATTERN_KINDS)),
                                 hashlib.sha256(span_text(base, KINDS).encode()).hexdigest(),
                                 span_text(base + confirmed(text or ""), KINDS)))
                yield pa.record_batch([part.column("doc_id"), *map(pa.array, zip(*rows, strict=True))],
                                      ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def without_secrets(docs: DataFrame) -> DataFrame:
    """Documents with every secret replaced by ``[kind]``; all columns and rows stay, texts without secrets too.

    Where secrets overlap, one mark named for the first replaces them all. A null text stays null.
    """
    at = docs.columns.index("text")

    def clean(batches):
        import pyarrow as pa

        for batch in batches:
            for part in slices(batch):
                texts = [t and redact(t, patterns(t) + confirmed(t)) for t in part.column(at).to_pylist()]
                yield part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type))

    return docs.mapInArrow(clean, docs.schema)


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    out, end = [], 0
    for a, k, b in sorted(spans):
        if a >= end:
            out += [text[end:a], f"[{KINDS[k]}]"]
        end = max(end, b)
    return "".join(out) + text[end:] if spans else text
