"""Secrets in texts: patterns, and structural confirmation of encoded keys.

Three patterns report a span as it stands: assignments to names such as
``password``, cloud access ids, and long hexadecimal runs.  Encoded keys are looked
for wherever a text has a long base64 or hexadecimal run or a signed token, but
only reported when decoding confirms them:

* ``jwt``: three base64url parts, of which the first is a JSON object with ``alg``
  and the second is a JSON object.
* ``der``: decoded bytes that are one DER sequence whose nested lengths fill it
  exactly and that holds a whole number or an algorithm id, as keys do.
* ``ssh``: decoded bytes that begin with a length-prefixed key type, followed by
  length-prefixed fields to the end, or an OpenSSH private key's header.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
import sys

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeat.llm.common import documents, text_of
from fleetfeat.session import ship_package

KINDS = ["assign", "access", "hex", "jwt", "der", "ssh"]
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")
#: Between the lines of an encoded key: a line break, which may be escaped as in JSON,
#: with indentation and quote marks after it, or only spaces.
BREAK = r"(?:[\x20\t]*(?:\r?\n|(?:\\r)?\\n)[\x20\t>|#*]*|[\x20\t]+)"
BASE64 = re.compile(r"(?:(?<![A-Za-z0-9+/_\\-])|(?<=\\n))"
                    r"(?:[A-Za-z0-9+/_-]{32,}|(?:M[A-Za-z]|AAAA|b3Bl)[A-Za-z0-9+/]{6,})={0,2}")
#: Characters of an encoded key, at least.  Its lines may be shorter: keys begin with
#: the same few letters.
SHORTEST_KEY = 32
#: What may follow a line of a key: a break and more base64.
NEXT_LINE = re.compile(rf"({BREAK})([A-Za-z0-9+/]+={{0,2}})")
HEX_BYTES = re.compile(r"(?<![0-9A-Za-z])(?:[0-9a-fA-F]{2}){24,}(?![0-9A-Za-z])")
SSH_TYPES = (b"ssh-", b"ecdsa-sha2-", b"sk-ssh-", b"sk-ecdsa-")

Span = tuple[int, int, str]


def _decoded(text: str) -> bytes:
    text = re.sub(BREAK, "", text).rstrip("=").translate(str.maketrans("-_", "+/"))
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4))
    except (binascii.Error, ValueError):
        return b""


def is_signed_token(header: str, payload: str) -> bool:
    try:
        head, body = json.loads(_decoded(header)), json.loads(_decoded(payload))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(body, dict)


def _elements(data: bytes, at: int, end: int) -> list[tuple[int, int, int]] | None:
    """(tag, from, to) of the DER elements that fill data[at:end] exactly, or None."""
    found = []
    while at < end:
        if end - at < 2:
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length & 0x80:
            n = length & 0x7F
            if not 1 <= n <= 4 or at + n > end:
                return None
            length, at = int.from_bytes(data[at:at + n], "big"), at + n
        if at + length > end:
            return None
        found.append((tag, at, at + length))
        at += length
    return found


def is_der_key(data: bytes) -> bool:
    """One sequence, filled exactly, that starts as private or public keys do: with
    a number, or with a sequence that starts with an object id."""
    outer = _elements(data, 0, len(data)) if data[:1] == b"\x30" else None
    if not outer or len(outer) != 1:
        return False
    inner = _elements(data, *outer[0][1:])
    if not inner or len(inner) < 2:
        return False
    if inner[0][0] == 0x02:
        return True
    parts = _elements(data, *inner[0][1:]) if inner[0][0] == 0x30 else None
    return bool(parts) and parts[0][0] == 0x06


def is_ssh_key(data: bytes) -> bool:
    if data.startswith(b"openssh-key-v1\x00"):
        return True
    at, fields = 0, 0
    while at + 4 <= len(data):
        length = int.from_bytes(data[at:at + 4], "big")
        if at == 0 and not data[4:4 + min(length, 64)].startswith(SSH_TYPES):
            return False
        at, fields = at + 4 + length, fields + 1
    return at == len(data) and fields > 1


def key_kind(data: bytes) -> str | None:
    return "der" if is_der_key(data) else "ssh" if is_ssh_key(data) else None


def _key_size(text: str) -> int:
    """Bytes of the key whose encoding begins with ``text``, by its first bytes: 0 if they
    begin no key, and the largest number if they do not tell."""
    head = _decoded(text[:min(len(text.rstrip("=")), 24) // 4 * 4])
    if head[:1] == b"\x30" and len(head) > 1:
        n = head[1] & 0x7F
        if not head[1] & 0x80:
            return 2 + n
        return 2 + n + int.from_bytes(head[2:2 + n], "big") if 1 <= n <= 4 and len(head) >= 2 + n else 0
    opens_ssh = b"openssh-key-v1\x00".startswith(head[:15])
    length = int.from_bytes(head[:4], "big")
    named = length <= 64 and any(head[4:4 + length].startswith(kind[:len(head) - 4]) for kind in SSH_TYPES)
    return sys.maxsize if len(head) > 4 and (opens_ssh or named) else 0


def _line_ends(text: str, first: re.Match, size: int) -> list[int]:
    """Ends of the lines of base64 that begin with ``first``: lines as wide as it, and
    a last one that may be shorter, until they hold ``size`` bytes."""
    width, ends, chars = len(first[0]), [first.end()], len(first[0])
    while chars * 3 < size * 4 and text[ends[-1] - 1] != "=" and (m := NEXT_LINE.match(text, ends[-1])) and len(m[2]) <= width:
        ends.append(m.end())
        chars += len(m[2])
        if len(m[2]) < width:
            break
    return ends


def find_secrets(text: str) -> list[Span]:
    """(start, end, kind) of every secret, in code points, by start and then kind.

    Matches of one kind do not overlap; a span of one kind may lie in another's.
    """
    found: list[Span] = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    found += [(*m.span(), "jwt") for m in TOKEN.finditer(text) if is_signed_token(m[1], m[2])]
    for m in HEX_BYTES.finditer(text):
        if kind := key_kind(bytes.fromhex(m[0])):
            found.append((*m.span(), kind))
    at = 0
    while m := BASE64.search(text, at):
        size = _key_size(m[0])
        if not size:
            at = m.end()
            continue
        start, ends = m.start(), _line_ends(text, m, size)
        # The last line may be something else, and so may the first.
        spans = [(start, ends[-1]), *([(start, ends[-2])] if len(ends) > 1 else [])]
        hit = next(((a, b, kind) for a, b in spans if b - a >= SHORTEST_KEY and (kind := key_kind(_decoded(text[a:b])))), None)
        if hit:
            found.append(hit)
        at = hit[1] if hit else m.end()
    return sorted(set(found), key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def scan_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: an array of (start, end, kind) for each row.

    Null and empty texts have none.  All other columns pass through; one that is
    named secrets is replaced.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("array<struct<start: long, end: long, kind: string>>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"start": a, "end": b, "kind": k} for a, b, k in find_secrets(t)])

    return docs.select(*[docs[f"`{c}`"] for c in docs.columns if c.lower() != "secrets"],
                       found(text_of(docs, text_column)).alias("secrets"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every row of the ``documents`` table: counts of the pattern kinds,
    a digest of their spans, and all spans as kind:start:end."""
    found = scan_secrets(documents(spark, tables).select("doc_id", "text")).select("doc_id", "secrets")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))
