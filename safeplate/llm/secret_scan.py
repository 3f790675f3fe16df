"""Secret scan with structural confirmation.

Plain patterns find assignments, access keys and long hexadecimal runs. Beyond those, long base64 and
hexadecimal runs are decoded, and a run is reported only when what comes out has the inner structure of a
secret: a signed token whose header names an algorithm, or a private key whose nested lengths all fit.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from safeplate.llm.tables import read_corpus

#: Kinds in the order in which spans with the same start are listed. The first three come from plain patterns.
KINDS = ["assign", "access", "hex", "signed_token", "private_key"]
SPANS = "array<struct<kind:string,start:int,end:int>>"

KEYWORDS = ("passw", "secret", "token", "api")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
LONG_RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}")
#: Three runs parted by dots. A token starts where a run does, so a run is read no more than three times.
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(?=([A-Za-z0-9_-]{10,}+)\.([A-Za-z0-9_-]{2,}+)\.([A-Za-z0-9_-]*+))")
#: Lines of base64 as they stand in key files, indented in YAML, or with escaped line breaks in JSON.
BASE64_LINES = re.compile(r"(?<!\\)[A-Za-z0-9+/]{16,}+(?:(?:(?:\\r)?\\n|\r?\n[ \t]*+)[A-Za-z0-9+/]++)*+={0,2}")
BASE64_LINE = re.compile(r"(?:(?:\\r)?\\n|\r?\n[ \t]*+)?([A-Za-z0-9+/]++)")
#: How the base64 of a DER sequence and of an OpenSSH key begin.
KEY_STARTS = ("M", "b3BlbnNzaC1rZXktdjE")
HEX_BYTES = re.compile(r"(?:[0-9a-fA-F]{2}){24,}")
#: An RSA key of several primes has the most elements of all keys: a version, eight numbers and the other primes.
MOST_ELEMENTS = 10
OPENSSH = b"openssh-key-v1\x00"


def _json_object(part: str) -> dict | None:
    try:
        value = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def is_signed_token(header: str, payload: str) -> bool:
    """Whether two base64 parts are a token header that names its algorithm and a payload of claims."""
    head = _json_object(header)
    return head is not None and isinstance(head.get("alg"), str) and _json_object(payload) is not None


def _element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the contents of the DER element at ``at``; None if it can't be one."""
    if at + 2 > len(data):
        return None
    tag, size, at = data[at], data[at + 1], at + 2
    if size >= 0x80:
        n = size & 0x7F
        if not 1 <= n <= 4 or at + n > len(data):
            return None
        size, at = int.from_bytes(data[at : at + n]), at + n
    return tag, at, at + size


class Base64Bytes:
    """The bytes that base64 text from a place on stands for, decoded only where they are read."""

    def __init__(self, text: str, start: int) -> None:
        self._text, self._start = text, start

    def __len__(self) -> int:
        return (len(self._text) - self._start) * 3 // 4

    def __getitem__(self, place: int | slice) -> int | bytes:
        if isinstance(place, int):
            return self[place : place + 1][0]
        first, end = place.start or 0, min(place.stop, len(self))
        if first >= end:
            return b""
        quads = self._text[self._start + first // 3 * 4 : self._start + -(-end // 3) * 4]
        return base64.b64decode(quads + "=" * (-len(quads) % 4))[first % 3 : first % 3 + end - first]


def private_key_bytes(data: bytes | Base64Bytes) -> int:
    """How many leading bytes of ``data`` are a private key; 0 if they are none.

    A DER key is a sequence of a small version number followed by elements that fill it exactly: integers
    (RSA), an algorithm and an octet string (PKCS 8) or an octet string (elliptic curves). An OpenSSH key
    starts with its name and goes on with strings that carry their lengths.
    """
    if data[: len(OPENSSH)] == OPENSSH:
        at = len(OPENSSH)
        for _ in range(3):  # cipher, key derivation, its options
            at += 4 + int.from_bytes(data[at : at + 4])
        keys, at = int.from_bytes(data[at : at + 4]), at + 4
        for _ in range(2):  # public key, private part
            at += 4 + int.from_bytes(data[at : at + 4])
            if at > len(data):
                return 0
        return at if keys == 1 else 0
    outer = _element(data, 0)
    if outer is None or outer[0] != 0x30 or outer[2] > len(data):
        return 0
    tags, at = [], outer[1]
    while at < outer[2]:
        inner = _element(data, at)
        if inner is None or inner[2] > outer[2] or len(tags) == MOST_ELEMENTS:
            return 0
        if not tags and (inner[0] != 2 or data[inner[1] : inner[2]] not in (b"\x00", b"\x01")):
            return 0
        tags.append(inner[0])
        at = inner[2]
    known = tags[1:3] == [0x30, 0x04] or tags[1:2] == [0x04] or (len(tags) >= 9 and set(tags[:9]) == {2})
    return outer[2] if known else 0


def _private_keys(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Start and end of the private keys in a run of base64 lines; a key begins where a line does."""
    lines = [m.span(1) for m in BASE64_LINE.finditer(text, start, end)]
    run = "".join(text[a:b] for a, b in lines)
    before = [0, *accumulate(b - a for a, b in lines)]
    free = 0
    for (at, _), place in zip(lines, before, strict=False):
        if place < free or not run.startswith(KEY_STARTS, place):
            continue
        if size := private_key_bytes(Base64Bytes(run, place)):
            free = place + -(-size * 8 // 6)
            last = bisect_left(before, free) - 1
            stop = lines[last][0] + free - before[last]
            while stop < end and text[stop] == "=":
                stop += 1
            yield at, stop


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) of every secret in the whole text, by start."""
    if not text:
        return []
    spans = []
    lowered = text.lower()
    if any(k in lowered for k in KEYWORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if LONG_RUN.search(text):
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
        spans += [("hex", *m.span()) for m in HEX.finditer(text)]
        spans += [("signed_token", m.start(), m.end(3)) for m in TOKEN.finditer(text) if is_signed_token(m[1], m[2])]
        spans += [("private_key", *key) for m in BASE64_LINES.finditer(text) for key in _private_keys(text, *m.span())]
        for m in HEX_BYTES.finditer(text):
            if size := private_key_bytes(binascii.unhexlify(m[0])):
                spans.append(("private_key", m.start(), m.start() + 2 * size))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _found(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: [dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t)])


def scan_secrets(docs: DataFrame, text: str = "text", name: str = "secrets") -> DataFrame:
    """``docs`` with the secrets of each text in column ``name``, which replaces a column of that name.

    A secret is its kind, start and end. Null texts and texts without a secret get an empty array.
    """
    return docs.withColumn(name, F.pandas_udf(_found, SPANS)(F.col(text)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts, digest and places of the secrets in every document."""
    found = scan_secrets(read_corpus(spark, root, "documents").select("doc_id", "text")).drop("text")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in KINDS[:3]],
                        F.sha2(_listed(of(*KINDS[:3])).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))
