"""Find secrets in texts: keyword search first, anchored patterns at the hits, then checksums.

An Aho-Corasick automaton finds all keywords in one pass over a text.  Only at
these places is a pattern tried, and only there and no further.  Access tokens
that carry a checksum are reported if it is right.  Long runs of hexadecimal
digits have no keyword; they are searched for directly.

Kinds, in their order: ``assign`` (a password, secret, token or API key with its
value), ``access`` (access key ids), ``hex`` (hexadecimal strings), ``signed``
(prefixed tokens whose last six characters are a CRC-32 in base 62).

Defined results: places are counted in code points, the end is exclusive;
matches of one kind never overlap; a null or empty text has no secrets.  Other
columns are not read.
"""

from __future__ import annotations

import re
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["assign", "access", "hex", "signed"]
ASSIGNED = ["password", "passwd", "secret", "token", "apikey", "api_key"]
SIGNED = ["ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"]
MIN_VALUE, MIN_ACCESS, MIN_HEX = 12, 18, 16

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{%d,}" % MIN_HEX)
_SIGNED = re.compile(r"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_LOWER = {a: a + 32 for a in range(ord("A"), ord("Z") + 1)}


def base62_crc(payload: str) -> str:
    """The CRC-32 of a token's random part as six base-62 digits."""
    number, digits = zlib.crc32(payload.encode()), ""
    for _ in range(6):
        number, digit = divmod(number, 62)
        digits = _BASE62[digit] + digits
    return digits


def keyword_automaton():
    """Finds (kind, length) of every keyword in a lower-case text."""
    import ahocorasick
    found = ahocorasick.Automaton()
    for kind, words in (("assign", ASSIGNED), ("access", ["akia"]), ("signed", SIGNED)):
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def find_secrets(text: str, automaton) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of every secret, in order."""
    lower = text.lower()
    if len(lower) != len(text):  # some capitals have longer small forms, which would move the places
        lower = text.translate(_LOWER)
    hits = sorted((end - size + 1, kind) for end, (kind, size) in automaton.iter(lower))
    past, found = dict.fromkeys(KINDS, 0), []
    for start, kind in hits:
        if start < past[kind]:
            continue
        match = {"assign": _ASSIGN, "access": _ACCESS, "signed": _SIGNED}[kind].match(text, start)
        if not match:
            continue
        past[kind] = match.end()
        if (kind == "assign" and len(match[2]) >= MIN_VALUE
                or kind == "access" and len(match[0]) >= MIN_ACCESS
                or kind == "signed" and base62_crc(match[1]) == match[2]):
            found.append((start, KINDS.index(kind), match.end()))
    found += [(m.start(), KINDS.index("hex"), m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, spans``: an array of (kind, start, end) for every document."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches):
        automaton = keyword_automaton()
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(text.as_py() or "", automaton)]
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


__all__ = ["KINDS", "base62_crc", "find_secrets", "keyword_automaton", "secret_spans"]
