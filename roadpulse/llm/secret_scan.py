"""Secrets in texts, also inside encoded parts.

A text is a layer. Escapes in it (URL and Unicode) are undone, base64 parts are decoded and
what is compressed there is unpacked. Each result is a layer again and goes on a worklist until
nothing is left to decode. Whatever is found in a layer is reported where it stands in the text.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roadpulse.llm.tables import read_corpus
from roadpulse.llm.words import slices

#: Kinds of secrets, their patterns, the group that must be long enough, and its least length.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}"), 0, 16),
}
_ORDER = {kind: k for k, kind in enumerate(KINDS)}
_NAMES = re.compile(r"passw|secret|token|api_?key", re.ASCII | re.IGNORECASE)

#: Encoded parts shorter than this hold no secret: 16 bytes make 22 base64 characters.
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{22,}")
_ESCAPE = re.compile(r"%([0-9A-Fa-f]{2})|\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|&#x([0-9A-Fa-f]{1,5});")
_ESCAPE_LENGTH = 9
_UNPRINTABLE = re.compile(r"[\x00-\x08\x0E-\x1F\x7F]")

#: Compressed parts are unpacked in windows of so many bytes; each repeats the end of the last.
WINDOW, OVERLAP = 1 << 24, 1 << 20

Span = tuple[int, int, str]
Mapping = Callable[[int, int], tuple[int, int]]


def plain_secrets(text: str) -> list[Span]:
    """(start, end, kind) of the secrets written out in ``text``, in order."""
    found = []
    for kind, (pattern, group, least) in KINDS.items():
        if (kind == "access" and "AKIA" not in text) or (kind == "assign" and not _NAMES.search(text)):
            continue
        found += [(*m.span(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found, key=lambda span: (span[0], _ORDER[span[2]], span[1]))


def without_escapes(text: str) -> tuple[str, Mapping]:
    """``text`` with all escapes undone, however often they were applied, and the way back.

    Read from its end, what follows an escape is always decoded already, so one pass will do.
    """
    done: list[tuple[int, int, str]] = []  # pieces from the last to the first: source span, text
    end = len(text)
    for at in reversed([m.start() for m in re.finditer(r"[%\\&]", text)]):
        if at + 1 < end:
            done.append((at + 1, end, text[at + 1:end]))
        head, end = (at, at + 1, text[at]), at
        while head[2] in "%\\&":
            ahead, k = head[2], len(done)
            while len(ahead) <= _ESCAPE_LENGTH and k:
                k -= 1
                ahead += done[k][2][:_ESCAPE_LENGTH]
            escape = _ESCAPE.match(ahead)
            if not escape:
                break
            left, stop = escape.end() - 1, head[1]
            while left:
                start, stop, piece = done.pop()
                if len(piece) > left:
                    done.append((start + left, stop, piece[left:]))
                    stop = start + left
                left -= min(left, len(piece))
            code = int(next(group for group in escape.groups() if group), 16)
            head = (head[0], stop, chr(code) if not 0xD800 <= code < 0xE000 else "?")
        done.append(head)
    if end:
        done.append((0, end, text[:end]))
    done.reverse()
    starts = [0]
    for _, _, piece in done:
        starts.append(starts[-1] + len(piece))

    def source(start: int, end: int) -> tuple[int, int]:
        first, last = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
        is_plain = [done[k][1] - done[k][0] == len(done[k][2]) for k in (first, last)]
        return (done[first][0] + (start - starts[first] if is_plain[0] else 0),
                done[last][0] + end - starts[last] if is_plain[1] else done[last][1])

    return "".join(piece for _, _, piece in done), source


def _windows(data: bytes) -> Iterator[bytes]:
    """The content of gzip or zlib data, in windows; what is broken ends there."""
    unpacker, held, rest = zlib.decompressobj(wbits=47), b"", data
    while rest and not unpacker.eof:
        try:
            more = unpacker.decompress(rest, WINDOW)
        except zlib.error:
            return
        rest = unpacker.unconsumed_tail
        if more:
            yield held + more
            held = (held + more)[-OVERLAP:]


def _decoded(text: str) -> Iterator[tuple[str, Mapping]]:
    """The layers one step below ``text``, each with the way back to it."""
    if _ESCAPE.search(text):
        yield without_escapes(text)
    for part in _BASE64.finditer(text):
        letters = part[0].replace("-", "+").replace("_", "/")
        try:
            data = base64.b64decode(letters + "=" * (-len(letters) % 4))
        except binascii.Error:
            continue
        if data[:2] == b"\x1f\x8b" or (data[:1] == b"\x78" and int.from_bytes(data[:2]) % 31 == 0):
            for window in _windows(data):
                yield window.decode("utf-8", "replace"), lambda start, end, part=part: part.span()
            continue
        try:
            inner = data.decode("ascii")
        except UnicodeDecodeError:
            inner = data.decode("utf-8", "replace")
            if "�" in inner:
                continue
        if not _UNPRINTABLE.search(inner):
            def source(start: int, end: int, part=part, inner=inner) -> tuple[int, int]:
                first, last = (len(inner[:k].encode()) for k in (start, end))
                return part.start() + first * 8 // 6, min(part.end(), part.start() - (-last * 8 // 6))
            yield inner, source


def secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Secrets written out in ``text``, and these with those in its encoded parts.

    Both are (start, end, kind) in ``text``, ordered by start, kind and end. A layer that equals
    one it came from is not followed again.
    """
    plain = plain_secrets(text)
    found, work = set(plain), []

    def follow(layer: str, ways: tuple[Mapping, ...], above: frozenset[bytes]) -> None:
        for inner, way in _decoded(layer):
            name = hashlib.blake2b(inner.encode("utf-8", "replace"), digest_size=16).digest()
            if name not in above:
                work.append((inner, (way, *ways), above | {name}))

    follow(text, (), frozenset({hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=16).digest()}))
    while work:
        layer, ways, above = work.pop()
        for start, end, kind in plain_secrets(layer):
            for way in ways:
                start, end = way(start, end)
            found.add((start, end, kind))
        follow(layer, ways, above)
    return plain, sorted(found, key=lambda span: (span[0], _ORDER[span[2]], span[1]))


def listed(spans: list[Span]) -> str:
    """Spans as kind:start:end, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_secrets(documents: DataFrame) -> DataFrame:
    """doc_id, n_assign, n_access, n_hex, base_sha256 and spans of every row.

    The counts and base_sha256 (the hash of their list) are of secrets written out in the text;
    ``spans`` also lists those in encoded parts. Positions count code points, ends are exclusive.
    Null and empty texts have none: zeros, the hash of nothing and an empty list. Repeated rows
    each give a row, other columns are ignored, and an empty table gives an empty one.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                out = []
                for text in batch.column("text"):
                    plain, spans = secrets(text.as_py() or "")
                    kinds = [kind for _, _, kind in plain]
                    out.append((*map(kinds.count, KINDS), hashlib.sha256(listed(plain).encode()).hexdigest(),
                                listed(spans)))
                columns = list(zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in columns[:3]),
                     *(pa.array(x, pa.string()) for x in columns[3:])],
                    ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return documents.selectExpr("cast(doc_id as bigint) as doc_id", "text").mapInArrow(
        rows, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of all documents."""
    return find_secrets(read_corpus(spark, tables_dir, "documents"))
