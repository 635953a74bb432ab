"""Finding and masking credentials, also those hidden under layers of encoding.

A text is the first layer on a worklist.  Every layer is searched with the same patterns
and then unwrapped: percent escapes, Unicode and HTML number escapes, and base64 runs,
whose bytes may be compressed.  What comes out is a new layer, until nothing new appears.
A layer that was already seen at the same place is not searched again, so encodings that
decode to themselves end.  Escapes of escapes can nest thousands deep in a short text, so
after a few layers the rest of them are resolved in one pass.  Each character of a layer knows which stretch of the original
text it came from, so findings are always reported as positions there.

Bytes needn't be text.  All patterns are ASCII, so bytes are read as one character each,
whatever their encoding; stretches of UTF-16 are read once more without their zero bytes.
Credentials are thus also found in archives, logs with control codes and broken text.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import lzma
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.sources.tables import read_table

# Kinds in the order in which findings with one start are listed.
KINDS = ("assign", "access", "hex", "oversized")
ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                    re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_VALUE, LEAST_ACCESS = 12, 18

PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+|\\x[0-9A-Fa-f]{2}|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};")
OPENING = re.compile(rb"[%\\&]")
CLOSED = re.compile(rb"(?:%|\\x)([0-9A-Fa-f]{2})\Z|\\u([0-9A-Fa-f]{4})\Z|&#[xX]([0-9A-Fa-f]{1,6});\Z|&#([0-9]{1,7});\Z")
LONGEST_ESCAPE = len("&#1234567;")
# A run goes on over line breaks.  A short line that more words follow is prose, unless padding ends it.
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}+(?:[ \t]*(?:\r\n?|\n)[ \t]*"
                    r"(?:[A-Za-z0-9+/_-]{16,}+|[A-Za-z0-9+/_-]++(?:(?==)|(?![ \t]+\S))))*+={0,2}")
LINE = re.compile(r"[^ \t\r\n]+")
PRINTABLE = re.compile(r"[\t\n\r -~]{16,}")
# ASCII in UTF-16: each character before a zero byte, or after one (then the last has none behind it).
WIDE = re.compile(rb"(?<=\0)(?:[\t\n\r -~]\0){7,}[\t\n\r -~]|(?:[\t\n\r -~]\0){8,}")
URL_SAFE = str.maketrans("-_", "+/")
PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|BZh[1-9]|\xfd7zXZ\0")
UNPACKERS = {b"\x1f": lambda: zlib.decompressobj(31), b"\x78": zlib.decompressobj,
             b"B": bz2.BZ2Decompressor, b"\xfd": lzma.LZMADecompressor}
MASK = "[secret]"

Span = tuple[int, str, int]  # start, kind, end


class Layer:
    """A text whose characters remember where they stand in the original.

    ``place`` gives the original stretch behind the characters from a start to before an
    end.  ``data`` are the bytes that the text was read from, one per character.  All of a
    ``flat`` layer, such as an unpacked one, has the same original stretch.  ``escapes``
    counts the layers of escapes taken off in a row.
    """

    def __init__(self, text: str, place: Callable[[int, int], tuple[int, int]] = lambda start, end: (start, end),
                 data: bytes = b"", flat: bool = False, escapes: int = 0):
        self.text, self.place, self.data, self.flat, self.escapes = text, place, data, flat, escapes


def base_spans(text: str) -> list[Span]:
    """Credentials that stand in ``text`` as they are."""
    found = []
    low = text.encode("utf-8", "surrogatepass").lower()
    if any(word in low for word in ASSIGN_WORDS):
        found += [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text)
                  if m.end(2) - m.start(2) >= LEAST_VALUE]
    if "AKIA" in text:
        found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text)
                  if m.end() - m.start() >= LEAST_ACCESS]
    return found + [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]


def _unescaped(match: re.Match) -> str:
    """The characters that a run of Unicode or HTML escapes stands for."""
    found = match.group()
    if found.startswith("\\u"):
        units = bytes.fromhex(found.replace("\\u", ""))
        return units.decode("utf-16-be", "replace")
    digits = found[2:].rstrip(";")
    code = int(digits[1:], 16) if digits[0] in "xX" else int(digits, 16 if found[0] == "\\" else 10)
    return chr(code) if code <= 0x10FFFF and not 0xD800 <= code < 0xE000 else "�"


def _replaced(layer: Layer, pattern: re.Pattern, decode) -> Layer | None:
    """The layer with every match of ``pattern`` decoded, or None without any match."""
    if layer.flat:
        text, count = pattern.subn(decode, layer.text)
        return Layer(text, layer.place, flat=True, escapes=layer.escapes + 1) if count else None
    pieces, starts, ends, at = [], [], [], 0
    for m in pattern.finditer(layer.text):
        for k in range(at, m.start()):
            start, end = layer.place(k, k + 1)
            starts.append(start)
            ends.append(end)
        decoded = decode(m)
        start, end = layer.place(m.start(), m.end())
        pieces += [layer.text[at:m.start()], decoded]
        if len(decoded) * 3 == m.end() - m.start() and pattern is PERCENT:
            # One escape per character: map each by itself.
            each = [layer.place(m.start() + 3 * k, m.start() + 3 * k + 3) for k in range(len(decoded))]
            starts += [s for s, _ in each]
            ends += [e for _, e in each]
        else:
            starts += [start] * len(decoded)
            ends += [end] * len(decoded)
        at = m.end()
    if not pieces:
        return None
    for k in range(at, len(layer.text)):
        start, end = layer.place(k, k + 1)
        starts.append(start)
        ends.append(end)
    return Layer("".join([*pieces, layer.text[at:]]), lambda start, end: (starts[start], ends[end - 1]),
                 escapes=layer.escapes + 1)


def _settled(layer: Layer) -> Layer | None:
    """The layer with all escapes resolved, or None without any.

    Escapes that only appear once others are decoded are resolved in the same pass: each
    character is added to what is decoded so far, whose end may then be an escape again.
    Characters beyond Latin-1 become question marks, since no credential holds either.
    """
    data, out, at, changed = layer.text.encode("latin-1", "replace"), bytearray(), 0, False
    starts, ends = array("q"), array("q")

    def copy(stop: int) -> None:
        out.extend(data[at:stop])
        if not layer.flat:
            for k in range(at, stop):
                start, end = layer.place(k, k + 1)
                starts.append(start)
                ends.append(end)

    while at < len(data):
        if not OPENING.search(out, max(0, len(out) - LONGEST_ESCAPE + 1)):
            opening = OPENING.search(data, at)
            stop = opening.start() if opening else len(data)
            copy(stop)
            at = stop
            if opening is None:
                break
        copy(at + 1)
        at += 1
        while m := CLOSED.search(out, max(0, len(out) - LONGEST_ESCAPE)):
            code = int(m.group(m.lastindex), 10 if m.lastindex == 4 else 16)
            first, changed = m.start(), True
            out[first:] = bytes([code if code < 256 else ord("?")])
            if not layer.flat:
                ends[first] = ends[-1]
                del starts[first + 1:], ends[first + 1:]
    place = layer.place if layer.flat else lambda start, end: (starts[start], ends[end - 1])
    return Layer(out.decode("latin-1"), place, flat=layer.flat, escapes=layer.escapes + 1) if changed else None


def _unpacked(layer: Layer, limit: int, found: set[Span]) -> Iterator[Layer]:
    """What the compressed streams in a layer's bytes hold, in blocks of up to ``limit`` bytes.

    Each block starts with the last quarter of the one before.  Streams of several blocks
    are added to ``found`` as well.
    """
    at = 0
    while m := PACKED.search(layer.data, at):
        at = m.start() + 1
        unpacker = UNPACKERS[m.group()[:1]]()
        rest, block, whole = layer.data[m.start():], b"", None
        while not unpacker.eof:
            kept = block[-(limit // 4):]
            try:
                out = unpacker.decompress(rest, limit - len(kept))
            except (zlib.error, OSError, lzma.LZMAError, EOFError, ValueError):
                break
            if not out:
                break
            rest = getattr(unpacker, "unconsumed_tail", b"")
            if whole is None:
                # Up to whole groups of three bytes, so that base64 padding is covered too.
                used = len(layer.data) - len(unpacker.unused_data)
                whole = layer.place(m.start(), -(-used // 3) * 3)
            else:
                found.add((whole[0], "oversized", whole[1]))
            block = kept + out
            yield Layer(block.decode("latin-1"), lambda _, __, whole=whole: whole, block, flat=True)
        if unpacker.eof:
            at = len(layer.data) - len(unpacker.unused_data)


def _decoded(layer: Layer) -> Iterator[Layer]:
    """What the base64 runs of a layer stand for.

    Characters before a payload, such as a url's path, can belong to the same run.  So each
    run is decoded from its first four characters on, one of which fits the payload.
    """
    for m in BASE64.finditer(layer.text):
        lines = [range(*line.span()) for line in LINE.finditer(layer.text, *m.span())]
        at = lines[0] if len(lines) == 1 else array("q", chain.from_iterable(lines))
        whole = "".join(layer.text[line.start:line.stop] for line in lines).rstrip("=").translate(URL_SAFE)
        for skipped in range(4):
            run = whole[skipped:]
            run = run[:len(run) - (len(run) % 4 == 1)]
            data = base64.b64decode(run + "=" * (-len(run) % 4))

            def place(start: int, end: int, at=at, skipped=skipped) -> tuple[int, int]:
                # Six bits a character: byte b lies in characters b * 8 // 6 up to its last bit's.
                last = min(skipped + (end * 4 + 2) // 3, len(at)) - 1
                return layer.place(at[skipped + start * 4 // 3], at[last] + 1)

            yield Layer(data.decode("latin-1"), place, data)


def _unwrapped(layer: Layer, single_escapes: int = 4) -> Iterator[Layer | None]:
    """The layers right under ``layer`` but for unpacked ones.

    After ``single_escapes`` layers of escapes, the next one has none left.
    """
    parts = [layer]
    if layer.data and not layer.flat:
        # No credential goes on over other bytes, and mapping these would take long.
        parts = (Layer(m.group(), lambda start, end, at=m.start(): layer.place(at + start, at + end))
                 for m in PRINTABLE.finditer(layer.text))
    for part in parts:
        if part.escapes >= single_escapes:
            yield _settled(part)
            continue
        if "%" in part.text:
            yield _replaced(part, PERCENT, lambda m: bytes.fromhex(m.group().replace("%", "")).decode("utf-8", "replace"))
        if "\\" in part.text or "&#" in part.text:
            yield _replaced(part, ESCAPE, _unescaped)
    for m in WIDE.finditer(layer.data):
        yield Layer(m.group()[::2].decode("ascii"), lambda start, end, at=m.start(): layer.place(
            at + 2 * start, at + 2 * end - 1), flat=layer.flat)
    yield from _decoded(layer)


def all_spans(text: str, base: list[Span], limit: int = 1 << 26) -> list[Span]:
    """``base`` and what all layers under ``text`` add, in order and each once.

    A run that unpacks to over ``limit`` bytes is searched in blocks, so that a small text
    can't exhaust a worker's memory, and is also reported as ``oversized``.
    """
    found, seen = set(base), set()
    # Unpacked layers can be large, so they are made one at a time.
    waiting: list[Layer | Iterator[Layer] | None] = [*_unwrapped(Layer(text))]
    while waiting:
        layer = waiting.pop()
        if isinstance(layer, Iterator):
            if unpacked := next(layer, None):
                waiting += [layer, unpacked]
            continue
        if layer is None or not layer.text:
            continue
        key = (layer.place(0, len(layer.text)), hashlib.sha256(layer.text.encode("utf-8", "replace")).digest())
        if key in seen:
            continue
        seen.add(key)
        for start, kind, end in base_spans(layer.text):
            start, end = layer.place(start, end)
            found.add((start, kind, end))
        waiting += _unwrapped(layer)
        if PACKED.search(layer.data):
            waiting.append(_unpacked(layer, limit, found))
    return in_order(found)


def in_order(spans) -> list[Span]:
    """Spans by start, then kind as listed, then end."""
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1]), s[2]))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def find_secrets(text: Column) -> Column:
    """Findings in a text as a struct.

    ``n_assign``, ``n_access`` and ``n_hex`` count credentials that stand in the text
    itself, ``base_sha256`` is the digest of their list, and ``spans`` lists these and all
    that decoding adds as ``kind:start:end``, in code points.  A null text counts as empty.
    """

    @F.arrow_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def search(texts: pa.Array) -> pa.Array:
        counts, digests, lists = ([], [], []), [], []
        for value in texts:
            t = value.as_py() or ""
            base = in_order(base_spans(t))
            for kind, count in zip(KINDS, counts):
                count.append(sum(k == kind for _, k, _ in base))
            digests.append(hashlib.sha256(_listed(base).encode()).hexdigest())
            lists.append(_listed(all_spans(t, base)))
        return pa.StructArray.from_arrays(
            [*(pa.array(c, pa.int64()) for c in counts), pa.array(digests, pa.string()),
             pa.array(lists, pa.string())], ["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return search(text)


def mask_text(text: str) -> str:
    """``text`` with every stretch that holds a credential replaced by a mark."""
    pieces, at = [], 0
    for start, _, end in all_spans(text, base_spans(text)):
        if start >= at:
            pieces += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def mask_secrets(text: Column) -> Column:
    """A text column with credentials masked; null stays null."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([None if t.as_py() is None else mask_text(t.as_py()) for t in texts], pa.string())

    return mask(text)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document, plain and encoded."""
    docs = read_table(spark, sf_dir, "documents")
    return docs.select("doc_id", find_secrets(F.col("text")).alias("f")).select("doc_id", "f.*")
