"""Secret scans that also look inside encoded text.

A text is scanned as it stands. Lines that hold URL escapes, Unicode escapes or runs of
base64 go on a worklist, those over which one run of base64 is wrapped together: each kind of encoding is undone where it stands, compressed data
is unpacked, and the new layer is scanned and put on the list in turn, until no new layer
appears. Every character of a layer knows its place in the original text, so whatever is
found maps back to it. Data that unpacks to more than PIECE is read piece by piece beyond that,
and what is found there maps to the whole run, so memory does not grow with the unpacked size.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import html
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.tables import read_table

#: Kinds of secrets in the order of their report, how each looks, its measured group and that group's least length.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
RANK = {kind: i for i, kind in enumerate(KINDS)}
URL_RUN = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE_RUN = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|&#(?:[0-9]{1,7}|[xX][0-9A-Fa-f]{1,6});)+")
ESCAPE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|(&#[^;]+;)")
#: The shortest secret that any pattern finds, 14 bytes, takes 19 characters of base64.
BASE64_RUN = re.compile(r"[A-Za-z0-9+/_-]{19,}={0,2}")
BREAK = r"[ \t]*\r?\n[ \t>]*"
#: A run that goes on over line ends, as mails and key files wrap it, also indented or quoted.
WRAPPED_RUN = re.compile(rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{19,}}+(?:{BREAK}[A-Za-z0-9+/_-]++)+={{0,2}}")
LINE_BREAK = re.compile(BREAK)
#: Share of a decoded text's characters that may be neither printable nor white space.
ODD_SHARE = 0.2
ENCODED = re.compile(rf"{URL_RUN.pattern}|{UNICODE_RUN.pattern}|{WRAPPED_RUN.pattern}|{BASE64_RUN.pattern}")
REDACTED = "[secret]"
#: Bytes of unpacked data that are held at once.
PIECE = 1 << 20
#: Characters that pieces share. Spaces in a row are taken as one there, so the least form of any secret or encoded run fits.
OVERLAP = 1024
SPACES = re.compile(r"\x20{2,}")
#: What goes on with a run of base64 from the piece before.
RUN_ON = re.compile(rf"(?:[A-Za-z0-9+/_-]++|{BREAK})*+={{0,2}}")
#: What may stand beside a space where a run is wrapped.
EDGE = "\r\n\t >"
_PRINTED = bytes([*range(9, 14), *range(28, 127)])

Span = tuple[str, int, int]
#: How many characters of a run stand before its text, the text, and the data that goes on after PIECE of it.
Decoded = tuple[int, str, Iterator[bytes] | None]


def find_spans(text: str) -> list[Span]:
    """Secrets of every kind that stand in the text itself, as (kind, start, end)."""
    return [(kind, m.start(), m.end()) for kind, (pattern, group, least) in KINDS.items()
            for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]


def _from_url(run: str) -> Decoded:
    return 0, bytes.fromhex(run.replace("%", "")).decode("utf-8", "replace"), None


def _from_unicode(run: str) -> Decoded:
    made = ESCAPE.sub(lambda m: html.unescape(m[3]) if m[3] else chr(int(m[1] or m[2], 16)), run)
    return 0, made.encode("utf-16", "surrogatepass").decode("utf-16", "replace"), None  # joins surrogate pairs


def _bytes(run: str) -> bytes:
    body = run.rstrip("=").replace("-", "+").replace("_", "/")
    return base64.b64decode(body[:len(body) - (len(body) % 4 == 1)] + "=" * (-len(body) % 4 % 3))


def _is_packed(data: bytes) -> bool:
    return data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 2 and int.from_bytes(data[:2]) % 31 == 0


def _unpacked(data: Iterator[bytes]) -> Iterator[bytes]:
    """Decompressed gzip or zlib data in pieces, up to a fault in it; what follows its last part is no part of it."""
    stream, rest = None, b""
    try:
        for part in data:
            rest += part
            while rest:
                if stream is None:
                    if len(rest) < 3:
                        break
                    if not _is_packed(rest):
                        return
                    stream = zlib.decompressobj(47)  # either format
                made = stream.decompress(rest, PIECE)
                if made:
                    yield made
                rest = stream.unused_data if stream.eof else stream.unconsumed_tail
                if stream.eof:
                    stream = None
        while stream and (made := stream.decompress(b"", PIECE)):
            yield made
    except zlib.error:
        return


def _head(data: Iterator[bytes]) -> tuple[bytes, Iterator[bytes] | None]:
    """The first PIECE of some data, and what follows, None if that is all."""
    parts, size = [], 0
    for part in data:
        parts.append(part)
        size += len(part)
        if size >= PIECE:
            return b"".join(parts), data
    return b"".join(parts), None


def _unwrapped(data: Iterator[bytes]) -> tuple[str, Iterator[bytes] | None] | None:
    """The beginning of the text under all compressions of some data, and the data that follows; None if it holds no text.

    Data that unpacks to itself holds none.
    """
    head, more = _head(data)
    seen = set()
    while _is_packed(head):
        mark = hashlib.sha256(head).digest()
        if mark in seen:
            return None
        seen.add(mark)
        head, more = _head(_unpacked(chain([head], more or ())))
    made = head.decode("utf-8", "replace")
    return (made, more) if made and _is_text(made) else None


def _is_text(text: str) -> bool:
    """Whether all but single characters are printable or white space."""
    if text.isascii():
        return len(text.encode().translate(None, _PRINTED)) <= ODD_SHARE * len(text)
    return sum(c == "\ufffd" or not (c.isprintable() or c.isspace()) for c in text) <= ODD_SHARE * len(text)


def _text(run: str) -> tuple[str, Iterator[bytes] | None] | None:
    """The text in a run of base64, unpacked if compressed, as `_unwrapped` gives it."""
    try:
        return _unwrapped(iter([_bytes(run)]))
    except ValueError:
        return None


def deep_kinds(data: Iterator[bytes], before: str) -> set[str]:
    """The kinds of secrets in the rest of a long text, which follows `before`, and under its encodings.

    A run of base64 that goes on over pieces is decoded as it is read.
    """
    read = codecs.getincrementaldecoder("utf-8")("replace")
    text, scanned, kinds = before, "", set()

    def go_on() -> bool:
        nonlocal text
        piece = next(data, None)
        if piece is not None:
            text = SPACES.sub(" ", text + read.decode(piece))
        return piece is not None

    def scan(part: str) -> None:
        nonlocal scanned
        if part != scanned:  # data that packs well often repeats
            scanned = part
            kinds.update(kind for kind, _, _ in scan_text(part)[1])

    def long_run() -> Iterator[bytes]:
        nonlocal text
        left, ended = "", False
        while not ended:
            end = RUN_ON.match(text).end()
            kinds.update(kind for kind, _, _ in find_spans(text[:end]))
            code = left + LINE_BREAK.sub("", text[:end]).rstrip("=")
            size = len(code) // 4 * 4
            left, ended = code[size:], end < len(text)
            text = text[max(0, end - OVERLAP):] if ended else ""
            yield _bytes(code[:size])
            ended = ended or not go_on()
        yield _bytes(left)

    while go_on():
        end, plain = len(text), text.rfind(" ")
        while plain > 0 and (text[plain - 1] in EDGE or text[plain + 1:plain + 2] in EDGE):
            plain = text.rfind(" ", 0, plain)
        for m in ENCODED.finditer(text, max(0, plain)):  # no run holds a space within a line
            if m.end() >= len(text) - 8:
                end = m.start()  # may go on in the next piece
        if len(text) - end <= PIECE // 2:
            scan(text[:end])
            text = text[max(0, end - OVERLAP):]
        elif BASE64_RUN.match(text, end):
            scan(text[:end])
            text = text[end:]
            run = long_run()
            found = _unwrapped(run)
            if found:
                scan(found[0])
                kinds |= deep_kinds(found[1] or iter(()), found[0][-OVERLAP:])
            for _ in run:
                pass
        else:  # escapes need not be read from their beginning
            scan(text)
            text = text[-OVERLAP:]
    scan(text)
    return kinds


def _from_base64(run: str) -> Decoded | None:
    """The text in a run, or else in what follows one of its slashes or line ends, since a path or word may come before it."""
    lines = LINE_BREAK.split(run)
    whole = "".join(lines)
    made = _text(whole)
    if made is not None:
        return 0, *made
    for at in sorted({*accumulate(map(len, lines[:-1])), *(m.end() for m in re.finditer("/", whole))}):
        if len(whole) - at < 19:
            break
        head = _bytes(whole[at:at + 24])
        if _is_packed(head) or _is_text(head[:-3].decode("utf-8", "replace")):
            made = _text(whole[at:])
            if made is not None:
                return at, *made
    return None


Decoder = Callable[[str], Decoded | None]
#: Each gives the text in a run, and how many of the run's characters, without line breaks, stand before it.
DECODERS: list[tuple[re.Pattern, Decoder]] = [
    (URL_RUN, _from_url), (UNICODE_RUN, _from_unicode), (BASE64_RUN, _from_base64), (WRAPPED_RUN, _from_base64)]


def decode_layer(text: str, starts: np.ndarray, ends: np.ndarray, pattern: re.Pattern,
                 decode: Decoder, deep: dict[str, set[str]], spans: set[Span]) -> tuple[str, np.ndarray, np.ndarray] | None:
    """Undo one encoding wherever it occurs, keeping each character's place; None if nothing changes.

    A decoded character takes its share of the run's characters by its position in it. What is found
    in data that goes on is added to `spans`; `deep` keeps it by run, so that no run is read twice.
    """
    parts, places, done = [], [], 0
    for m in pattern.finditer(text):
        found = decode(m[0])
        if found is None or found[1] == m[0]:
            continue
        skipped, made, more = found
        kept = np.ones(len(m[0]), bool)
        for gap in LINE_BREAK.finditer(m[0]):
            kept[gap.start():gap.end()] = False
        kept = m.start() + np.flatnonzero(kept)[skipped:]
        parts += [text[done:kept[0]], made]
        if more:
            if m[0] not in deep:
                deep[m[0]] = deep_kinds(more, made[-OVERLAP:])
            spans |= {(kind, int(starts[kept[0]]), int(ends[kept[-1]])) for kind in deep[m[0]]}
        share, size = np.arange(len(made) + 1) * len(kept), max(1, len(made))
        places += [(starts[done:kept[0]], ends[done:kept[0]]),
                   (starts[kept[share[:-1] // size]], ends[kept[-(-share[1:] // size) - 1]])]
        done = m.end()
    if not parts:
        return None
    places.append((starts[done:], ends[done:]))
    return "".join([*parts, text[done:]]), np.concatenate([p[0] for p in places]), np.concatenate([p[1] for p in places])


def hidden_spans(line: str, offset: int) -> set[Span]:
    """Secrets in all layers under a line, or several, that begins at `offset` of its text."""
    place = np.arange(len(line)) + offset
    work, seen, found, deep = [(line, place, place + 1)], {line}, set(), {}
    while work:
        layer = work.pop()
        for pattern, decode in DECODERS:
            under = decode_layer(*layer, pattern, decode, deep, found)
            if under and under[0] not in seen:
                seen.add(under[0])
                work.append(under)
                found |= {(k, int(under[1][a]), int(under[2][b - 1])) for k, a, b in find_spans(under[0])}
    return found


def scan_text(text: str) -> tuple[list[Span], list[Span]]:
    """Secrets that stand in the text itself, and those with the ones under its encodings, by start and kind."""
    plain = find_spans(text)
    found, lines = set(plain), []
    for m in ENCODED.finditer(text):
        if not lines or m.end() > lines[-1][1]:
            end = text.find("\n", m.end())
            end = end if end >= 0 else len(text)
            if lines and m.start() <= lines[-1][1]:
                lines[-1][1] = end
            else:
                lines.append([text.rfind("\n", 0, m.start()) + 1, end])
    for start, end in lines:
        found |= hidden_spans(text[start:end], start)

    def order(span: Span) -> tuple[int, int, int]:
        return span[1], RANK[span[0]], span[2]

    return sorted(plain, key=order), sorted(found, key=order)


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span, or run of overlapping spans, replaced by a mark."""
    parts, done = [], 0
    for _, start, end in spans:
        if start >= done:
            parts += [text[done:start], REDACTED]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def scan_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Scan the text of every row and add, after its columns, `plain` and `spans` and the text without secrets.

    `plain` lists the secrets in the text itself and `spans` those in all layers, as kind:start:end
    in characters, joined by commas; `redacted` is the text with each of them replaced by a mark,
    null where the text is null. Null and empty texts have no spans. Columns of these names are replaced.
    """
    names = [c for c in docs.columns if c not in ("plain", "spans", "redacted")]
    at = names.index(text_col)

    def write(spans: list[Span]) -> str:
        return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain, spans, clean = [], [], []
            for value in batch.column(at):
                text = value.as_py()
                own, found = scan_text(text or "")
                plain.append(write(own))
                spans.append(write(found))
                clean.append(redact(text, found) if found else text)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(plain, pa.string()), pa.array(spans, pa.string()), pa.array(clean, pa.string())],
                names=[*names, "plain", "spans", "redacted"])

    inner = docs.select(*[F.col(f"`{c}`") for c in names])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in inner.schema)
    return inner.mapInArrow(run, f"{schema}, plain string, spans string, redacted string")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets stand in all documents, and how many of each kind stand there unencoded."""
    found = scan_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", *[F.regexp_count("plain", F.lit(f"{kind}:")).cast("bigint").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(F.encode("plain", "UTF-8"), 256).alias("base_sha256"), "spans")
