"""Secret scan: credentials on their own, and weak candidates whose other parts stand nearby.

Three patterns count by themselves: an assigned password, secret, token or key; an access key id;
and a long hexadecimal string. A login name, an opaque string or an endpoint says little alone.
Such parts are linked by an interval join: around each part lies a scope, and a part is reported
only when complementary parts start within it (a login needs a secret; an opaque string needs a
login, an access key id or an endpoint; an endpoint needs a login or access key id and a secret).
"""

from __future__ import annotations

import re
from bisect import bisect_left
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesgate.llm.frames import with_results
from salesgate.llm.tokens import text_blocks

#: Code points on either side of a part in which complementary parts count.
SCOPE = 200

#: Kinds that count alone, in the order in which they are listed, then the linked kinds.
KINDS = ("assign", "access", "hex", "login", "opaque", "endpoint")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LOGIN = re.compile(
    r"""\b(?:user(?:_?name|_?id)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""", re.ASCII | re.IGNORECASE
)
_OPAQUE = re.compile(r"(?<![\w+/-])(?=[\w+/-]*[0-9])(?=[\w+/-]*[A-Z])(?=[\w+/-]*[a-z])[\w+/-]{20,}", re.ASCII)
# Both forms can begin only where a run begins, and give nothing back, so a long run is read once.
_ENDPOINT = re.compile(
    r"(?<![\w+])[a-z][a-z0-9+]*+://[\w.-]+(?::[0-9]+)?(?:/[\w./-]*)?|(?<![\w-])(?<!\w\.)\w[\w-]*+(?:\.[\w-]++)++:[0-9]{2,5}\b", re.ASCII
)

#: What each part offers, and which offers a linked part needs within its scope.
_OFFERS = {"assign": "secret", "hex": "secret", "opaque": "secret", "access": "identity", "login": "identity", "endpoint": "place"}
_NEEDS = {"login": (("secret",),), "opaque": (("identity",), ("place",)), "endpoint": (("identity", "secret"),)}

FOUND = T.StructType(
    [T.StructField(f"n_{kind}", T.LongType()) for kind in KINDS[:3]]
    + [T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType())]
)

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def base_spans(text: str) -> list[Span]:
    """The spans that count alone, by start and kind."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), k, m.end()) for k, rule in ((1, _ACCESS), (2, _HEX)) for m in rule.finditer(text)]
    return sorted(spans)


def linked_spans(text: str, base: list[Span], scope: int = SCOPE) -> list[Span]:
    """The weak parts of a text that have complementary parts within their scope."""
    weak = [(m.start(), k, m.end()) for k, rule in enumerate((_LOGIN, _OPAQUE, _ENDPOINT), 3) for m in rule.finditer(text)]
    covered = sorted(base)
    starts = [s for s, _, _ in covered]
    longest = max((e - s for s, _, e in covered), default=0)

    def overlaps(start: int, end: int) -> bool:
        at = bisect_left(starts, start - longest)
        return any(e > start for s, _, e in covered[at : bisect_left(starts, end)])

    weak = [(s, k, e) for s, k, e in weak if KINDS[k] != "opaque" or not overlaps(s, e)]
    places: dict[str, list[int]] = {"secret": [], "identity": [], "place": []}
    for start, kind, _ in sorted(base + weak):
        places[_OFFERS[KINDS[kind]]].append(start)

    def near(offer: str, start: int, end: int) -> bool:
        at = bisect_left(places[offer], start - scope)
        return at < len(places[offer]) and places[offer][at] <= end + scope

    return [
        (s, k, e) for s, k, e in weak if any(all(near(offer, s, e) for offer in group) for group in _NEEDS[KINDS[k]])
    ]


def _suspects(texts: pa.Array) -> np.ndarray:
    """Texts that can hold a span at all: a sign of assignment, or a long run of hex digits or capitals."""
    sign = bytes(b in b":=" for b in range(256))
    runs = [(bytes(b in kind for b in range(256)), 16) for kind in (b"0123456789abcdef", b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ")]
    found = np.zeros(len(texts), bool)
    for first, data, offsets in text_blocks(texts):
        raw = data.tobytes()
        hits = [np.flatnonzero(np.frombuffer(raw.translate(sign), bool))]
        for table, length in runs:
            inside, reach = np.frombuffer(raw.translate(table), bool), 1
            while reach < length and len(inside) > reach:
                inside = inside[:-reach] & inside[reach:]
                reach *= 2
            hits.append(np.flatnonzero(inside) if reach >= length else np.empty(0, np.int64))
        at = np.sort(np.concatenate(hits))
        found[first : first + len(offsets) - 1] = np.diff(np.searchsorted(at, offsets)) > 0
    return found


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, scope: int = SCOPE, keep_text: bool = True) -> DataFrame:
    """Append to documents how many secrets of each kind their text holds, and where.

    n_assign, n_access and n_hex count the spans that stand alone; base_sha256 is the digest of
    these, written kind:start:end and joined by commas; spans lists these and the linked ones in
    code points, end exclusive. A null or empty text has none. Input columns of these names are
    replaced.
    """
    none = sha256(b"").hexdigest()

    def compute(texts: pa.Array) -> list[pa.Array]:
        counts = np.zeros((3, len(texts)), np.int64)
        digests, spans = [none] * len(texts), [""] * len(texts)
        for i in np.flatnonzero(_suspects(texts)):
            text = texts[int(i)].as_py()
            base = base_spans(text)
            for _, kind, _ in base:
                counts[kind, i] += 1
            digests[i] = sha256(_written(base).encode()).hexdigest()
            spans[i] = _written(sorted(base + linked_spans(text, base, scope)))
        return [*map(pa.array, counts), pa.array(digests, pa.string()), pa.array(spans, pa.string())]

    return with_results(docs, "text", FOUND, compute, keep_text)


def redact_secrets(docs: DataFrame, mask: str = "[secret]", scope: int = SCOPE) -> DataFrame:
    """Replace every reported span in the texts, keeping all documents; null texts stay null.

    The word that names an assigned value stays; endpoints and login names, which matter only beside
    a secret, stay too. A column n_chars is brought up to date.
    """

    def clean(text: str) -> str:
        base = base_spans(text)
        cuts = [(s, e) for s, k, e in base + linked_spans(text, base, scope) if KINDS[k] in ("access", "hex", "opaque")]
        cuts += [m.span(2) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
        pieces, done = [], 0
        for start, end in sorted(cuts):
            if start >= done:
                pieces += [text[done:start], mask]
            done = max(done, end)
        return "".join([*pieces, text[done:]])

    def compute(texts: pa.Array) -> list[pa.Array]:
        suspects = np.flatnonzero(_suspects(texts))
        if not len(suspects):
            return [texts]
        cleaned = pa.array([clean(texts[int(i)].as_py()) for i in suspects], texts.type)
        mask_of = np.zeros(len(texts), bool)
        mask_of[suspects] = True
        return [pc.replace_with_mask(texts, pa.array(mask_of), cleaned)]

    redacted = with_results(docs, "text", T.StructType([docs.schema["text"]]), compute)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted.select(docs.columns)
