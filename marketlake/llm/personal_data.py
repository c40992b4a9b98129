"""Finding personal data in texts: e-mail and IP addresses, card and phone numbers, and secrets such as access tokens.

Rules find the usual written forms. A character tagger (bidirectional LSTM with CRF transitions),
trained on labelled spans, adds what rules don't cover: phone numbers without a country code, addresses
with spaces around the @ sign, and random strings that the words before them give away as secrets. It reads a text in overlapping
windows; each window decides on the characters in its middle, where it sees context on both
sides, and spans are then read off the whole text's tags, so none is cut at a window's edge.
Data of these kinds has a digit or an @ sign. Only what lies near a digit is read, and
around an @ sign all that an address can reach.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm import text_arrays as ta
from marketlake.llm.char_tagger import Tagger, best_tags, train_tagger

KINDS = ("email", "ip", "card", "phone", "secret")
WINDOW, STRIDE = 64, 32
TRAINING_WINDOWS = 3_000
_MARGIN = (WINDOW - STRIDE) // 2
_OTHER, _PAD = 128, 129
_TRIGGER = np.array([0x30 <= b <= 0x39 or b == 0x40 for b in range(256)])
_DECODED_AT_ONCE = 2_048

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_SPACED_DOMAIN = re.compile(r" ?[A-Za-z0-9-]*(?: ?\. ?[A-Za-z0-9-]+)*")
_TAGGED_DOMAIN = re.compile(r" ?[A-Za-z0-9-]+(?: ?\. ?[A-Za-z0-9-]+)+")
_WORD_REST = re.compile(r"[A-Za-z0-9.-]*")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SECRET = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[^0-9]*+[0-9])(?=[^A-Za-z]*+[A-Za-z])[A-Za-z0-9+/_-]{16,}+={0,2}")
#: What the tagger's spans of numbers must look like, so that it never marks plain words or lone numbers.
_SHAPES = {
    "ip": re.compile(r"[0-9]{1,3}(?: ?\. ?[0-9]{1,3}){3}"),
    "card": re.compile(r"[0-9]{4}(?:[ ./-]{1,3}[0-9]{2,6}){2,4}"),
    "phone": re.compile(r"\(?[0-9]{2,4}\)?(?:[ ./-]{1,2}[0-9]{2,4}){2,4}"),
}


_START = attrgetter("start", "end")


class Span(NamedTuple):
    """Characters ``start`` to ``end`` (exclusive) of a text; order is by kind as listed, then start."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Looks at @ signs only, so a long run of letters costs no more than its length."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield start, domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


def _is_byte(digits: str) -> bool:
    value = digits.lstrip("0")
    return len(value) < 4 and int(value or "0") < 256


def rule_spans(text: str) -> list[Span]:
    """Spans by the rules: leftmost and non-overlapping for each kind; a match that fails its test is dropped."""
    found = [Span("email", *s) for s in _emails(text)] if "@" in text else []
    found += [Span("ip", *m.span()) for m in _IP.finditer(text) if all(_is_byte(p) for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(Span("card", *m.span()))
    return found + [Span("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]


def labelled_examples(carriers: list[str], n: int = TRAINING_WINDOWS, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """``n`` labelled windows: invented spans in many written forms, set into pieces of real text or, for a third, made-up words.

    A quarter holds other strings with digits instead (keys, dates, amounts), labelled as no span.
    """
    rng = np.random.default_rng(seed)
    digits = lambda k: "".join(map(str, rng.integers(0, 10, k)))
    letters = lambda a, b: "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), rng.integers(a, b)))
    pick = lambda *options: options[rng.integers(len(options))]

    def email() -> str:
        at, dot = pick(("@", "."), ("@", "."), (" @ ", "."), (" @ ", " . "))
        return f"{letters(2, 9)}{pick('', '.', '_')}{pick(digits(2), letters(2, 7))}{at}{letters(3, 16)}{dot}{pick('com', 'org', 'net', 'de', 'example.com')}"

    def secret() -> str:
        alphabet = pick("0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
        return "".join(rng.choice(list(alphabet), rng.integers(20, 45)))

    def other() -> str:
        return pick(rng.bytes(int(rng.integers(8, 24))).hex(), letters(4, 9).upper() + digits(5),
                    f"{digits(4)}-{digits(2)}-{digits(2)}", f"{digits(2)}.{digits(2)}", digits(int(rng.integers(1, 9))), f"v{digits(1)}.{digits(1)}.{digits(1)}")

    gap = lambda: pick(" ", "-", "-", ".")
    make = {"email": email, "ip": lambda: pick(".", ".", " . ").join(str(rng.integers(1, 256)) for _ in range(4)),
            "card": lambda: pick("", " ", "-", ".", " - ").join(digits(4) for _ in range(4)),
            "phone": lambda: pick(f"+{digits(1)} ({digits(3)}) {digits(3)}-{digits(4)}", f"({digits(3)}) {digits(3)}-{digits(4)}",
                                  gap().join((digits(3), digits(3), digits(4))), f"+{digits(2)} {digits(3)} {digits(6)}")}
    make["secret"] = secret
    named = lambda *names: pick(*names) + pick("=", ": ", " = ", ":") + pick('"', '"', "'", "")
    symbols, tags = np.full((n, WINDOW), _PAD), np.zeros((n, WINDOW), np.int64)
    for row in range(n):
        kind = rng.integers(-1, len(KINDS)) if row % 4 else -1
        span = other() if kind < 0 else make[KINDS[kind]]()
        carrier = pick(*carriers) if carriers and row % 3 else " ".join(letters(2, 9) + pick("", "", "", ",", ".") for _ in range(30))
        carrier = carrier.ljust(2 * WINDOW)
        cut = int(rng.integers(0, len(carrier) - WINDOW + 1))
        place = int(rng.integers(0, WINDOW))
        lead = ""
        if kind == KINDS.index("secret"):
            lead = named("token", "TOKEN", "secret", "api_key", "API_KEY", "password", "access_token", "auth")
        elif kind < 0 and len(span) >= 16 and row % 2:
            lead = named("sha256", "md5", "commit", "id", "checksum")
        text = carrier[cut:cut + place] + pick(" ", " ", ": ", "\n") + lead + span + pick(" ", " ", ", ", ".\n") + carrier[cut + place:]
        start = text.find(span, place)
        first = int(rng.integers(0, max(1, len(text) - WINDOW + 1)))
        window = _symbols(text)[first:first + WINDOW]
        symbols[row, :len(window)] = window
        if kind >= 0:
            low, high = np.clip((start - first, start - first + len(span)), 0, WINDOW)
            tags[row, low:high] = kind + 1
    return symbols, tags


def _symbols(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), _OTHER).astype(np.int64)


def learn_tagger(docs: DataFrame, text_column: str = "text", windows: int = TRAINING_WINDOWS, carriers: int = 200) -> Tagger:
    """Train on ``windows`` labelled windows set into the openings of at most ``carriers`` texts.

    The carriers only lend the languages of the corpus; which texts they are depends on the
    texts alone, so a rerun learns the same tagger. An empty table gives made-up words instead.
    """
    opening = F.substring(F.col(text_column), 1, 4 * WINDOW)
    chosen = docs.select(opening.alias("opening")).where(~F.col("opening").rlike("[0-9@]") & (F.length("opening") > WINDOW))
    rows = chosen.orderBy(F.xxhash64("opening"), "opening").limit(carriers).collect()
    symbols, tags = labelled_examples([r.opening for r in rows], windows)
    return train_tagger(symbols, tags, n_symbols=_PAD + 1, n_tags=len(KINDS) + 1)


def _name_start(text: str, at: int) -> int:
    """Where the name before an @ sign starts, with or without a space between them."""
    done = text.rfind("@", 0, at) + 1
    return done + len(text[done:at].removesuffix(" ").rstrip(_LOCAL))


def _address_strides(text: str) -> list[int]:
    """The strides that an address around any @ sign can reach, with or without spaces in it."""
    strides: list[int] = []
    at = text.find("@")
    while at >= 0:
        strides += range(_name_start(text, at) // STRIDE, _SPACED_DOMAIN.match(text, at + 1).end() // STRIDE + 1)
        at = text.find("@", at + 1)
    return strides


def _tagged_address(text: str, low: int, high: int) -> tuple[int, int] | None:
    """The first address whose @ sign is tagged; a word that is tagged in part belongs to it as a whole.

    Far from the @ sign a window doesn't show it, so the tags of a long address can end early.
    """
    if not text[high - 1].isspace():
        high = _WORD_REST.match(text, high).end()
    at = text.find("@", low, high)
    while at >= 0:
        start, domain = _name_start(text, at), _TAGGED_DOMAIN.match(text, at + 1, high)
        if domain and text[start:at].strip() and text[max(0, low - 1):at].strip():
            return start, domain.end()
        at = text.find("@", at + 1, high)
    return None


def _tagged_spans(texts: list[str], model: Tagger) -> list[list[Span]]:
    """The tagger's spans of each text, before they are held against the rules' spans."""
    rows, firsts, windows = [], [], []
    for row, text in enumerate(texts):
        symbols = _symbols(text)
        near = np.flatnonzero(((symbols >= 0x30) & (symbols <= 0x39)) | (symbols == 0x40))
        strides = np.unique(np.concatenate([np.maximum(near + d, 0) // STRIDE for d in (-_MARGIN, 0, _MARGIN)]
                                           + [np.array(_address_strides(text), np.int64)]))
        strides = strides[strides * STRIDE < len(symbols)]
        padded = np.concatenate((np.full(_MARGIN, _PAD), symbols, np.full(WINDOW, _PAD)))
        windows.append(padded[strides[:, None] * STRIDE + np.arange(WINDOW)])
        rows.append(np.full(len(strides), row))
        firsts.append(strides * STRIDE)
    every, row_of, first_of = np.concatenate(windows), np.concatenate(rows), np.concatenate(firsts)
    tags = np.concatenate([best_tags(model, every[at:at + _DECODED_AT_ONCE])[:, _MARGIN:_MARGIN + STRIDE]
                           for at in range(0, len(every), _DECODED_AT_ONCE)])
    found: list[list[Span]] = [[] for _ in texts]
    secrets: dict[int, list[tuple[int, int]]] = {}
    place = (first_of[:, None] + np.arange(STRIDE)).ravel()
    tag, row = tags.ravel(), np.repeat(row_of, STRIDE)
    new = np.ones(len(tag) + 1, bool)
    new[1:-1] = (tag[1:] != tag[:-1]) | (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)
    edges = np.flatnonzero(new)
    for low, high in zip(edges[:-1], edges[1:]):
        if tag[low]:
            kind, text = KINDS[tag[low] - 1], texts[row[low]]
            first, end = int(place[low]), min(len(text), int(place[high - 1]) + 1)
            if kind == "email":
                span = _tagged_address(text, first, end)
            elif kind == "secret":
                runs = secrets.setdefault(row[low], [m.span() for m in _SECRET.finditer(text)])
                at = bisect_left(runs, (end,)) - 1  # the last string that starts before the tags end
                span = runs[at] if at >= 0 and runs[at][1] > first else None
            else:
                match = _SHAPES[kind].search(text, max(0, first - 1), min(len(text), end + 1))
                span = match and match.span()
            if span:
                found[row[low]].append(Span(kind, *span))
    return found


def all_spans(texts: list[str], model: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """Per text the rules' spans, and all spans: the tagger only adds where no rule has found anything."""
    out = []
    for text, tagged in zip(texts, _tagged_spans(texts, model)):
        base = rule_spans(text)
        starts, ends = [s.start for s in sorted(base, key=_START)], list(accumulate((s.end for s in sorted(base, key=_START)), max))
        kept, done = list(base), 0
        for span in sorted(set(tagged), key=_START):
            before = bisect_left(starts, span.end)  # of the rules' spans that start in time, does one end too late?
            alone = span.start >= done and not (before and ends[before - 1] > span.start)
            whole = not (text[span.start - 1:span.start].isalnum() or text[span.end:span.end + 1].isalnum())
            if alone and whole:
                kept.append(span)
                done = span.end
        out.append((base, sorted(kept, key=lambda s: (KINDS.index(s.kind), s.start))))
    return out


def find_personal_data(docs: DataFrame, model: Tagger, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, base, spans) of every row: the rules' spans and all spans, each (kind, start, end).

    Spans are ordered by kind as in ``KINDS``, then by start, in characters. A null or empty text
    has none, and every row counts on its own. Whole texts are read, in batches of bounded size.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, spans = [[] for _ in range(batch.num_rows)], [[] for _ in range(batch.num_rows)]
            for texts in ta.text_chunks(batch, "text"):
                marks = np.concatenate(([0], np.cumsum(_TRIGGER[texts.data])))[texts.offsets]
                rows = np.flatnonzero(np.diff(marks))
                if not len(rows):
                    continue
                own = [texts.data[texts.offsets[r]:texts.offsets[r + 1]].tobytes().decode("utf-8", "replace") for r in rows]
                for r, (b, s) in zip(rows + texts.first, all_spans(own, model)):
                    base[r], spans[r] = [x._asdict() for x in b], [x._asdict() for x in s]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base, span), pa.array(spans, span)],
                                             ["doc_id", "base", "spans"])

    spans = "array<struct<kind:string,start:bigint,end:bigint>>"
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        run, f"doc_id long, base {spans}, spans {spans}")
