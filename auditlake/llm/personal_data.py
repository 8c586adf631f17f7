"""Find personal data by exact patterns and by a conditional random field over word shapes."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from auditlake.llm.crf import ChainModel
from auditlake.llm.spans import SPANS, as_spans, left_by, masked

#: Base kinds, found by pattern, in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone")
#: Kinds that the tagger may add.
LEARNED = ("phone", "national", "iban")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9]){12,}")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

BUCKETS = 1 << 14
#: A shape has one byte for each code point: 9 for digits, X and x for letters, the character itself otherwise.
_SHAPE = bytes(ord("9") if chr(b).isdigit() and b < 128 else ord("X") if chr(b).isupper() else ord("x")
               if chr(b).isalpha() else b for b in range(256))
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: What may stand between two numbers of a list, and the letters and digits that a complete number has at least.
_BETWEEN = re.compile(rb"[,;/|][\x20\x09-\x0D]*|[\x20]*[\x09-\x0D][\x20\x09-\x0D]*")
_COMPLETE = {"phone": 7, "national": 7, "iban": 15}
#: The tagger reads so many words at a time.
WORDS = 1 << 16


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Works outwards from each @, so long runs of letters cost one look each."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def find_patterns(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of e-mail, IP, card and phone numbers, by kind, then start."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def _shapes(text: str) -> bytes:
    return text.encode("latin-1", "replace").translate(_SHAPE)


def _features(shape: bytes, role: bytes) -> list[int]:
    """Buckets of a word's shape as seen from itself, the word after or the word before."""
    short = re.sub(rb"([xX])[xX]+", rb"\1", shape.strip(b".,;:!?\"'()*#%&$"))
    ends = shape[:3] + b"~" + shape[-3:]
    digits = b"%d" % min(shape.count(b"9"), 30)
    return [zlib.crc32(role + kind + value) % BUCKETS
            for kind, value in ((b"s", short), (b"e", ends), (b"d", digits), (b"f", re.sub(rb"9+", b"9", short)))]


class ShapeTagger:
    """Labels words as parts of personal data by their own shape and that of their neighbours."""

    def __init__(self, examples: list[str]) -> None:
        """Learns from ``examples``, lines in which [kind words] marks the words of a kind."""
        self.labels = ["", *LEARNED]
        features, firsts, truth, lengths = [], [], [], []
        for line in examples:
            words: list[tuple[bytes, int]] = []
            open_ = False  # whether the last word may go on
            for kind, inside, plain in re.findall(r"\[(\w+) ([^]]+)\](?=\S*)|((?:[^\[]|\[(?!\w+ ))+)", line):
                glued = bool(words) and not (inside or plain)[0].isspace() and open_
                parts = _shapes(inside or plain).split()
                if glued and parts and not inside:  # punctuation right after a marked word belongs to that word
                    words[-1] = (words[-1][0] + parts[0], words[-1][1])
                    parts = parts[1:]
                words += [(p, self.labels.index(kind) if kind else 0) for p in parts]
                open_ = not (inside or plain)[-1].isspace()
            shapes = [b"", *[w for w, _ in words], b""]
            for before, own, after in zip(shapes, shapes[1:], shapes[2:], strict=False):
                firsts.append(len(features))
                features += _features(own, b"o") + _features(before, b"b") + _features(after, b"a")
            truth += [label for _, label in words]
            lengths.append(len(words))
        self.model = ChainModel(self.labels, BUCKETS).fit(
            np.array(features), np.array(firsts), np.array(truth), np.array(lengths), rounds=80, decay=1e-4)
        self._known: dict[bytes, int] = {}
        self._scores: list[np.ndarray] = []

    def __getstate__(self) -> dict:
        return {"labels": self.labels, "model": self.model, "_known": {}, "_scores": []}

    def _number(self, shape: bytes) -> int:
        found = self._known.get(shape)
        if found is None:
            found = self._known[shape] = len(self._scores)
            self._scores.append(np.stack([self.model.weights[_features(shape, role)].sum(axis=0) for role in (b"o", b"b", b"a")]))
        return found

    def tag(self, texts: list[bytes]) -> list[np.ndarray | None]:
        """The label number of every word of each shaped text; None where no word has one."""
        if len(self._known) > 100_000:
            self._known, self._scores = {}, []
        edge = self._number(b"")
        words = [t.split() for t in texts]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        known, number = self._known, self._number
        flat = np.fromiter((known[w] if w in known else number(w) for ws in words for w in ws), np.int64, lengths.sum())
        ends = np.cumsum(lengths)
        before, after = np.roll(flat, 1), np.roll(flat, -1)
        before[(ends - lengths)[lengths > 0]] = after[ends[lengths > 0] - 1] = edge
        table = np.stack(self._scores)
        labels = self.model.decode(table[flat, 0] + table[before, 1] + table[after, 2], lengths)
        hits = np.add.reduceat(np.append(labels, 0).astype(np.int64), ends - lengths) * (lengths > 0) if len(texts) else []
        return [labels[end - n:end] if hit else None for end, n, hit in zip(ends, lengths, hits, strict=True)]


def learn_tagger(examples: list[str] | None = None) -> ShapeTagger:
    """A tagger trained on ``examples``, by default the labelled lines that come with the library."""
    if examples is None:
        lines = (Path(__file__).parent / "personal_examples.txt").read_text("utf-8").splitlines()
        examples = [line for line in lines if line and not line.startswith("#")]
    return ShapeTagger(examples)


def _numbers(shaped: bytes, start: int, end: int, least: int) -> Iterator[tuple[int, int]]:
    """Cuts a stretch between neighbours that both have ``least`` letters and digits, so a number on two lines stays whole."""
    size, at = 0, start
    for stop, after in [*(m.span() for m in _BETWEEN.finditer(shaped, start, end)), (end, end)]:
        more = sum(shaped.count(c, at, stop) for c in b"9Xx")
        if size >= least and more >= least:
            yield start, at
            start, size = at, 0
        size, at = size + more, after
    yield start, end


def _tagged(shaped: bytes, labels: np.ndarray, names: list[str],
            left: Callable[[int, int], Iterator[tuple[int, int]]]) -> Iterator[tuple[str, int, int]]:
    """The numbers in runs of words with one label, as far as ``left`` leaves them, without the punctuation around them."""
    run: list[int] = []
    words = [m.span() for m in _WORD.finditer(shaped)]
    for i in range(len(words) + 1):
        if run and (i == len(words) or labels[i] != labels[run[0]]):
            kind = names[labels[run[0]]]
            for part in left(words[run[0]][0], words[run[-1]][1]):
                for start, end in _numbers(shaped, *part, _COMPLETE[kind]):
                    inner = re.search(rb"[(]?[9xX].*[9xX]", shaped[start:end], re.S)
                    if inner and b"9" in inner[0]:
                        yield kind, start + inner.start(), start + inner.end()
            run = []
        if i < len(words) and labels[i]:
            run.append(i)


def _all_spans(texts: pd.Series, tagger: ShapeTagger) -> Iterator[list[tuple[str, int, int, bool]]]:
    """The spans of every text, reading about ``WORDS`` words at a time."""
    order = {kind: i for i, kind in enumerate((*KINDS, *LEARNED[1:]))}

    def spans(text: str, shaped: bytes, labels: np.ndarray | None) -> list[tuple[str, int, int, bool]]:
        base = find_patterns(text)
        found = [(*span, True) for span in base]
        if labels is not None:
            left = left_by((start, end) for _, start, end in base)
            found += [(*span, False) for span in _tagged(shaped, labels, tagger.labels, left)]
        return sorted(found, key=lambda s: (order[s[0]], s[1]))

    lot, size = [], 0
    for i, text in enumerate(texts, 1):
        lot.append((text or "", _shapes(text or "")))
        size += len(text or "")
        if size > 4 * WORDS or i == len(texts):
            labels = tagger.tag([shaped for _, shaped in lot])
            yield from (spans(*pair, found) for pair, found in zip(lot, labels, strict=True))
            lot, size = [], 0


def find_personal_data(text: Column, tagger: ShapeTagger) -> Column:
    """The spans of personal data in a text, by kind, then start.

    The patterns' spans are marked ``base``.  The tagger adds phone numbers
    written without a country code, national ids and bank accounts, where no
    base span lies.  Null and empty texts have no spans; texts of any length
    are read whole.
    """
    @F.pandas_udf(SPANS)
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([as_spans(found) for found in _all_spans(texts, tagger)], dtype=object)

    return of(text)


def mask_personal_data(text: Column, tagger: ShapeTagger) -> Column:
    """``text`` with the personal data that ``find_personal_data`` finds replaced by its kind in brackets."""
    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([masked(t, found) for t, found in zip(texts, _all_spans(texts, tagger), strict=True)],
                         dtype=object)

    return of.asNondeterministic()(text)
