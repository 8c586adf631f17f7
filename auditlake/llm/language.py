"""Language identification of whole texts, also code-switched ones, by a conditional random field."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.llm.crf import ChainModel

#: The answer for a text without letters.
UNDETERMINED = "und"
BUCKETS = 1 << 18
#: Texts are scored so many characters at a time.
CHARACTERS = 1 << 17


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64, for hashes of word beginnings and ends."""
    base = 0x9E3779B97F4A7C15
    steps = np.full((2, size), 1, np.uint64)
    steps[0, 1:], steps[1, 1:] = base, pow(base, -1, 1 << 64)
    return tuple(np.cumprod(steps, axis=1, dtype=np.uint64))


def _bucket(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (hashes >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int32)


def word_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, firsts, lengths) of the words in ``texts``.

    A word is a run of letters, folded to lower case.  Every letter gives
    three features: the n-gram around it, the word's beginning up to it and
    the word's end from it on.  The longest beginning or end is the word
    itself, which makes the weights a lexicon.
    """
    codes = np.frombuffer("\n".join(["", *texts, ""]).lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letters()[codes]
    at = np.flatnonzero(letter)
    c = np.where(letter, codes, 0).astype(np.uint64)
    opens, closes = ~letter[at - 1], ~letter[at + 1]
    firsts = np.flatnonzero(opens)
    word = np.cumsum(opens) - 1
    power, inverse = _powers(1 << max(len(at), CHARACTERS).bit_length())
    nth = np.arange(len(at))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(c[at] * power[:len(at)], dtype=np.uint64)])
    begins, ends = firsts[word], np.flatnonzero(closes)[word]
    around = c[at - 1] * np.uint64(0x1F123BB5) + c[at] * np.uint64(0x5F356495A1) + c[at + 1] * np.uint64(0x9E3779B97F4A7)
    beginning = (sums[nth + 1] - sums[begins]) * inverse[begins] + np.uint64(0x51ED270B)
    end = (sums[ends + 1] - sums[nth]) * inverse[nth] + np.uint64(0xB492B66FBE98F273)
    features = np.stack([_bucket(around), _bucket(beginning), _bucket(end)], axis=1).ravel()
    # Each text's words: those that open before its closing line break.  Folding may change a text's length.
    sizes = np.fromiter((len(t.lower()) for t in texts), np.int64, len(texts))
    text_ends = np.cumsum(sizes + 1)
    lengths = np.diff(np.searchsorted(at[firsts], np.concatenate([[0], text_ends])))
    return features, firsts * 3, lengths


def learn_languages(docs: DataFrame, *, text_col: str = "text", label_col: str = "lang",
                    per_language: int = 240, passages: int = 4, passage_words: int = 16,
                    passage_chars: int = 256, seed: int = 11) -> ChainModel | None:
    """A model of the languages that ``docs`` names, or None when it names none or has no text for any.

    Learns from at most ``per_language`` documents of each language, picked by
    a seeded hash of their texts, and from ``passages`` stretches of at most
    ``passage_words`` words and ``passage_chars`` characters anywhere in each,
    so what reaches the driver is bounded also where texts have no spaces.  Stretches of different languages are joined into one
    training text now and then, which teaches the model how text switches.
    """
    labelled = docs.select(F.col(label_col).alias("label"), F.col(text_col).alias("text"),
                           F.xxhash64(F.lit(seed), F.col(text_col)).alias("order")).filter("label IS NOT NULL")
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if not counts:
        return None
    # A hash first thins each language to about four times what is needed, so few texts are compared.
    share = F.create_map(*[F.lit(x) for label, n in counts.items() for x in (label, min(1.0, 4 * per_language / n))])
    picked = (labelled.filter(F.pmod("order", F.lit(1 << 20)) < F.lit(1 << 20) * F.element_at(share, F.col("label")))
              .filter(F.col("text").rlike(r"\p{L}"))
              .withColumn("nth", F.row_number().over(Window.partitionBy("label").orderBy("order")))
              .filter(F.col("nth") <= per_language)
              .withColumn("words", F.split("text", r"\s+")))
    starts = F.array(*[F.pmod(F.xxhash64("order", F.lit(i)), F.greatest(F.size("words") - passage_words, F.lit(0)) + 1)
                       for i in range(passages)])
    stretch = F.transform(starts, lambda s: F.array_join(F.slice("words", s.cast("int") + 1, passage_words), " "))
    stretch = F.transform(stretch, lambda s, i: F.substr(s, (1 + F.pmod(
        F.xxhash64("order", i), F.greatest(F.length(s) - passage_chars, F.lit(0)) + 1)).cast("int"), F.lit(passage_chars)))
    rows = sorted((r["label"], s) for r in picked.select("label", stretch.alias("texts")).collect() for s in r["texts"])
    labels = sorted({label for label, _ in rows})
    if not labels:
        return None
    mixed = np.random.default_rng(seed).permutation(len(rows))
    code = {label: i for i, label in enumerate(labels)}
    features, firsts, lengths = word_features([rows[i][1] for i in mixed])
    truth = np.repeat([code[rows[i][0]] for i in mixed], lengths)
    # Every fifth pair of stretches is one sequence.
    group = np.arange(len(lengths))
    group[1::10] = group[0::10][:len(group[1::10])]
    joined = np.bincount(group, lengths, len(lengths)).astype(np.int64)
    return ChainModel(labels, BUCKETS).fit(features, firsts, truth, joined[joined > 0])


def _pieces(texts: pd.Series) -> Iterator[tuple[list[int], list[str]]]:
    """Whole texts in lots of about ``CHARACTERS``; longer ones are cut between words where possible."""
    rows, lot, size = [], [], 0
    for row, text in enumerate(texts):
        start = 0
        while text and start < len(text):
            end = min(len(text), start + CHARACTERS)
            if end < len(text):
                end = text.rfind(" ", start + 1, end) + 1 or end
            rows.append(row)
            lot.append(text[start:end])
            size += end - start
            start = end
            if size >= CHARACTERS // 2:
                yield rows, lot
                rows, lot, size = [], [], 0
    if lot:
        yield rows, lot


def identify_language(text: Column, model: ChainModel | None) -> Column:
    """A struct of a text's language: (lang, score, words).

    Every word is labelled by forward-backward over its neighbours.  ``lang``
    is the language with the largest share of the words' probability,
    ``score`` (0 to 1) that share, and ``words`` counts the words by their most
    likely language, which shows where a text mixes languages.

    Null texts and texts without any letter give ``und`` with score 0, as does
    every text when there is no model.  The column is evaluated once, however often
    it is used.
    """
    labels = model.labels if model else []

    @F.pandas_udf("lang string, score double, words map<string,bigint>")
    def of(texts: pd.Series) -> pd.DataFrame:
        shares, counts = np.zeros((2, len(texts), max(1, len(labels))))
        for rows, lot in _pieces(texts) if model else ():
            features, firsts, lengths = word_features(lot)
            if len(firsts):
                chances = model.marginals(model.scores(features, firsts), lengths)
                owner = np.repeat(rows, lengths)
                likeliest = chances.argmax(axis=1)
                for j in range(len(labels)):
                    shares[:, j] += np.bincount(owner, chances[:, j], len(texts))
                    counts[:, j] += np.bincount(owner, likeliest == j, len(texts))
        total = shares.sum(axis=1)
        best = shares.argmax(axis=1)
        score = np.divide(shares.max(axis=1), total, out=np.zeros(len(texts)), where=total > 0)
        return pd.DataFrame({
            "lang": [labels[b] if t else UNDETERMINED for b, t in zip(best, total, strict=True)],
            "score": np.clip(score, 0, 1),
            "words": [{label: int(n) for label, n in zip(labels, row, strict=False) if n} for row in counts]})

    return of.asNondeterministic()(text)
