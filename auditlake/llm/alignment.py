"""Align the tokens of two tokenizers over a corpus.

Both tokenizers cut the same bytes.  Where both have a token end, a group
ends; all tokens of one group are linked with each other.  How many documents
link two ids shows which ids mean the same, for example to carry embeddings
from one vocabulary to the other.

Most groups are one token on each side with the same bytes.  These are looked
up in an identity map and counted in vectors as long as the vocabulary; only
the links of other groups meet as pairs in a shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.llm.packing import TokenIds
from auditlake.session import scratch_path

#: Characters that one lot of texts has at most, if it has more than one text.
LOT = 1 << 20
#: Pairs that are held at once while links are spelt out.
HELD = 1 << 21

_COUNTS = "n_a long, n_b long, n_groups long, n_links long"
_LINKS = "ids array<int>, id_links array<long>, pairs array<long>, pair_links array<long>"


class PlainTokenIds(TokenIds):
    """Token ids of texts in which the strings of special tokens are ordinary text."""

    def __call__(self, text: str) -> np.ndarray:
        return self._coder.encode_to_numpy(text, disallowed_special=())

    def words(self) -> list[bytes]:
        """The bytes behind every id."""
        return [self._coder.decode_single_token_bytes(i) for i in range(self._coder.n_vocab)]


class TokenPair:
    """Two tokenizers with the bytes behind their ids: a byte-level BPE file and a sentencepiece model."""

    def __init__(self, first: str, second: str) -> None:
        self.first, self.second = PlainTokenIds(first), sentencepiece.SentencePieceProcessor(model_file=second)
        words, n = self.first.words(), len(self.second)
        pieces = [self.second.id_to_piece(i) for i in range(n)]
        spelt = [self.second.is_byte(i) for i in range(n)]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if by_byte else p.replace("▁", " ").encode()
                        for p, by_byte in zip(pieces, spelt, strict=True)]
        self.size_a, self.size_b = len(words), n
        self.length_a = np.array([len(w) for w in words])
        self.length_b = np.array([len(w) for w in self.bytes_b])
        # Bytes that have a piece of their own mean that piece; the fallback for single bytes comes second.
        id_of = {}
        for i in sorted(range(n), key=lambda i: (spelt[i], i)):
            id_of.setdefault(self.bytes_b[i], i)
        self.same = np.array([id_of.get(w, -1) for w in words])
        self.text_of = [f"{i}{end}" for i in range(self.size_a) for end in ",|"] + [f"{i}{end}" for i in range(n) for end in ",;"]

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[list[int]]]:
        """Ids of every text from both; none where the pieces don't give the text back."""
        first, second = [], self.second.encode(texts, num_threads=1)
        for i, text in enumerate(texts):
            spaced = f" {text}"
            if text and b"".join(map(self.bytes_b.__getitem__, second[i])) == spaced.encode():
                first.append(self.first(spaced))
            else:
                first.append(np.empty(0, np.uint32))
                second[i] = []
        return first, second


@lru_cache(maxsize=2)
def _token_pair(first: str, second: str) -> TokenPair:
    return TokenPair(first, second)


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different key once, ascending, with the sum of its times."""
    if not len(keys):
        return keys, times
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], times[order]
    firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[firsts], np.add.reduceat(times, firsts)


def _products(left: np.ndarray, left_times: np.ndarray, right: np.ndarray, right_times: np.ndarray, size_a: int,
              size_b: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(group, a, b, links) for every two ids of one group, at most about ``HELD`` at a time.

    ``left`` holds group * size_a + a and ``right`` group * size_b + b, both ascending.
    """
    begins = np.searchsorted(right, left // size_a * size_b)
    partners = np.searchsorted(right, (left // size_a + 1) * size_b) - begins
    until = np.cumsum(partners)
    at = 0
    while at < len(left):
        stop = max(at + 1, int(np.searchsorted(until, (until[at - 1] if at else 0) + HELD, side="right")))
        n = partners[at:stop]
        one = np.repeat(np.arange(at, stop), n)
        other = np.arange(len(one)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(begins[at:stop], n)
        yield left[one] // size_a, left[one] % size_a, right[other] % size_b, left_times[one] * right_times[other]
        at = stop


class _Lot:
    """The aligned tokens of some texts."""

    def __init__(self, tokens: TokenPair, texts: list[str], keep_groups: bool) -> None:
        first, second = tokens.encode(texts)
        n, self.docs = tokens, len(texts)
        self.n_a, self.n_b = (np.array([len(x) for x in side], np.int64) for side in (first, second))
        a, b = np.concatenate(first).astype(np.int64), np.concatenate([np.array(x, np.int64) for x in second])
        end_a, end_b = np.cumsum(n.length_a[a]), np.cumsum(n.length_b[b])
        ends = np.zeros((2, (int(end_a[-1]) if len(a) else 0) + 1), bool)
        ends[0, end_a] = ends[1, end_b] = True
        last_a, last_b = ends[1, end_a], ends[0, end_b]  # the last tokens of their groups
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        doc = np.repeat(np.arange(self.docs), self.n_a)[last_a]
        in_a, in_b = np.bincount(group_a, minlength=len(doc)), np.bincount(group_b, minlength=len(doc))
        self.n_groups = np.bincount(doc, minlength=self.docs)
        self.n_links = np.zeros(self.docs, np.int64)
        np.add.at(self.n_links, doc, in_a * in_b)

        alone = (in_a == 1) & (in_b == 1)
        plain = np.zeros(len(doc), bool)
        plain[alone] = n.same[a[alone[group_a]]] == b[alone[group_b]]
        found = [(doc[plain] * n.size_a + a[plain[group_a]], np.ones(plain.sum(), np.int64))]
        pairs = [(np.empty(0, np.int64),) * 2]
        odd_a, odd_b = ~plain[group_a], ~plain[group_b]
        left = _summed(group_a[odd_a] * n.size_a + a[odd_a], np.ones(odd_a.sum(), np.int64))
        right = _summed(group_b[odd_b] * n.size_b + b[odd_b], np.ones(odd_b.sum(), np.int64))
        for group, one, other, links in _products(*left, *right, n.size_a, n.size_b):
            equal = n.same[one] == other
            found.append((doc[group[equal]] * n.size_a + one[equal], links[equal]))
            key = (doc[group] * n.size_a + one) * n.size_b + other
            pairs.append(_summed(key[~equal], links[~equal]))
        keys, self.id_links = _summed(*map(np.concatenate, zip(*found, strict=True)))
        self.id_doc, self.ids = keys // n.size_a, keys % n.size_a
        keys, self.pair_links = _summed(*map(np.concatenate, zip(*pairs, strict=True)))
        self.pair_doc, self.pairs = keys // (n.size_a * n.size_b), keys % (n.size_a * n.size_b)

        # Tokens in reading order, a group's second side after its first, each with the mark that follows it.
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]] = 2 * a + last_a
        codes[np.arange(len(b)) + np.cumsum(in_a)[group_b]] = 2 * (n.size_a + b) + last_b
        codes, bounds = codes.tolist(), np.concatenate([[0], np.cumsum(self.n_a + self.n_b)]).tolist()
        groups = ["".join(map(n.text_of.__getitem__, codes[i:j]))[:-1] for i, j in zip(bounds, bounds[1:], strict=False)]
        self.digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
        self.groups = groups if keep_groups else None

    def columns(self) -> list[pa.Array]:
        def lists(doc: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
            offsets = np.searchsorted(doc, np.arange(self.docs + 1)).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(kind.to_pandas_dtype())))

        return [*map(pa.array, (self.n_a, self.n_b, self.n_groups, self.n_links)), pa.array(self.digests, pa.string()),
                pa.array(self.groups or [None] * self.docs, pa.string()),
                lists(self.id_doc, self.ids, pa.int32()), lists(self.id_doc, self.id_links, pa.int64()),
                lists(self.pair_doc, self.pairs, pa.int64()), lists(self.pair_doc, self.pair_links, pa.int64())]


class _Tally:
    """How many of a task's documents link each identical id, and each other pair."""

    def __init__(self, size_a: int) -> None:
        self.ids, self.pairs, self.held = np.zeros(size_a, np.int64), [], 0

    def add(self, lot: _Lot) -> Iterator[tuple[np.ndarray, ...]]:
        self.ids += np.bincount(lot.ids, minlength=len(self.ids))
        self.pairs.append((lot.pairs, np.ones(len(lot.pairs), np.int64)))
        self.held += len(lot.pairs)
        if self.held > HELD:
            self.pairs = [_summed(*map(np.concatenate, zip(*self.pairs, strict=True)))]
            self.held = len(self.pairs[0][0])
            if self.held > HELD // 2:
                yield from self._spelt()

    def _spelt(self) -> Iterator[tuple[np.ndarray, ...]]:
        if self.pairs:
            keys, docs = _summed(*map(np.concatenate, zip(*self.pairs, strict=True)))
            for at in range(0, len(keys), 1 << 16):
                yield np.empty(0, np.int32), np.empty(0, np.int64), keys[at:at + (1 << 16)], docs[at:at + (1 << 16)]
        self.pairs, self.held = [], 0

    def rest(self) -> Iterator[tuple[np.ndarray, ...]]:
        yield from self._spelt()
        ids = np.flatnonzero(self.ids)
        yield ids.astype(np.int32), self.ids[ids], np.empty(0, np.int64), np.empty(0, np.int64)


def _lots(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """(position of the first, texts) of lots of about ``LOT`` characters; a longer text is a lot of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > LOT:
            yield start, [t or "" for t in texts[start:i]]
            start, size = i, 0
        size += len(text or "")
    if start < len(texts):
        yield start, [t or "" for t in texts[start:]]


@dataclass(frozen=True)
class Alignment:
    """``documents``: one row per document with its counts.  ``pairs``: (a_id, b_id, documents) of every linked pair."""

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(docs: DataFrame, first: str, second: str, *, id_col: str = "doc_id", text_col: str = "text",
                     keep_groups: bool = True, frequent_pairs: int = 1 << 20) -> Alignment:
    """Align every text's tokens by ``first`` (a byte-level BPE file) and ``second`` (a sentencepiece model).

    The second tokenizer puts a space before a text, so the first gets one too.
    ``documents`` has one row per row of ``docs``: (id_col, n_a, n_b, n_groups,
    n_links, n_best, count_sum, groups_sha256) and, with ``keep_groups``,
    ``groups`` as ``a1,a2|b1;a3|b2,b3``.  A link's count is the number of
    documents that link the same two ids; ``count_sum`` adds it up over all
    links, ``n_best`` counts the links for which no other pair of the same
    first id has a higher count.  Strings of special tokens are ordinary text.

    Null and empty texts, and texts that the second tokenizer changes, have no
    tokens: zeros and an empty digest.  Repeated rows and null ids are kept,
    and count as documents of their own.  Texts of any length are aligned as a
    whole.  An empty table gives no rows; other columns of ``docs`` are ignored.

    Texts are encoded once, into a table below the checkpoint folder.  The
    counts of at most ``frequent_pairs`` pairs are sent to every executor; all
    rarer pairs are looked up by a join, which then has no hot key.
    """
    spark = docs.sparkSession
    id_type = docs.select(id_col).schema[0].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _token_pair(first, second)
        tally, row = _Tally(tokens.size_a), TaskContext.get().partitionId() << 33

        def tallied(found: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
            for ids, id_docs, pairs, pair_docs in found:
                empty = [pa.nulls(1, f.type) for f in list(fields)[2:-4]]
                arrays = [pa.array([x], pa.list_(t)) for x, t in zip(
                    (ids, id_docs, pairs, pair_docs), (pa.int32(), *[pa.int64()] * 3), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array([True]), pa.nulls(1, pa.int64()), *empty, *arrays], schema=fields)

        fields = None
        for batch in batches:
            fields = fields or pa.schema([("tally", pa.bool_()), ("row", pa.int64()), ("id", batch.schema.field("id").type),
                                          *[(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")],
                                          ("groups_sha256", pa.string()), ("groups", pa.string()),
                                          ("ids", pa.list_(pa.int32())),
                                          *[(c, pa.list_(pa.int64())) for c in ("id_links", "pairs", "pair_links")]])
            for start, texts in _lots(batch.column("text").to_pylist()):
                lot = _Lot(tokens, texts, keep_groups)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([False] * lot.docs), pa.array(np.arange(row, row + lot.docs)),
                     batch.column("id").slice(start, lot.docs), *lot.columns()], schema=fields)
                row += lot.docs
                yield from tallied(tally.add(lot))
        if fields:
            yield from tallied(tally.rest())

    schema = f"tally boolean, row long, id {id_type}, {_COUNTS}, groups_sha256 string, groups string, {_LINKS}"
    path = scratch_path(spark, "token-alignment")
    (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(encode, schema)
     .write.parquet(path))
    stored = spark.read.schema(schema).parquet(path)
    tallies, aligned = stored.filter("tally"), stored.filter("NOT tally")
    tokens = _token_pair(first, second)

    def counted(key: str, docs_col: str) -> DataFrame:
        return (tallies.select(F.explode(F.arrays_zip(key, docs_col)).alias("t"))
                .groupBy(F.col(f"t.{key}").alias("key")).agg(F.sum(f"t.{docs_col}").alias("documents")))

    counted("pairs", "pair_links").write.parquet(f"{path}-pairs")
    pairs = spark.read.parquet(f"{path}-pairs")
    # Both have at most one row per id of the first vocabulary.
    ids, highest = np.zeros((2, tokens.size_a), np.int64)
    for r in counted("ids", "id_links").collect():
        ids[r["key"]] = highest[r["key"]] = r["documents"]
    first_id = F.floor(F.col("key") / tokens.size_b)
    for r in pairs.groupBy(first_id.alias("a")).agg(F.max("documents").alias("most")).collect():
        highest[r["a"]] = max(highest[r["a"]], r["most"])
    scored, rare = _score(aligned, pairs, ids, highest, tokens.size_b, frequent_pairs)
    if rare is not None:
        scored = (scored.join(rare, "row", "left").withColumns(
            {c: F.col(c) + F.coalesce(f"rare_{c}", F.lit(0)) for c in ("n_best", "count_sum")}))
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", *["groups"] * keep_groups]
    same = spark.createDataFrame([(i, int(tokens.same[i]), int(ids[i])) for i in np.flatnonzero(ids).tolist()],
                                 "a_id long, b_id long, documents long")
    others = pairs.select(first_id.alias("a_id"), (F.col("key") % tokens.size_b).alias("b_id"), "documents")
    return Alignment(scored.select(F.col("id").alias(id_col), *columns), same.unionByName(others))


def _score(aligned: DataFrame, pairs: DataFrame, ids: np.ndarray, highest: np.ndarray, size_b: int,
           frequent_pairs: int) -> tuple[DataFrame, DataFrame | None]:
    """``aligned`` with n_best and count_sum over identical ids and frequent pairs, and the same sums over rare pairs."""
    spark = aligned.sparkSession
    # Frequent pairs are those with at least 2 ** power documents, for the least power that keeps them few enough.
    power = F.floor(F.log2("documents"))
    least = total = 0
    for r in pairs.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect():
        total += r["count"]
        if total > frequent_pairs:
            least = 2 ** (r["power"] + 1)
            break
    known = pairs.filter(F.col("documents") >= least).toPandas().sort_values("key")
    known = spark.sparkContext.broadcast((known["key"].to_numpy(np.int64), known["documents"].to_numpy(np.int64), ids, highest))

    def lookup(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row in the batch, value, links) of all links in the batch."""
        values, links = batch.column(column), batch.column(f"{column[:-1]}_links")
        sizes = np.diff(values.offsets.to_numpy())
        return np.repeat(np.arange(len(sizes)), sizes), values.flatten().to_numpy(), links.flatten().to_numpy()

    def frequent(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        names, documents = known.value[:2]
        if not len(names):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(names, keys), len(names) - 1)
        return names[at] == keys, documents[at]

    keep = ["row", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "groups"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, _, ids, highest = known.value
        for batch in batches:
            best, counts = np.zeros((2, batch.num_rows), np.int64)
            rows, values, links = lookup(batch, "ids")
            np.add.at(counts, rows, links * ids[values])
            np.add.at(best, rows, links * (ids[values] == highest[values]))
            rows, keys, links = lookup(batch, "pairs")
            hit, documents = frequent(keys)
            np.add.at(counts, rows[hit], (links * documents)[hit])
            np.add.at(best, rows[hit], (links * (documents == highest[keys // size_b]))[hit])
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], pa.array(best), pa.array(counts)],
                                             names=[*keep, "n_best", "count_sum"])

    def leave(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys, links = lookup(batch, "pairs")
            rare, most = ~frequent(keys)[0], known.value[3]
            yield pa.RecordBatch.from_arrays([pa.array(x[rare]) for x in (
                batch.column("row").to_numpy()[rows], keys, links, most[keys // size_b])], names=["row", "key", "links", "most"])

    types = dict(aligned.dtypes)
    scored = aligned.select(*keep, *[c.split()[0] for c in _LINKS.split(", ")]).mapInArrow(
        score, ", ".join(f"{c} {types[c]}" for c in keep) + ", n_best long, count_sum long")
    if not least:
        return scored, None
    left = aligned.select("row", "pairs", "pair_links").mapInArrow(leave, "row long, key long, links long, most long")
    return scored, (left.join(pairs.filter(F.col("documents") < least), "key").groupBy("row").agg(
        F.sum(F.when(F.col("documents") == F.col("most"), F.col("links")).otherwise(0)).alias("rare_n_best"),
        F.sum(F.col("links") * F.col("documents")).alias("rare_count_sum")))
