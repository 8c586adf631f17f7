"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints are compared exactly: every pair within the radius is linked.
They are first dealt into buckets of which two linked fingerprints always
share at least one, then each bucket is searched with a BK-tree.  Only
fingerprints move between tasks, never texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.operators.graph import connected_components
from auditlake.operators.iterate import cut_lineage

BITS = 64


def simhash(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned integer.

    A-Z are lower-cased and words end at ASCII white space.  A bit is set if it
    is set in over half of the shingles' hashes, repeats included.  A text
    with fewer words than a shingle is one shingle; no words give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:len(words) - size] + 1])
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), 1 << 16):
        spans = zip(starts[at:at + (1 << 16)].tolist(), ends[at + size - 1:at + size - 1 + (1 << 16)].tolist(), strict=False)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(sum(1 << i for i in np.flatnonzero(2 * votes > len(starts)).tolist()))


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """``simhash`` of a text column as a signed 64-bit integer with the same bits."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    return of(text)


class BKForest:
    """A BK-tree for every cell of fingerprints, built and searched level by level in numpy.

    The first fingerprint of a cell is its root.  A child hangs from its
    parent by an edge that carries their Hamming distance, one child per
    distance.
    """

    def __init__(self, cells: np.ndarray, prints: np.ndarray) -> None:
        """``cells`` is sorted; equal values belong together."""
        self.prints = prints
        first = np.concatenate([[True], cells[1:] != cells[:-1]])
        self.root = np.flatnonzero(first)[np.cumsum(first) - 1]
        edges, children = [], []
        rest = np.flatnonzero(~first)
        node = self.root[rest]
        while len(rest):
            edge = node * (BITS + 1) + np.bitwise_count(prints[rest] ^ prints[node])
            order = np.argsort(edge, kind="stable")
            edge, rest = edge[order], rest[order]
            opens = np.concatenate([[True], edge[1:] != edge[:-1]])
            child = rest[opens][np.cumsum(opens) - 1]
            edges.append(edge[opens])
            children.append(rest[opens])
            rest, node = rest[~opens], child[~opens]
        edge = np.concatenate(edges) if edges else np.empty(0, np.int64)
        order = np.argsort(edge)
        self.edge = edge[order]
        self.child = np.concatenate(children)[order] if children else np.empty(0, np.int64)

    def components(self, radius: int, at_once: int = 1 << 19) -> np.ndarray:
        """For every fingerprint, the first one that links of up to ``radius`` differing bits reach."""
        label = np.arange(len(self.prints))
        todo = [(np.arange(len(self.prints)), self.root)]
        while todo:
            query, node = todo.pop()
            if len(query) > at_once:  # bounds the memory of a level
                half = len(query) // 2
                todo += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            distance = np.bitwise_count(self.prints[query] ^ self.prints[node]).astype(np.int64)
            near = distance <= radius
            _merge(label, query[near], node[near])
            low = np.searchsorted(self.edge, node * (BITS + 1) + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.edge, node * (BITS + 1) + np.minimum(distance + radius, BITS), side="right")
            fan = high - low
            if fan.any():
                step = np.arange(fan.sum()) - np.repeat(np.cumsum(fan) - fan, fan)
                todo.append((np.repeat(query, fan), self.child[np.repeat(low, fan) + step]))
        return label


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the components of ``a`` and ``b`` pairwise; labels stay fully resolved to the smallest member."""
    while True:
        a, b = label[a], label[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = label[label]
            if np.array_equal(up, label):
                break
            label[:] = up


def linked_prints(prints: DataFrame, radius: int = 3, tree_size: int = 2048) -> DataFrame:
    """(src, dst) pairs of distinct fingerprints that connect all that lie within ``radius`` bits.

    The 64 bits are cut into ``radius + 2`` blocks.  Two fingerprints within
    the radius agree on at least two whole blocks, so each fingerprint goes to
    one bucket for every pair of blocks.  A bucket with more than
    ``tree_size`` members is cut into shares, and every two shares meet in a
    cell of their own.  Each cell is one BK-tree that all its members query;
    it passes on a spanning forest of the links, not every pair.
    """
    cuts = np.linspace(0, BITS, radius + 3).round().astype(int)
    masks = [sum(1 << i for i in range(a, b)) for a, b in zip(cuts, cuts[1:], strict=False)]
    pairs = [np.uint64(a | b).astype(np.int64).item() for a, b in combinations(masks, 2)]
    keyed = prints.select("print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in pairs]))
                          .alias("band", "bucket"))
    sizes = keyed.groupBy("band", "bucket").agg(F.count(F.lit(1)).alias("members")).filter(F.col("members") > 1)
    shares = F.ceil(F.col("members") / tree_size).cast("int")
    share = F.pmod(F.xxhash64("print"), shares).cast("int")
    cells = (keyed.join(sizes, ["band", "bucket"])
             .select("print", "band", "bucket", share.alias("own"),
                     F.explode(F.sequence(F.lit(0), shares - 1)).alias("other"))
             .select("print", F.xxhash64("band", "bucket", F.least("own", "other"), F.greatest("own", "other"))
                     .alias("cell")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame({"print": [], "cell": []}, dtype="int64")
        for batch in batches:
            held = pd.concat([held, batch], ignore_index=True)
            ends = held["cell"].to_numpy() != held["cell"].iat[-1]  # the last cell may go on in the next batch
            if ends.any():
                yield links(held[ends])
                held = held[~ends]
        if len(held):
            yield links(held)

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows["print"].to_numpy()
        reached = own[BKForest(rows["cell"].to_numpy(), own.view(np.uint64)).components(radius)]
        joined = own != reached
        return pd.DataFrame({"src": own[joined], "dst": reached[joined]}).drop_duplicates()

    together = cells.repartition("cell").sortWithinPartitions("cell")
    return together.mapInPandas(search, "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    radius: int = 3) -> DataFrame:
    """(id_col, print, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id that links reach, the document's own
    included.  ``print`` holds the fingerprint's bits as a signed integer.

    Null, empty and blank texts have fingerprint 0 and are linked like any
    other; repeated rows are returned once each; a null id is never the
    smallest, so a component without any id has a null ``component_id``; an
    empty table gives no rows; other columns are ignored.
    """
    return _components(docs, id_col, text_col, shingle, radius).select(F.col("id").alias(id_col), "print", "component_id")


def _components(docs: DataFrame, id_col: str, text_col: str, shingle: int, radius: int) -> DataFrame:
    """(id, key, print, top, component_id) of every row.

    ``key`` tells rows apart by id and text; ``top`` names the component also where no member has an id.
    """
    rows = cut_lineage(docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("key"),
                                   fingerprint(F.col(text_col), shingle).alias("print")))
    distinct = rows.groupBy("print").agg(F.min("id").alias("first_id"))
    joined = connected_components(linked_prints(distinct.select("print"), radius)).select(
        F.col("vertex").alias("print"), F.col("component").alias("top"))
    members = distinct.join(joined, "print", "left").withColumn("top", F.coalesce("top", "print"))
    firsts = members.groupBy("top").agg(F.min("first_id").alias("component_id"))
    return rows.join(members.join(firsts, "top").select("print", "top", "component_id"), "print")


def drop_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                         radius: int = 3) -> DataFrame:
    """``docs`` with one row for each near-duplicate component: the one with the smallest id.

    Repeated rows become one.  A component without any id keeps one row, too.
    All columns are returned.
    """
    rows = _components(docs, id_col, text_col, shingle, radius)
    kept = (rows.groupBy("top").agg(F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("first"))
            .select(F.col("first.key").alias("key")))
    whole = docs.select(F.struct("*").alias("doc"), F.xxhash64(id_col, text_col).alias("key"))
    return whole.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")
