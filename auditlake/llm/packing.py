"""Pack tokenised documents into training sequences of near-equal length.

Every document becomes its token ids plus an end-of-text id.  Full windows are
cut off first; what is left of the documents is balanced over windows by
multiway Karmarkar-Karp differencing.  Each Spark task packs the documents it
reads, a bounded group at a time, so texts are never shuffled and a lost task
is simply run again with the same outcome.
"""

from __future__ import annotations

import heapq
import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What is returned of every piece of a document.
PIECES_SCHEMA = ("{id} {id_type}, start long, length long, ids_crc32 long, doc_tokens long, "
                 "sequence_id long, offset long")


def karmarkar_karp(sizes: list[int], ways: int) -> list[list[int]]:
    """Indexes of ``sizes`` dealt into ``ways`` bins with near-equal sums.

    Starts from one partial partition per item and always merges the two with
    the largest imbalance, fullest bins of one onto emptiest bins of the other.
    Bins that are still empty are not stored.
    """
    if not sizes:
        return [[] for _ in range(ways)]
    heap = [(-size, i, [(size, i)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    order = len(sizes)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        shared = len(a) + len(b) - ways
        if shared <= 0:
            merged = a + b
        else:  # both are sorted from full to empty: the emptiest of a meet the emptiest of b, crosswise
            merged = a[:-shared] + b[:-shared]
            merged += [(x + y, (i, j)) for (x, i), (y, j) in zip(a[-shared:], reversed(b[-shared:]), strict=True)]
        merged.sort(key=lambda bin_: -bin_[0])
        spread = merged[0][0] - (merged[-1][0] if len(merged) == ways else 0)
        heapq.heappush(heap, (-spread, order, merged))
        order += 1
    bins = [_leaves(tree) for _, tree in heap[0][2]]
    return bins + [[] for _ in range(ways - len(bins))]


def _leaves(tree: int | tuple) -> list[int]:
    out, stack = [], [tree]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack.extend(node)
        else:
            out.append(node)
    return out


def balanced_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """The fewest near-equal windows found in which no sum exceeds ``capacity``."""
    ways = max(1, -(-sum(sizes) // capacity))
    while True:
        windows = karmarkar_karp(sizes, ways)
        if max(sum(sizes[i] for i in w) for w in windows) <= capacity:
            return [w for w in windows if w]
        ways += 1


class TokenIds:
    """Token ids of whole texts as little-endian unsigned 32-bit bytes.

    Reads the vocabulary of a byte-level BPE tokenizer file and encodes with
    tiktoken, which gives the same ids as the tokenizers library several times
    faster.
    """

    PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            tokenizer = json.load(file)
        special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        byte_of = {letter: b for b, letter in _byte_letters().items()}
        ranks = {bytes(byte_of[c] for c in word): i for word, i in tokenizer["model"]["vocab"].items()
                 if word not in special}
        self._coder = tiktoken.Encoding("corpus", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def __call__(self, text: str) -> bytes:
        return self._coder.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others get the letters
    from U+0100 on, in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(other)}


@lru_cache(maxsize=2)
def _token_ids(path: str) -> TokenIds:
    return TokenIds(path)


class _Packer:
    """Collects pieces of one task and turns them into rows of sequences."""

    def __init__(self, capacity: int, group: int, piece: int, first_sequence: int) -> None:
        self.capacity, self.piece, self.next = capacity, piece, first_sequence
        # A token of slack per window lets a group of that volume fit its windows.
        self.volume = group * (capacity - 1)
        self.open: list[tuple] = []
        self.held = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: object, ids: bytes) -> None:
        total = len(ids) // 4
        full = total - total % self.capacity
        for start in range(0, full, self.capacity):
            self._emit([(doc_id, start, self.capacity, ids, total)])
        start = full
        while start < total:
            length = min(self.piece, total - start, self.volume - self.held)
            self.open.append((doc_id, start, length, ids, total))
            self.held += length
            start += length
            if self.held == self.volume:
                self.flush()

    def flush(self) -> None:
        if self.open:
            for window in balanced_windows([p[2] for p in self.open], self.capacity):
                self._emit([self.open[i] for i in sorted(window)])
        self.open, self.held = [], 0

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, length, ids, total in pieces:
            part = ids[4 * start:4 * (start + length)]
            self.rows.append((doc_id, start, length, zlib.crc32(part), total, self.next, offset, part))
            offset += length
        self.next += 1

    def frame(self, id_col: str, keep_ids: bool) -> pd.DataFrame:
        names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
        rows, self.rows = self.rows, []
        out = pd.DataFrame(rows, columns=names)
        if keep_ids:
            ids = [np.frombuffer(part, "<u4").astype("int32") for part in out["ids"]]
            return out.assign(ids=pd.Series(ids, dtype=object))
        return out.drop(columns="ids")


def pack_documents(docs: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, end_id: int = 1, group_windows: int = 64, piece: int = 512,
                   keep_ids: bool = True) -> DataFrame:
    """One row per piece of a document: where it lies in which sequence.

    Returns (id_col, start, length, ids_crc32, doc_tokens, sequence_id, offset)
    and, with ``keep_ids``, the piece's token ids.  ``doc_tokens`` counts the
    document's ids with ``end_id``, which closes every document.  Each id lies
    in exactly one piece; the pieces of a sequence follow each other from
    offset 0 and sum to at most ``capacity``.

    A null or empty text gives a sequence piece with ``end_id`` alone; repeated
    rows are packed once each; a null id is kept as null; texts of any length
    are cut over as many windows as they fill; an empty table gives no rows.
    Other columns of ``docs`` are ignored.  ``piece`` bounds the pieces that
    are balanced against each other: smaller ones leave less padding, larger
    ones cut fewer documents.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of, end = _token_ids(tokenizer_path), np.array([end_id], "<u4").tobytes()
        packer = _Packer(capacity, group_windows, piece, TaskContext.get().partitionId() << 36)
        for batch in batches:
            for doc_id, text in zip(batch["id"], batch["text"], strict=True):
                packer.add(doc_id, ids_of(text or "") + end)
                if len(packer.rows) > 5000:
                    yield packer.frame(id_col, keep_ids)
        packer.flush()
        yield packer.frame(id_col, keep_ids)

    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    schema = PIECES_SCHEMA.format(id=f"`{id_col}`", id_type=id_type) + (", ids array<int>" if keep_ids else "")
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(pack, schema)


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
