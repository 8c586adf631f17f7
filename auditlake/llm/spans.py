"""Marked stretches of a text: (kind, start, end, base), in code points with the end exclusive."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:bigint,end:bigint,base:boolean>>"


def as_spans(found: Sequence[tuple[str, int, int, bool]]) -> list[dict]:
    return [{"kind": kind, "start": start, "end": end, "base": base} for kind, start, end, base in found]


def clear_of(taken: Iterable[tuple[int, int]]) -> Callable[[int, int], bool]:
    """A test whether a stretch (start, end) overlaps none of the ``taken`` ones, which may overlap each other."""
    taken = sorted(taken)
    starts = [start for start, _ in taken]
    reach = list(accumulate((end for _, end in taken), max))

    def clear(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return not before or reach[before - 1] <= start

    return clear


def left_by(taken: Iterable[tuple[int, int]]) -> Callable[[int, int], Iterator[tuple[int, int]]]:
    """A function that gives the parts of a stretch (start, end) outside the ``taken`` ones, which may overlap each other."""
    taken = sorted(taken)
    starts = [start for start, _ in taken]
    reach = list(accumulate((end for _, end in taken), max))

    def left(start: int, end: int) -> Iterator[tuple[int, int]]:
        for i in range(bisect_right(reach, start), bisect_left(starts, end)):
            if start < starts[i]:
                yield start, starts[i]
            start = reach[i]
        if start < end:
            yield start, end

    return left


def joined(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined in the array's order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"),
                                                                 s["end"].cast("string"))), ",")


def digest_columns(spans: Column, kinds: Sequence[str]) -> dict[str, Column]:
    """Counts of the base kinds, a digest of the base spans, and all spans as text."""
    base = F.filter(spans, lambda s: s["base"])

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")

    return {f"n_{kind}": count(kind) for kind in kinds} | {
        "base_sha256": F.sha2(joined(base).cast("binary"), 256), "spans": joined(spans)}


def masked(text: str | None, spans: Sequence[tuple[str, int, int, bool]]) -> str | None:
    """``text`` with its spans replaced by their kinds in brackets; overlapping spans become one."""
    if text is None:
        return None
    out, at = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end, _ in spans):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:]
