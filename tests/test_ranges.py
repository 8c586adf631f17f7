"""Id ranges hold about equally many rows, however uneven the ids."""

import random
from collections import Counter

from auditlake.sources.ranges import id_ranges, range_predicates


def test_uneven_ids_are_cut_evenly(spark):
    rnd = random.Random(4)
    ids = [5] * 3000 + list(range(10 ** 12, 10 ** 12 + 4000)) + [rnd.randint(-10 ** 15, 10 ** 15) for _ in range(2000)] + [77] * 900
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    for parts in (1, 7, 64):
        ranges = id_ranges(df, "id", parts).orderBy("part").collect()
        assert [r["part"] for r in ranges] == list(range(1, len(ranges) + 1)) and len(ranges) <= parts
        assert ranges[0]["lower_id"] is None and ranges[-1]["upper_id"] is None
        assert all(a["upper_id"] == b["lower_id"] for a, b in zip(ranges, ranges[1:]))
        for r, condition in zip(ranges, range_predicates(id_ranges(df, "id", parts), "id"), strict=True):
            inside = [i for i in ids if (r["lower_id"] is None or i >= r["lower_id"]) and (r["upper_id"] is None or i < r["upper_id"])]
            assert 0 < len(inside) == r["rows"] == df.filter(condition).count()
            assert len(inside) - max(Counter(inside).values()) <= 1.1 * len(ids) / parts
    assert id_ranges(df.limit(0), "id", 5).count() == 0
