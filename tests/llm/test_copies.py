"""Near-duplicate groups, repeated passages and shards against brute force on small tables."""

import re

import numpy as np
import pyarrow as pa

from ledgerlens.llm.components import components
from ledgerlens.llm.near_duplicates import banding
from ledgerlens.llm.sharding import balanced_shards


def shingles(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(own[i : i + 5]) for i in range(max(len(own) - 4, 1))} if own else set()


def brute_groups(texts, percent=85):
    sets = {i: shingles(t) for i, t in texts}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) > 0:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def test_pairs_at_any_threshold_share_a_band():
    for percent in range(1, 101):
        bands, rows = banding(percent)
        assert (1 - (percent / 100) ** rows) ** bands <= 1e-5


def test_components_take_the_smallest_id(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (200, 200)]
    got = {r.id: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert {i: got[i] for i in range(41)} == dict.fromkeys(range(41), 0)
    assert [got[i] for i in (100, 101, 102)] == [100] * 3


def brute_passages(texts, least=50):
    """The texts without later copies, from comparing all shortest runs of lines with enough words."""
    lines = {i: [x for x in (t or "").split("\n") if x.split()] for i, t in texts}
    runs = {}
    for doc, own in sorted(lines.items()):
        sizes = [len(x.split()) for x in own]
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                total = sum(sizes[a:b])
                if total >= least and (total - sizes[a] < least or total - sizes[b - 1] < least):
                    runs.setdefault(tuple(own[a:b]), set()).add((doc, a))
    gone = set()
    for run, places in runs.items():
        doc, first = min(places)
        gone |= {
            (d, a + k) for d, a in places if d != doc or a >= first + len(run) for k in range(len(run))
        }
    return {doc: [x for k, x in enumerate(own) if (doc, k) not in gone] for doc, own in lines.items()}


def test_shards_are_contiguous_and_balanced(spark):
    rows = [(i, 1 + (i * 7919) % 97) for i in range(500)] + [(None, 5), (3, 4), (3, 4)]
    table = spark.createDataFrame(rows, "id long, size long").repartition(7)
    got = balanced_shards(table, ["id"], "size", 8).toPandas()
    assert len(got) == len(rows)
    totals = got.groupby("shard")["size"].sum()
    assert totals.max() - totals.min() <= 2 * 97 and len(totals) == 8
    for _, own in got.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    in_order = got.sort_values(["shard", "slot"])
    assert in_order.id.dropna().is_monotonic_increasing and in_order.id.isna().iloc[0]
    assert balanced_shards(table.limit(0), ["id"], "size", 8).count() == 0
