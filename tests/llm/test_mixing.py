from collections import Counter
from itertools import islice

import pytest
from pyspark.sql import functions as F

from voltmart.llm.mixing import Timetable, in_mixed_order, scheduled

WEIGHTS = [
    {"a": 5.0, "b": 2.5, "c": 1.0, "d": 0.01},
    {"half": 0.5} | {f"s{k}": 0.5 / 19 for k in range(19)},
    {f"s{k}": (k + 1) ** 0.5 for k in range(150)},
    {f"s{k}": 0.6**k for k in range(25)},
]


@pytest.mark.parametrize("length", [97, 4096])
@pytest.mark.parametrize("weights", WEIGHTS)
def test_every_source_stays_within_one_block_of_its_target(weights, length):
    total, seen = sum(weights.values()), Counter()
    table = Timetable(weights, dict.fromkeys(weights, 4 * 10**9), 4, length)
    order = (row for frame in range(table.frames) for row in table.order(frame))
    for slot, (source, unit, at) in enumerate(islice(order, 50_000)):
        assert at == slot < table.target_slots and unit == seen[source]
        seen[source] += 1
        if slot < 2_000 or slot % 500 == 0:
            # In blocks of four units.
            assert all(abs(seen[s] - (slot + 1) * w / total) / 4 < 1 for s, w in weights.items())


def test_frames_far_into_a_large_corpus_keep_the_target_too():
    weights = WEIGHTS[2]
    table, total = Timetable(weights, dict.fromkeys(weights, 4 * 10**9), 4), sum(weights.values())
    for frame in (10**5, 10**5 + 1):
        for source, unit, slot in table.order(frame):
            assert abs(unit - slot * weights[source] / total) / 4 < 1


def test_short_and_unweighted_sources_lose_no_unit():
    table = Timetable({"a": 3.0, "b": 1.0}, {"a": 12, "b": 203, "c": 8, "d": 1}, 4, 7)
    found = [row for frame in range(table.frames) for row in table.order(frame)]
    assert sorted(row[:2] for row in found) == [(s, n) for s, units in (("a", 3), ("b", 51), ("c", 2), ("d", 1)) for n in range(units)]
    slots = [slot for _, _, slot in found]
    assert slots == sorted(set(slots)) and {s for s, _, _ in found[-3:]} == {"c", "d"}
    on_target = [s for s, _, slot in found if slot < table.target_slots]
    assert len(on_target) == table.target_slots and Counter(on_target)["a"] == 3


def test_documents_follow_the_weights_and_all_stay(spark):
    source = F.when(F.col("id") % 10 < 7, "big").when(F.col("id") % 10 < 9, "small")
    docs = spark.range(3_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), source.alias("source"), F.lit("x").alias("slot"))
    placed = scheduled(docs, {"big": 1.0, "small": 1.0, "": 0.5}, block_docs=4).orderBy("slot", "place").collect()
    assert sorted(r.doc_id for r in placed) == list(range(3_000))
    mix = Counter(r.source for r in placed if r.on_target)
    total = sum(mix.values())
    assert abs(mix["big"] / total - 0.4) < 0.02 and abs(mix[None] / total - 0.2) < 0.02
    ordered = in_mixed_order(docs)
    assert ordered.columns == docs.columns and ordered.where("slot = 'x'").count() == 3_000
    assert in_mixed_order(docs.limit(0)).count() == 0
    repeated = docs.limit(5).union(docs.limit(5)).withColumn("doc_id", F.lit(None).cast("long"))
    assert scheduled(repeated).count() == 10
