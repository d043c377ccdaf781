import zlib

from matspark.llm.sharding import balanced_shards


def placed(spark, rows, **options):
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, size int")
    return balanced_shards(docs, **options).collect()


def gapless(found):
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    return all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_sizes_are_near_equal_with_a_common_text(spark):
    rows = [(i, "common text " * 20 if i % 3 == 0 else f"text {i} " * (i % 60)) for i in range(6000)]
    found = placed(spark, rows, shards=8)
    assert len(found) == 6000 and gapless(found)
    sizes = [sum(r.size for r in found if r.shard == s) for s in range(8)]
    assert max(sizes) - min(sizes) < 0.01 * sum(sizes) / 8
    assert all(r.size == len(t.encode()) + 8 and r.text_crc32 == zlib.crc32(t.encode()) for r in found for t in [rows[r.doc_id][1]])


def test_equal_texts_stay_together(spark):
    found = placed(spark, [(i, f"copies of text {i // 3}") for i in range(3000)], shards=5)
    shards = {}
    for r in found:
        shards.setdefault(r.doc_id // 3, set()).add(r.shard)
    assert {len(s) for s in shards.values()} == {1}


def test_only_texts_too_large_for_a_shard_are_split(spark):
    """Groups of all sizes, one of them larger than a shard, and many missing texts."""
    rows = [(i, None if i % 3 == 0 else "large group " * 30 if i % 3 == 1 else f"group {i % 40} " * (i % 40)) for i in range(6000)]
    found = placed(spark, rows, shards=6, rows_per_task=100)
    assert gapless(found)
    groups = {}
    for r in found:
        groups.setdefault(rows[r.doc_id][1], []).append(r)
    fits = sum(r.size for r in found) / 6
    for text, members in groups.items():
        assert (len({r.shard for r in members}) == 1) == (sum(r.size for r in members) <= fits), text
    sizes = [sum(r.size for r in found if r.shard == s) for s in range(6)]
    assert max(sizes) - min(sizes) < 0.05 * fits


def test_odd_rows(spark):
    found = placed(spark, [(1, None), (1, None), (None, ""), (2, "é" * 500_000), (None, None)], shards=3)
    assert sorted(r.size for r in found) == [8, 8, 8, 8, 1_000_008] and gapless(found)
    assert placed(spark, []) == []
