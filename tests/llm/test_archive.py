import random

from matspark.llm.archive import LoserTree, archived, digest, merge_index, read_archives, url_key, write_archives
from matspark.llm.storage import new_folder


def test_loser_tree_merges_like_a_sort():
    rng = random.Random(5)
    for _ in range(300):
        runs = [sorted(rng.randrange(20) for _ in range(rng.randrange(6))) for _ in range(rng.randrange(9))]
        assert list(LoserTree(runs)) == sorted(x for r in runs for x in r)


def test_url_keys_group_hosts():
    assert url_key("http://www.Example.com:80/A?b=1#top") == "com,example)/a?b=1"
    assert url_key("https://blog.example.com") == "com,example,blog)/"
    assert url_key(None) == ")/"
    assert url_key("http://[broken") == "http://[broken"


def test_round_trip_of_odd_pages(spark):
    long = "ß" * 200_000
    rows = [(3, "http://a.org/1", "same"), (1, "http://b.org/\r\nX: y", "same"), (2, None, None), (5, "http://a.org/1", ""), (7, "u", long), (None, "u", "same"), (9, "u", "x\r\n\r\ny"), (1, "http://b.org/", "same")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, file string")
    found = archived(pages, "2024-01-01T00:00:00Z").collect()
    responses = {r.page_id: bytes(r.payload).decode() for r in found if r.record_type == "response"}
    assert responses == {1: "same", 2: "", 7: long, 9: "x\r\n\r\ny"}
    assert sorted((str(r.page_id), r.refers_to) for r in found if r.record_type == "revisit") == [("3", 1), ("5", 2), ("None", 1)]
    assert sorted((r.payload_bytes, r.payload_digest) for r in found) == sorted((len(p), digest(p)) for p in [(h or "").encode() for _, _, h in rows])
    order = [(url_key(r.url), str(r.page_id)) for r in sorted(found, key=lambda r: (r.index_part, r.index_line)) if r.page_id in (3, 5, 7, 9)]
    assert order == sorted(order)
    assert archived(pages.limit(0), "2024-01-01T00:00:00Z").count() == 0


def test_small_payloads_are_not_revisited(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    found = {r.page_id: r.refers_to for r in archived(pages, "2024-01-01T00:00:00Z", min_revisit_bytes=3).collect()}
    assert found == {1: None, 2: None, 3: None, 4: 3}


def test_one_archive_is_read_by_many_tasks(spark):
    pages = spark.range(400).selectExpr("id page_id", "concat('http://a.org/', id) url", "sha2(string(id), 512) html").coalesce(1)
    index = merge_index(write_archives(pages, new_folder(spark, "test"), "2024-01-01T00:00:00Z"))
    assert index.select("file").distinct().count() == 1
    found = read_archives(index, task_bytes=20_000)
    assert found.rdd.getNumPartitions() > 5
    assert {r.page_id: bytes(r.payload).decode() for r in found.collect()} == {r.page_id: r.html for r in pages.collect()}
