import datetime as dt
import os


def _requests(spark, n, start=0):
    rows = []
    for i in range(start, start + n):
        args = ["--gap", str(i / 10)] if i % 5 else ["--gap"]
        recv = dt.datetime(2026, 1, 1, 12, 0, 0)
        sub = None if i % 7 == 0 else (recv - dt.timedelta(hours=2) if i % 3 == 0 else recv - dt.timedelta(seconds=2))
        rows.append((i, recv, sub, args))
    return spark.createDataFrame(rows, "request_id long, received_at timestamp, submitted_at timestamp, args array<string>")


def _same(a, b):
    from tests.oracle import normalized

    cols = a.columns
    assert normalized(a.collect()) == normalized(b.select(*cols).collect())


def test_changed_files_change_the_stage(spark, scratch):
    from matspark.session import input_tag

    table = scratch + "/tables/requests.parquet"
    tag = lambda: input_tag(spark, scratch + "/tables", ("requests", "species"))
    tags = [tag()]
    for start in (0, 10):
        _requests(spark, 10, start).write.mode("append").parquet(table)
        tags += [tag()]
    assert len(set(tags)) == 3 and tag() == tags[-1]
