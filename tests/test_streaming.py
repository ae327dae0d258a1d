"""Streaming jobs over small folders of arriving files, compared with batch results."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sitelens.operators import hashtags as ht
from sitelens.streaming import hashtags as sh
from sitelens.streaming import posts as spo
from sitelens.streaming.hashtags import POST_SCHEMA


def _ts(seconds):
    return dt.datetime(2024, 5, 14, 8, 0) + dt.timedelta(seconds=seconds)


# Made-up posts: a repeat, a redelivery (same id, later arrival), a post hours late, NULL text.
POSTS = [
    (1, _ts(5), _ts(6), 10, "en", "#a #a #b"),
    (2, _ts(40), _ts(41), 11, "en", "#a  #B"),
    (2, _ts(40), _ts(41), 11, "en", "#a  #B"),
    (3, _ts(130), _ts(131), 12, None, "#c x#y #"),
    (4, _ts(200), _ts(202), 13, "und", None),
    (1, _ts(5), _ts(300), 10, "en", "#a #a #b"),
    (5, _ts(20), _ts(3 * 3600), 14, "en", "#late"),
]


_STAMP = [1_000_000]


def _write_batches(spark, folder, batches):
    """One Parquet file per batch, with increasing modification times (arrival order)."""
    os.makedirs(folder, exist_ok=True)
    for rows in batches:
        _STAMP[0] += 10
        out = os.path.join(folder, f"b{_STAMP[0]}")
        spark.createDataFrame(rows, POST_SCHEMA).coalesce(1).write.parquet(out)
        for name in os.listdir(out):
            os.utime(os.path.join(out, name), (_STAMP[0], _STAMP[0]))


def _stage(spark, scratch, batches):
    folder = os.path.join(scratch, "inbox")
    _write_batches(spark, folder, batches)
    return folder


def _batch_counts(spark):
    posts = spark.createDataFrame(POSTS, POST_SCHEMA)
    return ht.window_tag_counts(ht.tags_only(posts, "created_at"), "created_at")


def _rows(df):
    return sorted(tuple(r) for r in df.select("window_start", "window_end", "tag", "count").collect())


def test_stream_equals_batch_with_restart(spark, scratch):
    batches = [POSTS[:3], POSTS[3:5], POSTS[5:]]
    folder = os.path.join(scratch, "inbox")
    sink, ck = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    _write_batches(spark, folder, batches[:1])
    stream = spark.readStream.schema(POST_SCHEMA).option("recursiveFileLookup", "true").parquet(folder)
    sh.run_window_counts(stream, sink, ck)
    _write_batches(spark, os.path.join(folder, "more"), batches[1:])
    stream = spark.readStream.schema(POST_SCHEMA).option("recursiveFileLookup", "true").parquet(folder)
    sh.run_window_counts(stream, sink, ck)
    assert _rows(sh.current_window_counts(spark, sink)) == _rows(_batch_counts(spark))


def test_trending_job_top_lists(spark, scratch):
    folder = _stage(spark, scratch, [POSTS[:3], POSTS[3:]])
    out = os.path.join(scratch, "trend")
    reports = []
    sh.trending_hashtags_job(spark, folder + "/*", out, out + "-ck", trigger=None, files_per_batch=1,
                             report=lambda end, rows: reports.append((end, len(rows))))
    got = sorted(tuple(r) for r in sh.trending_top_tags(spark, out).collect())
    want = sorted(tuple(r) for r in ht.rank_in_windows(_batch_counts(spark), 10).collect())
    assert got == want
    assert reports
    check_folders(spark, out, want)
    # A later post for windows that have lists already, then the same batch written once more.
    _write_batches(spark, folder, [[(77, _ts(1), _ts(500), 17, "en", "#a #zz")]])
    sh.trending_hashtags_job(spark, folder + "/*", out, out + "-ck", trigger=None)
    want = [tuple(r) for r in sh.trending_top_tags(spark, out).collect()]
    assert any(r[3] == "#zz" for r in want)
    check_folders(spark, out, want)
    writer = sh.TrendingWriter(f"{out}/counts", f"{out}/top")
    writer(writer.log.current(spark).drop("window_end_ms"), 99)
    check_folders(spark, out, want)


def check_folders(spark, out, want):
    """Each window's folder holds its current list and nothing else, best first."""
    lists = {}
    for r in sorted(want, key=lambda r: (r[1], r[2])):
        lists.setdefault(int(r[1].timestamp() * 1000), []).append(f"({r[4]},{r[3]})")
    folders = {int(d.partition("=")[2]) for d in os.listdir(os.path.join(out, "top"))}
    assert folders == set(lists)
    for end, lines in lists.items():
        assert [r.value for r in spark.read.text(f"{out}/top/window_end_ms={end}").collect()] == lines


def test_dedupe_keeps_first_arrival(spark, scratch):
    folder = _stage(spark, scratch, [POSTS[:4], POSTS[4:]])
    sink = os.path.join(scratch, "dedup")
    spo.run_dedupe(sh.read_post_stream(spark, folder + "/*"), sink, sink + "-ck")
    rows = {r["post_id"]: r["received_at"] for r in spo.deduplicated_posts(spark, sink).collect()}
    assert rows == {1: _ts(6), 2: _ts(41), 3: _ts(131), 4: _ts(202), 5: _ts(3 * 3600)}


def test_very_late_posts_still_count(spark, scratch):
    late = (6, _ts(-13 * 3600), _ts(400), 15, "en", "#late")
    folder = _stage(spark, scratch, [POSTS[:3], POSTS[3:5], [late]])
    sink = os.path.join(scratch, "late")
    sh.run_window_counts(sh.read_post_stream(spark, folder + "/*"), sink, sink + "-ck")
    assert sh.current_window_counts(spark, sink).where("tag = '#late'").count() == 4


def test_sinks_without_rows_are_empty(spark, scratch):
    folder = _stage(spark, scratch, [POSTS[4:5]])
    sink = os.path.join(scratch, "none")
    sh.run_window_counts(sh.read_post_stream(spark, folder + "/*"), sink, sink + "-ck")
    assert sh.current_window_counts(spark, sink).collect() == []


def test_dedupe_forgets_nothing(spark, scratch):
    """A copy that arrives 40 hours later is dropped; a file three hours out of order is not."""
    copy = (1, _ts(5), _ts(40 * 3600), 10, "en", "#a #a #b")
    early = (7, _ts(-3 * 3600), _ts(-3 * 3600), 16, "en", "#early")
    folder = _stage(spark, scratch, [POSTS[:4], POSTS[4:], [early], [copy]])
    sink = os.path.join(scratch, "dedup-late")
    spo.run_dedupe(sh.read_post_stream(spark, folder + "/*"), sink, sink + "-ck")
    rows = [(r["post_id"], r["received_at"]) for r in spo.deduplicated_posts(spark, sink).collect()]
    assert sorted(rows) == [(1, _ts(6)), (2, _ts(41)), (3, _ts(131)), (4, _ts(202)), (5, _ts(3 * 3600)),
                            (7, _ts(-3 * 3600))]


def test_watermarked_drops_late_posts(spark, scratch):
    # Rows are filtered against the watermark of the batch before the previous one, so the
    # late post comes two batches after the posts that move the watermark past it.
    folder = _stage(spark, scratch, [POSTS[:5], POSTS[5:6], POSTS[6:]])
    sink = os.path.join(scratch, "append")
    sh.run_watermarked_counts(sh.read_post_stream(spark, folder + "/*"), sink, sink + "-ck", delay="1 minute")
    emitted = sh.emitted_watermarked_counts(spark, sink)
    assert emitted.where(F.col("tag") == "#late").count() == 0
    assert emitted.where(F.col("tag") == "#a").count() > 0
    assert emitted.groupBy("window_start", "tag").count().where("count > 1").count() == 0


def test_reading_first_arrivals_keeps_the_posts_of_a_batch_apart(spark, scratch):
    # Made-up post. A join dealt out by batch would put all posts of a batch into one task.
    log = spo.FirstArrivalLog(os.path.join(scratch, "arrivals"))
    post = "1L post_id, now() created_at, now() received_at, 2L author_id, 'en' lang, 'made up' text"
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        log(spark.sql(f"SELECT {post}"), 0)
        read = log.read(spark)
        assert "SortMergeJoin" not in read._jdf.queryExecution().executedPlan().toString()
        assert read.count() == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
