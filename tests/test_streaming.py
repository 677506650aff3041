"""Streaming jobs reach the batch answers, survive a restart, and honour the watermark."""

from __future__ import annotations

import datetime
import random
import time

from pyspark.sql import functions as F

from emberline.plans import purchases, ratings, weather, words
from emberline.sources.tables import RATINGS_SCHEMA
from emberline.streaming import jobs, runner
from emberline.streaming.runner import run_changelog_to_end
from tests.oracle import assert_same, duck


def test_running_aggregates_equal_batch_results(spark, data_root):
    data = f"{data_root}/sf0.001"
    pairs = [
        (jobs.streaming_rating_histogram_job, ratings.rating_histogram_job),
        (jobs.streaming_word_count_job, words.word_count_job),
        (jobs.streaming_customer_spend_job, purchases.customer_spend_job),
        (jobs.streaming_station_extremes_job, weather.station_temperature_range_job),
        (jobs.streaming_popular_movies_job, ratings.popular_movies_lookup_job),
    ]
    for streaming_job, batch_job in pairs:
        assert_same(streaming_job(spark, data), batch_job(spark, data))


def test_dedup_and_daily_counts(spark, data_root):
    data = f"{data_root}/odd"
    con = duck(data)
    assert_same(jobs.streaming_ratings_dedup_job(spark, data), con.execute(jobs.STREAMING_RATINGS_DEDUP_SQL).fetchall())
    assert_same(jobs.streaming_daily_movie_counts_job(spark, data), con.execute(jobs.STREAMING_DAILY_MOVIE_COUNTS_SQL).fetchall())


def _write_batches(spark, folder, batches):
    # Made-up rating events for the test, one file per batch, in arrival order.
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, RATINGS_SCHEMA).coalesce(1).write.parquet(f"{folder}/part={i:03d}")
        time.sleep(1.1)  # the file source takes files in modification-time order


def _ts(hours: float) -> datetime.datetime:
    return datetime.datetime(2021, 5, 1, tzinfo=datetime.timezone.utc) + datetime.timedelta(hours=hours)


def test_ingest_resumes_without_loss_or_duplicates(spark, tmp_path):
    batches = [[(u, m, 3, _ts(u)) for m in range(3)] for u in range(6)]
    batches[2].append(batches[2][0])  # a re-sent copy must stay a copy
    source = str(tmp_path / "source")
    _write_batches(spark, source, batches)
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")

    def stream():
        return spark.readStream.schema(RATINGS_SCHEMA).option("maxFilesPerTrigger", "1").parquet(f"{source}/*")

    first = jobs.ingest_stream(spark, stream(), table, ckpt, available_now=False, processing_time="0 seconds")
    deadline = time.time() + 60
    while time.time() < deadline and not (first.lastProgress and first.lastProgress["batchId"] >= 1):
        time.sleep(0.1)
    first.stop()
    partial = spark.read.parquet(table).count()
    assert partial < sum(len(b) for b in batches)
    jobs.ingest_stream(spark, stream(), table, ckpt).awaitTermination()
    expected = [r for b in batches for r in b]
    assert_same(spark.read.parquet(table), expected)


def test_watermarked_counts_drop_rows_beyond_the_delay(spark, tmp_path):
    """The second file moves the watermark, which holds from the next micro-batch on."""
    batches = [
        [(1, 7, 4, _ts(0.1)), (1, 7, 4, _ts(0.2))],
        [(2, 7, 4, _ts(5.0))],
        [(2, 8, 4, _ts(5.1))],
        [(3, 7, 4, _ts(4.5)), (4, 7, 4, _ts(0.5)), (4, 9, 4, _ts(0.5))],
    ]
    source = str(tmp_path / "source")
    _write_batches(spark, source, batches)
    stream = spark.readStream.schema(RATINGS_SCHEMA).option("maxFilesPerTrigger", "1").parquet(f"{source}/*")
    result = run_changelog_to_end(
        jobs.hourly_movie_counts_watermarked(stream),
        ["window_start", "window_end", "movie_id"],
        str(tmp_path / "out"),
        str(tmp_path / "ckpt"),
    )
    got = {(r.hour, r.movie_id): r.n for r in result.select(F.hour("window_start").alias("hour"), "movie_id", "n").collect()}
    first = (_ts(0).astimezone().hour, 7)
    assert got.pop(first) == 2 and sorted(got.values()) == [1, 1, 1] and 9 not in {movie for _, movie in got}


def test_closed_hours_are_written_once(spark, tmp_path, monkeypatch):
    source = tmp_path / "ratings"
    _write_batches(spark, source, [[(1, 7, 5, _ts(0)), (2, 7, 5, _ts(0.9))], [(3, 7, 5, _ts(0.95)), (4, 8, 5, _ts(5))], [(5, 8, 5, _ts(5.5))]])
    monkeypatch.setattr(jobs, "_dirs", lambda *_: (str(tmp_path / "out"), str(tmp_path / "ckpt")))
    stream = spark.readStream.schema(RATINGS_SCHEMA).option("maxFilesPerTrigger", "1").parquet(f"{source}/*")
    got = jobs.hourly_counts_to_end(stream)
    assert sorted((r.movie_id, r.n) for r in got.collect()) == [(7, 3), (8, 2)]
    assert [r.n for r in spark.read.parquet(str(tmp_path / "out")).collect()] == [3]


def test_many_micro_batches_reach_the_batch_answer(spark, tmp_path):
    data_dir = tmp_path / "tables"
    rows = [(u, m, (u + m) % 6 if (u + m) % 7 else None, _ts(u + m / 10)) for u in range(12) for m in range(5)]
    for i in range(4):
        part = rows[i::4]
        spark.createDataFrame(part, RATINGS_SCHEMA).coalesce(1).write.mode("append").parquet(str(data_dir / "ratings.parquet"))
    result = jobs.streaming_rating_histogram_job(spark, str(data_dir), max_files_per_trigger=1)
    assert_same(result, ratings.rating_histogram(spark.read.parquet(str(data_dir / "ratings.parquet"))))


def test_jobs_continue_from_their_state(spark, tmp_path):
    data_dir, table = str(tmp_path / "tables"), str(tmp_path / "tables" / "ratings.parquet")
    rows = [(u, m, (u + m) % 6, _ts(u + m / 10)) for u in range(12) for m in range(5)]
    for part in (rows[:40], rows[20:]):  # a third of the rows comes again after the restart
        spark.createDataFrame(part, RATINGS_SCHEMA).coalesce(1).write.mode("append").parquet(table)
        totals = jobs.streaming_rating_histogram_job(spark, data_dir, state_dir=str(tmp_path / "totals"))
        events = jobs.streaming_ratings_dedup_job(spark, data_dir, state_dir=str(tmp_path / "events"))
        assert_same(totals, ratings.rating_histogram(spark.read.parquet(table)))
        assert_same(events, spark.read.parquet(table).distinct())


def test_current_ratings_whatever_the_order(spark, tmp_path, monkeypatch):
    """Late, repeated and reordered events, in several cuts with stops between, end the same.
    Batches that a snapshot holds are not read again."""
    monkeypatch.setattr(runner, "SNAPSHOT_BATCHES", 2)
    rng = random.Random(2)  # made-up events; users change their minds within hours
    rows = [(u, m, rng.choice([None, 0, 1, 2, 3, 4, 5]), _ts(rng.randrange(9))) for u in range(6) for m in range(4) for _ in range(9)]
    want = {}
    for user, movie, rating, at in rows:
        if rating is not None:
            want[user, movie] = max(want.get((user, movie), (at, rating)), (at, rating))
    expected = [(user, movie, rating, at) for (user, movie), (at, rating) in want.items()]
    for trial in range(2):
        rng.shuffle(rows)
        data_dir, state = str(tmp_path / f"tables{trial}"), str(tmp_path / f"state{trial}")
        sent = rows + rows[:40]
        for begin in range(0, len(sent), 64):
            part = spark.createDataFrame(sent[begin : begin + 64], RATINGS_SCHEMA)
            part.repartition(2).write.mode("append").parquet(f"{data_dir}/ratings.parquet")
            current = jobs.streaming_current_ratings_job(spark, data_dir, max_files_per_trigger=1, state_dir=state)
        assert_same(current, expected)
        read = {path.split("/attempt=")[0].rpartition("/")[2] for path in current.inputFiles()}
        snapshots = {int(name[5:]) for name in read if name.startswith("upto=")}
        batches = {int(name[6:]) for name in read if name.startswith("batch=")}
        assert len(snapshots) == 1 and min(snapshots) > 2 and all(b > min(snapshots) for b in batches)


def test_current_ratings_of_a_table(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data = f"{data_root}/{folder}"
        assert_same(jobs.streaming_current_ratings_job(spark, data), duck(data).execute(jobs.STREAMING_CURRENT_RATINGS_SQL).fetchall())


def test_streams_without_rows(spark, tmp_path):
    spark.createDataFrame([], RATINGS_SCHEMA).write.parquet(str(tmp_path / "ratings.parquet"))
    for job in (jobs.streaming_current_ratings_job, jobs.streaming_ratings_dedup_job, jobs.streaming_rating_histogram_job):
        assert job(spark, str(tmp_path)).collect() == []
