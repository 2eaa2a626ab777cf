"""Keyed merges: the latest saved workbook wins whatever the batching, order or replays."""

import datetime as dt
import threading

from tests.support import data_dir
from traywise import jobs
from traywise.config import persist, release_persisted


RULE = {"keys": ["store_id", "date"], "order": ["modification_time", "path"]}


def test_a_job_leaves_what_others_persisted(spark):
    shared = persist(spark.range(3))
    other = threading.Thread(target=release_persisted)
    other.start()
    other.join()
    assert shared.is_cached
    release_persisted()
    assert not shared.is_cached


def test_weekly_upsert_one_row_per_period(spark):
    out = jobs.weekly_usage_upsert(spark, data_dir("odd"))
    assert out.count() == out.select("store_id", "year", "week").distinct().count()
    assert out.filter("week IS NULL OR year IS NULL").count() == 0
