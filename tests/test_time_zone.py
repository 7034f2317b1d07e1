"""Dates are taken in UTC whatever the session time zone."""

from datetime import datetime, timezone

from litterlens.operators import dashboard, display, maps
from litterlens.sources.tables import Tables

AS_OF = datetime(2025, 9, 28, 12, tzinfo=timezone.utc)


def test_results_do_not_depend_on_session_zone(spark, tiny_dir):
    images = Tables(spark, tiny_dir).images()
    builds = [lambda: dashboard.daily_timeline(images),
              lambda: dashboard.daily_label_trend(images),
              lambda: dashboard.today_count(images, AS_OF),
              lambda: dashboard.week_activity(images, AS_OF),
              lambda: display.format_dates(images).drop("id"),
              lambda: maps.map_markers(images, AS_OF, "all", "week").select("id", "date", "rank")]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        want = [sorted(map(tuple, b().collect()), key=repr) for b in builds]
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        got = [sorted(map(tuple, b().collect()), key=repr) for b in builds]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == want
