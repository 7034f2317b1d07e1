"""Seeded redraw of upload times, for demonstration data sets.

Each row's new time is drawn from hashes of (id, seed), so the result is the
same on every run and task retry and needs no shuffle: a narrow projection.
Day offsets 0-9, 10-19 and 20-29 before ``as_of``'s date have weights 3, 2
and 1; the hour is uniform in 6..22 and minute and second in 0..59.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Day-offset weights: 3 for offsets 0-9, 2 for 10-19, 1 for 20-29 (60 slots).
RECENT_WEIGHT, MIDDLE_WEIGHT, OLD_WEIGHT = 3, 2, 1
FIRST_HOUR, LAST_HOUR = 6, 22


def _draw(seed: int, stream: int, modulus: int):
    return F.pmod(F.xxhash64(F.col("id"), F.lit(int(seed)), F.lit(stream)), F.lit(modulus))


def resample_timestamps(images: DataFrame, as_of: datetime, seed: int = 0) -> DataFrame:
    slots = 10 * (RECENT_WEIGHT + MIDDLE_WEIGHT + OLD_WEIGHT)
    slot = _draw(seed, 0, slots)
    recent_end = 10 * RECENT_WEIGHT
    middle_end = recent_end + 10 * MIDDLE_WEIGHT
    days_ago = (F.when(slot < recent_end, F.floor(slot / RECENT_WEIGHT))
                .when(slot < middle_end, 10 + F.floor((slot - recent_end) / MIDDLE_WEIGHT))
                .otherwise(20 + F.floor((slot - middle_end) / OLD_WEIGHT)))
    hour = F.lit(FIRST_HOUR) + _draw(seed, 1, LAST_HOUR - FIRST_HOUR + 1)
    minute = _draw(seed, 2, 60)
    second = _draw(seed, 3, 60)
    day0 = datetime.combine(as_of.astimezone(timezone.utc).date(), datetime.min.time(),
                            tzinfo=timezone.utc)
    epoch = (F.lit(int(day0.timestamp())) - days_ago * 86400 + hour * 3600 + minute * 60 + second)
    return images.select("id", F.timestamp_seconds(epoch.cast("long")).alias("upload_date"))
