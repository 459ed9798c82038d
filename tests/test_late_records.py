"""Late records of a feed that is read in bulk, against a plain version."""

import datetime as dt
import json
import random

from postlens.session import new_work_dir
from postlens.sources.feed import FEED_SCHEMA, file_stream
from postlens.streaming import jobs, sinks
from tests import brute

at = lambda s: dt.datetime(2026, 11, 1) + dt.timedelta(seconds=s)
EPOCH = int(at(0).replace(tzinfo=dt.timezone.utc).timestamp())


def test_each_minute_has_its_own_watermark(spark):
    # Made-up posts: in every minute some come minutes after they were written.
    draw = random.Random(5)
    minutes = [[60 * m + draw.randint(0, 59) - draw.choice([0, 0, 60, 150, 400]) for _ in range(6)] for m in range(10, 90)]
    work = new_work_dir(spark, "late_records")
    offset = 0
    for part in (minutes[:37], minutes[37:]):
        rows = []
        for m, times in enumerate(part, 10 if part[0] is minutes[0] else 47):
            for s in times:
                rows.append((None, json.dumps({"timestamp_ms": f"{(EPOCH + s) * 1000}"}).encode(), "t", 0, offset, at(60 * m + 30), 0))
                offset += 1
        spark.createDataFrame(rows, FEED_SCHEMA).write.mode("append").parquet(f"{work}/feed")
        handler = jobs.judge_by_minute(f"{work}/judged", f"{work}/minutes")
        sinks.run_to_end(sinks.start_batches(file_stream(spark, f"{work}/feed", FEED_SCHEMA), handler, f"{work}/ckpt", trigger={"availableNow": True}))
    _, dropped = brute.replay_counts([[EPOCH + s for s in own] for own in minutes], 60, 60)
    utc = lambda t: int(t.replace(tzinfo=dt.timezone.utc).timestamp())
    late = jobs.late_records(spark, f"{work}/judged").collect()
    assert len(late) > 80
    assert sorted((utc(r.event_time), utc(r.watermark)) for r in late) == sorted((s, w) for _, s, _, w in dropped)
