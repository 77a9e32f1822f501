import datetime as dt
import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from fitloom.sources.tables import read_table

SCHEMA = "delivery_id bigint, received_at timestamp, verdict_id bigint, msg_id bigint, verdict_at timestamp, verdict int"


def expected(rows):
    first = {}
    for d, received, v, m, judged, _ in sorted(rows, key=lambda r: (r[1], r[0])):
        first.setdefault(v, (m, judged, v, received))
    all_, late, seen = Counter(), Counter(), {}
    for m, judged, v, received in first.values():
        all_[received.date()] += 1
        late[received.date()] += any(other > (judged, v) for other in seen.get(m, []))
        seen.setdefault(m, []).append((judged, v))
    return sorted((d, n, late[d]) for d, n in all_.items())


def test_utc_dates_do_not_follow_the_session(spark, sf0001):
    from fitloom.plans import inbox_jobs, mail_jobs

    queries = [mail_jobs.late_rows_by_day, inbox_jobs.hit_rate_by_mailbox_day, inbox_jobs.score_drift_by_day,
               inbox_jobs.feature_drift_by_month, inbox_jobs.approx_distinct_mailboxes]
    results = {"UTC": [], "America/New_York": []}
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in results:
            spark.conf.set("spark.sql.session.timeZone", zone)
            for frame in (query(spark, sf0001) for query in queries):
                (day,) = [name for name, kind in frame.dtypes if kind == "date"]
                results[zone].append(sorted((str(r[0]), r[1]) for r in frame.groupBy(day).count().collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results["UTC"] == results["America/New_York"]
