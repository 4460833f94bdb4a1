"""Search runs kept as stream state, against the batch landing after each arrival.
The responses are made up."""

from __future__ import annotations

import random

from hirelake.session import scratch_path
from hirelake.sources import responses as rs
from hirelake.streaming import jobs, search_runs

from .test_refresh_and_dump import captures


def test_late_pages_extend_their_run(spark):
    rng = random.Random(0)
    body = lambda i: '{"data":[%s]}' % ",".join(f'{{"job_id":"{i}-{k}"}}' for k in range(rng.choice([0, 1, 1, 2])))
    arrivals = [("q", 1, 200, 1, '{"data":[{"job_id":"a","job_id":"b"}]}'), ("q", 3, 200, 1, '{"data":[{"job_id":"waits"}]}')], \
               [("q", 2, 429, 2, ""), ("r", 1, 500, 2, "x")], \
               [("q", 2, 200, 0, '{"data":[{"job_id":"late"}]}'), ("q", 1, 200, 0, '{"data":[{"job_id":"older"}]}')], \
               [(rng.choice("qrst"), rng.randrange(13), rng.choice([200, 200, 200, 500]), rng.choice([0, 1, 5, 1500]), body(i)) for i in range(120)]
    source, landing, checkpoint = (scratch_path(spark, n) for n in ("source", "landing", "checkpoint"))
    setting = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    seen, kept = None, [0]
    for rows in arrivals:
        new = captures(spark, *rows)
        new.write.mode("append").parquet(source)
        seen = new if seen is None else seen.unionByName(new)
        jobs.run(search_runs.responses_stream(spark.readStream.schema(new.schema).parquet(source), landing, checkpoint))
        expected = sorted(map(str, rs.ingest_responses(seen).collect()))
        assert sorted(map(str, search_runs.read_stream_landing(spark, landing).collect())) == expected
        kept.append(search_runs.EpochTable(spark, landing).rows(search_runs.KEPT).count())
    assert len(expected) > 10 and spark.conf.get("spark.sql.streaming.stateStore.providerClass") == setting
    # The third arrival closed a gap: only the page it brought and the one behind it were added.
    assert kept[:4] == [0, 1, 1, 3]
