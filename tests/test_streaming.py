import os
import tempfile

from pyspark.sql import functions as F

from taxiflow.operators import cleaning, demand
from taxiflow.plans import inputs
from taxiflow.streaming import trips as st


def test_stream_resumes_without_double_counting(spark, sf_small):
    work = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(work, "in")
    raw = inputs.trips(spark, sf_small)
    zones = inputs.zones(spark, sf_small)
    parts = raw.randomSplit([0.4, 0.3, 0.3], seed=3)
    for i, p in enumerate(parts[:2]):
        p.coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
    sink, ckpt = os.path.join(work, "demand"), os.path.join(work, "ckpt")
    glob = os.path.join(src, "part*")

    def run():
        q = st.start_zone_demand(st.trip_stream(spark, glob, files_per_batch=1), zones, sink, ckpt)
        q.awaitTermination()

    run()
    parts[2].coalesce(1).write.parquet(os.path.join(src, "part2"))
    run()
    run()  # nothing new: nothing may be added
    got = {(r.hour, r.PULocationID): r.demand for r in st.read_zone_demand(spark, sink).collect()}
    want = {(r.hour, r.PULocationID): r.demand
            for r in demand.zone_demand(cleaning.clean_processed(raw, zones)).collect()}
    assert got == want


def test_stream_cleaning_quarantines_failures(spark, sf_small):
    work = tempfile.mkdtemp(prefix="stream-test-")
    zones = inputs.zones(spark, sf_small)
    stream = st.trip_stream(spark, os.path.join(sf_small, "trip_records.parquet"))
    q = st.start_trip_cleaning(stream, zones, os.path.join(work, "ok"), os.path.join(work, "bad"), os.path.join(work, "ck"))
    q.awaitTermination()
    ok = st.read_sink(spark, os.path.join(work, "ok"))
    bad = st.read_sink(spark, os.path.join(work, "bad"))
    total = inputs.trips(spark, sf_small).count()
    assert ok.count() + bad.count() == total
    assert ok.count() == cleaning.clean_trips(inputs.trips(spark, sf_small), zones).count()
    assert bad.where(F.col("failed_rule").isNull()).count() == 0


def test_stream_cleaning_resumes_and_writes_each_row_once(spark, sf_small):
    work = tempfile.mkdtemp(prefix="stream-test-")
    first, second = inputs.trips(spark, sf_small).randomSplit([0.5, 0.5], seed=4)
    sinks = [os.path.join(work, name) for name in ("ok", "bad", "ck")]
    for name, part in (("part0", first), ("part1", second)):
        part.coalesce(1).write.parquet(os.path.join(work, "in", name))
        st.start_trip_cleaning(st.trip_stream(spark, os.path.join(work, "in", "part*")), inputs.zones(spark, sf_small),
                               *sinks).awaitTermination()
    want = cleaning.clean_trips(inputs.trips(spark, sf_small), inputs.zones(spark, sf_small)).select("id")
    got = st.read_sink(spark, sinks[0]).select("id")
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_streams_without_zones_keep_no_trip(spark, sf_small):
    work = tempfile.mkdtemp(prefix="stream-test-")
    none = inputs.zones(spark, sf_small).where("false")
    source = os.path.join(sf_small, "trip_records.parquet")
    path = lambda name: os.path.join(work, name)
    st.start_trip_cleaning(st.trip_stream(spark, source), none, path("ok"), path("bad"), path("ck")).awaitTermination()
    assert st.read_sink(spark, path("ok")).isEmpty()
    bad = st.read_sink(spark, path("bad"))
    assert bad.count() == inputs.trips(spark, sf_small).count() and not bad.where("failed_rule = 'pickup_zone'").isEmpty()
    st.start_zone_demand(st.trip_stream(spark, source), none, path("demand"), path("ck2")).awaitTermination()
    assert st.read_zone_demand(spark, path("demand")).isEmpty()
