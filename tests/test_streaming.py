"""Streaming jobs resume after a stop without losing or repeating rows."""

import tempfile

import pytest
from pyspark.sql import functions as F

from fareflow.operators.baseline import fit_fare_baseline, label_with_medians
from fareflow.operators.clean import clean_trips
from fareflow.operators.demand import bucket_counts
from fareflow.plans import tables
from fareflow.schema import TRIP_COLUMNS
from fareflow.streaming import trips as st
from fareflow.streaming.upsert import committed_attempts


@pytest.fixture(scope="module")
def arriving(spark, small_dir):
    """The current-layout trips cut into two files; the second holds the earlier half."""
    raw = spark.read.parquet(tables.table_path(small_dir, "hv_trips"))
    median = raw.select(F.percentile_approx(F.unix_seconds(F.col("request_datetime")
                                                           .cast("timestamp")), 0.5)).first()[0]
    late = raw.filter(F.unix_seconds(F.col("request_datetime").cast("timestamp")) < median)
    early = raw.filter(F.unix_seconds(F.col("request_datetime").cast("timestamp")) >= median)
    root = tempfile.mkdtemp(prefix="fareflow-arrivals-")
    staged = f"{root}/staged"
    early.coalesce(1).write.parquet(f"{staged}/first")
    late.coalesce(1).write.parquet(f"{staged}/second")
    return root, staged


def _file(spark, folder):
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = fs_path.getFileSystem(spark._jsc.hadoopConfiguration())
    parts = [s.getPath() for s in fs.listStatus(fs_path)
             if s.getPath().getName().endswith(".parquet")]
    return parts[0], fs


def _arrive(spark, staged_part, inbox, name):
    path, fs = _file(spark, staged_part)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        fs, path, fs, spark._jvm.org.apache.hadoop.fs.Path(f"{inbox}/{name}.parquet"), False,
        spark._jsc.hadoopConfiguration())


def test_ingest_resumes_without_loss_or_repeats(spark, small_dir, arriving):
    root, staged = arriving
    inbox, table, progress = f"{root}/inbox_a", f"{root}/ingest", f"{root}/ingest_progress"
    _arrive(spark, f"{staged}/first", inbox, "hv_trips_1")
    first = st.ingest(spark, inbox, table, progress, "hv_trips*.parquet").count()
    _arrive(spark, f"{staged}/second", inbox, "hv_trips_2")
    st.ingest(spark, inbox, table, progress, "hv_trips*.parquet")
    final = st.ingest(spark, inbox, table, progress, "hv_trips*.parquet")   # nothing new
    expected = tables.trips(spark, small_dir, ("hv_trips",))
    assert 0 < first < final.count()
    assert final.columns == TRIP_COLUMNS
    assert final.exceptAll(expected).count() == 0 and expected.exceptAll(final).count() == 0


def test_bucket_counts_absorb_late_rows(spark, small_dir, arriving):
    root, staged = arriving
    inbox, table, progress = f"{root}/inbox_b", f"{root}/buckets", f"{root}/bucket_progress"
    _arrive(spark, f"{staged}/first", inbox, "hv_trips_1")
    st.maintain_bucket_demand(spark, inbox, table, progress, "hv_trips*.parquet")
    _arrive(spark, f"{staged}/second", inbox, "hv_trips_2")
    got = st.maintain_bucket_demand(spark, inbox, table, progress, "hv_trips*.parquet")
    want = bucket_counts(clean_trips(tables.trips(spark, small_dir, ("hv_trips",))))
    cols = ["PULocationID", "time_bucket", "trips_in_window"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0


def test_replayed_batch_is_written_once(spark):
    from fareflow.streaming.upsert import batch_writer, committed_attempts, read_current
    table = f"{tempfile.mkdtemp(prefix='fareflow-upsert-')}/table"
    write = batch_writer(table)
    first = spark.createDataFrame([(1, 5), (2, 7)], "k int, v int")
    write(first, 0)
    write(first, 0)                                   # replay after a restart
    write(spark.createDataFrame([(1, 6)], "k int, v int"), 1)
    assert len(committed_attempts(spark, table)) == 2
    current = {r.k: r.v for r in read_current(spark, table, ["k"], ["v"]).collect()}
    assert current == {1: 6, 2: 7}


def test_surge_monitor_absorbs_late_trips_after_a_stop(spark, small_dir, arriving):
    root, staged = arriving
    inbox, table, progress, medians = (f"{root}/{n}" for n in ("inbox_c", "surge", "surge_progress", "medians"))
    fit_fare_baseline(tables.cleaned(spark, small_dir)).write.parquet(medians)
    _arrive(spark, f"{staged}/first", inbox, "hv_trips_1")
    first = st.monitor_surge(spark, inbox, medians, table, progress, "hv_trips*.parquet")
    seen = first.agg(F.sum("labelled_trips")).first()[0]
    _arrive(spark, f"{staged}/second", inbox, "hv_trips_2")
    got = st.monitor_surge(spark, inbox, medians, table, progress, "hv_trips*.parquet")
    trips = tables.cleaned(spark, small_dir, ("hv_trips",))
    labelled = label_with_medians(trips, spark.read.parquet(medians)).where("is_surge is not null")
    want = labelled.groupBy("PULocationID", F.floor(F.unix_seconds("request_datetime") / 900).alias("b")).agg(
        F.count("*"), F.sum("is_surge"), F.round(F.avg("surge_multiplier"), 9))
    assert 0 < seen < labelled.count()
    assert sorted(map(tuple, want.collect())) == sorted(map(tuple, got.select(
        "PULocationID", "time_bucket", "labelled_trips", "surge_trips", F.round("mean_multiplier", 9)).collect()))


def test_ingest_refuses_files_that_lack_a_column(spark, arriving):
    root, staged = arriving
    inbox, table, progress = f"{root}/inbox_d", f"{root}/refusing", f"{root}/refusing_progress"
    spark.read.parquet(f"{staged}/first").drop("tips").coalesce(1).write.parquet(f"{staged}/short")
    _arrive(spark, f"{staged}/second", inbox, "hv_trips_1")
    first = st.ingest(spark, inbox, table, progress).count()
    _arrive(spark, f"{staged}/short", inbox, "hv_trips_2")
    with pytest.raises(Exception, match="lacks the declared columns.*tips"):
        st.ingest(spark, inbox, table, progress)
    assert sum(spark.read.parquet(p).count() for p in committed_attempts(spark, table)) == first
