"""Rows at the edges of what the tables hold, made up for these tests, with the answers written out."""

import datetime as dt

from pyspark.sql import functions as F

from spells.functions.layout import FULL_LINE_LENGTH
from spells.operators.quality import reading_cadence, yearly_completeness
from spells.plans import daily, observations, streams
from spells.sources.listings import next_files, page_status

T0 = dt.datetime(2019, 7, 1)


def feed(spark, n=12):
    rows = [("S", T0 + dt.timedelta(minutes=10 * i), T0 + dt.timedelta(days=1), 20.0, 19.0, 21.0, 50.0, "f") for i in range(n)]
    return spark.createDataFrame(rows, "station string, ts timestamp, received_at timestamp, t_dryb_10 double, "
                                 "tn_dryb_10 double, tx_dryb_10 double, u_10 double, source_file string")


def test_streams_read_a_table_of_many_files(spark, scratch):
    feed(spark).repartition(4).write.parquet(f"{scratch}/feed_obs.parquet")
    assert streams.stream_latest_readings(spark, scratch).count() == 12
    assert streams.stream_dedup_readings(spark, scratch).count() == 12


def test_impossible_value_next_to_a_null_counts(spark, scratch):
    rows = [("S", dt.date(2020, 1, 1), 99.0, None), ("S", dt.date(2020, 1, 2), None, -99.0), ("S", dt.date(2020, 1, 3), 70.0, -70.0)]
    spark.createDataFrame(rows, "station string, date date, max_temperature double, min_temperature double").write.parquet(
        f"{scratch}/daily_obs.parquet")
    assert daily.daily_obs_quality(spark, scratch).first()["out_of_range"] == 4


def test_cadence_that_does_not_divide_a_day(spark):
    one = spark.createDataFrame([("S", T0)], "station string, ts timestamp")
    assert yearly_completeness(one, cadence_minutes=25).first()["expected"] == 365 * 1440 // 25


def test_cadence_of_a_blank_station(spark):
    rows = [(None, T0 + dt.timedelta(minutes=10 * i)) for i in range(4)]
    got = reading_cadence(spark.createDataFrame(rows, "station string, ts timestamp")).first()
    assert (got["n_distinct"], got["modal_interval_s"], got["min_interval_s"]) == (4, 600, 600)


def test_only_one_carriage_return_is_removed(spark, scratch):
    line = "2019-07-01 00:00:00".ljust(FULL_LINE_LENGTH - 1)  # one short of a full line
    rows = [("f", line + "\r\r"), ("f", line + "\r")]
    spark.createDataFrame(rows, "file_name string, value string").write.parquet(f"{scratch}/obs_lines.parquet")
    assert observations.bad_lines(spark, scratch).count() == 1


def test_text_after_a_json_object_is_malformed(spark):
    good = '{"files":[{"filename":"B1","size":1}]}'
    pages = spark.createDataFrame([(1, T0, good), (2, T0, good.replace("B1", "B2") + " junk")],
                                  "page_id long, requested_at timestamp, body string")
    assert [r.status for r in page_status(pages).orderBy("page_id").collect()] == ["ok", "malformed"]
    assert [r.filename for r in next_files(pages, "A").collect()] == ["B1"]


def test_merging_into_the_merged_store_changes_nothing(spark, data_root, scratch):
    sample = f"{data_root}/sf0.01"
    first = daily.upsert_waves(spark, sample, new_state=f"{scratch}/one").drop("source")
    again = daily.upsert_waves(spark, sample, state=f"{scratch}/one", new_state=f"{scratch}/two").drop("source")
    assert first.count() and first.exceptAll(again).count() == again.exceptAll(first).count() == 0
