"""Fixed-width lines: rendering and parsing back, quarantine reasons, reports, ingest and listings."""

import datetime as dt
import json

import pytest

from spells.functions.formatting import heat_wave_line
from spells.functions.layout import OBSERVATION_LAYOUT
from spells.operators.waves import waves_from_readings
from spells.rules import HEAT
from spells.sources import listings as L
from spells.sources.ingest import ingest, landing_lines, read_ingested, read_quarantine
from spells.sources.observations import bad_lines, field_value, parse_observations, parse_readings, readings
from spells.sources.report import read_report, write_report


def render(values: dict) -> str:
    """A fixed-width line: text left-aligned, numbers right-aligned, as the files have them."""
    out = ""
    for f in OBSERVATION_LAYOUT:
        v = values.get(f.name, "")
        width = (f.end - f.start) if f.end is not None else 20
        text = v if isinstance(v, str) else f"{v}"
        out += text.ljust(width) if f.kind in ("string", "timestamp") else text.rjust(width)
    return out.rstrip(" ") if values.get("_strip") else out


def line(ts="2019-07-01 12:00:00", station="260_T_a", t=21.5, tn=20.0, tx=22.5, **extra):
    # A made-up observation line for the tests; the station, name and values are invented.
    vals = {"dtg": ts, "location": station, "name": "DE BILT AWS", "latitude": 52.1, "longitude": 5.18,
            "altitude": 19.0, "t_dryb_10": t, "tn_dryb_10": tn, "tx_dryb_10": tx, "u_10": 80}
    vals.update(extra)
    return render(vals)


def lines_df(spark, values, file_name="tot_201907_000.txt"):
    return spark.createDataFrame([(file_name, v) for v in values], "file_name string, value string")


def test_round_trip(spark):
    rows = [line(), line(ts="2019-07-01 12:10:00", t=-3.2, tn="", tx="NaN")]
    parsed = parse_observations(lines_df(spark, rows)).orderBy("dtg").collect()
    assert parsed[0].dtg == dt.datetime(2019, 7, 1, 12, 0) and parsed[0].location == "260_T_a"
    assert parsed[0].name == "DE BILT AWS" and parsed[0].t_dryb_10 == 21.5 and parsed[0].u_sea_10 is None
    assert parsed[1].t_dryb_10 == -3.2 and parsed[1].tn_dryb_10 is None
    assert parsed[1].tx_dryb_10 != parsed[1].tx_dryb_10  # NaN stays NaN in the observation table
    r = readings(lines_df(spark, rows)).orderBy("ts").collect()
    assert r[1].max_temperature is None  # but is null in readings


def test_headers_blank_lines_and_carriage_returns(spark):
    rows = ["# header", "#", "   \t\r", "", line() + "\r", line(ts="2019-07-01 12:10:00")]
    out = readings(lines_df(spark, rows)).collect()
    assert len(out) == 2


@pytest.mark.parametrize("bad,reason", [
    (line(ts="2019-13-01 00:00:00"), "bad_timestamp"),
    (line(ts="2019-07-01 24:00:00"), "bad_timestamp"),
    (line(ts="2019/07/01 00:00:00"), "bad_timestamp"),
    (line()[:200], "short_line"),
    (line(tx="12,3"), "bad_number"),
    (line(t="--"), "bad_number"),
    (line(tn="9.9.9"), "bad_number"),
    (line(ts="2019-13-01 00:00:00")[:100], "bad_timestamp"),
])
def test_bad_line_reasons(spark, bad, reason):
    out = bad_lines(lines_df(spark, [bad, line()])).collect()
    assert [(r.value, r.reason) for r in out] == [(bad, reason)]


def test_malformed_numbers_are_null_and_short_lines_keep_leading_fields(spark):
    rows = [line(tx="12,3"), line(t="-"), line()[:200]]
    out = readings(lines_df(spark, rows)).collect()
    assert sorted(str(r.max_temperature) for r in out) == ["22.5", "None", "None"]
    short = [r for r in out if r.temperature == 21.5 and r.min_temperature is None]
    assert len(short) == 1


def test_parse_readings_keeps_date_as_written(spark):
    out = parse_readings(lines_df(spark, [line(ts="2019-12-31 23:50:00")])).collect()
    assert (out[0].date, out[0].location, out[0].max_temperature) == (dt.date(2019, 12, 31), "260_T_a", 22.5)


def test_report_round_trip(spark, scratch):
    rows = []
    for i, tx in enumerate([31.0, 32.5, 30.0, 26.0, 25.0]):
        day = dt.date(2003, 7, 31) + dt.timedelta(days=i)
        rows.append(line(ts=f"{day.isoformat()} 12:00:00", tx=tx))
    rows = rows + rows  # repeated lines change nothing
    waves = waves_from_readings(readings(lines_df(spark, rows)), HEAT)
    write_report(waves.limit(0), heat_wave_line(), f"{scratch}/report")
    write_report(waves, heat_wave_line(), f"{scratch}/report")  # the new version replaces the old one
    got = [r.line for r in read_report(spark, f"{scratch}/report").collect()]
    assert got == ["From date: 2003-07-31, to date: 2003-08-04, duration: 5, Number Tropical Days: 3, "
                   "Max Temperature: 32.5"]
    comma = waves.select(heat_wave_line(decimal_comma=True).alias("l")).collect()[0].l
    assert comma.endswith("Max Temperature: 32,5")


def test_ingest_resumes_without_loss_or_duplicates(spark, scratch):
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    import os
    os.makedirs(landing)

    def drop(name, content):
        with open(f"{landing}/{name}", "w", encoding="utf-8") as fh:
            fh.write("\n".join(content) + "\n")

    drop("tot_201907_000.txt", ["# header", line(), line(), line(ts="2019-07-01 25:00:00")])
    ingest(landing_lines(spark, landing), table, ckpt)
    assert read_ingested(spark, table).count() == 2
    ingest(landing_lines(spark, landing), table, ckpt)
    assert read_ingested(spark, table).count() == 2
    drop("tot_201908_000.txt", [line(ts="2019-08-01 00:00:00")])
    ingest(landing_lines(spark, landing), table, ckpt)
    got = read_ingested(spark, table)
    assert sorted((r.file_name, r.month) for r in got.collect()) == [
        ("tot_201907_000.txt", "2019-07"), ("tot_201907_000.txt", "2019-07"), ("tot_201908_000.txt", "2019-08")]
    assert read_quarantine(spark, table).count() == 1


PAGES = "page_id bigint, requested_at timestamp, start_after string, body string"


def test_listing_status_and_manifest(spark):
    # Made-up listing responses, including an error body and one cut off mid-way.
    t0 = dt.datetime(2016, 1, 1, tzinfo=dt.timezone.utc)
    ok = {"isTruncated": True, "resultCount": 2, "maxResults": 10, "files": [
        {"filename": "TENMIN_OBS_L2_201601010000.nc", "size": 5, "created": "x", "lastModified": "2016-01-01T01:00:00+01:00"},
        {"filename": "TENMIN_OBS_L2_201601010010.nc", "size": 6, "created": "x", "lastModified": "bad"}]}
    again = dict(ok, files=[dict(ok["files"][0], size=7)])
    pages = spark.createDataFrame([
        (1, t0, "TENMIN_OBS_L2_20160101", json.dumps(ok)),
        (2, t0 + dt.timedelta(hours=1), "TENMIN_OBS_L2_20160101", json.dumps(again, indent=2)),
        (3, t0, "c", json.dumps({"error": "x", "code": 500})),
        (4, t0, "c", json.dumps({"files": []})),
        (5, t0, "c", '{"files": [{"filename": "TENMIN'),
        (6, t0, "c", None)], PAGES)
    status = {r.page_id: (r.status, r.n_files, r.truncated) for r in L.page_status(pages).collect()}
    assert status == {1: ("ok", 2, True), 2: ("ok", 1, True), 3: ("error", None, None), 4: ("empty", 0, None),
                      5: ("malformed", None, None), 6: ("null", None, None)}
    man = {r.filename: r for r in L.manifest(pages).collect()}
    first = man["TENMIN_OBS_L2_201601010000.nc"]
    assert (first.size, first.n_pages) == (7, 2)
    assert first.last_modified == dt.datetime(2016, 1, 1, 0, 0)  # UTC, session zone is UTC
    assert man["TENMIN_OBS_L2_201601010010.nc"].last_modified is None
    frac = spark.createDataFrame([(9, t0, "c", json.dumps({"files": [
        {"filename": "x", "size": 1, "lastModified": "2016-01-01T00:00:00.25Z"}]}))], PAGES)
    assert L.manifest(frac).collect()[0].last_modified == dt.datetime(2016, 1, 1, 0, 0, 0, 250000)
    nxt = L.next_files(pages, "TENMIN_OBS_L2_201601010000.nc", 10).collect()
    assert [(r.filename, r.rank) for r in nxt] == [("TENMIN_OBS_L2_201601010010.nc", 1)]


def test_text_files_to_readings_and_landing_manifest(spark, scratch):
    import os

    from spells.sources.landing import files_after, landed_files
    from spells.sources.observations import read_observation_files

    os.makedirs(f"{scratch}/in")
    for name, ts in (("tot_201907_000.txt", "2019-07-01 00:00:00"), ("tot_201908_000.txt", "2019-08-01 00:00:00")):
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8") as fh:
            fh.write("# header\n" + line(ts=ts) + ",extra,columns\n")
    lines = read_observation_files(spark, f"{scratch}/in/tot_*.txt", first_field_only=True)
    got = sorted((r.file_name, r.ts.month) for r in readings(lines, keep_file=True).collect())
    assert got == [("tot_201907_000.txt", 7), ("tot_201908_000.txt", 8)]
    files = landed_files(spark, f"{scratch}/in", "tot_*.txt")
    assert [r.filename for r in files_after(files, "tot_201907_000.txt").collect()] == ["tot_201908_000.txt"]
    assert all(r.size > 0 for r in files.collect())


def test_lateness_uses_fractions_of_seconds(spark):
    from spells.sources.feed import FEED_SCHEMA, late_rows

    t = dt.datetime(2019, 7, 1, 0, 0, 0, 700000, tzinfo=dt.timezone.utc)
    rows = [("S", t, t + dt.timedelta(seconds=3600.5), 1.0, 1.0, 1.0, 1.0, "a"),   # late by half a second
            ("S", t, t + dt.timedelta(seconds=599.5), 1.0, 1.0, 1.0, 1.0, "b")]    # 9 whole minutes
    r = late_rows(spark.createDataFrame(rows, FEED_SCHEMA)).collect()[0]
    assert (r.n_rows, r.n_late, r.max_lateness_minutes) == (2, 1, 60)
    one = late_rows(spark.createDataFrame(rows[1:], FEED_SCHEMA)).collect()[0]
    assert one.max_lateness_minutes == 9


def test_numbers_may_be_padded_in_any_way(spark):
    """Made-up field texts; what parses, what is blank and what is malformed must agree between the loads and the audit."""
    texts = {" 12.5 ": 12.5, "\t-3\r ": -3.0, " \t.5": 0.5, "7. \r": 7.0, " \t NaN\r": None, "": None, " \t ": None}
    malformed = ["1 2", "12,3", "--", "1e3", "1d", "Infinity", "nan1", "."]
    line = "2004-06-01 00:00:00  S1".ljust(169) + "{:20}" + " " * 160
    rows = [(t, line.format(t)) for t in [*texts, *malformed]]
    lines = spark.createDataFrame(rows, "file_name string, value string")
    got = {r.file_name: r.temperature for r in readings(lines, keep_file=True).collect()}
    assert got == texts | dict.fromkeys(malformed)
    assert {r.file_name for r in bad_lines(lines).collect()} == set(malformed)


def test_numbers_are_cut_once_and_parsed_like_single_fields(spark):
    # made-up field texts, valid and not, also beside characters of several bytes
    texts = ["12,3", "--", "NaN", "nan", "-NaN", "1e5", "1d", "Infinity", "5.", "-.5", ".", "+7", "\t8\r", "1 2", "é", "5-", "3f", "4", ""]
    head = "2004-06-01 00:00:00  S1".ljust(89)
    rows = [("f", head + "".join(texts[(i + j) % len(texts)].ljust(20) for j in range(14))) for i in range(len(texts))]
    rows += [("f", head[:60] + "éß" + head[62:] + "1.5".rjust(20) * 13 + "7\r"), ("f", head + "1.5"), ("f", head[:50])]
    lines = spark.createDataFrame(rows, "file_name string, value string")
    parsed = parse_observations(lines)
    alone = lines.select("file_name", *[field_value(f, True).alias(f.name) for f in OBSERVATION_LAYOUT])
    assert sorted(map(str, parsed.collect())) == sorted(map(str, alone.collect()))
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    numbers = sum(f.kind == "double" for f in OBSERVATION_LAYOUT)
    assert plan.count("substring(") + plan.count("substr(") <= numbers + 8  # texts and the time are cut a few times
