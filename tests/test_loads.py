"""Raw CSV export loads and audits on hand-written lines.

Every line below is made up for the test; the damage mirrors what real exports
contain: quoting, short and long lines, and values that fail their type.
"""

from __future__ import annotations

import csv
import datetime as dt
import math
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Row

from adpulse.operators import loads
from adpulse.schemas import LINES_SCHEMA, PLAYER_DAYS_NAMES

AD_HEADER = "date,global_user_id,time_utc,va_reward_reason,revenue_usd"

AD_LINES = [
    ("a.csv", 1, AD_HEADER),
    ("a.csv", 2, "2026-03-02,3015366775,2026-03-02 10:56:07,MIDFIELD-2,0.010242"),
    ("a.csv", 3, '2026-03-03,3015366775.0,2026-03-03 01:02:03.123456,"FREE,TOKENS",1.2e-3'),
    ("a.csv", 4, '03/14/2026,30153667751234567890123,2026-03-14 25:00:00,"say ""hi""",n/a'),
    ("a.csv", 5, "2026-3-14,2.5,2026-03-14 10:00:00,null,$0.01"),
    ("a.csv", 6, "2026-03-05,-7,,ATTACK-1,0,01"),
    ("a.csv", 7, "2026-03-06,12"),
    ("a.csv", 8, ""),
    ("a.csv", 9, "2026-02-30,1e2,2026-03-06 00:00:00, DEFENCE-1 ,-0.5"),
    ("b.csv", 1, "﻿" + AD_HEADER),
    ("b.csv", 2, '2026-03-07,5,2026-03-07 00:00:00,"",'),
]


def _lines(spark, rows):
    return spark.createDataFrame([Row(*r) for r in rows], LINES_SCHEMA)


def test_ad_log_load_binds_by_position_and_nulls_bad_values(spark):
    out = {(r.file_name, r.line_no): r for r in loads.ad_log_load(_lines(spark, AD_LINES)).collect()}
    assert set(out) == {("a.csv", n) for n in range(2, 10)} | {("b.csv", 2)}

    r = out[("a.csv", 2)]
    assert (r.date, r.global_user_id, r.va_reward_reason, r.revenue_usd) == (
        dt.date(2026, 3, 2), 3015366775, "MIDFIELD-2", 0.010242)
    assert r.time_utc == dt.datetime(2026, 3, 2, 10, 56, 7)

    r = out[("a.csv", 3)]
    assert r.global_user_id == 3015366775
    assert r.va_reward_reason == "FREE,TOKENS"
    assert r.revenue_usd == 0.0012
    assert r.time_utc == dt.datetime(2026, 3, 3, 1, 2, 3, 123456)

    r = out[("a.csv", 4)]
    assert r.date is None and r.global_user_id is None and r.time_utc is None
    assert r.va_reward_reason == 'say "hi"'
    assert r.revenue_usd is None

    r = out[("a.csv", 5)]
    assert r.date is None
    assert r.global_user_id == 3
    assert r.va_reward_reason == "null"
    assert r.revenue_usd is None

    r = out[("a.csv", 6)]
    assert r.global_user_id == -7 and r.time_utc is None
    assert r.revenue_usd == 0.0  # the decimal comma splits "0,01" into "0" and an extra field

    r = out[("a.csv", 7)]
    assert (r.date, r.global_user_id, r.time_utc, r.va_reward_reason, r.revenue_usd) == (
        dt.date(2026, 3, 6), 12, None, None, None)

    r = out[("a.csv", 8)]
    assert (r.date, r.global_user_id, r.va_reward_reason) == (None, None, None)

    r = out[("a.csv", 9)]
    assert r.date is None and r.global_user_id == 100
    assert r.va_reward_reason == " DEFENCE-1 "
    assert r.revenue_usd == -0.5

    r = out[("b.csv", 2)]
    assert r.va_reward_reason is None and r.revenue_usd is None


def test_ad_log_audit_counts_per_file(spark):
    rows = {r.file_name: r for r in loads.ad_log_load_audit(_lines(spark, AD_LINES)).collect()}
    a = rows["a.csv"]
    assert a.data_lines == 8
    assert a.short_lines == 2  # lines 7 and 8
    assert a.long_lines == 1  # line 6
    # lines 4 (date, id, time, revenue), 5 (date, revenue), 9 (date)
    assert a.bad_lines == 3
    assert a.header_ok is True
    b = rows["b.csv"]
    assert (b.data_lines, b.short_lines, b.long_lines, b.bad_lines) == (1, 0, 0, 0)
    assert b.header_ok is False  # byte-order mark


def _snapshot_line(**values) -> str:
    fields = [""] * len(PLAYER_DAYS_NAMES)
    for name, text in values.items():
        fields[PLAYER_DAYS_NAMES.index(name)] = text
    return ",".join(fields)


def test_player_days_load_type_rules(spark):
    header = ",".join(PLAYER_DAYS_NAMES)
    lines = [
        ("p.csv", 1, header.upper()),
        ("p.csv", 2, _snapshot_line(date="2026-03-02", season="11", season_day="1",
                                    global_user_id="3034012318", cohort_day="12.0",
                                    registration_country_name='"Bonaire, Sint Eustatius"',
                                    session_count_daily="+3", playtime_daily="2.5",
                                    training_count="1e2", net_revenue_usd_iap_daily="4.99",
                                    is_payer_lifetime="TRUE", tokens_stash="99999999999")),
        ("p.csv", 3, _snapshot_line(date="14.03.2026", global_user_id="n/a",
                                    registration_country_name="N/A", playtime_daily="-",
                                    is_payer_lifetime="yes", registration_date="0000-00-00",
                                    first_transaction_date_iap="2026/03/14",
                                    tokens_earned="12.0", in_squad_scout_count="0")),
        ("p.csv", 4, "2026-03-04,11"),
        ("p.csv", 5, _snapshot_line(date="2026-03-05", tokens_spent_on_recommended_player="1,5")),
    ]
    out = {r.line_no: r for r in loads.player_days_load(_lines(spark, lines)).collect()}
    assert set(out) == {2, 3, 4, 5}
    r = out[2]
    assert r.date == dt.date(2026, 3, 2) and r.season == 11 and r.season_day == 1
    assert r.global_user_id == 3034012318
    assert r.cohort_day is None  # int columns take digits only
    assert r.registration_country_name == "Bonaire, Sint Eustatius"
    assert r.session_count_daily == 3
    assert r.playtime_daily == 3  # bigint: 2.5 rounds half-up
    assert r.training_count == 100
    assert r.net_revenue_usd_iap_daily == 4.99
    assert r.is_payer_lifetime is True
    assert r.tokens_stash is None  # outside 32 bits
    r = out[3]
    assert r.date is None and r.global_user_id is None and r.registration_date is None
    assert r.first_transaction_date_iap is None
    assert r.registration_country_name == "N/A"
    assert r.playtime_daily is None and r.is_payer_lifetime is None
    assert r.tokens_earned == 12
    assert r.in_squad_scout_count == 0
    r = out[4]
    assert r.season == 11 and r.season_day is None
    r = out[5]
    assert r.tokens_spent_on_recommended_player == 1  # the decimal comma splits "1,5"

    audit = loads.player_days_load_audit(_lines(spark, lines)).collect()[0]
    assert audit.data_lines == 4
    assert audit.short_lines == 1 and audit.long_lines == 1
    # line 2: cohort_day, tokens_stash; line 3: date, id, two dates, playtime, payer flag
    assert audit.bad_lines == 2
    assert audit.header_ok is False  # upper case header


def _py_fields(line: str) -> list[str]:
    return next(csv.reader([line])) if line else [""]


_NUM = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _py_value(text, kind):
    if text is None or text == "":
        return None
    if kind == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return None
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            return None
    if kind == "time":
        m = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?", text)
        if not m:
            return None
        try:
            base = dt.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
        micros = int((m.group(2) or ".0")[1:7].ljust(6, "0"))
        return base.replace(microsecond=micros)
    if kind == "id":
        if not _NUM.fullmatch(text):
            return None
        whole = int(Decimal(text).quantize(Decimal(1), rounding=ROUND_HALF_UP))
        return whole if -(2**63) <= whole < 2**63 else None
    if kind == "money":
        if not _NUM.fullmatch(text):
            return None
        v = float(text)
        return v if math.isfinite(v) else None
    return text


def test_ad_log_load_matches_an_independent_parser(spark):
    from .conftest import data_root

    path = f"{data_root()}/sf0.01/ad_view_lines.parquet"
    lines = spark.read.parquet(path)
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in loads.ad_log_load(lines).collect()}
    kinds = ["date", "id", "time", "text", "money"]
    checked = 0
    for r in lines.collect():
        if r.line_no == 1:
            continue
        if r.line.count('"') % 2:
            continue  # unbalanced quotes: the two parsers may legitimately differ
        fields = _py_fields(r.line)
        want = tuple(_py_value(fields[i] if i < len(fields) else None, k) for i, k in enumerate(kinds))
        assert got[(r.file_name, r.line_no)] == want, r.line
        checked += 1
    assert checked > 0.95 * (lines.count() - 1)


def _kind(dtype) -> str:
    from pyspark.sql import types as T

    return {
        T.DateType: "date",
        T.TimestampType: "time",
        T.LongType: "id",
        T.DoubleType: "money",
        T.StringType: "text",
        T.IntegerType: "int",
        T.BooleanType: "bool",
    }[type(dtype)]


def _py_typed(text, kind):
    if text is None or text == "":
        return None
    if kind == "int":
        if not re.fullmatch(r"[+-]?[0-9]+", text):
            return None
        v = int(text)
        return v if -(2**31) <= v < 2**31 else None
    if kind == "bool":
        return {"true": True, "false": False}.get(text.lower())
    return _py_value(text, kind)


def _check_table(spark, table, columns, load, audit, header):
    from .conftest import data_root

    lines = spark.read.parquet(f"{data_root()}/sf0.01/{table}.parquet")
    kinds = [_kind(t) for _, t in columns]
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in load(lines).collect()}
    expected_audit = {}
    for r in lines.collect():
        a = expected_audit.setdefault(r.file_name, [0, 0, 0, 0, False])
        if r.line_no == 1:
            a[4] = r.line == header
            continue
        fields = _py_fields(r.line)
        a[0] += 1
        a[1] += len(fields) < len(kinds)
        a[2] += len(fields) > len(kinds)
        values = [_py_typed(fields[i] if i < len(fields) else None, k) for i, k in enumerate(kinds)]
        texts = [fields[i] if i < len(fields) else "" for i in range(len(kinds))]
        a[3] += any(t != "" and v is None and k != "text" for t, v, k in zip(texts, values, kinds))
        if r.line.count('"') % 2 == 0:
            assert got[(r.file_name, r.line_no)] == tuple(values), r.line
    got_audit = {r.file_name: list(r)[1:] for r in audit(lines).collect()}
    assert got_audit == expected_audit


def test_player_days_load_and_audit_match_an_independent_parser(spark):
    from adpulse.schemas import PLAYER_DAYS_COLUMNS

    _check_table(spark, "player_day_lines", PLAYER_DAYS_COLUMNS, loads.player_days_load,
                 loads.player_days_load_audit, loads.PLAYER_DAYS_HEADER)


def test_ad_log_audit_matches_an_independent_parser(spark):
    from adpulse.schemas import AD_VIEWS_COLUMNS

    _check_table(spark, "ad_view_lines", AD_VIEWS_COLUMNS, loads.ad_log_load,
                 loads.ad_log_load_audit, loads.AD_LOG_HEADER)


def test_a_carriage_return_is_part_of_its_field(spark):
    lines = [
        ("a.csv", 1, AD_HEADER),
        ("a.csv", 2, '2026-03-02\r,7\r,2026-03-02 10:56:07\r,"X"\r,0.5\r'),
        ("a.csv", 3, "2026-03-02,7,2026-03-02 10:56:07,X,0.5"),
    ]
    got = {r.line_no: r for r in loads.ad_log_load(_lines(spark, lines)).collect()}
    assert (got[2].date, got[2].global_user_id, got[2].time_utc, got[2].revenue_usd) == (None,) * 4
    assert (got[2].va_reward_reason, got[3].va_reward_reason, got[3].revenue_usd) == ('"X"\r', "X", 0.5)
    assert loads.ad_log_load_audit(_lines(spark, lines)).first().bad_lines == 1


def test_long_quoted_fields_and_inner_quotes(spark):
    from pyspark.sql import functions as F

    from adpulse.sources.csv_lines import split_fields, unquote

    long = 'a,""' * 250_000
    lines = [(f'1,"{long}",2',), ('ab"c,d"e,f',), ('"open,b',)]
    fields = spark.createDataFrame(lines, "line string").select(F.transform(split_fields(F.col("line")), unquote))
    assert [r[0] for r in fields.collect()] == [["1", 'a,"' * 250_000, "2"], ['ab"c,d"e', "f"], ['"open', "b"]]


def test_csv_files_with_decimal_ids_and_doubled_quotes(spark, tmp_path):
    from adpulse.sources import read_ad_views_csv

    # Made-up rows.
    rows = ['2026-03-02,3015366775.0,2026-03-02 10:00:00,"say ""hi"", now",2.5', "2026-03-02,30153667751,,x,"]
    (tmp_path / "ads.csv").write_text("\n".join(["date,id,time,reason,revenue", *rows]) + "\n")
    got = read_ad_views_csv(spark, str(tmp_path)).orderBy("global_user_id").collect()
    assert [(r[1], r[3], r[4]) for r in got] == [(3015366775, 'say "hi", now', 2.5), (30153667751, "x", None)]
