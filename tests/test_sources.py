"""Readers: declared schemas, CSV round trips and the command-line listing."""

from __future__ import annotations

import os
import tempfile

from adpulse.__main__ import available
from adpulse.schemas import AD_VIEWS_SCHEMA, PLAYER_DAYS_SCHEMA
from adpulse.sources import read_ad_views, read_ad_views_csv, read_player_days, read_player_days_csv, table_path

from .conftest import canonical, data_root


def test_parquet_readers_apply_the_declared_schemas(spark):
    d = os.path.join(data_root(), "sf0.001")
    assert read_ad_views(spark, table_path(d, "ad_views")).schema == AD_VIEWS_SCHEMA
    assert read_player_days(spark, table_path(d, "player_days")).schema == PLAYER_DAYS_SCHEMA


def test_csv_round_trip_keeps_schema_and_rows(spark):
    d = os.path.join(data_root(), "odd")
    out = tempfile.mkdtemp(prefix="adpulse-csv-")
    for name, read_parquet, read_csv in (
        ("ad_views", read_ad_views, read_ad_views_csv),
        ("player_days", read_player_days, read_player_days_csv),
    ):
        original = read_parquet(spark, table_path(d, name))
        folder = os.path.join(out, name)
        original.write.options(
            header=True,
            timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        ).csv(folder)
        back = read_csv(spark, folder)
        assert back.schema == original.schema
        assert canonical(back.collect()) == canonical(original.collect())


def test_every_job_is_listed_for_the_command_line():
    names = available()
    assert "placement_ranking" in names and "stream_daily_watchers" in names
    assert len(names) >= 79


def test_scale_settings_follow_the_input_size():
    from adpulse.session import scale_conf

    small = scale_conf(10 * 2**20, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = scale_conf(100 * 2**40, cores=8000)
    assert big["spark.sql.shuffle.partitions"] == "409600"  # 256 MB each
    mid = scale_conf(2**40, cores=1000)
    assert mid["spark.sql.shuffle.partitions"] == "4096"
