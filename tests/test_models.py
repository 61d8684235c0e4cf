"""The models against DuckDB statements of what they return, on the stored feeds."""

from __future__ import annotations

import datetime as dt

import pytest

from tallyframe.plans import layers, models
from tallyframe.sources.tables import raw_feeds

from .conftest import assert_same_rows, data_dir

RUN_AT = dt.datetime(2023, 1, 2, 0, 0, 0)


@pytest.fixture(scope="module")
def staged(spark):
    return models.staged_metrics(*raw_feeds(spark, data_dir())).cache()


def test_staged_metrics(staged):
    assert_same_rows(staged, layers.STAGED_METRICS_SQL, data_dir())


def test_daily_metrics(staged):
    frame = models.daily_metrics(staged, RUN_AT)
    assert_same_rows(frame, layers.DAILY_METRICS_SQL, data_dir(), drop=("generated_at",))
    assert {r[0] for r in frame.select("generated_at").distinct().collect()} == {RUN_AT}


def test_country_metrics(staged):
    frame = models.country_metrics(staged, RUN_AT)
    assert_same_rows(frame, layers.COUNTRY_METRICS_SQL, data_dir(), drop=("generated_at",))


def test_daily_trends(staged):
    frame = models.daily_trends(staged, RUN_AT)
    assert_same_rows(frame, layers.DAILY_TRENDS_SQL, data_dir(), drop=("generated_at",))


def test_reporting_models(spark):
    folder = data_dir()
    assert_same_rows(layers.build_country_mortality_analysis(spark, folder),
                     layers.COUNTRY_MORTALITY_ANALYSIS_SQL, folder)
    assert_same_rows(layers.build_global_daily_trends(spark, folder),
                     layers.GLOBAL_DAILY_TRENDS_SQL, folder)
    assert_same_rows(layers.build_top_countries_by_records(spark, folder),
                     layers.TOP_COUNTRIES_BY_RECORDS_SQL, folder)
    recent = layers.build_recent_global_trends(spark, folder)
    assert recent.count() == 14
    assert_same_rows(recent, layers.RECENT_GLOBAL_TRENDS_SQL, folder)
    assert_same_rows(layers.build_cases_vs_mortality(spark, folder),
                     layers.CASES_VS_MORTALITY_SQL, folder)


def test_publish_layers(spark):
    out = {(r.layer, r.name): (r.kind, r.row_count)
           for r in layers.publish_layers(spark, data_dir(), RUN_AT).collect()}
    assert out[("staging", "staged_metrics")][0] == "table"
    assert out[("reporting", "global_daily_trends")][0] == "view"
    assert out[("reporting", "top_countries_by_records")][1] == 5
    assert len(out) == 7
    stamps = spark.sql("SELECT DISTINCT generated_at FROM analytics.daily_metrics UNION "
                       "SELECT DISTINCT generated_at FROM main.daily_trends").collect()
    assert [r[0] for r in stamps] == [RUN_AT]
    # the views are plain SQL over the saved tables
    assert spark.sql("SELECT COUNT(*) FROM reporting.global_daily_trends").first()[0] == \
        out[("main", "daily_trends")][1]


def test_published_tables_equal_the_models(spark, staged):
    """The published tables come from one grouping-sets scan; they hold the same rows as the
    model functions applied one by one."""
    from .conftest import canonical

    layers.publish_layers(spark, data_dir(), RUN_AT)
    for name, model in (("analytics.daily_metrics", models.daily_metrics),
                        ("analytics.country_metrics", models.country_metrics),
                        ("main.daily_trends", models.daily_trends)):
        published = spark.table(name).collect()
        direct = model(staged, RUN_AT).collect()
        assert canonical(published) == canonical(direct), name
