"""End-to-end build tests on a synthetic eight-row feed, small enough to verify by hand."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, when

from tests import made_up
from tests.compare import in_order, tuples
from visitmart import cli
from visitmart.plans import builds, reports
from visitmart.quality.constraints import is_clean, summarize_violations
from visitmart.quality.enforcement import REJECTED_PREFIX, enforce_constraints
from visitmart.schema import TABLES
from visitmart.sources.catalog import describe_schema
from visitmart.sources.inputs import FEED_TABLE, read_entities
from visitmart.sources.warehouse import Warehouse

_PERSON_COLUMNS = (
    "first_name",
    "email",
    "demo_estimatedincomecode",
    "il_veterans",
    "city",
    "state",
    "prop_purchase_price",
    "deviceid",
    "devicetype",
)
_PEOPLE = {
    "A": ("Ann", "a@example.com", "N", 1, "Reno", "NV", Decimal("100.5"), "d1", "IDFA"),
    "B": ("Bo", "b@example.com", "A", 0, "Waco", "TX", None, "d2", "GAID"),
    "C": ("Cy", "c@example.com", None, None, "Waco", "TX", Decimal(300), None, None),
    "D": ("Di", None, "N", 2, "Reno", "NV", Decimal(400), "d3", "OTHER"),
    "E": ("Ed", "a@example.com", "A", 0, "Erie", "PA", Decimal(500), "d4", "IDFA"),
}
_VISIT_COLUMNS = (
    "agrid20",
    "datetime",
    "domain",
    "pagelevelcategory1",
    "geocity",
    "geopostalcode",
    "geolat",
)
_VISITS = [
    ("A", "03/03/2024 10:00", "x.example", "auto", "Reno", 89501, Decimal("39.5")),
    ("A", "2/29/2024 9:05", "x.example", "auto", "Reno", 89501, Decimal("39.5")),
    ("B", "03/04/2024 08:00", "y.example", "news", "Waco", 76701, Decimal("31.5")),
    ("B", "03/04/2024 08:00", "y.example", "news", "Waco", 76701, Decimal("31.5")),
    ("C", "03/04/2024 09:00", "y.example", "news", "Waco", 76701, Decimal("31.5")),
    ("D", "04/01/2024 00:00", "x.example", "auto", "Reno", 89501, Decimal("39.6")),
    ("E", "n/a", "x.example", "auto", "Erie", 16501, Decimal("42.1")),
    ("A", "01/15/2024 12:00", "x.example", None, "Reno", 89501, Decimal("39.5")),
]
FEED_ROWS = [
    dict(zip(_VISIT_COLUMNS + _PERSON_COLUMNS, visit + _PEOPLE[visit[0]], strict=True))
    for visit in _VISITS
]
ROW_COUNTS = {
    "staging": 8,
    "consumers": 5,
    "devices": 4,
    "addresses": 5,
    "demographics": 5,
    "properties": 5,
    "interests": 5,
    "web_activity": 8,
    "geo_location": 8,
    "dim_date": 6,
    "dim_consumer": 5,
    "dim_geography": 3,
    "dim_source": 3,
    "fact_marketing": 12,
}


@pytest.fixture(scope="module")
def feed(spark):
    return made_up.table(spark, FEED_TABLE, FEED_ROWS)


@pytest.fixture(scope="module")
def built(spark, feed, tmp_path_factory):
    """Build a warehouse through the CLI from a CSV feed with uppercase column names."""
    tmp_dir = tmp_path_factory.mktemp("built")
    feed.toDF(*map(str.upper, feed.columns)).write.csv(
        str(tmp_dir / "feed"), header=True
    )
    root = str(tmp_dir / "warehouse")
    assert (
        cli.main(["build", str(tmp_dir / "feed"), root, "--format", "csv"], spark) == 0
    )
    return Warehouse(spark, root)


def test_row_counts(built):
    assert dict(tuples(built.row_counts(builds.ALL_LAYERS))) == ROW_COUNTS


def test_date_dimension_has_observed_days_and_one_null_row(built):
    days = [
        (20240115, 1),
        (20240229, 4),
        (20240303, 0),
        (20240304, 1),
        (20240401, 1),
        (None, None),
    ]
    assert in_order(built.read("dim_date").select("date_id", "day_of_week")) == days


def test_stored_fact_table_joins_to_stored_dimensions(built):
    fact = built.read("fact_marketing")
    for dimension in map(built.read, ("dim_consumer", "dim_geography", "dim_source")):
        fact = fact.join(dimension, dimension.columns[0])
    leap_day = datetime(2024, 2, 29, 9, 5)
    sunday = datetime(2024, 3, 3, 10)
    monday = datetime(2024, 3, 4, 8)
    # Ann's visits fan out to Ed, who shares her email, and to both Reno locations.
    expected = [
        (time, name, latitude, "x.example", 100.5)
        for time in (leap_day, sunday)
        for name in ("Ann", "Ed")
        for latitude in (39.5, 39.6)
    ] + [(monday, "Bo", 31.5, "y.example", None)] * 4
    actual = fact.select(
        "visit_timestamp", "first_name", "latitude", "domain", "purchase_price"
    )
    assert in_order(actual) == expected
    ranks = [(leap_day, 1), (sunday, 5), (monday, 1)]
    ranks = [
        (time, first_rank + offset) for time, first_rank in ranks for offset in range(4)
    ]
    assert in_order(fact.select("visit_timestamp", "user_visit_rank")) == ranks


def test_reports(spark, built, tmp_path):
    out = str(tmp_path / "reports")
    assert cli.main(["report", built.root, "--out", out], spark) == 0
    reports_df = spark.read.parquet(out).select(
        "report", "position", "label", "state", "total"
    )
    assert in_order(reports_df) == [
        ("device_brand_sessions", None, "Android", None, 2),
        ("device_brand_sessions", None, "Apple", None, 4),
        ("device_brand_sessions", None, "Other", None, 1),
        ("income_distribution", 1, "A", None, 2),
        ("income_distribution", 2, "N", None, 2),
        ("monthly_visits", 1, "2024-01", None, 1),
        ("monthly_visits", 2, "2024-02", None, 1),
        ("monthly_visits", 3, "2024-03", None, 4),
        ("monthly_visits", 4, "2024-04", None, 1),
        ("monthly_visits", 5, None, None, 1),
        ("top_cities", 1, "Reno", "NV", 2),
        ("top_cities", 2, "Waco", "TX", 2),
        ("top_cities", 3, "Erie", "PA", 1),
        ("top_states", 1, "NV", None, 2),
        ("top_states", 2, "TX", None, 2),
        ("top_states", 3, "PA", None, 1),
    ]
    assert tuples(reports.top_states(built.read("addresses"), k=1)) == [("NV", 2)]


def test_null_date_key_is_the_only_violation(spark, built, tmp_path):
    out = str(tmp_path / "findings")
    assert cli.main(["check", built.root, "--out", out], spark) == 1
    violations = [row for row in tuples(spark.read.parquet(out)) if any(row[2:])]
    assert violations == [("dim_date", 6, 1, 0, 0)]


def test_cli_sql_query_and_list_commands(spark, built, sample_dir, capsys):
    statement = "SELECT concat('facts=', count(*)) FROM fact_marketing"
    assert cli.main(["sql", built.root, statement], spark) == 0
    assert cli.main(["query", "device_brand_sessions", sample_dir], spark) == 0
    assert cli.main(["list"]) == 0
    stdout = capsys.readouterr().out
    assert all(text in stdout for text in ("facts=12", "|Android", "quote_funnel"))


def test_catalog_tables_are_readable_from_another_session(spark, feed, warehouse):
    other_session = spark.newSession()
    builds.publish_catalog(feed, warehouse, "mart")
    schema_rows = describe_schema(other_session, "mart").collect()
    assert {row.table_name: row.row_count for row in schema_rows} == ROW_COUNTS
    for name, table in TABLES.items():
        columns = [
            (r.position, r.column_name, r.data_type)
            for r in schema_rows
            if r[0] == name
        ]
        assert sorted(columns) == [
            (n, *field[:2]) for n, field in enumerate(table.fields, 1)
        ]
    assert [
        row.null_rows for row in schema_rows if row[:2] == ("consumers", "email")
    ] == [1]

    builds.publish_catalog(feed.where("agrid20 = 'B'"), warehouse, "mart")
    assert tuples(other_session.sql("SELECT first_name FROM mart.consumers")) == [
        ("Bo",)
    ]
    assert other_session.sql("SELECT count(*) FROM mart.fact_marketing").first()[0] == 4


def test_enforcement_quarantines_all_violations_without_losing_rows(
    spark, awkward_dir, warehouse
):
    entities = read_entities(spark, awkward_dir)
    enforce_constraints(entities, warehouse)
    assert is_clean(
        summarize_violations({name: warehouse.read(name) for name in entities})
    )
    for name, input_df in entities.items():
        rejected_df = warehouse.read(REJECTED_PREFIX + name).drop("outcome")
        assert in_order(warehouse.read(name).union(rejected_df)) == in_order(input_df)


def test_build_fails_on_missing_columns(feed, warehouse):
    with pytest.raises(ValueError, match="lacks the columns email, geolat"):
        builds.build_warehouse(feed.drop("email", "geolat"), warehouse)
    assert warehouse.tables() == {}


def test_failed_build_preserves_published_tables_and_rerun_replaces_them(
    feed, warehouse
):
    builds.normalize_feed(feed, warehouse)
    published = warehouse.tables()
    with pytest.raises(PySparkException, match="Not a number that fits decimal"):
        builds.normalize_feed(feed.withColumn("geolat", lit(100)), warehouse)
    assert warehouse.tables() == published
    counts = builds.normalize_feed(feed.where("agrid20 = 'D'"), warehouse)
    assert dict(tuples(counts)) == dict.fromkeys(builds.ENTITY_LAYER, 1)


def test_resumed_build_reuses_completed_tables_and_rebuilds_uncommitted_ones(
    spark, feed, warehouse, monkeypatch
):
    original_commit = Warehouse.commit

    def fail_on_geo_location_commit(self, replace=(), append=(), load=None):
        if [stored.table for stored in replace] == ["geo_location"]:
            raise InterruptedError
        original_commit(self, replace, append, load)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Warehouse, "commit", fail_on_geo_location_commit)
        builds.build_warehouse(feed, warehouse, run_id="2024-03-05T01:00")
    completed = warehouse.draft("2024-03-05T01:00").tables()

    reopened = Warehouse(spark, warehouse.root)
    rows = tuples(builds.resume_warehouse_build(feed, reopened, "2024-03-05T01:00"))
    assert {name: count for name, count, _ in rows} == ROW_COUNTS
    rebuilt = {name for name, _, reused in rows if not reused}
    assert rebuilt == {"geo_location", "dim_geography", "fact_marketing"}
    assert {
        name: reopened.tables()[name]._replace(loads={}) for name in completed
    } == completed


def test_strict_build_publishes_only_when_constraints_pass(feed, warehouse):
    clean_summary = builds.strict_warehouse_build(
        feed.where("agrid20 <> 'E'"), warehouse
    )
    assert {row.published for row in clean_summary.collect()} == {True}
    published = warehouse.tables()
    assert set(published) == set(ROW_COUNTS)

    conflicting_type = when(col("datetime") == "2/29/2024 9:05", "GAID").otherwise(
        "IDFA"
    )
    violations = builds.strict_warehouse_build(
        feed.withColumn("devicetype", conflicting_type), warehouse
    )
    assert ("devices", 5, 2, 0, 0, False) in tuples(violations)
    assert warehouse.tables() == published


def test_restaging_overwrites_snapshot(feed, warehouse):
    builds.stage_snapshot(feed, warehouse)
    assert in_order(builds.stage_snapshot(feed, warehouse)) == in_order(feed)


def test_incremental_appends_match_full_build_row_counts(
    spark, feed, warehouse, tmp_path
):
    in_march = col("datetime").startswith("03/")
    feed.where(in_march).write.orc(str(tmp_path / "march"))
    feed.where(~in_march).createOrReplaceTempView("other_months")
    for source, source_format in (
        (str(tmp_path / "march"), "orc"),
        ("other_months", "table"),
    ):
        options = ["--format", source_format, "--load-id", source]
        assert cli.main(["append", source, warehouse.root, *options], spark) == 0
    assert cli.main(["star", warehouse.root], spark) == 0
    counts = dict(tuples(warehouse.row_counts(list(warehouse.tables()))))
    assert counts | {"staging": 8} == ROW_COUNTS
