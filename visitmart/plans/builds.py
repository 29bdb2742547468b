"""Jobs that build and publish entire warehouse layers.

Each job writes its tables to a draft, one commit per completed table, and publishes them atomically
at the end. Readers see the old tables or the new ones, never a mix. Rerunning with the ``run_id``
of an interrupted job reuses its completed tables and their IDs; a new ``run_id``, the default,
rebuilds everything.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from visitmart.operators.skew import shared_profiles
from visitmart.plans import entities, star
from visitmart.plans.reports import REPORT_INPUTS, build_all_reports
from visitmart.quality.constraints import is_clean, summarize_violations
from visitmart.schema import ENTITY_TABLES, FEED_COLUMNS, STAGING, STAR_TABLES, TABLES
from visitmart.session import submit
from visitmart.sources.catalog import publish_views
from visitmart.sources.inputs import require_columns
from visitmart.sources.scratch import materialize, scratch_scope
from visitmart.sources.tables import create_table
from visitmart.sources.warehouse import Warehouse

SOURCE = "source"
ENTITY_LAYER = (STAGING, *ENTITY_TABLES)
ALL_LAYERS = (*ENTITY_LAYER, *STAR_TABLES)


def staging(source: DataFrame) -> DataFrame:
    """Validate that ``source`` has the required feed columns and return it unchanged."""
    return require_columns(source, FEED_COLUMNS)


FACT_INPUTS = ("web_activity", "consumers", "geo_location", "properties")
FACT_DIMENSIONS = ("dim_consumer", "dim_geography", "dim_source")

# Maps each table to its builder function and upstream tables.
_LINEAGE: dict[str, tuple[Callable[..., DataFrame], Sequence[str]]] = {
    STAGING: (staging, [SOURCE]),
    "consumers": (entities.consumers, [STAGING]),
    "devices": (entities.devices, [STAGING]),
    "addresses": (entities.addresses, [STAGING]),
    "demographics": (entities.demographics, [STAGING]),
    "properties": (entities.properties, [STAGING]),
    "interests": (entities.interests, [STAGING]),
    "web_activity": (entities.web_activity, [STAGING]),
    "geo_location": (entities.geo_location, [STAGING, "web_activity"]),
    "dim_date": (star.dim_date, ["web_activity"]),
    "dim_consumer": (star.dim_consumer, ["consumers", "demographics", "interests"]),
    "dim_geography": (
        star.dim_geography,
        ["geo_location", "web_activity", "addresses"],
    ),
    "dim_source": (star.dim_source, ["web_activity"]),
    "fact_marketing": (star.fact_marketing, [*FACT_INPUTS, *FACT_DIMENSIONS]),
}


def store_tables(
    draft: Warehouse, input_tables: Mapping[str, DataFrame], tables: Sequence[str]
) -> None:
    """Write the ``tables`` missing from the draft, each as soon as its dependencies are ready.

    Each dependency must be in ``input_tables`` or appear earlier in ``tables``.
    """
    completed_tables = draft.tables()
    futures: dict[str, Future[DataFrame]] = {}

    def store_table(table: str) -> DataFrame:
        if table in completed_tables:
            return draft.read(table)
        builder, dependencies = _LINEAGE[table]
        inputs = [
            input_tables[name] if name in input_tables else futures[name].result()
            for name in dependencies
        ]
        with scratch_scope():
            df = builder(*inputs)
            return draft.replace(
                table, TABLES[table].conform(df) if table in TABLES else df
            )

    with shared_profiles(), ThreadPoolExecutor(len(tables)) as pool:
        for table in tables:
            futures[table] = submit(draft.spark, pool, partial(store_table, table))
        for future in futures.values():
            future.result()


def build_traced_fact(
    entity_tables: Mapping[str, DataFrame], draft: Warehouse
) -> DataFrame:
    """Build the fact table with ``TRACE_COLUMNS``, first writing any dimensions the draft lacks."""
    store_tables(draft, entity_tables, FACT_DIMENSIONS)
    inputs = (entity_tables[name] for name in FACT_INPUTS)
    with shared_profiles():
        return star.fact_marketing(
            *inputs, *map(draft.read, FACT_DIMENSIONS), traced=True
        )


def _build_draft(
    warehouse: Warehouse,
    input_tables: Mapping[str, DataFrame],
    tables: Sequence[str],
    run_id: str | None,
) -> Warehouse:
    draft = warehouse.draft(run_id or uuid.uuid4().hex)
    store_tables(draft, input_tables, tables)
    return draft


def build_tables(
    warehouse: Warehouse,
    input_tables: Mapping[str, DataFrame],
    tables: Sequence[str],
    run_id: str | None = None,
) -> None:
    """Build ``tables`` from ``input_tables`` and publish them atomically."""
    warehouse.publish(_build_draft(warehouse, input_tables, tables, run_id))


def stage_snapshot(source: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the staging table, which isolates downstream loads from the source."""
    return warehouse.replace(STAGING, staging(source))


def normalize_feed(
    source: DataFrame, warehouse: Warehouse, run_id: str | None = None
) -> DataFrame:
    """Build the staging table and the eight entity tables, and return their row counts."""
    build_tables(warehouse, {SOURCE: source}, ENTITY_LAYER, run_id)
    return warehouse.row_counts(ENTITY_LAYER)


def build_star_schema(
    entity_tables: Mapping[str, DataFrame],
    warehouse: Warehouse,
    run_id: str | None = None,
) -> DataFrame:
    """Build the four dimensions and the fact table, and return their row counts."""
    build_tables(warehouse, entity_tables, list(STAR_TABLES), run_id)
    return warehouse.row_counts(list(STAR_TABLES))


def build_warehouse(
    source: DataFrame, warehouse: Warehouse, run_id: str | None = None
) -> DataFrame:
    """Build all fourteen staging, entity and star schema tables, and return their row counts."""
    build_tables(warehouse, {SOURCE: source}, ALL_LAYERS, run_id)
    return warehouse.row_counts(ALL_LAYERS)


def publish_catalog(
    source: DataFrame, warehouse: Warehouse, schema: str, run_id: str | None = None
) -> DataFrame:
    """Run ``build_warehouse`` and register all fourteen tables as views in a catalog schema.

    Tables that do not exist yet are published empty first, so that queries can be written against
    them while the build runs.
    """
    warehouse.create(STAGING, staging(source).schema)
    for table in TABLES.values():
        create_table(warehouse, table)
    publish_views(warehouse, schema, ALL_LAYERS)
    counts = build_warehouse(source, warehouse, run_id)
    publish_views(warehouse, schema, ALL_LAYERS)
    return counts


def resume_warehouse_build(
    source: DataFrame, warehouse: Warehouse, run_id: str
) -> DataFrame:
    """Resume build ``run_id`` and return row counts; ``reused`` flags already completed tables."""
    completed_tables = list(warehouse.draft(run_id).tables())
    counts = build_warehouse(source, warehouse, run_id)
    return counts.withColumn("reused", col("table_name").isin(completed_tables))


def strict_warehouse_build(
    source: DataFrame, warehouse: Warehouse, run_id: str | None = None
) -> DataFrame:
    """Build all tables, publish only if all constraints pass, and return the violation summary."""
    draft = _build_draft(warehouse, {SOURCE: source}, ALL_LAYERS, run_id)
    violations = materialize(
        summarize_violations({name: draft.read(name) for name in TABLES})
    )
    is_valid = is_clean(violations)
    if is_valid:
        warehouse.publish(draft)
    return violations.withColumn("published", lit(is_valid))


def feed_to_reports(
    source: DataFrame, warehouse: Warehouse, run_id: str | None = None
) -> DataFrame:
    """Build staging and only the entity tables the reports need, and return all five reports."""
    build_tables(warehouse, {SOURCE: source}, (STAGING, *REPORT_INPUTS), run_id)
    return build_all_reports(*map(warehouse.read, REPORT_INPUTS))
