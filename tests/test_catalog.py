"""Queries over load catalogue, lineage and exported keys on small hand-built tables, and checksum
change detection, each checked against a hand-worked answer."""

from __future__ import annotations

import pytest

from carril.operators import catalog, graphs
from carril.plans import metadata

KEYS = "array<struct<key_name:string,position:int,column_name:string,included:boolean>>"
OBJECTS = [
    (1, "db/load_quotes", "Procedure ", None),
    (2, "db/quotes", "TABLE", [("ix_a", 1, "c1", False), ("ix_a", 2, "c2", False),
                               ("ix_b", 1, "C1 ", False), ("ix_b", 2, "c2", None), ("ix_b", 3, "c3", False),
                               ("ix_b", 4, "c9", True), ("ix_b", 5, None, False), ("PK_t", 1, "c1", False)]),
    (3, "db/raw", "TABLE", [("ix_c", 1, "c1", False)]),
    (4, "prod//SRV1//tmp//scratch", "TABLE", None),
    (5, "db/nightly", "chain", None),
    (6, "db/report", "VIEW", None), (7, "db/mart", "TABLE", None), (8, "db/alone", "TABLE", None)]
# the procedure reads raw and writes quotes, the report and the mart read each other; the rest doesn't count
FLOWS = [(3, 1, "DATA FLOW"), (1, 2, "data flow "), (1, 2, "DATA FLOW"), (1, 1, "DATA FLOW"), (4, 1, "DATA FLOW"),
         (5, 1, "DATA FLOW"), (8, 1, "CONTAINS"), (2, 6, "DATA FLOW"), (6, 7, "DATA FLOW"), (7, 6, "DATA FLOW"), (3, 6, "DATA FLOW")]
CATALOG = "entry_type string, database_name string, schema_name string, table_name string, sub_area string, in_use string, " \
          "entity string, load_order int, staging_tables string, file_prefix string"
ENTRIES = [
    ("AREA", "dwh", "dbo", "t_policies", "claims", "s", None, None, None, None),
    ("AREA", "DWH", "DBO", "t_old", "CLAIMS", "N", None, None, None, None),
    ("AREA", "dwh", "dbo", "t_other", "sales", "S", None, None, None, None),
    ("AREA", "dwh", "dbo", "t_quotes", None, "S", None, None, None, None),
    ("ENTITY", "DWH", "dbo", "T_POLICIES", None, "S", "pol", 1, "stg1, stg2", None),
    ("ENTITY", "DWH", "dbo", "T_QUOTES", None, "S", "quo", 2, "STG2,", None),
    ("ENTITY", "DWH", "dbo", "T_OTHER", None, "S", "oth", 3, None, None),
    ("FILE", "DWH", "dbo", "stg1", None, "S", None, None, None, "FILE1(*).txt"),
    ("FILE", "DWH", "dbo", "stg2", None, "S", None, None, None, "file2"),
    ("FILE", "DWH", "dbo", "stg3", None, "S", None, None, None, "unused")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("metadata"))
    spark.createDataFrame(OBJECTS, f"object_id bigint, path string, object_type string, key_columns {KEYS}").write.parquet(
        f"{folder}/lineage_objects.parquet")
    spark.createDataFrame(FLOWS, "object_id bigint, related_id bigint, relation_type string").write.parquet(
        f"{folder}/lineage_relations.parquet")
    spark.createDataFrame(ENTRIES, CATALOG).write.parquet(f"{folder}/load_catalog.parquet")
    return folder


def rows(df, *names) -> list[tuple]:
    return sorted(tuple(row) for row in df.select(*names).collect())


def test_catalog_by_area_ignores_case_and_inactive(spark, tables):
    got = metadata.catalog_by_area(spark, tables, areas=[("DWH", "Claims")], tables=[("dwh", "t_quotes ")])
    assert [(row.table_name, row.sub_area, row.entity) for row in got.collect()] == [
        ("T_QUOTES", None, "QUO"), ("T_POLICIES", "CLAIMS", "POL")]


def test_source_files_have_a_first_use_and_a_last_consumer(spark, tables):
    got = metadata.source_file_usage(spark, tables)
    assert rows(got, "entity", "staging_table", "file_prefix", "first_use", "last_consumer") == [
        ("POL", "STG1", "FILE1", 1, "STG1"), ("POL", "STG2", "FILE2", 1, "STG2"), ("QUO", "STG2", "FILE2", 1, "STG2")]


def test_lineage_neighbors(spark, tables):
    assert rows(metadata.lineage_neighbors(spark, tables), "seed_id", "object_id", "role") == [(1, 2, "W"), (1, 3, "R")]
    assert rows(metadata.lineage_neighbors(spark, tables, ["DB/mart"]), "seed_id", "object_id", "role") == [(7, 6, "R"), (7, 6, "W")]


def test_lineage_closure_handles_cycles_and_minimum_depth(spark, tables):
    got = metadata.lineage_closure(spark, tables, ["db/mart"])
    assert rows(got, "object_id", "depth") == [(1, 3), (2, 2), (3, 2), (6, 1)]


def test_refresh_waves_put_cycles_together(spark, tables):
    got = metadata.refresh_waves(spark, tables)
    assert rows(got, "object_id", "group_id", "group_size", "wave") == [
        (1, 1, 1, 2), (2, 2, 1, 3), (3, 3, 1, 1), (6, 6, 2, 4), (7, 6, 2, 4), (8, 8, 1, 1)]


@pytest.mark.parametrize("query", [metadata.refresh_waves, metadata.lineage_closure])
def test_graph_searches_send_no_table_to_the_driver(spark, tables, query, monkeypatch):
    """A broadcast passes through the driver; one in every round would add up there."""
    plans = []

    def recorded(df, name="stage", write=graphs.cut_lineage):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, name)

    for module in (catalog, graphs, metadata):
        monkeypatch.setattr(module, "cut_lineage", recorded)
    recorded(query(spark, tables))
    assert len(plans) > 2
    assert not [plan for plan in plans if "Broadcast" in plan]


def test_overlapping_key_lists(spark, tables):
    got = metadata.overlapping_key_lists(spark, tables)
    assert rows(got, "table_id", "key_name", "other_key", "position", "key_length", "other_length") == [
        (2, "IX_A", "IX_B", 1, 2, 3), (2, "IX_A", "IX_B", 2, 2, 3)]
