"""Queries over the warehouse's own metadata: load catalogue, lineage and exported keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carril.functions.codes import code
from carril.operators.catalog import lineage_closure as closure
from carril.operators.graphs import cycle_groups, order_nodes
from carril.session import cut_lineage
from carril.sources.tables import read_table

SCRATCH = "PROD//SRV1//TMP//"
MART_SEED = "prod//srv1//mart//dbo//obj_0000000_00"


def _flows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Objects that count for lineage, and the data flows between two of them."""
    objects = read_table(spark, tables_dir, "lineage_objects").select("object_id", "path", "object_type").where(
        (code("object_type") != "CHAIN") & ~code("path").startswith(SCRATCH))
    flows = read_table(spark, tables_dir, "lineage_relations").where(code("relation_type") == "DATA FLOW").select(
        "object_id", "related_id").distinct()
    ids = objects.select("object_id").hint("merge")
    return objects, (flows.join(ids, "object_id", "left_semi")
                     .join(ids.withColumnRenamed("object_id", "related_id"), "related_id", "left_semi"))


def _paths(paths: Sequence[str]) -> Column:
    return code("path").isin([path.strip().upper() for path in paths])


def lineage_neighbors(spark: SparkSession, tables_dir: str, seeds: Sequence[str] | None = None) -> DataFrame:
    """Direct neighbours of each seed: what it reads (role R) and what it writes (W).

    Seeds are the objects with the given paths, by default every procedure.
    """
    objects, flows = _flows(spark, tables_dir)
    chosen = objects.where(code("object_type") == "PROCEDURE" if seeds is None else _paths(seeds)).select(
        F.col("object_id").alias("seed_id"))
    flows = flows.where("object_id <> related_id")
    both = flows.select(F.col("related_id").alias("seed_id"), "object_id", F.lit("R").alias("role")).union(
        flows.select("object_id", "related_id", F.lit("W")))
    return both.join(chosen, "seed_id", "left_semi").join(objects, "object_id").select(
        "seed_id", "object_id", "role", "path", "object_type")


def lineage_closure(spark: SparkSession, tables_dir: str, seeds: Sequence[str] = (MART_SEED,)) -> DataFrame:
    """Everything the seeds read from, directly or through other objects, with the least depth."""
    objects, flows = _flows(spark, tables_dir)
    found = closure(flows.withColumn("relation_type", F.lit("data_flow")), objects.where(_paths(seeds)))
    return found.join(objects.hint("merge"), "object_id").select("object_id", "path", "object_type", "depth")


def refresh_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order in which to refresh all objects: each after everything that it reads from.

    Objects that read each other, directly or not, are one group and have the same wave; its id is
    the smallest of theirs. Wave 1 reads from no other group. An object without flows is in wave 1.
    """
    objects, flows = _flows(spark, tables_dir)
    flows = cut_lineage(flows.select(F.col("object_id").alias("source"), F.col("related_id").alias("target")), "flows")
    cycles = cycle_groups(flows)
    grouped = cut_lineage(objects.join(cycles.hint("merge"), objects["object_id"] == cycles["node"], "left").select(
        "object_id", F.coalesce("group", "object_id").alias("group_id")), "refresh_groups")
    for end in ("source", "target"):
        flows = flows.join(grouped.withColumnRenamed("object_id", end).hint("merge"), end).drop(end).withColumnRenamed("group_id", end)
    waves = order_nodes(flows.where("source <> target").distinct()).withColumnRenamed("node", "group_id")
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return grouped.join(sizes.hint("merge"), "group_id").join(waves.hint("merge"), "group_id", "left").select(
        "object_id", "group_id", "group_size", F.coalesce("wave", F.lit(1)).cast("int").alias("wave"))


def overlapping_key_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of index keys of one table with the same column at the same position.

    Only key columns count, not those carried along, and no primary, unique or foreign keys. The
    first key of a pair is no longer than the second.
    """
    columns = read_table(spark, tables_dir, "lineage_objects").select(
        F.col("object_id").alias("table_id"), F.explode("key_columns").alias("k")).select(
        "table_id", code("k.key_name").alias("key_name"), F.col("k.position").alias("position"),
        code("k.column_name").alias("column_name"), F.coalesce("k.included", F.lit(False)).alias("included"))
    columns = columns.where("not included and key_name is not null and column_name is not null and position is not null").where(
        ~F.col("key_name").rlike("^(PK|UQ|FK)")).distinct()
    columns = columns.withColumn("key_length", F.count("*").over(Window.partitionBy("table_id", "key_name")))
    other = columns.select("table_id", "position", "column_name", F.col("key_name").alias("other_key"),
                           F.col("key_length").alias("other_length"))
    return columns.join(other, ["table_id", "position", "column_name"]).where(
        "key_name <> other_key and key_length <= other_length").select(
        "table_id", "key_name", "other_key", "position", "column_name", "key_length", "other_length")


def _pairs(first: str, second: str, pairs: Sequence[tuple[str, str]]) -> Column:
    """Whether the two codes are one of the pairs; NULL never is."""
    keys = [f"{a.strip()}\0{b.strip()}".upper() for a, b in pairs]
    return F.coalesce(F.concat(code(first), F.lit("\0"), code(second)).isin(keys), F.lit(False)) if keys else F.lit(False)


def catalog_by_area(spark: SparkSession, tables_dir: str,
                    areas: Sequence[tuple[str, str]] = (("DWH", "CLAIMS"), ("DWH", "PAYMENTS"), ("MART", "DAILY1")),
                    tables: Sequence[tuple[str, str]] = (("XDATA", "T_0000003_00"),)) -> DataFrame:
    """Load entities whose table is in use and lies in one of the areas, or is one of the tables."""
    catalog = read_table(spark, tables_dir, "load_catalog")
    names = ["database_name", "schema_name", "table_name"]
    chosen = catalog.where((code("entry_type") == "AREA") & (code("in_use") == "S")).where(
        _pairs("database_name", "sub_area", areas) | _pairs("database_name", "table_name", tables))
    entities = catalog.where(code("entry_type") == "ENTITY").select(*[code(n).alias(n) for n in names], code("entity").alias("entity"))
    return (chosen.select(*[code(n).alias(n) for n in names], code("sub_area").alias("sub_area")).join(entities, names)
            .select(*names, "sub_area", "entity").distinct().orderBy("database_name", "sub_area", "entity"))


def source_file_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files behind the staging tables of each load entity, with first use and last consumer."""
    catalog = read_table(spark, tables_dir, "load_catalog")
    listed = (catalog.where(code("entry_type") == "ENTITY")
              .select(code("entity").alias("entity"), "load_order", F.explode(F.split("staging_tables", ",")).alias("t"))
              .select("entity", "load_order", code("t").alias("staging_table")).where("staging_table <> ''"))
    first = listed.groupBy("staging_table").agg(F.min("load_order").alias("first_use"))
    files = (catalog.where(code("entry_type") == "FILE")
             .select(code("table_name").alias("staging_table"),
                     code(F.regexp_replace("file_prefix", r"(?s)^([^(]*)\(.*\).*$", "$1")).alias("file_prefix")).distinct())
    used = files.join(first, "staging_table")
    last = used.groupBy("file_prefix").agg(F.max_by("staging_table", F.struct("first_use", "staging_table")).alias("last_consumer"))
    return (listed.select("entity", "staging_table").distinct().join(used, "staging_table").join(last, "file_prefix")
            .select("entity", "staging_table", "file_prefix", "first_use", "last_consumer"))


# Reference SQL (DuckDB dialect): lists all pairs of objects of which one reads from the other.

REFRESH_WAVES_SQL = """
WITH RECURSIVE o AS (SELECT object_id FROM lineage_objects
                     WHERE upper(trim(object_type)) <> 'CHAIN' AND NOT starts_with(upper(trim(path)), 'PROD//SRV1//TMP//')),
f AS (SELECT DISTINCT r.object_id AS source, r.related_id AS target FROM lineage_relations r
      JOIN o a ON a.object_id = r.object_id JOIN o b ON b.object_id = r.related_id
      WHERE upper(trim(r.relation_type)) = 'DATA FLOW' AND r.object_id <> r.related_id),
reach AS (SELECT source, target FROM f UNION SELECT r.source, f.target FROM reach r JOIN f ON f.source = r.target),
g AS (SELECT o.object_id, least(o.object_id, min(x.target)) AS group_id
      FROM o LEFT JOIN (SELECT x.* FROM reach x JOIN reach y ON x.source = y.target AND x.target = y.source) x
        ON x.source = o.object_id GROUP BY o.object_id),
e AS (SELECT DISTINCT a.group_id AS source, b.group_id AS target FROM f JOIN g a ON a.object_id = f.source
      JOIN g b ON b.object_id = f.target WHERE a.group_id <> b.group_id),
w AS (SELECT DISTINCT group_id, 1 AS wave FROM g UNION SELECT e.target, w.wave + 1 FROM w JOIN e ON e.source = w.group_id)
SELECT g.object_id, g.group_id, count(*) OVER (PARTITION BY g.group_id) AS group_size, m.wave
FROM g JOIN (SELECT group_id, max(wave) AS wave FROM w GROUP BY group_id) m ON m.group_id = g.group_id
"""
