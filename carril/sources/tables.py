"""Declared schemas of the raw feeds and dimensions, and a reader that enforces them."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

MONEY = "decimal(18,2)"

SCHEMAS: dict[str, str] = {
    "quote_requests": (
        "quote_id bigint, session_id string, request_id bigint, company int, status string, "
        "target_id bigint, channel string, issued_text string, generated_ts timestamp_ntz, "
        "tax_id string, postcode string, business_id string, make string, model string, "
        f"submodel string, trim_level string, model_year string, premium {MONEY}, "
        "error_code int, load_ts timestamp_ntz"
    ),
    "web_simulations": (
        "sim_id bigint, session_id string, issued_text string, tax_id string, aggregator string, "
        "vehicle_code string, postcode string, product_type int, product_subtype string, "
        "birth_text string, legacy_birth date, licence_yyyymm int, build_year int, "
        f"vehicle_value {MONEY}, premium {MONEY}, error_code int, company int, "
        "prior_insurer int, prior_years int, prior_claims int, load_ts timestamp_ntz"
    ),
    "operations": (
        "doc_id bigint, op_type string, action string, issue_date date, issue_ts timestamp_ntz, "
        "channel string, branch string, tax_id string, operator string, company int, "
        "business_id string, model_id bigint, postcode string, birth_date date, sex int, "
        f"driver_flag int, premium {MONEY}, product string, load_ts timestamp_ntz"
    ),
    "inspection_requests": (
        "doc_id bigint, handled_on date, request_type string, status string, note string, "
        f"assessor int, workshop int, amount {MONEY}, load_ts timestamp_ntz"
    ),
    "inspection_audit": (
        "doc_id bigint, handled_on date, event_type string, assessor int, operator string, "
        "product string, generated_ts timestamp_ntz"
    ),
    "policy_links": "estimate_id bigint, policy_id bigint, load_ts timestamp_ntz",
    "policy_movements": (
        "policy_id bigint, snapshot_date date, effective_from date, effective_to date, "
        "status string, product string, tax_id string, postcode string, birth_date date, "
        "plate string, model_id bigint, company int, business_id string, issue_date date, "
        f"cancel_cause string, premium {MONEY}, load_ts timestamp_ntz"
    ),
    "policy_feed": (
        "policy_id bigint, op string, generated_ts timestamp_ntz, status string, product string, "
        f"premium {MONEY}, postcode string, load_ts timestamp_ntz"
    ),
    "customer_segments": (
        "tax_id string, valid_from date, valid_to date, segment string, load_ts timestamp_ntz"
    ),
    "vehicle_models": (
        "model_id bigint, make string, model string, submodel string, trim_level string, "
        f"model_year string, vehicle_type string, price {MONEY}, description string"
    ),
    "businesses": (
        "business_id string, business_type string, company int, segment int, office string, "
        "aggregator string, name string"
    ),
    "products": (
        "product string, cover_flags string, distributor string, glass_payment string, "
        "product_type int, product_subtype string"
    ),
}

# Feeds that grow with the data set and carry an arrival time.
RAW_FEEDS = (
    "quote_requests", "web_simulations", "operations", "inspection_requests",
    "policy_links", "policy_movements", "policy_feed", "customer_segments",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` with its declared schema (no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_if_any(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """Read a path or glob with a declared schema; an empty table where nothing is there yet."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class Tables:
    """Lazy accessor: ``Tables(spark, d).operations`` reads ``d/operations.parquet``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)
