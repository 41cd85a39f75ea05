"""The conformed quote table and the widened quotes on hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest

from carril.plans import conformed, details
from carril.sources.tables import SCHEMAS

OLD, NEW = dt.datetime(2018, 12, 1), dt.datetime(2018, 12, 20)


def request(quote_id: int, session: str | None, **values) -> dict:
    return {"quote_id": quote_id, "session_id": session, "request_id": quote_id + 100, "company": 1, "status": "S", "target_id": 5,
            "channel": "O", "issued_text": "2018-11-30 10:00:00", "generated_ts": OLD, "error_code": 0, "load_ts": OLD, **values}


def simulation(sim_id: int, session: str, **values) -> dict:
    return {"sim_id": sim_id, "session_id": session, "issued_text": "2018-11-30 09:00:00", "company": 1, "error_code": 0, "load_ts": OLD, **values}


ROWS = {
    "quote_requests": [request(1, "a", business_id="firm"), request(2, None), request(3, "b", business_id="gone"), request(4, "c"),
                       request(5, "c", channel="W"), request(6, None, tax_id="12345678Z", postcode="28001", load_ts=NEW, generated_ts=NEW)],
    "web_simulations": [
        simulation(1, "a", product_type=7, product_subtype="x", prior_insurer=9, prior_claims=9),
        simulation(2, "a", product_type=7, product_subtype=" B", prior_insurer=4, aggregator="movil ", load_ts=NEW),  # the newest counts
        simulation(3, "b", product_type=7, product_subtype="other", prior_insurer=0, prior_years=0),
        simulation(4, "z", tax_id="12345678Z", postcode="28001"), simulation(5, "y", tax_id="12345678Z", postcode="28002")],
    "products": [{"product": "P1", "product_type": 7, "product_subtype": "b", "distributor": "D"},
                 {"product": "P2", "product_type": 7, "product_subtype": " "}],
    "businesses": [{"business_id": "firm", "business_type": "XX", "company": 1, "segment": 3}],
    "vehicle_models": [],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("quotes")
    for name, rows in ROWS.items():
        schema = spark.createDataFrame([], SCHEMAS[name]).schema
        spark.createDataFrame([tuple(row.get(field) for field in schema.names) for row in rows], schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_offline_quotes_take_product_and_prior_insurance_from_their_session(spark, tables):
    rows = conformed.build_quotes(spark, tables).where("source = 'O'").collect()
    assert {int(r.quote_key): (r.product, r.distributor, r.prior_insurer, r.prior_years, r.prior_claims, r.business_id) for r in rows} == {
        1: ("P1", "D", 4, 0, 0, "firm"), 2: ("ZZ", None, None, None, None, "0"), 3: ("P2", None, 0, 0, None, "0"),
        4: ("ZZ", None, None, None, None, "0"), 6: ("ZZ", None, None, None, None, "0")}


def test_a_load_recomputes_what_a_changed_row_is_linked_to(spark, tables):
    rows = conformed.build_quotes(spark, tables, since=dt.datetime(2018, 12, 10)).collect()
    offline = {int(r.quote_key) for r in rows if r.source == "O"}
    web = {int(r.quote_key) - 90_000_000_000_000_000_000 if r.quote_key > 10**19 * 9 else int(r.quote_key): r.request_id for r in rows if r.source == "W"}
    assert offline == {1, 6}  # the simulation of 1 is new, and so is 6 itself
    assert len(web) == 2 and sorted(web.values()) == [101, 106]  # simulation 2 is new, and 4 has the holder of request 6


def test_widened_quotes(spark, tables):
    got = {r.quote_id: (r.business_id, r.segment, r.channel, r.prior_insurer, r.prior_years, r.prior_claims, r.prior_source, r.product)
           for r in details.widen_quotes(spark, tables).collect()}
    assert got == {
        1: ("firm", 3, "L", 4, 0, 0, "T", "P1"), 2: ("0", None, "O", None, None, None, "N", "ZZ"),
        3: ("0", None, "O", 0, 0, None, "T", "P2"), 4: ("0", None, "O", None, None, None, "N", "ZZ"),
        5: ("0", None, "W", None, None, None, "N", "ZZ"), 6: ("0", None, "O", None, None, None, "N", "ZZ")}
