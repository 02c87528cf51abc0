"""Refreshes that only sound extracts may start, and feeds of changed prescriber profiles."""

import uuid

import pytest
from pyspark.sql import functions as F

from rxmart.plans import refresh, reports
from rxmart.plans.deliveries import check_delivery, guarded_refresh
from rxmart.plans.profile_changes import apply_profile_feed
from rxmart.sources.tables import TableStore
from tests.fixtures import golden_raw


@pytest.fixture
def store(spark):
    return TableStore(spark, f"t_{uuid.uuid4().hex[:8]}")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _versions(store):
    names = [*refresh.BRONZE_COMMENTS, *refresh.SILVER_COMMENTS, *refresh.GOLD_COMMENTS]
    return {name: sorted(store.read(name).inputFiles()) for name in names}


def _failed(checks):
    return {(r.table_name, r.check_name): (r.expected, r.actual) for r in checks.collect() if not r.passed}


def test_only_sound_deliveries_change_tables(spark, store):
    raw = golden_raw(spark)
    packs = [r[0] for r in raw["product_master"].selectExpr("trim(prd_pack_id)").collect()]
    raw["rx_sales"] = raw["rx_sales"].where(F.trim("prod_id").isin(packs))
    first = guarded_refresh(store, raw).collect()
    assert len(first) == 15 and {r.published for r in first} == {True}
    assert {r.expected for r in first if r.check_name == "rows"} == {0}
    in_use = _versions(store)
    unsound = {
        ("prescriber_address", "columns"): raw | {"prescriber_address": raw["prescriber_address"].drop("zip_code")},
        ("product_master", "rows"): raw | {"product_master": raw["product_master"].limit(len(packs) // 2)},
        ("rx_sales", "known_packs"): raw | {"product_master": raw["product_master"].selectExpr(
            "* except (prd_pack_id)", "concat(prd_pack_id, '.0') prd_pack_id")},
        ("zip_to_terr", "rows"): {name: df for name, df in raw.items() if name != "zip_to_terr"},
    }
    for check, delivery in unsound.items():
        result = guarded_refresh(store, delivery)
        assert check in _failed(result) and not any(r.published for r in result.collect())
        assert _versions(store) == in_use
    assert _failed(check_delivery(store, unsound["prescriber_address", "columns"])) == {("prescriber_address", "columns"): (6, 5)}
    assert all(r.published for r in guarded_refresh(store, raw).collect())
    changed = _versions(store)
    assert all(changed[name] != files for name, files in in_use.items() if files)


def test_latest_profile_changes_hold_in_any_order(spark, store):
    refresh.refresh_tables(store, golden_raw(spark))
    before = {r.prescriber_id: tuple(r) for r in store.read("sl_prescriber").collect()}
    gone, changed, *_ = sorted(before)
    schema = store.read("sl_prescriber").schema.simpleString()[7:-1].replace(":", " ") + ", change_number int, deleted boolean"

    def feed(*changes):
        return spark.createDataFrame([(i, "New", "Name", None, specialty, number, specialty is None)
                                      for i, number, specialty in changes], schema)

    late, early = feed((gone, 2, None), (changed, 3, "CARD"), ("LATE", 1, "URO"), (None, 1, "X")), feed((gone, 1, "FM"), (changed, 2, None))
    expected = {i: row for i, row in before.items() if i != gone} | {
        i: (i, "New", "Name", None, specialty) for i, specialty in ((changed, "CARD"), ("LATE", "URO"))}
    for part in (late, early, late.union(late), feed()):
        gold = apply_profile_feed(store, part)
        assert {r.prescriber_id: tuple(r) for r in store.read("sl_prescriber").collect()} == expected
        sales, profiles = store.read("sl_sales"), store.read("sl_prescriber")
        assert _rows(gold["g_product_sales_by_specialty"]) == _rows(
            reports.g_product_sales_by_specialty(sales, profiles, store.read("sl_product_master")))
        assert _rows(store.read("g_top5_physicians_by_city")) == _rows(
            reports.g_top5_physicians_by_city(sales, profiles, store.read("sl_prescriber_address")))
    restored = apply_profile_feed(store, feed((gone, 3, "NP")))
    assert store.read("sl_prescriber").where(f"prescriber_id = '{gone}'").first().specialty == "NP"
    assert restored["g_product_sales_by_specialty"].where("specialty = 'NP'").count() > 0
