"""Table storage, layered refresh, incremental sales and streaming on the small made-up extracts."""

import os
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from rxmart import jobs
from rxmart.plans import analytics, history, refresh, reports
from rxmart.plans.layers import Conformed
from rxmart.sources.extracts import load_extract
from rxmart.sources.files import TEXT_FILES, load_text_extracts
from rxmart.sources.tables import TableStore
from rxmart.streaming.sales import market_share_stream, sales_ingest_stream
from tests.fixtures import SALES, golden_raw, schema, wide_row


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple(str(x) for x in t))


def _store(spark):
    return TableStore(spark, f"t_{uuid.uuid4().hex[:8]}")


def test_store_replaces_and_keeps_description(spark):
    store = _store(spark)
    markets = Conformed(golden_raw(spark)).markets
    store.write(markets, "sl_market_definition", "Conformed market definitions")
    again = store.write(markets, "sl_market_definition", "Conformed market definitions")
    assert again.count() == 2
    assert store.comment("sl_market_definition") == "Conformed market definitions"
    assert spark.table(store.qualified("sl_market_definition")).count() == 2


def _counts(df):
    return {r.table_name: (r.layer, r.row_count) for r in df.collect()}


def test_refresh_twice_and_after_a_partial_run(spark):
    raw = golden_raw(spark)
    clean = _store(spark)
    first = _counts(refresh.refresh_all(clean, raw))
    assert len(first) == 20
    assert first["sl_sales"] == ("silver", 72) and first["bs_sales"] == ("bronze", 7)
    assert first["g_top_10_districts_by_sales"] == ("gold", 5)
    assert _counts(refresh.refresh_all(clean, raw)) == first
    partial = _store(spark)
    refresh.store_bronze(partial, raw)
    partial.write(clean.read("sl_sales").limit(5), "sl_sales")
    assert _counts(refresh.refresh_all(partial, raw)) == first
    for name in ("g_market_share", "g_top5_physicians_by_city", "sl_prescriber"):
        assert _rows(partial.read(name)) == _rows(clean.read(name))
    assert clean.comment("g_market_share") == refresh.GOLD_COMMENTS["g_market_share"]
    gaps = {r.report_name: r.unit_gap for r in refresh.reconcile_stored(clean).collect()}
    assert gaps["g_market_share"] == 0 and len(gaps) == 5


def test_refreshes_at_the_same_time_all_succeed(spark):
    raw, store = golden_raw(spark), _store(spark)
    with ThreadPoolExecutor(3) as pool:
        results = [f.result() for f in [pool.submit(refresh.refresh_all, store, raw) for _ in range(3)]]
    first, *others = [_counts(r) for r in results]
    assert first["sl_sales"] == ("silver", 72) and others == [first, first]
    assert store.read("sl_sales").count() == 72


def test_failed_store_leaves_the_old_rows(spark):
    store = _store(spark)
    store.write(spark.range(5), "numbers", "Numbers")
    with pytest.raises(Exception, match="stop here"):
        store.write(spark.range(9).withColumn("id", F.when(F.col("id") < 8, F.col("id")).otherwise(
            F.raise_error(F.lit("stop here")).cast("long"))), "numbers", "Numbers")
    assert store.read("numbers").count() == 5


def test_store_accepts_other_columns_and_descriptions(spark):
    store = _store(spark)
    store.write(spark.range(5), "numbers", "Numbers")
    store.write(spark.range(3).selectExpr("id", "'a' letter"), "numbers", "Owner's numbers")
    store.write(spark.range(4).selectExpr("id", "'b' letter"), "numbers", "It's new")
    assert store.read("numbers").columns == ["id", "letter"] and store.read("numbers").count() == 4
    assert store.comment("numbers") == "It's new"


def test_jobs_build_from_the_folder_they_are_given(spark, data_root):
    namespace = _store(spark).namespace
    for scale in ("sf0.001", "sf0.01"):
        folder = os.path.join(data_root, scale)
        expected = 12 * load_extract(spark, folder, "rx_sales").where(
            "psbr_id is not null and prod_id is not null").count()
        assert _counts(jobs.build_conformed(spark, folder, namespace))["sl_sales"] == ("silver", expected)


class _Stopped(Exception):
    pass


class _StoppingStore(TableStore):
    """Stops before its n-th write."""

    def __init__(self, spark, namespace, writes):
        super().__init__(spark, namespace)
        self.left = writes

    def _count(self):
        self.left -= 1
        if self.left < 0:
            raise _Stopped

    def write(self, *args, **options):
        self._count()
        return super().write(*args, **options)

    def write_part(self, *args):
        self._count()
        return super().write_part(*args)


def test_batch_equals_full_refresh_after_a_stop_at_any_write(spark):
    raw = golden_raw(spark)
    first, second = raw["rx_sales"].randomSplit([0.5, 0.5], seed=3)
    full = _store(spark)
    refresh.refresh_all(full, raw)
    incremental = _store(spark)
    refresh.refresh_all(incremental, {**raw, "rx_sales": first})
    for writes in range(7):
        with pytest.raises(_Stopped):
            refresh.append_sales_batch(_StoppingStore(spark, incremental.namespace, writes), second, "late")
    for _ in range(2):
        gold = refresh.append_sales_batch(incremental, second, "late")
        refresh.store_reports(incremental, {name: incremental.read(name) for name in refresh.SILVER_COMMENTS})
        for name in ("bs_sales", "sl_sales", *refresh.GOLD_COMMENTS):
            assert _rows(incremental.read(name)) == _rows(full.read(name)), name
        assert _rows(gold["g_market_share"]) == _rows(full.read("g_market_share"))


def test_unchanged_batch_is_recognised_and_a_changed_one_replaces_it(spark):
    raw, store = golden_raw(spark), _store(spark)
    refresh.refresh_tables(store, raw | {"rx_sales": raw["rx_sales"].where("prod_id <> '102'")})
    late, moved = (spark.createDataFrame([wide_row("P2", "102", {month: (3, 3, 9.0)})], schema("rx_sales")) for month in (3, 4))
    first = refresh.append_sales_batch(store, late, "late")
    again = refresh.append_sales_batch(_StoppingStore(spark, store.namespace, 0), late, "late")
    assert all(_rows(again[name]) == _rows(first[name]) for name in refresh.GOLD_COMMENTS)
    with pytest.raises(_Stopped):
        refresh.append_sales_batch(_StoppingStore(spark, store.namespace, 0), late.union(late), "late")
    trend = refresh.append_sales_batch(store, moved, "late")["g_brand_sales_trend_qtr"]
    assert {r.quarter for r in trend.where("brand_name = 'BETA' and trx_unit = 3").collect()} == {"Q2"}
    store.write(store.read("sl_prescriber"), "sl_prescriber")
    with pytest.raises(_Stopped):
        refresh.append_sales_batch(_StoppingStore(spark, store.namespace, 0), moved, "late")


def test_correction_equals_refresh_on_corrected_sales(spark):
    raw, store, full = golden_raw(spark), _store(spark), _store(spark)
    refresh.refresh_all(store, {**raw, "rx_sales": raw["rx_sales"].where("prod_id <> '102'")})
    before = refresh.append_sales_batch(store, raw["rx_sales"].where("prod_id = '102'"), "late")["g_market_share"]
    new = [("p1 ", "101", {1: (1, 10, 5.0)}), ("P2", " 102", {2: (3, 3, 9.0)}), ("P2", "102", {5: (1, 1, 1.0)})]
    kept = [s for s in SALES if s[:2] not in (("P1", "101"), ("p2", "102"))]
    expected = [spark.createDataFrame([wide_row(*s) for s in rows], schema("rx_sales")) for rows in (new, kept + new)]
    refresh.refresh_all(full, {**raw, "rx_sales": expected[1]})
    for _ in range(2):
        after = refresh.correct_sales(store, expected[0], "correction")["g_market_share"]
        for name in ("bs_sales", "sl_sales", *refresh.GOLD_COMMENTS):
            assert _rows(store.read(name)) == _rows(full.read(name)), name
    changes = {r.product_id: tuple(r)[1:] for r in analytics.market_share_changes(before, after).collect()}
    assert changes["101"] == (45, 16, 300.0, 155.0, 39.13, 80.0) and changes["201"] == (5, 5, 25.0, 25.0, 100.0, 100.0)


def test_profile_history_over_loads(spark):
    store = _store(spark)
    columns = "prescriber_id string, specialty string"
    loads = [[("P1", "CARD"), ("P2", None), ("P3", "NEUR")], [("P1", "FM"), ("P2", None)], [("P1", "CARD"), ("P2", None), ("P3", "NEUR")]]
    expected = [("P1", "CARD", 1, 1), ("P1", "CARD", 3, None), ("P1", "FM", 2, 2), ("P2", None, 1, None),
                ("P3", "NEUR", 1, 1), ("P3", "NEUR", 3, None)]
    wrong = spark.createDataFrame([("P9", "FM")], columns)
    for number, load in enumerate(loads, 1):
        for profiles in (wrong, spark.createDataFrame(load, columns), spark.createDataFrame(load, columns)):
            history.load_profiles(store, profiles, number)
    assert _rows(store.read("prescriber_history")) == expected


def test_refresh_from_delimited_text(spark):
    raw, folder = golden_raw(spark), tempfile.mkdtemp(prefix="rxmart-feed-")
    for extract, file in TEXT_FILES.items():
        named = raw[extract].toDF(*(c.replace("_", " ") for c in raw[extract].columns))
        (named.write.option("header", "true").option("sep", "|").option("escape", '"')
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .csv(os.path.join(folder, file)))
    expected, loaded = _store(spark), _store(spark)
    tables = refresh.refresh_tables(expected, raw)
    refresh.refresh_tables(loaded, load_text_extracts(spark, folder))
    for named in tables.values():
        for name in named:
            assert _rows(loaded.read(name)) == _rows(expected.read(name)), name


def test_stored_views_read_no_sales(spark):
    store = _store(spark)
    refresh.refresh_all(store, golden_raw(spark))
    views = refresh.stored_report_views(store, "ORVANEX_PHARMA")
    files = {f.split(f"{store.namespace}.db/")[1].split("/")[0] for f in views.inputFiles()}
    assert files == set(refresh.GOLD_COMMENTS)
    whole = views.where("manufacturer is null and report_name = 'g_market_share'")
    assert whole.count() == store.read("g_market_share").count()
    own = views.where("manufacturer = 'ORVANEX_PHARMA'")
    assert own.where("prod_mnf <> 'ORVANEX_PHARMA' or report_name = 'g_top5_physicians_by_city'").isEmpty()


def test_streams_restart_without_loss_or_repeats(spark):
    raw = golden_raw(spark)
    base = tempfile.mkdtemp(prefix="rxmart-stream-")
    incoming = os.path.join(base, "in")
    first, second = raw["rx_sales"].randomSplit([0.5, 0.5], seed=5)
    c, store = Conformed(raw), _store(spark)
    for i, wave in enumerate((first, second)):
        wave.coalesce(2).write.parquet(os.path.join(incoming, f"w{i}"))
        sales_ingest_stream(spark, os.path.join(incoming, "*"), os.path.join(base, "long"),
                            os.path.join(base, "ck1"), max_files_per_trigger=1).awaitTermination()
        market_share_stream(spark, os.path.join(incoming, "*"), c.products, store, "share",
                            os.path.join(base, "ck2"), max_files_per_trigger=1).awaitTermination()
    assert _rows(spark.read.parquet(os.path.join(base, "long"))) == _rows(c.sales)
    assert _rows(store.read("share")) == _rows(reports.g_market_share(c.sales, c.products))


def test_scan_table_by_bare_and_qualified_name(spark):
    from rxmart.sources.tables import scan_table

    store = _store(spark)
    assert not store.exists("sl_market_definition")
    store.write(Conformed(golden_raw(spark)).markets, "sl_market_definition")
    assert store.exists("sl_market_definition")
    assert scan_table(spark, "sl_market_definition", store.namespace).count() == 2
    spark.sql(f"USE `{store.namespace}`")
    try:
        assert scan_table(spark, "sl_market_definition").count() == 2
    finally:
        spark.sql("USE default")
