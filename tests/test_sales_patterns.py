"""Record linkage, stored totals, table parts, panels and brand patterns on small hand-made or random inputs."""

import random
import uuid
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rxmart.operators.groups import linked_groups
from rxmart.plans import conform, cube, linkage, patterns, refresh, territories, totals
from rxmart.sources.extracts import BRONZE_TABLES
from rxmart.sources.tables import TableStore
from tests.fixtures import golden_raw

SALES = "prescriber_id string, product_id string, month_num int, t_rx_unit int, t_rx_vol int, t_rx_dollar double"


def _store(spark) -> TableStore:
    return TableStore(spark, f"patterns_{uuid.uuid4().hex[:8]}")


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_similar_descriptions_equal_brute_force(spark):
    rng = random.Random(4)
    texts = {"", "A", "AB", "É", "NGUYỄN AN", "NGUYỄ AN."}
    while len(texts) < 150:
        word = "".join(rng.choices("AB É", k=rng.randint(0, 9)))
        texts |= {word, word[1:], word + "B"}
    rows = [(zip_code, text, f"{zip_code}-{i}") for i, text in enumerate(sorted(texts)) for zip_code in "12"]
    found = linkage.similar_descriptions(spark.createDataFrame(rows, "block string, description string, id string"), 2).collect()
    expected = {frozenset((a[2], b[2])) for a, b in combinations(rows, 2) if a[0] == b[0] and _edits(a[1], b[1]) <= 2}
    assert {frozenset(r) for r in found} == expected


def test_few_segments_are_sought_per_entry(spark):
    entry = spark.createDataFrame([("1", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "P1")], "block string, description string, id string")
    assert linkage.sought_segments(entry, 2).count() == 12


def test_one_person_under_several_ids(spark):
    # Made-up people: P1 to P3 are linked in a chain, P4 is the same text at another ZIP, P5 and P6 are equal.
    rows = [("P3", "Ann", "Berg", "1 Main St", "1"), ("P1", "An", "Berg", "1 Main St.,.", "1"), ("P2", "An", "Berg", "1 Main St.", "1"),
            ("P4", "Ann", "Berg", "1 Main St", "2"), ("P6", None, "Zoë", None, "1"), ("P5", None, "Zoë", None, "1")]
    entries = spark.createDataFrame(rows, "prescriber_id string, first_name string, last_name string, address_1 string, zip_code string")
    found = {tuple(r) for r in linkage.same_prescriber_ids(entries).collect()}
    assert found == {("P1", "P1", 3), ("P2", "P1", 3), ("P3", "P1", 3), ("P4", "P4", 1), ("P5", "P5", 2), ("P6", "P5", 2)}


def test_groups_of_a_long_chain(spark):
    links = spark.range(40).select(F.lpad("id", 3, "0").alias("a"), F.lpad(F.col("id") + 1, 3, "0").alias("b"))
    groups = linked_groups(links.union(spark.createDataFrame([("x", "y"), ("z", "z")], "a string, b string")))
    found = {r.id: r.group for r in groups.collect()}
    assert found == {f"{i:03}": "000" for i in range(41)} | {"x": "x", "y": "x"}


def test_parts_change_at_one_moment(spark):
    """Whenever the table is read while a correction runs, each key counts once."""
    store = _store(spark)
    first, second = (spark.createDataFrame(rows, "k long, v long") for rows in ([(1, 10), (2, 20)], [(3, 30)]))
    store.write(first, "numbers", "Numbers", "first")
    store.write_part(second, "numbers", "second")
    seen = []

    class Watched(TableStore):
        def _publish_parts(self, *args):
            seen.append(sorted(map(tuple, spark.table(self.qualified("numbers")).select("k", "v").collect())))
            super()._publish_parts(*args)

    correction = spark.createDataFrame([(1, 11), (3, 33)], "k long, v long")
    for _ in range(2):
        Watched(spark, store.namespace).replace_keys(correction, "numbers", "fix", [F.col("k")])
        assert sorted(map(tuple, store.read("numbers").collect())) == [(1, 11), (2, 20), (3, 33)]
        assert set(store.parts("numbers")) == {"first", "fix"} and store.comment("numbers") == "Numbers"
    assert seen == [[(1, 10), (2, 20), (3, 30)], [(1, 11), (2, 20), (3, 33)]]


def test_a_batch_reads_only_itself_and_stored_totals(spark, monkeypatch):
    raw, store, read = golden_raw(spark), _store(spark), []
    refresh.refresh_all(store, {**raw, "rx_sales": raw["rx_sales"].where("prod_id <> '102'")})
    original = TableStore.read_part

    def noted(self, name, *parts):
        read.append((name, *parts))
        return original(self, name, *parts)

    monkeypatch.setattr(TableStore, "read_part", noted)
    refresh.append_sales_batch(store, raw["rx_sales"].where("prod_id = '102'"), "late")
    assert {parts for parts in read if parts[0] == "sl_sales"} == {("sl_sales", "late")}


def test_totals_move_one_row_per_pair(spark):
    rows = [("P1", "A", 1, 5, 1, 0.1), ("P1", "A", 3, 2, None, 0.2), ("P1", "A", 4, None, None, None), ("P1", "A", None, 1, 1, 1.0)]
    found = totals.quarterly_totals(spark.createDataFrame(rows, SALES))
    assert {tuple(r) for r in found.collect()} == {("P1", "A", 1, 7, 1, 0.3), ("P1", "A", 4, None, None, None), ("P1", "A", None, 1, 1, 1.0)}
    keys = found._jdf.queryExecution().executedPlan().toString().split("hashpartitioning(")[1].split(", 8)")[0]
    assert keys.count("#") == 2


def test_reports_read_one_stored_row_per_pair(spark):
    store = _store(spark)
    refresh.refresh_all(store, golden_raw(spark))
    stored = totals.current_totals(store)
    pair, measures = ("prescriber_id", "product_id"), ("t_rx_unit", "t_rx_vol", "t_rx_dollar")
    expected = store.read("sl_sales").groupBy(*pair).agg(*(F.round(F.sum(m), 2) for m in measures))
    assert sorted(map(str, map(tuple, stored.select(*pair, *measures).collect()))) == sorted(map(str, map(tuple, expected.collect())))


def test_refreshed_totals_come_from_wide_rows(spark, monkeypatch):
    # Made-up rows: a pair in two wide rows, NULL cells, a quarter without any value, and rows without a key.
    raw, store, read = golden_raw(spark), _store(spark), []
    first = raw["rx_sales"].limit(1)
    gaps = first.withColumns({f"MONTH_{m}_TRX_{kind}": F.lit(None).cast(first.schema[f"MONTH_{m}_TRX_{kind}"].dataType)
                              for m in (1, 4, 5, 6) for kind in ("UNIT", "VOL", "DOLLAR")})
    raw["rx_sales"] = raw["rx_sales"].union(gaps).union(gaps.withColumn("prod_id", F.lit("GAPS"))).union(first.withColumn("psbr_id", F.lit(None)))
    original = TableStore.read_part
    monkeypatch.setattr(TableStore, "read_part", lambda self, name, *parts: read.append(name) or original(self, name, *parts))
    gold = refresh.refresh_tables(store, raw)["gold"]
    assert "sl_sales" not in read
    stored, expected = totals.current_totals(store), totals.pair_totals(store.read("sl_sales"))
    assert stored.dtypes == expected.dtypes and sorted(map(str, stored.collect())) == sorted(map(str, expected.collect()))
    silver = {name: store.read(name) for name in refresh.SILVER_COMMENTS}
    for name, report in refresh.gold_tables(refresh.conformed_from(silver)).items():
        assert sorted(map(str, gold[name].collect())) == sorted(map(str, report.collect())), name


def test_corrections_search_only_wide_rows(spark, monkeypatch):
    raw, store, searched = golden_raw(spark), _store(spark), []
    refresh.refresh_all(store, raw)
    original = TableStore.replace_keys

    def noted(self, df, name, *args):
        searched.append(name)
        return original(self, df, name, *args)

    monkeypatch.setattr(TableStore, "replace_keys", noted)
    refresh.correct_sales(store, raw["rx_sales"].where("prod_id = '102'"), "correction")
    assert searched == ["bs_sales"] and set(store.parts("sl_sales")) == set(store.parts("bs_sales"))


def test_whole_sales_are_reshaped_without_expand(spark):
    raw = golden_raw(spark)["rx_sales"]
    whole, pruned = conform.sl_sales(raw, whole=True), conform.sl_sales(raw)
    assert whole.dtypes == pruned.dtypes and sorted(map(str, whole.collect())) == sorted(map(str, pruned.collect()))
    assert "Expand" not in whole._jdf.queryExecution().executedPlan().toString()


def test_deliveries_are_read_once_and_leave_after_the_span(spark):
    store = _store(spark)

    def delivery(number):
        return spark.createDataFrame([("P1", "A", 1, number, None, 0.1), ("P1", "A", 1, None, None, 0.2)], SALES)

    for number in (1, 2, 3, 3):
        units = totals.add_delivery(store, delivery(number), number, span=2)
    again = totals.add_delivery(store, spark.createDataFrame([("P9", "B", 1, 99, 9, 9.0)], SALES), 1, span=2)
    for df in (units, again):
        assert df.agg(F.sum("t_rx_unit"), F.sum("t_rx_vol"), F.round(F.sum("t_rx_dollar"), 6)).first() == (5, None, 0.6)


def test_kept_deliveries_are_summed_without_a_shuffle(spark):
    store, raw = _store(spark), golden_raw(spark)
    sales = refresh.store_conformed(store, {name: raw[extract] for extract, name in BRONZE_TABLES.items()})["sl_sales"]
    months = [1, 3, 4, 12]
    for number, month in enumerate(months, 1):
        gold = refresh.rolling_reports(store, sales.where(F.col("month_num") == month), number)
    again = totals.add_delivery(store, sales, len(months))
    assert "Exchange" not in _plan(totals.pair_totals(again))
    silver = {name: store.read(name) for name in refresh.SILVER_COMMENTS} | {"sl_sales": sales.where(F.col("month_num").isin(months))}
    for name, report in refresh.gold_tables(refresh.conformed_from(silver)).items():
        assert sorted(map(str, gold[name].collect())) == sorted(map(str, report.collect())), name


def _product(pack: str, brand: str) -> tuple:
    return "M1", pack, "X", "10MG", "1", brand, "MNF", "Market"


PRODUCTS = ("market_code string, prd_pack_id string, product_name string, strength string, brand_id string, brand_name string, "
            "prod_mnf string, market_name string")


def test_switches_with_gaps_ties_and_returns(spark):
    # Leaders by month: A, A, none (tie), B, none, A, C.
    months = {1: "A", 2: "A", 4: "B", 6: "A", 7: "C"}
    rows = [("P1", brand, month, 5, 1, 1.0) for month, brand in months.items()]
    rows += [("P1", "A", 3, 2, 1, 1.0), ("P1", "B", 3, 2, 1, 1.0), ("P1", "C", 5, -4, 1, 1.0), ("P1", "B", 6, None, 1, 1.0)]
    products = spark.createDataFrame([_product(b, b) for b in "ABC"], PRODUCTS)
    found = patterns.brand_switching(spark.createDataFrame(rows, SALES), products).collect()
    assert sorted(tuple(r)[3:] for r in found) == [(4, "A", 2, "B", 6), (6, "B", 4, "A", None), (7, "A", 6, "C", None)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_switches_are_found_within_a_row(spark):
    found = patterns.brand_switching(spark.createDataFrame([], SALES), spark.createDataFrame([_product("A", "A")], PRODUCTS))
    assert "Window" not in _plan(found) and "SortAggregate" not in _plan(found)


def test_cube_counts_each_prescriber_once_without_multiplying_sales(spark):
    rows = [("P1", "A", 1, 5, 1, 1.1), ("P1", "B", 2, 5, 1, 1.1), ("P1", "A", 4, -5, 1, None), ("P2", "A", 1, None, 1, 0.2),
            ("P3", "X", 12, 1, 1, 0.3), (None, "X", 12, 1, 1, 0.3), ("P2", "A", None, 7, 1, 0.1)]
    products = spark.createDataFrame([_product(b, b) for b in "AB"], PRODUCTS)
    people = spark.createDataFrame([("P1", "FM"), ("P2", None)], "prescriber_id string, specialty string")
    found = cube.sales_cube(spark.createDataFrame(rows, SALES), products, people)
    assert "Expand" not in _plan(found)
    by_group = {tuple(r)[:5]: tuple(r)[5:] for r in found.collect()}
    assert by_group["", None, None, None, None] == (14, 3.1, 3)
    assert by_group["quarter", None, None, None, "Q1"] == (10, 2.4, 1)
    assert by_group["quarter", None, None, None, None] == (7, 0.1, 1)
    assert by_group["market_code,quarter", "M1", None, None, "Q2"] == (-5, None, 0)
    assert by_group["specialty", None, None, "FM", None] == (5, 2.2, 1)
    assert by_group["specialty", None, None, None, None] == (9, 0.9, 2)


def test_unusual_months_of_constant_and_short_series(spark):
    def series(prescriber, values):
        return [(prescriber, "A", m, v, 1, 1.0) for m, v in enumerate(values, 1)]

    rows = series("even", [10, 10, 10, 10, 10, 15]) + series("far", [10, 10, 10, 10, 10, 16]) + series("short", [1, 1, 1, 1, 900])
    rows += series("wide", [10, 20, 30, 40, 50, 60, None, 111])
    found = patterns.unusual_sales_months(spark.createDataFrame(rows, SALES)).collect()
    assert {tuple(r) for r in found} == {("far", "A", 6, 16, 10.0, 0.0)}


@pytest.mark.parametrize(("total", "expected"), [(8, [3, 3, 2]), (-8, [-3, -3, -2]), (0, [0, 0, 0]), (2, [1, 1, 0])])
def test_even_parts_add_up(spark, total, expected):
    parts = spark.range(1, 4).select(territories.even_part(F.lit(total), F.col("id"), F.lit(3)).alias("part")).collect()
    assert [r.part for r in parts] == expected


def test_panels_are_repeatable_and_unbiased(spark):
    units = {f"P{i}": 1 + i * i % 97 for i in range(40)}
    sales = spark.createDataFrame([(p, "A", 1, n, 1, 1.0) for p, n in units.items()] + [("P99", "A", 1, 0, 1, 1.0)], SALES)
    addresses = spark.createDataFrame([(p, "1" if p != "P1" else "2") for p in [*units, "P99"]], "prescriber_id string, zip_code string")
    zips = spark.createDataFrame([("1", "T1"), ("2", "T2")], "zip_code string, territory_code string")
    draws = [territories.prescriber_panel(sales, addresses, zips, size=10, seed=seed).withColumn("seed", F.lit(seed)) for seed in range(60)]
    rows = [r for df in draws[:1] for r in df.collect()]
    assert sorted(rows) == sorted(territories.prescriber_panel(sales.repartition(3), addresses, zips, 10, 0).withColumn("seed", F.lit(0)).collect())
    assert {(r.prescriber_id, r.est_trx_unit) for r in rows if r.territory_code == "T2"} == {("P1", 2.0)}
    assert len([r for r in rows if r.territory_code == "T1"]) == 10 and all(r.est_trx_unit >= r.trx_unit for r in rows)
    sums = []
    for df in draws[:25]:
        sums.append(df.where("territory_code = 'T1'").agg(F.sum("est_trx_unit")).first()[0])
    true = sum(units.values()) - units["P1"]
    assert abs(sum(sums) / len(sums) - true) < 0.12 * true
