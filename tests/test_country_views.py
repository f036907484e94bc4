"""Specialisation, expected trade and quantities against plain loops.  All flows are made up for the tests."""

import random
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from tradeflows.operators import quantities
from tradeflows.operators.exchange import expected_trade, top_trade_lanes
from tradeflows.operators.quantities import exact_medians, repair_quantities
from tradeflows.operators.specialisation import export_opportunities

FLOWS = "t long, i long, j long, k string, v double, q double"


def test_opportunities_equal_loops_over_all_product_pairs(spark):
    draw = random.Random(1)
    rows = [(year, exporter, f"{product:06d}", draw.choice([0.2, 0.9999999999, 1.0, 3.0]))
            for year in (2020, 2021) for exporter in range(1, 9) for product in range(25) if draw.random() < 0.5]
    found = export_opportunities(spark.createDataFrame(rows, "year long, exporter long, product string, rca double"), 4).collect()
    want = set()
    for year in (2020, 2021):
        strong, products, exporters = defaultdict(set), set(), set()
        for y, exporter, product, rca in rows:
            if y == year:
                products.add(product)
                exporters.add(exporter)
                if rca >= 0.999999999:
                    strong[product].add(exporter)

        def near(p, q):
            return len(strong[p] & strong[q]) / max(len(strong[p]), len(strong[q]), 1)

        for exporter in exporters:
            ranked = []
            for product in products:
                total = sum(near(product, other) for other in products if other != product)
                own = sum(near(product, other) for other in products if other != product and exporter in strong[other])
                if exporter not in strong[product] and total and round(own / total, 9) > 0:
                    ranked.append((-round(own / total, 9), product))
            want |= {(year, exporter, place + 1, product, -density) for place, (density, product) in enumerate(sorted(ranked)[:4])}
    assert {tuple(row) for row in found} == want and len(want) > 30


def test_expected_trade_keeps_the_totals_of_every_country(spark):
    draw = random.Random(2)
    rows = [(2020, draw.randrange(6), draw.randrange(6), "1", float(draw.randrange(9)), 1.0) for _ in range(80)] + [(2021, 1, 2, None, 5.0, None)]
    found = {(row.year, row.exporter, row.importer): row for row in expected_trade(spark.createDataFrame(rows, FLOWS), 200).collect()}
    assert found[2021, 1, 2].expected == 5.0 and len([key for key in found if key[0] == 2021]) == 1
    for side in (1, 2):
        for country in range(6):
            own = [row for key, row in found.items() if key[0] == 2020 and key[side] == country]
            traded = sum(row[4] for row in rows if row[0] == 2020 and row[side] == country and row[1] != row[2])
            assert sum(row.trade for row in own) == traded and sum(row.expected for row in own) == pytest.approx(traded)
    assert all(row.expected > 0 for row in found.values())


@pytest.mark.parametrize("accuracy", [10_000, 50])
def test_medians_are_exact_whatever_the_sketch_misses(spark, monkeypatch, accuracy):
    monkeypatch.setattr(quantities, "ACCURACY", accuracy)
    draw = random.Random(3)
    groups = {"one": [4.5], "two": [1.0, 2.0], "ties": [3.0] * 500 + [7.0] * 500, "odd": [draw.gauss(0, 9) for _ in range(4001)],
              "even": [float(draw.randrange(50)) for _ in range(3000)], "none": [None, None]}
    rows = spark.createDataFrame([(name, value) for name, values in groups.items() for value in values], "name string, x double").repartition(5)
    found = {row.name: row["median"] for row in exact_medians(rows, "name", "x").collect()}
    assert found == {name: median(values) for name, values in groups.items() if name != "none"}


def test_wrong_units_are_corrected_and_clean_quantities_stay(spark):
    draw = random.Random(4)
    rows = [(2020, n, 8, "10121" if n % 2 else "010121", 50.0, 50 / draw.uniform(4, 6)) for n in range(200)]
    rows += [(2020, 900, 8, "10121", 50.0, 10_000.0), (2020, 901, 8, "10121", 50.0, 0.01), (2020, 902, 8, "10121", 50.0, 1.0),
             (2020, 903, 8, "10121", 50.0, None), (2020, 904, 8, "10121", None, None), (2020, 905, 8, "7", 50.0, None), (2020, 906, 8, None, 50.0, 0.01)]
    found = {row.i: row for row in repair_quantities(spark.createDataFrame(rows, FLOWS)).collect()}
    assert all(found[n].q_status == "kept" and found[n].q == rows[n][5] for n in range(200))
    assert [(found[n].q_status, found[n].q and round(found[n].q)) for n in range(900, 907)] == [
        ("corrected", 10), ("corrected", 10), ("kept", 1), ("estimated", 10), ("missing", None), ("missing", None), ("kept", 0)]


@pytest.mark.parametrize("cells", [1, 40, 1 << 15])
def test_largest_lanes_are_exact_whatever_the_sketch_shows(spark, cells):
    draw = random.Random(5)
    rows = [(draw.choice((2020, 2021)), draw.randrange(9), draw.randrange(9), draw.choice(("10121", "010121", "7")),
             draw.choice((0.001, 1.0, 2.5, 40.0)), None) for _ in range(1500)]
    rows += [(2022, 1, 2, "7", 1.0, None), (2022, 1, 2, None, 9.0, None), (2022, 1, 3, "7", 0.0, None), (2022, 1, 3, "7", None, None)]
    totals = defaultdict(float)
    for year, exporter, importer, product, value, _ in rows:
        if value and product:
            totals[year, exporter, importer, product.zfill(6)] += value
    want = set()
    for year in (2020, 2021, 2022):
        ranked = sorted((-round(value, 3), *lane[1:]) for lane, value in totals.items() if lane[0] == year)
        want |= {(year, place, *lane, -value) for place, (value, *lane) in enumerate(ranked[:4], 1)}
    flows = spark.createDataFrame(rows, FLOWS)
    assert {tuple(row) for row in top_trade_lanes(flows, 4, cells).collect()} == want
    assert top_trade_lanes(flows.limit(0)).count() == 0
