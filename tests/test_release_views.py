"""Merging releases and measures of specialisation, on small tables with results worked out by hand."""

import pytest

from tradeflows.operators.merge import merge_flows
from tradeflows.operators.specialisation import comparative_advantage, country_fitness

FLOWS = "t long, i long, j long, k string, v double, q double"


def test_delivered_flows_replace_stored_ones(spark):
    stored = spark.createDataFrame([
        (2020, 4, 8, "10121", 1.0, 1.0), (2020, 4, 8, "10121", 1.0, 1.0), (2020, 4, 8, None, 2.0, None),
        (2021, 4, 8, "010121", 3.0, 1.0), (2021, 4, 8, "010121", 3.0, 1.0)], FLOWS)
    delivered = spark.createDataFrame([
        (2020, 4, 8, "010121", 5.0, 1.0), (2020, 4, 8, None, 6.0, 1.0), (2020, 8, 4, "x", 7.0, 1.0), (2020, 8, 4, "x", 7.0, 1.0)], FLOWS)
    merged = merge_flows(stored, delivered)
    assert sorted((r["t"], r["i"], r["k"] or "", r["v"], r["status"]) for r in merged.collect()) == [
        (2020, 4, "", 6.0, "revised"), (2020, 4, "010121", 5.0, "revised"), (2020, 8, "x", 7.0, "added"),
        (2020, 8, "x", 7.0, "added"), (2021, 4, "010121", 3.0, "kept"), (2021, 4, "010121", 3.0, "kept")]
    again = merge_flows(merged, delivered)
    assert sorted(map(str, again.drop("status").collect())) == sorted(map(str, merged.drop("status").collect()))


def test_specialisation(spark):
    # Exporter 1 sells both products, exporter 2 only the first: by hand, it makes up 1/4 and all of their exports, and 5/8 of all.
    flows = spark.createDataFrame([
        (2020, 1, 9, "10121", 0.5, None), (2020, 1, 8, "010121", 0.5, None), (2020, 1, 8, "b", 3.0, None),
        (2020, 2, 8, "010121", 4.0, None), (2020, 3, 8, "b", 0.0, None), (2020, 3, 8, None, 2.0, None)], FLOWS)
    advantage = comparative_advantage(flows)
    assert {(r["exporter"], r["product"]): (r["exports"], r["rca"]) for r in advantage.collect()} == {
        (1, "010121"): (1.0, pytest.approx(0.4)), (1, "b"): (3.0, pytest.approx(2.0)), (2, "010121"): (4.0, pytest.approx(1.6))}
    # Each exporter is competitive in one product that no other is competitive in.
    assert sorted(map(tuple, country_fitness(advantage).collect())) == [(2020, 1, 1, 1.0), (2020, 2, 1, 1.0)]
    assert country_fitness(comparative_advantage(flows.limit(0))).count() == 0
