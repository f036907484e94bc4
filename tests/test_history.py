"""The history of flows across releases.  All flows are made up for the tests."""

from collections import Counter

from tradeflows.operators.history import flows_of_release, record_release, start_history
from tradeflows.operators.merge import merge_flows

FLOWS = "t long, i long, j long, k string, v double, q double"
OLD = [(2020, 4, 8, "10121", 1.0, 1.0), (2020, 4, 8, "010121", 2.0, None), (2020, 4, 8, None, 3.0, None), (2020, 4, 8, None, 3.0, None),
       (2020, 8, 4, "2", 4.0, 1.0), (2020, 8, 4, "3", 5.0, 1.0), (2020, 8, 4, "3", 5.0, 1.0)]
# A revised flow, one sent again unchanged, one that lost a copy, and a new one.
NEW = [(2020, 4, 8, "010121", 9.0, 1.0), (2020, 4, 8, None, 3.0, None), (2020, 4, 8, None, 3.0, None), (2020, 8, 4, "3", 5.0, 1.0), (2021, 8, 4, "3", 6.0, 1.0)]


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_every_release_can_be_rebuilt(spark):
    old, new = spark.createDataFrame(OLD, FLOWS), spark.createDataFrame(NEW, FLOWS)
    history = record_release(start_history(old, "V1"), new, "V2")
    assert rows(history) == Counter(
        [(*row, "V1", "V2") for row in (*OLD[:2], *OLD[5:])] + [(*row, "V1", None) for row in OLD[2:5]] + [(*row, "V2", None) for row in (NEW[0], *NEW[3:])])
    assert rows(flows_of_release(history, "V1")) == Counter(OLD)
    assert rows(flows_of_release(history, "V2")) == rows(merge_flows(old, new).drop("status"))
    assert rows(record_release(history, new, "V2")) == rows(history)
    assert rows(flows_of_release(record_release(history, old, "V3"), "V2")) == rows(flows_of_release(history, "V2"))
