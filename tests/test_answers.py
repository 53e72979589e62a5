"""Customer answers, recovery outcomes and configurable link degrees."""

import datetime
import os

from paysift.operators.features import add_graph_features, link_degrees

T0 = datetime.datetime(2026, 6, 1)


def test_link_degrees_count_partners(spark):
    rows = spark.createDataFrame([(1, 7, "a", "x"), (2, 7, "b", None), (3, 8, "a", "x"), (4, None, "a", "x"), (5, 7, "A", "x")],
                                 "TransactionID long, card1 long, DeviceInfo string, P_emaildomain string")
    pairs = [("DeviceInfo", "card1", "sharing"), ("card1", "serial", "serials")]
    found = {r.TransactionID: (r.sharing, r.serials) for r in link_degrees(rows, pairs).collect()}
    assert found == {1: (2, None), 2: (1, None), 3: (2, None), 4: (None, None), 5: (1, None)}
    standard = add_graph_features(rows)
    assert link_degrees(rows).select(*standard.columns).exceptAll(standard).count() == 0
