"""Hand-made order families and change histories."""

from datetime import datetime

from crmflow.operators import changes


def test_parent_roots_chains_dangling_and_cycles(spark):
    rows = [(1, "N1", None), (2, "N2", 1), (3, "N3", 2), (4, "N4", 999), (5, "N5", 4),
            (6, "N6", 7), (7, "N7", 6), (8, "N8", 6), (9, "N9", 9)]
    # A chain of 20 orders hanging from order 1, so several jumping rounds are needed.
    rows += [(100 + i, f"C{i}", 100 + i - 1 if i else 3) for i in range(20)]
    orders = spark.createDataFrame(rows, "id bigint, number string, parent_id bigint")
    got = {r.order_id: (r.root_id, r.root_number, r.depth, r.dangling)
           for r in changes.order_parent_roots(orders).collect()}
    assert got[1] == (1, "N1", 0, False)
    assert got[3] == (1, "N1", 2, False)
    assert got[4] == (4, "N4", 0, True)
    assert got[5] == (4, "N4", 1, True)
    assert got[6] == (None, None, None, False) and got[7] == got[6] and got[8] == got[6]
    assert got[9] == (None, None, None, False)
    assert got[119] == (1, "N1", 22, False)
    assert len(got) == len(rows)


def test_latest_state_ties_and_versions(spark):
    t1, t2 = datetime(2024, 1, 1, 10), datetime(2024, 1, 1, 11)
    rows = [(1, "A", 5, t1, t1), (1, "A", 5, t1, t1), (1, "A", None, t2, t2), (1, "A", 6, t2, t2),
            (2, "B", None, t1, t1), (2, "B", None, t1, t2)]
    df = spark.createDataFrame(rows, "order_id bigint, number string, status_id bigint, modified_on timestamp_ntz, "
                                     "captured_at timestamp_ntz")
    got = {r.order_id: (r.status_id, r.captured_at, r.n_versions) for r in changes.latest_order_state(df).collect()}
    assert got == {1: (6, t2, 3), 2: (None, t2, 1)}
