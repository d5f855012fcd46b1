"""Skew-safe numbering within groups against an in-memory pandas version."""

from __future__ import annotations

import datetime as dt

import pytest

from quarry.operators.sequence import sequence_within_groups
from tests.conftest import assert_same_rows


def reference(rows, group, order, carry):
    import pandas as pd

    pdf = pd.DataFrame(rows)
    ordered = pdf.sort_values([group, *order]).reset_index(drop=True)
    ordered["seq"] = ordered.groupby(group).cumcount() + 1
    for c in carry:
        ordered[f"prev_{c}"] = ordered.groupby(group)[c].shift(1)
    return ordered


@pytest.mark.parametrize("partitions", [1, 3, 8, 29])
def test_hot_group_spanning_partitions(spark, partitions):
    base = dt.datetime(2025, 3, 1)
    # one hot user with most rows, several small users, equal times broken by the id
    rows = [{"sid": f"s{i:04d}", "user": "hot", "t": base + dt.timedelta(minutes=i // 2)} for i in range(600)]
    rows += [{"sid": f"x{u}{i}", "user": f"u{u}", "t": base + dt.timedelta(hours=i)} for u in range(12) for i in range(u + 1)]
    df = spark.createDataFrame(rows, "sid string, user string, t timestamp_ntz")
    got = sequence_within_groups(df, "user", ["t", "sid"], ["sid", "t"], partitions=partitions)
    assert got.columns == ["sid", "user", "t", "seq", "prev_sid", "prev_t"]
    ref = reference(rows, "user", ["t", "sid"], ["sid", "t"])
    expected = [(r.sid, r.user, r.t.to_pydatetime(), int(r.seq),
                 None if not isinstance(r.prev_sid, str) else r.prev_sid,
                 None if r.prev_t != r.prev_t or r.prev_t is None else r.prev_t.to_pydatetime())
                for r in ref.itertuples()]
    assert_same_rows([tuple(r) for r in got.collect()], expected)


def test_large_numbers_are_carried_exactly(spark):
    big = 2 ** 53 + 1
    df = spark.createDataFrame([("u", i, big + 2 * i) for i in range(5)], "user string, i long, n long")
    got = sequence_within_groups(df, "user", ["i"], ["n"], partitions=2).orderBy("i").collect()
    assert [r.prev_n for r in got] == [None, *[big + 2 * i for i in range(4)]]
