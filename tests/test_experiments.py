"""Tests for the experiment readout, against its reference SQL and a synthetic experiment."""

import pytest

from dwellmark.operators.experiments import experiment_readout
from dwellmark.plans import traffic
from tests.support import STATEMENTS, connect_duckdb, event, make_events_df, rows


def test_readout_matches_reference_sql(spark, small_data):
    expected = sorted(
        connect_duckdb(small_data).execute(STATEMENTS["experiment_arms"]).fetchall()
    )
    assert len(expected) > 3
    for row, sql_row in zip(
        rows(traffic.experiment_readout(spark, small_data)), expected, strict=True
    ):
        assert list(row) == [
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in sql_row
        ]


def test_assigns_users_to_first_arm_and_excludes_pre_exposure_events(spark):
    def exposure(time, user_id, arm):
        return event(
            f"03-02 {time}:00", "impression", user_id, metadata=f'{{"arm": {arm}}}'
        )

    records = [
        event("03-02 09:00:00"),
        exposure("09:30", 1, 7),
        exposure("10:00", 1, '"old"'),
        exposure("10:00", 1, '"new"'),
    ]
    records += [
        event("03-02 10:00:00"),
        exposure("10:00", 2, '"old"'),
        exposure("10:00", 3, '"new"'),
    ]
    readout_df = experiment_readout(
        make_events_df(spark, records), attribute="arm", control="old"
    )
    assert rows(readout_df.filter("metric = 'ctr'")) == [
        ("new", "ctr", 1, 0, None, pytest.approx(-1 / 3), None),
        ("old", "ctr", 2, pytest.approx(1 / 3), pytest.approx(2 / 9), None, None),
    ]
    assert set(
        rows(readout_df.filter("metric = 'avg_dwell_seconds'"), "value", "std_error")
    ) == {(None, None)}
