"""Statistics with changes at one date, read from two loads, equal the plain statistics and the full trend history."""

import datetime as dt

import pytest

from accountlens.operators import actions, scoring
from accountlens.sources.tables import SourceTables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("tables", ["sf0001", "odd_dir"])
def test_two_loads_give_the_full_history_rows(spark, request, tables):
    inp = scoring.ScoreInputs.from_tables(SourceTables(spark, request.getfixturevalue(tables)))
    loads = sorted(r[0] for r in inp.usage.select("snapshot_date").distinct().collect())
    full = actions.metric_trends(scoring.account_stats_by_load(inp))
    for as_of in (loads[-1], loads[len(loads) // 2], loads[1] + dt.timedelta(days=1), loads[0] - dt.timedelta(days=1)):
        got = actions.stats_with_changes(inp, as_of)
        stats = scoring.account_stats(inp, as_of)
        assert rows(got.select(stats.columns)) == rows(stats), as_of
        trends = full.where(full.as_of == as_of)
        if as_of in loads:
            assert rows(got.select(trends.columns)) == rows(trends), as_of
        else:
            assert got.where("change_user_count IS NOT NULL OR change_health_score IS NOT NULL").count() == 0
