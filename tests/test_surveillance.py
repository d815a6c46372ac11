"""Clusters and alarms against plain statements and repeated draws."""

import numpy as np

from cohortlens.operators.scan import Calendar, best_window, chance_of, log_ratio
from cohortlens.plans.surveillance import DEATHS_BY_WEEK, ONSET_CLUSTERS, onset_cluster_scan, weekly_death_monitoring
from tests.helpers import assert_same, duck


def test_clusters_equal_a_search_of_every_window(spark, odd):
    found = onset_cluster_scan(spark, odd).persist()
    assert_same(found.drop("p_value"), duck(odd), ONSET_CLUSTERS)
    assert found.where("p_value NOT BETWEEN 0 AND 1").count() == 0


def test_planted_cluster_stands_out_and_shuffled_days_do_not():
    rng = np.random.default_rng(6)
    days = np.delete(np.arange(300), [40, 41, 42, 130])          # some days without reports
    calendar = Calendar(days, rng.integers(10, 40, len(days)))
    everyone = np.repeat(calendar.days, calendar.reports)
    def scan(sample):
        own, counts = np.unique(sample, return_counts=True)
        best = best_window(own, counts, calendar, 14)
        return best, chance_of(best[0], len(sample), calendar, 14)
    planted = np.append(rng.choice(everyone, 80, replace=False), rng.choice(everyone[(everyone >= 200) & (everyone < 205)], 15, replace=False))
    best, chance = scan(planted)
    assert 198 <= best[1] and best[2] <= 206 and chance < 0.01
    chances = np.array([scan(rng.choice(everyone, 60, replace=False))[1] for _ in range(60)])
    assert abs(chances.mean() - 0.5) < 0.15 and (chances < 0.05).mean() < 0.15


def test_false_alarms_keep_their_rate(spark, odd):
    watched = weekly_death_monitoring(spark, odd).persist()
    assert_same(watched.select("cohort", "week", "deaths", "expected"), duck(odd), DEATHS_BY_WEEK)
    rng = np.random.default_rng(99)
    rows = watched.toPandas().sort_values(["cohort", "week"])
    for _, own in rows.groupby("cohort"):
        assert own["critical"].nunique() == 1
        assert list(own["alarm"]) == list(own["llr"].cummax() > own["critical"])
    # Draw again from the weekly deaths and shares, here taken from the statement's own inputs.
    weekly = duck(odd).execute(f"""
        WITH j AS ({DEATHS_BY_WEEK.rsplit('SELECT cohort, week', 1)[0]} SELECT * FROM joined)
        SELECT * FROM j ORDER BY cohort, week""").fetch_df()
    for cohort, own in weekly.groupby("cohort"):
        share, all_deaths = (own["n"] / own["all_n"]).to_numpy(), own["all_d"].to_numpy(int)
        drawn = rng.binomial(all_deaths, share, (20_000, len(own))).cumsum(axis=1)
        highest = log_ratio(drawn, (all_deaths * share).cumsum(), all_deaths.cumsum()).max(axis=1)
        critical = rows.loc[rows["cohort"] == cohort, "critical"].iloc[0]
        assert (highest > critical + 1e-9).mean() <= 0.06 and (highest >= critical - 1e-9).mean() >= 0.04
