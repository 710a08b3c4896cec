"""Rankings and score bins on small station tables built here."""

from datetime import date

from builders import station_row, stations
from spinrate.operators import ranking

D = date(2026, 11, 30)


def rows(spark, scores, station=1):
    return stations(spark, [station_row(D, station=station, track=t, wilson_score=s) for t, s in scores])


def test_histogram_bins(spark):
    df = rows(spark, [(1, 0.0), (2, 0.05), (3, 0.1), (4, 0.99), (5, 1.0), (6, -1.0), (7, None)])
    got = sorted((r.bin, r.station_rows) for r in ranking.score_histogram(df).collect())
    assert got == [(-1, 2), (0, 2), (1, 1), (9, 2)]


def test_top_tracks_ties_break_on_track_and_skip_unscored(spark):
    df = rows(spark, [(5, 0.5), (3, 0.5), (9, 0.9), (1, -1.0), (2, None), (4, 0.1)])
    got = [(r.rank, r.track_id) for r in ranking.top_tracks_per_station(df, k=3).orderBy("rank").collect()]
    assert got == [(1, 9), (2, 3), (3, 5)]


def test_top_tracks_per_group_uses_best_station(spark):
    df = rows(spark, [(1, 0.2), (2, 0.4)], station=1).unionByName(rows(spark, [(1, 0.8), (2, -1.0)], station=2))
    got = [(r.rank, r.track_id, r.best_score, r.stations) for r in
           ranking.top_tracks_per_group(df).orderBy("rank").collect()]
    assert got == [(1, 1, 0.8, 2), (2, 2, 0.4, 1)]


def test_score_movers(spark):
    old = rows(spark, [(1, 0.2), (2, 0.5), (3, -1.0), (4, 0.3)])
    new = rows(spark, [(1, 0.6), (2, 0.4), (3, 0.9), (4, 0.7)])
    got = [(r.rank, r.track_id) for r in ranking.score_movers(old, new).orderBy("rank").collect()]
    assert got == [(1, 1), (2, 4), (3, 2)]
