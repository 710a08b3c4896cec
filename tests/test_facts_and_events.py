"""Fact and event operators on small rows built here, odd rows included."""

from datetime import date, datetime, timedelta, timezone

from builders import events, fact_row, facts, largest_task, listener_row, listeners
from spinrate.operators import events as ev_ops
from spinrate.operators import facts as fact_ops
from spinrate.operators import sizing
from spinrate.plans.maintenance import rollover_listeners

AS_OF = date(2026, 11, 30)


def test_validate_rules_in_order(spark):
    rows = [
        fact_row(1, AS_OF, 1, 5, grain="d"),                      # bad_grain, also negative below
        fact_row(2, AS_OF, -1, 5),                                # future_date
        fact_row(3, AS_OF, 1, None),                              # null_measure
        fact_row(4, AS_OF, 1, -2),                                # negative_measure
        fact_row(5, AS_OF, 1, 1), fact_row(5, AS_OF, 1, 2),       # conflicting_key, both rows
        fact_row(6, AS_OF, 1, 3), fact_row(6, AS_OF, 1, 3), fact_row(6, AS_OF, 1, 3),  # two repeats
        fact_row(7, AS_OF, 1, 4),                                 # clean
        fact_row(8, AS_OF, 1, None), fact_row(8, AS_OF, 1, None),  # null_measure twice, no repeat
    ]
    clean, quarantined = fact_ops.validate_listen_counts(facts(spark, rows), AS_OF)
    reasons = sorted((r.user_id, r.reason) for r in quarantined.collect())
    assert reasons == [(1, "bad_grain"), (2, "future_date"), (3, "null_measure"), (4, "negative_measure"),
                       (5, "conflicting_key"), (5, "conflicting_key"), (6, "repeated_row"), (6, "repeated_row"),
                       (8, "null_measure"), (8, "null_measure")]
    assert sorted(r.user_id for r in clean.collect()) == [6, 7]


def test_validation_has_tasks_for_its_rows(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 50)
    buckets = []

    def keep(df):
        buckets.append(df)
        return df

    fact_ops.validate_listen_counts(facts(spark, [fact_row(user, AS_OF, 1, 5) for user in range(500)]), AS_OF, keep)
    assert buckets[0].count() == 500
    assert largest_task(buckets[0]) < 150


def test_merge_replaces_buckets_and_is_idempotent(spark):
    old = facts(spark, [fact_row(1, AS_OF, 1, 5), fact_row(1, AS_OF, 1, 5), fact_row(1, AS_OF, 2, 7),
                        fact_row(1, AS_OF, 1, 9, grain="W"), fact_row(1, AS_OF, 60, 1)])
    new = facts(spark, [fact_row(1, AS_OF, 1, 6)])
    merged = fact_ops.merge_listen_counts(old, new)
    got = sorted((r.date_type, r.startdate, r.streams_count) for r in merged.collect())
    def d(age):
        return AS_OF - timedelta(days=age)
    assert got == sorted([("D", d(1), 6), ("D", d(2), 7), ("W", d(1), 9), ("D", d(60), 1)])
    again = fact_ops.merge_listen_counts(merged, new)
    assert sorted(again.collect()) == sorted(merged.collect())


def test_compact_and_purge_keep_the_rollover(spark):
    fact_rows = [fact_row(1, AS_OF, age, p) for age, p in [(0, 1), (0, 1), (3, None), (10, 4), (39, 2), (40, 8)]]
    fact_rows.append(fact_row(1, AS_OF, 3, 5, grain="W"))
    state = listeners(spark, [listener_row(1, AS_OF - timedelta(days=1))])
    base = facts(spark, fact_rows)
    expected = sorted(rollover_listeners(state, base, AS_OF).collect())
    compacted = fact_ops.compact_listen_counts(base)
    purged = fact_ops.purge_expired_facts(base, AS_OF)
    assert sorted(rollover_listeners(state, compacted, AS_OF).collect()) == expected
    assert sorted(rollover_listeners(state, purged, AS_OF).collect()) == expected
    assert purged.count() == base.count() - 1


def test_weekly_grain_check(spark):
    monday = date(2026, 11, 23)
    rows = [fact_row(1, monday, -k, 1) for k in range(7)]           # seven daily rows of 1
    rows.append(fact_row(1, monday, 0, 7, grain="W"))                # agrees
    rows.append(fact_row(2, monday, 0, 3, grain="W"))                # no daily rows
    rows.append(fact_row(3, monday, 0, None, grain="W"))             # NULL weekly value
    rows.append(fact_row(3, monday, -7, 4))                          # next week: not counted
    got = sorted((r.user_id, r.metric, r.weekly_value, r.daily_sum)
                 for r in fact_ops.weekly_grain_check(facts(spark, rows)).collect())
    assert got == [(2, "streams_count", 3, 0), (3, "streams_count", None, 0)]


T0 = datetime(2026, 11, 29, 12, tzinfo=timezone.utc)


def e(event_id, received_hours, action="play", user=1, event_hours=0):
    return {"event_id": event_id, "event_ts": T0 + timedelta(hours=event_hours),
            "received_ts": T0 + timedelta(hours=received_hours), "group_id": 1, "station_id": 1, "track_id": 1,
            "user_id": user, "action": action, "position_ms": None, "client": None}


def test_quarantine_rules_in_order(spark):
    rows = [
        e(1, 1, user=None), e(1, 2, user=None),      # null_user for every copy
        e(2, 1, action="\tPause "),                  # unknown_action
        e(3, -1),                                    # clock_skew
        e(4, 24 * 4),                                # too_late (beyond two days after the day ends)
        e(5, 1), e(5, 1), e(5, 3),                   # two repeated deliveries
        e(6, 1, action=" LIKE\t"),                   # clean
    ]
    clean, quarantined = ev_ops.quarantine_listen_log(events(spark, rows))
    got = sorted((r.event_id, r.reason) for r in quarantined.collect())
    assert got == [(1, "null_user"), (1, "null_user"), (2, "unknown_action"), (3, "clock_skew"),
                   (4, "too_late"), (5, "repeated_delivery"), (5, "repeated_delivery")]
    assert sorted(r.event_id for r in clean.collect()) == [5, 6]


def test_build_counts_each_event_once_per_utc_day(spark):
    rows = [e(1, 1), e(1, 30), e(2, 1, action="SKIP"), e(3, 1, event_hours=13),  # 13h later is the next UTC day
            e(4, 1, action="seek"), e(5, 1, user=None)]
    got = sorted((r.startdate, r.streams_count, r.skips_count) for r in
                 ev_ops.build_listen_counts(events(spark, rows)).collect())
    assert got == [(date(2026, 11, 29), 1, 1), (date(2026, 11, 30), 1, 0)]


def test_late_event_report(spark):
    rows = [e(1, 0.5), e(2, 2), e(2, 0.2), e(3, 24 * 3 + 13)]
    (r,) = ev_ops.late_event_report(events(spark, rows)).collect()
    assert (r.event_date, r.events, r.delayed_events, r.late_events) == (date(2026, 11, 29), 3, 1, 1)


def test_validation_splits_every_occurrence(spark, odd_dir):
    from spinrate.jobs import load

    fact_df = load(spark, odd_dir, "listen_counts")
    clean, quarantined = fact_ops.validate_listen_counts(fact_df, AS_OF)
    assert clean.count() + quarantined.count() == fact_df.count()
    # what stays clean is free of every rule
    assert clean.groupBy(*clean.columns).count().filter("count > 1").count() == 0
    assert clean.filter("date_type NOT IN ('D', 'W', 'M') OR startdate > DATE'2026-11-30'").count() == 0


def test_quarantine_splits_every_occurrence(spark, odd_dir):
    from spinrate.jobs import load

    log = load(spark, odd_dir, "listen_log")
    clean, quarantined = ev_ops.quarantine_listen_log(log)
    assert clean.count() + quarantined.count() == log.count()
    assert clean.select("event_id").distinct().count() == clean.count()
