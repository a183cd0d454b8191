"""Demand revisions on deliveries made up for the tests."""

import datetime as dt

import pytest

from zonecast.plans import revision_jobs
from zonecast.plans.revision_jobs import RevisionStore
from zonecast.sources.tables import TRIP_BATCHES

DAY, NEXT = dt.date(2025, 3, 3), dt.date(2025, 3, 4)


def at(day, hour):
    return dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc)


def line(batch, number, day, arrived, time="08:15:00", zone="7"):
    return (batch, number, day, arrived, f"{day} {time}", zone)


FIRST = [
    line(1, 1, DAY, at(4, 1)), line(1, 2, DAY, at(4, 2)), line(1, 2, DAY, at(4, 2)),
    line(2, 1, NEXT, at(5, 1)), line(3, 1, NEXT, at(5, 3), zone=None),
]
LATE = [line(4, 1, DAY, at(9, 1)), line(5, 1, DAY, at(9, 1), "09:00:00"), line(6, 1, DAY, at(10, 1), zone="8")]


@pytest.fixture
def store(spark, tmp_path):
    return RevisionStore(spark, str(tmp_path))


@pytest.fixture
def zones(spark):
    return spark.createDataFrame([(7, "Quay"), (8, "Mill")], "zone_id int, zone string")


def held(frame, hour=8, zone=7, day=DAY):
    rows = frame.where(f"zone_id = {zone} and timestamp = timestamp_ntz'{day} {hour:02}:00:00'").collect()
    return sorted((r["version"], r["trip_count"], r["known_to"] is None) for r in rows)


def test_a_late_delivery_adds_versions_to_its_own_day_only(spark, store, zones):
    assert store.publish(spark.createDataFrame(FIRST, TRIP_BATCHES), zones) == [DAY, NEXT]
    assert store.versions().count() == 2 * 2 * 24
    assert held(store.versions()) == [(1, 2, True)]
    assert store.publish(spark.createDataFrame(FIRST + LATE + FIRST, TRIP_BATCHES), zones) == [DAY]
    assert held(store.versions()) == [(1, 2, False), (2, 3, True)]
    assert held(store.versions(), 9) == [(1, 0, False), (2, 1, True)]
    assert held(store.versions(), 8, 8) == [(1, 0, False), (2, 1, True)]
    assert held(store.versions(), day=NEXT) == [(1, 1, True)]
    assert store.publish(spark.createDataFrame(FIRST + LATE, TRIP_BATCHES), zones) == []


def test_demand_as_known_at_a_moment(spark, store, zones):
    store.publish(spark.createDataFrame(FIRST + LATE, TRIP_BATCHES), zones)
    # A batch counts from its last line on.
    totals = [store.known_at(at(*moment)).groupBy().sum("trip_count").first()[0] for moment in ((4, 1), (4, 2), (5, 1), (9, 1), (10, 1))]
    assert totals == [None, 2, 3, 5, 6]


def test_ignored_batches_keep_their_failing_rule(spark, store, zones):
    store.publish(spark.createDataFrame(FIRST, TRIP_BATCHES), zones)
    assert [(r["batch_id"], r["batch_date"], r["status"]) for r in store.ignored_batches().collect()] == [(3, NEXT, "null_zone")]


def test_a_run_that_fails_halfway_leaves_the_earlier_state(spark, store, zones, monkeypatch):
    store.publish(spark.createDataFrame(FIRST, TRIP_BATCHES), zones)
    with monkeypatch.context() as patch:
        patch.setattr(revision_jobs, "write_manifest", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.publish(spark.createDataFrame(FIRST + LATE, TRIP_BATCHES), zones)
    assert held(store.versions()) == [(1, 2, True)]
    assert store.publish(spark.createDataFrame(FIRST + LATE, TRIP_BATCHES), zones) == [DAY]
    assert held(store.versions()) == [(1, 2, False), (2, 3, True)]


def test_nothing_delivered(spark, store, zones):
    assert store.publish(spark.createDataFrame([], TRIP_BATCHES), zones) == []
    assert store.versions().count() == 0
