"""The station dimension with history, and publishing by several sessions."""

from __future__ import annotations

import datetime as dt
import tempfile
import threading

import pytest

from martwright.plans import stations
from martwright.sources.storage import PublishConflict, TableStore

COLUMNS = "source_system string, station_id long, station_name string, region_id long, region_name string"


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="stations-test-", dir="/tmp"))


def test_lists_extend_the_history(spark):
    store = _store(spark)
    first = [("PRCS", 1, "Leek", 5, "North"), ("PRCS", 2, None, None, None), ("PS_WALES", 1, "Bala", 7, "West")]
    second = [("PRCS", 1, "Leek New", 5, "North"), ("PRCS", 2, None, None, None), ("PRCS", 3, "Rhyl", 5, "North")]
    stations.apply_station_list(store, spark.createDataFrame(first, COLUMNS), None)
    old_keys = {r.station_history_key: r.station_id for r in stations.station_history(store).collect()}
    stations.apply_station_list(store, spark.createDataFrame(second, COLUMNS), "2018-01-01 00:00:00")
    moved = dt.datetime(2018, 1, 1)
    rows = sorted(stations.station_history(store).collect())
    assert [tuple(r)[1:] for r in rows] == [
        (*first[0], None, moved), (*first[1], None, None), (*first[2], None, None),
        (*second[0], moved, None), (*second[2], moved, None)]
    assert {r.station_history_key: r.station_id for r in rows[:3]} == old_keys
    for valid_from, listed in ((None, first), ("2018-01-01 00:00:00", second)):
        stations.apply_station_list(store, spark.createDataFrame(listed, COLUMNS), valid_from)
    assert sorted(stations.station_history(store).collect()) == rows
    with pytest.raises(ValueError):
        stations.apply_station_list(store, spark.createDataFrame(first, COLUMNS), "2017-01-01 00:00:00")


def test_one_session_wins_each_run(spark):
    store, won, start = _store(spark), [], threading.Barrier(5)

    def publish(session):
        for number in range(1, 7):
            start.wait()
            try:
                store.write_manifest("runs", {"session": session}, number)
                won.append((number, session))
            except PublishConflict:
                pass

    threads = [threading.Thread(target=publish, args=(i,)) for i in range(5)]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join()
    assert sorted(won) == [(n, store.read_manifest("runs", n)["session"]) for n in range(1, 7)]
    assert set(store.files.list_dirs(f"{store.root}/_manifests/runs")) == {f"m{n:06d}" for n in range(1, 7)}
