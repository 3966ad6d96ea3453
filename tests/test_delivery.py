"""Delivered text files: every record is stored or set aside, once."""

from __future__ import annotations

import datetime as dt
import tempfile
from concurrent.futures import ThreadPoolExecutor

from martwright.sources import delivery
from martwright.sources.storage import TableStore

HEADER = ("reported_crime_id,date_reported,date_closed,crime_status,crime_postcode,fk1_crime_type_id,fk2_station_id,"
          "batch_no,extracted_at\n")
# Made-up records; the third lacks its last field and the fourth names a date that does not exist.
RECORDS = [
    '1,2025-01-02 03:04:05.123456,, Closed ,"QX1 2AB, ""rear""\ndoor é",4,5,1,2025-01-06 00:00:00',
    '2,,2025-01-03 00:00:00,,"",,,1,2025-01-06 00:00:00.5',
    '3,2025-01-02 03:04:05,,Open,"a, b",4,5,1',
    '7,31/02/2025,,"Open, or not",x,4,5,1,2025-01-06 00:00:00',
]


def test_every_record_is_accounted_for_once(spark):
    folder = tempfile.mkdtemp(prefix="delivery-test-", dir="/tmp")
    for name in ("one", "two"):
        with open(f"{folder}/{name}.csv", "w", encoding="utf-8") as out:
            out.write(HEADER + "\n".join([*RECORDS, RECORDS[1]]) + "\n")
    store = TableStore(spark, f"{folder}/store")
    with ThreadPoolExecutor(3) as pool:
        loaded = list(pool.map(lambda _: delivery.load_file(store, f"{folder}/one.csv", "one.csv"), range(3)))
    assert sorted(loaded) == [False, False, True]
    at = dt.datetime(2025, 1, 6)
    second = (2, None, dt.datetime(2025, 1, 3), None, None, None, None, 1, at.replace(microsecond=500000), None, None)
    expected = [
        (1, dt.datetime(2025, 1, 2, 3, 4, 5, 123456), None, " Closed ", 'QX1 2AB, "rear"\ndoor é', 4, 5, 1, at, None, None),
        second, second,
        (3, *[None] * 6, 1, None, "missing_field", RECORDS[2]), (7, *[None] * 6, 1, None, "bad_value", RECORDS[3])]
    assert sorted((tuple(r) for r in delivery.loaded_records(store).collect()), key=str) == sorted(expected, key=str)
    assert (delivery.stored_feed(store).count(), delivery.rejected_records(store).count()) == (3, 2)
    both = delivery.load_files(store, {n: f"{folder}/{n}" for n in ("one.csv", "two.csv")})
    assert both.count() == 10
    assert {e["records"] for e in store.entries(delivery.LOADED).values()} == {5}
