"""Emerging hotspots: scores by hand, and p-values against shuffled crimes."""

from __future__ import annotations

import datetime as dt
import math
import random
import tempfile

from martwright.plans import emerging
from martwright.sources.storage import TableStore

END = dt.datetime(2025, 1, 1)


class _Tables(dict):
    """Made-up source tables."""


def _best(crimes):
    """Highest score per zone over all windows, in plain Python."""
    total, best = len(crimes), {}
    for k in range(1, 13):
        recent = [z for z, at in crimes if at >= END - dt.timedelta(days=7 * k)]
        for zone in {z for zones, _ in crimes for z in zones}:
            c, e = sum(zone in z for z in recent), sum(zone in z for z, _ in crimes) * len(recent) / total
            if c > e:
                score = c * math.log(c / e) + ((total - c) * math.log((total - c) / (total - e)) if c < total else 0)
                if score > best.get(zone, (0, 0, 0, -1))[3] + 1e-9:
                    best[zone] = (k, c, e, score)
    return best


def test_scores_and_p_values(spark):
    draw = random.Random(4)
    codes = [("QX1 2AB", ("QX", "QX1", "QX1 2")), ("qx12 3 ab", ("QX", "QX12", "QX12 3")), ("B1A4CD", ("B", "B1A", "B1A 4"))]
    crimes = []
    for _ in range(150):
        crimes.append((*draw.choice(codes), END - dt.timedelta(days=draw.randint(0, 400), seconds=1)))
    crimes += [(*codes[0], END - dt.timedelta(days=14))] * 7
    rows = [(code, at) for code, _, at in crimes] + [("QX1", END - dt.timedelta(days=1)), (None, END), (codes[0][0], END), (codes[0][0], None)]
    src = _Tables(
        pl_reported_crime=spark.createDataFrame(rows[50:], "crime_postcode string, date_reported timestamp_ntz"),
        crime_register=spark.createDataFrame([(i, i, at) for i, (_, at) in enumerate(rows[:50])] * 2,
                                             "crime_id long, location_id long, reported_date timestamp_ntz"),
        wales_location=spark.createDataFrame([(i, code) for i, (code, _) in enumerate(rows[:50])], "location_id long, post_code string"))
    store = TableStore(spark, tempfile.mkdtemp(prefix="emerging-test-", dir="/tmp"))
    found = {r.zone: r for r in emerging.emerging_hotspots(store, src, str(END)).collect()}
    plain = [(zones, at) for _, zones, at in crimes]
    expected = _best(plain)
    assert found.keys() == expected.keys()
    for zone, (weeks, count, share, score) in expected.items():
        r = found[zone]
        assert (r.weeks, r.crimes) == (weeks, count) and math.isclose(r.expected, share) and math.isclose(r.score, score)
    maxima = []
    for _ in range(300):
        times = [at for _, at in plain]
        draw.shuffle(times)
        maxima.append(max(b[3] for b in _best([(z, at) for (z, _), at in zip(plain, times)]).values()))
    for r in found.values():
        assert abs(r.p_value - sum(m >= r.score - 1e-9 for m in maxima) / len(maxima)) < 0.1
    assert emerging.emerging_hotspots(store, {k: v.limit(0) for k, v in src.items()}, str(END)).count() == 0
