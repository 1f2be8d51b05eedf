"""Series reports on meter channels against plain Python over the same rows."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import groupby

import bruteforce
import pytest
from pyspark.sql import functions as F

from strata.plans import meter, meter_series
from strata.sources.landing import landing_table


def latest_channels(docs, registers=True):
    """The chosen occurrence of each channel and start, from rows of (doc_id, arrived_at, xml)."""
    best = {}
    for doc_id, arrived_at, xml in docs:
        for _, at, ch in bruteforce.channels(doc_id, xml):
            key = bruteforce.channel_id(ch), bruteforce.wall(ch.attrs.get("StartDate"))
            if None in key or not registers and ch.attrs.get("IsRegister", "").strip().lower() == "true":
                continue
            best[key] = max(best.get(key, (datetime.min, -1, 0, None)), (arrived_at, doc_id, -at, ch), key=lambda o: o[:3])
    return [(doc_id, -at, key[0], key[1], ch) for key, (_, doc_id, at, ch) in best.items()]


def slots_of(s):
    """Start, length and number of the slots of an interval set, None if it has none."""
    period, declared = bruteforce.period_of(s), (s.attrs.get("NumberOfReadings") or "").strip()
    start, end = (bruteforce.wall(period.attrs.get(k)) if period is not None else None for k in ("StartTime", "EndTime"))
    if start and end and end > start and declared.isdecimal() and int(declared):
        return start, timedelta(microseconds=((end - start) // timedelta(microseconds=1)) // int(declared)), int(declared)
    return None


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return [tuple(r) for r in landing_table(spark, data_dir, "meter_docs").select("doc_id", "arrived_at", "xml").collect()]


def test_filled_series(spark, data_dir, docs):
    expected = {}
    for doc_id, at, name, _, ch in latest_channels(docs):
        for set_pos, s in enumerate(bruteforce.sets_of(ch)):
            if not (slots := slots_of(s)) or slots[1] < timedelta(minutes=1):
                continue
            values = dict(enumerate(bruteforce.number(r.attrs.get("VALUE")) for r in bruteforce.readings_of(s)))
            known = [k for k in range(slots[2]) if values.get(k) is not None]
            for k in range(slots[2]):
                low, high = max((i for i in known if i <= k), default=None), min((i for i in known if i >= k), default=None)
                if low == high:
                    value, source = (None, "none") if low is None else (values[k], "measured")
                elif None in (low, high):
                    value, source = values[high if low is None else low], "carried"
                else:
                    value, source = values[low] + (values[high] - values[low]) * (k - low) / (high - low), "interpolated"
                expected[doc_id, at, set_pos, k] = (name, slots[0] + k * slots[1], value, source)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in meter_series.meter_filled_series(spark, data_dir).collect()}
    assert found.keys() == expected.keys() and {v[3] for v in found.values()} == {"measured", "interpolated", "carried", "none"}
    for key, (name, start, value, source) in expected.items():
        assert found[key] == (name, start, pytest.approx(value) if value is not None else None, source)


def test_coincident_peak(spark, data_dir, docs):
    hours = defaultdict(lambda: defaultdict(list))
    for _, _, name, _, ch in latest_channels(docs, registers=False):
        for s in bruteforce.sets_of(ch):
            if slots := slots_of(s):
                for k, r in enumerate(bruteforce.readings_of(s)):
                    value = bruteforce.number(r.attrs.get("VALUE"))
                    if value is not None:
                        hour = (slots[0] + k * slots[1]).replace(minute=0, second=0, microsecond=0)
                        hours[hour][name].append(value)
    expected = {}
    for month, own in groupby(sorted(hours), key=lambda h: (h.year, h.month)):
        peak = min(own, key=lambda h: (-round(sum(map(sum, hours[h].values())), 6), h))
        system = sum(map(sum, hours[peak].values()))
        expected |= {(date(*month, 1), c): (peak, sum(v), system, sum(v) / system) for c, v in hours[peak].items()}
    found = {tuple(r)[:2]: tuple(r)[2:] for r in meter_series.meter_coincident_peak(spark, data_dir).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k][0] == v[0] and found[k][1:] == pytest.approx(v[1:]) for k, v in expected.items())


def daily_totals(docs):
    """Total and channel by day of the chosen deliveries, null where no value is a number."""
    found = defaultdict(list)
    for _, _, name, start, ch in latest_channels(docs, registers=False):
        for s in bruteforce.sets_of(ch):
            found[name, start.date()] += [bruteforce.number(r.attrs.get("VALUE")) for r in bruteforce.readings_of(s)]
    totals = {key: [v for v in values if v is not None] for key, values in found.items()}
    return {key: round(sum(values), 6) if values else None for key, values in totals.items()}


def test_closed_month_corrections(spark, data_dir, docs):
    final, expected = daily_totals(docs), defaultdict(lambda: [[], [], 0, 0, 0])
    for month in (3, 4, 5):
        close = datetime(2026, month + 1, 4)
        closed = daily_totals([d for d in docs if d[1] < close])
        for name, day in final.keys() | closed.keys():
            if day.month == month:
                before, after, own = closed.get((name, day)), final.get((name, day)), expected[date(2026, month, 1), name]
                own[0].append(before)
                own[1].append(after)
                own[2] += before != after
                own[3] += before != after and before is None
                own[4] += before != after and after is None
    sums = {k: [sum(filter(None, v)) if any(x is not None for x in v) else None for v in own[:2]] + own[2:] for k, own in expected.items() if own[2]}
    found = {tuple(r)[:2]: r for r in meter_series.meter_closed_month_corrections(spark, data_dir).collect() if r.month.year == 2026 and 3 <= r.month.month <= 5}
    assert found and found.keys() == sums.keys()
    for key, (before, after, *counts) in sums.items():
        r = found[key]
        assert [r.closed_kwh, r.final_kwh] == [pytest.approx(v, abs=1e-4) if v is not None else None for v in (before, after)]
        assert r.change_kwh == pytest.approx((after or 0) - (before or 0), abs=1e-4)
        assert [r.n_days_changed, r.n_days_added, r.n_days_lost] == counts


def spans(days: dict[str, set[date]], share: float):
    first, last = min(min(d) for d in days.values()), max(max(d) for d in days.values())
    calendar = [first + timedelta(k) for k in range((last - first).days + 1)]
    silent = {d: {c for c, own in days.items() if min(own) <= d <= max(own) and d not in own} for d in calendar}
    expected = {d: sum(min(own) <= d <= max(own) for own in days.values()) for d in calendar}
    out = [d for d in calendar if expected[d] and len(silent[d]) >= share * expected[d]]
    for _, run in groupby(enumerate(out), key=lambda p: p[1] - timedelta(p[0])):
        run = [d for _, d in run]
        lost = [silent[d] for d in run]
        most = max(len(silent[d]) / expected[d] for d in run)
        yield run[0], run[-1], len(run), len(set.union(*lost)), len(set.intersection(*lost)), sum(map(len, lost)), most


def test_outage_spans(spark, data_dir):
    days = defaultdict(set)
    for doc_id, xml in landing_table(spark, data_dir, "headend_docs").select("doc_id", "xml").collect():
        for _, _, ch in bruteforce.channels(doc_id, xml):
            start = bruteforce.wall(ch.attrs.get("StartDate"))
            if start and bruteforce.channel_id(ch) is not None:
                days[bruteforce.channel_id(ch)].add(start.date())
    for share in (0.25, 0.6):
        found = sorted(map(tuple, meter_series.meter_outage_spans(spark, data_dir, share).collect()))
        expected = sorted(spans(days, share))
        assert found and [r[:6] for r in found] == [r[:6] for r in expected]
        assert [r[6] for r in found] == pytest.approx([r[6] for r in expected])
    none = spark.createDataFrame([], "servicepointchannelid string, day date")
    assert meter_series.outage_spans(none).collect() == []


def test_forecast_uses_the_past_only_and_follows_the_week(spark):
    # Made-up totals: channel a follows the week, b moved to a new level, c has one day, d starts too late.
    start, first = date(2026, 1, 5), date(2026, 3, 30)
    rows = [("a", start + timedelta(k), 10.0 + 5 * (k % 7 > 4)) for k in range(100)]
    rows += [("b", start + timedelta(k), 5.0 if k < 45 else 20.0) for k in range(100)]
    rows += [("c", start, 3.0), ("c", start + timedelta(1), None), ("d", first, 9.0)]
    daily = spark.createDataFrame(rows, "servicepointchannelid string, day date, total_kwh double")
    predicted = meter_series.forecast(daily, first, 14)
    found = {(r.servicepointchannelid, r.day): r.predicted_kwh for r in predicted.collect()}
    assert set(found) == {(c, first + timedelta(k)) for c in "abc" for k in range(14)}
    assert all(abs(found["a", d] - (10 + 5 * (d.weekday() > 4))) < 1 and found["b", d] == 20 and found["c", d] == 3 for _, d in found)
    past = meter_series.forecast(daily.where(F.col("day") < first), first, 14)
    assert {(r.servicepointchannelid, r.day): r.predicted_kwh for r in past.collect()} == found
    assert meter_series.forecast_error(predicted, daily).first().n_days == 28


def test_registers_are_left_out(spark, data_dir):
    chans = meter.channels(meter.parse_meter(landing_table(spark, data_dir, "meter_docs")))
    marks = {r[0] for r in meter_series.without_registers(chans).select("ch.@IsRegister").distinct().collect()}
    assert not any((m or "").strip().lower() == "true" for m in marks)
