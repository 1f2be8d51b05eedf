"""Histories of symbols and channels, from small files made up for the test."""

from conftest import landing

from strata.plans import histories


def _stocks(*stocks):
    return "<portfolio>" + "".join(f"<stock exchange='{x}'><symbol>{s}</symbol><price dt='n'>{p}</price></stock>" for s, x, p in stocks) + "</portfolio>"


def _write(spark, folder, name, rows):
    landing(spark, rows).write.parquet(f"{folder}/{name}.parquet")


def test_prices_and_exchanges_over_days(spark, tmp_path):
    # Files land an hour apart from 2026-03-01 00:00 on; ids 24 and up are of the next day.
    files = [(1, _stocks(("AA", "x", 10), ("aa", " X", 12))), (5, _stocks(("AA", "x", 8))), (30, _stocks(("AA", "y", 16), ("BB", "x", 1)))]
    _write(spark, tmp_path, "stock_docs", files)
    _write(spark, tmp_path, "portfolio_docs", [(60, _stocks(("AA", "X ", "N/A"), ("BB", "", 3)))])
    bars = {(r.symbol, r.day.day): tuple(r)[2:] for r in histories.stock_daily_bars(spark, str(tmp_path)).collect()}
    assert bars == {
        ("AA", 1): (10, 12, 8, 8, 3, None, None),
        ("AA", 2): (16, 16, 16, 16, 1, 8, 100),
        ("BB", 2): (1, 1, 1, 1, 1, None, None),
    }
    changes = histories.stock_price_changes(spark, str(tmp_path)).where("symbol = 'AA'").orderBy("doc_id", "stock_pos")
    assert [r.prev_price for r in changes.collect()] == [None, 10, 12, 8]
    (move,) = histories.stock_symbol_exchange_moves(spark, str(tmp_path)).collect()
    assert tuple(move)[:5] == ("AA", "x", "x", 2, 2) and (move.last_moved_at.day, move.last_moved_at.hour) == (3, 12)


def test_gaps_count_each_set_by_itself(spark, tmp_path):
    one = lambda declared, values: f"<ContiguousIntervalSet NumberOfReadings='{declared}'><Readings>" + "".join(
        f"<Reading VALUE='{v}'/>" for v in values
    ) + "</Readings></ContiguousIntervalSet>"
    channel = lambda sets: (
        "<Channels><Channel StartDate='2026-03-01T00:00:00'><ChannelID ServicePointChannelID='A:1'/>"
        f"<ContiguousIntervalSets>{sets}</ContiguousIntervalSets></Channel></Channels>"
    )
    _write(spark, tmp_path, "meter_docs", [(1, channel(one(9, [1]))), (2, channel(one(4, [1, ""]) + one(1, [1, 2, 3]) + one("", [])))])
    (row,) = histories.meter_gaps_within_day(spark, str(tmp_path)).collect()
    assert tuple(row)[2:] == (3, 1, 5, 5, 2, 1)
