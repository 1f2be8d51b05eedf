"""Typed schemas of the three landing document kinds.

Every leaf is a string. Tags that may repeat are declared as arrays so that a
repeated tag never collapses to its last value; the one-or-many view is
derived later (see ``strata.functions.values``). Narrower variants skip
subtrees a job does not need, which lets ``from_xml`` skip them while parsing.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def _many(t: T.DataType) -> T.ArrayType:
    return T.ArrayType(t, True)


# Meter interval files: root Channels, record Channel.
METER_ROOT = "Channels"
METER_RECORD = "Channel"

PERIOD = _struct(("@StartTime", S), ("@EndTime", S))
READING = _struct(("@VALUE", S), ("@STATUSREF", S))


def interval_set_type(readings: bool = True) -> T.StructType:
    fields = [
        ("@NumberOfReadings", S),
        ("TimePerod", _many(PERIOD)),
        ("TimePeriod", _many(PERIOD)),
    ]
    if readings:
        fields.append(("Readings", _many(_struct(("Reading", _many(READING))))))
    return _struct(*fields)


def channel_type(sets: bool = True, readings: bool = True) -> T.StructType:
    fields = [
        ("@StartDate", S),
        ("@EndDate", S),
        ("@TimeZone", S),
        ("@IsRegister", S),
        ("ChannelID", _many(_struct(("@ServicePointChannelID", S)))),
    ]
    if sets:
        fields.append(
            ("ContiguousIntervalSets", _many(_struct(("ContiguousIntervalSet", _many(interval_set_type(readings))))))
        )
    return _struct(*fields)


def meter_root_type(sets: bool = True, readings: bool = True) -> T.StructType:
    return _struct(("Channel", _many(channel_type(sets, readings))))


# Book catalogs: root catalog, record book.
BOOK_ROOT = "catalog"
BOOK_RECORD = "book"
BOOK_FIELDS = ("author", "title", "genre", "price", "publish_date", "description")
BOOK = _struct(("@id", S), *((f, S) for f in BOOK_FIELDS))
BOOK_ROOT_TYPE = _struct(("book", _many(BOOK)))

# Portfolio snapshots: root portfolio, record stock.
STOCK_ROOT = "portfolio"
STOCK_RECORD = "stock"
PRICE = _struct(("@dt:dt", S), ("#text", S))
STOCK = _struct(("@exchange", S), ("name", S), ("symbol", S), ("price", PRICE))
STOCK_ROOT_TYPE = _struct(("@xmlns:dt", S), ("stock", _many(STOCK)))
