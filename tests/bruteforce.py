"""Brute-force Python versions of the jobs, built on the expat tree of xmltree."""

from __future__ import annotations

import re
from datetime import datetime

import xmltree

NUMBER = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")
ISO = re.compile(r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?)(Z|[+-][0-9]{2}:?[0-9]{2})?\s*$")


def number(text):
    if text is None:
        return None
    t = text.strip()
    return float(t) if NUMBER.match(t) else None


def wall(text):
    if text is None:
        return None
    m = ISO.match(text)
    if not m:
        return None
    t = m.group(2)
    fmt = "%Y-%m-%d %H:%M" if len(t) == 5 else "%Y-%m-%d %H:%M:%S"
    try:
        return datetime.strptime(f"{m.group(1)} {t[:8]}", fmt)
    except ValueError:
        return None


def channels(doc_id, xml):
    root = xmltree.parse(xml)
    if root is None or root.tag != "Channels":
        return []
    return [(doc_id, i, c) for i, c in enumerate(root.kids("Channel"))]


def channel_id(ch):
    ids = ch.kids("ChannelID")
    return ids[0].attrs.get("ServicePointChannelID") if ids else None


def sets_of(ch):
    return [s for c in ch.kids("ContiguousIntervalSets") for s in c.kids("ContiguousIntervalSet")]


def readings_of(s):
    return [r for rs in s.kids("Readings") for r in rs.kids("Reading")]


def period_of(s):
    for tag in ("TimePerod", "TimePeriod"):
        p = s.kids(tag)
        if p:
            return p[0]
    return None


def meter_readings(docs):
    out = []
    for doc_id, xml in docs:
        for _, cpos, ch in channels(doc_id, xml):
            for spos, s in enumerate(sets_of(ch)):
                p = period_of(s)
                for rpos, r in enumerate(readings_of(s)):
                    out.append(
                        (
                            doc_id, cpos, spos, rpos, channel_id(ch), ch.attrs.get("TimeZone"),
                            wall(ch.attrs.get("StartDate")), wall(ch.attrs.get("EndDate")),
                            wall(p.attrs.get("StartTime")) if p is not None else None,
                            wall(p.attrs.get("EndTime")) if p is not None else None,
                            r.attrs.get("VALUE"), number(r.attrs.get("VALUE")), r.attrs.get("STATUSREF"),
                        )
                    )
    return out


def meter_stage(docs, limit=2.0):
    """The faithful unnest on the one-or-many dictionary view."""
    out = []
    for doc_id, xml in docs:
        for _, _, ch in channels(doc_id, xml):
            v = xmltree.value(ch)
            sets = v.get("ContiguousIntervalSets") if isinstance(v, dict) else None
            s = sets.get("ContiguousIntervalSet") if isinstance(sets, dict) else None
            if not isinstance(s, dict):
                continue
            rs = s.get("Readings")
            r = rs.get("Reading") if isinstance(rs, dict) else None
            entries = [e for e in s.values() if isinstance(e, dict) and wall(e.get("@StartTime")) is not None]
            if not isinstance(r, list):
                continue
            for e in entries:
                for item in r:
                    if not isinstance(item, dict):
                        continue
                    for k, val in item.items():
                        if not k.startswith("@"):
                            continue
                        x = number(val)
                        if x is not None and x < limit:
                            out.append(
                                (doc_id, wall(ch.attrs.get("StartDate")), wall(ch.attrs.get("EndDate")),
                                 ch.attrs.get("TimeZone"), channel_id(ch), x,
                                 wall(e.get("@StartTime")), wall(e.get("@EndTime")))
                            )
    return out
