"""Landed-file checks against a plain-Python reading of the same rules.

The hand-made files below are made up for the test: odd headers, a byte-order
mark, carriage returns, quoted prices, missing-value tokens and bad times.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest

UTC = dt.timezone.utc

MADE_UP_FILES = {
    "raw/klines/1d/AAAUSDQ_1d_2026-07-01.csv": [
        "﻿Open time,Open,High,Low,Close,Volume,Close time,Quote asset volume,Number of trades,"
        "Taker buy base asset volume,Taker buy quote asset volume,Ignore\r",
        "2026-06-01,1,2,0.5,1.5,10,2026-06-01 23:59:59,15,3,5,7.5,0\r",
        '2026-06-02 00:00:00,"1.5",NaN,N/A,1.2 ,11,2026-06-02 23:59:59,12,4,5,6,\r',
        "2026-06-02 00:00:00,1.5,NaN,N/A,1.2 ,11,2026-06-02 23:59:59,12,4,5,6,\r",
        "1780617600,1,1,1,1,1,1780703999,1,x,1,1,0\r",
        "not-a-date,1,1,1,1,1,,1,1,1,1,0\r",
        "",
    ],
    "raw/klines/4h/BBBORB_4h_2026-07-01.csv": [
        "Close,Open time,low,Open,Volume",
        "2,2026-06-01 04:00:00.000000 UTC,1,1.5,3",
        "2,2026-06-01 08:00:00.000000 UTC,1,1.5,3,extra",
        "",
        "3,2026-06-01 12:00:00.000000 UTC,1,2,4",
    ],
    "raw/klines/1h/CCCUSDQ_1h_2026-07-01.csv": ["Open time,Open,High,Low,Close"],
    "raw/klines/1h/DDDUSDQ_1h_2026-07-01.csv": [
        'Open time,"Open, first",High,Low,Close',
        "1780617600000,1,2,1,2",
        '253402300800000,"1",2,1,2',
        "178061760000,1,2,1,2",
        "99999999999,1,2,1,2",
    ],
}


@pytest.fixture(scope="module")
def made_up(spark):
    rows = [(f, i + 1, line) for f, lines in MADE_UP_FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no int, line string")


def _clean(line: str, header: bool) -> str:
    s = line[:-1] if line.endswith("\r") else line
    if header and s.startswith("﻿"):
        s = s[1:]
    return s


def _split(s: str) -> list[str]:
    return re.split(r',(?=(?:[^"]*"[^"]*")*[^"]*$)', s)


def _files(rows):
    out = {}
    for f, n, line in rows:
        out.setdefault(f, {})[n] = line
    return {f: [v[k] for k in sorted(v)] for f, v in out.items()}


def _unquote(v):
    v = v.strip()
    m = re.fullmatch(r'"(.*)"', v)
    return (m.group(1) if m else v).strip()


def _time(v):
    """Epoch microseconds of a vendor time, or None; nothing lies after the year 9999."""
    if v is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?)?(?: UTC)?", v)
    if m:
        y, mo, d, h, mi, s, frac = m.groups()
        try:
            t = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), tzinfo=UTC)
        except ValueError:
            return None
        micros = int(round(float(frac) * 1e6)) if frac else 0
        return int(t.timestamp()) * 1_000_000 + micros
    if re.fullmatch(r"\d+", v):
        micros = int(v) * (1_000 if len(v) >= 12 else 1_000_000)
        return micros if micros < 253_402_300_800_000_000 else None
    return None


def expected_status(files):
    out = {}
    for f, lines in files.items():
        names = [n.strip() for n in _split(_clean(lines[0], True))]
        bad, rows = None, 0
        for n, line in enumerate(lines[1:], start=2):
            s = _clean(line, False)
            if s == "":
                continue
            rows += 1
            if bad is None and len(_split(s)) != len(names):
                bad = n
        out[f] = ("rejected", None, bad) if bad else ("landed", rows, None)
    return out


def expected_profile(files):
    out = {}
    for f, lines in files.items():
        names = [n.strip() for n in _split(_clean(lines[0], True))]
        data, blank, malformed, dup, bad_time, times, seen = 0, 0, 0, 0, 0, [], set()
        for line in lines[1:]:
            s = _clean(line, False)
            if s == "":
                blank += 1
                continue
            data += 1
            dup += s in seen
            seen.add(s)
            fields = _split(s)
            if len(fields) != len(names):
                malformed += 1
                continue
            if "Open time" in names:
                t = _time(_unquote(fields[names.index("Open time")]))
                if t is None:
                    bad_time += 1
                else:
                    times.append(t)
        out[f] = (data, blank, malformed, dup, bad_time, min(times) if times else None, max(times) if times else None)
    return out


def _collect_lines(df):
    return [(r.file, r.line_no, r.line) for r in df.collect()]


@pytest.mark.parametrize(
    ("text", "millis"),
    [
        ("99999999999", 99_999_999_999_000),
        ("100000000000", 100_000_000_000),
        ("1780617600123", 1_780_617_600_123),
        ("253402300799999", 253_402_300_799_999),
        ("253402300800000", None),
        ("9" * 30, None),
        ("-5", None),
    ],
)
def test_epoch_numbers_are_seconds_or_milliseconds_by_their_digits(spark, text, millis):
    from pyspark.sql import functions as F

    from wickline.functions.timecols import parse_candle_time

    assert spark.range(1).select(F.unix_millis(parse_candle_time(F.lit(text)))).first()[0] == millis
