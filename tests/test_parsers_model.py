"""Parsers against plain-Python models of their rules, on generated lines."""

import random
import re

from shoplens.functions import split_dropping_trailing
from shoplens.sources.ad_clicks import parse_click_records


def java_split(s: str, sep: str) -> list[str]:
    """String.split with a literal separator: trailing empty pieces are dropped."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def click_ok(value):
    if value is None:
        return False
    f = java_split(value, " ")
    digits = re.compile(r"[0-9]+\Z")
    return (len(f) == 5 and f[1] != "" and f[2] != "" and all(digits.match(f[i]) for i in (0, 3, 4))
            and int(f[0]) < 2 ** 63)


NUMERIC = {1, 3, 6, 7, 12}


def action_ok(line):
    f = java_split(line, "_")
    if len(f) != 13:
        return False
    for i in NUMERIC:
        if f[i] != "null" and not (re.fullmatch(r"-?[0-9]+", f[i]) and -2 ** 63 <= int(f[i]) < 2 ** 63):
            return False
    return True


def test_split_matches_java(spark):
    rnd = random.Random(3)
    values = ["".join(rnd.choice("ab _") for _ in range(rnd.randint(0, 8))) for _ in range(400)]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(split_dropping_trailing("s", " ")).collect()]
    assert got == [java_split(v, " ") for v in values]


def test_click_validity_matches_model(spark):
    rnd = random.Random(5)
    pieces = ["1772409647507", "12", "", "A", "Süd", "x1", "99999999999999999999", "-3"]
    values = [" ".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 7))) +
              rnd.choice(["", " ", "  "]) for _ in range(400)] + [None]
    rows = [(0, i, None, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, arrival_time timestamp, value string")
    got = {r["offset"] for r in parse_click_records(df).good.collect()}
    assert got == {i for i, v in enumerate(values) if click_ok(v)}
