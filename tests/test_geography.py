"""Distances and neighbourhoods on hand-made places."""

from __future__ import annotations

import datetime as dt
import math
import random
from fractions import Fraction

import pytest

from epipanel.operators.graph import linked_groups
from epipanel.operators.spatial import EARTH_KM, chained_within, places_within, sums_within
from epipanel.plans.geography import allocate_unassigned, county_unassigned_allocated, neighbourhood_rates_from, outbreaks_from
from epipanel.sources.tables import read_wide_county
from tests.conftest import data_dir


def kilometres(a, b):
    """Distance from the angle between two directions in space."""
    x, y = ((math.cos(p) * math.cos(q), math.cos(p) * math.sin(q), math.sin(p)) for p, q in ((map(math.radians, v)) for v in (a, b)))
    return EARTH_KM * 2 * math.asin(min(1, math.dist(x, y) / 2))


@pytest.mark.parametrize("radius", [0.0, 40.0, 900.0, 25_000.0])
def test_pairs_equal_those_of_all_distances(spark, radius):
    draw = random.Random(4)
    around = [(0, 0), (89.9, 10), (-89.9, -170), (45, 179.9), (45, -179.9), (12, 30)]  # poles and the date line, too
    places = [(a + draw.uniform(-0.5, 0.5) * (abs(a) < 89), b + draw.uniform(-3, 3)) for a, b in around for _ in range(12)]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "uid int, lat double, lon double")
    found = sorted(map(tuple, places_within(rows, radius).collect()))
    want = [(i, j) for i, a in enumerate(places) for j, b in enumerate(places) if i == j or kilometres(a, b) <= radius]
    assert found == want


@pytest.mark.parametrize("radius", [0.0, 150.0, 25_000.0])
def test_sums_within_equal_those_of_all_distances(spark, radius):
    draw = random.Random(5)
    around = [(0, 0), (89.9, 10), (45, 179.9), (45, -179.9), (30, 30)]
    places = [
        (i, lat + draw.uniform(-3, 3) * (lat < 89), lon + draw.uniform(-3, 3), draw.choice([None, 5.0, 7.0]),
         [draw.choice([None, float(draw.randrange(-9, 99))]) for _ in range(300)])
        for i, (lat, lon) in enumerate(around * 12)
    ]
    rows = spark.createDataFrame(places, "uid long, lat double, lon double, weight double, values array<double>")
    result = sums_within(rows, radius)
    assert "Join" not in result._jdf.queryExecution().toString()  # no row is made for a pair
    found = {(r["uid"], r["at"]): tuple(r)[2:] for r in result.collect()}
    assert len(found) == len(places) * 300
    for uid, *here, _, _ in places:
        near = [p for p in places if p[0] == uid or kilometres(here, p[1:3]) <= radius]
        for at in range(0, 300, 7):
            counted = [(p[3], p[4][at]) for p in near if p[3] is not None and p[4][at] is not None]
            sums = tuple(map(sum, zip(*counted, strict=True))) if counted else (None, None)
            assert found[uid, at] == (len(counted), *sums)


def test_chained_places_are_those_of_all_pairs_by_few_links(spark):
    draw = random.Random(8)
    places = {i: (draw.uniform(40, 50), draw.uniform(-5, 15)) for i in range(400)}
    rows = spark.createDataFrame([(i, i % 2, *p) for i, p in places.items()], "node long, week int, lat double, lon double")
    links = [tuple(r) for r in chained_within(rows, 60.0, ["week"]).collect()]
    pairs = [(i, j) for i in places for j in range(i % 2, i, 2) if kilometres(places[i], places[j]) <= 60]
    assert joined(places, links) == joined(places, pairs)
    crowd = spark.createDataFrame([(i, 0, 50.0 + i / 1e4, 10.0) for i in range(300)], "node long, week int, lat double, lon double")
    assert chained_within(crowd, 60.0, ["week"]).count() <= 8 * 300  # 44,850 pairs


def test_neighbourhood_sums(spark):
    ids = "UID long, iso2 string, iso3 string, code3 long, FIPS double, Admin2 string, Province_State string, Country_Region string, Lat double, Long_ double, Combined_Key string"
    days = ", ".join(f"d_2020_01_{day:02} double" for day in (1, 2, 8, 9))

    def county(uid, lat, *cases, name="x"):
        return (uid, "", "", 0, 1.0, name, "s", "c", lat, 10.0, "", *map(float, cases))

    cases = spark.createDataFrame([
        county(1, 50.0, 0, 0, 7, 14),
        county(2, 51.0, 10, 10, 24, 3),    # 111 km north of the first
        county(3, 52.0, 0, 0, 70, 70),     # 222 km north of it
        county(4, 50.0, 0, 0, 700, 700),   # no population
        county(5, 50.0, 0, 0, 700, 700, name=None),
    ], f"{ids}, {days}")
    deaths = spark.createDataFrame([(1, 100.0), (2, 900.0), (3, 1000.0), (4, 0.0), (5, 9.0)], "UID long, Population double")
    found = {(r["uid"], str(r["date"])): tuple(r)[2:] for r in neighbourhood_rates_from(cases, deaths).collect()}
    assert len(found) == 4 * 4
    assert found[1, "2020-01-08"] == (2, 1000.0, 3.0, 3000.0)
    assert found[1, "2020-01-09"] == (2, 1000.0, 1.0, 1000.0)
    assert found[2, "2020-01-08"][:3] == (3, 2000.0, 13.0)
    assert found[3, "2020-01-08"][:3] == (2, 1900.0, 12.0)
    assert found[4, "2020-01-08"] == found[1, "2020-01-08"]
    assert found[1, "2020-01-02"] == (0, None, None, None)
    wider = {(r["uid"], str(r["date"])): r["counties"] for r in neighbourhood_rates_from(cases, deaths, 300.0).collect()}
    assert all(wider[key] >= row[0] for key, row in found.items())


def test_unassigned_cases_are_shared_out_exactly(spark):
    draw, rows = random.Random(6), []
    for day in range(1, 25):
        counties = {f"c{i}": float(draw.choice([0, 1, 1, 2, 3, 10**9])) for i in range(draw.randrange(0, 8))}
        counties |= {"unassigned": float(draw.choice([-3, 0, 5, 17, 10**9 + 1])), "out of ab": 50.0}
        rows += [(name, name, "ab", dt.date(2021, 1, day), value) for name, value in counties.items()]
    rows += [("c0", "c0", "ab", dt.date(2021, 1, 1), None), ("x", "x", "cd", dt.date(2021, 1, 1), None)]
    found = allocate_unassigned(spark.createDataFrame(rows, "code string, county string, state string, date date, cases double")).collect()
    assert {r["county"] for r in found}.isdisjoint({"unassigned", "out of ab"})
    for day in range(1, 25):
        value = {c: v for _, c, s, d, v in rows if s == "ab" and d.day == day and v is not None}
        pool = int(value.pop("unassigned"))
        receivers = {c: int(v) for c, v in value.items() if v > 0 and c != "out of ab"}
        want = dict.fromkeys((c for c in value if c != "out of ab"), 0)
        if pool > 0 and receivers:
            shares = {c: Fraction(pool * v, sum(receivers.values())) for c, v in receivers.items()}
            want |= {c: int(share) for c, share in shares.items()}
            for c in sorted(shares, key=lambda c: (int(shares[c]) - shares[c], c))[: pool - sum(want.values())]:
                want[c] += 1
        assert {r["county"]: r["added"] for r in found if r["state"] == "ab" and r["date"].day == day} == want
    assert [tuple(r)[4:] for r in found if r["state"] == "cd"] == [(None, 0.0, None)]


def test_county_map_adds_up(spark):
    found = county_unassigned_allocated(spark, data_dir("odd"))
    assert found.groupBy("code", "county", "state", "date").count().where("count > 1").isEmpty()
    assert not found.where("added > 0").isEmpty()


def joined(nodes, links):
    """The smallest node that links reach, for each node."""
    group = {node: node for node in nodes}
    for _ in nodes:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            return group
    return group


def test_groups_follow_chains_and_circles(spark):
    draw = random.Random(2)
    links = [(i, i + 1) for i in range(100, 140)] + [(140, 100), (7, 3), (3, 9)] + [(draw.randrange(200, 260), draw.randrange(200, 260)) for _ in range(30)]
    nodes = sorted({node for link in links for node in link} | {1, 2})
    found = linked_groups(spark.createDataFrame([(n,) for n in nodes], "node long"), spark.createDataFrame(links, "a long, b long"))
    assert dict(map(tuple, found.collect())) == joined(nodes, links)


def test_outbreaks_equal_those_of_all_links(spark):
    cases, deaths = (read_wide_county(spark, data_dir("sf0.01"), measure) for measure in ("cases", "deaths"))
    people = {r["UID"]: r["Population"] for r in deaths.select("UID", "Population").collect()}
    start, hot, place = dt.date(2020, 1, 22), {}, {}
    for row in cases.dropna(subset=["FIPS", "Admin2", "Lat", "Long_"]).collect():
        place[row["UID"]] = row["Lat"], row["Long_"]
        values = row[11:]
        for i in range(7, len(values)):
            day, size = start + dt.timedelta(i), people.get(row["UID"]) or 0
            if day.weekday() == 5 and None not in (values[i], values[i - 7]) and size > 0:
                if (values[i] - values[i - 7]) / 7 / size * 1e6 >= 1000:
                    hot[day, row["UID"]] = values[i] - values[i - 7]
    near = {(a, b) for a in place for b in place if a < b and kilometres(place[a], place[b]) <= 150}
    links = [((d, u), (d + dt.timedelta(7), u)) for d, u in hot if (d + dt.timedelta(7), u) in hot]
    links += [((d, a), (d, b)) for d in {d for d, _ in hot} for a, b in near if (d, a) in hot and (d, b) in hot]
    groups = {}
    for node, group in joined(sorted(hot), links).items():
        groups.setdefault(group, []).append(node)
    want = set()
    for nodes in groups.values():
        weeks = {d: sum(hot[n] for n in nodes if n[0] == d) for d, _ in nodes}
        want.add((*min(nodes), max(weeks), len({u for _, u in nodes}), len(nodes), sum(weeks.values()), min(weeks, key=lambda d: (-weeks[d], d))))
    assert want and {tuple(r) for r in outbreaks_from(cases, deaths).collect()} == want
