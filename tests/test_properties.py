"""Property tests: distributed operators against brute-force versions on
small inputs built by the tests."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sitecast.operators import allocation
from sitecast.operators.radius import radius_join

R = 6_371_000.0


def haversine(lat1, lon1, lat2, lon2):
    la1, lo1, la2, lo2 = map(math.radians, (lat1, lon1, lat2, lon2))
    a = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * R * math.asin(min(1.0, math.sqrt(a)))


def planar(lat1, lon1, lat2, lon2):
    return math.sqrt(((lat2 - lat1) * 111.0) ** 2 + ((lon2 - lon1) * 64.0) ** 2)


def cluster(center_lat, center_lon, spread):
    return st.tuples(
        st.floats(max(-90.0, center_lat - spread), min(90.0, center_lat + spread)),
        st.floats(center_lon - spread, center_lon + spread).map(lambda x: ((x + 180.0) % 360.0) - 180.0),
    )


# Points near Berlin, the poles and the antimeridian, where degree grids break.
POINTS = st.one_of(cluster(52.5, 13.4, 0.05), cluster(89.995, 0.0, 0.01), cluster(-89.995, 0.0, 0.01), cluster(0.0, 179.995, 0.02))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(POINTS, min_size=1, max_size=25), st.lists(POINTS, min_size=1, max_size=12), st.sampled_from([500.0, 1000.0, 3000.0]))
def test_sphere_radius_join_equals_cross_join(spark, pts, sites, radius):
    p = spark.createDataFrame([(i, la, lo) for i, (la, lo) in enumerate(pts)], "pid int, plat double, plon double")
    s = spark.createDataFrame([(j, la, lo) for j, (la, lo) in enumerate(sites)], "sid int, slat double, slon double")
    got = {(r.pid, r.sid) for r in radius_join(p, s, radius, "plat", "plon", "slat", "slon").collect()}
    for i, (la, lo) in enumerate(pts):
        for j, (sla, slo) in enumerate(sites):
            d = haversine(la, lo, sla, slo)
            if abs(d - radius) < 1e-3:
                continue
            assert ((i, j) in got) == (d <= radius), (i, j, d)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(cluster(47.0, 5.5, 0.6), min_size=1, max_size=30), st.lists(cluster(47.0, 5.5, 0.6), min_size=1, max_size=10), st.sampled_from([5.0, 10.0, 50.0]))
def test_planar_radius_join_equals_cross_join(spark, pts, sites, radius):
    p = spark.createDataFrame([(i, la, lo) for i, (la, lo) in enumerate(pts)], "pid int, plat double, plon double")
    s = spark.createDataFrame([(j, la, lo) for j, (la, lo) in enumerate(sites)], "sid int, slat double, slon double")
    got = {(r.pid, r.sid) for r in radius_join(p, s, radius, "plat", "plon", "slat", "slon", metric="planar").collect()}
    for i, (la, lo) in enumerate(pts):
        for j, (sla, slo) in enumerate(sites):
            d = planar(la, lo, sla, slo)
            if abs(d - radius) < 1e-9:
                continue
            assert ((i, j) in got) == (d <= radius)


def brute_force_assignment(parcels, sites):
    """The round-based assignment written as plain loops."""
    loads = {s["id"]: 0 for s in sites}
    placed = {}
    unplaced = set(parcels)
    usable = [s for s in sites if s["active"] and s["capacity"] > 0]

    def weight(p, s):
        d = planar(*parcels[p], s["lat"], s["lon"])
        return math.exp(-d / 2.0) * (1 - loads[s["id"]] / s["capacity"]) * (1.2 if s["locker"] else 1.0), d

    while True:
        proposals = {}
        for p in unplaced:
            avail = [s for s in usable if loads[s["id"]] < s["capacity"]]
            cands = []
            for tier in (5.0, 10.0, 50.0):
                cands = [s for s in avail if planar(*parcels[p], s["lat"], s["lon"]) <= tier]
                if cands:
                    break
            if cands:
                best = max(cands, key=lambda s: (weight(p, s)[0], -s["id"]))
                proposals[p] = (best, weight(p, best)[0])
        if not proposals:
            break
        for s in usable:
            props = sorted([(-w, p) for p, (b, w) in proposals.items() if b["id"] == s["id"]])
            free = s["capacity"] - loads[s["id"]]
            for _, p in props[:free]:
                placed[p] = s["id"]
                unplaced.discard(p)
            loads[s["id"]] += min(free, len(props))
    return placed


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_capacity_assignment_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    # Made-up parcels and sites around one town, some far away, some inactive or full.
    parcels = {f"T{i:03d}": (47.0 + rng.uniform(-0.15, 0.15), 5.5 + rng.uniform(-0.2, 0.2)) for i in range(60)}
    parcels["FAR"] = (49.0, 9.0)
    sites = [
        {"id": j, "lat": 47.0 + rng.uniform(-0.1, 0.1), "lon": 5.5 + rng.uniform(-0.15, 0.15), "capacity": rng.choice([0, 2, 3, 5, 8]),
         "active": rng.random() > 0.15, "locker": rng.random() > 0.6}
        for j in range(1, 9)
    ]
    need = spark.createDataFrame([(k, la, lo) for k, (la, lo) in parcels.items()], "tracking_number string, lat double, lon double")
    site_df = spark.createDataFrame(
        [(s["id"], "LOCKER " if s["locker"] else "shop", s["lat"], s["lon"], s["capacity"], s["active"]) for s in sites],
        "pudo_id bigint, pudo_type string, latitude double, longitude double, capacity bigint, is_active boolean",
    )
    got = {r.tracking_number: (r.pudo_id, r.status) for r in allocation.capacity_assignment(need, site_df).collect()}
    expected = brute_force_assignment(parcels, sites)
    assert set(got) == set(parcels)
    for k in parcels:
        if k in expected:
            assert got[k] == (expected[k], "DELIVERED_TO_PUDO"), k
        else:
            assert got[k] == (None, "FAILED_NO_CAPACITY"), k
    # Laws: no site over capacity; an unplaced parcel has no free site within 50 km.
    counts = {}
    for site_id, _ in got.values():
        if site_id is not None:
            counts[site_id] = counts.get(site_id, 0) + 1
    cap = {s["id"]: s["capacity"] for s in sites}
    assert all(counts[s] <= cap[s] for s in counts)
    for k, (site_id, _) in got.items():
        if site_id is None:
            for s in sites:
                if s["active"] and counts.get(s["id"], 0) < s["capacity"]:
                    assert planar(*parcels[k], s["lat"], s["lon"]) > 50.0


def test_radius_join_plan_has_no_cartesian_product(spark):
    p = spark.createDataFrame([(1, 52.5, 13.4)], "pid int, plat double, plon double")
    s = spark.createDataFrame([(1, 52.5, 13.4)], "sid int, slat double, slon double")
    plan = radius_join(p, s, 1000.0, "plat", "plon", "slat", "slon")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_capacity_assignment_with_a_hot_site(spark):
    rng = random.Random(11)
    # Made-up crowd: 300 parcels around one spot next to a small site, a few
    # more sites further out, one beyond every tier.
    parcels = {f"H{i:04d}": (47.0 + rng.uniform(-0.002, 0.002), 5.5 + rng.uniform(-0.003, 0.003)) for i in range(300)}
    sites = [
        {"id": 1, "lat": 47.0, "lon": 5.5, "capacity": 40, "active": True, "locker": True},
        {"id": 2, "lat": 47.03, "lon": 5.52, "capacity": 25, "active": True, "locker": False},
        {"id": 3, "lat": 47.07, "lon": 5.45, "capacity": 60, "active": True, "locker": False},
        {"id": 4, "lat": 47.3, "lon": 5.9, "capacity": 100, "active": True, "locker": False},
        {"id": 5, "lat": 49.5, "lon": 9.5, "capacity": 500, "active": True, "locker": False},
    ]
    need = spark.createDataFrame([(k, la, lo) for k, (la, lo) in parcels.items()], "tracking_number string, lat double, lon double")
    site_df = spark.createDataFrame(
        [(s["id"], "LOCKER" if s["locker"] else "SHOP", s["lat"], s["lon"], s["capacity"], s["active"]) for s in sites],
        "pudo_id bigint, pudo_type string, latitude double, longitude double, capacity bigint, is_active boolean",
    )
    got = {r.tracking_number: r.pudo_id for r in allocation.capacity_assignment(need, site_df).collect()}
    expected = brute_force_assignment(parcels, sites)
    assert got == {k: expected.get(k) for k in parcels}
    assert sum(1 for v in got.values() if v == 1) == 40


def test_capacity_assignment_where_all_near_sites_are_full(spark):
    rng = random.Random(17)
    # A made-up town with one small site; the others stand 9 to 49 km away, some nearly full in later rounds.
    parcels = {f"R{i:03d}": (47.0 + rng.uniform(-0.02, 0.02), 5.5 + rng.uniform(-0.02, 0.02)) for i in range(80)}
    sites = [{"id": 1, "lat": 47.0, "lon": 5.5, "capacity": 3, "active": True, "locker": False}]
    for j, km in enumerate((9, 13, 14, 16, 22, 24, 33, 36, 47, 49), 2):
        sites.append({"id": j, "lat": 47.0 + (-1) ** j * km / 111.0, "lon": 5.5, "capacity": 4 + j % 4, "active": True, "locker": j % 3 == 0})
    need = spark.createDataFrame([(k, la, lo) for k, (la, lo) in parcels.items()], "tracking_number string, lat double, lon double")
    site_df = spark.createDataFrame(
        [(s["id"], "LOCKER" if s["locker"] else "SHOP", s["lat"], s["lon"], s["capacity"], s["active"]) for s in sites],
        "pudo_id bigint, pudo_type string, latitude double, longitude double, capacity bigint, is_active boolean",
    )
    got = {r.tracking_number: r.pudo_id for r in allocation.capacity_assignment(need, site_df).collect()}
    expected = brute_force_assignment(parcels, sites)
    assert got == {k: expected.get(k) for k in parcels}
