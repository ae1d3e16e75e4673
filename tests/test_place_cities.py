"""Nearest city of airports and circuits, compared with every pair's distance."""

from __future__ import annotations

import math

from pitlane import jobs


def km(a, b):
    """Great-circle distance by the haversine formula."""
    (p1, l1), (p2, l2) = [[math.radians(float(x)) for x in point] for point in (a, b)]
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def test_links_equal_brute_force_and_fill_the_tables(spark, data_dir, scratch):
    source = f"{data_dir}/odd"
    links = {(r.place_type, r.place_id): (r.city_id, r.distance_km) for r in jobs.link_places_to_cities(spark, source, scratch).collect()}
    cities = [(r.id, (r.latitude, r.longitude)) for r in spark.read.parquet(f"{source}/cities.parquet").collect()
              if r.latitude is not None and r.longitude is not None]
    places = [("airport", str(r.id), r.latitude_deg, r.longitude_deg) for r in spark.read.parquet(f"{source}/airports.parquet").collect()]
    places += [("circuit", r.circuit_id, r.lat, r.long) for r in spark.read.parquet(f"{source}/circuits.parquet").collect()]
    where = dict(cities)
    for kind, place, lat, lon in places:
        found, shown = links[kind, place]
        best = min((km((lat, lon), at) for _, at in cities), default=math.inf) if lat is not None and lon is not None else math.inf
        if found is None:
            assert best > 100 - 0.001
        else:
            assert abs(shown - best) < 0.001 and abs(km((lat, lon), where[found]) - best) < 0.001
    circuits = {r.circuit_id: r.city_id for r in spark.read.parquet(f"{scratch}/circuits").collect()}
    assert circuits == {place: city for (kind, place), (city, _) in links.items() if kind == "circuit"}
