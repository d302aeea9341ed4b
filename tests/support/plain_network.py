"""Single-machine reference implementations of the network jobs, named after their queries."""

import heapq
import math
from collections import defaultdict
from datetime import date
from itertools import combinations, count

from tests.support.compare import connect_duckdb, defined, to_sorted_tuples
from tests.support.feeds import HUB_STOP_ID


def get_stop_ids(folder: str) -> set[str]:
    return set(defined("clean_visits", folder)["stop_id"].to_pylist())


def enumerate_rides(
    folder: str, day: date | None = None, visits_table: str = "clean_visits"
) -> set[tuple]:
    """Return every (origin stop, departure, destination stop, arrival) possible on a single trip."""
    trips = defaultdict(list)
    for trip, *visit in to_sorted_tuples(defined(visits_table, folder)):
        trips[trip].append(visit)
    if day is not None:
        dates = defined("trip_dates", folder).to_pandas()
        trips = {trip: trips[trip] for trip in dates.trip_id[dates.service_date == day]}
    return {
        (origin[1], origin[3], destination[1], destination[2])
        for visits in trips.values()
        for origin, destination in combinations(sorted(visits), 2)
    }


def filter_timed_rides(rides: set[tuple]) -> list[tuple]:
    return [ride for ride in rides if None not in ride and ride[3] >= ride[1]]


def dijkstra(edges: list[tuple], sources, max_cost: float = math.inf) -> dict:
    neighbours = defaultdict(list)
    for source, target, cost in edges:
        neighbours[source].append((target, cost))
    queue = sorted((0, 0, node) for node in sources)
    best = {}
    while queue:
        cost, hops, node = heapq.heappop(queue)
        if node not in best and cost <= max_cost:
            best[node] = cost, hops
            for target, edge_cost in neighbours[node]:
                heapq.heappush(queue, (cost + edge_cost, hops + 1, target))
    return best


def compute_earliest_boarding_times(
    rides: list[tuple], start_s: int, walks: dict | None = None
) -> dict:
    """Return each stop's earliest boarding time from the hub and the fewest rides that achieve it."""
    walks = walks or {}
    best = {
        stop: (start_s + walk_s, 0)
        for stop, walk_s in [(HUB_STOP_ID, 0), *walks.get(HUB_STOP_ID, [])]
    }
    for n_rides in count(1):
        previous = dict(best)
        for origin, departure_s, destination, arrival_s in rides:
            if origin in previous and previous[origin][0] <= departure_s:
                for stop, walk_s in [(destination, 0), *walks.get(destination, [])]:
                    label = arrival_s + walk_s + 120, n_rides
                    best[stop] = min(best.get(stop, label), label)
        if best == previous:
            return best


def rides_to_hub(folder: str):
    best = dijkstra(
        list(
            {
                (destination, origin, 1)
                for origin, _, destination, _ in enumerate_rides(folder)
            }
        ),
        [HUB_STOP_ID],
    )
    return ((stop, best.get(stop, [None])[0]) for stop in get_stop_ids(folder))


def earliest_arrival_from_hub(folder: str):
    best = compute_earliest_boarding_times(
        filter_timed_rides(enumerate_rides(folder, date(2026, 8, 5))), 28800
    )
    arrivals = {
        stop: (ready_s - 120 * bool(n), n) for stop, (ready_s, n) in best.items()
    }
    return ((stop, *arrivals.get(stop, (None, None))) for stop in get_stop_ids(folder))


def route_withdrawal_impact(folder: str):
    stops_by_route = defaultdict(set)
    routes_by_stop = defaultdict(set)
    route_stops_sql = """SELECT DISTINCT route_id, stop_id
        FROM routes JOIN trips USING (route_id) JOIN stop_times USING (trip_id)
        WHERE stop_id != ''"""
    for route, stop in connect_duckdb(folder).sql(route_stops_sql).fetchall():
        stops_by_route[route].add(stop)
        routes_by_stop[stop].add(route)
    zone_by_stop = dict(
        to_sorted_tuples(defined("clean_stops", folder), "stop_id", "zone_id")
    )

    def count_reachable(withdrawn_route: str | None) -> tuple[int, int]:
        stops, visited_routes, frontier = (
            {HUB_STOP_ID},
            {withdrawn_route},
            {HUB_STOP_ID},
        )
        while (
            routes := set().union(*(routes_by_stop[stop] for stop in frontier))
            - visited_routes
        ):
            frontier = set().union(*(stops_by_route[route] for route in routes)) - stops
            stops, visited_routes = stops | frontier, visited_routes | routes
        return len(stops), len({zone_by_stop.get(stop) for stop in stops} - {None})

    baseline = count_reachable(None)
    for route, stops in stops_by_route.items():
        yield route, len(stops), *(
            before - after for before, after in zip(baseline, count_reachable(route))
        )
