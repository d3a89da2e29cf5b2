from __future__ import annotations

import heapq

import pytest

from tests.support import read_table, collect_sorted_rows
from tillhouse.models.carriers import fastest_carrier_routes


def reference_routes(shop_dir: str) -> list[tuple]:
    """Compute the expected fastest routes by running Dijkstra's algorithm from each state's depots."""
    depots = {
        row["depot_id"]: row
        for row in read_table(shop_dir, "depots")
        if (row["capacity"] or 0) > 0
    }
    all_legs = read_table(shop_dir, "carrier_legs")
    valid_legs = [
        leg
        for leg in all_legs
        if min(leg["transit_days"] or 0, leg["capacity"] or 0) > 0
    ]
    routes = {}
    for origin in {depot["depot_state"] for depot in depots.values()} - {None}:
        queue = sorted(
            (0, 0, [], row["capacity"], key)
            for key, row in depots.items()
            if row["depot_state"] == origin
        )
        visited = set()
        while queue:
            days, leg_count, leg_ids, capacity, depot_id = heapq.heappop(queue)
            if depot_id not in visited:
                visited.add(depot_id)
                route = days, leg_count, ",".join(map(str, leg_ids)), capacity
                routes.setdefault((origin, depots[depot_id]["depot_state"]), route)
                for leg in valid_legs:
                    if (
                        leg["from_depot_id"] == depot_id
                        and (next_depot_id := leg["to_depot_id"]) in depots
                    ):
                        next_capacity = min(
                            capacity, leg["capacity"], depots[next_depot_id]["capacity"]
                        )
                        extended_route = (
                            days + leg["transit_days"],
                            leg_count + 1,
                            [*leg_ids, leg["leg_id"]],
                        )
                        heapq.heappush(
                            queue, (*extended_route, next_capacity, next_depot_id)
                        )
    return sorted(
        (*states, *route)
        for states, route in routes.items()
        if states[1] not in (None, states[0])
    )


@pytest.mark.parametrize("shop_name", ["sample_shop", "odd_shop", "empty_shop"])
def test_routes_match_dijkstra_reference(spark, request, shop_name):
    shop_dir = request.getfixturevalue(shop_name)
    assert collect_sorted_rows(
        fastest_carrier_routes(spark, shop_dir)
    ) == reference_routes(shop_dir)
