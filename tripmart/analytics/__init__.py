"""Reports on revenue, demand, travel times, the fleet and the zone network.

Every function expects valid trips and first reduces them with a partial aggregation, so that
window functions and joins run at zone, hour or route grain rather than on individual trips.
"""
