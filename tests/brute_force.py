"""Brute-force reference implementations of the graph and geospatial operators."""

from collections import defaultdict
from collections.abc import Hashable, Iterable

import numpy as np

from tillworks.functions.geodesy import geodesic_lengths


def brute_force_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> set[frozenset]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in components.values()}


def partition(labelled_members: Iterable[tuple]) -> set[frozenset]:
    """Group (member, label) pairs by label and return the member sets."""
    groups = defaultdict(set)
    for member, label in labelled_members:
        groups[label].add(member)
    return {frozenset(group) for group in groups.values()}


def pairwise_distances(sites: list[tuple]) -> np.ndarray:
    """Return the geodesic distance matrix in metres. Each site tuple must end with longitude and latitude."""
    lon, lat = np.array([site[-2:] for site in sites]).T
    i, j = np.indices((len(sites), len(sites))).reshape(2, -1)
    return geodesic_lengths(lon[i], lat[i], lon[j], lat[j]).reshape(len(sites), -1)


def nearest_competitors(sites: list[tuple]) -> dict[tuple, tuple]:
    """Map each (name, type, longitude, latitude) site to its nearest competitor's (distance in metres, name)."""
    nearest = {}
    for site, distances in zip(sites, pairwise_distances(sites).round(6).tolist()):
        competitors = [
            (metres, name)
            for metres, (name, site_type, *_) in zip(distances, sites)
            if site_type == site[1] and name != site[0]
        ]
        nearest[site] = min(competitors, default=(None, None))
    return nearest


def brute_force_clusters(sites: list[tuple], threshold_metres: float) -> set[frozenset]:
    return brute_force_components(
        sites,
        (
            (sites[a], sites[b])
            for a, b in np.argwhere(pairwise_distances(sites) <= threshold_metres)
        ),
    )
