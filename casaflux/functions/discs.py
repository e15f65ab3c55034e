"""Sums over all points within a distance, without looking at each pair of points.

Points are put in rows, sorted along each row, and their values added up from one to the next. The
part of a row that a circle surely covers is then the difference of two running sums. Only points
where its rim may pass are compared one by one, so the work for a point grows with the square root
of the number of its neighbours.
"""

from __future__ import annotations

import numpy as np

SLACK_M = 1e-4
"""Distances that rounding can't be trusted with are left to the comparison of points."""

AT_ONCE = 1 << 16


def on_plane(places: np.ndarray) -> np.ndarray:
    """Points near each other on a sphere, turned so that the third coordinate is their height."""
    centre = places.mean(axis=0)
    up = centre / np.linalg.norm(centre)
    east = np.cross(up, np.eye(3)[np.abs(up).argmin()])
    east /= np.linalg.norm(east)
    return (places - centre) @ np.column_stack([east, np.cross(up, east), up])


def row_height(kinds: np.ndarray, places: np.ndarray, reach: float) -> float:
    """Narrow rows where points are dense, so that rows and points at the rim cost about the same."""
    x, y = np.floor((places[:, :2] - places[:, :2].min(axis=0)) / reach).astype(np.int64).T
    crowds = np.unique((kinds * (y.max() + 1) + y) * (x.max() + 1) + x, return_counts=True)[1]
    return reach * min(1.0, 2.0 / np.sqrt((crowds * crowds).sum() / crowds.sum()))


def sums_within(places: np.ndarray, kinds: np.ndarray, values: np.ndarray, asking: np.ndarray,
                given: np.ndarray, reach: float) -> np.ndarray:
    """For each `asking` point, the sums of `values` over the `given` points of its kind within `reach`.

    `places` are x, y and z in metres, `reach` is a straight distance, `asking` and `given` are masks.
    A point that is both counts itself.
    """
    kinds = np.unique(kinds, return_inverse=True)[1]
    places = on_plane(places)
    height = row_height(kinds, places, reach)
    steps = int(np.ceil(reach / height))
    left, bottom = places[:, :2].min(axis=0)
    row = np.floor((places[:, 1] - bottom) / height).astype(np.int64)
    width = np.ptp(places[:, 0]) + 2 * reach + 4
    spot = (kinds * (row.max() + 2 * steps + 1) + row + steps) * width + places[:, 0] - left + reach + 1
    order = np.argsort(spot)
    asks, gives = order[asking[order]], order[given[order]]
    axes = places.T.copy()
    line, others = spot[gives], axes[:, gives]
    amounts = values[gives]
    running = np.vstack([np.zeros(values.shape[1]), amounts.cumsum(axis=0)])
    bulge = np.ptp(places[:, 2]) ** 2
    sums = np.zeros(values.shape)

    def add_rim(points: np.ndarray, first: np.ndarray, last: np.ndarray) -> None:
        """Compare points with the sorted ones from `first` to `last`, which hold two spans for each."""
        size = last - first
        ends = size.cumsum()
        cuts = np.searchsorted(ends, np.arange(16 * AT_ONCE, ends[-1] if len(ends) else 0, 16 * AT_ONCE))
        for part in np.split(np.arange(len(size)), np.unique(cuts)):
            n = size[part]
            which = np.repeat(part % len(points), n)
            other = np.arange(n.sum()) + np.repeat(first[part] - n.cumsum() + n, n)
            near = sum((axis[points][which] - there[other]) ** 2 for axis, there in zip(axes, others)) <= reach * reach
            which, other = which[near], other[near]
            for column in range(values.shape[1]):
                sums[points, column] += np.bincount(which, amounts[other, column], len(points))

    for begin in range(0, len(asks), AT_ONCE):
        for step in range(-steps, steps + 1):
            points = asks[begin:begin + AT_ONCE]
            below = bottom + (row[points] + step) * height - places[points, 1]
            near = np.maximum(np.maximum(below, -below - height) - SLACK_M, 0)
            reached = near <= reach
            points, below, near = points[reached], below[reached], near[reached]
            far = np.maximum(np.abs(below), np.abs(below + height)) + SLACK_M
            middle = spot[points] + step * width
            outer = np.sqrt(reach * reach - near * near) + SLACK_M
            inner = np.sqrt(np.maximum(reach * reach - bulge - far * far, 0)) - SLACK_M
            first, last = np.searchsorted(line, middle - outer), np.searchsorted(line, middle + outer, "right")
            covered = inner > 0
            start = np.where(covered, np.searchsorted(line, middle - inner), last)
            end = np.where(covered, np.searchsorted(line, middle + inner, "right"), last)
            sums[points] += running[end] - running[start]
            add_rim(points, np.concatenate([first, end]), np.concatenate([start, last]))
    return sums[asking]
