import numpy as np
import pytest

from skyloom.cleaning.donors import NearestNeighborImputer
from skyloom.operators import groups
from skyloom.operators.neighbours import find_nearest_neighbours


@pytest.mark.parametrize(
    "broadcast_limit", [0, groups.MAX_BROADCAST_BYTES], ids=["shuffled", "broadcast"]
)
@pytest.mark.parametrize("axes", [["x"], ["x", "y"]], ids=["line", "plane"])
def test_nearest_neighbours_match_brute_force(
    frame, monkeypatch, axes, broadcast_limit
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", broadcast_limit)
    rng = np.random.default_rng(11)
    # A third of the donors have identical coordinates, one is an outlier, and one group has fewer than k=5 donors.
    donor_points = np.vstack(
        [rng.normal(size=(600, 2)).round(1), np.zeros((300, 2)), [[4000.0, -4000.0]]]
    ).tolist()
    donors = [
        (1 + (donor_id < 3), donor_id, *point)
        for donor_id, point in enumerate(donor_points)
    ]
    query_points = np.vstack(
        [
            rng.normal(scale=2, size=(60, 2)).round(2),
            [[0, 0], [1e5, 1e5], [2100, -2100]],
        ]
    ).tolist()
    queries = [(group, *point) for point in query_points for group in (1, 2, 3)]

    neighbours_df = find_nearest_neighbours(
        frame(queries, "team int, x double, y double"),
        frame(donors, "team int, id int, x double, y double"),
        ["team"],
        axes,
        count=5,
        tie_order=["id"],
        compare_squares=True,
    )

    expected = set()
    for group, *point in queries:
        point = point[: len(axes)]
        squared_distances = {
            d[1]: round(sum((a - b) ** 2 for a, b in zip(point, d[2:])), 6)
            for d in donors
            if d[0] == group
        }
        expected |= {
            (group, *point, donor_id)
            for donor_id in sorted(squared_distances, key=squared_distances.get)[:5]
        }
    assert sorted(
        map(tuple, neighbours_df.select("team", *axes, "donor.id").collect())
    ) == sorted(expected)


def test_imputer_weights_donors_by_inverse_distance_on_non_null_features(frame):
    schema = "id int, x double, y double, gust double"
    donors = [(1, 0.0, 0.0, 10.0), (2, 3.0, 4.0, 20.0), (3, 90.0, 1.0, 60.0)]
    recipients = [
        (4, 0.0, 0.0, None),
        (5, 1.0, None, None),
        (6, None, 0.5, None),
        (7, None, None, None),
    ]
    imputer = NearestNeighborImputer(
        ["gust"], ["x", "y"], tie_order=["id"], neighbours=2, weighted=True
    )
    imputed = (
        imputer.fit(frame(donors, schema))
        .transform(frame(donors + recipients, schema))
        .orderBy("id")
        .collect()
    )
    assert [row.gust for row in imputed] == pytest.approx(
        [10, 20, 60, 10, 40 / 3, 35, 30]
    )
    assert [row.n_donors for row in imputed] == [None, None, None, 2, 2, 2, 0]


def test_imputer_leaves_value_null_without_donors(frame):
    df = frame([(1, 2.0, None)], "id int, x double, gust double")
    (row,) = (
        NearestNeighborImputer(["gust"], ["x"], tie_order=["id"])
        .fit(df)
        .transform(df)
        .collect()
    )
    assert (row.gust, row.n_donors) == (None, 0)
