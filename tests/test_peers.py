"""Tests for the nearest-peer search, checked against a brute-force pairwise comparison."""

import random

import pytest

from nightledger import scaling
from nightledger.operators import peers
from nightledger.operators.peers import BLOCK_ROWS, find_nearest_peers
from tests.support import rows_of

SCHEMA = "property_code string, property_city string, num_bedrooms int, amenities array<string>"


def brute_force_peers(properties, k):
    peer_rows = []
    for code, city, bedrooms, amenities in properties:
        ranked = sorted(
            (
                -len({*amenities} & {*other_amenities})
                / len({*amenities, *other_amenities}),
                other_code,
            )
            for other_code, other_city, other_bedrooms, other_amenities in properties
            if other_code != code
            and other_city == city
            and abs(other_bedrooms - bedrooms) <= 1
        )
        peer_rows += [
            (code, rank, other_code, -score)
            for rank, (score, other_code) in enumerate(ranked[:k], 1)
            if score
        ]
    return sorted(peer_rows)


@pytest.mark.parametrize(
    ("block_rows", "broadcast_limit"),
    [(BLOCK_ROWS, scaling.BROADCAST_ROW_LIMIT), (16, 0)],
)
def test_peers_match_brute_force_regardless_of_block_size(
    spark, monkeypatch, block_rows, broadcast_limit
):
    monkeypatch.setattr(scaling, "BROADCAST_ROW_LIMIT", broadcast_limit)
    rng = random.Random(4)
    codes = [rng.choice("aZé\uff21\U0001f3e0") + str(i) for i in range(400)]
    properties = [
        (
            code,
            rng.choice("xxxxy"),
            rng.randint(1, 4),
            rng.sample("abcdefghij", rng.randint(1, 5)),
        )
        for code in codes[:270]
    ]
    properties += [(code, "x", 2, ["a", "b"]) for code in codes[270:]]
    peers_df = find_nearest_peers(
        spark.createDataFrame(properties, SCHEMA), 5, block_rows=block_rows
    )
    assert rows_of(peers_df) == brute_force_peers(properties, 5)


def test_similar_properties_prune_most_blocks_without_losing_peers(spark, monkeypatch):
    rng = random.Random(7)
    visit_dfs = []
    original_visits = peers._visits
    monkeypatch.setattr(
        peers,
        "_visits",
        lambda *args: visit_dfs.append(original_visits(*args)) or visit_dfs[0],
    )
    amenities = [f"amenity {i}" for i in range(60)]
    base_profiles = [rng.sample(amenities, size) for size in range(6, 46, 4)]
    properties = [
        (
            f"home {i}",
            "x",
            2,
            rng.choice(base_profiles) + rng.sample("uvwxyz", rng.randint(0, 3)),
        )
        for i in range(600)
    ]

    peers_df = find_nearest_peers(
        spark.createDataFrame(properties, SCHEMA), 5, block_rows=20
    )

    assert rows_of(peers_df) == brute_force_peers(properties, 5)
    n_profiles = len({frozenset(row[3]) for row in properties})
    n_blocks = len(properties) // 20
    assert 0 < visit_dfs[0].count() < 0.2 * n_profiles * n_blocks


def test_empty_input_returns_no_peers(spark):
    assert find_nearest_peers(spark.createDataFrame([], SCHEMA), 5).count() == 0


def test_worked_example_omits_properties_without_peers(spark):
    extra_amenities = [f"extra {i}" for i in range(1499)]
    properties = [
        ("cabin", "Lakeside", 2, [" Sauna", "sauna", "Dock", None, ""]),
        ("lodge", "Lakeside", 3, [*extra_amenities, "SAUNA"]),
        ("too large", "Lakeside", 2**31 - 1, ["sauna"]),
        ("nothing shared", "Lakeside", 2, ["piano"]),
        ("elsewhere", "lakeside", 2, ["sauna"]),
        ("no town", None, 2, ["sauna"]),
        ("no town either", None, 2, ["sauna"]),
        ("no size", "Lakeside", None, ["sauna"]),
        ("no list", "Lakeside", 2, None),
        ("blank list", "Lakeside", 2, [" "]),
    ]
    peers_df = find_nearest_peers(
        spark.createDataFrame(properties, SCHEMA), 5, block_rows=1
    )
    assert rows_of(peers_df) == [
        ("cabin", 1, "lodge", 1 / 1501),
        ("lodge", 1, "cabin", 1 / 1501),
    ]
