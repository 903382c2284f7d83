"""Exact k-nearest-neighbour search over properties, using the Jaccard similarity of their amenities.

A property's *profile* is its city, bedroom count and amenity set. Properties with the same profile have the same
peers, so the search runs once per profile, and only the lowest few codes of each profile are candidates. Profiles
are compared in blocks of bounded size, and each task emits only its top matches, so the full set of pairs is never
materialised as rows or shuffled.

Within a city, properties are sorted by amenity count and then by the amenities themselves, so similar properties
share a block. Each profile searches its own block first. The lowest similarity among its top matches there is a
lower bound (``floor``), used to prune blocks whose set sizes and amenities rule out a better match. Pruning is most
effective when properties have close peers; if all are equally dissimilar, every profile still searches every block.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from nightledger.operators.homes import normalize_amenities
from nightledger.operators.rows import running_totals
from nightledger.scaling import join_lookup, materialize, disable_broadcast
from nightledger.shipping import ship_library

# Rows on each side of a block comparison. The resulting similarity matrix takes about 30 MB.
BLOCK_ROWS = 2000

_BLOCKING_KEYS = ["property_city", "num_bedrooms"]
_PROFILE_KEYS = [*_BLOCKING_KEYS, "amenities"]
_BLOCK_ID_COLUMNS = [*_BLOCKING_KEYS, "block"]
_AMENITY_BATCH_SIZE = 1024


def find_nearest_peers(
    properties: DataFrame, k: int, bedroom_gap: int = 1, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each property's top ``k`` peers as ``property_code``, ``position``, ``peer_code`` and ``similarity``.

    A peer is in the same city, differs by at most ``bedroom_gap`` bedrooms, and shares at least one amenity. Peers
    are ranked by the Jaccard similarity of their amenity sets, with ties broken by the lowest property code.

    Args:
        properties: one row per property. Rows with no city, bedroom count or amenities are excluded from the search.
    """
    properties = properties.withColumn(
        "amenities", sort_array(normalize_amenities("amenities"))
    )
    properties = materialize(
        properties.select("property_code", *_PROFILE_KEYS)
        .dropna()
        .filter("size(amenities) > 0")
    )
    # Keep k + 1 matches because a property can appear in its own profile's results.
    n_best = k + 1
    rank = row_number().over(
        Window.partitionBy(*_PROFILE_KEYS).orderBy("property_code")
    )
    representatives = materialize(
        properties.withColumn("place", rank).filter(col("place") <= n_best)
    )
    profiles = representatives.filter("place = 1").drop("place")

    candidates = _assign_candidate_blocks(representatives, bedroom_gap, block_rows)
    matches = _search(
        candidates.withColumn("is_offered", lit(True)), _BLOCK_ID_COLUMNS, n_best
    )
    if candidates.agg(F.max("block")).first()[0]:
        matches = materialize(matches)
        salted_blocks = _build_salted_blocks(
            _visits(candidates, matches, n_best), candidates, block_rows
        )
        matches = matches.union(
            _search(salted_blocks, [*_BLOCK_ID_COLUMNS, "party"], n_best)
        )
    rank = row_number().over(
        Window.partitionBy("property_code").orderBy(desc("similarity"), "peer_code")
    )
    peers_by_profile = (
        matches.withColumn("place", rank)
        .filter(col("place") <= n_best)
        .groupBy("property_code")
        .agg(
            sort_array(collect_list(struct("place", "peer_code", "similarity"))).alias(
                "peers"
            )
        )
        .join(profiles, "property_code")
        .drop("property_code")
    )
    top_peers = F.slice(
        F.filter("peers", lambda peer: peer["peer_code"] != col("property_code")), 1, k
    )
    return (
        join_lookup(
            properties,
            peers_by_profile,
            _PROFILE_KEYS,
            "inner",
            salt_by=["property_code"],
        )
        .select("property_code", posexplode(top_peers).alias("n_better", "peer"))
        .selectExpr(
            "property_code",
            "n_better + 1 AS position",
            "peer.peer_code",
            "peer.similarity",
        )
    )


def _assign_candidate_blocks(
    representatives: DataFrame, bedroom_gap: int, block_rows: int
) -> DataFrame:
    """Replicate each property across all bedroom counts within ``bedroom_gap`` and assign the rows to blocks.

    ``asks`` flags the query rows: the first property of each profile, at its actual bedroom count.
    """
    bedrooms = col("num_bedrooms").cast("long")
    exploded = representatives.withColumn(
        "near", explode(sequence(bedrooms - bedroom_gap, bedrooms + bedroom_gap))
    )
    is_query = (col("place") == 1) & (col("near") == bedrooms)
    candidates = exploded.withColumns(
        {"asks": is_query, "num_bedrooms": col("near"), "size": size("amenities")}
    )
    numbered = running_totals(
        candidates,
        _BLOCKING_KEYS,
        ["size", "amenities", "property_code"],
        {"number": lit(1)},
    )
    block = expr(f"(number - 1) div {block_rows} AS block")
    return materialize(
        numbered.select("property_code", *_PROFILE_KEYS, "size", "asks", block)
    )


def _summarize_blocks(offered: DataFrame) -> DataFrame:
    """Compute each block's min and max set size, lowest property code, and amenity union and intersection."""
    blocks = offered.groupBy(*_BLOCKING_KEYS, col("block").alias("other")).agg(
        F.min("size").alias("fewest"),
        F.max("size").alias("most"),
        F.min("property_code").alias("lowest_code"),
        collect_list("amenities").alias("lists"),
    )
    intersection = aggregate(
        "lists", col("lists")[0], lambda acc, x: array_intersect(acc, x)
    )
    blocks = blocks.withColumns(
        {"in_some": array_distinct(flatten("lists")), "in_all": intersection}
    )
    return materialize(blocks.drop("lists"))


def _visits(offered: DataFrame, found: DataFrame, n_best: int) -> DataFrame:
    """Pair each query profile with every other ``block`` that could improve on its top matches in ``found``.

    Block pairs are first pruned by set size alone. Individual profiles are then pruned using an upper bound on
    similarity derived from the other block's summary statistics.
    """
    thresholds = found.filter(col("place") == n_best).selectExpr(
        "property_code", "peer_code", "similarity AS floor"
    )
    queries = (
        offered.filter("asks")
        .join(disable_broadcast(thresholds), "property_code", "left")
        .fillna({"floor": 0.0})
    )
    query_bounds = queries.groupBy(*_BLOCK_ID_COLUMNS).agg(
        F.min("floor").alias("floor"),
        F.min("size").alias("own_fewest"),
        F.max("size").alias("own_most"),
    )
    block_stats = _summarize_blocks(offered)
    pairs = join_lookup(
        query_bounds,
        block_stats.select(*_BLOCKING_KEYS, "other", "fewest", "most"),
        _BLOCKING_KEYS,
        "inner",
        salt_by=["block"],
    )
    pairs = pairs.filter(
        "other != block AND least(own_most / fewest, most / own_fewest) >= floor"
    )
    pairs = pairs.select(*_BLOCK_ID_COLUMNS, "other").join(
        disable_broadcast(block_stats), [*_BLOCKING_KEYS, "other"]
    )

    max_shared = least(size(array_intersect("amenities", "in_some")), "most")
    min_extra = greatest(
        size(array_except("in_all", "amenities")), col("fewest") - max_shared
    )
    upper_bound = max_shared / (col("size") + min_extra)
    lower_bound = col("floor")
    can_improve = when(
        col("lowest_code") < col("peer_code"), upper_bound >= lower_bound
    ).otherwise(upper_bound > lower_bound)
    probes = queries.join(disable_broadcast(pairs), _BLOCK_ID_COLUMNS).filter(
        can_improve
    )
    return materialize(
        probes.select("property_code", *_PROFILE_KEYS, col("other").alias("block"))
    )


def _build_salted_blocks(
    probes: DataFrame, offered: DataFrame, block_rows: int
) -> DataFrame:
    """Salt each block's queries into groups of about ``block_rows`` and replicate the block per salt (``party``)."""
    salt_counts = probes.groupBy(*_BLOCK_ID_COLUMNS).agg(
        ceil(count("*") / block_rows).alias("n_parties")
    )
    queries = join_lookup(
        probes, salt_counts, _BLOCK_ID_COLUMNS, "inner", salt_by=["property_code"]
    ).withColumns(
        {"party": pmod(xxhash64("property_code"), "n_parties"), "asks": lit(True)}
    )
    candidates = offered.join(
        disable_broadcast(salt_counts), _BLOCK_ID_COLUMNS
    ).withColumn("asks", lit(False))
    candidates = candidates.withColumn(
        "party", explode(sequence(lit(0), col("n_parties") - 1))
    )
    return queries.union(candidates.select(queries.columns)).withColumn(
        "is_offered", ~col("asks")
    )


def _search(properties: DataFrame, group_keys: list[str], n_best: int) -> DataFrame:
    ship_library(properties.sparkSession)
    schema = "property_code string, place long, peer_code string, similarity double"
    return properties.groupBy(*group_keys).applyInArrow(
        lambda block: _top_k_in_block(block, n_best), schema
    )


def _top_k_in_block(block: pa.Table, n_best: int) -> pa.Table:
    """Return the top ``n_best`` candidates with non-zero similarity for each query profile in the block."""
    queries = block.filter(pc.field("asks"))
    candidates = block.filter(pc.field("is_offered")).sort_by("property_code")
    similarities = _pairwise_jaccard(
        queries["amenities"].combine_chunks(), candidates["amenities"].combine_chunks()
    )
    rows = np.arange(len(queries))
    top_indices = np.empty((len(queries), min(n_best, len(candidates))), np.int64)
    top_scores = np.empty(top_indices.shape)
    for rank in range(top_indices.shape[1]):
        top_indices[:, rank] = columns = similarities.argmax(axis=1)
        top_scores[:, rank] = similarities[rows, columns]
        similarities[rows, columns] = 0
    is_peer = top_scores > 0
    return pa.table(
        {
            "property_code": queries["property_code"].take(np.nonzero(is_peer)[0]),
            "place": np.nonzero(is_peer)[1] + 1,
            "peer_code": candidates["property_code"].take(top_indices[is_peer]),
            "similarity": top_scores[is_peer],
        }
    )


def _pairwise_jaccard(queries: pa.Array, others: pa.Array) -> np.ndarray:
    """Return the Jaccard similarity matrix between the sets in two list arrays."""
    vocabulary = pc.unique(queries.flatten())
    intersection_sizes = np.zeros((len(queries), len(others)))
    for start in range(0, len(vocabulary), _AMENITY_BATCH_SIZE):
        vocabulary_batch = vocabulary[start : start + _AMENITY_BATCH_SIZE]
        intersection_sizes += (
            _multi_hot_encode(queries, vocabulary_batch)
            @ _multi_hot_encode(others, vocabulary_batch).T
        )
    return intersection_sizes / (
        np.add.outer(
            queries.value_lengths().to_numpy(), others.value_lengths().to_numpy()
        )
        - intersection_sizes
    )


def _multi_hot_encode(lists: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    columns = (
        pc.index_in(lists.flatten(), vocabulary).fill_null(len(vocabulary)).to_numpy()
    )
    indicators = np.zeros((len(lists), len(vocabulary) + 1), np.float32)
    indicators[lists.value_parent_indices().to_numpy(), columns] = 1
    return indicators[:, :-1]
