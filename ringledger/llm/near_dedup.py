"""Cluster near-duplicate documents with an inverted-index join on MinHash signatures.

Each document is indexed under every (coordinate, value) pair of its signature. Two documents that
collide in enough coordinates must share one of their few rarest postings (prefix filtering), so
only those posting lists are merged. No posting list is collected into a single task, and candidate
pairs are never materialized:

1. Deduplicate documents with identical shingle sets, then prune those with too few collisions in
   the first coordinates of their signature.
2. Partition the rest into tiles (blocks of bounded size) by one posting list from their prefix.
   Join each tile with itself and with its hubs, the first documents of its posting lists. This
   resolves most lists, regardless of how many near-duplicates they contain.
3. For lists that still span multiple tiles and components, compare the members outside the largest
   component with all other members, one pair of tiles at a time.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.llm import arrays
from ringledger.llm.minhash import MinHash
from ringledger.llm.tables import (
    keyed,
    restored,
    shuffle_partitions,
    stored,
    exclude_rows,
)
from ringledger.operators.components import component_roots
from ringledger.operators.joins import broadcast_if_small, lookup

# A tile holds about ``tile_rows`` texts of up to this size, or fewer if the texts are longer.
_ROW_BYTES = 4096
# First-pass tiles are smaller by this factor, since large clusters are connected through hubs.
_INITIAL_TILES = 8
_HUBS_PER_ROW = 4


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    n_coordinates: int = 128,
    miss_rate: float = 1e-6,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Texts are compared as sets of word shingles, with A-Z lowercased; a text shorter than
    ``shingle_words`` is a single shingle. Two texts are linked if their Jaccard similarity is at
    least ``min_percent``. Every link is verified on the full sets, and a pair exactly at the
    threshold is missed with probability at most ``miss_rate``. ``component_id`` is the smallest ID
    in the connected component and identifies the row that is kept.

    Null or blank texts have no shingles and never match. Null IDs sort last, and one copy of
    duplicate rows is kept. ``tile_rows`` only affects performance.
    """
    keyed_docs = keyed(docs)
    minhash = MinHash(shingle_words, min_percent, n_coordinates, miss_rate / 2)
    ids = keyed_docs.selectExpr("row_key AS component", "doc_id AS component_id")
    return lookup(
        _assign_components(keyed_docs, minhash, tile_rows), ids, ["component"]
    ).selectExpr("doc_id", "n_shingles", "component_id", "row_key = component AS kept")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    n_coordinates: int = 128,
    miss_rate: float = 1e-6,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all their columns."""
    keyed_docs = keyed(docs)
    minhash = MinHash(shingle_words, min_percent, n_coordinates, miss_rate / 2)
    members = _assign_components(keyed_docs, minhash, tile_rows)
    return restored(
        exclude_rows(keyed_docs, members.filter("row_key != component")), docs
    )


def _assign_components(docs: DataFrame, minhash: MinHash, tile_rows: int) -> DataFrame:
    """Label each row with its connected ``component``, identified by its smallest row key."""
    prefilter = minhash._replace(n_coordinates=minhash.n_coordinates // 4)
    if not prefilter.min_matches:
        raise ValueError("this similarity and miss rate need more coordinates")
    sketches = stored(
        _compute_signatures(docs, prefilter, "row_key", "doc_id"), "sketches"
    )
    non_empty = sketches.filter("n_shingles > 0")
    originals = non_empty.groupBy("digest").agg(F.min("row_key").alias("original"))
    duplicates = lookup(non_empty, originals, ["digest"]).filter("row_key != original")
    duplicates = stored(duplicates.select("row_key", "original"), "copies")

    deduplicated = non_empty.join(broadcast_if_small(duplicates), "row_key", "anti")
    candidates = stored(
        _compute_prefixes(deduplicated, prefilter).select("row_key"), "screened"
    )
    candidate_docs = docs.join(broadcast_if_small(candidates), "row_key", "semi")
    signatures = stored(
        _compute_signatures(candidate_docs, minhash, "row_key", "text"), "signatures"
    )
    roots = _find_component_roots(signatures, minhash, tile_rows).toDF(
        "original", "root"
    )

    members = sketches.join(
        broadcast_if_small(duplicates), "row_key", "left"
    ).selectExpr(
        "row_key", "doc_id", "n_shingles", "coalesce(original, row_key) AS original"
    )
    return lookup(members, broadcast_if_small(roots), ["original"], "left").selectExpr(
        "row_key", "doc_id", "n_shingles", "coalesce(root, original) AS component"
    )


def _compute_signatures(
    docs: DataFrame, minhash: MinHash, *passthrough_cols: str
) -> DataFrame:
    def sketch_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        passthrough = {name: chunk[name] for name in passthrough_cols}
        return pa.record_batch(passthrough | minhash.sketches(chunk["text"]))

    passthrough_ddl = docs.select(*passthrough_cols).schema.toDDL()
    return docs.select("row_key", "doc_id", "text").mapInArrow(
        lambda batches: map(sketch_chunk, arrays.chunks(batches)),
        f"{passthrough_ddl}, n_shingles long, digest binary, signature array<long>",
    )


def _compute_prefixes(signatures: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the ``prefix`` and ``hubs`` of each row that shares enough postings with other rows.

    Postings unique to one row would sort first in a prefix but cannot match, so they are omitted.
    """
    postings = signatures.select("row_key", F.posexplode("signature")).select(
        "row_key", F.xxhash64("pos", "col").alias("token")
    )
    shared_tokens = (
        postings.groupBy("token")
        .agg(F.count("*").alias("size"), F.min("row_key").alias("head"))
        .filter("size > 1")
    )
    rarest = F.slice("lists", 1, F.size("lists") - minhash.min_matches + 1)
    hubs = F.slice(F.sort_array(F.array_distinct(rarest.head)), 1, _HUBS_PER_ROW)
    return (
        lookup(postings, shared_tokens, ["token"])
        .groupBy("row_key")
        .agg(
            F.sort_array(F.collect_list(F.struct("size", "token", "head"))).alias(
                "lists"
            )
        )
        .filter(F.size("lists") >= minhash.min_matches)
        .select("row_key", rarest.token.alias("prefix"), hubs.alias("hubs"))
    )


def _find_component_roots(
    signatures: DataFrame, minhash: MinHash, tile_rows: int
) -> DataFrame:
    """Return each ``node`` that is connected to a smaller row key, with its component ``root``."""
    weight = F.greatest(F.octet_length("text") / _ROW_BYTES, F.lit(1)).alias("weight")
    weighted = signatures.select("row_key", "text", "signature", weight)
    prefixes = stored(
        _compute_prefixes(signatures, minhash).join(weighted, "row_key"), "prefixes"
    )
    payloads = prefixes.drop("hubs", "weight")
    tiled = _assign_tiles(
        prefixes.drop("text", "signature"), F.col("hubs")[0], tile_rows / _INITIAL_TILES
    )
    assignments = tiled.selectExpr(
        "explode(array_append(hubs, row_key)) AS row_key", "tile"
    ).distinct()
    edges = stored(
        _links(assignments.select("row_key", "row_key", "tile"), payloads, minhash),
        "links",
    )

    # Two rounds of label propagation may not reach a component's smallest row. That adds
    # comparisons but never loses an edge.
    parents = broadcast_if_small(edges.groupBy("node").agg(F.min("root")))
    labeled = tiled.withColumn("component", F.col("row_key"))
    for _ in range(2):
        labeled = lookup(
            labeled, parents.toDF("component", "root"), ["component"], "left"
        )
        labeled = labeled.withColumn("component", F.coalesce("root", "component")).drop(
            "root"
        )
    cross_tile_edges = _links(
        _assign_tile_pairs(_find_unresolved_rows(labeled), tile_rows), payloads, minhash
    )
    return component_roots(edges.union(cross_tile_edges), "node", "root")


def _assign_tiles(df: DataFrame, group_key: Column, tile_weight: float) -> DataFrame:
    """Add each row's ``group``, its hash bucket within it (``part``) and a ``tile`` ID for both."""
    grouped = df.withColumn("group", group_key)
    part_counts = grouped.groupBy("group").agg(
        F.ceil(F.sum("weight") / tile_weight).alias("parts")
    )
    part = F.pmod(F.xxhash64("row_key", "group"), F.col("parts"))
    tile_cols = {"part": part, "tile": F.xxhash64("group", part)}
    return stored(
        lookup(grouped, part_counts, ["group"]).withColumns(tile_cols), "tiles"
    )


def _links(assignments: DataFrame, payloads: DataFrame, minhash: MinHash) -> DataFrame:
    """Find the edges within each cell, a group of rows that are compared together.

    The columns of ``assignments`` are the row key, current component and cell, in that order.
    """
    return (
        lookup(assignments.toDF("row_key", "component", "cell"), payloads, ["row_key"])
        .repartition(shuffle_partitions(assignments.sparkSession), "cell")
        .groupBy("cell")
        .applyInArrow(lambda cell: minhash.links(cell), "node long, root long")
    )


def _find_unresolved_rows(labeled: DataFrame) -> DataFrame:
    """Return the rows in posting lists that span multiple components and multiple tiles.

    ``lists`` holds the tokens of a row's unresolved lists, and ``strayed`` the subset in which the
    row is outside the list's largest component.
    """
    postings = labeled.withColumn("token", F.explode("prefix"))
    unresolved_tokens = (
        postings.groupBy("token", "component")
        .agg(
            F.count("*").alias("size"),
            F.min("tile").alias("low"),
            F.max("tile").alias("high"),
        )
        .groupBy("token")
        .agg(
            F.max_by("component", F.struct("size", "component")).alias("largest"),
            ((F.count("*") > 1) & (F.min("low") < F.max("high"))).alias("is_open"),
        )
        .filter("is_open")
    )
    minority_tokens = F.collect_list(
        F.when(F.col("component") != F.col("largest"), F.col("token"))
    )
    return stored(
        lookup(postings, unresolved_tokens, ["token"])
        .groupBy("row_key", "group", "weight", "component")
        .agg(F.collect_list("token").alias("lists"), minority_tokens.alias("strayed")),
        "unsettled",
    )


def _assign_tile_pairs(unresolved: DataFrame, tile_rows: int) -> DataFrame:
    """Assign rows to one cell for each pair of tiles that must be compared.

    Two tiles are paired if they share a posting list and either has a row in that list outside
    the list's largest component.
    """
    group_key = F.expr("IF(size(strayed) > 0, group, component)")
    tiled = _assign_tiles(unresolved, group_key, tile_rows)

    def build_postings(tokens_col: str, tile_alias: str) -> DataFrame:
        tokens = F.array_distinct(F.flatten(F.collect_list(tokens_col))).alias("tokens")
        tokens_by_tile = tiled.groupBy("tile").agg(tokens)
        return tokens_by_tile.selectExpr(
            "explode(tokens) AS token", f"tile AS {tile_alias}"
        )

    cells = (
        lookup(
            build_postings("lists", "tile"),
            build_postings("strayed", "other"),
            ["token"],
        )
        .select(F.array_distinct(F.sort_array(F.array("tile", "other"))).alias("tiles"))
        .distinct()
        .select(F.xxhash64("tiles").alias("cell"), F.explode("tiles").alias("tile"))
    )
    return lookup(tiled, cells, ["tile"]).select("row_key", "component", "cell")
