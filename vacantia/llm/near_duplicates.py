"""Clusters near-duplicate documents using ProbMinHash, LSH banding and exact verification.

1. Compute a signature for every text in one pass, then remove exact duplicates.
2. Bucket together texts whose signatures match on an entire band.
3. Verify each text against the first text of its buckets. This merges even the largest group of
   near duplicates with work linear in its size.
4. Exhaustively search the buckets that still contain several clusters, in tiles of bounded size.

A tile is a small group of texts compared within one task. Candidate pairs are never materialised
as rows: a tile emits only the edges that merge two clusters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby
from math import comb
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.llm import batches
from vacantia.llm.columns import null_to_empty
from vacantia.llm.linking import DisjointSets, find_connected_components
from vacantia.llm.shingles import prob_minhash, probability_jaccard, weighted_shingles
from vacantia.operators.skew import broadcast_if_small, lookup_join
from vacantia.scratch import checkpoint, checkpoint_and_count, unique_name

# Only the low bits of a register are kept. Collisions add candidates but cause no false negatives.
_REGISTER = np.dtype("<u2")
_SIGNED = "struct<digest: binary, signature: binary, load: long>"
_ROUNDING = 1e-9
_GUESTS_PER_BLOCK = 2


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band with probability 5e-5, and a
    pair with similarity 0.9 with probability 2e-10.

    The last two settings bound per-task work and memory, and never change the result. A text's
    load is 1, plus 1 per ``shingles_per_load`` shingles; ``block_size`` is the target load per block.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_rows: int = 5
    block_size: int = 256
    shingles_per_load: int = 4096

    @property
    def registers(self) -> int:
        """The number of registers in a signature."""
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> int:
        """Minimum matching registers; a pair at the threshold has fewer with probability < 1e-6."""
        n, p = self.registers, self.threshold
        binomial_pmf = (comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return sum(cdf < 1e-6 for cdf in accumulate(binomial_pmf))


def near_duplicate_classes(
    docs: DataFrame, search: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return ``doc_id, class_id`` per document; ``class_id`` is its cluster's smallest doc_id.

    Two texts are linked if the probability Jaccard similarity of their weighted shingles reaches
    the threshold, ignoring case and ASCII punctuation. Clusters are the connected components.

    A text without words matches only exact duplicates, and null is treated as empty text. Duplicate
    rows are preserved, and different texts with the same id may share their edges. Rows with a null
    id are excluded from matching and get a null ``class_id``. Other columns are ignored, and empty
    input produces empty output.
    """
    texts = docs.select(F.col("doc_id").cast("long"), null_to_empty("text")).toDF(
        "doc_id", "text"
    )
    signature_udf = batches.sliced_udf(partial(_compute_signatures, search), _SIGNED)
    signatures, num_docs = checkpoint_and_count(
        texts.select("doc_id", signature_udf("text").alias("signed")).select(
            "doc_id", "signed.*"
        )
    )
    distinct_docs = checkpoint(
        signatures.groupBy("digest", "signature", "load").agg(
            F.min("doc_id").alias("node")
        )
    )
    members, num_members = checkpoint_and_count(
        _bucket_members(distinct_docs, num_docs, search)
    )
    candidates = checkpoint(_with_texts(members, distinct_docs, texts))

    initial_edges = _verify(
        _tile_by_first_collision(members, search),
        _with_cluster_roots(candidates),
        search,
    )
    initial_roots = find_connected_components(initial_edges)
    clustered = _with_cluster_roots(candidates, initial_roots)
    remaining_edges = _verify(
        _open_tiles(members, num_members, clustered, search), clustered, search
    )
    roots = find_connected_components(initial_roots.union(remaining_edges))

    clusters = distinct_docs.join(roots, "node", "left").select(
        "digest", F.coalesce("root", "node").alias("class_id")
    )
    return lookup_join(
        signatures.select("doc_id", "digest"), clusters, ["digest"], num_docs
    ).select(
        "doc_id",
        F.when(F.col("doc_id").isNotNull(), F.col("class_id")).alias("class_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, search: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicate_classes`` cluster, unchanged.

    Rows with a null id are kept. Ties on the smallest id go to the row whose text sorts first.
    """
    temp_col = unique_name("rows")
    clusters = near_duplicate_classes(docs, search).filter(F.col("doc_id").isNotNull())
    # Row count per id for cluster roots, otherwise 0. Most ids have 1, so track only the exceptions.
    root_row_count = F.when(
        F.bool_or(F.col("doc_id") == F.col("class_id")), F.count("*")
    ).otherwise(0)
    duplicate_ids, count = checkpoint_and_count(
        clusters.groupBy("doc_id")
        .agg(root_row_count.alias(temp_col))
        .filter(F.col(temp_col) != 1)
    )
    unique_docs = _filter_by_ids(docs, duplicate_ids, count, "anti")
    repeated_roots = duplicate_ids.filter(F.col(temp_col) > 1)
    if repeated_roots.isEmpty():
        return unique_docs
    min_text_row = F.min_by(F.struct("*"), null_to_empty("text")).alias(temp_col)
    return unique_docs.union(
        _filter_by_ids(docs, repeated_roots, count, "semi")
        .groupBy("doc_id")
        .agg(min_text_row)
        .select(f"{temp_col}.*")
    )


def _filter_by_ids(docs: DataFrame, ids: DataFrame, count: int, how: str) -> DataFrame:
    id_col = unique_name("id")
    lookup_ids = broadcast_if_small(ids.select(F.col("doc_id").alias(id_col)), count)
    return docs.join(lookup_ids, F.col("doc_id") == F.col(id_col), how)


def _compute_signatures(search: NearDuplicateConfig, texts: pa.Array) -> pa.Array:
    shingle_sets = weighted_shingles(texts, search.shingle_words)
    registers = prob_minhash(shingle_sets, search.registers).astype(_REGISTER)
    shingle_counts = np.diff(shingle_sets.offsets)
    return batches.make_struct_array(
        digest=pa.array(
            map(xxhash.xxh3_128_digest, texts.cast(pa.large_binary()).to_pylist())
        ),
        signature=pa.array(
            [row.tobytes() for row in registers], pa.binary(), mask=shingle_counts == 0
        ),
        load=np.minimum(
            1 + shingle_counts // search.shingles_per_load, search.block_size
        ),
    )


def _bucket_members(
    distinct_docs: DataFrame, rows: int, search: NearDuplicateConfig
) -> DataFrame:
    """Return ``bucket, band, node, load, size, first`` for buckets with two or more distinct texts.

    ``size`` is the total load of the bucket.
    """
    band_bytes = search.band_rows * _REGISTER.itemsize
    bucket_keys = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(search.bands)
    ]
    members = distinct_docs.dropna().select(
        "node", "load", F.posexplode(F.array(*bucket_keys)).alias("band", "bucket")
    )
    collision_buckets = (
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("texts"),
            F.sum("load").alias("size"),
            F.min("node").alias("first"),
        )
        .filter(F.col("texts") > 1)
        .drop("texts")
    )
    return lookup_join(members, collision_buckets, ["bucket"], rows * search.bands)


def _with_texts(
    members: DataFrame, distinct_docs: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return ``node, signature, text`` for texts that share a bucket. Only these are shuffled."""
    ids, count = checkpoint_and_count(
        members.select(F.col("node").alias("doc_id")).distinct()
    )
    candidate_texts = (
        _filter_by_ids(texts, ids, count, "semi")
        .distinct()
        .withColumnRenamed("doc_id", "node")
    )
    signatures = distinct_docs.select(
        F.col("node").alias("doc_id"), "signature"
    ).dropna()
    return (
        _filter_by_ids(signatures, ids, count, "semi")
        .toDF("node", "signature")
        .join(candidate_texts, "node")
    )


def _with_cluster_roots(
    candidates: DataFrame, roots: DataFrame | None = None
) -> DataFrame:
    """Add ``root``, the id of each text's current cluster."""
    if roots is None:
        return candidates.withColumn("root", F.col("node"))
    return candidates.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _assign_block(size: Column, search: NearDuplicateConfig, *salts: str) -> Column:
    """Hash-partition nodes across the number of blocks needed for a total load of ``size``."""
    return F.pmod(F.xxhash64("node", *salts), _num_blocks(size, search))


def _num_blocks(size: Column, search: NearDuplicateConfig) -> Column:
    return F.ceil(size / search.block_size)


def _tile_by_first_collision(
    members: DataFrame, search: NearDuplicateConfig
) -> DataFrame:
    """Return ``tile, node`` rows grouping each text with the lowest-id text it collides with.

    The first text of a large group may be too dissimilar to connect its tiles, so a few texts from
    each oversized bucket are also replicated to another tile.
    """
    size = F.col("size")
    non_first_members = members.filter(F.col("node") != F.col("first"))
    primary_assignments = (
        non_first_members.groupBy("node")
        .agg(F.min("first").alias("first"), F.max(size).alias("size"))
        .select("node", "first", _assign_block(size, search).alias("block"))
    )
    is_replicated = (
        F.pmod(F.xxhash64("bucket", "node"), F.lit(search.block_size))
        < _GUESTS_PER_BLOCK
    )
    replicas = non_first_members.filter(
        (size > search.block_size) & is_replicated
    ).select("node", "first", _assign_block(size, search, "band"))
    tile = F.xxhash64("first", "block")
    endpoints = F.explode(F.array("first", "node"))
    return (
        primary_assignments.union(replicas)
        .select(tile.alias("tile"), endpoints.alias("node"))
        .distinct()
    )


def _open_tiles(
    members: DataFrame, places: int, classed: DataFrame, search: NearDuplicateConfig
) -> DataFrame:
    """Return ``tile, node`` rows covering all colliding pairs that could still merge two clusters.

    Texts outside a bucket's largest cluster are compared blockwise with each other and with that
    cluster. Tiles are built from signatures alone, then filtered to texts with a likely match.
    """
    members = members.withColumn("crowded", F.col("size") > search.block_size)
    members = checkpoint(
        members.join(
            _find_prunable_texts(members, classed, search), ["node", "crowded"], "anti"
        )
        .join(classed, "node")
        .select("bucket", "band", "node", "load", "root")
    )
    unresolved_buckets = (
        members.groupBy("bucket", "root")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("load", "root"))["root"].alias("main_root"),
            F.max("load").alias("inside"),
            (F.sum("load") - F.max("load")).alias("outside"),
        )
        .filter(F.col("outside") > 0)
    )
    in_main_cluster = F.col("root") == F.col("main_root")
    num_outside_blocks = _num_blocks(F.col("outside"), search)
    block_id = F.when(
        in_main_cluster, num_outside_blocks + _assign_block(F.col("inside"), search)
    ).otherwise(_assign_block(F.col("outside"), search))
    num_paired_blocks = num_outside_blocks + F.when(in_main_cluster, 0).otherwise(
        _num_blocks(F.col("inside"), search)
    )
    tile = F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other"))
    tiled = (
        lookup_join(members, unresolved_buckets, ["bucket"], places)
        .join(classed.select("node", "signature"), "node")
        .withColumn("block", block_id)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)))
        .select(tile.alias("tile"), "band", "node", "root", "signature")
    )
    return _partition_by_tile(tiled).mapInArrow(
        partial(_screen_candidates, search), "tile long, node long"
    )


def _find_prunable_texts(
    members: DataFrame, classed: DataFrame, search: NearDuplicateConfig
) -> DataFrame:
    """Find texts in oversized buckets that cannot reach the threshold with any other such text.

    Shared boilerplate fills buckets with dissimilar texts. They can be pruned because similarity is
    bounded above by the fraction of a text's weight in shingles that also occur in another text.
    """
    oversized_bucket_nodes = members.filter("crowded").select("node").distinct()
    shingles = (
        classed.select("node", "text")
        .join(oversized_bucket_nodes, "node", "semi")
        .mapInArrow(
            partial(_explode_shingles, search), "node long, shingle long, share double"
        )
    )
    return (
        shingles.groupBy("shingle")
        .agg(
            F.count("*").alias("texts"),
            F.min("node").alias("node"),
            F.min("share").alias("own"),
        )
        .filter(F.col("texts") == 1)
        .groupBy("node")
        .agg(F.sum("own").alias("own"))
        .filter(F.col("own") > 1 - search.threshold + _ROUNDING)
        .select("node", F.lit(True).alias("crowded"))
    )


def _explode_shingles(
    search: NearDuplicateConfig, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches.slice_batches(rows, "text"):
        shingle_sets = weighted_shingles(batch["text"], search.shingle_words)
        node = batch["node"].take(
            batches.offsets_to_parent_indices(shingle_sets.offsets)
        )
        yield pa.record_batch(
            {
                "node": node,
                "shingle": shingle_sets.hashes.view(np.int64),
                "share": shingle_sets.shares(),
            }
        )


def _partition_by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition("tile").sortWithinPartitions("tile", "node")


def _screen_candidates(
    search: NearDuplicateConfig, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    min_matches = search.least_agreement

    def iter_candidates() -> Iterator[tuple[int, int]]:
        for tile, group in groupby(batches.batches_to_rows(rows), itemgetter("tile")):
            members = list(group)
            registers = _unpack_registers(members)
            roots = np.array([row["root"] for row in members])
            is_candidate = np.zeros(len(members), bool)
            for i, member in enumerate(members):
                other_indices = np.flatnonzero(roots[:i] != roots[i])
                matches = registers[other_indices] == registers[i]
                band_matches = matches.reshape(-1, search.bands, search.band_rows).all(
                    axis=2
                )
                # A pair that collides in several bands is handled only in the first one.
                is_match = (matches.sum(axis=1) >= min_matches) & (
                    band_matches.argmax(axis=1) == member["band"]
                )
                is_candidate[other_indices[is_match]], is_candidate[i] = (
                    True,
                    is_match.any(),
                )
            yield from (
                (tile, members[i]["node"]) for i in np.flatnonzero(is_candidate)
            )

    return batches.rows_to_batches(iter_candidates(), ["tile", "node"])


def _verify(
    tiles: DataFrame, classed: DataFrame, search: NearDuplicateConfig
) -> DataFrame:
    """Return ``a, b`` edges between clusters with a verified near-duplicate pair in some tile."""
    tiled_texts = _partition_by_tile(tiles.join(classed, "node"))
    return tiled_texts.mapInArrow(partial(_link_within_tiles, search), "a long, b long")


def _link_within_tiles(
    search: NearDuplicateConfig, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    min_matches = search.least_agreement
    threshold = search.threshold - _ROUNDING

    def iter_shingled_rows() -> Iterator[dict]:
        for batch in batches.slice_batches(rows, "text"):
            shingle_sets = weighted_shingles(batch["text"], search.shingle_words)
            for i, row in enumerate(batch.drop_columns("text").to_pylist()):
                yield row | {"set": shingle_sets[i]}

    def iter_edges() -> Iterator[tuple[int, int]]:
        for _, group in groupby(iter_shingled_rows(), itemgetter("tile")):
            members, clusters = list(group), DisjointSets()
            registers = _unpack_registers(members)
            for i, member in enumerate(members):
                match_counts = (registers[:i] == registers[i]).sum(axis=1)
                for j in np.argsort(-match_counts)[
                    : np.count_nonzero(match_counts >= min_matches)
                ]:
                    other = members[j]
                    roots = clusters.find(other["root"]), clusters.find(member["root"])
                    if roots[0] == roots[1]:
                        continue
                    if probability_jaccard(other["set"], member["set"]) >= threshold:
                        clusters.merge(*roots)
                        yield roots

    return batches.rows_to_batches(iter_edges(), ["a", "b"])


def _unpack_registers(members: list[dict]) -> np.ndarray:
    signatures = b"".join(row["signature"] for row in members)
    return np.frombuffer(signatures, _REGISTER).reshape(len(members), -1)
