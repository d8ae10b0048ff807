"""Near-duplicate document clustering with MinHash LSH.

1. A single scan computes each text's shingle set fingerprint and one LSH bucket per band. Texts with
   identical sets are collapsed into one node, identified by their smallest id.
2. Each text that shares a bucket is compared with one hub: the most connected text in any of its buckets.
   This resolves most of a near-duplicate cluster in linear time, regardless of its size.
3. In buckets that still contain several clusters, nodes outside the largest are compared with one block of
   members. Any still outside it are then compared with all members, in bounded tiles. No connection within
   a bucket is missed, and candidate pairs are never materialized as rows.
4. The large-star/small-star algorithm computes connected components from the verified edges.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemline.llm.batches import iter_text_slices, configure_arrow_batch_size
from hemline.llm.minhash import MinHasher, fingerprint
from hemline.llm.stars import find_connected_components
from hemline.llm.tiles import block_count, group_into_tiles
from hemline.operators.joins import LookupTable
from hemline.runtime import materialize, materialize_with_metric

BLOCK_SHINGLES = 2**20

# Fixed per-text overhead added to the shingle count, which bounds the number of texts in a block.
_TEXT_WEIGHT = 1024


def group_near_duplicates(
    documents: DataFrame,
    hasher: MinHasher = MinHasher(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Assign each row of ``documents`` (``doc_id``, ``text``) to a near-duplicate cluster.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``. ``component_id`` is the smallest id in
    the connected component, and ``kept`` flags the document with that id. Every edge is verified on full
    shingle sets. Each task compares two blocks of about ``block_shingles`` shingles.

    Null and blank texts have no shingles and never match. Rows with a null id never match either; they are
    kept with a null component. Rows with a duplicate id remain separate, and matches on any of their texts
    apply to that id. Other columns are ignored, and empty input produces empty output.
    """
    configure_arrow_batch_size(documents.sparkSession)
    sketches = materialize(_compute_sketches(documents, hasher), as_table=True)
    valid_sketches = sketches.filter("fingerprint IS NOT NULL")
    duplicates = valid_sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies")
    )
    duplicates = LookupTable(
        duplicates.filter("copies > 1").drop("copies"), ["fingerprint"]
    )
    nodes = duplicates.join(sketches, "left").withColumn(
        "node", F.coalesce("node", "doc_id")
    )

    members = _find_candidate_buckets(
        nodes.filter("fingerprint IS NOT NULL AND node = doc_id")
    )
    hubs = LookupTable(_assign_hubs(members), ["node"])
    texts = hubs.join(
        documents.select(F.col("doc_id").cast("long").alias("node"), "text"),
        "left_semi",
    )
    shingle_sets = materialize(_compute_shingle_sets(texts, hasher), as_table=True)

    find_edges = partial(
        _link_similar_nodes,
        sets=shingle_sets,
        hasher=hasher,
        block_shingles=block_shingles,
    )
    hub_edges, _ = find_edges(_build_hub_groups(hubs.table))
    edges, multi_block_groups = find_edges(
        _find_unresolved_groups(members, hub_edges), first_block_only=True
    )
    if not multi_block_groups.isEmpty():
        edges = edges.union(
            find_edges(_deactivate_linked_probes(multi_block_groups, edges))[0]
        )
    components = LookupTable(
        find_connected_components(hub_edges.union(edges)), ["node"]
    )

    component = F.coalesce("component", "node")
    return components.join(nodes, "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, hasher: MinHasher = MinHasher()
) -> DataFrame:
    """Return the original rows kept by :func:`group_near_duplicates`, deduplicated on id and text."""
    by_id = group_near_duplicates(documents, hasher).dropna().groupBy("doc_id")
    duplicate_ids = by_id.agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    ).filter("rows > 1 OR NOT kept")
    duplicate_ids, num_repeated_ids = materialize_with_metric(
        duplicate_ids, F.count_if("kept")
    )
    unique_docs = LookupTable(duplicate_ids.select("doc_id"), ["doc_id"]).join(
        documents, "left_anti"
    )
    if not num_repeated_ids:
        return unique_docs
    repeated_docs = LookupTable(
        duplicate_ids.filter("kept").select("doc_id"), ["doc_id"]
    ).join(documents, "left_semi")
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _compute_sketches(documents: DataFrame, hasher: MinHasher) -> DataFrame:
    @F.arrow_udf("n_shingles long, fingerprint binary, buckets array<long>")
    def sketch_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (chunk for batch in batches for chunk in iter_text_slices(batch)):
            shingle_sets = hasher.shingle_sets(texts)
            buckets = hasher.buckets(hasher.signatures(shingle_sets))
            columns = [
                list(map(len, shingle_sets)),
                list(map(fingerprint, shingle_sets)),
                list(buckets),
            ]
            yield pa.StructArray.from_arrays(
                columns, ["n_shingles", "fingerprint", "buckets"]
            )

    sketches = documents.select(
        F.col("doc_id").cast("long"), sketch_texts("text").alias("s")
    ).select("doc_id", "s.*")
    return sketches.withColumn(
        "fingerprint",
        F.expr("IF(n_shingles > 0 AND doc_id IS NOT NULL, fingerprint, NULL)"),
    )


def _compute_shingle_sets(texts: DataFrame, hasher: MinHasher) -> DataFrame:
    @F.arrow_udf("shingles binary, signature binary")
    def shingle_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in (chunk for batch in batches for chunk in iter_text_slices(batch)):
            shingle_sets = hasher.shingle_sets(chunk)
            columns = [
                [row.tobytes() for row in rows]
                for rows in (shingle_sets, hasher.signatures(shingle_sets))
            ]
            yield pa.StructArray.from_arrays(columns, ["shingles", "signature"])

    return texts.select("node", shingle_texts("text").alias("set")).select(
        "node", "set.*"
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node``, ``weight`` and bucket ``size`` for LSH buckets with more than one node."""
    weight = (F.col("n_shingles") + _TEXT_WEIGHT).alias("weight")
    members = nodes.select(F.explode("buckets").alias("bucket"), "node", weight)
    candidate_buckets = (
        members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return materialize(
        LookupTable(candidate_buckets, ["bucket"]).join(members).distinct(),
        as_table=True,
    )


def _assign_hubs(members: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``weight`` and ``hub``.

    Hubs are chosen by total bucket size, which tends to be highest for the text a cluster was copied from.
    """
    degrees = members.groupBy("node").agg(F.sum("size").alias("reach"))
    bucket_hubs = (
        members.join(degrees, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("reach", "node")).alias("best"))
    )
    by_node = LookupTable(bucket_hubs, ["bucket"]).join(members).groupBy("node")
    return by_node.agg(
        F.max("weight").alias("weight"), F.max("best")["node"].alias("hub")
    )


def _build_hub_groups(hubs: DataFrame) -> DataFrame:
    """Build one comparison group per hub, with the hub as the probe and its assigned nodes as targets."""
    member_rows = hubs.filter("node <> hub").selectExpr(
        "hub AS group", "node", "weight"
    )
    hub_rows = (
        member_rows.select("group")
        .distinct()
        .selectExpr("group", "group AS node", "1L AS weight")
    )
    return member_rows.union(hub_rows).selectExpr(
        "*", "node AS label", "node = group AS probes"
    )


def _find_unresolved_groups(members: DataFrame, hub_edges: DataFrame) -> DataFrame:
    """Build comparison groups from buckets whose nodes are not all linked to the same hub.

    Nodes outside a bucket's dominant ``label`` (by weight) become probes. Buckets from different bands
    overlap heavily, so those with the same dominant label are merged into one group.
    """
    labelled = members.join(hub_edges, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )
    label_weights = labelled.groupBy("bucket", "label").agg(
        F.sum("weight").alias("weight")
    )
    dominant_label = F.max(F.struct("weight", "label"))["label"].alias("group")
    mixed_buckets = (
        label_weights.groupBy("bucket")
        .agg(dominant_label, F.count("*").alias("labels"))
        .filter("labels > 1")
    )
    unresolved = LookupTable(mixed_buckets.drop("labels"), ["bucket"]).join(labelled)
    return unresolved.selectExpr(
        "group", "node", "label", "weight", "label <> group AS probes"
    ).distinct()


def _deactivate_linked_probes(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel nodes that ``edges`` connect to their group's label and clear their ``probes`` flag."""
    resolved = edges.distinct().selectExpr("node", "label AS group", "true AS settled")
    return groups.join(resolved, ["group", "node"], "left").selectExpr(
        "group",
        "node",
        "IF(settled, group, label) AS label",
        "weight",
        "probes AND settled IS NULL AS probes",
    )


def _link_similar_nodes(
    groups: DataFrame,
    sets: DataFrame,
    hasher: MinHasher,
    block_shingles: int,
    first_block_only: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Compare the ``probes`` of each ``group`` with its members.

    A ``label`` is a node id, and nodes that share one are already connected. Returns the new edges
    (``node``, ``label``) and the groups with more than one block of members.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("is_probe", "descending")])
        nodes, labels, is_probe = (
            tile[name].to_numpy() for name in ("node", "label", "is_probe")
        )
        num_probes = np.count_nonzero(is_probe)
        merged = labels
        if 0 < num_probes < len(tile):
            shingles = [
                np.frombuffer(value, np.uint64)
                for value in tile["shingles"].to_pylist()
            ]
            signatures = np.stack(
                [
                    np.frombuffer(value, np.uint32)
                    for value in tile["signature"].to_pylist()
                ]
            )
            candidates = np.not_equal.outer(labels[:num_probes], labels[num_probes:])
            merged = _merge_labels(
                hasher.alike(shingles, signatures, num_probes, candidates),
                labels,
                tile["group"][0].as_py(),
            )
        return pa.table({"node": nodes, "label": merged}).filter(merged != labels)

    groups = materialize(groups)
    block_counts = groups.groupBy("group").agg(
        block_count(
            F.sum(F.when(F.col("probes"), F.col("weight"))), block_shingles
        ).alias("probe_blocks"),
        block_count(F.sum("weight"), block_shingles).alias("target_blocks"),
    )
    active_groups = LookupTable(
        block_counts.filter("probe_blocks > 0"), ["group"]
    ).join(groups)
    flagged = active_groups.withColumn("is_target", F.lit(True))
    if first_block_only:
        in_first_block = F.pmod(F.xxhash64("node"), F.col("target_blocks")) == 0
        flagged = active_groups.withColumns(
            {"is_target": in_first_block, "target_blocks": F.lit(1)}
        )
    with_shingles = flagged.filter("probes OR is_target").join(sets, "node")
    tiles = group_into_tiles(
        with_shingles.filter("probes"),
        with_shingles.filter("is_target"),
        "group",
        "node",
    )
    return materialize(
        tiles.applyInArrow(compare_tile, "node long, label long")
    ), active_groups.filter("target_blocks > 1")


def _merge_labels(
    matches: np.ndarray, labels: np.ndarray, preferred: int
) -> np.ndarray:
    """Merge the labels of each probe and its matches into ``preferred`` if present, otherwise the smallest."""
    num_probes, labels = len(matches), labels.copy()
    for probe in np.flatnonzero(matches.any(axis=1)):
        matched_labels = np.append(labels[num_probes:][matches[probe]], labels[probe])
        labels[np.isin(labels, matched_labels)] = (
            preferred if preferred in matched_labels else matched_labels.min()
        )
    return labels
