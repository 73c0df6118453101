"""Near-duplicate detection by an exact Jaccard join of word shingles, with grouped prefix filtering.

With all shingles ordered rarest first, two similar sets must share a shingle in their prefixes.
Sets with the same prefix and size pass or fail every filter together, so they are filtered as one
group and only then expanded. See Bouros, Ge and Mamoulis (2012), "Spatio-Textual Similarity Joins".

Candidate pairs are never materialized as a table. Each group is partitioned by its most frequent
prefix shingle (``home``) and replicated once to each other partition it may match. Large partitions
are split into tiles, and a tile emits only a link count and one connected set for each set.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    max_by,
    nvl,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from gridomen.errors import SettingsError
from gridomen.execution import aggregate_by_key
from gridomen.llm.arrays import (
    lengths_to_offsets,
    first_occurrence_mask,
    segment_ids,
    concat_ranges,
    run_bounds,
)
from gridomen.llm.corpus import DistinctTexts, SharedKeys, join_text_results, digest
from gridomen.llm.parcels import group_batches_by_key
from gridomen.llm.runtime import (
    Batches,
    Store,
    doc_id,
    map_batches,
    scratch_space,
    stored,
)
from gridomen.llm.words import WordSpans
from gridomen.operators.switching import find_connected_components

TILE_BYTES = 4 << 20
TILES_PER_TASK = 8

# Minimum size estimate per set, which limits a tile to about a thousand sets.
_SET_BYTES = 4096
_MATRIX_COLUMNS = 2048


def jaccard_components(
    documents: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Each document is represented as its set of ``words``-word shingles, with A to Z lower-cased; a
    shorter text is a single shingle. Shingles are compared by 64-bit hash. Two documents are linked if
    their Jaccard similarity is at least ``threshold``, tested in integer arithmetic. ``component_id`` is
    the smallest id in the connected component, and ``n_links`` the number of other rows linked directly.

    Null or wordless texts are never linked, even to their duplicates. Other duplicate rows are linked
    to each other and are all returned. Null ids sort last when choosing ``component_id``.
    Cost is quadratic in the number of *distinct* mutually similar sets, since every link is
    counted; the work is spread over tasks of bounded size.
    """
    has_shingles = col("n_shingles") > 0
    document_id = col("document.doc_id")
    return join_text_results(
        documents.select(doc_id(), "text"),
        _find_text_components(documents, words, threshold),
    ).select(
        document_id,
        "n_shingles",
        when(has_shingles, col("component_id"))
        .otherwise(document_id)
        .alias("component_id"),
        when(has_shingles, col("n_links")).otherwise(0).alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_components`` component, with all columns.

    Wordless documents are always kept. Ties between different texts with the same id are broken by
    digest; rows with identical id and text are kept or dropped together.
    """
    components = _find_text_components(documents, words, threshold).where(
        "n_shingles > 0 AND n_links > 0"
    )
    joined = join_text_results(
        documents, components.select("digest", "component_id", "leads")
    )
    return joined.where(
        "leads IS NULL OR (leads AND document.doc_id <=> component_id)"
    ).select("document.*")


def _find_text_components(
    documents: DataFrame, words: int, threshold: float
) -> DataFrame:
    """Return each distinct text's component and counts; ``leads`` marks the component's representative."""
    if words < 1 or not 0 < threshold <= 1:
        raise SettingsError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(10_000)
    with scratch_space(documents.sparkSession) as store:
        texts = DistinctTexts(documents, store)
        sets = store(_build_ordered_shingle_sets(texts, words, ratio))
        distinct_sets = store(
            sets.where("group IS NOT NULL")
            .groupBy("set_key", "group", "weight")
            .agg(F.min("text_id").alias("node"), F.sum("copies").alias("copies"))
        )
        links = store(_find_verified_edges(sets, distinct_sets, ratio, store))
        members = store(
            texts.table.select("text_id", "digest", "first_id")
            .join(sets.select("text_id", "size", "copies", "set_key"), "text_id")
            .join(
                _assign_set_components(distinct_sets, links, store), "set_key", "left"
            )
            .select(
                "digest",
                "first_id",
                col("size").alias("n_shingles"),
                coalesce("root", "text_id").alias("root"),
                coalesce("n_links", col("copies") - 1).alias("n_links"),
            )
        )
        representative = F.min(struct(isnull("first_id"), "first_id", "digest")).alias(
            "first"
        )
        return stored(
            members.join(
                aggregate_by_key(members, "root", representative), "root"
            ).selectExpr(
                "digest",
                "n_shingles",
                "n_links",
                "first.first_id AS component_id",
                "digest = first.digest AS leads",
            )
        )


def _build_ordered_shingle_sets(
    texts: DistinctTexts, words: int, ratio: Fraction
) -> DataFrame:
    """Return each text's set ``size``, its shared shingles ordered rarest first, and its prefix.

    Shingles unique to one text sort first and cannot match, so only their count is kept.
    A set with no shared shingle in its prefix has no candidates; it gets a null ``group`` and no shingles.
    Texts with the same set, such as those differing only in case, get the same ``set_key``.
    """

    def extract_distinct_shingles(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray]:
        shingles, counts = WordSpans(batch["text"], fold_case=True).shingles(words)
        row_idx = segment_ids(counts)
        is_first = first_occurrence_mask(shingles, row_idx)
        return shingles[is_first], row_idx[is_first]

    def sort_shared_shingles(batch: pa.RecordBatch, shared: SharedKeys) -> Batches:
        shingles, row_idx = extract_distinct_shingles(batch)
        sizes = np.bincount(row_idx, minlength=len(batch))
        matched, shared_idx = shared.find(shingles)
        shingles = shingles[matched]
        row_idx = row_idx[matched]
        shared_counts = np.bincount(row_idx, minlength=len(batch))
        prefix_lengths = _prefix_lengths(sizes, shared_counts, ratio)
        has_prefix = prefix_lengths[row_idx] > 0
        ordered = shingles[has_prefix][
            np.lexsort(
                (
                    shingles[has_prefix],
                    shared.counts[shared_idx[has_prefix]],
                    row_idx[has_prefix],
                )
            )
        ]
        offsets = lengths_to_offsets(shared_counts * (prefix_lengths > 0))
        yield pa.record_batch(
            {
                "text_id": batch["text_id"],
                "copies": batch["copies"],
                "size": sizes,
                "shingles": pa.array(
                    [ordered[start:stop].tobytes() for start, stop in pairwise(offsets)]
                ),
                "prefix": pa.ListArray.from_arrays(
                    lengths_to_offsets(prefix_lengths),
                    ordered[concat_ranges(offsets[:-1], prefix_lengths)],
                ),
            }
        )

    sets = texts.with_shared_keys(
        lambda batch: extract_distinct_shingles(batch)[:1],
        sort_shared_shingles,
        "text_id long, copies long, size long, shingles binary, prefix array<long>",
    )
    all_shared = octet_length("shingles") == 8 * col("size")
    set_key = when(all_shared, digest(col("shingles"))).otherwise(
        unhex(F.hex("text_id"))
    )
    return sets.withColumns(
        {
            "set_key": set_key,
            "group": when(size("prefix") > 0, xxhash64("size", "prefix")),
            "weight": greatest(octet_length("shingles"), lit(_SET_BYTES)),
        }
    )


def _prefix_lengths(
    sizes: np.ndarray, shared: np.ndarray, ratio: Fraction
) -> np.ndarray:
    """Return how many shared shingles must be probed before too few remain to reach the threshold."""
    min_overlap = np.maximum(-(-sizes * ratio.numerator // ratio.denominator), 1)
    return np.maximum(shared - min_overlap + 1, 0)


def _find_verified_edges(
    sets: DataFrame, distinct_sets: DataFrame, ratio: Fraction, store: Store
) -> DataFrame:
    """Return (node, peer, links) edges that preserve connectivity and count each link once per endpoint."""
    bound_num = ratio.numerator + ratio.denominator
    bound_den = ratio.numerator
    # Positional filter: ``reach`` is the largest set size that could match if this were the first common shingle.
    postings = store(
        sets.where("group IS NOT NULL")
        .selectExpr("group", "size", "octet_length(shingles) div 8 AS shared", "prefix")
        .distinct()
        .selectExpr("group", "size", "shared", "posexplode(prefix) AS (place, shingle)")
        .selectExpr(
            "group",
            "size",
            "shingle",
            f"(shared - place) * {bound_num} div {bound_den} - size AS reach",
        )
    )
    posting_counts = aggregate_by_key(
        postings, "shingle", count("*").alias("load")
    ).where("load > 1")
    partition_key = max_by("shingle", struct("load", "shingle")).alias("home")
    group_partitions = aggregate_by_key(
        postings.join(posting_counts, "shingle", "left"), "group", partition_key
    )
    local_sets = distinct_sets.join(group_partitions, "group")
    local_sets = store(
        local_sets.join(
            aggregate_by_key(local_sets, "home", F.sum("weight").alias("home_weight")),
            "home",
        )
    )

    assigned_postings = postings.join(
        local_sets.select("group", "home", "home_weight").distinct(), "group"
    )
    partition_bounds = assigned_postings.groupBy(
        "shingle", struct("home_weight", "home").alias("host")
    ).agg(F.min("size").alias("least_size"), F.max("reach").alias("most_reach"))
    replica_targets = (
        assigned_postings.join(partition_bounds, "shingle")
        .where(
            "struct(home_weight, home) < host AND least_size <= reach AND size <= most_reach"
        )
        .select("group", "host.home")
        .distinct()
    )
    assignments = store(
        local_sets.drop("home")
        .join(replica_targets, "group")
        .withColumn("resident", lit(False))
        .unionByName(local_sets.withColumn("resident", lit(True)))
    )
    tile_layouts = aggregate_by_key(
        assignments,
        "home",
        expr(f"ceil(sum(if(resident, weight, 0)) / {TILE_BYTES}) AS tiles"),
        expr(f"ceil(sum(weight) / {TILE_BYTES * TILES_PER_TASK}) AS lanes"),
    )
    tasks = (
        _assign_tiles(assignments.join(tile_layouts, "home"))
        .join(sets.selectExpr("text_id AS node", "size", "shingles"), "node")
        .repartition("task")
        .sortWithinPartitions("task", desc("host"))
    )
    return map_batches(
        tasks, partial(_compare_tiles, ratio), "node long, peer long, links long"
    )


def _assign_tiles(assignments: DataFrame) -> DataFrame:
    """Assign each set to the build side (``host``) of its own tile and the probe side of other tiles.

    A local (``resident``) set probes the later tiles of its partition; a replica probes all of them.
    A tile's probe side is split into salt buckets (``lane``), each with a copy of the build side.
    The build side is self-joined only in the first bucket.
    """
    build_tile = when(col("resident"), pmod(xxhash64("node"), "tiles"))
    probe_salt = pmod(xxhash64("node", "home"), "lanes")
    return (
        assignments.withColumn(
            "tile", explode(sequence(nvl(build_tile, lit(0)), col("tiles") - 1))
        )
        .withColumn("host", build_tile.eqNullSafe(col("tile")))
        .withColumn(
            "lane",
            explode(
                when(col("host"), sequence(lit(0), col("lanes") - 1)).otherwise(
                    array(probe_salt)
                )
            ),
        )
        .select(
            xxhash64("home", "tile", "lane").alias("task"),
            "host",
            "lane",
            "node",
            "group",
            "copies",
        )
    )


def _assign_set_components(
    distinct_sets: DataFrame, links: DataFrame, store: Store
) -> DataFrame:
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    return (
        distinct_sets.join(link_counts, "node", "left")
        .join(find_connected_components(links, store), "node", "left")
        .selectExpr(
            "set_key",
            "nvl(root, node) AS root",
            "nvl(links, 0) + copies - 1 AS n_links",
        )
    )


@dataclass
class _Tile:
    """A block of sets in one task. ``group_of`` maps sets to groups; ``leaders`` indexes one set per group."""

    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    shingles: list[np.ndarray]
    leaders: np.ndarray
    group_of: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> "_Tile":
        groups = np.unique(
            rows["group"].to_numpy(), return_index=True, return_inverse=True
        )
        shingles = [
            np.frombuffer(value, np.int64) for value in rows["shingles"].to_pylist()
        ]
        return cls(
            *(rows[name].to_numpy() for name in ("node", "copies", "size")),
            shingles,
            *groups[1:],
        )

    def prefixes(self, ratio: Fraction) -> list[np.ndarray]:
        shared_counts = np.array(
            [len(self.shingles[leader]) for leader in self.leaders]
        )
        lengths = _prefix_lengths(self.sizes[self.leaders], shared_counts, ratio)
        return [
            self.shingles[leader][:length]
            for leader, length in zip(self.leaders, lengths)
        ]


def _compare_tiles(ratio: Fraction, batches: Batches) -> Batches:
    buffer, buffered_rows = [], 0
    for _, task_batches in group_batches_by_key(batches, "task"):
        for build, probe in _iter_tile_pairs(task_batches):
            buffer.append(
                _summarise_tile_edges(build, probe, _linked(build, probe, ratio))
            )
            buffered_rows += len(buffer[-1])
            if buffered_rows >= 10_000 or len(buffer) >= 1_000:
                yield pa.concat_batches(buffer)
                buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _iter_tile_pairs(task_batches: Batches) -> Iterator[tuple[_Tile, _Tile]]:
    """Pair a task's build tile with itself (first salt bucket only) and with each probe tile.

    Build-side rows must come first in the input.
    """
    build_batches, initial_probe_batches = [], []
    for batch in task_batches:
        n_build_rows = batch["host"].true_count
        build_batches.append(batch[:n_build_rows])
        if n_build_rows < len(batch):
            initial_probe_batches = [batch[n_build_rows:]]
            break
    build_rows = pa.concat_batches(build_batches)
    if not len(build_rows):
        return
    build = _Tile.of(build_rows)
    if build_rows["lane"][0].as_py() == 0 and len(build_rows) > 1:
        yield build, build
    for batch in chain(initial_probe_batches, task_batches):
        set_bytes = np.maximum(8 * batch["size"].to_numpy(), _SET_BYTES)
        for start, stop in pairwise(
            run_bounds(lengths_to_offsets(set_bytes)[:-1] // TILE_BYTES)
        ):
            yield build, _Tile.of(batch[start:stop])


def _linked(build: _Tile, probe: _Tile, ratio: Fraction) -> np.ndarray:
    """Return the match matrix: filter group pairs by size and prefix, expand to set pairs, then verify."""
    left = build.sizes[build.leaders, None]
    right = probe.sizes[probe.leaders]
    is_candidate = ratio.denominator * np.minimum(
        left, right
    ) >= ratio.numerator * np.maximum(left, right)
    is_candidate &= (
        _intersection_sizes(build.prefixes(ratio), probe.prefixes(ratio)) > 0
    )
    matches = is_candidate[np.ix_(build.group_of, probe.group_of)] & (
        build.nodes[:, None] != probe.nodes
    )
    rows = np.flatnonzero(matches.any(axis=1))
    columns = np.flatnonzero(matches.any(axis=0))
    if len(rows):
        intersection = _intersection_sizes(
            [build.shingles[n] for n in rows], [probe.shingles[n] for n in columns]
        )
        union = build.sizes[rows, None] + probe.sizes[columns] - intersection
        matches[np.ix_(rows, columns)] &= (
            ratio.denominator * intersection >= ratio.numerator * union
        )
    return matches


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes of the left and right sets by multiplying incidence matrices."""
    row_idx = segment_ids(np.array([len(members) for members in left + right]))
    col_idx, shingles = pd.factorize(np.concatenate(left + right))
    counts = np.zeros((len(left), len(right)), np.int64)
    block_width = max(_MATRIX_COLUMNS, _MATRIX_COLUMNS**2 // (len(left) + len(right)))
    for start in range(0, len(shingles), block_width):
        in_block = (col_idx >= start) & (col_idx < start + block_width)
        incidence = np.zeros(
            (len(left) + len(right), min(block_width, len(shingles) - start)),
            np.float32,
        )
        incidence[row_idx[in_block], col_idx[in_block] - start] = 1
        counts += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return counts


def _summarise_tile_edges(
    build: _Tile, probe: _Tile, matches: np.ndarray
) -> pa.RecordBatch:
    """For each linked set, return the smallest node in its tile-local component and its linked row count."""
    nodes, node_idx = np.unique(
        np.concatenate((build.nodes, probe.nodes)), return_inverse=True
    )
    rows, columns = np.nonzero(matches)
    left = node_idx[rows]
    right = node_idx[len(build.nodes) + columns]
    link_counts = np.zeros(len(nodes), np.int64)
    link_counts[node_idx] = np.concatenate(
        (matches @ probe.copies, build.copies @ matches)
    )
    parent = np.arange(len(nodes))
    while (unmerged := parent[left] != parent[right]).any():
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return pa.record_batch(
        {"node": nodes, "peer": nodes[parent], "links": link_counts}
    ).filter(link_counts > 0)
