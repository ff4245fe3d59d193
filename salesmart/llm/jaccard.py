"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated into one node.
2. A prefix filter prunes the nodes that provably have no match, which is most of a corpus.
3. The remaining nodes are sorted so that similar ones are adjacent, then grouped into ``families``.
   A similar filter prunes the families that have no match in another family.
4. An inverted index over the members' rarest shingles generates candidate family pairs. Its posting
   lists are split into blocks by set size and position, and a probe skips every block whose
   position leaves too few shingles to meet the threshold.
5. Each family is compared with itself and its candidates, deriving member overlaps from the pivot's
   overlap.

A very large group of near duplicates spans many families. Unless link counts are requested, each of
these is first compared with one hub family, and members found to be in the hub's connected
component are not compared with each other. The cost is therefore linear in the group size, and
quadratic only for exact link counts.

No step samples or truncates, and document pairs are never materialized. Shingles and sets are
identified by 64-bit hashes; a collision becomes likely at around four billion distinct texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.names import unique_column_name
from salesmart.llm import families
from salesmart.llm.arrays import lengths_to_offsets, list_array, struct_array
from salesmart.llm.components import LINK_SUMMARY_DDL, group_nodes, row_sort_key
from salesmart.llm.frames import (
    broadcast_if_small,
    filter_by_row_keys,
    row_key,
    salted_lookup_join,
)
from salesmart.llm.shingles import ShingleSets, JaccardThreshold
from salesmart.llm.text import iter_slices, make_text_udf
from salesmart.operators.joins import skew_join, lookup_join
from salesmart.operators.ordering import with_row_index
from salesmart.session import stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8

SKETCH_SHINGLES = 8
BLOCK_ENTRIES = 256
CROWDED_LIST = 32

# The family filter checks this multiple of the fraction of shingles that linked sets may differ in.
PREFIX_SLACK_FACTOR = Fraction(5, 2)


def _compute_prefix_bounds(
    sizes: np.ndarray, similarity: JaccardThreshold
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's prefix length and the number of shingles allowed to be unique to it.

    If a set may differ from a match in d shingles, their first k common shingles fall within its
    first d + k positions. Using k well above 1 avoids false positives from a shared line of
    boilerplate.
    """

    def get_extension(size: np.ndarray) -> np.ndarray:
        return np.minimum(4 + size // 32, size)

    min_overlap = similarity.least_overlap(sizes)
    lengths = np.minimum(sizes - min_overlap + get_extension(sizes), sizes)
    return lengths, lengths - get_extension(min_overlap)


def _profile_texts(texts: pa.Array, similarity: JaccardThreshold) -> pa.StructArray:
    sets = ShingleSets(texts, similarity.words)
    sketch_sizes = np.minimum(sets.sizes, SKETCH_SHINGLES)
    return struct_array(
        node=pa.array(sets.fingerprints, mask=sets.sizes == 0),
        n_shingles=sets.sizes,
        spare=_compute_prefix_bounds(sets.sizes, similarity)[1],
        sketch=list_array(lengths_to_offsets(sketch_sizes), sets.leading(sketch_sizes)),
    )


def _profile_documents(docs: DataFrame, similarity: JaccardThreshold) -> DataFrame:
    """Build a compact profile per document. ``node`` is the set's fingerprint, or null if empty."""
    profile = make_text_udf(
        partial(_profile_texts, similarity=similarity),
        "struct<node: long, n_shingles: long, spare: long, sketch: array<long>>",
    )
    profiled = docs.select(
        "doc_id", row_key().alias("row_key"), profile("text").alias("profile")
    )
    return stored(profiled.select("doc_id", "row_key", "profile.*"), "shingle-profiles")


def _explode_prefixes(
    batches: Iterator[pa.RecordBatch], similarity: JaccardThreshold
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            sets = ShingleSets(batch["text"][rows], similarity.words)
            lengths, _ = _compute_prefix_bounds(sets.sizes, similarity)
            nodes = np.repeat(sets.fingerprints, lengths)
            yield pa.record_batch({"shingle": sets.leading(lengths), "node": nodes})


def _find_candidate_nodes(
    docs: DataFrame, nodes: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Return the nodes that pass the prefix filter, using aggregations to avoid hot join keys."""
    unshared = (
        docs.select("text")
        .mapInArrow(
            partial(_explode_prefixes, similarity=similarity), "shingle long, node long"
        )
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.max("node").alias("last_node"))
        .where(F.col("node") == F.col("last_node"))
        .groupBy("node")
        .agg(F.count("*").alias("unshared"))
    )
    candidates = nodes.join(unshared, "node", "left").where(
        F.zeroifnull("unshared") <= F.col("spare")
    )
    return stored(
        candidates.select("first.row_key", "copies", "sketch"), "maybe-linked"
    )


def _order_by_sketch(nodes: DataFrame) -> DataFrame:
    """Rank the nodes by their smallest shingle hashes, which near duplicates mostly share.

    Shingles much rarer or more frequent than a node's median are treated as unique edits or
    boilerplate and ignored. The order affects only the cost of the join.
    """
    exploded = nodes.select("row_key", "copies", F.explode("sketch").alias("shingle"))
    with_counts = lookup_join(
        exploded, exploded.groupBy("shingle").agg(F.count("*").alias("n")), "shingle"
    )
    sketches = with_counts.groupBy("row_key", "copies").agg(
        F.sort_array(F.collect_list(F.struct("shingle", "n"))).alias("sketch")
    )
    median = F.sort_array("sketch.n")[(F.size("sketch") / 2).cast("int")]
    inliers = F.filter(
        "sketch", lambda entry: (entry.n * 2 > median) & (entry.n < median * 2)
    )
    with_sort_key = sketches.withColumn("sketch", inliers["shingle"])
    return with_row_index(with_sort_key, ["sketch", "row_key"], "position").drop(
        "sketch"
    )


def _build_families(
    docs: DataFrame,
    nodes: DataFrame,
    similarity: JaccardThreshold,
    has_duplicate_rows: bool,
) -> DataFrame:
    """Build each ``family`` and its ``members``, shuffling only the texts of the given nodes."""
    positions = broadcast_if_small(_order_by_sketch(nodes))
    texts = docs.select(row_key().alias("row_key"), "text").join(positions, "row_key")
    all_families = (
        (texts.dropDuplicates(["position"]) if has_duplicate_rows else texts)
        .repartition(F.floor(F.col("position") / families.MAX_MEMBERS))
        .sortWithinPartitions("position")
        .select("text", "copies")
        .mapInArrow(
            partial(families.form_families, similarity=similarity), families.FAMILY_DDL
        )
    )
    members = F.struct(*families.LIST_FIELDS).alias("members")
    return stored(all_families, "families").select("family", "spare", members)


def _find_candidate_families(
    all_families: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Return the families that may link to another family.

    Most families already contain all near duplicates of their text. Enough unshared shingles rule
    out an external link, and checking only the lowest hashes is usually sufficient.
    """
    hash_fraction = min(1, PREFIX_SLACK_FACTOR * (1 - similarity.threshold))
    max_hash = math.floor((2**64 - 1) * hash_fraction) - 2**63
    added = F.array_except("members.changes", "members.pivot")
    exploded = F.posexplode(F.concat("members.pivot", added)).alias("place", "shingle")
    unshared = (
        all_families.select(
            "family", F.size("members.pivot").alias("in_pivot"), "members"
        )
        .select("family", "in_pivot", exploded)
        .where(F.col("shingle") <= max_hash)
        .groupBy("shingle")
        .agg(
            F.count("*").alias("n"),
            F.expr("min(if(place < in_pivot, family, NULL)) AS family"),
        )
        .where(F.col("n") == 1)
        .groupBy("family")
        .agg(F.count("*").alias("unshared"))
    )
    with_counts = all_families.select("family", "spare").join(
        unshared, "family", "left"
    )
    ids = stored(
        with_counts.where(F.zeroifnull("unshared") <= F.col("spare")),
        "related-families",
    )
    candidates = all_families.join(
        broadcast_if_small(ids.select("family")), "family", "semi"
    )
    return stored(candidates.select("family", "members"), "related-families")


def _with_common_shingles(candidates: DataFrame) -> DataFrame:
    """Add ``common``, the shingles shared with other families, sorted by ascending frequency."""
    all_shingles = F.array_union("members.pivot", "members.changes")
    family_shingles = candidates.select(
        "family", F.explode(all_shingles).alias("shingle")
    )
    frequencies = (
        family_shingles.groupBy("shingle")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") > 1)
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("n", "shingle")))["shingle"]
    common = (
        lookup_join(family_shingles, frequencies, "shingle", how="inner")
        .groupBy("family")
        .agg(rarest_first.alias("common"))
    )
    return stored(candidates.join(common, "family"), "indexed-families")


def _select_hubs(entries: DataFrame) -> DataFrame:
    """Select a ``hub`` for each family in a posting list longer than ``CROWDED_LIST``.

    The hub is the family with the largest ``reach`` in the longest such list.
    """
    hot_shingles = (
        entries.groupBy("shingle")
        .agg(
            F.count("*").alias("n"),
            F.max(F.struct("reach", "family"))["family"].alias("hub"),
        )
        .where(F.col("n") > CROWDED_LIST)
    )
    hot_entries = lookup_join(
        entries.select("shingle", "family"), hot_shingles, "shingle", how="inner"
    )
    hubs = hot_entries.groupBy("family").agg(
        F.max(F.struct("n", "hub"))["hub"].alias("hub")
    )
    return stored(hubs, "family-hubs")


def _assign_hubs(
    entries: DataFrame,
    indexed: DataFrame,
    hubs: DataFrame,
    similarity: JaccardThreshold,
) -> DataFrame:
    """Return the index with ``hub`` set for members known to be in a hub's connected component."""
    hub_members = indexed.select("family", "members").toDF("hub", "hub_members")
    reindexed = lookup_join(
        indexed.join(hubs, "family"), hub_members, "hub", like=hubs
    ).mapInArrow(
        partial(families.index_around_hubs, similarity=similarity),
        families.INDEX_ENTRY_DDL,
    )
    return stored(
        reindexed.unionByName(entries.join(hubs, "family", "anti")), "shingle-index"
    )


def _find_candidate_pairs(entries: DataFrame) -> DataFrame:
    """Find family pairs that share a posting list and have sizes within each other's ``reach``.

    Entries tagged with a list's most frequent hub are already connected to each other. They do not
    probe the index and are only matched by probes from other entries.
    """
    posting_stats = entries.groupBy("shingle").agg(
        F.ceil(F.count("*") / BLOCK_ENTRIES).alias("parts"),
        F.mode("hub", deterministic=True).alias("commonest_hub"),
    )
    is_passive = F.coalesce(F.col("hub") == F.col("commonest_hub"), F.lit(False))
    postings = lookup_join(entries, posting_stats, "shingle").withColumn(
        "is_passive", is_passive
    )
    size_bucket = F.floor(F.log(1.1, "size"))
    position_bucket = F.floor(F.col("reach") / F.col("size") * 20)
    blocks = (
        postings.groupBy(
            "shingle", size_bucket, position_bucket, F.pmod("family", "parts")
        )
        .agg(
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            F.collect_list(F.struct("family", "size", "reach", "is_passive")).alias(
                "block"
            ),
        )
        .select("shingle", "least_size", "most_reach", "block")
    )
    family = F.col("family")
    size = F.col("size")
    reach = F.col("reach")

    def is_candidate(entry: Column) -> Column:
        should_emit_pair = entry.is_passive | (entry.family > family)
        return should_emit_pair & (entry.size <= reach) & (entry.reach >= size)

    return (
        skew_join(
            postings.where(~F.col("is_passive")), blocks, ["shingle"], left_like=entries
        )
        .where((F.col("least_size") <= reach) & (F.col("most_reach") >= size))
        .select(
            "family",
            F.explode(F.filter("block", is_candidate)["family"]).alias("partner"),
        )
    )


def _family_pairs(
    indexed: DataFrame, similarity: JaccardThreshold, count_links: bool
) -> DataFrame:
    """Return the distinct (``family``, ``partner``) pairs to compare."""
    build_index = partial(families.index_families, similarity=similarity)
    entries = stored(
        indexed.mapInArrow(build_index, families.INDEX_ENTRY_DDL), "shingle-index"
    )
    if count_links or (hubs := _select_hubs(entries)).isEmpty():
        pairs = _find_candidate_pairs(entries)
    else:
        pairs = _find_candidate_pairs(
            _assign_hubs(entries, indexed, hubs, similarity)
        ).union(hubs)
    pair_cols = pairs.columns
    ordered = pairs.select(F.least(*pair_cols), F.greatest(*pair_cols)).toDF(*pair_cols)
    return stored(
        ordered.where(F.col("family") != F.col("partner")).distinct(), "family-pairs"
    )


def _compute_link_summaries(
    all_families: DataFrame, similarity: JaccardThreshold, count_links: bool
) -> DataFrame:
    candidates = _find_candidate_families(all_families, similarity)
    pairs = _family_pairs(_with_common_shingles(candidates), similarity, count_links)
    with_members = lookup_join(pairs, candidates, "family", how="inner")
    partners = candidates.toDF("partner", "others")
    with_partners = lookup_join(
        with_members, partners, "partner", how="inner", like=pairs
    )
    compare = partial(families.compare_families, similarity=similarity)
    multi_member_families = all_families.where(F.size("members.nodes") > 1).select(
        "members"
    )
    return multi_member_families.mapInArrow(compare, LINK_SUMMARY_DDL).union(
        with_partners.select("members", "others").mapInArrow(compare, LINK_SUMMARY_DDL)
    )


def _group_profiles(
    docs: DataFrame, words: int, threshold: float, count_links: bool
) -> DataFrame:
    """Return each document's profile with its ``n_links`` and its group's ``first`` row.

    Both are null for documents without words. If ``count_links`` is false, ``n_links`` only
    indicates whether any link exists.
    """
    similarity = JaccardThreshold(
        words, Fraction(threshold).limit_denominator(1_000_000)
    )
    profiles = _profile_documents(docs, similarity)
    nodes = stored(
        profiles.where(F.isnotnull("node"))
        .groupBy("node")
        .agg(
            F.count("*").alias("copies"),
            F.min(row_sort_key(F.col("doc_id"), "row_key")).alias("first"),
            F.any_value("spare").alias("spare"),
            F.any_value("sketch").alias("sketch"),
        ),
        "shingle-sets",
    )
    has_duplicate_rows = (
        profiles.groupBy("row_key").count().where(F.col("count") > 1).count() > 0
    )
    all_families = _build_families(
        docs,
        _find_candidate_nodes(docs, nodes, similarity),
        similarity,
        has_duplicate_rows,
    )
    groups = group_nodes(
        nodes, _compute_link_summaries(all_families, similarity, count_links)
    )
    return salted_lookup_join(profiles.drop("spare", "sketch"), F.col("node"), groups)


def find_jaccard_groups(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``. ``n_links`` counts the other rows a row is linked to, including its exact
    duplicates. ``component_id`` is the smallest id in its connected component, and is null only if
    all those ids are null. A text without words has no shingles and no links.

    Args:
        words: The number of words per shingle. A shorter text becomes a single shingle.
        count_links: Whether to include ``n_links``. Disabling it gives the same groups and is much
            cheaper when a text has tens of thousands of distinct near duplicates.
    """
    groups = _group_profiles(docs, words, threshold, count_links).select(
        "doc_id",
        "n_shingles",
        F.coalesce("first.id", "doc_id").alias("component_id"),
        F.zeroifnull("n_links").alias("n_links"),
    )
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep exactly one row per ``find_jaccard_groups`` group, the one with the smallest id.

    Texts without words form singleton groups, so they are all kept.
    """
    is_first = F.col("row_key") == F.col("first.row_key")
    duplicate_keys = stored(
        _group_profiles(docs, words, threshold, count_links=False)
        .where(F.col("n_links") > 0)
        .groupBy("row_key", is_first.alias("is_first"))
        .count()
        .where(~F.col("is_first") | (F.col("count") > 1)),
        "near-duplicates",
    )
    unique_docs = filter_by_row_keys(docs, duplicate_keys, "anti")
    duplicate_first_keys = duplicate_keys.where("is_first")
    if duplicate_first_keys.isEmpty():
        return unique_docs
    key_col = unique_column_name("_key", docs)
    exact_duplicates = filter_by_row_keys(
        docs, duplicate_first_keys, "semi"
    ).withColumn(key_col, row_key())
    return unique_docs.union(exact_duplicates.dropDuplicates([key_col]).drop(key_col))
