"""Exact Jaccard self-join of word shingle sets, using a grouped prefix join (Bouros, Ge and Mamoulis, 2012).

1. Deduplicate identical sets. Prune sets with too many shingles that occur nowhere else, as they cannot match.
2. Sort each remaining set by ascending shingle frequency. Two similar sets must share a shingle in their prefixes.
3. Group sets by prefix and size. Join the groups on their prefixes, and apply the size and positional filters
   once per pair of groups.
4. Expand the remaining group pairs to their members, and verify those against the full sets.

Shingles are compared by 64-bit hashes. Each step is materialized, so losing an executor reruns at most one step.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrays import lengths_to_offsets, count_per_row
from ordermill.llm.documents import select_id_and_text, filter_documents, text_hash
from ordermill.llm.shingles import compute_set_digests, build_shingle_sets
from ordermill.llm.tasks import map_slices, materialize_and_clean_shuffle
from ordermill.operators.graphs import connected_components
from ordermill.operators.joins import broadcast_if_small, join_per_key

# Fraction of all shingles that the prefilter samples, in addition to the fraction allowed to be unmatched.
_PREFILTER_MARGIN = 0.1
_ORDERED_PAIR_COLUMNS = ("least(one, other) AS one", "greatest(one, other) AS other")


class ShingleJoin:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than ``width`` words has one
    shingle. A text that is null or has no words has an empty set and matches nothing. Rows with a duplicate or
    null ``doc_id`` are treated as separate documents.

    ``members`` has one row per input row, with its ``doc_id``, ``n_shingles`` and a ``set_id`` shared by all
    documents with an identical non-empty set.
    """

    def __init__(self, docs: DataFrame, width: int = 5, threshold: float = 0.8):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "the width must be positive, and the threshold above 0 and at most 1"
            )
        # Use integer arithmetic so that a pair exactly at the threshold always matches.
        self._part, self._whole = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        self._least_overlap = (
            f"((size * {self._part} + {self._whole - 1}) DIV {self._whole})"
        )
        self._width = width
        texts = select_id_and_text(docs, text_hash())
        signatures = materialize_and_clean_shuffle(
            self._signatures(texts, 1 - threshold + _PREFILTER_MARGIN)
        )
        self.members = materialize_and_clean_shuffle(self._members(signatures))
        self._sets = materialize_and_clean_shuffle(
            self._whole_sets(
                texts, materialize_and_clean_shuffle(self._may_have_partner(signatures))
            )
        )
        self._prefixes = materialize_and_clean_shuffle(self._group_by_prefix())

    def links(self) -> DataFrame:
        """Return every matching pair of distinct sets, ``one`` < ``other``, with its ``similarity``.

        Together with ``members``, these pairs describe all links. The result can be quadratic in the size of
        a near-duplicate cluster; ``components`` avoids that cost.
        """
        unlabelled = self._prefixes.withColumn("label", F.lit(None).cast("bigint"))
        return self._verify(self._open_pairs(unlabelled))

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other rows it matches. As costly as ``links``."""
        copy_counts = materialize_and_clean_shuffle(
            self.members.groupBy("set_id").agg(F.count("*").alias("copies"))
        )
        edges = self.links().selectExpr(
            "stack(2, one, other, other, one) AS (set_id, partner)"
        )
        neighbour_counts = edges.join(
            copy_counts.toDF("partner", "copies"), "partner"
        ).select("set_id", "copies")
        totals = (
            neighbour_counts.union(copy_counts)
            .groupBy("set_id")
            .agg((F.sum("copies") - 1).alias("n_links"))
        )
        return join_per_key(self.members, totals, ["set_id"]).select(
            "doc_id", "n_links"
        )

    def components(self) -> DataFrame:
        """Return ``members`` with ``component_id``, the smallest ``doc_id`` in the connected component (nulls last).

        ``is_first`` marks exactly one row with this id in each component.

        The first pass compares each set only with the pivot sets that share a prefix shingle, which connects
        a near-duplicate cluster in linear time. The second pass verifies all candidates that remain unconnected.
        """
        pivot_pairs = materialize_and_clean_shuffle(self._pivot_pairs())
        roots = connected_components(
            materialize_and_clean_shuffle(self._verify(pivot_pairs))
        )
        labels = roots.selectExpr(
            "stack(2, node, root) AS set_id", "root AS label"
        ).distinct()
        unconnected_pairs = self._open_pairs(
            materialize_and_clean_shuffle(self._prefixes.join(labels, "set_id", "left"))
        )
        unverified_pairs = materialize_and_clean_shuffle(
            unconnected_pairs.join(
                pivot_pairs.selectExpr(*_ORDERED_PAIR_COLUMNS),
                ["one", "other"],
                "left_anti",
            )
        )
        new_edges = materialize_and_clean_shuffle(
            self._verify(unverified_pairs).select("one", "other")
        )
        if not new_edges.isEmpty():
            roots = connected_components(new_edges.union(roots))

        member_roots = self.members.join(roots.toDF("set_id", "root"), "set_id", "left")
        member_roots = materialize_and_clean_shuffle(
            member_roots.withColumn("root", F.coalesce("root", "set_id"))
        )
        representatives = member_roots.groupBy("root").agg(
            F.expr("min(struct(doc_id IS NULL, doc_id, row_id)) AS first")
        )
        return join_per_key(member_roots, representatives, ["root"]).selectExpr(
            "doc_id",
            "n_shingles",
            "first.doc_id AS component_id",
            "row_id = first.row_id AS is_first",
            "set_id",
            "text_hash",
        )

    def _signatures(self, texts: DataFrame, fraction: float) -> DataFrame:
        """Compute each row's set size, digest and ``probes``, its shingles in the lowest ``fraction`` of hash space."""
        width = self._width
        max_probe_hash = int(min(fraction, 1) * 2**64) - 2**63 - 1

        def compute_signatures(batch: pa.RecordBatch) -> dict:
            hashes, offsets = build_shingle_sets(batch["text"], width)
            is_probe = hashes <= max_probe_hash
            return {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": np.diff(offsets),
                "digest": compute_set_digests(hashes, offsets),
                "probes": _to_list_array(
                    hashes[is_probe],
                    lengths_to_offsets(count_per_row(is_probe, offsets)),
                ),
            }

        schema = "doc_id bigint, text_hash bigint, n_shingles bigint, digest binary, probes array<bigint>"
        return map_slices(texts, compute_signatures, schema).withColumn(
            "row_id", F.monotonically_increasing_id()
        )

    @staticmethod
    def _members(signatures: DataFrame) -> DataFrame:
        non_empty = signatures.filter("n_shingles > 0")
        set_ids = non_empty.groupBy("digest").agg(F.min("row_id").alias("set_id"))
        empty = signatures.filter("n_shingles = 0").withColumn(
            "set_id", F.col("row_id")
        )
        return (
            join_per_key(non_empty, set_ids, ["digest"])
            .unionByName(empty)
            .drop("digest", "probes")
        )

    def _may_have_partner(self, signatures: DataFrame) -> DataFrame:
        """Return one row per set, pruning sets that cannot match because too many probes occur in no other document."""
        probes_by_shingle = signatures.select(
            "row_id", F.explode("probes").alias("shingle")
        ).groupBy("shingle")
        unique_probes = probes_by_shingle.agg(
            F.count("*").alias("n"), F.min("row_id").alias("row_id")
        ).filter("n = 1")
        return (
            self.members.filter("row_id = set_id AND n_shingles > 0")
            .join(
                unique_probes.groupBy("row_id").agg(F.count("*").alias("n_unique")),
                "row_id",
                "left",
            )
            .filter(
                f"(n_shingles - coalesce(n_unique, 0)) * {self._whole} >= n_shingles * {self._part}"
            )
            .select(F.struct("doc_id", "text_hash").alias("key"), "set_id")
        )

    def _whole_sets(self, texts: DataFrame, candidates: DataFrame) -> DataFrame:
        width = self._width
        keyed_texts = texts.select(F.struct("doc_id", "text_hash").alias("key"), "text")
        candidate_texts = (
            keyed_texts.join(broadcast_if_small(candidates), "key")
            .select("set_id", "text")
            .dropDuplicates(["set_id"])
        )
        return map_slices(
            candidate_texts,
            lambda batch: {
                "set_id": batch["set_id"],
                "shingles": _to_list_array(*build_shingle_sets(batch["text"], width)),
            },
            "set_id bigint, shingles array<bigint>",
        )

    def _group_by_prefix(self) -> DataFrame:
        """Compute each set's ``size``, its ``prefix`` of ranks, and a ``group`` key hashed from both.

        A rank is a shingle's log-bucketed frequency followed by the top 56 bits of its hash. Shingles unique to
        one set sort first and cannot match, so they count towards the prefix length but are omitted.
        """
        postings = self._sets.selectExpr(
            "set_id", "size(shingles) AS size", "explode(shingles) AS shingle"
        )
        frequencies = postings.groupBy("shingle").count().filter("count > 1")
        rank_expr = "shiftleft(CAST(2 * log2(count) AS bigint), 56) + shiftrightunsigned(shingle, 8)"
        shared_ranks = (
            join_per_key(postings, frequencies, ["shingle"])
            .groupBy("set_id", F.col("size").cast("bigint").alias("size"))
            .agg(F.expr(f"sort_array(collect_list({rank_expr})) AS ranks"))
            .withColumn(
                "length",
                F.expr(f"CAST(size(ranks) - {self._least_overlap} + 1 AS int)"),
            )
        )
        prefixes = shared_ranks.filter("length > 0").selectExpr(
            "set_id", "size", "slice(ranks, 1, length) AS prefix"
        )
        return prefixes.withColumn(
            "group", F.expr("unhex(md5(to_json(struct(size, prefix))))")
        )

    def _postings(self, groups: DataFrame) -> DataFrame:
        """Explode each prefix into one row per ``rank``.

        If that shingle is the first that two sets share, their overlap is bounded by the number of shingles from
        that position on. ``reach`` is the size of the largest set for which that overlap meets the threshold.
        """
        max_overlap = f"({self._least_overlap} + size(prefix) - 1 - place)"
        max_match_size = F.expr(
            f"{max_overlap} * {self._part + self._whole} DIV {self._part} - size"
        )
        postings = groups.selectExpr("*", "posexplode(prefix) AS (place, rank)")
        return postings.withColumn("reach", max_match_size).drop("prefix", "place")

    def _pivot_pairs(self) -> DataFrame:
        """Pair each set with its prefix's pivots: the group with the largest ``reach`` per rank and size bucket."""
        groups = self._prefixes.groupBy("group", "size", "prefix").agg(
            F.min("set_id").alias("leader")
        )
        log_base = self._whole / self._part + 0.01
        postings = self._postings(groups).withColumn(
            "size_class", F.floor(F.log(log_base, "size"))
        )
        pivots = postings.groupBy("rank", "size_class").agg(
            F.expr("max(struct(reach, size, leader)) AS pivot")
        )
        pivots = pivots.withColumn(
            "size_class", F.expr("explode(sequence(size_class - 1, size_class + 1))")
        )
        group_pairs = (
            join_per_key(postings, pivots, ["rank", "size_class"])
            .filter("size <= pivot.reach AND pivot.size <= reach")
            .selectExpr("group", "pivot.leader AS other")
            .distinct()
        )
        members = self._prefixes.selectExpr("group", "set_id AS one")
        return (
            members.join(group_pairs, "group")
            .filter("one != other")
            .select("one", "other")
        )

    def _open_pairs(self, labelled_prefixes: DataFrame) -> DataFrame:
        """Return all candidate pairs ``one`` < ``other``, except those whose sets have the same ``label``.

        For each rank, groups with ``main_label`` are never joined to each other. The other groups probe only
        the sizes up to their ``reach``, so a hot rank costs little more than the pairs it produces.
        """
        members = labelled_prefixes.withColumn("group", F.struct("group", "label"))
        postings = self._postings(members.select("group", "size", "prefix").distinct())
        rank_stats = postings.groupBy("rank").agg(
            F.expr(
                "max_by(group.label, if(group.label IS NOT NULL, struct(reach, group.label), NULL)) AS main_label"
            ),
            F.collect_set("size").alias("sizes"),
        )
        probe_groups = (
            join_per_key(postings, rank_stats, ["rank"])
            .filter("(group.label = main_label) IS NOT TRUE")
            .selectExpr(
                "rank",
                "group AS seeker",
                "size AS seeker_size",
                f"explode(filter(sizes, other -> other >= {self._least_overlap} AND other <= reach)) AS size",
            )
        )
        group_pairs = (
            postings.join(probe_groups, ["rank", "size"])
            .filter("seeker_size <= reach AND (group.label = seeker.label) IS NOT TRUE")
            .selectExpr(
                "least(group, seeker) AS group",
                "greatest(group, seeker) AS other_group",
            )
            .distinct()
        )
        return (
            group_pairs.join(members.selectExpr("group", "set_id AS one"), "group")
            .join(
                members.selectExpr("group AS other_group", "set_id AS other"),
                "other_group",
            )
            .filter("group != other_group OR one < other")
            .selectExpr(*_ORDERED_PAIR_COLUMNS)
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        paired_sets = pairs.join(self._sets.toDF("one", "ours"), "one").join(
            self._sets.toDF("other", "theirs"), "other"
        )
        # Wrap the overlap in a generator so that the filter below does not recompute it.
        overlaps = paired_sets.selectExpr(
            "one",
            "other",
            "size(ours) + size(theirs) AS sizes",
            "explode(array(CAST(size(array_intersect(ours, theirs)) AS bigint))) AS overlap",
        )
        matches = overlaps.filter(
            f"overlap * {self._whole} >= (sizes - overlap) * {self._part}"
        )
        return matches.selectExpr(
            "one", "other", "overlap / (sizes - overlap) AS similarity"
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each ``ShingleJoin`` component, preserving all columns."""
    return filter_documents(
        docs,
        materialize_and_clean_shuffle(
            ShingleJoin(docs, width, threshold).components().filter("is_first")
        ),
    )


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
