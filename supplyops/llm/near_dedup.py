"""Near-duplicate detection: fast similarity sketches, LSH banding, exact verification and connected components.

Documents that share a band key form a bucket. To avoid an all-pairs comparison, members are paired
only with a few leaders per bucket, and each candidate pair is verified on the full shingle sets. A
bucket is resolved once all its remaining members belong to one component, regardless of its size.

Members of unresolved buckets are regrouped by their rarest shingles, at least one of which any two
similar sets must share (prefix filtering; Chaudhuri et al., 2006). This separates documents that
share only boilerplate. The number of leaders grows each round until all groups are resolved, so no
link within a bucket is missed.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    lead,
    least,
    min_by,
    row_number,
)

from supplyops.llm.batches import map_batches, to_python_list, select_sanitized_texts
from supplyops.llm.documents import (
    filter_by_ids,
    deduplicate_by_id,
    stored,
    exclude_by_ids,
)
from supplyops.llm.sketches import (
    compute_band_keys,
    required_band_count,
    compute_parity_bitmaps,
    hash_shingles,
    shingle_set,
    compute_minhash_sketches,
)
from supplyops.operators.components import find_component_roots
from supplyops.sources.scratch import scratch_tables

CENTRAL_LEADERS = 2
LEADER_GROWTH = 16
PARITY_WORDS = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    ``miss_rate`` is the LSH false negative rate at that threshold. More similar pairs are missed far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    bins_per_band: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and percent lies above 0 and up to 100"
            )

    def reached(
        self, overlap: Column | int, size: Column | int, other_size: Column | int
    ) -> Column | bool:
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component, and only that document is kept. Shingles
    are defined by `sketches.shingle_set`. Null or blank texts have no shingles and are never linked. Null and
    duplicate ids are handled by `documents.deduplicate_by_id`.
    """
    return _find_near_duplicates(deduplicate_by_id(docs), similarity)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that `find_near_duplicates` keeps, with all their columns."""
    docs = deduplicate_by_id(docs)
    return exclude_by_ids(
        docs, _find_near_duplicates(docs, similarity).filter(~col("kept"))
    )


def _find_near_duplicates(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = select_sanitized_texts(docs)
    doc_bands = stored(
        map_batches(
            texts,
            partial(_compute_bands, similarity),
            "doc_id long, size long, bands array<long>",
        )
    )
    with scratch_tables(docs.sparkSession) as scratch:
        roots = stored(
            _CandidateLinker(similarity, partial(stored, store=scratch)).link(
                texts, doc_bands
            )
        )
    component_id = coalesce("root", "doc_id")
    return doc_bands.join(roots, "doc_id", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


class _CandidateLinker:
    """Resolves candidate groups into connected components.

    A members table has ``group``, ``doc_id``, ``size`` (shingle count), ``rarer`` (the next rarer shingle)
    and ``reach`` (an upper bound on the shingle overlap of the member's pairs assigned to this group).
    A roots table maps ``doc_id`` to ``root`` for every linked document except the smallest id in each
    component. Aggregates are materialised before joins so that adaptive query execution can split skewed keys.
    """

    def __init__(
        self, similarity: SimilarityConfig, store: Callable[[DataFrame], DataFrame]
    ):
        self._similarity, self._store = similarity, store

    def link(self, texts: DataFrame, doc_bands: DataFrame) -> DataFrame:
        store = self._store
        exploded = doc_bands.filter("size > 0").select(
            explode("bands").alias("group"), "doc_id", "size"
        )
        candidate_buckets = store(
            exploded.groupBy("group").count().filter("count > 1").select("group")
        )
        members = store(
            exploded.join(candidate_buckets, "group").withColumn("reach", col("size"))
        )
        texts = store(filter_by_ids(texts, members))

        members = members.selectExpr(
            "*", "bigint(NULL) AS rarer", "doc_id AS component", "false AS outside"
        )
        roots = members.select("doc_id", col("component").alias("root")).limit(0)
        max_outside = CENTRAL_LEADERS
        members, roots = self._advance(members, roots, texts, max_outside)
        if members.isEmpty():
            return roots

        texts = store(filter_by_ids(texts, members))
        schema = "doc_id long, size long, shingles array<long>, parity array<long>"
        shingle_sets = store(
            map_batches(texts, partial(_compute_shingles, self._similarity), schema)
        )
        members = self._unsettled(self._by_rare_shingles(shingle_sets), roots)
        while not members.isEmpty():
            max_outside *= LEADER_GROWTH
            members, roots = self._advance(
                members, roots, texts, max_outside, shingle_sets
            )
        return roots

    def _advance(
        self,
        members: DataFrame,
        roots: DataFrame,
        texts: DataFrame,
        max_outside: int,
        shingle_sets: DataFrame | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Compare each group with its leaders, drop the leaders, and return the unresolved members and updated roots.

        Up to `CENTRAL_LEADERS` leaders come from the group's central component, and up to ``max_outside`` from others.
        """
        rank = (
            row_number()
            .over(Window.partitionBy("group").orderBy(_member_sort_key()))
            .alias("rank")
        )
        central = (
            members.filter("NOT outside")
            .select("*", rank)
            .filter(col("rank") <= CENTRAL_LEADERS)
        )
        leaders = self._store(
            central.union(
                members.filter("outside")
                .select("*", rank)
                .filter(col("rank") <= max_outside)
            )
        )
        roots = self._merged(
            roots, self._confirmed(self._pairs(members, leaders, shingle_sets), texts)
        )
        non_leaders = members.drop("component", "outside").join(
            leaders, ["group", "doc_id"], "left_anti"
        )
        return self._unsettled(non_leaders, roots), roots

    def _pairs(
        self, members: DataFrame, leaders: DataFrame, shingle_sets: DataFrame | None
    ) -> DataFrame:
        """Pair members with leaders from other components, skipping pairs with the same next rarer shingle.

        Pairs are pruned if ``reach`` or the parity bitmaps in ``shingle_sets`` show they cannot meet the threshold.
        """
        overlap_bounds = [col("member.reach"), col("leader.reach")]
        if shingle_sets is not None:
            members, leaders = (
                df.join(shingle_sets.select("doc_id", "parity"), "doc_id")
                for df in (members, leaders)
            )
            hamming_distance = sum(
                expr(f"bit_count(member.parity[{n}] ^ leader.parity[{n}])")
                for n in range(PARITY_WORDS)
            )
            overlap_bounds.append(
                (expr("member.size + leader.size") - hamming_distance) / 2
            )
        joined = members.alias("member").join(leaders.alias("leader"), "group")
        is_reversed = expr("member.outside = leader.outside") & (
            _member_sort_key("member.") < _member_sort_key("leader.")
        )
        can_match = self._similarity.reached(
            least(*overlap_bounds), col("member.size"), col("leader.size")
        )
        group_owns_pair = expr("(member.rarer = leader.rarer) IS NOT TRUE")
        pairs = joined.filter(can_match & group_owns_pair & ~is_reversed).filter(
            "member.component != leader.component"
        )
        return pairs.select(
            col("member.doc_id"),
            col("leader.doc_id").alias("leader_id"),
            greatest("member.component", "leader.component").alias("node"),
            least("member.component", "leader.component").alias("parent"),
        ).distinct()

    def _confirmed(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        joined = pairs.join(texts, "doc_id").join(
            texts.toDF("leader_id", "leader_text"), "leader_id"
        )
        text_pairs = joined.select("node", "parent", "text", "leader_text")
        return map_batches(
            text_pairs,
            partial(_verify_candidate_pairs, self._similarity),
            "node long, parent long",
        )

    def _merged(self, roots: DataFrame, edges: DataFrame) -> DataFrame:
        """Merge the components connected by ``edges`` and return the updated roots."""
        root_updates = find_component_roots(edges)
        joined = roots.join(root_updates, col("root") == col("node"), "left")
        return self._store(
            joined.select("doc_id", coalesce("parent", "root").alias("root")).union(
                root_updates
            )
        )

    def _unsettled(self, members: DataFrame, roots: DataFrame) -> DataFrame:
        """Return the members that could still link to another component in their group, with their ``component``."""
        members = members.join(roots, "doc_id", "left").withColumn(
            "component", coalesce("root", "doc_id")
        )
        members = self._store(members.drop("root"))
        # Length filter: a member can only match shingle sets up to this size.
        max_match_size = (100 + self._similarity.percent) * col(
            "reach"
        ) / self._similarity.percent - col("size")
        group_stats = members.groupBy("group").agg(
            (F.min("component") < F.max("component")).alias("mixed"),
            expr("count(rarer) < count(*) OR min(rarer) < max(rarer)").alias(
                "responsible"
            ),
            min_by("component", _member_sort_key()).alias("centre"),
            F.min("size").alias("smallest"),
            F.max(max_match_size).alias("largest_partner"),
        )
        can_match = (col("smallest") <= max_match_size) & (
            col("size") <= col("largest_partner")
        )
        unresolved = members.join(
            self._store(group_stats.filter("mixed AND responsible")), "group"
        )
        return self._store(
            unresolved.filter(can_match).select(
                *members.columns, expr("component != centre AS outside")
            )
        )

    def _by_rare_shingles(self, shingle_sets: DataFrame) -> DataFrame:
        """Group documents by prefix shingle. Each group covers the pairs that share no rarer shingle."""
        exploded = shingle_sets.select(
            explode("shingles").alias("group"), "doc_id", "size"
        )
        doc_frequencies = self._store(
            exploded.groupBy("group").count().filter("count > 1")
        )
        frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "group")
        max_overlap = row_number().over(frequency_window).cast("long")
        next_rarer = lead("group").over(frequency_window)
        ranked = (
            exploded.join(doc_frequencies, "group")
            .withColumns({"reach": max_overlap, "rarer": next_rarer})
            .drop("count")
        )
        return ranked.filter(
            100 * col("reach") >= self._similarity.percent * col("size")
        )


def _member_sort_key(prefix: str = "") -> Column:
    """Return a sort key that puts members with the fewest unshared shingles first, as they are most likely to match."""
    return expr(f"({prefix}size - {prefix}reach, {prefix}size, {prefix}doc_id)")


def _compute_bands(similarity: SimilarityConfig, batch: pa.RecordBatch) -> dict:
    shingles, offsets = hash_shingles(batch["text"], similarity.shingle_words)
    n_bands = required_band_count(
        similarity.percent / 100, similarity.bins_per_band, similarity.miss_rate
    )
    keys = compute_band_keys(
        compute_minhash_sketches(shingles, offsets, n_bands * similarity.bins_per_band),
        similarity.bins_per_band,
    )
    band_lists = pa.ListArray.from_arrays(
        n_bands * np.arange(len(offsets), dtype=np.int32), keys.view(np.int64).ravel()
    )
    return {"doc_id": batch["doc_id"], "size": np.diff(offsets), "bands": band_lists}


def _compute_shingles(similarity: SimilarityConfig, batch: pa.RecordBatch) -> dict:
    shingles, offsets = hash_shingles(batch["text"], similarity.shingle_words)
    shingle_lists = pa.ListArray.from_arrays(
        offsets.astype(np.int32), shingles.view(np.int64)
    )
    parity = list(compute_parity_bitmaps(shingles, offsets, PARITY_WORDS))
    return {
        "doc_id": batch["doc_id"],
        "size": np.diff(offsets),
        "shingles": shingle_lists,
        "parity": parity,
    }


def _verify_candidate_pairs(
    similarity: SimilarityConfig, pairs: pa.RecordBatch
) -> dict:
    """Return the pairs that meet the similarity threshold, comparing exact shingles rather than hashes."""
    get_shingles = lru_cache(maxsize=16)(
        partial(shingle_set, size=similarity.shingle_words)
    )
    shingle_sets = (
        map(get_shingles, to_python_list(pairs[name].cast(pa.large_binary())))
        for name in ("text", "leader_text")
    )
    is_match = pa.array(
        [
            similarity.reached(len(left & right), len(left), len(right))
            for left, right in zip(*shingle_sets)
        ]
    )
    return {name: pairs[name].filter(is_match) for name in ("node", "parent")}
