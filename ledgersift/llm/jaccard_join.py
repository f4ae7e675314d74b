"""An exact self-join of documents by the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated into one *node*.
2. Shingles are ordered longest first, as long ones are rare, with the corpus's frequent ones last. Two similar
   sets must have overlapping prefixes, so only prefixes are added to the global inverted index (prefix filtering).
3. Each posting list is assigned to the *block* of its smallest node. A node is added to the blocks of its lists,
   so near-duplicates are co-located in a few blocks, and a node with almost no shared shingles is pruned.
4. A large block is split into slices, and each pair of slices is a *tile* of bounded size. Within a tile, the
   T-occurrence search in ``divide_skip`` finds the sets with the required overlap. The smaller of two matching
   sets must share shingles from an even shorter prefix (Xiao et al., 2008). Nodes that do not, such as templated
   pages with a few unique words, go into slices that are never compared with each other.
5. A tile emits each node's match count and one edge to its local connected component, never the matching pairs.

Ordering and blocking only affect performance; they never cause a match to be missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.columns import derive, named
from ledgersift.llm.divide_skip import InvertedLists
from ledgersift.llm.rows import VALID_TEXT, add_columns, iter_chunk_slices, unwrap, wrap
from ledgersift.llm.words import extend, offsets, run_starts, split_words
from ledgersift.operators.components import connected_components
from ledgersift.operators.lookup import lookup, prefilter_by_keys
from ledgersift.operators.slices import SliceBoundaries, SlicedFrame
from ledgersift.sources.scratch import materialise_with_cleanup, materialise

# A shingle is frequent if it occurs in this many distinct documents of one chunk. The most frequent are broadcast.
FREQUENT_DOCS = 3
FREQUENT_CHUNK_BYTES = 8 << 20
MOST_FREQUENT = 1 << 19
# A node may skip blocks that together cover up to about 1 / SLACK_DIVISOR of its shingles.
SLACK_DIVISOR = 40
SLICE_NODES, SLICE_SHINGLES = 1_000, 500_000
# The leading bits of a shingle's key encode its length; the remaining bits are a hash.
LENGTH_BITS = 7
# The id and text hash together identify one text, even if several rows share the id.
DOCUMENT_KEY = ["doc_id", "version"]


@dataclass(frozen=True)
class SimilarityParams:
    """Two documents match if their ``words``-word shingle sets have a Jaccard similarity of at least ``percent``%."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("a shingle needs a word, and percent must lie in (0, 100]")

    def least_overlap(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        return -(-self.percent * (size + other_sizes) // (100 + self.percent))

    def slack(self, size: int) -> int:
        """Return the number of indexed shingles a set may skip."""
        return self.percent * size // (100 * SLACK_DIVISOR)

    def posted(self, size: int) -> int:
        """Return the prefix length to index so that matching sets share more shingles than their combined slack."""
        max_unshared = (100 - self.percent) * size // 100
        return max_unshared + self.slack(size) + size // SLACK_DIVISOR + 1

    def early(self, size: int) -> int:
        """Return the prefix length within which a set's overlap with any larger match exceeds twice its slack."""
        return size - self.least_overlap(size, size) + 2 * self.slack(size) + 1


def similarity_join(
    docs: DataFrame,
    similarity: SimilarityParams = SimilarityParams(),
    slice_nodes: int = SLICE_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    ``component_id`` is the smallest id in the connected component, and ``n_links`` counts other directly matching rows.
    Words are split on ASCII whitespace, with A-Z lowercased, and shingles are compared by length and hash.
    A text with too few words forms a single shingle. A text that is null or has no words matches nothing, and neither
    does a row with a null id, whose component is null. Repeated rows match each other like any other duplicates.
    Texts are never truncated, and empty input returns no rows.
    """
    texts = docs.select(
        *named(doc_id="BIGINT(doc_id)", version="xxhash64(text)", text=VALID_TEXT)
    )

    def compute() -> DataFrame:
        signatures_df = materialise(_build_signatures(texts, similarity), "profiles")
        valid_df = signatures_df.where("fingerprint IS NOT NULL")
        representative_aggs = named(
            node="min(node)", doc_id="min(doc_id)", version="min_by(version, doc_id)"
        )
        stat_aggs = named(copies="count(*)", size="max(n_shingles)", slack="max(slack)")
        nodes_df = materialise(
            valid_df.groupBy("fingerprint").agg(*representative_aggs, *stat_aggs),
            "nodes",
        )
        members = materialise(
            _assign_blocks(valid_df, nodes_df, slice_nodes), "members"
        )
        matches_df = materialise(_search_tiles(texts, members, similarity), "links")
        fingerprints_df = signatures_df.select(
            "node", "doc_id", "n_shingles", "fingerprint"
        )
        return lookup(
            fingerprints_df,
            _assign_components(nodes_df, matches_df),
            ["fingerprint"],
            ["node"],
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component_id, doc_id) AS component_id",
            "coalesce(n_links, 0) AS n_links",
        )

    return materialise_with_cleanup(docs.sparkSession, "similarity-join", compute)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityParams = SimilarityParams()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each connected component.

    Rows with a null id match nothing. Rows with the same id (including null) and the same text are deduplicated.
    """
    flags_df = (
        similarity_join(docs, similarity)
        .groupBy("doc_id")
        .agg(*named(goes="every(component_id < doc_id)"))
    )
    duplicates_df = flags_df.where("goes").selectExpr("doc_id AS key", "goes AS has_id")
    join_keys = {
        "key": "coalesce(BIGINT(doc_id), xxhash64(text))",
        "has_id": "doc_id IS NOT NULL",
    }
    retained_df = wrap(docs, **join_keys, version="xxhash64(text)").join(
        duplicates_df, list(join_keys), "left_anti"
    )
    return unwrap(retained_df.dropDuplicates([*join_keys, "version"]))


def shingle_sets(texts: pa.Array, words_per_shingle: int) -> list[np.ndarray]:
    """Return the keys of each text's distinct shingles, longest shingle first."""
    words = split_words(pc.ascii_lower(texts))
    hashes = words.vocabulary_hashes()[words.codes]
    words_remaining = np.repeat(words.starts[1:], np.diff(words.starts)) - np.arange(
        len(hashes)
    )
    word_lengths = pc.binary_length(words.vocabulary).to_numpy()[words.codes]
    shingles = hashes.copy()
    lengths = word_lengths.copy()
    for step in range(1, words_per_shingle):
        in_text = words_remaining[:-step] > step
        np.copyto(
            shingles[:-step], extend(shingles[:-step], hashes[step:]), where=in_text
        )
        lengths[:-step] += word_lengths[step:] * in_text
    inverted_lengths = np.maximum((1 << LENGTH_BITS) - 1 - lengths, 0).astype(np.uint64)
    keys = inverted_lengths << (64 - LENGTH_BITS) | shingles >> LENGTH_BITS
    sets = []
    for start, end in pairwise(words.starts.tolist()):
        doc_keys = np.sort(
            keys[start : max(end - words_per_shingle + 1, min(start + 1, end))]
        )
        sets.append(doc_keys[run_starts(doc_keys)].view(np.int64))
    return sets


def _frequent_shingles(texts: DataFrame, words: int) -> pa.Table:
    """Return the frequent shingles in ascending frequency, each with the block id used in place of its posting list."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for column in (batch["text"] for batch in batches):
            for chunk in (
                column[rows] for rows in iter_chunk_slices(column, FREQUENT_CHUNK_BYTES)
            ):
                all_sets = (
                    keys
                    for rows in iter_chunk_slices(chunk)
                    for keys in shingle_sets(chunk[rows], words)
                )
                sets_by_hash = {
                    xxhash.xxh3_64_intdigest(keys) >> 1: keys for keys in all_sets
                }
                shingles = np.concatenate(list(sets_by_hash.values()))
                distinct, counts = np.unique(shingles, return_counts=True)
                frequent = distinct[counts >= FREQUENT_DOCS]
                counts = counts[counts >= FREQUENT_DOCS]
                blocks = np.full(len(frequent) + 1, np.iinfo(np.int64).max)
                set_hashes = np.repeat(
                    list(sets_by_hash), [len(keys) for keys in sets_by_hash.values()]
                )
                np.minimum.at(
                    blocks, pd.Index(frequent).get_indexer(shingles), set_hashes
                )
                yield pa.record_batch(
                    {"shingle": frequent, "docs": counts, "block": blocks[:-1]}
                )

    partial_counts_df = texts.select("text").mapInArrow(
        count_shingles, "shingle bigint, docs bigint, block bigint"
    )
    totals_df = partial_counts_df.groupBy("shingle").agg(
        *named(docs="sum(docs)", block="min(block)")
    )
    top_shingles = (
        totals_df.orderBy(F.desc("docs"), "shingle").limit(MOST_FREQUENT).toArrow()
    )
    return top_shingles.sort_by([("docs", "ascending"), ("shingle", "ascending")])


def _build_signatures(texts: DataFrame, similarity: SimilarityParams) -> DataFrame:
    """Compute each row's fingerprint and prefix, storing rare shingles as keys and frequent ones as block ids."""
    frequent = _frequent_shingles(texts, similarity.words)
    frequent_broadcast = texts.sparkSession.sparkContext.broadcast(
        (frequent["shingle"].to_numpy(), frequent["block"].to_numpy())
    )

    def make_signature_fn():
        index = pd.Index(frequent_broadcast.value[0])
        blocks = frequent_broadcast.value[1]

        def compute_signatures(chunk: pa.Array) -> list[pa.Array]:
            sets = shingle_sets(chunk, similarity.words)
            sizes = [len(keys) for keys in sets]
            rare_shingles = []
            frequent_blocks = []
            for keys, positions in zip(
                sets,
                np.split(index.get_indexer(np.concatenate(sets)), offsets(sizes)[1:-1]),
            ):
                prefix_length = similarity.posted(len(keys))
                rare_shingles.append(keys[positions < 0][:prefix_length])
                frequent_blocks.append(
                    blocks[
                        np.sort(positions[positions >= 0])[
                            : prefix_length - len(rare_shingles[-1])
                        ]
                    ]
                )
            return [
                pa.array([xxhash.xxh3_128_digest(keys) for keys in sets]),
                pa.array(sizes),
                pa.array([similarity.slack(size) for size in sizes]),
                pa.array([similarity.early(size) for size in sizes]),
                *(
                    pa.array(lists, pa.list_(pa.int64()))
                    for lists in (rare_shingles, frequent_blocks)
                ),
            ]

        return compute_signatures

    scalar_fields = {
        "fingerprint": "binary",
        "n_shingles": "bigint",
        "slack": "bigint",
        "early": "bigint",
    }
    array_fields = {"rare": "array<bigint>", "stand_ins": "array<bigint>"}
    return derive(
        add_columns(
            texts, scalar_fields | array_fields, make_signature_fn, "text"
        ).drop("text"),
        fingerprint="IF(n_shingles > 0 AND doc_id IS NOT NULL, fingerprint, NULL)",
        node="monotonically_increasing_id()",
        early_stand_ins="early - size(rare)",
    )


def _assign_blocks(
    profiles: DataFrame, nodes_df: DataFrame, slice_nodes: int
) -> DataFrame:
    """Return candidate nodes with their ``blocks``: block id, slice and number of slices to compare with (``meets``)."""

    def explode_prefix(column: str, alias: str, early_col: str) -> DataFrame:
        grouped = profiles.where(f"size({column}) > 0").groupBy("fingerprint")
        deduplicated_df = grouped.agg(
            *named(
                node="min(node)", items=f"first({column})", early=f"first({early_col})"
            )
        )
        exploded_df = deduplicated_df.selectExpr(
            "node", "early", f"posexplode(items) AS (place, {alias})"
        )
        return exploded_df.selectExpr("node", alias, "place < early AS is_early")

    boundaries = SliceBoundaries.measure(
        profiles.selectExpr("node", "explode(rare) AS shingle"), ["shingle"], ["node"]
    )
    postings = SlicedFrame.of(
        explode_prefix("rare", "shingle", "early"), boundaries
    ).with_totals(block="min(node)", length="count(*)")
    frequent_df = explode_prefix("stand_ins", "block", "early_stand_ins")
    entries_df = (
        postings.rows.where("length > 1").select(frequent_df.columns).union(frequent_df)
    )
    counts_df = (
        entries_df.repartition("node")
        .groupBy("node", "block")
        .agg(*named(n="count(*)", early="count_if(is_early)"))
    )
    cumulative_df = derive(
        counts_df.join(nodes_df, "node"),
        ignored="sum(n) OVER (PARTITION BY node ORDER BY n, block)",
        can_lead="sum(early) OVER (PARTITION BY node) > 2 * slack",
    )
    candidates_df = cumulative_df.where("ignored > slack").select(
        "node", *DOCUMENT_KEY, "copies", "size", "block", "can_lead"
    )
    candidates_df = materialise(candidates_df, "joined")

    def n_slices_sql(predicate: str) -> str:
        n_nodes = f"count_if({predicate})"
        n_shingles = f"sum(IF({predicate}, size, 0))"
        return f"INT(ceil(greatest({n_nodes} / {slice_nodes}, least({n_shingles} / {SLICE_SHINGLES}, {n_nodes}))))"

    slice_aggs = named(
        leading=n_slices_sql("can_lead"),
        trailing=f"IF({n_slices_sql('true')} > 1, {n_slices_sql('NOT can_lead')}, 0)",
    )
    blocks_df = (
        candidates_df.groupBy("block")
        .agg(*slice_aggs, *named(n="count(*)"))
        .where("n > 1 AND leading > 0")
        .drop("n")
    )
    assignments_df = derive(
        lookup(
            candidates_df, materialise(blocks_df, "blocks"), ["block"], ["node"]
        ).where("leading IS NOT NULL"),
        slice="IF(can_lead OR trailing = 0, pmod(hash(node), leading), leading + pmod(hash(node), trailing))",
        meets="leading + IF(can_lead, trailing, 0)",
    )
    block_aggs = named(blocks="sort_array(collect_list(struct(block, slice, meets)))")
    return assignments_df.groupBy("node", *DOCUMENT_KEY, "copies").agg(*block_aggs)


def _search_tiles(
    texts: DataFrame, members: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    """Return the local component ``root`` and matching row count (``links``) for each matched node in each tile."""

    def serialise_shingles(chunk: pa.Array) -> list[pa.Array]:
        return [
            pa.array([keys.tobytes() for keys in shingle_sets(chunk, similarity.words)])
        ]

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, similarity)

    candidates_df = (
        prefilter_by_keys(texts, members, ["doc_id"])
        .dropDuplicates(DOCUMENT_KEY)
        .join(members, DOCUMENT_KEY)
    )
    assignments_df = add_columns(
        candidates_df, {"shingles": "binary"}, lambda: serialise_shingles, "text"
    ).selectExpr("*", "inline(blocks)")
    tiles_df = derive(assignments_df, other="explode(sequence(0, meets - 1))").select(
        *("node", "copies", "shingles", "block", "slice"),
        *named(low="least(slice, other)", high="greatest(slice, other)"),
        *named(earlier="filter(blocks.block, b -> b < block)"),
    )
    return tiles_df.groupBy("block", "low", "high").applyInArrow(
        search, "node bigint, root bigint, links bigint"
    )


def _search_tile(tile: pa.Table, similarity: SimilarityParams) -> pa.Table:
    nodes, copies, slices = (
        tile[name].to_numpy() for name in ("node", "copies", "slice")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    sets = [
        np.frombuffer(shingles, np.int64) for shingles in tile["shingles"].to_pylist()
    ]
    index = InvertedLists(sets)
    sizes = np.array([len(keys) for keys in sets])
    earlier_blocks, rows_by_block = tile["earlier"].to_pylist(), {}
    for row, blocks in enumerate(earlier_blocks):
        for block in blocks:
            rows_by_block.setdefault(block, []).append(row)
    rows_by_block = {block: np.array(rows) for block, rows in rows_by_block.items()}

    roots = np.arange(len(sets))
    match_counts = np.zeros(len(sets), np.int64)
    for query in np.flatnonzero(slices == low):
        # Compare each pair only once, in a single tile of the first block that contains both nodes.
        is_eligible = nodes > nodes[query] if low == high else slices == high
        for block in earlier_blocks[query]:
            is_eligible[rows_by_block[block]] = False
        min_overlaps = similarity.least_overlap(sizes[query], sizes)
        matches = index.reaching(
            query,
            min_overlaps,
            is_eligible & (min_overlaps <= np.minimum(sizes[query], sizes)),
        )
        match_counts[query] += copies[matches].sum()
        match_counts[matches] += copies[query]
        is_merged = np.zeros(len(sets), bool)
        is_merged[roots[matches]] = True
        roots[is_merged[roots]] = roots[query]
    return pa.table(
        {"node": nodes, "root": nodes[roots], "links": match_counts}
    ).filter(match_counts > 0)


def _assign_components(nodes_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Return ``component_id`` and ``n_links`` by fingerprint for nodes that have a duplicate or a match."""
    components_df = connected_components(
        matches_df.where("node != root").selectExpr("node AS a", "root AS b")
    )
    match_counts_df = (
        matches_df.groupBy("node")
        .agg(*named(links="sum(links)"))
        .join(components_df, "node")
    )
    duplicates_df = materialise(
        nodes_df.join(match_counts_df, "node", "left").where("copies > 1 OR links > 0"),
        "classes",
    )
    min_ids_df = (
        duplicates_df.where("links > 0")
        .groupBy("component")
        .agg(*named(first_id="min(doc_id)"))
    )
    labelled_df = lookup(
        duplicates_df, materialise(min_ids_df, "firsts"), ["component"], ["node"]
    ).selectExpr(
        "fingerprint",
        "coalesce(first_id, doc_id) AS component_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
    return materialise(labelled_df, "named-classes")
