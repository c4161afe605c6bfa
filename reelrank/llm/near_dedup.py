"""Near-duplicate document clustering with bottom-k MinHash.

1. Sketch every document, and use the first document with each distinct shingle set as its representative.
2. Build an inverted index from sketch values to documents and apply prefix filtering. Sketches with enough overlap must
   share one of their rarest values, so only those are indexed and boilerplate does not generate candidates.
3. Merge posting lists with the same first document into a candidate group (``family``), so each text is shuffled a few
   times rather than once per value.
4. Process each group in *tiles* of bounded size. For each tile, count sketch overlaps, filter on the similarity
   estimated from the union's sketch, verify the remaining pairs on the full shingle sets, and emit a spanning forest.
5. Randomly partition oversized groups into tiles twice, which connects large clusters of near duplicates at linear
   cost. Members left outside the group's largest component are then compared with the others, tile by tile.
6. Before that second pass, count each document's shingles that occur in no other component, using the full sets. Pairs
   with too many cannot be similar and are pruned, which avoids all-pairs comparison of pages that share a template.

Posting lists and candidate groups are never truncated, and candidate pairs are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from reelrank.arrays import runs, register_pickle_by_value
from reelrank.llm.bottom_k import SimilarityConfig
from reelrank.llm.corpus import (
    join_by_key,
    assign_document_keys,
    materialize_to_scratch,
    materialize_and_clean_up,
    with_struct_fields,
)
from reelrank.llm.workers import make_struct_array, to_list, rebatch_by_key
from reelrank.operators.graph import label_components, relabel
from reelrank.operators.hot_keys import prepare_for_skew_join
from reelrank.session import get_shuffle_partitions

register_pickle_by_value(__name__)

_SET = ["digest", "n_shingles"]
# Fixed per-document weight, in shingles: a document with this many shingles counts as two toward the block size.
_ROOM_SHINGLES = 4000
# Number of bands used to quantize the maximum allowed difference between two similar documents.
_BANDS = 32


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_size: int = 256,
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``n_shingles``, ``component_id`` and a ``kept`` flag.

    Text is split into words on ASCII whitespace, and only A-Z is lowercased. Clusters are the connected components of
    the similarity graph. The first document in each component provides its id and is marked as kept. ``block_size``
    controls the tile size and does not affect the result.

    Text that is null or has no words has no shingles and matches nothing. Duplicate rows are treated like any other
    duplicates, so one of them is kept. Null ids sort last and become the component id only if the component has no
    other id. Existing columns with the output names are overwritten. Empty input produces empty output.
    """
    if block_size < 1:
        raise ValueError(f"block_size must be positive, got {block_size}")
    keyed_docs = assign_document_keys(docs)
    components = materialize_and_clean_up(
        docs.sparkSession, lambda: _components(keyed_docs, similarity, block_size)
    )
    return with_struct_fields(
        join_by_key(keyed_docs, components),
        struct("n_shingles", "component_id", "kept"),
        keep="row.*",
    )


def _components(
    rows: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    spark = rows.sparkSession
    sketches = materialize_to_scratch(
        rows.select("key", "doc_id", _compute_sketch(similarity).alias("set")).select(
            "key", "doc_id", "set.*"
        )
    )
    representatives = materialize_to_scratch(
        sketches.filter("n_shingles > 0").groupBy(_SET).agg(F.min("key").alias("label"))
    )
    members = materialize_and_clean_up(
        spark,
        lambda: _build_candidate_groups(
            _build_blocking_keys(sketches, representatives, similarity), block_size
        ),
    )
    texts = materialize_to_scratch(
        join_by_key(rows.select("key", "text"), members, "left_semi")
    )

    labelled = (
        sketches.drop("sketch")
        .join(representatives, _SET, "left")
        .withColumn("label", coalesce("label", "key"))
    )
    label_mapping = _merge_components(_assign_random_tiles(members), texts, similarity)
    labelled = relabel(labelled.drop("digest"), label_mapping)
    if not (large_groups := members.filter("n_blocks > 1")).isEmpty():
        banded = materialize_and_clean_up(
            spark,
            lambda: _assign_bands(
                materialize_to_scratch(relabel(large_groups, label_mapping)),
                texts,
                similarity,
            ),
        )
        labelled = relabel(
            labelled,
            _merge_components(
                _assign_remaining_tiles(banded, block_size), texts, similarity
            ),
        )

    labelled = materialize_to_scratch(labelled)
    component_ids = labelled.groupBy("label").agg(
        F.min("key").alias("first"), min_by("doc_id", "key").alias("component_id")
    )
    with_component_ids = labelled.join(prepare_for_skew_join(component_ids), "label")
    return with_component_ids.selectExpr(
        "key", "n_shingles", "component_id", "key = first AS kept"
    )


def _compute_sketch(similarity: SimilarityConfig) -> Column:
    @arrow_udf("n_shingles long, digest binary, sketch array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        shingle_sets = [
            similarity.shingles(text) for text in to_list(texts.cast(pa.binary()))
        ]
        return make_struct_array(
            n_shingles=pa.array(map(len, shingle_sets), pa.int64()),
            digest=pa.array(
                [xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets],
                pa.binary(),
            ),
            sketch=pa.array(
                [hashes[: similarity.sketch_size] for hashes in shingle_sets],
                pa.list_(pa.int64()),
            ),
        )

    return sketch("text")


def _build_blocking_keys(
    sketches: DataFrame, representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Generate blocking keys (``family``) for each representative document using prefix filtering.

    Uses enough of the document's rarest sketch values that any similar document shares at least one.
    """
    representatives = representatives.selectExpr("label AS key", "n_shingles")
    postings = join_by_key(sketches, representatives, "left_semi").select(
        "key", explode("sketch").alias("value")
    )
    posting_stats = (
        postings.groupBy("value")
        .agg(count("*").alias("n"), F.min("key").alias("family"))
        .filter("n > 1")
    )
    groups_by_frequency = sort_array(collect_list(struct("n", "value", "family")))[
        "family"
    ]
    doc_groups = (
        postings.join(prepare_for_skew_join(posting_stats), "value")
        .groupBy("key")
        .agg(groups_by_frequency.alias("families"))
    )

    # A small enough set fits entirely in its sketch, as does any similar set, so their overlap is exact.
    n_shingles = col("n_shingles")
    is_exact = 100 * n_shingles <= similarity.percent * similarity.sketch_size
    min_estimated_overlap = floor(
        similarity.least_estimate * least(n_shingles, lit(similarity.sketch_size))
    )
    min_overlap = when(is_exact, ceil(similarity.percent * n_shingles / 100)).otherwise(
        min_estimated_overlap
    )
    prefix_length = greatest(F.size("families") - min_overlap.cast("int") + 1, lit(0))
    blocking_key = explode(array_distinct(F.slice("families", 1, prefix_length)))
    return join_by_key(doc_groups, representatives).select(
        "key", blocking_key.alias("family"), (n_shingles + _ROOM_SHINGLES).alias("room")
    )


def _build_candidate_groups(blocking_keys: DataFrame, block_size: int) -> DataFrame:
    """Return the members of non-singleton groups, with their weight (``room``) and their group's ``n_blocks``."""
    blocking_keys = materialize_to_scratch(blocking_keys)
    n_blocks = _count_blocks(F.sum("room"), block_size)
    group_sizes = blocking_keys.groupBy("family").agg(
        count("*").alias("n"), n_blocks.alias("n_blocks")
    )
    return blocking_keys.join(
        prepare_for_skew_join(group_sizes.filter("n > 1").drop("n")), "family"
    ).withColumn("label", col("key"))


def _count_blocks(total_weight: Column, block_size: int) -> Column:
    return ceil(total_weight / (block_size * _ROOM_SHINGLES))


def _assign_random_tiles(members: DataFrame) -> DataFrame:
    """Assign each small group to a single tile, and hash-partition each large group twice with different salts."""
    salted = members.withColumn(
        "cut", explode(sequence(lit(1), least("n_blocks", lit(2))))
    )
    block = pmod(xxhash64("family", "cut", "key"), "n_blocks")
    return salted.select("key", "label", xxhash64("family", "cut", block).alias("tile"))


def _find_cross_group_values(rows: DataFrame, value_col: str) -> DataFrame:
    """Return the values of ``value_col`` that occur with more than one ``label``, prepared for a skewed join."""
    flagged_values = rows.groupBy(value_col).agg(
        expr("min(label) < max(label) AS is_mixed")
    )
    return prepare_for_skew_join(flagged_values.filter("is_mixed").select(value_col))


def _assign_bands(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members that could still match another component, and assign each a ``band``.

    Shingles exclusive to a document's component are in the union of any cross-component pair but never in its
    intersection. The band is a lower bound, rounded down, on how much of the allowed difference they account for.
    The bands of two similar documents therefore sum to at most ``_BANDS``.
    """
    unresolved = materialize_to_scratch(
        members.join(_find_cross_group_values(members, "family"), "family", "left_semi")
    )

    @arrow_udf("array<long>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [similarity.shingles(text) for text in to_list(texts.cast(pa.binary()))],
            pa.list_(pa.int64()),
        )

    documents = join_by_key(texts, unresolved.select("key", "label").distinct())
    shingle_sets = materialize_to_scratch(
        documents.select("key", "label", compute_shingles("text").alias("shingles"))
    )
    postings = shingle_sets.select("key", "label", explode("shingles").alias("shingle"))
    exclusive_shingles = postings.join(
        _find_cross_group_values(postings, "shingle"), "shingle", "left_anti"
    )
    with_counts = join_by_key(
        unresolved,
        exclusive_shingles.groupBy("key").agg(count("*").alias("n_own")),
        "left",
    ).fillna({"n_own": 0})
    min_diff_sql = f"{similarity.percent} * n_own"
    allowed_diff_sql = f"{100 - similarity.percent} * (room - {_ROOM_SHINGLES} - n_own)"
    candidates = with_counts.filter(f"{min_diff_sql} <= {allowed_diff_sql}")
    return candidates.selectExpr(
        *members.columns,
        f"int({_BANDS} * {min_diff_sql} div greatest({allowed_diff_sql}, 1)) AS band",
    )


def _assign_remaining_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Assign tiles that pair each member outside its group's largest component with all band-compatible members.

    The largest component (``main``) and the remaining members (``stray``) are each ordered by ascending band and split
    into blocks, so a member's candidates are always in the leading blocks of each side. The largest component's blocks
    are numbered downward from -1.
    """
    component_weights = members.groupBy("family", "label").agg(
        F.sum("room").alias("room")
    )
    largest_components = component_weights.groupBy("family").agg(
        F.max(struct("room", "label"))["label"].alias("main_label")
    )
    flagged_members = materialize_to_scratch(
        members.join(prepare_for_skew_join(largest_components), "family").withColumn(
            "is_main", expr("label = main_label")
        )
    )
    is_main, band = col("is_main"), col("band")

    def compute_band_offsets(condition: Column) -> Column:
        return array(
            *(
                F.sum(when(condition & (band < end), col("room")).otherwise(0))
                for end in range(_BANDS + 2)
            )
        )

    group_offsets = flagged_members.groupBy("family").agg(
        compute_band_offsets(is_main).alias("main"),
        compute_band_offsets(~is_main).alias("stray"),
    )
    band_offsets = when(is_main, col("main")).otherwise(col("stray"))
    offset = band_offsets[band] + pmod(
        xxhash64("key"), band_offsets[band + 1] - band_offsets[band]
    )
    block_index = floor(offset / (block_size * _ROOM_SHINGLES))
    n_main_blocks, n_remaining_blocks = (
        _count_blocks(col(side)[_BANDS - band + 1], block_size)
        for side in ("main", "stray")
    )
    min_block = when(is_main, 0).otherwise(-n_main_blocks)
    block_pairs = flagged_members.join(
        prepare_for_skew_join(group_offsets), "family"
    ).select(
        "family",
        "key",
        "label",
        when(is_main, -1 - block_index).otherwise(block_index).alias("block"),
        explode(
            when(
                min_block < n_remaining_blocks,
                sequence(min_block, n_remaining_blocks - 1),
            )
        ).alias("other"),
    )
    return block_pairs.selectExpr(
        "key",
        "label",
        "xxhash64(family, least(block, other), greatest(block, other)) AS tile",
    )


def _merge_components(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a label mapping that merges the components connected by edges within the tiles."""
    return label_components(spanning_links(join_by_key(texts, tiles), similarity))


def spanning_links(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return a spanning forest for each ``tile``, as edges between labels ``a`` and ``b``.

    ``members`` must have ``tile``, ``key``, ``label`` and ``text`` columns. The forest depends on row order, so rows are
    sorted to make it deterministic. A task retried after executor loss must return the same forest, because mixing
    partial output from two different forests can break connectivity.
    """
    partitioned = members.repartition(
        get_shuffle_partitions(members.sparkSession), "tile"
    )
    return partitioned.sortWithinPartitions("tile", "key").mapInArrow(
        partial(_find_tile_edges, similarity), "a long, b long"
    )


def _find_tile_edges(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        texts, labels = (
            to_list(batch["text"].cast(pa.binary())),
            batch["label"].to_numpy(),
        )
        tiles = (
            slice(start, start + size)
            for start, size in zip(*runs(batch["tile"].to_numpy()))
        )
        if edges := [
            edge
            for tile in tiles
            for edge in similarity.links(texts[tile], labels[tile])
        ]:
            yield pa.record_batch(
                [pa.array(endpoints, pa.int64()) for endpoints in zip(*edges)],
                ["a", "b"],
            )
