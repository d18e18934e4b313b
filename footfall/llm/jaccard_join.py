"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

1. Count shingles to find those unique to one text, and prune texts that have too many to match
   any other. Deduplicate the shingle sets of the remaining texts.
2. Compute PartEnum signatures for each set. As in prefix filtering, each set drops as many of its
   most frequent signatures as it can while still sharing at least one with every similar set.
3. Compare each set with the leader of each of its signatures: the set with that signature that is
   most likely to have matches. A group of near duplicates needs only one comparison per member.
4. Compare sets that share a leader but are not yet connected with each other, in tiles.

There are no false negatives, and pairs already known to be connected are skipped. Shingles are
identified by 64-bit hashes.
"""

import hashlib
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_intersect,
    coalesce,
    col,
    count,
    crc32,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
)

from footfall.llm.arrays import (
    GOLDEN_GAMMA,
    assign_buckets,
    changes,
    first_occurrence_indices,
    from_list_array,
    rebatch_columns,
    is_duplicated,
    mix64,
    lengths_to_offsets,
    segment_indices,
    segment_sums,
    concat_ranges,
    split_by,
    to_list_array,
)
from footfall.llm.exchange import (
    PARCEL,
    Batches,
    Exchange,
    ReceivedMessages,
    contents,
    with_deterministic_order,
    replicate_into_tiles,
    map_tiles,
    slot_count,
    materialize_and_clean_shuffle,
)
from footfall.llm.part_enum import CELLS, PartEnum
from footfall.llm.rows import (
    pack_row_struct,
    column,
    coerce_id,
    split_batches,
    map_rows,
    coerce_text,
    total_bytes,
    unpack_row_struct,
)
from footfall.llm.sums import send_sums, sum_by_id, create_reducer_exchange, totals
from footfall.llm.text import hash_words
from footfall.operators.graph.components import connected_components
from footfall.operators.graph.traversal import label_components
from footfall.operators.joins import lookup_join, suffix_columns
from footfall.workspace import materialize_step

# Approximate bytes of text per shingle-counting slot and per input batch, respectively.
COUNTED_BYTES = 8 << 20
SENT_BYTES = 3 << 20
# Approximate number of shingles per tile side, and the fixed per-set overhead in shingles.
TILE_SHINGLES = 1 << 17
SET_WEIGHT = 128
# Number of shingle columns per matrix product when computing set intersections.
_COLUMNS = 4096

_SHINGLES, _TALLY = range(2)


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's integer id, `n_shingles` and `component_id` (its group's smallest id).

    A text's shingle set contains its distinct sequences of `width` words, with ASCII letters
    lowercased; a shorter text is a single shingle. Two texts match if the Jaccard similarity of
    their sets is at least `threshold` (inclusive). Groups are the connected components of matches.

    Texts are never truncated. Null texts and texts without words match nothing. Duplicate rows each
    produce an output row. A row with a null id can connect other rows but never supplies the
    `component_id`. Other columns are ignored, and empty input produces no rows.
    """
    groups_df = _group_similar_texts(docs, threshold, width, id_col, text_col)
    return groups_df.select(col("id").alias(id_col), "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each of the `near_duplicate_groups`, with all columns.

    Null ids sort first. Rows with the same id and text are deduplicated to one.
    """
    groups_df = _group_similar_texts(docs, threshold, width, id_col, text_col)
    retained_keys_df = (
        groups_df.where("is_first")
        .select(coerce_id("id").alias("id"), "digest")
        .distinct()
    )
    packed_df = pack_row_struct(
        docs, docs.columns, id=coerce_id(id_col), digest=crc32(coerce_text(text_col))
    )
    deduplicated_df = packed_df.dropDuplicates(retained_keys_df.columns)
    return unpack_row_struct(
        deduplicated_df.join(
            retained_keys_df, retained_keys_df.columns, "left_semi"
        ).select("row")
    )


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and the count per text."""
    words, n_words = hash_words(texts)
    starts = lengths_to_offsets(n_words + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = words
    rolling_hashes = padded[: starts[-1]]
    for offset in range(1, width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA + padded[offset : starts[-1] + offset]
        )

    sizes = np.maximum(n_words - width + 1, n_words > 0)
    shingles = mix64(rolling_hashes[concat_ranges(starts[:-1], sizes)]).view(np.int64)
    for text_shingles in np.split(shingles, np.cumsum(sizes)):
        text_shingles.sort()
    is_first_occurrence = changes(shingles, segment_indices(sizes))
    return shingles[is_first_occurrence], segment_sums(
        is_first_occurrence.astype(np.int64), sizes
    )


def _group_similar_texts(
    docs: DataFrame, threshold: float, width: int, id_col: str, text_col: str
) -> DataFrame:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and width at least 1"
        )
    scheme = PartEnum(Fraction(threshold).limit_denominator(10_000))
    texts_df = docs.select(
        column(id_col).cast("long").alias("id"), coerce_text(text_col).alias("text")
    )

    def build_groups() -> DataFrame:
        profiles_df = _build_shingle_profiles(texts_df, scheme.threshold, width)
        candidates_df = profiles_df.where("fingerprint IS NOT NULL")
        sets_df = _deduplicate_sets(candidates_df)
        labelled_df = _with_component_ids(
            sets_df.drop("shingles"), _find_components(sets_df, scheme)
        )
        representatives_df = labelled_df.groupBy("component").agg(
            F.min("first_id").alias("component_id"), F.min("first_row").alias("keeper")
        )
        set_groups_df = lookup_join(
            labelled_df, representatives_df, "component"
        ).select("fingerprint", "component_id", "keeper")
        row_cols = ["id", "digest", "n_shingles"]
        is_first = array(coerce_id("id"), "digest") == col("keeper")
        grouped_df = lookup_join(candidates_df, set_groups_df, "fingerprint").select(
            *row_cols, "component_id", is_first
        )
        singletons_df = profiles_df.where("fingerprint IS NULL").select(
            *row_cols, "id", lit(True)
        )
        return grouped_df.union(singletons_df).toDF(
            *row_cols, "component_id", "is_first"
        )

    return materialize_step(docs.sparkSession, build_groups)


def _count_shared_shingles(texts_df: DataFrame, width: int) -> DataFrame:
    """Return `n_shared`, an upper bound on each id's shingles that also occur in other rows.

    Ids with a count of zero are omitted.
    """
    count_exchange = Exchange(
        slot_count(texts_df.sparkSession, total_bytes(texts_df), COUNTED_BYTES)
    )
    reducer_exchange = create_reducer_exchange(count_exchange.n_slots)

    def send_shingles(batches: Batches) -> Batches:
        """Pre-aggregate shingles that repeat within a batch, and send each shingle only once."""
        for batch in split_batches(batches, SENT_BYTES):
            shingles, sizes = compute_shingle_sets(batch["text"], width)
            shingles = shingles.view(np.uint64)
            ids = batch["id"].to_numpy()
            first_indices = first_occurrence_indices(shingles)
            is_counted = (np.bincount(first_indices)[first_indices] > 1).astype(
                np.int64
            )
            arbitrary_slots = np.full(
                len(ids),
                assign_buckets(shingles.sum(keepdims=True), count_exchange.n_slots),
            )
            yield count_exchange.send(
                _TALLY, arbitrary_slots, [ids, segment_sums(is_counted, sizes)]
            )

            unique_indices = np.flatnonzero(
                first_indices == np.arange(len(first_indices))
            )
            columns = [
                np.repeat(ids, sizes)[unique_indices],
                shingles[unique_indices] >> 32,
                is_counted[unique_indices],
            ]
            yield count_exchange.send(
                _SHINGLES,
                assign_buckets(shingles[unique_indices], count_exchange.n_slots),
                columns,
            )

    def count_shared(slot: int, received: ReceivedMessages) -> Batches:
        """Count shared shingles by the high 32 bits of their hashes; collisions may overcount."""
        partial_counts = []
        known_shared = np.zeros(0, np.int64)
        uncounted_chunks = []
        for kind, messages in groupby(received, itemgetter(0)):
            for ids, *columns in rebatch_columns(
                (contents(payload) for _, payload in messages), TILE_SHINGLES
            ):
                is_counted = columns[-1] > 0
                if kind == _TALLY:
                    partial_counts.append([ids[is_counted], columns[0][is_counted]])
                else:
                    known_shared = pd.unique(
                        np.append(known_shared, columns[0][is_counted])
                    )
                    uncounted_chunks.append([ids[~is_counted], columns[0][~is_counted]])
        if uncounted_chunks:
            ids, hash_prefixes = (
                np.concatenate(column) for column in zip(*uncounted_chunks)
            )
            sharing_ids = ids[
                is_duplicated(
                    np.append(hash_prefixes, known_shared).view(np.uint64) << 32
                )[: len(ids)]
            ]
            partial_counts.append([sharing_ids, np.ones_like(sharing_ids)])
        yield send_sums(reducer_exchange, sum_by_id(*partial_counts))

    messages_df = with_deterministic_order(
        texts_df.select(coerce_id("id").alias("id"), "text")
    ).mapInArrow(send_shingles, PARCEL)
    return materialize_and_clean_shuffle(
        totals(
            reducer_exchange,
            count_exchange.deliver(messages_df, count_shared, PARCEL),
            "n_shared long",
        )
    )


def _build_shingle_profiles(
    texts_df: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Return each row's `id`, `digest` and `n_shingles`, plus its shingle set if it could match.

    Each set has a `fingerprint` and a `margin`. Shingles unique to a text count as differences from
    every other text, so two sets can only match if the sum of their margins is non-negative.
    """
    numerator, denominator = threshold.as_integer_ratio()

    def compute_profiles(text: pa.Array, n_shared: pa.Array) -> list:
        shingles, sizes = compute_shingle_sets(text, width)
        n_unshared = np.maximum(0, sizes - n_shared.fill_null(0).to_numpy())
        candidate_mask = (sizes > 0) & (
            denominator * (sizes - n_unshared) >= numerator * sizes
        )
        fingerprints = [
            hashlib.sha256(text_shingles).digest()[:16] if is_candidate else None
            for is_candidate, text_shingles in zip(
                candidate_mask, np.split(shingles, np.cumsum(sizes))
            )
        ]
        margins = (denominator - numerator) * sizes - (
            denominator + numerator
        ) * n_unshared
        shingle_sets = to_list_array(
            shingles[np.repeat(candidate_mask, sizes)], sizes * candidate_mask
        )
        return [sizes, fingerprints, margins, shingle_sets]

    rows_df = texts_df.withColumn("digest", crc32("text"))
    rows_df = pack_row_struct(
        rows_df, ["id", "digest"], text=col("text"), id=coerce_id("id")
    )
    counted_df = rows_df.join(
        _count_shared_shingles(texts_df, width).hint("shuffle_hash"), "id", "left"
    ).drop("id")
    schema = "n_shingles long, fingerprint binary, margin long, shingles array<long>"
    return materialize_and_clean_shuffle(
        unpack_row_struct(map_rows(counted_df, compute_profiles, schema))
    )


def _deduplicate_sets(profiles_df: DataFrame) -> DataFrame:
    """Deduplicate shingle sets and assign each a surrogate `id`, in descending order of margin."""
    sets_df = profiles_df.groupBy("fingerprint").agg(
        F.min("id").alias("first_id"),
        F.min(array(coerce_id("id"), "digest")).alias("first_row"),
        F.max("margin").alias("margin"),
        F.max("n_shingles").alias("size"),
        any_value("shingles").alias("shingles"),
    )
    sorted_df = sets_df.orderBy(desc("margin"), "fingerprint")
    return materialize_and_clean_shuffle(
        sorted_df.withColumn("id", monotonically_increasing_id())
    )


def _assign_leaders(sets_df: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return (`id`, `leader`) pairs. Any two similar sets either form a pair or share a leader."""
    column_names = ["id", "band", "part", "spare", "signature"]

    def compute_signatures(batches: Batches) -> Batches:
        for batch in split_batches(batches, TILE_SHINGLES, "shingles"):
            signatures = scheme.signatures(*from_list_array(batch["shingles"]))
            signatures["id"] = batch["id"].to_numpy()[signatures["set"]]
            yield pa.record_batch(
                [signatures[name] for name in column_names], column_names
            )

    schema = ", ".join(f"{name} long" for name in column_names)
    signatures_df = sets_df.select("id", "shingles").mapInArrow(
        compute_signatures, schema
    )
    buckets_df = signatures_df.groupBy("signature").agg(
        count("*").alias("n_holders"), F.min("id").alias("leader")
    )
    shared_df = signatures_df.join(
        materialize_and_clean_shuffle(buckets_df.where("n_holders > 1")), "signature"
    )

    # Dropping a part's first or last signature each lowers by one the number of differences needed
    # to make the remaining ones mismatch. All sets drop in the same order, most frequent first.
    frequency_window = Window.orderBy(desc("n_holders"), "signature")
    rank_in_part = row_number().over(frequency_window.partitionBy("id", "band", "part"))
    cumulative_window = frequency_window.partitionBy("id", "band").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return materialize_and_clean_shuffle(
        shared_df.repartition("id", "band")
        .withColumn("cost", rank_in_part.isin(1, CELLS).cast("int"))
        .withColumn("spent", F.sum("cost").over(cumulative_window))
        .where("spent > spare AND id != leader")
        .select("id", "leader")
        .distinct()
    )


def _find_components(sets_df: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return the connected `component` of each `vertex` (a set with at least one match)."""
    numerator, denominator = scheme.threshold.as_integer_ratio()
    set_details_df = sets_df.select("id", "size", "margin", "shingles")
    intersection_size = size(array_intersect("shingles", "shingles_leader")).cast(
        "long"
    )
    is_linked = denominator * intersection_size >= numerator * (
        col("size") + col("size_leader") - intersection_size
    )
    compared_df = materialize_and_clean_shuffle(
        _assign_leaders(sets_df, scheme)
        .join(set_details_df, "id")
        .join(
            suffix_columns(set_details_df, "leader"), col("leader") == col("id_leader")
        )
        .where("margin + margin_leader >= 0")
        .select("id", "leader", "size", is_linked.alias("is_linked"))
    )
    edges_df = compared_df.where("is_linked").select("leader", "id").toDF("src", "dst")
    components_df = materialize_and_clean_shuffle(connected_components(edges_df))

    followers_df = _with_component_ids(
        compared_df.select("id", "size", col("leader").alias("key")), components_df
    )
    component_weights_df = followers_df.groupBy("key", "component").agg(
        F.sum("size").alias("weight")
    )
    largest_component = F.max(struct("weight", "component"))["component"].alias(
        "largest"
    )
    multi_component_keys_df = (
        component_weights_df.groupBy("key")
        .agg(largest_component, count("*").alias("n_camps"))
        .where("n_camps > 1")
    )
    unresolved_df = materialize_and_clean_shuffle(
        lookup_join(followers_df, multi_component_keys_df, "key")
    )
    if unresolved_df.isEmpty():
        return components_df

    outside_largest_df = unresolved_df.where("component != largest")
    tiles_df = replicate_into_tiles(
        outside_largest_df, unresolved_df, col("size") + SET_WEIGHT, TILE_SHINGLES
    )
    tiles_df = tiles_df.join(sets_df.select("id", "shingles"), "id")
    extra_edges_df = map_tiles(
        tiles_df, partial(_link_tiles, scheme.threshold), "src long, dst long"
    )
    return materialize_and_clean_shuffle(
        connected_components(
            edges_df.union(materialize_and_clean_shuffle(extra_edges_df))
        )
    )


def _with_component_ids(sets_df: DataFrame, components_df: DataFrame) -> DataFrame:
    lookup_df = components_df.select(col("vertex").alias("id"), "component")
    return sets_df.join(lookup_df, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )


def _link_tiles(
    threshold: Fraction, batch: pa.RecordBatch, bounds: np.ndarray
) -> Batches:
    """Yield a minimal set of edges between components that connects the matches in each tile."""
    numerator, denominator = threshold.as_integer_ratio()
    shingles, sizes = from_list_array(batch["shingles"])
    starts = lengths_to_offsets(sizes)
    component_codes, component_ids = pd.factorize(batch["component"].to_numpy())
    vertices = labels = np.arange(len(component_ids))
    for start, middle, end in bounds:
        tile_rows = slice(start, end)
        tile_shingles = shingles[starts[start] : starts[end]]
        intersection_sizes = _count_intersections(
            tile_shingles,
            segment_indices(sizes[tile_rows]),
            component_codes[tile_rows],
            middle - start,
        )
        union_sizes = sizes[start:middle, None] + sizes[middle:end] - intersection_sizes
        left, right = np.nonzero(
            denominator * intersection_sizes >= numerator * union_sizes
        )
        src = component_codes[start + left]
        dst = component_codes[middle + right]
        labels = label_components(
            np.append(vertices, src), np.append(labels, dst), len(component_ids)
        )
    yield pa.record_batch(
        {
            "src": component_ids[labels[labels != vertices]],
            "dst": component_ids[labels != vertices],
        }
    )


def _count_intersections(
    shingles: np.ndarray, set_indices: np.ndarray, components: np.ndarray, n_left: int
) -> np.ndarray:
    """Return left-by-right intersection sizes, exact only for sets in different components."""
    shingle_codes, unique_shingles = pd.factorize(shingles)
    any_component = np.empty(len(unique_shingles), np.int64)
    any_component[shingle_codes] = components[set_indices]
    is_cross_component = np.zeros(len(unique_shingles), bool)
    is_cross_component[
        shingle_codes[any_component[shingle_codes] != components[set_indices]]
    ] = True
    is_selected = is_cross_component[shingle_codes]
    set_indices = set_indices[is_selected]
    columns = (np.cumsum(is_cross_component) - 1)[shingle_codes[is_selected]]

    intersection_sizes = np.zeros((n_left, len(components) - n_left), np.int64)
    for _, entries in split_by(columns // _COLUMNS):
        block_columns = columns[entries] % _COLUMNS
        incidence_matrix = np.zeros(
            (len(components), block_columns.max() + 1), np.float32
        )
        incidence_matrix[set_indices[entries], block_columns] = 1
        intersection_sizes += (
            incidence_matrix[:n_left] @ incidence_matrix[n_left:].T
        ).astype(np.int64)
    return intersection_sizes
