"""Near-duplicate detection using SimHash fingerprints and a self-join of binary tries.

Texts are scanned once and later stages use only distinct fingerprints, so a million copies cost the same as one.
The fingerprints are partitioned into tries that fit in a task. If a group's varying bits are split into
`max_distance + 1` bands, any pair within that distance matches on a whole band, so regrouping by each band misses no
pair. This is repeated for every group that is still too large, whether from corpus size or near-duplicate skew.
Each trie emits a spanning forest of its matching pairs rather than every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starwright.functions.columns import ColumnOrName, named_struct
from starwright.llm.bit_trie import BitTries
from starwright.llm.columns import pack, unpack, encode_utf8
from starwright.llm.components import connected_components
from starwright.llm.tasks import apply_arrow_udf, prepare_workers
from starwright.operators.sizing import ensure_scan_parallelism, shuffle_partitions
from starwright.operators.skew import salted_join
from starwright.storage.scratch import materialize, materialize_and_measure

SEED = 42
SHINGLE_BATCH_SIZE = 2**15
# All fingerprints in a trie have the same value, `shared`, on the bits selected by `mask`.
TRIE_KEY_COLUMNS = ["mask", "shared"]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    key: str = "doc_id",
    text: ColumnOrName = "text",
    trie_size: int = 2048,
) -> DataFrame:
    """Return each row's `key`, the `fingerprint` of its full text and the `component_id` of its group.

    Fingerprints are linked if their Hamming distance is at most `max_distance`. A group is a connected component,
    identified by its smallest key. `trie_size` only controls how finely the work is partitioned.

    Null, empty and blank texts have fingerprint 0, which is linked like any other. Duplicate rows are all returned.
    Null keys are ignored when choosing the id, so a group with only null keys has a null id. Other columns are
    ignored, and empty input gives an empty result.
    """
    members = _assign_groups(docs, shingle_words, max_distance, key, text, trie_size)
    component_ids = materialize(
        members.groupBy("group").agg(F.min("identity.key").alias("component_id"))
    )
    labelled = salted_join(members, component_ids, ["group"])
    return labelled.select(
        F.col("identity.key").alias(key), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    key: str = "doc_id",
    text: ColumnOrName = "text",
    trie_size: int = 2048,
) -> DataFrame:
    """Keep only the row with the smallest key, with all its columns, in each group from `find_near_duplicate_groups`.

    Null keys sort last. Among rows with the same key and text, an arbitrary one is kept.
    """
    members = _assign_groups(docs, shingle_words, max_distance, key, text, trie_size)
    identity_counts = members.groupBy("group", "identity").count()
    first = F.min(F.struct(F.col("identity.key").isNull(), "identity", "count"))
    representatives, metrics = materialize_and_measure(
        identity_counts.groupBy("group")
        .agg(first.alias("first"))
        .select("first.identity", "first.count"),
        repeated=F.count_if(F.col("count") > 1),
    )
    rows = pack(docs, identity=_row_identity(key, text))
    deduplicated = salted_join(
        rows, representatives.filter("count = 1"), ["identity"], probe=members
    )
    if metrics["repeated"]:
        duplicates = salted_join(
            rows, representatives.filter("count > 1"), ["identity"], probe=members
        )
        deduplicated = deduplicated.unionByName(duplicates.dropDuplicates(["identity"]))
    return unpack(deduplicated)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of UTF-8 text as a signed integer: the bitwise majority vote of its shingle hashes.

    Words are split on ASCII whitespace and only A to Z are lowercased. A text shorter than `shingle_words` is treated
    as a single shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(words[start:] for start in range(shingle_size)), strict=False)
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return (
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1).view("<i8").item()
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, trie_size: int
) -> DataFrame:
    """Return (`node`, `neighbour`) edges with the same connected components as all pairs within `max_distance`."""
    if not 0 <= max_distance < 64:
        raise ValueError("the distance is a number of bits from 0 to 63")
    (initial_masks,) = (
        fingerprints.sparkSession.range(1)
        .select(_refine_masks(F.expr("0L"), F.expr("-1L"), max_distance))
        .first()
    )
    pending = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("masks", F.lit(initial_masks).cast("array<bigint>"))
    )
    tries = []
    while True:
        regrouped = pending.select(
            "fingerprint", F.explode("masks").alias("mask")
        ).distinct()
        members = materialize(regrouped).withColumn(
            "shared", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        oversized, metrics = materialize_and_measure(
            _find_oversized_tries(members, max_distance, trie_size), tries=F.count("*")
        )
        if not metrics["tries"]:
            break
        with_masks = salted_join(members, oversized, TRIE_KEY_COLUMNS, "left")
        tries.append(with_masks.filter("masks IS NULL").drop("masks"))
        pending = with_masks.filter("masks IS NOT NULL")
    partitioned = reduce(DataFrame.unionByName, tries, members).repartition(
        shuffle_partitions(members), *TRIE_KEY_COLUMNS
    )
    prepare_workers(members.sparkSession)
    join = partial(_join_tries, max_distance=max_distance)
    return partitioned.sortWithinPartitions(
        *TRIE_KEY_COLUMNS, "fingerprint"
    ).mapInArrow(join, "node bigint, neighbour bigint")


def _assign_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    key: str,
    text: ColumnOrName,
    trie_size: int,
) -> DataFrame:
    """Return each row's `identity`, `fingerprint` and `group`."""
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    fingerprint_col = apply_arrow_udf(
        docs.sparkSession,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        encode_utf8(text),
        "bigint",
    )
    identity = _row_identity(key, text).alias("identity")
    rows = materialize(
        ensure_scan_parallelism(docs).select(
            identity, fingerprint_col.alias("fingerprint")
        )
    )
    components = connected_components(
        link_fingerprints(rows, max_distance, trie_size)
    ).toDF("fingerprint", "leader")
    grouped = salted_join(rows, components, ["fingerprint"], "left")
    return materialize(
        grouped.select(
            "identity",
            "fingerprint",
            F.coalesce("leader", "fingerprint").alias("group"),
        )
    )


def _row_identity(key: str, text: ColumnOrName) -> Column:
    """Build a join key from `key` and a hash of the text, usable even when `key` is null or not unique."""
    return named_struct(key=key, text=F.xxhash64(encode_utf8(text)))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
    )


def _find_oversized_tries(
    members: DataFrame, max_distance: int, trie_size: int
) -> DataFrame:
    """Return the tries that must be split, each with the `masks` to split it by."""
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    tries = members.groupBy(*TRIE_KEY_COLUMNS).agg(
        F.count("*").alias("size"), varying_bits.alias("varying")
    )
    splittable = tries.filter(
        (F.col("size") > trie_size) & (F.bit_count("varying") > max_distance)
    )
    return splittable.select(
        *TRIE_KEY_COLUMNS,
        _refine_masks(F.col("mask"), F.col("varying"), max_distance).alias("masks"),
    )


def _refine_masks(mask: Column, varying_bits: Column, max_distance: int) -> Column:
    """Split `varying_bits` evenly into `max_distance + 1` bands and return `mask` extended by each band."""
    bits = F.transform(
        F.sequence(F.lit(0), F.lit(63)),
        lambda n: F.call_function("shiftleft", F.expr("1L"), n),
    )
    free_bits = F.filter(bits, lambda bit: bit.bitwiseAND(varying_bits) != 0)
    num_bands = max_distance + 1

    def extend_mask(band: Column) -> Column:
        band_bits = F.filter(free_bits, lambda _, index: index % num_bands == band)
        return F.aggregate(band_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return F.transform(F.sequence(F.lit(0), F.lit(max_distance)), extend_mask)


def _join_tries(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for fingerprints, bounds in _iter_complete_tries(batches):
        # Flip the sign bit so that values sorted as signed integers are also sorted by bit pattern.
        clusters = BitTries(
            fingerprints.view(np.uint64) ^ np.uint64(2**63), bounds
        ).clusters(max_distance)
        linked = np.flatnonzero(clusters != np.arange(len(clusters)))
        yield pa.record_batch(
            {"node": fingerprints[linked], "neighbour": fingerprints[clusters[linked]]}
        )


def _iter_complete_tries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted fingerprints and their trie bounds, buffering a batch's last trie as it may continue in the next."""
    rows = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                rows,
                [batch[name].to_numpy() for name in (*TRIE_KEY_COLUMNS, "fingerprint")],
            ]
        )
        bounds = np.r_[
            0, np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
        ]
        if bounds[-1]:
            yield rows[2, : bounds[-1]], bounds
        rows = rows[:, bounds[-1] :]
    if rows.size:
        yield rows[2], np.array([0, rows.shape[1]])
