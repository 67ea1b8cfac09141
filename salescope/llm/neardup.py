"""Near-duplicate documents by MinHash bands and odd sketches.

A document is the set of its five-word shingles. Bands of MinHash values bring
similar documents together; the same values, folded into a small bitmap in which
each flips one bit, make an odd sketch. Where two sketches differ in few bits the
documents are similar, which sorts out chance meetings in a band at the price of one
XOR. What passes is confirmed on the full sets, and confirmed links make groups.

Equal texts are reduced to one before the search. All documents that share a band
are compared under the smallest of them, so a pair that meets in many bands is looked
at once or twice, and large meetings are dealt out in blocks. Only links that join
two groups leave a task, at most one for each document there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.shingles import mix, normalised, shingle_hashes
from salescope.llm.texts import portions
from salescope.operators.components import connected_components
from salescope.sources.storage import checkpoint_root

SAMPLES = 240
SKETCH_BITS = 1024

_SEEDS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64))
_FACTORS = _SEEDS.astype(np.uint32) | np.uint32(1)
_OFFSETS = (_SEEDS >> np.uint64(32)).astype(np.uint32)


def band_size(percent: int) -> int:
    """Samples in a band: as many as let documents with a similarity of ``percent`` miss
    each other in all bands at most once in 100 million pairs."""
    sizes = [size for size in range(1, SAMPLES + 1) if SAMPLES % size == 0]
    return max((size for size in sizes if (1 - (percent / 100) ** size) ** (SAMPLES // size) <= 1e-8), default=1)


def max_different_bits(percent: int) -> int:
    """In how many bits the sketches of documents with a similarity of ``percent`` may differ.

    Each sample that differs flips two bits, some of them back. The limit lies 5.5
    standard deviations above the mean: 67 and 10 bits at 85 percent, 88 and 11 at 80.
    """
    differ = SAMPLES * (1 - percent / 100)
    odd = lambda bits: (1 - 2 * bits / SKETCH_BITS) ** (2 * differ)
    mean = SKETCH_BITS / 2 * (1 - odd(1))
    collisions = SKETCH_BITS / 4 * (1 - odd(2)) + SKETCH_BITS**2 / 4 * (odd(2) - odd(1) ** 2)
    samples = differ * percent / 100 * (2 * odd(1)) ** 2
    return math.ceil(mean + 5.5 * math.sqrt(collisions + samples))


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of the sampling functions over all shingles."""
    low = np.full(SAMPLES, np.iinfo(np.uint32).max, np.uint32)
    folded = (shingles ^ (shingles >> np.uint64(32))).astype(np.uint32)
    for start in range(0, len(folded), 1024):
        part = folded[start : start + 1024]
        np.minimum(low, (part[None, :] * _FACTORS[:, None] + _OFFSETS[:, None]).min(axis=1), out=low)
    return low


def band_keys(samples: np.ndarray, percent: int = 85) -> np.ndarray:
    """One 64-bit key for each band of samples."""
    bands = samples.reshape(-1, band_size(percent))
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for column in bands.T.astype(np.uint64):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.astype(np.int64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """A bitmap in which every sample has flipped the bit that it hashes to."""
    bits = mix(samples.astype(np.uint64) ^ _SEEDS) % np.uint64(SKETCH_BITS)
    return np.packbits((np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1).astype(np.uint8))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the intersection of two sets is at least ``percent`` of their union."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def spanning_links(sketches: np.ndarray, sets: list[np.ndarray], percent: int, leader: int | None = None, seekers: np.ndarray | None = None) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Confirmed links that connect what all similar pairs would connect, and the group of each set.

    With a ``leader``, all others are compared with it first. Those linked to it are one
    group already, so only the rest look for links among all. ``seekers`` says which
    sets look for links at all. Pairs are tried by how few bits their sketches differ in; a
    pair that earlier links already join adds nothing and is left out.
    """
    group = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    words = sketches.view(np.uint64)
    most_bits = max_different_bits(percent)

    def near(i: int) -> tuple[np.ndarray, np.ndarray]:
        bits = np.bitwise_count(words ^ words[i]).sum(axis=1)
        smaller, larger = np.minimum(sizes, sizes[i]), np.maximum(sizes, sizes[i])
        found = np.flatnonzero((bits <= most_bits) & (100 * smaller >= percent * larger))
        return found[found != i], bits

    links = []
    seekers = np.ones(len(sets), bool) if seekers is None else seekers
    if leader is not None:
        linked = [j for j in near(leader)[0].tolist() if similar(sets[leader], sets[j], percent)]
        links = [(leader, j) for j in linked]
        group[linked] = leader
        seekers = seekers & (group != leader)
    pairs = []
    for i in np.flatnonzero(seekers).tolist():
        found, bits = near(i)
        found = found[~seekers[found] | (found > i)]
        pairs.append(np.stack([bits[found], np.full(len(found), i), found], axis=1).astype(np.int32))
    if pairs:
        ordered = np.concatenate(pairs)
        for _, i, j in ordered[np.argsort(ordered[:, 0], kind="stable")].tolist():
            if group[i] != group[j] and similar(sets[i], sets[j], percent):
                group[group == group[j]] = group[i]
                links.append((i, j))
    return links, group


def _sketched(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``key``, ``sketch`` and ``shingles`` of each different text whose key is ``wanted``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            shingles = [shingle_hashes(normalised(text)) for text in batch.column(1).to_pylist()]
            sketches = [odd_sketch(min_hashes(s)).tobytes() for s in shingles]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sketches, pa.binary()), pa.array([s.tobytes() for s in shingles], pa.binary())], names=["key", "sketch", "shingles"]
            )

    return texts.join(wanted.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"]).mapInArrow(sketch, "key binary, sketch binary, shingles binary")


def _unpacked(group: pa.Table) -> tuple[list[bytes], np.ndarray, list[np.ndarray]]:
    keys = group.column("key").to_pylist()
    sketches = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8).reshape(len(keys), -1)
    return keys, sketches, [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]


def _links_table(keys: list[bytes], links: list[tuple[int, int]], still_open: list[tuple[bytes, bytes]] = ()) -> pa.Table:
    rows = [(keys[i], keys[j], False) for i, j in links] + [(leader, key, True) for leader, key in still_open]
    a, b, is_open = zip(*rows) if rows else ((), (), ())
    return pa.table({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary()), "is_open": pa.array(is_open, pa.bool_())})


def similar_text_links(banded: DataFrame, texts: DataFrame, percent: int = 85, block: int = 1_000) -> DataFrame:
    """Links between different texts: columns ``a`` and ``b``, keys of texts.

    ``banded`` holds ``key`` and ``bands``, ``texts`` holds ``key`` and ``text`` as
    bytes; equal texts have one key and may occur many times. Chains of links connect
    two texts exactly when chains of similar pairs do.

    Each text meets its leader in one task, together with a block of the others that have it. So n near-copies
    of one text take about n comparisons. Only texts that a block leaves without a link to their
    leader have to meet all other blocks.
    """
    schema = "a binary, b binary, is_open boolean"

    def link(group: pa.Table) -> pa.Table:
        keys, sketches, sets = _unpacked(group)
        leader = keys.index(group.column("leader")[0].as_py())
        links, groups = spanning_links(sketches, sets, percent, leader)
        apart = np.flatnonzero(groups != groups[leader]) if group.column("blocks")[0].as_py() > 1 else ()
        return _links_table(keys, links, [(keys[leader], keys[i]) for i in apart])

    def seek(group: pa.Table) -> pa.Table:
        # A text that seeks links may also be a member of this block; it then counts as a seeker.
        group = group.sort_by("seeks")
        last = dict(zip(group.column("key").to_pylist(), range(group.num_rows)))
        group = group.take(pa.array(list(last.values()), pa.int64()))
        keys, sketches, sets = _unpacked(group)
        return _links_table(keys, spanning_links(sketches, sets, percent, seekers=np.array(group.column("seeks").to_pylist(), bool))[0])

    in_bands = banded.dropDuplicates(["key"]).select("key", F.explode("bands").alias("band"))
    leaders = in_bands.groupBy("band").agg(F.min("key").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1").select("band", "leader")
    meetings = in_bands.join(leaders, "band").select("leader", "key").distinct().checkpoint()
    blocks = meetings.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    all_of = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    own = F.pmod(F.xxhash64("key"), "blocks").cast("int")
    dealt = meetings.join(blocks, "leader").withColumn("own", F.explode(F.when(F.col("key") == F.col("leader"), all_of("blocks")).otherwise(F.array(own))))
    found = dealt.join(_sketched(texts, meetings), "key").groupBy("leader", "own").applyInArrow(link, schema).checkpoint()
    links, still_open = found.where("not is_open").select("a", "b"), found.where("is_open").select(F.col("a").alias("leader"), F.col("b").alias("key"))
    if still_open.isEmpty():
        return links
    bins = still_open.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("bins")).join(blocks, "leader")
    seekers = still_open.join(bins, "leader").select("leader", "key", F.pmod(F.xxhash64("key", F.lit(1)), "bins").cast("int").alias("bin"), F.explode(all_of("blocks")).alias("own"), F.lit(True).alias("seeks"))
    members = meetings.join(bins, "leader").select("leader", "key", F.explode(all_of("bins")).alias("bin"), own.alias("own"), F.lit(False).alias("seeks"))
    met = seekers.unionByName(members)
    return links.unionByName(met.join(_sketched(texts, met), "key").groupBy("leader", "bin", "own").applyInArrow(seek, schema).select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """The group of near-duplicates that each document belongs to, one row per input row.

    Documents are linked when they share at least ``percent`` of the union of their
    five-word shingles (words lower-cased A-Z, between ASCII white space); a text with
    fewer words is one shingle. Returns ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id that chains of links reach) and ``kept`` (whether that is the
    document's own id). Documents without words are linked with nothing. Rows that
    repeat an id count as one document and are marked alike; a null id never names a
    group unless no member has an id, and such a row is kept only then.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    text = F.coalesce(F.col(text_col).cast("string").cast("binary"), F.lit(b""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.unhex(F.md5(text)).alias("key"), text.alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            shingles = [shingle_hashes(normalised(text)) for text in batch.column(2).to_pylist()]
            bands = [band_keys(min_hashes(s), percent) for s in shingles if len(s)]
            ends = np.cumsum([0, *(SAMPLES // band_size(percent) * bool(len(s)) for s in shingles)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array([len(s) for s in shingles], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *bands]))),
                ],
                names=["doc_id", "key", "n_shingles", "bands"],
            )

    checkpoint_root(docs.sparkSession)
    measured = rows.mapInArrow(measure, f"doc_id {id_type}, key binary, n_shingles long, bands array<long>").checkpoint()
    counted = measured.drop("bands")
    links = similar_text_links(measured.select("key", "bands"), rows.select("key", "text"), percent)
    groups = connected_components(links, "a", "b")
    first_ids = counted.groupBy("key").agg(F.min("doc_id").alias("first_id")).join(groups.withColumnRenamed("node", "key"), "key", "left")
    smallest = first_ids.where("component is not null").groupBy("component").agg(F.min("first_id").alias("smallest"))
    of_text = first_ids.join(smallest, "component", "left").select("key", F.coalesce("smallest", "first_id").alias("group_id"))
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("group_id"))
    return counted.join(of_text, "key").select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
