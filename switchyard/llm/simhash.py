"""SimHash fingerprints and groups of documents whose fingerprints nearly agree.

Distinct fingerprints are partitioned by their Hamming distances to a few
vantage fingerprints, measured on a part of the bits on which two near copies
must agree, and each shard is searched with a vantage-point tree.  Shards
report a spanning forest of their links, never all pairs, and connected
components join the shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from switchyard.llm.storage import materialise
from switchyard.operators.graph import connected_components

SEED = 42


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash over the XXH64 hashes of all word shingles of ``text``.

    A-Z is lower-cased and words are separated by ASCII white space.  A bit is
    set if more than half of the shingle hashes have it.  A text with fewer
    words than ``shingle`` is one shingle; without words the result is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    set_bits = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        octets = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``(id long, bits long)`` for every row: the fingerprint as a signed 64-bit value."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(value, shingle) for value in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["key", "bits"])

    rows = docs.select(F.col(id).cast("long").alias("key"), F.col(text).alias("value"))
    return rows.mapInArrow(compute, "key long, bits long").withColumnRenamed("key", id)


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` (of each point, the smallest point linked to it so far) after adding the links ``a[i]`` - ``b[i]``."""
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while not np.array_equal(label, label[label]):
            label = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    return label


def tree_links(bits: np.ndarray, radius: int, leaf: int = 128, held: int = 1 << 20) -> np.ndarray:
    """Component label of each of the distinct fingerprints ``bits``, linking those
    within ``radius`` bits.

    A vantage-point tree: each node takes one member as its vantage point and
    parts the others at the median distance to it.  All fingerprints search
    the tree together; one whose distance to the vantage point differs from
    the median by more than ``radius`` skips the other half.
    """
    everything = np.arange(len(bits))
    label, found = everything, []

    def search(members: np.ndarray, queries: np.ndarray) -> None:
        nonlocal label
        if len(members) > leaf:
            vantage = bits[members[0]]
            to_member = np.bitwise_count(bits[members] ^ vantage)
            middle = int(np.partition(to_member, len(members) // 2)[len(members) // 2])
            near = to_member < middle
            # Equal distances cannot be parted; the node is then scanned like a leaf.
            if near.any():
                to_query = np.bitwise_count(bits[queries] ^ vantage)
                search(members[near], queries[to_query < middle + radius])
                search(members[~near], queries[to_query >= max(0, middle - radius)])
                return
        for start in range(0, len(members), leaf):
            some = members[start:start + leaf]
            for at in range(0, len(queries), 1 << 13):
                part = queries[at:at + (1 << 13)]
                query, member = np.nonzero(np.bitwise_count(bits[part][:, None] ^ bits[some]) <= radius)
                forward = part[query] < some[member]
                found.append((part[query[forward]], some[member[forward]]))
                if sum(len(a) for a, _ in found) > held:
                    label = merge_labels(label.copy(), *map(np.concatenate, zip(*found)))
                    found.clear()

    search(everything, everything)
    return merge_labels(label.copy(), *map(np.concatenate, zip(*found))) if found else label


def part_masks(mask: int, parts: int) -> list[int]:
    """The set bits of ``mask`` dealt out evenly to ``parts`` masks."""
    places = [i for i in range(64) if mask >> i & 1]
    return [sum(1 << i for i in places[part::parts]) for part in range(parts)]


def signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def near_links(groups: DataFrame, radius: int = 2, shard_rows: int = 4096, splits: int = 3) -> DataFrame:
    """``(src, dst)`` links that connect all ``groups (bits, first)`` whose bits
    differ in at most ``radius`` places, directly or through others.

    ``bits`` must be distinct.  The bits are parted into ``radius + 1`` sets.
    Two fingerprints within the radius agree on one set at least, so measured
    on that set they are equally far from every vantage point and fall into
    the same shard: each row visits ``radius + 1`` shards, whatever the size of
    the table.  The rows of a shard with over ``shard_rows`` fingerprints are
    parted again by the bits not yet used, at most ``splits`` times; what is
    left in one shard then differs in few bits, which bounds its size.
    """
    wanted = max(1, groups.count() / (shard_rows / 2))
    # The commonest distance on a third of the bits holds about a sixth of all rows.
    points = [r.bits for r in groups.orderBy(F.xxhash64("bits")).select("bits").limit(math.ceil(math.log(wanted, 6))).collect()]
    shards = F.lit(math.ceil(wanted * (radius + 1)))
    finished, todo, masks = None, groups, {0: 0}
    for level in range(splits + 1):
        choices, masks_below = [], {}
        for path, used in masks.items():
            for number, mask in enumerate(part_masks(~used & (2**64 - 1), radius + 1)):
                own = path * (radius + 1) + number
                masks_below[own] = used | mask
                on_part = lambda other: F.bit_count(F.col("bits").bitwiseXOR(F.lit(other)).bitwiseAND(F.lit(signed(mask))))
                # Deeper down, only fingerprints that agree on every bit used so far meet again.
                key = [on_part(p) for p in points] if level == 0 else [F.col("bits").bitwiseAND(F.lit(signed(used | mask)))]
                choices.append((path, F.struct(F.lit(own).alias("path"), F.xxhash64(F.lit(level), F.lit(own), *key).alias("key"))))
        masks = masks_below
        if level == 0:
            visits = F.array(*[choice for _, choice in choices])
        else:
            by_path = {path: F.array(*[c for p, c in choices if p == path]) for path, _ in choices}
            visits = F.coalesce(*[F.when(F.col("path") == path, array) for path, array in by_path.items()])
        rows = (todo.withColumn("visit", F.explode(visits))
                .select("bits", "first", F.col("visit.path").alias("path"),
                        (F.pmod("visit.key", shards) + level * shards).alias("shard")))
        if level < splits:
            rows = materialise(rows, "fingerprint_visits")
            crowded = rows.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > shard_rows).select("shard")
            crowded = materialise(crowded, "crowded_shards")
            todo, rows = rows.join(crowded, "shard", "left_semi"), rows.join(crowded, "shard", "left_anti")
        finished = rows if finished is None else finished.unionByName(rows)
        if level == splits or crowded.isEmpty():
            break

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.drop_duplicates("bits")
        links = pd.DataFrame({"src": shard["first"].to_numpy(), "label": tree_links(shard["bits"].to_numpy().view(np.uint64), radius)})
        links["dst"] = links.groupby("label")["src"].transform("min")
        return links.loc[links["src"] != links["dst"], ["src", "dst"]]

    return finished.select("shard", "bits", "first").groupBy("shard").applyInPandas(link, "src long, dst long")


def near_duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3,
                          radius: int = 2) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    Documents belong together if their fingerprints differ in at most
    ``radius`` bits, directly or through other documents; ``component_id`` is
    the smallest id of the group, for a document on its own its own id.  Ids
    are integers.  Null and empty texts have fingerprint zero and are linked
    like any other; repeated rows each get a row.
    """
    bits = materialise(fingerprints(docs, id, text, shingle), "fingerprints")
    groups = materialise(bits.groupBy("bits").agg(F.min(id).alias("first")).filter("first IS NOT NULL"), "fingerprint_groups")
    links = materialise(near_links(groups, radius), "fingerprint_links")
    components = connected_components(links)
    labelled = (groups.join(components.withColumnRenamed("vertex", "first"), "first", "left")
                .select("bits", F.coalesce("component", "first").alias("component_id")))
    return (bits.join(labelled, "bits", "left")
            .select(id, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))
