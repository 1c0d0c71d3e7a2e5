"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints are compared by pigeonring filtering. The 64 bits are cut into a
ring of segments. If two fingerprints differ in at most ``d`` of them, some
segment starts a chain in which the first ``l`` segments differ in at most
``l * d / segments`` bits, for every ``l``. The leading segments of that chain
are equal and serve as join key; the rest of the chain is checked before the
full distance. Only distinct fingerprints are compared.

A key shared by very many fingerprints would give a number of pairs that grows
with its square. There, fingerprints are tied through the points half the
distance away from them: two of them share a point exactly if they are within
the distance, and every point has a bounded number of fingerprints around it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.llm.words import spaced_words
from visitlake.operators.graphs import star_components
from visitlake.session import job, stored
from visitlake.sources.tables import read_table

_BITS = 64
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles, repeats included, as a signed 64-bit number.

    A shingle's hash is the XXH64 of its lower-cased words joined by spaces,
    with seed 42. A text of fewer words is one shingle; no words give zero.
    """
    words = spaced_words(text)
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    set_bits = np.zeros(_BITS, np.int64)
    for at in range(0, len(starts), _BLOCK):
        hashes = [xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(starts[at : at + _BLOCK], ends[at : at + _BLOCK])]
        octets = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * set_bits > len(starts)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint) of every document."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(per_batch, f"id {kind}, fingerprint bigint")


def _signed(mask: int) -> int:
    return mask - (1 << _BITS) if mask >> (_BITS - 1) else mask


def ring_chains(distance: int, segments: int) -> list[list[tuple[int, int]]]:
    """For each starting segment, the (mask, most differing bits) that a chain must keep to, tightest first."""
    edges = [_BITS * i // segments for i in range(segments + 1)]
    parts = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(segments)]
    longest = {n * distance // segments: n for n in range(1, segments + 1)}
    return [
        [(_signed(sum(parts[(start + k) % segments] for k in range(n))), most) for most, n in longest.items()]
        for start in range(segments)
    ]


def near_links(prints: DataFrame, distance: int = 2, segments: int = 5) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within an even bit distance of one another.

    ``prints`` has one column of distinct fingerprints. Two fingerprints within
    the distance are linked, directly or through others that are within it.
    """
    if distance < 2 or distance % 2 or segments <= distance:
        raise ValueError("the distance must be even, at least 2 and below the number of segments")
    chains = ring_chains(distance, segments)
    steps = [m for n in range(distance // 2 + 1) for m in (_signed(sum(1 << b for b in c)) for c in combinations(range(_BITS), n))]
    crowd = 2 * len(steps)
    keyed = stored(
        prints.toDF("p").select(
            "p",
            F.explode(
                F.array(
                    *(
                        F.struct(
                            F.lit(start).alias("start"),
                            F.col("p").bitwiseAND(F.lit(chain[0][0])).alias("key"),
                            F.array(*(F.lit(mask) for mask, _ in chain[1:])).alias("masks"),
                        )
                        for start, chain in enumerate(chains)
                    )
                )
            ).alias("at"),
        ).select("p", "at.*"),
        "segments",
    )
    crowded = stored(keyed.groupBy("start", "key").count().where(F.col("count") > crowd).select("start", "key"), "crowded")
    left = keyed.join(crowded, ["start", "key"], "left_anti")
    right = left.select("start", "key", F.col("p").alias("q"))
    apart = F.col("p").bitwiseXOR(F.col("q"))
    within = [F.bit_count(apart.bitwiseAND(F.col("masks")[k])) <= most for k, (_, most) in enumerate(chains[0][1:])]
    pairs = left.join(right, ["start", "key"]).where(F.col("p") < F.col("q")).where(reduce(lambda x, y: x & y, within))
    around = (
        keyed.join(crowded, ["start", "key"], "left_semi")
        .select("p")
        .distinct()
        .select("p", F.explode(F.array(*(F.col("p").bitwiseXOR(F.lit(m)) for m in steps))).alias("point"))
        .groupBy("point")
        .agg(F.collect_list("p").alias("near"))
        .where(F.size("near") > 1)
        .select(F.explode("near").alias("a"), F.array_min("near").alias("b"))
        .where("a != b")
    )
    return pairs.select(F.col("p").alias("a"), F.col("q").alias("b")).unionByName(around).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """(id, fingerprint, component_id) for every document.

    Documents are linked when their fingerprints differ in at most
    ``distance`` bits, and links are followed transitively; ``component_id``
    is the smallest id reached, the document's own included. Missing and empty
    texts have fingerprint zero and are linked like any other. A repeated row
    gives a repeated result; an empty table gives an empty one.
    """
    found = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    groups = found.groupBy("fingerprint").agg(F.min("id").alias("smallest"))
    labels = star_components(near_links(groups.select("fingerprint"), distance))
    groups = groups.join(labels, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "smallest", F.coalesce("label", "fingerprint").alias("label")
    )
    smallest = groups.groupBy("label").agg(F.min("smallest").alias("component_id"))
    members = groups.join(smallest, "label").select("fingerprint", "component_id")
    return found.join(members, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


@job
def near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the smallest document id of its near-copy group."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
