"""Removing long passages that an earlier document already has, by suffix sorting.

All strings of ``length`` bytes are compared, at every byte. Sorting every
suffix of a corpus would move many times its size, so two exact steps come
before it. Each string is assigned to the smallest hash among the shorter
strings inside it, its anchor: equal strings have equal anchors, and an anchor
that only one document has rules out all of its strings. What is left are short
stretches around anchors that several documents share. Those with the same
anchor meet in one task. Where they are all the same text nothing is to be
sorted; the others are suffix-sorted with a difference cover, and neighbours in
that order are compared over ``length`` bytes.

Documents stay in chunks of neighbouring rows. A chunk sends each anchor and
each different stretch once, however often its documents repeat it.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.llm.elias_fano import EliasFano
from visitlake.llm.suffix_array import shared_windows
from visitlake.llm.words import utf8
from visitlake.session import job, stored
from visitlake.sources.tables import read_table

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTE = np.random.default_rng(1).integers(1, 2**63, 256, np.uint64)
_BLOCK = 1 << 15  # bytes hashed at a time, so that the numbers stay in the processor's cache
_SORTED = 1 << 18  # bytes sorted at a time, or all that one anchor has
_FILTER_BITS = 40  # of an anchor; a chance agreement only lets a stretch through to the exact comparison
_LAST = 2**63 - 1


@functools.cache
def _powers(base: int) -> np.ndarray:
    powers = np.full(2 * _BLOCK, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def smallest_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """For each place where ``length`` bytes start, the smallest hash of the strings of half the length within."""
    half, base = length // 2, int(_MIX)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _powers(base)[: len(data)], out=sums[1:])
    least = (sums[half:] - sums[:-half]) * _powers(pow(base, -1, 2**64))[: len(sums) - half]  # the same at every place
    span, size = length - half + 1, 1
    while 2 * size <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    return np.minimum(least[: len(least) - span + size], least[span - size :]) if size < span else least


def anchor_runs(data: bytes, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of places with the same anchor, as (text, anchor, first place, places).

    ``data`` holds texts one behind the other, which end at ``ends``. A place is
    where ``length`` bytes of one text start. Runs depend on their text alone.
    """
    last = len(data) - length + 1
    if last < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    found, places = [], []
    for at in range(0, last, _BLOCK):
        least = smallest_hashes(np.frombuffer(data, np.uint8)[at : at + _BLOCK + length - 1], length)
        fresh = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
        found.append(least[fresh])
        places.append(fresh + at)
    first = np.concatenate(places)
    cuts = np.sort(np.concatenate((first, ends, np.maximum(ends - length + 1, 0))), kind="stable")
    cuts = cuts[cuts < last]
    anchors = np.concatenate(found)[np.searchsorted(first, cuts, "right") - 1]
    text = np.searchsorted(ends, cuts, "right")
    inside = cuts + length <= ends[text]
    fresh = np.ones(len(cuts), bool)
    fresh[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    kept, count = inside[fresh], np.diff(cuts[fresh], append=last)
    return text[fresh][kept], anchors[fresh][kept] * _MIX, cuts[fresh][kept], count[kept]  # spreads the smallest hashes over all numbers


def joined(texts: pa.ChunkedArray | pa.Array) -> tuple[bytes, np.ndarray]:
    """The texts' bytes one behind the other, and where each ends."""
    each = [utf8(t.as_py()) for t in texts]
    return b"".join(each), np.cumsum([len(t) for t in each], dtype=np.int64)


def listed_in(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    """Which of the values are in the ascending list."""
    if not len(ascending):
        return np.zeros(len(values), bool)
    return ascending[np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)] == values


def _parts(anchors: np.ndarray, parts: int) -> np.ndarray:
    return ((anchors >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def shared_stretches(data: bytes, ends: np.ndarray, ids: np.ndarray, shared: list[EliasFano], length: int, parts: int):
    """The stretches of a chunk whose anchor several documents have.

    Returns, by part, {(anchor, stretch): smallest id}, and all stretches in the
    order of the texts as keys and first places.
    """
    found: dict[int, dict[tuple[int, bytes], int]] = defaultdict(dict)
    keys: list[tuple[int, bytes]] = []
    listed = np.sort(np.concatenate([np.zeros(0, np.uint64), *(s.decode() for s in shared)]))
    if not len(listed):
        return found, keys, np.zeros(0, np.int64)
    text, anchors, first, count = anchor_runs(data, ends, length)
    short = anchors >> np.uint64(64 - _FILTER_BITS)
    hit = np.flatnonzero(listed_in(short, listed))
    anchors, first, to = anchors[hit], first[hit], (first + count)[hit] + length - 1
    for p, document, anchor, a, b in zip(*(x.tolist() for x in (_parts(anchors, parts), ids[text[hit]], anchors, first, to))):
        key = (anchor, data[a:b])
        known = found[p]
        if document < known.get(key, _LAST + 1):
            known[key] = document
        keys.append(key)
    return found, keys, first


def repeated_runs(keys: list, places: np.ndarray, first: dict, ids: np.ndarray, ends: np.ndarray, length: int) -> list[list[tuple[int, int]]]:
    """For each text of a chunk, the runs of bytes covered by strings that a smaller id has, from the chunk's start."""
    starts = [np.zeros(0, np.int64)]
    for at in range(0, len(keys), _BLOCK):
        smallest = [first[key] for key in keys[at : at + _BLOCK]]
        count = np.array([len(s) for s in smallest])
        place = np.repeat(places[at : at + _BLOCK] - np.cumsum(count) + count, count) + np.arange(count.sum())
        starts.append(place[np.concatenate(smallest) < ids[np.searchsorted(ends, place, "right")]])
    covered = np.concatenate(starts)
    text = np.searchsorted(ends, covered, "right")
    runs: list[list[tuple[int, int]]] = [[] for _ in ids]
    if len(covered):
        cut = np.flatnonzero((np.diff(covered) > length) | (np.diff(text) > 0))
        begin, end = np.concatenate(([0], cut + 1)), np.append(cut, len(covered) - 1)
        for k, a, b in zip(text[begin].tolist(), covered[begin].tolist(), (covered[end] + length).tolist()):
            runs[k].append((a, b))
    return runs


def earliest(stretches: dict[tuple[int, bytes], int], length: int) -> dict[tuple[int, bytes], np.ndarray]:
    """For each stretch, the smallest id that has the ``length`` bytes at each of its places."""
    by_anchor: dict[int, list[tuple[int, bytes]]] = defaultdict(list)
    for key in stretches:
        by_anchor[key[0]].append(key)
    result = {keys[0]: np.full(len(keys[0][1]) - length + 1, stretches[keys[0]]) for keys in by_anchor.values() if len(keys) == 1}
    mixed = [key for keys in by_anchor.values() if len(keys) > 1 for key in keys]
    at = 0
    while at < len(mixed):  # all stretches of an anchor in one go
        to, size = at, 0
        while to < len(mixed) and (size < _SORTED or mixed[to][0] == mixed[to - 1][0]):
            size += len(mixed[to][1]) + 1
            to += 1
        keys, at = mixed[at:to], to
        text = np.frombuffer(b"".join(key[1] + b"\0" for key in keys), np.uint8).astype(np.int64) + 2
        lengths = np.array([len(key[1]) + 1 for key in keys])
        ends = np.cumsum(lengths)
        text[ends - 1] = 1  # between stretches
        counts = lengths - length
        starts = np.repeat(ends - lengths - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        number = shared_windows(text, starts, length)
        first = np.full(number.max() + 1, _LAST)
        np.minimum.at(first, number, np.repeat(np.array([stretches[key] for key in keys]), counts))
        result.update(zip(keys, np.split(first[number], np.cumsum(counts)[:-1])))
    return result


def in_chunks(docs: DataFrame, text_col: str, chunk_bytes: int) -> DataFrame:
    """Add _chunk: the same number for neighbouring rows of a file, about ``chunk_bytes`` of text."""
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:  # not read from files
        return in_chunks(stored(docs, "documents"), text_col, chunk_bytes)
    rows, size = docs.agg(F.count("*"), F.sum(F.octet_length(text_col))).first()
    each = max(1, int(rows * chunk_bytes / max(1, size or 0)))
    return placed.withColumn("_chunk", F.xxhash64("_file", F.floor(F.col("_row") / each))).drop("_file", "_row")


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50, chunk_bytes: int = 16 << 20
) -> DataFrame:
    """(id, n_bytes, removed, kept) of every document.

    ``removed`` lists the runs (first byte, one past the last) that are covered
    by strings of ``length`` bytes which also start in a document with a smaller
    integer id; ``kept`` holds the other bytes. Texts are compared as UTF-8, as
    they came in. Missing and short texts stay whole; rows that share an id do
    not take from each other, and a row without an id counts as the last.
    """
    docs = in_chunks(docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")), "text", chunk_bytes)
    parts = max(1, docs.select("_chunk").distinct().count())
    edges = [-(-k * 2**_FILTER_BITS // parts) for k in range(parts + 1)]

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = batch.column(0).to_numpy()
            for chunk in np.unique(chunks).tolist():
                text, own, _, _ = anchor_runs(*joined(batch.column(1).take(pa.array(np.flatnonzero(chunks == chunk)))), length)
                if not len(own):
                    continue
                text_bits = np.uint64(64 - _FILTER_BITS)
                own = np.sort((own >> text_bits << text_bits) | text.astype(np.uint64))
                own = own[np.append(True, own[1:] != own[:-1])] >> text_bits  # each anchor once a text
                fresh = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
                found, times = own[fresh], np.diff(fresh, append=len(own))
                cuts = np.searchsorted(found, np.array(edges, np.uint64))
                some = [(p, a, b) for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([p for p, _, _ in some], pa.int32()),
                        pa.array([chunk] * len(some), pa.int64()),
                        pa.array([EliasFano(found[a:b] - np.uint64(edges[p])).to_bytes() for p, a, b in some], pa.binary()),
                        pa.array([np.packbits(times[a:b] > 1).tobytes() for _, a, b in some], pa.binary()),
                    ],
                    ["part", "chunk", "anchors", "several"],
                )

    def keep_shared(key: tuple, table: pa.Table) -> pa.Table:
        lists = [EliasFano.from_buffer(a).decode() for a in table["anchors"].to_pylist()]
        several = [np.unpackbits(np.frombuffer(s, np.uint8))[: len(a)] for s, a in zip(table["several"].to_pylist(), lists)]
        every = np.sort(np.concatenate([*lists, *(a[s > 0] for a, s in zip(lists, several))]))
        shared = every[1:][every[1:] == every[:-1]]
        kept = [EliasFano(a[listed_in(a, shared)] + np.uint64(edges[key[0].as_py()])).to_bytes() for a in lists]
        return pa.table({"chunk": table["chunk"], "part": pa.array([-1] * len(kept), pa.int32()), "data": pa.array(kept, pa.binary())})

    anchors = docs.select("_chunk", "text").mapInArrow(list_anchors, "part int, chunk bigint, anchors binary, several binary")
    shared = stored(anchors.groupBy("part").applyInArrow(keep_shared, "chunk bigint, part int, data binary"), "shared_anchors")

    def stretches_of(table: pa.Table, told: pa.Table):
        data, ends = joined(table["text"])
        ids = table["id"].fill_null(_LAST).to_numpy()
        known = [EliasFano.from_buffer(d) for d, p in zip(told["data"].to_pylist(), told["part"].to_pylist()) if p < 0]
        return data, ends, ids, *shared_stretches(data, ends, ids, known, length, parts)

    def list_stretches(table: pa.Table, told: pa.Table) -> pa.Table:
        rows: dict[str, list] = {"part": [], "chunk": [], "data": []}
        if table.num_rows:
            _, _, _, found, _, _ = stretches_of(table, told)
            pack = zstandard.ZstdCompressor(3).compress
            for part, keys in found.items():
                order = sorted(keys)
                numbers = np.array([[k[0] for k in order], [keys[k] for k in order], [len(k[1]) for k in order]], np.uint64)
                rows["part"].append(part)
                rows["chunk"].append(table["_chunk"][0].as_py())
                rows["data"].append(pack(np.uint64(len(order)).tobytes() + numbers.tobytes() + b"".join(k[1] for k in order)))
        return pa.table(rows, schema=pa.schema([("part", pa.int32()), ("chunk", pa.int64()), ("data", pa.binary())]))

    def find_earliest(table: pa.Table) -> pa.Table:
        lists, every = [], {}
        for data in table["data"]:
            raw = zstandard.ZstdDecompressor().decompress(data.as_py())
            n = int(np.frombuffer(raw[:8], np.uint64)[0])
            anchor, first, size = np.frombuffer(raw[8 : 8 + 24 * n], np.uint64).reshape(3, n).tolist()
            ends = (np.cumsum(size) + 8 + 24 * n).astype(np.int64).tolist()
            keys = [(a, raw[e - s : e]) for a, e, s in zip(anchor, ends, size)]
            for key, document in zip(keys, first):
                every[key] = min(every.get(key, _LAST), document)
            lists.append(keys)
        known, pack = earliest(every, length), zstandard.ZstdCompressor(1).compress
        answers = [pack(np.concatenate([known[k] for k in keys]).astype(np.int64).tobytes()) for keys in lists]
        return pa.table({"chunk": table["chunk"], "part": table["part"], "data": pa.array(answers, pa.binary())})

    by_chunk = docs.groupBy("_chunk")
    stretches = by_chunk.cogroup(shared.groupBy("chunk")).applyInArrow(list_stretches, "part int, chunk bigint, data binary")
    answers = stretches.groupBy("part").applyInArrow(find_earliest, "chunk bigint, part int, data binary")

    def remove(table: pa.Table, told: pa.Table) -> pa.Table:
        rows: dict[str, list] = {"id": table["id"].to_pylist() if table.num_rows else [], "n_bytes": [], "removed": [], "kept": []}
        if table.num_rows:
            data, ends, ids, found, keys, places = stretches_of(table, told)
            first: dict[tuple[int, bytes], np.ndarray] = {}
            for part, answer in zip(told["part"].to_pylist(), told["data"].to_pylist()):
                if part >= 0:
                    order = sorted(found[part])
                    known = np.frombuffer(zstandard.ZstdDecompressor().decompress(answer), np.int64)
                    first.update(zip(order, np.split(known, np.cumsum([len(k[1]) - length + 1 for k in order])[:-1])))
            begin = 0
            for end, runs in zip(ends.tolist(), repeated_runs(keys, places, first, ids, ends, length)):
                rows["n_bytes"].append(end - begin)
                rows["removed"].append([{"first": a - begin, "last": b - begin} for a, b in runs])
                rows["kept"].append(b"".join(data[a:b] for a, b in zip([begin, *(b for _, b in runs)], [*(a for a, _ in runs), end])))
                begin = end
        return pa.table(rows, schema=result)

    run = pa.struct([("first", pa.int64()), ("last", pa.int64())])
    result = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("removed", pa.list_(run)), ("kept", pa.binary())])
    told = shared.unionByName(answers)
    return by_chunk.cogroup(told.groupBy("chunk")).applyInArrow(
        remove, "id bigint, n_bytes bigint, removed array<struct<first:bigint,last:bigint>>, kept binary"
    ).withColumnRenamed("id", id_col)


@job
def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's length, what repeated passages of 50 bytes or more take from it and the hash of the rest."""
    found = remove_repeated_passages(read_table(spark, folder, "documents"))
    taken = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["last"] - r["first"])
    return found.select(
        "doc_id",
        "n_bytes",
        taken.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
