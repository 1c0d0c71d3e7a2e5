"""Scoring documents with an n-gram language model of the corpus itself.

The model is never held as a whole. Documents are dealt into chunks. Each chunk
lists its distinct n-grams with their counts in the training documents; the
lists are cut by hash and summed over all chunks; each chunk gets back the
totals of its own n-grams. From them it builds the part of the model that its
texts can ask for, and scores them. Words that are very common cost no more
than others, because a chunk sends each n-gram once.

That part is a trie with one level for each length. A level is an ascending
sequence of context number times vocabulary size plus word number, stored by
Elias-Fano coding: its upper bits point from a context to its successors, among
which the word is then searched. Beside it are the logarithms of the smoothed
probabilities, rounded to 16 bits. Levels lie in mapped files.

An n-gram's probability mixes its frequency after its context with the
probability after the context's last words: ``(c(context word) + m * p(word |
shorter context)) / (c(context) + m)``. Single words have half a count more
than seen, and so has one unknown word.
"""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.llm.elias_fano import EliasFano
from visitlake.llm.words import spaced_words
from visitlake.session import job, stored
from visitlake.sources.tables import read_table

_END = np.uint64(xxhash.xxh64_intdigest(b" "))  # no word is a space
_STEP = 4096  # parts of a decimal digit to which logarithms are rounded
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


class Tokens:
    """Hashed tokens of several texts, each ended by an end token, and the n-grams that they form."""

    def __init__(self, texts: pa.ChunkedArray, order: int):
        hashes, parts, self.lengths = _Hashes(), [np.array([_END])], []
        for text in texts:
            words = spaced_words(text.as_py())
            parts += [np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)), parts[0]]
            self.lengths.append(len(words) + 1)
        words = np.concatenate(parts)
        place = np.concatenate([np.arange(n) for n in self.lengths]) if self.lengths else np.zeros(0, np.int64)
        self.grams = [words[1:]]  # by length: the n-gram that ends at each token
        self.valid = [np.ones(len(place), bool)]
        self.before = words[:-1]
        for n in range(2, order + 1):
            context = self.before if n == 2 else np.concatenate(([_END], self.grams[-1][:-1]))
            mixed = (context ^ (context >> np.uint64(31))) * _MIX + words[1:]
            self.grams.append((mixed ^ (mixed >> np.uint64(29))) * _MIX)
            self.valid.append(place >= n - 2)

    def distinct(self, n: int) -> np.ndarray:
        """The different n-grams in ascending order of their hashes."""
        return np.unique(self.grams[n][self.valid[n]])

    def ends(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The different n-grams, and a token at which each ends."""
        at = np.flatnonzero(self.valid[n])
        found, first = np.unique(self.grams[n][at], return_index=True)
        return found, at[first]


class Trie:
    """The n-grams with a positive count of one chunk, with smoothed probabilities."""

    def __init__(self, tokens: Tokens, counts: list[np.ndarray], total: int, vocabulary: int, mass: float, folder: str):
        self.levels: list[tuple[EliasFano, np.ndarray, np.ndarray]] = []
        self.floor = total + 0.5 * (vocabulary + 1)
        self.unknown = float(np.log10(0.5 / self.floor))
        for n, level_counts in enumerate(counts):
            seen = level_counts > 0
            count = level_counts[seen]
            if n == 0:
                keys, chance = tokens.distinct(0)[seen], (count + 0.5) / self.floor
                self.words = len(keys)
            else:
                at = tokens.ends(n)[1][seen]
                parent = self.place(tokens, n - 1, at - 1)
                keys = parent.astype(np.uint64) * np.uint64(self.words) + self.place(tokens, 0, at).astype(np.uint64)
                order = np.argsort(keys)
                keys, at, count, parent = keys[order], at[order], count[order], parent[order]
                shorter = 10 ** self.look_up(tokens, at, n)
                chance = (count + mass * shorter) / (self.context_counts[parent] + mass)
            back_off = np.log10(mass / (count + mass))
            codes = [np.round(-_STEP * x).astype(np.uint16) for x in (np.log10(chance), back_off)]
            self.context_counts = count
            self.levels.append(self._mapped(os.path.join(folder, f"level{n}"), keys, codes))
            if n == 0:  # each different word is searched once
                every = np.concatenate((tokens.before[:1], tokens.grams[0]))
                different = np.unique(every)
                self.numbers = self.levels[0][0].find(different)[np.searchsorted(different, every)]

    @staticmethod
    def _mapped(path: str, keys: np.ndarray, codes: list[np.ndarray]) -> tuple[EliasFano, np.ndarray, np.ndarray]:
        with open(path, "wb") as out:
            for code in codes:
                out.write(code.tobytes())
            out.write(b"\0" * (-4 * len(keys) % 8))
            out.write(EliasFano(keys).to_bytes())
        data, n = np.asarray(np.memmap(path, np.uint8, "r")), len(keys)  # still mapped
        start = -(-4 * n // 8) * 8
        return EliasFano.from_buffer(data[start:]), data[: 2 * n].view(np.uint16), data[2 * n : 4 * n].view(np.uint16)

    def place(self, tokens: Tokens, n: int, at: np.ndarray) -> np.ndarray:
        """The number, in its level, of the n-gram that ends at each of the given tokens, or -1; token -1 is an end."""
        if n == 0:
            return self.numbers[at + 1]
        parent, word = self.place(tokens, n - 1, at - 1), self.place(tokens, 0, at)
        found = self.levels[n][0].find(np.maximum(parent, 0).astype(np.uint64) * np.uint64(self.words) + np.maximum(word, 0).astype(np.uint64))
        return np.where((parent >= 0) & (word >= 0), found, -1)

    def look_up(self, tokens: Tokens, at: np.ndarray, levels: int) -> np.ndarray:
        """log10 of the probability of each of the given tokens after up to ``levels`` - 1 tokens."""
        word = self.place(tokens, 0, at)
        score = np.where(word >= 0, self.levels[0][1][word] / -_STEP if self.words else 0.0, self.unknown)
        for n in range(1, levels):
            use = np.flatnonzero(tokens.valid[n][at])
            context = self.place(tokens, n - 1, at[use] - 1)
            use, context = use[context >= 0], context[context >= 0]
            keys = context.astype(np.uint64) * np.uint64(self.words) + np.maximum(word[use], 0).astype(np.uint64)
            found = np.where(word[use] >= 0, self.levels[n][0].find(keys), -1)
            shorter = score[use] - self.levels[n - 1][2][context] / _STEP
            score[use] = np.where(found >= 0, self.levels[n][1][found] / -_STEP if len(self.levels[n][1]) else 0.0, shorter)
        return score


def score_texts(
    docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", order: int = 3, mass: float = 100.0, chunk_bytes: int = 16 << 20
) -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) of every document.

    The model learns from the rows for which ``training`` holds. ``score`` is
    the log10 probability of the document's tokens, white-space separated and
    lower-cased, and of its end; ``base_score`` that from single words alone.
    A missing or empty text is its end alone. Repeated rows are scored, and
    counted, one by one. Without training documents every token is unknown.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("train"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = 1 + size // chunk_bytes
    chunk = F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(chunks)).cast("int")
    docs = docs.withColumn("chunk", chunk)
    edges = (np.arange(1, chunks, dtype=object) * 2**64 // chunks).astype(np.uint64)  # of the hashes, one part for each chunk

    def count(table: pa.Table) -> pa.Table:
        tokens = Tokens(table["text"], order)
        train = np.repeat(table["train"].to_numpy(), tokens.lengths)
        rows: dict[str, list] = {"part": [], "chunk": [], "level": [], "grams": [], "counts": []}
        for n in range(order):
            found = tokens.distinct(n)
            learned, times = np.unique(tokens.grams[n][train & tokens.valid[n]], return_counts=True)
            counts = np.zeros(len(found), np.uint32)
            counts[np.searchsorted(found, learned)] = times
            cuts = [0, *np.searchsorted(found, edges).tolist(), len(found)]
            for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if a < b:
                    for name, value in zip(rows, (part, table["chunk"][0].as_py(), n, EliasFano(found[a:b] - found[a]).to_bytes() + found[a].tobytes(), counts[a:b].tobytes())):
                        rows[name].append(value)
        return pa.table(rows, schema=listed)

    listed = pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("level", pa.int32()), ("grams", pa.binary()), ("counts", pa.binary())])
    lists = docs.groupBy("chunk").applyInArrow(count, "part int, chunk int, level int, grams binary, counts binary")

    def total(table: pa.Table) -> pa.Table:
        grams = [EliasFano.from_buffer(g[:-8]).decode() + np.frombuffer(g[-8:], np.uint64) for g in table["grams"].to_pylist()]
        each, place = np.unique(np.concatenate(grams), return_inverse=True)
        sums = np.zeros(len(each), np.int64)
        np.add.at(sums, place, np.concatenate([np.frombuffer(c, np.uint32) for c in table["counts"].to_pylist()]))
        cuts = np.cumsum([len(g) for g in grams])[:-1]
        first = [True] + [False] * (len(grams) - 1)
        return pa.table(
            {
                "chunk": table["chunk"],
                "level": table["level"],
                "part": table["part"],
                "totals": [sums[p].tobytes() for p in np.split(place, cuts)],
                "types": [int((sums > 0).sum()) * f for f in first],
                "tokens": [int(sums.sum()) * f for f in first],
            },
            schema=summed,
        )

    summed = pa.schema([("chunk", pa.int32()), ("level", pa.int32()), ("part", pa.int32()), ("totals", pa.binary()), ("types", pa.int64()), ("tokens", pa.int64())])
    totals = stored(
        lists.groupBy("level", "part").applyInArrow(total, "chunk int, level int, part int, totals binary, types bigint, tokens bigint"), "ngram_totals"
    )
    seen = totals.where("level = 0").agg(F.sum("tokens"), F.sum("types")).first()
    train_tokens, vocabulary = seen[0] or 0, seen[1] or 0

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = Tokens(table["text"], order)
        blobs = sorted(zip(answers["level"].to_pylist(), answers["part"].to_pylist(), answers["totals"].to_pylist()))
        counts = [np.concatenate([np.frombuffer(t, np.int64) for level, _, t in blobs if level == n]) for n in range(order)]
        with tempfile.TemporaryDirectory() as folder:
            trie = Trie(tokens, counts, train_tokens, vocabulary, mass, folder)
            each = np.concatenate([trie.look_up(tokens, at, order) for at in np.array_split(np.arange(len(tokens.before)), 1 + len(tokens.before) // 500_000)])
            del trie
        words = tokens.distinct(0)
        count = counts[0][np.searchsorted(words, tokens.grams[0])]
        base = np.log10((count + 0.5) / (train_tokens + 0.5 * (vocabulary + 1)))
        starts = np.cumsum([0, *tokens.lengths[:-1]])
        return pa.table(
            {
                "id": table["id"],
                "n_tokens": pa.array(tokens.lengths, pa.int64()),
                "n_known": np.add.reduceat((count > 0).astype(np.int64), starts),
                "train_tokens": pa.array([train_tokens] * len(starts), pa.int64()),
                "base_score": np.add.reduceat(base, starts),
                "score": np.add.reduceat(each, starts),
            }
        )

    kind = docs.schema["id"].dataType.simpleString()
    result = f"id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return docs.groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInArrow(score, result).withColumnRenamed("id", id_col)


@job
def language_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability, each word after the two before it, under a model of the four fifths of documents that are not held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scored = score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
