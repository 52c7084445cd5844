"""Language-model scores from an n-gram trie in shards.

1. Texts are encoded in blocks: each block numbers its own words.
2. A block sends its different n-grams, with their counts in the texts to learn
   from, to the shards of the model, which are dealt by context. Words after very
   frequent words are dealt by word as well, so no shard gets a whole hot context.
3. A shard adds up the counts, builds a level of the trie (Elias-Fano contexts,
   pointers and words, and one byte of quantised count for each n-gram)
   and answers every block n-gram by n-gram.
4. Each block scores its texts with the answers.

The probability of a word mixes the share of the n-gram after its context with
the probability under the next shorter context:

    P(w | context) = (n(context w) + strength * P(w | shorter)) / (n(context) + strength)

Quantised counts are rounded down for the n-gram and up for its context, so
probabilities never sum to more than 1. Nothing is pruned: the model grows with the texts.

Null and empty texts consist of the end token alone. Repeated rows are scored,
and learned from, one by one. Without texts to learn from, all words are equal.
"""

from __future__ import annotations

import tempfile
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from farelane.llm.succinct import Level, packed, unpacked
from farelane.llm.tables import held_out, read_table, stored

U = np.uint64
BLOCK_TOKENS, SHARD_TOKENS = 1 << 20, 1 << 21
FREQUENT, SLICES = 0.001, 64
BITS = 28
STEPS = 8
"""Steps of the quantised counts per doubling."""


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (partition, id, text, learn) as blocks of numbered words; word 0 is the end token."""
    number, rows, texts, size, kind = 0, [], [], 0, None

    def fresh() -> defaultdict[bytes, int]:
        words: defaultdict[bytes, int] = defaultdict(count().__next__)
        words[b""]
        return words

    words = fresh()

    def block() -> pa.RecordBatch:
        parts, ids, learn = zip(*rows)
        tokens = np.concatenate(texts).astype(np.int32)
        lengths = np.array([len(t) for t in texts], np.int32)
        hashes = np.array([xxh64_intdigest(w) for w in words], U)
        often = np.flatnonzero(np.bincount(tokens, minlength=len(words)) >= max(FREQUENT * len(tokens), 2))
        columns = {
            "block": pa.array([(parts[0] << 32) + number], pa.int64()),
            "ids": pa.array([ids], pa.list_(kind)),
            "learn": pa.array([np.array(learn, bool).tobytes()], pa.binary()),
            "lengths": pa.array([lengths.tobytes()], pa.binary()),
            "tokens": pa.array([packed(tokens)], pa.binary()),
            "words": pa.array([hashes.tobytes()], pa.binary()),
            "n_tokens": pa.array([len(tokens)], pa.int64()),
            "n_learn": pa.array([int(lengths[np.array(learn, bool)].sum())], pa.int64()),
            "often": pa.array([hashes[often].view(np.int64)], pa.list_(pa.int64())),
            "often_n": pa.array([np.bincount(tokens, minlength=len(words))[often]], pa.list_(pa.int64())),
        }
        return pa.RecordBatch.from_pydict(columns)

    for batch in batches:
        kind = batch.schema.field(1).type
        for part, id, text, learn in zip(*(c.to_pylist() for c in batch.columns)):
            split = (text or "").encode("utf-8", "replace").lower().split()
            split.append(b"")
            texts.append(np.fromiter(map(words.__getitem__, split), np.int32, len(split)))
            rows.append((part, id, learn))
            size += len(split)
            if size >= BLOCK_TOKENS:
                yield block()
                number, rows, texts, size, words = number + 1, [], [], 0, fresh()
    if rows:
        yield block()


class Block:
    """The n-grams of one encoded block, level by level."""

    def __init__(self, row: dict, order: int, often: np.ndarray):
        self.ids, self.hashes = row["ids"], np.frombuffer(row["words"], U)
        self.often = np.isin(self.hashes, often)
        self.learn = np.frombuffer(row["learn"], bool)
        self.lengths = np.frombuffer(row["lengths"], np.int32)
        tokens = unpacked(row["tokens"]).astype(np.int64)
        # Each text follows order - 1 end tokens, which are context only.
        text = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.scored = np.arange(len(tokens)) + (text + 1) * (order - 1)
        self.stream = np.zeros(len(tokens) + len(self.lengths) * (order - 1), np.int64)
        self.stream[self.scored] = tokens
        self.learned = self.learn[text]
        self.order = order

    def levels(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Per level: context and word hash, whether the word before is frequent, and count of each n-gram; the n-gram of each token."""
        hashes, gram = self.hashes, self.stream
        tokens = self.stream[self.scored]
        n = np.bincount(tokens[self.learned], minlength=len(hashes))
        yield hashes >> U(32), hashes & U(0xFFFFFFFF), np.zeros(len(hashes), bool), n, tokens
        for _ in range(self.order - 1):
            pairs = np.concatenate([[0], gram[:-1]])
            pairs *= len(self.hashes)
            pairs += self.stream
            pairs, gram = np.unique(pairs, return_inverse=True)
            context, word = hashes[pairs // len(self.hashes)], self.hashes[pairs % len(self.hashes)]
            del pairs
            hot = np.zeros(len(context), bool)
            hot[gram] = self.often[np.concatenate([[0], self.stream[:-1]])]
            n = np.bincount(gram[self.scored[self.learned]], minlength=len(context))
            yield context, word & U(0xFFFFFFFF), hot, n, gram[self.scored]
            hashes = (context * U(0x9E3779B97F4A7C15) ^ word) * U(0xD6E8FEB86659FD93)


def _dealt(level: int, context: np.ndarray, word: np.ndarray, hot: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shard of each n-gram, what names it there, and the order by both.

    A name is made of hash bits of the context and of the word. A shard holds few enough
    contexts for ``BITS`` of each; words on their own keep all 64.
    """
    shard = np.where(hot, word % U(SLICES) + U(1), U(0))  # changed in place from here, as blocks are large
    shard += context
    shard *= U(0x9E3779B97F4A7C15)
    shard ^= shard >> U(32)
    shard *= U(0xD6E8FEB86659FD93)
    shard >>= U(33)
    shard %= U(shards)
    bits = BITS if level else 32
    name = (context & U((1 << bits) - 1)) << U(bits) | word & U((1 << bits) - 1)
    by = np.argsort(name)
    return shard, name, by[np.argsort(shard[by].astype(np.uint16 if shards < 1 << 16 else np.int64), kind="stable")]


def _ask(order: int, shards: int, often: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            for level, (context, word, hot, n, _) in enumerate(Block(row, order, often).levels()):
                shard, name, by = _dealt(level, context, word, hot, shards)
                shard, name, n = shard[by], name[by], n[by]
                cuts = np.flatnonzero(np.append(True, shard[1:] != shard[:-1]))
                ends = np.append(cuts[1:], len(shard))
                parts = {"shard": shard[cuts].astype(np.int32), "level": np.full(len(cuts), level, np.int32), "block": np.full(len(cuts), row["block"])}
                columns = [pa.array(c) for c in parts.values()]
                steps = [packed(np.diff(name[a:b], prepend=U(0))) for a, b in zip(cuts, ends)]  # names ascend
                columns += [pa.array(steps, pa.binary()), pa.array([packed(n[a:b]) for a, b in zip(cuts, ends)], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=[*parts, "names", "counts"])

    return run


def _answer(asked: pa.Table) -> pa.Table:
    """Build one shard of one level from all blocks' counts, then look up each block's n-grams."""
    level, blocks = asked["level"][0].as_py(), asked["block"]
    bits = U(BITS if level else 32)
    names = [np.cumsum(unpacked(x.as_py()), dtype=U) for x in asked["names"]]
    ends = np.cumsum([len(name) for name in names])
    # Blocks share many n-grams: each is looked up once for all of them.
    asked_for, back = np.unique(np.concatenate(names), return_inverse=True)
    n = np.bincount(back, np.concatenate([unpacked(x.as_py()) for x in asked["counts"]]), len(asked_for)).astype(np.int64)
    key, n = asked_for[n > 0], n[n > 0]
    context = key >> bits
    new = np.append(True, context[1:] != context[:-1])[: len(key)]
    contexts, rank = context[new], np.cumsum(new) - 1
    values = (1 + np.floor(STEPS * np.log2(n) + 1e-9)).astype(np.uint8) if level else n
    with tempfile.TemporaryDirectory() as folder:
        Level.save(folder, contexts, rank, key & ((U(1) << bits) - U(1)), values)
        trie = Level.open(folder)
        context = asked_for >> bits
        runs = np.flatnonzero(np.append(True, context[1:] != context[:-1]))
        sizes = np.diff(np.append(runs, len(context)))
        found = trie.find(context[runs], sizes, asked_for & ((U(1) << bits) - U(1)))[back]
        found = [packed(part) for part in np.split(found, ends[:-1])]
        del trie
    different = [len(n)] + [0] * (len(found) - 1)
    columns = [blocks, asked["level"], asked["shard"], pa.array(found, pa.binary()), pa.array(different, pa.int64())]
    return pa.Table.from_arrays(columns, names=["block", "level", "shard", "values", "different"])


def _score(order: int, shards: int, often: np.ndarray, total: int, different: int, strength: float):
    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(blocks.to_pylist()[0], order, often)
        got: dict[int, list[tuple[int, bytes]]] = {}
        for level, shard, values in zip(*(answers[c].to_pylist() for c in ("level", "shard", "values"))):
            got.setdefault(level, []).append((shard, values))
        texts = len(block.lengths)
        starts = np.cumsum(block.lengths) - block.lengths
        for level, (context, word, hot, _, gram) in enumerate(block.levels()):
            values = np.concatenate([unpacked(v) for _, v in sorted(got[level])]).astype(np.int64)
            n = np.zeros(len(word))
            n[_dealt(level, context, word, hot, shards)[2]] = np.where(values > 0, 2 ** ((values - 1.0) / STEPS), 0) if level else values
            if level:
                # A context's count is that of the shorter n-gram it is; a text's first contexts are its start.
                before = np.concatenate([[0.0], seen[:-1]])
                before[starts] = ends
                p = (n[gram] + strength * p) / (before + strength)
            else:
                ends = n[0]
                p = (n[gram] + 0.1) / (total + 0.1 * (different + 1))
                known = np.add.reduceat((n[gram] > 0).astype(np.int64), starts)
                base = np.add.reduceat(np.log10(p), starts)
            # As contexts, quantised counts stand for the largest number that they can mean.
            seen = (np.where(n > 0, np.ceil(n * 2 ** (1 / STEPS) - 1e-9) - 1, 0) if level else n)[gram]
        columns = {
            "id": pa.array(block.ids, blocks.schema.field("ids").type.value_type),
            "n_tokens": pa.array(block.lengths, pa.int64()) if texts else pa.array([], pa.int64()),
            "n_known": pa.array(known),
            "train_tokens": pa.array(np.full(texts, total)),
            "base_score": pa.array(base),
            "score": pa.array(np.add.reduceat(np.log10(p), starts)),
        }
        return pa.Table.from_pydict(columns)

    return run


def log_probabilities(docs: DataFrame, learn: Column, id: str = "doc_id", text: str = "text", order: int = 3, strength: float = 200.0) -> DataFrame:
    """log10 probabilities of all texts under a model of those where ``learn`` is true.

    Columns: the id, ``n_tokens``, ``n_known`` (tokens that occur in the learned
    texts), ``train_tokens``, ``base_score`` (words on their own) and ``score``.
    """
    kind = docs.schema[id].dataType.simpleString()
    rows = docs.select(F.spark_partition_id(), F.col(id).alias("id"), F.col(text).alias("text"), learn.alias("learn"))
    schema = f"block long, ids array<{kind}>, learn binary, lengths binary, tokens binary, words binary, n_tokens long, n_learn long, often array<long>, often_n array<long>"
    blocks = stored(rows.mapInArrow(_encode, schema), "encoded-texts")
    sums = blocks.agg(F.sum("n_tokens"), F.sum("n_learn")).first()
    tokens, total = sums[0] or 0, sums[1] or 0
    shards = max(1, ceil(tokens / SHARD_TOKENS))
    # At most 1 / FREQUENT words can reach this share of all tokens.
    hot = blocks.select(F.explode(F.arrays_zip("often", "often_n")).alias("w")).groupBy("w.often").agg(F.sum("w.often_n").alias("n"))
    often = np.array([r["often"] for r in hot.where(F.col("n") >= FREQUENT * tokens).collect()], np.int64).view(U)

    asked = blocks.select("block", "ids", "learn", "lengths", "tokens", "words").mapInArrow(
        _ask(order, shards, often), "shard int, level int, block long, names binary, counts binary"
    )
    answers = asked.groupBy("shard", "level").applyInArrow(_answer, "block long, level int, shard int, values binary, different long")
    answers = stored(answers, "answers")
    different = answers.where("level = 0").agg(F.sum("different")).first()[0] or 0
    score = _score(order, shards, often, total, different, strength)
    encoded = blocks.select("block", "ids", "learn", "lengths", "tokens", "words").groupBy("block")
    schema = f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return encoded.cogroup(answers.groupBy("block")).applyInArrow(score, schema).withColumnRenamed("id", id)


def document_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """log10 probability of every document, learned from nine tenths of them."""
    scored = log_probabilities(read_table(spark, sf_dir, "documents"), ~held_out("doc_id", 10))
    return scored.select("doc_id", held_out("doc_id", 10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
