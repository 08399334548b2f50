"""Scoring texts with an n-gram model, held as a backoff automaton.

The model's states are word sequences seen in training. A state has a weighted arc for every word seen after it,
and a weighted failure arc to the state without its oldest word. One pass over a text follows the arcs from left
to right, carries the state along and adds up the weights, which are log10 probabilities.

The automaton of a large corpus fits no worker. The texts are therefore stored in blocks of a bounded number of
words. Each block sends its distinct n-grams, in compressed lists, to where their corpus counts are added up. With
the counts that come back it builds the part of the automaton that its own texts can reach, and scores them with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.functions.lineage import cut_lineage
from apptrail.llm.common import MULTIPLIER, SPACED_WORDS, mix, word_hashes
from apptrail.sources.tables import read_table

# Marks beside the words: the start of a text gives context only, its end is a token.
START, END = np.array([3, 5], np.uint64)

BLOCK_TOKENS = 1 << 20
SHARD_GRAMS = 1 << 20
LANE_TOKENS = 4096
PIECE_CHARS = 1 << 22

WHITE = re.compile(r"[\x20\x09-\x0D]")


def pack(numbers: np.ndarray) -> bytes:
    """Numbers as bytes, compressed by place: small ones cost little."""
    places = np.ascontiguousarray(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(places, codec="zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    places = np.frombuffer(pa.decompress(packed[8:], 8 * size, codec="zstd", asbytes=True), np.uint8).reshape(8, size)
    return np.ascontiguousarray(places.T).view(np.int64).ravel()


def token_pieces(text: str | None, size: int = PIECE_CHARS) -> Iterator[np.ndarray]:
    """The hashed tokens of a text, a start mark first and an end mark last. Long texts come in several pieces,
    cut at white space, so that hashing needs little memory."""
    text, at, first = text or "", 0, [START]
    while len(text) - at > size:
        space = WHITE.search(text, at + size)
        if space is None:
            break
        yield np.concatenate([first, word_hashes(text[at : space.start()], SPACED_WORDS)]).astype(np.uint64)
        at, first = space.end(), []
    yield np.concatenate([first, word_hashes(text[at:], SPACED_WORDS), [END]]).astype(np.uint64)


def _block_schema(doc_id: pa.DataType) -> pa.Schema:
    return pa.schema([("block", pa.int64()), ("row", pa.list_(pa.int64())), ("doc_id", pa.list_(doc_id)), ("trained", pa.list_(pa.bool_())),
                      ("size", pa.list_(pa.int32())), ("context", pa.list_(pa.int32())), ("tokens", pa.int64()), ("words", pa.binary()), ("stream", pa.binary())])


def text_blocks(docs: DataFrame, trained, order: int, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Store the texts as blocks: their distinct words, the token sequence as word numbers, and its division into
    texts. A text that fills its block goes on in the next one, which repeats the last ``order - 1`` tokens as context."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        parts, filled, blocks, row, schema = [], 0, 0, 0, None

        def flush() -> pa.RecordBatch:
            rows, ids, learnt, context, tokens = zip(*parts)
            words, stream, uses = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
            frequent_first = np.argsort(-uses, kind="stable")
            number = np.empty(len(words), np.int64)
            number[frequent_first] = np.arange(len(words))
            values = [task + blocks, rows, ids, learnt, [len(t) for t in tokens], context, len(stream), words[frequent_first].tobytes(), pack(number[stream])]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)

        for batch in batches:
            schema = schema or _block_schema(batch.schema.field("doc_id").type)
            for row_values in zip(*batch.columns):
                (doc_id, text, learn), last = (v.as_py() for v in row_values), None
                for tokens in token_pieces(text):
                    if last is not None:
                        tokens = np.concatenate([last, tokens])
                    parts.append((task + row, doc_id, learn, 1 if last is None else len(last), tokens))
                    filled += len(tokens)
                    last = tokens[max(0, len(tokens) - order + 1) :]
                    if filled >= block_tokens:
                        yield flush()
                        parts, filled, blocks = [], 0, blocks + 1
                row += 1
        if parts:
            yield flush()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return cut_lineage(docs.select("doc_id", "text", trained.alias("trained")).mapInArrow(
        fill, f"block bigint, row array<bigint>, doc_id array<{kind}>, trained array<boolean>, size array<int>, context array<int>, "
              "tokens bigint, words binary, stream binary"))


class Grams:
    """The distinct n-grams of one block, of every length up to ``order``: ``key`` identifies one across blocks, ``count`` is
    how often the block's training texts hold it, ``before`` is the n-gram without its last word, ``after`` the one without its first."""

    def __init__(self, block: dict, order: int):
        self.words, stream = np.frombuffer(block["words"], np.uint64), unpack(block["stream"])
        sizes, self.context = np.array(block["size"], np.int64), np.array(block["context"], np.int64)
        self.starts = np.cumsum(sizes) - sizes
        self.ends = self.starts + sizes
        self.place = np.arange(len(stream)) - np.repeat(self.starts, sizes)
        self.is_token = self.place >= np.repeat(self.context, sizes)
        opening = (self.place == 0) & (self.words[stream] == START)
        counted = (self.is_token | opening) & np.repeat(np.array(block["trained"], bool), sizes)
        self.at, self.key, self.before, self.after, self.word = [stream], [self.words], [None], [None], [None]
        self.count = [np.bincount(stream[counted], minlength=len(self.words))]
        for n in range(2, order + 1):
            there = np.flatnonzero(self.place >= n - 1)
            code, first, number = np.unique(self.at[-1][there - 1] * len(self.words) + stream[there], return_index=True, return_inverse=True)
            before, word = np.divmod(code, len(self.words))
            at = np.full(len(stream), -1)
            at[there] = number
            self.after.append(self.at[-1][there[first]])
            self.at.append(at)
            self.before.append(before)
            self.word.append(word)
            self.key.append(mix(self.key[-1][before] * np.uint64(MULTIPLIER) + self.words[word] + np.uint64(n)))
            self.count.append(np.bincount(number[counted[there]], minlength=len(code)))

    def shards(self, n: int, shards: int) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams of length ``n`` in the order of their keys, and where each of ``shards`` equal key ranges begins and ends."""
        order = np.argsort(self.key[n - 1])
        bounds = [(i << 64) // shards for i in range(1, shards)]
        return order, np.concatenate([[0], np.searchsorted(self.key[n - 1][order], np.array(bounds, np.uint64)), [len(order)]]).astype(np.int64)


class Automaton:
    """The part of the model that one block can reach. State 0 has no context and an arc for every word; then come the
    n-grams shorter than ``order``. A count ``c`` after a context seen ``h`` times has the probability
    ``(c + prior * shorter) / (h + prior)``, where ``shorter`` is the probability after the shorter context."""

    def __init__(self, grams: Grams, counts: list[np.ndarray], prior: float, total: int, kinds: int):
        order, self.n_words = len(counts), len(grams.words)
        chance = (counts[0] + 1) / (total + kinds + 1)
        self.root_weight = np.log10(chance)
        first = np.cumsum([1] + [len(c) for c in counts])
        self.root_next = first[0] + np.arange(self.n_words) if order > 1 else np.zeros(self.n_words, np.int64)
        self.first = first
        codes, weights, targets, fail, fail_weight = [], [], [], [np.zeros(1, np.int64)], [np.zeros(1)]
        for n in range(2, order + 1):
            seen, before, after = counts[n - 1] > 0, grams.before[n - 1], grams.after[n - 1]
            chance = (counts[n - 1] + prior * chance[after]) / (counts[n - 2][before] + prior)
            codes.append(((first[n - 2] + before) * self.n_words + grams.word[n - 1])[seen])
            weights.append(np.log10(chance[seen]))
            targets.append((first[n - 1] + np.arange(len(seen)) if n < order else first[n - 2] + after)[seen])
            fail_weight.append(np.log10(prior / (counts[n - 2] + prior)))
            fail.append(np.zeros(len(counts[0]), np.int64) if n == 2 else first[n - 3] + grams.after[n - 2])
        self.code, self.weight, self.next = (np.concatenate(v) if v else np.zeros(0, np.int64) for v in (codes, weights, targets))
        self.fail, self.fail_weight = np.concatenate(fail), np.concatenate(fail_weight)

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Follow each state's arc for its word, after as many failure arcs as it takes: the new states and the weights passed."""
        state, gained, target = state.copy(), np.zeros(len(state)), np.empty(len(state), np.int64)
        todo = np.arange(len(state))
        while len(todo):
            at_root = state[todo] == 0
            done = todo[at_root]
            gained[done] += self.root_weight[word[done]]
            target[done] = self.root_next[word[done]]
            todo = todo[~at_root]
            if len(todo):
                code = state[todo] * self.n_words + word[todo]
                arc = np.minimum(np.searchsorted(self.code, code), max(0, len(self.code) - 1))
                found = self.code[arc] == code if len(self.code) else np.zeros(len(code), bool)
                gained[todo[found]] += self.weight[arc[found]]
                target[todo[found]] = self.next[arc[found]]
                todo = todo[~found]
                gained[todo] += self.fail_weight[state[todo]]
                state[todo] = self.fail[state[todo]]
        return target, gained

    def scores(self, grams: Grams) -> np.ndarray:
        """The log10 probability of each text of the block. Many texts are read side by side, a word each at a time. The
        state depends on the last words only, so a long text is read in several stretches at once."""
        begin = grams.starts + grams.context
        stretches = np.maximum(0, -(-(grams.ends - begin) // LANE_TOKENS))
        text = np.repeat(np.arange(len(begin)), stretches)
        start = begin[text] + (np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches)) * LANE_TOKENS
        length = np.minimum(grams.ends[text] - start, LANE_TOKENS)
        longest_first = np.argsort(-length, kind="stable")
        text, start, length = text[longest_first], start[longest_first], length[longest_first]
        state, score = np.zeros(len(text), np.int64), np.zeros(len(text))
        for n in range(1, len(grams.at)):
            known = grams.at[n - 1][start - 1] >= 0
            state[known] = self.first[n - 1] + grams.at[n - 1][start - 1][known]
        still = np.searchsorted(-length, -np.arange(LANE_TOKENS), side="left")
        for i in range(int(length.max(initial=0))):
            n = still[i]
            state[:n], gained = self.step(state[:n], grams.at[0][start[:n] + i])
            score[:n] += gained
        return np.bincount(text, score, minlength=len(begin))


def score_texts(docs: DataFrame, trained, order: int = 2, prior: float = 16.0, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document: ``doc_id``, ``trained``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    The model learns from the documents where ``trained`` is true and scores all of them. A-Z are lower-cased; tokens are the words
    between white space, and the end of the text. ``n_known`` counts tokens that occur in training. ``base_score`` is the log10
    probability by single words with one added to each count, ``score`` that of the n-gram model. Null and empty texts hold only their
    end. Repeated rows are scored, and learnt from, one by one; a null ``trained`` is false; an empty table gives no rows. Words are
    told apart by 64-bit hashes.
    """
    blocks = text_blocks(docs, F.coalesce(trained, F.lit(False)), order, block_tokens)

    tokens = blocks.agg(F.sum("tokens")).first()[0] or 0
    shards = -(-tokens // SHARD_GRAMS) or 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                grams = Grams(block, order)
                for n in range(1, order + 1):
                    by_key, edges = grams.shards(n, shards)
                    keys, counts = grams.key[n - 1][by_key], grams.count[n - 1][by_key]
                    rows = [(i, pack(np.diff(keys[a:b], prepend=np.uint64(0))), pack(counts[a:b]))
                            for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if a < b]
                    shard, packed, own = zip(*rows) if rows else ([], [], [])
                    size = len(shard)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([n] * size, pa.int32()), pa.array(shard, pa.int32()), pa.array([block["block"]] * size, pa.int64()),
                         pa.array(packed, pa.binary()), pa.array(own, pa.binary())], ["n", "shard", "block", "keys", "counts"])

    def add_up(asked: pa.Table) -> pa.Table:
        """Sum the counts of each n-gram of a shard. A block knows its own counts, so it hears only of those that others change."""
        keys = [np.cumsum(unpack(k).view(np.uint64)) for k in asked["keys"].to_pylist()]
        own = [unpack(c) for c in asked["counts"].to_pylist()]
        kinds, number = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.zeros(len(kinds), np.int64)
        np.add.at(totals, number, np.concatenate(own))
        places, changed = [], []
        for mine, at in zip(own, np.split(number, np.cumsum([len(k) for k in keys])[:-1])):
            other = np.flatnonzero(totals[at] != mine)
            places.append(pack(np.diff(other, prepend=0)))
            changed.append(pack(totals[at[other]]))
        learnt = (totals > 0) & (kinds != START) & (asked["n"][0].as_py() == 1)
        first = np.arange(len(own)) == 0
        return pa.table({"n": asked["n"], "shard": asked["shard"], "block": asked["block"], "places": pa.array(places, pa.binary()),
                         "totals": pa.array(changed, pa.binary()), "kinds": first * learnt.sum(), "tokens": first * totals[learnt].sum()})

    asked = blocks.mapInArrow(ask, "n int, shard int, block bigint, keys binary, counts binary")
    counts = cut_lineage(asked.groupBy("n", "shard").applyInArrow(
        add_up, "n int, shard int, block bigint, places binary, totals binary, kinds bigint, tokens bigint"))
    kinds, total = counts.agg(F.coalesce(F.sum("kinds"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        block = left.to_pylist()[0]
        grams = Grams(block, order)
        totals, sorted_grams = grams.count, [grams.shards(n, shards) for n in range(1, order + 1)]
        for row in right.to_pylist():
            by_key, edges = sorted_grams[row["n"] - 1]
            totals[row["n"] - 1][by_key[edges[row["shard"]] + np.cumsum(unpack(row["places"]))]] = unpack(row["totals"])
        seen, tokens = totals[0][grams.at[0]], grams.is_token
        text = np.repeat(np.arange(len(grams.starts)), grams.ends - grams.starts)[tokens]
        per_text = lambda values: np.bincount(text, values, minlength=len(grams.starts))
        base = per_text(np.log10((seen[tokens] + 1) / (total + kinds + 1)))
        known, size = per_text(seen[tokens] > 0).astype(np.int64), per_text(np.ones(len(text))).astype(np.int64)
        scores = Automaton(grams, totals, prior, total, kinds).scores(grams)
        ids = left["doc_id"].combine_chunks().flatten()
        return pa.table({"row": block["row"], "doc_id": ids, "trained": block["trained"], "n_tokens": size, "n_known": known,
                         "base_score": base, "score": scores})

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = blocks.groupBy("block").cogroup(counts.drop("kinds", "tokens").groupBy("block")).applyInArrow(
        score, f"row bigint, doc_id {kind}, trained boolean, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("trained").alias("trained"), *[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")],
    ).select("doc_id", "trained", "n_tokens", "n_known", F.lit(int(total)).cast("long").alias("train_tokens"), "base_score", "score")


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Score every text of ``documents`` with a model learnt from six sevenths of them; the others, held out, tell how well it
    predicts new text. A document is held out if the CRC-32 of its id leaves 2 when divided by 7."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = score_texts(read_table(spark, root, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
