"""Sampled SentencePiece encoding that a row's key reproduces, and its exact inverse.

The pieces that fit a text form a lattice. Filtering forward sums the weights of
all segmentations up to each place; sampling backward then draws one whole
segmentation with its exact probability. No piece crosses a space or a line
break, so each word has a lattice of its own. Those of the distinct words of many
texts are filtered together, and so are all their words sampled.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
# Letters of text whose words are sampled together.
LETTERS_AT_A_TIME = 2_500_000
_UNIT = re.compile(r" *[^ \n]+| *\n| +")


@lru_cache(maxsize=2)
def vocabulary(model: str) -> tuple[dict[str, tuple[int, float]], list[bytes], list[int]]:
    """Pieces with id and log weight, the bytes of every id, and the ids of the 256 single bytes.

    A byte-pair model stores merge ranks, not probabilities. A piece of rank r
    then weighs 1 / (r + 2), as word frequencies fall by Zipf's law.
    """
    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    ids = range(processor.get_piece_size())
    plain = [i for i in ids if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i))]
    ranked = all(processor.get_score(i) == round(processor.get_score(i)) for i in plain)
    pieces, spelled, single = {}, [b""] * len(ids), [0] * 256
    for i in ids:
        piece = processor.id_to_piece(i)
        if processor.is_byte(i):
            single[int(piece[1:-1], 16)] = i
            spelled[i] = bytes([int(piece[1:-1], 16)])
    for i in plain:
        piece, score = processor.id_to_piece(i).replace("▁", " "), processor.get_score(i)
        if " " in piece.lstrip(" ") or ("\n" in piece and len(piece) > 1):
            raise ValueError(f"piece {i} of {model} crosses a word border")
        pieces[piece] = (i, -float(np.log(2 - score)) if ranked else score)
        spelled[i] = piece.encode()
    return pieces, spelled, single


class _Trie:
    """The pieces as a prefix tree in arrays, so that many places of a text are matched together."""

    def __init__(self, pieces: dict[str, tuple[int, float]], single: list[int], heat: float) -> None:
        self.single = np.array(single[:128], dtype=np.int32)
        steps, ends = {}, {}
        for piece, (i, score) in pieces.items():
            state = 0
            for letter in piece:
                state = steps.setdefault(state << 21 | ord(letter), len(steps) + 1)
            ends[state] = (i, heat * score)
        self.steps = np.array(sorted(steps), dtype=np.int64)
        self.after = np.array([steps[k] for k in self.steps.tolist()], dtype=np.int64)
        self.roots = np.zeros(2**21, dtype=np.int32)
        self.roots[self.steps[self.steps < 2**21]] = self.after[self.steps < 2**21]
        self.piece = np.array([ends.get(s, (-1, 0))[0] for s in range(len(steps) + 1)], dtype=np.int32)
        self.weight = np.array([ends.get(s, (-1, 0))[1] for s in range(len(steps) + 1)])

    def arcs(self, letters: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, last letter, piece and log weight of each piece in the text; ``limit`` is where a letter's word ends.

        A letter that is no piece is spelled in bytes. Where those are several, a negative code point stands for them.
        """
        state = self.roots[letters].astype(np.int64)
        odd = np.flatnonzero(self.piece[state] < 0)
        start = np.flatnonzero(state)
        state, found, depth = state[start], [], 0
        while len(start):
            ends = self.piece[state] >= 0
            found.append((start[ends], start[ends] + depth, self.piece[state[ends]], self.weight[state[ends]]))
            depth += 1
            more = start + depth < limit[start]
            start, step = start[more], state[more] << 21 | letters[start[more] + depth]
            at = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            fits = self.steps[at] == step
            start, state = start[fits], self.after[at[fits]]
        spelled = np.where(letters[odd] < 128, self.single[letters[odd] & 127], -letters[odd] - 1).astype(np.int32)
        found.append((odd, odd, spelled, np.full(len(odd), self.weight.min())))
        return tuple(map(np.concatenate, zip(*found)))


def _lattices(trie: _Trie, words: list[str]) -> tuple[np.ndarray, ...]:
    """Sampling tables of distinct words: last node of each word, first arc of each node, and the arcs.

    A node is a letter of a word, and its arcs are the pieces that end there,
    with their running share, piece and source node; -1 is the start of a word.
    """
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    sizes = np.array([len(w) for w in words])
    ends = np.cumsum(sizes)
    first = np.repeat(ends - sizes, sizes)
    start, node, piece, weight = trie.arcs(letters, np.repeat(ends, sizes))
    order = np.argsort(node, kind="stable")
    start, node, piece, weight = start[order], node[order], piece[order], weight[order]
    source = np.where(start == first[start], -1, start - 1)
    place = node - first[node]
    by_place = np.argsort(place.astype(np.int16) if sizes.max() < 2**15 else place, kind="stable")
    cuts = np.searchsorted(place[by_place], np.arange(sizes.max() + 1))
    total, share = np.zeros(len(letters) + 1), np.ones(len(node))  # the last total is that of every start
    for low, high in zip(cuts, cuts[1:]):
        arcs = by_place[low:high]
        here = node[arcs]
        heads = np.flatnonzero(np.concatenate([[True], here[1:] != here[:-1]]))
        many = np.diff(np.append(heads, len(arcs)))
        value = total[source[arcs]] + weight[arcs]
        top = np.maximum.reduceat(value, heads)
        running = np.cumsum(np.exp(value - np.repeat(top, many)))
        before = np.concatenate([[0], running[heads[1:] - 1]])
        whole = running[heads + many - 1] - before
        total[here[heads]] = top + np.log(whole)
        share[arcs] = (running - np.repeat(before, many)) / np.repeat(whole, many)
        share[arcs[heads + many - 1]] = 1
    arcs = np.bincount(node, minlength=len(letters))
    return ends - 1, np.cumsum(arcs) - arcs, share, piece, source


def _drawn(seeds: np.ndarray, step: int) -> np.ndarray:
    """Uniform numbers in [0, 1) that depend on seed and step only."""
    x = seeds + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(12)).astype(np.float64) * 2.0**-52


def encoder(model: str, heat: float) -> Callable[[list[str], np.ndarray], list[np.ndarray]]:
    """A function from texts and their seeds to piece ids."""
    pieces, _, single = vocabulary(model)
    trie = _Trie(pieces, single, heat)

    def encode(texts: list[str], seeds: np.ndarray) -> list[np.ndarray]:
        words = [_UNIT.findall(" " + text) if text else [] for text in texts]
        counts = np.array([len(w) for w in words])
        if not counts.any():
            return [np.empty(0, dtype=np.int32) for _ in texts]
        number = {word: i for i, word in enumerate(set(chain.from_iterable(words)))}
        last, first, share, piece, source = _lattices(trie, list(number))
        node = last[np.fromiter(map(number.__getitem__, chain.from_iterable(words)), np.int64, counts.sum())]
        place = np.arange(len(node)) - np.repeat(np.cumsum(counts) - counts, counts)
        seed = np.repeat(seeds, counts) + place.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
        steps, length, active = [], np.zeros(len(node), np.int64), np.arange(len(node))
        while len(active):
            arc, drawn = first[node], _drawn(seed[active], len(steps))
            later = np.flatnonzero(share[arc] <= drawn)
            while len(later):
                arc[later] += 1
                later = later[share[arc[later]] <= drawn[later]]
            steps.append((active, piece[arc]))
            length[active] += 1
            node = source[arc]
            active, node = active[node >= 0], node[node >= 0]
        # Pieces were drawn from the end of each word.
        end = np.cumsum(length)
        ids = np.empty(int(end[-1]) if len(end) else 0, dtype=np.int32)
        for step, (which, drawn) in enumerate(steps):
            ids[end[which] - 1 - step] = drawn
        cuts = np.concatenate([[0], end])[np.concatenate([[0], np.cumsum(counts)])]
        return [spelled(ids[a:b]) for a, b in zip(cuts, cuts[1:])]

    def spelled(ids: np.ndarray) -> np.ndarray:
        if not len(ids) or ids.min() >= 0:
            return ids
        parts = ([i] if i >= 0 else [single[b] for b in chr(-i - 1).encode()] for i in ids.tolist())
        return np.array([i for part in parts for i in part], dtype=np.int32)

    return encode


def decode(model: str, ids: np.ndarray) -> str:
    """The text that ``ids`` were made from."""
    spelled = vocabulary(model)[1]
    return b"".join([spelled[i] for i in ids.tolist()])[1:].decode()


def _encoded(model: str, heat: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(model, heat)
        for batch in batches:
            start, rows = 0, batch.num_rows
            lengths = np.cumsum([len(t.as_py() or "") for t in batch.column("text")])
            while start < rows:
                done = lengths[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(lengths, done + LETTERS_AT_A_TIME)))
                part = batch.slice(start, end - start)
                start = end
                texts = part.column("text").to_pylist()
                ids = encode([t or "" for t in texts], part.column("seed").to_numpy().view(np.uint64))
                same = [None if t is None else decode(model, i) == t for t, i in zip(texts, ids)]
                lists = pa.array([None if t is None else i for t, i in zip(texts, ids)], pa.list_(pa.int32()))
                counts = pa.array([len(i) for i in ids], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), lists, counts, pa.array(same, pa.bool_())],
                    ["doc_id", "piece_ids", "n_pieces", "lossless"],
                )

    return run


def sampled_pieces(docs: DataFrame, model: str, heat: float = 1.0, seed: int = 0) -> DataFrame:
    """Encode each text of ``docs`` (``doc_id``, ``text``) by a sampled segmentation.

    Returns ``doc_id, piece_ids, n_pieces, lossless``; ``lossless`` says that the
    ids were decoded to the very same text. The draw depends on ``doc_id`` and
    ``seed`` only: a higher ``seed`` gives another epoch's segmentation, a higher
    ``heat`` favours frequent pieces. An empty text has no pieces, a null text
    null ones. Repeated rows get the same pieces. ``model`` is a file that every
    executor can open.
    """
    rows = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("doc_id", F.lit(seed)).alias("seed")
    )
    return rows.mapInArrow(
        _encoded(model, heat), "doc_id long, piece_ids array<int>, n_pieces long, lossless boolean"
    )


def model_file(folder: str | None = None) -> str:
    """The SentencePiece model in a tokenizer folder, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled pieces of every document."""
    return sampled_pieces(read_table(spark, folder, "documents"), model_file())
