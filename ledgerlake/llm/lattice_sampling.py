"""SentencePiece encoding with several sampled segmentations per text, and decoding.

All ways to cut a text into pieces form a lattice, and the product of the pieces'
probabilities makes them a distribution.  The operator draws k different
segmentations without replacement by the Gumbel top-k rule: every segmentation has
a perturbed log probability, and the k largest are found by A* search (Maddison et
al., 2014; Kool et al., 2019).  The search holds regions of the lattice, each with
the largest perturbed value inside it; it takes the best region, draws its
segmentation, and splits the rest of the region along it.

No piece has a space after another character, so a text falls into units that are
cut independently.  Arrays over all units of some texts do the work.  Random
numbers are hashes of the row's key and the place in the text, so a row gets the same
samples wherever and however often it runs.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.text import column

UNIT_CHARS = 64  # longer runs without a space are cut, and no piece lies across a cut
CHUNK_CHARS = 500_000  # characters whose lattices are held at once
_UNIT = re.compile(r" +[^ ]*")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BUCKET_BITS = 18


class Pieces:
    """A SentencePiece vocabulary with a log probability for each piece.

    Unigram models store these.  BPE models store the rank of each merge instead; a
    piece's frequency is then taken to fall with its rank, as Zipf's law has it.
    """

    def __init__(self, model: bytes) -> None:
        model_ = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = model_.vocab_size()
        self.bytes_of = [b""] * n
        self.byte_ids = np.zeros(256, np.int64)
        found = {}
        scores = np.array([model_.get_score(i) for i in range(n)])
        ranks = bool(np.all(scores == np.round(scores)))
        for i in range(n):
            piece = model_.id_to_piece(i)
            if model_.is_byte(i):
                value = int(piece[1:-1], 16)
                self.byte_ids[value], self.bytes_of[i] = i, bytes([value])
            elif not (model_.is_control(i) or model_.is_unknown(i) or model_.is_unused(i)):
                text = piece.replace("▁", " ")
                self.bytes_of[i] = text.encode()
                found[text] = i, -math.log(2 + min(-scores[i], n)) if ranks else scores[i]
        self.unknown = -math.log(2 + n) if ranks else scores.min() - 10  # of each byte of a character without a piece
        prefixes = {text[:k] for text in found for k in range(1, len(text))} - found.keys()
        entries = {self._hash(text): found.get(text, (-1, 0.0)) for text in [*found, *prefixes]}
        entries.setdefault(2**64 - 1, (-1, 0.0))  # a last key, which no search goes beyond
        keys = sorted(entries)
        self.keys = np.array(keys, np.uint64)
        self.ids = np.array([entries[k][0] for k in keys], np.int32)
        self.logs = np.array([entries[k][1] for k in keys])
        self.buckets = np.searchsorted(self.keys, np.arange(1 << _BUCKET_BITS, dtype=np.uint64) << np.uint64(64 - _BUCKET_BITS))
        self.longest = max(map(len, found))

    @staticmethod
    def _hash(text: str) -> int:
        value = 0
        for char in text:
            value = ((value + ord(char) + 1) * int(_BASE)) % (1 << 64)
            value ^= value >> 31
        return value

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Where each hash is among the keys, or would be."""
        place = self.buckets[hashes >> np.uint64(64 - _BUCKET_BITS)]
        behind = np.flatnonzero(self.keys[place] < hashes)
        while len(behind):
            place[behind] += 1
            behind = behind[self.keys[place[behind]] < hashes[behind]]
        return place

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded."""
        return b"".join(self.bytes_of[i] for i in ids).decode("utf-8", "replace")[1:]


class Lattice:
    """The cuts of many units.  Nodes are places between characters; edges are pieces, sorted by their end."""

    def __init__(self, units: list[str], pieces: Pieces) -> None:
        chars = np.frombuffer("".join(units).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        unit = np.repeat(np.arange(len(units), dtype=np.int32), lengths)
        ends = np.cumsum(lengths, dtype=np.int32)[unit]
        starts, tails, ids, logs = [], [], [], []
        at, value, single = np.arange(len(chars), dtype=np.int32), np.zeros(len(chars), np.uint64), np.zeros(len(chars), bool)
        for size in range(1, pieces.longest + 1):
            fits = at + size <= ends[at]
            at, value = at[fits], value[fits]
            value = (value + chars[at + size - 1] + np.uint64(1)) * _BASE
            value ^= value >> np.uint64(31)
            place = pieces.places(value)
            known = pieces.keys[place] == value
            at, value, place = at[known], value[known], place[known]
            piece = pieces.ids[place]
            whole = np.flatnonzero(piece >= 0)
            start = at[whole]
            if size == 1:
                single[start] = True
            starts.append(start), tails.append(start + size), ids.append(piece[whole]), logs.append(pieces.logs[place[whole]])
            if not len(at):
                break
        odd = np.flatnonzero(~single).astype(np.int32)  # characters without a piece of their own: spelled in bytes
        width = 1 + (chars[odd] > 0x7F).astype(np.int64) + (chars[odd] > 0x7FF) + (chars[odd] > 0xFFFF)
        starts.append(odd), tails.append(odd + 1), ids.append(-1 - chars[odd].astype(np.int32)), logs.append(width * pieces.unknown)

        start, tail = np.concatenate(starts), np.concatenate(tails)
        order = np.argsort(tail, kind="stable")
        owner = unit[start[order]]
        # A unit of n characters has n + 1 nodes.
        self.start, self.end = start[order] + owner, tail[order] + owner
        self.ids, log = np.concatenate(ids)[order], np.concatenate(logs)[order]
        self.unit_start = np.cumsum(lengths + 1) - lengths - 1
        self.unit_end = self.unit_start + lengths
        nodes = len(chars) + len(units)
        self.first = np.r_[0, np.cumsum(np.bincount(self.end, minlength=nodes))].astype(np.int32)
        reach = np.full(nodes, -np.inf)
        reach[self.unit_start] = 0
        depth = (self.end - self.unit_start[owner]).astype(np.uint8)  # at most UNIT_CHARS; small numbers sort fast
        by_depth = np.argsort(depth, kind="stable")
        for edges in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
            if len(edges):
                heads = np.flatnonzero(np.r_[True, self.end[edges[1:]] != self.end[edges[:-1]]])
                reach[self.end[edges[heads]]] = np.logaddexp.reduceat(reach[self.start[edges]] + log[edges], heads)
        #: Chance of each edge among those with its end, and the same summed up from the first of them.
        self.log = reach[self.start] + log - reach[self.end]
        self.chance = np.exp(self.log)
        running = np.cumsum(self.chance)
        self.upto = running - (running - self.chance)[self.first[self.end]]

    def others(self, edges: np.ndarray) -> np.ndarray:
        """Log of the chance of the other edges with the end of each edge; minus infinity where there are none."""
        end = self.end[edges]
        alone = self.first[end + 1] - self.first[end] == 1
        with np.errstate(divide="ignore"):
            return np.log(np.where(alone, 0, np.maximum(0, 1 - self.chance[edges])))

    def walk(self, nodes: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Random ways back from ``nodes`` to their units' starts: the index of the node that each edge serves, and the edges.

        They are sorted by that index, and then from the end of the unit to its start.
        """
        live, walkers, edges, step = np.arange(len(nodes)), [], [], 0
        live = live[self.first[nodes] < self.first[nodes + 1]]
        here = nodes[live]
        while len(live):
            chance = uniform(seeds[live], step)
            edge, last = self.first[here], self.first[here + 1] - 1
            behind = np.flatnonzero((self.upto[edge] < chance) & (edge < last))
            while len(behind):
                edge[behind] += 1
                behind = behind[(self.upto[edge[behind]] < chance[behind]) & (edge[behind] < last[behind])]
            walkers.append(live), edges.append(edge)
            here = self.start[edge]
            more = self.first[here] < self.first[here + 1]
            live, here, step = live[more], here[more], step + 1
        if not walkers:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        walker, edge = np.concatenate(walkers), np.concatenate(edges)
        order = np.argsort(walker, kind="stable")
        return walker[order], edge[order]


def uniform(seeds: np.ndarray, step: int) -> np.ndarray:
    """A number between 0 and 1 for each seed and step."""
    x = (seeds + np.uint64(step + 1)) * _BASE
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(np.float64) / (1 << 53) + 2.0**-54


def _gumbel(mass: np.ndarray, seed: int, step: int) -> np.ndarray:
    """The largest perturbed value in regions of the given log mass."""
    chance = uniform(np.uint64(seed) + np.arange(len(mass), dtype=np.uint64) * np.uint64(1 << 20), step)
    return mass - np.log(-np.log(chance))


def _below(value: float, limit: float) -> float:
    """A region's perturbed value, given that it lies below a limit; larger ones stay larger."""
    return -float(np.logaddexp(-limit, -value))


def search(lattice: Lattice, ends: np.ndarray, k: int, seed: int):
    """Find up to ``k`` distinct ways to cut one text, whose units end at ``ends``.

    A generator: it yields nodes and seeds for which it needs random ways, as
    :meth:`Lattice.walk` takes them, so that the searches of many texts share each walk.
    It returns a list of ``walker, edge, log probability, perturbed value, inclusion``.
    The inclusion score is the chance that a segmentation is among the k largest, given
    the best value that was left out.
    """
    walker, edge = yield ends, _seeds(seed, len(ends))
    best = float(_gumbel(np.zeros(1), seed, 1)[0])
    found, regions = [], []  # a region: best value, path, step of the split, edges excluded there
    split, excluded = -1, set()
    while True:
        logs = np.cumsum(lattice.log[edge]) if len(edge) else np.zeros(1)
        found.append((walker, edge, float(logs[-1]), best))
        if len(edge):
            before = logs - lattice.log[edge]
            mass = before + lattice.others(edge)
            if split >= 0:
                excluded = excluded | {int(edge[split])}
                rest = _left(lattice, edge[split], excluded)
                mass[:split] = -np.inf
                mass[split] = before[split] + (math.log(rest) if rest > 0 else -math.inf)
            values = _gumbel(mass, seed, 2 * len(found))
            # Only the best regions of a path can ever be taken.
            top = np.argpartition(-values, k)[: k + 1] if len(values) > k + 1 else range(len(values))
            for step in top:
                if mass[step] > -np.inf:
                    regions.append((_below(values[step], best), (walker, edge), int(step), excluded if step == split else {int(edge[step])}))
        if not regions or len(found) == k:
            break
        region = max(regions, key=lambda r: r[0])
        regions = [r for r in regions if r is not region]
        best, (walker, edge), split, excluded = region
        # The path up to the split, another edge there, and a new random way through the rest.
        new = _another(lattice, edge[split], excluded, seed + len(found))
        unit = walker[split]
        nodes = np.r_[lattice.start[new], ends[unit + 1 :]]
        later, edges = yield nodes, _seeds(seed + 7919 * len(found), len(nodes))
        walker, edge = np.r_[walker[:split], unit, later + unit], np.r_[edge[:split], new, edges]
    out = max((r[0] for r in regions), default=-math.inf)
    score = lambda log: 1.0 if out == -math.inf else -math.expm1(-math.exp(min(700.0, log - out)))
    return [(w, e, log, value, score(log)) for w, e, log, value in found]


def _seeds(seed: int, n: int) -> np.ndarray:
    return np.uint64(seed) + np.arange(1, n + 1, dtype=np.uint64) * np.uint64(1 << 20)


def _left(lattice: Lattice, edge: int, excluded: set[int]) -> float:
    node = lattice.end[edge]
    return float(sum(lattice.chance[e] for e in range(lattice.first[node], lattice.first[node + 1]) if e not in excluded))


def _another(lattice: Lattice, edge: int, excluded: set[int], seed: int) -> int:
    """A random edge with the end of ``edge``, none of those excluded."""
    node = lattice.end[edge]
    choices = [e for e in range(lattice.first[node], lattice.first[node + 1]) if e not in excluded]
    weights = np.cumsum(lattice.chance[choices])
    chance = float(uniform(np.array([seed], np.uint64), 0)[0])
    return choices[min(int(np.searchsorted(weights, chance * weights[-1])), len(choices) - 1)]


def _tokens(lattice: Lattice, pieces: Pieces, walker: np.ndarray, edge: np.ndarray) -> np.ndarray:
    """Piece ids in the order of the text."""
    # Each unit's edges run from its end to its start: number them backwards within the unit.
    size = np.bincount(walker, minlength=walker[-1] + 1 if len(walker) else 0)
    last = np.cumsum(size)[walker] - 1
    ids = lattice.ids[edge[last - (np.arange(len(edge)) - (last - size[walker] + 1))]]
    if not (ids < 0).any():
        return ids.astype(np.int32)
    spelled = {i: pieces.byte_ids[list(chr(-1 - i).encode("utf-8", "replace"))] for i in np.unique(ids[ids < 0])}
    count = np.ones(len(ids), np.int64)
    for i, own in spelled.items():
        count[ids == i] = len(own)
    out, first = np.repeat(ids, count), np.cumsum(count) - count
    for i, own in spelled.items():
        for k, byte in enumerate(own):
            out[first[ids == i] + k] = byte
    return out.astype(np.int32)


def units_of(text: str) -> list[str]:
    """The parts of a text that are cut into pieces independently; the text gets a space in front, as in training."""
    found = _UNIT.findall(" " + text) if text else []
    if max(map(len, found), default=0) > UNIT_CHARS:
        found = [unit[i : i + UNIT_CHARS] for unit in found for i in range(0, len(unit), UNIT_CHARS)]
    return found


class _Index(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


@functools.lru_cache(maxsize=1)
def _pieces(model: bytes) -> Pieces:
    """The vocabulary, built once in each Python worker."""
    return Pieces(model)


def sample_texts(texts: list[str], seeds: list[int], pieces: Pieces, k: int) -> list[list[tuple[np.ndarray, float, float, float]]]:
    """For each text, up to ``k`` samples as ``ids, log probability, perturbed value, inclusion``."""
    index = _Index()
    units = [np.array([index[u] for u in units_of(text)], np.int64) for text in texts]
    lattice = Lattice(list(index), pieces)
    searches = [search(lattice, lattice.unit_end[u], k, seed) for u, seed in zip(units, seeds)]
    asked, found = {i: next(one) for i, one in enumerate(searches)}, {}
    while asked:
        nodes, own = (np.concatenate(part) for part in zip(*asked.values()))
        walker, edge = lattice.walk(nodes, own)
        bounds = np.cumsum([0, *(len(n) for n, _ in asked.values())])
        cuts = np.searchsorted(walker, bounds)
        for at, i in enumerate(list(asked)):
            way = slice(cuts[at], cuts[at + 1])
            try:
                asked[i] = searches[i].send((walker[way] - bounds[at], edge[way]))
            except StopIteration as end:
                found[i] = end.value
                del asked[i]
    return [[(_tokens(lattice, pieces, w, e), log, value, score) for w, e, log, value, score in found[i]] for i in range(len(texts))]


def sample_encodings(docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text", k: int = 2,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Up to ``k`` different encodings of every text: ``id, sample, ids, log_prob, perturbed, inclusion``.

    ``model`` is the path of a SentencePiece model with byte fallback.  ``sample``
    counts from 0 by falling perturbed value.  Decoding any of them gives the text back
    exactly.  Texts with fewer than ``k`` segmentations have fewer rows; null and
    empty texts have one, without ids.  A row's samples depend on its id and text only,
    so repeated rows get equal ones; ids may be null.  The columns named in ``keep``
    come along, behind the others.
    """
    with open(model, "rb") as file:
        proto = file.read()
    # Ids travel as text: beside a null, pandas would round large numbers.
    rows = docs.select(column(docs, doc_id).cast("long").cast("string").alias("id"), F.coalesce(column(docs, text), F.lit("")).alias("text"),
                       *[column(docs, c) for c in keep])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = _pieces(proto)
        for batch in batches:
            size = batch["text"].str.len().cumsum() // CHUNK_CHARS
            for _, chunk in batch.groupby(size):
                ids, texts = chunk["id"].tolist(), chunk["text"].tolist()
                seeds = [xxhash.xxh3_64_intdigest(f"{key}") >> 2 for key in ids]
                found = sample_texts(texts, seeds, pieces, k)
                kept = chunk[list(keep)].itertuples(index=False, name=None) if keep else [()] * len(chunk)
                rows = [(key, n, *sample, *more) for key, samples, more in zip(ids, found, kept) for n, sample in enumerate(samples)]
                yield pd.DataFrame(rows, columns=["id", "sample", "ids", "log_prob", "perturbed", "inclusion", *keep])

    schema = T.StructType.fromDDL("id string, sample int, ids array<int>, log_prob double, perturbed double, inclusion double")
    found = rows.mapInPandas(encode, T.StructType(schema.fields + [rows.schema[c] for c in keep]))
    return found.select(F.col("id").cast("long").alias(doc_id), *found.columns[1:])


def decode_encodings(encoded: DataFrame, model: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``encoded`` with the column ``text``, decoded from the piece ids in ``ids``; null where they are null."""
    with open(model, "rb") as file:
        proto = file.read()

    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        pieces = _pieces(proto)
        return pd.Series([None if one is None else pieces.decode(one.tolist()) for one in column], dtype=object)

    return encoded.withColumn(text, decode(column(encoded, ids)))
