"""Sampled segmentations of texts into the pieces of a SentencePiece model, and back.

A text's lattice holds every way to write it as pieces. Each segmentation has a probability: the
normalised product of its pieces' weights, which fall with the piece's rank in the vocabulary. The k
segmentations with the largest Gumbel-perturbed log-probabilities are a sample without replacement.
They are found without listing the lattice, by a best-first search over regions of it: the largest
perturbed value of a region can be drawn before anything in the region is, so the search opens the
region of largest value, draws a segmentation there, and splits off what remains.

Texts are cut into words only where no piece of the model can span the border, so the lattice is a
chain of small ones and a segmentation is one choice for each word. A region fixes the choices of some first words and rules out choices of the next.

Draws are seeded by the row's key: reruns agree. Samples are decoded as soon as they are drawn and
compared with their text.

Defined results: a NULL text gives no samples, an empty one a single empty segmentation; a text with
fewer than k segmentations gives them all, however unlikely; repeated rows get equal samples; an empty table gives an empty result; other columns are ignored. Texts are encoded whole.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections import defaultdict
from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pandas as pd
import sentencepiece
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.tables import load_table

MODEL = "piece_bpe_32k.model"
SAMPLES = 2
# The weight of the piece of rank r is (r + 10) ** -SHARPNESS, about as word frequencies fall.
SHARPNESS = 1.0
# Characters of text whose words share one set of lattices, and of text that is drawn for at once. Both
# bound a worker's memory; the more texts share lattices, the fewer words are weighed again.
BATCH_CHARACTERS = 1_500_000
DRAWN_CHARACTERS = 500_000
# What is left beside some segmentations is the rest to 1; below this, it is added up part by part, as
# the difference would be too rough.
SMALL = 1e-9
# Chances are drawn from as whole numbers of this unit, so that sums of them are exact.
UNITS = 2.0 ** 36
# Stands between words; beyond all characters, which take 21 bits.
BORDER, CHARACTER_BITS = 0x1FFFFF, 21
# Slots for the steps from one beginning of a piece to the next, many more than there are steps.
SLOT_BITS = 20
SPACE = "▁"
# Words with their leading blanks, marks, and line breaks each have a lattice of their own, unless a
# piece joins them.
WORDS = re.compile(rf"{SPACE}*[^\W_]+|{SPACE}*[^\w{SPACE}\s]+|{SPACE}+|[^{SPACE}]")

# Ids of the pieces as the bytes of 32-bit integers, log-probability, log inclusion probability.
Sample = tuple[bytes, float, float]


def uniforms(states: np.ndarray) -> np.ndarray:
    """The next random number from 0 to 1 of each 64-bit state (SplitMix64), which it moves on."""
    states += np.uint64(0x9E3779B97F4A7C15)
    z = (states ^ (states >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((z ^ (z >> np.uint64(31))) >> np.uint64(11)) * 2.0 ** -53


def joined_words(pieces: Iterable[str]) -> re.Pattern[str]:
    """``WORDS``, but without the borders that any of the pieces spans.

    Whether there is a border between two characters depends on these two alone.
    """
    before: defaultdict[str, set[str]] = defaultdict(set)
    for piece in pieces:
        for word in list(WORDS.finditer(piece))[1:]:
            before[piece[word.start()]].add(piece[word.start() - 1])
    if not before:
        return WORDS
    after: defaultdict[str, str] = defaultdict(str)
    for character, others in before.items():
        after["".join(map(re.escape, sorted(others)))] += re.escape(character)
    joints = "|".join(f"(?=[{b}])(?<=[{a}])" for a, b in after.items())
    # Most words are followed by none of these characters, which one look tells.
    return re.compile(f"(?:{WORDS.pattern})(?:(?=[{''.join(after.values())}])(?:{joints})(?:{WORDS.pattern}))*+")


class WordLattices:
    """The lattices of distinct words, side by side.

    Nodes are the places before, between and after a word's characters. Edges are the pieces between
    them, in groups of those that end at the same node. An edge's chance is that of a random
    segmentation, followed backwards from the edge's end, to come through it.
    """

    def __init__(self, words: Sequence[str], model: PieceModel):
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.last = np.cumsum(sizes + 1) - 1
        self.first = self.last - sizes
        characters = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        characters[self.last] = BORDER
        start, end, self.piece = model.edges(characters)
        place = end - np.repeat(self.first, sizes + 1)[end]
        # By place in the word, then node. Small integers are sorted faster.
        order = np.argsort(end, kind="stable")
        small = np.uint16 if sizes.max(initial=0) < 2**16 else np.int64
        order = order[np.argsort(place[order].astype(small), kind="stable")]
        self.start, end, self.piece, place = start[order], end[order], self.piece[order], place[order]
        # Words with more edges than characters have more than one segmentation.
        self.choice = np.bincount(np.repeat(np.arange(len(words)), sizes + 1)[end], minlength=len(words)) > sizes
        log_weight = model.log_weight[np.maximum(self.piece, -1)]

        # Summed weights of all ways up to each node, from the words' beginnings on.
        groups = np.flatnonzero(np.diff(end, prepend=-1))
        log_total = np.zeros(len(characters))
        steps = np.flatnonzero(np.diff(place[groups], prepend=-1, append=-1))
        for a, b in pairwise(steps.tolist()):
            low, high = groups[a], groups[b] if b < len(groups) else len(end)
            log_total[end[groups[a:b]]] = np.logaddexp.reduceat(
                log_total[self.start[low:high]] + log_weight[low:high], groups[a:b] - low)
        self.log_chance = log_total[self.start] + log_weight - log_total[end]

        self.chance = np.exp(self.log_chance)

        # Each node's edges, the likeliest of them, and units of chance before and in them.
        units = np.rint(self.chance * UNITS).astype(np.int64)
        self.reached = np.cumsum(units)
        self.edges_from, self.edges_to, self.top = np.zeros((3, len(characters)), np.int64)
        self.edges_from[end[groups]], self.edges_to[end[groups]] = groups, np.append(groups[1:], len(end))[:len(groups)]
        most = np.maximum.reduceat(self.chance, groups) if len(groups) else self.chance
        top = np.flatnonzero(self.chance == np.repeat(most, np.diff(groups, append=len(end))))
        self.top[end[top]] = top
        before, units = np.append(0, self.reached), np.append(units, 0)
        self.below, self.top_below, self.top_units = before[self.edges_from], before[self.top], units[self.top]
        self.other_units = before[self.edges_to] - self.below - self.top_units

        # The way along the likeliest edges, which most words take.
        every = np.arange(len(words))
        owner, _, edge = self._follow(every, np.zeros(len(words)), every)
        self.usual = edge[::-1][np.argsort(owner[::-1], kind="stable")]
        self.usual_sizes = np.bincount(owner, minlength=len(words))
        self.usual_from = np.cumsum(self.usual_sizes) - self.usual_sizes
        self.usual_log_p = np.bincount(owner, self.log_chance[edge], len(words))
        self.usual_p = np.exp(self.usual_log_p)

    def _follow(self, words: np.ndarray, u: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Edges from the words' ends to their beginnings, as rows of position in ``words``, step and
        edge. ``u`` decides how long the likeliest edges are followed; 0 does so to the end."""
        node, first, at = self.last[words], self.first[words], np.arange(len(words))
        found, step = [np.zeros((3, 0), np.int64)], 0
        while len(node):
            edge = self.top[node]
            chance = self.chance[edge]
            leaves = np.flatnonzero((u >= chance) & (self.other_units[node] > 0))
            u = u / chance
            if len(leaves):
                of, states_of = node[leaves], states[leaves]
                target = self.below[of] + (uniforms(states_of) * self.other_units[of]).astype(np.int64)
                target += np.where(target >= self.top_below[of], self.top_units[of], 0)
                edge[leaves] = np.searchsorted(self.reached, target, "right")
                u[leaves] = uniforms(states_of)
                states[leaves] = states_of
            found.append(np.array([at, np.full(len(at), step), edge]))
            node, step = self.start[edge], step + 1
            left = node > first
            node, first, at, u, states = node[left], first[left], at[left], u[left], states[left]
        return np.concatenate(found, axis=1)

    def draw(self, words: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A random segmentation of each word, given a random state for each: edges, each word's
        cut behind its own, and log-probabilities."""
        u = uniforms(states)
        unusual = np.flatnonzero(u >= self.usual_p[words])
        owner, step, edge = self._follow(words[unusual], u[unusual], states[unusual])
        sizes, log_p = self.usual_sizes[words], self.usual_log_p[words]
        sizes[unusual] = np.bincount(owner, minlength=len(unusual))
        log_p[unusual] = np.bincount(owner, self.log_chance[edge], len(unusual))
        cuts = np.cumsum(sizes)
        places = np.repeat(self.usual_from[words] - cuts + sizes, sizes) + np.arange(sizes.sum())
        edges = self.usual.take(places, mode="clip")
        edges[(cuts - 1)[unusual][owner] - step] = edge
        return edges, cuts, log_p

    def draw_other(self, word: int, random: np.random.Generator,
                   ruled_out: Sequence[tuple[np.ndarray, float]]) -> tuple[np.ndarray, float]:
        """Like ``draw`` for one word, but none of the segmentations that are ruled out (given with
        their log-probabilities)."""
        node, log_p, edges, near = self.last[word], 0.0, [], ruled_out
        rests = self.rests(word, [path for path, _ in ruled_out]) if 1 - sum(math.exp(p) for _, p in ruled_out) < SMALL else None
        while node > self.first[word]:
            low = self.edges_from[node]
            chances = self.chance[low:self.edges_to[node]].copy()
            # Take off what is ruled out behind each edge.
            if rests is None:
                for other, log_other in near:
                    chances[other[-1 - len(edges)] - low] -= math.exp(min(0.0, log_other - log_p))
                chances[chances < 1e-12] = 0.0
            elif near:
                logs = self.log_chance[low:self.edges_to[node]].copy()
                for edge in {int(path[-1 - len(edges)]) for path, _ in near}:
                    logs[edge - low] += rests[self._behind(near, edge, len(edges))]
                chances = np.exp(logs - logs.max())
            sums = np.cumsum(chances)
            edge = low + min(int(np.searchsorted(sums, random.random() * sums[-1], "right")), len(sums) - 1)
            near = [x for x in near if x[0][-1 - len(edges)] == edge]
            edges.append(edge)
            log_p += self.log_chance[edge]
            node = self.start[edge]
        return np.array(edges[::-1]), float(log_p)

    @staticmethod
    def _behind(near: Sequence[tuple[np.ndarray, float]], edge: int, depth: int) -> tuple[int, bytes]:
        """Names what lies behind an edge that paths take at a depth from their end."""
        path = next(path for path, _ in near if path[-1 - depth] == edge)
        return depth + 1, path[-1 - depth:].tobytes()

    def rests(self, word: int, paths: Sequence[np.ndarray]) -> dict[tuple[int, bytes], float]:
        """Log-probability of all segmentations but ``paths`` behind each place where these lead, from
        the word's end on; ``(0, b"")`` is the end itself."""
        rests: dict[tuple[int, bytes], float] = {}
        for depth in range(max(map(len, paths)), -1, -1):
            groups = {path[len(path) - depth:].tobytes(): path for path in paths if len(path) >= depth}
            for key, path in groups.items():
                if len(path) == depth:
                    rests[depth, key] = -math.inf
                    continue
                node = self.start[path[-depth]] if depth else self.last[word]
                low = self.edges_from[node]
                logs = self.log_chance[low:self.edges_to[node]].copy()
                for other in paths:
                    if len(other) > depth and other[len(other) - depth:].tobytes() == key:
                        edge = other[-1 - depth]
                        logs[edge - low] = self.log_chance[edge] + rests[depth + 1, other[-1 - depth:].tobytes()]
                rests[depth, key] = float(np.logaddexp.reduce(logs))
        return rests


class PieceModel:
    """The pieces of a SentencePiece model, their weights, and sampling by them."""

    def __init__(self, model: bytes, sharpness: float = SHARPNESS):
        self.processor = p = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = p.get_piece_size()
        texts = [p.id_to_piece(i) for i in range(size)]
        # The last weight is that of characters without a piece, which are written in bytes.
        self.log_weight = -sharpness * np.log(np.arange(size + 1) + 10.0)
        self.bytes = np.array([p.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.pieces = {t: i for i, t in enumerate(texts)
                       if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i))}
        self.words = joined_words(self.pieces)
        self.written = np.array([bytes([int(t[3:5], 16)]) if p.is_byte(i) else b"" if p.is_control(i)
                                 else t.replace(SPACE, " ").encode() for i, t in enumerate(texts)], object)
        # Beginnings of pieces are numbered; a beginning and the next character lead to another.
        begun = {"": 0}
        for text in self.pieces:
            for n in range(1, len(text) + 1):
                begun.setdefault(text[:n], len(begun))
        steps = sorted((begun[t[:-1]] << CHARACTER_BITS | ord(t[-1]), n) for t, n in begun.items() if t)
        self.step_keys, self.step_to = np.array(steps, np.int64).T.copy()
        # The step of a key stands in its slot; only keys of crowded slots have to be searched for.
        slots = self._slots(self.step_keys)
        self.slot_step = np.zeros(1 << SLOT_BITS, np.int32)
        self.slot_step[slots] = np.arange(len(slots))
        self.crowded = np.bincount(slots, minlength=1 << SLOT_BITS) > 1
        self.piece_at = np.array([self.pieces.get(t, -1) for t in begun])

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def edges(self, characters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces in a row of characters as start, end and id. A character without a piece has
        -1 - its code for an id."""
        at = np.flatnonzero(characters != BORDER)
        begun, size, single = np.zeros(len(at), np.int64), 0, characters == BORDER
        found = []
        while len(at):
            keys = begun << CHARACTER_BITS | characters[at + size]
            slots = self._slots(keys)
            step = self.slot_step[slots]
            searched = np.flatnonzero(self.crowded[slots])
            step[searched] = np.minimum(np.searchsorted(self.step_keys, keys[searched]), len(self.step_keys) - 1)
            goes_on = self.step_keys[step] == keys
            at, begun, size = at[goes_on], self.step_to[step[goes_on]], size + 1
            piece = self.piece_at[begun]
            whole = piece >= 0
            found.append((at[whole], at[whole] + size, piece[whole]))
            if size == 1:
                single[at[whole]] = True
        spelled = np.flatnonzero(~single)
        found.append((spelled, spelled + 1, -1 - characters[spelled]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def ids(self, pieces: np.ndarray, cuts: np.ndarray) -> list[bytes]:
        """Ids as 32-bit integers, characters without a piece spelled in bytes, cut into parts."""
        spelled = pieces < 0
        codes = -1 - pieces[spelled]
        written = codes.astype("<u4").tobytes().decode("utf-32-le").encode()
        sizes = np.ones(len(pieces), np.int64)
        sizes[spelled] += np.searchsorted([0x80, 0x800, 0x10000], codes, "right")
        ids = np.repeat(pieces, sizes).astype("<i4")
        ids[np.repeat(spelled, sizes)] = self.bytes[np.frombuffer(written, np.uint8)]
        places = np.append(0, np.cumsum(sizes))[np.append(0, cuts)]
        return [ids[a:b].tobytes() for a, b in pairwise(places.tolist())]

    def sample_all(self, texts: Sequence[str], k: int, seeds: Sequence[int]) -> list[list[Sample]]:
        """Up to k distinct segmentations of each text."""
        numbers: defaultdict[str, int] = defaultdict(count().__next__)
        words = (self.words.findall(self.processor.normalize(t)) for t in texts)
        split = [np.fromiter(map(numbers.__getitem__, w), np.int32, len(w)) for w in words]
        lattices = WordLattices(list(numbers), self)
        return [samples for part in _batches(pd.Series(texts), DRAWN_CHARACTERS)
                for samples in self._sample_part(lattices, split[part], k, seeds[part])]

    def _sample_part(self, lattices: WordLattices, split: Sequence[np.ndarray], k: int,
                     seeds: Sequence[int]) -> list[list[Sample]]:
        """Like ``sample_all``, for texts given as numbers of words in the lattices."""
        found: list[list[tuple[np.ndarray, float, float]]] = [[] for _ in split]
        # All searches advance together, so that each step draws for all texts at once.
        searches = [self._search(lattices, words, k, seed, samples)
                    for words, seed, samples in zip(split, seeds, found, strict=True)]
        answers = [None] * len(split)
        while asked := [(search, request) for search, answer in zip(searches, answers, strict=True)
                        if (request := _answered(search, answer))]:
            searches = [search for search, _ in asked]
            sizes = np.array([len(words) for _, (words, _) in asked])
            ends = np.cumsum(sizes)
            number = np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)
            states = np.repeat(np.array([state for _, (_, state) in asked], np.uint64), sizes)
            states ^= number.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
            edges, cuts, log_p = lattices.draw(np.concatenate([words for _, (words, _) in asked]), states)
            behind = np.append(0, cuts)
            answers = [(edges[behind[a]:behind[b]], cuts[a:b] - behind[a], log_p[a:b])
                       for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
        edges = [sample[0] for samples in found for sample in samples]
        ids = iter(self.ids(lattices.piece[np.concatenate([lattices.usual[:0], *edges])],
                            np.cumsum([len(e) for e in edges], dtype=np.int64)))
        return [[(next(ids), log_p, inclusion) for _, log_p, inclusion in samples] for samples in found]

    def sample(self, text: str, k: int, seed: int) -> list[Sample]:
        """Up to k distinct segmentations of one text."""
        return self.sample_all([text], k, [seed])[0]

    def _search(self, lattices: WordLattices, words: np.ndarray, k: int, seed: int,
                samples: list[tuple[np.ndarray, float, float]]) -> Generator[tuple[np.ndarray, int], tuple[np.ndarray, ...], None]:
        """Fill ``samples`` (with edges for ids) for one text. Asks for random segmentations of some
        words, with a seed."""
        if not len(words):
            samples.append((words, 0.0, 0.0))
            return
        random = np.random.Generator(np.random.SFC64(seed))
        # Regions by falling perturbed value: the choices before word ``at`` are fixed, and those
        # ruled out at that word. Choices are edges, with each word's cut behind its own.
        none = np.array([], np.int64)
        regions = [(math.log(-math.log(1 - random.random())), 0, none, none, np.array([]), 0, [])]
        found, made = [], 0
        while regions and len(found) < k:
            value, _, edges, cuts, log_p, at, ruled_out = heapq.heappop(regions)
            edges, cuts, log_p = edges[:cuts[at - 1] if at else 0], cuts[:at], log_p[:at]
            if ruled_out:
                other, log_other = lattices.draw_other(words[at], random, ruled_out)
                edges, log_p = np.concatenate([edges, other]), np.append(log_p, log_other)
                cuts = np.append(cuts, len(edges))
            more, more_cuts, more_log_p = yield words[len(cuts):], int(random.integers(2**63))
            cuts = np.concatenate([cuts, len(edges) + more_cuts])
            edges, log_p = np.concatenate([edges, more]), np.concatenate([log_p, more_log_p])
            found.append((edges, float(log_p.sum())))
            if len(found) == k:
                # Only the largest value of all that remains is needed.
                rest = 1 - sum(math.exp(p) for _, p in ruled_out) - math.exp(log_p[at:].sum())
                if rest > SMALL:
                    mass = log_p[:at].sum() + math.log(rest)
                    value = math.log(math.exp(mass + value) - math.log(1 - random.random())) - mass
                    heapq.heappush(regions, (value, made + 1, edges, cuts, log_p, at, ruled_out))
                    break
            # What remains of the region: another choice at some word, the same ones before it.
            remaining = -np.expm1(log_p[at:])
            remaining[0] -= sum(math.exp(p) for _, p in ruled_out)
            log_rest = np.log(np.maximum(remaining, SMALL))
            log_rest[~lattices.choice[words[at:]]] = -np.inf
            for i in np.flatnonzero((remaining < SMALL) & lattices.choice[words[at:]]).tolist():
                own = edges[cuts[at + i - 1] if at + i else 0:cuts[at + i]]
                log_rest[i] = lattices.rests(words[at + i], [own, *(path for path, _ in ruled_out if i == 0)])[0, b""]
            open_words = np.flatnonzero(log_rest > -np.inf)
            mass = np.concatenate([[0.0], np.cumsum(log_p)])[at + open_words] + log_rest[open_words]
            # Gumbel maxima of those parts, none above the region's own.
            values = mass - np.log(np.exp(mass + value) - np.log(1 - random.random(len(mass))))
            for i in np.argsort(-values)[:k + 1 - len(found)].tolist():
                word, made = at + int(open_words[i]), made + 1
                own = edges[cuts[word - 1] if word else 0:cuts[word]], float(log_p[word])
                heapq.heappush(regions, (-float(values[i]), made, edges, cuts, log_p, word,
                                         [*(ruled_out if word == at else []), own]))
        # A segmentation is included if its value exceeds the best one left out.
        above = [min(log_p + regions[0][0], 30.0) if regions else math.inf for *_, log_p in found]
        samples += [(edges, log_p, d if d < -30 else math.log(-math.expm1(-math.exp(d))) if d < math.inf else 0.0)
                    for (edges, log_p), d in zip(found, above, strict=True)]

    def decode(self, ids: Sequence[int] | np.ndarray) -> str:
        """The text of a segmentation."""
        text = b"".join(self.written[np.asarray(ids, np.int64)].tolist()).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def _answered(search: Generator, answer: tuple[np.ndarray, ...] | None) -> tuple[np.ndarray, int] | None:
    """A search's next request after an answer to its last; None if it has ended."""
    try:
        return search.send(answer)
    except StopIteration:
        return None


_models: dict[int, PieceModel] = {}


def _shared_model(spark: SparkSession, model_path: str) -> Callable[[], PieceModel]:
    """Send the model file to the workers once; each reads it at first use."""
    with open(model_path, "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())
    token = xxhash.xxh64_intdigest(shared.value)

    def model() -> PieceModel:
        if token not in _models:
            _models[token] = PieceModel(shared.value)
        return _models[token]

    return model


def _batches(texts: pd.Series, characters: int) -> Iterator[slice]:
    """Cut the rows into runs of about so many characters, or one longer text."""
    batch = (texts.str.len().cumsum() // characters).to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(batch)) + 1).tolist(), len(texts)]
    return (slice(a, b) for a, b in pairwise(cuts))


def sample_segmentations(docs: DataFrame, model_path: str, k: int = SAMPLES, seed: int = 0,
                         id_col: str = "doc_id", text_col: str = "text", check: bool = False) -> DataFrame:
    """Per document and sample: the id, ``sample`` (from 1), ``ids`` of the pieces, ``n_pieces``,
    ``log_p`` and ``log_inclusion``.

    With ``check``, each sample is decoded: ``decoded_hash`` is the xxhash64 of the decoded text, and
    ``exact`` tells whether it is the document's.
    """
    model = _shared_model(docs.sparkSession, model_path)
    names = ["key", "sample", "ids", "n_pieces", "log_p", "log_inclusion", *(["decoded_hash", "exact"] if check else [])]

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame = frame[frame["text"].notna()]
            for part in (frame[rows] for rows in _batches(frame["text"], BATCH_CHARACTERS)):
                seeds = [xxhash.xxh64_intdigest(str(key), seed) for key in part["key"]]
                rows = []
                for key, text, samples in zip(part["key"], part["text"], model().sample_all(part["text"], k, seeds), strict=True):
                    for n, (ids, log_p, inclusion) in enumerate(samples, 1):
                        pieces = np.frombuffer(ids, "<i4")
                        row = key, n, pieces, len(pieces), log_p, inclusion
                        if check:
                            decoded = model().decode(pieces)
                            row += spark_hash(decoded), decoded == text
                        rows.append(row)
                yield pd.DataFrame(rows, columns=names)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).mapInPandas(
        encode, f"key {kind}, sample int, ids array<int>, n_pieces int, log_p double, log_inclusion double"
                + (", decoded_hash long, exact boolean" if check else "")).withColumnRenamed("key", id_col)


def spark_hash(text: str) -> int:
    """What Spark's ``xxhash64`` gives for a text."""
    return int.from_bytes(xxhash.xxh64_digest(text.encode("utf-8", "surrogatepass"), 42), "big", signed=True)


def decode_segmentations(samples: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that the pieces spell."""
    model = _shared_model(samples.sparkSession, model_path)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: None if x is None else model().decode(x))

    return samples.withColumn("decoded", decode(ids_col))


def run_piece_sampling(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sample segmentations of every document with the model in the folder ``TOKENIZER_DIR``, and
    check that they decode to its text."""
    return sample_segmentations(load_table(spark, input_dir, "documents"),
                                os.path.join(os.environ["TOKENIZER_DIR"], MODEL), check=True)
