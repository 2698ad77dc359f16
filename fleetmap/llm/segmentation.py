"""N-best segmentation of texts into SentencePiece pieces, and decoding.

A text is a path through the lattice of all pieces that match it, and its score
is the sum of their log-probabilities. No piece continues past the start of the
next word, so each word has a lattice of its own, and the best segmentation of a
text joins those of its words.

The forward Viterbi pass over a word gives the exact score of the best way to
each position. These scores are a perfect heuristic for an A* search from the end
of the word back to its start, which then meets complete paths in the order of
their scores and opens hardly any others. The pass also keeps the runner-up's
score: the N best segmentations of a text can only differ from the best in
the words whose runner-up comes closest, and only those are searched.
"""

from __future__ import annotations

import heapq
import math
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmap.llm.token_counts import load_model, ship_model

N_BEST = 4
BLOCK_TEXTS = 1000
LATTICE_WORDS = 10_000
KEPT_WORDS = 300_000
SPACE = "▁"
_LOW = -math.inf

_EDIT = pa.struct([("start", pa.int32()), ("size", pa.int32()), ("ids", pa.list_(pa.int32()))])
_OTHER = pa.struct([("score", pa.float64()), ("edits", pa.list_(_EDIT))])


class Lattice:
    """The pieces of a model with their log-probabilities.

    A unigram model states them. A BPE model only ranks its pieces by the order
    of their merges; Zipf's law then gives the log-probability of a rank.
    """

    def __init__(self, model):
        size = model.get_piece_size()
        self.bytes: list[bytes] = [b""] * size
        byte_ids = [0] * 256
        scores: dict[int, float] = {}
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
                self.bytes[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                scores[i] = model.get_score(i)
                self.bytes[i] = piece.replace(SPACE, " ").encode()
        ranked = all(s == int(s) for s in scores.values())
        total = math.log(math.log(size + 1))
        self.pieces: dict[str, tuple[int, float] | None] = {}
        names = {i: model.id_to_piece(i) for i in scores}
        for piece in names.values():
            for end in range(1, len(piece)):
                self.pieces.setdefault(piece[:end], None)
        for i, piece in names.items():
            self.pieces[piece] = (i, -math.log(2 - scores[i]) - total if ranked else scores[i])
        self.unknown = min(s for _, s in filter(None, self.pieces.values())) - 10
        self.byte_ids = byte_ids
        self._number_prefixes()
        text = "\n".join(names.values())
        if re.search(f"[^{SPACE}\n]{SPACE}", text):
            raise ValueError("pieces of this model continue into the next word")
        # A newline without a piece of its own ends a word too.
        self.words = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+" if not any("\n" in x for x in names.values())
                                else f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def _number_prefixes(self) -> None:
        """The pieces as a tree in arrays: the sorted keys (node, next character)
        lead to nodes, each with the score and id of its piece, if it is one."""
        nodes = {"": 0} | {prefix: i + 1 for i, prefix in enumerate(self.pieces)}
        keys = np.array([(nodes[p[:-1]] << 21) + ord(p[-1]) for p in self.pieces])
        order = np.argsort(keys)
        self.keys, self.child = keys[order], order + 1
        found = [(0, _LOW), *((x or (0, _LOW)) for x in self.pieces.values())]
        self.node_id, self.node_score = np.array([i for i, _ in found]), np.array([s for _, s in found])

    def best_of_all(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For many words at once, what best() gives for each: the ids one after
        another with their number by word, the scores, and the runners-up's distances."""
        lengths = np.array([len(w) for w in words])
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        owner = np.repeat(np.arange(len(words)), lengths)
        begin = np.cumsum(lengths) - lengths
        # All edges: walk down the tree from every position at the same time.
        at, node = np.arange(len(chars)), np.zeros(len(chars), np.int64)
        edges = []
        size = 0
        while len(at):
            key = (node << 21) + chars[at + size]
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[place] == key
            size += 1
            next_node = np.where(hit, self.child[place], 0)
            score = self.node_score[next_node]
            if size == 1:
                lost = np.flatnonzero(score == _LOW)
                edges.append((at[lost], np.ones(len(lost), np.int64), -1 - chars[lost], np.full(len(lost), self.unknown)))
            piece = score > _LOW
            edges.append((at[piece], np.full(piece.sum(), size), self.node_id[next_node[piece]], score[piece]))
            going = hit & (at + size < (begin + lengths)[owner[at]])
            at, node = at[going], next_node[going]
        start, size, ids, score = (np.concatenate(x) for x in zip(*edges, strict=True))
        # Viterbi, one position of all words after the other. A word of n
        # characters has n + 1 nodes, so nodes are positions shifted by the word's number.
        offset = start - begin[owner[start]]
        order = np.argsort(offset, kind="stable")
        start, size, ids, score, offset = start[order], size[order], ids[order], score[order], offset[order]
        source = start + owner[start]
        target = source + size
        best = np.full(len(chars) + len(words), _LOW)
        second, back = best.copy(), np.zeros(len(best), np.int64)
        best[begin + np.arange(len(words))] = 0.0
        cuts = np.searchsorted(offset, np.arange(int(lengths.max(initial=0)) + 1))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            to, way = target[a:b], best[source[a:b]] + score[a:b]
            old, other = best[to], second[source[a:b]] + score[a:b]
            better = way > old
            second[to] = np.maximum(np.where(better, np.maximum(old, other), way), second[to])
            best[to] = np.where(better, way, old)
            back[to[better]] = np.arange(a, b)[better]
        ends = begin + lengths + np.arange(len(words))
        # Walk back from the ends of all words.
        at, which, steps = ends.copy(), np.arange(len(words)), []
        while len(at):
            edge = back[at]
            steps.append((which, ids[edge]))
            at = source[edge]
            going = at > (begin + np.arange(len(words)))[which]
            at, which = at[going], which[going]
        which = np.concatenate([w for w, _ in reversed(steps)])
        tokens = np.concatenate([t for _, t in reversed(steps)])
        order = np.argsort(which, kind="stable")
        which, tokens = which[order], tokens[order]
        if (lost := np.flatnonzero(tokens < 0)).size:
            # A character without a piece becomes the ids of its bytes.
            spelled = {c: [self.byte_ids[b] for b in chr(-1 - c).encode(errors="replace")] for c in np.unique(tokens[lost]).tolist()}
            times = np.ones(len(tokens), np.int64)
            times[lost] = [len(spelled[c]) for c in tokens[lost].tolist()]
            places = np.repeat(times > 1, times) | np.repeat(tokens < 0, times)
            flat = [i for c in tokens[lost].tolist() for i in spelled[c]]
            which, tokens = np.repeat(which, times), np.repeat(tokens, times)
            tokens[places] = flat
        return tokens, np.bincount(which, minlength=len(words)), best[ends], best[ends] - second[ends]

    def edges(self, word: str, start: int) -> Iterator[tuple[int, tuple[int, ...] | int, float]]:
        """(end, id or byte ids, score) of the pieces at a position."""
        pieces = self.pieces
        if not pieces.get(word[start]):
            yield start + 1, tuple(self.byte_ids[b] for b in word[start].encode()), self.unknown
        for end in range(start + 1, len(word) + 1):
            try:
                piece = pieces[word[start:end]]
            except KeyError:
                break
            if piece is not None:
                yield end, piece[0], piece[1]

    def forward(self, word: str) -> tuple[list[float], list[float], list[tuple]]:
        """Best and second-best score at each position, and the best's last edge."""
        n = len(word)
        best, second, back = [_LOW] * (n + 1), [_LOW] * (n + 1), [()] * (n + 1)
        best[0] = 0.0
        for start in range(n):
            first, other = best[start], second[start]
            for end, ids, score in self.edges(word, start):
                if (s := first + score) > best[end]:
                    second[end] = max(best[end], other + score)
                    best[end], back[end] = s, (start, ids)
                elif s > second[end]:
                    second[end] = s
        return best, second, back

    def best(self, word: str) -> tuple[tuple[int, ...], float, float]:
        """Ids and score of the best segmentation, and how far the next one is behind."""
        best, second, back = self.forward(word)
        ids, at = [], len(word)
        while at:
            at, piece = back[at]
            ids.extend((piece,) if isinstance(piece, int) else reversed(piece))
        return tuple(reversed(ids)), best[-1], best[-1] - second[-1]

    def n_best(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The n best segmentations with their scores, best first."""
        best, _, _ = self.forward(word)
        into: list[list[tuple]] = [[] for _ in range(len(word) + 1)]
        for start in range(len(word)):
            for end, ids, score in self.edges(word, start):
                into[end].append((start, ids, score))
        heap, order, done = [(-best[-1], 0, len(word), 0.0, None)], 0, []
        while heap and len(done) < n:
            cost, _, at, behind, path = heapq.heappop(heap)
            if at == 0:
                ids: list[int] = []
                while path:
                    ids.extend((path[0],) if isinstance(path[0], int) else path[0])
                    path = path[1]
                done.append((-cost, tuple(ids)))
                continue
            for start, ids, score in into[at]:
                order += 1
                heapq.heappush(heap, (-(best[start] + score + behind), order, start, score + behind, (ids, path)))
        return done

    def decode(self, ids) -> str:
        """The text of token ids."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode(errors="replace")[1:]


@lru_cache(maxsize=2)
def load_lattice(name: str) -> Lattice:
    return Lattice(load_model(name))


class Segmenter:
    """Segments whole texts, a block of them at a time. Each distinct word goes
    through its lattice once; up to KEPT_WORDS of them are remembered."""

    def __init__(self, lattice: Lattice, n: int):
        self.lattice, self.n = lattice, n
        self.search = lru_cache(maxsize=50_000)(lattice.n_best)
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.names: list[str] = []
        self.found = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[dict]]]:
        """The ids of the best segmentations one after another, where those of each
        text begin, the scores, and the next n - 1 of each text as edits of its best."""
        if len(self.numbers) > KEPT_WORDS:
            self.forget()
        find, number, names = self.lattice.words.findall, self.numbers.setdefault, self.names
        which, ends = array("q"), [0]
        for text in texts:
            if text:
                which.extend([number(w, len(self.numbers)) for w in find(SPACE + text.replace(" ", SPACE))])
            ends.append(len(which))
        if not self.numbers:
            return np.empty(0, np.int32), np.zeros(len(ends), np.int64), np.zeros(len(texts)), [[] for _ in texts]
        if new := list(islice(self.numbers, len(names), None)):
            names += new
            parts = [self.lattice.best_of_all(new[i:i + LATTICE_WORDS]) for i in range(0, len(new), LATTICE_WORDS)]
            self.found = tuple(map(np.concatenate, zip(self.found, *parts, strict=True)))
        ids, sizes, scores, behind = self.found
        which = np.asarray(which)
        own = sizes[which]
        first = np.concatenate(([0], np.cumsum(own)))
        source = np.arange(first[-1]) + np.repeat((np.cumsum(sizes) - sizes)[which] - first[:-1], own)
        totals = np.concatenate(([0.0], np.cumsum(scores[which])))[ends]
        others = []
        for i, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
            gaps = behind[which[a:b]]
            near = np.argpartition(gaps, self.n - 2)[:self.n - 1] if b - a >= self.n else np.arange(b - a)
            near = sorted((float(gaps[j]), int(first[a + j] - first[a]), names[which[a + j]]) for j in near.tolist())
            others.append(self.others(float(totals[i + 1] - totals[i]), near))
        return ids[source].astype(np.int32), first[ends], np.diff(totals), others

    def others(self, total: float, near: list[tuple[float, int, str]]) -> list[dict]:
        ways: list[tuple[float, tuple]] = [(0.0, ())]
        for _, at, word in near:
            (top, own), *rest = self.search(word, self.n)
            ways = heapq.nsmallest(self.n, ways + [
                (behind + top - score, (*edits, (at, len(own), other))) for behind, edits in ways for score, other in rest])
        return [{"score": total - behind, "edits": [{"start": a, "size": k, "ids": i} for a, k, i in edits]}
                for behind, edits in ways[1:]]


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                  n_best: int = N_BEST) -> DataFrame:
    """One row per input row: id, ids (the best segmentation of the whole text),
    n_tokens, score, same_text (whether decoding the ids gives the text back), and
    others: the next best segmentations, each with its score and its edits, which
    replace ``size`` ids from ``start`` on.

    Null counts as an empty text, which has no ids. Equal scores keep the order
    in which the search meets them. Decoding can't tell the space mark ``▁`` from a
    space; texts that hold it come back with spaces. Repeated rows are encoded
    each; other columns are ignored.
    """
    name = ship_model(docs, model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = load_lattice(name)
        segmenter = Segmenter(lattice, n_best)
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_TEXTS):
                part = batch.slice(first, BLOCK_TEXTS)
                texts = part.column("text").to_pylist()
                ids, at, scores, others = segmenter.encode(texts)
                same = [lattice.decode(ids[a:b].tolist()) == text for text, a, b in zip(texts, at[:-1], at[1:], strict=True)]
                yield pa.record_batch({
                    "id": part.column("id"), "ids": pa.ListArray.from_arrays(at.astype(np.int32), pa.array(ids)),
                    "n_tokens": pa.array(np.diff(at)), "score": pa.array(scores),
                    "same_text": pa.array(same, pa.bool_()), "others": pa.array(others, pa.list_(_OTHER))})

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.mapInArrow(encode, "id long, ids array<int>, n_tokens long, score double, same_text boolean, "
                                   "others array<struct<score:double,edits:array<struct<start:int,size:int,ids:array<int>>>>>")


def decode_pieces(tokens: DataFrame, model_path: str, id_col: str = "id", ids_col: str = "ids") -> DataFrame:
    """One row per input row: id and the text of its token ids; null ids give an empty text."""
    name = ship_model(tokens, model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = load_lattice(name)
        for batch in batches:
            yield pa.record_batch({"id": batch.column("id"), "text": pa.array(
                [lattice.decode(ids or ()) for ids in batch.column("ids").to_pylist()], pa.string())})

    return tokens.select(F.col(id_col).cast("bigint").alias("id"), F.col(ids_col).alias("ids")).mapInArrow(
        decode, "id long, text string")
