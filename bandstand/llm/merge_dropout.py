"""SentencePiece encoding with seeded merge-dropout, and its exact decoding.

A byte-pair model normally splits a word the same way each time. Dropout skips some candidate
merges, so that a model sees several segmentations of a word. Here a keyed hash of the candidate,
its position, the document, the place of the word in it and the seed decides what is skipped. So each
occurrence of a word is split anew, yet a rerun or a redone task gives the same ids. Every segmentation
decodes to the text it came from.
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandstand.llm.common import mix64, per_batch

SPACE = "▁"  # how pieces write a blank
UNIT = re.compile(r" +[^ \n]*|[^ \n]+|\n")
CACHED_UNITS = 150_000
SHORT = 32  # longer units go through an agenda of their own
GROUP_CHARS = 1_000_000  # about so much text is encoded together


M32 = 0xFFFFFFFF


def spot(merged, position):
    """A candidate merge as one number; takes plain integers or arrays."""
    return (merged * 0x9E3779B1 + position * 0x85EBCA77) & M32


def skip_draw(spot, key):
    """A number in ``[0, 2**32)`` keyed by a candidate merge; takes plain integers or arrays."""
    x = (spot + key) & M32
    x = ((x ^ (x >> 15)) * 0x2C1B3C6D) & M32
    return ((x ^ (x >> 12)) * 0x297A2D39) & M32


class PieceModel:
    """Pieces and merges of a SentencePiece BPE model with byte fallback.

    ``pairs`` maps two neighbouring pieces to the piece that they merge into. ``slots`` and
    ``merges`` hold the same map as an open-addressed table, to look up whole arrays at once.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.cost = np.full(size + 1, np.inf)  # a better merge costs less; the last entry is no merge
        self.bytes, self.texts, ids = [0] * 256, [], {}
        for i in range(size):
            piece, text = model.id_to_piece(i), b""
            if model.is_byte(i):
                text = bytes([int(piece[3:5], 16)])
                self.bytes[text[0]] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                text = piece.replace(SPACE, " ").encode()
                ids[piece], self.cost[i] = i, -model.get_score(i)
            self.texts.append(text)
        if any("\n" in p or SPACE in p.lstrip(SPACE) for p in ids):
            raise ValueError("pieces that span words are not supported")
        self.chars = np.full(0x110000, size, np.int64)  # code point to piece; size: none
        for piece, i in ids.items():
            if len(piece) == 1:
                self.chars[ord(piece)] = i
        self.chars[ord(" ")], self.chars[ord(SPACE)], self.none = self.chars[ord(SPACE)], size, size
        self.pairs = {
            (ids[p[:k]], ids[p[k:]]): i for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids
        }
        self.mask = (1 << (len(self.pairs) * 8).bit_length()) - 1
        self.slots = np.full(self.mask + 1, -1, np.int64)
        self.merges = np.full(self.mask + 1, size, np.int64)
        for (a, b), i in self.pairs.items():
            at = self.slot(a, b)
            while self.slots[at] >= 0:
                at = (at + 1) & self.mask
            self.slots[at], self.merges[at] = a << 32 | b, i

    def slot(self, a, b):
        x = (a * 0x9E3779B1 + b * 0x85EBCA77) & M32
        return (x ^ (x >> 15)) & self.mask

    def merged(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The piece that each pair merges into, or ``none``."""
        want, at = a << 32 | b, self.slot(a, b)
        held, out = self.slots[at], self.merges[at]
        missed = np.nonzero((held != want) & (held >= 0))
        out[held < 0] = self.none
        while missed[0].size:
            at[missed] = (at[missed] + 1) & self.mask
            held = self.slots[at[missed]]
            out[missed] = np.where(held == want[missed], self.merges[at[missed]], self.none)
            going = (held != want[missed]) & (held >= 0)
            missed = tuple(m[going] for m in missed)
        return out

    def merge_long(self, parts: list[int], dropout: float, key: int) -> list[tuple[int, int]]:
        """(position, piece) of one long unit; merges leave an agenda best first, leftmost on ties."""
        pairs, cost, n = self.pairs, self.cost, len(parts)
        before, after, limit = list(range(-1, n - 1)), list(range(1, n + 1)), int(dropout * 2**32)
        agenda = [(cost[m], i, m) for i in range(n - 1) if (m := pairs.get((parts[i], parts[i + 1])))]
        heapify(agenda)
        while agenda:
            _, i, m = heappop(agenda)
            j = after[i]
            if j >= n or parts[i] < 0 or pairs.get((parts[i], parts[j])) != m:
                continue  # one side has been merged into another piece since
            if skip_draw(spot(m, i), key) < limit:
                continue
            parts[i], parts[j] = m, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if x := pairs.get((m, parts[k])):
                    heappush(agenda, (cost[x], i, x))
            if (h := before[i]) >= 0 and (x := pairs.get((parts[h], m))):
                heappush(agenda, (cost[x], h, x))
        return [(i, p) for i, p in enumerate(parts) if p >= 0]

    def merge_all(self, parts: np.ndarray, dropout: float, keys: np.ndarray, made: list | None = None) -> list[tuple[np.ndarray, ...]]:
        """The same for many short units, one a row: each round takes every row's best merge.

        Returns (rows, positions, pieces) of the rows that ended, round by round. ``made`` collects the
        (rows, spots) of the merges.
        """
        limit = int(dropout * 2**32)

        def candidates(left, right, position, key):
            m = self.merged(left, right)
            if limit:
                m[skip_draw(spot(m, position), key) < limit] = self.none
            return m

        rows, width, done = np.arange(len(parts)), parts.shape[1], []
        at = np.broadcast_to(np.arange(width), parts.shape)
        merges = candidates(parts[:, :-1], parts[:, 1:], at[:, :-1], keys[:, None])
        while len(rows):
            cost = self.cost[merges]
            best = cost.argmin(1) if width > 1 else np.zeros(len(rows), np.int64)
            go = np.isfinite(cost[np.arange(len(rows)), best]) if width > 1 else np.zeros(len(rows), bool)
            if not go.all():
                done.append((rows[~go], at[~go], parts[~go]))
                rows, keys, best, parts, at, merges = rows[go], keys[go], best[go], parts[go], at[go], merges[go]
            each, width = np.arange(len(rows)), width - 1
            if made is not None:
                made.append((rows, spot(merges[each, best], at[each, best])))
            parts[each, best] = merges[each, best]
            columns = np.arange(width) + (np.arange(width) > best[:, None])
            parts, at = np.take_along_axis(parts, columns, 1), np.take_along_axis(at, columns, 1)
            merges = np.take_along_axis(merges, columns[:, :-1], 1)
            for i, own in ((best - 1, best > 0), (best, best < width - 1)):  # pairs with the new piece
                e, i = each[own], i[own]
                merges[e, i] = candidates(parts[e, i], parts[e, i + 1], at[e, i], keys[e])
        return done

    def segment(self, units: list[str], dropout: float, keys: list[int], made: list | None = None) -> list[bytes]:
        """Ids of each unit as 32-bit integers; characters without a piece become their bytes.

        ``made`` collects the (units, spots) of the merges in short units.
        """
        sizes = np.array([len(u) for u in units])
        points = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32)
        starts, keys, out = np.cumsum(sizes) - sizes, np.array(keys, np.int64), [b""] * len(units)

        def write(unit: int, positions: list[int], pieces: list[int]) -> None:
            if self.none in pieces:
                text = units[unit]
                pieces = [
                    x for i, p in zip(positions, pieces) for x in ((p,) if p != self.none else [self.bytes[b] for b in text[i].encode()])
                ]
            out[unit] = np.array(pieces, np.int32).tobytes()

        order = np.argsort(sizes, kind="stable")
        cuts = np.searchsorted(sizes[order], np.arange(1, SHORT + 2))
        for size in range(1, SHORT + 1):
            own = order[cuts[size - 1] : cuts[size]]
            parts = self.chars[points[starts[own][:, None] + np.arange(size)]]
            merged: list | None = None if made is None else []
            ended = self.merge_all(parts, dropout, keys[own], merged) if len(own) else []
            if merged:
                made += [(own[rows], spots) for rows, spots in merged]
            for rows, at, pieces in ended:
                plain = ~(pieces == self.none).any(1)
                flat, width = pieces[plain].astype(np.int32).tobytes(), 4 * pieces.shape[1]
                for n, unit in enumerate(own[rows[plain]].tolist()):
                    out[unit] = flat[n * width : (n + 1) * width]
                for unit, i, p in zip(own[rows[~plain]].tolist(), at[~plain].tolist(), pieces[~plain].tolist()):
                    write(unit, i, p)
        for unit in order[cuts[SHORT] :].tolist():
            parts = self.chars[points[starts[unit] : starts[unit] + sizes[unit]]].tolist()
            write(unit, *map(list, zip(*self.merge_long(parts, dropout, int(keys[unit])))))
        return out

    def decode(self, ids: list[int]) -> str:
        return b"".join([self.texts[i] for i in ids]).decode()[1:]


@lru_cache(2)
def load_model(path: str) -> PieceModel:
    return PieceModel(path)


class Encoder:
    """Encodes texts in groups. Each word of a text has its own key for what is skipped.

    Of up to ``held`` units it remembers what no key changes: the ids without dropout, and the merges
    that led there. Where a key skips none of these merges, the ids are the same. Number 0 stands for all
    long units, which are always split anew under dropout.
    """

    def __init__(self, path: str, dropout: float, seed: int, held: int = CACHED_UNITS):
        self.model, self.dropout, self.held = load_model(path), dropout, held
        self.seed = np.uint64(xxhash.xxh64_intdigest(str(seed)))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.plain: list[bytes] = [b""]
        self.spots, self.ends = np.zeros(0, np.int64), np.zeros(2, np.int64)

    def meet(self, units: set[str]) -> None:
        """Work out what to remember of all new units at once."""
        if len(self.known) > self.held:
            self.forget()
        new, made = list(units.difference(self.known)), []
        if self.dropout:
            self.known.update((u, 0) for u in new if len(u) > SHORT)
            new = [u for u in new if len(u) <= SHORT]
        if not new:
            return
        self.known.update(zip(new, range(len(self.plain), len(self.plain) + len(new))))
        self.plain += self.model.segment(new, 0, [0] * len(new), made)
        own, spots = (np.concatenate(x) for x in zip(*made)) if made else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(np.bincount(own, minlength=len(new))))
        self.spots = np.append(self.spots, spots[np.argsort(own, kind="stable")])

    def touched(self, at: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Which of the known units ``at`` lose one of their merges under their keys."""
        counts = self.ends[at + 1] - self.ends[at]
        of = np.repeat(np.arange(len(at)), counts)
        spots = self.spots[np.arange(len(of)) + np.repeat(self.ends[at] - (np.cumsum(counts) - counts), counts)]
        out = np.zeros(len(at), bool)
        out[of[skip_draw(spots, keys[of]) < int(self.dropout * 2**32)]] = True
        return out

    def encode(self, texts: list[str | None], keys: list[int]) -> list[np.ndarray]:
        """Ids of each text; its number in ``keys`` and the place of a word in it decide what is skipped there."""
        found = [UNIT.findall(" " + t) if t else [] for t in texts]
        units, sizes = list(chain.from_iterable(found)), np.array([len(x) for x in found], np.int64)
        self.meet(set(units))
        at = np.fromiter(map(self.known.__getitem__, units), np.int64, len(units))
        ids = list(map(self.plain.__getitem__, at.tolist()))
        if self.dropout:
            starts = np.cumsum(sizes) - sizes
            place = np.arange(len(units)) - np.repeat(starts, sizes)
            own = np.repeat(mix64(np.array(keys, np.uint64) ^ self.seed), sizes)
            own = (mix64(own + place.astype(np.uint64)) & np.uint64(M32)).astype(np.int64)
            anew = np.nonzero((at == 0) | self.touched(at, own))[0]
            split = self.model.segment([units[i] for i in anew.tolist()], self.dropout, own[anew]) if len(anew) else ()
            for i, x in zip(anew.tolist(), split):
                ids[i] = x
        ends = np.cumsum(sizes).tolist()
        return [np.frombuffer(b"".join(ids[a:b]), np.int32) for a, b in zip([0, *ends], ends)]


def encode(
    docs: DataFrame,
    model_path: str,
    dropout: float = 0.1,
    seed: int = 0,
    key: str = "doc_id",
    verify: bool = False,
    copy: str | None = None,
) -> DataFrame:
    """Give ``key`` and ``token_ids`` of every whole text, one row for each row of ``docs``.

    Each occurrence of a word is split on its own, by the row's key and the place in the text. Copies
    under one key differ if the column ``copy`` numbers them. Dropout 0 gives the model's own
    segmentation. ``verify`` adds ``lossless``: whether the ids decode to the text. NULL text gives
    NULL, empty text no ids. Repeated rows give equal rows, a NULL key is kept, and other columns are
    ignored.
    """
    slim = docs.select(key, "text", (F.col(copy) if copy else F.lit(0)).cast("bigint").alias("__copy"))

    def make():
        encoder = Encoder(model_path, dropout, seed)

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            keys, texts, copies = batch.columns
            drawn = [xxhash.xxh64_intdigest(f"{n}:{k}") for k, n in zip(keys.to_pylist(), copies.to_pylist())]
            texts, ids = texts.to_pylist(), []
            ends = np.cumsum([len(t or "") for t in texts]) // GROUP_CHARS
            for own in np.split(np.arange(len(texts)), np.nonzero(np.diff(ends))[0] + 1):
                group = slice(own[0], own[-1] + 1)
                coded = encoder.encode(texts[group], drawn[group])
                ids += [None if t is None else x for t, x in zip(texts[group], coded)]
            out = [keys, pa.array(ids, pa.list_(pa.int32()))]
            if verify:
                out.append(pa.array([None if t is None else encoder.model.decode(x.tolist()) == t for t, x in zip(texts, ids)], pa.bool_()))
            return pa.RecordBatch.from_arrays(out, [key, "token_ids", "lossless"][: len(out)])

        return apply

    schema = f"`{key}` {slim.schema[0].dataType.simpleString()}, token_ids array<int>"
    return slim.mapInArrow(per_batch(make), schema + ", lossless boolean" * verify)


def decode(tokens: DataFrame, model_path: str, key: str = "doc_id") -> DataFrame:
    """Give ``key`` and the ``text`` behind ``token_ids``; NULL ids give NULL text."""
    slim = tokens.select(key, "token_ids")

    def make():
        model = load_model(model_path)

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [None if ids is None else model.decode(ids) for ids in batch.column(1).to_pylist()]
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], [key, "text"])

        return apply

    return slim.mapInArrow(per_batch(make), f"`{key}` {slim.schema[0].dataType.simpleString()}, text string")
