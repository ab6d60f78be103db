"""SentencePiece encoding and decoding as shortest paths through a weighted transducer.

The transducer reads a text and writes piece ids.  Its normaliser arcs turn
spaces into `▁`; each piece is an arc over its characters; a character without a
piece has an arc to its bytes.  In a merge (BPE) model an arc costs nothing where
the merges would leave it beside the arc before it, and is closed otherwise, so
exactly one path is open.  In a unigram model an arc costs its negative log
probability.  The ids are those of the shortest path in the tropical semiring,
where costs add up along a path and the smallest total wins.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heappop, heappush
from math import inf
from struct import unpack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SPACE = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
#: How much less likely than the rarest piece an unknown character is in a unigram model.
_UNKNOWN_PENALTY = 10.0
_LETTER = "[A-Za-z\u00c0-\u024f]"
#: Distinct runs of characters whose paths a task remembers at a time, and their greatest length.
_REMEMBERED, _SHORT = 200_000, 40


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = number() if key & 7 == 2 else {5: 4, 1: 8}[key & 7]
            yield key >> 3, data[at : at + size]
            at += size


@dataclass
class Transducer:
    """The compiled model.  `pieces` maps normal pieces to (id, log probability or merge priority)."""

    kind: int
    pieces: dict[str, tuple[int, float]]
    texts: list[bytes]
    byte_ids: list[int] | None
    unknown: int = 0
    add_space: bool = True
    trie: dict = field(init=False)
    unknown_cost: float = field(init=False)
    breaks: re.Pattern = field(init=False)
    paths: dict[str, tuple[int, ...]] = field(init=False, default_factory=dict)
    earlier_paths: dict[str, tuple[int, ...]] = field(init=False, default_factory=dict)
    costs: dict[str, dict[str, float]] = field(init=False, default_factory=dict)

    def __post_init__(self) -> None:
        # Nested by character; the empty string holds the piece that ends there.
        self.trie = {}
        for piece in self.pieces:
            node = self.trie
            for character in piece:
                node = node.setdefault(character, {})
            node[""] = piece
        self.unknown_cost = _UNKNOWN_PENALTY - min((score for _, score in self.pieces.values()), default=0.0) if self.kind == UNIGRAM else 0.0
        self.breaks = re.compile(self._runs())

    def _runs(self) -> str:
        """A pattern that cuts a text where no piece leads over the cut, so that runs can be encoded one by one.

        Cuts are around line ends, before spaces, and between a letter and a mark
        that no piece has after a letter.
        """
        pairs = {(a, b) for piece in self.pieces for a, b in zip(piece, piece[1:])}
        if any((b == SPACE and a != SPACE) or "\n" in (a, b) for a, b in pairs) or "\n" in self.pieces:
            return "(?s).+"
        after_letters = {b for a, b in pairs if re.match(_LETTER, a)}
        marks = re.escape("".join(x for x in string.punctuation if x not in after_letters))
        more = f"(?:[^{SPACE}\n{marks}]+|(?<!{_LETTER})[{marks}])*" if marks else f"[^{SPACE}\n]*"
        return f"\n|{SPACE}*[^{SPACE}\n]{more}|{SPACE}+"

    def merged(self, text: str) -> list[str]:
        """What merging the best pair again and again makes of a short text."""
        parts = list(text)
        while True:
            pairs = [(-self.pieces[a + b][1], at) for at, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.pieces]
            if not pairs:
                return parts
            at = min(pairs)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def cost(self, before: str, piece: str) -> float:
        """Of the arc of a piece after that of another one (empty at the start)."""
        if self.kind == UNIGRAM:
            return -self.pieces[piece][1]
        return 0.0 if self.merged(before + piece) == [before, piece][not before :] else inf

    def shortest(self, text: str) -> tuple[int, ...]:
        """Ids of the shortest path over a normalised text.

        The nearest place is settled first, of equally near ones the furthest in
        the text.  In a merge model all open arcs cost nothing and only one open
        path leads to a place, so this mostly goes straight to the end.
        """
        size, trie, costs = len(text), self.trie, self.costs
        arcs: list[str | None] = [None] * (size + 1)
        near = [(0.0, 0, "")]
        while arcs[size] is None:
            so_far, start, before = heappop(near)
            start = -start
            if arcs[start] is not None:
                continue
            arcs[start] = before
            known = costs.get(before)
            if known is None:
                known = costs[before] = {}
            node = trie
            for end in range(start, size):
                node = node.get(text[end])
                if node is None:
                    break
                piece = node.get("")
                if piece is not None:
                    cost = known.get(piece)
                    if cost is None:
                        cost = known[piece] = self.cost(before if before in self.pieces else "", piece)
                    if cost < inf:
                        heappush(near, (so_far + cost, -end - 1, piece))
            if start < size and text[start] not in self.pieces:
                heappush(near, (so_far + self.unknown_cost, -start - 1, text[start]))
        ids: list[int] = []
        while size:
            piece = arcs[size]
            if piece in self.pieces:
                ids.append(self.pieces[piece][0])
            elif self.byte_ids:
                ids.extend(self.byte_ids[byte] for byte in reversed(piece.encode("utf-8", "surrogatepass")))
            else:
                ids.append(self.unknown)
            size -= len(piece)
        return tuple(reversed(ids))

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; none for an empty one."""
        if not text:
            return []
        ids: list[int] = []
        paths = self.paths
        for part in self.breaks.findall((SPACE if self.add_space else "") + text.replace(" ", SPACE)):
            path = paths.get(part)
            if path is None:
                path = self.earlier_paths.get(part) or self.shortest(part)
                if len(part) <= _SHORT:
                    if len(paths) >= _REMEMBERED:
                        self.earlier_paths, self.paths = paths, {}
                        paths = self.paths
                    paths[part] = path
            ids += path
        return ids

    def decode(self, ids: pa.Array) -> list[str]:
        """The text of each list of ids; null is empty.  Ids outside the vocabulary and broken UTF-8 become `\N{REPLACEMENT CHARACTER}`."""
        flat, cuts = ids.flatten(), np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())])
        known = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(self.texts)))
        found = pa.array([*self.texts, b"\xef\xbf\xbd"], pa.large_binary()).take(pc.if_else(pc.fill_null(known, False), flat, len(self.texts)))
        _, offsets, data = found.buffers()
        places = np.frombuffer(offsets, np.int64)[found.offset :][cuts].tolist() if len(flat) else [0] * len(cuts)
        whole = data.to_pybytes() if data is not None else b""
        texts = [whole[a:b].decode("utf-8", "replace") for a, b in zip(places, places[1:])]
        return [x[1:] if self.add_space and x.startswith(" ") else x for x in texts]


def compile_model(path: str | None = None) -> Transducer:
    """The transducer of a model file, by default `piece_bpe_32k.model` in the folder TOKENIZER_DIR.

    Raises ValueError for what it can't express: character maps, white space that
    is removed, user-defined pieces, and models of words or characters.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        message = file.read()
    entries, trainer, normaliser = [], {}, {}
    for number, value in _fields(message):
        if number == 1:
            entries.append(dict(_fields(value)))
        elif number == 2:
            trainer = dict(_fields(value))
        elif number == 3:
            normaliser = dict(_fields(value))
    kind = trainer.get(3, UNIGRAM)
    kinds = [entry.get(3, NORMAL) for entry in entries]
    if normaliser.get(2) or normaliser.get(4, 1) or not normaliser.get(5, 1) or kind not in (UNIGRAM, BPE) or USER_DEFINED in kinds:
        raise ValueError("this model needs a normaliser or pieces that the transducer doesn't have")
    pieces, texts, byte_ids = {}, [], [0] * 256
    for number, (entry, own) in enumerate(zip(entries, kinds)):
        name = entry[1].decode()
        if own == BYTE:
            byte_ids[int(name[1:-1], 16)] = number
        elif own == NORMAL:
            pieces[name] = number, unpack("<f", entry.get(2, bytes(4)))[0]
        texts.append(bytes([int(name[1:-1], 16)]) if own == BYTE else b"" if own == CONTROL else " ⁇ ".encode() if own == UNKNOWN else name.replace(SPACE, " ").encode())
    return Transducer(kind, pieces, texts, byte_ids if BYTE in kinds else None, kinds.index(UNKNOWN), bool(normaliser.get(3, 1)))


def _with_column(docs: DataFrame, model: Transducer, source: str, column: str, kind: str, convert) -> DataFrame:
    known = docs.sparkSession.sparkContext.broadcast(model)
    names = [f"c{i}" for i in range(len(docs.columns))]
    at = docs.columns.index(source)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                yield pa.RecordBatch.from_arrays([*part.columns, convert(known.value, part.column(at))], [*names, "_new"])

    plain = docs.toDF(*names)
    schema = ", ".join(f"{name} {type_}" for name, type_ in plain.dtypes)
    out = plain.mapInArrow(rows, f"{schema}, _new {kind}").toDF(*docs.columns, column)
    return out


def _encoded(model: Transducer, texts: pa.Array) -> pa.Array:
    found = [np.array(model.encode(x), np.int32) for x in texts.fill_null("").to_pylist()]
    cuts = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))


def _decoded(model: Transducer, ids: pa.Array) -> pa.Array:
    return pa.array(model.decode(ids), pa.string())


def encode(docs: DataFrame, model: Transducer, text_column: str = "text", ids_column: str = "token_ids") -> DataFrame:
    """The rows of docs with the piece ids of their whole text; null and empty texts have none."""
    return _with_column(docs, model, text_column, ids_column, "array<int>", _encoded)


def decode(docs: DataFrame, model: Transducer, ids_column: str = "token_ids", text_column: str = "decoded") -> DataFrame:
    """The rows of docs with the text of their piece ids; null ids give an empty text.

    Decoding gives back what was encoded, except that a `▁` of the text becomes a space.
    """
    return _with_column(docs, model, ids_column, text_column, "string", _decoded)
