"""Byte-level BPE encoding and decoding with a lazily built finite-state transducer.

A rank table fixes how the bytes of a word merge into tokens. The transducer
reads a word byte by byte and keeps every token that may still be under way.
Tokens before the place where all of these agree are settled and are emitted, a
bounded number of bytes behind the input. Transitions are worked out when first
needed and kept while a task runs, so frequent letters cost one lookup each.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterable, Iterator
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How byte-level vocabularies split a text into pieces before merging; letters come first as the most frequent.
SPLIT = r""" ?\p{L}++|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}++| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_STATES = 150_000
MOST_PAIRS = 400_000
MOST_PIECES = 200_000
LOOKAHEAD = 4096
CHUNK = 65_536
_BYTES = [bytes((b,)) for b in range(256)]


def parse_ranks(table: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from lines of base64 and number."""
    return {base64.b64decode(a): int(b) for a, b in (line.split() for line in table.splitlines() if line.strip())}


class _State(dict):
    """Known moves by byte: the token that ends there, and the state after it.

    ``open`` has an alternative for every place where a token may still be
    under way: the last token before that place, and the bytes read since.
    """

    __slots__ = ("open",)

    def __init__(self, alternatives: tuple):
        self.open = alternatives


class Transducer:
    """Bytes of one piece in, token ids out.

    One token may follow another only if merging their joined bytes gives back
    the two, which makes the encoding of every prefix unique: it is known by its
    last token. Of earlier tokens a state keeps only what can still matter.
    """

    def __init__(self, ranks: dict[bytes, int]):
        missing = [b for b in range(256) if bytes([b]) not in ranks]
        if missing:
            raise ValueError(f"the vocabulary has no token for bytes {missing[:5]}")
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.longer = {token[:i] for token in ranks for i in range(1, len(token))}
        self.neighbours: dict = {}
        self.halves = _Halves(ranks)
        self.states: dict = {}
        self.forget()

    def forget(self) -> None:
        """Drop all states; they are built again as pieces need them. States that lead back to each other are parted first."""
        for state in self.states.values():
            state.clear()
        self.start = _State(((-1, b""),))
        self.states = {self.start.open: self.start}

    def encode(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        if len(self.states) >= MOST_STATES:
            self.forget()
        out: list[int] = []
        ends: list[int] = []  # the token that ends at each byte not yet emitted
        state = self.start
        for low in range(0, len(piece), LOOKAHEAD):
            if low:
                self._emit(ends, {len(ends) - len(read) for _, read in state.open}, out)
            for byte in piece[low : low + LOOKAHEAD]:
                end, state = state.get(byte) or self._move(state, byte)
                ends.append(end)
        self._emit(ends, {len(ends)}, out)
        return out

    def _emit(self, ends: list[int], alive: set[int], out: list[int]) -> None:
        """Move tokens from ``ends`` to ``out`` up to where the encodings that reach the places ``alive`` part."""
        sizes = self.sizes
        while len(alive) > 1:
            last = max(alive)
            alive.remove(last)
            alive.add(last - sizes[ends[last - 1]])
        settled = place = alive.pop()
        found = []
        while place:
            end = ends[place - 1]
            found.append(end)
            place -= sizes[end]
        found.reverse()
        out += found
        del ends[:settled]

    def _move(self, state: _State, byte: int) -> tuple[int, _State]:
        """One transition: extend every alternative, and find the one that ends in a token here."""
        longer, rank_of, known, letter = self.longer, self.ranks.get, self.neighbours.get, _BYTES[byte]
        following, closed = [], None
        for last, read in state.open:
            read += letter
            if read in longer:
                following.append((last, read))
            if closed is None:
                rank = rank_of(read)
                if rank is not None:
                    fits = known((last, rank))
                    if fits or fits is None and self._may_follow(last, rank):
                        closed = rank
        following.append((closed, b""))
        key = tuple(following)
        after = self.states.get(key)
        if after is None:
            after = self.states[key] = _State(key)
        move = state[byte] = closed, after
        return move

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether merging never crosses the border between two tokens.

        Both are taken apart again, latest merge first. The border must never
        offer a merge that would have come before the one just undone. Merges
        count three for each rank, so that of equal ranks the left one is first.
        """
        halves, ranks, a, b = self.halves, self.ranks, self.tokens.get(left, b""), self.tokens[right]
        fits, undone = halves[b] is not None, len(ranks) * 6
        while fits and a:
            joined = ranks.get(a + b)
            if joined is not None and 3 * joined + 1 < undone:
                fits = False
                break
            (when_a, _, a_end), (when_b, b_start, _) = halves[a], halves[b]
            if when_a < 0 and when_b < 0:
                break
            if when_a > when_b:
                undone, a = when_a, a_end
            else:
                undone, b = when_b + 2, b_start
        if len(self.neighbours) >= MOST_PAIRS:
            self.neighbours.clear()
        self.neighbours[left, right] = fits
        return fits


class _Halves(dict):
    """For a token, three times its rank and the two tokens that merge last into it.

    A single byte has no merge (a negative rank); a token that merging never makes has None.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, token: bytes) -> tuple[int, bytes, bytes] | None:
        parts, never = [token[i : i + 1] for i in range(len(token))], len(self.ranks) * 2
        while len(parts) > 2:  # the definition: lowest rank first, leftmost of equals
            rank, at = min((self.ranks.get(a + b, never), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == never:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        whole = (3 * self.ranks[token], *parts) if len(parts) == 2 else (-3, token, token) if len(parts) == 1 else None
        self[token] = whole
        return whole


class Pieces(dict):
    """Packed ids of pieces met before. Once full it starts anew, and takes over what is met again."""

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.transducer, self.older = transducer, {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MOST_PIECES:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(piece)
        if ids is None:
            found = self.transducer.encode(piece.encode())
            ids = pack(f"<{len(found)}I", *found)
        self[piece] = ids
        return ids


def decode_stream(chunks: Iterable[Iterable[int]], tokens: dict[int, bytes]) -> Iterator[str]:
    """Text for chunks of ids as they arrive; a character cut by a chunk waits for its last byte."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for ids in chunks:
        yield decoder.decode(b"".join(map(tokens.__getitem__, ids)))
    yield decoder.decode(b"", final=True)


def read_table(path: str) -> bytes:
    """A rank file as it is; the size of a vocabulary bounds it, so it can be sent to every executor."""
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
           split: str = SPLIT) -> DataFrame:
    """Token ids of every whole text, packed as little-endian unsigned 32-bit integers.

    Returns the id, ``token_ids`` and ``n_tokens``, one row per input row. A
    null text counts as empty and has no tokens. Control strings of other
    tools are ordinary text.
    """
    table = docs.sparkSession.sparkContext.broadcast(read_table(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer, cut = Transducer(parse_ranks(table.value)), regex.compile(split).findall
        pieces = Pieces(transducer)
        for batch in batches:
            for some in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = [b"".join(map(pieces.__getitem__, cut(text.as_py() or ""))) for text in some.column(1)]
                yield pa.RecordBatch.from_arrays([
                    some.column(0), pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                ], names=[id_col, "token_ids", "n_tokens"])
        transducer.forget()  # the worker process outlives its task

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType),
                           T.StructField("token_ids", T.BinaryType()), T.StructField("n_tokens", T.LongType())])
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks_path: str, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text of packed ids; null ids give null."""
    table = encoded.sparkSession.sparkContext.broadcast(read_table(ranks_path))
    at = encoded.columns.index(ids_col)

    def text_of(packed: bytes | None, tokens: dict[int, bytes]) -> str | None:
        if packed is None:
            return None
        ids = np.frombuffer(packed, "<u4")
        return "".join(decode_stream((ids[i : i + CHUNK].tolist() for i in range(0, len(ids), CHUNK)), tokens))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in parse_ranks(table.value).items()}
        for batch in batches:
            texts = pa.array([text_of(x.as_py(), tokens) for x in batch.column(at)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())]))
