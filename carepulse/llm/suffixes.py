"""Suffix order of a text by induced sorting, with queues that live on disk.

Suffixes that follow a rise (their start is a local minimum) are sorted first,
by recursion on a text of their names. All others follow in two sweeps: a
sorted suffix fixes the place of the one starting a character earlier. Each
sweep is a priority queue of tuples (position, common prefix with the tuple
before it), taken out by first character and kept on disk beyond a memory
limit. Only text, types and names are looked up out of order; they are
memory-mapped files.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

HELD = 4_000_000
BLOCK = 1_000_000


class DiskQueue:
    """Tuples by symbol, each symbol's in order of arrival. Chunks beyond ``held`` rows move to a file."""

    def __init__(self, folder: str, held: int, kind: type):
        self.file, self.held, self.kind = tempfile.TemporaryFile(dir=folder), held, np.dtype(kind)
        self.chunks: dict[int, list] = {}
        self.inside = 0

    def push(self, symbol: int, rows: np.ndarray) -> None:
        self.chunks.setdefault(symbol, []).append(rows)
        self.inside += len(rows)
        if self.inside > self.held:
            self._store()

    def _store(self) -> None:
        for chunks in self.chunks.values():
            for i, chunk in enumerate(chunks):
                if isinstance(chunk, np.ndarray):
                    at = self.file.seek(0, 2)
                    self.file.write(chunk.tobytes())
                    chunks[i] = (at, len(chunk))
        self.inside = 0

    def pop(self, symbol: int) -> np.ndarray:
        out = []
        for chunk in self.chunks.pop(symbol, ()):
            if isinstance(chunk, np.ndarray):
                self.inside -= len(chunk)
            else:
                self.file.seek(chunk[0])
                chunk = np.frombuffer(self.file.read(chunk[1] * 2 * self.kind.itemsize), self.kind).reshape(-1, 2)
            out.append(chunk)
        return np.concatenate(out) if out else np.zeros((0, 2), self.kind)


def _rises(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the one after it; the end of the text is smaller than anything."""
    out = np.zeros(len(text), bool)
    rising, high = False, len(text) - 1
    while high > 0:  # from the end, as a run of equal characters rises if what follows it does
        low = max(0, high - BLOCK)
        part = text[low : high + 1]
        ends = np.flatnonzero(part[1:] != part[:-1])
        out[low : high] = rising
        if len(ends):
            out[low : low + ends[-1] + 1] = np.repeat(part[ends] < part[ends + 1], np.diff(ends, prepend=-1))
        rising, high = bool(out[low]), low
    return out


def _common(text: np.ndarray, a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    """Length of the common prefix of suffixes ``a`` and ``b``, up to ``depth``."""
    out, live, n = np.zeros(len(a), np.int64), np.arange(len(a)), len(text)
    for k in range(depth):
        x, y = a[live] + k, b[live] + k
        same = (x < n) & (y < n)
        same[same] = text[x[same]] == text[y[same]]
        live = live[same]
        if not len(live):
            break
        out[live] = k + 1
    return out


class _Sweep:
    """One direction of induction: takes sorted tuples, queues the suffixes one character before them."""

    def __init__(self, text: np.ndarray, rises: np.ndarray, rising: bool, depth: int, queue: DiskQueue):
        self.text, self.rises, self.rising, self.depth, self.queue = text, rises, rising, depth, queue
        self.tails: dict[int, int] = {}
        self.mins: list[int] = []

    def start_symbol(self) -> None:
        """Suffixes of another first character share nothing with those before."""
        self.tails, self.mins = {}, []

    def induce(self, rows: np.ndarray) -> None:
        if not len(rows):
            return
        before = rows[:, 0] - 1
        take = np.flatnonzero((before >= 0) & (self.rises[before] == self.rising))
        lcp = rows[:, 1]
        batch = len(self.mins)
        if self.depth:
            self.mins.append(int(lcp.min()))
        if not len(take):
            return
        symbols = self.text[before[take]]
        order = np.argsort(symbols, kind="stable")
        take, symbols = take[order], symbols[order]
        cuts = np.flatnonzero(np.diff(symbols)) + 1
        if not self.depth:
            for part in np.split(np.stack((before[take], np.zeros_like(lcp[take])), 1), cuts):
                self.queue.push(int(self.text[part[0, 0]]), part)
            return
        firsts, lasts = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(take)])) - 1
        lcp = lcp.astype(np.int16 if self.depth < 2**15 else lcp.dtype)
        shared = np.zeros(len(take), np.int32 if self.depth < 2**31 else np.int64)
        later = np.ones(len(take), bool)
        later[firsts] = False
        inner = np.flatnonzero(later)
        shared[inner] = _range_min(lcp, take[inner - 1] + 1, take[inner])
        head, tail = np.minimum.accumulate(lcp), np.minimum.accumulate(lcp[::-1])[::-1]
        rows = np.stack((before[take], np.minimum(shared + 1, self.depth)), 1).astype(self.queue.kind)
        for first, last in zip(firsts.tolist(), lasts.tolist()):
            symbol = int(symbols[first])
            known = self.tails.get(symbol)
            carried = 0 if known is None else min(known[1], int(head[take[first]]), *self.mins[known[0] + 1 : batch])
            rows[first, 1] = min(carried + 1, self.depth)
            at = take[last] + 1
            self.tails[symbol] = (batch, int(tail[at]) if at < len(lcp) else self.depth)
            self.queue.push(symbol, rows[first : last + 1])


def _range_min(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Minimum of ``values`` between each ``low`` and ``high``, both included."""
    out, width = np.empty(len(low), values.dtype), high - low + 1
    level, size = values, 1
    while len(width):
        now = np.flatnonzero((width >= size) & (width < 2 * size))
        out[now] = np.minimum(level[low[now]], level[high[now] - size + 1])
        if 2 * size > len(values) or 2 * size > width.max():
            break
        level, size = np.minimum(level[:-size], level[size:]), 2 * size
    return out


def _sorted_down(text: np.ndarray, rises: np.ndarray, starts: np.ndarray, common: np.ndarray, depth: int,
                 folder: str, held: int) -> Iterator[np.ndarray]:
    """All suffixes from the largest to the smallest as (position, common prefix with the one before).

    ``starts`` are the minima in order, ``common`` their common prefixes. A
    ``depth`` of zero leaves common prefixes out.
    """
    kind = np.int32 if len(text) < 2**31 else np.int64
    queue, falling = DiskQueue(folder, held, kind), DiskQueue(folder, held, kind)
    first = text[starts]
    groups = np.flatnonzero(np.diff(first, prepend=-1)) if len(starts) else np.zeros(0, int)
    minima = {int(first[a]): (a, b) for a, b in zip(groups, np.append(groups[1:], len(starts)))}
    sweep = _Sweep(text, rises, False, depth, queue)
    queue.push(int(text[-1]), np.array([[len(text) - 1, 0]], kind))
    symbols = np.unique(text).tolist()

    def linked(rows: np.ndarray, last: int | None) -> np.ndarray:
        """Measure the first tuple's common prefix anew, as it follows one from elsewhere."""
        rows[0, 1] = 0 if last is None or not depth else _common(text, rows[:1, 0], np.array([last]), depth)[0]
        return rows

    for symbol in symbols:
        sweep.start_symbol()
        last = None
        while len(rows := queue.pop(symbol)):
            rows = linked(rows.copy(), last)
            last = int(rows[-1, 0])
            falling.push(symbol, rows)
            sweep.induce(rows)
        if symbol in minima:
            a, b = minima[symbol]
            sweep.induce(linked(np.stack((starts[a:b], common[a:b]), 1).astype(kind), last))
    queue = DiskQueue(folder, held, kind)
    sweep = _Sweep(text, rises, True, depth, queue)
    for symbol in reversed(symbols):
        sweep.start_symbol()
        last = None
        while len(rows := queue.pop(symbol)):
            rows = linked(rows.copy(), last)
            last = int(rows[-1, 0])
            sweep.induce(rows)
            yield rows
        rows = falling.pop(symbol)
        if len(rows):
            rows = np.stack((rows[::-1, 0], np.append(0, rows[:0:-1, 1])), 1).astype(kind)
            sweep.induce(linked(rows, last))
            yield rows


def _order_in_memory(names: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes of ``names`` and their common prefixes, up to ``depth`` names.

    Each round doubles the names that decide, and sorts only suffixes still alike.
    """
    n = len(names)
    counts = np.bincount(names)
    ranks = [(np.cumsum(counts) - counts)[names]]  # the place of a group's first suffix in the order
    open_ones = np.flatnonzero(counts[names] > 1)
    step = 1
    while step < depth and len(open_ones):
        rank = ranks[-1].copy()
        after = open_ones + step
        keys = rank[open_ones] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        order = np.argsort(keys)
        open_ones, keys = open_ones[order], keys[order]
        old, index = keys // (n + 1), np.arange(len(keys))
        place = old + index - np.maximum.accumulate(np.where(np.diff(old, prepend=-1) != 0, index, 0))
        new = np.diff(keys, prepend=-1) != 0
        rank[open_ones] = np.maximum.accumulate(np.where(new, place, 0))
        alone = new & np.append(new[1:], True)
        open_ones = open_ones[~alone]
        ranks.append(rank)
        step *= 2
    order = np.argsort(ranks[-1], kind="stable")
    common = np.zeros(n, np.int64)
    a, b = order[:-1], order[1:]
    for k in range(len(ranks) - 1, -1, -1):
        x, y = a + common[1:], b + common[1:]
        inside = (np.maximum(x, y) + (1 << k)) <= n
        x, y = np.minimum(x, n - 1), np.minimum(y, n - 1)
        common[1:] += (inside & (ranks[k][x] == ranks[k][y])) << k
    return order, common


def suffixes_down(text: np.ndarray, depth: int, folder: str, held: int = HELD) -> Iterator[np.ndarray]:
    """Suffixes of ``text`` from the largest to the smallest, exact up to ``depth`` characters.

    Yields blocks of (position, common prefix with the suffix before, at most
    ``depth``). Temporary files go to ``folder``; about ``held`` tuples stay in memory.
    """
    if not len(text):
        return
    rises = _rises(text)
    kind = np.int32 if len(text) < 2**31 else np.int64
    minima = (np.flatnonzero(rises[1:] & ~rises[:-1]) + 1).astype(kind)
    if len(minima) < 2:
        yield from _sorted_down(text, rises, minima, np.zeros(len(minima), np.int64), depth, folder, held)
        return
    is_minimum = np.zeros(len(text), bool)
    is_minimum[minima] = True
    rough = minima[np.argsort(text[minima], kind="stable")]
    pieces = np.concatenate([rows[is_minimum[rows[:, 0]], 0] for rows in _sorted_down(
        text, rises, rough, np.zeros(len(rough), np.int64), 0, folder, held)])[::-1]
    number = np.zeros(len(text), kind)
    number[minima] = np.arange(len(minima))
    length = np.append(np.diff(minima) + 1, len(text) - minima[-1] + 1).astype(kind)
    a, b = pieces[:-1], pieces[1:]
    size = length[number[b]]
    alike = (length[number[a]] == size) & (a != minima[-1]) & (b != minima[-1])
    live = np.flatnonzero(alike)
    k = 0
    while len(live):
        same = text[a[live] + k] == text[b[live] + k]
        alike[live[~same]] = False
        k += 1
        live = live[same & (size[live] > k)]
    names = np.empty(len(minima), np.int64)
    names[number[pieces]] = np.concatenate(([0], np.cumsum(~alike)))
    del number, is_minimum, pieces, rough, length, a, b, size, alike
    if len(names) <= held:
        order, common = _order_in_memory(names, depth // 2 + 1)  # minima lie two characters apart at least
    else:
        down = np.concatenate(list(suffixes_down(names, depth, folder, held)))
        order, common = down[::-1, 0], np.append(0, down[:0:-1, 1])
    starts = minima[order]
    ends = np.append(minima, len(text))[np.minimum(order + common, len(minima))]
    shared = ends - starts
    near = np.flatnonzero(shared[1:] < depth) + 1
    shared[near] += _common(text, ends[near], starts[near - 1] + shared[near], depth)
    shared[0] = 0
    yield from _sorted_down(text, rises, starts, np.minimum(shared, depth), depth, folder, held)
