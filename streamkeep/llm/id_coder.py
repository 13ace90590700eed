"""Lossless compression of token ids by context mixing and range coding.

Three models predict each id: the id that last followed the same two ids, the id that last followed the
same single id, and how often each id occurs. The first two learn as they go, and their shares of the code range follow
their recent success. A range coder spends as many bits on an id as the mixed prediction calls for.

Ids are cut into blocks that start with empty models, carry checksums and decode alone. What they have in common, the
frequencies of ids, is stored twice. Blocks advance together, one id each per step, so a step is a few NumPy operations over
all blocks. Encoder and decoder update the same state from ids already coded.
"""

from __future__ import annotations

from collections.abc import Sequence
from zlib import compress, crc32, decompress

import numpy as np

#: Ids per block at most.
BLOCK = 2048
#: Steps after which the shares of the two learning models are brought up to date.
REFRESH = 32
#: Slots for what followed one id and two ids, per block, as powers of two.
SLOTS_1, SLOTS_2 = 9, 10
#: Frequencies add up to at most this power of two, and shares of the code range are counted in parts of ``1 << SHARE``.
TOTAL, SHARE = 20, 16
#: The most that each learning model gets, so that a quarter is always left for the frequencies.
MOST = 3 << SHARE - 3
#: The code range has up to ``WIDE`` bits. At ``NARROW`` bits or fewer, a word of 32 bits is written or read.
WIDE, NARROW = 62, 30
WORD = (1 << 32) - 1


class _Models:
    """What followed each context in each block, and the shares of the two models that learn it."""

    def __init__(self, blocks: int):
        self.base_1, self.base_2 = np.arange(blocks) << SLOTS_1, np.arange(blocks) << SLOTS_2
        self.after_1, self.after_2 = np.zeros(blocks << SLOTS_1, np.uint16), np.zeros(blocks << SLOTS_2, np.uint16)
        self.last = self.before = np.zeros(blocks, np.int64)
        self.share_1 = self.share_2 = np.full(blocks, MOST // 4)
        self.hits_1, self.hits_2 = np.zeros((REFRESH, blocks), bool), np.zeros((REFRESH, blocks), bool)
        self.step = 0

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids that last followed the same two ids and the same one."""
        self.slot_1 = (self.last >> 4 & (1 << SLOTS_1) - 1) + self.base_1
        self.slot_2 = (self.last + (self.before >> 3) >> 2 & (1 << SLOTS_2) - 1) + self.base_2
        return self.after_2[self.slot_2], self.after_1[self.slot_1]

    def learn(self, ids: np.ndarray, hit_2: np.ndarray, hit_1: np.ndarray) -> None:
        """Take in the ids of this step and which of them the models predicted."""
        self.after_2[self.slot_2] = ids
        self.after_1[self.slot_1] = ids
        self.before, self.last = self.last, ids * np.int64(40503)
        at = self.step % REFRESH
        self.hits_2[at], self.hits_1[at] = hit_2, hit_1
        self.step += 1
        if at == REFRESH - 1:
            self.share_2 = _follow(self.share_2, self.hits_2)
            self.share_1 = _follow(self.share_1, self.hits_1)


def _follow(share: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """``share`` moved half of the way to the latest rate of success, within its bounds."""
    latest = (hits.sum(axis=0) << SHARE) // REFRESH
    return np.clip(share + latest >> 1, 64, MOST)


def _shape(n: int) -> tuple[int, int]:
    """Steps and blocks for ``n`` ids."""
    blocks = -(-n // BLOCK)
    return -(-n // max(1, blocks)), blocks


def _frequencies(ids: np.ndarray) -> np.ndarray:
    """Frequency of each id up to the greatest in ``ids``, in parts of ``1 << TOTAL``; at least 1 for ids that occur."""
    times = np.bincount(ids)
    occurs = times > 0
    return occurs * (1 + times * ((1 << TOTAL) - occurs.sum()) // max(1, len(ids)))


def encode(ids: np.ndarray) -> list[bytes]:
    """Code for 16-bit ``ids``: the frequencies, the blocks, and the frequencies again; each part has its CRC-32 in front."""
    steps, blocks = _shape(len(ids))
    often = _frequencies(ids)
    starts = np.cumsum(often) - often
    table = np.full(steps * blocks, ids[-1] if len(ids) else 0, np.uint16)
    table[:len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(blocks, steps).T)
    models, low, span = _Models(blocks), np.zeros(blocks, np.int64), np.full(blocks, 1 << WIDE)
    # No id takes more than 24 bits.
    room = steps * 3 // 4 + 2
    words, written = np.zeros(blocks * room, np.int64), np.arange(blocks) * room
    for now in table:
        two, one = models.predict()
        hit_2, hit_1 = two == now, one == now
        hit_1 &= ~hit_2
        unit = span >> SHARE
        end_2 = unit * models.share_2
        width = unit * models.share_1
        taken = end_2 + width
        miss = np.flatnonzero(~(hit_1 | hit_2))
        start = np.where(hit_2, 0, end_2)
        width = np.where(hit_2, end_2, width)
        used, missed = taken[miss], now[miss]
        part = span[miss] - used >> TOTAL
        start[miss] = used + part * starts[missed]
        width[miss] = part * often[missed]
        low, span = low + start, width
        models.learn(now, hit_2, hit_1)
        full = np.flatnonzero(span <= 1 << NARROW)
        at, done = written[full], low[full]
        words[at] = done >> NARROW
        written[full] = at + 1
        low[full] = (done & (1 << NARROW) - 1) << 32
        span[full] <<= 32
    words[written] = low + (1 << NARROW) - 1 >> NARROW
    while (carry := words >> 32).any():
        words &= WORD
        words[:-1] += carry[1:]
    words, first = words.astype("<u4"), np.arange(blocks) * room
    common = compress(often.astype("<u4").tobytes())
    parts = [common, *(words[a:b + 1].tobytes() for a, b in zip(first, written)), common]
    return [crc32(part).to_bytes(4, "little") + part for part in parts]


def _checked(codes: Sequence[bytes], *places: int) -> bytes:
    """The content of the first undamaged one of the parts at ``places``."""
    for i in places:
        if crc32(codes[i][4:]) == int.from_bytes(codes[i][:4], "little"):
            return codes[i][4:]
    raise ValueError(f"part {places[0]} does not match its checksum")


def decode(codes: Sequence[bytes], n: int, only: Sequence[int] | None = None) -> np.ndarray:
    """The ``n`` ids that :func:`encode` made ``codes`` from, or those of the blocks ``only``, numbered from 0.

    Other blocks are not looked at. Raises ``ValueError`` if a block that is needed is damaged.
    """
    steps, blocks = _shape(n)
    wanted = range(blocks) if only is None else only
    often = np.frombuffer(decompress(_checked(codes, 0, -1)), "<u4").astype(np.int64)
    starts = np.cumsum(often) - often
    id_at = np.repeat(np.arange(len(often), dtype=np.uint16), often)
    parts = [np.frombuffer(_checked(codes, 1 + i), "<u4") for i in wanted]
    room = max(map(len, parts), default=0) + 3
    words = np.zeros((len(parts), room), np.int64)
    for row, part in zip(words, parts):
        row[:len(part)] = part
    # The range starts with 62 bits, so each later word is made of the end of one stored word and most of the next.
    offset = words[:, 0] << 30 | words[:, 1] >> 2
    words = ((words[:, 1:-1] & 3) << 30 | words[:, 2:] >> 2).ravel()
    read = np.arange(len(parts)) * (room - 2)
    table, models, span = np.zeros((steps, len(parts)), np.uint16), _Models(len(parts)), np.full(len(parts), 1 << WIDE)
    for step in range(steps):
        two, one = models.predict()
        unit = span >> SHARE
        end_2 = unit * models.share_2
        width = unit * models.share_1
        taken = end_2 + width
        hit_2, hit_1 = offset < end_2, offset < taken
        miss = np.flatnonzero(~hit_1)
        hit_1 &= ~hit_2
        now = np.where(hit_2, two, one)
        used = taken[miss]
        part = span[miss] - used >> TOTAL
        inside = offset[miss] - used
        missed = id_at[inside // part]
        now[miss] = missed
        offset -= np.where(hit_2, 0, end_2)
        span = np.where(hit_2, end_2, width)
        offset[miss] = inside - part * starts[missed]
        span[miss] = part * often[missed]
        table[step] = now
        models.learn(now, hit_2, hit_1)
        full = np.flatnonzero(span <= 1 << NARROW)
        at = read[full]
        offset[full] = offset[full] << 32 | words[at]
        read[full] = at + 1
        span[full] <<= 32
    places = np.add.outer(np.array(wanted, np.int64) * steps, np.arange(steps)).ravel()
    return table.T.ravel()[places < n]
