"""Range asymmetric numeral coding of token ids with static tables, vectorised over lanes.

Token ``i`` of a block belongs to lane ``i % lanes``; all lanes of a row are
coded in one numpy step. A block's checkpoints hold every lane's state and the
position in the word stream at some rows, so decoding can start there. Blocks
share one frequency table but are otherwise independent.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

LANES = 1024
ROWS_PER_CHECKPOINT = 256
LOW, WORD = 1 << 31, 32


@dataclass
class FrequencyTable:
    """Shares of 2**precision slots: ``slots[k]`` of them for token id ``symbols[k]``."""

    symbols: np.ndarray
    slots: np.ndarray
    precision: int

    @staticmethod
    def of(ids: np.ndarray) -> FrequencyTable:
        """Slots in proportion to how often each id occurs, at least one for each."""
        counts = np.bincount(ids)
        symbols = np.flatnonzero(counts)
        precision = max(16, int(len(symbols)).bit_length() + 3)
        spare = (1 << precision) - 1 - len(symbols)  # one slot stays free, so that states fit 63 bits
        slots = 1 + counts[symbols] * spare // max(1, len(ids))
        return FrequencyTable(symbols, slots, precision)

    def starts(self) -> np.ndarray:
        return np.cumsum(self.slots) - self.slots


class Encoder:
    def __init__(self, table: FrequencyTable):
        self._bits = table.precision
        self._slots = np.zeros(int(table.symbols.max(initial=0)) + 1, np.int64)
        self._starts = self._slots.copy()
        self._slots[table.symbols] = table.slots
        self._starts[table.symbols] = table.starts()

    def block(self, ids: np.ndarray) -> dict:
        """One coded block: token count, checksum of the ids, word stream, checkpoints."""
        slots, starts = self._slots[ids], self._starts[ids]
        limits = slots << (63 - self._bits)
        state = np.full(min(LANES, max(1, len(ids))), LOW, np.int64)
        words, written, checkpoints = [], 0, []
        for row in range((len(ids) - 1) // LANES, -1, -1):  # the last row first: decoding runs forward
            here = slice(row * LANES, min(len(ids), (row + 1) * LANES))
            share = slots[here]
            x = state[: len(share)]
            full = np.flatnonzero(x >= limits[here])
            if len(full):
                out = x.take(full)
                words.append(out.astype("<u4"))
                written += len(out)
                x[full] = out >> WORD
            turns = (x.view(np.uint64) // share.view(np.uint64)).view(np.int64)
            x[:] = (turns << self._bits) + (x - turns * share) + starts[here]
            if row % ROWS_PER_CHECKPOINT == 0:
                checkpoints.append({"row": row, "word": written, "states": state.astype("<i8").tobytes()})
        for mark in checkpoints:
            mark["word"] = written - mark["word"]
        return {
            "n_tokens": len(ids),
            "crc32": zlib.crc32(ids.astype("<u4").tobytes()),
            "words": b"".join(w.tobytes() for w in reversed(words)),
            "checkpoints": checkpoints[::-1],
        }


class Decoder:
    def __init__(self, table: FrequencyTable):
        self._bits = table.precision
        self._symbol = np.repeat(table.symbols.astype("<u4"), table.slots)
        self._slots = np.repeat(table.slots.astype(np.int64), table.slots)
        offset = np.arange(len(self._symbol)) - np.repeat(table.starts(), table.slots)
        self._slots = self._slots << 32 | offset  # one look-up serves both

    def block(self, block: dict) -> np.ndarray:
        """All ids of a block, checked against its checksum."""
        parts = [self.from_checkpoint(block, k) for k in range(len(block["checkpoints"]))]
        ids = np.concatenate(parts) if parts else np.zeros(0, "<u4")
        if len(ids) != block["n_tokens"] or zlib.crc32(ids.tobytes()) != block["crc32"]:
            raise ValueError("a block of token ids does not match its checksum")
        return ids

    def from_checkpoint(self, block: dict, k: int) -> np.ndarray:
        """The ids from checkpoint ``k`` up to the next one (or the block's end)."""
        marks, words = block["checkpoints"], np.frombuffer(block["words"], "<u4")
        at, state = marks[k]["word"], np.frombuffer(marks[k]["states"], "<i8").astype(np.int64)
        first = marks[k]["row"] * LANES
        end = marks[k + 1]["row"] * LANES if k + 1 < len(marks) else block["n_tokens"]
        slots, mask = np.empty(end - first, np.int64), (1 << self._bits) - 1
        for start in range(0, len(slots), LANES):
            slot = slots[start : start + LANES]
            x = state[: len(slot)]
            np.bitwise_and(x, mask, out=slot)
            found = self._slots.take(slot)
            x >>= self._bits
            x *= found >> 32
            x += found & 0xFFFFFFFF
            low = np.flatnonzero(x < LOW)
            if len(low):
                x[low] = x.take(low) << WORD | words[at : at + len(low)]
                at += len(low)
        return self._symbol.take(slots)
