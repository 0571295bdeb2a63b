"""Counting quotient filters over sequences of ids: compact, sorted and without loss.

A sequence starts with a head, its first two ids packed into one number, which is permuted invertibly so that even
frequent sequences spread evenly.  The top bits of the permuted head pick a slice, the next ones the quotient; what is
left of the head and the ids after it are the remainder.  A filter keeps the number of entries per quotient, the
remainders in order and the counters, so equal slices of several filters merge into one.
"""

from __future__ import annotations

import numpy as np

FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # odd, so multiplying by them can be undone


def _rest_hash(rest: np.ndarray) -> np.ndarray:
    """One number for the ids after the head."""
    mixed = np.zeros(len(rest), np.uint64)
    for column in rest.T:
        mixed = (mixed + column + np.uint64(1)) * np.uint64(FACTORS[0])
        mixed ^= mixed >> np.uint64(29)
    return mixed


def permuted(ids: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Permuted heads of 2 * ``bits`` bits, and the other ids, of the rows of ``ids`` (each below 2 ** bits)."""
    mask, half = np.uint64((1 << 2 * bits) - 1), np.uint64(bits)
    rest = ids[:, 2:].astype(np.uint64)
    head = (ids[:, 0].astype(np.uint64) << half | ids[:, 1].astype(np.uint64)) ^ _rest_hash(rest) & mask
    for factor in FACTORS:
        head = head * np.uint64(factor) & mask
        head ^= head >> half
    return head, rest


def restored(head: np.ndarray, rest: np.ndarray, bits: int) -> np.ndarray:
    """The rows of ids that ``permuted`` got."""
    mask, half = np.uint64((1 << 2 * bits) - 1), np.uint64(bits)
    for factor in reversed(FACTORS):
        head = head ^ head >> half
        head = head * np.uint64(pow(factor, -1, 1 << 64)) & mask
    head = head ^ _rest_hash(rest) & mask
    return np.column_stack([head >> half, head & np.uint64((1 << bits) - 1), rest])


def merged(head: np.ndarray, rest: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct entries in order, with their counts summed."""
    if not len(head):
        return head, rest, counts
    order = np.lexsort([*rest.T[::-1], head])
    head, rest, counts = head[order], rest[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], (head[1:] != head[:-1]) | (rest[1:] != rest[:-1]).any(axis=1)]))
    return head[first], rest[first], np.add.reduceat(counts, first)


def _small(numbers: np.ndarray) -> bytes:
    """One byte a number; 255 says that the number follows after all others."""
    return np.minimum(numbers, 255).astype(np.uint8).tobytes() + numbers[numbers >= 255].astype("<u8").tobytes()


def _unsmall(data: bytes, n: int) -> np.ndarray:
    numbers = np.frombuffer(data, np.uint8, n).astype(np.int64)
    numbers[numbers == 255] = np.frombuffer(data, "<u8", offset=n)
    return numbers


def packed(head: np.ndarray, rest: np.ndarray, counts: np.ndarray, low_bits: int) -> dict:
    """The filter of one slice, whose heads vary in their ``low_bits`` lowest bits; entries distinct and in order."""
    quotient_bits = min(low_bits, max(0, len(head).bit_length() - 1))
    remainder_bits = low_bits - quotient_bits
    low = head & np.uint64((1 << low_bits) - 1)
    runs = np.bincount((low >> np.uint64(remainder_bits)).astype(np.int64), minlength=1 << quotient_bits)
    remainders = (low & np.uint64((1 << remainder_bits) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)
    return {"quotient_bits": quotient_bits, "runs": _small(runs),
            "remainders": remainders[:, :(remainder_bits + 7) // 8].tobytes(),
            "rest": rest.astype("<u4").tobytes(), "counts": _small(counts)}


def unpacked(entry: dict, slice_: int, low_bits: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Heads, other ids and counts of a packed filter of sequences of ``length`` ids."""
    quotient_bits = entry["quotient_bits"]
    remainder_bits = low_bits - quotient_bits
    runs = _unsmall(entry["runs"], 1 << quotient_bits)
    n, width = int(runs.sum()), (remainder_bits + 7) // 8
    low = np.zeros((n, 8), np.uint8)
    low[:, :width] = np.frombuffer(entry["remainders"], np.uint8).reshape(n, width)
    quotients = np.repeat(np.arange(len(runs), dtype=np.uint64), runs)
    head = np.uint64(slice_ << low_bits) | quotients << np.uint64(remainder_bits) | low.view("<u8").reshape(n)
    rest = np.frombuffer(entry["rest"], "<u4").reshape(n, length - 2).astype(np.uint64)
    return head, rest, _unsmall(entry["counts"], n)
