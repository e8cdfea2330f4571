"""A cuckoo filter: a set of hashes in two bytes each that can also forget, with rare false hits and no misses."""

from __future__ import annotations

from array import array

SLOTS = 4
KICKS = 200


class CuckooTable:
    """A filter of fixed size. Each hash has 16 bits stored in one of the four slots of one of two buckets."""

    def __init__(self, buckets: int, slots: array | None = None):
        self.mask = buckets - 1  # the number of buckets is a power of two
        self.slots = slots or array("H", bytes(2 * SLOTS * buckets))

    def places(self, h: int) -> tuple[int, int, int]:
        """The stored bits (never zero, which marks a free slot) and both buckets."""
        mark = (h & 0xFFFF) or 1
        first = (h >> 16) & self.mask
        return mark, first, self.other(first, mark)

    def other(self, bucket: int, mark: int) -> int:
        return (bucket ^ mark * 0x5BD1E995) & self.mask

    def __contains__(self, h: int) -> bool:
        mark, *buckets = self.places(h)
        return any(mark in self.slots[b * SLOTS:b * SLOTS + SLOTS] for b in buckets)

    def swap(self, bucket: int, old: int, new: int) -> bool:
        """Puts ``new`` in place of one ``old`` of a bucket."""
        for i in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
            if self.slots[i] == old:
                self.slots[i] = new
                return True
        return False

    def add(self, h: int) -> bool:
        """False, with nothing changed, if no room can be made."""
        mark, first, second = self.places(h)
        if self.swap(first, 0, mark) or self.swap(second, 0, mark):
            return True
        moved, bucket = [], second
        for kick in range(KICKS):
            i = bucket * SLOTS + kick % SLOTS
            moved.append((i, self.slots[i]))
            self.slots[i], mark = mark, self.slots[i]
            bucket = self.other(bucket, mark)
            if self.swap(bucket, 0, mark):
                return True
        for i, mark in reversed(moved):
            self.slots[i] = mark
        return False

    def discard(self, h: int) -> bool:
        mark, first, second = self.places(h)
        return self.swap(first, mark, 0) or self.swap(second, mark, 0)


class CuckooFilter:
    """A filter that grows: when a table is full, another one is opened beside it.

    Remove only what was added, and as often as it was added: then a hash that is held is always
    found. This needs tables of one size, as hashes with the same bits and buckets stand for each other.
    """

    def __init__(self, tables: list[CuckooTable] | None = None, buckets: int = 1 << 14):
        self.tables = tables or [CuckooTable(buckets)]

    def __contains__(self, h: int) -> bool:
        return any(h in t for t in self.tables)

    def add(self, h: int) -> None:
        while not self.tables[-1].add(h):
            self.tables.append(CuckooTable(self.tables[-1].mask + 1))

    def discard(self, h: int) -> None:
        any(t.discard(h) for t in self.tables)

    def to_bytes(self) -> list[bytes]:
        return [t.slots.tobytes() for t in self.tables]

    @classmethod
    def from_bytes(cls, tables: list[bytes]) -> CuckooFilter:
        return cls([CuckooTable(len(t) // (2 * SLOTS), array("H", t)) for t in tables])
