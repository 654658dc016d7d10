"""A cuckoo filter (Fan et al., 2014) that also stores the full key and a record for each fingerprint."""

from array import array
from collections.abc import Iterator

SLOTS_PER_BUCKET = 4

_MAX_KICKS = 100
_EMPTY_SLOT = 0


def _get_fingerprint(digest: bytes) -> int:
    return int.from_bytes(digest[8:10]) or 1


class CuckooFilter[Record]:
    """Stores each digest as a 16-bit fingerprint in one of two buckets. ``buckets`` must be a power of two.

    A digest's first eight bytes determine its primary bucket, and the next two its fingerprint. Either bucket can be
    computed from the other bucket and the fingerprint alone.
    """

    def __init__(self, buckets: int = 16):
        self._reset(buckets)

    def __iter__(self) -> Iterator[tuple[int, bytes, Record]]:
        """Yield the slot, digest and record of every entry."""
        return ((slot, *entry) for slot, entry in enumerate(self._stored) if entry)

    def hits(self, digest: bytes) -> list[int]:
        """Return the candidate slots for ``digest``, with no false negatives and about 1 false positive in 8,000."""
        fingerprint = _get_fingerprint(digest)
        return [
            slot
            for slot in self._slots(self._home(digest), fingerprint)
            if self._tags[slot] == fingerprint
        ]

    def get(self, digest: bytes) -> Record | None:
        """Return the record for ``digest``, or None if absent. Hits are verified against the stored keys."""
        slot = self._find(digest)
        return None if slot is None else self._stored[slot][1]

    def insert(self, digest: bytes, record: Record) -> None:
        """Insert a digest that is not already present. If no slot can be freed, rebuild at twice the size."""
        fingerprint = _get_fingerprint(digest)
        entry = (digest, record)
        bucket = self._home(digest)
        for kick in range(_MAX_KICKS):
            for slot in self._slots(bucket, fingerprint):
                if self._tags[slot] == _EMPTY_SLOT:
                    self._tags[slot], self._stored[slot] = fingerprint, entry
                    return
            victim_slot = (
                bucket * SLOTS_PER_BUCKET + (fingerprint + kick) % SLOTS_PER_BUCKET
            )
            fingerprint, self._tags[victim_slot] = self._tags[victim_slot], fingerprint
            entry, self._stored[victim_slot] = self._stored[victim_slot], entry
            bucket = self._other(bucket, fingerprint)

        # Rehash from the stored keys, since a fingerprint alone does not determine its bucket in a larger table.
        entries = [entry, *filter(None, self._stored)]
        self._reset(2 * self.buckets)
        for existing_entry in entries:
            self.insert(*existing_entry)

    def restore(self, slot: int, digest: bytes, record: Record) -> None:
        """Restore an entry to the slot it occupied in a filter with the same number of buckets."""
        self._tags[slot], self._stored[slot] = _get_fingerprint(digest), (
            digest,
            record,
        )

    def delete(self, digest: bytes) -> None:
        """Remove ``digest`` if present. Other digests with the same fingerprint are unaffected."""
        if (slot := self._find(digest)) is not None:
            self._tags[slot], self._stored[slot] = _EMPTY_SLOT, None

    def _reset(self, buckets: int) -> None:
        self.buckets = buckets
        self._tags = array("H", [_EMPTY_SLOT]) * (buckets * SLOTS_PER_BUCKET)
        self._stored: list[tuple[bytes, Record] | None] = [None] * len(self._tags)

    def _find(self, digest: bytes) -> int | None:
        return next(
            (slot for slot in self.hits(digest) if self._stored[slot][0] == digest),
            None,
        )

    def _home(self, digest: bytes) -> int:
        return int.from_bytes(digest[:8]) % self.buckets

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ fingerprint * 0x5BD1E995) % self.buckets

    def _slots(self, bucket: int, fingerprint: int) -> list[int]:
        candidate_buckets = dict.fromkeys((bucket, self._other(bucket, fingerprint)))
        return [
            candidate * SLOTS_PER_BUCKET + offset
            for candidate in candidate_buckets
            for offset in range(SLOTS_PER_BUCKET)
        ]
