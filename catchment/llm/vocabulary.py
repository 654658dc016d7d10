"""Shared tokenizer utilities: resolving vocabulary file paths and caching encoded segments."""

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc

_CACHE_BYTES = 16 << 20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.

    The file is read only on the driver.
    """
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class SegmentCache:
    """Caching encoder for texts split into segments that can be tokenized independently.

    ``encode`` returns the serialized token ids of each segment in a batch, and receives only cache misses. The
    cache is cleared whenever it exceeds a fixed size.
    """

    def __init__(self, encode: Callable[[pa.StringArray], pa.BinaryArray]):
        self._encode = encode
        self._clear()

    @classmethod
    def one_by_one(cls, encode: Callable[[str], bytes]) -> "SegmentCache":
        """Create a cache from a function that encodes one segment at a time."""
        return cls(
            lambda segments: pa.array(
                list(map(encode, segments.to_numpy(zero_copy_only=False))), pa.binary()
            )
        )

    def texts(self, texts: pa.ListArray) -> pa.BinaryArray:
        """Return the serialized token ids of each text, given as a list of segments."""
        return pc.binary_join(
            pa.ListArray.from_arrays(texts.offsets, self.segments(texts.values)), b""
        )

    def segments(self, segments: pa.StringArray) -> pa.BinaryArray:
        """Return the serialized token ids of each segment."""
        if self._known.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._clear()
        # Dictionary indices are assigned in order of first appearance, so cached segments keep their indices.
        num_cached = len(self._known)
        dict_array = pa.concat_arrays([self._known, segments]).dictionary_encode()
        self._ids = pa.concat_arrays(
            [self._ids, self._encode(dict_array.dictionary[num_cached:])]
        )
        self._known = dict_array.dictionary
        return self._ids.take(dict_array.indices[num_cached:])

    def _clear(self) -> None:
        self._known, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())
