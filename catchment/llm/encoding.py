"""Encode texts as serialized token id arrays using the Hugging Face ``tokenizers`` library."""

import string
import struct
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from catchment.llm.batches import TextFunction
from catchment.llm.vocabulary import SegmentCache

# Latin, Greek and Cyrillic letters. None of them combines with an adjacent character during normalisation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))

_PROBE_TEXT = f" It's  a\ttest,\r\nof 12 3\v\N{COMBINING ACUTE ACCENT}e \fΟΣ . .\nMixedCase{string.punctuation}"

_STRUCT_CODES = {"<u2": "H", "<u4": "I"}


@dataclass(frozen=True)
class Encoding:
    """Configuration for encoding texts as serialized token id arrays. Create one with :meth:`load`."""

    tokenizer_json: str
    end_id: int
    dtype: str
    by_word: bool

    @classmethod
    def load(
        cls, tokenizer_path: str, end_id: int, *, by_word: bool = False
    ) -> "Encoding":
        """Load a ``tokenizers`` file. The encoding adds no special tokens and appends ``end_id`` to each document.

        With ``by_word``, each distinct word is encoded once per task, which is several times faster. This requires a
        tokenizer that discards whitespace and splits letters from punctuation. Raises ``ValueError`` if the
        tokenizer fails that check on a probe text.
        """
        tokenizer = Tokenizer.from_str(Path(tokenizer_path).read_text(encoding="utf-8"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        dtype = (
            "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        if by_word and not _FastPathEncoder(tokenizer, dtype).works_by_word():
            raise ValueError(
                f"{tokenizer_path} keeps white space or punctuation with letters, so it needs whole texts"
            )
        return cls(tokenizer.to_str(), end_id, dtype, by_word)

    def serializer(self) -> TextFunction:
        """Return a function that maps texts to a single column of serialized token ids."""
        encoder = _FastPathEncoder(Tokenizer.from_str(self.tokenizer_json), self.dtype)
        cache = SegmentCache(encoder.words)
        end_bytes = encoder.serialized([self.end_id])

        def serialize(texts: pa.StringArray) -> list[list[bytes]]:
            if self.by_word:
                return [
                    [
                        ids + end_bytes
                        for ids in cache.texts(
                            pc.ascii_split_whitespace(texts)
                        ).to_pylist()
                    ]
                ]
            return [[encoder.text(text) + end_bytes for text in texts.to_pylist()]]

        return serialize


class _FastPathEncoder:
    """Tokenizer wrapper with a fast path for words made of common letters and optional trailing punctuation.

    The library spends most of its time on normalisation and pre-tokenization. For such words these steps reduce to a
    per-character mapping, so the mapping is precomputed and the word is passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: str):
        self._tokenizer = tokenizer
        self._code = _STRUCT_CODES[dtype]
        self._spellings = {
            ord(letter): parts[0]
            for letter in _LETTERS
            if len(parts := self._split(letter)) == 1
        }
        self._letters = "".join(map(chr, self._spellings))
        tokenize = tokenizer.model.tokenize
        self._stems = SegmentCache.one_by_one(
            lambda stem: self.serialized([token.id for token in tokenize(stem)])
        )
        self._rests = SegmentCache.one_by_one(self.text)

    def text(self, text: str) -> bytes:
        """Encode arbitrary text as serialized token ids."""
        return self.serialized(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )

    def words(self, words: pa.StringArray) -> pa.BinaryArray:
        """Encode each word as serialized token ids. Words must not contain whitespace."""
        stems, punctuation = pc.extract_regex(
            words, f"^(?P<stem>[{self._letters}]+)(?P<marks>[[:punct:]]*)$"
        ).flatten()
        normalised_stems = (
            " ".join(stems.fill_null("").to_numpy(zero_copy_only=False))
            .translate(self._spellings)
            .split(" ")
        )
        stem_ids = self._stems.segments(
            pa.array(normalised_stems[: len(words)], pa.string())
        )
        return pc.binary_join_element_wise(
            stem_ids, self._rests.segments(pc.coalesce(punctuation, words)), b""
        )

    def works_by_word(self) -> bool:
        """Check that per-word and whole-text encoding agree on a probe text with every letter and added token."""
        added_tokens = " ".join(
            f"a{token.content}"
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe_text = (
            f"{_PROBE_TEXT} {self._letters} {self._letters[::-1]}?! {added_tokens}"
        )
        return b"".join(
            self.words(pa.array(probe_text.split())).to_pylist()
        ) == self.text(probe_text)

    def serialized(self, ids: list[int]) -> bytes:
        """Serialize token ids as little-endian integers."""
        return struct.pack(f"<{len(ids)}{self._code}", *ids)

    def _split(self, text: str) -> list[str]:
        """Normalise and pre-tokenize ``text``, returning the pieces that the tokenizer's model would receive."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalised = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [normalised]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(normalised)]
        )
