"""Byte-level BPE tokenizers loaded from tiktoken rank files."""

import re
from base64 import b64decode
from dataclasses import dataclass, field
from functools import cache, lru_cache
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import tiktoken

from tenderline.llm.arrays import Ragged, from_lists
from tenderline.llm.word_cache import WordCache, split_before_spaces

# GPT-2 pre-tokenization pattern, applied before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches the pre-token that SPLIT_PATTERN produces for a long whitespace run, which can overflow tiktoken's
# regex stack. Unlike Python, tiktoken does not treat the separator controls U+001C to U+001F as whitespace.
LONG_WHITESPACE_PATTERN = re.compile(r"([^\S\x1c-\x1f]{256,}(?![\S\x1c-\x1f]))")


@dataclass(frozen=True)
class BytePairTokenizer:
    """A BPE tokenizer whose vocabulary is serialized with the tasks, so executors do not need the rank file."""

    name: str
    ranks: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str | Path) -> "BytePairTokenizer":
        """Load a tokenizer from the rank file at `path`."""
        return cls(Path(path).stem, Path(path).read_bytes())

    @property
    def version(self) -> str:
        """The tokenizer name plus a vocabulary digest, which changes whenever token ids could change."""
        return f"{self.name}@{sha256(self.ranks).hexdigest()[:8]}"

    @property
    def end_of_text(self) -> int:
        """The end-of-text token id, one above the highest vocabulary id. Encoding never produces it."""
        return 1 + max(map(int, self.ranks.split()[1::2]))

    def encoding(self, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
        """Build the equivalent `tiktoken.Encoding`, for encoding single texts and for decoding."""
        ranks = {
            b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.ranks.splitlines())
        }
        return tiktoken.Encoding(
            self.name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text to token ids without truncation.

        Words and whitespace runs may be of any length. Null texts become empty rows.
        """
        words, bounds = split_before_spaces(texts)
        tokens = from_lists(_get_word_cache(self).get(words))
        return Ragged(tokens.values, tokens.bounds[bounds])


@lru_cache(maxsize=3)
def _get_word_cache(tokenizer: BytePairTokenizer) -> WordCache:
    default_encoding = tokenizer.encoding()
    get_whitespace_encoding = cache(lambda: tokenizer.encoding(r"\s+"))

    def encode_word(word: str) -> list[int]:
        token_ids = []
        for i, part in enumerate(LONG_WHITESPACE_PATTERN.split(word)):
            token_ids += (
                get_whitespace_encoding() if i % 2 else default_encoding
            ).encode_ordinary(part)
        return token_ids

    def encode_words(words: pa.Array) -> pa.Array:
        token_ids = [
            encode_word(word.decode(errors="replace"))
            for word in words.to_numpy(zero_copy_only=False)
        ]
        return pa.array(token_ids, pa.list_(pa.int32()))

    return WordCache(encode_words)
