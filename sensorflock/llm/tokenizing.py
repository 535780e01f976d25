"""Turning texts into token ids inside tasks."""

import os
import struct
from collections.abc import Collection, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")

_CLOSING_MARKS = b".,;:!?"
_WORDS_PER_CALL = 256
_REMEMBERED_BYTES = 96 * 2**20
_BYTES_PER_ENTRY = 110
_PROBE = "Probing CamelCase,  it's 2024:\nthe café (naïve) isn't; here! Why? End."


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_ids_to_bytes(ids: Sequence[int]) -> bytes:
    """Token ids as ``ID_TYPE``."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """A ``tokenizers`` definition that can be broadcast, so executors need no copy of its file."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        """The ids of each UTF-8 text as ``ID_TYPE``, without special tokens added. Invalid bytes read as U+FFFD."""
        decoded = (text.as_py().decode(errors="replace") for text in texts)
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in decoded
        )
        return pa.array(
            [token_ids_to_bytes(encoding.ids) for encoding in encodings], pa.binary()
        )


class WordEncoder(Encoder):
    """The same ids many times faster, for tokenizers that lower-case, drop white space and keep runs of letters whole.

    These give a text the ids of its words, so a worker encodes each distinct word once and remembers it. Memory is
    bounded by forgetting the words met last, which are the rarest. A tokenizer that fails a probe is refused.
    """

    def __init__(self, path: str):
        super().__init__(path)
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0
        probe = pa.array([_PROBE.encode()])
        if self.encode(probe) != super().encode(probe):
            raise ValueError(f"{path} does not encode word by word")

    def encode(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        split = pc.ascii_split_whitespace(texts.view(pa.string()))
        words = split.flatten().view(pa.binary()).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([word for word in distinct if word not in self._known])
        ids = pa.array([self._known[word] for word in distinct], pa.binary()).take(
            words.indices
        )
        self._forget()
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), b"")

    def _learn(self, words: Collection[bytes]) -> None:
        """A mark after a letter is a word of its own, and plain letters can go straight to the tokenizer's model."""
        marked = [
            word
            for word in words
            if word[-2:-1].isalpha() and word[-1] in _CLOSING_MARKS
        ]
        halves = {
            half
            for word in marked
            for half in (word[:-1], word[-1:])
            if half not in self._known
        }
        unmarked = halves.union(words).difference(marked)
        tokenize = self._tokenizer.model.tokenize
        plain = [word for word in unmarked if word.isalpha()]
        self._remember(
            plain,
            [
                token_ids_to_bytes(
                    [token.id for token in tokenize(word.lower().decode())]
                )
                for word in plain
            ],
        )
        for group in batched(unmarked.difference(plain), _WORDS_PER_CALL):
            self._remember(group, self._in_full(group))
        self._remember(
            marked, [self._known[word[:-1]] + self._known[word[-1:]] for word in marked]
        )

    def _in_full(self, words: Sequence[bytes]) -> list[bytes]:
        """The ids of each word, from one call of the whole tokenizer."""
        decoded = [word.decode(errors="replace") for word in words]
        encoding = self._tokenizer.encode(" ".join(decoded), add_special_tokens=False)
        word_ends = np.cumsum([len(word) + 1 for word in decoded])
        cuts = (
            np.searchsorted(
                [end for _, end in encoding.offsets], word_ends, side="right"
            )
            * ID_TYPE.itemsize
        )
        ids = token_ids_to_bytes(encoding.ids)
        return [ids[start:end] for start, end in pairwise([0, *cuts.tolist()])]

    def _remember(self, words: Sequence[bytes], ids: Sequence[bytes]) -> None:
        self._known.update(zip(words, ids))
        self._known_bytes += (
            sum(map(len, words)) + sum(map(len, ids)) + _BYTES_PER_ENTRY * len(words)
        )

    def _forget(self) -> None:
        if self._known_bytes > _REMEMBERED_BYTES:
            while self._known_bytes > 0.75 * _REMEMBERED_BYTES:
                word, ids = self._known.popitem()
                self._known_bytes -= len(word) + len(ids) + _BYTES_PER_ENTRY
