"""Tokenize batches of texts, encoding each distinct word only once.

Token ids are stored as one binary value per text, four little-endian bytes per id. This is the layout
that data loaders memory-map; read it with ``numpy.frombuffer(ids, "<u4")``.
"""

import os
import string
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from supplyops.llm.batches import (
    sizes_to_offsets,
    concat_segments,
    from_byte_buffer,
    to_byte_buffer,
    to_python_list,
)
from supplyops.llm.words import WordCache, build_byte_mask, find_word_spans

TOKEN_ID_DTYPE = np.dtype("<u4")
WORDS_PER_CALL = 200
PROBE_WORDS = ["It's", " one", "  two,", "\n\n3", "\tfour", " "]

# Non-ASCII Unicode whitespace, and the second-to-last byte of each character's UTF-8 encoding.
NON_ASCII_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
SPACE_PENULTIMATE_BYTES = build_byte_mask(
    bytes(chr(space).encode()[-2] for space in NON_ASCII_SPACES)
)


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path to a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"name the folder that holds {name}, as an argument or in TOKENIZER_DIR"
        )
    return Path(folder, name)


def pack_token_ids(id_lists: Iterable[list[int]]) -> pa.Array:
    return pa.array(
        [pack(f"<{len(ids)}I", *ids) for ids in id_lists], pa.large_binary()
    )


class WordwiseEncoder:
    """Encodes texts with any tokenizer whose tokens never span a word and its trailing whitespace.

    Texts are split at those boundaries. ``encode_words`` receives only the uncached words, each with
    its leading whitespace, and returns their packed token ids.
    """

    def __init__(self, encode_words: Callable[[list[str]], pa.Array]):
        self._ids_of = WordCache(
            lambda words: encode_words(to_python_list(words.cast(pa.large_string())))
        )

    @classmethod
    def load(cls, path: str | Path) -> "WordwiseEncoder":
        """Load an encoder from a ``tokenizers`` file, disabling truncation, padding and added special tokens."""
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.post_processor = None
        if (
            sum((tokenizer.encode(word).ids for word in PROBE_WORDS), [])
            != tokenizer.encode("".join(PROBE_WORDS)).ids
        ):
            raise ValueError(f"{path} does not end its tokens before white space")
        return cls(
            lambda words: pa.concat_arrays(
                [_encode_joined(tokenizer, run) for run in _split_joinable_runs(words)]
            )
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        data, offsets = to_byte_buffer(texts)
        starts, ends, _ = find_word_spans(data, offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            ends[~SPACE_PENULTIMATE_BYTES[data[np.maximum(ends - 2, starts)]]]
        ] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_byte_buffer(data, boundaries).dictionary_encode()
        return concat_segments(
            self._ids_of(words.dictionary),
            words.indices,
            np.searchsorted(boundaries, offsets),
        )


def _split_joinable_runs(words: list[str]) -> Iterator[list[str]]:
    """Yield runs of words that can be concatenated without changing their word boundaries."""
    start = 0
    for i, (previous, word) in enumerate(pairwise(words), 1):
        if (
            i - start == WORDS_PER_CALL
            or previous[-1].isspace()
            or word[0] not in string.whitespace
        ):
            yield words[start:i]
            start = i
    yield words[start:]


def _encode_joined(tokenizer: Tokenizer, words: list[str]) -> pa.Array:
    """Encode the words in a single tokenizer call, which is much cheaper than one call per word."""
    encoding = tokenizer.encode("".join(words))
    token_starts = [start for start, _ in encoding.offsets]
    offsets = np.searchsorted(token_starts, sizes_to_offsets(list(map(len, words))))
    return from_byte_buffer(
        np.array(encoding.ids, TOKEN_ID_DTYPE), offsets * TOKEN_ID_DTYPE.itemsize
    )
