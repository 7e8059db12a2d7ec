"""Byte-level BPE encoding and decoding.

Each word starts as a doubly linked list of bytes. A priority queue holds all mergeable adjacent pairs,
ordered by merge rank and then position. Each merge unlinks one symbol and enqueues up to two new
pairs; stale entries stay in the queue and are skipped when popped (lazy deletion). Encoding a word of
n bytes therefore takes O(n log n) time. Decoding concatenates the vocabulary's byte strings.
"""

import json
import re
from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from supplyops.llm.batches import (
    concat_segments,
    to_byte_buffer,
    map_batches,
    to_python_list,
    select_sanitized_texts,
    broadcast_model,
)
from supplyops.llm.tokens import TOKEN_ID_DTYPE, WordwiseEncoder, pack_token_ids

# Byte-level pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Vocabulary files map these bytes to the same code point, and the rest to consecutive code points from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

UNLINKED = -1


class BytePairCodec:
    """A byte-level BPE vocabulary with merges in priority order and special tokens that are matched literally."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[str, int],
    ):
        self._byte_ids = [ids[bytes([byte])] for byte in range(256)]
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self._merged = [ids[left + right] for left, right in merges]
        self._special = dict(special_tokens)
        literals = (
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self._special_pattern = re.compile(f"({literals})")
        # Letter classes vary by Unicode version, so use the tokenizers library's own regex engine to match its splits.
        self._splitter = Split(Regex(SPLIT_PATTERN), "isolated")
        id_to_bytes = {token_id: piece for piece, token_id in ids.items()} | {
            n: text.encode() for text, n in special_tokens.items()
        }
        self.spellings = pa.array(
            [id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 1)],
            pa.large_binary(),
        )

    @classmethod
    def load(cls, path: str | Path) -> "BytePairCodec":
        """Read a tokenizer file in the JSON format of the tokenizers library. Truncation and padding are ignored."""
        config = json.loads(Path(path).read_text("utf-8"))
        _validate_byte_level_bpe(config)
        non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        byte_decoder = {0x100 + i: byte for i, byte in enumerate(non_printable)}
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocabulary = {
            piece: token_id
            for piece, token_id in config["model"]["vocab"].items()
            if piece not in special_tokens
        }
        piece_bytes = {
            piece: piece.translate(byte_decoder).encode("latin-1")
            for piece in vocabulary
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [(piece_bytes[left], piece_bytes[right]) for left, right in pairs]
        return cls(
            {piece_bytes[piece]: token_id for piece, token_id in vocabulary.items()},
            merges,
            special_tokens,
        )

    def encode(self, text: str) -> list[int]:
        ids = []
        for i, segment in enumerate(self._special_pattern.split(text)):
            if i % 2:
                ids.append(self._special[segment])
            else:
                for word, _ in self._splitter.pre_tokenize_str(segment):
                    ids += self.merge(word.encode())
        return ids

    def merge(self, word: bytes) -> list[int]:
        """Apply the merges to one word, lowest rank first, breaking ties from left to right."""
        get_rank = self._ranks.get
        merged_ids = self._merged
        # The last entry is a sentinel for both ends of the list, since index -1 also points to it.
        symbols = [*map(self._byte_ids.__getitem__, word), UNLINKED]
        prev_pos = list(range(-1, len(word)))
        next_pos = [*range(1, len(word) + 1), -1]
        queue = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, zip(symbols, symbols[1:])))
            if rank is not None
        ]
        heapify(queue)
        while queue:
            rank, pos = heappop(queue)
            successor = next_pos[pos]
            if get_rank((symbols[pos], symbols[successor])) != rank:
                continue
            symbol = symbols[pos] = merged_ids[rank]
            symbols[successor] = UNLINKED
            left, right = prev_pos[pos], next_pos[successor]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := get_rank((symbols[left], symbol))) is not None:
                heappush(queue, (rank, left))
            if (rank := get_rank((symbol, symbols[right]))) is not None:
                heappush(queue, (rank, pos))
        return [symbol for symbol in symbols if symbol != UNLINKED]


def encode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize each row without a shuffle, returning ``doc_id`` and ``ids`` (packed as described in `tokens`).

    Null or empty text produces no ids. Special tokens that appear literally in the text are encoded as their ids.
    """
    encoder = broadcast_model(
        docs.sparkSession,
        WordwiseEncoder(lambda words: pack_token_ids(map(codec.encode, words))),
    )
    return map_batches(
        select_sanitized_texts(docs),
        lambda batch: {
            "doc_id": batch["doc_id"],
            "ids": encoder.value.encode(batch["text"]),
        },
        "doc_id long, ids binary",
    )


def decode(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each row, returning ``doc_id``, ``ids`` and the decoded ``text``, including special tokens.

    Null ids decode to an empty string. Out-of-vocabulary ids and a truncated trailing id are skipped,
    and invalid UTF-8 is replaced with U+FFFD.
    """
    token_bytes = pa.concat_arrays(
        [codec.spellings, pa.array([b""], pa.large_binary())]
    )

    def decode_batch(batch: pa.RecordBatch) -> dict:
        aligned_ids = [
            ids[: len(ids) - len(ids) % TOKEN_ID_DTYPE.itemsize]
            for ids in to_python_list(batch["ids"].fill_null(b""))
        ]
        data, offsets = to_byte_buffer(pa.array(aligned_ids, pa.large_binary()))
        ids = np.minimum(data.view(TOKEN_ID_DTYPE), len(token_bytes) - 1)
        text_bytes = to_python_list(
            concat_segments(token_bytes, ids, offsets // TOKEN_ID_DTYPE.itemsize)
        )
        return {
            "doc_id": batch["doc_id"],
            "ids": batch["ids"],
            "text": [t.decode(errors="replace") for t in text_bytes],
        }

    df = encoded.select(col("doc_id").cast("long").alias("doc_id"), "ids")
    return map_batches(df, decode_batch, "doc_id long, ids binary, text string")


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        ),
        *(re.search(r"\s", token["content"]) for token in config["added_tokens"]),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normaliser, affixes, dropout or spaced tokens"
        )
