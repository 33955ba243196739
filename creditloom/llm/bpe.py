"""Byte-pair encoding and decoding with a trained vocabulary, in the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import string
import unicodedata
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import to_list_array, sizes_to_offsets
from creditloom.llm.frames import ship_package, with_text_results
from creditloom.llm.words import slices_by_size

# Two common pre-tokenization patterns: one keeps each word's leading space, the other drops all whitespace.
SPACE_PREFIXED_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BARE_WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
# Possible lead bytes of a UTF-8 whitespace character.
WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
UNSURE, SPACE, VISIBLE, LETTER, PUNCTUATION = range(5)
# Vocabularies map printable Latin-1 bytes to themselves, and all other bytes to consecutive code points from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_TO_UNICODE = {byte: chr(byte) for byte in PRINTABLE_BYTES} | {
    byte: chr(0x100 + index)
    for index, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
}
# Per-worker token ID cache limits: number of chunks and bytes per chunk. A full cache uses about 100 MB.
CACHED_CHUNKS, CACHED_BYTES = 690_000, 48
# Larger batches have a higher share of duplicate chunks, which are encoded only once.
ENCODE_BATCH_BYTES = 2 << 20
MERGED_SENTINEL = -1

NORMALIZERS: dict[str, Callable[[str], str]] = {
    "NFC": partial(unicodedata.normalize, "NFC"),
    "NFD": partial(unicodedata.normalize, "NFD"),
    # Lowercasing is per character, so a capital sigma never becomes a word-final sigma.
    "Lowercase": lambda text: text.replace("Σ", "σ").lower(),
}
COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


class BpeTokenizer:
    """A byte-level BPE tokenizer with normalizers, a word pattern, an optional end-of-word suffix and special tokens.

    Raises ``ValueError`` if the tokenizer file requires any other feature.
    """

    def __init__(self, description: dict):
        model = description["model"]
        added_tokens = description.get("added_tokens") or []
        self._words = regex.compile(
            _get_word_pattern(
                _flatten_steps(description.get("pre_tokenizer"), "pretokenizers")
            )
        )
        noop_step = (
            COLLAPSE_WHITESPACE if self._words.pattern == BARE_WORD_PATTERN else None
        )
        steps = _flatten_steps(description.get("normalizer"), "normalizers")
        self._normalizers = [step["type"] for step in steps if step != noop_step]
        decoder = (description.get("decoder") or {}).get("type")
        _validate_tokenizer_features(model, added_tokens, self._normalizers, decoder)

        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        self._byte_ids = [vocab[BYTE_TO_UNICODE[byte]] for byte in range(256)]
        self._last_byte_ids = [
            vocab[BYTE_TO_UNICODE[byte] + word_suffix] for byte in range(256)
        ]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merged = [vocab[left + right] for left, right in merges]
        # Merge ranks indexed by left symbol, then right symbol. The trailing empty entry is for MERGED_SENTINEL.
        self._ranks: list[dict[int, int]] = [{} for _ in range(max(vocab.values()) + 2)]
        for rank, (left, right) in enumerate(merges):
            self._ranks[vocab[left]][vocab[right]] = rank

        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = regex.compile(
            "(" + ("|".join(map(regex.escape, longest_first)) or "(?!)") + ")"
        )
        self._separator = b"" if decoder else b" "
        self._strings = _build_decode_table(
            vocab | self._special_ids, as_bytes=bool(decoder)
        )
        self._byte_kinds = _byte_kinds([token.encode() for token in self._special_ids])
        self._chunk_ids = _ChunkCache(self._encode_chunk)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> BpeTokenizer:
        """Load a tokenizer file from a local ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
        return cls(
            json.loads(
                Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                    encoding="utf-8"
                )
            )
        )

    def merge(self, word: bytes) -> list[int]:
        """Return the token IDs of one word by applying merges in rank order, leftmost first, in O(n log n) time.

        Symbols form a doubly linked list, and a min-heap holds the rank and position of every mergeable pair.
        The heap uses lazy deletion: entries invalidated by a neighbouring merge are skipped when popped, because the
        pair at their position no longer has their rank.
        """
        ranks = self._ranks
        merged_ids = self._merged
        size = len(word)
        # The trailing sentinel terminates the list at both ends, as index ``size`` and as index -1.
        symbols = [
            *map(self._byte_ids.__getitem__, word[:-1]),
            self._last_byte_ids[word[-1]],
            MERGED_SENTINEL,
        ]
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap = [
            (rank, pos)
            for pos in range(size - 1)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            right_pos = next_pos[pos]
            if ranks[symbols[pos]].get(symbols[right_pos]) != rank:
                continue
            symbols[pos] = symbol = merged_ids[rank]
            symbols[right_pos] = MERGED_SENTINEL
            next_pos[pos] = successor = next_pos[right_pos]
            prev_pos[successor] = pos
            predecessor = prev_pos[pos]
            if (rank := ranks[symbols[predecessor]].get(symbol)) is not None:
                heappush(heap, (rank, predecessor))
            if (rank := ranks[symbol].get(symbols[successor])) is not None:
                heappush(heap, (rank, pos))
        return [symbol for symbol in symbols if symbol != MERGED_SENTINEL]

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Encode each UTF-8 text as token IDs. Special tokens in the text are recognized, but none are added.

        Texts are split into chunks wherever two adjacent bytes guarantee a word boundary: at a space directly before
        a word, and at punctuation directly after a letter. Each distinct chunk is then pre-tokenized and merged once.
        """
        data = b"".join(texts)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        kinds = np.frombuffer(data.translate(self._byte_kinds), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (kinds[:-1] == SPACE) & (kinds[1:] >= VISIBLE)
        is_boundary[1:-1] |= (kinds[:-1] == LETTER) & (kinds[1:] == PUNCTUATION)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(chunk_offsets) - 1, buffers
        ).dictionary_encode()
        encoded = list(
            map(
                self._chunk_ids.__getitem__,
                chunks.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        ids = to_list_array(
            np.frombuffer(b"".join(encoded), np.int32), sizes_to_offsets(sizes)
        ).take(chunks.indices)
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(chunk_offsets, text_offsets)],
        )

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each ID list. Tokens are concatenated as bytes if a decoder is configured, else joined with spaces."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_known = (ids >= 0) & (ids < len(self._strings))
        is_known[is_known] = self._strings.is_valid().to_numpy(zero_copy_only=False)[
            ids[is_known]
        ]
        offsets = sizes_to_offsets(is_known)[
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        texts = pc.binary_join(
            to_list_array(self._strings.take(ids[is_known]), offsets), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _encode_chunk(self, chunk: bytes) -> bytes:
        text = chunk.decode(errors="replace")
        if not any(map(text.__contains__, self._special_ids)):
            return array("i", self._encode_plain(text)).tobytes()
        ids = array("i")
        for part in self._specials.split(text):
            ids.fromlist(
                [self._special_ids[part]]
                if part in self._special_ids
                else self._encode_plain(part)
            )
        return ids.tobytes()

    def _encode_plain(self, text: str) -> list[int]:
        for name in self._normalizers:
            text = NORMALIZERS[name](text)
        return [
            symbol
            for word in self._words.findall(text)
            for symbol in self.merge(word.encode())
        ]


class TiktokenTokenizer(BpeTokenizer):
    """A plain byte-level tokenizer that encodes uncached chunks with ``tiktoken``: the same IDs, five times as fast.

    Token IDs must increase with merge rank. Normalizers and end-of-word suffixes are not supported.
    """

    def __init__(self, description: dict):
        super().__init__(description)
        is_plain = not self._normalizers and self._byte_ids == self._last_byte_ids
        if not is_plain or self._merged != sorted(self._merged):
            raise ValueError("only a plain byte-level vocabulary can be compiled")
        decode_table = _build_decode_table(
            description["model"]["vocab"], as_bytes=True
        ).to_pylist()
        ranks = {
            decode_table[token_id]: token_id
            for token_id in (*self._byte_ids, *self._merged)
        }
        self._compiled = tiktoken.Encoding(
            "own", pat_str=self._words.pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def _encode_plain(self, text: str) -> list[int]:
        # tiktoken's regex engine overflows its stack on very long runs.
        return (
            self._compiled.encode_ordinary(text)
            if len(text) < 10_000
            else super()._encode_plain(text)
        )


def encode(
    documents: DataFrame,
    vocabulary: BpeTokenizer,
    text: str = "text",
    output: str = "ids",
) -> DataFrame:
    """Add or replace the ``output`` column with the token IDs of each text, without a shuffle.

    Null or empty text yields no IDs. Rows are encoded independently, with no truncation or padding.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast(vocabulary)
    schema = f"`{output}` array<int>"
    return with_text_results(
        documents,
        text,
        lambda texts: [broadcast.value.encode(texts)],
        schema,
        ENCODE_BATCH_BYTES,
    )


def encode_to_binary(
    documents: DataFrame,
    vocabulary: BpeTokenizer,
    text: str = "text",
    output: str = "ids",
) -> DataFrame:
    """Like :func:`encode`, but pack the IDs as little-endian 32-bit integers, the format used in training files."""
    broadcast = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_and_pack(texts: list[bytes]) -> list[list[bytes]]:
        return [
            [
                ids.values.to_numpy().astype("<u4").tobytes()
                for ids in broadcast.value.encode(texts)
            ]
        ]

    return with_text_results(
        documents, text, encode_and_pack, f"`{output}` binary", ENCODE_BATCH_BYTES
    )


def decode(
    rows: DataFrame, vocabulary: BpeTokenizer, ids: str = "ids", output: str = "decoded"
) -> DataFrame:
    """Add or replace the ``output`` column with the decoded text of each ID list, without a shuffle.

    Special tokens are preserved. Null and unknown IDs are skipped, a null list yields an empty string, and invalid
    UTF-8 is replaced with U+FFFD.
    """
    ship_package(rows.sparkSession)
    broadcast = rows.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slices_by_size(
                4 * batch.value_lengths().fill_null(0).to_numpy()
            ):
                yield broadcast.value.decode(batch[row_slice])

    return rows.withColumn(output, decode_batches(F.col(ids)))


def round_trip(
    documents: DataFrame, vocabulary: BpeTokenizer, text: str = "text"
) -> DataFrame:
    """Add ``ids`` and ``decoded`` as :func:`encode` and :func:`decode` would, using one Python worker instead of two.

    The decoded text shows how the tokenizer transforms its input and what information is lost.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_and_decode(texts: list[bytes]) -> tuple[pa.ListArray, pa.StringArray]:
        ids = broadcast.value.encode(texts)
        return ids, broadcast.value.decode(ids)

    return with_text_results(
        documents,
        text,
        encode_and_decode,
        "ids array<int>, decoded string",
        ENCODE_BATCH_BYTES,
    )


class _ChunkCache(dict):
    """Cache of packed token IDs by chunk. Evicts the newer half when full, as frequent chunks tend to appear early."""

    def __init__(self, encode_chunk: Callable[[bytes], bytes]):
        self._encode_chunk = encode_chunk

    def __missing__(self, chunk: bytes) -> bytes:
        ids = self._encode_chunk(chunk)
        if len(self) >= CACHED_CHUNKS:
            oldest_entries = dict(islice(self.items(), CACHED_CHUNKS // 2))
            self.clear()
            self.update(oldest_entries)
        if len(chunk) <= CACHED_BYTES:
            self[chunk] = ids
        return ids


def _byte_kinds(special_tokens: list[bytes]) -> bytes:
    """Build the byte classification table. No chunk may end inside a special token or the whitespace before one."""
    kinds = dict.fromkeys(range(256), VISIBLE) | dict.fromkeys(
        string.ascii_letters.encode(), LETTER
    )
    kinds |= dict.fromkeys(WHITESPACE_LEAD_BYTES, UNSURE)
    delimiters = dict.fromkeys(string.punctuation.encode(), PUNCTUATION) | {
        ord(" "): SPACE
    }
    kinds |= {
        byte: kind
        for byte, kind in delimiters.items()
        if not any(byte in token for token in special_tokens)
    }
    return bytes((kinds | {token[0]: UNSURE for token in special_tokens}).values())


def _flatten_steps(component: dict | None, children_key: str) -> list[dict]:
    """Return the steps of a normalizer or pre-tokenizer, flattening nested sequences."""
    if component and component["type"] == "Sequence":
        return [
            step
            for child in component[children_key]
            for step in _flatten_steps(child, children_key)
        ]
    return [component] if component else []


def _get_word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return SPACE_PREFIXED_WORD_PATTERN
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": {"Regex": pattern},
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if pattern in (SPACE_PREFIXED_WORD_PATTERN, BARE_WORD_PATTERN):
            return pattern
    raise ValueError(f"this pre-tokeniser is not supported: {steps}")


def _validate_tokenizer_features(
    model: dict, tokens: list[dict], normalizers: list[str], decoder: str | None
) -> None:
    unsupported = [
        *({model["type"]} - {"BPE"}),
        *(
            option
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            if model.get(option)
        ),
        *(
            option
            for option in ("single_word", "lstrip", "rstrip", "normalized")
            for token in tokens
            if token[option]
        ),
        *(set(normalizers) - set(NORMALIZERS)),
        *({decoder} - {None, "ByteLevel"}),
    ]
    if unsupported:
        raise ValueError(
            f"these tokenizer features are not supported: {', '.join(unsupported)}"
        )


def _build_decode_table(ids: dict[str, int], as_bytes: bool) -> pa.BinaryArray:
    """Map each ID to its raw bytes if ``as_bytes`` is set and the token is byte-level, otherwise to its UTF-8 text."""
    unicode_to_byte = {char: byte for byte, char in BYTE_TO_UNICODE.items()}
    decode_table = [None] * (max(ids.values()) + 1)
    for token, token_id in ids.items():
        is_byte_level = as_bytes and unicode_to_byte.keys() >= set(token)
        decode_table[token_id] = (
            bytes(map(unicode_to_byte.get, token)) if is_byte_level else token.encode()
        )
    return pa.array(decode_table, pa.binary())
