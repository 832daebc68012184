"""Batched byte-level BPE tokenisation.

Texts are split into segments, roughly words, at boundaries that no token can span. Segments repeat often in
natural text, so each distinct segment is tokenised once per batch and the results are gathered per text.
"""

import json
import os
import string
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelftrace.llm.batches import lengths_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
BATCH_BYTES = 32 * 2**20

_SEGMENTS_PER_CALL = 2_000
_SCAN_BYTES = 2**20
_UNICODE_SPACES = "".join(filter(str.isspace, map(chr, range(0x3001))))


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read a `tokenizers` JSON definition, defaulting to `DEFAULT_TOKENIZER` in the `TOKENIZER_DIR` directory.

    The definition is serialised with the tasks, so executors do not need the file. Only plain byte-level BPE is
    accepted, because in other models a token can depend on distant text.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = (
        Path(path).read_text(encoding="utf-8") if str(path).endswith(".json") else "{}"
    )
    if not _is_plain_byte_bpe(json.loads(definition)):
        raise ValueError(f"{path} does not hold a plain byte-level BPE tokenizer")
    return definition


def build_tokenizer(definition: str) -> Tokenizer:
    """Build a tokenizer from `definition`, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@dataclass(frozen=True)
class Segments:
    """Dictionary-encoded text segments: text `i` consists of `distinct[sequence[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.StringArray
    sequence: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Segments":
        """Split `texts` into segments. The input must not contain nulls."""
        texts = texts.cast(pa.string())
        text_offsets = np.frombuffer(texts.buffers()[1], np.int32)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        content = texts.buffers()[2][text_offsets[0] : text_offsets[-1]]
        text_offsets = text_offsets - text_offsets[0]
        is_boundary = np.zeros(len(content) + 1, bool)
        for start in range(0, len(content), _SCAN_BYTES):
            split_mask = _find_safe_split_points(
                content[start : start + _SCAN_BYTES + 2].to_pybytes()
            )
            is_boundary[start + 2 : start + 2 + len(split_mask)] = split_mask
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        encoded = pa.StringArray.from_buffers(
            len(segment_offsets) - 1, pa.py_buffer(segment_offsets), content
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(segment_offsets, text_offsets),
        )

    def gather(
        self, values: pa.ListArray, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Given `values` per distinct segment, return the flattened values and offsets of texts `start` to `stop`."""
        offsets = self.offsets[start : stop + 1]
        gathered = values.take(self.sequence[offsets[0] : offsets[-1]])
        return gathered.values.to_numpy(), gathered.offsets.to_numpy()[
            offsets - offsets[0]
        ].astype(np.int64)


class SegmentEncoder:
    """Encodes short segments to token ids in batches, avoiding the overhead of one library call per segment."""

    def __init__(self, definition: str):
        self._tokenizer = build_tokenizer(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())

    def encode(self, segments: pa.StringArray) -> pa.ListArray:
        """Return each segment's token ids. Tokens cover every byte, so their lengths determine segment boundaries."""
        id_chunks = [np.empty(0, np.uint32)]
        for start in range(0, len(segments), _SEGMENTS_PER_CALL):
            words = segments.slice(start, _SEGMENTS_PER_CALL).to_pylist()
            [encoding] = self._tokenizer.encode_batch_fast(
                [words], is_pretokenized=True, add_special_tokens=False
            )
            id_chunks.append(np.array(encoding.ids, np.uint32))
        ids = np.concatenate(id_chunks)
        starts = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets(pc.binary_length(segments).to_numpy()),
        )
        return pa.ListArray.from_arrays(starts.astype(np.int32), ids)


def _find_safe_split_points(content: bytes) -> np.ndarray:
    """Return a mask over `content[2:]` marking the bytes before which a split cannot change the tokenisation.

    A split is safe where whitespace follows a visible character, and where a comma or full stop follows a letter.
    """

    def byte_mask(members: bytes) -> np.ndarray:
        return np.frombuffer(
            content.translate(bytes(byte in members for byte in range(256))), bool
        )

    may_end_space = byte_mask(bytes(space.encode()[-1] for space in _UNICODE_SPACES))
    # No two-byte character above U+00BF is whitespace.
    is_visible_lead_byte = byte_mask(bytes(range(0xC3, 0xE0)))
    follows_visible = ~may_end_space[1:-1] | is_visible_lead_byte[:-2]
    follows_letter = byte_mask(string.ascii_letters.encode())[1:-1]
    return (byte_mask(b" \n")[2:] & follows_visible) | (
        byte_mask(b",.")[2:] & follows_letter
    )


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config.get("model", {})
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            config.get("normalizer")
            or pre_tokenizer.get("add_prefix_space")
            or any(map(model.get, unsupported_options))
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n,.")
            for token in config.get("added_tokens", [])
        )
    )
