"""Byte-level BPE in two steps, so that the expensive merge step runs once per distinct pre-token.

A tokenizer first splits a text into pre-tokens (words, numbers, punctuation, whitespace), then merges the
bytes of each pre-token into subword pieces independently. Pre-tokenization is vectorized here over whole
batches; the ``tokenizers`` library supplies the character classes and applies the merges.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from orderlake.llm.batches import text_bytes

LETTER, NUMBER, OTHER, SPACE = range(4)
# English contraction suffixes that form a pre-token with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Per-task memory limit for the cache of encoded pre-tokens.
CACHE_BYTES = 16 << 20


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and the character class of every code point; a few megabytes shipped with tasks."""

    definition: str
    classes: np.ndarray


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a ``tokenizers`` file, which only needs to exist on the driver."""
    definition = Path(path or default_tokenizer_file()).read_text("utf-8")
    if not _is_plain_byte_level(json.loads(definition)):
        raise ValueError(
            f"{path} is not a byte-level tokenizer without normalizer, prefix space or dropout"
        )
    return Vocabulary(definition, _character_classes())


@dataclass(frozen=True)
class PreTokens:
    """Dictionary-encoded pre-tokens: those of text ``i`` are ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


class Encoder:
    """A per-task tokenizer. Added tokens such as ``<|endoftext|>`` are recognized in texts but never appended."""

    def __init__(self, vocabulary: Vocabulary):
        tokenizer = Tokenizer.from_str(vocabulary.definition)
        added = {
            token.content.encode(): id_
            for id_, token in tokenizer.get_added_tokens_decoder().items()
        }
        self.size = tokenizer.get_vocab_size()
        self._model = tokenizer.model
        self._classes = vocabulary.classes
        self._added = re.compile(
            b"|".join(map(re.escape, sorted(added, key=len, reverse=True)))
            or rb"\A(?!)"
        )
        self._added_ids = dict(
            zip(
                _to_byte_level_strings(pa.array(added, pa.binary())),
                added.values(),
                strict=True,
            )
        )
        self._memo = pa.array([], pa.string()), pa.array([], pa.list_(pa.uint32()))

    def split(self, texts: pa.Array) -> PreTokens:
        data, offsets = text_bytes(texts)
        added_spans = [
            match.span()
            for span in pairwise(offsets.tolist())
            for match in self._added.finditer(data, *span)
        ]
        boundaries = np.zeros(len(data) + 1, bool)
        boundaries[offsets] = boundaries[np.array(added_spans, np.int64)] = True
        starts = _pre_token_starts(data, _byte_classes(data, self._classes), boundaries)
        for start, end in added_spans:
            starts[start + 1 : end] = False
        splits = np.flatnonzero(starts)
        pre_tokens = pa.StringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits.astype(np.int32)), pa.py_buffer(data)
        )
        encoded = pre_tokens.dictionary_encode()
        return PreTokens(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(splits, offsets),
        )

    def count_pieces(self, pre_tokens: pa.Array) -> list[int]:
        tokenize = self._model.tokenize
        added = self._added_ids
        return [
            1 if word in added else len(tokenize(word))
            for word in _to_byte_level_strings(pre_tokens)
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        pre_tokens = self.split(texts)
        pieces = self._pieces(pre_tokens.distinct).take(pre_tokens.codes)
        return pieces.values.to_numpy(), pieces.offsets.to_numpy()[pre_tokens.bounds]

    def _pieces(self, pre_tokens: pa.Array) -> pa.ListArray:
        cached, pieces = self._memo
        indices = find_indices(cached, pre_tokens)
        is_miss = indices < 0
        misses = pre_tokens.filter(is_miss)
        indices[is_miss] = len(cached) + np.arange(len(misses))
        tokenize = self._model.tokenize
        added = self._added_ids
        ids = [
            [added[word]] if word in added else [piece.id for piece in tokenize(word)]
            for word in _to_byte_level_strings(misses)
        ]
        pieces = pa.concat_arrays([pieces, pa.array(ids, pieces.type)])
        if cached.nbytes + misses.nbytes + pieces.nbytes <= CACHE_BYTES:
            self._memo = pa.concat_arrays([cached, misses]), pieces
        return pieces.take(indices)


def find_indices(table: pa.Array, values: pa.Array) -> np.ndarray:
    """Return the index of each of the distinct ``values`` in a larger ``table``, or -1 if it is missing."""
    matches = pc.index_in(table, value_set=values).fill_null(-1).to_numpy()
    hits = np.flatnonzero(matches >= 0)
    indices = np.full(len(values), -1)
    indices[matches[hits]] = hits
    return indices


def _pre_token_starts(
    data: np.ndarray, classes: np.ndarray, boundaries: np.ndarray
) -> np.ndarray:
    """Mark the first byte of every pre-token. Pre-tokens never cross ``boundaries``."""
    starts = boundaries.copy()
    starts[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before other text; a plain space becomes that text's prefix.
    is_space = classes == SPACE
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~boundaries[1:-1])
    starts[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
    for _ in range(2):
        last_spaces -= data[last_spaces] & 0xC0 == 0x80
    starts[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & starts[:-1])
    for suffix in CONTRACTIONS:
        positions = apostrophes + 1
        for letter in suffix:
            positions = positions[~boundaries[positions]]
            positions = positions[data[positions] == letter] + 1
        starts[positions - len(suffix)] = False
        starts[positions] = True
    return starts


def _byte_classes(data: np.ndarray, character_classes: np.ndarray) -> np.ndarray:
    """Map each byte of valid UTF-8 to the class of the character it belongs to."""
    classes = character_classes[data]
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    classes[non_ascii] = np.repeat(
        character_classes[code_points],
        2 + (code_points >= 0x800) + (code_points >= 0x10000),
    )
    return classes


def _to_byte_level_strings(pre_tokens: pa.Array) -> list[str]:
    """Convert pre-tokens to the vocabulary's byte-level alphabet.

    Printable Latin-1 bytes other than space are unchanged; the rest map to consecutive code points from U+0100.
    """
    alphabet = np.arange(256, dtype="<u2")
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    alphabet[remapped_bytes] = 256 + np.arange(len(remapped_bytes))
    data, offsets = text_bytes(pre_tokens)
    chars = alphabet[data].tobytes().decode("utf-16-le")
    return [chars[start:end] for start, end in pairwise(offsets.tolist())]


@cache
def _character_classes() -> np.ndarray:
    """Classify each code point by probing ``tokenizers``, whose Unicode version may differ from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def classify(code_point: int) -> int:
        examples = {LETTER: "a", NUMBER: "0", OTHER: "!"}
        return next(
            (
                kind
                for kind, example in examples.items()
                if len(split(example + chr(code_point))) == 1
            ),
            SPACE,
        )

    classes = np.full(0x110000, OTHER, np.uint8)
    classes[:0x80] = [classify(code_point) for code_point in range(0x80)]
    # Letters, numbers and whitespace are all in the first four Unicode planes.
    for code_points in (range(0x80, 0xD800), range(0xE000, 0x40000)):
        for _, (start, end) in split("".join(map(chr, code_points))):
            classes[code_points.start + start : code_points.start + end] = classify(
                code_points[start]
            )
    return classes


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = ("single_word", "lstrip", "rstrip")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or config["model"].get("dropout")
        )
        and not any(
            token[option] for token in config["added_tokens"] for option in options
        )
    )
