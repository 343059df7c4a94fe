"""Split texts at guaranteed token boundaries so that each distinct fragment only needs to be tokenized once."""

import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stallbook.llm.arrays import lengths_to_offsets, chunk_by_size
from stallbook.llm.batches import pack_binary_array, unpack_binary_array, release_memory

# A task clears its fragment cache once the cache exceeds this size.
MAX_CACHE_BYTES = 2**25

# Pre-tokenizer configs that split words, numbers and punctuation into separate pre-tokens.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
# Other pipeline steps whose output for a fragment does not depend on the surrounding text.
LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


IS_LETTER = _build_byte_mask(ascii_letters.encode())
ENDS_WORD = _build_byte_mask(b" \n,.")
# Leading bytes of all whitespace characters and special tokens.
MAY_START_GAP = _build_byte_mask(bytes(range(0x21)) + b"<\xc2\xe1\xe2\xe3")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Fragments:
    """Dictionary-encoded text fragments.

    Text i consists of the `distinct` fragments at indices `sequence[offsets[i]:offsets[i + 1]]`.
    """

    distinct: pa.Array
    sequence: np.ndarray
    offsets: np.ndarray

    @classmethod
    def cut(cls, texts: pa.Array, split_mask: np.ndarray) -> "Fragments":
        """Split texts into fragments, starting one at each text boundary and each byte flagged in `split_mask`."""
        data, text_offsets = unpack_binary_array(texts)
        is_boundary = np.append(split_mask, True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        encoded = pack_binary_array(data, boundaries).dictionary_encode()
        offsets = boundaries.searchsorted(text_offsets.astype(np.int32))
        return cls(
            encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), offsets
        )

    @classmethod
    def of(cls, texts: pa.Array, by_words: bool) -> "Fragments":
        """Split after words and before their leading spaces if `by_words` is set. Otherwise keep texts whole."""
        data, _ = unpack_binary_array(texts)
        split_mask = np.zeros(len(data), bool)
        if by_words:
            split_mask[1:] = IS_LETTER[data[:-1]] & ENDS_WORD[data[1:]]
            split_mask[:-1] |= (data[:-1] == ord(" ")) & ~MAY_START_GAP[data[1:]]
        return cls.cut(texts, split_mask)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` per text, given one value per distinct fragment."""
        return np.diff(lengths_to_offsets(values[self.sequence])[self.offsets])

    def joined(self, lists: pa.ListArray, text_slice: slice) -> np.ndarray:
        """Concatenate `lists` for the texts in `text_slice`, given one list per distinct fragment."""
        return (
            lists.take(
                self.sequence[
                    self.offsets[text_slice.start] : self.offsets[text_slice.stop]
                ]
            )
            .flatten()
            .to_numpy()
        )


class FragmentCache:
    """Memoizes `compute` per fragment across batches, processing cache misses in chunks of `chunk_bytes`."""

    def __init__(
        self,
        compute: Callable[[list[str]], pa.Array],
        result_type: pa.DataType,
        chunk_bytes: int,
    ):
        self._compute = compute
        self._result_type = result_type
        self._portion_bytes = chunk_bytes
        self._forget()

    def __call__(self, distinct_fragments: pa.Array) -> pa.Array:
        if self._fragments.nbytes + self._results.nbytes > MAX_CACHE_BYTES:
            self._forget()
        release_memory()
        indices = np.array(
            pc.index_in(distinct_fragments, self._fragments).fill_null(-1)
        )
        uncached = distinct_fragments.filter(indices < 0)
        indices[indices < 0] = len(self._fragments) + np.arange(len(uncached))
        sizes = np.diff(unpack_binary_array(uncached)[1])
        results = [
            self._compute(uncached[chunk].to_pylist())
            for chunk in chunk_by_size(sizes, self._portion_bytes)
        ]
        self._fragments = pa.concat_arrays([self._fragments, uncached])
        self._results = pa.concat_arrays([self._results, *results])
        return self._results.take(indices)

    def _forget(self) -> None:
        self._fragments, self._results = pa.array([], pa.string()), pa.array(
            [], self._result_type
        )


def splits_by_words(config: dict) -> bool:
    """Return whether this tokenizer config is known to start a new token at every split point of `Fragments.of`."""

    def get_steps(step: dict | None, sequence_key: str) -> list[dict]:
        return step.get(sequence_key, [step]) if step else []

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(spec.items() <= step.items() for spec in specs)

    normalizers = get_steps(config["normalizer"], "normalizers")
    splitter, *other_steps = get_steps(config["pre_tokenizer"], "pretokenizers") or [{}]
    return (
        matches_any(splitter, WORD_SPLITTERS[1:] if normalizers else WORD_SPLITTERS)
        and all(
            matches_any(step, LOCAL_NORMALIZERS) for step in normalizers + other_steps
        )
        and all(
            re.fullmatch(r"<[^\s,.]+>", token["content"])
            and not any(
                token[flag]
                for flag in ("single_word", "lstrip", "rstrip", "normalized")
            )
            for token in config["added_tokens"]
        )
    )
