"""Exact token counts for a byte-level BPE tokenizer, without materializing the token sequences.

The distinct fragments of each batch are normalized and pre-tokenized as configured in the tokenizer file. BPE merges
run on all pre-tokens at once as ragged arrays. A document's count is the total of its fragments' merged symbol counts.
"""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from stallbook.llm.arrays import lengths_to_offsets
from stallbook.llm.batches import split_batches
from stallbook.llm.documents import text_or_empty
from stallbook.llm.fragments import Fragments, FragmentCache, splits_by_words
from stallbook.llm.merging import MergeRules

# Bytes of text per fragment deduplication batch, and per BPE merge call.
BATCH_BYTES, MERGED_BYTES = 2**23, 2**18
# Byte-level tokenizers map each byte to a code point below this value.
ALPHABET_END = 0x144


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each row, using a `tokenizers` JSON file.

    No special tokens are added, and any that appear in the text count as one token each. Null and empty texts have zero
    tokens, and long texts are never truncated. When identical pairs overlap, the leftmost is merged. Duplicate rows and
    rows with null or duplicate ids are preserved, extra columns are ignored, and empty input returns an empty result.
    Raises ValueError if the tokenizer is not plain byte-level BPE.
    """
    counter = _TokenCounter(Path(tokenizer_file).read_text(encoding="utf-8"))
    n_bytes = octet_length(text_or_empty()).cast("long")
    texts = docs.select(
        "doc_id", n_bytes.alias("n_bytes"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        counter.count_batches, texts.drop("text").schema.add("n_tokens", LongType())
    )


class _TokenCounter:
    def __init__(self, source: str):
        tokenizer = Tokenizer.from_str(source)
        config = json.loads(tokenizer.to_str())
        _validate_byte_level_bpe(config)
        self._by_words = splits_by_words(config)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        self._merges = MergeRules(
            [
                (vocab[a], vocab[b], vocab[a + b], rank)
                for rank, (a, b) in enumerate(merges)
            ]
        )
        self._inner_ids, self._final_ids = (
            np.array(
                [
                    vocab.get(chr(code_point) + suffix, -1)
                    for code_point in range(ALPHABET_END)
                ],
                np.int32,
            )
            for suffix in ("", config["model"]["end_of_word_suffix"] or "")
        )

    def count_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        cache = FragmentCache(self._count, pa.int32(), MERGED_BYTES)
        for batch in split_batches(batches, "text", BATCH_BYTES):
            fragments = Fragments.of(batch["text"], self._by_words)
            counts = cache(fragments.distinct).to_numpy()
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(fragments.sums(counts))
            )

    def _count(self, texts: list[str]) -> pa.Array:
        normalize = self._normalizer.normalize_str if self._normalizer else str
        pre_tokenize = self._pre_tokenizer.pre_tokenize_str
        words, word_offsets, special_counts = [], [0], []
        for text in texts:
            parts = self._special.split(text)
            words += [
                word for part in parts for word, _ in pre_tokenize(normalize(part))
            ]
            word_offsets.append(len(words))
            special_counts.append(len(parts) - 1)

        lengths = np.fromiter(map(len, words), np.int64)
        code_points = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        symbols = self._inner_ids[code_points]
        last_indices = lengths.cumsum() - 1
        symbols[last_indices] = self._final_ids[code_points[last_indices]]
        _, merged_lengths = self._merges.apply(symbols, lengths)
        return pa.array(
            np.diff(lengths_to_offsets(merged_lengths)[word_offsets]) + special_counts,
            pa.int32(),
        )


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    match_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        or any(
            model[option]
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or any(token[flag] for token in config["added_tokens"] for flag in match_flags)
    ):
        raise ValueError(
            "Only byte-level BPE whose added tokens match literally can be counted."
        )
