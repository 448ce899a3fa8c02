"""Byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library."""

import json
import re
import sys
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import regex
from tokenizers.pre_tokenizers import ByteLevel

# Byte-level BPE pre-tokenization pattern. Merges never cross the resulting word boundaries.
WORD_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
    "|[{space}]+(?![^{space}])|[{space}]+"
)
CHARACTER_CLASSES = {"letter": r"\p{L}", "number": r"\p{N}", "space": r"\s"}

MAX_CACHED_WORDS = 400_000
MAX_CACHED_WORD_LENGTH = 64


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: bytes per token id, ``(left, right, result)`` merges in rank order, and special tokens."""

    tokens: list[bytes]
    byte_tokens: list[int]
    merges: list[tuple[int, int, int]]
    special_tokens: dict[str, int]

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a tokenizer file. Raises ``ValueError`` if it uses features beyond plain byte-level BPE."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        token_to_id = config["model"]["vocab"]
        char_to_byte = _build_char_to_byte_map()
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            i: bytes(char_to_byte[char] for char in token)
            for token, i in token_to_id.items()
            if token not in special_tokens
        }
        id_to_bytes |= {i: token.encode() for token, i in special_tokens.items()}
        merge_pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        return cls(
            tokens=[id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
            byte_tokens=[
                token_to_id[char] for char in sorted(char_to_byte, key=char_to_byte.get)
            ],
            merges=[
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in merge_pairs
            ],
            special_tokens=special_tokens,
        )


class CachingPreTokenizer(dict):
    """Splits text into words and special tokens, and maps each to a value.

    Words repeat, so their values are memoized in a bounded cache. Special tokens are matched
    before the surrounding text is split into words.
    """

    def __init__(
        self, word_fn: Callable[[bytes], object], special_values: dict[str, object]
    ):
        self.word_value = word_fn
        self.special_values = special_values
        longest_first = sorted(special_values, key=len, reverse=True)
        self.special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self.word = regex.compile(WORD_PATTERN.format(**CHARACTER_CLASSES))
        self.too_new = dict.fromkeys(_find_unsupported_code_points(), "#")
        # Fast path: ``re`` is twice as fast but needs explicit character classes, so expand them below U+3000.
        low_chars = "".join(map(chr, range(0x3000))).translate(self.too_new)
        expanded_classes = {
            name: "".join(regex.findall(pattern, low_chars))
            for name, pattern in CHARACTER_CLASSES.items()
        }
        self.low_word = re.compile(WORD_PATTERN.format(**expanded_classes))
        self.high = regex.compile(r"[^\x00-\u2FFF]")

    def __missing__(self, word: str):
        value = self.word_value(word.encode())
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = value
        return value

    def read(self, text: bytes) -> Iterator:
        """Iterate over the values of the words and special tokens in UTF-8 text, in order."""
        parts = enumerate(self.special.split(text.decode(errors="replace")))
        return chain.from_iterable(
            (
                [self.special_values[part]]
                if i % 2
                else map(self.__getitem__, self._words(part))
            )
            for i, part in parts
        )

    def _words(self, text: str) -> list[str]:
        if not self.high.search(text):
            return self.low_word.findall(text)
        return [
            text[slice(*match.span())]
            for match in self.word.finditer(text.translate(self.too_new))
        ]


def _find_unsupported_code_points() -> list[int]:
    """Find letters and numbers from newer Unicode versions that ``tokenizers`` treats as symbols."""
    # Scan in blocks, since creating a string object for every code point at once takes about 80 MB.
    blocks = (
        "".join(map(chr, range(start, start + 4096)))
        for start in range(0, sys.maxunicode, 4096)
    )
    alphanumeric_chars = (
        char for block in blocks for char in regex.findall(r"[\p{L}\p{N}]", block)
    )
    unassigned_chars = [
        char for char in alphanumeric_chars if unicodedata.category(char) == "Cn"
    ]
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return [
        ord(char) for char in unassigned_chars if len(pre_tokenize(f"#{char}")) == 1
    ]


def _build_char_to_byte_map() -> dict[str, int]:
    """Map tokenizer file characters to bytes. Printable bytes represent themselves; the rest count up from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(0x100)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(non_printable)
    }


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "only byte-level BPE without normalizer, prefix space or word markers is supported"
        )
