"""Encode text as packed little-endian token ids using the tokenizers library."""

import json
import os
import re
from collections.abc import Callable, Iterator
from struct import pack

from tokenizers import Tokenizer

# Configuration of the public lowercasing word BPE tokenizer, whose tokens never span whitespace.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin-1 letters, which this configuration normalizes and byte-encodes independently of context.
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_PLAIN_WORD = re.compile(f"({_LETTER}+)([,.;:!?]?)")
_WHITESPACE = re.compile(rb"\s")
_CHUNK_BYTES = 1 << 18
_WORD_CACHE_SIZE = 650_000


def get_id_width(tokenizer: Tokenizer, *extra_ids: int) -> int:
    """Return the number of bytes per token id: 2 if all ids fit in 16 bits, otherwise 4."""
    return 2 if max(*tokenizer.get_vocab().values(), *extra_ids) < 1 << 16 else 4


def pack_ids(ids: list[int], id_width: int) -> bytes:
    """Pack token ids as unsigned little-endian integers."""
    return pack(f"<{len(ids)}{'H' if id_width == 2 else 'I'}", *ids)


def make_text_encoder(tokenizer_json: str, id_width: int) -> Callable[[bytes], bytes]:
    """Return a function that encodes UTF-8 text as packed ids without adding special tokens.

    ``tokenizer_json`` is the content of a tokenizer's JSON file.
    """
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _is_wordwise(json.loads(tokenizer_json)):
        return _WordCache(tokenizer, id_width).encode
    return lambda text: _encode_whole(tokenizer, text.decode(), id_width)


def _encode_whole(tokenizer: Tokenizer, text: str, id_width: int) -> bytes:
    return pack_ids(tokenizer.encode(text, add_special_tokens=False).ids, id_width)


def _is_wordwise(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRE_TOKENIZERS
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
    )


class _WordCache(dict):
    """Cache of packed token ids by word. A lookup is about 30 times faster than encoding."""

    def __init__(self, tokenizer: Tokenizer, id_width: int):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._width = id_width
        normalize = tokenizer.normalizer.normalize_str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        letters = re.findall(_LETTER, "".join(map(chr, range(256))))
        self._spelling = {
            ord(letter): pre_tokenize(normalize(letter))[0][0] for letter in letters
        }

    def encode(self, text: bytes) -> bytes:
        """Encode text as packed token ids."""
        return b"".join(
            b"".join(map(self.__getitem__, chunk.split()))
            for chunk in _iter_chunks(text)
        )

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if not (word_match := _PLAIN_WORD.fullmatch(text)):
            ids = _encode_whole(self._tokenizer, text, self._width)
        elif word_match[2]:
            ids = self[word[:-1].lower()] + self[word[-1:]]
        else:
            tokens = self._model.tokenize(text.translate(self._spelling))
            ids = pack_ids([token.id for token in tokens], self._width)
        if len(self) < _WORD_CACHE_SIZE and len(word) <= 32:
            self[word] = ids
        return ids


def _iter_chunks(text: bytes) -> Iterator[bytes]:
    start = 0
    while boundary := _WHITESPACE.search(text, start + _CHUNK_BYTES):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]
