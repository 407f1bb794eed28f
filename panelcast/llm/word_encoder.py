"""Encoders built on ``tokenizers`` that convert UTF-8 text to packed uint32 token ids, without special tokens."""

from __future__ import annotations

import re
import string
from array import array
from collections.abc import Callable

from tokenizers import Tokenizer

from panelcast.errors import InputError
from panelcast.llm.caches import BoundedCache

Encoder = Callable[[bytes], bytes]

# Letters that Unicode normalizes independently, and punctuation that cannot start a contraction or special token.
PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
TRAILING_PUNCTUATION = '.,:;!?")#*$%&'


def build_encoder(definition: str, by_word: bool) -> Encoder:
    """Build an encoder from a tokenizer's JSON ``definition``. See ``token_store.write_tokens`` for ``by_word``."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: bytes) -> bytes:
        return array(
            "I", tokenizer.encode(text.decode(), add_special_tokens=False).ids
        ).tobytes()

    if not by_word:
        return encode
    probe = f" {PLAIN_LETTERS}{TRAILING_PUNCTUATION}\n\tIt's  a {' a'.join(TRAILING_PUNCTUATION)} 12 ".encode()
    if not (
        tokenizer.normalizer and tokenizer.pre_tokenizer
    ) or _build_cached_word_encoder(tokenizer, encode)(probe) != encode(probe):
        raise InputError("this tokenizer cannot be applied word by word")
    return _build_cached_word_encoder(tokenizer, encode)


def _build_cached_word_encoder(tokenizer: Tokenizer, encode: Encoder) -> Encoder:
    """Build an encoder that caches the token ids of each distinct word.

    Normalization and pre-tokenization cost three times as much as the model itself. Their output is precomputed for
    each of ``PLAIN_LETTERS``, so words made of those go straight to the model; all others use the full pipeline.
    """

    def normalize_letter(letter: str) -> str:
        pieces = tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(letter)
        )
        return "".join(piece for piece, _ in pieces)

    translation_table = {
        ord(letter): normalize_letter(letter) for letter in PLAIN_LETTERS
    }
    tokenize = tokenizer.model.tokenize
    match_plain_word = re.compile(
        f"([{PLAIN_LETTERS}]+)([{re.escape(TRAILING_PUNCTUATION)}]*)"
    ).fullmatch

    def encode_word(word: bytes) -> bytes:
        if not (match := match_plain_word(word.decode())):
            return encode(word)
        letters, punctuation = match.groups()
        if punctuation:
            return cache[letters.encode()] + cache[punctuation.encode()]
        return array(
            "I", [token.id for token in tokenize(letters.translate(translation_table))]
        ).tobytes()

    cache = BoundedCache(encode_word)
    return lambda text: b"".join(map(cache.__getitem__, text.split()))
