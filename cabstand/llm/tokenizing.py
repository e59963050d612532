"""Tokenize text with ``tokenizers``, encoding each distinct word only once per batch."""

from __future__ import annotations

import string
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cabstand.llm.arrays import expand_words, split_words

_ID_LIST_TYPE = pa.list_(pa.uint32())
_ENCODE_BATCH_SIZE = 256
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_TRAILING_PUNCTUATION = "[.,;:!?]"
_PROBE_TEXT = " One TWO\nthree,\t4 five's  Été. six; seven: unheardofword! Nine?\r\n"


def tokenize(texts: pa.Array, tokenizer: Tokenizer) -> pa.ListArray:
    """Return each text's token ids without adding special tokens. Null text produces no ids.

    A tokenizer that drops whitespace, ignores case and splits off punctuation is applied word by word, which gives
    the same ids several times faster. A probe text detects this behaviour; other tokenizers encode full texts.
    """
    probe = pa.array([_PROBE_TEXT])
    if _tokenize_by_word(probe, tokenizer) == _tokenize_full_texts(probe, tokenizer):
        return _tokenize_by_word(texts, tokenizer)
    return _tokenize_full_texts(texts.fill_null(""), tokenizer)


def _tokenize_full_texts(texts: pa.Array, tokenizer: Tokenizer) -> pa.ListArray:
    batches = batched(texts.to_numpy(zero_copy_only=False), _ENCODE_BATCH_SIZE)
    ids = (
        encoded.ids
        for batch in batches
        for encoded in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    )
    return pa.array(ids, _ID_LIST_TYPE)


def _tokenize_by_word(texts: pa.Array, tokenizer: Tokenizer) -> pa.ListArray:
    words = split_words(texts)
    is_simple_word = pc.match_substring_regex(
        words.vocabulary, f"^[{_LETTERS}]+{_TRAILING_PUNCTUATION}?$"
    )
    normalized = pc.replace_substring_regex(
        pc.ascii_lower(words.vocabulary), f"{_TRAILING_PUNCTUATION}$", r" \0"
    )
    pretokens = split_words(pc.if_else(is_simple_word, normalized, words.vocabulary))

    # Runs of Latin letters are never split and are normalized per character, so pass them directly to the model.
    is_latin = pc.match_substring_regex(
        pretokens.vocabulary, f"^[{_LETTERS}]+$"
    ).to_numpy(zero_copy_only=False)
    char_map = {
        ord(letter): _normalize_letter(letter, tokenizer) for letter in _LETTERS
    }
    encode = tokenizer.model.tokenize
    latin_words = pretokens.vocabulary.filter(is_latin).to_numpy(zero_copy_only=False)
    latin_ids = pa.array(
        (
            [token.id for token in encode(word.translate(char_map))]
            for word in latin_words
        ),
        _ID_LIST_TYPE,
    )
    all_ids = pa.concat_arrays(
        [
            _tokenize_full_texts(pretokens.vocabulary.filter(~is_latin), tokenizer),
            latin_ids,
        ]
    )
    return expand_words(
        words,
        expand_words(
            pretokens, all_ids.take(np.argsort(np.argsort(is_latin, kind="stable")))
        ),
    )


def _normalize_letter(letter: str, tokenizer: Tokenizer) -> str:
    if tokenizer.normalizer is not None:
        letter = tokenizer.normalizer.normalize_str(letter)
    if tokenizer.pre_tokenizer is not None:
        letter = "".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(letter)
        )
    return letter
