"""Encoding batches of text as token ids with the ``tokenizers`` library."""

import json
import os
import re
from functools import cached_property
from itertools import batched, chain, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_MAX_KNOWN_WORDS = 2**21
_WORDS_PER_STEP = 512
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_MARKS = ".,;:!?"
_PLAIN_WORD = re.compile(f"([{_LATIN_LETTERS}]+)([{_MARKS}]?)")

# Pipeline steps, in tokenizer JSON form, that are known never to operate across whitespace.
_WORDWISE_NORMALIZERS = (
    *({"type": name} for name in ("NFC", "NFD", "Lowercase")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def _to_list_array(lengths: np.ndarray, ids: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), ids
    )


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalize and split ``text`` into the pre-tokens that the tokenizer's model receives."""
    normalized = (
        text
        if tokenizer.normalizer is None
        else tokenizer.normalizer.normalize_str(text)
    )
    return [
        pre_token
        for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
    ]


def _added_tokens(tokenizer: Tokenizer) -> list[str]:
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def _flatten_steps(config: dict | None) -> list[dict]:
    if config and config["type"] == "Sequence":
        children = config.get("normalizers") or config.get("pretokenizers") or ()
        return [step for child in children for step in _flatten_steps(child)]
    return [config] if config else []


def _is_word_separable(config: dict) -> bool:
    """Return whether a tokenizer config drops whitespace and encodes each word independently."""
    splitter, *remaining_steps = _flatten_steps(config.get("pre_tokenizer")) or [None]
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in _flatten_steps(config.get("normalizer"))
        )
        and splitter in _WORD_SPLITTERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and not any(
            re.search(r"\s", token["content"]) for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


def _spelling(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Build a translation table from each Latin letter to its pre-tokenized form.

    Returns ``None`` unless a run of letters always forms one pre-token and a trailing punctuation
    mark forms another.
    """
    if any(
        set(token) <= set(_LATIN_LETTERS + _MARKS) for token in _added_tokens(tokenizer)
    ):
        return None
    char_map = {
        ord(letter): "".join(_pre_tokenize(tokenizer, letter))
        for letter in _LATIN_LETTERS
    }
    samples = [*product(_LATIN_LETTERS, _MARKS)]
    samples.append(
        ("".join(chain.from_iterable(product(_LATIN_LETTERS, repeat=2))), ".")
    )
    expected = [
        pre_token
        for stem, mark in samples
        for pre_token in (stem.translate(char_map), mark)
    ]
    return (
        char_map
        if _pre_tokenize(tokenizer, " ".join(map("".join, samples))) == expected
        else None
    )


class TextEncoder:
    """Encodes texts without special tokens and appends ``end_id`` to each.

    If every tokenizer step operates on single words, a text's ids are the concatenation of its
    words' ids. Each distinct word is then encoded once and cached, which is many times faster.
    Broadcast the encoder so that each worker reuses its bounded word cache across tasks.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._definition = tokenizer_json
        self._end_id = end_id
        tokenizer = self._load()
        self.id_count = max(*tokenizer.get_vocab().values(), end_id) + 1
        self.by_word = _is_word_separable(json.loads(tokenizer.to_str()))
        self._spelling = _spelling(tokenizer) if self.by_word else None
        self._id_type = np.dtype(np.uint16 if self.id_count <= 2**16 else np.uint32)
        self._words, self._word_ids = pa.array([], pa.string()), self._lists([])

    def _load(self) -> Tokenizer:
        # Disable tokenizer parallelism, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return self._load()

    def _lists(self, found: list[list[int]]) -> pa.ListArray:
        ids = np.fromiter(chain.from_iterable(found), self._id_type)
        return _to_list_array(np.fromiter(map(len, found), np.int64), ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        if self.by_word:
            words = pc.ascii_split_whitespace(texts)
            id_lists = self._encode_words(words.flatten())
            end_offsets = id_lists.offsets.take(words.offsets[1:]).to_numpy()
        else:
            encoded_texts = (
                self._lists([_encode_text(self._tokenizer, text)])
                for text in texts.to_pylist()
            )
            id_lists = pa.concat_arrays(encoded_texts)
            end_offsets = id_lists.offsets[1:].to_numpy()
        terminated_ids = np.insert(
            id_lists.values.to_numpy(), end_offsets, self._end_id
        )
        return _to_list_array(np.diff(end_offsets, prepend=0) + 1, terminated_ids)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > _MAX_KNOWN_WORDS:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self._words = self._words[: _MAX_KNOWN_WORDS // 2]
            self._word_ids = self._word_ids[: _MAX_KNOWN_WORDS // 2]
        cache_size = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        uncached_batches = batched(
            dict_array.dictionary[cache_size:].to_numpy(zero_copy_only=False),
            _WORDS_PER_STEP,
        )
        self._word_ids = pa.concat_arrays(
            [self._word_ids, *map(self._encode_new, uncached_batches)]
        )
        self._words = dict_array.dictionary
        return self._word_ids.take(dict_array.indices[cache_size:])

    def _encode_new(self, words: tuple[str, ...]) -> pa.ListArray:
        """Encode uncached words.

        Plain Latin words are passed directly to the model, skipping the preprocessing that
        accounts for most of the tokenizer's cost.
        """
        tokenize = self._tokenizer.model.tokenize
        id_lists = []
        for word in words:
            if plain_match := self._spelling and _PLAIN_WORD.fullmatch(word):
                tokens = tokenize(plain_match[1].translate(self._spelling))
                if plain_match[2]:
                    tokens += tokenize(plain_match[2])
                id_lists.append([token.id for token in tokens])
            else:
                id_lists.append(_encode_text(self._tokenizer, word))
        return self._lists(id_lists)
