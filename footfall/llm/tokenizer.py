"""A byte-level BPE tokenizer that encodes each pre-token independently.

BPE never merges across pre-token boundaries, so texts are split at those boundaries with vectorized
operations, and only distinct pre-tokens are passed to the ``tokenizers`` library.
"""

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from footfall.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    decode_code_points,
    flatten_bytes,
)
from footfall.llm.terms import Terms

DEFAULT_FILE = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

_UNKNOWN, _LETTER, _DIGIT, _SIGN, _BLANK = range(5)
_PRE_TOKENS_PER_CALL = 256
_MAX_CACHE_BYTES = 24 * 2**20
_EMPTY_CACHE = pa.schema(
    {"term": pa.large_binary(), "ids": pa.large_binary()}
).empty_table()


def default_tokenizer_path() -> str:
    """Return the default tokenizer file's path, using the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("pass the path of a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


class ByteTokenizer:
    """Produces the same ids as ``tokenizers``, without BOS/EOS tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        pre_tokenizer = self._library.pre_tokenizer
        added_tokens = self._library.get_added_tokens_decoder()
        vocabulary = self._library.get_vocab()
        if (
            self._library.normalizer is not None
            or not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            or pre_tokenizer.add_prefix_space
            or not pre_tokenizer.use_regex
            or not all(char in vocabulary for char in pre_tokenizer.alphabet())
            or any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens.values()
            )
        ):
            raise ValueError(
                "only byte-level BPE with the standard split pattern is supported"
            )
        self._specials = [token.content.encode() for token in added_tokens.values()]
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[list(added_tokens)] = list(map(len, self._specials))
        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)
        self._remembered = _EMPTY_CACHE

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points using the library, whose Unicode version may differ from Python's."""
        categories = self._kinds.take(code_points)
        if categories.all():
            return categories
        split = self._library.pre_tokenizer.pre_tokenize_str
        probes = {_LETTER: "a", _DIGIT: "1", _SIGN: "!"}
        for code_point in np.unique(code_points[categories == _UNKNOWN]):
            matches = (
                category
                for category, probe in probes.items()
                if len(split(probe + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches, _BLANK)
        return self._kinds.take(code_points)

    def pre_tokens(self, texts: pa.Array) -> Terms:
        """Split texts into pre-tokens.

        Splits after an apostrophe and around a special token are left to the library, so a few
        terms contain more than one pre-token. This does not affect the token ids.
        """
        content, text_offsets = flatten_bytes(texts)
        code_points, char_offsets = decode_code_points(content)
        categories = self._kinds_of(code_points)
        is_start = np.zeros(len(code_points) + 1, bool)
        is_start[np.searchsorted(char_offsets, text_offsets)] = True
        is_transition = (categories[1:] != categories[:-1]) & ~is_start[1:-1]
        is_start[1:-1] |= (
            is_transition
            & (code_points[:-1] != ord(" "))
            & (code_points[:-1] != ord("'"))
        )
        # When non-whitespace follows a whitespace run, split off the run's last character.
        is_start[:-2] |= is_transition & (categories[:-1] == _BLANK)

        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[char_offsets[is_start[:-1]]] = True
        for special_token in self._specials:
            match_start = content.find(special_token)
            while match_start >= 0:
                is_boundary[
                    max(0, match_start - 4) : match_start + len(special_token)
                ] = False
                match_start = content.find(special_token, match_start + 1)
        is_boundary[text_offsets] = True
        term_offsets = np.flatnonzero(is_boundary)
        return Terms.of(
            to_binary_array(content, term_offsets),
            np.searchsorted(term_offsets, text_offsets),
        )

    def _pieces(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids and each pre-token's offset, derived from token byte lengths."""
        words = (
            pre_tokens.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        encodings = (
            self._library.encode_batch_fast(
                [words[start : start + _PRE_TOKENS_PER_CALL]],
                is_pretokenized=True,
                add_special_tokens=False,
            )[0]
            for start in range(0, len(words), _PRE_TOKENS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        return ids, np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), flatten_bytes(pre_tokens)[1]
        )

    def count_pieces(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        return np.diff(self._pieces(pre_tokens)[1])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids and per-text offsets, using a size-bounded pre-token cache."""
        if self._remembered.nbytes > _MAX_CACHE_BYTES:
            self._remembered = _EMPTY_CACHE
        terms = self.pre_tokens(texts)
        codes = pc.index_in(self._remembered["term"], terms.vocabulary)
        cached_codes = codes.drop_null().to_numpy()
        cached_ids = self._remembered["ids"].filter(codes.is_valid())
        new_codes = np.setdiff1d(
            np.arange(len(terms.vocabulary)), cached_codes, assume_unique=True
        )
        new_terms = terms.vocabulary.take(new_codes)
        ids, offsets = self._pieces(new_terms)
        new_ids = to_binary_array(ids, offsets * ID_TYPE.itemsize)
        if len(new_codes):
            new_entries = pa.table({"term": new_terms, "ids": new_ids})
            self._remembered = pa.concat_tables([self._remembered, new_entries])
        code_to_index = np.argsort(np.concatenate([cached_codes, new_codes]))
        encoded = pa.concat_arrays([*cached_ids.chunks, new_ids])
        content, offsets = flatten_bytes(encoded.take(code_to_index[terms.codes]))
        return (
            np.frombuffer(content, ID_TYPE),
            offsets[terms.bounds] // ID_TYPE.itemsize,
        )


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> ByteTokenizer:
    """Build a tokenizer from its definition, cached per Python worker for reuse across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return ByteTokenizer(definition)


def read_tokenizer_definition(path: str | None) -> str:
    """Read and validate a tokenizer file, returning its content so executors don't need the file."""
    with open(path or default_tokenizer_path(), encoding="utf-8") as file:
        definition = file.read()
    load_tokenizer(definition)
    return definition
