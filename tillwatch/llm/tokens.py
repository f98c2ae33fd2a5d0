"""Batch tokenization of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillwatch.llm.arrays import counts_to_offsets, chunk_texts

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_SEPARATOR = "~"
_PROBE_TEXT = " One  word,\tthen\nanother's 12 \r\n (three).\x0b\x0cEnd "
_WORDS_PER_CALL = 256
_WORDS_PER_COPY = 2**16
_MAX_CACHED_WORDS = 400_000


class Encoder:
    """Encodes texts with a `tokenizers` definition, adding no special tokens.

    Most words in a corpus are repeats. If the tokenizer discards whitespace, a text's token ids are the concatenation
    of its words' ids, so each distinct word is encoded once and cached. A probe text is used to detect this
    behaviour. Other tokenizers receive the texts unchanged.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._divider = self._encode_each([_SEPARATOR]).values.to_numpy()
        full_text_ids = self._encode_each([_PROBE_TEXT])
        per_word_ids = self._encode_each(_PROBE_TEXT.split())
        self.by_word = len(self._divider) == 1 and full_text_ids.values.equals(
            per_word_ids.values
        )
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and each text's offset. Null texts are treated as empty."""
        texts = texts.fill_null("")
        if not self.by_word:
            ids = pa.concat_arrays(
                [
                    self._encode_each(texts[chunk].to_pylist())
                    for chunk in chunk_texts(texts)
                ]
            )
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words, word_offsets = _dictionary_encode_words(texts)
        per_word_ids = self._look_up(words.dictionary.cast(pa.large_string()))
        id_offsets = counts_to_offsets(
            per_word_ids.value_lengths().to_numpy()[words.indices.to_numpy()]
        )
        ids = np.empty(id_offsets[-1], np.uint32)
        for start in range(0, len(words), _WORDS_PER_COPY):
            chunk_ids = per_word_ids.take(
                words.indices[start : start + _WORDS_PER_COPY]
            ).values
            ids[id_offsets[start] : id_offsets[start] + len(chunk_ids)] = chunk_ids
        return ids, id_offsets[word_offsets]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct `words` and move those words to the front of the LRU cache."""
        positions = pc.index_in(self._words, words)
        is_miss = np.ones(len(words), bool)
        is_miss[hit_indices := positions.drop_null().to_numpy()] = False
        new_words = words.filter(is_miss)
        batches = (
            new_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        unordered_ids = pa.concat_arrays(
            [self._ids.filter(positions.is_valid()), *map(self._encode_words, batches)]
        )
        ids = unordered_ids.take(
            np.argsort(np.append(hit_indices, np.flatnonzero(is_miss)))
        )
        retained_indices = pc.indices_nonzero(positions.is_null())[:_MAX_CACHED_WORDS]
        self._words, self._ids = (
            pa.concat_arrays([words, self._words.take(retained_indices)]),
            pa.concat_arrays([ids, self._ids.take(retained_indices)]),
        )
        return ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words as one delimited text for speed, or individually if any word produces the separator's id."""
        words = words.to_numpy(zero_copy_only=False).tolist()
        ids = self._encode_each(
            [f" {_SEPARATOR} ".join([*words, ""])]
        ).values.to_numpy()
        word_ends = np.flatnonzero(ids == self._divider[0])
        if len(word_ends) != len(words):
            return self._encode_each(words)
        return pa.LargeListArray.from_arrays(
            counts_to_offsets(np.diff(word_ends, prepend=-1) - 1),
            np.delete(ids, word_ends),
        )

    def _encode_each(self, texts: list[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    words = pc.ascii_split_whitespace(texts)
    return words.values.dictionary_encode(), words.offsets.to_numpy()
