"""Encoding many texts with the tokenizers library, each distinct word once.

White space always ends a match of the usual split patterns, and a match starts
with white space or with none of the text before it.  So a text can be cut
before every white space that follows another character, and the parts encoded
on their own.  Texts repeat their words, so each worker keeps the ids it has seen.

Most new words are Latin letters, perhaps with marks after them.  A tokenizer
usually takes such letters as one piece, spelt letter by letter; where it does,
its BPE model gets that piece at once.  All other words go through the whole tokenizer.

Where white space is no part of tokens, the distinct words of a whole block of
texts are found first, and the model gets all their letters together.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterator
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagtrends.llm.memory import give_back

# White space as Unicode has it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# The letters of ASCII and Latin-1, without the ordinal and micro signs.
LETTERS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"

# Words remembered in each of two generations, and their characters (without spaces, a word may be a
# whole passage); when the younger is full, the older is forgotten.
MOST_WORDS = 1 << 18
MOST_CHARACTERS = 1 << 25

# Texts whose distinct words are found together, in bytes; texts put together, and pieces encoded, at once.
BLOCK_BYTES = 1 << 24
TEXTS_AT_ONCE = 256
PIECES_AT_ONCE = 1 << 13

_id = attrgetter("id")


def expand(symbols: np.ndarray, table: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """The ids that a run of symbols stands for; those of symbol ``i`` are ``table[begin[i]:begin[i + 1]]``."""
    size = begin[symbols + 1] - begin[symbols]
    ends = np.cumsum(size, dtype=begin.dtype)
    return table[np.repeat(begin[symbols] - (ends - size), size) + np.arange(int(ends[-1]) if len(ends) else 0, dtype=begin.dtype)]


def _begins(sizes: np.ndarray) -> np.ndarray:
    """Where each of several runs begins when they stand one after the other, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)


class KnownWords(dict):
    """The ids of words, found by ``learn`` when a word is first asked for."""

    def __init__(self, learn: Callable[[str], bytes]) -> None:
        self.learn = learn

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.learn(word)
        return ids


class WordEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers.

    ``spaces`` tells whether white space belongs to tokens (kept with the word
    after it) or is dropped by the tokenizer.
    """

    def __init__(self, tokenizer_json: str, spaces: bool) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.ids = self.tokenizer.get_vocab_size()
        self.spaces = spaces
        self.cut = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+").findall
        self.spelling = self._spelling()
        self.letters = re.compile(f"{' ?' if spaces else ''}[{LETTERS}]+" if self.spelling else "(?!)").match
        self.known, self.older, self.characters = KnownWords(self._learn), {}, 0
        if not spaces:
            # Other characters may combine with the letter before them.
            self.head = re.compile(f"(?:[{LETTERS}]+(?![A-Za-z\x80-\U0010ffff]))?" if self.spelling else "").match
            self.pieces = Tokenizer(self.model)
            self.pieces.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
            self.sizes = np.zeros(self.ids, np.int32)
            for token, i in self.tokenizer.get_vocab().items():
                self.sizes[i] = len(token.removesuffix(self.model.end_of_word_suffix or ""))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        if not self.spaces:
            return list(self.encode_column(pa.array(texts, pa.string())))
        coded = []
        for text in texts:
            self._forget()
            coded.append(b"".join(map(self.known.__getitem__, self.cut(text or ""))))
        return coded

    def encode_column(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text, as ``encode`` gives them, where white space is dropped."""
        texts = pc.fill_null(texts, "")
        block = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // BLOCK_BYTES
        starts = [*np.flatnonzero(np.diff(block, prepend=-1)).tolist(), len(texts)]
        for start, stop in zip(starts, starts[1:]):
            words = pc.ascii_split_whitespace(texts[start:stop])
            first = _begins(words.value_lengths().to_numpy())
            words = words.flatten().dictionary_encode()
            table, begin = self._word_ids(words.dictionary)
            words = words.indices.to_numpy()
            for row in range(0, stop - start, TEXTS_AT_ONCE):
                ends = first[row:row + TEXTS_AT_ONCE + 1]
                some = words[ends[0]:ends[-1]]
                cuts = 4 * _begins(begin[some + 1] - begin[some])[ends - ends[0]].astype(np.int64)
                coded = expand(some, table, begin).tobytes()
                yield from (coded[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()))

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words, one after the other, and where each word's begin.

        Letters at the start of a word go to the model, what follows them to the whole tokenizer.
        """
        words = words.to_numpy(zero_copy_only=False).tolist()
        heads = [self.head(word)[0] for word in words]
        tails = pa.array([word[len(head):] for word, head in zip(words, heads)], pa.string()).dictionary_encode()
        heads = pa.array([head.translate(self.spelling) for head in heads], pa.string()).dictionary_encode()
        self._forget()
        known = [self.known[tail] for tail in tails.dictionary.to_pylist()]
        ids, sizes = self._piece_ids(heads.dictionary)
        table = np.concatenate((ids, np.frombuffer(b"".join(known), "<u4")))
        begin = _begins(np.concatenate((sizes, np.array([len(k) // 4 for k in known], np.int64))))
        parts = np.stack((heads.indices.to_numpy(), len(sizes) + tails.indices.to_numpy()), axis=1).ravel()
        return expand(parts, table, begin), _begins(begin[parts + 1] - begin[parts])[::2]

    def _piece_ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pieces of spelt letters, one after the other, and how many each has.

        The model gets many at once; as its tokens spell every letter, their lengths tell where a piece ends.
        """
        ids, sizes = [np.zeros(0, "<u4")], [np.zeros(0, np.int64)]
        for start in range(0, len(pieces), PIECES_AT_ONCE):
            some = pieces[start:start + PIECES_AT_ONCE]
            text = " ".join(some.to_numpy(zero_copy_only=False))
            ids.append(np.array(self.pieces.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4"))
            ends = np.searchsorted(np.cumsum(self.sizes[ids[-1]]), np.cumsum(pc.utf8_length(some).to_numpy()), side="right")
            sizes.append(np.diff(ends, prepend=0))
        return np.concatenate(ids), np.concatenate(sizes)

    def _forget(self) -> None:
        """Make room for new words where too many are known."""
        if len(self.known) > MOST_WORDS or self.characters > MOST_CHARACTERS:
            self.known, self.older, self.characters = KnownWords(self._learn), self.known, 0

    def _learn(self, word: str) -> bytes:
        """The ids of a new word: letters by the model, all else by the whole tokenizer."""
        self.characters += len(word)
        ids = self.older.pop(word, None)
        if ids is not None:
            return ids
        letters = self.letters(word)
        end = letters.end() if letters else 0
        if end == len(word):
            tokens = list(map(_id, self.model.tokenize(word.translate(self.spelling))))
        elif end and word[end] < "\x80":  # other characters may combine with the letter before them
            return self.known[word[:end]] + self.known[word[end:]]
        else:
            tokens = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(tokens)}I", *tokens)

    def _pieces(self, text: str) -> list[str]:
        """What the tokenizer hands to its model for a text."""
        if self.tokenizer.normalizer is not None:
            text = self.tokenizer.normalizer.normalize_str(text)
        if self.tokenizer.pre_tokenizer is None:
            return [text]
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _spelling(self) -> dict[int, str]:
        """How each letter is spelt in pieces.

        Empty if letters side by side are not one piece of their spellings, or the model lacks some of these characters.
        """
        letters = re.findall(f"[{LETTERS}]", "".join(map(chr, range(0x100))))
        spelt = {c: "".join(self._pieces(c)) for c in letters}
        if self.spaces:
            spelt = {" ": "".join(self._pieces(" a")).removesuffix(spelt["a"])} | spelt
        signs = set("".join(spelt.values()))
        known = not self.model.continuing_subword_prefix and all(
            self.model.token_to_id(c + end) is not None for c in signs for end in ("", self.model.end_of_word_suffix or ""))
        return {ord(c): s for c, s in spelt.items()} if known and self._pieces("".join(spelt)) == ["".join(spelt.values())] else {}


def shared_encoder(state: dict, spaces: bool) -> WordEncoder:
    """The encoder of a broadcast ``{"tokenizer": json}``, made once in each worker and kept there for its next tasks."""
    if "encoder" not in state:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # each core has a task of its own
        state["encoder"] = WordEncoder(state["tokenizer"], spaces)
        del state["tokenizer"]
        give_back()  # reading the vocabulary takes much more than the encoder keeps
    return state["encoder"]
