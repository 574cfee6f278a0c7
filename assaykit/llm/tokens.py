"""Token ids of whole texts, encoded word by word with a memo of words seen before."""

from __future__ import annotations

import os
import re
from array import array
from functools import cache

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Characters with the Unicode property White_Space.
_SPACE = "\t-\r \x85\xa0  -     　"
#: Byte-level pre-tokenizers never join a word to white space that follows it, so a text may be cut there.
_PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

TOKENIZER_FILE = "byte_bpe_50k.json"


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


#: Latin letters, all of which lie below U+0250, and what shows that a run of them has ended.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
_RUN = f" ?[{_LETTERS}]++"
#: The byte-level pattern also ends a word where its letters end, so "word," is cut in two, and both parts repeat more often.
_PART = re.compile(f"{_RUN}(?=[\\s!-@\\[-`{{-~]|\\Z)|{_PIECE.pattern}")


def _cuts_after_letters(tokenizer: Tokenizer) -> bool:
    """Whether a text may be cut after each run of letters: no special token may begin with one."""
    words = tokenizer.pre_tokenizer
    plain = isinstance(words, ByteLevel) and words.use_regex and not words.add_prefix_space and tokenizer.normalizer is None
    return plain and not any(re.match(f"[ {_LETTERS}]", t.content) for t in tokenizer.get_added_tokens_decoder().values())


class _Memo(dict):
    """Ids by word. Running text repeats its words, so most are encoded once; the size is bounded."""

    def __init__(self, tokenizer: Tokenizer, letters: bool, max_words: int = 300_000, max_chars: int = 64):
        super().__init__()
        self._tokenizer, self._max_words, self._max_chars = tokenizer, max_words, max_chars
        self._model, self._run = tokenizer.model, re.compile(_RUN if letters else r"(?!)")
        # The vocabulary writes some bytes as characters from U+0100 on, in the order of the bytes.
        signs = sorted(map(ord, ByteLevel.alphabet()))
        self._signs = dict(zip(sorted(set(range(256)) - set(signs)), (s for s in signs if s > 255)))

    def __missing__(self, word: str) -> bytes:
        if self._run.fullmatch(word):
            # One word for the vocabulary, which needs no search for words in it.
            found = [token.id for token in self._model.tokenize(word.encode().decode("latin-1").translate(self._signs))]
        else:
            found = self._tokenizer.encode(word, add_special_tokens=False).ids
        ids = array("I", found).tobytes()
        if len(word) <= self._max_chars and len(self) < self._max_words:
            self[word] = ids
        return ids


class Encoder:
    """Encodes texts with a byte-level BPE file; as in a plain call, a special token's string in a text gives its id."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self.vocabulary_size = tokenizer.get_vocab_size()
        letters = _cuts_after_letters(tokenizer)
        self._parts = _PART if letters else _PIECE
        self._memo = _Memo(tokenizer, letters)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._memo.__getitem__, self._parts.findall(text)))


@cache
def encoder(path: str) -> Encoder:
    """One encoder per file and Python worker."""
    return Encoder(path)
