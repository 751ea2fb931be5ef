"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import functools
import os
from collections.abc import Iterable

import numpy as np

# Marks that end words. A byte-level tokenizer always splits between a letter and one of them.
_WORD_ENDS = ".,;:!?*#$%&)]"
_ALONE = "\x01"  # marks a part that no space comes before

# White space other than single spaces and single newlines between words, and the mark above.
_ODD_SPACES = ["  ", "\n\n", " \n", "\n ", *"\x01\t\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0"]
_ODD_SPACES += map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])


def _is_plain(text: str) -> bool:
    return text[0] not in " \n" and text[-1] not in " \n" and not any(x in text for x in _ODD_SPACES)


class TextEncoder:
    """Encodes texts, giving each distinct word to the tokenizer once.

    Byte-level tokenizers cut a text before every white space that follows a visible
    character and encode the parts on their own, so a word's ids can be remembered. The unknown
    words of a group of texts are encoded in one call. Texts with other white space than single
    spaces and newlines go to the tokenizer whole, and so does every text when the tokenizer file
    does not split that way. After ``remembered`` words the memory starts afresh.
    """

    longest = 64  # longer words are not remembered

    def __init__(self, path: str, remembered: int = 800_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # a special token's name in a text is ordinary text
        if hasattr(self.tokenizer.model, "_resize_cache"):
            self.tokenizer.model._resize_cache(0)  # words come once, so looking them up there only costs time
        self.size = self.tokenizer.get_vocab_size()
        self.remembered = remembered
        self.words: dict[str, bytes] = {}
        newline = self._ids("\n")
        # Ids that start with a space or newline, which byte-level vocabularies write as these letters.
        self.starts = {sep: np.zeros(self.size, bool) for sep in " \n"}
        for token, k in self.tokenizer.get_vocab().items():
            for sep, letter in ((" ", "\u0120"), ("\n", "\u010a")):
                self.starts[sep][k] = token.startswith(letter)
        parts = ("Ab", " cdé", "\n", "Ef", " gh", ".,")
        self.by_word = (
            self.tokenizer.normalizer is None
            and len(newline) == 1
            and self.whole("".join(parts)) == b"".join(map(self.whole, parts))
            and all(self.starts[sep][self._ids(f"{sep}a")].tolist() == [True] + [False] * (sep == "\n") for sep in " \n")
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def whole(self, text: str) -> bytes:
        return self._ids(text).tobytes()

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; none for an empty or absent text."""
        texts = list(texts)
        if not self.by_word:
            return [self.whole(t) if t else b"" for t in texts]
        if len(self.words) > self.remembered:
            self.words.clear()
        parts = [self._parts(t) if t and _is_plain(t) else None for t in texts]
        unknown = [w for w in set().union(*filter(None, parts)) if w not in self.words]
        self._learn(unknown)
        found = self.words.__getitem__
        out = [b"".join(map(found, p)) if p else self.whole(t) if t else b"" for p, t in zip(parts, texts, strict=True)]
        for word in unknown:
            if len(word) > self.longest:
                del self.words[word]
        return out

    def _parts(self, text: str) -> list[str]:
        """The words of a text, each with the space before it left out or, where there is none, the mark."""
        return (_ALONE + text.replace("\n", f" {_ALONE}\n {_ALONE}")).split(" ")

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words; the signs after a word's last letter are encoded on their own."""
        ended, new = [], set()
        for word in words:
            stem = word.rstrip(_WORD_ENDS)
            if stem != word and stem[-1:].isalpha() and stem[-1] < "\u0250":
                end = _ALONE + word[len(stem) :]
                ended.append((word, stem, end))
                new.update(w for w in (stem, end) if w not in self.words)
            else:
                new.add(word)
        self._encode_new(new)
        for word, stem, end in ended:
            self.words[word] = self.words[stem] + self.words[end]

    def _encode_new(self, words: set[str]) -> None:
        """Encode words side by side, each after a space or, if it stands alone, after a newline."""
        if f"{_ALONE}\n" in words:
            self.words[f"{_ALONE}\n"] = self.whole("\n")
        alone = [w for w in words if w[0] == _ALONE and w[1:] != "\n"]
        spaced = [w for w in words if w[0] != _ALONE]
        for sep, group in ((" ", spaced), ("\n", alone)):
            for at in range(0, len(group), 5000):
                part = group[at : at + 5000]
                ids = self._ids("".join([sep + w.removeprefix(_ALONE) for w in part]))
                starts = 4 * np.flatnonzero(self.starts[sep][ids])
                raw, ends = ids.tobytes(), [*starts[1:].tolist(), 4 * len(ids)]
                firsts = (starts + 4 * (sep == "\n")).tolist()
                self.words.update(zip(part, [raw[a:b] for a, b in zip(firsts, ends, strict=True)], strict=True))


@functools.cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each tokenizer file and Python process."""
    return TextEncoder(path)
