"""Token ids of texts, exactly as a byte-level BPE file of the ``tokenizers`` library gives them.

Such a tokenizer never joins a word with the space before it to what stands left of that space.
Words are therefore encoded once and remembered.  New words of letters and signs go to the library
many at a time without its split into words, which takes half the time: no token of the file reaches
over the places where such words would be split.  Texts that are not plain words parted by single
spaces go through the library whole.

Texts of more than ``chunk`` characters are encoded in overlapping chunks, so that memory stays
bounded.  Two chunks are spliced at a place where both start a word: the split into words reads
forward only, so from there on they agree.  If the overlap has no such place, it is doubled, if need
be up to the last splice.
"""

from __future__ import annotations

import os
import re
from codecs import charmap_decode
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from vaxlake.llm.word_ids import WIDEST, WordIds, word_keys

#: Slots of one worker's memory of words, 24 bytes each; up to two thirds are used.
SLOTS = 1 << 21
#: Bytes of longer words and their ids that one worker remembers.
LONGER = 1 << 25
#: Characters of texts encoded together, so that their new words are soon known.
TOGETHER = 1 << 20
#: Signs that are a token of their own at the end of a word, after a letter or digit.
SIGNS = b",.;:!?"
_SIGN, _PLAIN = np.zeros(256, bool), np.zeros(256, bool)
_SIGN[[*SIGNS]] = True
_PLAIN[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
#: Words of letters up to U+00FF and the signs after them, again after each single line break.
_SOME = rb"(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+[!-/:-@\[-`{-~]*"
_LETTERED = re.compile(_SOME + rb"(?:\n" + _SOME + rb")*")
#: A model reads each byte as one visible character; bytes without a visible one of their own are moved beyond 255.
_MOVED = [*range(33), *range(127, 161), 173]
_VISIBLE = "".join(chr(256 + _MOVED.index(b) if b in _MOVED else b) for b in range(256))
#: Tokens that reach from a letter to a sign, or over a space or line break, in such words.
_LAST, _SIGNS = f"(?:[A-Za-z]|(?:^|Ã)[{_VISIBLE[128:192]}])", r"[!-/:-@\[-`{-~]"
_ACROSS = re.compile(f"{_LAST}(?:{_SIGNS}|[ĠĊ])|{_SIGNS}[ĠĊ]|Ċ[A-Za-zÃ]")


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(4)
def encoder(path: str) -> Encoder:
    """The encoder of this worker process for a tokenizer file."""
    return Encoder(path)


class Encoder:
    """Encodes texts to ids, held as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, chunk: int = 1 << 15, overlap: int = 256, slots: int = SLOTS) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker for each core
        self.library = Tokenizer.from_file(path)
        if type(self.library.pre_tokenizer).__name__ != "ByteLevel" or self.library.normalizer is not None:
            raise ValueError("only byte-level BPE files without a normalizer are supported")
        self.added = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.margin = max(map(len, self.added), default=0) + 1
        self.starts_word = np.zeros(max(self.library.get_vocab().values()) + 1, bool)
        self.starts_word[[i for token, i in self.library.get_vocab().items() if token[0] == "Ġ"]] = True
        self.sign_ids = np.zeros(256, "<u4")
        self.sign_ids[[*SIGNS]] = [self.library.token_to_id(chr(c)) for c in SIGNS]
        self.parts_signs = not any(chr(c) in a for a in self.added for c in SIGNS)
        self.unsplit = Tokenizer(self.library.model)
        self.parts_letters = not any(_ACROSS.search(t) for t in self.library.get_vocab() if t not in self.added)
        self.chunk, self.overlap = chunk, overlap
        self.words = WordIds(slots)
        self.longer: dict[bytes, bytes | None] = {}
        self.longer_size = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, without added special tokens."""
        out, some, size = [], [], 0
        for text in texts:
            if len(text) > self.chunk:
                out += [*self._short(some), self._long(text)]
                some, size = [], 0
            else:
                some.append(text)
                size += len(text)
                if size >= TOGETHER:
                    out += self._short(some)
                    some, size = [], 0
        return out + self._short(some)

    def _short(self, texts: list[str]) -> list[bytes]:
        if not texts:
            return []
        counts, ids, _, first = self._words(texts)
        upto = np.append(0, np.cumsum(np.maximum(counts, 0)))[np.append(first, len(counts))] * 4
        data = ids.tobytes()
        out = [data[a:b] for a, b in zip(upto.tolist(), upto[1:].tolist())]
        for k in np.flatnonzero(np.minimum.reduceat(counts, first) < 0).tolist():
            out[k] = _bytes(self.library.encode_batch_fast([texts[k]], add_special_tokens=False)[0].ids)
        return out

    def _words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Number of ids of each word, all ids, the byte where each word starts, and each text's first word.

        Words are what single spaces part.  A number of -1 means that the text must be encoded whole.
        """
        raw = [t.encode() for t in texts]
        data = np.frombuffer(b" ".join(raw) + b" " * 9, np.uint8)
        end = np.flatnonzero(data[:-8] == 32)
        start = np.append(0, end[:-1] + 1)
        lengths = np.fromiter(map(len, raw), np.int64, len(raw)) + 1
        first = np.searchsorted(start, np.cumsum(lengths) - lengths)
        signed = _SIGN[data[end - 1]] & _PLAIN[data[end - 2]] & (end - start > 1) & (end - start <= WIDEST + 1) & self.parts_signs
        signed[first] = False
        size = end - start - signed

        counts, place = np.where(size == 0, -1, 0), np.zeros(len(size), np.int64)
        brief = (size > 0) & (size <= WIDEST)
        brief[first] = False
        counts[brief], place[brief] = self._brief(data, start[brief], size[brief])
        # a text's first word follows no space, so it is encoded anew
        heads = [t.partition(" ")[0] for t in texts]
        found = [_bytes(e.ids) for e in self.library.encode_batch_fast(heads, add_special_tokens=False)]
        others = {k: None if any(a in h for a in self.added) else ids for k, h, ids in zip(first.tolist(), heads, found)}
        wide = size > WIDEST
        wide[first] = False
        wide = np.flatnonzero(wide)
        whole = data.tobytes()
        others.update(zip(wide.tolist(), self._longer([whole[a:b] for a, b in zip(start[wide].tolist(), end[wide].tolist())])))
        at = np.array(sorted(others))
        counts[at] = [-1 if others[k] is None else len(others[k]) // 4 for k in at.tolist()]

        counts[signed & (counts > 0)] += 1
        held = np.maximum(counts, 0)
        upto = np.cumsum(held)
        ids = self.words.ids.take(np.arange(upto[-1]) + np.repeat(place - upto + held, held), mode="clip")
        other = np.zeros(len(size), bool)
        other[at] = True
        ids[np.repeat(other, held)] = np.frombuffer(b"".join(others[k] or b"" for k in at.tolist()), "<u4")
        signed &= counts > 0
        ids[upto[signed] - 1] = self.sign_ids[data[end[signed] - 1]]
        return counts, ids, start, first

    def _brief(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and places of the ids of words of up to WIDEST bytes, learning those not known."""
        if len(start) > self.words.room:
            self.words.clear()
        keys = word_keys(data, start, size)
        counts, place = self.words.find(keys)
        new = np.flatnonzero(counts == 0)
        if len(new):
            whole, ends = data.tobytes(), (start + size)[new].tolist()
            fresh = {whole[a:b]: k for k, a, b in zip(new.tolist(), start[new].tolist(), ends)}
            self.words.add(keys[list(fresh.values())], *self._learn(list(fresh)))
            counts[new], place[new] = self.words.find(keys[new])
        return counts, place

    def _longer(self, words: list[bytes]) -> list[bytes | None]:
        """Ids of words of more than WIDEST bytes; None for barred ones."""
        if self.longer_size > LONGER:
            self.longer, self.longer_size = {}, 0
        new = [w for w in dict.fromkeys(words) if w not in self.longer]
        counts, ids = self._learn(new)
        data, upto = ids.tobytes(), (np.cumsum(np.maximum(counts, 0)) * 4).tolist()
        for w, n, b in zip(new, counts.tolist(), upto):
            self.longer[w] = None if n < 0 else data[b - 4 * n : b]
            self.longer_size += len(w) + 4 * n + 150
        return [self.longer[w] for w in words]

    def _learn(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word after a space, and all ids; -1 bars white space at an end and added tokens."""
        lettered = np.fromiter((m is not None for m in map(_LETTERED.fullmatch, words)), bool, len(words)) & self.parts_letters
        barred = np.zeros(len(words), bool)
        for k in np.flatnonzero(~lettered).tolist():
            barred[k] = (w := words[k].decode()) != w.strip()
        added = [a.encode() for a in self.added]
        if any(a in w for w in [b" ".join(words)] for a in added):
            barred |= np.array([any(a in w for a in added) for w in words])
        counts, order, ids = np.zeros(len(words), np.int64), [], []
        for group, library, together in ((lettered, self.unsplit, 256), (~lettered, self.library, 4096)):
            at = np.flatnonzero(group & ~barred)
            for some in (at[k : k + together] for k in range(0, len(at), together)):
                joined = b" ".join([b"", *(words[i] for i in some.tolist())])
                text = charmap_decode(joined, "strict", _VISIBLE)[0] if library is self.unsplit else joined.decode()
                found = np.array(library.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
                counts[some] = np.diff(np.flatnonzero(self.starts_word[found]), append=len(found))
                order.append(some)
                ids.append(found)
        if not ids:
            return np.where(barred, -1, 0), np.zeros(0, "<u4")
        # from the order of encoding to that of the words
        order, place = np.concatenate(order), np.zeros(len(words), np.int64)
        place[order] = np.cumsum(counts[order]) - counts[order]
        shift = np.repeat(place - np.cumsum(counts) + counts, counts)
        return np.where(barred, -1, counts), np.concatenate(ids)[np.arange(len(shift)) + shift]

    def _long(self, text: str) -> bytes:
        out, cut, end = [], 0, self.chunk
        starts, counts, ids = self._parts(text[:end])
        while end < len(text):
            lap = self.overlap
            while True:
                begin, until = max(cut, end - lap), min(len(text), end + self.chunk)
                until += until < len(text) and text[until - 1] == " "  # a chunk that ends in an empty word takes longer
                starts2, counts2, ids2 = self._parts(text[begin:until])
                if begin == cut:  # the last splice is a proven start itself
                    at = cut
                    break
                common = np.intersect1d(starts[np.searchsorted(starts, begin - cut) :] + cut, starts2[: np.searchsorted(starts2, end - begin)] + begin)
                common = common[(common > begin) & (common <= end - self.margin)]
                if len(common):
                    at = int(common[-1])
                    break
                lap *= 2
            if at > cut:
                out.append(ids[: 4 * int(counts[np.searchsorted(starts, at - cut)])])
            skip = int(np.searchsorted(starts2, at - begin))
            starts, counts, ids = starts2[skip:] - (at - begin), counts2[skip:] - counts2[skip], ids2[4 * int(counts2[skip]) :]
            cut, end = at, until
        return b"".join([*out, ids])

    def _parts(self, text: str) -> tuple[np.ndarray, np.ndarray, bytes]:
        """Where words start in the text, the ids before each of these places, and all ids."""
        counts, ids, starts, _ = self._words([text])
        if counts.min() >= 0:
            # places in bytes become places in characters
            before = np.cumsum(np.frombuffer(text.encode() + b" ", np.int8) >= -64)
            # a word starts at the space before it, which its ids include
            return np.maximum(before[starts] - 2, 0), np.cumsum(counts) - counts, ids.tobytes()
        whole = self.library.encode(text, add_special_tokens=False)
        place = np.array([o[0] for o in whole.offsets], np.int64)
        word = np.array([-1 if w is None else w for w in whole.word_ids], np.int64)
        at = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        return place[at], at, _bytes(whole.ids)


def _bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()
