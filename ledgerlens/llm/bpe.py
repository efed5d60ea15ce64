"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Every prefix of a word has exactly one encoding, so it has exactly one last
token. An automaton over the vocabulary lists the tokens that end at each
position; the last token there is the one that is compatible with the last
token of the prefix before it. Following those back-pointers from the end of
the word gives the ids, without replaying the merges.

Two neighbouring tokens are compatible if replaying the merges would never join
characters across their border. White space separates words and no token
crosses it, so a text's ids are its words' ids in a row. The different words of a
chunk of texts are encoded once, and all together: the automaton and the table of
last tokens advance by one letter in every word at a time.
"""

from __future__ import annotations

import hashlib
import json
import os
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

WORD_TOKENIZER = "word_bpe_49k.json"
# Remembers whether pairs of tokens are compatible, in 2**21 places of 8 bytes.
FITS_BITS = 21
# Pieces of more letters than this are encoded one by one, others together.
LONG_PIECE = 200
# Texts are encoded together up to this many characters; a longer text alone.
CHUNK_CHARS = 1_000_000

# The word tokenizer splits off these, where no sign stands before them. Else a piece
# is a run of letters, a single digit, or a run of other signs.
CONTRACTIONS = ("'s", "'t", "'m", "'d", "'re", "'ve", "'ll")
SPACE, LETTER, NUMBER, SIGN = range(4)
END = "</w>"
_LAST = 0x100  # offset of a piece's last letter, which has tokens of its own
_NEVER = 1 << 60


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the word tokenizer in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def _lower(text: str) -> str:
    """Lower case letter by letter, so a final sigma gets no special form."""
    return "".join(map(str.lower, text)) if "Σ" in text else text.lower()


def _strung(values: np.ndarray, start: np.ndarray, size: np.ndarray,
            picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The picked stretches of ``values`` in a row, and where each ends there."""
    own = size[picks]
    ends = np.cumsum(own)
    at = np.repeat((start[picks] - ends + own).astype(np.int32), own)
    at += np.arange(len(at), dtype=np.int32)
    return values[at], ends


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of each code point."""
    kinds = np.full(sys.maxunicode + 1, SIGN, np.uint8)
    for code in range(len(kinds)):
        letter = chr(code)
        if (major := unicodedata.category(letter)[0]) in "LN":
            kinds[code] = LETTER if major == "L" else NUMBER
        elif letter.isspace() and not 0x1C <= code <= 0x1F:
            kinds[code] = SPACE
    return kinds


def split_pieces(text: str) -> pa.LargeStringArray:
    """The pieces of a lower-case text, and each ASCII space as one of its own."""
    code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kind = _kinds()[code]
    begins = np.ones(len(code) + 1, bool)
    begins[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == NUMBER) | (kind[1:] == SPACE)
    quotes = np.flatnonzero(begins[:-1] & (code == ord("'")))
    for ending in CONTRACTIONS:
        at = quotes[quotes + len(ending) <= len(code)]
        for i, letter in enumerate(ending):
            at = at[code[at + i] == ord(letter)]
        begins[at + 1] = False
        begins[at + len(ending)] = True
    width = 1 + (code >= 0x80) + (code >= 0x800).astype(np.int64) + (code >= 0x10000)
    offsets = np.concatenate(([0], np.cumsum(width)))[begins]
    pieces = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(text.encode("utf-8")))
    used = (kind != SPACE) | (code == ord(" "))
    return pieces.filter(pa.array(used[begins[:-1]]))


class PrefixEncoder:
    """Encodes words with a lower-casing byte-level vocabulary with word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab: dict[str, int] = spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (1 + max([*vocab.values(), *special.values()]))
        for token, i in [*vocab.items(), *special.items()]:
            self.tokens[i] = token
        self._special = regex.compile(f"({'|'.join(map(regex.escape, special)) or '(?!)'})")
        self._rank: dict[int, int] = {}
        self._parts: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        for rank, (a, b) in enumerate(spec["model"]["merges"]):
            token = vocab[a + b]
            self._rank[token], self._parts[token] = rank, (vocab[a], vocab[b])
            self._merged[vocab[a], vocab[b]] = token
        self._build_automaton(vocab, special)
        self._fits = np.full(1 << FITS_BITS, -1, np.int64)

    def _build_automaton(self, vocab: dict[str, int], special: dict[str, int]) -> None:
        """States are the beginnings of tokens, and 0 is the empty one.

        ``_edges`` leads from a state and a letter to the next state, ``_back``
        to the longest state that ends the same way. ``_longest`` is the longest
        token that ends at a state, ``_shorter`` the next one that ends a token.
        """
        byte_of = {letter: b for b, letter in _byte_letters().items()}
        edges: dict[int, int] = {}
        into, depth, own = [(0, 0)], [0], [-1]
        self._length = np.zeros(len(self.tokens), np.int64)
        for token, i in (vocab | special).items():
            letters = [byte_of[x] for x in token.removesuffix(END) or token]
            if i in special.values() or token.endswith(END) and token != END:
                letters[-1] += _LAST
            state = 0
            for n, letter in enumerate(letters):
                key = state << 9 | letter
                if key not in edges:
                    edges[key] = len(into)
                    into.append((state, letter))
                    depth.append(n + 1)
                    own.append(-1)
                state = edges[key]
            own[state], self._length[i] = i, len(letters)
        back, longest, shorter = [0] * len(into), [-1] * len(into), [-1] * len(self.tokens)
        for state in sorted(range(1, len(into)), key=depth.__getitem__):
            before, letter = into[state]
            while before:
                before = back[before]
                if (before << 9 | letter) in edges:
                    back[state] = edges[before << 9 | letter]
                    break
            longest[state] = longest[back[state]]
            if own[state] >= 0:
                shorter[own[state]], longest[state] = longest[state], own[state]
        self._edges = edges
        self._edge_keys = np.array(sorted(edges), np.int32)
        self._edge_ends = np.array([edges[k] for k in sorted(edges)], np.int64)
        self._back, self._longest, self._shorter = map(np.array, (back, longest, shorter))

    def _joins_across(self, a: int, b: int, but: int = -1) -> bool:
        """Whether replaying the merges would join something across the border
        of ``a`` and ``b``, apart from joining both to ``but``.

        The parts that touch the border live until the merge that absorbs them;
        of equal merges, the leftmost comes first.
        """
        left, left_until = a, _NEVER
        while True:
            right, right_until = b, _NEVER
            while True:
                c = self._merged.get((left, right))
                if (c is not None and self._rank[c] < left_until
                        and self._rank[c] <= right_until and c != but):
                    return True
                if right not in self._parts:
                    break
                right_until, right = self._rank[right], self._parts[right][0]
            if left not in self._parts:
                return False
            left_until, left = self._rank[left], self._parts[left][1]

    def _is_whole(self, token: int) -> bool:
        """Whether the token's own characters encode to the token alone."""
        if token not in self._parts:
            return True
        a, b = self._parts[token]
        return self._is_whole(a) and self._is_whole(b) and not self._joins_across(a, b, token)

    def _compatible(self, before: int, token: int) -> bool:
        return self._is_whole(token) and (before < 0 or not self._joins_across(before, token))

    def _fit(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Whether each token is compatible with the one before it.

        Answers are remembered in a table of fixed size, where later ones
        replace earlier ones.
        """
        key = before + 1 << 32 | token
        slot = (key.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                >> np.uint64(64 - FITS_BITS)).view(np.int64)
        held = self._fits[slot]
        new = np.flatnonzero(held >> 1 != key)
        if len(new):
            asked, where = np.unique(key[new], return_inverse=True)
            found = np.array([k << 1 | self._compatible((k >> 32) - 1, k & 0xFFFFFFFF)
                              for k in asked.tolist()], np.int64)
            held[new] = self._fits[slot[new]] = found[where]
        return held & 1 == 1

    def _advance(self, state: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """The automaton's next state for each state and letter."""
        state, out = state.copy(), np.zeros(len(state), np.int64)
        rows = np.arange(len(state))
        while len(rows):
            key = (state[rows] << 9 | letter[rows]).astype(np.int32)
            at = np.minimum(np.searchsorted(self._edge_keys, key), len(self._edge_keys) - 1)
            found = self._edge_keys[at] == key
            out[rows[found]] = self._edge_ends[at[found]]
            rows = rows[~found & (state[rows] > 0)]
            state[rows] = self._back[state[rows]]
        return out

    def _fill_together(self, last: np.ndarray, letters: np.ndarray, start: np.ndarray,
                       first: np.ndarray, size: np.ndarray) -> None:
        """Store the last token of every prefix of many pieces, all of them one
        letter further at a time. ``size`` descends."""
        state = np.zeros(len(size), np.int64)
        for n in range(1, int(size.max(initial=0)) + 1):
            rows = np.arange(np.searchsorted(-size, -n, side="right"))
            state = self._advance(state[:len(rows)], letters[start[rows] + n - 1])
            token = self._longest[state]
            while len(rows):
                at = first[rows] + n
                ok = self._fit(last[at - self._length[token]], token)
                last[at[ok]] = token[ok]
                rows, token = rows[~ok], self._shorter[token[~ok]]

    def _fill_alone(self, letters: list[int]) -> list[int]:
        """The last token of every prefix of one long piece."""
        last, state, known = [-1], 0, {}
        for n, letter in enumerate(letters, 1):
            while state and (state << 9 | letter) not in self._edges:
                state = int(self._back[state])
            state = self._edges.get(state << 9 | letter, 0)
            token = int(self._longest[state])
            while True:
                pair = last[n - int(self._length[token])], token
                if pair not in known:
                    known[pair] = self._compatible(*pair)
                if known[pair]:
                    break
                token = int(self._shorter[token])
            last.append(token)
        return last

    def _encode_pieces(self, pieces: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and how many each has."""
        _, offsets, data = pieces.buffers()
        offsets = np.frombuffer(offsets, np.int64)[:len(pieces) + 1]
        letters = np.frombuffer(data, np.uint8)[:offsets[-1]].astype(np.int64)
        letters[offsets[1:] - 1] += _LAST
        size = np.diff(offsets)
        first = offsets[:-1] + np.arange(len(size))  # each piece's empty prefix in ``last``
        last = np.full(len(letters) + len(size), -1, np.int64)
        rows = np.argsort(-size, kind="stable")
        long = int(np.count_nonzero(size > LONG_PIECE))
        for i in rows[:long]:
            last[first[i]:first[i] + size[i] + 1] = self._fill_alone(
                letters[offsets[i]:offsets[i + 1]].tolist())
        rows = rows[long:]
        self._fill_together(last, letters, offsets[rows], first[rows], size[rows])

        # Follow the back-pointers of all pieces, and mark where their tokens end.
        at, ends = first + size, np.zeros(len(last), bool)
        while len(at):
            ends[at] = True
            at = at - self._length[last[at]]
            at = at[last[at] >= 0]
        return last[ends].astype("<u4"), np.add.reduceat(ends, first, dtype=np.int64)

    def _encode_words(self, words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has."""
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words),
                                pa.scalar(" ", pa.large_string()))
        found = [pa.array([" "], pa.large_string())]
        for i, part in enumerate(self._special.split(joined[0].as_py() + " ")):
            found.append(pa.array([part], pa.large_string()) if i % 2 else
                         split_pieces(_lower(unicodedata.normalize("NFC", part))))
        coded = pa.concat_arrays(found).dictionary_encode()
        ids, size = self._encode_pieces(coded.dictionary)
        code = coded.indices.to_numpy()
        start = np.cumsum(size) - size
        size[0] = 0
        ids, ends = _strung(ids, start, size, code)
        return ids, np.diff(ends[code == 0])

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, in order; a null text has none."""
        words = pc.ascii_split_whitespace(pa.array([t or "" for t in texts], pa.large_string()))
        coded = words.flatten().dictionary_encode()
        ids, size = self._encode_words(coded.dictionary)
        ids, ends = _strung(ids, np.cumsum(size) - size, size, coded.indices.to_numpy())
        bounds = np.concatenate(([0], ends))[words.offsets.to_numpy()]
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield ids[a:b]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' own strings, joined by spaces; special tokens included."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def encoder(path: str) -> PrefixEncoder:
    """One encoder for all tasks of a Python worker."""
    return PrefixEncoder(path)


def chunks(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """Neighbouring texts together, up to CHUNK_CHARS characters."""
    held, chars = [], 0
    for text in texts:
        held.append(text)
        chars += len(text or "")
        if chars >= CHUNK_CHARS:
            yield held
            held, chars = [], 0
    if held:
        yield held


def encoded(texts: Iterable[str | None], path: str) -> Iterator[np.ndarray]:
    """The ids of each text, in order, in bounded memory."""
    own = encoder(path)
    for part in chunks(texts):
        yield from own.encode(part)


def round_trip(docs: DataFrame, tokenizer: str | None = None, key: str = "doc_id",
               text: str = "text") -> DataFrame:
    """Encode each whole text and decode it again.

    Returns ``key``, ``ids`` (array of int) and ``decoded``. Null and empty
    texts have no ids and decode to the empty string; repeated rows stay
    repeated; other columns are left out.
    """
    path = tokenizer_file(tokenizer)

    def task(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = 0
            for part in chunks(batch["text"]):
                ids = list(encoder(path).encode(part))
                yield pd.DataFrame({
                    "key": batch["key"].iloc[at:at + len(part)].array, "ids": ids,
                    "decoded": [encoder(path).decode(x) for x in ids]})
                at += len(part)

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    out = rows.mapInPandas(task, f"key {docs.schema[key].dataType.simpleString()}, "
                                 "ids array<int>, decoded string")
    return out.withColumnRenamed("key", key)


def token_digests(docs: DataFrame, tokenizer: str | None = None, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Encode each whole text, decode it again, and return digests of both.

    Returns ``key``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (of the UTF-8 text), both
    in hexadecimal. Digests are taken beside the encoder, so no ids or texts
    travel between tasks. Null texts count as empty.
    """
    path = tokenizer_file(tokenizer)

    def task(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                     hashlib.sha256(encoder(path).decode(ids).encode("utf-8")).hexdigest())
                    for ids in encoded(batch["text"], path)]
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            yield out.assign(key=batch["key"].array)[["key", *out.columns]]

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    out = rows.mapInPandas(task, f"key {docs.schema[key].dataType.simpleString()}, "
                                 "n_tokens long, ids_sha256 string, decoded_sha256 string")
    return out.withColumnRenamed("key", key)
