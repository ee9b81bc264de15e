"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the BPE encoding of
that pair's bytes. Each prefix of a text therefore has exactly one valid last token: the one that ends there
and is compatible with the last token of the preceding prefix. A table of these tokens represents the
encoding of every prefix, grows by one entry per appended byte, and changes only near an edit.
"""

import base64
from functools import lru_cache
from itertools import pairwise
from os.path import commonprefix

from tokenizers import Regex, pre_tokenizers

# Pre-tokenize into contractions, letters, digits, symbols and whitespace; a piece may include one leading space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The set of letters depends on the Unicode version. This regex engine matches tiktoken on every character.
_SPLITTER = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
_NO_MERGE_RANK = 2**62
_PAIR_CACHE_SIZE = 2**17


class Vocabulary:
    """BPE vocabulary using ranks as token ids. Each multi-byte token must be a merge of two lower-ranked tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._halves = {
            rank: self._last_merge(token)
            for token, rank in ranks.items()
            if len(token) > 1
        }
        self.may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._may_follow)

    @classmethod
    def parse(cls, content: bytes) -> "Vocabulary":
        """Parse a vocabulary with one base64-encoded token and its rank per line."""
        pairs = (line.split() for line in content.splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Return each text's token ids. Pieces are encoded in sorted order to reuse entries for common prefixes."""
        pretokenized = [
            [piece for piece, _ in _SPLITTER.pre_tokenize_str(text)] for text in texts
        ]
        table, ids_by_piece = PrefixTable(self), {}
        for piece in sorted({piece for pieces in pretokenized for piece in pieces}):
            table.rewrite(piece.encode())
            ids_by_piece[piece] = table.ids()
        return [
            [token for piece in pieces for token in ids_by_piece[piece]]
            for pieces in pretokenized
        ]

    def _last_merge(self, token: bytes) -> tuple[int, int]:
        parts = [token[pos : pos + 1] for pos in range(len(token))]
        while len(parts) > 2:
            merges = (
                (self.ranks.get(a + b, _NO_MERGE_RANK), pos)
                for pos, (a, b) in enumerate(pairwise(parts))
            )
            rank, pos = min(merges)
            if rank > self.ranks[token]:
                raise ValueError(f"{token!r} does not result from merges of lower rank")
            parts[pos : pos + 2] = [self.tokens[rank]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def _may_follow(self, left: int, right: int) -> bool:
        """Return whether ``right`` can follow ``left`` in a valid BPE encoding.

        Undo both tokens' merges in reverse order, checking that no merge across the boundary would have taken
        priority. Rank ties go to the leftmost merge, hence the ``+ 1`` for the right token.
        """
        min_rank = _NO_MERGE_RANK
        while (
            self.ranks.get(self.tokens[left] + self.tokens[right], _NO_MERGE_RANK)
            >= min_rank
        ):
            if left in self._halves and (left > right or right not in self._halves):
                min_rank, left = left, self._halves[left][1]
            elif right in self._halves:
                min_rank = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False


class PrefixTable:
    """Table of the last token of every prefix of ``data``, a single pre-tokenized piece."""

    def __init__(self, vocabulary: Vocabulary):
        self.data = bytearray()
        self._vocabulary = vocabulary
        self._last: list[int | None] = [None]

    def ids(self, end: int | None = None) -> list[int]:
        """Return the token ids for the first ``end`` bytes, or for all of ``data`` by default."""
        end = len(self.data) if end is None else end
        ids = []
        while end:
            ids.append(self._last[end])
            end -= len(self._vocabulary.tokens[ids[-1]])
        return ids[::-1]

    def append(self, chunk: bytes) -> None:
        """Append bytes and compute their entries, leaving existing entries unchanged."""
        ranks = self._vocabulary.ranks
        may_follow = self._vocabulary.may_follow
        last_tokens = self._last
        buffer = bytes(self.data[-self._vocabulary.longest :]) + chunk
        self.data += chunk
        for end in range(len(buffer) - len(chunk) + 1, len(buffer) + 1):
            for length in range(1, end + 1):
                token = ranks.get(buffer[end - length : end])
                if token is not None and (
                    last_tokens[-length] is None
                    or may_follow(last_tokens[-length], token)
                ):
                    break
            last_tokens.append(token)

    def replace(self, start: int, end: int, replacement: bytes) -> int:
        """Replace ``data[start:end]`` and return the number of entries recomputed.

        An entry depends only on a lookback window the size of the longest token. Once a full window of entries
        matches its values from before the edit, all later entries are reused.
        """
        tail = bytes(self.data[end:])
        tail_entries = self._last[end + 1 :]
        lookback = self._vocabulary.longest
        del self.data[start:], self._last[start + 1 :]
        self.append(replacement)
        for chunk_end in range(lookback, len(tail) + lookback, lookback):
            self.append(tail[chunk_end - lookback : chunk_end])
            if self._last[-lookback:] == tail_entries[chunk_end - lookback : chunk_end]:
                self.data += tail[chunk_end:]
                self._last += tail_entries[chunk_end:]
                return len(replacement) + chunk_end
        return len(replacement) + len(tail)

    def rewrite(self, data: bytes) -> None:
        """Replace the current bytes with ``data``, reusing the entries for their common prefix."""
        prefix_length = len(commonprefix([data, bytes(self.data)]))
        self.replace(prefix_length, len(self.data), data[prefix_length:])
