"""Vectorised Viterbi segmentation of words over a SentencePiece vocabulary.

For a unigram model, a path's score is the sum of its piece scores. BPE scores are merge ranks, so
maximising their sum does not reproduce BPE. However, a segmentation matches BPE if and only if every
adjacent pair of pieces is the BPE encoding of its concatenated text. For BPE, a transition therefore
scores zero for such pairs and negative infinity otherwise, and the same recurrence finds the only valid path.
"""

from collections.abc import Mapping

import numpy as np

NO_PIECE = -1

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_TABLE_BITS = 20


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _hash_slots(keys: np.ndarray) -> np.ndarray:
    return ((keys * _HASH_BASE) >> np.uint64(64 - _TABLE_BITS)).view(np.int64)


def _lookup_sorted_keys(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(sorted_keys[:-1], keys)
    return indices, sorted_keys[indices] == keys


class _MergeRule:
    """Checks whether BPE leaves two adjacent pieces unmerged by replaying the merges that built each one."""

    def __init__(
        self, vocab: Mapping[str, int], scores: np.ndarray, max_piece_length: int
    ):
        self.size = len(scores)
        self.next_scores = np.full((self.size, max_piece_length), -np.inf, np.float32)
        self.heads, self.tails = np.zeros((2, self.size, max_piece_length), np.int32)
        score_list = scores.tolist()
        self.reachable = {
            piece: piece_id
            for piece, piece_id in vocab.items()
            if self._trace(piece, vocab, score_list)
        }
        merges = {self.size**2: -np.inf} | {
            vocab[piece[:split]] * self.size
            + vocab[piece[split:]]: score_list[piece_id]
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        self.pairs = np.array(sorted(merges))
        self.pair_scores = np.array(
            [merges[pair] for pair in self.pairs.tolist()], np.float32
        )
        self.memo = None

    def _trace(self, piece: str, vocab: Mapping[str, int], scores: list[float]) -> bool:
        """Record a piece's first and last symbols before each merge. Return False if BPE cannot build the piece."""
        piece_id, symbols = vocab[piece], list(piece)
        if not all(symbol in vocab for symbol in symbols):
            return False
        for step in range(len(piece)):
            self.heads[piece_id, step], self.tails[piece_id, step] = (
                vocab[symbols[0]],
                vocab[symbols[-1]],
            )
            bigrams = enumerate(
                left + right for left, right in zip(symbols, symbols[1:])
            )
            candidates = [
                (-scores[vocab[merged]], pos, merged)
                for pos, merged in bigrams
                if merged in vocab
            ]
            if not candidates:
                break
            rank, pos, merged = min(candidates)
            self.next_scores[piece_id, step] = -rank
            symbols[pos : pos + 2] = [merged]
        return len(symbols) == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_unmerged = np.ones(len(left), bool)
        active_indices = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.intp)
        while len(active_indices):
            boundary_keys = (
                self.tails[left, left_step].astype(np.int64) * self.size
                + self.heads[right, right_step]
            )
            pair_indices, exists = _lookup_sorted_keys(self.pairs, boundary_keys)
            boundary_scores = np.where(exists, self.pair_scores[pair_indices], -np.inf)
            left_scores = self.next_scores[left, left_step]
            right_scores = self.next_scores[right, right_step]
            # The highest-scoring merge is applied first; ties go to the leftmost.
            crosses_boundary = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            is_unmerged[active_indices[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_scores, right_scores) > -np.inf
            )
            state = (
                active_indices,
                left,
                right,
                left_step + (left_scores >= right_scores),
                right_step + (left_scores < right_scores),
            )
            active_indices, left, right, left_step, right_step = (
                values[is_active] for values in state
            )
        return is_unmerged

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE leaves each pair unmerged. A fixed-size cache stores ``2 * pair_key + result``."""
        if self.memo is None:
            self.memo = np.full(1 << _TABLE_BITS, -1)
        pair_keys = left.astype(np.int64) * self.size + right
        slots = _hash_slots(pair_keys.view(np.uint64))
        entries = self.memo[slots]
        if (is_miss := entries >> 1 != pair_keys).any():
            unique_keys, inverse = np.unique(pair_keys[is_miss], return_inverse=True)
            new_entries = 2 * unique_keys + self._replay(
                *divmod(unique_keys, self.size)
            )
            entries[is_miss] = self.memo[slots[is_miss]] = new_entries[inverse]
        return (entries & 1).astype(bool)


class PieceLattice:
    """Segmentation lattice over vocabulary pieces, which are sorted by the polynomial hash of their code points."""

    def __init__(self, vocab: Mapping[str, int], scores: np.ndarray, is_bpe: bool):
        self.longest = max(map(len, vocab))
        self.rule = _MergeRule(vocab, scores, self.longest) if is_bpe else None
        vocab = self.rule.reachable if is_bpe else vocab
        self.scores = np.append(
            np.zeros_like(scores) if is_bpe else scores, np.float32(-np.inf)
        )
        padded_codes = code_points(
            "".join(piece.rjust(self.longest, "\0") for piece in vocab)
        ).reshape(len(vocab), -1)
        lengths = np.array([len(piece) for piece in vocab])
        keys = np.zeros(len(vocab), np.uint64)
        for pos, codes in enumerate(padded_codes.T):
            keys = np.where(
                pos < self.longest - lengths,
                keys,
                keys * _HASH_BASE + codes + np.uint64(1),
            )
        order = np.argsort(keys)
        self.keys = keys[order]
        self.numbers = np.array(list(vocab.values()), np.int32)[order]
        self.may_exist = np.zeros(1 << _TABLE_BITS, bool)
        self.may_exist[_hash_slots(keys)] = True

    def segment(self, words: np.ndarray) -> np.ndarray:
        """Return the best segmentation of equal-length words, given as rows of code points.

        Every code point must itself be a vocabulary piece. The result holds each piece's id at the
        position of its last character, and ``NO_PIECE`` elsewhere.
        """
        num_words, length = words.shape
        rows = np.arange(num_words)
        best_scores = np.zeros((length + 1, num_words), np.float32)
        best_ids, backpointers = np.full((2, length + 1, num_words), NO_PIECE, np.int32)
        hashes = np.zeros((length, num_words), np.uint64)
        for end in range(1, length + 1):
            min_start = max(0, end - self.longest)
            substring_hashes = hashes[min_start:end]
            substring_hashes *= _HASH_BASE
            substring_hashes += words[:, end - 1] + np.uint64(1)
            edges = np.flatnonzero(self.may_exist[_hash_slots(substring_hashes)])
            key_indices, exists = _lookup_sorted_keys(
                self.keys, substring_hashes.ravel()[edges]
            )
            edges = edges[exists]
            piece_ids = self.numbers[key_indices[exists]]
            if self.rule:
                prev_ids = best_ids[min_start:end].ravel()[edges]
                non_initial = np.flatnonzero(prev_ids != NO_PIECE)
                piece_ids[
                    non_initial[
                        ~self.rule.stay_apart(
                            prev_ids[non_initial], piece_ids[non_initial]
                        )
                    ]
                ] = NO_PIECE
            candidates = np.full(substring_hashes.shape, NO_PIECE, np.int32)
            candidates.ravel()[edges] = piece_ids
            path_scores = best_scores[min_start:end] + self.scores[candidates]
            starts = path_scores.argmax(axis=0)
            best_scores[end], best_ids[end], backpointers[end] = (
                path_scores[starts, rows],
                candidates[starts, rows],
                min_start + starts,
            )
        path = np.full((num_words, length), NO_PIECE, np.int32)
        ends = np.full(num_words, length)
        while len(rows):
            path[rows, ends - 1] = best_ids[ends, rows]
            ends = backpointers[ends, rows]
            rows, ends = rows[ends > 0], ends[ends > 0]
        return path
