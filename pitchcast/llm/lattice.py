"""Weighted lattice of all word segmentations under a SentencePiece model."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from pitchcast.errors import UnusableDataError
from pitchcast.llm import batches

WORD_END = -1
_SPACE_MARK = "▁"
_N_BYTES = 256
_MAX_SHARED_SUFFIX_BYTES = 12
_WORDS_PER_STEP = 1 << 14
# Every common normalization changes this string, and encoding it requires byte fallback.
_LOSSLESS_PROBE = " A  ﬁ\t\U000e0041\n"


class Vocabulary:
    """A model's pieces as UTF-8 bytes, with their log probabilities and a lookup trie.

    The model must be lossless (no normalization, byte fallback enabled) and split on whitespace.
    Unigram scores are already log probabilities. BPE scores are merge ranks, which are converted
    to probabilities using Zipf's law.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        ids = list(range(len(processor)))
        self.byte_ids = np.flatnonzero(processor.is_byte(ids)).astype(np.int32)
        special_checks = (processor.is_byte, processor.is_control, processor.is_unknown)
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        pieces = {
            piece_id: processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
            for piece_id in normal_ids
        }
        if processor.decode(
            processor.encode(_LOSSLESS_PROBE)
        ) != _LOSSLESS_PROBE or any(
            b" " in piece.lstrip() for piece in pieces.values()
        ):
            raise UnusableDataError(
                "The model must be lossless and split at white space."
            )

        self.prefix = (
            b" " if processor.encode("a", out_type=str)[0][0] == _SPACE_MARK else b""
        )
        bytes_by_id = pieces | {
            int(piece_id): bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }
        self.spellings = pa.array(
            [bytes_by_id.get(piece_id, b"") for piece_id in ids], pa.binary()
        )
        self.lengths = pc.binary_length(self.spellings).to_numpy()
        self.log_probs = _log_probabilities(
            np.array(processor.get_score(ids)), np.array(normal_ids)
        )
        self._children, self._piece_at = _build_trie(pieces)

    def matches(
        self, data: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Find the pieces that begin at ``starts`` and are at most ``max_lengths`` bytes long.

        Returns one pair of (indices into ``starts``, piece IDs) per piece length, starting at 1.
        """
        matches_by_length = []
        rows = np.arange(len(starts))
        state = np.zeros(len(starts), np.intp)
        while len(rows):
            transitions = state * _N_BYTES + data.take(starts + len(matches_by_length))
            state = self._children.take(transitions).astype(np.intp)
            piece_ids = self._piece_at.take(state)
            hits = np.flatnonzero(piece_ids >= 0)
            matches_by_length.append((rows[hits], piece_ids[hits]))
            active = np.flatnonzero(
                (state > 0) & (max_lengths > len(matches_by_length))
            )
            rows = rows[active]
            starts = starts[active]
            max_lengths = max_lengths[active]
            state = state[active]
        return matches_by_length

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of piece IDs to bytes, keeping the prefix added during encoding."""
        data, byte_offsets = batches.unpack_texts(self.spellings.take(ids.flatten()))
        list_offsets = batches.lengths_to_offsets(
            ids.value_lengths().fill_null(0).to_numpy()
        )
        return batches.pack_texts(data, byte_offsets[list_offsets])


def _log_probabilities(scores: np.ndarray, normal_ids: np.ndarray) -> np.ndarray:
    normal_scores = scores[normal_ids]
    if np.array_equal(normal_scores, normal_scores.round()):
        rank = 1 + np.argsort(np.argsort(-normal_scores, kind="stable"))
        normal_scores = -np.log(rank * np.sum(1 / rank))
    log_probs = np.full(len(scores), normal_scores.min())
    log_probs[normal_ids] = normal_scores
    return log_probs


def _build_trie(pieces: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the (state, byte) transition table (0 if none) and the piece ending at each state."""
    states = {b"": 0}
    for piece in pieces.values():
        for length in range(1, len(piece) + 1):
            states.setdefault(piece[:length], len(states))
    children = np.zeros(len(states) * _N_BYTES, np.min_scalar_type(len(states)))
    transitions = [
        states[prefix[:-1]] * _N_BYTES + prefix[-1] for prefix in states if prefix
    ]
    children[transitions] = np.arange(1, len(states))
    piece_at = np.full(len(states), -1, np.int32)
    piece_at[[states[piece] for piece in pieces.values()]] = list(pieces)
    return children, piece_at


def _index_suffixes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Assign node IDs to word suffixes in order of increasing length, deduplicating short ones.

    Returns each node's representative position and suffix length, and the node ID at each position.
    """
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(data), dtype=np.int32
    )
    suffix_lengths = suffix_lengths.astype(
        np.min_scalar_type(suffix_lengths.max(initial=0))
    )
    order = np.argsort(suffix_lengths, kind="stable")
    level_ends = np.searchsorted(
        suffix_lengths.take(order), np.arange(1, _MAX_SHARED_SUFFIX_BYTES + 1), "right"
    )
    *levels, long_positions = np.split(order, level_ends)
    node_at = np.zeros(len(data) + 1, np.int32)
    level_positions = []
    n_nodes = 0
    for level in levels:
        keys = node_at.take(level + 1).astype(np.int64) * _N_BYTES + data.take(level)
        suffixes = pa.array(keys).dictionary_encode()
        suffix_ids = suffixes.indices.to_numpy()
        representatives = np.empty(len(suffixes.dictionary), np.intp)
        node_at[level], representatives[suffix_ids] = n_nodes + suffix_ids, level
        level_positions.append(representatives)
        n_nodes += len(representatives)
    node_at[long_positions] = n_nodes + np.arange(len(long_positions))
    positions = np.concatenate([*level_positions, long_positions])
    return positions, suffix_lengths.take(positions), node_at


class Lattice:
    """Segmentation lattice for distinct words, with suffixes as nodes and pieces as edges.

    The outgoing edges of node n span ``first[n]:first[n + 1]``. An edge's ``log_prob`` is
    conditional on its source node, with each segmentation's probability proportional to the product
    of its piece probabilities raised to ``alpha``. Nodes with no matching piece get a single
    byte-fallback edge.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array, alpha: float):
        data, offsets = batches.unpack_texts(words)
        positions, suffix_lengths, node_at = _index_suffixes(data, offsets)
        self.word_start = node_at[offsets[:-1]]
        node_at[offsets] = WORD_END

        matches = vocabulary.matches(data, positions, suffix_lengths)
        n_edges = np.zeros(len(positions), np.int32)
        for nodes, _ in matches:
            n_edges[nodes] += 1
        unmatched_nodes = np.flatnonzero(n_edges == 0)
        matches.append(
            (unmatched_nodes, vocabulary.byte_ids[data[positions[unmatched_nodes]]])
        )
        n_edges[unmatched_nodes] = 1
        self.first = batches.lengths_to_offsets(n_edges)
        self.piece, next_slot = (
            np.empty(self.first[-1], np.int32),
            self.first[:-1].copy(),
        )
        # Longer pieces are more likely, so try them first.
        for nodes, piece_ids in reversed(matches):
            self.piece[next_slot[nodes]] = piece_ids
            next_slot[nodes] += 1
        self.length = vocabulary.lengths.take(self.piece)
        self.target = node_at.take(np.repeat(positions, n_edges) + self.length)
        self.log_prob = self._normalise(
            (alpha * vocabulary.log_probs).take(self.piece), suffix_lengths
        )
        self._share = np.exp(self.log_prob, dtype=np.float32)
        self._share[self.first[1:] - 1] = np.inf

    def _normalise(
        self, log_weights: np.ndarray, suffix_lengths: np.ndarray
    ) -> np.ndarray:
        """Convert edge log weights to conditional log probabilities with the backward algorithm."""
        backward_scores = np.zeros(len(suffix_lengths) + 1)
        level_offsets = np.flatnonzero(np.diff(suffix_lengths, prepend=0, append=0))
        for low, high in zip(level_offsets[:-1], level_offsets[1:]):
            edges = slice(self.first[low], self.first[high])
            log_weights[edges] += backward_scores.take(self.target[edges])
            starts = self.first[low:high] - edges.start
            backward_scores[low:high] = np.logaddexp.reduceat(
                log_weights[edges], starts
            )
        log_weights -= np.repeat(backward_scores[:-1], np.diff(self.first))
        return log_weights

    def edges_at(self, node: int) -> range:
        """Return the outgoing edges of a node."""
        return range(self.first[node], self.first[node + 1])

    def siblings(self, edge: int) -> range:
        """Return all edges with the same source node as ``edge``, including ``edge`` itself."""
        return self.edges_at(self.first.searchsorted(edge, "right") - 1)

    def draw(
        self, word_ids: np.ndarray, starts: np.ndarray, uniform: np.ndarray
    ) -> np.ndarray:
        """Sample a path for each word in ``word_ids``, given their byte offsets in ``starts``.

        ``uniform`` holds one random number per byte. Returns the edge starting at each byte, or -1.
        """
        sampled_edges = np.full(len(uniform), -1, np.int32)
        for chunk_start in range(0, len(word_ids), _WORDS_PER_STEP):
            chunk = slice(chunk_start, chunk_start + _WORDS_PER_STEP)
            nodes = self.word_start.take(word_ids[chunk])
            positions = starts[chunk]
            while len(nodes):
                sampled_edges[positions] = edges = self._choose(
                    nodes, uniform.take(positions)
                )
                nodes = self.target.take(edges)
                positions = positions + self.length.take(edges)
                active = np.flatnonzero(nodes != WORD_END)
                nodes = nodes.take(active)
                positions = positions.take(active)
        return sampled_edges

    def _choose(self, nodes: np.ndarray, uniform: np.ndarray) -> np.ndarray:
        """Select each node's first edge whose cumulative probability exceeds ``uniform``."""
        edges = candidates = self.first.take(nodes)
        pending = np.arange(len(nodes))
        residual = uniform - self._share.take(candidates)
        while len(active := np.flatnonzero(residual >= 0)):
            pending = pending.take(active)
            candidates = candidates.take(active) + 1
            edges[pending] = candidates
            residual = residual.take(active) - self._share.take(candidates)
        return edges
