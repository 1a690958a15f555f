"""Sample and decode distinct SentencePiece segmentations of whole texts.

Adding Gumbel noise to the log probability of every segmentation and taking the top k samples them
without replacement. An A* search finds the top k without enumerating the rest: each entry in its
priority queue is a set of lattice paths, prioritised by the maximum perturbed score in that set,
which can be sampled from the set's total probability alone. See Maddison et al., "A*
Sampling" (NIPS 2014), and Kool et al., "Stochastic Beams and Where to Find Them" (ICML 2019).
"""

import heapq
import math
from collections.abc import Sequence
from functools import lru_cache
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.llm import batches
from pitchcast.llm.batches import Batches
from pitchcast.llm.lattice import WORD_END, Lattice, Vocabulary
from pitchcast.session import distribute_package

N_SAMPLES = 2
ALPHA = 0.5
_SCHEMA = (
    "doc_id long, sample_no int, ids array<int>, log_prob double, log_inclusion double, "
    "decodes_to_text boolean"
)


def sample_segmentations(
    docs: DataFrame,
    model_path: str,
    n_samples: int = N_SAMPLES,
    alpha: float = ALPHA,
    seed: int = 0,
) -> DataFrame:
    """Sample ``n_samples`` distinct segmentations per text, or all of them if there are fewer.

    Returns ``doc_id``, a zero-based ``sample_no``, the piece ``ids``, their ``log_prob``,
    ``log_inclusion`` and ``decodes_to_text``, the result of a round-trip check. Weighting each
    sample by ``exp(log_prob - log_inclusion)`` gives unbiased estimates over all segmentations. A
    smaller ``alpha`` gives more varied samples. See ``Vocabulary`` for the supported models.

    Each row's RNG is seeded only from ``seed`` and its id, so results are independent of
    partitioning and retries, and duplicate rows get the same samples. A null id is a regular key.
    A null or empty text has one segmentation, with no ids. Empty input returns no rows. No shuffle
    is required. Texts are sampled without truncation, and other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def sample_partition(partition: Batches) -> Batches:
        vocabulary = _load_vocabulary(model.value)
        for batch in partition:
            for row_slice in batches.iter_slices(batches.as_bytes(batch["text"])):
                yield sample_batch(vocabulary, batch[row_slice], n_samples, alpha)

    doc_id = F.col("doc_id").cast("long")
    seeded_docs = docs.select(
        doc_id, "text", F.xxhash64(F.lit(seed), doc_id).alias("seed")
    )
    return batches.map_batches(seeded_docs, sample_partition, _SCHEMA)


def decode(ids: Column | str, model_path: str) -> Column:
    """Decode an array of piece ids to text.

    A null array decodes to an empty string. Null, control, unknown and out-of-range ids are
    skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    spark = SparkSession.active()
    model_bytes = Path(model_path).read_bytes()
    distribute_package(spark)
    model = spark.sparkContext.broadcast(model_bytes)
    n_pieces = len(_load_vocabulary(model_bytes).spellings)

    @F.arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        vocabulary = _load_vocabulary(model.value)
        texts = batches.as_strings(vocabulary.spell(id_lists))
        prefix = vocabulary.prefix.decode()
        return pa.array([text.removeprefix(prefix) for text in texts], pa.string())

    return decode_batch(
        F.filter(
            F.coalesce(ids, F.array()),
            lambda piece_id: piece_id.between(0, n_pieces - 1),
        )
    )


@lru_cache(maxsize=1)
def _load_vocabulary(model: bytes) -> Vocabulary:
    """Build the vocabulary, cached per Python worker."""
    return Vocabulary(model)


def sample_batch(
    vocabulary: Vocabulary, batch: pa.RecordBatch, n_samples: int, alpha: float
) -> pa.RecordBatch:
    """Compute ``sample_segmentations`` for one batch of ``doc_id``, ``text`` and ``seed``.

    Pieces never cross word boundaries, so a text's lattice is the concatenation of its word
    lattices, and each distinct word's lattice is built once. For the same reason, the random
    continuations used by the search can be sampled up front for all words at once.
    """
    raw_texts = batches.as_bytes(batch["text"]).to_pylist()
    texts = pa.array(
        [text and vocabulary.prefix + text for text in raw_texts], pa.binary()
    )
    words, _ = batches.split_words(texts)
    lattice = Lattice(vocabulary, words.dictionary, alpha)
    word_ids = words.indices.to_numpy()
    word_starts = batches.lengths_to_offsets(
        pc.binary_length(words.dictionary).to_numpy()[word_ids]
    )[:-1]

    offsets = batches.unpack_texts(texts)[1]
    sizes = np.diff(offsets)
    rngs = [
        np.random.default_rng(seed) for seed in batch["seed"].to_numpy().view(np.uint64)
    ]
    draws = np.empty((n_samples, offsets[-1]), np.int32)
    for draw in draws:
        uniform = [rng.random(size, np.float32) for rng, size in zip(rngs, sizes)]
        draw[:] = lattice.draw(word_ids, word_starts, np.concatenate(uniform))

    samples = [
        (row, sample_no, *sample)
        for row, (rng, row_draws) in enumerate(
            zip(rngs, np.hsplit(draws, offsets[1:-1]))
        )
        for sample_no, sample in enumerate(_LatticeSearch(lattice, rng).run(row_draws))
    ]
    row_indices, sample_nos, paths, log_probs, log_inclusions = map(list, zip(*samples))
    path_offsets = batches.lengths_to_offsets([len(path) for path in paths])
    ids = pa.ListArray.from_arrays(
        path_offsets, np.concatenate(list(map(lattice.piece.take, paths)))
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "sample_no": pa.array(sample_nos, pa.int32()),
            "ids": ids,
            "log_prob": log_probs,
            "log_inclusion": log_inclusions,
            "decodes_to_text": pc.equal(vocabulary.spell(ids), texts.take(row_indices)),
        }
    )


class _PathSet(NamedTuple):
    """Paths that match ``route`` for ``shared`` edges and, if it is longer, diverge later."""

    negated_best: float
    arrival: int
    route: np.ndarray
    log_probs: np.ndarray
    shared: int


class _LatticeSearch:
    """Gumbel-perturbed A* search over the lattice of one text."""

    def __init__(self, lattice: Lattice, rng: np.random.Generator):
        self._lattice, self._random = lattice, rng
        self._agenda: list[_PathSet] = []
        self._arrivals = count()

    def run(self, draws: np.ndarray) -> list[tuple[np.ndarray, float, float]]:
        """Return the top paths, up to one per draw, as ``(path, log_prob, log_inclusion)``."""
        samples = []
        self._add(-math.inf, np.empty(0, np.int32), np.empty(0), 0)
        while self._agenda and len(samples) < len(draws):
            best = heapq.heappop(self._agenda)
            # A set's argmax is independent of its maximum score, so an ordinary sample suffices.
            route = (
                self._branch_off(best) if best.shared < len(best.route) else best.route
            )
            path = self._complete(route, draws[len(samples)])
            log_probs = self._lattice.log_prob.take(path)
            samples.append((path, float(log_probs.sum())))
            if len(route) < len(path):
                self._add(best.negated_best, path, log_probs, len(route))
        threshold = -self._agenda[0].negated_best if self._agenda else -math.inf
        return [
            (path, log_prob, _log_inclusion_probability(log_prob - threshold))
            for path, log_prob in samples
        ]

    def _add(
        self,
        parent_priority: float,
        route: np.ndarray,
        log_probs: np.ndarray,
        prefix_len: int,
    ) -> None:
        """Enqueue a path set, with its Gumbel score truncated at its parent's score."""
        prob = (
            -math.expm1(log_probs[prefix_len:].sum())
            if prefix_len < len(route)
            else 1.0
        )
        if prob > 0:
            perturbed = self._random.gumbel(
                log_probs[:prefix_len].sum() + math.log(prob)
            )
            priority = np.logaddexp(parent_priority, -perturbed)
            insertion_order = next(self._arrivals)
            heapq.heappush(
                self._agenda,
                _PathSet(priority, insertion_order, route, log_probs, prefix_len),
            )

    def _branch_off(self, path_set: _PathSet) -> np.ndarray:
        """Sample a branch point and an alternative edge, and enqueue the remaining path sets."""
        parent_priority, _, route, log_probs, prefix_len = path_set
        cum_log_probs = log_probs[prefix_len:].cumsum()
        threshold = math.log1p(self._random.random() * math.expm1(cum_log_probs[-1]))
        step = (
            prefix_len
            + (
                (cum_log_probs < threshold) | (cum_log_probs == cum_log_probs[-1])
            ).argmax()
        )
        if prefix_len < step:
            self._add(parent_priority, route[:step], log_probs[:step], prefix_len)
        if step + 1 < len(route):
            self._add(parent_priority, route, log_probs, step + 1)
        alternative_edges = [
            edge for edge in self._lattice.siblings(route[step]) if edge != route[step]
        ]
        sampled_branch, *other_branches = (
            np.append(route[:step], edge) for edge in self._by_chance(alternative_edges)
        )
        for branch in other_branches:
            self._add(
                parent_priority,
                branch,
                self._lattice.log_prob.take(branch),
                len(branch),
            )
        return sampled_branch

    def _complete(self, route: np.ndarray, draw: np.ndarray) -> np.ndarray:
        """Sample the rest of the route's last word, then take the remaining words from ``draw``."""
        lattice, word_edges = self._lattice, []
        node = lattice.target[route[-1]] if len(route) else WORD_END
        while node != WORD_END:
            word_edges.append(self._by_chance(lattice.edges_at(node))[0])
            node = lattice.target[word_edges[-1]]
        head = np.concatenate([route, np.array(word_edges, np.intp)])
        tail = draw[lattice.length.take(head).sum() :]
        return np.concatenate([head, tail.compress(tail >= 0)])

    def _by_chance(self, edges: Sequence[int]) -> list[int]:
        """Return a random permutation of the edges, weighted by their probabilities."""
        return sorted(
            edges, key=lambda edge: -self._random.gumbel(self._lattice.log_prob[edge])
        )


def _log_inclusion_probability(margin: float) -> float:
    """Return log P(G > threshold) for a Gumbel variable G with location threshold + ``margin``."""
    if margin < -30:
        return float(margin)
    return math.log(-math.expm1(-math.exp(min(margin, 30))))
