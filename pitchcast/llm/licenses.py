"""Detect license text in documents with MinHash LSH, using only built-in Spark functions.

Each text is converted to a sequence of 3-word shingles and split into overlapping windows. Each
window's MinHash band keys are joined against an index of template windows. A collision identifies
a candidate template and start position, and that passage is then verified by exact containment:
the fraction of the template's shingles it contains. Only candidate passages are shuffled.

The banding is derived from the minimum Jaccard similarity that a true match must reach in at least
one window. Short notices cover only a small part of a window, so they use single-row bands. Long
templates always leave one window nearly intact, so they use multi-row bands, which rarely collide
with common phrases.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchcast.llm.license_templates import TEMPLATES, LicenseTemplate
from pitchcast.sources.tables import create_local_df

MIN_CONTAINMENT = 0.8
MISS_PROBABILITY = 1e-5
SHINGLE_WORDS = 3
WINDOW, STRIDE = 8, 4
LONG_TEMPLATE_THRESHOLD = 4 * WINDOW
# Template characters per pass over the documents. Limits the size of the broadcast index.
CHARS_PER_PASS = 200_000
_MAX_ROWS, _MAX_HASHES = 3, 96
_SEEDS_PER_BAND = 1 << _MAX_ROWS.bit_length()
_TEMPLATE_SCHEMA = "template int, license string, text string"
_DOCUMENT_KEY = ["doc_id", "text_hash"]


class Banding(NamedTuple):
    """LSH parameters: the number of MinHash values per band and the number of bands."""

    rows: int
    bands: int

    def collision_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in any band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(similarity: float, miss_probability: float) -> Banding:
    """Choose the most selective banding within the hash budget, falling back to single-row bands.

    The false negative rate for pairs at ``similarity`` is at most ``miss_probability``.
    """
    options = [
        Banding(rows, math.ceil(math.log(miss_probability, 1 - similarity**rows)))
        for rows in range(_MAX_ROWS, 0, -1)
    ]
    return next(
        (banding for banding in options if banding.rows * banding.bands <= _MAX_HASHES),
        options[-1],
    )


def similarity_lower_bounds(min_containment: float) -> tuple[float, float]:
    """Return Jaccard lower bounds for a match's best window pair, for short and long templates.

    Each edit removes at least two shingles from a match, which bounds the number of runs between
    edits. At least one run has the average length or more, and the nearest window truncates it by
    at most half a stride.
    """
    n_runs = (1 - min_containment) * LONG_TEMPLATE_THRESHOLD / (SHINGLE_WORDS - 1) + 1
    n_shared = min(
        math.ceil(min_containment * LONG_TEMPLATE_THRESHOLD / n_runs),
        WINDOW - STRIDE // 2,
    )
    long_bound = n_shared / (2 * WINDOW - n_shared)
    return min(1 / WINDOW, long_bound), long_bound


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
    miss_probability: float = MISS_PROBABILITY,
    pass_chars: int = CHARS_PER_PASS,
) -> DataFrame:
    """Return the best match for each license found in each document.

    The output columns are ``doc_id``, ``license``, ``containment``, ``first_word`` (zero-based) and
    ``n_words``. Words are case-insensitive runs of letters and digits. If templates of several
    licenses match the same passage, only the best match and any ties are kept.

    Null texts, empty texts and empty input produce no rows. Duplicate rows are reported once, and
    null IDs are preserved. Templates with fewer than three words never match. Texts are never
    truncated, and other columns are ignored.
    """
    spark = docs.sparkSession
    bounds = similarity_lower_bounds(min_containment)
    short_banding, long_banding = (
        choose_banding(bound, miss_probability) for bound in bounds
    )
    shingled_docs = _with_shingles(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    )
    probes = _compute_band_keys(shingled_docs, STRIDE, short_banding, long_banding)

    templates_by_pass = defaultdict(list, {0: []})
    n_chars = 0
    for template_id, template in enumerate(templates):
        templates_by_pass[n_chars // pass_chars].append((template_id, *template))
        n_chars += len(template.text or "")
    match_dfs = []
    for rows in templates_by_pass.values():
        templates_df = _with_shingles(create_local_df(spark, rows, _TEMPLATE_SCHEMA))
        passages = _find_candidate_passages(
            probes,
            _build_template_index(templates_df, short_banding, long_banding),
            min_containment,
        )
        match_dfs.append(_verify_candidates(passages, templates_df, min_containment))
    return _select_best_per_license(reduce(DataFrame.unionByName, match_dfs))


def _with_shingles(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``shingles``, an ordered array of 64-bit shingle hashes."""

    def hash_shingles(words: Column) -> Column:
        n_shingles = F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(0))
        return F.transform(
            F.array_repeat(F.lit(0), n_shingles),
            lambda _, i: F.xxhash64(
                *(words[i + offset] for offset in range(SHINGLE_WORDS))
            ),
        )

    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    # The lambda binds the words once, and explode prevents downstream re-evaluation.
    shingles = F.explode(F.transform(F.array(words), hash_shingles))
    return df.withColumn("shingles", shingles).drop("text")


def _compute_band_keys(
    df: DataFrame, stride: int, short_banding: Banding, long_banding: Banding
) -> DataFrame:
    """Return one row per window and band, with window ``start``, band ``key`` and ``is_short``.

    Windows and bands are exploded into rows so that all hashing runs in one generated loop.
    Whole-stage code generation must be enabled, or each row would copy the text's shingle array.
    """
    size = F.size("shingles")
    last_start = F.greatest(size - WINDOW + stride - 1, F.lit(0))
    starts = F.when(size > 0, F.sequence(F.lit(0), last_start, F.lit(stride)))
    positions = (F.least(F.col("start") + i, size - 1) for i in range(WINDOW))
    # Members are never null. Coalescing marks them non-nullable, removing inner-loop null checks.
    members = {
        f"member_{i}": F.coalesce(F.get("shingles", position), F.lit(0))
        for i, position in enumerate(positions)
    }
    seeds = [
        band * _SEEDS_PER_BAND
        for band in range(short_banding.bands + long_banding.bands)
    ]

    def min_hash(row: int) -> Column:
        seed = F.col("seed").bitwiseOR(row)
        return F.least(
            *(F.xxhash64(F.col(member).bitwiseXOR(seed)) for member in members)
        )

    def hash_band(banding: Banding) -> Column:
        return reduce(lambda a, b: a.bitwiseXOR(b), map(min_hash, range(banding.rows)))

    return (
        df.withColumn("start", F.explode(starts))
        .withColumns(members)
        .withColumn("seed", F.explode(F.lit(seeds)))
        .withColumn("is_short", F.col("seed") < seeds[short_banding.bands])
        .withColumn(
            "key",
            F.when(F.col("is_short"), hash_band(short_banding)).otherwise(
                hash_band(long_banding)
            ),
        )
        .drop(*members)
    )


def _build_template_index(
    templates: DataFrame, short_banding: Banding, long_banding: Banding
) -> DataFrame:
    """Return the band keys and ``offset`` of every window in every template."""
    size = F.size("shingles")
    band_keys = _compute_band_keys(templates, 1, short_banding, long_banding)
    applicable_keys = band_keys.filter(
        F.col("is_short") == (size < LONG_TEMPLATE_THRESHOLD)
    )
    offset = F.col("start") - F.col("start") % WINDOW
    return applicable_keys.select(
        "key", "template", size.alias("size"), offset.alias("offset")
    ).distinct()


def _find_candidate_passages(
    probes: DataFrame, index: DataFrame, min_containment: float
) -> DataFrame:
    """Extract the shingles around each candidate match, with a margin for insertions."""
    margin = 2 * WINDOW + F.ceil(F.col("size") * (1 / min_containment - 1)).cast("int")
    aligned_start = F.col("start") - F.col("offset")
    passage_start = F.greatest(aligned_start - margin, F.lit(0))
    passage = F.slice(
        "shingles",
        passage_start + 1,
        aligned_start + F.col("size") + margin - passage_start,
    )
    hits = probes.join(F.broadcast(index), "key")
    return hits.select(
        "doc_id",
        "text_hash",
        "template",
        passage_start.alias("first"),
        passage.alias("passage"),
    ).distinct()


def _verify_candidates(
    passages: DataFrame, templates: DataFrame, min_containment: float
) -> DataFrame:
    """Return the matches in candidate passages that meet ``min_containment``.

    A match's ``cost`` is the number of missing template shingles minus the number matched.
    """
    template_sets = templates.withColumn("shingles", F.array_distinct("shingles"))
    candidates = passages.join(F.broadcast(template_sets), "template")
    n_shared = F.size(F.array_intersect("passage", "shingles"))
    template_size = F.size("shingles")
    containment = F.try_divide(n_shared, template_size)
    return candidates.filter(containment >= min_containment).select(
        *_DOCUMENT_KEY,
        "template",
        "license",
        (template_size - 2 * n_shared).alias("cost"),
        containment.alias("containment"),
        F.inline(_shortest_spans(F.col("passage"), F.col("first"), F.col("shingles"))),
    )


def _shortest_spans(
    passage: Column, passage_start: Column, template_shingles: Column
) -> Column:
    """Return ``n_words`` and ``first_word`` of the shortest spans covering all matched shingles.

    Spans include only complete runs of matched shingles, so they neither end early at a repeated
    phrase nor extend into similar adjacent text.
    """

    def find_shared_position(shingles: Column, ordinal: int) -> Column:
        shared = F.array_intersect(shingles, template_shingles)
        return F.array_position(shingles, F.try_element_at(shared, F.lit(ordinal)))

    def is_run_start(start: Column) -> Column:
        is_match, prev_is_match = (
            F.array_contains(template_shingles, F.get(passage, i))
            for i in (start, start - 1)
        )
        return is_match & ((start == 0) | ~prev_is_match)

    def build_span(start: Column) -> Column:
        n_required = find_shared_position(
            F.slice(passage, start + 1, F.size(passage)), -1
        )
        tail = F.slice(passage, start + n_required + 1, F.size(passage))
        n_trailing = (
            F.array_position(tail, F.get(F.array_except(tail, template_shingles), 0))
            - 1
        )
        n_words = n_required + F.coalesce(n_trailing, F.size(tail)) + SHINGLE_WORDS - 1
        return F.struct(
            n_words.alias("n_words"), (passage_start + start).alias("first_word")
        )

    def keep_shortest(spans: Column) -> Column:
        return F.filter(spans, lambda span: span["n_words"] == spans[0]["n_words"])

    starts = F.sequence(
        find_shared_position(passage, 1) - 1,
        F.size(passage) - find_shared_position(F.reverse(passage), -1),
    )
    spans = F.sort_array(F.transform(F.filter(starts, is_run_start), build_span))
    return F.transform(F.array(spans), keep_shortest)[0]


def _select_best_per_license(matches: DataFrame) -> DataFrame:
    """Select the lowest-cost match per document and license.

    Matches whose midpoint falls within a lower-cost match for another license are dropped first.
    """

    def is_non_dominated(match: Column) -> Column:
        midpoint = match["first_word"] + match["n_words"] / 2
        return ~F.exists(
            "found",
            lambda other: (other["cost"] < match["cost"])
            & (other["license"] != match["license"])
            & (midpoint - other["first_word"]).between(0, other["n_words"]),
        )

    non_dominated = _group_overlapping_matches(matches).select(
        *_DOCUMENT_KEY, F.inline(F.filter("found", is_non_dominated))
    )
    min_cost_match = F.min(
        F.struct("cost", "first_word", "n_words", "containment")
    ).alias("best")
    best_matches = non_dominated.groupBy(*_DOCUMENT_KEY, "license").agg(min_cost_match)
    return best_matches.select(
        "doc_id", "license", "best.containment", "best.first_word", "best.n_words"
    )


def _group_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Return one row per chain of overlapping matches, collected in ``found``.

    Only matches in the same chain need to be compared. Overlapping matches of the same template
    are deduplicated, preferring the lowest cost and then the shortest span.
    """
    doc_window = Window.partitionBy(_DOCUMENT_KEY).orderBy("first_word")
    first_word = F.col("first_word")
    preceding_window = doc_window.rangeBetween(Window.unboundedPreceding, -1)
    max_prev_end = F.zeroifnull(
        F.max(first_word + F.col("n_words")).over(preceding_window)
    )
    chain_start = F.max(F.when(first_word >= F.col("reached"), first_word)).over(
        doc_window
    )
    chains = matches.withColumn("reached", max_prev_end).withColumn(
        "chain", chain_start
    )

    def append_if_disjoint(acc: Column, match: Column) -> Column:
        has_overlap = F.exists(
            acc,
            lambda other: (other["template"] == match["template"])
            & (other["first_word"] < match["first_word"] + match["n_words"])
            & (match["first_word"] < other["first_word"] + other["n_words"]),
        )
        return F.when(has_overlap, acc).otherwise(F.concat(acc, F.array(match)))

    match = F.struct(
        "cost", "n_words", "first_word", "containment", "template", "license"
    )
    ranked = F.sort_array(F.collect_set(match)).alias("ranked")
    deduplicated = F.aggregate(
        "ranked", F.slice("ranked", 1, 1), append_if_disjoint
    ).alias("found")
    return (
        chains.groupBy(*_DOCUMENT_KEY, "chain")
        .agg(ranked)
        .select(*_DOCUMENT_KEY, deduplicated)
    )
