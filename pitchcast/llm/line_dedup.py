"""Remove later occurrences of repeated line runs, using a suffix array over line ids.

A unique line cannot be part of a repeat, so the suffix array indexes only the sequences of repeated
lines between unique lines, and only the first occurrence of each sequence. A group of duplicates
therefore adds no more entries than one document. Lines are represented as 128-bit hashes until the
final step. Frequent lines are counted map-side, and adaptive execution splits the skewed joins.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchcast.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    with_document_key,
)
from pitchcast.llm.suffix_array import (
    find_longest_earlier_repeats,
    suffix_array,
    with_ascending_ids,
)
from pitchcast.operators.joins import lookup_join
from pitchcast.session import materialize_as_parquet

MIN_CHARS = 50
MIN_DOCUMENTS = 20
_PADDING = " \t\r"
_RUN_BOUNDS = ("start", "stop")


def remove_repeated_runs(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove every run of consecutive lines that occurred earlier and is long or boilerplate.

    A run is long if it has at least ``min_chars`` characters. It is boilerplate, regardless of
    length, if it has non-blank lines and each occurs in at least ``min_documents`` documents. Other
    repeats are treated as coincidental and kept.

    Occurrences are ordered by document id, then line number, so the first occurrence of any line is
    kept. Lines are split on LF and trimmed of spaces, tabs and CR for comparison and measurement.
    A blank line, or a short and rare one, is removed only as part of a run.

    Returns all rows and columns, with ``text`` cleaned and ``removed_runs`` added (overwriting any
    column of that name). It lists the maximal runs as zero-based ``start`` and exclusive ``stop``
    line numbers. Null text stays null, and a text with all lines removed becomes empty. Rows with
    the same id and text count as one document and get the same result; null ids sort last. Empty
    input returns no rows. Texts and runs may be of any length.
    """
    docs_with_runs = lookup_join(
        with_document_key(docs),
        _find_duplicate_runs(docs, min_chars, min_documents),
        DOCUMENT_KEY_COLUMNS,
        "left",
    )
    text, runs = F.col("document.text"), F.col("runs")
    cleaned_text = F.when(runs.isNull(), text).otherwise(_remove_lines(text, runs))
    document = F.col("document").withField("text", cleaned_text)
    document = document.withField("removed_runs", F.coalesce(runs, F.array()))
    return docs_with_runs.select(F.inline(F.array(document)))


def _find_duplicate_runs(
    docs: DataFrame, min_chars: int, min_documents: int
) -> DataFrame:
    """Return the ``runs`` to remove for each document that has any."""
    sequences = _find_candidate_sequences(docs, min_chars, min_documents)
    first_occurrences = sequences.groupBy("symbols").agg(
        F.min("seq_id").alias("seq_id")
    )
    first_occurrences = materialize_as_parquet(first_occurrences, "first-stretches")
    # A duplicate sequence is a repeat in full, and anything matching it also matches the first.
    full_run = F.array(
        F.struct(F.lit(0).alias("start"), F.size("symbols").alias("stop"))
    )
    duplicates = sequences.join(first_occurrences, "seq_id", "anti").withColumn(
        "runs", full_run
    )
    repeats = duplicates.unionByName(
        sequences.join(_find_maximal_repeats(first_occurrences), "seq_id")
    )

    parts = F.flatten(F.transform("runs", lambda run: _parts_to_delete(run, min_chars)))
    runs = repeats.select(*DOCUMENT_KEY_COLUMNS, "first_line", F.inline(parts))
    runs = runs.select(
        *DOCUMENT_KEY_COLUMNS,
        *((F.col("first_line") + F.col(bound)).alias(bound) for bound in _RUN_BOUNDS),
    )
    # Repeats can overlap, so drop runs that are contained in another run.
    doc_window = Window.partitionBy(DOCUMENT_KEY_COLUMNS).orderBy(
        "start", F.desc("stop")
    )
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    maximal_runs = runs.withColumn("reached", F.zeroifnull(prev_max_stop)).filter(
        "stop > reached"
    )
    return maximal_runs.groupBy(DOCUMENT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list(F.struct(*_RUN_BOUNDS))).alias("runs")
    )


def _parts_to_delete(run: Column, min_chars: int) -> Column:
    """Return the whole run if it is long, otherwise the boilerplate between its rare lines."""

    def count_chars(part: Column) -> Column:
        return (
            F.col("chars_before")[part["stop"]] - F.col("chars_before")[part["start"]]
        )

    rare_offsets = F.filter(
        F.sequence(run["start"], run["stop"] - 1),
        lambda offset: F.col("is_rare")[offset],
    )
    parts = F.zip_with(
        F.array_prepend(rare_offsets, run["start"] - 1),
        F.array_append(rare_offsets, run["stop"]),
        lambda prev, stop: F.struct((prev + 1).alias("start"), stop.alias("stop")),
    )
    boilerplate = F.filter(parts, lambda part: count_chars(part) > 0)
    return F.when(count_chars(run) >= min_chars, F.array(run)).otherwise(boilerplate)


def _find_maximal_repeats(sequences: DataFrame) -> DataFrame:
    """Return, per ``seq_id``, the maximal ``runs`` that also start at an earlier position."""
    return (
        find_longest_earlier_repeats(suffix_array(sequences))
        .repartition("seq_id")
        .groupBy("seq_id", (F.col("offset") + F.col("length")).alias("stop"))
        .agg(F.min("offset").alias("start"))
        .groupBy("seq_id")
        .agg(F.collect_list(F.struct("start", "stop")).alias("runs"))
    )


def _find_candidate_sequences(
    docs: DataFrame, min_chars: int, min_documents: int
) -> DataFrame:
    """Find sequences of consecutive repeated lines that are long enough or contain boilerplate.

    ``symbols`` holds each sequence's line ids, and ``seq_id`` increases in corpus order.
    """
    exploded_lines = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    line = F.btrim("line", F.lit(_PADDING))
    hash_cols = ["high", "low"]
    hashes = [F.xxhash64(F.lit(name), line).alias(name) for name in hash_cols]
    lines = docs.select(*document_key(), exploded_lines)
    lines = lines.select(
        *DOCUMENT_KEY_COLUMNS, "line_no", *hashes, F.length(line).alias("n_chars")
    )
    lines = materialize_as_parquet(lines, "lines")

    repeated_hashes = (
        lines.groupBy(hash_cols).count().filter("count > 1").select(hash_cols)
    )
    short_lines = lines.filter(F.col("n_chars").between(1, min_chars - 1))
    doc_frequencies = short_lines.groupBy(hash_cols).agg(
        F.count_distinct(*DOCUMENT_KEY_COLUMNS).alias("n_documents")
    )
    frequent_hashes = doc_frequencies.filter(F.col("n_documents") >= min_documents)
    is_frequent = F.isnotnull("n_documents").alias("is_frequent")
    repeated_hashes = repeated_hashes.join(frequent_hashes, hash_cols, "left").select(
        *hash_cols, is_frequent
    )
    repeated_lines = lines.join(
        with_ascending_ids(repeated_hashes, hash_cols, "line_id"), hash_cols
    )
    repeated_lines = (
        repeated_lines.drop(*hash_cols).repartition(*DOCUMENT_KEY_COLUMNS).distinct()
    )
    island_id = F.col("line_no") - F.row_number().over(
        Window.partitionBy(DOCUMENT_KEY_COLUMNS).orderBy("line_no")
    )
    cumulative_chars = F.sum("n_chars").over(
        Window.partitionBy(*DOCUMENT_KEY_COLUMNS, "stretch").orderBy("line_no")
    )
    is_rare = ((F.col("n_chars") > 0) & ~F.col("is_frequent")).alias("is_rare")
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("line_no", "line_id", "chars", is_rare))
    )
    sequences = (
        repeated_lines.withColumn("stretch", island_id)
        .withColumn("chars", cumulative_chars)
        .groupBy(*DOCUMENT_KEY_COLUMNS, "stretch")
        .agg(
            sorted_lines.alias("lines"),
            F.bool_or("is_frequent").alias("has_boilerplate"),
        )
        .filter((F.array_max("lines.chars") >= min_chars) | F.col("has_boilerplate"))
        .select(
            *DOCUMENT_KEY_COLUMNS,
            F.col("lines.line_no")[0].alias("first_line"),
            F.col("lines.line_id").alias("symbols"),
            F.col("lines.is_rare").alias("is_rare"),
            F.array_prepend("lines.chars", F.lit(0).cast("long")).alias("chars_before"),
        )
    )
    sequences_with_ids = with_ascending_ids(
        sequences, [*DOCUMENT_KEY_COLUMNS, "first_line"], "seq_id"
    )
    return materialize_as_parquet(sequences_with_ids, "stretches")


def _remove_lines(text: Column, runs: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        starts = F.array_prepend(runs["stop"], 0)
        stops = F.array_append(runs["start"], F.size(lines))
        remaining_slices = F.zip_with(
            starts,
            stops,
            lambda start, stop: F.slice(
                lines, start + 1, F.greatest(stop, start) - start
            ),
        )
        return F.array_join(F.flatten(remaining_slices), "\n")

    # Bind the lines to a lambda argument so the text is split once rather than once per run.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
