"""Find the exact k-th smallest values of a few numeric series without a full sort or shuffle.

A histogram locates the band (value range) that contains a requested rank. A band with one distinct
value gives the result directly; a small band is collected and sorted; any other is refined with a
finer histogram. Each step is one filtered scan with a bounded result size, and narrows the band by
a factor of about ``SUBDIVISIONS``, so a trillion distinct values take four scans.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchcast.errors import UnusableDataError
from pitchcast.functions.common import any_of
from pitchcast.session import limit

SUBDIVISIONS = 4096
# The value range is initially unknown, so the first histogram uses logarithmic buckets: this many
# per factor of e, giving fewer than 100,000 across all doubles.
LOG_RESOLUTION = 64


class _Band(NamedTuple):
    series: Hashable
    low: float
    high: float
    before: int
    size: int

    def holds(self, rank: int) -> bool:
        return self.before <= rank < self.before + self.size


class OrderStatistics:
    """Exact order statistics for ``series``: expressions over ``rows`` of the same numeric type.

    Nulls are ignored, and equal values are ordered by ``tie_breakers``. Use tie-breakers only for
    nearly unique series, such as hashes, because all tied rows are collected to the driver.
    """

    def __init__(
        self,
        rows: DataFrame,
        series: Mapping[Hashable, Column],
        tie_breakers: Sequence[str] = (),
    ):
        self._rows = rows
        self._series = series
        self._ties = list(tie_breakers)
        self._max_fetch = limit(rows.sparkSession, "collectRows")
        value = F.col("value")
        bucket = F.rint(
            F.signum(value) * F.log1p(F.abs(value.cast("double"))) * LOG_RESOLUTION
        )
        histograms = _compute_histograms(self._stacked(rows, series.values()), bucket)
        self._bands = {
            name: _bands(name, 0, histograms[i]) for i, name in enumerate(series)
        }

    def count(self, series: Hashable) -> int:
        """Return the number of non-null values in a series."""
        return sum(band.size for band in self._bands[series])

    def at(
        self, targets: Iterable[tuple[Hashable, int]]
    ) -> dict[tuple[Hashable, int], tuple]:
        """Return the value followed by its tie-breakers for each (series, zero-based rank)."""
        bands = {
            (name, rank): _find_band_for_rank(self._bands[name], rank)
            for name, rank in targets
        }
        while oversized := [
            band for band in set(bands.values()) if self._is_wide(band)
        ]:
            sub_bands = self._subdivide(oversized)
            for (name, rank), band in bands.items():
                bands[name, rank] = _find_band_for_rank(
                    sub_bands.get(band, [band]), rank
                )

        to_collect = [
            band for band in set(bands.values()) if self._ties or band.low != band.high
        ]
        band_rows = self._fetch(to_collect) if to_collect else {}
        return {
            (name, rank): (
                band_rows[band][rank - band.before]
                if band in band_rows
                else (band.low,)
            )
            for (name, rank), band in bands.items()
        }

    def _is_wide(self, band: _Band) -> bool:
        return band.size > self._max_fetch and band.low != band.high

    def _subdivide(self, bands: list[_Band]) -> dict[_Band, list[_Band]]:
        buckets = [
            F.when(F.col("no") == i, _bucket_within(band))
            for i, band in enumerate(bands)
        ]
        histograms = _compute_histograms(self._within(bands), F.coalesce(*buckets))
        return {
            band: _bands(band.series, band.before, histograms[i])
            for i, band in enumerate(bands)
        }

    def _fetch(self, bands: list[_Band]) -> dict[_Band, list[tuple]]:
        if any(band.size > self._max_fetch for band in bands):
            raise UnusableDataError(
                f"The key {', '.join(self._ties)} does not identify the rows."
            )
        band_rows = defaultdict(list)
        for band_index, *row in self._within(bands).collect():
            band_rows[bands[band_index]].append(tuple(row))
        return {band: sorted(rows) for band, rows in band_rows.items()}

    def _within(self, bands: list[_Band]) -> DataFrame:
        values = [self._series[band.series] for band in bands]
        in_range = [
            value.between(band.low, band.high) for value, band in zip(values, bands)
        ]
        return self._stacked(
            self._rows.filter(any_of(in_range)), map(F.when, in_range, values)
        )

    def _stacked(self, rows: DataFrame, values: Iterable[Column]) -> DataFrame:
        """Unpivot to one (no, value, tie-breakers...) row per input row and non-null expression."""
        value_cols = {str(i): value for i, value in enumerate(values)}
        return (
            rows.withColumns(value_cols)
            .unpivot(self._ties, list(value_cols), "no", "value")
            .filter(F.col("value").isNotNull())
            .select(F.col("no").cast("int"), "value", *self._ties)
        )


def _compute_histograms(unpivoted: DataFrame, bucket: Column) -> dict[int, list[tuple]]:
    bucket_stats = unpivoted.groupBy("no", bucket).agg(
        F.min("value"), F.max("value"), F.count("*")
    )
    histograms = defaultdict(list)
    for index, _, low, high, size in bucket_stats.collect():
        histograms[index].append((low, high, size))
    return histograms


def _bands(series: Hashable, start_rank: int, histogram: list[tuple]) -> list[_Band]:
    bands = []
    for low, high, size in sorted(histogram):
        bands.append(_Band(series, low, high, start_rank, size))
        start_rank += size
    return bands


def _find_band_for_rank(bands: list[_Band], rank: int) -> _Band:
    return next(band for band in bands if band.holds(rank))


def _bucket_within(band: _Band) -> Column:
    """Assign equal-width buckets. A band lies within one log bucket, so this cannot overflow."""
    return F.floor((F.col("value") - band.low) / (band.high - band.low) * SUBDIVISIONS)
