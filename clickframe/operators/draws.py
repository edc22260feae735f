"""Deterministic random sampling with exact sample sizes.

Rows are ordered by a seeded hash of their id, so results are independent of file layout and task
retries. Sampling exactly k rows means finding the k-th smallest hash. Two narrow scans find that
threshold, and the sample is then a filter, so the full rows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from clickframe.functions.hashing import seeded_hash
from clickframe.functions.sql import number_array, is_in
from clickframe.operators.reshape import with_columns

_MIN_BUCKET_BITS = 8
_MAX_BUCKET_BITS = 16


class RandomOrder:
    """A deterministic random ordering of the rows within each stratum.

    `stratum_expr` is a SQL expression that maps every row to an integer from 0 to `n_strata` - 1.
    """

    def __init__(
        self,
        rows: DataFrame,
        seed: int,
        salt: str,
        stratum_expr: str = "0",
        n_strata: int = 1,
    ):
        n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        bits = min(
            max((16 * n_partitions).bit_length(), _MIN_BUCKET_BITS), _MAX_BUCKET_BITS
        )
        self._rows = rows
        self._stratum = f"CAST({stratum_expr} AS INT)"
        self._draw = seeded_hash(seed, salt)
        # Hashes are uniform, so their leading bits split each stratum into evenly sized buckets.
        leading_bits = f"int(shiftright({self._draw}, {64 - bits})) + {1 << (bits - 1)}"
        self._bucket = f"({self._stratum} * {1 << bits} + {leading_bits})"
        counts = np.zeros((n_strata, 1 << bits), np.int64)
        for bucket, n in (
            rows.selectExpr(f"{self._bucket} AS bucket")
            .groupBy("bucket")
            .count()
            .collect()
        ):
            counts.flat[bucket] = n
        self._before = counts.cumsum(axis=1) - counts
        self.sizes: list[int] = counts.sum(axis=1).tolist()

    def _place(self) -> str:
        bucket_offsets = number_array(self._before.ravel(), "BIGINT")
        return f"{bucket_offsets}[{self._bucket}] + row_number() OVER (PARTITION BY {self._bucket} ORDER BY {self._draw}, id)"

    def numbered(self, output_column: str) -> DataFrame:
        """Add each row's 1-based rank within its stratum as `output_column`."""
        return with_columns(self._rows, {output_column: self._place()})

    def part_number(self, split_points: Mapping[int, Sequence[int]]) -> str:
        """Return a SQL expression for each row's split index, splitting each stratum after the given ranks."""
        thresholds = self._draws_at(
            {
                (s, k)
                for s, ranks in split_points.items()
                for k in ranks
                if 0 < k < self.sizes[s]
            }
        )

        def build_exceeds_rank_expr(stratum: int, rank: int) -> str:
            if (stratum, rank) in thresholds:
                return f"int({self._draw} > {thresholds[stratum, rank]}L)"
            return "1" if rank <= 0 else "0"

        when_clauses = [
            f"WHEN {s} THEN {' + '.join(['0', *(build_exceeds_rank_expr(s, k) for k in ranks)])}"
            for s, ranks in split_points.items()
        ]
        return f"CASE {self._stratum} {' '.join(when_clauses)} ELSE 0 END"

    def among_first(self, sample_sizes: Mapping[int, int]) -> str:
        """Return a SQL predicate selecting exactly the requested number of rows per stratum.

        Strata that are unlisted or have too few rows are kept in full.
        """
        return f"({self.part_number({stratum: [size] for stratum, size in sample_sizes.items()})} = 0)"

    def _draws_at(
        self, stratum_ranks: set[tuple[int, int]]
    ) -> dict[tuple[int, int], int]:
        """Return the hash at each (stratum, rank), sorting only the buckets that contain those ranks."""
        if not stratum_ranks:
            return {}
        buckets_per_stratum = self._before.shape[1]
        buckets = {
            s * buckets_per_stratum + int(self._before[s].searchsorted(k)) - 1
            for s, k in stratum_ranks
        }
        candidates_df = (
            self._rows.where(is_in(self._bucket, buckets))
            .selectExpr(self._stratum, f"{self._place()} AS place", self._draw)
            .where(is_in("place", {k for _, k in stratum_ranks}))
        )
        return {
            (s, k): row_hash
            for s, k, row_hash in candidates_df.collect()
            if (s, k) in stratum_ranks
        }
