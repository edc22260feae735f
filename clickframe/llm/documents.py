"""Helpers for keying, sampling and deduplicating document rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickframe.operators.lookup import Lookup

TEXT = "coalesce(CAST(text AS STRING), '')"

# Identifies a row; exact duplicates share a key. Sorts by id, with nulls last.
ROW_KEY = "named_struct('lacks_id', doc_id IS NULL, 'doc_id', doc_id, 'text_hash', xxhash64(text))"

# Deterministic value in [0, 1) for sampling. Identical texts get the same value.
TEXT_HASH_UNIFORM = f"shiftrightunsigned(xxhash64({TEXT}), 11) / {1 << 53}D"


def pack_rows(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Pack each row into a `row` struct to avoid column name collisions, and add its `row_key`."""
    return docs.selectExpr("struct(*) AS row", f"{ROW_KEY} AS row_key", *extra_exprs)


def deduplicate_groups(docs: DataFrame, members_df: DataFrame) -> DataFrame:
    """Keep one row per duplicate group, plus all ungrouped rows.

    `members_df` has the `row_key` of every grouped row and, in `winner`, the key of the row to keep.
    Only the keys of rows to drop are joined to the documents, so text is shuffled only if there
    are too many keys to broadcast. If the winning row is itself duplicated, one copy is kept.
    """
    key_counts_df = members_df.groupBy(
        "row_key", members_df.row_key.eqNullSafe(members_df.winner).alias("wins")
    ).count()
    duplicates_lookup = Lookup.of(
        key_counts_df.where("NOT wins OR count > 1"), "row_key", "wins"
    )
    packed_df = pack_rows(docs, "spark_partition_id() AS origin")
    flagged_df = duplicates_lookup.attach(
        packed_df, "row_key", "wins", spread_by="origin", keys_from=members_df
    )
    deduplicated_df = flagged_df.where("wins IS NULL")
    if not duplicates_lookup.entries.where("value").isEmpty():
        deduplicated_df = deduplicated_df.unionByName(
            flagged_df.where("wins").dropDuplicates(["row_key"])
        )
    return deduplicated_df.select("row.*")
