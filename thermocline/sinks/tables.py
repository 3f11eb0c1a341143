"""Writers of the cleaned, quarantined and result tables.

Series tables are partitioned by their series key (deployment, platform or
session), so downstream jobs prune partitions by key and each key's rows can
be replaced on their own (dynamic partition overwrite). Quarantine tables
keep every held-back row with its reason next to the clean table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

PARTITION_KEYS = {
    "readings": "deployment_id",
    "readings_quarantine": "deployment_id",
    "reference_samples": "session_id",
    "reference_quarantine": "session_id",
    "fixes": "platform_id",
    "fixes_quarantine": "platform_id",
    "processed": "deployment_id",
    "visits": "platform_id",
}


def write_table(df: DataFrame, path: str, name: str, replace_keys_only: bool = True) -> None:
    """Write ``df`` as table ``name`` under ``path``, partitioned by its series key.

    With ``replace_keys_only`` only the partitions of keys present in ``df``
    are replaced; otherwise the whole table is overwritten.
    """
    key = PARTITION_KEYS.get(name)
    writer = df.write.mode("overwrite")
    if replace_keys_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if key:
        writer = writer.partitionBy(key)
    writer.parquet(f"{path.rstrip('/')}/{name}")
