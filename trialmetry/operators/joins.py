"""A join for skewed keys, such as activities, where a few values account for most rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    zeroifnull,
)

MAX_BROADCAST_BYTES = 32 * 2**20
NUM_SALT_BUCKETS = 64


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Run an inner or left join without shuffling all rows of a hot key to one task.

    ``lookup_df`` is evaluated first to estimate its size, so it should be stored or checkpointed.
    It is broadcast if its JSON size is at most ``max_broadcast_bytes``. Otherwise the join key is
    salted and ``lookup_df`` is replicated to every salt bucket.
    """
    (lookup_bytes,) = lookup_df.agg(
        zeroifnull(F.sum(octet_length(to_json(struct("*")))))
    ).first()
    if lookup_bytes <= max_broadcast_bytes:
        return df.join(broadcast(lookup_df), join_key, how)
    salted_df = df.withColumn("_salt", pmod(F.hash(*df.columns), NUM_SALT_BUCKETS))
    replicated_lookup_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_lookup_df, [join_key, "_salt"], how).drop("_salt")
