"""Find the keys that are too large for one task, and join across them.

Adaptive execution splits a skewed join only when both sides come straight from a shuffle. Most
joins here read an aggregate on one side, so they salt their hot keys themselves.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderline.functions.columns import translate
from tenderline.sources.scratch import get_source_sizes

ROWS_PER_TASK_SETTING = "spark.tenderline.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

# A key outside the largest ten thousand holds less than a ten-thousandth of the rows.
MAX_HOT_KEYS = 10_000
MAX_SALT_BUCKETS = 20_000

SAMPLES_PER_TASK = 200
STORED_BYTES_PER_ROW = 32


@dataclass(frozen=True)
class HotKeys:
    """The hot values of the `keys` columns, by hash, and the number of pieces each is cut into.

    They steer only how work is divided. A key that is missed, or listed for nothing, changes no
    result.
    """

    keys: tuple[str, ...]
    pieces: dict[int, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def on(self, *keys: str) -> "HotKeys":
        """The same values, in columns that go by other names."""
        return replace(self, keys=keys)

    @cached_property
    def is_hot(self) -> Column:
        """Whether a row has a hot key; never null. Null is a key like any other."""
        key_hash = f"xxhash64({', '.join(f'`{key}`' for key in self.keys)})"
        return (
            F.expr(f"{key_hash} IN ({', '.join(map(str, self.pieces))})")
            if self
            else F.lit(False)
        )

    @cached_property
    def piece_count(self) -> Column:
        """The number of pieces of a row's key."""
        return F.when(
            self.is_hot, translate(F.xxhash64(*self.keys), self.pieces, "int")
        ).otherwise(1)


def find_hot_keys(rows: DataFrame, *keys: str) -> HotKeys:
    """Count a sample of `rows` to find the keys with more rows than one task should take.

    Input that is small as a whole is not scanned.
    """
    if is_small(rows):
        return HotKeys(keys)
    limit = rows_per_task(rows)
    fraction = min(1.0, SAMPLES_PER_TASK / limit)
    largest = (
        rows.sample(fraction, seed=0)
        .groupBy(F.xxhash64(*keys).alias("key_hash"))
        .count()
        .where(F.col("count") > limit * fraction)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    per_piece = max(
        limit * fraction, sum(count for _, count in largest) / MAX_SALT_BUCKETS
    )
    return HotKeys(
        keys, {key_hash: ceil(count / per_piece) for key_hash, count in largest}
    )


def salted_lookup_join(
    rows: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    row_id: str | None = None,
) -> DataFrame:
    """Join `rows` to `other`, which has few rows per key, spreading each hot key over several tasks.

    Only the rows of `other` that match a hot key are copied. Whether `other` is small enough to
    broadcast is left to Spark's own size check.

    Args:
        how: 'inner', 'left', 'left_semi' or 'left_anti'.
        hot: The hot keys, if they are known or cheaper to find in another table than in `rows`.
        row_id: A column that tells the rows of a key apart. With it, later filters and projections
            still reach the scan of `rows`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    keys = [on] if isinstance(on, str) else list(on)
    hot = find_hot_keys(rows, *keys) if hot is None else hot
    if not hot:
        return rows.join(other, keys, how)
    rows, other = _salt_join_sides(rows, other, hot, "_salt", row_id)
    return rows.join(other, [*keys, "_salt"], how).drop("_salt")


def salted_many_to_many_join(
    left: DataFrame, right: DataFrame, on: str, left_hot: HotKeys, right_hot: HotKeys
) -> DataFrame:
    """An inner join in which either side may have hot keys, as when paths are extended by edges."""
    salts = []
    if left_hot:
        salts.append("_left_salt")
        left, right = _salt_join_sides(left, right, left_hot.on(on), salts[-1])
    if right_hot:
        salts.append("_right_salt")
        right, left = _salt_join_sides(right, left, right_hot.on(on), salts[-1])
    return left.join(right, [on, *salts]).drop(*salts)


def rows_per_task(rows: DataFrame) -> int:
    """How many rows of one key a task may take, as the session of `rows` has it."""
    return int(
        rows.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )


def is_small(rows: DataFrame) -> bool:
    """Whether every table behind `rows` is about the load of one task, going by its file sizes."""
    return max(get_source_sizes(rows)) <= rows_per_task(rows) * STORED_BYTES_PER_ROW


def _salt_join_sides(
    split: DataFrame,
    copied: DataFrame,
    hot: HotKeys,
    salt: str,
    row_id: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Give each row of `split` one piece of its key, and each row of `copied` all of them."""
    one_piece = F.pmod(
        F.xxhash64(row_id) if row_id else _row_hash(split), hot.piece_count
    ).cast("int")
    every_piece = F.explode(F.sequence(F.lit(0), hot.piece_count - 1))
    return split.withColumn(salt, one_piece), copied.withColumn(salt, every_piece)


def _row_hash(rows: DataFrame) -> Column:
    """A hash that parts the different rows of a partition and the copies in different partitions.

    Unlike a random salt or a row counter, it is the same when a lost task is run again.
    """
    hashable = [
        f"`{name}`" for name, data_type in rows.dtypes if "map<" not in data_type
    ]
    return F.xxhash64(F.spark_partition_id(), *hashable)
