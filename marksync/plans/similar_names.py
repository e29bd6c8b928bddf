"""Products with nearly the same name, which were probably entered twice.

Names are compared by their groups of three successive characters.  Of two similar names,
the rarest groups of either must overlap: with groups sorted from rare to frequent, a first
part of each name's groups is enough to find every pair.  So names meet on rare groups, and a
group that stands in a tenth of all names joins almost nothing.

Where names meet, two small sketches are compared first.  Every group flips one bit of its
name's sketch, so sketches differ in no more bits than the names differ in groups.  Only names
with close sketches are written as pairs and compared group by group.
"""

from __future__ import annotations

import math
import unicodedata
import zlib

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marksync.session import run_folder

GROUP_CHARS = 3
#: The most frequent groups, whose numbers of names all tasks know.  Others count as rarer.
FREQUENT = 1 << 17
SKETCH_BITS = 128


@F.pandas_udf(T.StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """A name in Unicode form NFC and lower case, with single spaces and none at its ends."""
    return names.map(lambda name: " ".join(unicodedata.normalize("NFC", name).lower().split()), na_action="ignore")


def character_groups(name: str) -> Column:
    """The distinct groups of successive characters of a name; a shorter name is one group."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(name) - (GROUP_CHARS - 1), F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(F.col(name), i, F.lit(GROUP_CHARS))))


def rarest_groups(frequent: Broadcast[dict[tuple[str, str], int]], min_similarity: float):
    """A function of digits and name: number of groups, sketch, and the rarest groups.

    Two similar names have one of these groups in common, and it is marked ``first`` in the
    name with fewer groups.
    """
    margin = 1e-9  # covers rounding

    def describe(digits: str, name: str) -> tuple[int, int, int, list[tuple[str, bool]]]:
        groups = {name[i : i + GROUP_CHARS] for i in range(max(len(name) - GROUP_CHARS + 1, 1))}
        size, sketch = len(groups), 0
        for group in groups:
            sketch ^= 1 << zlib.crc32(group.encode()) % SKETCH_BITS
        # Similar names share at least this many groups: any two, and if the other has no fewer.
        needed = math.ceil(size * min_similarity - margin)
        needed_first = math.ceil(size * 2 * min_similarity / (1 + min_similarity) - margin)
        ordered = sorted(groups, key=lambda group: (frequent.value.get((digits, group), 0), group))
        rarest = [(group, place <= size - needed_first) for place, group in enumerate(ordered[: size - needed + 1])]
        low, high = (int.from_bytes(part, "little", signed=True) for part in (
            sketch.to_bytes(SKETCH_BITS // 8, "little")[:8], sketch.to_bytes(SKETCH_BITS // 8, "little")[8:]))
        return size, low, high, rarest

    @F.pandas_udf("size int, low long, high long, rarest array<struct<group string, first boolean>>")
    def described(digits: pd.Series, names: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([describe(*row) for row in zip(digits, names, strict=True)],
                            columns=["size", "low", "high", "rarest"])

    return described


def close_names(names: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs (no_a < no_b) of ``names`` (no, name, digits) that may be similar; no similar pair is missing."""
    spark = names.sparkSession
    counts = (names.select("digits", F.explode(character_groups("name")).alias("group"))
              .groupBy("digits", "group").agg(F.count(F.lit(1)).alias("names")).where("names > 1"))
    frequent = {(row["digits"], row["group"]): row["names"]
                for row in counts.orderBy(F.desc("names"), "digits", "group").limit(FREQUENT).collect()}
    described = rarest_groups(spark.sparkContext.broadcast(frequent), min_similarity)("digits", "name")
    leading = (names.select("no", "digits", described.alias("d")).select("no", "digits", "d.*")
               .select("no", "digits", "size", "low", "high", F.inline("rarest"))
               .select(F.xxhash64("digits", "group").alias("key"), "no", "size", "low", "high", "first"))
    a, b = (leading.select("key", *[F.col(c).alias(f"{c}_{x}") for c in leading.columns[1:]]) for x in "ab")
    differing = F.bit_count(F.col("low_a").bitwiseXOR(F.col("low_b"))) + F.bit_count(F.col("high_a").bitwiseXOR(F.col("high_b")))
    close = ((F.col("no_a") < F.col("no_b"))
             & F.when(F.col("size_a") <= F.col("size_b"), F.col("first_a")).otherwise(F.col("first_b"))
             & (F.least("size_a", "size_b") >= F.greatest("size_a", "size_b") * F.lit(min_similarity) - F.lit(1e-9))
             & (differing <= (F.col("size_a") + F.col("size_b")) * F.lit((1 - min_similarity) / (1 + min_similarity)) + F.lit(1e-9)))
    # The rows are far larger than the file of names by which Spark would choose to broadcast them.
    return a.hint("merge").join(b, "key").where(close).select("no_a", "no_b").distinct()


def products_entered_twice(product: DataFrame, min_similarity: float = 0.6) -> DataFrame:
    """Pairs of products (id_a < id_b) whose names share at least ``min_similarity`` of their groups.

    Case, spacing and Unicode form don't matter; the digits of both names must be the same in the
    same order, so that pack sizes stay apart.  Products without a name are left out.
    """
    spark = product.sparkSession
    path = run_folder(spark, "product-names")
    named = product.where("name IS NOT NULL").select("id", plain_name("name").alias("name")).where("name <> ''")
    named.write.parquet(f"{path}/products")
    named = spark.read.schema("id long, name string").parquet(f"{path}/products")

    # Each distinct name is compared once.  Even few bytes of names take long, so all cores share them.
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = named.select("name").repartition(n_parts, "name").distinct().select(
        F.monotonically_increasing_id().alias("no"), "name", F.regexp_replace("name", "[^0-9]", "").alias("digits"))
    names.write.parquet(f"{path}/names")
    names = spark.read.schema(names.schema).parquet(f"{path}/names")
    close_names(names, min_similarity).write.parquet(f"{path}/pairs")
    pairs = spark.read.schema("no_a long, no_b long").parquet(f"{path}/pairs")

    sides = [names.select(F.col("no").alias(f"no_{x}"), F.col("name").alias(f"name_{x}"), "digits") for x in "ab"]
    common = F.size(F.array_intersect("groups_a", "groups_b"))
    similar = (pairs.join(sides[0], "no_a").join(sides[1], ["no_b", "digits"])
               .select("name_a", "name_b", *[character_groups(f"name_{x}").alias(f"groups_{x}") for x in "ab"])
               .withColumn("similarity", common / (F.size("groups_a") + F.size("groups_b") - common))
               .where(F.col("similarity") >= min_similarity).select("name_a", "name_b", "similarity"))

    ids = [named.select(F.col("name").alias(f"name_{x}"), F.col("id").alias(f"of_{x}")) for x in "ab"]
    other = similar.join(ids[0], "name_a").join(ids[1], "name_b").select("of_a", "of_b", "similarity")
    copies = (ids[0].join(ids[1], F.col("name_a") == F.col("name_b")).where("of_a < of_b")
              .select("of_a", "of_b", F.lit(1.0).alias("similarity")))
    return other.unionByName(copies).select(F.least("of_a", "of_b").alias("id_a"), F.greatest("of_a", "of_b").alias("id_b"), "similarity")


PRODUCTS_ENTERED_TWICE_SQL = r"""
WITH named AS (
  SELECT id, trim(regexp_replace(lower(nfc_normalize(name)), '\s+', ' ', 'g')) AS name FROM product WHERE name IS NOT NULL),
grouped AS (
  SELECT id, regexp_replace(name, '[^0-9]', '', 'g') AS digits,
         list_distinct([substr(name, i, 3) FOR i IN range(1, greatest(length(name) - 2, 1) + 1)]) AS groups
  FROM named WHERE name <> '')
SELECT a.id AS id_a, b.id AS id_b,
       len(list_intersect(a.groups, b.groups)) / len(list_distinct(a.groups || b.groups)) AS similarity
FROM grouped a JOIN grouped b ON a.id < b.id AND a.digits = b.digits
WHERE len(list_intersect(a.groups, b.groups)) / len(list_distinct(a.groups || b.groups)) >= 0.6
"""
