"""Category tree resolution to any depth.

Each category points at its parent.  Following links one at a time would
take as many passes as the tree is deep, so links are doubled instead: after
pass k every category knows its ancestor 2^k links up and the path between
them, so a tree of depth d is resolved in about log2(d) joins.  Categories
whose walk never ends (a cycle, or a chain into one) are detected by the
pass limit and get NULL results.  Each pass is checkpointed, which keeps the
plan from growing with the number of passes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.keys import ensure_checkpoint_dir

SEPARATOR = " > "


def category_hierarchy_paths(category: DataFrame) -> DataFrame:
    spark = category.sparkSession
    ensure_checkpoint_dir(spark)
    cats = category.select("category_id", "name", "parent_id")
    known = cats.select(F.col("category_id").alias("parent_id"), F.lit(True).alias("_known"))
    # State per category: `up` is the next category above the resolved part
    # (NULL once the top is reached), `depth` the links resolved so far and
    # `path` the names from the highest resolved ancestor down to the category.
    state = (cats.join(known, "parent_id", "left")
             .select("category_id",
                     F.when(F.col("_known"), F.col("parent_id")).alias("up"),
                     F.lit(0).alias("depth"),
                     F.col("name").alias("path"),
                     F.col("category_id").alias("top"),
                     F.lit(False).alias("cyclic"))
             .checkpoint(eager=True))
    n = max(state.count(), 1)
    passes = math.ceil(math.log2(n)) + 2
    for _ in range(passes):
        if state.where(F.col("up").isNotNull()).limit(1).count() == 0:
            break
        above = state.select(F.col("category_id").alias("up"), F.col("up").alias("_up"),
                             F.col("depth").alias("_depth"), F.col("path").alias("_path"),
                             F.col("top").alias("_top"))
        merged = state.join(above, "up", "left")
        walking = F.col("up").isNotNull()
        depth = F.when(walking, F.col("depth") + 1 + F.col("_depth")).otherwise(F.col("depth"))
        # A walk longer than the number of categories can only be a cycle:
        # stop it there so its path does not keep doubling.
        cyclic = F.col("cyclic") | (depth >= F.lit(n))
        state = (merged
                 .select("category_id",
                         F.when(walking, F.col("_up")).otherwise(F.col("up")).alias("up"),
                         depth.alias("depth"),
                         F.when(walking, F.concat(F.col("_path"), F.lit(SEPARATOR), F.col("path")))
                         .otherwise(F.col("path")).alias("path"),
                         F.when(walking, F.col("_top")).otherwise(F.col("top")).alias("top"),
                         cyclic.alias("cyclic"))
                 .select("category_id",
                         F.when(F.col("cyclic"), F.lit(None).cast("bigint"))
                         .otherwise(F.col("up")).alias("up"),
                         "depth",
                         F.when(F.col("cyclic"), F.lit(None).cast("string"))
                         .otherwise(F.col("path")).alias("path"),
                         "top", "cyclic")
                 .checkpoint(eager=True))
    unresolved = F.col("up").isNotNull() | F.col("cyclic")
    return state.select(
        "category_id",
        F.when(~unresolved, F.col("top")).cast("bigint").alias("root_id"),
        F.when(~unresolved, F.col("depth")).cast("int").alias("depth"),
        F.when(~unresolved, F.col("path")).alias("path"))
