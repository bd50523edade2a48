"""Comparing published metric rows with what the change stream delivered."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.schemas import COUNT_COLUMNS, PARTITION_COLUMN, RECORD_KEY

# What names a row in both feeds, and what has to be equal for it to be intact.
SAME_ROW = [RECORD_KEY, "game_time_elapsed"]
INTACT = ["Product", "Planet", "Star", *COUNT_COLUMNS, PARTITION_COLUMN]


def audit_delivery(published: DataFrame, streamed: DataFrame) -> DataFrame:
    """Published rows that didn't arrive intact: ``missing`` if no streamed row has their key and game time,
    else ``altered``.

    ``published`` has ``version_id, position`` and the metric columns.  Nulls are equal to each other, except
    in the key and the game time.  Both joins only ask whether a streamed row exists, and streamed rows
    are made distinct before: repeats on either side neither multiply rows nor confirm them twice.
    """
    streamed = streamed.select(*SAME_ROW, *INTACT).distinct().alias("s")
    same = [F.col(f"p.{c}") == F.col(f"s.{c}") for c in SAME_ROW]
    intact = [F.col(f"p.{c}").eqNullSafe(F.col(f"s.{c}")) for c in INTACT]
    lost = published.alias("p").join(streamed, reduce(and_, same + intact), "left_anti")
    arrived = streamed.select(*SAME_ROW).distinct().withColumn("arrived", F.lit(True))
    status = F.when(F.col("arrived"), "altered").otherwise("missing")
    return lost.join(arrived, SAME_ROW, "left").select("version_id", "position", *SAME_ROW, status.alias("status"))
