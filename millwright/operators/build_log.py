"""What a save built and removed between successive frames.

A save that is reloaded goes back in time: the frames captured after the point of
reload never happened in the game that went on.  The timeline leaves them out,
so that machines lost by a reload don't count as removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.segments import previous_value, running_max_before
from millwright.operators.machines import FRAME, live_machines


def timeline(games: DataFrame, segments: int | None = None) -> DataFrame:
    """The frames that no reload undid, with their neighbours: ``game_id, tick,
    previous_tick, next_tick`` (null at the ends).

    A frame is undone when a frame of the same game was captured later at a lower tick.  The
    smallest later tick is a running value over frames in reverse order of capture, found
    over range segments: a game may hold a large share of all frames.
    """
    captured = games.groupBy(*FRAME).agg(F.max("captured_at").alias("captured_at"))
    # Frames captured at the same moment don't undo each other, so each moment counts once.
    moments = captured.groupBy("game_id", "captured_at").agg((-F.min("tick")).alias("lowest"))
    moments = moments.withColumn("age", -F.unix_micros("captured_at"))
    later = running_max_before(moments, "game_id", ["age"], "lowest", "later", segments)
    frames = captured.join(later.select("game_id", "captured_at", "later"), ["game_id", "captured_at"])
    kept = frames.filter(F.col("later").isNull() | (F.col("tick") <= -F.col("later"))).select(*FRAME)
    linked = previous_value(kept, "game_id", ["tick"], "tick", "previous_tick", segments)
    following = linked.select("game_id", F.col("previous_tick").alias("tick"), F.col("tick").alias("next_tick"))
    return linked.join(following.filter(F.col("tick").isNotNull()), FRAME, "left")


def build_log(games: DataFrame, machines: DataFrame, segments: int | None = None) -> DataFrame:
    """Machines built and removed per frame, planet and kind since the previous frame of the timeline.

    All frames of one machine slot meet in one group of ticks.  A frame in which the slot is live and
    that doesn't follow one in which it was is where it was built; a frame that follows one in
    which it was live, and in which it isn't, is where it was removed.  So the
    machines are shuffled once, whatever the number of frames.
    """
    frames = timeline(games, segments)
    slots = live_machines(machines).select(*FRAME, "planet_id", "kind", "slot").join(frames, FRAME)
    ticks = slots.groupBy("game_id", "planet_id", "kind", "slot").agg(
        F.collect_set("tick").alias("live"), F.collect_set("next_tick").alias("following")
    )
    changes = {"built": F.array_except("live", "following"), "removed": F.array_except("following", "live")}
    place = ["game_id", "planet_id", "kind"]
    built, removed = (ticks.select(*place, F.explode(found).alias("tick"), F.lit(name).alias("change")) for name, found in changes.items())
    counted = built.unionByName(removed).groupBy(*FRAME, "planet_id", "kind").agg(
        F.count_if(F.col("change") == "built").alias("built"), F.count_if(F.col("change") == "removed").alias("removed")
    )
    # What stands in the first frame was not built since another one.
    previous = frames.filter(F.col("previous_tick").isNotNull()).select(*FRAME, "previous_tick")
    return counted.join(previous, FRAME).select(*FRAME, "planet_id", "kind", "previous_tick", "built", "removed")
