"""Per-machine production and consumption rates, in items per minute.

Each function takes the raw ``machines`` table (plus the lookups it needs)
and returns one row per machine contribution with its unrounded rate.  Rates
are computed in doubles in the order the formulas are written, so that
rounding later gives the same whole numbers everywhere.  A zero divisor gives
a null rate instead of infinity: the contribution still counts as a producer
or consumer but adds nothing to the totals.

Every function filters on the machine kind first, so each branch reads only
its own struct column from the scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.columns import safe_div
from millwright.operators.machines import FRAME, KIND_STRUCT, SNAP, live_machines, live_of_kind

# The belt limit: the fastest belt carries 1,800 items per minute.
BELT_LIMIT = 1800.0
# Catalyst (graviton lens) use of a ray receiver, per minute.
CATALYST_RATE = 0.1
# Game ticks per second.
TICKS_PER_SECOND = 60.0

ROW_KEY = SNAP + ["slot"]

# Gives the column of a field of the machine's struct.
Fields = Callable[[str], Column]


def _entries(ids: Column, amounts: Column, tag: str | None = None) -> Column:
    """Array of ``struct(tag, position, item_id, amount)`` over two parallel
    arrays; the id array sets the length and a missing amount is null."""
    ids = F.coalesce(ids, F.array().cast("array<int>"))

    def entry(item: Column, pos: Column) -> Column:
        fields = [] if tag is None else [F.lit(tag).alias("tag")]
        return F.struct(*fields, pos.alias("position"), item.alias("item_id"), F.get(amounts, pos).alias("amount"))

    return F.transform(ids, entry)


def _recipe_entries(c: Fields, require_tag: str, product_tag: str) -> Column:
    return F.concat(
        _entries(c("requires"), c("require_counts"), require_tag),
        _entries(c("products"), c("product_counts"), product_tag),
    )


def _recipe_rows(df: DataFrame, require_tag: str, product_tag: str) -> DataFrame:
    """One row per recipe position of ``requires`` and ``products``, in a
    single generator pass (no second scan of the machines)."""
    return df.select("*", F.inline(_recipe_entries(F.col, require_tag, product_tag)))


# ---------------------------------------------------------------- miners


def live_miners(machines: DataFrame) -> DataFrame:
    return live_of_kind(machines, "miner")


def current_vein_id() -> Column:
    """``veins[current_vein_index]`` (0-based) when the miner has veins, else
    0; an index outside the list gives null."""
    return F.when(F.col("vein_count") != 0, F.get(F.col("veins"), F.col("current_vein_index"))).otherwise(F.lit(0))


def miners_with_veins(machines: DataFrame, veins: DataFrame) -> DataFrame:
    """Live miners with their current vein's product and amount (null where missing)."""
    miners = live_miners(machines).withColumn("vein_id", current_vein_id())
    vein = veins.select(*SNAP, "vein_id", F.col("product_id").alias("vein_product_id"), F.col("amount").alias("vein_amount"))
    return miners.join(vein, SNAP + ["vein_id"], "left")


def miners_with_context(machines: DataFrame, veins: DataFrame, entities: DataFrame) -> DataFrame:
    """Live miners with their current vein and their entity's station and
    miner links (null where missing)."""
    entity = entities.select(*SNAP, "entity_id", "station_id", "miner_id")
    return miners_with_veins(machines, veins).join(entity, SNAP + ["entity_id"], "left")


def join_miner_context(machines: DataFrame, veins: DataFrame, entities: DataFrame) -> DataFrame:
    return miners_with_context(machines, veins, entities).select(
        *ROW_KEY, "vein_id", "vein_product_id", "vein_amount", "station_id", "miner_id"
    )


def _miner_items(miners: DataFrame, planets: DataFrame) -> DataFrame:
    miners = miners.join(planets.select(*SNAP, "water_item_id"), SNAP, "left")
    item = (
        F.when(F.col("type") == "Water", F.col("water_item_id"))
        .when(F.col("product_id") != 0, F.col("product_id"))
        .otherwise(F.coalesce(F.col("vein_product_id"), F.lit(0)))
    )
    return miners.withColumn("item_id", item).filter(F.coalesce(F.col("item_id"), F.lit(0)) != 0)


def miner_product(machines: DataFrame, veins: DataFrame, planets: DataFrame) -> DataFrame:
    """The item each live miner extracts: the planet's water for water
    miners, else its own product, else its current vein's product.  Miners
    whose item is still 0 are dropped."""
    return _miner_items(miners_with_veins(machines, veins), planets).select(*ROW_KEY, "type", "item_id")


def _with_raw_rate(miners: DataFrame, planets: DataFrame, context: DataFrame) -> DataFrame:
    settings = context.select(*FRAME, "mining_speed_scale", "oil_speed_multiplier")
    miners = _miner_items(miners, planets).join(settings, FRAME, "left")
    frequency = safe_div(F.lit(60.0), F.col("period") / F.lit(600000.0))
    speed = F.lit(1e-4) * F.col("speed") * F.col("mining_speed_scale")
    base = frequency * speed
    rate = (
        F.when(F.col("type") == "Water", base)
        .when(F.col("type") == "Oil", base * (F.col("vein_amount") * F.col("oil_speed_multiplier")))
        .when(F.col("type") == "Vein", base * F.col("vein_count"))
        .otherwise(F.lit(0.0))
    )
    return miners.withColumn("raw_rate", rate)


def _miner_rate_rows(machines, veins, entities, planets, context) -> DataFrame:
    advanced = (F.col("type") == "Vein") & F.coalesce(
        (F.col("station_id") > 0) & (F.col("miner_id") > 0), F.lit(False)
    )
    miners = _with_raw_rate(miners_with_context(machines, veins, entities), planets, context)
    return miners.select(*ROW_KEY, "item_id", "raw_rate", advanced.alias("advanced"))


def miner_rates(machines, veins, planets, context) -> DataFrame:
    """Each live miner's extraction rate before the belt cap."""
    miners = _with_raw_rate(miners_with_veins(machines, veins), planets, context)
    return miners.select(*ROW_KEY, "item_id", F.col("raw_rate").alias("rate"))


def belt_cap(machines, veins, entities, planets, context, limit: float = BELT_LIMIT) -> DataFrame:
    """Miner rates capped at the belt limit, except advanced vein miners
    (vein miners whose entity has a station and a miner link).  A null rate
    stays null (``least`` would turn it into the limit)."""
    rows = _miner_rate_rows(machines, veins, entities, planets, context)
    capped = F.when(~F.col("advanced") & (F.col("raw_rate") > limit), F.lit(limit)).otherwise(F.col("raw_rate"))
    return rows.select(*ROW_KEY, "item_id", "advanced", capped.alias("rate"))


def belt_capped_miners(machines, veins, entities, planets, context, limit: float = BELT_LIMIT) -> DataFrame:
    """Per frame, planet and item: how many miners the belt limit lowers and
    the unrounded rate it cuts."""
    rows = _miner_rate_rows(machines, veins, entities, planets, context).filter(
        ~F.col("advanced") & (F.col("raw_rate") > limit)
    )
    return rows.groupBy(*SNAP, "item_id").agg(
        F.count(F.lit(1)).alias("capped"), F.sum(F.col("raw_rate") - F.lit(limit)).alias("lost")
    )


# ------------------------------------------------------- crafting machines


def _assemblers(machines: DataFrame, context: DataFrame) -> DataFrame:
    bonus = context.select(*FRAME, "inc", "acc")
    return live_of_kind(machines, "assembler").filter(F.col("recipe_id") != 0).join(bonus, FRAME, "inner")


def _assembler_pace(c: Fields) -> Column:
    f = safe_div(F.lit(60.0), c("time_spend") / F.lit(600000.0))
    s = F.lit(1e-4) * F.greatest(c("speed_override"), c("speed"))
    accelerate = F.coalesce(c("force_acc_mode"), F.lit(False))
    return F.when(accelerate, f * (s + s * F.col("acc"))).otherwise((f + f * F.col("inc")) * s)


def assembler_rates(machines: DataFrame, context: DataFrame) -> DataFrame:
    """Live assemblers with a recipe: ``f = 60 / (time_spend / 600000)``,
    ``s = 1e-4 * max(speed_override, speed)``; speed mode raises ``s`` by the
    speed bonus, otherwise ``f`` grows by the productivity bonus.  Inputs and
    outputs each run at ``f * s * count``."""
    return _paced_recipes(_assemblers(machines, context), _assembler_pace(F.col))


def _paced_recipes(df: DataFrame, pace: Column) -> DataFrame:
    """Every input and output of a recipe at ``pace * count``."""
    rows = _recipe_rows(df.select(*ROW_KEY, pace.alias("pace"), "requires", "require_counts", "products", "product_counts"), "consume", "produce")
    return rows.select(
        *ROW_KEY, F.col("tag").alias("direction"), "position", "item_id", (F.col("pace") * F.col("amount")).alias("rate")
    )


def _matrix_labs(machines: DataFrame, context: DataFrame) -> DataFrame:
    bonus = context.select(*FRAME, "inc", "acc")
    return live_of_kind(machines, "lab").filter(F.col("matrix_mode")).join(bonus, FRAME, "inner")


def _matrix_pace(c: Fields) -> Column:
    accelerate = F.coalesce(c("force_acc_mode"), F.lit(False))
    v = F.when(accelerate, F.floor(c("speed") * (F.lit(1.0) + F.col("acc")) + F.lit(0.1))).otherwise(c("speed"))
    f = safe_div(F.lit(1.0), safe_div(c("time_spend") / F.lit(TICKS_PER_SECOND), F.lit(60.0) * v))
    return F.when(accelerate, f).otherwise(f + f * F.col("inc"))


def lab_matrix_rates(machines: DataFrame, context: DataFrame) -> DataFrame:
    """Labs making cubes: ``v`` is the lab speed, raised in speed mode to
    ``floor(speed * (1 + acc) + 0.1)``; ``f = 1 / (time_spend / 60 / (60 * v))``,
    raised by the productivity bonus outside speed mode; each input and output
    runs at ``f * count``."""
    return _paced_recipes(_matrix_labs(machines, context), _matrix_pace(F.col))


def recipes_in_use(machines: DataFrame) -> DataFrame:
    """The recipe arrays of live assemblers with a recipe and of live labs in
    matrix mode, one row per machine."""
    cols = ["requires", "require_counts", "products", "product_counts"]
    assemblers = live_of_kind(machines, "assembler").filter(F.col("recipe_id") != 0).select(*ROW_KEY, F.lit("assembler").alias("kind"), *cols)
    labs = live_of_kind(machines, "lab").filter(F.col("matrix_mode")).select(*ROW_KEY, F.lit("lab").alias("kind"), *cols)
    return assemblers.unionByName(labs)


def explode_recipe(machines: DataFrame) -> DataFrame:
    """The recipes in use, one row per position: side ``require`` or ``product``."""
    rows = _recipe_rows(recipes_in_use(machines), "require", "product")
    return rows.select(
        *SNAP,
        "kind",
        "slot",
        F.col("tag").alias("side"),
        F.col("position").cast("int").alias("position"),
        "item_id",
        F.col("amount").alias("count"),
    )


# ------------------------------------------------------------ research labs


def join_research(machines: DataFrame, tech_protos: DataFrame, tech_states: DataFrame, context: DataFrame) -> DataFrame:
    """Researching labs (not in matrix mode, research mode, a tech id) whose
    tech is known and has a state in the frame, one row per cube item of the
    tech, with its points, the research progress and the frame's tech speed.

    The tech catalogue is a fixed list of a few hundred techs and is
    broadcast; the state join is on the frame and tech.
    """
    labs = (
        live_of_kind(machines, "lab")
        .filter(~F.col("matrix_mode") & F.col("research_mode") & (F.col("tech_id") > 0))
        .select(*ROW_KEY, "tech_id")
    )
    techs = F.broadcast(tech_protos.select("tech_id", "items", "item_points"))
    states = tech_states.select(*FRAME, "tech_id", "hash_needed", "level_hash_needed")
    speed = context.select(*FRAME, "tech_speed")
    joined = labs.join(techs, "tech_id", "inner").join(states, FRAME + ["tech_id"], "inner").join(speed, FRAME, "left")
    rows = joined.select(
        *ROW_KEY, "tech_id", "hash_needed", "level_hash_needed", "tech_speed", "item_points",
        F.posexplode("items").alias("position", "item_id"),
    )
    return rows.select(
        *ROW_KEY,
        "tech_id",
        "position",
        "item_id",
        F.get(F.col("item_points"), F.col("position")).alias("item_points"),
        "hash_needed",
        "level_hash_needed",
        "tech_speed",
    )


def lab_research_rates(machines, tech_protos, tech_states, context) -> DataFrame:
    """Cube use of researching labs: ``cubes = level_hash_needed * points div
    3600``; ``rate = hash_needed / cubes / (tech_speed * 60) * tech_speed``."""
    df = join_research(machines, tech_protos, tech_states, context)
    cubes = F.expr("(level_hash_needed * item_points) div 3600")
    rate = safe_div(safe_div(F.col("hash_needed").cast("double"), cubes), F.col("tech_speed") * F.lit(60.0)) * F.col("tech_speed")
    return df.select(*ROW_KEY, "position", "item_id", rate.alias("rate"))


# ----------------------------------------------------------------- stations


def collector_rates(machines: DataFrame, planets: DataFrame, context: DataFrame) -> DataFrame:
    """Orbital collectors: each gas at ``3600 * per_tick * k``, where ``k``
    scales the gas giant's net heat by the mining speed when the heat exceeds
    the collectors' work cost, else 1."""
    stations = live_of_kind(machines, "station").filter(F.col("is_collector"))
    gas = planets.select(*SNAP, "gas_total_heat", "collectors_work_cost")
    scale = context.select(*FRAME, "mining_speed_scale")
    df = stations.join(gas, SNAP, "left").join(scale, FRAME, "left")
    net = F.col("gas_total_heat") - F.col("collectors_work_cost")
    k = F.when(
        net > 0, (F.col("mining_speed_scale") * F.col("gas_total_heat") - F.col("collectors_work_cost")) / net
    ).otherwise(F.lit(1.0))
    rows = df.select(*ROW_KEY, k.alias("k"), F.inline(_entries(F.col("collection_ids"), F.col("collection_per_tick"))))
    return rows.select(
        *ROW_KEY, "position", "item_id", (F.lit(60.0 * TICKS_PER_SECOND) * F.col("amount") * F.col("k")).alias("rate")
    )


# -------------------------------------------------------- simple machines


def _entry(direction: str, item: Column, rate: Column, when: Column | None = None) -> Column:
    entry = F.struct(F.lit(direction).alias("tag"), F.lit(0).alias("position"), item.alias("item_id"), rate.alias("amount"))
    return entry if when is None else F.when(when, entry)


def _fractionator_entries(c: Fields) -> list[Column]:
    rate = F.lit(1800.0) * c("produce_prob")
    return [_entry("consume", c("fluid_id"), rate, c("fluid_id") != 0), _entry("produce", c("product_id"), rate, c("product_id") != 0)]


def _launcher_entries(c: Fields) -> list[Column]:
    cycle = c("charge_spend").cast("double") + c("cold_spend").cast("double")
    return [_entry("consume", c("bullet_id"), safe_div(F.lit(60.0), cycle) * F.lit(600000.0))]


def _fuel_entry(c: Fields) -> Column:
    burns = (c("fuel_heat") > 0) & (c("fuel_id") > 0) & (c("product_id") == 0)
    return _entry("consume", c("fuel_id"), F.lit(60.0 * TICKS_PER_SECOND) * c("use_fuel_per_tick") / c("fuel_heat"), burns)


def _makes_product(c: Fields) -> Column:
    return (c("product_id") != 0) & (c("product_heat") != 0)


def _product_entry(c: Fields) -> Column:
    rate = F.lit(60.0 * TICKS_PER_SECOND) * c("capacity_current_tick") / c("product_heat")
    return _entry("produce", c("product_id"), rate, _makes_product(c))


def _catalyst_entry(c: Fields) -> Column:
    return _entry("consume", c("catalyst_id"), F.lit(CATALYST_RATE), _makes_product(c) & (c("catalyst_id") > 0))


def _simple_rates(machines: DataFrame, kind: str, entries: list[Column]) -> DataFrame:
    rows = live_of_kind(machines, kind).select(*ROW_KEY, F.inline(F.array_compact(F.array(*entries))))
    return rows.select(*ROW_KEY, F.col("tag").alias("direction"), "item_id", F.col("amount").alias("rate"))


def fractionator_rates(machines: DataFrame) -> DataFrame:
    """Fractionators: the fluid consumed and the product made, each at
    ``1800 * produce_prob`` and only when its id is not 0."""
    return _simple_rates(machines, "fractionator", _fractionator_entries(F.col))


def ejector_rates(machines: DataFrame) -> DataFrame:
    """Ejectors consume their loaded item at ``60 / (charge + cold) * 600000``,
    item 0 included."""
    return _simple_rates(machines, "ejector", _launcher_entries(F.col)).drop("direction")


def silo_rates(machines: DataFrame) -> DataFrame:
    """Silos consume their loaded item as ejectors do."""
    return _simple_rates(machines, "silo", _launcher_entries(F.col)).drop("direction")


def generator_fuel_rates(machines: DataFrame) -> DataFrame:
    """Fuel-burning generators (fuel heat and fuel id set, no product)
    consume fuel at ``3600 * use_fuel_per_tick / fuel_heat``."""
    return _simple_rates(machines, "generator", [_fuel_entry(F.col)]).drop("direction")


def generator_product_rates(machines: DataFrame) -> DataFrame:
    """Product-making generators (such as ray receivers making photons)
    produce at ``3600 * capacity_current_tick / product_heat``."""
    return _simple_rates(machines, "generator", [_product_entry(F.col)]).drop("direction")


def generator_catalyst_rates(machines: DataFrame) -> DataFrame:
    """Product-making generators with a catalyst consume it at 0.1 per
    minute, which rounds to 0 but still counts a consumer."""
    return _simple_rates(machines, "generator", [_catalyst_entry(F.col)]).drop("direction")


# ------------------------------------------------------ many kinds at once


def own_rates(machines: DataFrame, context: DataFrame) -> DataFrame:
    """Rates of all machines that need only their own fields and their
    frame's bonus, from one scan: assemblers, cube-making labs,
    fractionators, ejectors, silos and generators.

    The same rows as those kinds' own functions give, with ``kind``.
    Assemblers and labs of a frame without context are dropped, as there.
    """
    fields = lambda kind: lambda name: F.col(f"{KIND_STRUCT[kind]}.{name}")
    entry_type = "array<struct<tag:string,position:int,item_id:int,amount:double>>"
    crafting = {
        "assembler": (_assembler_pace, fields("assembler")("recipe_id") != 0),
        "lab": (_matrix_pace, fields("lab")("matrix_mode")),
    }
    simple = {
        "fractionator": _fractionator_entries,
        "ejector": _launcher_entries,
        "silo": _launcher_entries,
        "generator": lambda c: [_fuel_entry(c), _product_entry(c), _catalyst_entry(c)],
    }
    is_kind = lambda kind: F.col("kind") == kind
    pace, entries = F.when(F.lit(False), F.lit(1.0)), F.when(F.lit(False), F.lit(None).cast(entry_type))
    for kind, (pace_of, runs) in crafting.items():
        pace = pace.when(is_kind(kind), pace_of(fields(kind)))
        recipe = _recipe_entries(fields(kind), "consume", "produce").cast(entry_type)
        entries = entries.when(is_kind(kind), F.when(F.col("in_context") & runs, recipe))
    for kind, entries_of in simple.items():
        entries = entries.when(is_kind(kind), F.array_compact(F.array(*entries_of(fields(kind)))).cast(entry_type))

    bonus = context.select(*FRAME, "inc", "acc", F.lit(True).alias("in_context"))
    rows = live_machines(machines.filter(F.col("kind").isin(*crafting, *simple))).join(bonus, FRAME, "left")
    rows = rows.select(*ROW_KEY, "kind", pace.otherwise(F.lit(1.0)).alias("pace"), F.inline(entries))
    return rows.select(*ROW_KEY, "kind", F.col("tag").alias("direction"), "item_id", (F.col("pace") * F.col("amount")).alias("rate"))
