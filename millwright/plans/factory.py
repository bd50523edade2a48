"""Batch jobs over a folder of factory telemetry tables.

Each public function takes a session and the folder holding the tables and
returns a lazy DataFrame.  :class:`FactoryModel` wires the operators together
once per folder, so that jobs share one definition of the frame context, the
contributions and the snapshot rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from millwright.operators import analytics as A
from millwright.operators import bottlenecks as B
from millwright.operators import machines as M
from millwright.operators import rates as R
from millwright.operators import research as RS
from millwright.operators import totals as TT
from millwright.operators.build_log import build_log as _build_log
from millwright.operators.cadence import cadence_frames as _cadence_frames
from millwright.operators.cadence import snapshot_cadence as _snapshot_cadence
from millwright.operators.ore import ore_depletion as _ore_depletion
from millwright.session import shared_checkpoint_root, stored
from millwright.sources.tables import FRAME_TABLES, FactoryTables


class FrameTables:
    """The tables of a folder restricted to some frames: every per-frame
    table is semi-joined with the ``(game_id, tick)`` frames, the
    catalogues are left whole."""

    def __init__(self, tables: FactoryTables, frames: DataFrame):
        self._tables = tables
        self._frames = frames.select("game_id", "tick").distinct()

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        df = getattr(self._tables, name)
        if name in FRAME_TABLES:
            df = df.join(self._frames, ["game_id", "tick"], "left_semi")
        return df


class FactoryModel:
    """The operators of the production accounting, bound to one data folder
    (optionally restricted to some frames)."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        frames: DataFrame | None = None,
        tier_map: dict[int, int] | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        shared_checkpoint_root(spark)
        tables = FactoryTables(spark, data_dir)
        self.tables = tables if frames is None else FrameTables(tables, frames)
        self.restricted = frames is not None
        if tier_map is not None:
            self.__dict__["tier_map"] = tier_map

    # Research tiers are resolved once per model: at most three catalogue rows.
    @cached_property
    def tiers(self) -> DataFrame:
        return RS.rank_tech_tiers(self.tables.tech_protos)

    @cached_property
    def tier_map(self) -> dict[int, int]:
        return RS.tier_techs(self.tiers)

    @cached_property
    def context(self) -> DataFrame:
        """The per-frame context (settings, seed and bonus), one row per
        frame, as a lazy plan."""
        t = self.tables
        return RS.frame_context(t.games, t.tech_states, self.tier_map, t.bonus_levels)

    @cached_property
    def shared_context(self) -> DataFrame:
        """The frame context, written once and read by every plan of this
        model that needs it (every rate branch and the game stamp).  Spark
        then plans those joins with the table's real size."""
        return stored(self.context, "context")

    @cached_property
    def contributions(self) -> DataFrame:
        t = self.tables
        return TT.union_contributions(
            t.machines, t.veins, t.entities, t.planets, t.tech_protos, t.tech_states, self.shared_context
        )

    @cached_property
    def snapshot(self) -> DataFrame:
        t = self.tables
        return TT.production_snapshot(self.contributions, self.shared_context, t.planets, t.item_protos, t.factory_stats)

    def miner_args(self):
        t = self.tables
        return t.machines, t.veins, t.entities, t.planets, self.context


def _model(spark: SparkSession, data_dir: str) -> FactoryModel:
    return FactoryModel(spark, data_dir)


# ------------------------------------------------------------- machine slots


def live_machines(spark, data_dir):
    """Key columns of the machine slots that hold a live machine."""
    return M.live_slots(_model(spark, data_dir).tables.machines)


def machine_census(spark, data_dir):
    """Dumped, live, recycled and stale slots per frame, planet and kind."""
    return M.machine_census(_model(spark, data_dir).tables.machines)


def idle_machines(spark, data_dir):
    """Live machines per frame, planet and kind, and how many contribute nothing."""
    m = _model(spark, data_dir)
    return TT.idle_machines(m.tables.machines, m.contributions)


def explode_recipe(spark, data_dir):
    """Recipe positions of live crafting assemblers and cube-making labs, one row each."""
    return R.explode_recipe(_model(spark, data_dir).tables.machines)


# ------------------------------------------------------------------- research


def match_techs(spark, data_dir):
    """The bonus-granting techs, found by name."""
    return RS.match_techs(_model(spark, data_dir).tables.tech_protos)


def rank_tech_tiers(spark, data_dir):
    """The bonus techs ranked into tiers 3, 2 and 1, a tech ahead of its prerequisites."""
    return _model(spark, data_dir).tiers


def tech_prerequisite_depth(spark, data_dir):
    """Every tech's longest prerequisite chain and number of ancestors."""
    return RS.tech_prerequisite_depth(_model(spark, data_dir).tables.tech_protos)


def tech_prerequisite_closure(spark, data_dir):
    """Every tech with all its direct and indirect prerequisites and their distance."""
    return RS.tech_prerequisite_closure(_model(spark, data_dir).tables.tech_protos)


def highest_unlocked_tier(spark, data_dir):
    """Per frame, the bonus index of the highest unlocked bonus tier."""
    m = _model(spark, data_dir)
    return RS.highest_unlocked_tier(m.tables.games, m.tables.tech_states, m.tier_map)


def join_bonuses(spark, data_dir):
    """Live assemblers and labs with their frame's bonus and game settings."""
    m = _model(spark, data_dir)
    return RS.join_bonuses(m.tables.machines, m.context)


# ---------------------------------------------------------------------- rates


def join_miner_context(spark, data_dir):
    """Live miners with their current vein and their entity's links."""
    t = _model(spark, data_dir).tables
    return R.join_miner_context(t.machines, t.veins, t.entities)


def miner_product(spark, data_dir):
    """The item each live miner extracts."""
    t = _model(spark, data_dir).tables
    return R.miner_product(t.machines, t.veins, t.planets)


def miner_rates(spark, data_dir):
    """Each live miner's extraction rate before the belt limit."""
    m = _model(spark, data_dir)
    return R.miner_rates(m.tables.machines, m.tables.veins, m.tables.planets, m.context)


def belt_cap(spark, data_dir):
    """Miner rates after the belt limit, with the advanced flag."""
    return R.belt_cap(*_model(spark, data_dir).miner_args())


def belt_capped_miners(spark, data_dir):
    """How much mining capacity the belt limit cuts, per frame, planet and item."""
    return R.belt_capped_miners(*_model(spark, data_dir).miner_args())


def assembler_rates(spark, data_dir):
    """Input and output rates of live assemblers with a recipe."""
    m = _model(spark, data_dir)
    return R.assembler_rates(m.tables.machines, m.context)


def fractionator_rates(spark, data_dir):
    """Fluid use and product output of live fractionators."""
    return R.fractionator_rates(_model(spark, data_dir).tables.machines)


def ejector_rates(spark, data_dir):
    """Loaded-item use of live ejectors."""
    return R.ejector_rates(_model(spark, data_dir).tables.machines)


def silo_rates(spark, data_dir):
    """Loaded-item use of live silos."""
    return R.silo_rates(_model(spark, data_dir).tables.machines)


def lab_matrix_rates(spark, data_dir):
    """Input and output rates of live labs making cubes."""
    m = _model(spark, data_dir)
    return R.lab_matrix_rates(m.tables.machines, m.context)


def join_research(spark, data_dir):
    """Researching labs with their tech's cube items, points and progress."""
    m = _model(spark, data_dir)
    t = m.tables
    return R.join_research(t.machines, t.tech_protos, t.tech_states, m.context)


def lab_research_rates(spark, data_dir):
    """Cube use of researching labs."""
    m = _model(spark, data_dir)
    t = m.tables
    return R.lab_research_rates(t.machines, t.tech_protos, t.tech_states, m.context)


def collector_rates(spark, data_dir):
    """Gas output of orbital collectors."""
    m = _model(spark, data_dir)
    return R.collector_rates(m.tables.machines, m.tables.planets, m.context)


def generator_fuel_rates(spark, data_dir):
    """Fuel use of fuel-burning generators."""
    return R.generator_fuel_rates(_model(spark, data_dir).tables.machines)


def generator_product_rates(spark, data_dir):
    """Output of product-making generators."""
    return R.generator_product_rates(_model(spark, data_dir).tables.machines)


def generator_catalyst_rates(spark, data_dir):
    """Catalyst use of product-making generators."""
    return R.generator_catalyst_rates(_model(spark, data_dir).tables.machines)


# --------------------------------------------------------------------- totals


def union_contributions(spark, data_dir):
    """Every machine contribution of every kind, as one bag of rows."""
    return _model(spark, data_dir).contributions


def round_rate(spark, data_dir):
    """Every contribution with its rate rounded half to even."""
    return TT.with_rounded(_model(spark, data_dir).contributions)


def capacity_totals(spark, data_dir):
    """Rounded theoretical production and consumption per frame, planet and item."""
    return TT.capacity_totals(_model(spark, data_dir).contributions)


def machine_counts(spark, data_dir):
    """Producing and consuming contributions per frame, planet and item."""
    return TT.machine_counts(_model(spark, data_dir).contributions)


def join_item_names(spark, data_dir):
    """Planet and item totals with the item's display name."""
    m = _model(spark, data_dir)
    rows = TT.capacity_totals(m.contributions)
    return TT.join_item_names(rows, m.tables.item_protos).select(*TT.TOTAL_KEY, "Product")


def join_location(spark, data_dir):
    """Planet and item totals with planet and star names."""
    m = _model(spark, data_dir)
    rows = TT.capacity_totals(m.contributions)
    return TT.join_location(rows, m.tables.planets).select(*TT.TOTAL_KEY, "Planet", "Star")


def join_actuals(spark, data_dir):
    """Planet and item totals with the observed counters."""
    m = _model(spark, data_dir)
    rows = TT.capacity_totals(m.contributions)
    return TT.join_actuals(rows, m.tables.factory_stats).select(*TT.TOTAL_KEY, "production_actual", "consumption_actual")


def stamp_snapshot(spark, data_dir):
    """Planet and item totals with game time and the game identifier."""
    m = _model(spark, data_dir)
    rows = TT.capacity_totals(m.contributions)
    return TT.stamp_snapshot(rows, m.context).select(*TT.TOTAL_KEY, "game_time_elapsed", "unique_game_identifier")


def production_snapshot(spark, data_dir):
    """The snapshot metric rows of every frame, planet and item."""
    return _model(spark, data_dir).snapshot


# ------------------------------------------------------------------ analytics


def item_balance(spark, data_dir):
    """Surplus, deficit or balance of every planet and item of every frame."""
    return A.item_balance(_model(spark, data_dir).snapshot)


def galaxy_item_totals(spark, data_dir):
    """Each item's figures summed over a game's planets, per frame."""
    return A.galaxy_item_totals(_model(spark, data_dir).snapshot)


def star_item_totals(spark, data_dir):
    """Each item's theoretical figures summed over a star system's planets, per frame."""
    return A.star_item_totals(_model(spark, data_dir).snapshot)


def utilisation(spark, data_dir):
    """Observed over theoretical production and consumption, per planet and item."""
    return A.utilisation(_model(spark, data_dir).snapshot)


def _latest_model(spark: SparkSession, data_dir: str) -> FactoryModel:
    """The operators, restricted to each game's latest frame."""
    latest = stored(A.latest_frames(FactoryTables(spark, data_dir).games), "latest")
    return FactoryModel(spark, data_dir, frames=latest)


def top_deficits(spark, data_dir):
    """Each game's ten items with the largest shortfall at its latest frame."""
    return A.top_deficits(_latest_model(spark, data_dir).snapshot)


def bottleneck_trace(spark, data_dir):
    """Items in shortage at each game's latest frame with the short items that may cause it."""
    m = _latest_model(spark, data_dir)
    return B.bottleneck_trace(stored(TT.capacity_totals(m.contributions), "totals"), m.tables.machines)


def ore_depletion(spark, data_dir):
    """How long the ore that each planet's miners reach lasts at the present rate."""
    return _ore_depletion(*_model(spark, data_dir).miner_args())


def build_log(spark, data_dir):
    """Machines built and removed between successive frames, without frames that a reload undid."""
    t = _model(spark, data_dir).tables
    return _build_log(t.games, t.machines)


def research_cube_demand(spark, data_dir):
    """Cube use of researching labs per frame and cube item."""
    return A.research_cube_demand(lab_research_rates(spark, data_dir))


def fuel_demand(spark, data_dir):
    """Fuel burnt per frame, planet and fuel item."""
    return A.fuel_demand(generator_fuel_rates(spark, data_dir))


def key_collisions(spark, data_dir):
    """Record keys that stand for more than one game, planet and item."""
    return A.key_collisions(_model(spark, data_dir).snapshot)


def approx_rate_quantiles(spark, data_dir):
    """Approximate rate quantiles per item and direction."""
    return A.approx_rate_quantiles(_model(spark, data_dir).contributions)


# -------------------------------------------------------------------- cadence


def snapshot_cadence(spark, data_dir):
    """The frames each game exports under the 1,800-tick throttle."""
    return _snapshot_cadence(_model(spark, data_dir).tables.games)


def cadence_frames(spark, data_dir):
    """Machine rows of the exported frames."""
    t = _model(spark, data_dir).tables
    return _cadence_frames(t.machines, _snapshot_cadence(t.games))
