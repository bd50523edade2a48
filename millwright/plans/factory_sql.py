"""DuckDB SQL stating what the production-accounting jobs return.

Each constant is one statement over the factory tables registered as views
under their own names.  They restate the rules of the Spark jobs in plain
SQL, so the two engines can be compared on the same data; they share the
``FACTORY_CTES`` chain (frames, bonus tiers, live machines, every rate,
contributions, totals and snapshot rows).  Lists are 1-based in DuckDB, and
divisions use NULLIF so that a zero divisor gives null as in the jobs.
"""

from __future__ import annotations

FACTORY_CTES = r"""
WITH RECURSIVE
frames AS (
  SELECT DISTINCT game_id, tick, galaxy_seed, mining_speed_scale, oil_speed_multiplier, tech_speed, captured_at
  FROM games
),
matched AS (
  SELECT tech_id, pre_techs FROM tech_protos WHERE strpos(name, '增产剂') > 0
),
matched_edges AS (
  SELECT DISTINCT tech_id, pre FROM (SELECT tech_id, unnest(pre_techs) AS pre FROM matched)
  WHERE pre IN (SELECT tech_id FROM matched) AND pre <> tech_id
),
matched_paths(tech_id, pre, len) AS (
  SELECT tech_id, pre, 1 FROM matched_edges
  UNION
  SELECT p.tech_id, e.pre, p.len + 1 FROM matched_paths p JOIN matched_edges e ON e.tech_id = p.pre
),
matched_depth AS (
  SELECT m.tech_id, CAST(coalesce(max(p.len), 0) AS INTEGER) AS depth
  FROM matched m LEFT JOIN matched_paths p ON p.tech_id = m.tech_id GROUP BY m.tech_id
),
tiers AS (
  SELECT CAST(4 - rn AS INTEGER) AS tier, tech_id, depth FROM (
    SELECT tech_id, depth, row_number() OVER (ORDER BY depth DESC, tech_id) AS rn FROM matched_depth
  ) WHERE rn <= 3
),
frame_bonus AS (
  SELECT f.game_id, f.tick,
    CAST(CASE WHEN (SELECT count(*) FROM tiers) < 3 THEN 0
         ELSE coalesce(max(CASE t.tier WHEN 3 THEN 4 WHEN 2 THEN 2 WHEN 1 THEN 1 END), 0) END AS INTEGER) AS bonus_index
  FROM (SELECT DISTINCT game_id, tick FROM games) f
  LEFT JOIN tech_states s ON s.game_id = f.game_id AND s.tick = f.tick AND s.unlocked
  LEFT JOIN tiers t ON t.tech_id = s.tech_id
  GROUP BY f.game_id, f.tick
),
ctx AS (
  SELECT f.*, b.bonus_index, l.inc, l.acc
  FROM frames f JOIN frame_bonus b ON b.game_id = f.game_id AND b.tick = f.tick
  LEFT JOIN bonus_levels l ON l.bonus_index = b.bonus_index
),
live AS (
  SELECT * FROM machines WHERE slot >= 1 AND slot < "cursor" AND id = slot
),
miners AS (
  SELECT game_id, tick, planet_id, slot,
    miner."type" AS mtype, miner.product_id AS product_id, miner.period AS period, miner.speed AS speed,
    miner.vein_count AS vein_count, miner.entity_id AS entity_id,
    CASE WHEN miner.vein_count <> 0 THEN
      CASE WHEN miner.current_vein_index >= 0 AND miner.current_vein_index < len(miner.veins)
           THEN miner.veins[miner.current_vein_index + 1] END
    ELSE 0 END AS vein_id
  FROM live WHERE kind = 'miner'
),
miner_ctx AS (
  SELECT m.*, v.product_id AS vein_product_id, v.amount AS vein_amount, e.station_id, e.miner_id, p.water_item_id
  FROM miners m
  LEFT JOIN veins v ON v.game_id = m.game_id AND v.tick = m.tick AND v.planet_id = m.planet_id AND v.vein_id = m.vein_id
  LEFT JOIN entities e ON e.game_id = m.game_id AND e.tick = m.tick AND e.planet_id = m.planet_id AND e.entity_id = m.entity_id
  LEFT JOIN planets p ON p.game_id = m.game_id AND p.tick = m.tick AND p.planet_id = m.planet_id
),
miner_items AS (
  SELECT * FROM (
    SELECT *, CASE WHEN mtype = 'Water' THEN water_item_id WHEN product_id <> 0 THEN product_id
                   ELSE coalesce(vein_product_id, 0) END AS item_id
    FROM miner_ctx
  ) WHERE coalesce(item_id, 0) <> 0
),
miner_raw AS (
  SELECT m.*,
    CASE m.mtype
      WHEN 'Water' THEN b.base
      WHEN 'Oil' THEN b.base * (m.vein_amount * c.oil_speed_multiplier)
      WHEN 'Vein' THEN b.base * m.vein_count
      ELSE CAST(0 AS DOUBLE) END AS raw_rate,
    (m.mtype = 'Vein' AND coalesce(m.station_id > 0 AND m.miner_id > 0, false)) AS advanced
  FROM miner_items m
  LEFT JOIN ctx c ON c.game_id = m.game_id AND c.tick = m.tick
  CROSS JOIN LATERAL (
    SELECT (CAST(60 AS DOUBLE) / NULLIF(m.period / CAST(600000 AS DOUBLE), 0)) * (1e-4 * m.speed * c.mining_speed_scale) AS base
  ) b
),
belt AS (
  SELECT game_id, tick, planet_id, slot, item_id, advanced,
    CASE WHEN NOT advanced AND raw_rate > 1800 THEN CAST(1800 AS DOUBLE) ELSE raw_rate END AS rate
  FROM miner_raw
),
asm AS (
  SELECT l.game_id, l.tick, l.planet_id, l.slot, l.assembler AS a, c.inc, c.acc,
    coalesce(l.assembler.force_acc_mode, false) AS accel,
    CAST(60 AS DOUBLE) / NULLIF(l.assembler.time_spend / CAST(600000 AS DOUBLE), 0) AS f0,
    1e-4 * greatest(l.assembler.speed_override, l.assembler.speed) AS s0
  FROM live l JOIN ctx c ON c.game_id = l.game_id AND c.tick = l.tick
  WHERE l.kind = 'assembler' AND l.assembler.recipe_id <> 0
),
asm_fs AS (
  SELECT *, CASE WHEN accel THEN f0 ELSE f0 + f0 * inc END AS f, CASE WHEN accel THEN s0 + s0 * acc ELSE s0 END AS s FROM asm
),
assembler_rows AS (
  SELECT game_id, tick, planet_id, slot, 'consume' AS direction, CAST(pos AS INTEGER) AS position,
    a.requires[pos + 1] AS item_id, f * s * a.require_counts[pos + 1] AS rate
  FROM (SELECT *, unnest(range(len(a.requires))) AS pos FROM asm_fs)
  UNION ALL
  SELECT game_id, tick, planet_id, slot, 'produce', CAST(pos AS INTEGER),
    a.products[pos + 1], f * s * a.product_counts[pos + 1]
  FROM (SELECT *, unnest(range(len(a.products))) AS pos FROM asm_fs)
),
labm AS (
  SELECT l.game_id, l.tick, l.planet_id, l.slot, l.lab AS b, c.inc, c.acc,
    coalesce(l.lab.force_acc_mode, false) AS accel
  FROM live l JOIN ctx c ON c.game_id = l.game_id AND c.tick = l.tick
  WHERE l.kind = 'lab' AND l.lab.matrix_mode
),
labm_v AS (
  SELECT *, CASE WHEN accel THEN floor(b.speed * (CAST(1 AS DOUBLE) + acc) + CAST(0.1 AS DOUBLE)) ELSE b.speed END AS v FROM labm
),
labm_f AS (
  SELECT *, CAST(1 AS DOUBLE) / NULLIF((b.time_spend / CAST(60 AS DOUBLE)) / NULLIF(CAST(60 AS DOUBLE) * v, 0), 0) AS f0 FROM labm_v
),
labm_ff AS (
  SELECT *, CASE WHEN accel THEN f0 ELSE f0 + f0 * inc END AS f FROM labm_f
),
lab_matrix_rows AS (
  SELECT game_id, tick, planet_id, slot, 'consume' AS direction, CAST(pos AS INTEGER) AS position,
    b.requires[pos + 1] AS item_id, f * b.require_counts[pos + 1] AS rate
  FROM (SELECT *, unnest(range(len(b.requires))) AS pos FROM labm_ff)
  UNION ALL
  SELECT game_id, tick, planet_id, slot, 'produce', CAST(pos AS INTEGER),
    b.products[pos + 1], f * b.product_counts[pos + 1]
  FROM (SELECT *, unnest(range(len(b.products))) AS pos FROM labm_ff)
),
research_labs AS (
  SELECT r.game_id, r.tick, r.planet_id, r.slot, r.tech_id, t.items, t.item_points,
    s.hash_needed, s.level_hash_needed, c.tech_speed
  FROM (
    SELECT game_id, tick, planet_id, slot, lab.tech_id AS tech_id FROM live
    WHERE kind = 'lab' AND NOT lab.matrix_mode AND lab.research_mode AND lab.tech_id > 0
  ) r
  JOIN tech_protos t ON t.tech_id = r.tech_id
  JOIN tech_states s ON s.game_id = r.game_id AND s.tick = r.tick AND s.tech_id = r.tech_id
  LEFT JOIN ctx c ON c.game_id = r.game_id AND c.tick = r.tick
),
research_items AS (
  SELECT game_id, tick, planet_id, slot, tech_id, CAST(pos AS INTEGER) AS position, items[pos + 1] AS item_id,
    item_points[pos + 1] AS item_points, hash_needed, level_hash_needed, tech_speed
  FROM (SELECT *, unnest(range(len(items))) AS pos FROM research_labs)
),
research_rows AS (
  SELECT game_id, tick, planet_id, slot, position, item_id,
    ((CAST(hash_needed AS DOUBLE) / NULLIF((level_hash_needed * item_points) // 3600, 0))
      / NULLIF(tech_speed * CAST(60 AS DOUBLE), 0)) * tech_speed AS rate
  FROM research_items
),
collectors AS (
  SELECT l.game_id, l.tick, l.planet_id, l.slot, l.station AS st,
    CASE WHEN p.gas_total_heat - p.collectors_work_cost > 0
         THEN (c.mining_speed_scale * p.gas_total_heat - p.collectors_work_cost) / (p.gas_total_heat - p.collectors_work_cost)
         ELSE CAST(1 AS DOUBLE) END AS k
  FROM live l
  LEFT JOIN planets p ON p.game_id = l.game_id AND p.tick = l.tick AND p.planet_id = l.planet_id
  LEFT JOIN ctx c ON c.game_id = l.game_id AND c.tick = l.tick
  WHERE l.kind = 'station' AND l.station.is_collector
),
collector_rows AS (
  SELECT game_id, tick, planet_id, slot, CAST(pos AS INTEGER) AS position, st.collection_ids[pos + 1] AS item_id,
    CAST(3600 AS DOUBLE) * st.collection_per_tick[pos + 1] * k AS rate
  FROM (SELECT *, unnest(range(len(st.collection_ids))) AS pos FROM collectors)
),
fractionator_rows AS (
  SELECT game_id, tick, planet_id, slot, 'consume' AS direction, fractionator.fluid_id AS item_id,
    CAST(1800 AS DOUBLE) * fractionator.produce_prob AS rate
  FROM live WHERE kind = 'fractionator' AND fractionator.fluid_id <> 0
  UNION ALL
  SELECT game_id, tick, planet_id, slot, 'produce', fractionator.product_id,
    CAST(1800 AS DOUBLE) * fractionator.produce_prob
  FROM live WHERE kind = 'fractionator' AND fractionator.product_id <> 0
),
launcher_rows AS (
  SELECT game_id, tick, planet_id, kind, slot, launcher.bullet_id AS item_id,
    CAST(60 AS DOUBLE) / NULLIF(CAST(launcher.charge_spend AS DOUBLE) + CAST(launcher.cold_spend AS DOUBLE), 0)
      * CAST(600000 AS DOUBLE) AS rate
  FROM live WHERE kind IN ('ejector', 'silo')
),
fuel_rows AS (
  SELECT game_id, tick, planet_id, slot, generator.fuel_id AS item_id,
    CAST(3600 AS DOUBLE) * generator.use_fuel_per_tick / generator.fuel_heat AS rate
  FROM live WHERE kind = 'generator' AND generator.fuel_heat > 0 AND generator.fuel_id > 0 AND generator.product_id = 0
),
product_generators AS (
  SELECT * FROM live WHERE kind = 'generator' AND generator.product_id <> 0 AND generator.product_heat <> 0
),
generator_product_rows AS (
  SELECT game_id, tick, planet_id, slot, generator.product_id AS item_id,
    CAST(3600 AS DOUBLE) * generator.capacity_current_tick / generator.product_heat AS rate
  FROM product_generators
),
catalyst_rows AS (
  SELECT game_id, tick, planet_id, slot, generator.catalyst_id AS item_id, CAST(0.1 AS DOUBLE) AS rate
  FROM product_generators WHERE generator.catalyst_id > 0
),
contributions AS (
  SELECT game_id, tick, planet_id, 'miner' AS kind, slot, item_id, 'produce' AS direction, rate FROM belt
  UNION ALL SELECT game_id, tick, planet_id, 'assembler', slot, item_id, direction, rate FROM assembler_rows
  UNION ALL SELECT game_id, tick, planet_id, 'fractionator', slot, item_id, direction, rate FROM fractionator_rows
  UNION ALL SELECT game_id, tick, planet_id, kind, slot, item_id, 'consume', rate FROM launcher_rows
  UNION ALL SELECT game_id, tick, planet_id, 'lab', slot, item_id, direction, rate FROM lab_matrix_rows
  UNION ALL SELECT game_id, tick, planet_id, 'lab', slot, item_id, 'consume', rate FROM research_rows
  UNION ALL SELECT game_id, tick, planet_id, 'station', slot, item_id, 'produce', rate FROM collector_rows
  UNION ALL SELECT game_id, tick, planet_id, 'generator', slot, item_id, 'consume', rate FROM fuel_rows
  UNION ALL SELECT game_id, tick, planet_id, 'generator', slot, item_id, 'produce', rate FROM generator_product_rows
  UNION ALL SELECT game_id, tick, planet_id, 'generator', slot, item_id, 'consume', rate FROM catalyst_rows
),
totals AS (
  SELECT game_id, tick, planet_id, item_id,
    CAST(coalesce(sum(CASE WHEN direction = 'produce' THEN round_even(rate, 0) END), 0) AS BIGINT) AS production_theoretical,
    CAST(coalesce(sum(CASE WHEN direction = 'consume' THEN round_even(rate, 0) END), 0) AS BIGINT) AS consumption_theoretical,
    count(*) FILTER (WHERE direction = 'produce') AS producers,
    count(*) FILTER (WHERE direction = 'consume') AS consumers
  FROM contributions GROUP BY game_id, tick, planet_id, item_id
),
snapshot AS (
  SELECT t.game_id, t.tick, t.planet_id, t.item_id,
    coalesce(i.name, 'invalid') AS Product, p.planet_name AS Planet, p.star_name AS Star,
    CAST(coalesce(s.total[2], 0) AS BIGINT) AS production_actual,
    CAST(coalesce(s.total[9], 0) AS BIGINT) AS consumption_actual,
    t.production_theoretical, t.consumption_theoretical, t.producers, t.consumers,
    t.tick AS game_time_elapsed, CAST(f.galaxy_seed AS VARCHAR) AS unique_game_identifier,
    concat_ws('-', coalesce(i.name, 'invalid'), coalesce(p.planet_name, ''), coalesce(CAST(f.galaxy_seed AS VARCHAR), ''))
      AS Product_Planet_elapsed
  FROM totals t
  JOIN planets p ON p.game_id = t.game_id AND p.tick = t.tick AND p.planet_id = t.planet_id
  JOIN frames f ON f.game_id = t.game_id AND f.tick = t.tick
  LEFT JOIN item_protos i ON i.item_id = t.item_id
  LEFT JOIN factory_stats s ON s.game_id = t.game_id AND s.tick = t.tick AND s.planet_id = t.planet_id AND s.item_id = t.item_id
)
"""

LIVE_MACHINES_SQL = """
SELECT game_id, tick, planet_id, kind, slot FROM machines WHERE slot >= 1 AND slot < "cursor" AND id = slot
"""

MACHINE_CENSUS_SQL = """
SELECT game_id, tick, planet_id, kind, count(*) AS slots,
  count(*) FILTER (WHERE slot >= 1 AND slot < "cursor" AND id = slot) AS live,
  count(*) FILTER (WHERE slot >= 1 AND slot < "cursor" AND id <> slot) AS recycled,
  count(*) FILTER (WHERE NOT (slot >= 1 AND slot < "cursor")) AS stale,
  max("cursor") AS "cursor"
FROM machines GROUP BY game_id, tick, planet_id, kind
"""

EXPLODE_RECIPE_SQL = """
WITH crafters AS (
  SELECT game_id, tick, planet_id, 'assembler' AS kind, slot, assembler.requires AS req, assembler.require_counts AS reqc,
    assembler.products AS prod, assembler.product_counts AS prodc
  FROM machines WHERE slot >= 1 AND slot < "cursor" AND id = slot AND kind = 'assembler' AND assembler.recipe_id <> 0
  UNION ALL
  SELECT game_id, tick, planet_id, 'lab', slot, lab.requires, lab.require_counts, lab.products, lab.product_counts
  FROM machines WHERE slot >= 1 AND slot < "cursor" AND id = slot AND kind = 'lab' AND lab.matrix_mode
)
SELECT game_id, tick, planet_id, kind, slot, 'require' AS side, CAST(pos AS INTEGER) AS position, req[pos + 1] AS item_id, reqc[pos + 1] AS count
FROM (SELECT *, unnest(range(len(req))) AS pos FROM crafters)
UNION ALL
SELECT game_id, tick, planet_id, kind, slot, 'product', CAST(pos AS INTEGER), prod[pos + 1], prodc[pos + 1]
FROM (SELECT *, unnest(range(len(prod))) AS pos FROM crafters)
"""

MATCH_TECHS_SQL = """
SELECT tech_id, name FROM tech_protos WHERE strpos(name, '增产剂') > 0
"""

# Final selects over FACTORY_CTES, one per job.
FACTORY_SELECTS = {
    "rank_tech_tiers": "SELECT tier, tech_id, depth FROM tiers",
    "highest_unlocked_tier": "SELECT game_id, tick, bonus_index FROM frame_bonus",
    "join_bonuses": """
        SELECT l.game_id, l.tick, l.planet_id, l.kind, l.slot, c.bonus_index, c.inc, c.acc,
          c.mining_speed_scale, c.oil_speed_multiplier, c.tech_speed
        FROM live l JOIN ctx c ON c.game_id = l.game_id AND c.tick = l.tick WHERE l.kind IN ('assembler', 'lab')""",
    "join_miner_context": """
        SELECT game_id, tick, planet_id, slot, vein_id, vein_product_id, vein_amount, station_id, miner_id FROM miner_ctx""",
    "miner_product": "SELECT game_id, tick, planet_id, slot, mtype AS type, item_id FROM miner_items",
    "miner_rates": "SELECT game_id, tick, planet_id, slot, item_id, raw_rate AS rate FROM miner_raw",
    "belt_cap": "SELECT game_id, tick, planet_id, slot, item_id, advanced, rate FROM belt",
    "belt_capped_miners": """
        SELECT game_id, tick, planet_id, item_id, count(*) AS capped, sum(raw_rate - 1800) AS lost
        FROM miner_raw WHERE NOT advanced AND raw_rate > 1800 GROUP BY game_id, tick, planet_id, item_id""",
    "assembler_rates": "SELECT game_id, tick, planet_id, slot, direction, position, item_id, rate FROM assembler_rows",
    "fractionator_rates": "SELECT game_id, tick, planet_id, slot, direction, item_id, rate FROM fractionator_rows",
    "ejector_rates": "SELECT game_id, tick, planet_id, slot, item_id, rate FROM launcher_rows WHERE kind = 'ejector'",
    "silo_rates": "SELECT game_id, tick, planet_id, slot, item_id, rate FROM launcher_rows WHERE kind = 'silo'",
    "lab_matrix_rates": "SELECT game_id, tick, planet_id, slot, direction, position, item_id, rate FROM lab_matrix_rows",
    "join_research": """
        SELECT game_id, tick, planet_id, slot, tech_id, position, item_id, item_points, hash_needed, level_hash_needed, tech_speed
        FROM research_items""",
    "lab_research_rates": "SELECT game_id, tick, planet_id, slot, position, item_id, rate FROM research_rows",
    "collector_rates": "SELECT game_id, tick, planet_id, slot, position, item_id, rate FROM collector_rows",
    "generator_fuel_rates": "SELECT game_id, tick, planet_id, slot, item_id, rate FROM fuel_rows",
    "generator_product_rates": "SELECT game_id, tick, planet_id, slot, item_id, rate FROM generator_product_rows",
    "generator_catalyst_rates": "SELECT game_id, tick, planet_id, slot, item_id, rate FROM catalyst_rows",
    "union_contributions": "SELECT game_id, tick, planet_id, kind, slot, item_id, direction, rate FROM contributions",
    "round_rate": """
        SELECT game_id, tick, planet_id, kind, slot, item_id, direction, rate, CAST(round_even(rate, 0) AS BIGINT) AS rounded
        FROM contributions""",
    "capacity_totals": "SELECT game_id, tick, planet_id, item_id, production_theoretical, consumption_theoretical FROM totals",
    "machine_counts": "SELECT game_id, tick, planet_id, item_id, producers, consumers FROM totals",
    "join_item_names": """
        SELECT t.game_id, t.tick, t.planet_id, t.item_id, coalesce(i.name, 'invalid') AS Product
        FROM totals t LEFT JOIN item_protos i ON i.item_id = t.item_id""",
    "join_location": """
        SELECT t.game_id, t.tick, t.planet_id, t.item_id, p.planet_name AS Planet, p.star_name AS Star
        FROM totals t JOIN planets p ON p.game_id = t.game_id AND p.tick = t.tick AND p.planet_id = t.planet_id""",
    "join_actuals": """
        SELECT t.game_id, t.tick, t.planet_id, t.item_id,
          CAST(coalesce(s.total[2], 0) AS BIGINT) AS production_actual, CAST(coalesce(s.total[9], 0) AS BIGINT) AS consumption_actual
        FROM totals t LEFT JOIN factory_stats s
          ON s.game_id = t.game_id AND s.tick = t.tick AND s.planet_id = t.planet_id AND s.item_id = t.item_id""",
    "stamp_snapshot": """
        SELECT t.game_id, t.tick, t.planet_id, t.item_id, t.tick AS game_time_elapsed,
          CAST(f.galaxy_seed AS VARCHAR) AS unique_game_identifier
        FROM totals t JOIN frames f ON f.game_id = t.game_id AND f.tick = t.tick""",
    "production_snapshot": "SELECT * FROM snapshot",
    "item_balance": """
        SELECT game_id, tick, planet_id, item_id, Product, production_theoretical - consumption_theoretical AS net,
          CASE WHEN production_theoretical > consumption_theoretical THEN 'surplus'
               WHEN production_theoretical < consumption_theoretical THEN 'deficit' ELSE 'balanced' END AS status
        FROM snapshot""",
    "galaxy_item_totals": """
        SELECT game_id, tick, item_id, any_value(Product) AS Product, count(*) AS planets,
          CAST(sum(production_theoretical) AS BIGINT) AS production_theoretical,
          CAST(sum(consumption_theoretical) AS BIGINT) AS consumption_theoretical,
          CAST(sum(production_actual) AS BIGINT) AS production_actual,
          CAST(sum(consumption_actual) AS BIGINT) AS consumption_actual,
          CAST(sum(producers) AS BIGINT) AS producers, CAST(sum(consumers) AS BIGINT) AS consumers
        FROM snapshot GROUP BY game_id, tick, item_id""",
    "star_item_totals": """
        SELECT game_id, tick, Star, item_id, count(*) AS planets,
          CAST(sum(production_theoretical) AS BIGINT) AS production_theoretical,
          CAST(sum(consumption_theoretical) AS BIGINT) AS consumption_theoretical,
          CAST(sum(producers) AS BIGINT) AS producers, CAST(sum(consumers) AS BIGINT) AS consumers
        FROM snapshot GROUP BY game_id, tick, Star, item_id""",
    "utilisation": """
        SELECT game_id, tick, planet_id, item_id,
          CAST(production_actual AS DOUBLE) / NULLIF(CAST(production_theoretical AS DOUBLE), 0) AS production_ratio,
          CAST(consumption_actual AS DOUBLE) / NULLIF(CAST(consumption_theoretical AS DOUBLE), 0) AS consumption_ratio
        FROM snapshot""",
    "top_deficits": """
        SELECT game_id, CAST(rnk AS INTEGER) AS rank, item_id, Product, deficit FROM (
          SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY deficit DESC, item_id) AS rnk FROM (
            SELECT s.game_id, s.item_id, s.Product,
              CAST(sum(s.consumption_theoretical - s.production_theoretical) AS BIGINT) AS deficit
            FROM snapshot s JOIN (
              SELECT game_id, tick FROM frames
              QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY captured_at DESC, tick DESC) = 1
            ) l ON l.game_id = s.game_id AND l.tick = s.tick
            GROUP BY s.game_id, s.item_id, s.Product
          ) WHERE deficit > 0
        ) WHERE rnk <= 10""",
    "research_cube_demand": """
        SELECT game_id, tick, item_id, CAST(coalesce(sum(round_even(rate, 0)), 0) AS BIGINT) AS consumption,
          count(DISTINCT (planet_id, slot)) AS labs
        FROM research_rows GROUP BY game_id, tick, item_id""",
    "fuel_demand": """
        SELECT game_id, tick, planet_id, item_id, CAST(coalesce(sum(round_even(rate, 0)), 0) AS BIGINT) AS consumption,
          count(*) AS generators
        FROM fuel_rows GROUP BY game_id, tick, planet_id, item_id""",
    "key_collisions": """
        SELECT Product_Planet_elapsed, count(DISTINCT (game_id, planet_id, item_id)) AS sources,
          count(DISTINCT game_id) AS games, count(DISTINCT item_id) AS items
        FROM snapshot GROUP BY Product_Planet_elapsed HAVING count(DISTINCT (game_id, planet_id, item_id)) > 1""",
    "idle_machines": """
        SELECT l.game_id, l.tick, l.planet_id, l.kind, count(*) AS live, count(*) FILTER (WHERE c.slot IS NULL) AS idle
        FROM live l LEFT JOIN (SELECT DISTINCT game_id, tick, planet_id, kind, slot FROM contributions) c
          ON c.game_id = l.game_id AND c.tick = l.tick AND c.planet_id = l.planet_id AND c.kind = l.kind AND c.slot = l.slot
        GROUP BY l.game_id, l.tick, l.planet_id, l.kind""",
    "bottleneck_trace": """,
        newest AS (
          SELECT game_id, tick FROM frames QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY captured_at DESC, tick DESC) = 1
        ),
        short AS (
          SELECT game_id, item_id, CAST(sum(consumption_theoretical - production_theoretical) AS BIGINT) AS deficit
          FROM totals JOIN newest USING (game_id, tick) GROUP BY game_id, item_id
          HAVING sum(consumption_theoretical - production_theoretical) > 0
        ),
        recipes AS (
          SELECT DISTINCT game_id, products, requires FROM (
            SELECT game_id, tick, assembler.products AS products, assembler.requires AS requires FROM live WHERE kind = 'assembler' AND assembler.recipe_id <> 0
            UNION ALL SELECT game_id, tick, lab.products, lab.requires FROM live WHERE kind = 'lab' AND lab.matrix_mode
          ) JOIN newest USING (game_id, tick)
        ),
        needs AS (
          SELECT DISTINCT game_id, item_id, need_id FROM (SELECT game_id, item_id, unnest(requires) AS need_id FROM (
            SELECT game_id, requires, unnest(products) AS item_id FROM recipes)) WHERE item_id IS NOT NULL AND need_id IS NOT NULL
        ),
        walks(game_id, item_id, cause_id, distance) AS (
          SELECT game_id, item_id, need_id, 1 FROM needs SEMI JOIN short USING (game_id, item_id)
          UNION SELECT w.game_id, w.item_id, n.need_id, w.distance + 1
          FROM walks w JOIN needs n ON n.game_id = w.game_id AND n.item_id = w.cause_id WHERE w.distance < 40
        )
        SELECT w.game_id, w.item_id, w.cause_id, CAST(min(w.distance) AS INTEGER) AS distance, any_value(s.deficit) AS deficit, any_value(c.deficit) AS cause_deficit
        FROM walks w JOIN short s ON s.game_id = w.game_id AND s.item_id = w.item_id
        JOIN short c ON c.game_id = w.game_id AND c.item_id = w.cause_id
        WHERE w.item_id <> w.cause_id GROUP BY ALL""",
    "build_log": """,
        kept AS (
          SELECT DISTINCT game_id, tick FROM frames f WHERE NOT EXISTS (
            SELECT 1 FROM frames g WHERE g.game_id = f.game_id AND g.captured_at > f.captured_at AND g.tick < f.tick)
        ),
        linked AS (SELECT game_id, tick, lag(tick) OVER (PARTITION BY game_id ORDER BY tick) AS previous_tick FROM kept),
        slots AS (SELECT DISTINCT game_id, tick, planet_id, kind, slot FROM live),
        now_and_before AS (
          SELECT game_id, l.tick, previous_tick, planet_id, kind, slot, s.tick = l.tick AS is_now
          FROM linked l JOIN slots s USING (game_id) WHERE previous_tick IS NOT NULL AND (s.tick = l.tick OR s.tick = previous_tick)
        )
        SELECT game_id, tick, planet_id, kind, previous_tick, count(*) FILTER (WHERE is_now) AS built, count(*) FILTER (WHERE NOT is_now) AS removed
        FROM (SELECT game_id, tick, previous_tick, planet_id, kind, slot, bool_or(is_now) AS is_now
              FROM now_and_before GROUP BY ALL HAVING count(*) = 1)
        GROUP BY ALL""",
    "ore_depletion": """,
        listed AS (
          SELECT DISTINCT game_id, tick, planet_id, unnest(miner.veins) AS vein_id FROM live WHERE kind = 'miner' AND miner."type" = 'Vein'
        ),
        ore AS (
          SELECT game_id, tick, planet_id, product_id AS item_id, CAST(sum(amount) AS BIGINT) AS remaining,
            CAST(coalesce(sum(amount) FILTER (WHERE l.vein_id IS NOT NULL), 0) AS BIGINT) AS tapped
          FROM veins LEFT JOIN listed l USING (game_id, tick, planet_id, vein_id) WHERE product_id <> 0 GROUP BY ALL
        ),
        mined AS (
          SELECT b.game_id, b.tick, b.planet_id, b.item_id, sum(b.rate) AS rate FROM belt b
          JOIN miners m ON m.game_id = b.game_id AND m.tick = b.tick AND m.planet_id = b.planet_id AND m.slot = b.slot
          WHERE m.mtype = 'Vein' GROUP BY ALL
        )
        SELECT game_id, tick, planet_id, item_id, remaining, tapped, coalesce(rate, 0) AS rate, tapped / NULLIF(rate, 0) AS minutes_left
        FROM ore LEFT JOIN mined USING (game_id, tick, planet_id, item_id)""",
}

# The snapshot cadence as a recursive walk over each game's frames in
# capture order, carrying the last exported tick.
CADENCE_CTES = """
WITH RECURSIVE ordered AS (
  SELECT game_id, tick, row_number() OVER (PARTITION BY game_id ORDER BY captured_at, tick) AS n
  FROM (SELECT DISTINCT game_id, tick, captured_at FROM games)
),
walk(game_id, n, tick, last_tick, emitted) AS (
  SELECT game_id, n, tick, CASE WHEN tick >= 1800 THEN tick ELSE 0 END, tick >= 1800 FROM ordered WHERE n = 1
  UNION ALL
  SELECT o.game_id, o.n, o.tick,
    CASE WHEN o.tick - w.last_tick >= 1800 THEN o.tick ELSE w.last_tick END,
    o.tick - w.last_tick >= 1800
  FROM walk w JOIN ordered o ON o.game_id = w.game_id AND o.n = w.n + 1
)
"""

SNAPSHOT_CADENCE_SQL = CADENCE_CTES + "SELECT game_id, tick FROM walk WHERE emitted"

CADENCE_FRAMES_SQL = CADENCE_CTES + """
SELECT m.game_id, m.tick, m.planet_id, m.kind, m.slot FROM machines m
WHERE EXISTS (SELECT 1 FROM walk w WHERE w.emitted AND w.game_id = m.game_id AND w.tick = m.tick)
"""


def factory_statements() -> dict[str, str]:
    """Every production-accounting statement, by job name."""
    out = {name: FACTORY_CTES + select for name, select in FACTORY_SELECTS.items()}
    out["live_machines"] = LIVE_MACHINES_SQL
    out["machine_census"] = MACHINE_CENSUS_SQL
    out["explode_recipe"] = EXPLODE_RECIPE_SQL
    out["match_techs"] = MATCH_TECHS_SQL
    out["snapshot_cadence"] = SNAPSHOT_CADENCE_SQL
    out["cadence_frames"] = CADENCE_FRAMES_SQL
    return out
