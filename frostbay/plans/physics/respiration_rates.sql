-- Adds `method` and `rate` to the `pulp` rows that the enclosing query defines.
WITH cells AS (SELECT fruit, temperature_c, rate FROM ${respiration_long} WHERE rate > 0)
SELECT pulp.*,
    CASE WHEN fit.fruit IS NULL OR t_pulp IS NULL THEN NULL
        WHEN t_pulp IN (0, 5, 10, 15, 20, 25) THEN 'table'
        WHEN t_pulp BETWEEN 0 AND 25 THEN 'interpolated' ELSE 'extrapolated' END AS method,
    CASE method WHEN 'table' THEN low.rate
        WHEN 'interpolated'
            THEN low.rate * pow(high.rate / low.rate, (t_pulp - low.temperature_c) / 5)
        WHEN 'extrapolated'
            THEN r_ref * pow(q10, (least(greatest(t_pulp, t_lo), t_hi) - t_ref) / 10)
    END AS rate
FROM pulp
LEFT JOIN ${respiration_q10_fit} fit ON fit.fruit = fruit_type
LEFT JOIN cells low ON low.fruit = fruit_type AND low.temperature_c = 5 * floor(t_pulp / 5)
LEFT JOIN cells high ON high.fruit = fruit_type AND high.temperature_c = 5 * floor(t_pulp / 5) + 5
