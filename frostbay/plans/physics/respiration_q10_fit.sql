SELECT fruit, count(y)::INT AS points, 10::DOUBLE AS t_ref, -2.5::DOUBLE AS t_lo,
    27.5::DOUBLE AS t_hi,
    if(points < 2, 1, exp(10 * regr_slope(y, x))) AS q10,
    if(points < 2, 1, exp(regr_intercept(y, x))) AS r_ref
FROM (SELECT fruit, temperature_c - 10 AS x, ln(if(rate > 0, rate, NULL)) AS y
    FROM ${respiration_long})
GROUP BY fruit
