WITH scored AS (
    SELECT *, y_true - y_pred AS e FROM backtests WHERE isfinite(y_true) AND isfinite(y_pred)
), centred AS (
    SELECT *, e - avg(e) OVER (PARTITION BY run_id, dataset) AS d FROM scored
), shapes AS (
    SELECT run_id, dataset, count(*)::DOUBLE AS n,
        avg(pow(d, 3)) / pow(avg(d * d), 1.5) AS skewness, avg(pow(d, 4)) / pow(avg(d * d), 2) AS kurtosis
    FROM centred GROUP BY ALL HAVING count(*) >= 20 AND min(e) < max(e)
), scores AS (
    SELECT *,
        skewness * sqrt((n + 1) * (n + 3) / (6 * (n - 2))) AS y,
        3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9)) AS beta2,
        sqrt(2 * (beta2 - 1)) - 1 AS w2,
        sqrt(2 / (w2 - 1)) AS alpha,
        ln(y / alpha + sqrt(pow(y / alpha, 2) + 1)) / sqrt(0.5 * ln(w2)) AS z1,
        (kurtosis - 3 * (n - 1) / (n + 1))
            / sqrt(24 * n * (n - 2) * (n - 3) / (pow(n + 1, 2) * (n + 3) * (n + 5))) AS x,
        6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))) AS b,
        6 + 8 / b * (2 / b + sqrt(1 + 4 / (b * b))) AS a,
        (1 - 2 / (9 * a) - cbrt((1 - 2 / a) / (1 + x * sqrt(2 / (a - 4))))) / sqrt(2 / (9 * a)) AS z2
    FROM shapes
)
SELECT run_id, dataset, n::BIGINT AS n_samples, skewness, kurtosis, z1 * z1 + z2 * z2 AS k2,
    exp(-k2 / 2) AS p_value, p_value > 0.05 AS looks_normal
FROM scores
