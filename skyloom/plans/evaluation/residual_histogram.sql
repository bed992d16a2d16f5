WITH scored AS (
    SELECT *, y_true - y_pred AS e FROM backtests WHERE isfinite(y_true) AND isfinite(y_pred)
), ranges AS (
    SELECT model, dataset, count(*) AS total, if(min(e) = max(e), 0.5, 0) AS margin,
        avg(e) AS mu, if(margin = 0, stddev_pop(e), NULL) AS sigma,
        min(e) - margin AS low, (max(e) + margin - low) / 50 AS width
    FROM scored GROUP BY model, dataset
), counts AS (
    SELECT model, dataset, least(floor((e - low) / width + 1e-9), 49)::INT AS bin, count(*) AS n
    FROM scored JOIN ranges USING (model, dataset) GROUP BY ALL
), bins AS (
    SELECT *, unnest(range(50))::INT AS bin FROM ranges
)
SELECT model, dataset, bin, low + bin * width AS bin_start, low + (bin + 1) * width AS bin_end,
    coalesce(n, 0) AS n_samples, n_samples / width / total AS density,
    exp(-pow((low + (bin + 0.5) * width - mu) / sigma, 2) / 2) / sigma / sqrt(2 * pi()) AS normal_density
FROM bins LEFT JOIN counts USING (model, dataset, bin)
