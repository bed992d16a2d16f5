WITH scored AS (
    SELECT *, y_true - y_pred AS e FROM backtests WHERE isfinite(y_true) AND isfinite(y_pred)
), ranges AS (
    SELECT model, dataset, min(y_true) AS low, (max(y_true) - low) / 10 AS width FROM scored GROUP BY model, dataset
), errors AS (
    SELECT model, dataset, floor((y_true - low) / nullif(width, 0) + 1e-9)::INT AS bin,
        count(*) AS n, avg(abs(e)) AS error
    FROM scored JOIN ranges USING (model, dataset) GROUP BY ALL
)
SELECT model, dataset, bin, low + bin * width AS bin_start, low + (bin + 1) * width AS bin_end,
    coalesce(n, 0) AS n_samples, coalesce(error, 0) AS mae
FROM (SELECT *, unnest(range(10))::INT AS bin FROM ranges) LEFT JOIN errors USING (model, dataset, bin)
