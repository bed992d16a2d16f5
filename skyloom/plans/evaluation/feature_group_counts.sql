WITH families (feature_group, keywords) AS (
    VALUES ('Temporal', ['month', 'day', 'week', 'quarter', 'season']),
        ('Solar', ['solar', 'day_length', 'sunrise', 'sunset']),
        ('Wind/Monsoon', ['wind', 'monsoon']),
        ('Interaction', ['interaction', 'index', 'chill', 'intensity']),
        ('Lag/Rolling', ['lag', 'rolling']),
        ('Anomaly', ['anomaly', 'baseline']),
        ('Derived', ['dewpoint', 'vpd', 'is_clear', 'is_heavy', 'is_overcast']),
        ('Categorical', ['conditions'])
)
SELECT run_id, feature_group,
    coalesce(len([c FOR c IN feature_columns IF list_bool_or([contains(c, k) FOR k IN keywords])]), 0)::INT
        AS n_features
FROM model_runs, families
