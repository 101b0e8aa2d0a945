"""DataFrame -> DataFrame operators over instruments keyed by (symbol, date): returns,
indicators, scalar and calendar features, fills, alignment with the indicator panel,
summaries, training data, forecasts, evaluation and MLlib forecasters."""
