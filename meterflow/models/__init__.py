"""Models fitted on meter readings: similarity, clustering, forecasts, imputation and anomalies."""
