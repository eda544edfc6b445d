"""MLlib-backed model fitting, forecasting and tuning."""
