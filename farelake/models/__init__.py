"""Model fitting, forecasting and scoring on trip data."""
