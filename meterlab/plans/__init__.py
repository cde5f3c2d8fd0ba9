"""Stored stages of the forecasting chain and the job entry points built on them."""
