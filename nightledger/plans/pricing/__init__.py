"""Pricing jobs that combine forecasts, bookings and rate cards."""
