"""DuckDB reference query for the database round trip."""

DATABASE_ROUND_TRIP = "SELECT * FROM daily_prices JOIN coins USING (coin_id)"
