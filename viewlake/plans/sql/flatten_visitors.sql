-- Every record of the visitor history, flat and with typed times.
SELECT * EXCLUDE (batch_ts, day) FROM {{visitor_history}}
