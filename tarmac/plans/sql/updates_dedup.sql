-- One row per update_id (replays are identical copies).
SELECT DISTINCT * FROM flight_updates
