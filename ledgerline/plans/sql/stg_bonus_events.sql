SELECT id, event_ts, event_type, event_value FROM bonus_events
