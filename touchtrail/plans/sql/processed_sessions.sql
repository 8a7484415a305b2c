-- One row per visitor and session.
SELECT * EXCLUDE (entry_url, entry_keyword) FROM {{sessions_with_entry}}
