"""DuckDB reference SQL for the jobs that have an exact result."""

PUBLISH_LINES = "SELECT 'test' AS topic, NULL::VARCHAR AS msg_key, line_text || chr(10) AS payload FROM replay_lines"
