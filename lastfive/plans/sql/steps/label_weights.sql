SELECT event_type, milli / 1000 AS ewpa, count(*) AS label_count FROM $label_rows GROUP BY ALL
