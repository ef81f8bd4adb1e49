count(*) FILTER (event_type = $1)
