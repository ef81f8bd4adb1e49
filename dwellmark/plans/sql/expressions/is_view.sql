event_type IN ('click', 'view_start', 'view_end')
